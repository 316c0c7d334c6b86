"""Arrow batches of texts inside tasks: bounded slices, byte views and words.

Word work is done on the UTF-8 bytes of a whole slice at once. All separators
used here are ASCII, so they never cut a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import table_path

SLICE_BYTES = 4 << 20
SPACE = 0x20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table with the columns that its files declare."""
    return spark.read.parquet(table_path(data_dir, name))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The batches cut into slices of about SLICE_BYTES of text, each with its
    texts (null read as empty), so that a task's memory follows the longest
    text and not the number of rows in a batch."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def keep_rows(docs: DataFrame, stays: Callable[[pa.Array], np.ndarray], text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts ``stays`` marks, with all their columns.
    Every row is decided where it is read; nothing is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, text):
            yield part.filter(pa.array(stays(texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, one after the other, and where each text starts;
    the last entry is the end."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def byte_map(separators: Iterable[int]) -> np.ndarray:
    """Lower-cases A-Z, then turns every separator into a space."""
    table = np.arange(256, dtype=np.uint8)
    table[list(separators)] = SPACE
    table[0x41:0x5B] = table[0x61:0x7B]
    return table


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, and where each text's words
    start; the last entry is the end. ``table`` is a byte_map."""
    data, offsets = utf8(texts)
    data = table[data]
    inside = data != SPACE
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    kept = np.concatenate(([0], np.cumsum(inside)))
    word_offsets = np.append(kept[starts], kept[-1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(word_offsets), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return hashes[coded.indices.to_numpy()], np.searchsorted(starts, offsets)


def rolled(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``width`` consecutive words from each of ``starts``."""
    total = np.full(len(starts), width, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + i]
    return mixed(total)
