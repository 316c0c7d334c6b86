"""Benchmark passages in documents, by Wu-Manber search over words.

The patterns are all windows of ten consecutive words of the benchmark items;
a shorter item is one pattern. For patterns of one length, a table says how far
the search may move on after reading a block of two words: as far as the block
lies from the end of any pattern, or past it if no pattern has it. Only where a
block ends a pattern are the patterns of that bucket compared word by word.

All documents of a slice are searched side by side: each has a cursor for every
stretch of positions, and the cursors move together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import byte_map, keep_rows, load, mixed, rolled, slices, word_hashes
from quarry.session import ensure_checkpoint_dir

WINDOW = 10
STRETCH = 256
#: Characters of benchmark text that are searched for in one pass and held by every worker.
PASS_CHARS = 8 << 20
WORDS = byte_map([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


class Patterns:
    """Equally long word patterns with their shift table and suffix buckets.

    ``words`` holds the hashed words of all items; a pattern is the place where it
    begins. ``starts`` and ``owners`` are the places of all windows and the items they belong to.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int):
        self.length, self.block, self.words = length, min(2, length), words
        same = rolled(words, starts, length)
        order = np.lexsort((owners, same))
        same, starts, owners = same[order], starts[order], owners[order]
        new = np.append(True, same[1:] != same[:-1])
        once = new | np.append(True, owners[1:] != owners[:-1])
        at, n_owners = starts[new], np.bincount(np.cumsum(new)[once] - 1)
        self.bits = np.uint64(64 - min(22, max(10, int(len(at) * length).bit_length() + 3)))
        self.shift = np.full(1 << int(np.uint64(64) - self.bits), length - self.block + 1, np.int8)
        for end in range(self.block, length + 1):
            np.minimum.at(self.shift, self.place(words, at + end - 1), np.int8(length - end))
        suffix = self.place(words, at + length - 1)
        order = np.argsort(suffix, kind="stable")
        self.at = at[order]
        self.bucket = np.searchsorted(suffix[order], np.arange(len(self.shift) + 1)).astype(np.int32)
        self.owners = owners[once]  # in the order of the windows before sorting by suffix
        begins = np.cumsum(n_owners) - n_owners
        self.owned = np.stack([begins, begins + n_owners], axis=1)[order]

    def items(self, pattern: int) -> list[int]:
        """The numbers of the items that have a pattern."""
        begin, end = self.owned[pattern]
        return self.owners[begin:end].tolist()

    def place(self, words: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The table entry of the block that ends with the word ``last``."""
        at = words[last]
        if self.block == 2:
            at = at + words[last - 1] * np.uint64(0x9E3779B97F4A7C15)
        return (mixed(at) >> self.bits).astype(np.int64)

    def find(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern number of every occurrence inside one document."""
        begin, end = starts[:-1] + self.length - 1, starts[1:]
        lanes = np.maximum(0, -(-(end - begin) // STRETCH))
        doc = np.repeat(np.arange(len(begin)), lanes)
        at = begin[doc] + STRETCH * (np.arange(len(doc)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        stop = np.minimum(at + STRETCH, end[doc])
        found, pattern = [], []
        while len(at):
            place = self.place(words, at)
            step = self.shift[place]
            hit = np.flatnonzero(step == 0)
            last, low, high = at[hit], self.bucket[place[hit]], self.bucket[place[hit] + 1]
            while len(last):
                same = np.ones(len(last), bool)
                for i in range(self.length):
                    same &= self.words[self.at[low] + i] == words[last - self.length + 1 + i]
                found.append(last[same] - self.length + 1)
                pattern.append(low[same])
                low = low + 1
                more = low < high
                last, low, high = last[more], low[more], high[more]
            at = at + np.maximum(step, 1)
            more = at < stop
            at, stop = at[more], stop[more]
        return (np.concatenate(found), np.concatenate(pattern)) if found else (np.empty(0, np.int64),) * 2


class Benchmark:
    """Search tables for the windows of (item id, text) rows, by pattern length."""

    def __init__(self, items: list[tuple[str, str]]):
        self.names = [name for name, _ in items]
        words, starts = word_hashes(pa.array([text for _, text in items], pa.string()), WORDS)
        n_words = np.diff(starts)
        n_windows = np.where(n_words > 0, np.maximum(n_words - WINDOW, 0) + 1, 0)
        owners = np.repeat(np.arange(len(items)), n_windows)
        first = starts[owners] + np.arange(len(owners)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        lengths = np.minimum(n_words, WINDOW)[owners]
        self.tables = [Patterns(words, first[lengths == n], owners[lengths == n], int(n)) for n in np.unique(lengths)]


def _passes(benchmark: DataFrame, item: str, text: str, pass_chars: int) -> Iterator[tuple[int, Broadcast]]:
    """The benchmark in parts of about ``pass_chars`` characters, the last one numbered 0."""
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.coalesce(text, F.lit("")).alias("text"))
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // pass_chars
    for i in reversed(range(passes)):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).collect()  # at most about pass_chars
        yield i, benchmark.sparkSession.sparkContext.broadcast(Benchmark([tuple(r) for r in own]))


def _pass(benchmark: Broadcast, key: str, text: str, last: bool):
    """One search pass. Covered stretches and items of earlier passes come with
    the rows; the last pass turns all of them into the result."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, text):
            words, starts = word_hashes(texts, WORDS)
            hits: list[list[tuple[int, int]]] = [[] for _ in texts]
            items: list[set[str]] = [set(x) for x in part.column("items").to_pylist()]
            for doc, runs in enumerate(part.column("covered").to_pylist()):
                hits[doc] += zip(runs[::2], runs[1::2])
            for table in benchmark.value.tables:
                at, pattern = table.find(words, starts)
                docs = np.searchsorted(starts, at, side="right") - 1
                for doc, first, p in zip(docs.tolist(), (at - starts[docs]).tolist(), pattern.tolist()):
                    hits[doc].append((first, first + table.length))
                    items[doc].update(benchmark.value.names[i] for i in table.items(p))
            covered = []
            for runs in hits:
                joined: list[int] = []
                for a, b in sorted(runs):
                    if joined and a <= joined[-1]:
                        joined[-1] = max(b, joined[-1])
                    else:
                        joined += (a, b)
                covered.append(joined)
            if not last:
                yield pa.RecordBatch.from_arrays([part.column(key), part.column(text), pa.array(covered, pa.list_(pa.int64())), pa.array(map(sorted, items), pa.list_(pa.string()))],
                                                 names=[key, text, "covered", "items"])
                continue
            n_hit = [sum(x[1::2]) - sum(x[::2]) for x in covered]
            yield pa.RecordBatch.from_arrays([
                part.column(key), pa.array(np.diff(starts)), pa.array(n_hit, pa.int64()), pa.array(map(len, items), pa.int64()),
                pa.array([hashlib.sha256(",".join(sorted(x)).encode()).hexdigest() for x in items], pa.string()),
                pa.array([n > 0 for n in n_hit], pa.bool_())], names=[key, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])
    return run


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", pass_chars: int = PASS_CHARS) -> DataFrame:
    """How much of each document occurs in the benchmark.

    One row per input row: the key, ``n_words``, ``n_hit`` (words inside an
    occurrence of a window), ``n_items`` and ``items_sha256`` (the items whose
    windows occur, as sorted text) and ``contaminated``. Null texts have no
    words. An item without text has no windows; one without an id is named by
    the empty string, and rows that repeat an id are one item. An empty
    benchmark hits nothing, an empty table gives no rows, and other columns are
    not read.

    A benchmark larger than ``pass_chars`` is searched for in several passes, so
    what every worker holds stays bounded.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = dict(docs.dtypes)[key]
    rows = docs.select(F.col(key), F.col(text), F.lit(None).cast("array<bigint>").alias("covered"), F.lit(None).cast("array<string>").alias("items"))
    rows = rows.withColumns({"covered": F.coalesce("covered", F.array().cast("array<bigint>")), "items": F.coalesce("items", F.array().cast("array<string>"))})
    for left, part in _passes(benchmark, item, item_text, pass_chars):
        if left:
            rows = rows.mapInArrow(_pass(part, key, text, False), rows.schema).checkpoint()
    return rows.mapInArrow(_pass(part, key, text, True),
                           f"`{key}` {kind}, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", pass_chars: int = PASS_CHARS) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with all their columns.
    Only the text decides; a null or empty one stays."""
    def clean(part: Broadcast):
        def stays(texts: pa.Array) -> np.ndarray:
            words, starts = word_hashes(texts, WORDS)
            free = np.ones(len(texts), bool)
            for table in part.value.tables:
                free[np.searchsorted(starts, table.find(words, starts)[0], side="right") - 1] = False
            return free
        return stays

    for _, part in _passes(benchmark, "item_id", "text", pass_chars):
        docs = keep_rows(docs, clean(part), text)
    return docs


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark table."""
    return contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
