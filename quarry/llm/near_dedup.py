"""Near-duplicate documents by circulant MinHash.

A document's set holds its distinct five-word shingles. Two permutations give
the whole signature: the first scatters the shingles once, the second is
shifted by one place for each further coordinate. Bands of coordinates name
buckets, and documents that share a bucket are candidates. Candidates are
confirmed on their full sets.

Documents with equal sets go on as one. In every bucket each member is first
compared with the smallest, which settles most groups with one comparison per
member. Buckets whose members still lie in several components are then compared
in full, in blocks of bounded size, by documents and by shingles. A block reports
which components it joins, never its pairs.

With 24 bands of 5 coordinates, two documents with a similarity of 0.85 share no
bucket in fewer than one case in a million; at 0.80 it is 7 in 100,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.texts import byte_map, load, mixed, rolled, slices, word_hashes
from quarry.session import ensure_checkpoint_dir

WIDTH = 5
#: The similarity from which two documents are linked, unless a caller names another.
PERCENT = 85
BANDS, ROWS = 24, 5
BLOCK_SHINGLES = 1_000_000
BLOCK_MEMBERS = 2_000
WORDS = byte_map([0x20, *range(0x09, 0x0E)])


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles. A text of fewer than
    five words has its whole sequence as the only one; one without words, none."""
    hashes, starts = word_hashes(texts, WORDS)
    counts = np.diff(starts)
    first, text = [], []
    full = np.flatnonzero(counts >= WIDTH)
    sizes = counts[full] - WIDTH + 1
    places = np.repeat(starts[full] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    first.append(rolled(hashes, places, WIDTH))
    text.append(np.repeat(full, sizes))
    for width in range(1, WIDTH):
        short = np.flatnonzero(counts == width)
        first.append(rolled(hashes, starts[short], width))
        text.append(short)
    order = np.argsort(np.concatenate(text), kind="stable")
    shingles, text = np.concatenate(first)[order], np.concatenate(text)[order]
    return [np.unique(x) for x in np.split(shingles, np.searchsorted(text, np.arange(1, len(counts))))]


def scattered(x: np.ndarray) -> np.ndarray:
    """The second permutation: a bijection of 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The bucket of every non-empty set in each band."""
    keys = np.empty((len(sets), BANDS), np.int64)
    ends = np.cumsum([len(s) for s in sets])
    start = 0
    while start < len(sets):  # as many sets at a time as stay in the processor's cache
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + 30_000, side="right")))
        places = mixed(np.concatenate(sets[start:stop])).astype(np.uint32)
        begins = np.append(0, ends[start:stop - 1] - done)
        signature = np.empty((BANDS * ROWS, stop - start), np.uint64)
        for shift in range(BANDS * ROWS):
            signature[shift] = np.minimum.reduceat(scattered(places - np.uint32(shift)), begins)
        for band in range(BANDS):
            key = np.full(stop - start, band, np.uint64)
            for row in signature[band * ROWS:(band + 1) * ROWS]:
                key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + row)
            keys[start:stop, band] = key.view(np.int64)
        start = stop
    return keys


def _nodes(sets: list[np.ndarray]) -> pa.Array:
    """A 64-bit name for every set, the same for equal sets."""
    return pa.array(np.frombuffer(b"".join(hashlib.blake2b(s.tobytes(), digest_size=8).digest() for s in sets), np.int64))


def _sketches(key: str, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, text):
            sets = shingle_sets(texts)
            sizes = np.array([len(s) for s in sets], np.int64)
            bands = np.zeros((len(sets), BANDS), np.int64)
            filled = np.flatnonzero(sizes)
            if len(filled):
                bands[filled] = band_keys([sets[i] for i in filled])
            yield pa.RecordBatch.from_arrays([
                part.column(key), part.column("_source"), pa.array(sizes), _nodes(sets),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel())),
            ], names=[key, "_source", "n_shingles", "node", "bands"])
    return run


def _sets(text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches, text):
            sets = shingle_sets(texts)
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                _nodes(sets), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                names=["node", "shingles"])
    return run


def joined_components(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs of components that a block joins, at most one for each document."""
    sets = group["shingles"].to_list()
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.cumsum(times > 1)[column[shared]] - 1
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, (8 << 20) // len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    linked = np.empty(common.shape, bool)
    for low in range(0, len(sets), 256):
        part = common[low:low + 256].astype(np.float64)
        linked[low:low + 256] = 100 * part >= percent * (sizes[low:low + 256, None] + sizes - part)
    first, new = np.arange(len(sets)), np.ones(len(sets), bool)
    for start in range(len(sets)):
        reached = np.array([start] if new[start] else [], np.int64)
        while len(reached):
            first[reached], new[reached] = start, False
            reached = np.flatnonzero(linked[reached].any(0) & new)
    component = group["component"].to_numpy()
    links = pd.DataFrame({"a": component[first], "b": component})
    return links[links.a != links.b].drop_duplicates()


def block_count(shingles: Column, members: Column) -> Column:
    """Into how many parts a bucket is cut. Any two parts meet in one task, which
    holds their shingles and a matrix of their documents."""
    return F.ceil(F.greatest(shingles / BLOCK_SHINGLES, members / BLOCK_MEMBERS)).cast("int")


def _linked(shingles_a: Column, shingles_b: Column, percent: int) -> Column:
    common = F.size(F.array_intersect(shingles_a, shingles_b))
    return 100 * common >= percent * (F.size(shingles_a) + F.size(shingles_b) - common)


def _grouped(docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """The result of near_duplicates with ``_source``, a hash of each row's text."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(key, text, F.xxhash64(text).alias("_source"))
    kind = dict(docs.dtypes)[key]
    sketches = docs.mapInArrow(_sketches(key, text), f"`{key}` {kind}, _source bigint, n_shingles bigint, node bigint, bands array<bigint>").checkpoint()
    row = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.col("_source").alias("source"))
    sets = (sketches.where("n_shingles > 0").groupBy("node")
            .agg(F.min(row).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    entries = sets.select("node", "n_shingles", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("node").alias("center"), F.count(F.lit(1)).alias("members")).where("members > 1")
    members = entries.join(buckets, "band").checkpoint()

    involved = (sets.join(members.select("node").distinct(), "node", "left_semi")
                .select(F.col("first.key").alias("_key"), F.col("first.source").alias("_text")))
    chosen = docs.join(involved, docs[key].eqNullSafe(F.col("_key")) & (docs["_source"] == F.col("_text")), "left_semi")
    if not sketches.groupBy(key, "_source").count().where("count > 1").isEmpty():
        chosen = chosen.dropDuplicates([key, "_source"])
    shingles = chosen.mapInArrow(_sets(text), "node bigint, shingles array<bigint>").checkpoint()
    of_center = shingles.select(F.col("node").alias("center"), F.col("shingles").alias("others"))
    stars = (members.where("node > center").select("center", "node").distinct()
             .join(shingles, "node").join(of_center, "center")
             .where(_linked(F.col("shingles"), F.col("others"), percent)).select("center", "node"))
    first = connected_components(stars, "center", "node").checkpoint()

    placed = members.join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
    unsettled = (placed.groupBy("band")
                 .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("same"), F.sum("n_shingles").alias("total"),
                      F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("n > 2 AND low < high")
                 .groupBy("n", "same", "total").agg(F.min("band").alias("band"))
                 .select("band", block_count(F.col("total"), F.col("n")).alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    blocks = (placed.select("band", "node", "component").join(unsettled, "band").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "component")
              .join(shingles, "node"))
    more = blocks.groupBy("band", "i", "j").applyInPandas(lambda group: joined_components(group, percent), "a bigint, b bigint")
    second = connected_components(more, "a", "b").select(F.col("node").alias("component"), F.col("component").alias("merged"))
    final = (first.join(second, "component", "left")
             .select("node", F.coalesce("merged", "component").alias("component")))
    final = final.union(second.join(first.select(F.col("node").alias("component")), "component", "left_anti"))

    named = sets.select("node", "first").join(final, "node", "left").withColumn("component", F.coalesce("component", "node"))
    stays = named.groupBy("component").agg(F.min("first").alias("stays"))
    named = named.join(stays, "component").select("node", "stays")
    alone = F.col("n_shingles") == 0
    return (sketches.select(key, "_source", "n_shingles", "node").join(named, "node", "left")
            .select(key, "_source", "n_shingles", F.when(alone, F.col(key)).otherwise(F.col("stays.key")).alias("component_id"),
                    (alone | F.col(key).eqNullSafe(F.col("stays.key")) & (F.col("_source") == F.col("stays.source"))).alias("kept")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Groups documents whose shingle sets are linked, directly or through others.
    Two sets are linked if they share ``percent`` of their union or more.

    One row per input row: the key, ``n_shingles``, ``component_id`` (the
    smallest key reachable) and ``kept`` (the row with that key). A null or
    empty text has no shingles and stands alone. Null keys come after all
    others, so a group has a null ``component_id`` only if all its keys are
    null. Rows that repeat a key are placed each by its own text, and one text
    of a group is kept; rows that repeat a key together with its text share
    their decision. An empty table gives no rows. Other columns of ``docs`` are
    not read.
    """
    return _grouped(docs, key, text, percent).drop("_source")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that stay, one document of each group, with all their columns."""
    gone = _grouped(docs, key, text, percent).where(~F.col("kept")).select(F.col(key).alias("_gone"), F.col("_source").alias("_text")).distinct()
    return docs.join(gone, docs[key].eqNullSafe(gone["_gone"]) & (F.xxhash64(docs[text]) == gone["_text"]), "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(load(spark, data_dir, "documents"), percent=85)
