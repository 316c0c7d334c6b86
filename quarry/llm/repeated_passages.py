"""Passages that repeat across documents, removed by suffix arrays.

A byte goes if a string of ``WIDTH`` bytes that covers it also starts in a
document with a smaller id. Strings are judged on the input as it is.

All copies of a string have to meet in one place, wherever they lie. Of the
``ANCHOR``-byte strings inside it, the one with the smallest hash is its anchor,
the same one in every copy. Consecutive strings with one anchor travel together
as a *context*, to the bucket that the anchor's hash names:

1. Documents are grouped into slices of bounded size by a hash of their id. A
   slice sends each distinct context once, with the smallest document that has
   it, so a passage in a third of all documents costs one context a slice.
2. A bucket keeps each distinct context once. Two contexts can only share a
   string if they also share the bytes on one side of their anchors. Those that
   do go into suffix arrays, where neighbours with a common prefix of ``WIDTH``
   bytes hold the same string. Every slice is told, a bit for each string, which
   ones start in a smaller document.
3. The slice marks the bytes that such strings cover.

Contexts within a slice are told apart by a 64-bit hash.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.suffix_array import common_prefixes, suffix_array
from quarry.llm.texts import load, mixed, utf8

WIDTH = 50
ANCHOR = 12
SIDE = ANCHOR + (WIDTH - ANCHOR + 1) // 2
"""Any WIDTH bytes around an anchor hold the SIDE bytes that end or start with it."""
SLICE_BYTES = 8 << 20
PIECE = 1 << 20
ARRAY_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max
RADIX = 0xD6E8FEB86659FD93
PLACE_BITS = np.uint64((1 << 24) - 1)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of RADIX and of its inverse, modulo 2^64."""
    size = PIECE + WIDTH
    return tuple(np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(size, base, np.uint64))))
                 for base in (RADIX, pow(RADIX, -1, 1 << 64)))


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """All contexts of the texts in ``data``: where the first string starts, how many
    strings there are, where the anchor starts, the anchor's hash and the context's."""
    inside = np.ones(len(data), bool)
    for back in range(1, WIDTH):
        inside[np.maximum(offsets[1:] - back, offsets[:-1])[np.diff(offsets) > 0]] = False
    found = []
    for first in range(0, len(data) - WIDTH + 1, PIECE):
        part = data[first:first + PIECE + WIDTH - 1]
        grams = part.astype(np.uint64)
        for width in (1, 2, 4):
            grams = grams[:-width] | (grams[width:] << np.uint64(8 * width))
        grams = mixed(mixed(grams[:8 - ANCHOR]) + grams[ANCHOR - 8:])
        least = (grams & ~PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        for width in (1, 2, 4, 8, 16):
            least = np.minimum(least[:-width], least[width:])
        rest = WIDTH - ANCHOR + 1 - 32
        least = np.minimum(least[:-rest], least[rest:])
        places = (least & PLACE_BITS).astype(np.int64)
        valid = inside[first:first + len(places)]
        edge = np.ones(len(places) + 1, bool)
        edge[1:-1] = (places[1:] != places[:-1]) | (valid[1:] != valid[:-1])
        edges = np.flatnonzero(edge)
        starts, sizes = edges[:-1], np.diff(edges)
        starts, sizes = starts[valid[starts]], sizes[valid[starts]]
        powers, inverses = _powers()
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(part.astype(np.uint64) + np.uint64(1)) * powers[:len(part)])))
        hashes = mixed((sums[starts + sizes + WIDTH - 1] - sums[starts]) * inverses[starts] + sizes.astype(np.uint64))
        anchors = places[starts]
        found.append((starts + first, sizes, anchors + first, grams[anchors], hashes))
    if not found:
        return (*(np.zeros(0, np.int64) for _ in range(3)), *(np.zeros(0, np.uint64) for _ in range(2)))
    return tuple(np.concatenate(column) for column in zip(*found))


class _Slice:
    """The documents of a slice in a fixed order, and their distinct contexts, by
    bucket and first appearance. Every run of a task finds the same ones."""

    def __init__(self, docs: pa.Table, buckets: int):
        docs = docs.set_column(1, "text", pc.fill_null(docs["text"], "")).sort_by([("key", "ascending"), ("text", "ascending")])
        self.keys = docs["key"].combine_chunks()
        text = docs["text"].combine_chunks()
        self.data, self.offsets = utf8(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text)
        self.ids = pc.fill_null(self.keys, NO_ID).to_numpy(zero_copy_only=False)
        self.starts, self.sizes, anchors, grams, hashes = contexts(self.data, self.offsets)
        self.doc = np.searchsorted(self.offsets, self.starts, side="right") - 1
        _, first, self.which = np.unique(hashes, return_index=True, return_inverse=True)
        bucket = (grams[first] % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((first, bucket))
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        self.which = rank[self.which]
        self.first, self.bucket = first[order], bucket[order]
        self.anchor = (anchors - self.starts)[self.first]
        self.least = self.ids[self.doc[self.first]]

    def bounds(self) -> list[tuple[int, int, int]]:
        """Each bucket with contexts, and where they lie."""
        edges = np.flatnonzero(np.diff(self.bucket, prepend=-1, append=-1))
        return [(int(self.bucket[a]), int(a), int(b)) for a, b in zip(edges[:-1], edges[1:])]


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, all first bytes before all second bytes and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.Codec("zstd", compression_level=3).compress(planes, asbytes=True)


def _unpack(blob: bytes, count: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(blob, decompressed_size=count * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).ravel()


SENT = pa.schema([("bucket", pa.int64()), ("slice", pa.int64()), ("n", pa.int64()), ("sizes", pa.binary()),
                  ("anchors", pa.binary()), ("least", pa.binary()), ("n_bytes", pa.int64()), ("data", pa.binary())])
TOLD = pa.schema([("bucket", pa.int64()), ("slice", pa.int64()), ("n", pa.int64()), ("earlier", pa.binary())])


def _send(buckets: int):
    def run(docs: pa.Table) -> pa.Table:
        part = _Slice(docs, buckets)
        number = docs["slice"][0].as_py()
        rows = []
        for bucket, a, b in part.bounds():
            first = part.first[a:b]
            sizes = part.sizes[first]
            data = part.data[_ragged(part.starts[first], sizes + WIDTH - 1)]
            rows.append((bucket, number, b - a, _pack(sizes.astype(np.uint8)), _pack(part.anchor[a:b].astype(np.uint8)),
                         _pack(np.diff(part.least[a:b], prepend=0)), len(data), _pack(data)))
        return pa.table([pa.array(column, field.type) for column, field in zip(list(zip(*rows)) or [[]] * len(SENT), SENT)], schema=SENT)
    return run


def _side_hashes(data: np.ndarray, starts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Hashes of SIDE bytes from each start; a number of its own where they are not whole."""
    total = np.arange(len(starts), dtype=np.uint64)
    total[whole] = 0
    starts = starts[whole]
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(SIDE):
        hashes = hashes * np.uint64(RADIX) + data[starts + i] + np.uint64(1)
    total[whole] = mixed(hashes)
    return total


def _repeated(values: np.ndarray) -> np.ndarray:
    _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[which] > 1


def smallest_owner(data: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each position of ``data``, the smallest owner of the WIDTH bytes that start
    there, over all positions with equal bytes. Positions owned by NO_ID start no string."""
    order = suffix_array(data)
    groups = np.flatnonzero(common_prefixes(data, order)[order] < WIDTH)
    least = np.minimum.reduceat(owners[order], groups)
    result = np.empty_like(owners)
    result[order] = np.repeat(least, np.diff(groups, append=len(order)))
    return result


def _compare(sent: pa.Table, array_bytes: int) -> pa.Table:
    """Tells every slice which strings of its contexts start in a smaller document.
    Suffix arrays span about ``array_bytes``, or one anchor's contexts if those are longer."""
    rows = sent.drop_columns(["bucket"]).to_pylist()
    sizes = np.concatenate([_unpack(r["sizes"], r["n"], np.uint8) for r in rows]).astype(np.int64)
    anchors = np.concatenate([_unpack(r["anchors"], r["n"], np.uint8) for r in rows]).astype(np.int64)
    least = np.concatenate([np.cumsum(_unpack(r["least"], r["n"], np.int64)) for r in rows])
    data = np.concatenate([_unpack(r["data"], r["n_bytes"], np.uint8) for r in rows])
    ends = np.cumsum(sizes + WIDTH - 1)
    texts = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(np.concatenate(([0], ends))), pa.py_buffer(data)])
    which = texts.dictionary_encode().indices.to_numpy()

    # Distinct contexts, numbered in order of first appearance.
    _, first = np.unique(which, return_index=True)
    owner = np.full(len(first), NO_ID)
    np.minimum.at(owner, which, least)
    size, begin = sizes[first], (ends - sizes - WIDTH + 1)[first]
    anchor = begin + anchors[first]
    stop = begin + size + WIDTH - 1
    left = anchor + ANCHOR - SIDE
    shared = _repeated(_side_hashes(data, left, left >= begin)) | _repeated(_side_hashes(data, anchor, anchor + SIDE <= stop))

    # The smallest document of each string, context after context.
    string = np.cumsum(size) - size
    smallest = np.repeat(owner, size)
    chosen = np.flatnonzero(shared)
    grams = np.zeros(len(chosen), np.uint64)
    for i in range(ANCHOR):
        grams = grams * np.uint64(RADIX) + data[anchor[chosen] + i] + np.uint64(1)
    by_anchor = np.argsort(grams, kind="stable")
    chosen, grams = chosen[by_anchor], grams[by_anchor]
    filled = np.cumsum(size[chosen] + WIDTH - 1)
    a = 0
    while a < len(chosen):
        # As many whole groups of one anchor as fit, one at least.
        b = np.searchsorted(filled, (filled[a - 1] if a else 0) + array_bytes, side="right")
        b = max(np.searchsorted(grams, grams[min(b, len(grams) - 1)]), np.searchsorted(grams, grams[a], side="right")) if b < len(chosen) else b
        part = chosen[a:b]
        lengths = size[part] + WIDTH - 1
        owners = np.full(lengths.sum(), NO_ID)
        places = _ragged(np.cumsum(lengths) - lengths, size[part])
        owners[places] = np.repeat(owner[part], size[part])
        smallest[_ragged(string[part], size[part])] = smallest_owner(data[_ragged(begin[part], lengths)], owners)[places]
        a = b

    bits = np.uint64(1) << (np.arange(len(smallest)) - np.repeat(string, size)).astype(np.uint64)
    told, done = [], 0
    for r in rows:
        mine = which[done:done + r["n"]]
        earlier = smallest[_ragged(string[mine], size[mine])] < np.repeat(least[done:done + r["n"]], size[mine])
        masks = np.bitwise_or.reduceat(np.where(earlier, bits[_ragged(string[mine], size[mine])], np.uint64(0)), np.cumsum(size[mine]) - size[mine])
        told.append(_pack(masks))
        done += r["n"]
    return pa.table([sent["bucket"], sent["slice"], sent["n"], pa.array(told, pa.binary())], schema=TOLD)


def _remove(buckets: int):
    def run(docs: pa.Table, told: pa.Table) -> pa.Table:
        part = _Slice(docs, buckets)
        masks = np.zeros(len(part.first), np.uint64)
        answers = {r["bucket"]: r for r in told.to_pylist()}
        for bucket, a, b in part.bounds():
            masks[a:b] = _unpack(answers[bucket]["earlier"], b - a, np.uint64)
        masks = masks[part.which]
        masks[part.least[part.which] < part.ids[part.doc]] = np.iinfo(np.uint64).max

        hit = masks != 0
        starts, sizes = part.starts[hit], part.sizes[hit]
        places = _ragged(starts, sizes)
        bit = (places - np.repeat(starts, sizes)).astype(np.uint64)
        places = places[(np.repeat(masks[hit], sizes) >> bit) & np.uint64(1) == 1]
        begun = np.zeros(len(part.data) + 1, np.int32)
        begun[places + 1] = 1
        begun = np.cumsum(begun, dtype=np.int32)
        gone = begun[1:] > np.concatenate((np.zeros(min(WIDTH, len(part.data)), np.int32), begun[1:-WIDTH]))

        kept = np.concatenate(([0], np.cumsum(~gone)))[part.offsets]
        first, last = gone.copy(), gone.copy()
        first[1:] &= ~gone[:-1]
        last[:-1] &= ~gone[1:]
        filled = np.diff(part.offsets) > 0
        first[part.offsets[:-1][filled]] = gone[part.offsets[:-1][filled]]
        last[part.offsets[1:][filled] - 1] = gone[part.offsets[1:][filled] - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        base = part.offsets[np.searchsorted(part.offsets, first, side="right") - 1]
        spans = pa.StructArray.from_arrays([pa.array(first - base), pa.array(last - base)], ["start", "stop"])
        bounds = np.searchsorted(first, part.offsets).astype(np.int32)
        rest = pa.Array.from_buffers(pa.binary(), len(part.ids), [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(part.data[~gone])])
        return pa.table({"key": part.keys, "n_bytes": pa.array(np.diff(part.offsets)),
                         "spans": pa.ListArray.from_arrays(bounds, spans), "kept": rest})
    return run


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                             slice_bytes: int = SLICE_BYTES, array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """One row per row of ``docs``: its key, ``n_bytes`` of its text in UTF-8, the
    removed ``spans`` (maximal runs of bytes, end exclusive) and the ``kept`` bytes.

    Keys are integers. A null text is empty. A row without a key comes after all
    others; rows with equal keys never remove each other's passages, nor does a
    text its own. Texts under 50 bytes lose nothing. Other columns are not read.
    An empty table gives no rows.
    """
    docs = docs.select(F.col(f"`{key}`").cast("bigint").alias("key"), F.col(f"`{text}`").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // slice_bytes + 1
    placed = docs.withColumn("slice", F.pmod(F.xxhash64("key"), F.lit(parts)))
    sent = placed.groupBy("slice").applyInArrow(
        _send(parts), "bucket bigint, slice bigint, n bigint, sizes binary, anchors binary, least binary, n_bytes bigint, data binary")
    told = sent.groupBy("bucket").applyInArrow(
        lambda rows: _compare(rows, array_bytes), "bucket bigint, slice bigint, n bigint, earlier binary")
    return (placed.groupBy("slice").cogroup(told.groupBy("slice"))
            .applyInArrow(_remove(parts), "key bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary")
            .withColumnRenamed("key", key))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages that smaller documents have."""
    return remove_repeated_passages(load(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
