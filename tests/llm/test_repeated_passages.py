"""Suffix arrays and the removal of repeated passages against brute force.
All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm import repeated_passages, suffix_array


@pytest.mark.parametrize("letters", [1, 2, 3, 200])
@pytest.mark.parametrize("digits_above", [3, 64])
def test_suffix_arrays_and_common_prefixes(letters, digits_above, monkeypatch):
    monkeypatch.setattr(suffix_array, "LETTERS", digits_above)
    rng = random.Random(letters)
    for size in range(70):
        text = bytes(rng.randrange(letters) for _ in range(size))
        text = (text[:7] * size)[:size] if size % 3 == 0 else text
        data = np.frombuffer(text, np.uint8)
        expected = sorted(range(size), key=lambda i: text[i:])
        order = suffix_array.suffix_array(data)
        assert order.tolist() == expected
        shared = suffix_array.common_prefixes(data, order)
        for a, b in zip(expected, expected[1:]):
            n = next((i for i, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), size - max(a, b))
            assert shared[b] == n


def brute_force(rows):
    """Removed spans and kept bytes by a table of all 50-byte strings."""
    texts = [(10**30 if i is None else i, (t or "").encode()) for i, t in rows]
    owner = {}
    for i, t in texts:
        for p in range(len(t) - 49):
            owner[t[p:p + 50]] = min(i, owner.get(t[p:p + 50], i))
    for (original, _), (i, t) in zip(rows, texts):
        gone = bytearray(len(t))
        for p in range(len(t) - 49):
            if owner[t[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        edges = [p for p in range(len(t) + 1) if (p and gone[p - 1]) != (p < len(t) and gone[p])]
        yield original, len(t), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(t, gone) if not g)


def prose(seed, n):
    return " ".join(random.Random(seed).choices(["katen", "losor", "mié", "ru9", "The", "vax,", "日本"], k=n))


@pytest.mark.parametrize("slice_bytes, array_bytes", [(8 << 20, 1 << 20), (4000, 500)])
def test_removal_matches_brute_force(spark, slice_bytes, array_bytes):
    line = prose(1, 15)
    texts = [prose(2, 300), prose(2, 300), None, "", "short", "x" * 49, "y" * 50, "y" * 50, "y" * 400, "ab" * 200, "ba" * 90,
             *(prose(s, 20) + line + prose(s + 50, 20) for s in range(10, 40)), line, line[:49], line[3:60], prose(2, 300)[100:900],
             prose(3, 4000), prose(3, 4000)[5:9000], *(prose(4, 60).replace("katen", f"k{i}", 1) for i in range(20))]
    ids = random.Random(5).sample(range(-50, 1000), len(texts))
    rows = [*zip(ids, texts), (ids[0], texts[0]), (None, line), (None, line)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, slice int, kept string")
    result = repeated_passages.remove_repeated_passages(docs, slice_bytes=slice_bytes, array_bytes=array_bytes)
    got = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in result.collect()]
    assert sorted(got, key=repr) == sorted(brute_force(rows), key=repr)


def test_empty_table_and_null_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, None)], "doc_id long, text string")
    assert [(r.n_bytes, r.spans, bytes(r.kept)) for r in repeated_passages.remove_repeated_passages(docs).collect()] == [(0, [], b"")] * 2
    assert repeated_passages.remove_repeated_passages(docs.where("false")).count() == 0
