"""Which tokens of two tokenizers stand for the same stretches of text.

Every text is encoded whole by both tokenizers. Where both end a token and both
go on with one that begins with a space, the text is cut into windows, usually of
one word. Windows repeat across texts, so the alignment of a window is remembered
by its two tuples of token ids.

Two tokens are linked if they end at the same byte. The shorter one is then a
suffix of the longer, so the pairs that can ever be linked are fewer than the bytes
of both vocabularies. This bounds the table of pair counts, which every worker gets.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import SPLIT
from quarry.llm.texts import load, slices
from quarry.session import ensure_checkpoint_dir

#: Windows that a worker remembers.
REMEMBERED = 250_000


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    Latin-1 characters stand for themselves, the others are numbered from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}


class ByteLevelCoder:
    """A byte-level BPE from a ``tokenizers`` JSON file. Special tokens are plain text."""

    def __init__(self, definition: bytes):
        model = json.loads(definition)["model"]
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): number for token, number in model["vocab"].items()
                 if all(letter in letters for letter in token)}
        merged = [model["vocab"]["".join(x.split(" ") if isinstance(x, str) else x)] for x in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids must be in the order of the merges")
        special = {x["id"] for x in json.loads(definition).get("added_tokens") or []}
        ranks = {token: number for token, number in ranks.items() if number not in special}
        self.coder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (1 + max(ranks.values()))
        for token, number in ranks.items():
            self.tokens[number] = token

    def encode(self, text: str) -> list[int]:
        return self.coder.encode_ordinary(" " + text)


class PieceCoder:
    """A ``sentencepiece`` model, which puts a space before a text itself."""

    def __init__(self, definition: bytes):
        self.coder = sentencepiece.SentencePieceProcessor(model_proto=definition)
        pieces = [self.coder.id_to_piece(i) for i in range(self.coder.get_piece_size())]
        self.tokens = [bytes([int(piece[3:5], 16)]) if self.coder.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(pieces)]

    def encode(self, text: str) -> list[int]:
        return self.coder.encode(text)


class Aligner(dict):
    """Aligns the token ids that two coders make of a text. Holds the windows that
    it has aligned: pairs of id tuples with their groups and links."""

    def __init__(self, first: ByteLevelCoder, second: PieceCoder):
        super().__init__()
        self.coders = first, second
        self.lengths = [list(map(len, x.tokens)) for x in self.coders]
        self.sizes = [np.array(x, np.int64) for x in self.lengths]
        self.pair = np.dtype(np.uint32 if np.prod([len(x) for x in self.lengths]) < 1 << 32 else np.uint64)
        self.spaced = [np.array([token[:1] == b" " for token in x.tokens]) for x in self.coders]
        self.names = [list(map(b"%d".__mod__, range(len(x)))) for x in self.lengths]

    def __missing__(self, ids: tuple[tuple[int, ...], tuple[int, ...]]) -> tuple[bytes, bytes]:
        if len(self) >= REMEMBERED:
            self.clear()
        aligned = self.window(ids)
        if len(ids[0]) + len(ids[1]) <= 64:
            self[ids] = aligned
        return aligned

    def window(self, ids: tuple[tuple[int, ...], tuple[int, ...]]) -> tuple[bytes, bytes]:
        """The groups of a window as text, and its linked pairs."""
        a, b = ids
        a_lengths, b_lengths = self.lengths
        a_names, b_names = self.names
        ends = dict(zip(accumulate([b_lengths[x] for x in b]), count(1)))
        groups, pairs, i, j, end = [], [], 0, 0, 0
        for k, token in enumerate(a, 1):
            end += a_lengths[token]
            if m := ends.get(end):
                groups.append(b",".join([a_names[x] for x in a[i:k]]) + b"|" + b",".join([b_names[x] for x in b[j:m]]))
                pairs.append(token * len(b_lengths) + b[m - 1])
                i, j = k, m
        return b";".join(groups), array(self.pair.char, pairs).tobytes()

    def align(self, text: str) -> tuple[int, int, int, str, bytes]:
        """Token counts of both, number of groups, digest of the groups, linked pairs."""
        a, b = (tuple(coder.encode(text)) for coder in self.coders) if text else ((), ())
        whole = (" " + text).encode()
        if not text or b"".join(map(self.coders[1].tokens.__getitem__, b)) != whole:  # byte-level tokens always give the text back
            return 0, 0, 0, "", b""
        begins, shared = [], np.zeros((2, len(whole)), bool)
        for side, (ids, sizes, spaced) in enumerate(zip((a, b), self.sizes, self.spaced)):
            ids = np.fromiter(ids, np.int64, len(ids))
            size = sizes[ids]
            begins.append(np.cumsum(size) - size)
            shared[side, begins[-1][spaced[ids]]] = True
        anchors = shared.all(0)
        anchors[0] = True
        i, j = (np.flatnonzero(anchors[x]).tolist() for x in begins)
        windows = [(a[start:stop], b[begin:end]) for start, stop, begin, end in zip(i, [*i[1:], len(a)], j, [*j[1:], len(b)])]
        groups, pairs = zip(*map(self.__getitem__, windows))
        linked = b"".join(pairs)
        return len(a), len(b), len(linked) // self.pair.itemsize, hashlib.sha256(b";".join(groups)).hexdigest(), linked


@lru_cache(maxsize=2)
def aligner(first: bytes, second: bytes) -> Aligner:
    """One aligner per worker process and pair of vocabularies."""
    return Aligner(ByteLevelCoder(first), PieceCoder(second))


def _pairs(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a column of packed pairs, and where each row's begin; the last entry is the end."""
    ends = np.cumsum(np.append(0, pa.compute.binary_length(column).to_numpy(zero_copy_only=False))) // kind.itemsize
    return np.frombuffer(b"".join(column.to_pylist()), kind), ends


def aligned_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers fit together in each text.

    One row per input row: the key; ``n_a`` and ``n_b``, the tokens of the
    byte-level and of the piece tokenizer; ``n_groups``, the shortest stretches
    that both cut out; ``n_links``, the pairs of tokens that end together;
    ``n_best``, the links to the token that the piece token is linked with most
    often in all texts (ties included); ``count_sum``, how often the linked pairs
    are linked in all texts, added up; and ``groups_sha256``, a digest of the ids of
    all groups. A text that is null or empty, or that a tokenizer doesn't give back
    unchanged, counts as one without tokens: zeros and an empty digest. Rows that
    repeat a key are aligned one by one, an empty table gives no rows, and other
    columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    definitions = []
    for path in (byte_level_path, piece_path):
        with open(path, "rb") as file:
            definitions.append(file.read())
    shared = context.broadcast(definitions)  # the size of two vocabularies
    own = aligner(*definitions)
    packed, n_pieces = own.pair, len(own.lengths[1])
    kind = docs.schema[key].dataType.simpleString()
    measures = ["n_a", "n_b", "n_groups", "groups_sha256", "pairs"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*shared.value)
        for part, texts in slices(batches, "text"):
            made = zip(*map(own.align, texts.to_pylist()))
            yield pa.RecordBatch.from_arrays([part.column("key"), *map(pa.array, made)], names=["key", *measures])

    found = docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        align, f"key {kind}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, pairs binary").checkpoint()

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, n = np.unique(_pairs(batch.column("pairs"), packed)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int64)), pa.array(n.astype(np.int64))], names=["pair", "n"])

    counted = (found.select("pairs").mapInArrow(count_pairs, "pair bigint, n bigint")
               .groupBy("pair").agg(F.sum("n").alias("n")).toPandas().sort_values("pair"))  # fewer than the vocabularies have bytes
    pair, n = counted["pair"].to_numpy(np.int64), counted["n"].to_numpy(np.int64)
    piece = pair % n_pieces
    highest = np.zeros(n_pieces, np.int64)
    np.maximum.at(highest, piece, n)
    counts = context.broadcast((pair.astype(packed), n, (n == highest[piece]).astype(np.int64)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = counts.value
        for batch in batches:
            links, ends = _pairs(batch.column("pairs"), packed)
            place = np.searchsorted(pair, links)
            sums = [np.diff(np.append(0, np.cumsum(x[place]))[ends]) for x in (best, n)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("key", "n_a", "n_b", "n_groups")), pa.array(np.diff(ends)), *map(pa.array, sums), batch.column("groups_sha256")],
                names=[key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return found.mapInArrow(weigh, f"`{key}` {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                   "n_best bigint, count_sum bigint, groups_sha256 string")


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer fit together in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return aligned_tokens(load(spark, data_dir, "documents"),
                          os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
