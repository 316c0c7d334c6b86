"""Byte-level BPE encoding and decoding.

A piece of text is encoded from its longest matching tokens instead of by
repeated merges. A token sequence is the result of the merges exactly when
every two neighbours are: merging their joined bytes gives the two tokens
back. So the encoder walks through a piece, takes the longest token that
agrees with the one before it, and steps back where none does. Which tokens
agree is remembered, and a position from which no way led on is not tried
again, so the work grows with the length of the piece.

The automaton reads text, so bytes are mapped to the Latin-1 characters of the
same value.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.llm.texts import load, slices

#: Splits a text into the pieces that are encoded separately. White space is
#: spelled out: the characters with Unicode's White_Space property.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+"
         rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
REMEMBERED = 400_000
NEVER = 1 << 62
PACK = [struct.Struct(f"<{n}I").pack for n in range(32)]


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The rank of every token; a line of the file holds a token in Base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class Memory(dict):
    """Remembers what ``make`` gives for a key; starts anew when it is full."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        made = self.make(key)
        if len(key) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = made
        return made


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Codec:
    """Encodes texts to token ids and back, by a file of token ranks."""

    def __init__(self, rank_file: bytes):
        self.ranks = read_ranks(rank_file)
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token.decode("latin-1"), (len(token), self.ranks[token]))
        self.automaton.make_automaton()
        ordered = sorted(self.ranks.items(), key=lambda item: item[1])
        self.lengths = np.zeros(ordered[-1][1] + 1, np.int64)
        self.lengths[[rank for _, rank in ordered]] = [len(token) for token, _ in ordered]
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(token for token, _ in ordered), np.uint8)
        self.tokens = {rank: token for token, rank in ordered}
        self.sizes = {rank: len(token) for token, rank in ordered}
        self.shorter = {rank: next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)
                        for token, rank in ordered}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.piece = Memory(self.encode_piece)
        self.first_word = Memory(lambda word: b"".join(map(self.encode_piece, self.split.findall(word))))
        self.word = Memory(self.encode_word)
        self.split = regex.compile(SPLIT)
        self.wide_gap = re.compile(r"\s |\s(?<= )\s")

    def merged(self, data: bytes) -> list[bytes]:
        """The tokens of a few bytes, by merging the pair of lowest rank, leftmost first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        rank = self.ranks.get
        ranks = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < NEVER:
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], NEVER)
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
        return parts

    def agree(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives the two tokens back."""
        if len(self.pairs) >= 4 * REMEMBERED:
            self.pairs.clear()
        pair = [self.tokens[left], self.tokens[right]]
        self.pairs[left, right] = known = self.merged(pair[0] + pair[1]) == pair
        return known

    def encode_piece(self, piece: str) -> bytes:
        """The token ids of one piece, as little-endian unsigned 32-bit integers."""
        data = piece.encode()
        if data in self.ranks:
            return PACK[1](self.ranks[data])
        sizes, shorter, pairs = self.sizes, self.shorter, self.pairs
        end = len(data)
        longest = [None] * end
        for last, (length, token) in self.automaton.iter(data.decode("latin-1")):  # of one start, the longest comes last
            longest[last - length + 1] = token
        found: list[int] = []
        dead: set[int] = set()
        at, before, token = 0, None, longest[0]
        while at < end:
            while token is not None:
                if before is None or pairs.get((before, token)) or (before, token) not in pairs and self.agree(before, token):
                    if not dead or at + sizes[token] not in dead:
                        break
                token = shorter[token]
            if token is not None:
                found.append(token)
                at, before = at + sizes[token], token
                token = longest[at] if at < end else None
            elif found:  # no token leads on from here: shorten the one before
                dead.add(at)
                last = found.pop()
                at, before, token = at - sizes[last], found[-1] if found else None, shorter[last]
            else:
                raise ValueError("the vocabulary lacks single bytes")
        return PACK[len(found)](*found) if len(found) < len(PACK) else np.array(found, "<u4").tobytes()

    def encode_word(self, word: str) -> bytes:
        """The token ids of a word and the space before it."""
        if word.isalpha():
            return self.encode_piece(" " + word)
        return b"".join(map(self.piece.__getitem__, self.split.findall(" " + word)))

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a whole text, as little-endian unsigned 32-bit integers.

        No piece reaches over a space that follows other text, so words are
        looked up whole; texts with wider gaps are split piece by piece.
        """
        if self.wide_gap.search(text):
            packed = map(self.piece.__getitem__, self.split.findall(text))
        else:
            first, *words = text.split(" ")
            packed = (self.first_word[first], *map(self.word.__getitem__, words))
        return np.frombuffer(b"".join(packed), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        shift = self.begins[ids] - (np.cumsum(lengths) - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    """One codec per worker process and vocabulary."""
    return Codec(rank_file)


def _over(docs: DataFrame, rank_path: str, text: str, added: str, row: Callable[[Codec, str], tuple]) -> DataFrame:
    """``docs`` without its text and with the columns that ``row`` makes of each text."""
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # the size of one vocabulary
    fields = StructType.fromDDL(added).names
    kept = docs.drop(*fields)
    others = [c for c in kept.columns if c != text]
    schema = StructType([*kept.drop(text).schema, *StructType.fromDDL(added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks.value)
        for part, texts in slices(batches, text):
            made = zip(*(row(own, x.as_py()) for x in texts))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), *map(pa.array, made)], names=[*others, *fields])

    return kept.mapInArrow(run, schema)


def encode_documents(docs: DataFrame, rank_path: str, text: str = "text") -> DataFrame:
    """Each row with its text replaced by ``ids`` (array of token ids) and
    ``n_tokens``. A null text is empty and has no ids; columns of those two
    names are replaced."""
    return _over(docs, rank_path, text, "ids array<int>,n_tokens bigint",
                 lambda own, x: ((ids := own.encode(x)).astype(np.int32), len(ids)))


def round_trips(docs: DataFrame, rank_path: str, text: str = "text") -> DataFrame:
    """Each row with its text encoded and decoded again: ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256``. A null text is empty; columns of those names are replaced."""
    def row(own: Codec, x: str) -> tuple:
        ids = own.encode(x)
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()

    return _over(docs, rank_path, text, "n_tokens bigint,ids_sha256 string,decoded_sha256 string", row)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    return round_trips(load(spark, data_dir, "documents").select("doc_id", "text"), vocabulary_path(tokenizer_dir))
