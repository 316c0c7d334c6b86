"""Token counts of whole texts, however long.

A long text is encoded in chunks that overlap. The left chunk is right up to
shortly before its end; the right one starts at an arbitrary character and is
right from the first place on where both begin a new word of the tokenizer's own
splitting, because that splitting never looks back. There the two are spliced. If
an overlap has no such place, the rest of the text is done again with chunks and
overlaps of twice the size, in the end as one piece.

Other texts are cut before single spaces, which begin a new word as well, and each
distinct piece is encoded once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from quarry.llm.texts import load, slices

#: Characters of a chunk and of the overlap with the next one.
CHUNK, OVERLAP = 1 << 15, 1 << 10
#: Characters that the splitting looks ahead, besides the length of an added token.
AHEAD = 4
REMEMBERED = 500_000
TOKEN_LIMIT = 1_024
WIDE_GAP = re.compile(r"\s |\s(?<= )\s")


class TokenCounter:
    """Counts tokens as the tokenizer of a ``tokenizers`` JSON file makes them."""

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        parts = json.loads(definition)
        added = parts.get("added_tokens") or []
        self.ahead = AHEAD + max((len(x["content"]) for x in added), default=0)
        splitting = parts.get("pre_tokenizer") or {}
        self.splits_at_spaces = (
            not parts.get("normalizer") and splitting.get("type") == "ByteLevel" and splitting.get("use_regex", True)
            and not splitting.get("add_prefix_space") and not any(" " in x["content"] or x["lstrip"] or x["rstrip"] for x in added))
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        """The number of tokens of a whole text."""
        if len(text) > self.chunk + self.overlap:
            return self.spliced(text, self.chunk, self.overlap)
        if not self.splits_at_spaces or WIDE_GAP.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        first, *words = text.split(" ")
        pieces = [first, *(" " + word for word in words)]
        known = self.known
        if new := [piece for piece in dict.fromkeys(pieces) if piece not in known]:
            if len(known) > REMEMBERED:
                known.clear()
                new = list(dict.fromkeys(pieces))
            known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return sum(map(known.__getitem__, pieces))

    def word_starts(self, chunk: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Where words begin in a chunk, how many tokens lie before each, and the number of all tokens."""
        encoded = self.tokenizer.encode(chunk, add_special_tokens=False)
        if not len(encoded):
            return np.empty(0, np.int64), np.empty(0, np.int64), 0
        spans = np.array(encoded.offsets, np.int64)
        words = np.array([-1 if x is None else x for x in encoded.word_ids])
        new = 1 + np.flatnonzero((words[1:] != words[:-1]) & (spans[1:, 0] == spans[:-1, 1]))
        return np.append(0, spans[new, 0]), np.append(0, new), len(encoded)

    def spliced(self, text: str, chunk: int, overlap: int) -> int:
        """The number of tokens of a long text, from overlapping chunks."""
        total, begun, before = 0, 0, 0  # tokens so far; the last splice, and the tokens before it in its chunk
        last = 0
        chunks = ((at, *self.word_starts(text[at:at + chunk + overlap])) for at in range(0, len(text), chunk))
        for (left, starts, counts, _), (right, next_starts, next_counts, last) in pairwise(chunks):
            stable = starts[starts + left < min(right + overlap, len(text)) - self.ahead] + left
            common, i, j = np.intersect1d(stable, next_starts + right, assume_unique=True, return_indices=True)
            if not len(common):
                rest = text[begun:]
                return total + (self.spliced(rest, 2 * chunk, 2 * overlap) if len(rest) > 2 * (chunk + overlap)
                                else len(self.tokenizer.encode(rest, add_special_tokens=False)))
            total += int(counts[i[0]]) - before
            begun, before = int(common[0]), int(next_counts[j[0]])
        return total + last - before


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    """One counter per worker process and tokenizer."""
    return TokenCounter(definition)


def token_counts(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """The key of every row with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Tokens that would mark the beginning or end are not counted; the strings of
    special tokens inside a text are, as one token each. A null text is empty
    and has no tokens, rows that repeat a key are counted one by one, an empty
    table gives no rows, and other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # the size of one vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(definition.value)
        for part, texts in slices(batches, "text"):
            n_tokens = np.array([own.count(x) for x in texts.to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.compute.binary_length(texts).cast(pa.int64()), pa.array(n_tokens), pa.array(n_tokens > limit)],
                names=[key, "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        run, f"`{key}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The token count of every document, and whether it is over the limit of a model's context."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(load(spark, data_dir, "documents"), path)
