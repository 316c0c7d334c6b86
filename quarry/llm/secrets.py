"""Secrets in texts: known forms, and random strings by token efficiency.

Known forms are assignments to secret-like names, access keys and long hex
strings. Beyond these, a run of key characters is suspicious if a tokenizer
needs many tokens for it: words and identifiers are made of long tokens, random
strings of short ones. A run is measured part by part between its separators,
so that a path of plain words does not hide the key behind it. Digests, UUIDs
and numbers are known to be harmless by their form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import read_ranks, vocabulary_path
from quarry.llm.texts import load, slices

#: (kind, pattern, group that is measured, its least length)
FORMS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
KINDS = [*(form[0] for form in FORMS), "random"]
KEY_CHARS = 20
RUN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % KEY_CHARS)
#: The parts of a run. Known forms: UUIDs, numbers, and MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hex.
PART = re.compile(r"(?<![A-Za-z0-9])(?P<known>[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9]+"
                  r"|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})(?![A-Za-z0-9])"
                  r"|[A-Za-z0-9]+", re.IGNORECASE | re.ASCII)
#: Too short to be measured: neither part of a name nor of a key by itself.
SHORT = 3
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CHARS_PER_TOKEN = 2.2
#: Splits nothing: a part is measured as a whole.
WHOLE = r"(?s).+"


@lru_cache(maxsize=2)
def tokenizer(rank_file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("runs", pat_str=WHOLE, mergeable_ranks=read_ranks(rank_file), special_tokens={})


def random_strings(text: str, encoding: tiktoken.Encoding, chars_per_token: float = CHARS_PER_TOKEN) -> Iterator[tuple[int, int]]:
    """(start, end) of every random string of KEY_CHARS or more, ordered.

    It is a stretch of parts with few characters a token, and may have short parts
    between them. Known forms and measured words end it; letters of one case are
    taken for a word if there are fewer than KEY_CHARS of them.
    """
    for run in RUN.finditer(text):
        start = end = None
        for part in PART.finditer(text, run.start(), run.end()):
            found, size = part.group(), part.end() - part.start()
            if size <= SHORT and not part["known"]:
                continue
            if (part["known"] or size < KEY_CHARS and WORD.fullmatch(found)
                    or size >= chars_per_token * len(encoding.encode_ordinary(found))):
                if start is not None and end - start >= KEY_CHARS:
                    yield start, end
                start = None
            else:
                start, end = part.start() if start is None else start, part.end()
        if start is not None and end - start >= KEY_CHARS:
            yield start, end


def secret_spans(text: str, encoding: tiktoken.Encoding, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """(start, number of the kind in KINDS, end) of every secret, in code points,
    ordered. Random strings that touch a secret of a known form are not named again."""
    known = sorted((m.start(), kind, m.end()) for kind, (_, pattern, group, least) in enumerate(FORMS)
                   for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least)
    loose, passed, reach = [], 0, 0
    for start, end in random_strings(text, encoding, chars_per_token):
        while passed < len(known) and known[passed][0] < end:
            reach = max(reach, known[passed][2])
            passed += 1
        if reach <= start:
            loose.append((start, len(FORMS), end))
    return sorted(known + loose)


def secrets(docs: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets of every row's whole text.

    One row per input row: the key and ``found``, an array of (kind, start, end)
    ordered by start; kinds are assign, access, hex and random. A null or empty
    text has none, an empty table gives no rows, other columns are not read.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # the size of one vocabulary
    kind = dict(docs.dtypes)[key]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(ranks.value)
        for part, texts in slices(batches, text):
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t.as_py(), encoding)] for t in texts]
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(found, pa.list_(span))], names=[key, "found"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, found array<struct<kind:string,start:bigint,end:bigint>>")


def document_secrets(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets(load(spark, data_dir, "documents"), vocabulary_path(tokenizer_dir))
    joined = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    return found.select(
        "doc_id", *(F.expr(f"size(filter(found, x -> x.kind = '{kind}'))").cast("bigint").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(F.expr(joined.format("filter(found, x -> x.kind != 'random')")), 256).alias("base_sha256"),
        F.expr(joined.format("found")).alias("spans"))
