"""Language identification by string kernels.

Two texts are alike as far as they have the same n-grams of one to four bytes,
each counted once (a blended-spectrum presence kernel, normalised). A few
landmark texts span the space (Nystrom), and one ridge regression per language
separates it from the rest. Because a landmark's weight applies to each of its
n-grams, the model folds into one weight per n-gram and language, and a slice of
texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import keep_rows, load, mixed, slices, utf8

UNDETERMINED = "und"
NGRAMS = (1, 2, 3, 4)
FEATURES = 1 << 15
TRAINING_ROWS = 4_000
LANDMARKS = 400
RIDGE = 1e-3
#: A text of LONG letters that scores less is in none of the languages. Pieces of that
#: length of plain English, French and German prose unlike the training texts score
#: 0.31 or more, of Finnish and Polish up to 0.25, random letters up to 0.23. Shorter
#: texts score less in every language and need less: the bound falls with the square root of the length.
LEAST_SCORE, LONG = 0.25, 300


def presence(texts: pa.Array) -> np.ndarray:
    """One row per text that marks its n-grams, in FEATURES hashed columns.

    Letters are lower-cased; everything else counts as a space, and spaces in a
    row count once.
    """
    clean = pc.replace_substring_regex(pc.utf8_lower(texts), r"\PL+", " ")
    data, offsets = utf8(pc.binary_join_element_wise("", clean, "", " "))
    marks = np.zeros((len(texts), FEATURES), np.float32)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    code = np.zeros(len(data), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        code = (code << np.uint64(8)) | data[n - 1:].astype(np.uint64) if n == 1 else (code[:-1] << np.uint64(8)) | data[n - 1:]
        if n in NGRAMS and len(code):
            inside = text[:len(code)] == text[n - 1:]
            place = (mixed(code + np.uint64(n << 40)) & np.uint64(FEATURES - 1)).astype(np.int64)
            marks[text[:len(code)][inside], place[inside]] = 1
    return marks


def _rows(texts: pa.Array, size: int = 128) -> Iterator[np.ndarray]:
    for start in range(0, len(texts), size):
        yield presence(texts.slice(start, size))


def _marks(columns: list[str], text: str):
    """The n-grams of each text, one bit for each of the FEATURES columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, text):
            found = [row.tobytes() for rows in _rows(texts) for row in np.packbits(rows.astype(bool), axis=1)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(found, pa.binary())], names=[*columns, "ngrams"])
    return run


def _normalised(packed: list[bytes]) -> np.ndarray:
    marks = np.unpackbits(np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1), axis=1).astype(np.float32)
    return marks / np.sqrt(np.maximum(marks.sum(1, keepdims=True), 1))


class Model:
    """``weights``: one column per language of ``languages``."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights

    def score(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its regression value, from 0 to 1."""
        scores = np.concatenate([rows @ self.weights / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1)) for rows in _rows(texts)])
        best = scores.argmax(1)
        return [self.languages[i] for i in best], np.clip(scores[np.arange(len(best)), best], 0, 1).astype(np.float64)


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
        training_rows: int = TRAINING_ROWS, landmarks: int = LANDMARKS) -> Model | None:
    """Learns from at most ``training_rows`` of the labelled rows, the languages
    in equal numbers as far as they go, chosen by a hash of the key. Null labels
    and texts without a letter are left out; None if nothing is left."""
    labelled = docs.where(F.col(language).isNotNull() & has_letter(F.col(text)))
    counts = {r[0]: r[1] for r in labelled.groupBy(language).count().orderBy(F.desc("count"), language).limit(training_rows).collect()}
    if not counts:
        return None
    each = max(1, training_rows // len(counts))
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, 1.5 * each / n + 20 / n))))
    drawn = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    rows = (labelled.where(drawn < share[F.col(language)]).select(F.col(key).cast("string").alias("id"), language, text)
            .mapInArrow(_marks(["id", language], text), f"id string, `{language}` string, ngrams binary")
            .orderBy(F.xxhash64("id"), "id").limit(2 * training_rows).collect())
    chosen, taken = [], dict.fromkeys(counts, 0)
    for row in rows:
        if taken[row[1]] < each:
            taken[row[1]] += 1
            chosen.append(row)
    names = sorted(counts)
    labels = np.array([names.index(row[1]) for row in chosen])
    first = np.sort(np.concatenate([np.flatnonzero(labels == i)[:max(1, landmarks // len(names))] for i in range(len(names))]))
    spans = _normalised([chosen[i][2] for i in first])
    values, vectors = np.linalg.eigh((spans @ spans.T).astype(np.float64))
    strong = values > 1e-6 * values[-1]
    project = vectors[:, strong] / np.sqrt(values[strong])
    alike = [_normalised([row[2] for row in chosen[i:i + 256]]) @ spans.T for i in range(0, len(chosen), 256)]
    mapped = np.concatenate(alike).astype(np.float64) @ project
    targets = (labels[:, None] == np.arange(len(names))).astype(np.float64)
    balance = 1 / np.bincount(labels, minlength=len(names))[labels][:, None]
    solved = np.linalg.solve(mapped.T @ (mapped * balance) + RIDGE * np.eye(mapped.shape[1]), mapped.T @ (targets * balance))
    return Model(names, (spans.T @ (project @ solved)).astype(np.float32))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def languages(docs: DataFrame, model: Model | None, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred`` and ``score``.

    A text that is null or has no letter gets ``und`` and 0, as does every text
    without a model. Only the text is looked at. An empty table gives no rows.
    """
    kept = docs.select(*keep, F.when(has_letter(F.col(text)), F.col(text)).alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES weights a language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "_text"):
            known = part.column("_text").is_valid().to_numpy(zero_copy_only=False)
            names, scores = shared.value.score(texts) if shared.value else ([""] * len(texts), np.zeros(len(texts)))
            known &= shared.value is not None
            yield pa.RecordBatch.from_arrays([
                *(part.column(c) for c in keep),
                pa.array([name if ok else UNDETERMINED for name, ok in zip(names, known)], pa.string()),
                pa.array(np.where(known, scores, 0.0))], names=[*keep, "lang_pred", "score"])

    return kept.mapInArrow(run, docs.select(*keep).schema.add("lang_pred", "string").add("score", "double"))


def held_out(key: str = "doc_id") -> Column:
    """The quarter of the keys that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_undetermined(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                      least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose language can be told, with all their columns.

    A text goes if it has no letter or scores too little in every language for
    its number of letters: ``least`` from LONG letters on, less for shorter
    texts. Without labels to learn from, every text with a letter stays. Only the
    text decides, so null and repeated keys do no harm. An empty table stays empty.
    """
    model = fit(docs.where(~held_out(key)), key, text, language)
    if model is None:
        return docs.where(has_letter(F.col(text)))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES weights a language

    def told(texts: pa.Array) -> np.ndarray:
        letters = pc.utf8_length(pc.replace_substring_regex(texts, r"\PL+", "")).to_numpy(zero_copy_only=False)
        return (letters > 0) & (shared.value.score(texts)[1] >= least * np.sqrt(np.minimum(letters / LONG, 1)))

    return keep_rows(docs, told, text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a quarter of them."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out())
    return languages(docs, fit(docs.where(~F.col("held_out"))), ["doc_id", "held_out"])
