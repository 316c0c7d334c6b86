"""A bag-of-word-vectors text classifier: learned word vectors, averaged
per document, feed a logistic model. Word order is ignored.

Each word's vector has one supervised coordinate, its smoothed log-count
ratio between the positive and negative training documents (one Spark
aggregation), and ``dim - 1`` distributional coordinates learned by MLlib's
Word2Vec. Word vectors form a vocabulary-sized table. If it is small, every
row averages the vectors of its own words and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.text_features import known_places

BROADCAST_WORDS = 200_000
"""Word-vector tables are sent to all tasks up to this many words."""


@dataclass
class BagOfVectorsModel:
    word_vectors: DataFrame
    classifier: LogisticRegressionModel
    dim: int


def word_vectors(train: DataFrame, tokens: str, label: str, dim: int = 32, seed: int = 1) -> DataFrame:
    """(word, vec array<double>) for every training word."""
    occ = train.select(F.col(label).cast("int").alias("_y"), F.explode(tokens).alias("word"))
    counts = occ.groupBy("word").agg(F.count_if(F.col("_y") == 1).alias("pos"),
                                     F.count_if(F.col("_y") == 0).alias("neg"))
    totals = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.count(F.lit(1)).alias("v")).first()
    p_tot = (totals["p"] or 0) + totals["v"]
    n_tot = (totals["n"] or 0) + totals["v"]
    ratio = F.log((F.col("pos") + 1.0) / p_tot) - F.log((F.col("neg") + 1.0) / n_tot)
    supervised = counts.select("word", ratio.alias("ratio"))
    # Partitions, and the words in each, grow with the square root of the text.
    parts = math.ceil(math.sqrt(((totals["p"] or 0) + (totals["n"] or 0) + 1) / 50_000))
    w2v = Word2Vec(vectorSize=dim - 1, minCount=1, windowSize=5, maxIter=1, seed=seed, numPartitions=parts,
                   inputCol=tokens, outputCol="_unused").fit(train.select(tokens))
    dist = w2v.getVectors().select("word", vector_to_array("vector").alias("w2v"))
    return supervised.join(dist, on="word", how="left").select(
        "word", F.concat(F.array("ratio"),
                         F.coalesce("w2v", F.array_repeat(F.lit(0.0), dim - 1))).alias("vec"))


def document_vectors(df: DataFrame, id_col: str, tokens: str, vectors: DataFrame, dim: int) -> DataFrame:
    """Mean word vector of each document's known words (zeros if none). Up to
    BROADCAST_WORDS vectors are looked up inside the rows, more are joined."""
    if vectors.limit(BROADCAST_WORDS + 1).count() <= BROADCAST_WORDS:
        return df.withColumn("docvec", array_to_vector(_means_in_rows(tokens, vectors, dim)))
    table = vectors.select("word", array_to_vector("vec").alias("wv"))
    occ = df.select(id_col, F.explode(tokens).alias("word")).join(table, on="word")
    means = occ.groupBy(id_col).agg(Summarizer.mean(F.col("wv")).alias("_m"))
    zeros = F.array_repeat(F.lit(0.0), dim)
    return (df.join(means, on=id_col, how="left")
              .withColumn("docvec", array_to_vector(F.when(F.col("_m").isNotNull(), vector_to_array("_m")).otherwise(zeros))).drop("_m"))


def _means_in_rows(tokens: str, vectors: DataFrame, dim: int) -> Column:
    rows = vectors.select("word", "vec").toArrow()
    table = vectors.sparkSession.sparkContext.broadcast((
        rows["word"].to_pylist(), np.array(rows["vec"].to_pylist(), np.float64).reshape(-1, dim)))

    @F.arrow_udf("array<double>")
    def mean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, values = pa.array(table.value[0], pa.string()), table.value[1]
        for lists in batches:
            places, starts = known_places(lists, known)
            counts = np.diff(starts)
            sums = np.zeros((len(lists), dim))
            if len(places):
                sums[counts > 0] = np.add.reduceat(values[places], starts[:-1][counts > 0])
            means = sums / np.maximum(counts, 1)[:, None]
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(lists) + 1) * dim, pa.int32()), pa.array(means.ravel()))

    return mean(F.col(tokens))


def fit(train: DataFrame, id_col: str, tokens: str, label: str, dim: int = 32, seed: int = 1) -> BagOfVectorsModel:
    vecs = word_vectors(train, tokens, label, dim, seed).cache()
    docs = document_vectors(train, id_col, tokens, vecs, dim)
    lr = LogisticRegression(featuresCol="docvec", labelCol="_y", maxIter=100, regParam=1e-4)
    model = lr.fit(docs.withColumn("_y", F.col(label).cast("double")))
    return BagOfVectorsModel(vecs, model, dim)


def predict_proba(model: BagOfVectorsModel, df: DataFrame, id_col: str, tokens: str) -> DataFrame:
    """Adds ``prob``, the probability of class 1."""
    docs = document_vectors(df, id_col, tokens, model.word_vectors, model.dim)
    scored = model.classifier.transform(docs)
    return scored.withColumn("prob", vector_to_array("probability")[1]).drop(
        "docvec", "rawPrediction", "probability", "prediction")
