"""Scores news articles as they arrive and compares them with verdicts that come later.

Articles and verdicts are two streams of their own. Each is written by Spark's file
sink, which lists the files of every finished batch, so a batch that is repeated after
a stop is not seen twice. They meet only when the result is read. So a verdict may
come before its article or years after it, and no state is kept for it.

The model is fitted and stored before the first article is scored; every later start
loads it.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import english_stop_words, remove_words
from quarry.operators import metrics, text_features
from quarry.plans import news
from quarry.sources.tables import SCHEMAS
from quarry.streaming.sheets import path_exists


def fit_model(labelled: DataFrame) -> PipelineModel:
    """The logistic model of the news jobs, from cleaned terms to a probability.
    ``labelled`` has ``article_id``, ``text`` and ``label`` (0 or 1)."""
    docs = with_terms(labelled).withColumn("label", F.col("label").cast("double")).cache()
    counts = text_features.term_counts(docs, "article_id", "clean_text", english_stop_words())
    n = docs.count()
    vocabulary = text_features.fit_tfidf(counts, "article_id", n, max_features=news.MAX_TERMS).collect()  # at most MAX_TERMS
    vectors = PipelineModel(text_features.tfidf_stages(vocabulary, "terms"))
    model = news.logistic_model(n).fit(vectors.transform(docs))
    docs.unpersist()
    return PipelineModel([*vectors.stages, model])


def with_terms(articles: DataFrame) -> DataFrame:
    stop = english_stop_words()
    return news.cleaned(articles, stop).withColumn("terms", remove_words(text_features.terms(F.col("clean_text")), stop))


def stored_model(labelled: DataFrame, path: str) -> PipelineModel:
    """The model stored under ``path``; fitted and stored if there is none. An
    attempt that was stopped before it was entered in the list is not used."""
    spark = labelled.sparkSession
    listed = f"{path}/models"
    names = spark.read.schema("name string").parquet(listed).orderBy("name").take(1) if path_exists(spark, listed) else []
    if not names:
        name = uuid.uuid4().hex
        fit_model(labelled).save(f"{path}/{name}")
        spark.createDataFrame([(name,)], "name string").write.mode("append").parquet(listed)
        return stored_model(labelled, path)
    return PipelineModel.load(f"{path}/{names[0].name}")


def _started(rows: DataFrame, path: str, trigger: dict) -> StreamingQuery:
    return (rows.writeStream.format("parquet").option("checkpointLocation", f"{path}_progress")
            .trigger(**trigger or {"availableNow": True}).start(path))


def start_scoring(model: PipelineModel, spark: SparkSession, source: str, out: str, files: int = 100, **trigger) -> StreamingQuery:
    """Scores every article that comes into the folder ``source``, up to ``files``
    files in a batch. Without a ``trigger`` it ends when all have been read."""
    articles = spark.readStream.schema(SCHEMAS["test_articles"]).option("maxFilesPerTrigger", files).parquet(source)
    prob = vector_to_array("probability")[1]
    scored = model.transform(with_terms(articles)).select("article_id", prob.alias("prob"), metrics.apply_threshold(prob, news.THRESHOLD).alias("pred"))
    return _started(scored, f"{out}/scores", trigger)


def start_verdicts(spark: SparkSession, source: str, out: str, files: int = 100, **trigger) -> StreamingQuery:
    """Keeps every verdict that comes into the folder ``source``."""
    verdicts = spark.readStream.schema(SCHEMAS["test_verdicts"]).option("maxFilesPerTrigger", files).parquet(source)
    return _started(verdicts, f"{out}/verdicts", trigger)


def judged_articles(spark: SparkSession, out: str) -> DataFrame:
    """One row per article scored so far, with its verdict if there is one. An
    article that was sent twice counts once; of several verdicts the highest counts."""
    def written(name: str, columns: str) -> DataFrame:
        path = f"{out}/{name}"
        return spark.read.schema(columns).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], columns)

    scores = written("scores", "article_id bigint, prob double, pred int").dropDuplicates(["article_id"])
    verdicts = written("verdicts", "article_id bigint, label int").groupBy("article_id").agg(F.max("label").alias("label"))
    return scores.join(verdicts, "article_id", "left")


def quality(judged: DataFrame) -> DataFrame:
    """How many articles have a verdict, and accuracy and F1 of class 1 over them."""
    known = judged.where("label IS NOT NULL").withColumn("all", F.lit("all"))
    return (known.groupBy("all").agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy"))
            .join(metrics.binary_f1(known, "label", "pred", by=["all"]), "all").drop("all"))
