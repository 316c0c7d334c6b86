"""Film-review sentiment: tag stripping, a class-balanced split, a word
index ranked by frequency, fixed-length word-id sequences, and a classifier
on learned word vectors.

One film holds a large share of the reviews; nothing here groups by film,
and every per-review step is partitioned by review id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import review_words, strip_tags
from quarry.models import embedding, recurrent
from quarry.operators import metrics, split, text_features
from quarry.operators.ordering import shuffle_positions
from quarry.session import new_output_dir
from quarry.sources.tables import read_table

NUM_WORDS = 3800
SEQ_LEN = 380
SHUFFLE_SEED = 7
VECTOR_SIZE = 32


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def clean(df: DataFrame) -> DataFrame:
    label = F.when(F.col("sentiment") == "positive", F.lit(1)).otherwise(F.lit(0))
    return df.select("review_id", strip_tags(F.col("review")).alias("text"), label.alias("label"))


def balanced(df: DataFrame, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Per class, the first half by review id trains and the rest tests;
    ``position`` is a seeded permutation within each split. Both numberings
    run on the narrow (review_id, label) projection; the text joins back
    once at the end."""
    cleaned = clean(df)
    keys = cleaned.select("review_id", "label")
    halves = split.balanced_split(keys, "review_id", "label")
    numbered = shuffle_positions(halves, "review_id", seed, by=["split"])
    return numbered.join(cleaned.select("review_id", "text"), on="review_id").select(
        "review_id", "text", "label", "split", "position")


def vocabulary(split_df: DataFrame) -> DataFrame:
    train = split_df.where(F.col("split") == "train")
    return text_features.word_index(train, "review_id", "text", NUM_WORDS)


def review_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(reviews(spark, data_dir))


def review_balanced_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced(reviews(spark, data_dir)).select("review_id", "split", "label", "position")


def review_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary(split.balanced_split(clean(reviews(spark, data_dir)), "review_id", "label"))


def review_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    df = balanced(reviews(spark, data_dir)).cache()
    vocab = vocabulary(df).cache()
    return text_features.to_sequences(df, "review_id", "text", vocab, SEQ_LEN)


def _network_scores(spark: SparkSession, data_dir: str, network: str, states) -> DataFrame:
    layers, words = recurrent.load_network(read_table(spark, data_dir, "review_model_weights"), network)
    scores = recurrent.score(clean(reviews(spark, data_dir)), "review_id", review_words(F.col("text")), SEQ_LEN, layers, words, states)
    return scores.withColumn("pred", metrics.apply_threshold(F.col("prob"), 0.5))


def review_recurrent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every review by the supplied simple recurrent network."""
    return _network_scores(spark, data_dir, "rnn", recurrent.simple_states)


def review_lstm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every review by the supplied long short-term memory network."""
    return _network_scores(spark, data_dir, "lstm", recurrent.gated_states)


def film_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every review (written), then sums up labelled and predicted
    opinion per film."""
    path = f"{new_output_dir(spark, 'film_sentiment')}/scores"
    films = reviews(spark, data_dir).select("review_id", "film_id", (F.col("sentiment") == "positive").alias("positive"))
    review_recurrent_scores(spark, data_dir).join(films, "review_id").write.parquet(path)
    return spark.read.parquet(path).groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("positive").alias("n_positive"),
        F.count_if(F.col("pred") == 1).alias("n_predicted"), F.avg("prob").alias("mean_prob"))


def embedding_scores(train_tokens: DataFrame, test_tokens: DataFrame, tokens_col: str,
                     seed: int = 1) -> DataFrame:
    """Word vectors and a logistic model learned on training documents:
    (review_id, prob, label) for the test rows. Word order is ignored."""
    model = embedding.fit(train_tokens, "review_id", tokens_col, "label", VECTOR_SIZE, seed)
    return embedding.predict_proba(model, test_tokens, "review_id", tokens_col).select("review_id", "prob", "label")


def _known_words(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Each review's words that are in the vocabulary (under NUM_WORDS words), in text order."""
    known = [r["word"] for r in vocab.select("word").collect()]
    return df.select("review_id", "split", "label",
                     F.filter(review_words(F.col("text")), lambda word: word.isin(known)).alias("tokens"))


def review_embedding_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    df = balanced(reviews(spark, data_dir)).cache()
    vocab = vocabulary(df).cache()
    tokens = _known_words(df, vocab).cache()
    scores = embedding_scores(tokens.where(F.col("split") == "train"), tokens.where(F.col("split") == "test"),
                              "tokens")
    return scores.select("review_id", "prob", metrics.apply_threshold(F.col("prob"), 0.5).alias("pred"))


def review_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, vocabulary (written), length-380 id sequences, then word
    vectors over the ids and a logistic model; accuracy and log loss of the
    test scores are written with them."""
    df = balanced(reviews(spark, data_dir)).cache()
    out = new_output_dir(spark, "review_sentiment")
    vocabulary(df).write.mode("overwrite").parquet(f"{out}/vocabulary")
    vocab = spark.read.parquet(f"{out}/vocabulary")
    seqs = text_features.to_sequences(df, "review_id", "text", vocab, SEQ_LEN)
    ids = F.transform(F.filter("seq", lambda x: x > 0), lambda x: x.cast("string"))
    tokens = seqs.select("review_id", ids.alias("ids")).join(df.select("review_id", "split", "label"), "review_id")
    tokens = tokens.cache()
    scores = embedding_scores(tokens.where(F.col("split") == "train"), tokens.where(F.col("split") == "test"),
                              "ids")
    scored = scores.select("review_id", "prob", metrics.apply_threshold(F.col("prob"), 0.5).alias("pred"), "label")
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    report = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("label") == F.col("pred")).cast("double")).alias("accuracy"),
        F.avg(metrics.log_loss_terms(F.col("label"), F.col("prob"))).alias("log_loss"))
    report.write.mode("overwrite").parquet(f"{out}/report")
    return scored


CLEAN_SQL = """SELECT review_id, regexp_replace(review, '<[^>]*>', ' ', 'g') AS text,
  CASE WHEN sentiment = 'positive' THEN 1 ELSE 0 END AS label FROM reviews"""

_SPLIT_CTE = """
cleaned AS (
  SELECT review_id, regexp_replace(review, '<[^>]*>', ' ', 'g') AS text,
         CASE WHEN sentiment = 'positive' THEN 1 ELSE 0 END AS label FROM reviews
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY review_id) - 1 AS idx,
         count(*) OVER (PARTITION BY label) AS m FROM cleaned
),
halves AS (SELECT *, CASE WHEN idx < m // 2 THEN 'train' ELSE 'test' END AS split FROM ranked)"""

WORD_INDEX_SQL = f"""WITH {_SPLIT_CTE},
words AS (
  SELECT review_id, generate_subscripts(w, 1) AS pos, unnest(w) AS word
  FROM (SELECT review_id, list_filter(regexp_split_to_array(lower(text), '[\\s!"#$%&()*+,\\-./:;<=>?@\\[\\\\\\]^_`{{|}}~]+'),
                                      lambda t: t <> '') AS w
        FROM halves WHERE split = 'train')
),
stats AS (SELECT word, count(*) AS n, min((review_id, pos)) AS first FROM words GROUP BY word)
SELECT word, CAST(row_number() OVER (ORDER BY n DESC, first) AS INTEGER) AS id, n
FROM stats ORDER BY n DESC, first LIMIT 3799"""

SEQUENCES_SQL = f"""WITH {_SPLIT_CTE},
tokens AS (
  SELECT review_id, split, list_filter(regexp_split_to_array(lower(text), '[\\s!"#$%&()*+,\\-./:;<=>?@\\[\\\\\\]^_`{{|}}~]+'),
                                       lambda t: t <> '') AS w
  FROM halves
),
words AS (SELECT review_id, split, generate_subscripts(w, 1) AS pos, unnest(w) AS word FROM tokens),
stats AS (SELECT word, count(*) AS n, min((review_id, pos)) AS first FROM words WHERE split = 'train' GROUP BY word),
vocab AS (
  SELECT word, CAST(row_number() OVER (ORDER BY n DESC, first) AS INTEGER) AS id
  FROM stats ORDER BY n DESC, first LIMIT 3799
),
ids AS (
  SELECT review_id, list(id ORDER BY pos) AS ids FROM words JOIN vocab USING (word) GROUP BY review_id
)
SELECT c.review_id,
  list_reverse(list_resize(list_reverse(coalesce(ids, []::INTEGER[])), 380, 0)) AS seq,
  CAST(len(coalesce(ids, []::INTEGER[])) AS INTEGER) AS n_ids
FROM cleaned c LEFT JOIN ids USING (review_id)"""
