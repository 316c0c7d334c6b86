"""Income class from survey records: value frequencies, label codes,
contiguous floor-size folds and a cross-validated random forest.

String values keep the leading space they were exported with, and the
unknown marker ' ?' is a category of its own.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.selection import assemble, fold_accuracy, fold_predictions, spread
from quarry.operators import encode, profile, split
from quarry.session import new_output_dir
from quarry.sources.tables import read_table

CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship",
               "race", "sex", "native_country", "income"]
ENCODED = ["workclass", "marital_status", "occupation", "relationship", "race", "sex",
           "native_country", "income"]
NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
FOLDS = 10


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census")


def census_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(census(spark, data_dir), CATEGORICAL)


def census_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = census(spark, data_dir).select("respondent_id", *ENCODED)
    return encode.label_encode(df, ENCODED)


def census_floor_folds(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    return split.kfold_floor(census(spark, data_dir).select("respondent_id"), "respondent_id", k)


def income_cv_job(spark: SparkSession, data_dir: str, k: int = FOLDS, num_trees: int = 40,
                  max_depth: int = 10, seed: int = 11) -> DataFrame:
    """Random-forest accuracy per fold over label-encoded records; remainder
    rows (fold -1) always train. Writes the fold table with its mean."""
    df = census(spark, data_dir)
    encoded = encode.label_encode(df, ENCODED)
    features = [c for c in NUMERIC + ENCODED if c != "income"]
    folded = split.kfold_floor(encoded, "respondent_id", k)
    data = spread(assemble(folded, features).select("features", F.col("income").alias("label"), "fold"))

    def fit(train):
        return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                      maxDepth=max_depth, maxBins=64, seed=seed).fit(train)

    preds = fold_predictions(data, fit, "fold", list(range(k)), "label")
    scores = fold_accuracy(preds.where(F.col("role") == "test")).select(
        F.col("fold").cast("int").alias("fold"), "n", "accuracy")
    out = new_output_dir(spark, "income_cv")
    scores.write.mode("overwrite").parquet(f"{out}/folds")
    result = spark.read.parquet(f"{out}/folds")
    result.agg(F.avg("accuracy").alias("mean_accuracy")).write.mode("overwrite").parquet(f"{out}/mean")
    data.unpersist()
    return result


_STACKED = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM census" for c in CATEGORICAL)

VALUE_COUNTS_SQL = f"SELECT column_name, value, count(*) AS n FROM ({_STACKED}) GROUP BY ALL"

LABEL_CODES_SQL = "SELECT respondent_id, " + ", ".join(
    f"CAST(dense_rank() OVER (ORDER BY {c}) - 1 AS INTEGER) AS {c}" for c in ENCODED) + " FROM census"

FLOOR_FOLDS_SQL = """WITH r AS (
  SELECT respondent_id, row_number() OVER (ORDER BY respondent_id) - 1 AS idx, count(*) OVER () AS n FROM census
)
SELECT respondent_id, CAST(CASE WHEN idx < (n // 10) * 10 THEN idx // (n // 10) ELSE -1 END AS INTEGER) AS fold
FROM r"""
