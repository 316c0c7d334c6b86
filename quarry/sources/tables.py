"""Readers and writers with explicit schemas.

Every table is read with a declared schema, never inferred, so a stray row
cannot change a column's type. Parquet scans keep their pushdown: callers
select and filter after the read and Catalyst moves both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HOURS = [f"h{h:02d}" for h in range(24)]

SCHEMAS: dict[str, T.StructType] = {
    "passengers": T.StructType([
        T.StructField("passenger_id", T.LongType()),
        T.StructField("survived", T.IntegerType()),
        T.StructField("pclass", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("sibsp", T.IntegerType()),
        T.StructField("parch", T.IntegerType()),
        T.StructField("ticket", T.StringType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("cabin", T.StringType()),
        T.StructField("embarked", T.StringType()),
    ]),
    "air_sheets": T.StructType(
        [T.StructField("day", T.StringType()),
         T.StructField("station", T.StringType()),
         T.StructField("measure", T.StringType())]
        + [T.StructField(h, T.StringType()) for h in HOURS]
        + [T.StructField("exported_at", T.TimestampType())]
    ),
    "articles": T.StructType([
        T.StructField("article_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.StringType()),
    ]),
    "test_articles": T.StructType([
        T.StructField("article_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
    "test_verdicts": T.StructType([
        T.StructField("article_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]),
    "reviews": T.StructType([
        T.StructField("review_id", T.LongType()),
        T.StructField("film_id", T.LongType()),
        T.StructField("review", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]),
    "census": T.StructType([
        T.StructField("respondent_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("workclass", T.StringType()),
        T.StructField("fnlwgt", T.LongType()),
        T.StructField("education", T.StringType()),
        T.StructField("education_num", T.IntegerType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("relationship", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("capital_gain", T.LongType()),
        T.StructField("capital_loss", T.LongType()),
        T.StructField("hours_per_week", T.IntegerType()),
        T.StructField("native_country", T.StringType()),
        T.StructField("income", T.StringType()),
    ]),
    "characters": T.StructType([
        T.StructField("character_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("allegiances", T.StringType()),
        T.StructField("death_year", T.DoubleType()),
        T.StructField("book_of_death", T.DoubleType()),
        T.StructField("death_chapter", T.DoubleType()),
        T.StructField("book_intro_chapter", T.DoubleType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("nobility", T.IntegerType()),
        T.StructField("book1", T.IntegerType()),
        T.StructField("book2", T.IntegerType()),
        T.StructField("book3", T.IntegerType()),
        T.StructField("book4", T.IntegerType()),
        T.StructField("book5", T.IntegerType()),
    ]),
    "review_model_weights": T.StructType([
        T.StructField("weight_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("network", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]),
    "digits": T.StructType([
        T.StructField("digit_id", T.LongType()),
        T.StructField("pixels", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.IntegerType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the project's Parquet tables, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_predictions(df: DataFrame, id_col: str, pred_col: str, path: str,
                      out_names: tuple[str, str] | None = None) -> str:
    """Write a headered CSV of id and integer class, without an index column."""
    names = out_names or (id_col, pred_col)
    (df.select(df[id_col].alias(names[0]), df[pred_col].cast("int").alias(names[1]))
       .write.mode("overwrite").option("header", True).csv(path))
    return path
