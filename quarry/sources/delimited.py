"""Comma- and tab-separated files with free text in them.

Quoted cells may hold separators, line breaks, quotes (written twice) and
backslashes; they come back character by character. Columns are matched by the
header, so files may have them in any order, leave some out or have others
besides. Types are declared, never inferred.

A file whose records span lines can't be cut at an arbitrary line, so one task
reads a file. Large deliveries should come as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REJECTED = "rejected_record"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """The records of a file, or of a folder of files with the same header.

    Returns the columns of ``schema``, null where the file has no such column,
    and ``rejected_record``: the text of a record that has too few or too many
    cells or a cell that does not fit its type, null for all others. Empty cells
    are null, quoted ones too. Columns that ``schema`` doesn't name are checked
    for their presence only.
    """
    reader = spark.read.options(header=True, sep=sep, quote='"', escape='"', multiLine=True, lineSep="\n", encoding="UTF-8",
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    header = reader.csv(path).columns
    missing = [field for field in schema if field.name not in header]
    if len(missing) == len(schema):
        raise ValueError(f"no known column in the header of {path}: {header}")
    found = T.StructType([T.StructField(name, schema[name].dataType if name in schema.names else T.StringType()) for name in header])
    # All cells are parsed even if few are asked for; else wrong records would pass.
    rows = (reader.options(enforceSchema=False, mode="PERMISSIVE", columnPruning=False, columnNameOfCorruptRecord=REJECTED)
            .schema(found.add(REJECTED, "string")).csv(path))
    return rows.select(*(F.lit(None).cast(field.dataType).alias(field.name) if field in missing else field.name for field in schema), REJECTED)


def load_delimited(spark: SparkSession, sources: dict[str, str], schema: T.StructType, key: str, out: str, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Loads files of the same kind of records into one typed table under ``out``.

    ``sources`` maps a name to a path each; the column ``source`` keeps the name.
    Returns the table and its quarantine (``source``, ``rejected_record``): the
    records that ``read_delimited`` rejects, and those without a ``key``. Every
    file is parsed once.
    """
    for name, path in sources.items():
        rows = read_delimited(spark, path, schema, sep).withColumn("source", F.lit(name))
        accepted = F.col(REJECTED).isNull() & F.col(key).isNotNull()
        rows = rows.withColumn(REJECTED, F.when(~accepted, F.coalesce(REJECTED, F.to_json(F.struct(*schema.names)))))
        rows.withColumn("accepted", accepted).write.mode("append").partitionBy("accepted").parquet(f"{out}/records")
    table = spark.read.schema(T.StructType([*schema, T.StructField("source", T.StringType()), T.StructField(REJECTED, T.StringType()),
                                            T.StructField("accepted", T.BooleanType())])).parquet(f"{out}/records")
    first, *others = schema.names
    return table.where("accepted").select(first, "source", *others), table.where("NOT accepted").select("source", REJECTED)
