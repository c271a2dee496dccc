"""Parquet and delimited-text sources and sinks for archives and landing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lotflow.schemas import AUCTION_ARCHIVE_SCHEMA
from lotflow.session import path_exists, stage

# Delimited text that keeps every value exactly: no trimming, quotes doubled,
# NULL written as an empty field and '' as a quoted empty field.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def archive_scan(spark: SparkSession, path: str, schema: T.StructType = AUCTION_ARCHIVE_SCHEMA) -> DataFrame:
    """The stored archive as text, unchanged; no archive reads as an empty one.

    The empty one is a stored table too, so that the files' order can be asked for.
    """
    if not path_exists(spark, path):
        return stage(spark.createDataFrame([], schema), "no-archive")
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write ``df`` as UTF-8 delimited text into the new folder ``path``.

    A run replaces an earlier export by writing a fresh folder; an existing
    folder is never overwritten.
    """
    (df.write.mode("errorifexists").options(**_CSV_OPTIONS)
     .option("sep", sep).option("header", str(header).lower())
     .option("emptyValue", '""').option("nullValue", "")
     .csv(path))


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                   columns: list[str] | None = None) -> DataFrame:
    """Read delimited text as all-text columns, never inferring types."""
    reader = (spark.read.options(**_CSV_OPTIONS).option("sep", sep)
              .option("header", str(header).lower()).option("multiLine", "true")
              .option("inferSchema", "false").option("nullValue", "").option("emptyValue", ""))
    if columns is not None:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write Parquet with one folder per value of ``partition_col``.

    Rows meet by value first: a small one gets one file, and a large one is split by size.
    """
    df.hint("rebalance", partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet folder with the declared (text) partition type,
    so ids such as 007 keep their leading zeros."""
    return spark.read.schema(schema).parquet(path)
