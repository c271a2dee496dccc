"""Dealer upload files: delimited text in ISO-8859-1 with a header line.

Each upload row holds a whole file and its own one-character delimiter.
Files are independent, so Spark spreads them over tasks and each task splits
its files with one compiled pattern (records end at CR LF or LF outside quotes;
a quoted field may hold delimiters, line ends and doubled quotes).  Records
leave Python a bounded number of fields at a time, and everything after that is
ordinary column work.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotflow.functions.text import DEFAULT_NULL_TOKENS, null_tokens, sanitize_text

# Ship the splitting to the Python workers with each task, so executors need
# only PySpark and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

# Fields handed from Python to Spark at a time.
BATCH_FIELDS = 50_000


@lru_cache(maxsize=64)
def _field(delimiter: str) -> re.Pattern:
    """One field and what ends it: a quoted part, the text after it, then a delimiter, a line end or the end."""
    d = re.escape(delimiter)
    return re.compile(rf'(?:"((?:[^"]++|"")*+)(?:"|\Z))?((?:[^{d}\r\n]++|\r(?!\n))*+)({d}|\r?\n|\Z)')


def iter_records(text: str, delimiter: str) -> Iterator[list[str]]:
    """Records of one delimited text, each a list of fields without their quotes."""
    fields: list[str] = []
    at, match = 0, _field(delimiter).match
    while at < len(text) or fields:
        quoted, plain, end = (found := match(text, at)).groups()
        fields.append(plain if quoted is None else quoted.replace('""', '"') + plain)
        at = found.end()
        if end != delimiter:
            yield fields
            fields = []


def split_records(text: str, delimiter: str) -> list[list[str]]:
    """All records of one delimited text."""
    return list(iter_records(text, delimiter))


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records of whole files, ``BATCH_FIELDS`` fields at a time; the header is record 0."""
    rows, size = [], 0
    for batch in batches:
        for upload_id, delimiter, content in zip(batch["upload_id"], batch["delimiter"], batch["content"]):
            header: list[str] = []
            for record_no, cells in enumerate(iter_records(bytes(content).decode("iso-8859-1"), delimiter)):
                header = header or cells
                rows.append((upload_id, record_no, header, cells))
                size += len(header) + len(cells)
                if size >= BATCH_FIELDS:
                    yield pd.DataFrame(rows, columns=RECORD_SCHEMA.names)
                    rows, size = [], 0
    yield pd.DataFrame(rows, columns=RECORD_SCHEMA.names)


def upload_records(uploads: DataFrame) -> DataFrame:
    """One row per record of every upload, with its file's header; record 0 is the header itself."""
    return uploads.select("upload_id", "delimiter", "content").mapInPandas(_records, RECORD_SCHEMA)


def upload_cells(uploads: DataFrame, keep_header: bool = False) -> DataFrame:
    """One row per (upload, record, field position) with the raw field text.

    Data records count from 1; with ``keep_header`` the header is record 0.
    Empty fields are ''.
    """
    records = upload_records(uploads)
    if not keep_header:
        records = records.where("record_no > 0")
    cells = records.select("upload_id", "record_no", "header", F.posexplode("cells").alias("at", "value"))
    return cells.select("upload_id", "record_no", (F.col("at") + 1).alias("col_no"),
                        F.get("header", F.col("at")).alias("col_name"), "value")


def upload_csv_scan(uploads: DataFrame) -> DataFrame:
    """Records and fields of every upload; an empty field is NULL; no type guessing."""
    cells = upload_cells(uploads)
    return cells.withColumn("value", F.when(F.col("value") != "", F.col("value")))


def apply_null_tokens(cells: DataFrame, tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """Missing-value markers in parsed fields become NULL."""
    return cells.select("upload_id", "record_no", "col_no", null_tokens("value", tokens).alias("value"))


def drop_duplicate_columns(cells: DataFrame) -> DataFrame:
    """Keep only the first field position of each repeated header name."""
    first = (cells.groupBy("upload_id", "col_name").agg(F.min("col_no").alias("_first")))
    return (cells.join(first, ["upload_id", "col_name"])
            .filter(F.col("col_no") == F.col("_first"))
            .select("upload_id", "record_no", "col_name", "value"))


def clean_records(uploads: DataFrame, delimiter: str = "^") -> DataFrame:
    """Every record, header included as record 0, with header and cells cleaned for ``delimiter``."""
    def clean(c: str):
        return F.transform(c, lambda x: sanitize_text(x, delimiter)).alias(c)

    return upload_records(uploads).select("upload_id", "record_no", clean("header"), clean("cells"))


def record_cells(records: DataFrame) -> DataFrame:
    """One row per cell of the records."""
    cells = records.select("upload_id", "record_no", F.posexplode("cells").alias("at", "value"))
    return cells.select("upload_id", "record_no", (F.col("at") + 1).alias("col_no"), "value")


def transcode_cells(uploads: DataFrame, delimiter: str = "^") -> DataFrame:
    """Every cell, header included as record 0, cleaned for ``delimiter``."""
    return record_cells(clean_records(uploads, delimiter))


def landing_records(uploads: DataFrame, records: DataFrame, tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """Cleaned data records as one table for files of any columns: ``fields`` maps header names to values.

    The first of two columns with the same name counts.  A column that the record
    lacks is NULL; cells without a header name are left out.
    """
    names = F.array_distinct(F.filter("header", lambda name: name != ""))
    values = F.transform(names, lambda name: null_tokens(
        F.get("cells", (F.array_position("header", name) - 1).cast("int")), tokens))
    return (records.where("record_no > 0").join(uploads.select("upload_id", "dealer_id"), "upload_id")
            .select("upload_id", "dealer_id", "record_no", F.map_from_arrays(names, values).alias("fields")))


def write_records(records: DataFrame, path: str, delimiter: str = "^") -> None:
    """Write one UTF-8 ``delimiter``-separated file per upload, records in order."""
    (records.select("upload_id", "record_no", F.array_join("cells", delimiter).alias("value"))
     .repartition("upload_id").sortWithinPartitions("upload_id", "record_no")
     .select("upload_id", "value")
     .write.mode("errorifexists").option("encoding", "UTF-8")
     .partitionBy("upload_id").text(path))


def write_transcoded(cells: DataFrame, path: str, delimiter: str = "^") -> None:
    """The same from single cells, as :func:`transcode_cells` gives them."""
    in_order = F.array_sort(F.collect_list(F.struct("col_no", "value")))
    write_records(cells.groupBy("upload_id", "record_no").agg(F.transform(in_order, lambda x: x["value"]).alias("cells")),
                  path, delimiter)
