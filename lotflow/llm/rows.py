"""Row numbers that stay the same however often rows are read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.session import new_work_dir


def numbered(docs: DataFrame) -> DataFrame:
    """``doc``, a struct of all columns, and ``at``, a number that grows in stored order.

    The rows are written once with their numbers.  Numbers given anew at each read
    would depend on how Spark cuts the files, and so on how many executors there are.
    """
    path = new_work_dir(docs.sparkSession, "numbered-rows")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("at"))
    rows.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)
