"""Session construction and the shared work folder.

Every job that cuts lineage or stages rows writes under the folder named by
``spark.checkpoint.dir``.  On a cluster that setting names shared storage and
is always read from the session; only a local session without it gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Whether Spark deletes shuffle files as soon as the query that wrote them has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "lotflow",
                  shuffle_partitions: int | None = None, driver_memory: str = "8g") -> SparkSession:
    """Return a session configured for the loads (UTC, AQE, no UI).

    Stored responses are long JSON texts, so Parquet is read in batches of
    1024 rows rather than 4096 to bound the reader's buffers per task.
    ``driver_memory`` applies to a local master started by this call.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", driver_memory)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.parquet.columnarReaderBatchSize", "1024"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged rows and checkpoints.

    Read from ``spark.checkpoint.dir``; when it is unset on a local master a
    fresh folder is made and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="lotflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder under the work root that no earlier run has used."""
    return f"{work_root(spark)}/lotflow/{label}-{uuid.uuid4().hex[:12]}"


def stage(df, label: str, path: str | None = None):
    """Write ``df`` to a fresh Parquet folder under the work root and read it
    back, so later steps reuse one computation instead of its lineage.

    What Spark shuffled for it is freed at once, not when the session ends.
    Callers that delete the rows after use pass a new work folder as ``path``."""
    spark = df.sparkSession
    path = path or new_work_dir(spark, label)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, through the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders they made in the same run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)
