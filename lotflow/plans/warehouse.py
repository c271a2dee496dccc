"""Warehouse tables on plain Parquet folders, with all-or-nothing appends.

A table is a folder of segments, each written by one Spark job into a folder
of its own, plus a commit log (``_commits``, itself a small Parquet table)
that names the segments readers may see.  An append writes its segment and
only then records it, so a job stopped in the middle of a write leaves the
table as it was; running the same step again skips it if its commit is
already recorded and writes it otherwise.  Landing tables are replaced and
dropped the same way: a newer commit supersedes the older segments, whose
files are left for storage housekeeping rather than deleted by the job.

Plans bind to the segment folders listed when a table is read, so rows
computed from a table never change when that table is appended to later.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotflow.schemas import AUCTION_ARCHIVE_SCHEMA, WAREHOUSE
from lotflow.session import delete_path, path_exists

_LOG_SCHEMA = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
])


class StepStopped(RuntimeError):
    """Raised by a stop hook to end a job between or inside table writes."""


class Table:
    """A Parquet table whose appends become visible only when committed.

    One writer per table is assumed; the commit log is read once per
    instance and kept in step with this instance's own commits.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []
        self._entries: list[dict] | None = None

    # -- commit log --------------------------------------------------------

    def _log(self) -> list[dict]:
        if self._entries is None:
            log = f"{self.path}/_commits"
            rows = []
            if path_exists(self.spark, log):
                # A log that cannot be read stops the job; the table is not taken for empty.
                rows = self.spark.read.schema(_LOG_SCHEMA).parquet(log).collect()
            self._entries = sorted((r.asDict() for r in rows), key=lambda r: r["seq"])
        return self._entries

    def _record(self, segment: str, folder: str | None, kind: str, rows: int) -> None:
        seq = len(self._log())
        entry = (segment, folder, kind, int(rows), dt.datetime.now(dt.UTC).replace(tzinfo=None), seq)
        (self.spark.createDataFrame([entry], _LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/_commits"))
        self._entries.append(dict(zip(_LOG_SCHEMA.fieldNames(), entry)))

    def committed(self, segment: str) -> dict | None:
        for entry in self._log():
            if entry["segment"] == segment:
                return entry
        return None

    def segments(self) -> list[str]:
        """Names of all committed segments, oldest first."""
        return [entry["segment"] for entry in self._log()]

    def _visible_folders(self, exclude: Callable[[str], bool] | None = None) -> list[str]:
        folders: list[str] = []
        for entry in self._log():
            if exclude is not None and exclude(entry["segment"]):
                continue
            if entry["kind"] in ("replace", "drop"):
                folders = []
            if entry["kind"] in ("append", "replace") and entry["folder"]:
                folders.append(entry["folder"])
        return folders

    # -- reads and writes --------------------------------------------------

    def exists(self) -> bool:
        log = self._log()
        return bool(log) and log[-1]["kind"] != "drop"

    def read(self, exclude: Callable[[str], bool] | None = None) -> DataFrame:
        """Committed rows; ``exclude`` hides segments by name (for example the
        ones a retried step is about to write again, or those of earlier runs)."""
        folders = self._visible_folders(exclude)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f if _is_absolute(f) else f"{self.path}/{f}" for f in folders]
        # Each segment folder is its own base, so partition folders such as
        # dealer_id=... below it become the declared (text) column.
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df.select(*self.schema.fieldNames())

    def count(self) -> int:
        """Rows visible now; attached data is counted from its Parquet footers."""
        total = 0
        for e in self._live_entries():
            if e["rows"] >= 0:
                total += e["rows"]
            else:
                total += self.spark.read.schema(self.schema).parquet(e["folder"]).count()
        return total

    def _live_entries(self) -> list[dict]:
        live: list[dict] = []
        for entry in self._log():
            if entry["kind"] in ("replace", "drop"):
                live = []
            if entry["kind"] in ("append", "replace"):
                live.append(entry)
        return live

    def _write(self, df: DataFrame, segment: str) -> tuple[str, int]:
        folder = f"seg-{_safe(segment)}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path}/{folder}"
        aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        written = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        if self.partition_by:
            aligned = aligned.hint("rebalance", *self.partition_by)
        writer = aligned.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(target)
        return folder, int(written.get["rows"])

    def append(self, df: DataFrame, segment: str,
               before_commit: Callable[[], None] | None = None) -> int:
        """Append ``df`` as one segment; a segment already committed is skipped.

        Returns the rows the segment holds.  ``before_commit`` runs between
        the segment write and its commit (a place to stop a job for tests).
        """
        done = self.committed(segment)
        if done is not None:
            return done["rows"]
        folder, rows = self._write(df, segment)
        if before_commit is not None:
            before_commit()
        self._record(segment, folder, "append", rows)
        return rows

    def attach(self, path: str, segment: str) -> int:
        """Commit existing Parquet data at ``path`` as a segment, without
        copying it.  The data must never change; the table only reads it."""
        done = self.committed(segment)
        if done is not None:
            return done["rows"]
        self._record(segment, path, "append", -1)
        return -1

    def replace(self, df: DataFrame, segment: str) -> int:
        """Make ``df`` the whole content of the table; without rows, the table stays as it was."""
        done = self.committed(segment)
        if done is not None and done["kind"] == "replace":
            return done["rows"]
        folder, rows = self._write(df, segment)
        if rows:
            self._record(segment, folder, "replace", rows)
        return rows

    def compact(self, segment: str, files: int | None = None) -> int:
        """Rewrite the visible rows as one segment that supersedes the others.

        Appends add one segment per run; compacting keeps reads to a few
        large files.  The rows are written to a new folder before the commit,
        so the table is never read and overwritten at once, and the older
        folders stay in place for storage housekeeping.
        """
        done = self.committed(segment)
        if done is not None and done["kind"] == "replace":
            return done["rows"]
        rows = self.read()
        if files:
            rows = rows.repartition(files)
        return self.replace(rows, segment)

    def live_segments(self) -> int:
        return len(self._live_entries())

    def drop(self, segment: str) -> None:
        """Make the table read as empty from now on."""
        if self.committed(segment) is None:
            self._record(segment, None, "drop", 0)


def _is_absolute(folder: str) -> bool:
    return folder.startswith("/") or ":" in folder


def _safe(segment: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in segment)


# Text archives: auctions keep one row per listing key; VIN statistics and
# the vehicle report keep one archive per dealer.
VIN_STATS_ARCHIVE = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("vin", T.StringType()),
    T.StructField("vdps", T.StringType()),
    T.StructField("srps", T.StringType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
    T.StructField("dealer_id", T.StringType()),
])

REPORT_ARCHIVE = T.StructType(
    [T.StructField("date", T.StringType())]
    + [T.StructField(k, T.StringType()) for k in (
        "classifiedAdId", "stockNumber", "vehicleYear", "vehicleMake", "vehicleModel", "vin",
        "stockType", "vehicleStatus", "listingPrice", "numberOfPhotos", "sellerNotes",
        "currentAge", "deletedAge", "deletedLastLeadType", "deletedLastLeadDateTime",
        "searchViews", "detailViews", "conversionRate", "totalContacts")]
    + [T.StructField("dealer_id", T.StringType())])

REJECTS = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("dealer_id", T.StringType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("pages", T.IntegerType()),
])


CAST_REJECTS = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("value", T.StringType()),
])

AUDIT_FINDINGS = T.StructType([T.StructField("check_name", T.StringType()), T.StructField("found", T.StringType())])


class Warehouse:
    """The six warehouse tables, the text archives, landing and reject tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}
        self._staged: list[str] = []

    def table(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def _open(self, name: str) -> Table:
        if name in WAREHOUSE:
            return Table(self.spark, f"{self.root}/{name}", WAREHOUSE[name])
        if name == "auction_archive":
            return Table(self.spark, f"{self.root}/{name}", AUCTION_ARCHIVE_SCHEMA)
        if name == "vin_stats_archive":
            return Table(self.spark, f"{self.root}/{name}", VIN_STATS_ARCHIVE, ["dealer_id"])
        if name == "report_archive":
            return Table(self.spark, f"{self.root}/{name}", REPORT_ARCHIVE, ["dealer_id"])
        if name == "rejected_days":
            return Table(self.spark, f"{self.root}/{name}", REJECTS)
        if name == "cast_rejects":
            return Table(self.spark, f"{self.root}/{name}", CAST_REJECTS)
        if name == "audit_findings":
            return Table(self.spark, f"{self.root}/{name}", AUDIT_FINDINGS)
        raise KeyError(name)

    def landing(self, name: str, schema: T.StructType) -> Table:
        key = f"landing/{name}"
        if key not in self._tables:
            self._tables[key] = Table(self.spark, f"{self.root}/{key}", schema)
        return self._tables[key]

    def insert(self, name: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Append the rows that ``build`` makes from the table's present content; returns those rows as stored."""
        table, segment = self.table(name), f"insert-{uuid.uuid4().hex}"
        table.append(build(table.read()), segment)
        return table.read(exclude=lambda other: other != segment)

    def seed(self, tables: dict[str, DataFrame | str]) -> None:
        """Initial contents: a DataFrame is written, a path is referenced as is
        (for example an existing warehouse export that is never modified)."""
        for name, source in tables.items():
            if isinstance(source, str):
                self.table(name).attach(source, "seed")
            else:
                self.table(name).append(source, "seed")

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write intermediate rows under the warehouse and read them back,
        cutting lineage so several writes reuse one computation."""
        path = f"{self.root}/_stage/{_safe(label)}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self._staged.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release_stages(self) -> None:
        """Delete the intermediate folders this instance staged.

        Call only when no DataFrame still reading them will be used again;
        folders staged by earlier, stopped runs are left alone.
        """
        while self._staged:
            delete_path(self.spark, self._staged.pop())
