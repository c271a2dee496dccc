"""Continuous loads of stored responses as they arrive.

Stored pages are read with Structured Streaming from a folder of Parquet
files, oldest first.  Each micro-batch is handled in ``foreachBatch`` as a
deterministic function of the batch and of the state committed before it:
pages already seen are ignored, claims on VIN-days and the seen-page list are
warehouse tables, and every table write is one segment named after the batch
id.  A batch retried after a restart therefore recomputes the same rows and
commits each of them once; the checkpoint records which batches are done.
No page is dropped for lateness.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotflow.operators.landing import clean_text
from lotflow.operators.merge import anti_join, anti_join_scoped, keep_first
from lotflow.plans import vin_stats as V
from lotflow.plans.warehouse import REJECTS, Table, Warehouse
from lotflow.schemas import AUCTION_ARCHIVE_KEY, AUCTION_COLUMNS
from lotflow.sources.feeds import explode_elements, flatten_listing, page_failure, vin_stats_rows

FEED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("dealer_id", T.StringType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

SEEN_PAGES = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("dealer_id", T.StringType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

CLAIMS = T.StructType([
    T.StructField("vin", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("page_id", T.LongType()),
])


def read_page_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stored pages as a stream of Parquet files, oldest first."""
    return (spark.readStream.schema(FEED_PAGES)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(source_dir))


def _segment(name: str, batch_id: int, part: str) -> str:
    return f"stream-{name}-{batch_id:08d}-{part}"


def _new_pages(wh: Warehouse, batch: DataFrame, feed: str, key: list[str], name: str,
               batch_id: int) -> DataFrame:
    """First-arrived copy of each page of ``feed`` in the batch that no earlier
    batch has seen; recorded as seen once staged."""
    seen = Table(wh.spark, f"{wh.root}/{name}_seen_pages", SEEN_PAGES)
    pages = batch.filter(F.col("feed") == feed)
    first = keep_first(pages, key, [F.col("fetched_at"), F.col("page_id")])
    this = _segment(name, batch_id, "seen")
    before = seen.read(exclude=lambda seg: seg == this)
    fresh = wh.stage(anti_join(first, before, key), this)
    seen.append(fresh.select(*SEEN_PAGES.fieldNames()), this)
    return fresh


def vin_stats_batch(wh: Warehouse, batch: DataFrame, batch_id: int, run_ts: dt.datetime,
                    name: str = "vin_stats") -> None:
    """Load one micro-batch of VIN statistics pages into ``daily_views``.

    A page is validated on its own; for a VIN and day, the dealer-day whose
    page arrived first wins.  Rows are blocked by ``carguru`` rows that were
    in ``daily_views`` before the stream, exactly as the batch load.
    """
    fresh = _new_pages(wh, batch, "vin_stats", ["feed", "dealer_id", "request_date", "page_no"],
                       name, batch_id)
    judged = fresh.withColumn("reason", page_failure("vin_stats"))
    rejects = judged.filter(F.col("reason").isNotNull()).select(
        "feed", "dealer_id", "request_date", F.lit(False).alias("accepted"), "reason",
        F.lit(1).alias("pages"))
    wh.table("rejected_days").append(rejects.select(*REJECTS.fieldNames()),
                                     _segment(name, batch_id, "rejects"))

    rows = vin_stats_rows(explode_elements(judged.filter(F.col("reason").isNull()), "vin_stats"))
    keyed = rows.filter(F.col("vin").isNotNull())
    first = keyed.groupBy("vin", "date").agg(F.min(F.struct("fetched_at", "page_id")).alias("_first"))
    claims = Table(wh.spark, f"{wh.root}/{name}_claims", CLAIMS)
    this_claims = _segment(name, batch_id, "claims")
    open_keys = anti_join(first, claims.read(exclude=lambda seg: seg == this_claims), ["vin", "date"])
    winners = keyed.join(open_keys, ["vin", "date"]).filter(
        F.struct("fetched_at", "page_id") == F.col("_first")).drop("_first")
    chosen = winners.unionByName(rows.filter(F.col("vin").isNull()))
    claims.append(open_keys.select("vin", "date", F.col("_first.page_id").alias("page_id")), this_claims)

    views = wh.table("daily_views")
    snapshot = views.read(exclude=lambda seg: seg.startswith(f"stream-{name}-"))
    candidates = V.typed_views(V.landing_rows(chosen, run_ts))
    new_rows = anti_join_scoped(candidates, snapshot, ["vin", "date_occurred"], V.SOURCE)
    views.append(new_rows, _segment(name, batch_id, "views"))


def auction_archive_batch(wh: Warehouse, batch: DataFrame, batch_id: int,
                          name: str = "auction_archive") -> None:
    """Merge one micro-batch of auction pages into the text archive."""
    fresh = _new_pages(wh, batch, "auctions", ["request_date", "page_no"], name, batch_id)
    usable = fresh.filter(page_failure("auctions").isNull())
    listings = explode_elements(usable, "auctions").select(
        "fetched_at", "page_id", "pos", *flatten_listing(F.col("element")))
    cleaned = clean_text(listings, "^", AUCTION_COLUMNS)
    first = keep_first(cleaned, AUCTION_ARCHIVE_KEY, [F.col("fetched_at"), F.col("page_id"), F.col("pos")])
    archive = wh.table("auction_archive")
    this = _segment(name, batch_id, "archive")
    before = archive.read(exclude=lambda seg: seg == this)
    new_rows = anti_join(first, before, AUCTION_ARCHIVE_KEY, null_safe=True).select(*AUCTION_COLUMNS)
    archive.append(new_rows, this)


def run_vin_stats_stream(spark: SparkSession, source_dir: str, wh: Warehouse, checkpoint: str,
                         run_ts: dt.datetime, files_per_batch: int = 1) -> None:
    """Process every page available in ``source_dir`` and stop."""
    query = (read_page_stream(spark, source_dir, files_per_batch).writeStream
             .foreachBatch(lambda df, bid: vin_stats_batch(wh, df, bid, run_ts))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_auction_archive_stream(spark: SparkSession, source_dir: str, wh: Warehouse, checkpoint: str,
                               files_per_batch: int = 1) -> None:
    """Process every page available in ``source_dir`` and stop."""
    query = (read_page_stream(spark, source_dir, files_per_batch).writeStream
             .foreachBatch(lambda df, bid: auction_archive_batch(wh, df, bid))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def rows_written_by(table: Table, name: str) -> DataFrame:
    """Rows a stream appended to ``table``."""
    return table.read(exclude=lambda seg: not seg.startswith(f"stream-{name}-"))
