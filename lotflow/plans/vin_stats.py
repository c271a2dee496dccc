"""VIN statistics: daily detail-page and search views reported per dealer.

Responses of every dealer and day are loaded in one job with the result of
loading them one dealer-day at a time in (date, dealer order): for a VIN and
day, only the rows of the first dealer-day that reports it are published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.functions.parse import parse_integer
from lotflow.operators.landing import clean_map_values, clean_text, rename_columns, stamp_lineage
from lotflow.operators.merge import anti_join_scoped, first_batch_wins, keep_first
from lotflow.schemas import VIEW_RENAMES, VIEWS_CARGURU_COLUMNS
from lotflow.sources.feeds import vin_stats_scan

SOURCE = "carguru"
DELIMITER = ","


def dealer_order(dealers: DataFrame, feed: str) -> DataFrame:
    """(dealer_id, dealer_ord) of one feed; repeated dealer rows are copies."""
    return (dealers.filter(F.col("feed") == feed)
            .select("dealer_id", "dealer_ord").dropDuplicates(["dealer_id"]))


def scan_with_batch(pages: DataFrame, dealers: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """Scanned rows with the dealer's load order."""
    return vin_stats_scan(pages, meta).join(dealer_order(dealers, "vin_stats"), "dealer_id", "left")


def first_batch_rows(scanned: DataFrame) -> DataFrame:
    """Rows of the earliest (date, dealer_ord) batch for each (vin, date);
    rows without a VIN all stay."""
    return first_batch_wins(scanned, ["vin", "date"], ["date", "dealer_ord"],
                            skip_null=F.col("vin").isNull())


def dealer_first_batch_wins(pages: DataFrame, dealers: DataFrame) -> DataFrame:
    return first_batch_rows(scan_with_batch(pages, dealers))


def landing_rows(scanned: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Scanned rows shaped as the landing table, keeping ``page_id``/``pos``."""
    renamed = rename_columns(scanned.drop("fields"), VIEW_RENAMES)
    cleaned = clean_text(renamed, DELIMITER, ["vdp", "srp", "vin"])
    stamped = stamp_lineage(cleaned, SOURCE, run_ts)
    return stamped.select(
        "page_id", "pos", "dealer_id",
        "vdp", "srp", "source", "vin",
        F.date_format("date_occurred", "yyyy-MM-dd").alias("date_occurred"),
        F.date_format("date_entered", "yyyy-MM-dd HH:mm:ss").alias("date_entered"))


def landing_views_carguru(pages: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The all-text landing table: one row per scanned element."""
    return landing_rows(vin_stats_scan(pages), run_ts).select(*VIEWS_CARGURU_COLUMNS)


def typed_views(landing: DataFrame) -> DataFrame:
    """Landing view rows typed for the ``daily_views`` table."""
    return landing.select(
        parse_integer("vdp").alias("vdp"),
        parse_integer("srp").alias("srp"),
        F.col("source"),
        F.col("vin"),
        F.col("date_occurred").try_cast("date").alias("date_occurred"),
        F.col("date_entered").try_cast("timestamp_ntz").alias("date_created"))


def new_views(scanned: DataFrame, daily_views: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """New daily views from scanned rows that carry ``dealer_ord``."""
    candidates = typed_views(landing_rows(first_batch_rows(scanned), run_ts))
    return anti_join_scoped(candidates, daily_views, ["vin", "date_occurred"], SOURCE)


def load_vin_stats_views(pages: DataFrame, dealers: DataFrame, daily_views: DataFrame,
                         run_ts: dt.datetime) -> DataFrame:
    """New daily views, blocked only by rows of the same source for that VIN and day."""
    return new_views(scan_with_batch(pages, dealers), daily_views, run_ts)


def archive_rows(scanned: DataFrame) -> DataFrame:
    """Scanned rows cleaned for the text archive, with the dealer."""
    cleaned = clean_text(scanned, DELIMITER, ["vin", "vdps", "srps"])
    return cleaned.withColumn("fields", clean_map_values(F.col("fields"), DELIMITER))


def first_received(scanned: DataFrame) -> DataFrame:
    """One cleaned row per dealer, day and VIN: the first one received."""
    rows = archive_rows(scanned).select("dealer_id", "date", "vin", "vdps", "srps", "fields",
                                      "page_id", "pos")
    first = keep_first(rows, ["dealer_id", "date", "vin"], ["page_id", "pos"])
    return first.select("dealer_id", "date", "vin", "vdps", "srps", "fields")


def vin_stats_archive_merge(pages: DataFrame) -> DataFrame:
    """One archived row per dealer, day and VIN: the first one received."""
    return first_received(vin_stats_scan(pages))
