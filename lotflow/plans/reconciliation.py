"""What became of every entry that the dealer feeds sent.

Each received entry has exactly one outcome, told from the same rules as the view
loads: skipped, already loaded, given way to an earlier batch, or inserted.
Entries are counted per vehicle and dealer-day first, so those without a VIN, or
of one vehicle everywhere, meet the view table as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.functions.text import null_tokens, sanitize_text
from lotflow.operators.merge import load_outcomes
from lotflow.plans import vehicle_report as R
from lotflow.plans import vin_stats as V
from lotflow.session import stage
from lotflow.sources.feeds import day_checks, page_meta, report_entries, vin_stats_scan

OUTCOMES = ["skipped", "already_loaded", "earlier_batch", "inserted"]
_ENTRY = ["feed", "dealer_id", "request_date", "source", "vin", "landed_vin", "skipped"]


def _landed(vin: str, delimiter: str):
    return null_tokens(sanitize_text(F.col(vin), delimiter))


def received_entries(pages: DataFrame, meta: DataFrame) -> DataFrame:
    """Every entry of accepted dealer-days, with the VIN as sent and as the view table would hold it."""
    stats = vin_stats_scan(pages, meta.where("feed = 'vin_stats'")).select(
        F.lit("vin_stats").alias("feed"), "dealer_id", F.col("date").alias("request_date"), F.lit(V.SOURCE).alias("source"),
        "vin", _landed("vin", V.DELIMITER).alias("landed_vin"), F.lit(False).alias("skipped"))
    report = report_entries(pages, meta.where("feed = 'vehicle_report'")).select(
        F.lit("vehicle_report").alias("feed"), "dealer_id", "request_date", F.lit(R.SOURCE).alias("source"),
        F.col("element.vehicleInfo.vin").alias("sent"), F.col("element.vehicleInfo").isNull().alias("skipped"))
    landed = _landed("sent", R.DELIMITER)
    return stats.unionByName(report.select("*", landed.alias("vin"), landed.alias("landed_vin")).drop("sent"))


def load_reconciliation(pages: DataFrame, dealers: DataFrame, daily_views: DataFrame) -> DataFrame:
    """Per feed, dealer and day: whether it was accepted, and its entries by outcome.

    Rejected days received nothing.  ``inserted`` adds up to the rows that both view loads append.
    """
    meta = stage(page_meta(pages, ["vin_stats", "vehicle_report"]), "page-checks")
    order = dealers.select("feed", "dealer_id", "dealer_ord").dropDuplicates(["feed", "dealer_id"])
    counted = received_entries(pages, meta).groupBy(*_ENTRY).agg(F.count("*").alias("n"))
    batches = stage(counted.join(order, ["feed", "dealer_id"], "left"), "received-entries")
    loaded = daily_views.select("source", F.col("vin").alias("landed_vin"), F.col("date_occurred").alias("request_date"))
    sent = load_outcomes(batches.where("not skipped"), loaded, ["source", "landed_vin", "request_date"],
                         ["source", "vin", "request_date"], ["request_date", "dealer_ord"], skip_null=F.col("vin").isNull())
    rows = sent.unionByName(batches.where("skipped").withColumn("outcome", F.lit("skipped")))
    day = ["feed", "dealer_id", "request_date"]
    sums = rows.groupBy(*day).agg(F.sum("n").alias("received"),
                                  *[F.sum(F.when(F.col("outcome") == o, F.col("n"))).alias(o) for o in OUTCOMES])
    return (day_checks(meta).select(*day, "accepted").join(sums, day, "left")
            .select(*day, "accepted", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["received", *OUTCOMES]]))
