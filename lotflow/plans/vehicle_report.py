"""Vehicle report: paged listing metrics per dealer and day.

Entries become an all-text landing table; from it new makes, models,
vehicles and daily views are published.  Dealer-days load in
(date, dealer order), and the first batch to name a key wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.functions.parse import local_timestamp, parse_integer
from lotflow.operators.landing import clean_text, rename_columns, select_columns, stamp_lineage
from lotflow.operators.lookup import make_model_lookup
from lotflow.operators.merge import anti_join, anti_join_exact, first_batch_wins, first_non_null, sieve
from lotflow.plans.dimensions import (
    make_candidates,
    model_candidates,
    new_makes,
    new_models,
    with_new_rows,
)
from lotflow.plans.vin_stats import dealer_order
from lotflow.schemas import CONTACT_SUMMARY_KEYS, VEHICLE_INFO_KEYS, VIEW_RENAMES, VIEWS_CARS_COM_COLUMNS
from lotflow.sources.feeds import vehicle_report_flatten

SOURCE = "cars.com"
DELIMITER = ","
LANDING_COLUMNS = [c.lower() for c in VIEWS_CARS_COM_COLUMNS]
_META = ("page_id", "pos", "dealer_id", "page_no", "request_date", "date")


def flattened_with_batch(pages: DataFrame, dealers: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """Flattened entries with the dealer's load order and page position."""
    flat = vehicle_report_flatten(pages, keep=_META, meta=meta)
    return flat.join(dealer_order(dealers, "vehicle_report"), "dealer_id", "left")


def selected_rows(pages: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Flattened entries stamped and renamed, as the 22 landing columns, uncleaned."""
    flat = vehicle_report_flatten(pages)
    stamped = stamp_lineage(rename_columns(flat, VIEW_RENAMES), SOURCE, run_ts)
    return select_columns(stamped, VIEWS_CARS_COM_COLUMNS)


def landing_rows(flat: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Flattened entries as landing text, keeping ordering columns."""
    text_cols = VEHICLE_INFO_KEYS + CONTACT_SUMMARY_KEYS
    cleaned = clean_text(flat, DELIMITER, text_cols)
    stamped = stamp_lineage(rename_columns(cleaned, VIEW_RENAMES), SOURCE, run_ts)
    stamped = stamped.withColumns({
        "date_occurred": F.date_format("date_occurred", "yyyy-MM-dd HH:mm:ss"),
        "date_entered": F.date_format("date_entered", "yyyy-MM-dd HH:mm:ss"),
    })
    meta = [c for c in ("page_id", "pos", "dealer_id", "page_no", "request_date", "dealer_ord")
            if c in stamped.columns]
    return stamped.select(*meta, *[F.col(c).alias(c.lower()) for c in VIEWS_CARS_COM_COLUMNS])


def landing_views_cars_com(pages: DataFrame, run_ts: dt.datetime) -> DataFrame:
    flat = vehicle_report_flatten(pages, keep=_META)
    return landing_rows(flat, run_ts).select(*LANDING_COLUMNS)


def landing_with_batch(pages: DataFrame, dealers: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Landing rows with (request_date, dealer_ord, page_no, pos, page_id) for ordering."""
    return landing_rows(flattened_with_batch(pages, dealers), run_ts)


def _arrival():
    return [F.col("request_date"), F.col("dealer_ord"), F.col("page_no"), F.col("pos"), F.col("page_id")]


def first_non_null_merge(landing: DataFrame) -> DataFrame:
    """Per exact VIN (NULL VINs form one group): first non-null make, model
    and year in arrival order, each chosen separately."""
    merged = first_non_null(
        landing.withColumnsRenamed({"vehiclemake": "make", "vehiclemodel": "model", "vehicleyear": "year"}),
        ["vin"], ["make", "model", "year"], _arrival())
    return merged.select("vin", "make", "model", "year")


def dedup_landing(landing: DataFrame) -> DataFrame:
    """Collapse rows equal in all 22 columns, counting what each stood for."""
    return landing.groupBy(*LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


ARCHIVE_COLUMNS = ["dealer_id", "date", *VEHICLE_INFO_KEYS, *CONTACT_SUMMARY_KEYS]


def archive_rows(flat: DataFrame) -> DataFrame:
    """Flattened rows with the dealer, cleaned for the text archive."""
    cleaned = clean_text(flat.select(*ARCHIVE_COLUMNS), DELIMITER,
                         VEHICLE_INFO_KEYS + CONTACT_SUMMARY_KEYS)
    return cleaned.withColumn("date", F.date_format("date", "yyyy-MM-dd HH:mm:ss"))


def report_archive_merge(pages: DataFrame) -> DataFrame:
    """Each distinct report row once per dealer, comparing every column."""
    flat = vehicle_report_flatten(pages, keep=("dealer_id", "date"))
    return archive_rows(flat).dropDuplicates()


# --- warehouse loads --------------------------------------------------------

def _batch():
    return [F.col("request_date"), F.col("dealer_ord")]


def load_report_makes(landing: DataFrame, car_make: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Makes named by report rows that the make table lacks."""
    return new_makes(make_candidates(landing, "vehiclemake", _batch()), car_make, run_ts)


def load_report_models(landing: DataFrame, car_make: DataFrame, car_model: DataFrame,
                       run_ts: dt.datetime, new_make_rows: DataFrame | None = None) -> DataFrame:
    """Models of known makes named by report rows that the model table lacks."""
    if new_make_rows is None:
        new_make_rows = load_report_makes(landing, car_make, run_ts)
    makes = with_new_rows(car_make, new_make_rows)
    cands = model_candidates(landing, "vehiclemake", "vehiclemodel", _batch(), makes)
    return new_models(cands, car_model, run_ts)


def load_report_vehicles(landing: DataFrame, car_make: DataFrame, car_model: DataFrame,
                         vehicles: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """New VINs with their first make, model and year per batch.

    ``car_make`` and ``car_model`` must already include this run's new rows.
    """
    per_batch = first_non_null(
        landing.filter(F.col("vin").isNotNull()).withColumnsRenamed(
            {"vehiclemake": "make", "vehiclemodel": "model", "vehicleyear": "year"}),
        ["request_date", "dealer_ord", "vin"], ["make", "model", "year"],
        [F.col("page_no"), F.col("pos"), F.col("page_id")])
    resolved = make_model_lookup(per_batch, "make", "model", car_make, car_model)
    fresh = anti_join_exact(resolved, sieve(vehicles, F.col("vin"), landing, F.col("vin")), ["vin"])
    first = first_batch_wins(fresh, ["vin"], _batch())
    ts = local_timestamp(run_ts)
    out = first.select(
        "vin", "make_id", "model_id", parse_integer("year").alias("model_year"),
        F.lit(None).cast("string").alias("engine_description"),
        ts.alias("date_updated"), ts.alias("date_created"))
    return out


def vehicles_row(report_vehicles: DataFrame) -> DataFrame:
    """A report vehicle as a full ``vehicles`` row; unknown attributes are NULL."""
    from lotflow.schemas import VEHICLES
    return report_vehicles.select(*[
        F.col(f.name) if f.name in report_vehicles.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in VEHICLES.fields])


def typed_report_views(landing: DataFrame) -> DataFrame:
    return landing.select(
        parse_integer("vdp").alias("vdp"),
        parse_integer("srp").alias("srp"),
        F.col("source"),
        F.col("vin"),
        F.col("date_occurred").try_cast("timestamp_ntz").cast("date").alias("date_occurred"),
        F.col("date_entered").try_cast("timestamp_ntz").alias("date_created"),
        "request_date", "dealer_ord")


def load_report_views(landing: DataFrame, daily_views: DataFrame) -> DataFrame:
    """New daily views matched on VIN (NULL equal), day and the row's own source;
    per VIN only the earliest batch's rows, repeats included.  Rows without a VIN
    never give way to another batch: they may be any vehicle's."""
    typed = typed_report_views(landing)
    fresh = anti_join(typed, daily_views, ["vin", "source", "date_occurred"], null_safe=True)
    first = first_batch_wins(fresh, ["vin", "source", "date_occurred"], _batch(), skip_null=F.col("vin").isNull())
    return first.select("vdp", "srp", "source", "vin", "date_occurred", "date_created")
