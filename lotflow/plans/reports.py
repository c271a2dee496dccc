"""Views, exports and checks over the warehouse and the stored feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotflow.functions.parse import (
    parse_boolean,
    parse_integer,
    parse_money,
    parse_timestamp,
    parse_us_date,
)
from lotflow.functions.text import normalize_name
from lotflow.operators.landing import clean_text
from lotflow.operators.merge import anti_join, sequential_ids
from lotflow.operators.lookup import make_lookup
from lotflow.plans import auctions as A
from lotflow.plans import vehicle_report as R
from lotflow.plans import vin_stats as V
from lotflow.plans.dimensions import _max_id, audit_columns
from lotflow.plans.warehouse import Warehouse
from lotflow.session import stage
from lotflow.sources.feeds import auction_feed_scan, vehicle_report_flatten, vehicle_report_scan, vin_stats_scan


def vehicle_dimension_view(vehicles: DataFrame, car_make: DataFrame, car_model: DataFrame) -> DataFrame:
    """Every vehicle with its make and model names as stored (NULL when unknown)."""
    makes = car_make.select(F.col("id_car_make").alias("make_id"), F.col("name").alias("make"))
    models = car_model.select(F.col("id_car_model").alias("model_id"), F.col("name").alias("model"))
    return (vehicles.select("vin", "model_year", "make_id", "model_id")
            .join(makes, "make_id", "left").join(models, "model_id", "left")
            .select("vin", "model_year", "make", "model"))


def vehicle_coverage(vehicles: DataFrame, car_make: DataFrame, car_model: DataFrame, odometer: DataFrame,
                     auctions: DataFrame, daily_views: DataFrame) -> DataFrame:
    """Every vehicle with its names and its numbers of readings, listings and view rows under the same VIN text."""
    rows = vehicle_dimension_view(vehicles, car_make, car_model)
    for name, facts in (("readings", odometer), ("listings", auctions), ("view_rows", daily_views)):
        rows = rows.join(facts.where("vin is not null").groupBy("vin").agg(F.count("*").alias(name)), "vin", "left")
    return rows.select("vin", "make", "model", "model_year",
                       *[F.coalesce(c, F.lit(0)).alias(c) for c in ("readings", "listings", "view_rows")])


def daily_views_by_make(daily_views: DataFrame, vehicles: DataFrame, car_make: DataFrame) -> DataFrame:
    """Views per day, source and make name; unmatched VINs go under NULL.

    Views are first summed per (day, source, vin) so the join sees one row
    per VIN-day, and rows without a VIN never enter the join at all.
    """
    per_vin = (daily_views.groupBy("date_occurred", "source", "vin")
               .agg(F.sum("vdp").alias("vdp"), F.sum("srp").alias("srp"),
                    F.count(F.lit(1)).alias("rows")))
    makes = (vehicles.select("vin", "make_id")
             .join(car_make.select(F.col("id_car_make").alias("make_id"), F.col("name").alias("make")),
                   "make_id", "left")
             .select("vin", "make"))
    matched = per_vin.filter(F.col("vin").isNotNull()).join(makes, "vin", "left")
    unmatched = per_vin.filter(F.col("vin").isNull()).withColumn("make", F.lit(None).cast("string"))
    both = matched.unionByName(unmatched)
    return (both.groupBy("date_occurred", "source", "make")
            .agg(F.sum("vdp").cast("bigint").alias("vdp"), F.sum("srp").cast("bigint").alias("srp"),
                 F.sum("rows").cast("bigint").alias("rows")))


def distinct_vins_approx(pages: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct VINs (upper case) per feed and day, from mergeable sketches."""
    auctions = auction_feed_scan(pages).select(F.lit("auctions").alias("feed"),
                                               F.col("request_date").alias("day"), "vin")
    stats = vin_stats_scan(pages).select(F.lit("vin_stats").alias("feed"), F.col("date").alias("day"), "vin")
    report = vehicle_report_scan(pages).select(F.lit("vehicle_report").alias("feed"),
                                               F.col("date").cast("date").alias("day"), "vin")
    rows = auctions.unionByName(stats).unionByName(report).filter(F.col("vin").isNotNull())
    return (rows.groupBy("feed", "day")
            .agg(F.approx_count_distinct(F.upper("vin"), relative_error).cast("double").alias("approx_vins")))


def _iso_text(c: Column) -> Column:
    return F.regexp_replace(c.cast("string"), " ", "T")


def json_document_export(vehicles: DataFrame) -> DataFrame:
    """Each vehicle as one JSON object of all its columns, nulls kept."""
    fields = []
    for f in vehicles.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = _iso_text(c)
        fields.append(c.alias(f.name))
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return vehicles.select("vin", doc.alias("doc"))


# --- cast rejects -------------------------------------------------------------

_AUCTION_CHECKS = [
    ("sale_date", parse_us_date),
    ("auction_end_date", parse_timestamp),
    ("auction_start_date", parse_timestamp),
    ("as_is", parse_boolean),
    ("certified", parse_boolean),
    ("has_air_conditioning", parse_boolean),
    ("salvage", parse_boolean),
    ("buy_now_price", parse_money),
    ("sale_year", parse_integer),
    ("model_year", parse_integer),
    ("mileage", lambda c: parse_integer(c, bits=64)),
]
_VIN_STATS_CHECKS = [("vdps", parse_integer), ("srps", parse_integer)]
_REPORT_CHECKS = [("detailViews", parse_integer), ("searchViews", parse_integer), ("vehicleYear", parse_integer)]
_LANDED_AS = {"detailViews": "vdp", "searchViews": "srp", "vehicleYear": "vehicleyear"}


def _rejects(df: DataFrame, feed: str, checks) -> DataFrame:
    cells = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"),
                 (F.col(name).isNotNull() & reader(F.col(name)).isNull()).alias("bad"))
        for name, reader in checks])
    return (df.select("page_id", "pos", F.explode(cells).alias("cell"))
            .filter("cell.bad")
            .select(F.lit(feed).alias("feed"), "page_id", "pos",
                    F.col("cell.column_name").alias("column_name"), F.col("cell.value").alias("value")))


def auction_cast_rejects(landing: DataFrame) -> DataFrame:
    """Values of landed listings that their warehouse type cannot read."""
    return _rejects(landing, "auctions", _AUCTION_CHECKS)


def vin_stats_cast_rejects(scanned: DataFrame) -> DataFrame:
    """View counts of scanned VIN statistics that are no whole numbers."""
    return _rejects(clean_text(scanned.select("page_id", "pos", "vdps", "srps"), V.DELIMITER), "vin_stats", _VIN_STATS_CHECKS)


def report_cast_rejects(landing: DataFrame) -> DataFrame:
    """View counts and model years of landed report rows that are no whole numbers, under the feed's names."""
    sent = landing.select("page_id", "pos", *[F.col(c).alias(name) for name, c in _LANDED_AS.items()])
    return _rejects(sent, "vehicle_report", _REPORT_CHECKS)


def landing_cast_rejects(pages: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every landing value of the three feeds that its warehouse type cannot read."""
    report = R.landing_rows(vehicle_report_flatten(pages, keep=("page_id", "pos", "date")), run_ts)
    return (auction_cast_rejects(A.landing_auctions(pages)).unionByName(vin_stats_cast_rejects(vin_stats_scan(pages)))
            .unionByName(report_cast_rejects(report)))


# --- odometer ----------------------------------------------------------------

def odometer_rollback(odometer: DataFrame) -> DataFrame:
    """Readings below an earlier day's highest reading of the same vehicle: tampering, or a wrong entry.

    A vehicle is its VIN in any letter case.  Readings are reduced to one row per
    vehicle and day before they are put in order, so a vehicle with very many
    readings stays small.  Readings without a day cannot be placed and are left out.
    """
    readings = (odometer.where("date_taken is not null")
                .select(F.upper("vin").alias("vin"), "date_taken", "reading").distinct())
    days = readings.groupBy("vin", "date_taken").agg(F.max("reading").alias("highest"))
    earlier = Window.partitionBy("vin").orderBy("date_taken").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("vin", "date_taken", F.max("highest").over(earlier).alias("earlier_max"))
    return (readings.join(days.where("earlier_max is not null"), ["vin", "date_taken"]).where("reading < earlier_max")
            .select("vin", "date_taken", "reading", "earlier_max"))


# --- catalog refresh ----------------------------------------------------------

def make_model_catalog_refresh(pages: DataFrame, dealers: DataFrame, wh: Warehouse, run_ts: dt.datetime) -> DataFrame:
    """New makes and models named by either feed, numbered and appended in one run.

    The first batch of a name is its earliest day across both feeds.
    """
    staged = A.stage_auctions(pages, run_ts).select(
        F.col("make"), F.col("model"), F.col("batch_date").alias("day"))
    report = R.landing_with_batch(pages, dealers, run_ts).select(
        F.col("vehiclemake").alias("make"), F.col("vehiclemodel").alias("model"),
        F.col("request_date").alias("day"))
    car_make, car_model = wh.table("car_make").read(), wh.table("car_model").read()
    named = stage(staged.unionByName(report), "catalog-names")

    make_cands = (named.filter(F.col("make").isNotNull())
                  .groupBy(normalize_name("make").alias("name")).agg(F.min("day").alias("_first")))
    fresh_makes = anti_join(make_cands, car_make, ["name"], target_keys=[normalize_name("name")])
    new_makes = wh.insert("car_make", lambda _: audit_columns(sequential_ids(
        fresh_makes, ["_first", "name"], _max_id(car_make, "id_car_make"), "id_car_make"), run_ts))
    makes = wh.table("car_make").read()
    model_rows = named.filter(F.col("make").isNotNull() & F.col("model").isNotNull())
    model_cands = (make_lookup(model_rows.withColumnRenamed("make", "_make"), "_make", makes)
                   .groupBy("id_car_make", normalize_name("model").alias("name"))
                   .agg(F.min("day").alias("_first")))
    fresh_models = anti_join(model_cands, car_model, ["id_car_make", "name"],
                             target_keys=["id_car_make", normalize_name("name")])
    new_models = wh.insert("car_model", lambda _: audit_columns(sequential_ids(
        fresh_models, ["_first", "id_car_make", "name"], _max_id(car_model, "id_car_model"), "id_car_model"), run_ts))
    return (new_makes.select(F.lit("make").alias("kind"), F.col("id_car_make").alias("id"),
                             "id_car_make", "name")
            .unionByName(new_models.select(F.lit("model").alias("kind"), F.col("id_car_model").alias("id"),
                                           "id_car_make", "name")))
