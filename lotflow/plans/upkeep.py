"""Checks and repairs of a filled warehouse.

The daily loads only insert.  What they leave behind is looked after here:
repeated keys and broken references, makes and models held twice, vehicles
without attributes, and views whose numbers a feed has since corrected.
A repair that finds nothing to change writes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotflow.functions.parse import local_timestamp
from lotflow.functions.text import normalize_name
from lotflow.operators.merge import anti_join
from lotflow.plans import vehicle_report as R
from lotflow.plans import vin_stats as V
from lotflow.plans.auctions import VEHICLE_TEXT, publish_key
from lotflow.plans.warehouse import Warehouse
from lotflow.session import stage


def _replace(wh: Warehouse, name: str, rows: DataFrame) -> None:
    wh.table(name).replace(rows, f"repair-{uuid.uuid4().hex}")


# --- audit ----------------------------------------------------------------------

def _repeated(rows: DataFrame, *key: Column) -> DataFrame:
    """Rows whose key another row has; NULL equals NULL."""
    names = [f"_k{i}" for i in range(len(key))]
    several = rows.groupBy(*[c.alias(n) for c, n in zip(key, names)]).agg(F.count("*").alias("_n")).where("_n > 1")
    return rows.join(several, reduce(and_, [c.eqNullSafe(several[n]) for c, n in zip(key, names)]), "left_semi")


def _without_vehicle(rows: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rows whose VIN no vehicle has in any letter case.

    Only distinct VINs meet the vehicle table; the rows themselves are then
    looked up among the few VINs that it lacks.
    """
    vin = F.upper("vin")
    lacking = anti_join(rows.where("vin is not null").select(vin.alias("_vin")).distinct(), vehicles, ["_vin"], target_keys=[vin])
    return rows.join(lacking, vin == F.col("_vin"), "left_semi")


def warehouse_findings(car_make: DataFrame, car_model: DataFrame, vehicles: DataFrame, odometer: DataFrame,
                       auctions: DataFrame, daily_views: DataFrame) -> dict[str, DataFrame]:
    """The offending rows of each check, by the check's name."""
    name, vin = normalize_name("name"), F.upper("vin")
    models = car_model.select(F.col("id_car_model").alias("_model"), F.col("id_car_make").alias("_make"))
    other_make = (F.col("model_id") == F.col("_model")) & (F.col("make_id") != F.col("_make"))
    return {
        "make_repeated": _repeated(car_make, name),
        "model_repeated": _repeated(car_model, F.col("id_car_make"), name),
        "model_without_make": anti_join(car_model, car_make, ["id_car_make"]),
        "vehicle_repeated": _repeated(vehicles, vin),
        "vehicle_without_make": anti_join(vehicles, car_make, ["make_id"], target_keys=["id_car_make"]),
        "vehicle_without_model": anti_join(vehicles, car_model, ["model_id"], target_keys=["id_car_model"]),
        "vehicle_make_differs": vehicles.join(models, other_make, "left_semi"),
        "reading_without_vehicle": _without_vehicle(odometer, vehicles),
        "listing_without_vehicle": _without_vehicle(auctions, vehicles),
        "view_without_vehicle": _without_vehicle(daily_views, vehicles),
        "reading_repeated": _repeated(odometer, vin, F.col("date_taken")),
        "listing_repeated": _repeated(auctions, *publish_key(auctions)),
        "view_repeated": _repeated(daily_views, F.col("vin"), F.col("source"), F.col("date_occurred")),
    }


def warehouse_audit(wh: Warehouse) -> DataFrame:
    """Findings per check, none included; the rows found are kept in ``audit_findings`` as JSON, for repair."""
    tables = [wh.table(t).read() for t in ("car_make", "car_model", "vehicles", "odometer", "auctions", "daily_views")]
    found = warehouse_findings(*tables)
    rows = [df.select(F.lit(check).alias("check_name"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("found"))
            for check, df in found.items()]
    kept = wh.insert("audit_findings", lambda _: reduce(DataFrame.unionByName, rows))
    checks = wh.spark.createDataFrame([(check,) for check in found], "check_name string")
    return (checks.join(kept.groupBy("check_name").agg(F.count("*").alias("n")), "check_name", "left")
            .select("check_name", F.coalesce("n", F.lit(0)).cast("long").alias("findings")))


# --- makes and models held twice ---------------------------------------------------

def _superseded(rows: DataFrame, id_col: str, key: Sequence[Column]) -> DataFrame:
    """``old_id``, ``new_id`` and ``name`` of rows that share a key with a row of a higher id."""
    names = [f"_k{i}" for i in range(len(key))]
    keyed = rows.where("name is not null").select(F.col(id_col).alias("old_id"), "name", *[c.alias(n) for c, n in zip(key, names)])
    highest = keyed.groupBy(*names).agg(F.max("old_id").alias("new_id"))
    same = reduce(and_, [keyed[n].eqNullSafe(highest[n]) for n in names])
    return keyed.join(highest, same).where("old_id < new_id").select("old_id", "new_id", "name")


def _repointed(rows: DataFrame, column: str, moved: DataFrame) -> DataFrame:
    """Rows whose ``column`` names the id that stays."""
    ids = moved.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    return (rows.join(ids, F.col(column) == F.col("_old"), "left")
            .withColumn(column, F.coalesce("_new", column)).select(*rows.columns))


def catalog_duplicates_merge(wh: Warehouse) -> DataFrame:
    """Keep one id for each make and model and point models and vehicles to it; one row per removed row.

    Names are compared without regard to case and outer spaces; the highest id stays.
    Vehicles are written before the rows that they pointed to are removed, so a
    repair that was stopped can run again.
    """
    car_make, car_model, vehicles = [wh.table(t).read() for t in ("car_make", "car_model", "vehicles")]
    makes = stage(_superseded(car_make, "id_car_make", [normalize_name("name")]), "merged-makes")
    moved = _repointed(car_model, "id_car_make", makes)
    models = stage(_superseded(moved, "id_car_model", [F.col("id_car_make"), normalize_name("name")]), "merged-models")
    removed = []
    for kind, rows, column in (("make", makes, "make_id"), ("model", models, "model_id")):
        held = vehicles.groupBy(F.col(column).alias("old_id")).agg(F.count("*").alias("vehicles"))
        removed.append(rows.join(held, "old_id", "left").select(
            F.lit(kind).alias("kind"), "old_id", "new_id", "name", F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles")))
    removed = stage(removed[0].unionByName(removed[1]), "removed-names")
    if not removed.isEmpty():
        _replace(wh, "vehicles", _repointed(_repointed(vehicles, "make_id", makes), "model_id", models))
        _replace(wh, "car_model", anti_join(moved, models, ["id_car_model"], target_keys=["old_id"]))
        _replace(wh, "car_make", anti_join(car_make, makes, ["id_car_make"], target_keys=["old_id"]))
    return removed


# --- attributes of known vehicles ----------------------------------------------------

_LARGEST = [*VEHICLE_TEXT, "frame_damage", "salvage_title", "model_year"]
_ANY = ["has_air_conditioner", "prior_paint"]


def vehicle_attribute_fill(wh: Warehouse, staged: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fill the empty attributes of known vehicles from staged listings; the vehicles that gained any, as they are now.

    An attribute takes the largest value of all listings under the VIN in any
    letter case, a flag is true if any listing says so.  Known values never change.
    """
    vehicles = wh.table("vehicles").read()
    merged = staged.where("vin is not null").groupBy(F.upper("vin").alias("_vin")).agg(
        *[F.max(c).alias(f"_{c}") for c in _LARGEST], *[F.bool_or(c).alias(f"_{c}") for c in _ANY])
    gains = reduce(or_, [F.col(c).isNull() & F.col(f"_{c}").isNotNull() for c in _LARGEST + _ANY])
    filled = vehicles.join(merged, F.upper("vin") == F.col("_vin"), "left").withColumn("_gains", gains)
    filled = filled.withColumns({c: F.coalesce(c, f"_{c}") for c in _LARGEST + _ANY} | {
        "date_updated": F.when(F.col("_gains"), local_timestamp(run_ts)).otherwise(F.col("date_updated"))})
    filled = stage(filled.select(*vehicles.columns, "_gains"), "filled-vehicles")
    gained = filled.where("_gains").drop("_gains")
    if not gained.isEmpty():
        _replace(wh, "vehicles", filled.drop("_gains"))
    return gained


# --- corrected views -------------------------------------------------------------------

_VIEW_KEY = ["vin", "source", "date_occurred"]


def corrected_keys(stored: DataFrame, sent: DataFrame) -> DataFrame:
    """Keys of ``sent`` whose stored rows hold other numbers, repeats counted, or that are not stored."""
    both = (sent.select(*_VIEW_KEY, "vdp", "srp", F.lit(1).alias("n"), F.lit(True).alias("sent"))
            .unionByName(stored.select(*_VIEW_KEY, "vdp", "srp", F.lit(-1).alias("n"), F.lit(False).alias("sent"))))
    numbers = both.groupBy(*_VIEW_KEY, "vdp", "srp").agg(F.sum("n").alias("n"), F.bool_or("sent").alias("sent"))
    return (numbers.groupBy(*_VIEW_KEY).agg(F.bool_or("sent").alias("sent"), F.bool_or(F.col("n") != 0).alias("differs"))
            .where("sent and differs").select(*_VIEW_KEY))


def daily_views_correction(wh: Warehouse, pages: DataFrame, dealers: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Bring the view table in line with the stored responses; the table as it is afterwards.

    The rows that both dealer feeds give for a VIN, source and day replace those
    stored, unless the numbers are the same.  Rows that no feed speaks of stay.
    """
    stored = wh.table("daily_views").read()
    none = stored.limit(0)
    sent = V.load_vin_stats_views(pages, dealers, none, run_ts).unionByName(
        R.load_report_views(R.landing_with_batch(pages, dealers, run_ts), none))
    sent = stage(sent.dropna(subset=["vin", "vdp", "srp"]), "sent-views")
    # Only rows of the feeds' own sources can be corrected.
    changed = stage(corrected_keys(stored.where(F.col("source").isin(V.SOURCE, R.SOURCE)), sent), "corrected-views")
    if not changed.isEmpty():
        same = reduce(and_, [sent[c].eqNullSafe(changed[c]) for c in _VIEW_KEY])
        _replace(wh, "daily_views", anti_join(stored, changed, _VIEW_KEY, null_safe=True).unionByName(
            sent.join(changed, same, "left_semi")))
    return wh.table("daily_views").read()
