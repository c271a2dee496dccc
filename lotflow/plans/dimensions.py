"""New makes and models, shared by the auction and vehicle report loads.

A name is new when the dimension lacks its normalised form.  New rows get
ids that continue after the largest existing id, in the order of the batch
in which each name first appears and then by name, so a job over many days
numbers them as one run per day would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotflow.functions.parse import local_timestamp
from lotflow.functions.text import normalize_name
from lotflow.operators.lookup import make_lookup
from lotflow.operators.merge import anti_join, sequential_ids


def audit_columns(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Type 1 and the run time as both creation and update time."""
    ts = local_timestamp(run_ts)
    return df.withColumns({"id_car_type": F.lit(1).cast("int"), "date_created": ts, "date_updated": ts})


def _max_id(table: DataFrame, col: str) -> int:
    """Largest id of a dimension, 0 when it is empty (one scalar)."""
    value = table.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def make_candidates(df: DataFrame, make_col: str, batch: Sequence[Column]) -> DataFrame:
    """Normalised make names with the earliest batch that names them."""
    b = F.struct(*[c.alias(f"_b{i}") for i, c in enumerate(batch)])
    return (df.filter(F.col(make_col).isNotNull())
            .select(normalize_name(make_col).alias("name"), b.alias("_batch"))
            .groupBy("name").agg(F.min("_batch").alias("_first")))


def new_makes(candidates: DataFrame, car_make: DataFrame, run_ts: dt.datetime,
              with_ids: bool = True) -> DataFrame:
    """Makes the dimension lacks, one row per normalised name, with ids."""
    fresh = anti_join(candidates, car_make, ["name"], target_keys=[normalize_name("name")])
    if not with_ids:
        return fresh
    numbered = sequential_ids(fresh, ["_first", "name"], _max_id(car_make, "id_car_make"), "id_car_make")
    return audit_columns(numbered, run_ts).select(
        "id_car_make", "name", "id_car_type", "date_created", "date_updated")


def model_candidates(df: DataFrame, make_col: str, model_col: str, batch: Sequence[Column],
                     makes: DataFrame) -> DataFrame:
    """(make id, normalised model) pairs of known makes with their earliest batch."""
    b = F.struct(*[c.alias(f"_b{i}") for i, c in enumerate(batch)])
    named = (df.filter(F.col(make_col).isNotNull() & F.col(model_col).isNotNull())
             .select(F.col(make_col).alias("_make"), normalize_name(model_col).alias("name"),
                     b.alias("_batch")))
    return (make_lookup(named, "_make", makes)
            .groupBy("id_car_make", "name").agg(F.min("_batch").alias("_first")))


def new_models(candidates: DataFrame, car_model: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Models the dimension lacks for their make, with ids."""
    fresh = anti_join(candidates, car_model, ["id_car_make", "name"],
                      target_keys=["id_car_make", normalize_name("name")])
    numbered = sequential_ids(fresh, ["_first", "id_car_make", "name"],
                              _max_id(car_model, "id_car_model"), "id_car_model")
    return audit_columns(numbered, run_ts).select(
        "id_car_model", "id_car_make", "name", "id_car_type", "date_created", "date_updated")


def with_new_rows(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """A dimension as it reads once ``new_rows`` are appended."""
    return table.unionByName(new_rows.select(*table.columns))
