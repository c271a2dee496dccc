"""Make and model lookups against the dimension tables.

Names match on their normalised form.  When a dimension already holds the
same normalised name more than once, the highest id wins, so every lookup
returns at most one id per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.functions.text import normalize_name


def make_ids(car_make: DataFrame) -> DataFrame:
    """One row per normalised make name with its highest id."""
    return (car_make.groupBy(normalize_name("name").alias("_make_norm"))
            .agg(F.max("id_car_make").alias("id_car_make")))


def make_lookup(df: DataFrame, make_col: str, car_make: DataFrame) -> DataFrame:
    """Add ``id_car_make`` for rows whose make name matches; others are dropped."""
    ids = make_ids(car_make)
    return (df.join(ids, normalize_name(make_col) == ids["_make_norm"], "inner")
            .drop("_make_norm"))


def make_model_dimension(car_make: DataFrame, car_model: DataFrame) -> DataFrame:
    """Every model whose make exists, with both ids and both stored names."""
    makes = car_make.select("id_car_make", F.col("name").alias("make"))
    return (car_model.select("id_car_model", "id_car_make", F.col("name").alias("model"))
            .join(makes, "id_car_make", "inner")
            .select("id_car_model", "id_car_make", "make", "model"))


def model_ids(car_make: DataFrame, car_model: DataFrame) -> DataFrame:
    """One row per normalised (make, model) pair: the highest model id and its make id."""
    dim = make_model_dimension(car_make, car_model)
    best = F.max(F.struct("id_car_model", "id_car_make"))
    return (dim.groupBy(normalize_name("make").alias("_make_norm"),
                        normalize_name("model").alias("_model_norm"))
            .agg(best.alias("_best"))
            .select("_make_norm", "_model_norm",
                    F.col("_best.id_car_model").alias("model_id"),
                    F.col("_best.id_car_make").alias("make_id")))


def make_model_lookup(df: DataFrame, make_col: str, model_col: str,
                      car_make: DataFrame, car_model: DataFrame) -> DataFrame:
    """Add ``make_id`` and ``model_id``; rows lacking either match are dropped."""
    ids = model_ids(car_make, car_model)
    cond = ((normalize_name(make_col) == ids["_make_norm"])
            & (normalize_name(model_col) == ids["_model_norm"]))
    return df.join(ids, cond, "inner").drop("_make_norm", "_model_norm")
