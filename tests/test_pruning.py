"""Narrowing anti-join targets to the batch's key range never changes which
batch rows are new. Rows are built here, NULL keys included."""

import datetime as dt

from lotflow.operators.merge import anti_join
from lotflow.plans import pipelines as PL

D = dt.date


def test_days_of_keeps_matching_and_null_days(spark):
    target = spark.createDataFrame([("a", D(2024, 1, 1)), ("b", D(2024, 1, 5)), ("c", None), ("d", D(2023, 1, 1))],
                                   "vin string, day date")
    batch = spark.createDataFrame([("a", D(2024, 1, 1)), ("x", D(2024, 1, 3))], "vin string, day date")
    kept = sorted(r.vin for r in PL.days_of(target, "day", batch, "day").collect())
    assert kept == ["a", "c"]
    empty = batch.filter("false")
    assert [r.vin for r in PL.days_of(target, "day", empty, "day").collect()] == ["c"]


def test_days_of_does_not_change_anti_join(spark):
    target = spark.createDataFrame([("a", D(2024, 1, 1)), (None, None), ("b", D(2024, 2, 1))], "vin string, day date")
    batch = spark.createDataFrame([("a", D(2024, 1, 1)), (None, None), ("b", D(2024, 1, 2)), ("c", None)],
                                  "vin string, day date")
    whole = sorted(map(tuple, anti_join(batch, target, ["vin", "day"], null_safe=True).collect()), key=repr)
    pruned_target = PL.days_of(target, "day", batch, "day")
    pruned = sorted(map(tuple, anti_join(batch, pruned_target, ["vin", "day"], null_safe=True).collect()), key=repr)
    assert whole == pruned == sorted([("b", D(2024, 1, 2)), ("c", None)], key=repr)


def test_published_in_range_keeps_sentinel_matches(spark):
    ts = dt.datetime
    auctions = spark.createDataFrame(
        [("1", ts(2024, 3, 1)), ("2", None), ("3", ts(2019, 1, 1)), ("4", ts(2020, 1, 1))],
        "auction_id string, end_date timestamp_ntz")
    staged = spark.createDataFrame([("1", ts(2024, 3, 1)), ("9", None)], "auction_id string, end_date timestamp_ntz")
    kept = sorted(r.auction_id for r in PL.published_in_range(auctions, staged).collect())
    assert kept == ["1", "2", "4"]
    later = spark.createDataFrame([("1", ts(2024, 3, 1))], "auction_id string, end_date timestamp_ntz")
    assert sorted(r.auction_id for r in PL.published_in_range(auctions, later).collect()) == ["1", "2"]
