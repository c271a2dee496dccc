"""Physical plans: filters reach the Parquet scan, anti-joins are anti-joins, page bodies
and the whole VIN column stay where they are read, and no load runs Python per row or
builds a cartesian product."""

import re

import pytest

from lotflow import jobs
from lotflow.plans import auctions as A
from lotflow.plans import vehicle_report as R
from lotflow.plans import vin_stats as V


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def load(spark, folder, name):
    """A load's rows before they are written."""
    def table(t):
        return jobs.table(spark, folder, t)

    pages, dealers = table("feed_pages"), table("dealers")
    staged, landing = A.stage_auctions(pages, jobs.RUN_TS), R.landing_with_batch(pages, dealers, jobs.RUN_TS)
    return {
        "load_vin_stats_views": lambda: V.load_vin_stats_views(pages, dealers, table("daily_views"), jobs.RUN_TS),
        "load_report_views": lambda: R.load_report_views(landing, table("daily_views")),
        "load_odometer": lambda: A.load_odometer(staged, table("odometer")),
        "load_auctions": lambda: A.load_auctions(staged, table("auctions"), jobs.RUN_TS),
        "load_auction_makes": lambda: A.load_auction_makes(staged, table("car_make"), jobs.RUN_TS),
        "load_auction_vehicles": lambda: A.load_auction_vehicles(
            staged, table("car_make"), table("car_model"), table("vehicles"), jobs.RUN_TS),
        "load_report_vehicles": lambda: R.load_report_vehicles(
            landing, table("car_make"), table("car_model"), table("vehicles"), jobs.RUN_TS),
        "stage_auctions": lambda: staged,
        "daily_views_by_make": lambda: jobs.daily_views_by_make(spark, folder),
    }[name]()


LOADS = ["load_vin_stats_views", "load_report_views", "load_odometer", "load_auctions", "load_auction_makes",
         "load_auction_vehicles", "load_report_vehicles", "stage_auctions", "daily_views_by_make"]


@pytest.mark.parametrize("name", LOADS)
def test_no_python_or_cartesian(spark, sf_small, name):
    text = plan(load(spark, sf_small, name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


@pytest.mark.parametrize("name", ["load_vin_stats_views", "load_report_views", "load_odometer", "load_auctions"])
def test_inserts_use_anti_joins(spark, sf_small, name):
    assert "LeftAnti" in plan(load(spark, sf_small, name))


def branches(df):
    """Every operator of the physical plan with the operators below it."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(re.match(r"[\s:+-]*", line).group()) for line in lines]
    for i, line in enumerate(lines):
        below = []
        for j in range(i + 1, len(lines)):
            if depth[j] <= depth[i]:
                break
            below.append(lines[j])
        yield line, below


@pytest.fixture
def shuffled_joins(spark):
    """No table is small enough to be sent to every task unless the code says so."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name", ["auction_feed_scan", "vin_stats_scan", "vehicle_report_scan"])
def test_bodies_are_never_shuffled(spark, sf_small, shuffled_joins, name):
    found = list(branches(getattr(jobs, name)(spark, sf_small)))
    bodies = [below for line, below in found if "Exchange" in line and any("body#" in b for b in below)]
    assert all(any("Generate posexplode" in b for b in below) for below in bodies)
    assert any("Generate posexplode" in line for line, _ in found)


@pytest.mark.parametrize("name", ["load_auction_vehicles", "load_report_vehicles"])
def test_known_vins_are_sieved_before_they_are_shuffled(spark, sf_small, shuffled_joins, name):
    scans = [below for line, below in branches(load(spark, sf_small, name))
             if "Exchange hashpartitioning" in line and any("vehicles.parquet" in b for b in below)]
    assert scans and all(any("BroadcastHashJoin" in b for b in below) for below in scans)


def test_feed_filter_is_pushed_to_scan(spark, sf_small):
    text = plan(jobs.vin_stats_scan(spark, sf_small))
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,vin_stats)" in text


def test_views_scan_reads_only_needed_columns(spark, sf_small):
    text = plan(jobs.daily_views_by_make(spark, sf_small))
    assert "ReadSchema: struct<vdp:int,srp:int,source:string,vin:string,date_occurred:date>" in text
