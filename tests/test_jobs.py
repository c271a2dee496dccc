"""The daily jobs: counts agree with the single loads, reruns add nothing, a
stopped run finishes with the same rows and ids, and results do not depend on
how the input is partitioned."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotflow import jobs
from lotflow.plans import pipelines as PL
from lotflow.plans.warehouse import StepStopped

FACTS = ["car_make", "car_model", "vehicles", "odometer", "auctions", "daily_views"]


def table_rows(wh, name):
    df = wh.table(name).read()
    cols = [f.name for f in df.schema.fields]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def pages(spark, sf_small):
    return jobs.table(spark, sf_small, "feed_pages")


def test_auctions_job_counts_match_loads(spark, sf_small, pages):
    wh = jobs.open_warehouse(spark, sf_small)
    counts = PL.auctions_job(wh, pages, jobs.RUN_TS)
    assert counts["car_make"] == jobs.load_auction_makes(spark, sf_small).count()
    assert counts["car_model"] == jobs.load_auction_models(spark, sf_small).count()
    assert counts["vehicles"] == jobs.load_auction_vehicles(spark, sf_small).count()
    assert counts["odometer"] == jobs.load_odometer(spark, sf_small).count()
    assert counts["auctions"] == jobs.load_auctions(spark, sf_small).count()
    assert counts["auction_archive"] == jobs.auction_archive_merge(spark, sf_small).count()
    assert counts["landing_auctions"] == jobs.landing_auctions(spark, sf_small).count()
    again = PL.auctions_job(wh, pages, jobs.RUN_TS + dt.timedelta(days=1))
    assert all(again[t] == 0 for t in ["car_make", "car_model", "vehicles", "odometer", "auctions"])
    assert again["auction_archive"] == counts["auction_archive"]


def test_vin_stats_and_report_jobs_rerun_adds_nothing(spark, sf_small, pages):
    dealers = jobs.table(spark, sf_small, "dealers")
    wh = jobs.open_warehouse(spark, sf_small)
    first = PL.vin_stats_job(wh, pages, dealers, jobs.RUN_TS)
    assert first["daily_views"] == jobs.load_vin_stats_views(spark, sf_small).count()
    assert first["vin_stats_archive"] == jobs.vin_stats_archive_merge(spark, sf_small).count()
    assert not wh.landing("views_carguru", None).exists()
    report = PL.vehicle_report_job(wh, pages, dealers, jobs.RUN_TS)
    assert report["landing_views_cars_com"] == jobs.landing_views_cars_com(spark, sf_small).count()
    later = jobs.RUN_TS + dt.timedelta(days=1)
    assert PL.vin_stats_job(wh, pages, dealers, later)["daily_views"] == 0
    again = PL.vehicle_report_job(wh, pages, dealers, later)
    assert all(again[t] == 0 for t in ["car_make", "car_model", "vehicles", "daily_views"])


@pytest.mark.parametrize("job", ["auctions", "vin_stats", "vehicle_report"])
def test_finished_run_does_not_parse_its_pages_into_rows_again(spark, sf_small, pages, job, monkeypatch):
    others = [] if job == "auctions" else [jobs.table(spark, sf_small, "dealers")]
    wh, staged, stage = jobs.open_warehouse(spark, sf_small), [], jobs.Warehouse.stage
    monkeypatch.setattr(jobs.Warehouse, "stage", lambda self, df, label: staged.append(label) or stage(self, df, label))
    first = getattr(PL, f"{job}_job")(wh, pages, *others, jobs.RUN_TS)
    assert len(staged) > 2
    staged.clear()
    again = getattr(PL, f"{job}_job")(wh, pages, *others, jobs.RUN_TS)
    assert staged == [f"{job}-pages", f"{job}-rejected"]
    loaded = {"car_make", "car_model", "vehicles", "odometer", "auctions", "daily_views"}
    assert again == {name: 0 if name in loaded else rows for name, rows in first.items()}


@pytest.mark.parametrize("stop_after", [0, 4, 5])
def test_stopped_auctions_job_finishes_with_same_rows(spark, sf_small, pages, stop_after):
    whole = jobs.open_warehouse(spark, sf_small)
    PL.auctions_job(whole, pages, jobs.RUN_TS)
    resumed = jobs.open_warehouse(spark, sf_small)
    seen = []

    def stop(name):
        seen.append(name)
        if len(seen) > stop_after:
            raise StepStopped(name)

    with pytest.raises(StepStopped):
        PL.auctions_job(resumed, pages, jobs.RUN_TS, stop=stop)
    PL.auctions_job(resumed, pages, jobs.RUN_TS)
    for name in ["auction_archive"] + FACTS[:-1]:
        assert table_rows(resumed, name) == table_rows(whole, name), name


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    pages = jobs.table(spark, sf_small, "feed_pages")
    from lotflow.plans import auctions as A
    a = A.stage_auctions(pages.coalesce(1), jobs.RUN_TS)
    b = A.stage_auctions(pages.repartition(7, F.col("page_id")), jobs.RUN_TS)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_daily_cycle_shares_one_warehouse(spark, sf_small):
    cycle = {(r.job, r.target): r.rows for r in jobs.daily_cycle_load(spark, sf_small).collect()}
    alone = {r.target: r.rows for r in jobs.vehicle_report_daily_load(spark, sf_small).collect()}
    auction_makes = cycle[("auctions", "car_make")]
    assert cycle[("vehicle_report", "car_make")] <= alone["car_make"]
    assert cycle[("vehicle_report", "car_make")] + auction_makes >= alone["car_make"]
    assert cycle[("vin_stats", "daily_views")] == jobs.load_vin_stats_views(spark, sf_small).count()


def test_compaction_keeps_rows_and_supersedes_segments(spark):
    from lotflow.plans.warehouse import Warehouse
    from lotflow.session import new_work_dir

    wh = Warehouse(spark, new_work_dir(spark, "test-compact"))
    views = wh.table("daily_views")
    schema = "vdp int, srp int, source string, vin string, date_occurred date, date_created timestamp_ntz"
    first = spark.createDataFrame([(1, 2, "carguru", "V1", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2))], schema)
    second = spark.createDataFrame([(None, 5, "other", None, dt.date(2024, 1, 2), dt.datetime(2024, 1, 3))] * 2, schema)
    views.append(first, "a")
    views.append(second, "b")
    before = sorted(map(repr, views.read().collect()))
    assert views.live_segments() == 2
    assert views.compact("c", files=1) == 3
    assert views.live_segments() == 1
    assert sorted(map(repr, views.read().collect())) == before
    views.append(first, "d")
    assert views.count() == 4


@pytest.mark.parametrize("job", ["auctions", "vin_stats", "vehicle_report"])
def test_new_pages_load_under_a_repeated_run_time(spark, sf_small, pages, job):
    dealers = jobs.table(spark, sf_small, "dealers")
    days = sorted(r.request_date for r in pages.where(F.col("feed") == job).select("request_date").collect())
    is_early = F.col("request_date") < F.lit(days[len(days) // 2])
    # Made up: later auction pages repeat earlier listings in the smallest tables, so theirs get other ids.
    pages = pages.withColumn("body", F.when(is_early, F.col("body")).otherwise(F.replace("body", F.lit('"AU0'), F.lit('"AU9'))))
    early = pages.where(is_early)

    def load(wh, rows, run_ts):
        if job == "auctions":
            return PL.auctions_job(wh, rows, run_ts)
        return getattr(PL, f"{job}_job")(wh, rows, dealers, run_ts)

    results = []
    for hours in (0, 1):
        wh = jobs.Warehouse(spark, jobs.new_work_dir(spark, "test-warehouse"))  # empty, so every listing is new
        load(wh, early, jobs.RUN_TS)
        results.append(load(wh, pages, jobs.RUN_TS + dt.timedelta(hours=hours)))
    assert results[0] == results[1]
    assert results[0]["daily_views" if job != "auctions" else "auctions"] > 0


def test_jobs_start_without_an_archive(spark, sf_small, tmp_path):
    for name in ("feed_pages", "dealers", *jobs.WAREHOUSE_TABLES):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf_small}/{name}.parquet")
    merged = jobs.auction_archive_merge(spark, str(tmp_path)).count()
    counts = {r.target: r.rows for r in jobs.auctions_daily_load(spark, str(tmp_path)).collect()}
    assert counts["auction_archive"] == merged > 0
    assert jobs.archive_counts(spark, str(tmp_path)).count() == 1
