"""Loads that write the warehouse, against plain-Python versions and their own laws.

Rows built here, VINs and credentials of dealers included, are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotflow import jobs
from lotflow.operators.merge import sieve
from lotflow.plans import auctions as A
from lotflow.plans import pipelines as PL
from lotflow.plans import reports as P
from lotflow.plans import vehicle_report as R
from lotflow.plans import vin_stats as V
from lotflow.plans.reconciliation import OUTCOMES
from lotflow.schemas import AUCTION_COLUMNS
from lotflow.session import new_work_dir
from lotflow.sources import files as io
from lotflow.sources import uploads as U

D, TS = dt.date, dt.datetime


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


# --- reconciliation -----------------------------------------------------------

def test_every_received_entry_has_one_outcome(spark, sf_small):
    order = {(r["feed"], r["dealer_id"]): r["dealer_ord"] for r in read(sf_small, "dealers")}
    views = {(r["source"], r["vin"], r["date_occurred"]) for r in read(sf_small, "daily_views")}
    entries = [("vin_stats", "carguru", r.dealer_id, r.date, r.vin, True) for r in jobs.vin_stats_scan(spark, sf_small).collect()]
    entries += [("vehicle_report", "cars.com", r.dealer_id, r.date.date(), r.vin, r.has_vehicle)
                for r in jobs.vehicle_report_scan(spark, sf_small).collect()]
    first = {}
    for feed, source, dealer, day, vin, has in entries:
        if has and vin and (source, vin, day) not in views:
            first[source, vin, day] = min(first.get((source, vin, day), 10**9), order[feed, dealer])
    wanted = defaultdict(Counter)
    for feed, source, dealer, day, vin, has in entries:
        outcome = ("skipped" if not has else "already_loaded" if (source, vin or None, day) in views
                   else "earlier_batch" if vin and order[feed, dealer] > first[source, vin, day] else "inserted")
        wanted[feed, dealer, day][outcome] += 1
    rows = jobs.load_reconciliation(spark, sf_small).collect()
    assert {(r.feed, r.dealer_id, r.request_date): Counter({o: r[o] for o in OUTCOMES if r[o]}) for r in rows if r.received} == wanted
    assert all(r.received == sum(r[o] for o in OUTCOMES) and (r.accepted or not r.received) for r in rows)
    loaded = jobs.load_vin_stats_views(spark, sf_small).count() + jobs.load_report_views(spark, sf_small).count()
    assert sum(r.inserted for r in rows) == loaded > 0


def test_views_without_a_vin_never_give_way(spark):
    day = "2024-01-05 00:00:00"
    rows = [(None, "1", 1), (None, "2", 2), ("V", "3", 1), ("V", "4", 2), ("V", "5", 1), (None, "x", 2)]
    landing = spark.createDataFrame([(vin, n, n, "cars.com", day, day, D(2024, 1, 5), o) for vin, n, o in rows],
                                    "vin string, vdp string, srp string, source string, date_occurred string, "
                                    "date_entered string, request_date date, dealer_ord int")
    views = spark.createDataFrame([], "vin string, source string, date_occurred date")
    found = R.load_report_views(landing, views).collect()
    assert sorted(str(r.vdp) for r in found) == ["1", "2", "3", "5", "None"]
    blocked = spark.createDataFrame([(None, "cars.com", D(2024, 1, 5))], "vin string, source string, date_occurred date")
    assert {r.vin for r in R.load_report_views(landing, blocked).collect()} == {"V"}


# --- archive ------------------------------------------------------------------

def listing(**given):
    row = dict.fromkeys(AUCTION_COLUMNS)
    return row | dict(auction_id="1", vin="V1", auction_end_date="2024-03-01T10:00:00", auction_start_date="2024-02-28",
                      channel="web", sale_date="3/1/2024", auction_location="Here", make_id=" ford ", model_id="Fiesta") | given


def test_archived_listings_are_published_once(spark, tmp_path):
    rows = [listing(comments="nan", mileage="100.0", odometer_units="km", model_year="2018.0", sale_year="2024.0"),
            listing(comments="second copy", mileage="999", images="a||||b"),
            listing(auction_id="2", vin="", comments="no vin", sale_year="2024.5"),
            listing(auction_id="3", vin="V3", comments="published before")]
    archive = spark.createDataFrame([tuple(r[c] for c in AUCTION_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in AUCTION_COLUMNS))
    archive.coalesce(1).write.parquet(f"{tmp_path}/archive")
    wh = jobs.Warehouse(spark, f"{tmp_path}/warehouse")
    key = dict(auction_id="3", vin="V3", sale_channel="web", location="Here", end_date=TS(2024, 3, 1, 10), start_date=TS(2024, 2, 28))
    schema = wh.table("auctions").schema
    wh.seed({"auctions": spark.createDataFrame([tuple(key.get(f.name) for f in schema.fields)], schema)})
    stored = io.archive_scan(spark, f"{tmp_path}/archive")
    counts = PL.archive_publish_job(wh, stored, jobs.RUN_TS)
    assert counts == {"car_make": 1, "car_model": 1, "vehicles": 2, "odometer": 1, "auctions": 2}
    new = {r.auction_id: r for r in wh.table("auctions").read().where("auction_id < 3").collect()}
    assert new["1"].comments == "second copy" and new["1"].images == ["a", "b"] and new["1"].sale_year == 2024
    assert new["2"].vin is None and new["2"].sale_year is None and new["2"].created_at == jobs.RUN_TS
    assert wh.table("odometer").read().first().reading == 62 and wh.table("vehicles").read().where("vin = 'V1'").first().model_year == 2018
    later = PL.archive_publish_job(wh, stored, jobs.RUN_TS + dt.timedelta(days=1))
    assert set(later.values()) == {0} and stored.count() == 4


# --- odometer -----------------------------------------------------------------

def test_rollbacks_match_a_plain_search(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["ab1", "AB1", "Ab2", "c"]), rng.randrange(50), rng.choice([None, *(D(2024, 1, d) for d in range(1, 9))]))
            for _ in range(150)]
    rows += rows[:30]
    wanted = set()
    for vin, reading, day in rows:
        before = [r for v, r, d in rows if v.upper() == vin.upper() and d and day and d < day]
        if before and reading < max(before):
            wanted.add((vin.upper(), day, reading, max(before)))
    found = P.odometer_rollback(spark.createDataFrame(rows, "vin string, reading long, date_taken date").repartition(3)).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted
    assert P.odometer_rollback(spark.createDataFrame([], "vin string, reading long, date_taken date")).count() == 0


# --- uploads ------------------------------------------------------------------

def test_uploads_of_any_columns_share_one_landing_table(spark, tmp_path):
    files = [(1, "D1", ",", 'Zip,VIN,,VIN,Note\r\n00501,a,x,b,"two\r\nlines"\r\n007,,y\r\n'),
             (2, "D2", "^", "vin^No^te\nNA^a\\b"), (3, "D3", ";", ""), (4, "D4", "|", "only|header\n")]
    uploads = spark.createDataFrame([(i, d, sep, bytearray(text.encode("iso-8859-1"))) for i, d, sep, text in files],
                                    "upload_id long, dealer_id string, delimiter string, content binary")
    wh = jobs.Warehouse(spark, f"{tmp_path}/warehouse")
    for run in (1, 2):
        rows = {(r.upload_id, r.dealer_id, r.record_no): r.fields for r in PL.uploads_job(wh, uploads, f"{tmp_path}/files{run}").collect()}
        assert rows == {(1, "D1", 1): {"Zip": "00501", "VIN": "a", "Note": "two  lines"},
                        (1, "D1", 2): {"Zip": "007", "VIN": None, "Note": None},
                        (2, "D2", 1): {"vin": None, "No": "a b", "te": None}}
    text = spark.read.text(f"{tmp_path}/files2").where("upload_id = 1").collect()
    assert [r.value for r in text] == ["Zip^VIN^^VIN^Note", "00501^a^x^b^two  lines", "007^^y"]


def test_long_uploads_leave_in_small_batches(monkeypatch):
    import pandas as pd
    monkeypatch.setattr(U, "BATCH_FIELDS", 40)
    content = "a;b\n" + '1;"x;\n"\n' * 500
    batch = pd.DataFrame({"upload_id": [1, 2], "delimiter": [";", ";"], "content": [content.encode()] * 2})
    parts = list(U._records(iter([batch])))
    assert max(map(len, parts)) <= 10 and sum(map(len, parts)) == 1002
    assert list(pd.concat(parts)["record_no"][:502]) == [*range(501), 0]


# --- landing and late pages ------------------------------------------------------

def test_a_replaced_landing_table_keeps_only_the_last_run(spark, sf_small):
    pages = {r["page_id"]: r["request_date"] for r in read(sf_small, "feed_pages") if r["feed"] == "auctions"}
    split = sorted(pages.values())[len(pages) // 2]
    rows = jobs.landing_replace(spark, sf_small, split).collect()
    landed = jobs.landing_auctions(spark, sf_small).collect()
    assert sorted((r.run, r.page_id, r.pos) for r in rows) == sorted((1 + (pages[r.page_id] >= split), r.page_id, r.pos) for r in landed)
    kept = jobs.landing_replace(spark, sf_small, D(2030, 1, 1)).collect()  # the second run has no rows
    assert sorted((r.run, r.page_id, r.pos) for r in kept) == sorted((run, r.page_id, r.pos) for r in landed for run in (1, 2))


def test_late_pages_load_once(spark, sf_small):
    fetched = sorted(r["fetched_at"] for r in read(sf_small, "feed_pages") if r["feed"] != "auctions")
    cut = fetched[len(fetched) // 2]
    rows = jobs.late_pages_catch_up(spark, sf_small, cut)
    pages, dealers = jobs.table(spark, sf_small, "feed_pages"), jobs.table(spark, sf_small, "dealers")
    views, wanted = jobs.table(spark, sf_small, "daily_views"), []
    for run, seen in ((1, pages.where(F.col("fetched_at") < F.lit(cut))), (2, pages)):
        new = V.load_vin_stats_views(seen, dealers, views, jobs.RUN_TS).unionByName(
            R.load_report_views(R.landing_with_batch(seen, dealers, jobs.RUN_TS), views))
        new = jobs.stage(new, "expected-views")
        wanted += [(run, *r) for r in new.collect()]
        views = views.select(*new.columns).unionByName(new)
    assert Counter(map(tuple, rows.collect())) == Counter(wanted)
    assert {r[0] for r in wanted} == {1, 2}


# --- writes ---------------------------------------------------------------------

def test_inserts_are_stored_and_a_second_one_adds_nothing(spark, sf_small):
    pages, dealers = jobs.table(spark, sf_small, "feed_pages"), jobs.table(spark, sf_small, "dealers")
    staged = jobs.stage(A.stage_auctions(pages, jobs.RUN_TS), "staged")
    landing = jobs.stage(R.landing_with_batch(pages, dealers, jobs.RUN_TS), "landing")
    loads = [("car_make", lambda t: A.load_auction_makes(staged, t, jobs.RUN_TS)),
             ("car_make", lambda t: R.load_report_makes(landing, t, jobs.RUN_TS)),
             ("odometer", lambda t: A.load_odometer(staged, t)),
             ("auctions", lambda t: A.load_auctions(staged, t, jobs.RUN_TS)),
             ("daily_views", lambda t: V.load_vin_stats_views(pages, dealers, t, jobs.RUN_TS)),
             ("daily_views", lambda t: R.load_report_views(landing, t))]
    wh, added = jobs.Warehouse(spark, new_work_dir(spark, "test-inserts")), Counter()
    for name, build in loads:
        added[name] += wh.insert(name, build).count()
        assert wh.table(name).read().count() == added[name] > 0, name
        assert wh.insert(name, build).count() == 0, name


def test_strict_jobs_stop_before_the_warehouse_on_unreadable_values(spark, sf_small):
    pages = jobs.table(spark, sf_small, "feed_pages")
    wh = jobs.open_warehouse(spark, sf_small, listings=False)
    before = wh.table("auctions").segments()
    rejects = {tuple(r) for r in jobs.landing_cast_rejects(spark, sf_small).where("feed = 'auctions'").collect()}
    with pytest.raises(ValueError):
        PL.auctions_job(wh, pages, jobs.RUN_TS, strict=True)
    assert {tuple(r) for r in wh.table("cast_rejects").read().collect()} == rejects != set()
    assert wh.table("auctions").segments() == before


def test_dealers_get_few_files(spark):
    rows = spark.range(0, 4000, 1, 40).select(F.col("id").cast("string").alias("vin"), (F.col("id") % 5).cast("string").alias("dealer_id"))
    path = new_work_dir(spark, "test-partitioned")
    io.write_partitioned(rows, path, "dealer_id")
    files = spark.read.parquet(path).select("dealer_id", F.input_file_name().alias("f")).distinct().groupBy("dealer_id").count()
    assert {r["count"] for r in files.collect()} == {1}


# --- lookups --------------------------------------------------------------------

def test_a_sieve_loses_no_match_and_keeps_little_else(spark):
    target = spark.range(100_000).select(F.col("id").cast("string").alias("vin"), F.lit(1).alias("x"))
    batch = spark.range(99_900, 100_100).select(F.col("id").cast("string").alias("key")).unionByName(spark.sql("select null key"))
    kept = {r.vin for r in sieve(target, F.col("vin"), batch, F.col("key")).collect()}
    assert kept >= {str(i) for i in range(99_900, 100_000)} and len(kept) < 110
    assert sieve(target, F.col("vin"), batch.where("false"), F.col("key")).count() == 0
