"""Checks and repairs of a warehouse, and dealer histories, against plain-Python versions.

All rows built here, VINs, dealers and prices included, are made up for the tests.
"""

import datetime as dt
import json
import random
from collections import Counter
from decimal import Decimal

import pytest

from lotflow import jobs
from lotflow.plans import market as X
from lotflow.plans import upkeep as W
from lotflow.schemas import WAREHOUSE
from lotflow.session import new_work_dir

TS = dt.datetime(2024, 1, 1)


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


@pytest.fixture
def warehouse(spark):
    """A warehouse of given rows; columns that a row does not name are NULL."""
    def fill(**tables):
        wh = jobs.Warehouse(spark, new_work_dir(spark, "test-upkeep"))
        for name, rows in tables.items():
            schema = WAREHOUSE[name]
            wh.table(name).append(spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema), "seed")
        return wh
    return fill


def stored(wh, name, *columns):
    return Counter(tuple(r) for r in wh.table(name).read().select(*columns).collect())


# --- audit -----------------------------------------------------------------------

def test_audit_counts_and_keeps_every_offending_row(warehouse):
    listing = dict(auction_id="1", vin="a", sale_channel="web")
    wh = warehouse(
        car_make=[dict(id_car_make=1, name="Ford"), dict(id_car_make=2, name=" FORD"), dict(id_car_make=3, name="Audi")],
        car_model=[dict(id_car_model=1, id_car_make=1, name="Ka"), dict(id_car_model=2, id_car_make=1, name="KA"),
                   dict(id_car_model=3, id_car_make=9, name="Ka")],
        vehicles=[dict(vin="A", make_id=1, model_id=1), dict(vin="a", make_id=3, model_id=1), dict(vin="b", make_id=8, model_id=7)],
        odometer=[dict(vin="A", reading=1), dict(vin="a", reading=2), dict(vin="z", reading=1, date_taken=day(1))],
        auctions=[listing, listing | dict(start_date=dt.datetime(2020, 1, 1)), dict(vin=None), dict(vin="y")],
        daily_views=[dict(vin="A", source="s"), dict(vin="a", source="s"), dict(vin=None, source="s"), dict(vin=None, source="s")])
    found = {r.check_name: r.findings for r in W.warehouse_audit(wh).collect()}
    assert found == dict(
        make_repeated=2, model_repeated=2, model_without_make=1, vehicle_repeated=2, vehicle_without_make=1,
        vehicle_without_model=1, vehicle_make_differs=1, reading_without_vehicle=1, listing_without_vehicle=1,
        view_without_vehicle=0, reading_repeated=2, listing_repeated=2, view_repeated=2)
    kept = wh.table("audit_findings").read().where("check_name = 'make_repeated'").collect()
    assert {json.loads(r.found)["id_car_make"] for r in kept} == {1, 2}


def test_audit_of_an_empty_warehouse_lists_every_check(warehouse):
    rows = W.warehouse_audit(warehouse()).collect()
    assert len(rows) == 13 and not any(r.findings for r in rows)


# --- makes and models --------------------------------------------------------------

def test_duplicate_makes_and_models_are_merged_once(warehouse):
    wh = warehouse(
        car_make=[dict(id_car_make=i, name=n) for i, n in [(1, "Ford"), (2, " ford "), (5, "FORD"), (3, "Audi")]],
        car_model=[dict(id_car_model=i, id_car_make=m, name=n) for i, m, n in
                   [(1, 1, "Ka"), (2, 2, "KA"), (3, 5, "Focus"), (4, 3, "Ka"), (6, 77, "Ka")]],
        vehicles=[dict(vin=v, make_id=m, model_id=k) for v, m, k in [("a", 1, 1), ("b", 2, 2), ("c", 1, 99), ("d", 88, 4)]])
    removed = {tuple(r) for r in W.catalog_duplicates_merge(wh).collect()}
    assert removed == {("make", 1, 5, "Ford", 2), ("make", 2, 5, " ford ", 1), ("model", 1, 2, "Ka", 1)}
    assert stored(wh, "car_make", "id_car_make", "name") == Counter([(5, "FORD"), (3, "Audi")])
    assert stored(wh, "car_model", "id_car_model", "id_car_make") == Counter([(2, 5), (3, 5), (4, 3), (6, 77)])
    after = stored(wh, "vehicles", "vin", "make_id", "model_id")
    assert after == Counter([("a", 5, 2), ("b", 5, 2), ("c", 5, 99), ("d", 88, 4)])
    segments = wh.table("vehicles").segments()
    assert W.catalog_duplicates_merge(wh).count() == 0 and wh.table("vehicles").segments() == segments


# --- attributes ----------------------------------------------------------------------

def test_only_empty_attributes_are_filled(spark, warehouse):
    wh = warehouse(vehicles=[dict(vin="ab", fuel_type="gas", date_updated=TS), dict(vin="AB", prior_paint=False, date_updated=TS),
                             dict(vin="c", date_updated=TS)])
    columns = [*W._LARGEST, *W._ANY]
    types = {f.name: f.dataType.simpleString() for f in WAREHOUSE["vehicles"].fields}
    listings = [dict(vin="Ab", fuel_type="diesel", model_year=2001, prior_paint=False), dict(vin="aB", model_year=2003, prior_paint=True),
                dict(vin="c"), dict(vin=None, fuel_type="x"), dict(vin="unknown", fuel_type="x")]
    staged = spark.createDataFrame([tuple(r.get(c) for c in ["vin", *columns]) for r in listings],
                                   ", ".join(f"{c} {types[c]}" for c in ["vin", *columns]))
    gained = W.vehicle_attribute_fill(wh, staged, jobs.RUN_TS).select("vin", "fuel_type", "model_year", "prior_paint", "date_updated")
    wanted = [("ab", "gas", 2003, True, jobs.RUN_TS), ("AB", "diesel", 2003, False, jobs.RUN_TS)]
    assert Counter(map(tuple, gained.collect())) == Counter(wanted)
    assert stored(wh, "vehicles", *gained.columns) == Counter([*wanted, ("c", None, None, None, TS)])
    assert W.vehicle_attribute_fill(wh, staged, jobs.RUN_TS + dt.timedelta(1)).count() == 0


# --- views -----------------------------------------------------------------------------

def test_views_follow_the_stored_responses(spark, sf_small):
    wh = jobs._warehouse(spark, sf_small, "daily_views")
    columns, key = ["vdp", "srp", "source", "vin", "date_occurred"], (2, 3, 4)
    before = stored(wh, "daily_views", *columns)
    pages, dealers = jobs.table(spark, sf_small, "feed_pages"), jobs.table(spark, sf_small, "dealers")
    empty = wh.table("daily_views").read().limit(0)
    sent = W.V.load_vin_stats_views(pages, dealers, empty, jobs.RUN_TS).unionByName(
        W.R.load_report_views(W.R.landing_with_batch(pages, dealers, jobs.RUN_TS), empty)).select(*columns)
    sent = Counter(tuple(r) for r in sent.collect() if None not in (r.vdp, r.srp, r.vin))
    known = {tuple(r[i] for i in key) for r in sent}
    wanted = sent + Counter({r: n for r, n in before.items() if tuple(r[i] for i in key) not in known})
    rows = W.daily_views_correction(wh, pages, dealers, jobs.RUN_TS)
    assert Counter(tuple(r) for r in rows.select(*columns).collect()) == wanted != before
    segments = wh.table("daily_views").segments()
    W.daily_views_correction(wh, pages, dealers, jobs.RUN_TS + dt.timedelta(1))
    assert wh.table("daily_views").segments() == segments


def test_equal_numbers_count_repeats(spark):
    schema = "vin string, source string, date_occurred date, vdp int, srp int"
    rows = {"same": ([1, 1, 2], [2, 1, 1]), "fewer": ([1, 1], [1]), "new": ([], [3]), "old": ([3], []), "null": ([None], [0])}
    old, new = [spark.createDataFrame([(vin, "s", day(0), n, 1) for vin, both in rows.items() for n in both[side]], schema) for side in (0, 1)]
    assert {r.vin for r in W.corrected_keys(old, new).collect()} == {"fewer", "new", "null"}


# --- dealers ----------------------------------------------------------------------------

LANDING = ("dealer_id string, dealer_ord int, vin string, request_date date, page_no int, pos int, page_id long, listingprice string")


def landed(rng, n=400):
    orders = {"D1": 2, "D2": 1, "D3": None}
    return [(d, orders[d], rng.choice(["a", "A", "b", None]), day(rng.randrange(25)), rng.randrange(2), i, i,
             rng.choice(["10", "10.00", "12.5", "x", None])) for i, d in enumerate(rng.choices(list(orders), k=n))]


def price(text):
    return Decimal(text).quantize(Decimal("0.01")) if text and text != "x" else None


def test_price_periods_match_a_plain_walk(spark):
    rows = landed(random.Random(3), 150)
    days = {}
    for d, _, vin, date, page, pos, _, text in sorted(rows, key=lambda r: (r[4], r[5])):
        if vin and price(text) is not None:
            days.setdefault((d, vin), {}).setdefault(date, price(text))
    wanted = set()
    for vehicle, prices in days.items():
        periods = []
        for date, amount in sorted(prices.items()):
            if periods and periods[-1][2] == amount:
                periods[-1][1] = date
            else:
                periods.append([date, date, amount])
        for i, (start, last, amount) in enumerate(periods):
            wanted.add((*vehicle, start, periods[i + 1][0] if i + 1 < len(periods) else None, last, amount,
                        amount - periods[i - 1][2] if i else None))
    found = X.listing_price_history(spark.createDataFrame(rows, LANDING).repartition(3)).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_auctioned_vehicles_are_followed_to_the_first_dealer(spark):
    rng = random.Random(4)
    rows = landed(rng, 60)
    sold = [(rng.choice(["a", "A", "B", None]), rng.choice([None, *map(day, range(25))]), rng.choice([None, Decimal("9.00"), Decimal("11.00")]))
            for _ in range(16)]
    sold += sold[:4]
    wanted = set()
    days = {(v.upper(), d) for v, d, _ in sold if v and d}
    for vin, date in days:
        later = min((d for v, d in days if v == vin and d > date), default=dt.date.max)
        amount = max((p for v, d, p in sold if v and v.upper() == vin and d == date and p), default=None)
        entries = [(r[3], r[1] or 99, r[0], r[4], r[5], price(r[7])) for r in rows if r[2] and r[2].upper() == vin and date < r[3] <= later]
        if entries:
            listed, _, dealer, _, _, asked = min(entries, key=lambda e: e[:5])
            wanted.add((vin, date, amount, listed, dealer, asked, (listed - date).days, asked - amount if asked and amount else None))
    auctions = spark.createDataFrame(sold, "vin string, sale_date date, buy_now_price decimal(19,2)")
    found = X.auction_to_dealer(auctions, spark.createDataFrame(rows, LANDING).repartition(3)).collect()
    assert len(found) == len(wanted) > 5 and {tuple(r) for r in found} == wanted


def test_every_open_day_is_planned_once(spark):
    rng = random.Random(6)
    dealers = [("f", "D1"), ("f", "D2"), ("g", "D1"), ("g", "never"), ("f", "D1")]
    state = {(f, d, day(n)): rng.random() < 0.6 for f, d in [*dealers, ("f", "unknown")] for n in range(12) if d != "never" and rng.random() < 0.7}
    wanted = set()
    for feed, dealer in set(dealers):
        run = []
        for n in range(2, 12):
            accepted = state.get((feed, dealer, day(n)))
            run = [] if accepted else [*run, (n, accepted)]
            if run and (n == 11 or state.get((feed, dealer, day(n + 1)))):
                kinds = Counter(kind for _, kind in run)
                wanted.add((feed, dealer, day(run[0][0]), day(n), kinds[None], kinds[False]))
    checks = spark.createDataFrame([(*k, ok) for k, ok in state.items()], "feed string, dealer_id string, request_date date, accepted boolean")
    names = spark.createDataFrame(dealers, "feed string, dealer_id string")
    found = X.backfill_plan(names, checks, day(2), day(11)).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted
    assert X.backfill_plan(names, checks, None, None).count() == X.backfill_plan(names, checks, day(5), day(1)).count() == 0
