"""Page checks and scans on stored responses built here.

Every body, dealer id and VIN below is made up for the test.
"""

import datetime as dt
import json

import pytest

from lotflow.plans import auctions as A
from lotflow.plans import vehicle_report as R
from lotflow.plans import vin_stats as V
from lotflow.sources import feeds as S

SCHEMA = ("page_id bigint, feed string, dealer_id string, request_date date, page_no int, status int, "
          "fetched_at timestamp_ntz, body string")
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def page(pid, feed, dealer, day, no, status, body, hour=1):
    return (pid, feed, dealer, day, no, status, dt.datetime.combine(day, dt.time(hour)), body)


def report_body(entries):
    return json.dumps({"TotalMetricsResult": {"vehicleDetailsResult": entries}})


def entry(vin, views=1):
    return {"vehicleInfo": {"vin": vin, "vehicleMake": " ford", "vehicleModel": "Focus", "vehicleYear": 2020},
            "contactSummary": {"searchViews": views, "detailViews": "2"}}


def pages(spark):
    rows = [
        # report dealer R1 day 1: pages 1, 2 ok, 3 is 404, page 4 after the cut
        page(1, "vehicle_report", "R1", D1, 1, 200, report_body([entry("V1"), {"vehicleInfo": None}])),
        page(2, "vehicle_report", "R1", D1, 2, 200, report_body([{"contactSummary": None, "vehicleInfo": {"vin": "V2"}}])),
        page(3, "vehicle_report", "R1", D1, 3, 404, '{"error": "none"}'),
        page(4, "vehicle_report", "R1", D1, 4, 200, report_body([entry("V9")])),
        # report dealer R2 day 1: page 1 is 404, the whole day fails
        page(5, "vehicle_report", "R2", D1, 1, 404, None),
        # report dealer R3 day 2: 401 on page 2
        page(6, "vehicle_report", "R3", D2, 1, 200, report_body([entry("V3")])),
        page(7, "vehicle_report", "R3", D2, 2, 401, None),
        # VIN stats: bad body, a re-fetch where the later copy wins, and numbers as JSON numbers
        page(8, "vin_stats", "G1", D1, 1, 200, '{"stats": []}'),
        page(9, "vin_stats", "G2", D1, 1, 200, json.dumps({"vin_stats": [{"vin": "OLD"}]}), hour=1),
        page(10, "vin_stats", "G2", D1, 1, 200,
             json.dumps({"vin_stats": [{"vin": "A1", "vdps": 12, "srps": "3,4", "extra": None},
                                       {"vin": None, "vdps": "12.0"}]}), hour=5),
        # auctions: never rejected; a 500 page and a body without listings give no rows
        page(11, "auctions", "AUCTIONS", D1, 7, 200, json.dumps({"listings": [
            {"vehicleInformation": {"vin": "X1", "images": [{"largeUrl": "u1"}, {"largeUrl": None}, {"largeUrl": "u2"}],
                                    "sellerTypes": None, "comments": "a\\nb^c"},
             "saleInformation": {"auctionId": 77}, "sellerInformation": None},
            None]})),
        page(12, "auctions", "AUCTIONS", D1, 9, 500, None),
        page(13, "auctions", "AUCTIONS", D2, 1, 200, '{"totalListings": "0"}'),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_feed_response_check(spark):
    got = {(r.feed, r.dealer_id, r.request_date): (r.accepted, r.reason, r.pages)
           for r in S.feed_response_check(pages(spark)).collect()}
    assert got[("vehicle_report", "R1", D1)] == (True, None, 2)
    assert got[("vehicle_report", "R2", D1)] == (False, "not_found", 0)
    assert got[("vehicle_report", "R3", D2)] == (False, "unauthorized", 2)
    assert got[("vin_stats", "G1", D1)] == (False, "bad_body", 1)
    assert got[("vin_stats", "G2", D1)] == (True, None, 1)
    assert got[("auctions", "AUCTIONS", D1)] == (True, None, 2)
    assert got[("auctions", "AUCTIONS", D2)] == (True, None, 1)


def test_feed_page_cutoff(spark):
    kept = sorted(r.page_id for r in S.feed_page_cutoff(pages(spark)).collect())
    assert kept == [1, 2, 6, 7]


def test_report_scan_and_flatten(spark):
    scan = {(r.page_id, r.pos): r for r in S.vehicle_report_scan(pages(spark)).collect()}
    assert sorted(scan) == [(1, 1), (1, 2), (2, 1)]
    assert scan[(1, 1)].search_views == "1" and scan[(1, 1)].has_vehicle
    assert not scan[(1, 2)].has_vehicle
    assert scan[(2, 1)].detail_views is None
    flat = S.vehicle_report_flatten(pages(spark)).collect()
    assert sorted(r.vin for r in flat) == ["V1", "V2"]
    assert {r.vehicleYear for r in flat} == {"2020", None}
    skipped = S.drop_missing_vehicle(pages(spark)).collect()
    assert [(r.dealer_id, r.kept, r.skipped) for r in skipped] == [("R1", 2, 1)]


def test_vin_stats_scan_latest_copy_and_literals(spark):
    got = sorted(S.vin_stats_scan(pages(spark)).collect(), key=lambda r: r.pos)
    assert [(r.page_id, r.pos, r.vin, r.vdps, r.srps) for r in got] == [
        (10, 1, "A1", "12", "3,4"), (10, 2, None, "12.0", None)]
    assert got[0].fields == {"vin": "A1", "vdps": "12", "srps": "3,4", "extra": None}


def test_vin_stats_landing_cleans_and_types(spark):
    run = dt.datetime(2024, 4, 1)
    landing = V.landing_views_carguru(pages(spark), run).collect()
    assert sorted((r.vin, r.vdp, r.srp) for r in landing if r.vin) == [("A1", "12", "3_4")]
    assert all(r.source == "carguru" and r.date_entered == "2024-04-01 00:00:00" for r in landing)
    typed = V.typed_views(V.landing_rows(S.vin_stats_scan(pages(spark)), run)).collect()
    assert sorted((r.vin, r.vdp) for r in typed if r.vin) == [("A1", 12)]
    assert [r.vdp for r in typed if r.vin is None] == [None]


def test_auction_scan_flatten_and_pack(spark):
    scan = sorted(S.auction_feed_scan(pages(spark)).collect(), key=lambda r: r.pos)
    assert [(r.page_id, r.pos, r.auction_id, r.vin) for r in scan] == [(11, 1, "77", "X1"), (11, 2, None, None)]
    landing = sorted(A.landing_auctions(pages(spark)).collect(), key=lambda r: r.pos)
    first = landing[0]
    assert first.images == "u1||||u2" and first.seller_types is None and first.seller_name is None
    assert first.comments == "a b_c"
    packed = sorted(S.pack_lists(pages(spark)).collect(), key=lambda r: r.pos)
    assert [(r.images, r.seller_types, r.n_images) for r in packed] == [("u1||||u2", "", 2), ("", "", 0)]


def test_report_landing_dates(spark):
    landing = R.landing_views_cars_com(pages(spark), dt.datetime(2024, 4, 1, 6, 30)).collect()
    assert {r.date_occurred for r in landing} == {"2024-01-01 00:00:00"}
    assert {r.date_entered for r in landing} == {"2024-04-01 06:30:00"}
    assert {r.vehiclemake for r in landing} == {" ford", None}


@pytest.mark.parametrize("feed, body, leaf", [
    ("auctions", '{"listings": [{"vehicleInformation": {"mileage": %s}}]}', "listings[0].vehicleInformation.mileage"),
    ("vin_stats", '{"vin_stats": [{"vdps": %s, "vin": "a \\" 7.10"}]}', "vin_stats[0]['vdps']"),
    ("vehicle_report", '{"TotalMetricsResult": {"vehicleDetailsResult": [{"vehicleInfo": {"listingPrice": %s}}]}}',
     "TotalMetricsResult.vehicleDetailsResult[0].vehicleInfo.listingPrice")])
def test_numbers_keep_their_digits(spark, feed, body, leaf):
    from lotflow.sources.feeds import parse_body

    numbers = ["1.50", "1e3", "12000.00", "-7", "1234567890123456789012345"]
    pages = spark.createDataFrame([(body % n,) for n in numbers], "body string").coalesce(1)
    found = pages.select(parse_body(feed).alias("b")).selectExpr(f"b.{leaf} as v").collect()
    assert [r.v for r in found] == numbers
