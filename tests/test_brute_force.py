"""Queries without reference SQL, checked against plain-Python versions over the same tables."""

import csv
import io
import json
import os

import pyarrow.parquet as pq
import pytest

from lotflow import jobs
from lotflow.schemas import AUCTION_ARCHIVE_KEY, AUCTION_COLUMNS


@pytest.fixture(scope="module")
def tables(sf_mid):
    return sf_mid


def read(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def test_auction_archive_merge_and_counts(spark, tables):
    landing = sorted(jobs.landing_auctions(spark, tables).collect(), key=lambda r: r.page_id)
    pages = {r["page_id"]: r for r in read(tables, "feed_pages")}
    landing.sort(key=lambda r: (pages[r.page_id]["request_date"], pages[r.page_id]["page_no"], r.pos, r.page_id))
    merged = {}
    stored = read(tables, "auction_archive")
    for row in stored:
        row = {c: (None if row[c] == "nan" else row[c]) for c in AUCTION_COLUMNS}
        merged.setdefault(tuple(row[c] for c in AUCTION_ARCHIVE_KEY), tuple(row[c] for c in AUCTION_COLUMNS))
    for r in landing:
        merged.setdefault(tuple(r[c] for c in AUCTION_ARCHIVE_KEY), tuple(r[c] for c in AUCTION_COLUMNS))
    got = sorted((tuple(r) for r in jobs.auction_archive_merge(spark, tables).collect()), key=repr)
    assert got == sorted(merged.values(), key=repr)
    counts = jobs.archive_counts(spark, tables).first()
    assert counts.existing_vins == sum(1 for r in stored if r["vin"] not in (None, "nan"))
    assert counts.final_vins == sum(1 for v in merged.values() if v[AUCTION_COLUMNS.index("vin")] is not None)
    assert counts.batch_rows == len(landing)


def test_json_document_export(spark, tables):
    vehicles = {r["vin"]: r for r in read(tables, "vehicles")}
    for row in jobs.json_document_export(spark, tables).collect():
        doc = json.loads(row.doc)
        src = vehicles[row.vin]
        assert set(doc) == set(src)
        for k, v in src.items():
            if v is None:
                assert doc[k] is None
            elif hasattr(v, "hour"):
                text = v.isoformat()
                assert doc[k] == (text[:-7] if text.endswith(".000000") else text)
            elif hasattr(v, "isoformat"):
                assert doc[k] == v.isoformat()
            else:
                assert doc[k] == v


def test_distinct_vins_within_five_percent(spark, tables):
    exact = {}
    scans = [("auctions", jobs.auction_feed_scan(spark, tables), "request_date"),
             ("vin_stats", jobs.vin_stats_scan(spark, tables), "date"),
             ("vehicle_report", jobs.vehicle_report_scan(spark, tables), "date")]
    for feed, df, day in scans:
        for r in df.collect():
            if r.vin is not None:
                d = r[day].date() if hasattr(r[day], "hour") else r[day]
                exact.setdefault((feed, d), set()).add(r.vin.upper())
    got = {(r.feed, r.day): r.approx_vins for r in jobs.distinct_vins_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, vins in exact.items():
        assert abs(got[key] - len(vins)) <= 0.05 * len(vins)


def test_upload_scan_matches_csv_module(spark, tables):
    expected = []
    for up in read(tables, "dealer_uploads"):
        text = up["content"].decode("iso-8859-1")
        records = list(csv.reader(io.StringIO(text, newline=""), delimiter=up["delimiter"], quotechar='"'))
        header = records[0]
        for record_no, rec in enumerate(records[1:], start=1):
            for col_no, value in enumerate(rec, start=1):
                expected.append((up["upload_id"], record_no, col_no,
                                 header[col_no - 1] if col_no <= len(header) else None, value or None))
    got = [tuple(r) for r in jobs.upload_csv_scan(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
