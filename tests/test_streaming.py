"""Streaming loads against a brute-force replay written in plain Python.

Stored pages are dropped as files in arrival order in two waves; the stream
restarts from its checkpoint between them.
"""

import json
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotflow import jobs
from lotflow.session import new_work_dir
from lotflow.streaming import feeds_stream as FS

TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
          "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null"}


def clean(value, delimiter):
    if value is None:
        return None
    text = re.sub(r"\\[nr]|[\n\r\\]", " ", value).replace(delimiter, "_")
    return None if text in TOKENS else text


def text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value)


def integer(value):
    if value is None or not re.fullmatch(r" *[+-]?\d+ *", value):
        return None
    n = int(value.strip())
    return n if -2**31 <= n < 2**31 else None


def drop_in_waves(spark, pages, folder, waves=2, chunks=4):
    order = Window.orderBy("fetched_at", "page_id")
    chunked = pages.select(*FS.FEED_PAGES.fieldNames()).withColumn("_c", F.ntile(chunks).over(order))
    per_wave = chunks // waves
    for w in range(waves):
        for c in range(w * per_wave + 1, (w + 1) * per_wave + 1):
            (chunked.filter(F.col("_c") == c).drop("_c").coalesce(1)
             .write.mode("append").parquet(folder))
        yield


def arrival(pages):
    return sorted(pages.collect(), key=lambda p: (p.fetched_at, p.page_id))


@pytest.fixture(scope="module")
def tables(sf_mid):
    return sf_mid


def test_vin_stats_stream_matches_replay(spark, tables):
    pages = jobs.table(spark, tables, "feed_pages").filter(F.col("feed") == "vin_stats")
    wh = jobs.open_warehouse(spark, tables)
    source, checkpoint = new_work_dir(spark, "t-src"), new_work_dir(spark, "t-ckpt")
    for _ in drop_in_waves(spark, pages, source):
        FS.run_vin_stats_stream(spark, source, wh, checkpoint, jobs.RUN_TS)
    got = sorted(map(tuple, FS.rows_written_by(wh.table("daily_views"), "vin_stats").collect()), key=repr)

    existing = {(r.vin, r.date_occurred) for r in jobs.table(spark, tables, "daily_views").collect()
                if r.source == "carguru"}
    seen, claims, expected = set(), {}, []
    for p in arrival(pages):
        key = (p.dealer_id, p.request_date, p.page_no)
        if key in seen:
            continue
        seen.add(key)
        if p.status != 200:
            continue
        try:
            items = json.loads(p.body)["vin_stats"]
        except (TypeError, ValueError, KeyError):
            continue
        if not isinstance(items, list):
            continue
        for item in items:
            item = item or {}
            vin = text(item.get("vin"))
            if vin is not None:
                owner = claims.setdefault((vin, p.request_date), p.page_id)
                if owner != p.page_id:
                    continue
            row_vin = clean(vin, ",")
            if (row_vin, p.request_date) in existing:
                continue
            expected.append((integer(clean(text(item.get("vdps")), ",")), integer(clean(text(item.get("srps")), ",")),
                             "carguru", row_vin, p.request_date, jobs.RUN_TS))
    assert got == sorted(expected, key=repr)


def test_auction_stream_archive_matches_replay(spark, tables):
    pages = jobs.table(spark, tables, "feed_pages").filter(F.col("feed") == "auctions")
    wh = jobs.open_warehouse(spark, tables)
    source, checkpoint = new_work_dir(spark, "t-src"), new_work_dir(spark, "t-ckpt")
    for _ in drop_in_waves(spark, pages, source):
        FS.run_auction_archive_stream(spark, source, wh, checkpoint)
    cols = ["auction_id", "auction_start_date", "auction_end_date", "vin", "channel", "make_id", "mileage", "comments"]
    got = sorted((tuple(r) for r in wh.table("auction_archive").read().select(*cols).collect()), key=repr)

    archive = {}
    for r in jobs.table(spark, tables, "auction_archive").collect():
        row = {c: (None if r[c] == "nan" else r[c]) for c in cols}
        archive.setdefault(tuple(row[c] for c in cols[:5]), tuple(row[c] for c in cols))
    seen = set()
    for p in arrival(pages):
        if (p.request_date, p.page_no) in seen:
            continue
        seen.add((p.request_date, p.page_no))
        if p.status != 200:
            continue
        try:
            listings = json.loads(p.body)["listings"]
        except (TypeError, ValueError, KeyError):
            continue
        for item in listings or []:
            item = item or {}
            v = item.get("vehicleInformation") or {}
            s = item.get("saleInformation") or {}
            row = {"auction_id": s.get("auctionId"), "auction_start_date": s.get("auctionStartDate"),
                   "auction_end_date": s.get("auctionEndDate"), "vin": v.get("vin"), "channel": s.get("channel"),
                   "make_id": v.get("make"), "mileage": v.get("mileage"), "comments": v.get("comments")}
            row = {k: clean(text(x), "^") for k, x in row.items()}
            archive.setdefault(tuple(row[c] for c in cols[:5]), tuple(row[c] for c in cols))
    assert got == sorted(archive.values(), key=repr)
