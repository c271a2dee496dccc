"""Ready-to-run jobs over a folder of input tables.

Every function takes a session and the folder holding the tables as
``<name>.parquet`` (feed_pages, dealers, dealer_uploads, auction_archive and
the six warehouse tables) and returns a DataFrame.  Jobs that write (daily
loads, exports) write into a fresh folder under the session's shared work
folder, starting from a copy of the given warehouse tables, and return what
they wrote or counted.  The run time defaults to 2024-04-01 00:00:00.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow import functions as fn
from lotflow.operators import landing as L
from lotflow.operators import lookup as K
from lotflow.operators import merge as M
from lotflow.plans import auctions as A
from lotflow.plans import reports as P
from lotflow.plans import vehicle_report as R
from lotflow.plans import vin_stats as V
from lotflow.plans import dimensions as D
from lotflow.plans import market as X
from lotflow.plans import upkeep as W
from lotflow.plans.pipelines import (
    archive_publish_job,
    auctions_job,
    run_all_jobs,
    uploads_job,
    vehicle_report_job,
    vin_stats_job,
)
from lotflow.plans.reconciliation import load_reconciliation as load_outcome_counts
from lotflow.plans.warehouse import StepStopped, Warehouse
from lotflow.schemas import VIEW_RENAMES
from lotflow.session import new_work_dir, stage
from lotflow.sources import feeds as S
from lotflow.sources import files as io
from lotflow.sources import uploads as U

RUN_TS = dt.datetime(2024, 4, 1, 0, 0, 0)
RUN_DATE = RUN_TS.date()

WAREHOUSE_TABLES = ["car_make", "car_model", "vehicles", "odometer", "auctions", "daily_views"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The input table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Stored responses are long JSON texts: read them in Parquet batches of at
# most this many rows so each task's reader buffers stay small.
PAGE_BATCH_ROWS = 1024


def _pages(spark, d):
    current = int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize", "4096"))
    if current > PAGE_BATCH_ROWS:
        spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(PAGE_BATCH_ROWS))
    return table(spark, d, "feed_pages")


def _dealers(spark, d):
    return table(spark, d, "dealers")


def open_warehouse(spark: SparkSession, tables_dir: str, listings: bool = True) -> Warehouse:
    """A fresh warehouse seeded with the given tables; the listing archive, for
    jobs that need it, is stored with one row per key (the first in stored order)."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    seed: dict = {name: f"{tables_dir.rstrip('/')}/{name}.parquet" for name in WAREHOUSE_TABLES}
    if listings:
        seed["auction_archive"] = A.dedup_archive(io.archive_scan(spark, f"{tables_dir}/auction_archive.parquet"))
    wh.seed(seed)
    return wh


def _warehouse(spark: SparkSession, tables_dir: str, *names: str) -> Warehouse:
    """A fresh warehouse that holds only the named tables as given."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    wh.seed({name: f"{tables_dir.rstrip('/')}/{name}.parquet" for name in names})
    return wh


def _landed(name: str, rows: DataFrame) -> DataFrame:
    """Rows as their landing table holds them after being replaced."""
    landing = Warehouse(rows.sparkSession, new_work_dir(rows.sparkSession, "warehouse")).landing(name, rows.schema)
    landing.replace(rows, "landing")
    return landing.read()


def _counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "target string, rows bigint")


# --- whole jobs ---------------------------------------------------------------

def auctions_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written to each target by one auctions job over every stored page."""
    wh = open_warehouse(spark, tables_dir)
    return _counts(spark, auctions_job(wh, _pages(spark, tables_dir), RUN_TS))


def vin_stats_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written to each target by one VIN statistics job over every dealer-day."""
    wh = open_warehouse(spark, tables_dir, listings=False)
    return _counts(spark, vin_stats_job(wh, _pages(spark, tables_dir), _dealers(spark, tables_dir), RUN_TS))


def vehicle_report_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written to each target by one vehicle report job over every dealer-day."""
    wh = open_warehouse(spark, tables_dir, listings=False)
    return _counts(spark, vehicle_report_job(wh, _pages(spark, tables_dir), _dealers(spark, tables_dir),
                                             RUN_TS))


def daily_cycle_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three daily jobs against one warehouse, auctions first, then VIN
    statistics, then the vehicle report; rows written per job and target.

    Later jobs see the rows earlier ones added (the report's new makes are
    only those the auction job did not add)."""
    wh = open_warehouse(spark, tables_dir)
    pages, dealers = _pages(spark, tables_dir), _dealers(spark, tables_dir)
    rows = [(job, target, int(n)) for job, counts in run_all_jobs(wh, pages, dealers, RUN_TS).items()
            for target, n in counts.items()]
    return spark.createDataFrame(rows, "job string, target string, rows bigint")


def auctions_load_resume(spark: SparkSession, tables_dir: str, stop_after: int = 3) -> DataFrame:
    """Stop the auctions job inside its (stop_after + 1)-th table write, run it
    again, and report each table's total rows afterwards."""
    wh = open_warehouse(spark, tables_dir)
    pages = _pages(spark, tables_dir)
    writes = []

    def stop(name: str) -> None:
        writes.append(name)
        if len(writes) > stop_after:
            raise StepStopped(f"stopped while writing {name}")

    try:
        auctions_job(wh, pages, RUN_TS, stop=stop)
    except StepStopped:
        pass
    auctions_job(wh, pages, RUN_TS)
    targets = ["auction_archive", "car_make", "car_model", "vehicles", "odometer", "auctions"]
    return _counts(spark, {t: wh.table(t).count() for t in targets})


def first_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new warehouse filled by all three jobs from nothing: every vehicle with
    its names and how many readings, listings and view rows it has."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    run_all_jobs(wh, _pages(spark, tables_dir), _dealers(spark, tables_dir), RUN_TS)
    return P.vehicle_coverage(*[wh.table(name).read() for name in (
        "vehicles", "car_make", "car_model", "odometer", "auctions", "daily_views")])


def rejected_days_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantined dealer-days of all three feeds after the jobs ran twice."""
    wh = open_warehouse(spark, tables_dir)
    for _ in range(2):
        run_all_jobs(wh, _pages(spark, tables_dir), _dealers(spark, tables_dir), RUN_TS)
    return wh.table("rejected_days").read().select("feed", "dealer_id", "request_date", "reason")


def late_pages_catch_up(spark: SparkSession, tables_dir: str, cut: dt.datetime = dt.datetime(2024, 2, 15),
                        run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Daily views appended by a first run over the pages fetched before ``cut``,
    and by a second one with the same run time when all pages are there."""
    wh = open_warehouse(spark, tables_dir, listings=False)
    pages, dealers, views = _pages(spark, tables_dir), _dealers(spark, tables_dir), wh.table("daily_views")
    added = []
    for run, seen in ((1, pages.where(F.col("fetched_at") < F.lit(cut))), (2, pages)):
        before = set(views.segments())
        vin_stats_job(wh, seen, dealers, run_ts)
        vehicle_report_job(wh, seen, dealers, run_ts)
        rows = views.read(exclude=before.__contains__)
        added.append(rows.select(F.lit(run).alias("run"), *rows.columns))
    return added[0].unionByName(added[1])


def archive_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of the stored archive that were never published, as appended to the listing table."""
    wh = _warehouse(spark, tables_dir, "car_make", "car_model", "vehicles", "odometer", "auctions")
    before = set(wh.table("auctions").segments())
    archive_publish_job(wh, io.archive_scan(spark, f"{tables_dir}/auction_archive.parquet"), RUN_TS)
    return wh.table("auctions").read(exclude=before.__contains__)


def load_reconciliation(spark, d):
    """What became of every entry the dealer feeds sent: inserted, or left out and why."""
    return load_outcome_counts(_pages(spark, d), _dealers(spark, d), table(spark, d, "daily_views"))


def odometer_rollback(spark, d):
    """Odometer readings below an earlier one of the same vehicle."""
    return P.odometer_rollback(table(spark, d, "odometer"))


def warehouse_audit(spark, d):
    """Repeated keys and broken references in the six warehouse tables, counted per check."""
    return W.warehouse_audit(_warehouse(spark, d, *WAREHOUSE_TABLES))


def catalog_duplicates_merge(spark, d):
    """Makes and models held twice, removed in favour of the id that stays."""
    return W.catalog_duplicates_merge(_warehouse(spark, d, "car_make", "car_model", "vehicles"))


def vehicle_attribute_fill(spark, d):
    """Known vehicles that gained attributes from auction listings."""
    return W.vehicle_attribute_fill(_warehouse(spark, d, "vehicles"), _staged(spark, d), RUN_TS)


def daily_views_correction(spark, d):
    """The view table after taking over numbers that the feeds have corrected."""
    return W.daily_views_correction(_warehouse(spark, d, "daily_views"), _pages(spark, d), _dealers(spark, d), RUN_TS)


def backfill_plan(spark, d, first_day: dt.date | None = None, last_day: dt.date | None = None):
    """Days to request again from each dealer and feed; by default within the days of all stored responses."""
    pages = _pages(spark, d)
    if first_day is None or last_day is None:
        stored = pages.agg(F.min("request_date").alias("first"), F.max("request_date").alias("last")).first()
        first_day, last_day = first_day or stored.first, last_day or stored.last
    return X.backfill_plan(_dealers(spark, d), S.feed_response_check(pages), first_day, last_day)


def listing_price_history(spark, d):
    """Asking prices of every advertised vehicle by period, as the history table holds them."""
    return _landed("listing_prices", X.listing_price_history(_report_landing(spark, d)))


def auction_to_dealer(spark, d):
    """The first dealer listing after each auction of a vehicle, with the markup."""
    return X.auction_to_dealer(table(spark, d, "auctions"), _report_landing(spark, d))


def make_model_catalog_refresh(spark, d):
    """New makes and models named by either the auction or the vehicle report feed, numbered in one run."""
    wh = _warehouse(spark, d, "car_make", "car_model")
    return P.make_model_catalog_refresh(_pages(spark, d), _dealers(spark, d), wh, RUN_TS)


def landing_cast_rejects(spark, d):
    """Every landing value its warehouse type cannot read, set aside instead of aborting a load."""
    wh = _warehouse(spark, d)
    return wh.insert("cast_rejects", lambda _: P.landing_cast_rejects(_pages(spark, d), RUN_TS))


def vehicle_dimension_view(spark, d):
    """Every vehicle with its make and model names instead of ids."""
    return P.vehicle_dimension_view(table(spark, d, "vehicles"), table(spark, d, "car_make"),
                                    table(spark, d, "car_model"))


def daily_views_by_make(spark, d):
    """Daily detail and search views per make and source."""
    return P.daily_views_by_make(table(spark, d, "daily_views"), table(spark, d, "vehicles"),
                                 table(spark, d, "car_make"))


def distinct_vins_approx(spark, d):
    """Estimated distinct VINs per feed and day, for monitoring."""
    return P.distinct_vins_approx(_pages(spark, d))


def json_document_export(spark, d):
    """Each vehicle as one JSON document that keeps its null fields."""
    return P.json_document_export(table(spark, d, "vehicles"))


# --- feeds ----------------------------------------------------------------------

def feed_response_check(spark, d):
    """Usable or rejected, with the reason, for every feed, dealer and day; rejected ones are kept for review."""
    checks = stage(S.feed_response_check(_pages(spark, d)), "day-checks")
    _warehouse(spark, d).insert("rejected_days", lambda _: checks.where("not accepted"))
    return checks


def feed_page_cutoff(spark, d):
    """Vehicle report pages stored before the first not-found page of their dealer-day."""
    return S.feed_page_cutoff(_pages(spark, d))


def auction_feed_scan(spark, d):
    """One row per listing element of every latest stored auction page."""
    return S.auction_feed_scan(_pages(spark, d))


def vin_stats_scan(spark, d):
    """One row per VIN statistics element of every accepted dealer-day."""
    return S.vin_stats_scan(_pages(spark, d)).select(
        "page_id", "dealer_id", "date", "pos", "vin", "vdps", "srps", "fields")


def vehicle_report_scan(spark, d):
    """One row per vehicle entry of the counted report pages of accepted dealer-days."""
    return S.vehicle_report_scan(_pages(spark, d))


def dealer_first_batch_wins(spark, d):
    """VIN statistics rows of the first dealer-day to report each VIN and day."""
    return V.dealer_first_batch_wins(_pages(spark, d), _dealers(spark, d)).select(
        "page_id", "pos", "dealer_id", "date", "vin")


def auction_flatten(spark, d):
    """Each listing as the 37 text fields of the landing layout."""
    return S.auction_flatten(_pages(spark, d))


def vehicle_report_flatten(spark, d):
    """Each report entry with vehicle information as the day and 19 text fields."""
    return S.vehicle_report_flatten(_pages(spark, d))


def drop_missing_vehicle(spark, d):
    """Per dealer and day, report entries kept and skipped for lacking vehicle information."""
    return S.drop_missing_vehicle(_pages(spark, d))


def json_path_get(spark, d):
    """Nested report fields where a missing key or object gives NULL."""
    return S.json_path_get(_pages(spark, d))


def pack_list(spark, d):
    """Image URLs and seller types packed into one text each."""
    return S.pack_lists(_pages(spark, d))


def array_first_non_null(spark, d):
    """The first non-null image URL of each listing."""
    return S.first_images(_pages(spark, d))


# --- landing ----------------------------------------------------------------------

def stamp_lineage(spark, d):
    """Report rows stamped with their source and the load time."""
    flat = S.vehicle_report_flatten(_pages(spark, d))
    return L.stamp_lineage(flat, R.SOURCE, RUN_TS).select("page_id", "pos", "source", "date_entered")


def rename_columns(spark, d):
    """VIN statistics fields under their warehouse names."""
    scanned = S.vin_stats_scan(_pages(spark, d)).select("page_id", "pos", "vin", "vdps", "srps", "date")
    return L.rename_columns(scanned, VIEW_RENAMES).select("page_id", "pos", "vin", "vdp", "srp", "date_occurred")


def select_columns(spark, d):
    """The 22 landing columns of the vehicle report, names lower-cased, values unchanged."""
    return R.selected_rows(_pages(spark, d), RUN_TS)


def landing_views_carguru(spark, d):
    """The all-text VIN statistics landing table."""
    return _landed("views_carguru", V.landing_views_carguru(_pages(spark, d), RUN_TS))


def landing_views_cars_com(spark, d):
    """The 22-column all-text vehicle report landing table."""
    return _landed("views_cars_com", R.landing_views_cars_com(_pages(spark, d), RUN_TS))


def landing_auctions(spark, d):
    """The all-text auction landing table of cleaned listing rows."""
    return _landed("auctions", A.landing_auctions(_pages(spark, d)))


def landing_replace(spark, d, split: dt.date = dt.date(2024, 2, 15)):
    """The auction landing table right after each of two runs, over the days before and from ``split``."""
    landing, pages, held = None, _pages(spark, d), []
    early = F.col("request_date") < F.lit(split)
    for run, seen in ((1, pages.where(early)), (2, pages.where(~early))):
        rows = A.landing_auctions(seen)
        landing = landing or Warehouse(spark, new_work_dir(spark, "warehouse")).landing("auctions", rows.schema)
        landing.replace(rows, f"run-{run}")
        held.append(landing.read().select(F.lit(run).alias("run"), "page_id", "pos", "auction_id", "vin", "sale_date",
                                          "make_id", "mileage", "comments"))
    landing.drop("dropped")
    left = landing.read().select(F.lit(3).alias("run"), *held[0].columns[1:])
    return held[0].unionByName(held[1]).unionByName(left)


def stringify_columns(spark, d):
    """The view table rendered as text for a text archive."""
    return L.stringify_columns(table(spark, d, "daily_views"))


def landing_csv_export(spark, d):
    """Write the VIN statistics landing rows as comma-delimited text and read them back."""
    rows = V.landing_views_carguru(_pages(spark, d), RUN_TS)
    path = new_work_dir(spark, "landing-views-carguru-csv")
    io.write_delimited(rows, path, sep=",", header=True)
    return io.read_delimited(spark, path, sep=",", header=True, columns=rows.columns)


# --- uploads ----------------------------------------------------------------------

def upload_csv_scan(spark, d):
    """Records and fields of every dealer upload file, text kept exactly."""
    return U.upload_csv_scan(table(spark, d, "dealer_uploads"))


def null_tokens(spark, d):
    """Parsed upload fields with missing-value markers turned into NULL."""
    return U.apply_null_tokens(U.upload_csv_scan(table(spark, d, "dealer_uploads")))


def drop_duplicate_columns(spark, d):
    """Parsed upload fields without the later columns of a repeated header name."""
    return U.drop_duplicate_columns(U.upload_csv_scan(table(spark, d, "dealer_uploads")))


def upload_transcode(spark, d):
    """Re-encode every upload as a UTF-8 caret-delimited file; returns the cells."""
    records = stage(U.clean_records(table(spark, d, "dealer_uploads")), "upload-records")
    U.write_records(records, new_work_dir(spark, "uploads-utf8"))
    return U.record_cells(records)


def upload_landing_load(spark, d):
    """Every dealer upload file, cleaned, in one landing table; also written as UTF-8 files."""
    wh = _warehouse(spark, d)
    return uploads_job(wh, table(spark, d, "dealer_uploads"), new_work_dir(spark, "uploads-utf8"))


# --- archives ---------------------------------------------------------------------

def archive_scan(spark, d):
    """The existing listing archive as stored."""
    return io.archive_scan(spark, f"{d}/auction_archive.parquet")


def auction_archive_merge(spark, d):
    """The listing archive after adding the stored pages; existing rows win."""
    archive = _warehouse(spark, d).table("auction_archive")
    archive.replace(A.auction_archive_merge(io.archive_scan(spark, f"{d}/auction_archive.parquet"), _pages(spark, d)), "merge")
    return archive.read()


def vin_stats_archive_merge(spark, d):
    """One archived VIN statistics row per dealer, day and VIN, the first received."""
    rows = _warehouse(spark, d).insert("vin_stats_archive", lambda _: V.vin_stats_archive_merge(_pages(spark, d)))
    return rows.select("dealer_id", F.col("date").cast("date").alias("date"), "vin", "vdps", "srps", "fields")


def report_archive_merge(spark, d):
    """Each distinct vehicle report row once per dealer."""
    rows = _warehouse(spark, d).insert("report_archive", lambda _: R.report_archive_merge(_pages(spark, d)))
    return rows.select(*R.ARCHIVE_COLUMNS)


def archive_partitioned_write(spark, d):
    """Write the VIN statistics archive partitioned by dealer and read it back."""
    rows = V.vin_stats_archive_merge(_pages(spark, d)).withColumn("date", F.date_format("date", "yyyy-MM-dd"))
    path = new_work_dir(spark, "vin-stats-archive")
    io.write_partitioned(rows, path, "dealer_id")
    from lotflow.plans.warehouse import VIN_STATS_ARCHIVE
    back = io.read_partitioned(spark, path, VIN_STATS_ARCHIVE)
    return back.select("dealer_id", "date", "vin", "vdps", "srps")


def union_by_name(spark, d):
    """Archived and new listing rows stacked by column name."""
    old = A.archive_as_text(io.archive_scan(spark, f"{d}/auction_archive.parquet")).withColumn(
        "origin", F.lit("archive"))
    new = A.landing_auctions(_pages(spark, d)).drop("page_id", "pos").withColumn("origin", F.lit("batch"))
    return M.union_by_name(old, new).select(
        "origin", "auction_id", "vin", "auction_start_date", "auction_end_date", "channel", "make_id", "mileage")


def dedup_keep_first(spark, d):
    """The earliest landing row per archive key."""
    return A.dedup_keep_first(_pages(spark, d))


def dedup_all_columns(spark, d):
    """Vehicle report landing rows collapsed when equal in every column, with counts."""
    landing = R.landing_views_cars_com(_pages(spark, d), RUN_TS)
    return R.dedup_landing(landing).select(
        "vin", "date_occurred", "classifiedadid", "stocknumber", "srp", "vdp", "sellernotes", "n")


def archive_counts(spark, d):
    """VINs in the listing archive before and after the merge, and batch rows, for the run log."""
    archive = io.archive_scan(spark, f"{d}/auction_archive.parquet")
    pages = _pages(spark, d)
    existing = archive.filter(F.col("vin").isNotNull() & (F.col("vin") != "nan")).count()
    final = A.auction_archive_merge(archive, pages).filter(F.col("vin").isNotNull()).count()
    batch = A.landing_auctions(pages).count()
    return spark.createDataFrame([(existing, final, batch)],
                                 "existing_vins bigint, final_vins bigint, batch_rows bigint")


# --- staging and merges -------------------------------------------------------------

def _staged(spark, d):
    """Staged listings written once, since several loads read them."""
    return stage(A.stage_auctions(_pages(spark, d), RUN_TS), "staged-auctions")


def stage_auctions(spark, d):
    """Partial listing rows merged and typed per raw key and batch."""
    return _staged(spark, d)


def auction_typed_projection(spark, d):
    """Each landing listing row typed on its own values."""
    return A.auction_typed_projection(_pages(spark, d), RUN_TS)


def first_non_null_merge(spark, d):
    """Per report VIN, the first non-null make, model and year, each chosen separately."""
    return R.first_non_null_merge(R.landing_with_batch(_pages(spark, d), _dealers(spark, d), RUN_TS))


def max_survivorship(spark, d):
    """Per auctioned VIN, each attribute's largest value."""
    staged = _staged(spark, d).filter(F.col("vin").isNotNull())
    cols = ["engine_description", "exterior_color", "fuel_type", "int_upholstery", "interior_color",
            "transmission", "model_year", "frame_damage", "salvage_title"]
    return M.max_survivorship(staged, "vin", cols).select("vin", *cols)


def any_true(spark, d):
    """Per auctioned VIN, whether any listing says air conditioning or prior paint."""
    staged = _staged(spark, d).filter(F.col("vin").isNotNull())
    return M.any_true(staged, "vin", ["has_air_conditioner", "prior_paint"])


def distinct_rows(spark, d):
    """Distinct normalised make and model pairs of the staged listings."""
    return A.distinct_make_models(_staged(spark, d))


def require_not_null(spark, d):
    """Staged listings with both a VIN and an odometer reading."""
    return _staged(spark, d).dropna(subset=["vin", "reading"]).select("vin", "reading", "sale_date")


# --- scalar functions -----------------------------------------------------------------

def _flat(spark, d):
    return S.auction_flatten(_pages(spark, d))


def _distinct_texts(df: DataFrame, cols: list[str]) -> DataFrame:
    texts = None
    for c in cols:
        one = df.select(F.col(c).alias("raw"))
        texts = one if texts is None else texts.unionByName(one)
    return texts.filter(F.col("raw").isNotNull()).distinct()


def sanitize_text(spark, d):
    """Listing comments cleaned for caret-delimited text."""
    return _flat(spark, d).select("page_id", "pos", fn.sanitize_text("comments", A.DELIMITER).alias("clean"))


def normalize_name(spark, d):
    """Make names as the warehouse compares them."""
    raw = _distinct_texts(_flat(spark, d), ["make_id"])
    return raw.select("raw", fn.normalize_name("raw").alias("name"))


def parse_us_date(spark, d):
    """Sale-date texts read as dates."""
    raw = _distinct_texts(_flat(spark, d), ["sale_date"])
    parsed = fn.parse_us_date("raw")
    return raw.select("raw", parsed.alias("sale_date"), parsed.isNotNull().alias("ok"))


def parse_timestamp(spark, d):
    """Auction start and end texts read as local timestamps."""
    raw = _distinct_texts(_flat(spark, d), ["auction_start_date", "auction_end_date"])
    return raw.select("raw", fn.parse_timestamp("raw").alias("ts"))


def parse_integer(spark, d):
    """View-count texts read as integers."""
    raw = _distinct_texts(S.vin_stats_scan(_pages(spark, d)), ["vdps", "srps"])
    value = fn.parse_integer("raw")
    return raw.select("raw", value.alias("value"), value.isNotNull().alias("ok"))


def parse_boolean(spark, d):
    """Listing flag texts read as booleans."""
    raw = _distinct_texts(_flat(spark, d), ["as_is", "certified", "has_air_conditioning", "salvage"])
    return raw.select("raw", fn.parse_boolean("raw").alias("value"))


def parse_money(spark, d):
    """Buy-now price texts read as amounts in cents."""
    raw = _distinct_texts(_flat(spark, d), ["buy_now_price"])
    return raw.select("raw", fn.parse_money("raw").alias("amount"))


def odometer_miles(spark, d):
    """Odometer value and unit pairs as readings in miles."""
    pairs = A.landing_auctions(_pages(spark, d)).select("mileage", "odometer_units").distinct()
    return pairs.select("mileage", "odometer_units",
                        fn.odometer_miles("mileage", "odometer_units").alias("reading"))


def flag_to_date(spark, d):
    """Frame-damage and salvage flags as the run date when set."""
    rows = A.landing_auctions(_pages(spark, d))
    return rows.select("page_id", "pos",
                       fn.flag_to_date("frame_damage", RUN_DATE).alias("frame_damage"),
                       fn.boolean_to_date("salvage", RUN_DATE).alias("salvage_title"))


def flag_to_boolean(spark, d):
    """The prior-paint flag as a boolean."""
    rows = A.landing_auctions(_pages(spark, d))
    return rows.select("page_id", "pos", fn.flag_to_boolean("prior_paint").alias("prior_paint"))


def unpack_list(spark, d):
    """Packed image text split back into a list."""
    rows = A.landing_auctions(_pages(spark, d))
    return rows.select("page_id", "pos", fn.unpack_list("images").alias("image_list"))


def sentinel_coalesce(spark, d):
    """The six-part matching key of each published listing."""
    return A.sentinel_coalesce(table(spark, d, "auctions"))


def audit_columns(spark, d):
    """Report make names stamped with type and creation times."""
    landing = R.landing_views_cars_com(_pages(spark, d), RUN_TS)
    names = (landing.filter(F.col("vehiclemake").isNotNull())
             .select(fn.normalize_name("vehiclemake").alias("name")).distinct())
    return D.audit_columns(names, RUN_TS).select("name", "id_car_type", "date_created", "date_updated")


# --- warehouse loads -------------------------------------------------------------------

def _report_landing(spark, d):
    """Report landing rows written once, since several loads read them."""
    return stage(R.landing_with_batch(_pages(spark, d), _dealers(spark, d), RUN_TS), "report-landing")


def _insert_auction_makes(wh, staged):
    return wh.insert("car_make", lambda makes: A.load_auction_makes(staged, makes, RUN_TS))


def _insert_auction_models(wh, staged):
    none = wh.table("car_make").read().limit(0)
    return wh.insert("car_model", lambda models: A.load_auction_models(
        staged, wh.table("car_make").read(), models, RUN_TS, none))


def load_auction_makes(spark, d):
    """New makes named by the staged listings."""
    return _insert_auction_makes(_warehouse(spark, d, "car_make"), _staged(spark, d))


def assign_surrogate_keys(spark, d):
    """Ids given to the new makes, after the largest existing id."""
    return load_auction_makes(spark, d).select("name", "id_car_make")


def load_auction_models(spark, d):
    """New models of known makes named by the staged listings."""
    wh, staged = _warehouse(spark, d, "car_make", "car_model"), _staged(spark, d)
    _insert_auction_makes(wh, staged)
    return _insert_auction_models(wh, staged)


def load_auction_vehicles(spark, d):
    """One new vehicle row per auctioned VIN."""
    wh, staged = _warehouse(spark, d, "car_make", "car_model", "vehicles"), _staged(spark, d)
    _insert_auction_makes(wh, staged)
    _insert_auction_models(wh, staged)
    return wh.insert("vehicles", lambda vehicles: A.load_auction_vehicles(
        staged, wh.table("car_make").read(), wh.table("car_model").read(), vehicles, RUN_TS))


def load_odometer(spark, d):
    """New odometer readings from the staged listings."""
    return _warehouse(spark, d, "odometer").insert("odometer", lambda known: A.load_odometer(_staged(spark, d), known))


def load_auctions(spark, d):
    """New published listings."""
    return _warehouse(spark, d, "auctions").insert("auctions", lambda known: A.load_auctions(_staged(spark, d), known, RUN_TS))


def load_vin_stats_views(spark, d):
    """New daily VIN statistics views."""
    return _warehouse(spark, d, "daily_views").insert("daily_views", lambda views: V.load_vin_stats_views(
        _pages(spark, d), _dealers(spark, d), views, RUN_TS))


def table_append(spark, d):
    """Append the new VIN statistics views to a copy of the view table; return the table."""
    wh = Warehouse(spark, new_work_dir(spark, "views"))
    views = wh.table("daily_views")
    views.append(table(spark, d, "daily_views"), "seed")
    new_rows = V.load_vin_stats_views(_pages(spark, d), _dealers(spark, d), views.read(), RUN_TS)
    views.append(new_rows, "vin-stats-views")
    return views.read()


def _insert_report_makes(wh, landing):
    return wh.insert("car_make", lambda makes: R.load_report_makes(landing, makes, RUN_TS))


def _insert_report_models(wh, landing):
    none = wh.table("car_make").read().limit(0)
    return wh.insert("car_model", lambda models: R.load_report_models(
        landing, wh.table("car_make").read(), models, RUN_TS, none))


def load_report_makes(spark, d):
    """New makes named by the vehicle report."""
    return _insert_report_makes(_warehouse(spark, d, "car_make"), _report_landing(spark, d))


def load_report_models(spark, d):
    """New models of known makes named by the vehicle report."""
    wh, landing = _warehouse(spark, d, "car_make", "car_model"), _report_landing(spark, d)
    _insert_report_makes(wh, landing)
    return _insert_report_models(wh, landing)


def load_report_vehicles(spark, d):
    """New vehicles seen in the vehicle report."""
    wh, landing = _warehouse(spark, d, "car_make", "car_model", "vehicles"), _report_landing(spark, d)
    _insert_report_makes(wh, landing)
    _insert_report_models(wh, landing)
    rows = wh.insert("vehicles", lambda vehicles: R.vehicles_row(R.load_report_vehicles(
        landing, wh.table("car_make").read(), wh.table("car_model").read(), vehicles, RUN_TS)))
    return rows.select("vin", "make_id", "model_id", "model_year", "engine_description", "date_updated", "date_created")


def load_report_views(spark, d):
    """New daily vehicle report views."""
    return _warehouse(spark, d, "daily_views").insert(
        "daily_views", lambda views: R.load_report_views(_report_landing(spark, d), views))


# --- joins -----------------------------------------------------------------------------

def anti_join_exact(spark, d):
    """Report VINs the vehicle table lacks under exactly the same text."""
    vins = (R.landing_views_cars_com(_pages(spark, d), RUN_TS).select("vin")
            .filter(F.col("vin").isNotNull()).distinct())
    return M.anti_join_exact(vins, table(spark, d, "vehicles"), ["vin"])


def anti_join_normalized(spark, d):
    """Staged VINs the vehicle table lacks in any letter case."""
    vins = _staged(spark, d).select("vin").filter(F.col("vin").isNotNull()).distinct()
    return M.anti_join_normalized(vins, table(spark, d, "vehicles"), "vin")


def anti_join_scoped(spark, d):
    """VIN statistics days not yet loaded for that source."""
    landing = V.landing_views_carguru(_pages(spark, d), RUN_TS)
    pairs = landing.select("vin", F.col("date_occurred").cast("date").alias("date_occurred")).distinct()
    return M.anti_join_scoped(pairs, table(spark, d, "daily_views"), ["vin", "date_occurred"], V.SOURCE)


def anti_join_null_safe(spark, d):
    """Staged listing keys not yet published, NULLs matched through sentinels."""
    return A.anti_join_null_safe(_staged(spark, d), table(spark, d, "auctions"))


def make_lookup(spark, d):
    """Each staged make text with its make id."""
    makes = _staged(spark, d).select("make").filter(F.col("make").isNotNull()).distinct()
    return K.make_lookup(makes, "make", table(spark, d, "car_make")).select("make", "id_car_make")


def make_model_dimension(spark, d):
    """Every model with its make's id and name."""
    return K.make_model_dimension(table(spark, d, "car_make"), table(spark, d, "car_model"))


def make_model_lookup(spark, d):
    """Each report VIN's make and model ids."""
    merged = R.first_non_null_merge(_report_landing(spark, d)).filter(F.col("vin").isNotNull())
    return K.make_model_lookup(merged, "make", "model", table(spark, d, "car_make"),
                               table(spark, d, "car_model")).select("vin", "make_id", "model_id")
