"""The three daily jobs: stored responses to archive, landing and warehouse.

Each job covers every dealer and day it is given in one run.  Bodies are
parsed once into a staged table; the archive, the landing table and every
insert read that table.  Tables are written in dependency order (makes,
models, vehicles, then facts), each as one committed segment keyed by the
run time and the input, so a job stopped at any point is finished by running
it again with the same inputs and run time.  Other inputs load as a new run,
whatever their run time, and inputs already loaded add nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.functions.parse import local_timestamp, sentinel_timestamp
from lotflow.operators.merge import anti_join
from lotflow.plans import auctions as A
from lotflow.plans import vehicle_report as R
from lotflow.plans import vin_stats as V
from lotflow.plans.dimensions import model_candidates, new_models
from lotflow.plans.reports import auction_cast_rejects, report_cast_rejects, vin_stats_cast_rejects
from lotflow.plans.warehouse import Table, Warehouse
from lotflow.schemas import AUCTION_COLUMNS, VIEWS_CARGURU_COLUMNS
from lotflow.sources.feeds import DAY_KEY, day_checks, page_meta
from lotflow.sources.uploads import clean_records, landing_records, write_records

# Called with the table name just before each commit; raising there stops
# the job with the segment written but not committed.
StopHook = Callable[[str], None]


def _tag(run_ts: dt.datetime, *inputs: DataFrame) -> str:
    """Names a run by its time and by the rows it reads."""
    marks = []
    for rows in inputs:
        n, total = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
        marks.append(f"{n:x}-{int(total or 0) % (1 << 64):016x}")
    return "-".join([run_ts.strftime("%Y%m%dT%H%M%S"), *marks])


def _append(table: Table, name: str, segment: str, build: Callable[[], DataFrame],
            stop: StopHook | None) -> int:
    """Append the rows ``build`` returns; 0 when an earlier attempt at this run already committed them."""
    if table.committed(segment) is not None:
        return 0
    return table.append(build(), segment, before_commit=(lambda: stop(name)) if stop else None)


def days_of(target: DataFrame, target_col: str, batch: DataFrame, batch_col: str) -> DataFrame:
    """Target rows whose key part lies within the staged batch's range (or is NULL).

    Used before anti-joins whose key includes this part with exact equality
    (a day, a date text): only such rows can match a batch row, and the
    literal bounds reach the Parquet scan, so row groups of other days are
    skipped.  Appended segments are clustered by load day, which keeps the
    skipped share large as the tables grow.
    """
    lo, hi = batch.agg(F.min(batch_col), F.max(batch_col)).first()
    if lo is None:
        return target.filter(F.col(target_col).isNull())
    return target.filter(F.col(target_col).between(F.lit(lo), F.lit(hi)) | F.col(target_col).isNull())


def published_in_range(auctions: DataFrame, staged: DataFrame) -> DataFrame:
    """Published listings that can share a sentinel key with a staged one:
    end date within the staged range, where a NULL end date stands for its
    sentinel on either side."""
    key = sentinel_timestamp(F.col("end_date"))
    lo, hi = staged.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return auctions.filter(F.lit(False))
    end = F.col("end_date")
    return auctions.filter(end.between(local_timestamp(lo), local_timestamp(hi)) | end.isNull())


def _holder(wh: Warehouse, table: str, segment: str, strict: bool) -> Callable[[DataFrame, str], DataFrame]:
    """How a run keeps its parsed rows: staged, unless its last table write is committed.

    Then every step is done and none reads them, so they are not computed again.
    """
    if wh.table(table).committed(segment) is None or strict:
        return wh.stage
    return lambda rows, label: rows


def _keep(wh: Warehouse, name: str, rows: DataFrame, keys: list[str], segment: str) -> None:
    """Add the rows that a table for review does not list yet; no job removes any."""
    table = wh.table(name)
    if table.committed(segment) is None:
        table.append(anti_join(rows, table.read(), keys), segment)


def _page_checks(wh: Warehouse, pages: DataFrame, feed: str, run_ts: dt.datetime,
                 *others: DataFrame) -> tuple[DataFrame, int, str]:
    """Stage the page metadata of ``feed`` once (one small row per page) and
    quarantine its rejected dealer-days; returns the metadata, the number of
    such days and the run's name, which also depends on the ``others`` inputs."""
    meta = wh.stage(page_meta(pages, [feed]), f"{feed}-pages")
    tag = _tag(run_ts, meta, *others)
    rejected = wh.stage(day_checks(meta).filter(~F.col("accepted")), f"{feed}-rejected")
    _keep(wh, "rejected_days", rejected, DAY_KEY, f"{tag}-{feed}-rejects")
    return meta, rejected.count(), tag


def _cast_checks(wh: Warehouse, rejects: DataFrame, segment: str, strict: bool) -> None:
    """Set aside the landed values that will read as NULL; with ``strict`` the run ends on any."""
    _keep(wh, "cast_rejects", rejects, ["feed", "page_id", "pos", "column_name"], segment)
    if strict and not rejects.isEmpty():
        raise ValueError("landing values that cannot be read as their warehouse type, see cast_rejects")


def publish_listings(wh: Warehouse, staged: DataFrame, run_ts: dt.datetime, tag: str,
                     stop: StopHook | None = None) -> dict[str, int]:
    """Insert staged listings into makes, models, vehicles, odometer readings and listings, in this order."""
    makes, models, vehicles = wh.table("car_make"), wh.table("car_model"), wh.table("vehicles")
    odometer, auctions = wh.table("odometer"), wh.table("auctions")
    counts = {"car_make": _append(makes, "car_make", f"{tag}-auction-makes",
                                  lambda: A.load_auction_makes(staged, makes.read(), run_ts), stop)}
    counts["car_model"] = _append(
        models, "car_model", f"{tag}-auction-models",
        lambda: new_models(model_candidates(staged, "make", "model", [F.col("batch_date")], makes.read()),
                           models.read(), run_ts), stop)
    counts["vehicles"] = _append(
        vehicles, "vehicles", f"{tag}-auction-vehicles",
        lambda: A.load_auction_vehicles(staged, makes.read(), models.read(), vehicles.read(), run_ts), stop)
    counts["odometer"] = _append(
        odometer, "odometer", f"{tag}-auction-odometer",
        lambda: A.load_odometer(staged, days_of(odometer.read(), "date_taken", staged, "sale_date")), stop)
    counts["auctions"] = _append(
        auctions, "auctions", f"{tag}-auction-listings",
        lambda: A.load_auctions(staged, published_in_range(auctions.read(), staged), run_ts), stop)
    return counts


def archive_publish_job(wh: Warehouse, archive: DataFrame, run_ts: dt.datetime) -> dict[str, int]:
    """A whole stored listing archive to the five tables, for listings archived but never published.

    The archive itself is only read.  ``archive`` must come straight from its files.
    """
    staged = wh.stage(A.stage_archive(archive, run_ts), "archive-staged")
    counts = publish_listings(wh, staged, run_ts, f"{_tag(run_ts, staged)}-archive")
    wh.release_stages()
    return counts


def auctions_job(wh: Warehouse, pages: DataFrame, run_ts: dt.datetime,
                 stop: StopHook | None = None, strict: bool = False) -> dict[str, int]:
    """Stored auction pages to the archive, the landing table and five tables."""
    meta, rejected, tag = _page_checks(wh, pages, "auctions", run_ts)
    counts = {"rejected_days": rejected}

    hold = _holder(wh, "auctions", f"{tag}-auction-listings", strict)
    landing = hold(A.landing_rows(pages, meta), f"{tag}-auction-landing")
    _cast_checks(wh, auction_cast_rejects(landing), f"{tag}-auction-casts", strict)
    landing_table = wh.landing("auctions", landing.select("page_id", "pos", *AUCTION_COLUMNS).schema)
    counts["landing_auctions"] = landing_table.replace(
        landing.select("page_id", "pos", *AUCTION_COLUMNS), f"{tag}-landing")

    archive = wh.table("auction_archive")
    _append(archive, "auction_archive", f"{tag}-archive",
            lambda: A.new_archive_rows(days_of(archive.read(), "auction_end_date", landing, "auction_end_date"),
                                       landing), stop)
    counts["auction_archive"] = archive.count()

    staged = hold(A.stage_landing(landing, run_ts), f"{tag}-auction-staged")
    counts |= publish_listings(wh, staged, run_ts, tag, stop)
    wh.release_stages()
    return counts


def vin_stats_job(wh: Warehouse, pages: DataFrame, dealers: DataFrame, run_ts: dt.datetime,
                  stop: StopHook | None = None, strict: bool = False) -> dict[str, int]:
    """Stored VIN statistics of every dealer-day to the archive, landing and views."""
    meta, rejected, tag = _page_checks(wh, pages, "vin_stats", run_ts, dealers)
    counts = {"rejected_days": rejected}
    hold = _holder(wh, "daily_views", f"{tag}-vin-stats-views", strict)
    scanned = hold(V.scan_with_batch(pages, dealers, meta), f"{tag}-vin-stats-scan")
    _cast_checks(wh, vin_stats_cast_rejects(scanned), f"{tag}-vin-stats-casts", strict)

    archive = wh.table("vin_stats_archive")
    keys = ["dealer_id", "date", "vin"]

    def new_archive_rows() -> DataFrame:
        first = V.first_received(scanned).withColumn("date", F.date_format("date", "yyyy-MM-dd"))
        days = scanned.select(F.date_format("date", "yyyy-MM-dd").alias("date"))
        return anti_join(first, days_of(archive.read(), "date", days, "date"), keys, null_safe=True)

    _append(archive, "vin_stats_archive", f"{tag}-vin-stats-archive", new_archive_rows, stop)
    counts["vin_stats_archive"] = archive.count()

    landing = V.landing_rows(scanned, run_ts).select(*VIEWS_CARGURU_COLUMNS)
    landing_table = wh.landing("views_carguru", landing.schema)
    counts["landing_views_carguru"] = landing_table.replace(landing, f"{tag}-landing")

    views = wh.table("daily_views")
    counts["daily_views"] = _append(
        views, "daily_views", f"{tag}-vin-stats-views",
        lambda: V.new_views(scanned, days_of(views.read(), "date_occurred", scanned, "date"), run_ts), stop)
    landing_table.drop(f"{tag}-landing-dropped")
    wh.release_stages()
    return counts


def vehicle_report_job(wh: Warehouse, pages: DataFrame, dealers: DataFrame, run_ts: dt.datetime,
                       stop: StopHook | None = None, strict: bool = False) -> dict[str, int]:
    """Paged vehicle reports of every dealer-day to the archive, landing and four tables."""
    meta, rejected, tag = _page_checks(wh, pages, "vehicle_report", run_ts, dealers)
    counts = {"rejected_days": rejected}
    hold = _holder(wh, "daily_views", f"{tag}-report-views", strict)
    flat = hold(R.flattened_with_batch(pages, dealers, meta), f"{tag}-report-flat")

    archive = wh.table("report_archive")

    def new_archive_rows() -> DataFrame:
        rows = R.archive_rows(flat)
        return anti_join(rows.dropDuplicates(), days_of(archive.read(), "date", rows, "date"),
                         R.ARCHIVE_COLUMNS, null_safe=True)

    _append(archive, "report_archive", f"{tag}-report-archive", new_archive_rows, stop)
    counts["report_archive"] = archive.count()

    landing = hold(R.landing_rows(flat, run_ts), f"{tag}-report-landing")
    _cast_checks(wh, report_cast_rejects(landing), f"{tag}-report-casts", strict)
    landing_table = wh.landing("views_cars_com", landing.select(*R.LANDING_COLUMNS).schema)
    counts["landing_views_cars_com"] = landing_table.replace(
        landing.select(*R.LANDING_COLUMNS), f"{tag}-landing")

    makes, models, vehicles = wh.table("car_make"), wh.table("car_model"), wh.table("vehicles")
    batch = [F.col("request_date"), F.col("dealer_ord")]
    counts["car_make"] = _append(makes, "car_make", f"{tag}-report-makes",
                                 lambda: R.load_report_makes(landing, makes.read(), run_ts), stop)
    counts["car_model"] = _append(
        models, "car_model", f"{tag}-report-models",
        lambda: new_models(model_candidates(landing, "vehiclemake", "vehiclemodel", batch, makes.read()),
                           models.read(), run_ts), stop)
    counts["vehicles"] = _append(
        vehicles, "vehicles", f"{tag}-report-vehicles",
        lambda: R.vehicles_row(R.load_report_vehicles(landing, makes.read(), models.read(),
                                                      vehicles.read(), run_ts)), stop)
    views = wh.table("daily_views")
    counts["daily_views"] = _append(
        views, "daily_views", f"{tag}-report-views",
        lambda: R.load_report_views(landing, days_of(views.read(), "date_occurred", landing, "request_date")),
        stop)
    wh.release_stages()
    return counts


def run_all_jobs(wh: Warehouse, pages: DataFrame, dealers: DataFrame, run_ts: dt.datetime) -> dict[str, dict[str, int]]:
    """The three daily jobs in order; each sees what the earlier ones wrote.  Counts by job and target."""
    return {"auctions": auctions_job(wh, pages, run_ts),
            "vin_stats": vin_stats_job(wh, pages, dealers, run_ts),
            "vehicle_report": vehicle_report_job(wh, pages, dealers, run_ts)}


def uploads_job(wh: Warehouse, uploads: DataFrame, files: str) -> DataFrame:
    """Every upload file, cleaned, as UTF-8 text under the new folder ``files`` and
    as the whole content of one landing table, which is returned."""
    records = wh.stage(clean_records(uploads), "upload-records")
    write_records(records, files)
    rows = landing_records(uploads, records)
    landing = wh.landing("uploads", rows.schema)
    landing.replace(rows, f"uploads-{uuid.uuid4().hex}")
    wh.release_stages()
    return landing.read()
