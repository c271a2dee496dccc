"""Stored feed responses: validation, page selection and scans.

A stored response is one row of ``feed_pages(page_id, feed, dealer_id,
request_date, page_no, status, fetched_at, body)``.  Which pages count and
which dealer-days are rejected is decided on page metadata alone, so only
small rows are shuffled for those decisions.  Bodies are parsed with a
declared schema whose leaves are text and exploded where they sit; whole bodies
never cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.text import array_first_non_null, pack_list
from lotflow.session import stage
from lotflow.schemas import (
    AUCTION_COLUMN_MAP,
    BODY_SCHEMAS,
    CONTACT_SUMMARY_KEYS,
    VEHICLE_INFO_KEYS,
)

DAY_KEY = ["feed", "dealer_id", "request_date"]
PAGE_KEY = DAY_KEY + ["page_no"]
META = ["page_id", "feed", "dealer_id", "request_date", "page_no", "status", "fetched_at"]


# A JSON number and all that lies before it since the last one, strings whole.
# Text such as 1.2.3 is no number and stays as it is, so that the reader rejects it.
_BARE_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-])')
# Finds bodies with a number that the JSON reader would write differently; whole numbers keep their digits.
_REWRITTEN_NUMBER = r'[:,\[]\s*+(?:-0|-?[0-9]++[.eE])'


def parse_body(feed: str, body: Column | str = "body") -> Column:
    """Parse a stored body of ``feed`` with its declared schema, all of it text.

    Bare numbers are quoted first, so they keep their digits as sent (``1.50``, ``1e3``).
    """
    body = F.col(body) if isinstance(body, str) else body
    kept = F.when(body.rlike(_REWRITTEN_NUMBER), F.regexp_replace(body, _BARE_NUMBER, '$1"$2"')).otherwise(body)
    return F.from_json(kept, BODY_SCHEMAS[feed])


def _list_of(feed: str, parsed: Column) -> Column:
    """The element list a body of ``feed`` must hold."""
    if feed == "auctions":
        return parsed.getField("listings")
    if feed == "vin_stats":
        return parsed.getField("vin_stats")
    return parsed.getField("TotalMetricsResult").getField("vehicleDetailsResult")


def _has_list() -> Column:
    """Whether the body is a JSON object holding its feed's element list."""
    check = None
    for feed in BODY_SCHEMAS:
        ok = _list_of(feed, parse_body(feed)).isNotNull()
        check = (F.when(F.col("feed") == feed, ok) if check is None
                 else check.when(F.col("feed") == feed, ok))
    return F.coalesce(check.otherwise(F.lit(False)), F.lit(False))


def page_meta(pages: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """Page metadata plus ``body_ok``, the one per-page fact read from the body."""
    if feeds is not None:
        pages = pages.filter(F.col("feed").isin(*feeds))
    return pages.select(*META, _has_list().alias("body_ok"))


def _cutoffs(meta: DataFrame) -> DataFrame:
    """Per dealer-day, the smallest report page stored with status 404."""
    return (meta.groupBy(*DAY_KEY)
            .agg(F.min(F.when((F.col("feed") == "vehicle_report") & (F.col("status") == 404),
                              F.col("page_no"))).alias("cut")))


def counted_pages(meta: DataFrame) -> DataFrame:
    """The pages that count: the latest copy of each page, and for the
    vehicle report only pages before the first stored 404 of the day."""
    latest = Window.partitionBy(*PAGE_KEY).orderBy(F.desc("fetched_at"), F.desc("page_id"))
    copies = meta.withColumn("_rn", F.row_number().over(latest)).filter("_rn = 1").drop("_rn")
    cut = _cutoffs(meta).filter(F.col("cut").isNotNull())
    return (copies.join(cut, DAY_KEY, "left")
            .filter(F.col("cut").isNull() | (F.col("page_no") < F.col("cut")))
            .drop("cut"))


def _page_failure() -> Column:
    status = F.col("status")
    return (F.when(F.col("feed") == "auctions", F.lit(None).cast("string"))
            .when(status == 404, F.lit("not_found"))
            .when(status == 401, F.lit("unauthorized"))
            .when(status != 200, F.lit("bad_status"))
            .when(~F.col("body_ok"), F.lit("bad_body")))


def day_checks(meta: DataFrame) -> DataFrame:
    """One row per (feed, dealer_id, request_date): accepted, reason, pages.

    The reason is the failure of the lowest failing counted page; a report
    day whose first page is not found fails as ``not_found``.  Auction days
    are never rejected.
    """
    counted = (counted_pages(meta)
               .withColumn("_fail", _page_failure())
               .groupBy(*DAY_KEY)
               .agg(F.count(F.lit(1)).cast("int").alias("pages"),
                    F.min(F.when(F.col("_fail").isNotNull(),
                                 F.struct("page_no", "_fail"))).alias("_first_fail")))
    days = _cutoffs(meta)
    reason = (F.when((F.col("feed") == "vehicle_report") & (F.col("cut") == 1), F.lit("not_found"))
              .otherwise(F.col("_first_fail._fail")))
    return (days.join(counted, DAY_KEY, "left")
            .select(*DAY_KEY,
                    reason.isNull().alias("accepted"),
                    reason.alias("reason"),
                    F.coalesce(F.col("pages"), F.lit(0)).alias("pages")))


def feed_response_check(pages: DataFrame) -> DataFrame:
    """Usable or rejected, with the reason, for every feed, dealer and day."""
    return day_checks(page_meta(pages))


def rejected_days(pages: DataFrame, feed: str) -> DataFrame:
    """Rejected dealer-days of one feed, kept for review."""
    return day_checks(page_meta(pages, [feed])).filter(~F.col("accepted"))


def feed_page_cutoff(pages: DataFrame) -> DataFrame:
    """Vehicle report pages stored before the first 404 of their dealer-day,
    repeated fetches included, whatever their own status."""
    report = pages.filter(F.col("feed") == "vehicle_report").select(
        "page_id", "feed", "dealer_id", "request_date", "page_no", "status")
    cut = _cutoffs(report).filter(F.col("cut").isNotNull())
    return (report.join(cut, DAY_KEY, "left")
            .filter(F.col("cut").isNull() | (F.col("page_no") < F.col("cut")))
            .select("page_id", "dealer_id", "request_date", "page_no", "status"))


def accepted_pages(pages: DataFrame, feed: str, meta: DataFrame | None = None) -> DataFrame:
    """Metadata of the counted status-200 pages of accepted dealer-days.

    ``meta`` may be the page metadata of ``feed`` already computed (for
    example staged once per job), so bodies are not parsed again for it.
    """
    if meta is None:
        meta = page_meta(pages, [feed])
    counted = counted_pages(meta).filter((F.col("status") == 200) & F.col("body_ok"))
    ok_days = day_checks(meta).filter(F.col("accepted")).select(*DAY_KEY)
    return counted.join(ok_days, DAY_KEY, "left_semi").drop("body_ok")


def explode_elements(pages: DataFrame, feed: str) -> DataFrame:
    """One row per list element of the given pages (with bodies) of ``feed``.

    ``pos`` is the 1-based position in the list; null elements keep a row.
    """
    parsed = pages.select(
        "page_id", "dealer_id", "request_date", "page_no", "fetched_at",
        _list_of(feed, parse_body(feed)).alias("_list"))
    return (parsed.select("*", F.posexplode("_list").alias("pos", "element"))
            .drop("_list")
            .withColumn("pos", (F.col("pos") + 1).cast("int")))


def _elements(pages: DataFrame, feed: str, meta: DataFrame | None = None) -> DataFrame:
    """Elements of the accepted pages of ``feed``.

    Bodies are parsed where they are read; the few pages that do not count
    (older copies, failures, rejected days) are taken out by their ids.
    """
    if meta is None:
        meta = stage(page_meta(pages, [feed]), f"{feed}-pages")
    chosen = accepted_pages(pages, feed, meta).select("page_id")
    excluded = stage(meta.select("page_id").join(chosen, "page_id", "left_anti"), "excluded-pages")
    elements = explode_elements(pages.filter(F.col("feed") == feed), feed)
    # Naming ``pos`` keeps the join behind the parsing: should the ids be too many
    # to send to every task, elements are shuffled and not whole bodies.
    page = F.when(F.col("pos") > 0, elements["page_id"])
    return elements.join(excluded, page == excluded["page_id"], "left_anti")


def page_failure(feed: str) -> Column:
    """Why one page cannot be used on its own (status, then body), or NULL."""
    status = F.col("status")
    body_ok = _list_of(feed, parse_body(feed)).isNotNull()
    return (F.when(status == 404, F.lit("not_found"))
            .when(status == 401, F.lit("unauthorized"))
            .when(status != 200, F.lit("bad_status"))
            .when(~F.coalesce(body_ok, F.lit(False)), F.lit("bad_body")))


# --- auctions ---------------------------------------------------------------

def auction_listings(pages: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """Listing elements of every latest stored auction page with a list."""
    return _elements(pages, "auctions", meta)


def auction_feed_scan(pages: DataFrame) -> DataFrame:
    return auction_listings(pages).select(
        "page_id", "request_date", "page_no", "pos",
        F.col("element.saleInformation.auctionId").alias("auction_id"),
        F.col("element.vehicleInformation.vin").alias("vin"))


def _image_urls(element: Column) -> Column:
    return F.transform(element.getField("vehicleInformation").getField("images"),
                       lambda x: x.getField("largeUrl"))


def flatten_listing(element: Column) -> list[Column]:
    """The 37 landing text fields of one listing element."""
    objects = {
        "v": element.getField("vehicleInformation"),
        "s": element.getField("saleInformation"),
        "seller": element.getField("sellerInformation"),
    }
    out = []
    for name, obj, key in AUCTION_COLUMN_MAP:
        if key == "images":
            value = pack_list(_image_urls(element))
        elif key == "sellerTypes":
            value = pack_list(objects[obj].getField(key))
        else:
            value = objects[obj].getField(key)
        out.append(value.alias(name))
    return out


def auction_flatten(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "pos"),
                    meta: DataFrame | None = None) -> DataFrame:
    """Each listing as the 37 text fields of the landing layout."""
    return auction_listings(pages, meta).select(*keep, *flatten_listing(F.col("element")))


def pack_lists(pages: DataFrame) -> DataFrame:
    element = F.col("element")
    urls = _image_urls(element)
    return auction_listings(pages).select(
        "page_id", "pos",
        pack_list(urls).alias("images"),
        pack_list(element.getField("vehicleInformation").getField("sellerTypes")).alias("seller_types"),
        F.coalesce(F.size(F.array_compact(urls)), F.lit(0)).cast("int").alias("n_images"))


def first_images(pages: DataFrame) -> DataFrame:
    return auction_listings(pages).select(
        "page_id", "pos", array_first_non_null(_image_urls(F.col("element"))).alias("first_image"))


# --- VIN stats --------------------------------------------------------------

def vin_stats_rows(elements: DataFrame) -> DataFrame:
    """VIN statistics elements as rows; ``fields`` keeps every key, known or not."""
    fields = F.col("element")
    return elements.select(
        "page_id", "dealer_id", F.col("request_date").alias("date"), "pos",
        F.try_element_at(fields, F.lit("vin")).alias("vin"),
        F.try_element_at(fields, F.lit("vdps")).alias("vdps"),
        F.try_element_at(fields, F.lit("srps")).alias("srps"),
        fields.alias("fields"),
        "page_no", "fetched_at")


def vin_stats_scan(pages: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """One row per VIN statistics element of every accepted dealer-day."""
    return vin_stats_rows(_elements(pages, "vin_stats", meta))


# --- vehicle report ---------------------------------------------------------

def report_entries(pages: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """Entries of the counted report pages of accepted dealer-days."""
    return (_elements(pages, "vehicle_report", meta)
            .withColumn("date", F.col("request_date").cast("timestamp_ntz")))


def vehicle_report_scan(pages: DataFrame) -> DataFrame:
    e = F.col("element")
    return report_entries(pages).select(
        "page_id", "dealer_id", "date", "page_no", "pos",
        e.getField("vehicleInfo").isNotNull().alias("has_vehicle"),
        e.getField("vehicleInfo").getField("vin").alias("vin"),
        e.getField("contactSummary").getField("searchViews").alias("search_views"),
        e.getField("contactSummary").getField("detailViews").alias("detail_views"))


def flatten_report_entry(element: Column) -> list[Column]:
    """The 15 vehicle fields and 4 contact fields of one report entry."""
    info = element.getField("vehicleInfo")
    contact = element.getField("contactSummary")
    return ([info.getField(k).alias(k) for k in VEHICLE_INFO_KEYS]
            + [contact.getField(k).alias(k) for k in CONTACT_SUMMARY_KEYS])


def vehicle_report_flatten(pages: DataFrame,
                           keep: tuple[str, ...] = ("page_id", "pos", "date"),
                           meta: DataFrame | None = None) -> DataFrame:
    """Entries that carry vehicle information, as the day and 19 text fields."""
    entries = report_entries(pages, meta).filter(F.col("element.vehicleInfo").isNotNull())
    return entries.select(*keep, *flatten_report_entry(F.col("element")))


def drop_missing_vehicle(pages: DataFrame) -> DataFrame:
    """Per dealer and day, entries kept and entries skipped for lacking a vehicle."""
    has = F.col("element.vehicleInfo").isNotNull()
    return (report_entries(pages).groupBy("dealer_id", "date")
            .agg(F.count_if(has).alias("kept"), F.count_if(~has).alias("skipped")))


def json_path_get(pages: DataFrame) -> DataFrame:
    e = F.col("element")
    return report_entries(pages).select(
        "page_id", "pos",
        e.getField("vehicleInfo").getField("vehicleStatus").alias("status"),
        e.getField("contactSummary").getField("totalContacts").alias("contacts"))
