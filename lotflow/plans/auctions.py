"""Auction listings: landing, archive merge, staging and the five inserts.

Listing rows arrive as partial copies.  Staging merges them per raw listing
key and batch (the sale date asked for), taking each column's first non-null
value independently, then types the result once; the five inserts all read
the same staged rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotflow.functions.parse import (
    local_timestamp,
    boolean_to_date,
    flag_to_boolean,
    flag_to_date,
    odometer_miles,
    parse_boolean,
    parse_integer,
    parse_money,
    parse_timestamp,
    parse_us_date,
)
from lotflow.functions.text import normalize_name, null_tokens, unpack_list
from lotflow.operators.landing import clean_text
from lotflow.operators.lookup import make_model_lookup
from lotflow.operators.merge import (
    anti_join,
    any_true,
    first_batch_wins,
    first_non_null,
    keep_first,
    max_survivorship,
    sentinel_key,
    sieve,
)
from lotflow.plans.dimensions import (
    make_candidates,
    model_candidates,
    new_makes,
    new_models,
    with_new_rows,
)
from lotflow.schemas import (
    AUCTION_ARCHIVE_KEY,
    AUCTION_COLUMNS,
    AUCTION_LISTING_COLUMNS,
    AUCTION_STAGE_KEY,
)
from lotflow.sources.feeds import auction_flatten

DELIMITER = "^"
_ORDER_COLS = ("request_date", "page_no", "pos", "page_id")

STAGED_COLUMNS = [
    "batch_date", "vin", "auction_id", "sale_channel", "end_date", "location", "sale_date",
    "start_date", "as_is", "buy_now_price", "certified", "comments", "images", "location_zip",
    "pickup_region", "pickup_state", "pickup_zip", "sale_type", "sale_year", "seller_name",
    "seller_type", "title_status", "url", "reading", "engine_description", "exterior_color",
    "frame_damage", "fuel_type", "has_air_conditioner", "int_upholstery", "interior_color",
    "make", "model", "model_year", "prior_paint", "salvage_title", "transmission",
]

VEHICLE_TEXT = ["engine_description", "exterior_color", "fuel_type", "int_upholstery",
                "interior_color", "transmission"]


def run_date_of(run_ts: dt.datetime) -> dt.date:
    return run_ts.date()


def landing_rows(pages: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """Cleaned listing rows with their page position for ordering."""
    flat = auction_flatten(pages, keep=_ORDER_COLS, meta=meta)
    return clean_text(flat, DELIMITER, AUCTION_COLUMNS)


def landing_auctions(pages: DataFrame) -> DataFrame:
    """The all-text landing table: page_id, pos and the 37 text columns."""
    return landing_rows(pages).select("page_id", "pos", *AUCTION_COLUMNS)


def typed_listing(run_date: dt.date) -> list[Column]:
    """Landing text to staged warehouse columns, for one row or a merged group."""
    c = F.col
    return [
        c("vin"),
        c("auction_id"),
        c("channel").alias("sale_channel"),
        parse_timestamp("auction_end_date").alias("end_date"),
        c("auction_location").alias("location"),
        parse_us_date("sale_date").alias("sale_date"),
        parse_timestamp("auction_start_date").alias("start_date"),
        parse_boolean("as_is").alias("as_is"),
        parse_money("buy_now_price").alias("buy_now_price"),
        parse_boolean("certified").alias("certified"),
        c("comments"),
        unpack_list("images").alias("images"),
        c("location_zip"),
        c("pickup_region"),
        c("pickup_location_state").alias("pickup_state"),
        c("pickup_location_zip").alias("pickup_zip"),
        c("sale_type"),
        parse_integer("sale_year").alias("sale_year"),
        c("seller_name"),
        c("seller_types").alias("seller_type"),
        c("title_status"),
        c("vehicle_sale_url").alias("url"),
        odometer_miles("mileage", "odometer_units").alias("reading"),
        c("engine").alias("engine_description"),
        c("exterior_color"),
        flag_to_date("frame_damage", run_date).alias("frame_damage"),
        c("fuel_type"),
        parse_boolean("has_air_conditioning").alias("has_air_conditioner"),
        c("interior_type").alias("int_upholstery"),
        c("interior_color"),
        c("make_id").alias("make"),
        c("model_id").alias("model"),
        parse_integer("model_year").alias("model_year"),
        flag_to_boolean("prior_paint").alias("prior_paint"),
        boolean_to_date("salvage", run_date).alias("salvage_title"),
        c("transmission"),
    ]


def merge_partial_rows(landing: DataFrame, order: tuple[str, ...] = ("page_no", "pos", "page_id")) -> DataFrame:
    """One row per batch and raw listing key; every other column takes its
    first non-null value in arrival order."""
    keyed = landing.withColumn("batch_date", F.col("request_date"))
    others = [col for col in AUCTION_COLUMNS if col not in AUCTION_STAGE_KEY]
    return first_non_null(keyed, ["batch_date", *AUCTION_STAGE_KEY], others, order)


def stage_landing(landing: DataFrame, run_ts: dt.datetime, **order) -> DataFrame:
    """Merged and typed staged listings from landing rows."""
    merged = merge_partial_rows(landing, **order)
    return merged.select("batch_date", *typed_listing(run_date_of(run_ts))).select(*STAGED_COLUMNS)


def stage_auctions(pages: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Merged and typed staged listings, reused by all five inserts."""
    return stage_landing(landing_rows(pages), run_ts)


def auction_typed_projection(pages: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Each landing row typed on its own values, without merging."""
    typed = landing_rows(pages).select("page_id", "pos", *typed_listing(run_date_of(run_ts)))
    return typed.select("page_id", "pos", "vin", "auction_id", "sale_channel", "end_date",
                        "start_date", "sale_date", "buy_now_price", "reading", "model_year",
                        "prior_paint", "frame_damage", "images")


# --- archive ----------------------------------------------------------------

_STORED_ORDER = ("stored_file", "stored_row")
_WHOLE_NUMBERS = ("mileage", "sale_year", "model_year")


def stage_archive(archive: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Archived listings merged and typed like those of one batch of pages, in stored order.

    Archives written from data frames hold whole numbers such as ``2018.0``; they are read as 2018.
    """
    landing = archive.select(
        *[F.regexp_replace(c, r"^([0-9]+)\.0\z", "$1").alias(c) if c in _WHOLE_NUMBERS else F.col(c) for c in AUCTION_COLUMNS],
        F.lit(run_date_of(run_ts)).alias("request_date"),
        F.col("_metadata.file_path").alias("stored_file"), F.col("_metadata.row_index").alias("stored_row"))
    cleaned = landing.withColumns({c: null_tokens(c) for c in AUCTION_COLUMNS})
    return stage_landing(cleaned, run_ts, order=_STORED_ORDER)


def archive_as_text(archive: DataFrame) -> DataFrame:
    """Archive rows with the stored text 'nan' read as NULL."""
    return archive.select(*[F.when(F.col(c) != "nan", F.col(c)).alias(c) for c in AUCTION_COLUMNS])


def _order(origin: int, file: Column, row: Column, day: Column, page_no: Column,
           pos: Column, page_id: Column) -> Column:
    """One order for archived and new rows: every archived row comes first,
    in stored order (file, row within file); new rows follow in arrival order."""
    return F.struct(F.lit(origin).alias("origin"), file.cast("string").alias("file"),
                    row.cast("long").alias("row"), day.cast("date").alias("day"),
                    page_no.cast("int").alias("page_no"), pos.cast("int").alias("pos"),
                    page_id.cast("long").alias("page_id"))


def _batch_struct_order() -> Column:
    return F.struct(F.col("request_date"), F.col("page_no"), F.col("pos"), F.col("page_id"))


def merge_text_archive(archive: DataFrame, landing: DataFrame) -> DataFrame:
    """The archive after adding landing rows: one row per archive key, the
    first in old-then-new order.  NULL key parts match NULLs."""
    none = F.lit(None)
    old = archive.select(
        *[F.when(F.col(c) != "nan", F.col(c)).alias(c) for c in AUCTION_COLUMNS],
        _order(0, F.col("_metadata.file_path"), F.col("_metadata.row_index"),
               none, none, none, none).alias("_ord"))
    new = landing.select(
        *AUCTION_COLUMNS,
        _order(1, none, none, F.col("request_date"), F.col("page_no"), F.col("pos"),
               F.col("page_id")).alias("_ord"))
    return keep_first(old.unionByName(new), AUCTION_ARCHIVE_KEY, ["_ord"]).select(*AUCTION_COLUMNS)


def dedup_archive(archive: DataFrame) -> DataFrame:
    """A stored archive with one row per key, the first in stored order."""
    none = F.lit(None)
    old = archive.select(
        *[F.when(F.col(c) != "nan", F.col(c)).alias(c) for c in AUCTION_COLUMNS],
        _order(0, F.col("_metadata.file_path"), F.col("_metadata.row_index"),
               none, none, none, none).alias("_ord"))
    return keep_first(old, AUCTION_ARCHIVE_KEY, ["_ord"]).select(*AUCTION_COLUMNS)


def auction_archive_merge(archive: DataFrame, pages: DataFrame) -> DataFrame:
    """The archive after adding a batch of pages; existing rows win."""
    return merge_text_archive(archive, landing_rows(pages))


def new_archive_rows(archive: DataFrame, landing: DataFrame) -> DataFrame:
    """Batch rows whose archive key is not yet archived: the first per key
    in arrival order.  The archive must hold one row per key already."""
    first = keep_first(landing.select(*AUCTION_COLUMNS, *_ORDER_COLS), AUCTION_ARCHIVE_KEY,
                       [_batch_struct_order()])
    return anti_join(first, archive, AUCTION_ARCHIVE_KEY, null_safe=True).select(*AUCTION_COLUMNS)


def dedup_keep_first(pages: DataFrame) -> DataFrame:
    """The earliest landing row per archive key, by its page position."""
    rows = landing_rows(pages).select("page_id", "pos", *AUCTION_ARCHIVE_KEY, "request_date", "page_no")
    first = keep_first(rows, AUCTION_ARCHIVE_KEY, [_batch_struct_order()])
    return first.select("page_id", "pos", *AUCTION_ARCHIVE_KEY)


# --- warehouse loads --------------------------------------------------------

def _batch() -> list[Column]:
    return [F.col("batch_date")]


def load_auction_makes(staged: DataFrame, car_make: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return new_makes(make_candidates(staged, "make", _batch()), car_make, run_ts)


def load_auction_models(staged: DataFrame, car_make: DataFrame, car_model: DataFrame,
                        run_ts: dt.datetime, new_make_rows: DataFrame | None = None) -> DataFrame:
    """Models the model table lacks; makes include this run's new makes.

    Pass ``new_make_rows`` empty when ``car_make`` already holds them.
    """
    if new_make_rows is None:
        new_make_rows = load_auction_makes(staged, car_make, run_ts)
    makes = with_new_rows(car_make, new_make_rows)
    return new_models(model_candidates(staged, "make", "model", _batch(), makes), car_model, run_ts)


def load_auction_vehicles(staged: DataFrame, car_make: DataFrame, car_model: DataFrame,
                          vehicles: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One row per new VIN; attributes merged by largest value.

    ``car_make`` and ``car_model`` must already include this run's new rows.
    """
    cands = make_model_lookup(staged.filter(F.col("vin").isNotNull()), "make", "model",
                              car_make, car_model)
    vin = F.upper(F.col("vin"))
    fresh = anti_join(cands, sieve(vehicles, vin, staged, vin), [vin], target_keys=[vin])
    first = first_batch_wins(fresh, [F.upper(F.col("vin"))], _batch())
    maxed = max_survivorship(first, "vin", VEHICLE_TEXT + ["frame_damage", "salvage_title", "model_year",
                                                          "make_id", "model_id"])
    flags = any_true(first, "vin", ["has_air_conditioner", "prior_paint"])
    ts = local_timestamp(run_ts)
    return (maxed.join(flags, "vin")
            .select("vin", "engine_description", "exterior_color", "frame_damage", "fuel_type",
                    "has_air_conditioner", "int_upholstery", "interior_color", "model_id", "make_id",
                    "model_year", "prior_paint", "salvage_title", "transmission",
                    ts.alias("date_updated"), ts.alias("date_created")))


def load_odometer(staged: DataFrame, odometer: DataFrame) -> DataFrame:
    """Readings the odometer table lacks for that VIN (any case) and day."""
    cands = (staged.filter(F.col("vin").isNotNull() & F.col("reading").isNotNull())
             .select("vin", "reading", F.col("sale_date").alias("date_taken"), "batch_date"))
    key = [F.upper(F.col("vin")), F.col("date_taken")]
    fresh = anti_join(cands, odometer, key, null_safe=True)
    first = first_batch_wins(fresh, key, _batch())
    return first.select("vin", "reading", "date_taken")


def publish_key(df: DataFrame) -> list[Column]:
    """The six-part listing key with NULLs replaced by matching sentinels."""
    return sentinel_key(df, ["auction_id", "vin", "sale_channel", "location"],
                        ["end_date", "start_date"],
                        ["k_auction_id", "k_vin", "k_channel", "k_location", "k_end", "k_start"])


KEY_NAMES = ["k_auction_id", "k_vin", "k_end", "k_start", "k_channel", "k_location"]


def sentinel_coalesce(auctions: DataFrame) -> DataFrame:
    return auctions.select(*publish_key(auctions)).select(*KEY_NAMES)


def load_auctions(staged: DataFrame, auctions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Distinct staged listings whose sentinel key is not yet published."""
    cands = staged.select(*AUCTION_LISTING_COLUMNS, "batch_date").dropDuplicates()
    keyed = cands.select("*", *publish_key(cands))
    target = auctions.select(*publish_key(auctions))
    fresh = anti_join(keyed, target, KEY_NAMES)
    first = first_batch_wins(fresh, KEY_NAMES, _batch())
    return first.select(*AUCTION_LISTING_COLUMNS, local_timestamp(run_ts).alias("created_at"))


def anti_join_null_safe(staged: DataFrame, auctions: DataFrame) -> DataFrame:
    """Distinct staged sentinel keys that no published listing holds."""
    keys = staged.select(*publish_key(staged)).select(*KEY_NAMES).dropDuplicates()
    target = auctions.select(*publish_key(auctions))
    return anti_join(keys, target, KEY_NAMES)


def distinct_make_models(staged: DataFrame) -> DataFrame:
    return (staged.filter(F.col("make").isNotNull())
            .select(normalize_name("make").alias("make"), normalize_name("model").alias("model"))
            .dropDuplicates())
