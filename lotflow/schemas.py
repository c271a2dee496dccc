"""Feed, landing, archive and warehouse layouts.

Feed leaves are always read as text: the feeds send the same field as a JSON
string or a JSON number from one response to the next, and typing happens
only when rows are published.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Separator that packs a list into one text field.
LIST_SEP = "||||"

# --- stored responses -------------------------------------------------------

VEHICLE_INFORMATION_KEYS = [
    "asIs", "buyNowPrice", "certified", "comments", "engine", "exteriorColor",
    "frameDamage", "fuelType", "hasAirConditioning", "images", "interiorColor",
    "interiorType", "locationZip", "make", "mileage", "model", "odometerUnits",
    "pickupLocationState", "pickupLocationZip", "pickupRegion", "priorPaint",
    "salvage", "sellerTypes", "titleStatus", "transmission", "vin", "year",
]
SALE_INFORMATION_KEYS = [
    "auctionEndDate", "auctionId", "auctionLocation", "auctionStartDate",
    "channel", "saleDate", "saleType", "saleYear", "vehicleSaleURL",
]


def _vehicle_information() -> T.StructType:
    fields = []
    for k in VEHICLE_INFORMATION_KEYS:
        if k == "images":
            fields.append(T.StructField(k, T.ArrayType(T.StructType([T.StructField("largeUrl", S)]))))
        elif k == "sellerTypes":
            fields.append(T.StructField(k, T.ArrayType(S)))
        else:
            fields.append(T.StructField(k, S))
    return T.StructType(fields)


LISTING = T.StructType([
    T.StructField("vehicleInformation", _vehicle_information()),
    T.StructField("saleInformation", T.StructType([T.StructField(k, S) for k in SALE_INFORMATION_KEYS])),
    T.StructField("sellerInformation", T.StructType([T.StructField("sellerName", S)])),
])

AUCTIONS_BODY = T.StructType([
    T.StructField("totalListings", S),
    T.StructField("listings", T.ArrayType(LISTING)),
])

VIN_STATS_BODY = T.StructType([
    T.StructField("vin_stats", T.ArrayType(T.MapType(S, S))),
])

VEHICLE_INFO_KEYS = [
    "classifiedAdId", "stockNumber", "vehicleYear", "vehicleMake", "vehicleModel",
    "vin", "stockType", "vehicleStatus", "listingPrice", "numberOfPhotos",
    "sellerNotes", "currentAge", "deletedAge", "deletedLastLeadType",
    "deletedLastLeadDateTime",
]
CONTACT_SUMMARY_KEYS = ["searchViews", "detailViews", "conversionRate", "totalContacts"]

REPORT_ENTRY = T.StructType([
    T.StructField("vehicleInfo", T.StructType([T.StructField(k, S) for k in VEHICLE_INFO_KEYS])),
    T.StructField("contactSummary", T.StructType([T.StructField(k, S) for k in CONTACT_SUMMARY_KEYS])),
])

VEHICLE_REPORT_BODY = T.StructType([
    T.StructField("TotalMetricsResult", T.StructType([
        T.StructField("vehicleDetailsResult", T.ArrayType(REPORT_ENTRY)),
    ])),
])

BODY_SCHEMAS = {
    "auctions": AUCTIONS_BODY,
    "vin_stats": VIN_STATS_BODY,
    "vehicle_report": VEHICLE_REPORT_BODY,
}

# --- landing layouts --------------------------------------------------------

# Auction landing and archive columns, in stored order, with the listing path
# each one comes from ("v" vehicleInformation, "s" saleInformation,
# "seller" sellerInformation).
AUCTION_COLUMN_MAP = [
    ("as_is", "v", "asIs"),
    ("buy_now_price", "v", "buyNowPrice"),
    ("certified", "v", "certified"),
    ("comments", "v", "comments"),
    ("engine", "v", "engine"),
    ("exterior_color", "v", "exteriorColor"),
    ("frame_damage", "v", "frameDamage"),
    ("fuel_type", "v", "fuelType"),
    ("has_air_conditioning", "v", "hasAirConditioning"),
    ("images", "v", "images"),
    ("interior_color", "v", "interiorColor"),
    ("interior_type", "v", "interiorType"),
    ("location_zip", "v", "locationZip"),
    ("make_id", "v", "make"),
    ("mileage", "v", "mileage"),
    ("model_id", "v", "model"),
    ("odometer_units", "v", "odometerUnits"),
    ("pickup_location_state", "v", "pickupLocationState"),
    ("pickup_location_zip", "v", "pickupLocationZip"),
    ("pickup_region", "v", "pickupRegion"),
    ("prior_paint", "v", "priorPaint"),
    ("salvage", "v", "salvage"),
    ("seller_types", "v", "sellerTypes"),
    ("title_status", "v", "titleStatus"),
    ("transmission", "v", "transmission"),
    ("vin", "v", "vin"),
    ("model_year", "v", "year"),
    ("auction_end_date", "s", "auctionEndDate"),
    ("auction_id", "s", "auctionId"),
    ("auction_location", "s", "auctionLocation"),
    ("auction_start_date", "s", "auctionStartDate"),
    ("channel", "s", "channel"),
    ("sale_date", "s", "saleDate"),
    ("sale_type", "s", "saleType"),
    ("sale_year", "s", "saleYear"),
    ("vehicle_sale_url", "s", "vehicleSaleURL"),
    ("seller_name", "seller", "sellerName"),
]
AUCTION_COLUMNS = [c for c, _, _ in AUCTION_COLUMN_MAP]
AUCTION_ARCHIVE_SCHEMA = T.StructType([T.StructField(c, S) for c in AUCTION_COLUMNS])

# Key that decides whether a listing is already archived.
AUCTION_ARCHIVE_KEY = ["auction_id", "auction_start_date", "auction_end_date", "vin", "channel"]

# Raw landing key on which partial listing rows are merged.
AUCTION_STAGE_KEY = ["auction_id", "vin", "auction_end_date", "auction_start_date",
                     "channel", "sale_date", "auction_location"]

VIEWS_CARGURU_COLUMNS = ["vdp", "srp", "source", "vin", "date_occurred", "date_entered"]

VIEWS_CARS_COM_COLUMNS = [
    "date_occurred", "classifiedAdId", "source", "stockNumber", "vehicleYear",
    "date_entered", "vehicleMake", "vehicleModel", "vin", "stockType",
    "vehicleStatus", "listingPrice", "numberOfPhotos", "sellerNotes",
    "currentAge", "deletedAge", "deletedLastLeadType", "deletedLastLeadDateTime",
    "srp", "vdp", "conversionRate", "totalContacts",
]

# Field renames applied before landing view counts.
VIEW_RENAMES = {
    "vdps": "vdp",
    "detailViews": "vdp",
    "srps": "srp",
    "searchViews": "srp",
    "date": "date_occurred",
}

# --- warehouse --------------------------------------------------------------

TS = T.TimestampNTZType()

CAR_MAKE = T.StructType([
    T.StructField("id_car_make", T.LongType()),
    T.StructField("name", S),
    T.StructField("id_car_type", T.IntegerType()),
    T.StructField("date_created", TS),
    T.StructField("date_updated", TS),
])

CAR_MODEL = T.StructType([
    T.StructField("id_car_model", T.LongType()),
    T.StructField("id_car_make", T.LongType()),
    T.StructField("name", S),
    T.StructField("id_car_type", T.IntegerType()),
    T.StructField("date_created", TS),
    T.StructField("date_updated", TS),
])

VEHICLES = T.StructType([
    T.StructField("vin", S),
    T.StructField("engine_description", S),
    T.StructField("exterior_color", S),
    T.StructField("frame_damage", T.DateType()),
    T.StructField("fuel_type", S),
    T.StructField("has_air_conditioner", T.BooleanType()),
    T.StructField("int_upholstery", S),
    T.StructField("interior_color", S),
    T.StructField("model_id", T.LongType()),
    T.StructField("make_id", T.LongType()),
    T.StructField("model_year", T.IntegerType()),
    T.StructField("prior_paint", T.BooleanType()),
    T.StructField("salvage_title", T.DateType()),
    T.StructField("transmission", S),
    T.StructField("date_updated", TS),
    T.StructField("date_created", TS),
])

ODOMETER = T.StructType([
    T.StructField("vin", S),
    T.StructField("reading", T.LongType()),
    T.StructField("date_taken", T.DateType()),
])

AUCTIONS = T.StructType([
    T.StructField("vin", S),
    T.StructField("as_is", T.BooleanType()),
    T.StructField("auction_id", S),
    T.StructField("buy_now_price", T.DecimalType(19, 2)),
    T.StructField("certified", T.BooleanType()),
    T.StructField("comments", S),
    T.StructField("end_date", TS),
    T.StructField("images", T.ArrayType(S)),
    T.StructField("location", S),
    T.StructField("location_zip", S),
    T.StructField("pickup_region", S),
    T.StructField("pickup_state", S),
    T.StructField("pickup_zip", S),
    T.StructField("sale_channel", S),
    T.StructField("sale_date", T.DateType()),
    T.StructField("sale_type", S),
    T.StructField("sale_year", T.IntegerType()),
    T.StructField("seller_name", S),
    T.StructField("seller_type", S),
    T.StructField("start_date", TS),
    T.StructField("title_status", S),
    T.StructField("url", S),
    T.StructField("created_at", TS),
])

VIEWS = T.StructType([
    T.StructField("vdp", T.IntegerType()),
    T.StructField("srp", T.IntegerType()),
    T.StructField("source", S),
    T.StructField("vin", S),
    T.StructField("date_occurred", T.DateType()),
    T.StructField("date_created", TS),
])

WAREHOUSE = {
    "car_make": CAR_MAKE,
    "car_model": CAR_MODEL,
    "vehicles": VEHICLES,
    "odometer": ODOMETER,
    "auctions": AUCTIONS,
    "daily_views": VIEWS,
}

# Columns of a published listing, without its creation time.
AUCTION_LISTING_COLUMNS = [f.name for f in AUCTIONS.fields if f.name != "created_at"]

# Six-part key on which published listings are matched.
AUCTION_PUBLISH_KEY = ["auction_id", "vin", "end_date", "start_date", "sale_channel", "location"]
