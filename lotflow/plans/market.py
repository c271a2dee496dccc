"""What dealers do with their vehicles: asking prices over time, and the way from the auction to the lot.

Both read landed vehicle report rows.  These are first reduced to one per
vehicle and day, so a vehicle's history never has more rows than days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotflow.functions.parse import parse_money


def listing_price_history(landing: DataFrame) -> DataFrame:
    """One row per period in which a dealer asked the same price for a vehicle.

    A day's price is the first one that can be read.  Days without a price don't
    end a period; a price that comes back later starts a new one.
    """
    vehicle = ["dealer_id", "vin"]
    prices = landing.select(*vehicle, F.col("request_date").alias("day"), parse_money("listingprice").alias("price"),
                            F.struct("page_no", "pos", "page_id").alias("place"))
    days = (prices.where("vin is not null and price is not null")
            .groupBy(*vehicle, "day").agg(F.min_by("price", "place").alias("price")))
    in_order = Window.partitionBy(*vehicle).orderBy("day")
    days = days.select("*", F.lag("price").over(in_order).alias("before"), F.lag("day").over(in_order).alias("day_before"),
                       F.max("day").over(Window.partitionBy(*vehicle)).alias("last_day"))
    starts = days.where("before is null or before != price")
    return starts.select(
        *vehicle, F.col("day").alias("valid_from"), F.lead("day").over(in_order).alias("valid_to"),
        F.coalesce(F.lead("day_before").over(in_order), "last_day").alias("last_seen"),
        "price", (F.col("price") - F.col("before")).cast("decimal(20,2)").alias("change"))


def auction_to_dealer(auctions: DataFrame, landing: DataFrame) -> DataFrame:
    """The first dealer listing after each auction day of a vehicle, the days in between and the markup.

    A listing belongs to the last auction day before it.  Of several on one day
    the dealer that loads first counts; dealers without a load order come last.
    """
    vin = F.upper("vin").alias("vin")
    sold = (auctions.where("vin is not null and sale_date is not null")
            .groupBy(vin, F.col("sale_date").alias("day")).agg(F.max("buy_now_price").alias("auction_price")))
    place = F.struct(F.col("dealer_ord").isNull(), "dealer_ord", "dealer_id", "page_no", "pos", "page_id")
    listed = (landing.where("vin is not null")
              .select(vin, F.col("request_date").alias("day"), place.alias("place"),
                      F.struct("dealer_id", parse_money("listingprice").alias("list_price")).alias("listing"))
              .groupBy("vin", "day").agg(F.min_by("listing", "place").alias("listing")))
    events = sold.select("vin", "day", F.struct(F.col("day").alias("date"), "auction_price").alias("auction")).unionByName(
        listed, allowMissingColumns=True)
    # On one day listings come before the auction: they belong to an earlier one.
    in_order = Window.partitionBy("vin").orderBy("day", F.col("auction").isNotNull())
    events = events.withColumn("auction", F.last("auction", ignorenulls=True).over(in_order))
    first = (events.where("listing is not null and auction is not null").groupBy("vin", "auction")
             .agg(F.min("day").alias("listed_date"), F.min_by("listing", "day").alias("listing")))
    return first.select(
        "vin", F.col("auction.date").alias("auction_date"), "auction.auction_price", "listed_date",
        "listing.dealer_id", "listing.list_price", F.datediff("listed_date", "auction.date").alias("days"),
        (F.col("listing.list_price") - F.col("auction.auction_price")).cast("decimal(20,2)").alias("markup"))


def backfill_plan(dealers: DataFrame, checks: DataFrame, first_day, last_day) -> DataFrame:
    """Runs of days to request again from each dealer and feed: never fetched, or rejected.

    ``checks`` says of every dealer-day with stored responses whether it was
    accepted.  The runs are the gaps between accepted days; the days just outside
    the span stand in as accepted ones.
    """
    dealer, day = ["feed", "dealer_id"], F.col("request_date")
    span = [F.lit(first_day).cast("date"), F.lit(last_day).cast("date")]
    asked = dealers.select(*dealer).distinct().where(span[0] <= span[1])
    ends = asked.select(*dealer, F.explode(F.array(F.date_sub(span[0], 1), F.date_add(span[1], 1))).alias("day"),
                        F.lit(True).alias("accepted"))
    days = checks.where(day.between(*span)).join(asked, dealer, "left_semi").select(*dealer, day.alias("day"), "accepted")
    in_order = Window.partitionBy(*dealer).orderBy("day")
    rejected = F.sum(F.when(F.col("accepted"), 0).otherwise(1)).over(in_order)
    accepted = days.unionByName(ends).withColumn("rejected", rejected).where("accepted")
    gaps = accepted.select(*dealer, F.date_add(F.lag("day").over(in_order), 1).alias("from_day"),
                           F.date_sub("day", 1).alias("to_day"),
                           (F.col("rejected") - F.lag("rejected").over(in_order)).alias("rejected"))
    return gaps.where("from_day <= to_day").select(
        *dealer, "from_day", "to_day",
        (F.datediff("to_day", "from_day") + 1 - F.col("rejected")).cast("long").alias("missing"), "rejected")
