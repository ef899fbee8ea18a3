"""One current record per product, from its repeated listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.prices import is_positive_price, parse_price


def merge_listings(listings: DataFrame) -> DataFrame:
    """Each product (category, parent_asin) with the latest known value of every field.

    Listings are ordered by loaded_at, then item_id.  Null, NaN, '' and the empty list count as
    missing, so a record can combine several listings.  The price is the raw text of the latest
    usable one (positive and finite).  One aggregation, combined before the shuffle: a product may
    have any number of listings.
    """
    order = F.struct("loaded_at", "item_id")

    def latest(name: str, known: Column) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull() & known, order)).alias(name)

    price = parse_price(F.col("price"))
    return listings.groupBy("category", "parent_asin").agg(
        F.max_by("item_id", order).alias("item_id"),
        latest("title", F.col("title") != ""),
        *[latest(name, F.size(name) > 0) for name in ("description", "features")],
        *[latest(name, F.col(name) != "") for name in ("details", "store")],
        latest("average_rating", ~F.isnan("average_rating")),
        latest("rating_number", F.lit(True)),
        latest("price", is_positive_price(price) & (price < float("inf"))),
        F.min("loaded_at").alias("first_seen"), F.max("loaded_at").alias("last_seen"), F.count("*").alias("listings"))
