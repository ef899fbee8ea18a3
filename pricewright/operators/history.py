"""The periods in which a product kept its price, from its repeated listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

PRODUCT = ["category", "parent_asin"]


def price_periods(listings: DataFrame) -> DataFrame:
    """One row for every run of equal prices in a product's listings, in order of time.

    ``listings`` holds category, parent_asin, item_id, loaded_at and price.  Returns category,
    parent_asin, period_no (from 1), price, valid_from, valid_to (null for the last), listings and
    price_change, relative to the period before (null for the first).

    All listings are sorted over the whole cluster and numbered in parts; a part learns the last
    price and the number of periods so far from the parts before.  So a product with any number
    of listings is spread over many tasks.
    """
    order = [*PRODUCT, "loaded_at", "item_id"]
    rows = stored(listings.select(*order, "price").repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("row", F.monotonically_increasing_id()), "ordered-listings").withColumn("part", F.shiftright("row", 33))
    inside = Window.partitionBy(*PRODUCT, "part").orderBy("row")
    earlier = Window.partitionBy(*PRODUCT).orderBy("part")

    # Only a part's first product can have begun in an earlier part: these tables have a row per part at most.
    last = (rows.groupBy(*PRODUCT, "part").agg(F.max_by("price", "row").alias("last"))
            .withColumn("last", F.lag("last").over(earlier)).where("last is not null"))
    before = rows.withColumn("before", F.lag("price").over(inside)).join(F.broadcast(last), [*PRODUCT, "part"], "left")
    before = before.withColumn("before", F.coalesce("before", F.when(F.row_number().over(inside) == 1, F.col("last"))))
    marked = stored(before.withColumn("starts", (~F.col("price").eqNullSafe(F.col("before"))).cast("int")).drop("last"), "price-changes")

    so_far = (marked.groupBy(*PRODUCT, "part").agg(F.sum("starts").alias("so_far"))
              .withColumn("so_far", F.sum("so_far").over(earlier.rowsBetween(Window.unboundedPreceding, -1))).where("so_far is not null"))
    numbered = (marked.withColumn("in_part", F.sum("starts").over(inside)).join(F.broadcast(so_far), [*PRODUCT, "part"], "left")
                .withColumn("period_no", (F.col("in_part") + F.coalesce("so_far", F.lit(0))).cast("int")))
    first = F.struct("row", "price", "loaded_at", "before")
    periods = stored(numbered.groupBy(*PRODUCT, "period_no").agg(F.min(first).alias("first"), F.count("*").alias("listings")), "price-periods")
    following = periods.select(*PRODUCT, (F.col("period_no") - 1).alias("period_no"), F.col("first.loaded_at").alias("valid_to"))
    return periods.join(following, [*PRODUCT, "period_no"], "left").select(
        *PRODUCT, "period_no", "first.price", F.col("first.loaded_at").alias("valid_from"), "valid_to", "listings",
        (F.col("first.price") / F.col("first.before") - 1).alias("price_change"))
