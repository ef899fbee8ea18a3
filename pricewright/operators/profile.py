"""Profiles of item sets: histograms, statistics, category shares, report lines.

All of them aggregate with map-side partial aggregation, so only a handful of
rows per partition cross the shuffle.  Totals are attached to the small
aggregated tables with windows over those tables, never with a join against
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import one_decimal, thousands, two_decimals



def _whole() -> Window:
    """A window over the whole (small, already aggregated) table."""
    return Window.partitionBy()


def bin_count(lo: float, hi: float, step: float) -> int:
    """Number of bins for edges ``lo, lo + step, ..., hi``."""
    n = int(round((hi - lo) / step))
    if n <= 0:
        raise ValueError("hi must exceed lo by at least one step")
    return n


def bin_index(v: Column, lo: float, hi: float, step: float) -> Column:
    """Zero-based bin of ``v``; half-open bins except the last, which is closed;
    null outside ``[lo, hi]``.  The quotient is corrected against the exact
    edges so values within an ulp of an edge land like ``numpy.histogram``."""
    n = bin_count(lo, hi, step)
    raw = F.floor((v - F.lit(lo)) / F.lit(step))
    fixed = (F.when(v < F.lit(lo) + raw * F.lit(step), raw - 1)
              .when(v >= F.lit(lo) + (raw + 1) * F.lit(step), raw + 1)
              .otherwise(raw))
    b = F.least(fixed, F.lit(n - 1)).cast("int")
    inside = v.isNotNull() & ~F.isnan(v.cast("double")) & (v >= F.lit(lo)) & (v <= F.lit(hi))
    return F.when(inside, b)


def bins_frame(spark: SparkSession, lo: float, hi: float, step: float) -> DataFrame:
    """``bin, bin_lo, bin_hi`` for every bin."""
    n = bin_count(lo, hi, step)
    return spark.range(n).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(float(lo)) + F.col("id") * F.lit(float(step))).alias("bin_lo"),
        (F.lit(float(lo)) + (F.col("id") + 1) * F.lit(float(step))).alias("bin_hi"),
    )


def histogram(values: DataFrame, value: str, lo: float, hi: float, step: float,
              extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """Bin counts of ``value`` with empty bins included: ``bin, bin_lo, bin_hi, n``,
    plus any ``extra_aggs`` computed over all rows (also those outside the bins)
    and repeated on every bin row."""
    extra_aggs = extra_aggs or {}
    binned = values.select(bin_index(F.col(value), lo, hi, step).alias("bin"), F.col(value))
    # One aggregation: per-bin counts plus a grand-total row for the extras.
    grouped = binned.rollup("bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.grouping_id().alias("_g"),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )
    # Zero rows for all bins are added and summed in, so the values are read once.
    bins = bins_frame(values.sparkSession, lo, hi, step)
    zeros = bins.select("bin", F.lit(0).cast("long").alias("n"), F.lit(0).cast(grouped.schema["_g"].dataType).alias("_g"))
    summed = (grouped.unionByName(zeros, allowMissingColumns=True).groupBy("bin", "_g")
              .agg(F.sum("n").alias("n"), *[F.max(name).alias(name) for name in extra_aggs]))
    spread = [F.max(F.when(F.col("_g") == 1, F.col(name))).over(_whole()).alias(name) for name in extra_aggs]
    edge = F.lit(float(lo)) + F.col("bin") * F.lit(float(step))
    upper = F.lit(float(lo)) + (F.col("bin") + 1) * F.lit(float(step))
    return (summed.select("bin", edge.alias("bin_lo"), upper.alias("bin_hi"), "n", "_g", *spread)
                  .where((F.col("_g") == 0) & F.col("bin").isNotNull()).drop("_g"))


def value_stats(df: DataFrame, value: str, prefix: str) -> DataFrame:
    """``n, <prefix>_avg, <prefix>_max`` in one row; n 0 and nulls when empty."""
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.avg(value).alias(f"{prefix}_avg"),
                  F.max(value).alias(f"{prefix}_max"))


def category_counts(items: DataFrame) -> DataFrame:
    return items.groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def category_share(items: DataFrame) -> DataFrame:
    """``category, n, share, pct`` with pct the whole percent, halves to even."""
    counts = category_counts(items)
    share = F.col("n") / F.sum("n").over(_whole())
    return (counts.withColumn("share", share)
                  .withColumn("pct", F.bround(100 * F.col("n") / F.sum("n").over(_whole()), 0).cast("int")))


def dataset_statistics(labeled: DataFrame, names: list[str]) -> DataFrame:
    """Statistics per dataset of ``labeled`` (items with a ``dataset`` column).

    Aggregated per (dataset, category) first, so the final step sees at most
    datasets x categories rows.  Every name in ``names`` gets a row; an empty
    dataset has count 0, null statistics and an empty map.
    """
    spark = labeled.sparkSession
    per_cat = labeled.groupBy("dataset", "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("price_sum"),
        F.max("price").alias("price_max"),
        F.min("price").alias("price_min"),
        F.sum("token_count").alias("token_sum"),
        F.max("token_count").alias("token_max"),
    )
    per_set = per_cat.groupBy("dataset").agg(
        F.sum("n").alias("count"),
        (F.sum("price_sum") / F.sum("n")).alias("price_avg"),
        F.max("price_max").alias("price_max"),
        F.min("price_min").alias("price_min"),
        (F.sum("token_sum") / F.sum("n")).alias("token_avg"),
        F.max("token_max").cast("int").alias("token_max"),
        F.map_from_entries(F.collect_list(F.struct(F.coalesce("category", F.lit("None")), "n")))
         .alias("categories"),
    )
    # The wanted names in order, built in the JVM from literals.
    listed = spark.range(len(names)).select(
        F.col("id").cast("int").alias("_order"),
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("id").cast("int") + 1).alias("dataset"))
    empty_map = F.create_map().cast(T.MapType(T.StringType(), T.LongType()))
    return (listed.join(per_set, "dataset", "left")
                  .select("dataset",
                          F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                          "price_avg", "price_max", "price_min", "token_avg", "token_max",
                          F.coalesce("categories", empty_map).alias("categories"),
                          "_order")
                  .orderBy("_order").drop("_order"))


def statistics_report(items: DataFrame, name: str = "Dataset") -> DataFrame:
    """The statistics of one item set as ``line_no, label, value`` report lines.

    Lines 1-5 describe the whole set, also an empty one; then follows one line per
    category in byte order of its name.
    """
    per_category = items.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.min("price").alias("low"), F.max("price").alias("high"),
        F.sum("price").alias("prices"), F.sum("token_count").alias("tokens"))
    # One entry per category.
    totals = per_category.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("count"),
        F.min("low").alias("price_min"),
        F.max("high").alias("price_max"),
        (F.sum("prices") / F.sum("n")).alias("price_avg"),
        (F.sum("tokens") / F.sum("n")).alias("token_avg"),
        F.sort_array(F.collect_list(F.struct("category", "n"))).alias("categories"),
    )

    def line(no: int, label: str, value: Column) -> Column:
        return F.struct(F.lit(no).alias("line_no"), F.lit(label).alias("label"), value.alias("value"))

    head = F.array(
        line(1, "title", F.lit(f"{name} Statistics")),
        line(2, "Total Items", thousands(F.col("count"))),
        line(3, "Price Range", F.concat(F.lit("$"), two_decimals(F.col("price_min")), F.lit(" - $"),
                                        two_decimals(F.col("price_max")))),
        line(4, "Average Price", F.concat(F.lit("$"), two_decimals(F.col("price_avg")))),
        line(5, "Average Tokens", one_decimal(F.col("token_avg"))),
    )
    categories = F.transform("categories", lambda c, i: F.struct(
        (i + 6).cast("int").alias("line_no"), F.coalesce(c["category"], F.lit("None")).alias("label"),
        thousands(c["n"]).alias("value")))
    return totals.select(F.inline(F.concat(head, categories)))


def dataset_profile(items: DataFrame, dataset: str,
                    price_bins=(0.0, 990.0, 10.0), token_bins=(0.0, 290.0, 10.0)) -> DataFrame:
    """Price bins, token bins and category counts of one item set in one table:
    ``dataset, dimension, bucket, n, pct`` with pct relative to the whole set."""
    spark = items.sparkSession
    p_lo, p_hi, p_step = price_bins
    t_lo, t_hi, t_step = token_bins
    facets = F.array(
        F.struct(F.lit("price").alias("dimension"),
                 bin_index(F.col("price"), p_lo, p_hi, p_step).cast("string").alias("bucket")),
        F.struct(F.lit("tokens").alias("dimension"),
                 bin_index(F.col("token_count"), t_lo, t_hi, t_step).cast("string").alias("bucket")),
        F.struct(F.lit("category").alias("dimension"),
                 F.coalesce(F.col("category"), F.lit("None")).alias("bucket")),
    )
    counted = (items.select(F.inline(facets))
                    .groupBy("dimension", "bucket").agg(F.count(F.lit(1)).alias("n")))
    empty_bins = (bins_frame(spark, p_lo, p_hi, p_step)
                  .select(F.lit("price").alias("dimension"), F.col("bin").cast("string").alias("bucket"))
                  .unionByName(bins_frame(spark, t_lo, t_hi, t_step)
                               .select(F.lit("tokens").alias("dimension"),
                                       F.col("bin").cast("string").alias("bucket"))))
    # Empty bins are added as zeros and summed in, so the items are read once.
    table = (counted.where("bucket is not null")
                    .unionByName(empty_bins.withColumn("n", F.lit(0).cast("long")))
                    .groupBy("dimension", "bucket").agg(F.sum("n").alias("n")))
    total = F.sum(F.when(F.col("dimension") == "category", F.col("n"))).over(_whole())
    return table.select(F.lit(dataset).alias("dataset"), "dimension", "bucket", "n",
                        (F.lit(100.0) * F.col("n") / total).alias("pct"))
