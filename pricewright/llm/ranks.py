"""Number the rows of each group from 0, however many rows one group holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group is split by a hash into so many parts, each ranked on its own.
PARTS = 4096


def with_part(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``part_``: the part of its group that a row is ranked in."""
    return df.withColumn("part_", F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))


def count_parts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of each group and part; counted before the shuffle."""
    return df.groupBy(*keys, "part_").agg(F.count("*").alias("count_"))


def number_rows(df: DataFrame, parts: DataFrame, keys: list[str], order: list[str],
                facts: DataFrame | None = None) -> DataFrame:
    """Add ``rank_``, 0 to n-1 within the rows that agree in ``keys``.

    ``df`` comes from ``with_part`` and ``parts`` from ``count_parts`` of the same
    rows.  Keys must not be null.  A group's parts are ranked apart and shifted by
    the rows of the parts before them, so a group with a third of all rows still
    spreads over thousands of sorts.  ``facts`` (one row per group) joins the few
    part counts, not the rows.
    """
    before = Window.partitionBy(*keys).orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.withColumn("before_", F.coalesce(F.sum("count_").over(before), F.lit(0))).drop("count_")
    if facts is not None:
        shifts = shifts.join(facts, keys)
    local = F.row_number().over(Window.partitionBy(*keys, "part_").orderBy(*order)) - 1
    return (df.withColumn("rank_", local).join(shifts, [*keys, "part_"])
            .withColumn("rank_", F.col("rank_") + F.col("before_")).drop("part_", "before_"))
