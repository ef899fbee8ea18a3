"""Per-row random numbers that do not depend on partitioning.

Spark's ``rand(seed)`` changes when the input is split differently, and a
recomputed task after an executor loss must draw the same numbers.  Each row
therefore gets a number derived from a hash of the seed, a purpose label and
its unique key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(2 ** 52)


def uniform(seed: int, purpose: str, key: Column) -> Column:
    """A double in (0, 1): the first 13 hex digits of md5('<seed>:<purpose>:<key>').

    ``(h + 0.5) / 2^52`` is exact in a double, never 0 and never 1.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), key.cast("string")))
    top = F.conv(F.substring(h, 1, 13), 16, 10).cast("long")
    return (top.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_52)


def exponential_key(u: Column, weight: Column) -> Column:
    """Efraimidis-Spirakis key ``-ln(u) / w``: the smallest keys form a weighted
    sample without replacement (successive draws proportional to weight)."""
    return -F.log(u) / weight
