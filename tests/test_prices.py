import math

import pytest
from pyspark.sql import functions as F

from pricewright.functions.prices import in_price_range, is_positive_price, parse_price, round_half_even


@pytest.mark.parametrize("raw, positive, in_range, slot", [
    (None, False, False, None), ("", False, False, None), ("None", False, False, None),
    ("$5", False, False, None), ("1,299.00", False, False, None), ("12d", False, False, None),
    ("nan", False, False, None), ("0", False, False, None), ("12 USD", False, False, None),
    ("from 9.99", False, False, None), ("1_0", False, False, None), ("0x1p3", False, False, None),
    ("١٢", False, False, None), ("-3.5", False, False, None),
    ("0.49", True, False, None), ("999.5", True, False, None), ("inf", True, False, None),
    ("1000.00", True, False, None),
    ("0.5", True, True, 0), ("1.5", True, True, 2), ("2.5", True, True, 2), (" 12.5 ", True, True, 12),
    ("1e2", True, True, 100), (".5", True, True, 0), ("12.", True, True, 12),
    ("238.5", True, True, 238), ("239.5", True, True, 240), ("999.49", True, True, 999),
])
def test_price_gates(spark, raw, positive, in_range, slot):
    df = spark.createDataFrame([(raw,)], "s string").select(parse_price(F.col("s")).alias("p"))
    r = df.select(F.coalesce(is_positive_price(F.col("p")), F.lit(False)).alias("pos"),
                  F.coalesce(in_price_range(F.col("p"), 0.5, 999.49), F.lit(False)).alias("rng"),
                  F.when(in_price_range(F.col("p"), 0.5, 999.49), round_half_even(F.col("p"))).alias("slot")
                  ).first()
    assert (r.pos, r.rng, r.slot) == (positive, in_range, slot)


def test_special_values(spark):
    vals = ["-0", "nan", "+NaN", "-inf", "Infinity", "+inf", "1e400"]
    rows = spark.createDataFrame([(v,) for v in vals], "s string").select(parse_price(F.col("s")).alias("p")).collect()
    got = [r.p for r in rows]
    assert math.copysign(1, got[0]) == -1 and got[0] == 0
    assert math.isnan(got[1]) and math.isnan(got[2])
    assert got[3:] == [float("-inf"), float("inf"), float("inf"), float("inf")]
