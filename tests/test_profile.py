import pytest
from pyspark.sql import functions as F

from pricewright.operators import profile


@pytest.mark.parametrize("price, expected", [
    (0.0, 0), (9.99, 0), (10.0, 1), (989.99, 98), (990.0, 98), (990.01, None), (-1.0, None),
    (float("inf"), None), (float("nan"), None),
])
def test_price_bins(spark, price, expected):
    df = spark.createDataFrame([(price,)], "p double")
    assert df.select(profile.bin_index(F.col("p"), 0, 990, 10).alias("b")).first().b == expected


def test_histogram_keeps_empty_bins_and_totals(spark):
    df = spark.createDataFrame([(1.0,), (15.0,), (995.0,)], "price double")
    h = profile.histogram(df, "price", 0, 990, 10, {"price_max": F.max("price")}).orderBy("bin").collect()
    assert len(h) == 99 and [r.n for r in h[:3]] == [1, 1, 0] and sum(r.n for r in h) == 2
    assert {r.price_max for r in h} == {995.0}


def test_statistics_of_empty_set(spark):
    empty = spark.createDataFrame([], "category string, price double, token_count int, dataset string")
    rows = profile.dataset_statistics(empty, ["curated", "test"]).collect()
    assert [(r.dataset, r["count"], r.price_avg, r.categories) for r in rows] == [
        ("curated", 0, None, {}), ("test", 0, None, {})]
    report = {r.line_no: (r.label, r.value) for r in profile.statistics_report(
        empty.drop("dataset"), "Empty").collect()}
    assert report == {1: ("title", "Empty Statistics"), 2: ("Total Items", "0"), 3: ("Price Range", None),
                      4: ("Average Price", None), 5: ("Average Tokens", None)}


def test_report_lines(spark):
    df = spark.createDataFrame([("b", 2.675, 150), ("a", 1000.0, 161), ("a", 3.0, 170)],
                               "category string, price double, token_count int")
    report = sorted((r.line_no, r.label, r.value) for r in profile.statistics_report(df, "Raw").collect())
    prices, tokens = [2.675, 1000.0, 3.0], [150, 161, 170]
    assert report == [(1, "title", "Raw Statistics"), (2, "Total Items", "3"),
                      (3, "Price Range", "$2.67 - $1000.00"),
                      (4, "Average Price", f"${sum(prices) / 3:.2f}"),
                      (5, "Average Tokens", f"{sum(tokens) / 3:.1f}"), (6, "a", "2"), (7, "b", "1")]


def test_category_share_rounds_half_even(spark):
    df = spark.createDataFrame([("a",)] * 5 + [("b",)] * 195, "category string")
    got = {r.category: (r.n, r.pct) for r in profile.category_share(df).collect()}
    assert got == {"a": (5, round(100 * (5 / 200))), "b": (195, round(100 * (195 / 200)))}
