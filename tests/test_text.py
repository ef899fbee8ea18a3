"""Cleaning and assembly of product text; the inputs are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from pricewright.functions import text as T


def one(spark, value, fn, schema="s string"):
    df = spark.createDataFrame([(value,)], schema)
    return df.select(fn(F.col("s")).alias("r")).first().r


@pytest.mark.parametrize("raw, expected", [
    ('  a:[b]{c}"d"【e】\t\nf ', "a b c d e f"),
    ("a , b", "a, b"),
    ("a,,,,b", "a,b"),
    ("a,,,,,b", "a,,b"),
    ("AB1234 AB12345 abcdefgh", "AB1234 abcdefgh"),
    ("AB1234 , x", "x"),
    ("surface² m²", "m²"),
    ("three½inch", "three½inch"),
    ("a b\x1fc", "a b c"),
    ("", ""),
    ("Price is $5", "Price is $5"),
    ("Price is $123.00", "Price is"),
    ("x　y z w", "x y z w"),
    ("model ١٢٣٤٥٦٧", "model"),
    (None, None),
])
def test_clean_text(spark, raw, expected):
    assert one(spark, raw, T.clean_text) == expected


@pytest.mark.parametrize("raw, expected", [
    ('{"Item Weight": "2 lb", "Batteries Required?": "No"}', '{" Weight" "2 lb", }'),
    ("Number of Items: 3", " s 3"),
    ("Num:ber", ""),
    ("It:em", "Item"),
    ("Product Dimensions, Products", "Dimensions, Products"),
    ("item package", "item package"),
    (None, ""),
])
def test_clean_details(spark, raw, expected):
    assert one(spark, raw, T.clean_details) == expected


@pytest.mark.parametrize("desc, feats, details, expected", [
    (["a", "b"], ["c"], "Item x", "a\nb\nc\n x"),
    ([], [], None, ""),
    ([""], ["c"], "", "\nc"),
    (["a"], [], "Item", "a\n"),
    (None, None, "{}", "{}"),
])
def test_combine_fields(spark, desc, feats, details, expected):
    df = spark.createDataFrame([(desc, feats, details)], "d array<string>, f array<string>, x string")
    got = df.select(T.combine_fields(F.col("d"), F.col("f"), F.col("x")).alias("r")).first().r
    assert got == expected


def test_truncate_counts_code_points(spark):
    text = "😀" * 5 + "abc"
    assert one(spark, text, lambda c: T.truncate_chars(c, 6)) == "😀" * 5 + "a"


@pytest.mark.parametrize("prompt, expected", [
    ("Q\n\nt\n\nPrice is $12.00", "Q\n\nt\n\nPrice is $"),
    ("Q\n\nPrice is $5 today\n\nPrice is $12.00", "Q\n\nPrice is $"),
])
def test_test_prompt(spark, prompt, expected):
    assert one(spark, prompt, T.test_prompt) == expected


def test_training_prompt(spark):
    df = spark.createDataFrame([("t", 12.5), ("u", 0.5), ("v", 2.5)], "t string, p double")
    got = [r.r for r in df.select(T.training_prompt(F.col("t"), F.col("p")).alias("r")).collect()]
    q = "How much does this cost to the nearest dollar?\n\n"
    assert got == [q + "t\n\nPrice is $12.00", q + "u\n\nPrice is $0.00", q + "v\n\nPrice is $2.00"]


@pytest.mark.parametrize("price, label", [
    (2.675, "<Item: t = $2.67>"), (0.125, "<Item: t = $0.12>"), (999.49, "<Item: t = $999.49>"),
])
def test_item_label(spark, price, label):
    df = spark.createDataFrame([("t", price)], "t string, p double")
    assert df.select(T.item_label(F.col("t"), F.col("p")).alias("r")).first().r == label


def test_raw_content_length_matches_python_printing(spark):
    rows = [
        ("ab", ["x", "it's", 'say "hi"', "tab\there", "back\\slash"], [], None),
        ("", None, ["a", None], "{}"),
        (None, [], [""], "d"),
    ]
    df = spark.createDataFrame(rows, "t string, d array<string>, f array<string>, x string")
    got = [r.n for r in df.select(T.raw_content_length(F.col("t"), F.col("d"), F.col("f"), F.col("x"))
                                   .alias("n")).collect()]
    expected = [len(str(t) + str(d) + str(f) + str(x)) for t, d, f, x in rows]
    assert got == expected
