"""Comparable listings, the price baseline and price periods against plain Python."""

import collections
import datetime
import math
import random
import statistics

import pyarrow as pa
import pytest
from pyspark.ml.feature import CountVectorizer, UnivariateFeatureSelector
from pricewright.operators.baseline import deal_items, predict_prices, telling_words
from pricewright.operators.history import price_periods

ITEM = "item_id long, category string, parent_asin string, title string, price double"


@pytest.fixture(scope="module")
def titles():
    # Made-up titles of few words, so that every word is common; some products are listed often.
    draw = random.Random(2)
    words = ["red", "blue", "matte", "knob", "hinge", "valve", "for", "pack", "zor", "lum", "vex", "pri"]
    rows = [(i, "Tools" if i % 3 else "Toys", f"P{draw.randrange(90)}",
             " ".join(draw.choices(words, k=draw.randint(1, 5))), float(i)) for i in range(300)]
    return rows + [(900, "Toys", "P901", "", 1.0), (901, "Toys", None, "[ ]", 2.0), (902, None, "P1", "red knob", 2.0),
                   (903, "Toys", None, "red red KNOB", 3.0), (904, "Books", "P3", "red knob", 3.0)]


def test_baseline_learns_from_words_of_other_products(spark):
    draw = random.Random(4)
    words = [f"w{k}" for k in range(60)]
    rows = []
    for i in range(1500):
        text = draw.choices(words, k=12) + (["golden"] if draw.random() < 0.3 else [])
        rows.append((i, "Tools" if i % 4 else "Toys", f"P{i % 700}", " ".join(text), 200.0 if "golden" in text else 20.0))
    frame = spark.createDataFrame(rows, ITEM).withColumnRenamed("title", "text")
    got = {r.item_id: r for r in predict_prices(frame).collect()}
    assert len(got) == len(rows)
    products = collections.defaultdict(set)
    for i, category, product, _, _ in rows:
        products[category, product].add(got[i].fold)
    assert all(len(folds) == 1 for folds in products.values()) and {r.fold for r in got.values()} == set(range(5))
    error = statistics.mean(abs(math.log(r.predicted / r.price)) for r in got.values())
    assert error < 0.25 * statistics.mean(abs(math.log(20 / r.price)) for r in got.values())
    # A product's own prices do not touch its predictions.
    changed = [(*r[:4], r[4] * 40) if (r[1], r[2]) == (rows[8][1], rows[8][2]) else r for r in rows]
    again = {r.item_id: r.predicted for r in predict_prices(spark.createDataFrame(changed, ITEM).withColumnRenamed("title", "text")).collect()}
    assert again[8] == pytest.approx(got[8].predicted, rel=1e-6)


def test_baseline_of_few_items(spark):
    frame = spark.createDataFrame([(1, "Tools", "P1", "red knob", 5.0)], ITEM).withColumnRenamed("title", "text")
    assert [r.predicted for r in predict_prices(frame).collect()] == [None]
    assert predict_prices(frame.limit(0)).count() == 0


@pytest.fixture(scope="module")
def hinted(spark):
    # Made-up texts; the later a word comes in the list, the more it raises the price.
    draw = random.Random(7)
    rows = []
    for i in range(2000):
        held = draw.sample(range(40), 9)
        price = math.exp(draw.gauss(3, 1) + sum(held) / 100)
        rows.append((i, "Tools", f"P{i % 900}", " ".join(f"w{k}" for k in held), price))
    return spark.createDataFrame(rows, ITEM).withColumnRenamed("title", "text").cache()


def test_telling_words_pass_the_f_test(hinted):
    dealt = deal_items(hinted, 4).cache()
    got = telling_words(dealt)
    assert set(got) == {None, 0, 1, 2, 3} and 0 < len(got[None]) < 40
    reader = CountVectorizer(inputCol="words", outputCol="flags", binary=True).fit(dealt)
    test = UnivariateFeatureSelector(featuresCol="flags", outputCol="chosen", labelCol="log_price", selectionMode="fwe")
    test = test.setFeatureType("continuous").setLabelType("continuous").setSelectionThreshold(0.01)
    for fold, words in got.items():
        rows = dealt if fold is None else dealt.where(dealt.fold != fold)
        assert set(words) == {reader.vocabulary[k] for k in test.fit(reader.transform(rows)).selectedFeatures}


def test_a_fold_adds_only_the_jobs_of_its_regression(spark, hinted):
    jobs = {}
    for folds in (3, 6):
        spark.sparkContext.setJobGroup(f"folds-{folds}", "price baseline")
        assert predict_prices(hinted, folds).count() == 2000
        jobs[folds] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"folds-{folds}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # One job fits the regression and one measures its error.
    assert jobs[6] - jobs[3] <= 2 * 3


def test_periods_of_a_product_with_very_many_listings(spark):
    draw = random.Random(6)
    start = datetime.datetime(2026, 1, 1)
    rows = [(f"C{i % 2}" if i % 3 else "C0", "hot" if i % 3 else f"P{i % 40}", i, start + datetime.timedelta(minutes=draw.randrange(9000)),
             draw.choice([5.0, 5.0, 7.5])) for i in range(3000)]
    frame = spark.createDataFrame(rows, "category string, parent_asin string, item_id long, loaded_at timestamp, price double").repartition(6)
    want, products = [], collections.defaultdict(list)
    for category, product, i, at, price in rows:
        products[category, product].append((at, i, price))
    for product, listed in products.items():
        periods = []
        for at, _, price in sorted(listed):
            if periods and periods[-1][0] == price:
                periods[-1][2] += 1
            else:
                periods.append([price, at, 1])
        for n, (price, at, count) in enumerate(periods, 1):
            want.append((*product, n, price, at, periods[n][1] if n < len(periods) else None, count,
                         price / periods[n - 2][0] - 1 if n > 1 else None))
    assert sorted(map(tuple, price_periods(frame).collect()), key=str) == sorted(want, key=str)
