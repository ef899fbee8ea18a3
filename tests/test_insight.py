"""Leaks between train and test, and scores of answers, against plain Python."""

import collections
import math
import time

import pytest

from conftest import data_dir
from pricewright.config import CurationConfig
from pricewright.operators.phrases import frequent_phrases
from pricewright.operators.scoring import score_answers, split_overlap
from pricewright.plans import insight

SPLIT = "item_id long, split string, category string, parent_asin string, text string, slot int"


def test_overlap_counts_each_train_item_once(spark):
    rows = [(i, "train" if i % 4 else "test", "Tools" if i % 3 else "Toys", f"P{i % 11}", f"text {i % 7}", i % 5) for i in range(400)]
    rows.append((999, "test", "Books", "alone", "alone", 1))
    train = [r for r in rows if r[1] == "train"]
    want = []
    for i, split, *key, text, slot in rows:
        if split == "test":
            product = {r[0] for r in train if list(r[2:4]) == key}
            same = {r[0] for r in train if r[4] == text}
            want.append((i, key[0], len(product), len(same), sum(r[5] == slot for r in train if r[0] in product | same)))
    assert sorted(map(tuple, split_overlap(spark.createDataFrame(rows, SPLIT)).collect())) == sorted(want)


def test_overlap_of_a_real_split(spark):
    got = insight.split_overlap(spark, data_dir("sf0.01"), cfg=CurationConfig(train_size=600, test_size=200)).collect()
    assert len(got) == 200 and any(r.same_product for r in got) and all(r.same_answer <= r.same_product + r.same_text for r in got)


def test_answers_are_scored_by_category(spark):
    # Made-up answers of a model.
    answers = {1: "$1,299.00", 2: "from 9.99", 3: "-5", 4: None, 5: "no idea", 6: "9" * 400, 7: ".5 or 3", 8: "2.5"}
    prices = {1: 1299.0, 2: 12.5, 3: 5.4, 4: 1.0, 5: 1.0, 6: 1.0, 7: 0.5, 8: 1.6, 9: 3.0}
    guesses = {1: 1299.0, 2: 9.99, 3: 5.0, 7: 0.5, 8: 2.5}
    items = spark.createDataFrame([(i, "Toys" if i in (4, 5) else "Tools", p) for i, p in prices.items()], "item_id long, category string, price double")
    table = spark.createDataFrame(list(answers.items()), "item_id long, answer string")
    got = {r.category: r for r in score_answers(items, table).collect()}
    assert set(got) == {"Toys", "Tools", None} and (got["Toys"].n_answered, got["Toys"].rmsle) == (0, None)
    assert (got[None].n_items, got["Tools"].n_items, got[None].n_answered, got[None].exact_dollar) == (9, 7, 5, 4)
    assert got[None].mean_abs_error == pytest.approx(sum(abs(g - prices[i]) for i, g in guesses.items()) / 5)
    assert got[None].rmsle == pytest.approx(math.sqrt(sum((math.log1p(g) - math.log1p(prices[i])) ** 2 for i, g in guesses.items()) / 5))
    empty = score_answers(items.limit(0), table).collect()
    assert [tuple(r) for r in empty] == [(None, 0, 0, None, None, 0)]


def test_phrases_of_a_very_long_text(spark):
    # Made-up words; comparing all phrases of the text with each other would take minutes.
    rows = [([f"w{i}" for i in range(30_000)], 10.0), (["w1", "w2"], 20.0)]
    start = time.monotonic()
    got = frequent_phrases(spark.createDataFrame(rows, "words array<string>, price double"), 5, 0.9).collect()
    assert [(r.phrase, r.n_words, r.n_items, r.price_with) for r in got] == [("w1 w2", 2, 2, 15.0)]
    assert time.monotonic() - start < 30


def test_phrases_inside_equally_frequent_ones_are_left_out(spark):
    rows = [(["made", "in", "Italy"], 10.0), (["made", "in", "Italy", "made"], 20.0), (["made", "by", "hand"], 60.0), (None, 30.0), ([], 40.0)]
    got = {r.phrase: r for r in frequent_phrases(spark.createDataFrame(rows, "words array<string>, price double"), 3, 0.4).collect()}
    assert set(got) == {"made", "made in Italy"}
    assert collections.Counter(r.n_items for r in got.values()) == {3: 1, 2: 1}
    assert (got["made"].price_with, got["made"].price_without, got["made"].share) == (30.0, 35.0, 0.6)
