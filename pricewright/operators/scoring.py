"""Score answers to price prompts, and find what the training set already knew of the test set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored


def guessed_price(answer: Column) -> Column:
    """The first number in an answer, commas left out; null without one or beyond a double."""
    number = F.regexp_extract(F.replace(answer, F.lit(","), F.lit("")), r"[0-9]+(\.[0-9]+)?|\.[0-9]+", 0)
    guess = F.when(number != "", number.try_cast("double"))
    return F.when(guess < float("inf"), guess)


def score_answers(items: DataFrame, answers: DataFrame) -> DataFrame:
    """Errors of ``answers`` (item_id, answer) against the prices of ``items``, by category.

    One row per category and one for all items, with a null category: n_items, n_answered (items
    with a guess), mean_abs_error and rmsle over these (null without any), and exact_dollar, the
    guesses right to the whole dollar.
    """
    guessed = items.select("item_id", "category", "price").join(answers, "item_id", "left").withColumn("guess", guessed_price(F.col("answer")))
    sums = guessed.groupBy("category").agg(
        F.count("*").alias("n_items"), F.count("guess").alias("n_answered"), F.sum(F.abs(F.col("guess") - F.col("price"))).alias("off"),
        F.sum(F.pow(F.log1p("guess") - F.log1p("price"), 2)).alias("squares"),
        F.count_if(F.bround("guess", 0) == F.bround("price", 0)).alias("exact_dollar"))
    sums = stored(sums, "answer-scores")
    total = sums.agg(F.lit(None).cast("string").alias("category"), *[
        F.coalesce(F.sum(c), F.lit(0)).alias(c) if c not in ("off", "squares") else F.sum(c).alias(c) for c in sums.columns[1:]])
    return sums.unionByName(total).select("category", "n_items", "n_answered", F.try_divide("off", "n_answered").alias("mean_abs_error"),
                                          F.sqrt(F.try_divide("squares", "n_answered")).alias("rmsle"), "exact_dollar")


def split_overlap(split: DataFrame) -> DataFrame:
    """For each test item, how many train items have its product, its text, or either and its price.

    ``split`` holds item_id, split, category, parent_asin, text and slot (the whole-dollar price).
    Train items are counted by key before they meet the test items.
    """
    product, text = ["category", "parent_asin"], ["text"]
    counts = {"same_product": product, "same_text": text, "by_product": [*product, "slot"], "by_text": [*text, "slot"],
              "by_both": [*product, *text, "slot"]}
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    found = reduce(lambda rows, c: rows.join(train.groupBy(*counts[c]).agg(F.count("*").alias(c)), counts[c], "left"), counts, test)
    n = {c: F.coalesce(c, F.lit(0)) for c in counts}
    return found.select("item_id", "category", n["same_product"].alias("same_product"), n["same_text"].alias("same_text"),
                        (n["by_product"] + n["by_text"] - n["by_both"]).alias("same_answer"))
