"""Phrases that recur in many texts, and how prices differ with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def frequent_phrases(items: DataFrame, max_words: int = 5, min_share: float = 0.01) -> DataFrame:
    """Phrases of up to ``max_words`` words that at least ``min_share`` of all items hold.

    ``items`` holds words (a list without spaces in it, or null) and price.  A phrase is left out if one that is a word
    longer contains it and is held by as many items.  Returns phrase, n_words, n_items, share,
    price_with and price_without, the mean prices of items with and without it.
    """
    # Summed as decimals, prices give the same means in whatever order they come.
    items = items.withColumn("price", F.col("price").cast("decimal(28,10)"))
    everything = items.agg(F.count("*").alias("n"), F.sum("price").alias("prices")).first()
    phrases = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(max_words)), lambda n: F.when(F.size("words") >= n, F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda start: F.array_join(F.slice("words", start, n), " "))).otherwise(F.array())))
    # Strings are told apart by hashing; structs would be compared pair by pair.
    held = items.where(F.size("words") > 0).select("price", F.explode(F.array_distinct(phrases)).alias("phrase"))
    counted = held.groupBy("phrase").agg(F.count("*").alias("n_items"), F.sum("price").alias("prices"))
    words = F.split("phrase", " ")
    common = stored(counted.where(F.col("n_items") >= F.lit(min_share) * everything.n).withColumn("n_words", F.size(words)), "common-phrases")
    # What a longer phrase holds: all of it but the last or the first word.
    inner = F.array(*[F.array_join(F.slice(words, start, F.col("n_words") - 1), " ") for start in (1, 2)])
    covered = common.where("n_words > 1").select(F.explode(inner).alias("phrase"), "n_items")
    others = F.lit(everything.n) - F.col("n_items")
    return common.join(covered, ["phrase", "n_items"], "left_anti").select(
        "phrase", "n_words", "n_items", (F.col("n_items") / everything.n).alias("share"), (F.col("prices").cast("double") / F.col("n_items")).alias("price_with"),
        F.when(others > 0, (F.lit(everything.prices) - F.col("prices")).cast("double") / others).alias("price_without"))
