"""Rebuild a train and test set after new rows have arrived, without moving items between the two."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, CurationConfig
from ..functions.text import test_prompt
from ..session import stored
from . import ordering, sampling


def refresh(items: DataFrame, earlier: DataFrame, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The next release: item_id, split, text, price and carried.

    ``items`` is the curated set of today, ``earlier`` the last release (item_id, split, text,
    price).  Its test items stay test items with their text and price, whether or not they are
    still curated (``carried``).  All others are balanced again and put in the seeded random order:
    the first ``cfg.train_size`` are train, and of the rest those that were never trained on fill
    the test set up to ``cfg.test_size``.
    """
    carried = earlier.where("split = 'test'").select("item_id", "split", "text", "price", F.lit(True).alias("carried"))
    pool = stored(sampling.balance(items, cfg).join(carried.select("item_id"), "item_id", "left_anti")
                  .select("item_id", "prompt", "price"), "release-pool")
    train = stored(ordering.train_test_split(pool.select("item_id"), cfg.with_(test_size=0)).select("item_id"), "train-ids")
    # The same order goes on behind the train items.
    room = max(0, cfg.test_size - carried.count())
    known = earlier.where("split = 'train'").select("item_id")
    fresh = pool.select("item_id").join(train, "item_id", "left_anti").join(known, "item_id", "left_anti")
    test = ordering.train_test_split(fresh, cfg.with_(train_size=0, test_size=room)).select("item_id")
    chosen = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    text = F.when(F.col("split") == "train", F.col("prompt")).otherwise(test_prompt(F.col("prompt"), cfg.prefix))
    return pool.join(chosen, "item_id").select("item_id", "split", text.alias("text"), "price", F.lit(False).alias("carried")) \
        .unionByName(carried)
