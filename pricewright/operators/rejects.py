"""Which raw rows curation leaves out, and why; and how much other settings would keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, CurationConfig
from ..functions.prices import in_price_range, parse_price, round_half_even
from ..functions.text import compose_text, truncate_chars
from .filters import computed_once, content_column, well_formed
from .tokens import default_tokenizer


def judge_rows(raw: DataFrame, categories: DataFrame, tokenizer=None, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every raw row with ``reason``, the first gate that it fails (null: it is curated), and
    ``amount``, its parsed price; ``n_chars`` and ``n_tokens`` of the rows that got so far.

    Reasons, in order: unlisted_category, no_price, bad_price, price_out_of_range, malformed,
    too_short, too_few_tokens.  One pass: a row's text is put together and counted only if it
    passes the gates before.
    """
    tokenizer = tokenizer or default_tokenizer()
    listed = categories.select("category", F.lit(True).alias("listed")).dropDuplicates(["category"])
    priced = computed_once(raw.join(listed, "category", "left").withColumn("amount", parse_price(F.col("price"))))
    early = (F.when(F.col("listed").isNull(), "unlisted_category")
             .when(F.col("price").isNull() | F.col("price").isin("", "None"), "no_price")
             .when(F.col("amount").isNull() | F.isnan("amount"), "bad_price")
             .when(~in_price_range(F.col("amount"), cfg.min_price, cfg.max_price), "price_out_of_range")
             .when(~well_formed(F.col("title"), F.col("description"), F.col("features")), "malformed"))
    gated = computed_once(priced.withColumn("early", early))
    content = gated.withColumn("content", F.when(F.col("early").isNull(), content_column(cfg))).withColumn("n_chars", F.length("content"))
    text = F.when(F.col("n_chars") > cfg.min_chars, compose_text(F.col("title"), truncate_chars(F.col("content"), cfg.ceiling_chars)))
    counted = computed_once(content.withColumn("n_tokens", tokenizer.count(text)).drop("content", "listed"))
    reason = F.coalesce("early", F.when(F.col("n_chars") <= cfg.min_chars, "too_short")
                        .when(F.col("n_tokens") <= cfg.min_tokens, "too_few_tokens"))
    return counted.withColumn("reason", reason).drop("early")


def sweep_settings(judged: DataFrame, min_tokens: list[int], slot_thresholds: list[int], caps: list[int],
                   cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The sizes that the dataset would have under every combination of three settings.

    ``judged`` comes from ``judge_rows`` with the smallest of ``min_tokens``.  It is read once and
    reduced to one count for each setting and price slot; all combinations follow from these.
    """
    passed = F.filter(F.lit(min_tokens), lambda least: F.col("n_tokens") > least)
    counts = (judged.where("reason is null").select(F.explode(passed).alias("min_tokens"), round_half_even(F.col("amount")).alias("slot"))
              .groupBy("min_tokens", "slot").agg(F.count("*").alias("n")))
    # A row of zero for every setting, so that none is missing.
    every = judged.sparkSession.range(1).select(F.explode(F.lit(min_tokens)).alias("min_tokens"), F.lit(None).cast("int").alias("slot"),
                                                F.lit(0).cast("long").alias("n"))
    combined = (counts.unionByName(every).withColumn("slot_threshold", F.explode(F.lit(slot_thresholds)))
                .withColumn("cap", F.explode(F.lit(caps))))
    capped = (F.col("slot") >= cfg.slot_min) & (F.col("slot") < F.col("slot_threshold")) & (F.col("n") > F.col("cap"))
    kept = F.when(capped, F.col("cap")).when(F.col("slot").between(cfg.slot_min, cfg.slot_max), F.col("n")).otherwise(0)
    sizes = combined.groupBy("min_tokens", "slot_threshold", "cap").agg(
        F.sum("n").alias("curated"), F.sum(kept).alias("balanced"), F.count_if(capped).alias("capped_slots"))
    train = F.least("balanced", F.lit(cfg.train_size))
    return sizes.select("*", train.cast("long").alias("train"), F.least(F.col("balanced") - train, F.lit(cfg.test_size)).cast("long").alias("test"))
