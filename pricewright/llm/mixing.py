"""Mix sources to target sizes by entropy balancing.

Every document gets a rate, the copies of it that the mix should hold.  Among all
rates that give each source its target number of words, those closest in entropy to
one copy each are exponential tilts, ``rate / (limit - rate) ~ exp(k * size)``, with one
number k per source.  Newton steps on the convex dual find all k at once, over counts of
documents by source and size.  The rates are then rounded into whole copies so that the
words still add up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .ranks import count_parts, number_rows, with_part


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Add ``target``: ``share`` times all words, dealt by weight.

    Sources in code point order, null last, take the weights in turn.  None gets more than
    ``limit`` times its own words; what it cannot take goes to the others by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = stored(sources.withColumn("weight", F.get(cycle, turn.cast("int")))
                     .withColumn("most", limit * F.col("source_size")), "source-weights")
    level, full = 0.0, -1
    while True:
        is_full = F.col("weight") * level >= F.col("most")
        row = weighed.agg(
            F.sum("source_size").alias("words"), F.count_if(is_full).alias("full"),
            F.sum(F.when(is_full, F.col("most")).otherwise(0.0)).alias("taken"),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        if row.full == full or not row.weight:
            break
        level, full = (share * row.words - row.taken) / row.weight, row.full
    return weighed.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def newton_step(strata: DataFrame, state: DataFrame, limit: float) -> DataFrame:
    """One safeguarded Newton step for every source: k moves towards the root of (words of
    the mix - target), which grows with k, and stays between the bounds found so far."""
    rate = tilted_rate(F.col("k"), F.col("size") / F.col("unit"), limit)
    words = F.col("n") * F.col("size")
    slope = words * F.col("size") / F.col("unit") * rate * (1 - rate / limit)
    keys = ["source_", "target", "unit", "k", "low", "high"]
    sums = (strata.join(state.drop("error"), "source_").groupBy(*keys)
            .agg((F.sum(words * rate) - F.col("target")).alias("error"), F.sum(slope).alias("slope")))
    low = F.when(F.col("error") < 0, F.col("k")).otherwise(F.col("low"))
    high = F.when(F.col("error") > 0, F.col("k")).otherwise(F.col("high"))
    moved = sums.select("source_", "target", "unit", "error", low.alias("low"), high.alias("high"),
                        F.when(F.col("error") == 0, F.col("k"))
                        .when(F.col("slope") > 0, F.col("k") - F.col("error") / F.col("slope")).alias("newton"))
    middle = F.sinh((F.asinh("low") + F.asinh("high")) / 2)
    inside = (F.col("newton") >= F.col("low")) & (F.col("newton") <= F.col("high"))
    return moved.select("source_", "target", "unit", F.when(inside, F.col("newton")).otherwise(middle).alias("k"),
                        "low", "high", "error")


def tilted_rate(k: Column, size: Column, limit: float) -> Column:
    return limit / (1 + (limit - 1) * F.exp(-F.greatest(F.least(k * size, F.lit(500.0)), F.lit(-500.0))))


def round_rates(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for the documents of one source, given counts and rates by size.

    Largest documents first, each size gets the number of copies that brings the words so
    far closest to what the rates ask for, so the smallest documents settle the rest.  A
    source has few sizes: documents of d different sizes hold at least d * d / 2 words.
    """
    group = group.sort_values("size", ascending=False)
    short, copies = 0.0, []
    for size, n, rate, most in zip(group["size"], group["n"], group["rate"], group["most"]):
        wanted = n * rate * size + short
        total = int(min(max(round(wanted / size), 0), n * most)) if size else int(n)
        short = wanted - total * size
        copies.append(total)
    copies = np.array(copies, np.int64)
    return pd.DataFrame({"source_": group["source_"], "size": group["size"],
                         "each": copies // group["n"], "more": copies % group["n"]})


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: int = 2) -> DataFrame:
    """Decide how often each document goes into the mix.

    ``docs`` has doc_id, text and source.  Returns a row per document: ``document`` (its
    whole row), size (words), source_size, target (words for its source) and copies (0 to
    ``limit``).  A size is a number of runs of characters other than ASCII white space.

    Null texts have size 0 and one copy.  Documents without a source form one source, the
    last in order.  Repeated rows count and are drawn one by one.  Reruns agree: what is
    left to chance follows a hash of doc_id.  No documents give no rows.
    """
    keys, order = ["source_", "size"], ["id_"]
    source = F.col("document.source").cast("string")
    sized = with_part(docs.select(F.struct(*docs.columns).alias("document")).select(
        "document", count_words(F.col("document.text")).alias("size"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("source_"),
        F.xxhash64(F.lit("mix"), F.col("document.doc_id")).alias("id_")), order)
    parts = stored(count_parts(sized, keys), "mix-counts")
    strata = stored(parts.groupBy(*keys).agg(F.sum("count_").alias("n")), "mix-strata")

    name = F.when(F.col("source_") != "", F.substring("source_", 2, 1 << 30))
    sources = strata.groupBy("source_").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"),
                                            F.sum("n").alias("documents"))
    targets = share_targets(sources.select(name.alias("source"), "source_size"), weights, share, limit).withColumn(
        "source_", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    targets = stored(targets.join(sources.select("source_", "documents"), "source_"), "mix-targets")
    state = targets.where(F.col("target") < limit * F.col("source_size")).select(
        "source_", "target", (F.col("source_size") / F.col("documents")).alias("unit"),
        F.lit(0.0).alias("k"), F.lit(-1e9).alias("low"), F.lit(1e9).alias("high"), F.lit(None).cast("double").alias("error"))
    for _ in range(12):
        for _ in range(4):
            state = newton_step(strata, state, limit)
        state = stored(state, "mix-tilts")
        if not state.where("abs(error) > 1e-6 * target and high - low > 1e-9 * abs(k)").limit(1).count():
            break

    rates = (strata.join(targets, "source_").join(state.select("source_", "unit", "k"), "source_", "left")
             .select(*keys, "n", F.lit(limit).alias("most"),
                     F.when(F.col("target") >= limit * F.col("source_size"), float(limit))
                     .otherwise(tilted_rate(F.col("k"), F.col("size") / F.col("unit"), limit)).alias("rate")))
    rounded = rates.groupBy("source_").applyInPandas(round_rates, "source_ string, size long, each long, more long")
    facts = stored(rounded.join(targets.select("source_", "source_size", "target"), "source_"), "mix-copies")
    ranked = number_rows(sized, parts, keys, order, facts)
    return ranked.select("document", "size", "source_size", "target",
                         (F.col("each") + (F.col("rank_") < F.col("more")).cast("int")).alias("copies"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    mixed = mix(docs, **settings)
    return (mixed.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("document.*"))
