"""Price slots and the weighted, capped rebalancing of curated items.

The balancer groups items by whole-dollar price ("slot").  Cheap slots, below
``slot_threshold``, that hold more than ``max_per_slot`` items are cut to
exactly that many, drawn without replacement with probability proportional to a
category weight; all other slots in 1..999 are kept whole.

Plan shape.  A cheap slot can hold a large share of all rows, so wide rows are
never shuffled by slot:

1. per-slot counts and weight sums, combined map-side (at most 999 rows);
2. every item gets an Efraimidis-Spirakis key ``-ln(u) / w`` with ``u`` hashed
   from the seed and its ``item_id``; the ``cap`` smallest keys of a slot are
   the weighted sample;
3. from the slot statistics, a key bound per capped slot that leaves a little
   over ``cap`` items below it (with a failure chance below 1e-17; a slot left
   short has its bound widened and is drawn again); only those narrow
   (slot, key, item_id) candidates are shuffled and ranked;
4. the key of each slot's ``cap``-th item (at most ``slot_threshold`` rows) is
   broadcast, and the items are filtered against it in one narrow pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, CurationConfig
from ..functions.draws import exponential_key, uniform
from ..functions.prices import round_half_even
from ..session import ensure_checkpoint_dir

BALANCE_PURPOSE = "balance"


def category_weight(category: Column, cfg: CurationConfig = DEFAULT_CONFIG) -> Column:
    """1.0 for the heavy category (Automotive), 5.0 for any other, by default."""
    if cfg.heavy_weight <= 0 or cfg.other_weight <= 0:
        raise ValueError("category weights must be above zero")
    return F.when(category == F.lit(cfg.heavy_category), F.lit(float(cfg.heavy_weight))) \
            .otherwise(F.lit(float(cfg.other_weight)))


def with_slot(items: DataFrame) -> DataFrame:
    return items.withColumn("slot", round_half_even(F.col("price")))


def slot_range_filter(items: DataFrame, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Items whose slot lies in ``slot_min..slot_max`` (1..999), with ``slot``."""
    return with_slot(items).where(F.col("slot").between(cfg.slot_min, cfg.slot_max))


def price_slots(items: DataFrame, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per slot with items: ``slot, n, capped``."""
    counts = with_slot(items).groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
    capped = ((F.col("slot") >= cfg.slot_min) & (F.col("slot") < cfg.slot_threshold)
              & (F.col("n") > cfg.max_per_slot))
    return counts.select("slot", "n", capped.alias("capped"))


def _slot_stats(slotted: DataFrame, cfg: CurationConfig) -> DataFrame:
    """Per slot: item count, sum and maximum of weights. At most 999 rows."""
    return (slotted.withColumn("weight", category_weight(F.col("category"), cfg))
                   .groupBy("slot")
                   .agg(F.count(F.lit(1)).alias("n_slot"),
                        F.sum("weight").alias("w_sum"),
                        F.max("weight").alias("w_max")))


def slot_passthrough(items: DataFrame, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Items of slots kept whole (slot >= threshold, or at most cap items), with ``n_slot``."""
    slotted = slot_range_filter(items, cfg)
    sizes = slotted.groupBy("slot").agg(F.count(F.lit(1)).alias("n_slot"))
    whole = sizes.where((F.col("slot") >= cfg.slot_threshold) | (F.col("n_slot") <= cfg.max_per_slot))
    # At most slot_max rows: one per slot.
    return slotted.join(F.broadcast(whole), "slot").select("item_id", "slot", "n_slot")


def category_weights(items: DataFrame, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """``item_id, slot, weight, share``; shares sum to 1 within each slot."""
    slotted = slot_range_filter(items, cfg).withColumn("weight", category_weight(F.col("category"), cfg))
    sums = slotted.groupBy("slot").agg(F.sum("weight").alias("w_sum"))
    return (slotted.join(F.broadcast(sums), "slot")
                   .select("item_id", "slot", "weight", (F.col("weight") / F.col("w_sum")).alias("share")))


def _candidate_bound(cfg: CurationConfig) -> float:
    """Expected candidates per capped slot; the shortfall chance is below
    exp(-(mu - cap)^2 / (2 mu)), under 1e-17 for every cap."""
    cap = cfg.max_per_slot
    return cap + 12.0 * math.sqrt(cap) + 60.0


def _candidates(narrow: DataFrame, bounds: DataFrame) -> DataFrame:
    """Narrow rows of the slots in ``bounds`` whose key is at most the slot's bound ``t``."""
    # bounds has one row per capped slot, at most slot_threshold rows.
    return (narrow.join(F.broadcast(bounds), "slot")
                  .where(F.col("sample_key") <= F.col("t"))
                  .select("slot", "item_id", "sample_key"))


def _short_slots(cand: DataFrame, bounds: DataFrame, cap: int) -> list[int]:
    """The slots of ``bounds`` with fewer than ``cap`` candidates."""
    counts = cand.groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
    short = (bounds.join(counts, "slot", "left")
                   .where(F.coalesce(F.col("n"), F.lit(0)) < cap))
    # One row per short slot, at most slot_threshold rows.
    return sorted(r.slot for r in short.select("slot").collect())


# A slot short of candidates has its bound multiplied by this until it has
# enough; it is widened until the slot has its cap, whatever that takes.
WIDEN_FACTOR = 16.0


def _sampled_cutoffs(slotted: DataFrame, cfg: CurationConfig) -> DataFrame:
    """For every capped slot, the (key, item_id) of its cap-th smallest key."""
    ensure_checkpoint_dir(slotted.sparkSession)
    cap = cfg.max_per_slot
    mu = _candidate_bound(cfg)
    stats = _slot_stats(slotted.where(F.col("slot") < cfg.slot_threshold), cfg)
    capped = stats.where(F.col("n_slot") > cap)
    # With x = w t, 1 - exp(-x) >= x / (1 + x), so the expected number of keys
    # at or below t is at least W t / (1 + w_max t); solving for mu gives t.
    bound = F.when(F.col("w_sum") > F.col("w_max") * mu,
                   F.lit(mu) / (F.col("w_sum") - F.col("w_max") * mu)) \
             .otherwise(F.lit(float("inf")))
    # Read several times below; one row per capped slot.
    bounds = capped.select("slot", bound.alias("t")).checkpoint(eager=True)
    none = (bounds.select("slot", F.lit(None).cast("double").alias("cut_key"),
                          F.lit(None).cast("long").alias("cut_id"))
                  .where(F.lit(False)))
    if bounds.isEmpty():
        return none
    narrow = slotted.select("slot", "item_id", "sample_key")
    cand = _candidates(narrow, bounds).checkpoint(eager=True)
    # Almost never taken: widen the bound of a short slot and draw it again,
    # never ranking a whole large slot in one task.
    short = _short_slots(cand, bounds, cap)
    rounds = 0
    while short:
        rounds += 1
        factor = F.lit(float(WIDEN_FACTOR) ** rounds)
        # A bound of zero would stay zero.
        wider = bounds.where(F.col("slot").isin(short)).select(
            "slot", (F.greatest("t", F.lit(1e-12)) * factor).alias("t"))
        refill = _candidates(narrow, wider)
        cand = (cand.where(~F.col("slot").isin(short)).unionByName(refill)
                    .checkpoint(eager=True))
        short = _short_slots(cand, wider, cap)
    order = Window.partitionBy("slot").orderBy("sample_key", "item_id")
    return (cand.withColumn("rank", F.row_number().over(order))
                .where(F.col("rank") == cap)
                .select("slot", F.col("sample_key").alias("cut_key"), F.col("item_id").alias("cut_id")))


def _keyed(items: DataFrame, cfg: CurationConfig) -> DataFrame:
    slotted = slot_range_filter(items, cfg)
    u = uniform(cfg.seed, BALANCE_PURPOSE, F.col("item_id"))
    return slotted.withColumn(
        "sample_key", exponential_key(u, category_weight(F.col("category"), cfg)))


def _within_cutoff() -> Column:
    return (F.col("cut_key").isNull()
            | (F.col("sample_key") < F.col("cut_key"))
            | ((F.col("sample_key") == F.col("cut_key")) & (F.col("item_id") <= F.col("cut_id"))))


def balance(items: DataFrame, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Items of slots 1..999, cheap crowded slots cut to exactly ``max_per_slot``
    by weighted sampling, the rest whole. Returns the item columns plus ``slot``."""
    keyed = _keyed(items, cfg)
    cutoffs = _sampled_cutoffs(keyed, cfg)
    # cutoffs has at most slot_threshold rows.
    kept = keyed.join(F.broadcast(cutoffs), "slot", "left").where(_within_cutoff())
    return kept.select(*items.columns, "slot")


def weighted_slot_sample(items: DataFrame, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """From each over-full cheap slot, exactly ``max_per_slot`` items:
    ``item_id, slot, category, price``."""
    keyed = _keyed(items, cfg)
    cutoffs = _sampled_cutoffs(keyed, cfg)
    kept = keyed.join(F.broadcast(cutoffs), "slot").where(_within_cutoff())
    return kept.select("item_id", "slot", "category", "price")


def balanced_slot_counts(balanced: DataFrame) -> DataFrame:
    """Items per slot and category after balancing."""
    return balanced.groupBy("slot", "category").agg(F.count(F.lit(1)).alias("n"))
