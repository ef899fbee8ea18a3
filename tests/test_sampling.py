"""Balancing and splitting: exact sizes, weighting and independence from partitioning."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricewright.config import CurationConfig
from pricewright.operators import ordering, sampling

ITEMS = "item_id bigint, title string, price double, category string, token_count int, details string, prompt string"


def items(spark, rows):
    """rows: (item_id, price, category); the rest of the fields are filler."""
    data = [(i, f"t{i}", p, c, 170, None, f"q{i} Price is $1.00") for i, p, c in rows]
    return spark.createDataFrame(data, ITEMS)


def slot_sizes(df):
    return Counter(r.slot for r in df.select("slot").collect())


CAP5 = CurationConfig(max_per_slot=5)


@pytest.mark.parametrize("n, expected", [(5, 5), (6, 5), (1, 1)])
def test_cheap_slot_capped_exactly(spark, n, expected):
    df = items(spark, [(i, 10.0, "Automotive" if i % 2 else "Toys_and_Games") for i in range(n)])
    assert slot_sizes(sampling.balance(df, CAP5)) == {10: expected}


def test_threshold_and_range(spark):
    rows = [(i, 239.0, "Electronics") for i in range(50)]
    rows += [(100 + i, 240.0, "Electronics") for i in range(50)]
    rows += [(200, 0.4, "Electronics"), (201, 0.5, "Electronics"), (202, 999.5, "Electronics"),
             (203, 1000.2, "Electronics"), (204, 239.5, "Electronics"), (205, 999.49, "Electronics")]
    got = slot_sizes(sampling.balance(items(spark, rows), CAP5))
    assert got == {239: 5, 240: 51, 999: 1}


def test_sizes_survive_repartitioning(spark):
    rows = [(i, float(1 + i % 7), "Automotive" if i % 3 else "Appliances") for i in range(700)]
    base = items(spark, rows)
    a = sampling.balance(base, CAP5).select("item_id").collect()
    b = sampling.balance(base.repartition(13), CAP5).select("item_id").collect()
    assert sorted(a) == sorted(b)
    assert len(a) == 7 * 5


def test_short_candidate_set_falls_back_exactly(spark, monkeypatch):
    rows = [(i, float(1 + i % 3), "Automotive" if i % 2 else "Toys_and_Games") for i in range(3000)]
    df = items(spark, rows)
    expected = sorted(sampling.balance(df, CAP5).select("item_id").collect())
    # A bound far too tight leaves most slots short, which forces the exact path.
    monkeypatch.setattr(sampling, "_candidate_bound", lambda cfg: 1.0)
    got = sorted(sampling.balance(df, CAP5).select("item_id").collect())
    assert got == expected


def _plain_balance(df, cfg):
    """Balancing written the direct way: rank every item of a slot by its key."""
    from pyspark.sql import Window

    keyed = sampling._keyed(df, cfg)
    n = F.count(F.lit(1)).over(Window.partitionBy("slot"))
    rank = F.row_number().over(Window.partitionBy("slot").orderBy("sample_key", "item_id"))
    ranked = keyed.withColumn("n", n).withColumn("rank", rank)
    keep = (F.col("slot") >= cfg.slot_threshold) | (F.col("n") <= cfg.max_per_slot) \
        | (F.col("rank") <= cfg.max_per_slot)
    return ranked.where(keep).select("item_id")


@pytest.mark.parametrize("bound", [None, 1.0, 0.0])
def test_balance_equals_ranking_every_item(spark, monkeypatch, bound):
    # Slot 3 is hot (most rows); slot 250 is above the threshold; slot 0 is dropped.
    rows = [(i, 3.0 if i % 4 else float(1 + i % 3), "Automotive" if i % 5 else "Appliances")
            for i in range(4000)]
    rows += [(10_000 + i, 250.0, "Electronics") for i in range(40)] + [(20_000, 0.2, "Electronics")]
    df = items(spark, rows)
    cfg = CurationConfig(max_per_slot=25)
    expected = sorted(r.item_id for r in _plain_balance(df, cfg).collect())
    if bound is not None:
        # A bound far too tight leaves slots short, so they are widened and drawn again.
        monkeypatch.setattr(sampling, "_candidate_bound", lambda cfg: bound)
    got = sorted(r.item_id for r in sampling.balance(df, cfg).select("item_id").collect())
    assert got == expected


def test_weighted_draw_expectation(spark):
    """Cap 8 from 10 Automotive (weight 1) and 10 other (weight 5) items keeps
    1.7331 Automotive items on average; unweighted sampling would keep 4."""
    totals, trials = 0, 0
    for seed in range(4):
        rows = []
        for slot in range(1, 240):
            for j in range(20):
                rows.append((slot * 100 + j, float(slot), "Automotive" if j < 10 else "Electronics"))
        kept = sampling.balance(items(spark, rows), CurationConfig(max_per_slot=8, seed=seed))
        per_slot = kept.groupBy("slot").agg(F.count_if(F.col("category") == "Automotive").alias("a"),
                                            F.count(F.lit(1)).alias("n")).collect()
        assert all(r.n == 8 for r in per_slot) and len(per_slot) == 239
        totals += sum(r.a for r in per_slot)
        trials += len(per_slot)
    assert abs(totals / trials - 1.7331) < 0.15


@pytest.mark.parametrize("n, expected", [(10, (6, 2)), (7, (6, 1)), (6, (6, 0)), (0, (0, 0))])
def test_split_sizes(spark, n, expected):
    cfg = CurationConfig(train_size=6, test_size=2)
    df = items(spark, [(i, 5.0, "Electronics") for i in range(n)])
    split = ordering.train_test_split(df, cfg)
    got = Counter(r.split for r in split.collect())
    assert (got.get("train", 0), got.get("test", 0)) == expected


def test_positions_are_a_permutation_independent_of_partitioning(spark):
    df = items(spark, [(i, 5.0, "Electronics") for i in range(2500)])
    a = {r.item_id: r.position for r in ordering.seeded_shuffle(df).collect()}
    b = {r.item_id: r.position for r in ordering.seeded_shuffle(df.repartition(5)).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(2500))
    # Sampled items do not crowd the front: the first 500 positions hold a
    # spread of ids, not the smallest ones.
    front = [i for i, p in a.items() if p < 500]
    assert max(front) > 2000


def test_prefix_cut_matches_full_ranking(spark):
    df = items(spark, [(i, 5.0, "Electronics") for i in range(5000)])
    cfg = CurationConfig(train_size=40, test_size=10)
    full = {r.item_id: r.position for r in ordering.seeded_shuffle(df, cfg).collect() if r.position < 50}
    split = {r.item_id: (r.position, r.split) for r in ordering.train_test_split(df, cfg).collect()}
    assert {k: v[0] for k, v in split.items()} == full
    assert all((s == "train") == (p < 40) for p, s in split.values())


def test_head_sample_and_item_at_position(spark):
    cfg = CurationConfig(train_size=30, test_size=20)
    df = items(spark, [(i, 5.0, "Electronics") for i in range(100)])
    split = ordering.train_test_split(df, cfg)
    head = ordering.head_sample(split, cfg, n=5).collect()
    assert sorted(r.position for r in head) == [30, 31, 32, 33, 34]
    assert [r.position for r in ordering.item_at_position(split, 29, cfg).collect()] == [29]
    assert [r.position for r in ordering.item_at_position(split, 398_000, cfg).collect()] == [0]


def test_draw_buckets_follow_the_draw_order(spark):
    draws = [2.0 ** -53, 1e-12, 0.1234, 0.25, 0.2500000001, 0.5, 0.75, 1 - 2.0 ** -52]
    df = spark.createDataFrame([(u,) for u in draws], "u double")
    got = [r.b for r in df.select(ordering.draw_bucket(F.col("u")).alias("b")).collect()]
    assert got == sorted(got, reverse=True)
    assert got[0] == ordering.MAX_BUCKETS - 1 and got[-1] == 0


@pytest.mark.parametrize("keep", [None, 1, 37, 300, 5000])
def test_positions_equal_a_plain_ranking(spark, keep):
    # Repeated item ids draw the same value, so ties are broken by id alone.
    rows = [(i, 5.0, "Electronics") for i in range(3000)] + [(7, 5.0, "Toys_and_Games")] * 3
    df = ordering._with_shuffle_draw(items(spark, rows), CurationConfig())
    plain = df.withColumn("position", F.row_number().over(Window.orderBy("_u", "item_id")) - 1)
    want = sorted((r.item_id, r.position) for r in plain.collect()
                  if keep is None or r.position < keep)
    ranked = ordering.assign_positions(df, "_u", "item_id", keep)
    got = sorted((r.item_id, r.position) for r in ranked.collect()
                 if keep is None or r.position < keep)
    assert got == want
