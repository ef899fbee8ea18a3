"""Edges of the jobs' promises on small tables made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from pricewright.config import CurationConfig
from pricewright.functions.prices import answer_digits, parse_price
from pricewright.operators.profile import category_share
from pricewright.plans import dataset, raw

BODY = " ".join(["sturdy steel bracket for shelves and benches"] * 30)
META = ("item_id long, category string, title string, description array<string>, features array<string>, "
        "details string, price string, file_id long, loaded_at timestamp")


def write_tables(spark, folder, rows):
    table = spark.createDataFrame([(i, "Appliances", f"Item {i}", [BODY], [], None, p, 1, None) for i, p in enumerate(rows)], META)
    table.write.parquet(os.path.join(folder, "product_meta.parquet"))
    spark.createDataFrame([("Appliances", "raw_meta_Appliances", 5.0, 1, None)],
                          "category string, config_name string, sample_weight double, list_order int, added_at timestamp"
                          ).write.parquet(os.path.join(folder, "category_sources.parquet"))
    return str(folder)


def test_price_padding_is_ascii_only(spark):
    rows = [("nan\u0085",), ("12.5\u0085",), ("inf ",), (" 12.5\n",), ("inf",)]
    found = spark.createDataFrame(rows, "p string").select(parse_price(F.col("p")).alias("v")).collect()
    assert [r.v for r in found] == [None, None, None, 12.5, float("inf")]


def test_answers_print_every_finite_price(spark):
    rows = [(0.5,), (1.5,), (12.5,), (1e39,), (float("inf"),), (float("nan"),), (None,)]
    found = spark.createDataFrame(rows, "p double").select(answer_digits(F.col("p")).alias("v")).collect()
    assert [r.v for r in found] == ["0", "2", "12", "1" + "0" * 39, None, None, None]


def test_half_percents_go_to_the_even_number(spark):
    found = category_share(spark.createDataFrame([("a",)] * 23 + [("b",)] * 17, "category string")).collect()
    assert {r.category: r.pct for r in found} == {"a": 58, "b": 42}


def test_empty_sets_give_no_rows(spark, tmp_path):
    folder = write_tables(spark, tmp_path, ["none", None])
    for job in (dataset.build_dataset, dataset.write_items, dataset.export_text_price):
        assert job(spark, folder).count() == 0


def test_stage_counts_keep_repeated_rows(spark, tmp_path):
    once = write_tables(spark, tmp_path / "once", ["20"] * 12 + ["300"] * 4 + ["none", None, "0.5"])
    twice = tmp_path / "twice"
    rows = spark.read.parquet(f"{once}/product_meta.parquet")
    rows.unionByName(rows).write.parquet(str(twice / "product_meta.parquet"))
    spark.read.parquet(f"{once}/category_sources.parquet").write.parquet(str(twice / "category_sources.parquet"))
    cfg = CurationConfig(max_per_slot=6, train_size=10, test_size=3)
    # The cap of slot 20 falls between copies: three ids with both of theirs. Slot 0 is dropped.
    assert {r.stage: r.n for r in dataset.stage_counts(spark, str(twice), cfg).collect()} == {
        "raw": 38, "curated": 34, "balanced": 14, "train": 10, "test": 3}


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_a_second_export_leaves_no_old_split(spark, tmp_path, mode):
    folder = write_tables(spark, tmp_path / "in", [f"{20 + i}" for i in range(30)])
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        for test_size in (10, 0):
            cfg = CurationConfig(train_size=20, test_size=test_size)
            found = dataset.export_text_price(spark, folder, str(tmp_path / "out"), cfg)
            assert found.where("split = 'test'").count() == test_size
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_category_filter_reaches_the_scan(spark, tmp_path):
    folder = write_tables(spark, tmp_path, ["20"])
    for job in (raw.raw_length_stats, raw.raw_price_stats, raw.raw_length_histogram, raw.raw_price_histogram):
        assert "EqualTo(category,Appliances)" in job(spark, folder)._jdf.queryExecution().toString()
