"""Shape of the physical plans that matter at scale."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pricewright.config import CurationConfig
from pricewright.operators import curate, ordering, sampling
from pricewright.plans import dataset, deliveries
from pricewright.sources.tables import read_raw


@pytest.fixture()
def no_aqe(spark):
    """Plans without adaptive re-planning, so every exchange is visible."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def nodes(df):
    """(name, output column names, description) of every physical plan node."""
    out, stack = [], [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        names = [a.name() for a in _seq(node.output())]
        out.append((node.nodeName(), names, node.simpleString(1000)))
        stack.extend(_seq(node.children()))
    return out


def _seq(seq):
    return [seq.apply(i) for i in range(seq.size())]


def test_record_lines_are_parsed_once(no_aqe, tmp_path):
    folder = tmp_path / "category=Tools"
    folder.mkdir()
    (folder / "part-0.jsonl").write_text('{"title": "Knob"}\n')
    categories = no_aqe.createDataFrame([("Tools",)], "category string")
    df = deliveries.curate_record_files(no_aqe, str(tmp_path), categories, str(tmp_path / "bad"))
    parsing = [n for n, _, desc in nodes(df) if "from_json" in desc]
    assert parsing == ["Project"], "a filter parses the lines again"


def test_balance_never_shuffles_wide_rows(no_aqe):
    items_df = dataset.materialized_items(no_aqe, data_dir("sf0.01"))
    df = sampling.balance(items_df, CurationConfig(max_per_slot=5))
    for name, cols, _ in nodes(df):
        if name in ("Exchange", "ShuffleExchange"):
            assert "prompt" not in cols and "title" not in cols
    assert any(n == "BroadcastHashJoin" for n, _, _ in nodes(df))


def test_stages_are_counted_without_another_sample(no_aqe):
    df = dataset.stage_counts(no_aqe, data_dir("sf0.01"), CurationConfig(max_per_slot=5))
    assert not [d for _, _, d in nodes(df) if "sample_key" in d]


def test_gates_reach_the_scan(no_aqe):
    raw = read_raw(no_aqe, data_dir("sf0.001"))
    df = curate.load_category(raw, "Appliances")
    scans = [d for n, _, d in nodes(df) if "Scan" in n]
    assert any("EqualTo(category,Appliances)" in d and "IsNotNull(title)" in d for d in scans)
    assert all("bought_together" not in d for d in scans)


def test_shuffle_and_split_run_no_job_until_used(spark):
    df = spark.range(500).select(F.col("id").alias("item_id"), F.lit(5.0).alias("price"))
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan-only", "building plans")
    try:
        ordering.seeded_shuffle(df)
        ordering.train_test_split(df, CurationConfig(train_size=40, test_size=10))
        assert list(tracker.getJobIdsForGroup("plan-only")) == []
    finally:
        spark.sparkContext.setJobGroup("", "")


@pytest.mark.parametrize("job", [dataset.weighted_slot_sample, dataset.balanced_slot_counts, dataset.seeded_shuffle,
                                 dataset.train_test_split, dataset.run_summary, dataset.stage_counts])
def test_jobs_without_texts_store_none(spark, monkeypatch, job):
    columns = []
    keep = dataset.stored
    monkeypatch.setattr(dataset, "stored", lambda df, purpose: columns.extend(df.columns) or keep(df, purpose))
    job(spark, data_dir("sf0.001"))
    assert columns and not {"prompt", "title", "details"} & set(columns)
