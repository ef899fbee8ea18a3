"""Deliveries, releases, rejects and record files on small tables that the tests build."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pricewright.config import CurationConfig
from pricewright.operators import ledger
from pricewright.plans import dataset, deliveries
from pricewright.sources.tables import read_categories, read_raw

START = datetime.datetime(2026, 1, 1)
# File 1 is delivered twice, 2 fails later, 3 completes late, 4 never completes; times are out of order.
LOG = [(1, 1, 1, "complete"), (2, 2, 1, "complete"), (3, 3, 2, "partial"), (4, 4, 3, "failed"), (5, 1, 9, "complete"),
       (6, 2, 5, "failed"), (7, 3, 5, "complete"), (8, 3, 4, "failed"), (9, 5, 5, "failed"), (10, 5, 5, "complete")]


def raw_rows(spark, name="sf0.001"):
    raw = read_raw(spark, data_dir(name), ["item_id", "title", "description", "features", "details", "price", "category"])
    return raw.withColumn("file_id", F.col("item_id") % 6)


def test_a_stopped_run_is_repeated(spark, tmp_path, monkeypatch):
    raw, categories, target = raw_rows(spark), read_categories(spark, data_dir("sf0.001")), str(tmp_path / "table")
    log = spark.createDataFrame([(1, 1, START, "complete")], "delivery_id long, file_id long, delivered_at timestamp, status string")
    # Items were written, but the run ended before its deliveries were.
    left = spark.createDataFrame([(1, "left over")], "item_id long, title string")
    left.write.parquet(os.path.join(target, "items", "run=1", "taken=1"))
    assert ledger.read_curated(spark, target).count() == 0
    assert ledger.take_in(raw, categories, log, target)
    table = ledger.read_curated(spark, target)
    assert table.count() > 0 and table.where("title = 'left over'").count() == 0


def test_sweep_agrees_with_a_real_run(spark):
    path, cfg = data_dir("sf0.01"), CurationConfig(min_tokens=155, slot_threshold=30, max_per_slot=4, train_size=100, test_size=20)
    swept = deliveries.settings_sweep(spark, path, (150, 155, 9999), (30,), (4, 5), cfg=cfg.with_(min_tokens=1)).collect()
    real = {r.stage: r.n for r in dataset.stage_counts(spark, path, cfg).collect()}
    row = next(r for r in swept if (r.min_tokens, r.cap) == (155, 4))
    assert (row.curated, row.balanced, row.train, row.test) == tuple(real[s] for s in ("curated", "balanced", "train", "test"))
    assert len(swept) == 6 and all(r.curated == r.balanced == 0 for r in swept if r.min_tokens == 9999)


def test_reports_belong_to_one_run(spark):
    path, cfg = data_dir("sf0.001"), CurationConfig(max_per_slot=3, train_size=60, test_size=10)
    lines = {(r.dataset, r.label): r.value for r in dataset.run_reports(spark, path, cfg).collect()}
    sizes = {r.stage: r.n for r in dataset.stage_counts(spark, path, cfg).collect()}
    assert [int(lines[name, "Total Items"]) for name in ("Raw Dataset", "Balanced Dataset", "Training Set", "Test Set")] == \
        [sizes[s] for s in ("curated", "balanced", "train", "test")]


def test_record_files_with_broken_lines(spark, tmp_path):
    # Made-up records; two are identical, and some lines are deliberately broken.
    long = "Ünïcode text\nwith a break. " + "word " * 300
    good = [{"title": f"Knob {k}", "description": [long], "features": [], "price": "9.99"} for k in (1, 2, 2)]
    good += [{"title": "No price", "description": [long], "details": None}]
    broken = ['{"title": "cut', "", "not json", "[1, 2]", '"text"']

    def curate(name, lines, files):
        for k in range(files):
            folder = tmp_path / name / "category=Tools"
            folder.mkdir(parents=True, exist_ok=True)
            (folder / f"part-{k}.jsonl").write_text("\n".join(lines[k::files]) + "\n", encoding="utf-8")
        categories = spark.createDataFrame([("Tools",)], "category string")
        bad = str(tmp_path / f"{name}-bad")
        rows = deliveries.curate_record_files(spark, str(tmp_path / name), categories, bad).collect()
        return {r.record_id: r.title for r in rows}, {r.line for r in spark.read.parquet(bad).collect()}

    lines = [json.dumps(g, ensure_ascii=False) for g in good]
    first, bad = curate("one", lines + broken, 1)
    assert sorted(first.values()) == ["Knob 1", "Knob 2", "Knob 2"] and bad == set(broken)
    more = json.dumps({"title": "Another", "description": [long], "price": "5"})
    second, _ = curate("two", [more, *reversed(lines)], 3)
    assert {i: t for i, t in second.items() if t != "Another"} == first


def test_odd_records_are_left_out_or_set_aside(spark, tmp_path):
    # Made-up records: nulls, missing fields and a field of another type.
    text = ["word " * 300]
    kept = [{"title": "Whole", "description": text, "price": "5"}, {"title": "Nulls", "description": None, "features": text, "details": None, "price": "5"}]
    left_out = [{}, {"title": None, "description": text, "price": "5"}, {"title": "No price", "description": text, "price": None},
                {"title": "Null line", "description": [*text, None], "price": "5"}]
    typed = json.dumps({"title": "No list", "description": text[0], "price": "5"})
    for category in ("Tools", "Unlisted"):
        folder = tmp_path / "lines" / f"category={category}"
        folder.mkdir(parents=True)
        (folder / "part-0.jsonl").write_text("\n".join([*map(json.dumps, kept + left_out), typed]) + "\n")
    categories = spark.createDataFrame([("Tools",), (None,), ("Tools",)], "category string")
    bad = str(tmp_path / "bad")
    rows = deliveries.curate_record_files(spark, str(tmp_path / "lines"), categories, bad).collect()
    assert sorted((r.category, r.title) for r in rows) == [("Tools", "Nulls"), ("Tools", "Whole")]
    assert sorted((r.category, r.line) for r in spark.read.parquet(bad).collect()) == [("Tools", typed), ("Unlisted", typed)]
