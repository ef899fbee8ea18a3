"""Raw records from JSON lines and tables without ids; all records are made up for the tests."""

import json
import os

from pricewright.operators.tokens import PieceTokenizer
from pricewright.plans import dataset
from pricewright.sources.tables import  with_item_ids


def records():
    words = " ".join(f"word{i}" for i in range(120))
    good = {"category": "Automotive", "title": "Jack stand", "description": [words], "features": ["steel"],
            "details": "{}", "price": "25.5"}
    return [good, good, {**good, "title": "Ramp", "price": "99"}, {**good, "price": "None"}, {**good, "title": None}]


def test_ids_do_not_depend_on_partitioning(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), (None, "a"), ("b", "c")], "title string, price string")
    first, second = [sorted(map(str, with_item_ids(rows.repartition(n)).collect())) for n in (1, 4)]
    assert first == second and len(set(first)) == 4


class WordTokenizer(PieceTokenizer):
    """Counts whole words, so fewer tokens than the default."""

    pattern = "[ \n]*[^ \n]+|[ \n]+"


def test_every_job_uses_the_given_tokenizer(spark, tmp_path):
    fields = "item_id long, category string, title string, description array<string>, features array<string>, details string, price string"
    text = ["abcde " * n for n in (90, 158)]
    spark.createDataFrame([(i, "Automotive", "Jack", [t], [], "{}", "25.5") for i, t in enumerate(text)], fields).write.parquet(
        os.path.join(tmp_path, "product_meta.parquet"))
    spark.createDataFrame([("Automotive", "auto", 1.0, 1, None)],
                          "category string, config_name string, sample_weight double, list_order int, added_at timestamp").write.parquet(
        os.path.join(tmp_path, "category_sources.parquet"))
    for tokenizer, expected in ((None, 2), (WordTokenizer(), 1)):
        counts = {r.dataset: r["count"] for r in dataset.dataset_statistics(spark, str(tmp_path), tokenizer=tokenizer).collect()}
        assert counts["curated"] == counts["balanced"] == expected
        assert dataset.build_dataset(spark, str(tmp_path), tokenizer=tokenizer).count() == expected
        report = dataset.statistics_report(spark, str(tmp_path), tokenizer=tokenizer, dataset="train").collect()
        assert [r.value for r in report if r.label == "Total Items"] == [str(expected)]
