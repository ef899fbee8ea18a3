import os
import tempfile

from conftest import data_dir
from pricewright.config import CurationConfig
from pricewright.plans import dataset

CFG = CurationConfig(max_per_slot=5, train_size=50, test_size=10)


def test_export_round_trip_and_overwrite(spark):
    path = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="pricewright-export-")
    first = sorted(dataset.export_text_price(spark, path, out, CFG).collect())
    again = sorted(dataset.export_text_price(spark, path, out, CFG).collect())
    assert first == again
    folders = sorted(f for f in os.listdir(out) if not f.startswith((".", "_")))
    assert folders == ["split=test", "split=train"]
    splits = [r.split for r in first]
    assert splits.count("train") == 50 and splits.count("test") == 10
    for r in first:
        if r.split == "test":
            assert r.text.endswith("Price is $") and r.text.count("Price is $") == 1


def test_write_items_keeps_answers(spark):
    path = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="pricewright-items-"), "items")
    rows = dataset.write_items(spark, path, out, CFG).collect()
    rows2 = dataset.write_items(spark, path, out, CFG).collect()
    assert sorted(rows) == sorted(rows2) and len(rows) == 60
    assert all(r.include and r.prompt.endswith(".00") for r in rows)


def test_build_dataset_is_repeatable(spark):
    path = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="pricewright-build-")
    a = sorted(dataset.build_dataset(spark, path, out, cfg=CFG).collect())
    b = sorted(dataset.build_dataset(spark, path, out, cfg=CFG).collect())
    assert a == b and len(a) == 60
    assert sorted(r.position for r in a) == list(range(60))


def test_missing_title_column_is_a_schema_error(spark):
    import pytest

    from pricewright.plans import raw
    from pricewright.sources.tables import SchemaError

    folder = tempfile.mkdtemp(prefix="pricewright-schema-")
    table = spark.read.parquet(os.path.join(data_dir("sf0.001"), "product_meta.parquet"))
    table.drop("title").write.parquet(os.path.join(folder, "product_meta.parquet"))
    with pytest.raises(SchemaError):
        raw.scan_category(spark, folder)
