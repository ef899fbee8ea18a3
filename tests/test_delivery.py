import datetime as dt

import pytest
from pyspark.sql import types as T

from pricewright.operators.delivery import file_decisions, rows_of_counted_files

MANIFEST = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])
RAW = "item_id bigint, file_id bigint, title string"


def _t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


# Made-up delivery log covering every way a file can end up.
DELIVERIES = [
    (1, 10, _t(2), "complete"),                                # one good attempt
    (2, 11, _t(2), "failed"), (9, 11, _t(5), "complete"),      # failed, then redelivered
    (3, 12, _t(2), "complete"), (4, 12, _t(6), "failed"),      # latest attempt failed
    (5, 13, _t(3), "partial"),                                 # partial final attempt
    (6, 14, _t(4), "complete"), (7, 14, _t(4), "failed"),      # same time: larger id wins
    (8, 15, _t(4), "failed"), (10, 15, _t(4), "complete"),     # same time: larger id wins
    (11, 16, _t(7), "complete"), (12, 16, _t(1), "failed"),    # later id, earlier time
    (13, 99, _t(1), "complete"),                               # file with no raw rows
]


def _raw_rows():
    rows = []
    item = 0
    # File 10 is hot: it holds far more rows than the others.
    for file_id, n in [(10, 300), (11, 3), (12, 4), (13, 2), (14, 2), (15, 2), (16, 2), (17, 3)]:
        for _ in range(n):
            rows.append((item, file_id, f"t{item}"))
            item += 1
    rows.append((item, None, "no file"))
    rows.append((item + 1, 11, None))
    return rows


def _expected(rows):
    latest = {}
    for did, fid, at, status in DELIVERIES:
        if fid not in latest or (at, did) > latest[fid][0]:
            latest[fid] = ((at, did), status)
    good = {f for f, (_, s) in latest.items() if s == "complete"}
    return sorted(r[0] for r in rows if r[1] in good)


@pytest.fixture(scope="module")
def tables(spark):
    rows = _raw_rows()
    raw = spark.createDataFrame(rows, RAW).repartition(3)
    manifest = spark.createDataFrame(DELIVERIES, MANIFEST)
    return rows, raw, manifest


def test_file_decisions(tables):
    _, raw, manifest = tables
    got = {r.file_id: r.counted for r in file_decisions(raw, manifest).collect()}
    assert got == {10: True, 11: True, 12: False, 13: False, 14: False, 15: True, 16: True, 17: False}


@pytest.fixture
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("budget", [None, 4, 3, 0])
def test_every_strategy_keeps_the_same_rows(tables, budget):
    # Four files count and four do not.  None and 4: the uncounted ids are
    # broadcast (anti join); 3 and 0: neither set fits, so a shuffle join.
    rows, raw, manifest = tables
    got = sorted(r.item_id for r in rows_of_counted_files(raw, manifest, budget).collect())
    assert got == _expected(rows)


def test_broadcast_path_does_not_shuffle_raw_rows(tables, no_aqe):
    _, raw, manifest = tables
    plan = rows_of_counted_files(raw, manifest)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    # The only exchanges are the ones the test input's repartition(3) made.
    assert plan.count("Exchange hashpartitioning(file_id") == 0


def test_mostly_failed_files_broadcast_the_counted_ones(spark, no_aqe):
    rows = [(i, 20 + i % 6, "x") for i in range(60)]
    raw = spark.createDataFrame(rows, RAW)
    manifest = spark.createDataFrame(
        [(i, 20 + i, _t(1), "complete" if i == 0 else "failed") for i in range(6)], MANIFEST)
    kept = rows_of_counted_files(raw, manifest, max_broadcast_ids=2)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert sorted(r.item_id for r in kept.collect()) == [i for i in range(60) if i % 6 == 0]


def test_no_counted_file_gives_no_rows(spark):
    raw = spark.createDataFrame([(1, 5, "a"), (2, None, "b")], RAW)
    manifest = spark.createDataFrame([(1, 5, _t(1), "failed")], MANIFEST)
    assert rows_of_counted_files(raw, manifest).count() == 0


def test_all_files_counted_keeps_all_but_null_files(spark):
    raw = spark.createDataFrame([(1, 5, "a"), (2, None, "b"), (3, 5, "a")], RAW)
    manifest = spark.createDataFrame([(1, 5, _t(1), "complete")], MANIFEST)
    assert sorted(r.item_id for r in rows_of_counted_files(raw, manifest).collect()) == [1, 3]


@pytest.mark.parametrize("text, size", [("10485760b", 10485760), ("64MB", 64 << 20), ("1g", 1 << 30),
                                        ("512k", 512 << 10), ("-1", -1), (" 7 ", 7)])
def test_size_settings(text, size):
    from pricewright.operators.delivery import size_in_bytes

    assert size_in_bytes(text) == size
