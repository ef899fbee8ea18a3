"""Exact search and hard negatives against plain loops over the same vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm.exact_search import find_best
from pricewright.llm.hard_negatives import mine_negatives
from pricewright.llm.vectors import whole_numbers

SCHEMA = "id long, label long, vector array<double>, score string"


def make_rows(n=400, size=20, seed=3):
    """Clustered vectors with copies, ties, a zero vector and rows that take no part."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 0.2, (6, size))
    rows = []
    for i in range(n):
        vector = centres[i % 6] + draw.normal(0, 0.05, size)
        rows.append((i, int(draw.integers(0, 4)), [float(x) for x in vector], "other column"))
    for i in range(40):  # Copies tie with each other.
        rows.append((n + i, i % 3, rows[7][2], None))
    rows += [(n + 50, 1, [0.0] * size, None), (n + 51, None, rows[3][2], None), (n + 52, 1, None, None),
             (n + 53, 1, [float("nan")] + [0.1] * (size - 1), None), (n + 54, 2, [None] + [0.1] * (size - 1), None),
             (n + 55, 2, [float("inf")] * size, None), (n + 56, 2, [0.5, 0.5], None), (n + 57, 2, [0.5, 0.25], None),
             (n + 58, 2, [], None), (None, 2, rows[3][2], None)]
    return rows


def whole(rows, labelled):
    """id -> (label, vector) of the rows that take part."""
    out = {}
    for i, label, vector, _ in rows:
        if i is None or vector is None or (labelled and label is None) or any(x is None or not np.isfinite(x) for x in vector):
            continue
        out[i] = label, np.floor(256 * np.array(vector, float)).astype(np.int64)
    return out


def ranked(own, rows, anchor, k=None, keep=lambda label, score: True):
    scores = [(-int(v @ own), i) for i, (label, v) in rows.items()
              if i != anchor and len(v) == len(own) and keep(label, int(v @ own))]
    return [(i, -s) for s, i in sorted(scores)][:k]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = make_rows()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return rows, frame.withColumn("vector", whole_numbers(F.col("vector")))


def test_search_equals_a_plain_loop(vectors):
    rows, frame = vectors
    known = whole(rows, False)
    queries = frame.where("id % 10 = 0 or id > 440")
    want = [(q, rank, i, score) for q, (_, own) in known.items() if q % 10 == 0 or q > 440
            for rank, (i, score) in enumerate(ranked(own, known, q, 5), 1)]
    got = find_best(frame, queries.unionByName(queries.limit(3)), pivots=8)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_search_sends_queries_in_blocks(vectors, monkeypatch):
    rows, frame = vectors
    import pricewright.llm.exact_search as search
    whole_blocks = search.in_blocks
    monkeypatch.setattr(search, "in_blocks", lambda queries, run: whole_blocks(queries, run, rows=16))
    queries = frame.where("id < 60")
    got = {tuple(r) for r in find_best(frame, queries).collect()}
    monkeypatch.undo()
    assert got == {tuple(r) for r in find_best(frame, queries).collect()} and len(got) == 300


def test_very_large_components_stay_exact(spark):
    rows = [(i, [3_000_000_000 + i, 1 - i]) for i in range(6)]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    scores = {(q, i): sum(x * y for x, y in zip(a, b)) for q, a in rows for i, b in rows if i != q}
    got = find_best(frame, frame, k=5).collect()
    assert len(got) == 30 and all(scores[r.query_id, r.id] == r.score for r in got)


def test_hard_negatives_equal_a_plain_loop(vectors):
    rows, frame = vectors
    known = whole(rows, True)
    want = []
    for anchor, (label, own) in known.items():
        if anchor % 10 and anchor < 440:
            continue
        for positive, high in ranked(own, known, anchor, 5, lambda other, _: other == label):
            near = ranked(own, known, anchor, 5, lambda other, score: other != label and 80 * high <= 100 * score <= 100 * high)
            want += [(anchor, positive, rank, i, high, score) for rank, (i, score) in enumerate(near, 1)]
    got = mine_negatives(frame, frame.where("id % 10 = 0 or id >= 440"))
    assert sorted(map(tuple, got.collect())) == sorted(want) and want


def test_empty_tables_and_repeated_rows(vectors):
    _, frame = vectors
    none = frame.limit(0)
    assert find_best(frame, none).count() == find_best(none, frame.limit(5)).count() == 0
    assert mine_negatives(frame, none).count() == mine_negatives(none, frame.limit(5)).count() == 0
    twice = frame.where("id in (1, 2, 3)")
    twice = twice.unionByName(twice)
    assert find_best(twice, twice).groupBy("query_id").count().where("count != 4").count() == 0
    mine_negatives(twice, twice).collect()
