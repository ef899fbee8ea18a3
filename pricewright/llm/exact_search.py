"""Exact search for the rows with the highest inner products, with a table of pivots.

Every row stores its distances to a few dozen pivot vectors.  By the triangle inequality the
largest difference between a row's and a query's distances is a lower bound on their own
distance, and so an upper bound on their inner product.  Rows are evaluated in the order of
these bounds until no bound reaches the worst score kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .vectors import batches_of, best_first, in_blocks, one_per_id, products, read_matrix

_MATCHES = "query_id long, id long, score long"


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``x`` to all pivots."""
    x, pivots = x.astype(np.float64), pivots.astype(np.float64)
    squares = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def pick_pivots(vectors: DataFrame, length: int, count: int) -> pa.Table:
    """``count`` rows far from each other, out of eight times as many picked by a hash of their ids."""
    sample = (vectors.where(F.size("vector") == length).select("id", "vector")
              .orderBy(F.xxhash64("id"), "id").limit(8 * count).toArrow().combine_chunks())
    x = read_matrix(sample["vector"].combine_chunks())
    chosen, gap = [], np.full(len(x), np.inf)
    while len(chosen) < min(count, len(x)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(x, x[chosen[-1:]])[:, 0])
    return sample.take(pa.array(chosen, pa.int64()))


def measure_rows(vectors: DataFrame, length: int, pivots: np.ndarray) -> DataFrame:
    """The rows of one length with their distances to all pivots: the pivot table."""
    def measure(batches):
        for ids, x, batch in batches_of(batches):
            ends = np.arange(len(ids) + 1, dtype=np.int32) * len(pivots)
            far = pa.ListArray.from_arrays(ends, distances(x, pivots).ravel())
            yield pa.record_batch([batch["id"], batch["vector"], far], ["id", "vector", "distances"])

    rows = vectors.where(F.size("vector") == length).select("id", "vector")
    return stored(rows.mapInArrow(measure, "id long, vector array<long>, distances array<double>"), "pivot-table")


def search_rows(table: DataFrame, queries: pa.Table, pivots: pa.Table, k: int) -> DataFrame:
    """For every part of the table, each query's k best rows that can be among its best overall."""
    ids = queries["id"].to_numpy()
    q = read_matrix(queries["vector"].combine_chunks())
    p, pivot_ids = read_matrix(pivots["vector"].combine_chunks()), pivots["id"].to_numpy()
    # Pivots are rows too, so the k-th best of them is a first limit.
    known = np.where(ids[:, None] == pivot_ids, -np.inf, q.astype(np.float64) @ p.T.astype(np.float64))
    limit = np.sort(known, axis=1)[:, -k] if len(p) >= k else np.full(len(q), -np.inf)
    sent = table.sparkSession.sparkContext.broadcast((ids, q, distances(q, p), limit))

    def search(batches):
        own, q, far, limit = sent.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(own)
        limit = limit.copy()
        lengths = (q.astype(np.float64) ** 2).sum(1)
        for ids, x, batch in batches_of(batches):
            gaps = batch["distances"].flatten().to_numpy().reshape(len(ids), -1)
            norms = (x.astype(np.float64) ** 2).sum(1)
            for i in range(len(own)):
                apart = np.abs(gaps - far[i]).max(axis=1)
                # Rounding must not cut off a row that ties.
                bound = (lengths[i] + norms) * (0.5 + 1e-9) - apart * apart * (0.5 - 1e-9) + 0.5
                order = np.flatnonzero(bound >= limit[i])
                order = order[np.argsort(-bound[order])]
                start, width = 0, 256
                while start < len(order) and bound[order[start]] >= limit[i]:
                    rows = order[start:start + width]
                    rows = rows[ids[rows] != own[i]]
                    scores = np.concatenate([best[i][0], products(x[rows], q[i])])
                    near = np.concatenate([best[i][1], ids[rows]])
                    top = best_first(scores, near, k)
                    best[i] = scores[top], near[top]
                    if len(top) == k:
                        limit[i] = max(limit[i], scores[top[-1]])
                    start, width = start + width, 4 * width
        counts = [len(scores) for scores, _ in best]
        if sum(counts):
            yield pa.record_batch([pa.array(np.repeat(own, counts)), pa.array(np.concatenate([near for _, near in best])),
                                   pa.array(np.concatenate([scores for scores, _ in best]))], ["query_id", "id", "score"])

    return table.mapInArrow(search, _MATCHES)


def find_best(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 32) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner products with each of ``queries``.

    Both hold id (long) and vector (whole numbers, as from ``whole_numbers``).  Returns query_id,
    rank (from 1), id and score; equal scores go by smaller id.  All rows are searched, so the
    result is exact.  Rows with the query's own id are left out, rows with a null id or vector
    take no part, and vectors are compared with those of their own length only.  Repeated rows
    count each, repeated queries once.  Fewer than ``k`` other rows give fewer ranks, and no rows or no queries none.
    Inner products must fit in 64 bits.  Other columns are ignored.
    """
    rows = vectors.select("id", "vector").where("id is not null and vector is not null")
    asked = one_per_id(queries.select("id", "vector").where("id is not null and vector is not null"))
    nothing = vectors.sparkSession.createDataFrame([], _MATCHES)
    tables = {}

    def search(block: pa.Table, length: int) -> DataFrame:
        if length not in tables:
            picked = pick_pivots(rows, length, pivots)
            if not len(picked):
                return nothing
            tables[length] = picked, measure_rows(rows, length, read_matrix(picked["vector"].combine_chunks()))
        return search_rows(tables[length][1], block, tables[length][0], k)

    found = in_blocks(asked, search)
    found = nothing if found is None else found
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
