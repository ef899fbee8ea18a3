"""Mine hard negatives: rows of other labels that score almost as high as an anchor's positives.

Vectors are scanned by columns.  For each anchor the dimensions are read in the order of its
largest components, so partial scores soon tell most of the total.  What the unread dimensions
can still add is bounded by their smallest and largest values; rows that these bounds rule out
leave the candidate set, and the rest end with exact scores.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .vectors import batches_of, best_first, in_blocks, one_per_id, products, read_matrix

#: Columns read between two looks at the bounds.
STEP = 8


def scan_columns(columns: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, rows: np.ndarray,
                 keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ``rows`` that ``keep(lowest, highest possible score)`` never rules out, with their scores.

    ``columns`` holds one row per dimension; ``low`` and ``high`` are the dimensions' extremes.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(np.stack([anchor * low, anchor * high]), axis=0)[:, order].astype(np.float64)
    # What all dimensions from a place on can add, at least and at most.
    least, most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in ends)
    total = np.zeros(len(rows), np.int64)
    for start in range(0, len(order), STEP):
        dims = order[start:start + STEP]
        total += products(columns[np.ix_(dims, rows)].T, anchor[dims])
        end = start + len(dims)
        stays = keep(total + least[end], total + most[end])
        if not stays.all():
            rows, total = rows[stays], total[stays]
    return rows, total


def _highest(values: np.ndarray, k: int) -> float:
    """The k-th highest value, or minus infinity if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


class ScoreRange:
    """The best ``k`` rows with scores in [low, high] met so far."""

    def __init__(self, low: float, high: float, k: int):
        self.low, self.high, self.k = low, high, k
        self.scores = self.ids = np.zeros(0, np.int64)

    def may_enter(self, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        """Which rows can still be among the best, given bounds on their scores."""
        inside = lowest[(lowest >= self.low) & (highest <= self.high)]
        limit = max(self.low, _highest(np.concatenate([inside, self.scores]), self.k))
        return (highest >= limit) & (lowest <= self.high)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= self.low) & (scores <= self.high)
        scores, ids = np.concatenate([self.scores, scores[inside]]), np.concatenate([self.ids, ids[inside]])
        top = best_first(scores, ids, self.k)
        self.scores, self.ids = scores[top], ids[top]


def scan_table(rows: DataFrame, anchors: pa.Table, k: int, same_label: bool) -> DataFrame:
    """For every part of the table, the ``k`` best rows for each window of the anchors' scores.

    ``anchors`` holds id, label, vector and windows, a list of (key, low, high).  Returns
    anchor_id, key, high, id and score.
    """
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    sent = rows.sparkSession.sparkContext.broadcast(
        (ids, labels, read_matrix(anchors["vector"].combine_chunks()), anchors["windows"].to_pylist()))

    def scan(batches):
        anchor_ids, anchor_labels, vectors, windows = sent.value
        held = [[ScoreRange(w["low"], w["high"], k) for w in own] for own in windows]
        for ids, x, batch in batches_of(batches):
            labels, columns = batch["label"].to_numpy(), np.ascontiguousarray(x.T)
            low, high = x.min(axis=0), x.max(axis=0)
            for anchor_id, label, anchor, own in zip(anchor_ids, anchor_labels, vectors, held):
                candidates = np.flatnonzero(((labels == label) == same_label) & (ids != anchor_id))
                left, scores = scan_columns(columns, low, high, anchor, candidates, lambda lowest, highest:
                                            np.logical_or.reduce([w.may_enter(lowest, highest) for w in own]))
                for window in own:
                    window.add(scores, ids[left])
        found = [(anchor_id, w["key"], w["high"], i, s) for anchor_id, own, kept in zip(anchor_ids, windows, held)
                 for w, window in zip(own, kept) for i, s in zip(window.ids, window.scores)]
        if found:
            yield pa.record_batch([pa.array(c) for c in zip(*found)], ["anchor_id", "key", "high", "id", "score"])

    return rows.mapInArrow(scan, "anchor_id long, key long, high double, id long, score long")


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   lowest_percent: int = 80) -> DataFrame:
    """Hard negatives for every anchor and each of its positives, by inner product.

    Both tables hold id and label (long) and vector (whole numbers, as from ``whole_numbers``).
    An anchor's positives are the ``positives`` other rows of its label with the highest scores.
    A positive's negatives are the ``negatives`` highest-scoring rows of other labels whose score
    lies between ``lowest_percent`` of the positive's score and that score, ends included.
    Equal scores go by smaller id.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    All rows are compared, so the result is exact.  Rows with a null id, label or vector take no
    part; vectors are compared with those of their own length only.  Repeated rows count each,
    but none with the anchor's own id; a repeated anchor or positive is listed once.  Anchors without positives, positives without negatives and
    empty tables give no rows.  Scores must fit in 64 bits.  Other columns are ignored.
    """
    usable = "id is not null and label is not null and vector is not null"
    columns = [F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector")]
    rows, asked = vectors.select(*columns).where(usable), one_per_id(anchors.select(*columns).where(usable))
    window = "array<struct<key: long, low: double, high: double>>"

    def of_length(length: int) -> DataFrame:
        return rows.where(F.size("vector") == length)

    def find_positives(block: pa.Table, length: int) -> DataFrame:
        found = _best(scan_table(of_length(length), block, positives, True), ["anchor_id"], positives)
        return found.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))

    everything = F.array(F.struct(F.lit(0).alias("key"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    pairs = in_blocks(asked.withColumn("windows", everything.cast(window)), find_positives)
    nothing = vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                       "positive_score long, negative_score long")
    if pairs is None:
        return nothing
    # No negative scores at most a negative positive score and at least a part of it.
    ends = F.struct(F.col("positive_id").alias("key"), F.ceil(F.col("positive_score") * lowest_percent / 100).alias("low"),
                    F.col("positive_score").alias("high"))
    windows = pairs.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set(ends).cast(window).alias("windows"))

    def find_negatives(block: pa.Table, length: int) -> DataFrame:
        found = _best(scan_table(of_length(length), block, negatives, False), ["anchor_id", "key", "high"], negatives)
        return found.select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                            F.col("high").cast("long").alias("positive_score"), F.col("score").alias("negative_score"))

    found = in_blocks(asked.join(windows, asked.id == windows.anchor_id).drop("anchor_id"), find_negatives)
    return nothing if found is None else found
