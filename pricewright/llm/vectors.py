"""Whole-number vectors, and sets of query vectors compared with a table block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x), so that scores are exact and ties are real ties.

    Null where the vector is null or holds null or non-finite components.
    """
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * scale)))


def read_matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, in the narrowest type whose inner products are exact."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    values = values.reshape(len(vectors), values.size // max(len(vectors), 1))
    largest = values.shape[1] * float(np.abs(values).max(initial=0)) ** 2
    return values.astype(np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64)


def products(x: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``x`` with a query."""
    if np.int64 in (x.dtype, query.dtype):
        x, query = x.astype(np.int64), query.astype(np.int64)
    return (x @ query).astype(np.int64)


def one_per_id(queries: DataFrame) -> DataFrame:
    """One row of each ``id``: the one with the smallest other columns."""
    others = F.min(F.struct(*[c for c in queries.columns if c != "id"])).alias("row")
    return queries.groupBy("id").agg(others).select("id", "row.*")


def in_blocks(queries: DataFrame, search: Callable[[pa.Table, int], DataFrame], rows: int = 8192) -> DataFrame | None:
    """Run ``search(block, vector length)`` for all ``queries`` (id, vector, ...), about ``rows`` at a
    time, so that what is sent to every task does not grow with their number.

    Each block's result is stored before the next block starts.  None if there are no queries.
    """
    found = None
    for length, n in sorted(queries.groupBy(F.size("vector")).count().collect()):
        parts = -(-n // rows)
        for part in range(parts):
            block = queries.where((F.size("vector") == length) & (F.pmod(F.xxhash64("id"), F.lit(parts)) == part))
            result = stored(search(block.toArrow(), length), "query-block")
            found = result if found is None else found.unionByName(result)
    return found


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def batches_of(frames: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """(ids, vectors, batch) of every batch with rows."""
    for batch in frames:
        if len(batch):
            yield batch["id"].to_numpy(), read_matrix(batch["vector"]), batch
