"""Keep Python workers small while they handle whole texts."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import stored

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500):
    """Within this block, jobs hand at most ``rows`` rows at a time to Python."""
    before = spark.conf.get(_ROWS)
    spark.conf.set(_ROWS, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(_ROWS, before)


def stored_in_batches(df: DataFrame, purpose: str) -> DataFrame:
    """``stored`` for tables that Python makes from texts or other large values."""
    with small_batches(df.sparkSession):
        return stored(df, purpose)
