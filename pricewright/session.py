"""Where a job keeps intermediate tables.

Intermediate results are written under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared by all executors so that a job
survives the loss of any of them.  Only when nothing is configured and Spark
runs in local mode does the library pick a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

#: Folders of the tables stored so far for the result of the innermost ``stored_alone`` under way.
_interim: ContextVar[list[str] | None] = ContextVar("interim", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The configured checkpoint folder (stable across applications)."""
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="pricewright-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder; returns the root."""
    return checkpoint_root(spark)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's intermediate tables, under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "pricewright", purpose, uuid.uuid4().hex)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once under the checkpoint root and read it back.

    The rows then survive lost executors, later steps read only the columns they
    use, and the schema is kept for empty tables too.  The folder is new for each
    call and stays until the owner of the checkpoint root clears it, or ``stored_alone`` ends.
    """
    path = scratch_dir(df.sparkSession, purpose)
    if (interim := _interim.get()) is not None:
        interim.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """``stored`` for the table that ``make`` returns; what was stored to make it is removed.

    For results much smaller than the tables behind them, which would otherwise take up disk
    while later steps run.  Nothing but the result may read those tables.
    """
    interim: list[str] = []

    def collect() -> DataFrame:
        _interim.set(interim)
        return make()

    try:
        return stored(copy_context().run(collect), purpose)
    finally:
        sc = spark.sparkContext
        for folder in interim:
            path = sc._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
