"""Keep a curated table up to date while files are delivered, delivered again or fail.

A target folder holds two tables, each with one folder per run:

* ``items/run=R/taken=T``: the items of the files taken in by run T, as run R left them;
* ``deliveries/run=R``: the deliveries taken in by run R, and which ``taken`` parts it wrote.

A run writes only the parts that it changes, and counts from the moment its deliveries are written,
which comes last.  A run that was stopped before that leaves nothing behind that is ever read, and is
simply repeated.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, CurationConfig
from ..session import stored
from .curate import ITEM_COLUMNS, union_categories

DELIVERIES = "delivery_id long, file_id long, delivered_at timestamp, status string, parts array<int>, run int"
ITEMS = ("item_id long, title string, price double, category string, token_count int, details string, prompt string, "
         "file_id long, delivery_id long, run int, taken int")


def read_ledger(spark: SparkSession, target: str) -> DataFrame:
    """All deliveries taken in so far, with the run that did."""
    try:
        return spark.read.schema(DELIVERIES).parquet(os.path.join(target, "deliveries"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], DELIVERIES)


def read_curated(spark: SparkSession, target: str) -> DataFrame:
    """The curated table after the last finished run, with ``taken``."""
    parts = read_ledger(spark, target).select("run", F.explode("parts").alias("taken")).groupBy("taken").agg(F.max("run").alias("run"))
    live = [(r.run, r.taken) for r in parts.collect()]  # At most one for each run.
    if not live:
        return spark.createDataFrame([], ITEMS).drop("run")
    current = F.lit(False)
    for run in sorted({run for run, _ in live}):
        current |= (F.col("run") == run) & F.col("taken").isin([taken for r, taken in live if r == run])
    return spark.read.schema(ITEMS).parquet(os.path.join(target, "items")).where(current).drop("run")


def take_in(raw: DataFrame, categories: DataFrame, deliveries: DataFrame, target: str, tokenizer=None,
            cfg: CurationConfig = DEFAULT_CONFIG) -> bool:
    """Bring the table in ``target`` up to date with ``deliveries``; False if all were taken in before.

    ``raw`` holds the raw rows with their file_id, whichever delivery brought them.  Afterwards the
    table holds the items of exactly those files whose latest delivery so far (by time, then id) is
    complete.  Deliveries may come in any order and any division into runs.
    """
    spark = raw.sparkSession
    ledger = read_ledger(spark, target)
    new = stored(deliveries.select("delivery_id", "file_id", "delivered_at", "status")
                 .join(ledger.select("delivery_id"), "delivery_id", "left_anti"), "new-deliveries")
    if new.isEmpty():
        return False
    run = int(ledger.agg(F.max("run")).first()[0] or 0) + 1
    seen = new.withColumn("new", F.lit(True)).unionByName(
        ledger.select(*new.columns, F.lit(False).alias("new")).join(new.select("file_id").distinct(), "file_id", "left_semi"))
    last = F.max_by(F.struct("delivery_id", "status", "new"), F.struct("delivered_at", "delivery_id")).alias("last")
    # Files whose latest delivery is a new one: their items go, and come again if it is complete.
    changed = stored(seen.groupBy("file_id").agg(last).select("file_id", "last.*").where("new"), "changed-files")

    held = read_curated(spark, target)
    touched = [r.taken for r in held.select("taken", "file_id").join(changed, "file_id", "left_semi").select("taken").distinct().collect()]
    kept = held.where(F.col("taken").isin(touched)).join(changed, "file_id", "left_anti")
    rows = raw.join(changed.where("status = 'complete'").select("file_id", "delivery_id"), "file_id")
    added = union_categories(rows, categories, tokenizer, cfg, keep=("file_id", "delivery_id")).withColumn("taken", F.lit(run))
    folder = f"run={run}"
    (kept.unionByName(added).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("taken")
     .parquet(os.path.join(target, "items", folder)))
    (new.withColumn("parts", F.lit([*touched, run]).cast("array<int>")).write.mode("overwrite")
     .parquet(os.path.join(target, "deliveries", folder)))
    return True


def curated_columns(table: DataFrame) -> DataFrame:
    return table.select("item_id", "file_id", "delivery_id", *[c for c in ITEM_COLUMNS if c != "item_id"])
