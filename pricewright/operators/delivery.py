"""Which raw rows came in files whose latest delivery completed.

The raw table is wide and has about a thousand rows per file, while the
delivery log has a few rows per file.  Joining them naively shuffles every raw
row by ``file_id``.  Instead the decision is made per file first, on narrow
data only (the ``file_id`` column of the raw table and the delivery log), and
the raw rows are then filtered against whichever side of that decision is
smaller:

* usually few files fail the test, so their ids are broadcast and the raw rows
  are kept by an anti join, without any shuffle;
* if most files fail, the ids of the counted files are broadcast instead
  (semi join);
* if both sets are larger than the broadcast budget, the raw rows are joined
  to the counted files with an ordinary shuffle join, which adaptive execution
  splits if one file is unusually large.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

# Bytes one broadcast file id costs in a hashed relation, used to turn the
# session's broadcast threshold into a number of ids.
BYTES_PER_BROADCAST_ID = 64


def latest_status(manifest: DataFrame) -> DataFrame:
    """``file_id, status`` of each file's latest delivery (by time, then id)."""
    return manifest.groupBy("file_id").agg(
        F.max_by("status", F.struct("delivered_at", "delivery_id")).alias("status"))


def file_decisions(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per file present in ``raw``: ``file_id, counted``.

    A file is counted when it has a manifest entry and its latest delivery's
    status is 'complete'.  Only the ``file_id`` column of ``raw`` is read, and
    it is reduced per file before any shuffle.
    """
    files = raw.select("file_id").where(F.col("file_id").isNotNull()).distinct()
    latest = latest_status(manifest)
    return (files.join(latest, "file_id", "left")
                 .select("file_id", F.coalesce(F.col("status") == "complete", F.lit(False))
                         .alias("counted")))


def size_in_bytes(text: str) -> int:
    """A Spark size setting ('10485760b', '64MB', '1g', '-1') in bytes; units are binary."""
    m = re.fullmatch(r"\s*(-?\d+)\s*([kmgtp]?)b?\s*", str(text).lower())
    if not m:
        raise ValueError(f"not a size: {text!r}")
    return int(m.group(1)) * 1024 ** "_kmgtp".index(m.group(2) or "_")


def broadcast_budget(spark) -> int:
    """How many file ids may be broadcast, from the session's broadcast threshold
    (none when broadcasting is switched off with -1)."""
    threshold = size_in_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b"))
    return max(0, threshold // BYTES_PER_BROADCAST_ID)


def rows_of_counted_files(raw: DataFrame, manifest: DataFrame, max_broadcast_ids: int | None = None) -> DataFrame:
    """The rows of ``raw`` whose file counts (see :func:`file_decisions`).

    ``max_broadcast_ids`` bounds the number of file ids shipped to every
    executor; by default it follows ``spark.sql.autoBroadcastJoinThreshold``.
    ``raw`` is read twice (its file ids, then its rows), so it must not change
    in between: a table, not a folder that files are still landing in.
    """
    spark = raw.sparkSession
    budget = broadcast_budget(spark) if max_broadcast_ids is None else max_broadcast_ids
    # The decisions are small (one row per file) and read up to three times.
    decisions = stored(file_decisions(raw, manifest), "file-decisions")
    sizes = decisions.agg(F.count_if("counted").alias("good"),
                          F.count_if(~F.col("counted")).alias("bad")).first()
    good, bad = int(sizes["good"] or 0), int(sizes["bad"] or 0)
    rows = raw.where(F.col("file_id").isNotNull())
    if good == 0:
        return rows.where(F.lit(False))
    if bad == 0:
        return rows
    counted = decisions.where("counted").select("file_id")
    uncounted = decisions.where(~F.col("counted")).select("file_id")
    if bad <= good and bad <= budget:
        # `uncounted` holds `bad` ids, checked against the budget above.
        return rows.join(F.broadcast(uncounted), "file_id", "left_anti")
    if good <= budget:
        # `counted` holds `good` ids, checked against the budget above.
        return rows.join(F.broadcast(counted), "file_id", "left_semi")
    return rows.join(counted, "file_id", "left_semi")
