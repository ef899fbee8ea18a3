"""Curation of raw product rows as a stream.

Curation is a per-row projection, so a micro-batch can curate whatever rows
arrive without any state: the stream reads new Parquet files of the raw table,
keeps rows of listed categories, curates them and appends included items to a
Parquet sink.  The sink's commit log and the stream checkpoint together make
each raw row land exactly once, across stops and restarts.  No watermark is
set, so late rows are never dropped.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import __version__
from ..config import DEFAULT_CONFIG, CurationConfig
from ..operators.curate import union_categories
from ..session import scratch_dir
from ..sources.tables import RAW_SCHEMA, read_categories, table_path

SINK_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("token_count", T.IntegerType()),
    T.StructField("details", T.StringType()),
    T.StructField("prompt", T.StringType()),
])


def exact_glob(path: str) -> str:
    """A glob pattern that matches exactly ``path``.

    A file stream source needs a folder, or a pattern: given a pattern it
    lists the files of every matching folder and takes every matching file.
    Writing the last character as a one-letter class (``x.parque[t]``) makes a
    table stored as one file and a table stored as a folder of parts both
    readable as a stream, on any file system.  Paths that already hold
    pattern characters, or end in an unusual character, are left unchanged.
    """
    stripped = path.rstrip("/")
    if not stripped or any(c in stripped for c in "*?[]{}\\") or not (stripped[-1].isalnum() or stripped[-1] in "._"):
        return path
    return f"{stripped[:-1]}[{stripped[-1]}]"


def start_curation_stream(spark: SparkSession, raw_path: str, categories: DataFrame, sink_path: str,
                          checkpoint_path: str, tokenizer=None, cfg: CurationConfig = DEFAULT_CONFIG,
                          files_per_batch: int = 256, available_now: bool = True,
                          interval: str = "30 seconds"):
    """Start the streaming curation and return the ``StreamingQuery``.

    ``raw_path`` is a Parquet file, or a folder where files of raw rows
    arrive; new files are picked up oldest first, ``files_per_batch`` at a time.  With ``available_now``
    the query processes what has arrived and stops; otherwise it keeps running
    and looks for new files every ``interval``.  Curation keeps no state,
    so a batch's size only trades latency against per-batch overhead; a few
    hundred files give every core of a large cluster work in each batch.
    """
    stream = (spark.readStream.schema(RAW_SCHEMA)
              .option("pathGlobFilter", "*.parquet")
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(exact_glob(raw_path)))
    raw = stream.select("item_id", "title", "description", "features", "details", "price",
                        "category", "loaded_at")
    curated = union_categories(raw, categories, tokenizer, cfg)
    writer = (curated.writeStream.format("parquet")
              .option("path", sink_path)
              .option("checkpointLocation", checkpoint_path)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def curate_stream(spark: SparkSession, data_dir: str, tokenizer=None,
                  cfg: CurationConfig = DEFAULT_CONFIG, work_dir: str | None = None) -> DataFrame:
    """Run the stream over everything that has arrived, then read the sink.

    Each call starts anew, so its result follows the tables as they are now.  Pass
    the same ``work_dir`` again to go on where the last call stopped: files curated
    before are then not read again, so new rows must arrive in new files.  Other
    settings, or another category list, get a sink of their own below it.
    """
    raw_path = table_path(data_dir, "product_meta")
    categories = read_categories(spark, data_dir)
    base = scratch_dir(spark, "curate_stream")
    if work_dir:
        listed = categories.agg(F.to_json(F.sort_array(F.collect_set("category")))).first()[0]
        tok_name = getattr(tokenizer, "path", None) or type(tokenizer).__name__
        where = raw_path if "://" in raw_path else os.path.abspath(raw_path)
        identity = "|".join([where, listed, repr(cfg), str(tok_name), __version__])
        base = os.path.join(work_dir, hashlib.sha1(identity.encode()).hexdigest()[:16])
    sink, checkpoint = os.path.join(base, "sink"), os.path.join(base, "checkpoint")
    query = start_curation_stream(spark, raw_path, categories, sink, checkpoint, tokenizer, cfg)
    query.awaitTermination()
    return spark.read.schema(SINK_SCHEMA).parquet(sink).select(*SINK_SCHEMA.fieldNames())
