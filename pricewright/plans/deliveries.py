"""Jobs that curate files as they are delivered and set aside what they leave out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, CurationConfig
from ..operators import curate, ledger, rejects
from ..operators.filters import computed_once
from ..session import scratch_dir
from ..sources.record_files import content_key, read_lines, with_record_ids
from ..sources.tables import ITEM_SOURCE, read_categories, read_manifest, read_raw
from . import sqlparts as S


def curate_deliveries(spark: SparkSession, data_dir: str, target: str | None = None, tokenizer=None,
                      cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Take in the logged deliveries month by month (UTC) and return the curated table after the last run.

    With a ``target`` folder the table lives on: deliveries taken in by earlier runs are passed over,
    and a run that was stopped is repeated.
    """
    target = target or scratch_dir(spark, "curated-deliveries")
    raw, categories = read_raw(spark, data_dir, [*ITEM_SOURCE, "file_id"]), read_categories(spark, data_dir)
    month = F.date_format(F.to_utc_timestamp("delivered_at", F.current_timezone()), "yyyy-MM")
    deliveries = read_manifest(spark, data_dir).withColumn("month", month)
    for row in deliveries.select("month").distinct().orderBy("month").collect():
        ledger.take_in(raw, categories, deliveries.where(F.col("month") == row.month), target, tokenizer, cfg)
    return ledger.curated_columns(ledger.read_curated(spark, target))


def curate_record_files(spark: SparkSession, folder: str, categories: DataFrame, quarantine: str | None = None,
                        tokenizer=None, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Curate JSON lines (``folder/category=.../*``) of the listed categories, with stable ids.

    Lines that are no JSON objects are written to ``quarantine`` (category, line), replacing what
    an earlier run left there.  Returns record_id, title, price, category, token_count, details
    and prompt.
    """
    # Otherwise every filter on a field of the record would parse the line's JSON again.
    lines = computed_once(read_lines(spark, folder))
    bad = lines.where("record is null").select("category", "line")
    bad.write.mode("overwrite").parquet(quarantine or os.path.join(scratch_dir(spark, "unreadable-lines"), "lines"))
    records = lines.where("record is not null").select(
        F.lit(None).cast("long").alias("item_id"), "category", "record.*", content_key(F.col("category"), F.col("record")).alias("content_key"))
    items = curate.union_categories(records, categories, tokenizer, cfg, keep=("content_key",)).drop("item_id")
    return with_record_ids(items).select("record_id", "title", "price", "category", "token_count", "details", "prompt")


def quarantine_rejects(spark: SparkSession, data_dir: str, target: str | None = None, tokenizer=None,
                       cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write every raw row that curation leaves out to a table by reason, replacing the last run's,
    and return it."""
    target = target or os.path.join(scratch_dir(spark, "rejects"), "rows")
    judged = rejects.judge_rows(read_raw(spark, data_dir, [*ITEM_SOURCE, "file_id"]), read_categories(spark, data_dir), tokenizer, cfg)
    late = F.col("reason").isin("too_short", "too_few_tokens")
    table = judged.where("reason is not null").select(
        "item_id", "category", "file_id", "price", "reason", F.when(late, F.col("n_chars")).alias("n_chars"),
        F.when(F.col("reason") == "too_few_tokens", F.col("n_tokens")).alias("n_tokens"))
    table.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("reason").parquet(target)
    return spark.read.schema(table.schema).parquet(target).select(*table.columns)


def settings_sweep(spark: SparkSession, data_dir: str, min_tokens: tuple[int, ...] = (100, 150, 200),
                   slot_thresholds: tuple[int, ...] = (120, 240, 480), caps: tuple[int, ...] = (100, 300, 1_200),
                   tokenizer=None, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """How large the dataset would be under every combination of the given settings, in one pass."""
    judged = rejects.judge_rows(read_raw(spark, data_dir), read_categories(spark, data_dir), tokenizer,
                                cfg.with_(min_tokens=min(min_tokens)))
    return rejects.sweep_settings(judged, list(min_tokens), list(slot_thresholds), list(caps), cfg)


# Reference SQL (DuckDB) for the jobs above, at their default parameters.

CURATE_DELIVERIES_SQL = f"""WITH {S.items_ctes()}, latest AS (
  SELECT file_id, max_by(status, (delivered_at, delivery_id)) AS status,
         max_by(delivery_id, (delivered_at, delivery_id)) AS delivery_id FROM load_manifest GROUP BY file_id
)
SELECT i.item_id, p.file_id, l.delivery_id, i.title, i.price, i.category, i.token_count, i.details, i.prompt
FROM items i JOIN product_meta p ON p.item_id = i.item_id JOIN latest l ON l.file_id = p.file_id
WHERE l.status = 'complete'"""

_JUDGED = f"""judged_p AS (
  SELECT item_id, category, file_id, price AS raw_price, title, description, features, details,
         {S.parse_price('price')} AS price FROM product_meta
), judged_e AS (
  SELECT *, CASE WHEN NOT coalesce({S.LISTED}, false) THEN 'unlisted_category'
                 WHEN raw_price IS NULL OR raw_price IN ('', 'None') THEN 'no_price'
                 WHEN price IS NULL OR isnan(price) THEN 'bad_price'
                 WHEN NOT {S.in_range('price')} THEN 'price_out_of_range'
                 WHEN NOT {S.well_formed()} THEN 'malformed' END AS early FROM judged_p
), judged_c AS (
  SELECT *, CASE WHEN early IS NULL THEN {S.content()} END AS content FROM judged_e
), judged AS (
  SELECT *, CAST(length(content) AS INTEGER) AS n_chars,
         CAST(CASE WHEN length(content) > 300 THEN len({S.tokens(S.compose('title', 'content'))}) END AS INTEGER) AS n_tokens
  FROM judged_c
)"""

QUARANTINE_REJECTS_SQL = f"""WITH {_JUDGED}, reasons AS (
  SELECT *, coalesce(early, CASE WHEN n_chars <= 300 THEN 'too_short' WHEN n_tokens <= 150 THEN 'too_few_tokens' END) AS reason
  FROM judged
)
SELECT item_id, category, file_id, raw_price AS price, reason,
       CASE WHEN reason IN ('too_short', 'too_few_tokens') THEN n_chars END AS n_chars,
       CASE WHEN reason = 'too_few_tokens' THEN n_tokens END AS n_tokens
FROM reasons WHERE reason IS NOT NULL"""

SETTINGS_SWEEP_SQL = f"""WITH {_JUDGED}, settings AS (
  SELECT * FROM (VALUES (100), (150), (200)) a(min_tokens), (VALUES (120), (240), (480)) b(slot_threshold),
                (VALUES (100), (300), (1200)) c(cap)
), slots AS (
  SELECT min_tokens, {S.rounded('price')} AS slot, count(*) AS n
  FROM judged, (VALUES (100), (150), (200)) a(min_tokens) WHERE early IS NULL AND n_tokens > min_tokens GROUP BY 1, 2
), sizes AS (
  SELECT s.min_tokens, s.slot_threshold, s.cap, CAST(coalesce(sum(n), 0) AS BIGINT) AS curated,
         CAST(coalesce(sum(CASE WHEN slot BETWEEN 1 AND 999 THEN CASE WHEN slot < slot_threshold THEN least(n, cap) ELSE n END END), 0) AS BIGINT) AS balanced,
         count(*) FILTER (WHERE slot BETWEEN 1 AND 999 AND slot < slot_threshold AND n > cap) AS capped_slots
  FROM settings s LEFT JOIN slots k ON k.min_tokens = s.min_tokens GROUP BY 1, 2, 3
)
SELECT *, least(balanced, 400000) AS train, greatest(least(balanced - 400000, 2000), 0) AS test FROM sizes"""
