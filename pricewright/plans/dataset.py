"""Jobs that balance, shuffle, split, export and summarise the curated set.

The curated set is stored once per job (as Parquet under the cluster's
checkpoint folder), because balancing and splitting read it several times and
each time need few of its columns.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, CurationConfig
from ..operators import ordering, profile, release, sampling
from ..operators.curate import listed_rows
from ..session import ensure_checkpoint_dir, scratch_dir, stored
from ..sources.sinks import export_frame
from ..sources.sinks import export_text_price as write_export
from ..sources.sinks import write_items as write_item_table
from ..sources.tables import read_categories, read_raw
from . import sqlparts as S
from .items import curated_items, tail_rows


def materialized_items(spark: SparkSession, data_dir: str, tokenizer=None,
                       cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    return stored(curated_items(spark, data_dir, tokenizer, cfg), "curated-items")


def balanced_items(spark: SparkSession, data_dir: str, tokenizer=None,
                   cfg: CurationConfig = DEFAULT_CONFIG, items: DataFrame | None = None) -> DataFrame:
    items = items if items is not None else materialized_items(spark, data_dir, tokenizer, cfg)
    return sampling.balance(items, cfg)


def split_items(spark: SparkSession, data_dir: str, tokenizer=None,
                cfg: CurationConfig = DEFAULT_CONFIG, balanced: DataFrame | None = None) -> DataFrame:
    """Balanced items with ``split`` and ``position``, only those kept by the cut."""
    balanced = balanced if balanced is not None else balanced_items(spark, data_dir, tokenizer, cfg)
    return ordering.train_test_split(balanced, cfg)


def price_slots(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    return sampling.price_slots(curated_items(spark, data_dir, tokenizer, cfg), cfg)


def slot_range_filter(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    return sampling.slot_range_filter(curated_items(spark, data_dir, tokenizer, cfg), cfg).select("item_id", "slot")


def _priced_items(spark: SparkSession, data_dir: str, tokenizer, cfg: CurationConfig) -> DataFrame:
    """The curated set without its texts, stored for jobs that read it several times."""
    items = curated_items(spark, data_dir, tokenizer, cfg)
    return stored(items.select("item_id", "price", "category", "token_count"), "priced-items")


def _priced_split(spark: SparkSession, data_dir: str, tokenizer, cfg: CurationConfig) -> DataFrame:
    """``split_items`` without texts."""
    return ordering.train_test_split(sampling.balance(_priced_items(spark, data_dir, tokenizer, cfg), cfg), cfg)


def slot_passthrough(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    return sampling.slot_passthrough(_priced_items(spark, data_dir, tokenizer, cfg), cfg)


def category_weights(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    return sampling.category_weights(_priced_items(spark, data_dir, tokenizer, cfg), cfg)


def weighted_slot_sample(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    return sampling.weighted_slot_sample(_priced_items(spark, data_dir, tokenizer, cfg), cfg)


def balance(spark: SparkSession, data_dir: str, tokenizer=None,
            cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    return balanced_items(spark, data_dir, tokenizer, cfg)


def balanced_slot_counts(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    return sampling.balanced_slot_counts(sampling.balance(_priced_items(spark, data_dir, tokenizer, cfg), cfg))


def seeded_shuffle(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    shuffled = ordering.seeded_shuffle(sampling.balance(_priced_items(spark, data_dir, tokenizer, cfg), cfg), cfg)
    return shuffled.select("item_id", "position")


def train_test_split(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    return _priced_split(spark, data_dir, tokenizer, cfg).select("item_id", "split", "position", "price", "category")


def head_sample(spark: SparkSession, data_dir: str, n: int = 250,
                cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    return ordering.head_sample(_priced_split(spark, data_dir, tokenizer, cfg), cfg, n) \
                   .select("item_id", "position", "price")


def item_at_position(spark: SparkSession, data_dir: str, k: int = 398_000,
                     cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    picked = ordering.item_at_position(split_items(spark, data_dir, tokenizer, cfg), k, cfg)
    return picked.select("item_id", "position", "prompt", "masked")


def test_sample_price_histogram(spark: SparkSession, data_dir: str, n: int = 250,
                                cfg: CurationConfig = DEFAULT_CONFIG, lo: float = 0,
                                hi: float = 990, step: float = 10, tokenizer=None) -> DataFrame:
    sample = ordering.head_sample(_priced_split(spark, data_dir, tokenizer, cfg), cfg, n)
    return profile.histogram(sample, "price", lo, hi, step,
                             {"price_avg": F.avg("price"), "price_max": F.max("price")})


def final_prompt_check(spark: SparkSession, data_dir: str, k: int = 398_000, tokenizer=None,
                       cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Token count and last ten decoded tokens of the prompt of the inspected train item."""
    picked = ordering.item_at_position(split_items(spark, data_dir, tokenizer, cfg), k, cfg)
    return tail_rows(picked, tokenizer)


ITEM_TABLE_COLUMNS = ["item_id", "split", "position", "title", "price", "category",
                      "token_count", "details", "prompt", "include"]


def _item_table(split: DataFrame) -> DataFrame:
    return split.select("item_id", "split", "position", "title", "price", "category",
                        "token_count", "details", "prompt", F.lit(True).alias("include"))


def write_items(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    """Write the split items with all fields (overwriting) and read the table back."""
    target = out_dir or os.path.join(scratch_dir(spark, "write_items"), "items")
    table = _item_table(split_items(spark, data_dir, tokenizer, cfg))
    write_item_table(table, target)
    return spark.read.schema(table.schema).parquet(target).select(*ITEM_TABLE_COLUMNS)


def export_text_price(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    """Write the (text, price) export, one folder per split, and read it back."""
    target = out_dir or os.path.join(scratch_dir(spark, "export"), "export")
    split = split_items(spark, data_dir, tokenizer, cfg)
    write_export(split, target, cfg)
    return (spark.read.schema(export_frame(split, cfg).schema).parquet(target)
            .select("item_id", "split", "text", "price"))


def build_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None, tokenizer=None,
                  cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole run: curate every listed category, balance, shuffle, cut train
    and test, write the item table and the (text, price) export.

    Writes under ``out_dir`` (default: a fresh folder under the checkpoint root):
    ``curated/``, ``items/split=.../`` and ``export/split=.../``, each replaced on
    rerun.  Every draw is hashed from the seed and item ids, so a rerun after a
    stop, or a recomputed task, produces the same rows.  Returns the export read
    back: ``item_id, split, position, text, price``.
    """
    out = out_dir or scratch_dir(spark, "build_dataset")
    curated_path = os.path.join(out, "curated")
    fresh = curated_items(spark, data_dir, tokenizer, cfg)
    fresh.write.mode("overwrite").parquet(curated_path)
    curated = spark.read.schema(fresh.schema).parquet(curated_path)
    ensure_checkpoint_dir(spark)
    balanced = sampling.balance(curated, cfg)
    split = ordering.train_test_split(balanced, cfg)
    items_path = os.path.join(out, "items")
    write_item_table(_item_table(split), items_path)
    written = spark.read.schema(_item_table(split).schema).parquet(items_path)
    export_path = os.path.join(out, "export")
    write_export(written, export_path, cfg, keep_position=True)
    schema = export_frame(written, cfg, keep_position=True).schema
    return spark.read.schema(schema).parquet(export_path).select("item_id", "split", "position", "text", "price")


def _labeled_sets(spark: SparkSession, data_dir: str, tokenizer, cfg: CurationConfig):
    """The curated and balanced sets and the split of one run, without texts."""
    items = _priced_items(spark, data_dir, tokenizer, cfg)
    # Read by the caller and twice by the split; each would otherwise draw the sample again from all items.
    balanced = stored(sampling.balance(items, cfg), "balanced-items")
    split = ordering.train_test_split(balanced, cfg)
    return items, balanced, split


def dataset_statistics(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    items, balanced, split = _labeled_sets(spark, data_dir, tokenizer, cfg)
    cols = ["category", "price", "token_count"]
    labeled = (items.select(F.lit("curated").alias("dataset"), *cols)
               .unionByName(balanced.select(F.lit("balanced").alias("dataset"), *cols))
               .unionByName(split.select(F.col("split").alias("dataset"), *cols)))
    return profile.dataset_statistics(labeled, ["curated", "balanced", "train", "test"])


def statistics_report(spark: SparkSession, data_dir: str, name: str = "Dataset", tokenizer=None,
                      dataset: str = "curated", cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report lines of one item set: ``curated``, ``balanced``, ``train`` or ``test``."""
    if dataset == "curated":
        items = curated_items(spark, data_dir, tokenizer, cfg)
    elif dataset == "balanced":
        items = balanced_items(spark, data_dir, tokenizer, cfg)
    elif dataset in ("train", "test"):
        items = split_items(spark, data_dir, tokenizer, cfg).where(F.col("split") == dataset)
    else:
        raise ValueError("dataset must be 'curated', 'balanced', 'train' or 'test'")
    return profile.statistics_report(items, name)


def run_reports(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    """The statistics reports of one whole run: dataset, line_no, label and value for the raw (curated),
    balanced, training and test sets."""
    items, balanced, split = _labeled_sets(spark, data_dir, tokenizer, cfg)
    split = stored(split, "report-split")
    sets = {"Raw Dataset": items, "Balanced Dataset": balanced, "Training Set": split.where("split = 'train'"),
            "Test Set": split.where("split = 'test'")}
    reports = [profile.statistics_report(df, name).select(F.lit(name).alias("dataset"), "*") for name, df in sets.items()]
    return reduce(DataFrame.unionByName, reports)


def refresh_dataset(spark: SparkSession, data_dir: str, cutoff: str = "2026-06-01 00:00:00+00:00", out_dir: str | None = None,
                    cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    """The export after new rows have arrived, with the test set of the release made at ``cutoff``.

    The earlier release is made from the rows loaded before ``cutoff`` and kept as it is; the new
    one is written by split below ``out_dir``, replacing what is there, and read back.
    """
    items = stored(curated_items(spark, data_dir, tokenizer, cfg, keep=("loaded_at",)), "curated-items")
    before = items.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp"))
    earlier = stored(export_frame(ordering.train_test_split(sampling.balance(before, cfg), cfg), cfg), "earlier-release")
    target = out_dir or os.path.join(scratch_dir(spark, "refresh"), "export")
    new = release.refresh(items, earlier, cfg)
    new.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("split").parquet(target)
    return spark.read.schema(new.schema).parquet(target).select(*new.columns)


def run_summary(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    split = _priced_split(spark, data_dir, tokenizer, cfg)
    train = F.col("split") == "train"
    return split.agg(F.count_if(train).alias("n_train"),
                     F.count_if(F.col("split") == "test").alias("n_test"),
                     F.avg(F.when(train, F.col("price"))).alias("train_price_avg"))


def stage_counts(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    """Rows surviving each stage: raw, curated, balanced, train, test."""
    raw = listed_rows(read_raw(spark, data_dir, ["item_id", "category"]),
                      read_categories(spark, data_dir))
    items, balanced, split = _labeled_sets(spark, data_dir, tokenizer, cfg)

    def count_of(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(stage).alias("stage"), "n")

    per_split = split.agg(F.count_if(F.col("split") == "train").alias("train"),
                          F.count_if(F.col("split") == "test").alias("test"))
    splits = per_split.select(F.inline(F.array(
        F.struct(F.lit("train").alias("stage"), F.col("train").alias("n")),
        F.struct(F.lit("test").alias("stage"), F.col("test").alias("n")))))
    return (count_of(raw, "raw").unionByName(count_of(items, "curated"))
            .unionByName(count_of(balanced, "balanced")).unionByName(splits))


def dataset_profile(spark: SparkSession, data_dir: str, dataset: str = "curated",
                    cfg: CurationConfig = DEFAULT_CONFIG, tokenizer=None) -> DataFrame:
    if dataset == "curated":
        items = curated_items(spark, data_dir, tokenizer, cfg)
    elif dataset == "balanced":
        items = balanced_items(spark, data_dir, tokenizer, cfg)
    else:
        raise ValueError("dataset must be 'curated' or 'balanced'")
    return profile.dataset_profile(items, dataset)


# Reference SQL (DuckDB) for the jobs above, at their default parameters.

_B = S.balanced_ctes()
_CFG = DEFAULT_CONFIG
_CAP, _THRESHOLD = _CFG.max_per_slot, _CFG.slot_threshold
_KEEP = _CFG.train_size + _CFG.test_size

PRICE_SLOTS_SQL = f"""WITH {S.items_ctes()}
SELECT slot, count(*) AS n, (slot >= 1 AND slot < {_THRESHOLD} AND count(*) > {_CAP}) AS capped
FROM (SELECT {S.rounded('price')} AS slot FROM items) GROUP BY slot"""
SLOT_RANGE_FILTER_SQL = f"WITH {_B} SELECT item_id, slot FROM ranged"
SLOT_PASSTHROUGH_SQL = (f"WITH {_B} SELECT item_id, slot, n_slot FROM ranged "
                        f"WHERE slot >= {_THRESHOLD} OR n_slot <= {_CAP}")
CATEGORY_WEIGHTS_SQL = f"""WITH {_B}
SELECT item_id, slot, w AS weight, w / sum(w) OVER (PARTITION BY slot) AS share
FROM (SELECT item_id, slot, {S.weight()} AS w FROM ranged)"""
WEIGHTED_SLOT_SAMPLE_SQL = (f"WITH {_B} SELECT item_id, slot, category, price FROM ranked "
                            f"WHERE slot < {_THRESHOLD} AND n_slot > {_CAP} AND rk <= {_CAP}")
BALANCE_SQL = f"WITH {_B} SELECT item_id, title, price, category, token_count, details, prompt, slot FROM balanced"
BALANCED_SLOT_COUNTS_SQL = f"WITH {_B} SELECT slot, category, count(*) AS n FROM balanced GROUP BY slot, category"
SEEDED_SHUFFLE_SQL = f"WITH {_B} SELECT item_id, position FROM shuffled"
TRAIN_TEST_SPLIT_SQL = f"WITH {_B} SELECT item_id, split, position, price, category FROM split_items"
HEAD_SAMPLE_SQL = (f"WITH {_B} SELECT item_id, position, price FROM split_items "
                   f"WHERE split = 'test' AND position < {_CFG.train_size + 250}")
_PICKED = (f"(SELECT * FROM split_items WHERE split = 'train' AND position IN (398000, 0) "
           f"ORDER BY position DESC LIMIT 1)")
ITEM_AT_POSITION_SQL = f"WITH {_B} SELECT item_id, position, prompt, masked FROM {_PICKED}"
TEST_SAMPLE_PRICE_HISTOGRAM_SQL = f"WITH {_B}, sample AS (SELECT * FROM split_items WHERE split = 'test' AND position < {_CFG.train_size + 250})" + S.histogram(
    "sample", "price", 0, 990, 10, {"price_avg": "avg(price)", "price_max": "max(price)"})
FINAL_PROMPT_CHECK_SQL = f"""WITH {_B}, toks AS (
  SELECT item_id, {S.tokens('prompt')} AS tok FROM {_PICKED}
), ks AS (
  SELECT item_id, tok, CAST(len(tok) AS INTEGER) AS n_tokens,
         unnest(generate_series(1, least(len(tok), 10))) AS k FROM toks
)
SELECT item_id, n_tokens, CAST(k AS INTEGER) AS k, tok[n_tokens - k + 1] AS piece FROM ks"""
EXPORT_TEXT_PRICE_SQL = (f"WITH {_B} SELECT item_id, split, CASE WHEN split = 'train' THEN prompt "
                         f"ELSE masked END AS text, price FROM split_items")
WRITE_ITEMS_SQL = (f"WITH {_B} SELECT item_id, split, position, title, price, category, token_count, "
                   f"details, prompt, true AS include FROM split_items")
BUILD_DATASET_SQL = (f"WITH {_B} SELECT item_id, split, position, CASE WHEN split = 'train' THEN prompt "
                     f"ELSE masked END AS text, price FROM split_items")
DATASET_STATISTICS_SQL = f"""WITH {_B}, sets AS (
  SELECT 'curated' AS dataset, category, price, token_count FROM items
  UNION ALL SELECT 'balanced', category, price, token_count FROM balanced
  UNION ALL SELECT split, category, price, token_count FROM split_items
), per_cat AS (
  SELECT dataset, category, count(*) AS n FROM sets GROUP BY dataset, category
), per_set AS (
  SELECT dataset, count(*) AS count, avg(price) AS price_avg, max(price) AS price_max,
         min(price) AS price_min, avg(token_count) AS token_avg,
         CAST(max(token_count) AS INTEGER) AS token_max
  FROM sets GROUP BY dataset
), maps AS (
  SELECT dataset, MAP(list(category), list(n)) AS categories FROM per_cat GROUP BY dataset
), names AS (
  SELECT * FROM (VALUES ('curated'), ('balanced'), ('train'), ('test')) t(dataset)
)
SELECT n.dataset, coalesce(s.count, 0) AS count, s.price_avg, s.price_max, s.price_min,
       s.token_avg, s.token_max, coalesce(m.categories, MAP()) AS categories
FROM names n LEFT JOIN per_set s ON s.dataset = n.dataset LEFT JOIN maps m ON m.dataset = n.dataset"""
STATISTICS_REPORT_SQL = f"""WITH {S.items_ctes()}, st AS (
  SELECT count(*) AS c, min(price) AS mn, max(price) AS mx, avg(price) AS av, avg(token_count) AS tv FROM items
), cats AS (
  SELECT category, count(*) AS n FROM items GROUP BY category
)
SELECT 1 AS line_no, 'title' AS label, 'Dataset Statistics' AS value
UNION ALL SELECT 2, 'Total Items', format('{{:,}}', c) FROM st
UNION ALL SELECT 3, 'Price Range', '$' || {S.two_decimals('mn')} || ' - $' || {S.two_decimals('mx')} FROM st
UNION ALL SELECT 4, 'Average Price', '$' || {S.two_decimals('av')} FROM st
UNION ALL SELECT 5, 'Average Tokens', format('{{:.1f}}', tv) FROM st
UNION ALL SELECT CAST(5 + row_number() OVER (ORDER BY category) AS INTEGER), category, format('{{:,}}', n) FROM cats"""
RUN_SUMMARY_SQL = f"""WITH {_B}
SELECT count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test,
       avg(price) FILTER (WHERE split = 'train') AS train_price_avg FROM split_items"""
STAGE_COUNTS_SQL = f"""WITH {_B}
SELECT 'raw' AS stage, (SELECT count(*) FROM product_meta WHERE {S.LISTED}) AS n
UNION ALL SELECT 'curated', (SELECT count(*) FROM items)
UNION ALL SELECT 'balanced', (SELECT count(*) FROM balanced)
UNION ALL SELECT 'train', (SELECT count(*) FROM split_items WHERE split = 'train')
UNION ALL SELECT 'test', (SELECT count(*) FROM split_items WHERE split = 'test')"""
DATASET_PROFILE_SQL = f"""WITH {S.items_ctes()}, tot AS (SELECT count(*) AS t FROM items),
pb AS (SELECT {S.bin_of('price', 0, 990, 10)} AS b, count(*) AS n FROM items GROUP BY 1),
tb AS (SELECT {S.bin_of('token_count', 0, 290, 10)} AS b, count(*) AS n FROM items GROUP BY 1)
SELECT 'curated' AS dataset, 'price' AS dimension, CAST(r.i AS VARCHAR) AS bucket,
       CAST(coalesce(pb.n, 0) AS BIGINT) AS n, 100.0 * coalesce(pb.n, 0) / (SELECT t FROM tot) AS pct
FROM range(99) r(i) LEFT JOIN pb ON pb.b = r.i
UNION ALL
SELECT 'curated', 'tokens', CAST(r.i AS VARCHAR), CAST(coalesce(tb.n, 0) AS BIGINT),
       100.0 * coalesce(tb.n, 0) / (SELECT t FROM tot)
FROM range(29) r(i) LEFT JOIN tb ON tb.b = r.i
UNION ALL
SELECT 'curated', 'category', category, count(*), 100.0 * count(*) / (SELECT t FROM tot)
FROM items GROUP BY category"""
