"""Jobs that expose each text-cleaning and tokenizing step over the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, CurationConfig
from ..functions import text as T
from ..operators import filters
from ..operators.tokens import default_tokenizer
from ..sources.tables import read_raw
from . import sqlparts as S

_SHAPE = ["item_id", "title", "description", "features", "details"]


def clean_details(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    raw = read_raw(spark, data_dir, ["item_id", "details"])
    return raw.select("item_id", T.clean_details(F.col("details"), cfg.removal_phrases).alias("cleaned"))


def _feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, ["item_id", "features"])
    return raw.select("item_id", F.posexplode("features").alias("pos", "line")) \
              .withColumn("pos", F.col("pos").cast("int"))


def normalize_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _feature_lines(spark, data_dir)
    return lines.select("item_id", "pos", T.normalize_separators(F.col("line")).alias("normalized"))


def repair_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _feature_lines(spark, data_dir)
    fixed = T.repair_commas(T.normalize_separators(F.col("line")))
    return lines.select("item_id", "pos", fixed.alias("repaired"))


def drop_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _feature_lines(spark, data_dir)
    return lines.select("item_id", "pos", T.clean_text(F.col("line")).alias("kept_text"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, ["item_id", "title"])
    return raw.select("item_id", T.clean_text(F.col("title")).alias("cleaned"))


def _well_formed(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    return filters.malformed_row_filter(read_raw(spark, data_dir, [*_SHAPE, *extra]))


def combine_fields(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = _well_formed(spark, data_dir)
    return rows.select("item_id", filters.content_column(cfg).alias("content"))


def _long_enough(spark: SparkSession, data_dir: str, cfg: CurationConfig, extra=()) -> DataFrame:
    return filters.min_chars_filter(_well_formed(spark, data_dir, extra), cfg)


def min_chars_filter(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = _long_enough(spark, data_dir, cfg)
    return rows.select("item_id", F.col("content_length").cast("int").alias("content_length"))


def truncate_chars(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = _long_enough(spark, data_dir, cfg)
    return rows.select("item_id", T.truncate_chars(F.col("content"), cfg.ceiling_chars).alias("truncated"))


def _texts(spark: SparkSession, data_dir: str, cfg: CurationConfig, extra=()) -> DataFrame:
    return filters.with_text(_long_enough(spark, data_dir, cfg, extra), cfg)


def compose_text(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    return _texts(spark, data_dir, cfg).select("item_id", "text")


def training_prompt(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The prompt template applied to the composed text of in-range priced rows."""
    rows = filters.price_range_filter(filters.parse_prices(_well_formed(spark, data_dir, ["price"])), cfg)
    rows = filters.with_text(filters.min_chars_filter(rows, cfg), cfg)
    return rows.select("item_id", T.training_prompt(F.col("text"), F.col("price"), cfg).alias("prompt"))


def tokenize(spark: SparkSession, data_dir: str, tokenizer=None,
             cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    tokenizer = tokenizer or default_tokenizer()
    rows = _texts(spark, data_dir, cfg)
    return rows.select("item_id", tokenizer.count(F.col("text")).cast("int").alias("n_tokens"))


def min_tokens_filter(spark: SparkSession, data_dir: str, tokenizer=None,
                      cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    tokenizer = tokenizer or default_tokenizer()
    rows = filters.min_tokens_filter(_texts(spark, data_dir, cfg), tokenizer, cfg)
    return rows.select("item_id", F.col("n_tokens").cast("int").alias("n_tokens"))


def truncate_tokens(spark: SparkSession, data_dir: str, tokenizer=None,
                    cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """First ``max_tokens`` tokens of each text above the token gate, decoded."""
    tokenizer = tokenizer or default_tokenizer()
    rows = _texts(spark, data_dir, cfg)
    enc = filters.computed_once(
        rows.select("item_id", tokenizer.encode_head(F.col("text"), cfg.max_tokens).alias("enc")))
    kept = enc.where(F.col("enc.n_tokens") > cfg.min_tokens)
    return kept.select("item_id",
                       F.least(F.col("enc.n_tokens"), F.lit(cfg.max_tokens)).cast("int").alias("n_kept"),
                       F.col("enc.head").alias("text"))


# Reference SQL (DuckDB) for the jobs above, at their default parameters.

_FEATURE_LINES_SQL = """(SELECT item_id, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS pos,
  unnest(features) AS line FROM product_meta)"""
_FORMED_SQL = f"(SELECT * FROM product_meta WHERE {S.well_formed()})"
_LONG_SQL = (f"(SELECT *, CAST(length(content) AS INTEGER) AS content_length FROM "
             f"(SELECT *, {S.content()} AS content FROM {_FORMED_SQL}) WHERE length(content) > 300)")
_TEXT_SQL = f"(SELECT *, {S.compose('title', 'content')} AS text FROM {_LONG_SQL})"
_TOKENS_SQL = f"(SELECT *, {S.tokens('text')} AS tok FROM {_TEXT_SQL})"

CLEAN_DETAILS_SQL = f"SELECT item_id, {S.clean_details('details')} AS cleaned FROM product_meta"
NORMALIZE_SEPARATORS_SQL = f"SELECT item_id, pos, {S.normalize('line')} AS normalized FROM {_FEATURE_LINES_SQL}"
REPAIR_COMMAS_SQL = f"SELECT item_id, pos, {S.repair(S.normalize('line'))} AS repaired FROM {_FEATURE_LINES_SQL}"
DROP_PRODUCT_CODES_SQL = f"SELECT item_id, pos, {S.clean('line')} AS kept_text FROM {_FEATURE_LINES_SQL}"
CLEAN_TEXT_SQL = f"SELECT item_id, {S.clean('title')} AS cleaned FROM product_meta"
COMBINE_FIELDS_SQL = f"SELECT item_id, {S.content()} AS content FROM {_FORMED_SQL}"
MIN_CHARS_FILTER_SQL = f"SELECT item_id, content_length FROM {_LONG_SQL}"
TRUNCATE_CHARS_SQL = f"SELECT item_id, substring(content, 1, 1120) AS truncated FROM {_LONG_SQL}"
COMPOSE_TEXT_SQL = f"SELECT item_id, text FROM {_TEXT_SQL}"
TRAINING_PROMPT_SQL = f"""SELECT item_id, {S.prompt('text', 'price')} AS prompt
FROM (SELECT item_id, text, {S.parse_price('price')} AS price FROM {_TEXT_SQL})
WHERE {S.in_range('price')}"""
TOKENIZE_SQL = f"SELECT item_id, CAST(len(tok) AS INTEGER) AS n_tokens FROM {_TOKENS_SQL}"
MIN_TOKENS_FILTER_SQL = f"SELECT item_id, CAST(len(tok) AS INTEGER) AS n_tokens FROM {_TOKENS_SQL} WHERE len(tok) > 150"
TRUNCATE_TOKENS_SQL = f"""SELECT item_id, CAST(least(len(tok), 160) AS INTEGER) AS n_kept,
  array_to_string(tok[1:160], '') AS text FROM {_TOKENS_SQL} WHERE len(tok) > 150"""
