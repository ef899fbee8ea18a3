"""Jobs over raw product rows: scans, price gates and exploratory profiles.

Each job takes a Spark session and the folder holding the tables, and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, CurationConfig
from ..functions.prices import is_positive_price, parse_price, round_half_even
from ..functions.text import raw_content_length as printed_length
from ..operators import filters
from ..operators.delivery import rows_of_counted_files
from ..operators.profile import histogram, value_stats
from ..sources.tables import read_categories, read_manifest, read_raw
from . import sqlparts as S

RAW_OUT = ["item_id", "title", "description", "features", "details", "price", "category"]


def scan_category(spark: SparkSession, data_dir: str, category: str = "Appliances") -> DataFrame:
    """All raw rows of one category, values unchanged, with the fixed raw schema."""
    return read_raw(spark, data_dir).where(F.col("category") == F.lit(category)).select(*RAW_OUT)


def scan_delivered(spark: SparkSession, data_dir: str, max_broadcast_ids: int | None = None) -> DataFrame:
    """Raw rows whose file's latest delivery (by time, then delivery id) completed.

    The decision is made per file on narrow data, then the raw rows are
    filtered against the smaller side of it, broadcast when its size fits the
    budget, so the wide raw rows are normally never shuffled.
    """
    raw = read_raw(spark, data_dir, ["item_id", "file_id", "category", "title", "description",
                                     "features", "details", "price", "loaded_at"])
    kept = rows_of_counted_files(raw, read_manifest(spark, data_dir), max_broadcast_ids)
    return kept.select("item_id", "file_id", "category", "title", "description", "features",
                       "details", "price", "loaded_at")


def category_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of listed categories with the category's source table name."""
    raw = read_raw(spark, data_dir, ["item_id", "category"])
    cats = read_categories(spark, data_dir).select("category", "config_name")
    return raw.join(cats, "category").select("item_id", "category", "config_name")


def record_preview(spark: SparkSession, data_dir: str, category: str = "Appliances",
                   n: int = 1) -> DataFrame:
    """The first ``n`` raw records of a category by item_id: title, raw price, feature count."""
    raw = read_raw(spark, data_dir, ["item_id", "category", "title", "price", "features"])
    return (raw.where(F.col("category") == F.lit(category))
               .orderBy("item_id").limit(n)
               .select("item_id", "title", "price", F.array_size("features").cast("int").alias("n_features")))


def _parsed(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    raw = read_raw(spark, data_dir, ["item_id", "price", *extra])
    return filters.parse_prices(raw)


def price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir).select("item_id", "price")


def price_range_filter(spark: SparkSession, data_dir: str,
                       cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    return filters.price_range_filter(_parsed(spark, data_dir), cfg).select("item_id", "price")


def price_positive_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.price_positive_filter(_parsed(spark, data_dir)).select("item_id", "price")


def malformed_row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, ["item_id", "title", "description", "features"])
    return filters.malformed_row_filter(raw).select("item_id")


def round_price(spark: SparkSession, data_dir: str, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = filters.price_range_filter(_parsed(spark, data_dir), cfg)
    return rows.select("item_id", "price", round_half_even(F.col("price")).alias("rounded"))


def price_coverage(spark: SparkSession, data_dir: str, category: str = "Appliances") -> DataFrame:
    """Rows of a category and how many carry a positive price, with the percentage."""
    raw = read_raw(spark, data_dir, ["category", "price"]).where(F.col("category") == F.lit(category))
    priced = F.count_if(is_positive_price(parse_price(F.col("price"))))
    stats = raw.agg(F.count(F.lit(1)).alias("n_rows"), priced.alias("n_priced"))
    pct = F.try_divide(F.lit(100.0) * F.col("n_priced"), F.col("n_rows"))
    return stats.select("n_rows", "n_priced", pct.alias("pct"))


def _printed_rows(spark: SparkSession, data_dir: str, category: str | None = None) -> DataFrame:
    raw = read_raw(spark, data_dir, ["item_id", "category", "title", "description", "features",
                                     "details", "price"])
    if category is not None:
        raw = raw.where(F.col("category") == F.lit(category))
    rows = filters.price_positive_filter(filters.parse_prices(raw))
    length = printed_length(F.col("title"), F.col("description"), F.col("features"), F.col("details"))
    return rows.select("item_id", "category", "price", length.alias("raw_length"))


def _priced_rows(spark: SparkSession, data_dir: str, category: str) -> DataFrame:
    """Positively priced rows of a category; the category filter reaches the scan."""
    raw = read_raw(spark, data_dir, ["item_id", "category", "price"]).where(F.col("category") == F.lit(category))
    return filters.price_positive_filter(filters.parse_prices(raw))


def raw_content_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed length of title, description, features and details of positively priced rows."""
    return _printed_rows(spark, data_dir).select("item_id", "raw_length")


def raw_length_stats(spark: SparkSession, data_dir: str, category: str = "Appliances") -> DataFrame:
    rows = _printed_rows(spark, data_dir, category)
    stats = value_stats(rows, "raw_length", "length")
    return stats.select("n", "length_avg", F.col("length_max").cast("long").alias("length_max"))


def raw_price_stats(spark: SparkSession, data_dir: str, category: str = "Appliances") -> DataFrame:
    return value_stats(_priced_rows(spark, data_dir, category), "price", "price")


def raw_length_histogram(spark: SparkSession, data_dir: str, category: str = "Appliances",
                         lo: float = 0, hi: float = 5900, step: float = 100) -> DataFrame:
    rows = _printed_rows(spark, data_dir, category)
    return histogram(rows, "raw_length", lo, hi, step)


def raw_price_histogram(spark: SparkSession, data_dir: str, category: str = "Appliances",
                        lo: float = 0, hi: float = 990, step: float = 10) -> DataFrame:
    return histogram(_priced_rows(spark, data_dir, category), "price", lo, hi, step)


# Reference SQL (DuckDB) for the jobs above, at their default parameters.

_PARSED_SQL = f"(SELECT item_id, category, {S.parse_price('price')} AS price FROM product_meta)"


def _count_sql(e: str, needle: str) -> str:
    return f"(length({e}) - length(replace({e}, {needle}, '')))"


def _element_length_sql(e: str) -> str:
    single, double = S.lit("'"), S.lit('"')
    quote = (f"CASE WHEN contains({e}, {single}) AND NOT contains({e}, {double}) "
             f"THEN {_count_sql(e, double)} ELSE {_count_sql(e, single)} END")
    escapes = " + ".join(_count_sql(e, x) for x in [S.lit("\\"), "chr(9)", "chr(13)", "chr(10)"])
    return f"(CASE WHEN {e} IS NULL THEN 4 ELSE length({e}) + 2 + {escapes} + {quote} END)"


def _list_length_sql(arr: str) -> str:
    return (f"(CASE WHEN {arr} IS NULL THEN 4 ELSE 2 + 2 * greatest(len({arr}) - 1, 0) "
            f"+ coalesce(list_sum(list_transform({arr}, lambda e: {_element_length_sql('e')})), 0) END)")


PRINTED_ROWS_SQL = f"""(SELECT item_id, category, price,
    coalesce(length(title), 4) + {_list_length_sql('description')}
    + {_list_length_sql('features')} + coalesce(length(details), 4) AS raw_length
  FROM (SELECT item_id, category, title, description, features, details,
               {S.parse_price('price')} AS price FROM product_meta)
  WHERE {S.positive('price')})"""

SCAN_CATEGORY_SQL = """SELECT item_id, title, description, features, details, price, category
FROM product_meta WHERE category = 'Appliances'"""

SCAN_DELIVERED_SQL = """WITH latest AS (
  SELECT file_id, max_by(status, (delivered_at, delivery_id)) AS status FROM load_manifest GROUP BY file_id
)
SELECT item_id, file_id, category, title, description, features, details, price, loaded_at
FROM product_meta WHERE file_id IN (SELECT file_id FROM latest WHERE status = 'complete')"""

CATEGORY_TAG_SQL = """SELECT p.item_id, p.category, c.config_name
FROM product_meta p JOIN category_sources c ON p.category = c.category"""

RECORD_PREVIEW_SQL = """SELECT item_id, title, price, CAST(len(features) AS INTEGER) AS n_features
FROM product_meta WHERE category = 'Appliances' ORDER BY item_id LIMIT 1"""

PRICE_PARSE_SQL = f"SELECT item_id, price FROM {_PARSED_SQL} WHERE price IS NOT NULL"
PRICE_RANGE_FILTER_SQL = f"SELECT item_id, price FROM {_PARSED_SQL} WHERE {S.in_range('price')}"
PRICE_POSITIVE_FILTER_SQL = f"SELECT item_id, price FROM {_PARSED_SQL} WHERE {S.positive('price')}"
MALFORMED_ROW_FILTER_SQL = f"SELECT item_id FROM product_meta WHERE {S.well_formed()}"
ROUND_PRICE_SQL = (f"SELECT item_id, price, {S.rounded('price')} AS rounded "
                   f"FROM {_PARSED_SQL} WHERE {S.in_range('price')}")
PRICE_COVERAGE_SQL = f"""SELECT count(*) AS n_rows, count(*) FILTER (WHERE {S.positive('price')}) AS n_priced,
  CASE WHEN count(*) = 0 THEN NULL
       ELSE 100.0 * count(*) FILTER (WHERE {S.positive('price')}) / count(*) END AS pct
FROM {_PARSED_SQL} WHERE category = 'Appliances'"""
RAW_CONTENT_LENGTH_SQL = f"SELECT item_id, raw_length FROM {PRINTED_ROWS_SQL}"
RAW_LENGTH_STATS_SQL = f"""SELECT count(*) AS n, avg(raw_length) AS length_avg, max(raw_length) AS length_max
FROM {PRINTED_ROWS_SQL} WHERE category = 'Appliances'"""
RAW_PRICE_STATS_SQL = f"""SELECT count(*) AS n, avg(price) AS price_avg, max(price) AS price_max
FROM {_PARSED_SQL} WHERE category = 'Appliances' AND {S.positive('price')}"""
RAW_LENGTH_HISTOGRAM_SQL = S.histogram(
    f"(SELECT * FROM {PRINTED_ROWS_SQL} WHERE category = 'Appliances')", "raw_length", 0, 5900, 100)
RAW_PRICE_HISTOGRAM_SQL = S.histogram(
    f"(SELECT * FROM {_PARSED_SQL} WHERE category = 'Appliances' AND {S.positive('price')})",
    "price", 0, 990, 10)
