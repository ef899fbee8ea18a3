"""Jobs that look into the data set: repeated products, leaks, boilerplate and model answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, CurationConfig
from ..functions.prices import round_half_even
from ..functions.text import clean_details, clean_text, test_prompt
from ..operators import catalogue, ordering, phrases, sampling, scoring
from ..session import stored
from ..sources.tables import read_raw
from . import sqlparts as S
from .items import curated_items


def current_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's latest known values, merged from its repeated listings."""
    return catalogue.merge_listings(read_raw(spark, data_dir, [
        "category", "parent_asin", "item_id", "title", "description", "features", "details", "store", "average_rating",
        "rating_number", "price", "loaded_at"]))


def split_overlap(spark: SparkSession, data_dir: str, tokenizer=None, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each test item, how often training already holds its product, text or answer."""
    text = F.sha2(test_prompt(F.col("prompt"), cfg.prefix), 256).alias("text")
    items = stored(curated_items(spark, data_dir, tokenizer, cfg, keep=("parent_asin",))
                   .select("item_id", "price", "category", "parent_asin", text), "compared-items")
    split = ordering.train_test_split(sampling.balance(items, cfg), cfg)
    return scoring.split_overlap(stored(split.withColumn("slot", round_half_even(F.col("price"))), "compared-split"))


def boilerplate_phrases(spark: SparkSession, data_dir: str, max_words: int = 5, min_share: float = 0.01, tokenizer=None,
                        cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Phrases that recur across products' details, to extend the list of phrases that curation removes."""
    words = F.filter(F.split(clean_text(clean_details(F.col("details"), cfg.removal_phrases)), " ", -1), lambda w: w != "")
    items = curated_items(spark, data_dir, tokenizer, cfg).select("price", words.alias("words"))
    return phrases.frequent_phrases(stored(items, "detail-words"), max_words, min_share)


# Reference SQL (DuckDB) for the jobs above, at their default parameters.


def _latest(name: str, known: str) -> str:
    return f"max_by({name}, (loaded_at, item_id)) FILTER (WHERE {name} IS NOT NULL AND {known}) AS {name}"


_AMOUNT = S.parse_price("price")
CURRENT_CATALOGUE_SQL = f"""SELECT category, parent_asin, max_by(item_id, (loaded_at, item_id)) AS item_id,
  {_latest('title', "title <> ''")}, {_latest('description', 'len(description) > 0')}, {_latest('features', 'len(features) > 0')},
  {_latest('details', "details <> ''")}, {_latest('store', "store <> ''")}, {_latest('average_rating', 'NOT isnan(average_rating)')},
  {_latest('rating_number', 'TRUE')}, {_latest('price', f"{S.positive(_AMOUNT)} AND NOT isinf({_AMOUNT})")},
  min(loaded_at) AS first_seen, max(loaded_at) AS last_seen, count(*) AS listings
FROM product_meta GROUP BY category, parent_asin"""

BOILERPLATE_PHRASES_SQL = f"""WITH {S.items_ctes()}, worded AS (
  SELECT item_id, CAST(price AS DECIMAL(28, 10)) AS price, list_filter(string_split({S.clean(S.clean_details('details'))}, ' '), lambda w: w <> '') AS words FROM items
), held AS (
  SELECT DISTINCT item_id, price, CAST(n AS INTEGER) AS n_words, array_to_string(words[s:s + n - 1], ' ') AS phrase
  FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS s FROM worded, range(1, 6) r(n) WHERE len(words) >= n)
), common AS (
  SELECT phrase, n_words, count(*) AS n_items, sum(price) AS prices FROM held GROUP BY 1, 2
  HAVING count(*) >= 0.01 * (SELECT count(*) FROM items)
), longer AS (
  SELECT array_to_string(w[:len(w) - 1], ' ') AS phrase, n_items FROM (SELECT string_split(phrase, ' ') AS w, n_items FROM common WHERE n_words > 1)
  UNION ALL SELECT array_to_string(w[2:], ' '), n_items FROM (SELECT string_split(phrase, ' ') AS w, n_items FROM common WHERE n_words > 1)
)
SELECT phrase, n_words, n_items, n_items / (SELECT count(*) FROM items) AS share, CAST(prices AS DOUBLE) / n_items AS price_with,
       CAST((SELECT sum(price) FROM worded) - prices AS DOUBLE) / nullif((SELECT count(*) FROM items) - n_items, 0) AS price_without
FROM common c WHERE NOT EXISTS (SELECT 1 FROM longer l WHERE l.phrase = c.phrase AND l.n_items = c.n_items)"""
