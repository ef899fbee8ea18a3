"""Curation of raw product rows into priced training prompts.

A curated item keeps its title, parsed price, category and details, and gets
``prompt`` (question, scrubbed text cut to ``max_tokens`` tokens, answer) and
``token_count`` (tokens of the whole prompt).  Rows that fail the character or
token gate stay in :func:`curate_items` with ``include`` false, no prompt and
a token count of 0.  Every step is a projection: curation never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, CurationConfig
from ..functions.prices import answer_digits
from ..functions.text import compose_text, training_prompt, truncate_chars
from .filters import (computed_once, content_column, finite_price_filter, malformed_row_filter,
                      parse_prices, price_positive_filter, price_range_filter)
from .tokens import default_tokenizer

ITEM_COLUMNS = ["item_id", "title", "price", "category", "token_count", "details", "prompt"]
CURATED_COLUMNS = ITEM_COLUMNS + ["include"]
_BASE = ["item_id", "title", "price", "category", "details"]


def curate_items(rows: DataFrame, tokenizer=None, cfg: CurationConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()) -> DataFrame:
    """Curate priced, well-formed rows (``item_id, title, description, features,
    details, price DOUBLE, category``) into ``CURATED_COLUMNS``, plus the raw columns ``keep``."""
    tokenizer = tokenizer or default_tokenizer()
    base = [F.col(c) for c in [*_BASE, *keep]]
    staged = rows.select(*base, content_column(cfg).alias("_content"))
    text = F.when(F.length("_content") > cfg.min_chars,
                  compose_text(F.col("title"), truncate_chars(F.col("_content"), cfg.ceiling_chars)))
    staged = staged.select(*base, text.alias("_text"))
    staged = computed_once(staged.select(*base, tokenizer.encode_head(F.col("_text"), cfg.max_tokens)
                                         .alias("_enc")))
    include = F.coalesce(
        (F.col("_enc.n_tokens") > cfg.min_tokens) & answer_digits(F.col("price")).isNotNull(),
        F.lit(False))
    prompt = F.when(F.col("include"), training_prompt(F.col("_enc.head"), F.col("price"), cfg))
    staged = (staged.select(*base, "_enc", include.alias("include"))
                    .select(*base, "_enc", "include", prompt.alias("prompt")))
    n_head = F.least(F.col("_enc.n_tokens"), F.lit(cfg.max_tokens))
    answer = F.concat(F.lit(cfg.prefix), answer_digits(F.col("price")), F.lit(".00"))
    prompt_tokens = tokenizer.prompt_count(F.col("prompt"), F.col("_enc.head"), n_head, cfg.question, answer)
    token_count = F.when(F.col("include"), prompt_tokens).otherwise(F.lit(0))
    return staged.select("item_id", "title", "price", "category",
                         token_count.cast("int").alias("token_count"),
                         "details", "prompt", "include", *keep)


def validated_rows(raw: DataFrame, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw rows with a parsed in-range price and a well-formed shape."""
    # The shape test reads raw columns only, so it runs first and reaches the scan.
    return price_range_filter(parse_prices(malformed_row_filter(raw)), cfg)


def included(curated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return curated.where(F.col("include")).select(*ITEM_COLUMNS, *keep)


def listed_rows(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Raw rows whose category is listed (exact match); a semi join, so
    duplicated raw rows all stay."""
    return raw.join(categories.select("category"), "category", "left_semi")


def load_category(raw: DataFrame, category: str, tokenizer=None,
                  cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Included items of one category, tagged with that category."""
    rows = validated_rows(raw.where(F.col("category") == F.lit(category)), cfg)
    items = included(curate_items(rows, tokenizer, cfg))
    return items.withColumn("category", F.lit(category)).select(*ITEM_COLUMNS)


def union_categories(raw: DataFrame, categories: DataFrame, tokenizer=None,
                     cfg: CurationConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()) -> DataFrame:
    """Included items of every listed category in one pass, duplicates kept, with the raw
    columns ``keep`` besides their own."""
    rows = validated_rows(listed_rows(raw, categories), cfg)
    return included(curate_items(rows, tokenizer, cfg, keep), keep)


def curate_exploratory(raw: DataFrame, category: str, tokenizer=None,
                       cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Included items of one category under the exploratory gate: any positive
    finite price, no upper limit, and no category tag."""
    rows = raw.where(F.col("category") == F.lit(category))
    rows = finite_price_filter(price_positive_filter(parse_prices(malformed_row_filter(rows))))
    items = curate_items(rows, tokenizer, cfg).where(F.col("include"))
    return items.select("item_id", "title", "price", F.lit(None).cast("string").alias("category"),
                        "token_count", "prompt")
