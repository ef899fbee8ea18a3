"""Row gates of the curation: price validation, shape checks and length gates.

Every gate is a narrow transformation (no shuffle) built from built-in
expressions, so Catalyst can combine them and push the simple ones into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, CurationConfig
from ..functions.prices import in_price_range, is_positive_price, parse_price
from ..functions.text import combine_fields, compose_text, truncate_chars


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, re-emitted by a generator.

    A later filter on a column computed here would otherwise be pushed below
    the projection by substituting the column's expression, once for every
    reference to it (a range test names the price four times), and filters,
    unlike projections, do not share common subexpressions.  Filters cannot
    move below a generator's output, so they stay above it and read the value.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def parse_prices(raw: DataFrame, source: str = "price", target: str = "price") -> DataFrame:
    """Rows whose price text parses as a float literal, with the price as a double.

    Filters on the raw columns should come first: those after this step are
    not pushed into the scan (see :func:`computed_once`).
    """
    parsed = computed_once(raw.withColumn(target, parse_price(F.col(source))))
    return parsed.where(F.col(target).isNotNull())


def price_range_filter(df: DataFrame, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep ``min_price <= price <= max_price``."""
    return df.where(in_price_range(F.col("price"), cfg.min_price, cfg.max_price))


def price_positive_filter(df: DataFrame) -> DataFrame:
    """Keep ``price > 0`` with no upper limit; NaN fails, +Infinity passes."""
    return df.where(is_positive_price(F.col("price")))


def finite_price_filter(df: DataFrame) -> DataFrame:
    return df.where(~F.col("price").isin(float("inf"), float("-inf")))


def has_null_element(arr: Column) -> Column:
    return F.coalesce(F.exists(arr, lambda x: x.isNull()), F.lit(False))


def well_formed(title: Column, description: Column, features: Column) -> Column:
    """A title is present and neither list holds a null element."""
    return title.isNotNull() & ~has_null_element(description) & ~has_null_element(features)


def malformed_row_filter(df: DataFrame) -> DataFrame:
    """Drop rows with no title or with a null inside description or features."""
    return df.where(well_formed(F.col("title"), F.col("description"), F.col("features")))


def content_column(cfg: CurationConfig = DEFAULT_CONFIG) -> Column:
    return combine_fields(F.col("description"), F.col("features"), F.col("details"),
                          cfg.removal_phrases)


def min_chars_filter(df: DataFrame, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep rows whose combined content is longer than ``min_chars``; adds
    ``content`` and ``content_length``."""
    return (computed_once(df.withColumn("content", content_column(cfg)))
              .withColumn("content_length", F.length("content"))
              .where(F.col("content_length") > cfg.min_chars))


def with_text(df: DataFrame, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``text``: scrubbed title, newline, scrubbed truncated content."""
    return df.withColumn("text", compose_text(F.col("title"),
                                              truncate_chars(F.col("content"), cfg.ceiling_chars)))


def min_tokens_filter(df: DataFrame, tokenizer, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep rows whose text has more than ``min_tokens`` tokens; adds ``n_tokens``."""
    return (computed_once(df.withColumn("n_tokens", tokenizer.count(F.col("text"))))
              .where(F.col("n_tokens") > cfg.min_tokens))
