"""Column functions that clean and assemble product text.

Each function maps Columns to a Column built only from Spark built-ins, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, REMOVAL_PHRASES, CurationConfig
from .charclass import SEPARATOR_MARKS, digit_chars, whitespace_chars
from .prices import answer_digits

CODE_MIN_LENGTH = 7


def clean_details(details: Column, phrases=REMOVAL_PHRASES) -> Column:
    """Delete each phrase literally, one after another; null gives ''."""
    out = F.coalesce(details, F.lit(""))
    for phrase in phrases:
        out = F.replace(out, F.lit(phrase), F.lit(""))
    return out


def normalize_separators(text: Column) -> Column:
    """Turn every run of whitespace or ``: [ ] " { } 【 】`` into one space, then trim.

    Each such character is first mapped to a space with ``translate`` (a hash
    lookup per character, far cheaper than a regex class of many ranges); a
    run of them is then a run of spaces.  Only plain spaces can then sit at
    the ends, so trimming spaces equals stripping Unicode whitespace.
    """
    marks = whitespace_chars() + SEPARATOR_MARKS
    spaced = F.translate(text, marks, " " * len(marks))
    return F.trim(F.regexp_replace(spaced, " +", " "))


def repair_commas(text: Column) -> Column:
    """One pass each, in order: ' ,' to ',', ',,,' to ',', ',,' to ','."""
    out = F.replace(text, F.lit(" ,"), F.lit(","))
    out = F.replace(out, F.lit(",,,"), F.lit(","))
    return F.replace(out, F.lit(",,"), F.lit(","))


def has_digit(word: Column) -> Column:
    """True when the word holds a character for which ``str.isdigit`` is true.

    The only such ASCII characters are 0-9, which a one-byte regex class finds
    quickly; only words with non-ASCII characters pay for the full test
    (deleting every digit character and comparing lengths).
    """
    digits = digit_chars()
    full = F.length(F.translate(word, digits, "")) < F.length(word)
    return word.rlike("[0-9]") | (word.rlike("[^\\x00-\\x7F]") & full)


def drop_product_codes(text: Column) -> Column:
    """Drop space-separated words of 7+ characters that hold a digit."""
    words = F.split(text, " ", -1)
    kept = F.filter(words, lambda w: (F.length(w) < CODE_MIN_LENGTH) | ~has_digit(w))
    return F.when(text.isNotNull(), F.array_join(kept, " "))


def clean_text(text: Column) -> Column:
    """Scrub a text: normalize separators, repair commas, drop product codes."""
    return drop_product_codes(repair_commas(normalize_separators(text)))


def combine_fields(description: Column, features: Column, details: Column,
                   phrases=REMOVAL_PHRASES) -> Column:
    """Description lines, feature lines and cleaned details joined by newlines.

    A part is skipped when its input is null or empty; emptiness is tested
    before joining or cleaning, so ``['']`` still adds a part.
    """
    parts = [
        F.when(F.size(description) > 0, F.array_join(description, "\n")),
        F.when(F.size(features) > 0, F.array_join(features, "\n")),
        F.when(details.isNotNull() & (details != ""), clean_details(details, phrases)),
    ]
    return F.concat_ws("\n", *parts)


def truncate_chars(content: Column, ceiling: int = DEFAULT_CONFIG.ceiling_chars) -> Column:
    """The first ``ceiling`` code points of the content."""
    return F.substring(content, 1, ceiling)


def compose_text(title: Column, truncated_content: Column) -> Column:
    """Scrubbed title, a newline, scrubbed (already truncated) content."""
    return F.concat(clean_text(title), F.lit("\n"), clean_text(truncated_content))


def training_prompt(text: Column, price: Column, cfg: CurationConfig = DEFAULT_CONFIG) -> Column:
    """Question, blank line, text, blank line, prefix, whole-dollar price, '.00'."""
    return F.concat(
        F.lit(cfg.question + "\n\n"),
        text,
        F.lit("\n\n" + cfg.prefix),
        answer_digits(price),
        F.lit(".00"),
    )


def test_prompt(prompt: Column, prefix: str = DEFAULT_CONFIG.prefix) -> Column:
    """The prompt cut right after the first occurrence of the answer prefix."""
    return F.concat(F.substring_index(prompt, prefix, 1), F.lit(prefix))


def item_label(title: Column, price: Column) -> Column:
    """``<Item: {title} = ${price:.2f}>`` with half-even rounding of the exact double."""
    return F.concat(F.lit("<Item: "), title, F.lit(" = $"), two_decimals(price), F.lit(">"))


def two_decimals(x: Column) -> Column:
    """Fixed two decimals, no grouping; rounds the exact binary value half to even."""
    return F.call_function("format_number", x, F.lit("0.00"))


def one_decimal(x: Column) -> Column:
    return F.call_function("format_number", x, F.lit("0.0"))


def thousands(n: Column) -> Column:
    """Integer with comma thousands separators: 1234 gives '1,234'."""
    return F.format_number(n, 0)


def _count_of(s: Column, needle: str) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(needle), F.lit("")))


def _printed_element_length(e: Column) -> Column:
    """Length of ``repr(e)`` for a string list element (other characters count 1)."""
    has_single = F.instr(e, "'") > 0
    has_double = F.instr(e, '"') > 0
    quote_cost = F.when(has_single & ~has_double, _count_of(e, '"')).otherwise(_count_of(e, "'"))
    escapes = (_count_of(e, "\\") + _count_of(e, "\t") + _count_of(e, "\r")
               + _count_of(e, "\n") + quote_cost)
    return F.when(e.isNull(), F.lit(4)).otherwise(F.length(e) + 2 + escapes).cast("long")


def _printed_list_length(arr: Column) -> Column:
    summed = F.aggregate(arr, F.lit(0).cast("long"), lambda acc, e: acc + _printed_element_length(e))
    n = F.size(arr)
    separators = F.greatest(n - 1, F.lit(0)) * 2
    return F.when(arr.isNull(), F.lit(4).cast("long")).otherwise(summed + separators + 2)


def raw_content_length(title: Column, description: Column, features: Column,
                       details: Column) -> Column:
    """Length of ``str(title) + str(description) + str(features) + str(details)``."""
    def scalar(s: Column) -> Column:
        return F.coalesce(F.length(s).cast("long"), F.lit(4).cast("long"))
    return (scalar(title) + _printed_list_length(description)
            + _printed_list_length(features) + scalar(details))
