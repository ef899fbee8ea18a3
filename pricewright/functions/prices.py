"""Column functions for raw price text and whole-dollar rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space that a float literal may be padded with: space, tab, LF,
# VT, FF and CR.  U+001C-U+001F are white space to str.isspace but are not
# stripped by float(), so they make a price unparsable.
PAD = "[\\t\\n\\x0B\\f\\r ]"
_TRIM = f"^{PAD}+|{PAD}+\\z"
# Decimal float literal with ASCII digits only: '12', '12.', '.5', '-1e2'.
NUMERIC_PRICE = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
SPECIAL_PRICE = "[+-]?(nan|inf|infinity)"


def parse_price(raw: Column) -> Column:
    """The nearest double of a Python-style float literal, or null.

    Accepts an optional sign, ASCII digits with an optional point and exponent,
    or nan/inf/infinity in any case. Spark's own cast also reads '12d', '0x1p3'
    and similar, so the text is checked against the literal grammar first.
    """
    s = F.regexp_replace(raw, _TRIM, "")
    low = F.lower(s)
    # \z is the very end; $ would also match before a final line separator.
    numeric = s.rlike(f"^{NUMERIC_PRICE}\\z")
    special = low.rlike(f"^{SPECIAL_PRICE}\\z")
    return (
        F.when(numeric, s.try_cast("double"))
        .when(special & low.contains("nan"), F.lit(float("nan")))
        .when(special & low.startswith("-"), F.lit(float("-inf")))
        .when(special, F.lit(float("inf")))
    )


def in_price_range(price: Column, lo: float, hi: float) -> Column:
    """``lo <= price <= hi``; NaN and infinities fail."""
    return price.isNotNull() & ~F.isnan(price) & (price >= F.lit(lo)) & (price <= F.lit(hi))


def is_positive_price(price: Column) -> Column:
    """``price > 0``; Spark orders NaN above every number, so NaN is excluded explicitly."""
    return price.isNotNull() & ~F.isnan(price) & (price > F.lit(0.0))


def round_half_even(price: Column) -> Column:
    """Whole dollars, exact halves to the even integer (0.5 -> 0, 2.5 -> 2)."""
    return F.bround(price, 0).cast("int")


def answer_digits(price: Column) -> Column:
    """Rounded price as plain decimal digits, for the answer of a prompt.

    Halves go to the even dollar.  Every finite price prints in full, however
    large; NaN and infinities give null.
    """
    finite = ~F.isnan(price) & (F.abs(price) < F.lit(float("inf")))
    return F.when(finite, F.call_function("format_number", price, F.lit("0")))
