"""Text cleaning and price parsing against direct Python versions, on many
random strings built from characters that trip up regex engines (Unicode
white space and digits, brackets, commas, phrases of the details list).
The strings are made up for the test."""

import math
import random
import sys

import pytest
from pyspark.sql import functions as F

from pricewright.config import REMOVAL_PHRASES
from pricewright.functions import text as T
from pricewright.functions.prices import parse_price

WHITESPACE = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
PIECES = (
    list("abcXYZ019.$-+") + [",", ",", " ,", ",,", " ", " ", "  "] + list(':[]"{}【】')
    + WHITESPACE
    + ["²", "٣", "５", "½", "Ⅻ", "​", "😀", "é", "́"]
    + ["AB1234", "X99-Z00", "Item", "Number of", "Product ", "By Manufacturer", "It", "em",
       '"Batteries Included?": "No"', '"Batteries Required?": "Yes"', "Price is $12.00"]
)
PRICE_PIECES = (
    list("0123456789") * 3
    + [".", ".", "e", "E", "+", "-", " ", "\t", "\x1c", "\x1f", "\xa0", "$", ",", "_", "d", "f", "x",
       "nan", "NaN", "inf", "Infinity", "iNF", "0x1p3", "٣", "５", "None", "USD"]
)


def _random_texts(rng, pieces, n, max_pieces):
    return [("".join(rng.choice(pieces) for _ in range(rng.randint(0, max_pieces))))
            for _ in range(n)] + [None, ""]


def py_normalize(s):
    if s is None:
        return None
    out, in_run = [], False
    for ch in s:
        if ch.isspace() or ch in ':[]"{}【】':
            if not in_run:
                out.append(" ")
            in_run = True
        else:
            out.append(ch)
            in_run = False
    return "".join(out).strip()


def py_repair(s):
    return None if s is None else s.replace(" ,", ",").replace(",,,", ",").replace(",,", ",")


def py_drop_codes(s):
    if s is None:
        return None
    return " ".join(w for w in s.split(" ") if not (len(w) >= 7 and any(c.isdigit() for c in w)))


def py_clean_details(s):
    if s is None:
        return ""
    for phrase in REMOVAL_PHRASES:
        s = s.replace(phrase, "")
    return s


def py_price(s):
    if s is None or any(ord(c) > 127 for c in s) or "_" in s:
        return None
    try:
        return float(s)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(20260108)
    values = _random_texts(rng, PIECES, 3000, 24)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return values, df


def _run(df, fn):
    return {r.i: r.r for r in df.select("i", fn(F.col("s")).alias("r")).collect()}


@pytest.mark.parametrize("name, spark_fn, py_fn", [
    ("normalize_separators", T.normalize_separators, py_normalize),
    ("repair_commas", lambda c: T.repair_commas(T.normalize_separators(c)),
     lambda s: py_repair(py_normalize(s))),
    ("clean_text", T.clean_text, lambda s: py_drop_codes(py_repair(py_normalize(s)))),
    ("clean_details", T.clean_details, py_clean_details),
])
def test_text_function_equals_python(texts, name, spark_fn, py_fn):
    values, df = texts
    got = _run(df, spark_fn)
    wrong = [(values[i], got[i], py_fn(values[i])) for i in got if got[i] != py_fn(values[i])]
    assert not wrong, f"{name}: {len(wrong)} differ, e.g. {wrong[:3]!r}"


def test_drop_product_codes_equals_python(texts):
    # Applied to raw strings split on single spaces, so odd spacing is kept.
    values, df = texts
    got = _run(df, T.drop_product_codes)
    wrong = [(values[i], got[i]) for i in got if got[i] != py_drop_codes(values[i])]
    assert not wrong, wrong[:3]


def test_price_parse_equals_python_float(spark):
    rng = random.Random(7)
    values = _random_texts(rng, PRICE_PIECES, 4000, 7)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = _run(df, parse_price)
    wrong = []
    for i, value in enumerate(values):
        want, have = py_price(value), got[i]
        same = (want is None and have is None) or (
            want is not None and have is not None
            and (want == have or (math.isnan(want) and math.isnan(have)))
            and math.copysign(1, want) == math.copysign(1, have))
        if not same:
            wrong.append((value, have, want))
    assert not wrong, wrong[:5]


def test_piece_tokenizer_equals_python_regex(texts):
    import re

    from pricewright.operators.tokens import PieceTokenizer

    values, df = texts
    tok = PieceTokenizer()
    rows = df.select("i", tok.encode_head(F.col("s"), 3).alias("h"), tok.tail(F.col("s"), 2).alias("t")).collect()
    rule = re.compile(tok.pattern)
    for r in rows:
        s = values[r.i]
        if s is None:
            continue
        pieces = rule.findall(s)
        assert "".join(pieces) == s
        assert (r.h.n_tokens, r.h.head) == (len(pieces), "".join(pieces[:3])), s
        assert [p.piece for p in r.t.pieces] == list(reversed(pieces[-2:])), s


def test_prompt_count_equals_counting_the_prompt(spark):
    from pricewright.config import DEFAULT_CONFIG as cfg
    from pricewright.functions.prices import answer_digits
    from pricewright.operators.tokens import PieceTokenizer

    rng = random.Random(11)
    heads = _random_texts(rng, PIECES + ["\n", "\n\n", " \n ", "abcdefghij"], 2000, 30)
    prices = [0.5, 2.5, 12.99, 999.49, 1e6, 123456789.0]
    rows = [(i, h, prices[i % len(prices)]) for i, h in enumerate(heads) if h]
    df = spark.createDataFrame(rows, "i int, head string, price double")
    tok = PieceTokenizer()
    prompt = T.training_prompt(F.col("head"), F.col("price"), cfg)
    answer = F.concat(F.lit(cfg.prefix), answer_digits(F.col("price")), F.lit(".00"))
    fast = tok.prompt_count(prompt, F.col("head"), tok.count(F.col("head")), cfg.question, answer)
    wrong = df.select("head", fast.alias("fast"), tok.count(prompt).alias("slow")) \
              .where(F.col("fast") != F.col("slow")).collect()
    assert not wrong, wrong[:3]
