"""DuckDB SQL fragments that state what the jobs compute, for reference queries.

The reference queries read the tables as views named ``product_meta``,
``load_manifest`` and ``category_sources`` and use the piece tokenizer, so
they can be compared with the Spark jobs row for row.  Each builder returns
SQL text; ``cfg`` supplies the same limits the jobs use.
"""

from __future__ import annotations

from ..config import DEFAULT_CONFIG, CurationConfig
from ..functions.charclass import digit_class, separator_run
from ..functions.prices import NUMERIC_PRICE, PAD, SPECIAL_PRICE
from ..operators.tokens import PieceTokenizer

NL = "chr(10)"


def lit(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def parse_price(col: str = "price") -> str:
    p = f"regexp_replace({col}, {lit('^' + PAD + '+|' + PAD + '+$')}, '', 'g')"
    numeric = lit(NUMERIC_PRICE)
    special = lit(SPECIAL_PRICE)
    return (f"(CASE WHEN regexp_full_match({p}, {numeric}) THEN CAST({p} AS DOUBLE) "
            f"WHEN regexp_full_match(lower({p}), {special}) THEN "
            f"(CASE WHEN lower({p}) LIKE '%nan' THEN CAST('nan' AS DOUBLE) "
            f"WHEN {p} LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END) END)")


def in_range(col: str = "price", cfg: CurationConfig = DEFAULT_CONFIG) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}) AND {col} >= {cfg.min_price!r} AND {col} <= {cfg.max_price!r})"


def positive(col: str = "price") -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}) AND {col} > 0)"


def _no_null(arr: str) -> str:
    return f"NOT coalesce(list_contains(list_transform({arr}, lambda x: x IS NULL), true), false)"


def well_formed() -> str:
    return f"(title IS NOT NULL AND {_no_null('description')} AND {_no_null('features')})"


def clean_details(col: str, cfg: CurationConfig = DEFAULT_CONFIG) -> str:
    out = f"coalesce({col}, '')"
    for phrase in cfg.removal_phrases:
        out = f"replace({out}, {lit(phrase)}, '')"
    return out


def normalize(col: str) -> str:
    return f"trim(regexp_replace({col}, {lit(separator_run())}, ' ', 'g'), ' ')"


def repair(col: str) -> str:
    return f"replace(replace(replace({col}, ' ,', ','), ',,,', ','), ',,', ',')"


def drop_codes(col: str) -> str:
    return (f"array_to_string(list_filter(string_split({col}, ' '), "
            f"lambda w: length(w) < 7 OR NOT regexp_matches(w, {lit(digit_class())})), ' ')")


def clean(col: str) -> str:
    return drop_codes(repair(normalize(col)))


def content(cfg: CurationConfig = DEFAULT_CONFIG) -> str:
    return (f"concat_ws({NL}, "
            f"CASE WHEN len(description) > 0 THEN array_to_string(description, {NL}) END, "
            f"CASE WHEN len(features) > 0 THEN array_to_string(features, {NL}) END, "
            f"CASE WHEN details IS NOT NULL AND details <> '' THEN {clean_details('details', cfg)} END)")


def compose(title: str, content_col: str, cfg: CurationConfig = DEFAULT_CONFIG) -> str:
    return f"({clean(title)} || {NL} || {clean(f'substring({content_col}, 1, {cfg.ceiling_chars})')})"


def tokens(col: str) -> str:
    return f"regexp_extract_all({col}, {lit(PieceTokenizer.pattern.replace(chr(10), chr(92) + 'n'))})"


def answer(price: str) -> str:
    return f"CAST(CAST(round_even({price}, 0) AS HUGEINT) AS VARCHAR)"


def prompt(text: str, price: str, cfg: CurationConfig = DEFAULT_CONFIG) -> str:
    return (f"({lit(cfg.question)} || {NL} || {NL} || {text} || {NL} || {NL} || "
            f"{lit(cfg.prefix)} || {answer(price)} || '.00')")


def masked(col: str, cfg: CurationConfig = DEFAULT_CONFIG) -> str:
    return f"(split_part({col}, {lit(cfg.prefix)}, 1) || {lit(cfg.prefix)})"


def two_decimals(col: str) -> str:
    return f"format('{{:.2f}}', CAST({col} AS DOUBLE))"


def rounded(col: str) -> str:
    return f"CAST(round_even({col}, 0) AS INTEGER)"


def curated_ctes(cfg: CurationConfig = DEFAULT_CONFIG, where: str = "TRUE", gate: str | None = None,
                 name: str = "curated") -> str:
    """CTEs ending in ``<name>``: curated rows (all of them, ``include`` flagged)."""
    gate = gate or in_range("price", cfg)
    return f"""
{name}_p AS (
  SELECT item_id, title, description, features, details, category, {parse_price('price')} AS price
  FROM product_meta WHERE {where}
), {name}_v AS (
  SELECT * FROM {name}_p WHERE {gate} AND {well_formed()}
), {name}_c AS (
  SELECT *, {content(cfg)} AS content FROM {name}_v
), {name}_t AS (
  SELECT *, CASE WHEN length(content) > {cfg.min_chars} THEN {compose('title', 'content', cfg)} END AS text
  FROM {name}_c
), {name}_k AS (
  SELECT *, {tokens('text')} AS tok FROM {name}_t
), {name}_q AS (
  SELECT item_id, title, price, category, details,
         coalesce(len(tok) > {cfg.min_tokens}, false) AS include,
         CASE WHEN len(tok) > {cfg.min_tokens}
              THEN {prompt(f"array_to_string(tok[1:{cfg.max_tokens}], '')", 'price', cfg)} END AS prompt
  FROM {name}_k
), {name} AS (
  SELECT item_id, title, price, category,
         CAST(coalesce(len({tokens('prompt')}), 0) AS INTEGER) AS token_count,
         details, prompt, include
  FROM {name}_q
)"""


LISTED = "category IN (SELECT category FROM category_sources)"


def items_ctes(cfg: CurationConfig = DEFAULT_CONFIG) -> str:
    """CTEs ending in ``items``: included items of every listed category."""
    return curated_ctes(cfg, LISTED, name="cur") + """, items AS (
  SELECT item_id, title, price, category, token_count, details, prompt FROM cur WHERE include
)"""


def u_draw(seed: int, purpose: str, key: str = "item_id") -> str:
    h = f"md5({lit(f'{seed}:{purpose}:')} || CAST({key} AS VARCHAR))"
    return f"((CAST(('0x' || substr({h}, 1, 13)) AS BIGINT) + 0.5) / 4503599627370496.0)"


def weight(cfg: CurationConfig = DEFAULT_CONFIG) -> str:
    return (f"(CASE WHEN category = {lit(cfg.heavy_category)} THEN {float(cfg.heavy_weight)!r} "
            f"ELSE {float(cfg.other_weight)!r} END)")


def balanced_ctes(cfg: CurationConfig = DEFAULT_CONFIG) -> str:
    """CTEs ending in ``balanced`` (item columns plus slot) and ``split_items``."""
    return items_ctes(cfg) + f""", slotted AS (
  SELECT *, {rounded('price')} AS slot FROM items
), ranged AS (
  SELECT *, count(*) OVER (PARTITION BY slot) AS n_slot,
         -ln({u_draw(cfg.seed, 'balance')}) / {weight(cfg)} AS sample_key
  FROM slotted WHERE slot BETWEEN {cfg.slot_min} AND {cfg.slot_max}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY slot ORDER BY sample_key, item_id) AS rk FROM ranged
), balanced AS (
  SELECT item_id, title, price, category, token_count, details, prompt, slot FROM ranked
  WHERE slot >= {cfg.slot_threshold} OR n_slot <= {cfg.max_per_slot} OR rk <= {cfg.max_per_slot}
), shuffled AS (
  SELECT *, row_number() OVER (ORDER BY {u_draw(cfg.seed, 'shuffle')}, item_id) - 1 AS position
  FROM balanced
), split_items AS (
  SELECT *, CASE WHEN position < {cfg.train_size} THEN 'train' ELSE 'test' END AS split,
         {masked('prompt', cfg)} AS masked
  FROM shuffled WHERE position < {cfg.train_size + cfg.test_size}
)"""


def bin_of(col: str, lo: float, hi: float, step: float) -> str:
    n = int(round((hi - lo) / step))
    raw = f"floor(({col} - {lo!r}) / {step!r})"
    fixed = (f"(CASE WHEN {col} < {lo!r} + {raw} * {step!r} THEN {raw} - 1 "
             f"WHEN {col} >= {lo!r} + ({raw} + 1) * {step!r} THEN {raw} + 1 ELSE {raw} END)")
    return (f"(CASE WHEN {col} IS NOT NULL AND NOT isnan(CAST({col} AS DOUBLE)) AND {col} >= {lo!r} "
            f"AND {col} <= {hi!r} THEN CAST(least({fixed}, {n - 1}) AS INTEGER) END)")


def histogram(source: str, col: str, lo: float, hi: float, step: float,
              extras: dict[str, str] | None = None) -> str:
    """Bins with counts from ``source`` (a table expression), plus extra
    aggregates over all of its rows repeated on each bin."""
    n = int(round((hi - lo) / step))
    extra_select = "".join(f", (SELECT {agg} FROM {source}) AS {name}"
                           for name, agg in (extras or {}).items())
    return f"""
SELECT CAST(b.i AS INTEGER) AS bin, {float(lo)!r} + b.i * {float(step)!r} AS bin_lo,
       {float(lo)!r} + (b.i + 1) * {float(step)!r} AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n{extra_select}
FROM range({n}) b(i)
LEFT JOIN (SELECT {bin_of(col, lo, hi, step)} AS bin, count(*) AS n FROM {source} GROUP BY 1) c
  ON c.bin = b.i"""
