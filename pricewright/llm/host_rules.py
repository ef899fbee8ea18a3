"""Quality rules on documents, with a second verdict on the sources they come from.

The text rules find short and repetitive documents, and those full of symbols or repeated
lines.  A source whose documents fail them too often loses its other documents too.  Failure rates of small sources are
shrunk towards the common rate by a beta prior fitted to all sources, so a few bad
pages do not condemn a source that is hardly known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add to doc_id and source: n_words, word_chars (code points in words), n_symbols, n_lines
    (with a word), n_dup_lines (those that equal an earlier one) and n_repeat_words (words
    in 8-word windows that the text holds twice or more, first time included)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select("doc_id", "source", text.alias("text"),
                        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    counted = words.select(
        "doc_id", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"), F.coalesce(windows, F.array().cast("array<bigint>")).alias("windows"))
    # Only texts with a repeated window sort their windows; equal ones are then neighbours.
    ordered = counted.select(
        "*", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(
            F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))
    none = F.lit(None).cast("struct<h:bigint,i:int>")
    before = F.concat(F.array(none), F.slice("ordered", 1, F.size("ordered") - 1))
    after = F.concat(F.slice("ordered", 2, F.size("ordered")), F.array(none))
    shifted = ordered.select("*", before.alias("before"), after.alias("after"))
    twice = F.zip_with(
        F.zip_with("ordered", "before", lambda x, y: F.struct(x.alias("x"), (x.h == y.h).alias("same"))), "after",
        lambda p, z: F.when(F.coalesce(p.same, F.lit(False)) | F.coalesce(p.x.h == z.h, F.lit(False)), p.x.i))
    starts = shifted.select("*", F.array_sort(F.array_compact(twice)).alias("starts"))
    gaps = F.zip_with(F.slice("starts", 2, F.size("starts")), F.slice("starts", 1, F.size("starts") - 1),
                      lambda later, start: F.least(later - start, F.lit(WINDOW)))
    covered = F.aggregate(gaps, F.lit(WINDOW), lambda total, gap: total + gap)
    return starts.select("doc_id", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                         F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def judge_documents(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30,
                    max_source_failures: float = 0.5, max_symbol_percent: int = 10,
                    max_dup_line_percent: int = 30) -> DataFrame:
    """One row per document (``doc_id``, ``text``, ``source``): the measures, base_failed
    (too short, or too many repeated words), source_failure_rate (shrunk) and kept.

    A document fails if base_failed, if it has more than ``max_symbol_percent`` symbols per
    hundred words, or if more than ``max_dup_line_percent`` of its lines repeat earlier ones.
    It is kept if it passes and its source's shrunk failure rate is at most
    ``max_source_failures``.  Null texts have no words and fail.  Documents without a
    source count as one source.  Repeated rows are each judged; other columns are ignored.
    """
    measured = stored(measure_texts(docs).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
        .withColumn("failed", F.col("base_failed")
                    | (100 * F.col("n_symbols") > max_symbol_percent * F.col("n_words"))
                    | (100 * F.col("n_dup_lines") > max_dup_line_percent * F.col("n_lines"))), "text-measures")
    sources = measured.groupBy("source").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failed"))
    alpha, beta = fit_beta(sources)
    rates = sources.select(F.col("source").alias("rated"), (
        (F.col("failed") + alpha) / (F.col("n") + alpha + beta)).alias("source_failure_rate"))
    return (measured.join(rates, measured.source.eqNullSafe(rates.rated), "left")
            .withColumn("kept", ~F.col("failed") & (F.col("source_failure_rate") <= max_source_failures))
            .drop("rated", "source", "n_lines", "failed"))


def fit_beta(sources: DataFrame) -> tuple[float, float]:
    """The beta prior whose mean and variance match the sources' failure rates.

    ``sources`` has n documents and ``failed`` of them per row.  The variance between
    sources is what exceeds the binomial noise.  If nothing does, the prior is as strong
    as all documents together; it never has less weight than two documents.
    """
    total = sources.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("k")).first()
    if not total.n:
        return 1.0, 1.0
    mean = (total.failed + 1) / (total.n + 2)
    rate = F.col("failed") / F.col("n")
    row = sources.agg(F.sum(F.col("n") * (rate - mean) ** 2).alias("spread"),
                      F.sum(F.col("n") * F.col("n")).alias("squares")).first()
    noise = mean * (1 - mean)
    free = total.n - row.squares / total.n
    between = (row.spread - (total.k - 1) * noise) / free if free > 0 else 0.0
    weight = min(max(noise / between - 1, 2.0), float(total.n)) if between > 0 else float(total.n)
    return mean * weight, (1 - mean) * weight
