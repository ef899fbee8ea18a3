"""Judge urls by allow and block rules on hosts and path prefixes.

Each url is expanded into the host suffixes and path prefixes that a rule could
name.  Their digests meet the rules' digests in an equi-join on the first 32 bits;
the full digests then confirm a hit, and the longest rule that fits decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path): the host follows the first ``://`` and has A-Z lower-cased; the path
    ends before ``?`` or ``#``.  Both are empty for null and for urls without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return (F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")),
            F.coalesce(path, F.lit("")))


def _labels(host: Column) -> Column:
    return F.split(host, r"\.", -1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule (``host + path`` of the rule that
    decided, or null) and verdict (the rule's, or ``default``).

    ``rules`` has columns host, path and verdict.  A rule fits its host and all
    subdomains if the url's path starts with the rule's path.  The longest rule wins,
    then the one with the longer host, then block over allow.

    Null urls and urls without a host get the default.  Repeated pages are each judged;
    other columns are ignored.  Without rules every page gets the default.
    """
    # How many host labels and path characters rules have: few numbers, bounded by the length of a url.
    shapes = sorted(map(tuple, rules.select(F.size(_labels(F.col("host"))), F.length("path")).distinct().collect()))
    digest = F.sha2(F.col("expression"), 256)
    known = rules.select(
        F.concat("host", "path").alias("expression"), F.length("host").alias("host_length"), "verdict",
    ).select("expression", "host_length", "verdict", digest.alias("rule_digest"),
             F.substring(digest, 1, 8).alias("short")).withColumnRenamed("expression", "rule")

    host, path = split_url(F.col("url").cast("string"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = _labels(F.col("host"))
    expressions = F.array(*[
        F.when((F.size(labels) >= n) & (F.length("path") >= length),
               F.concat(F.array_join(F.slice(labels, -n, n), "."), F.substring("path", 1, length)))
        for n, length in shapes]).cast("array<string>")
    fits = (judged.select("host", "path").distinct()
            .withColumn("expression", F.explode(F.array_compact(expressions)))
            .select("host", "path", digest.alias("digest"), F.substring(digest, 1, 8).alias("short"))
            .join(known, "short").where(F.col("digest") == F.col("rule_digest"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule")).alias("best")))
    return (judged.join(fits, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
