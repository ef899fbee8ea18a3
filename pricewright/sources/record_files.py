"""Product records as they are delivered: JSON lines without ids, in one folder per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("description", T.ArrayType(T.StringType())),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("details", T.StringType()),
    T.StructField("price", T.StringType()),
])


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line under ``folder/category=.../`` with its category: ``record`` if it is a JSON object
    with these fields, else null, and ``line`` as it stands."""
    lines = spark.read.schema("line string, category string").text(folder)
    schema = T.StructType([*RECORD, T.StructField("broken", T.StringType())])
    parsed = F.from_json("line", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"})
    read = lines.withColumn("parsed", F.when(F.col("line").rlike(r"^\s*\{"), parsed))
    good = F.col("parsed").isNotNull() & F.col("parsed.broken").isNull()
    return read.select("category", "line", F.when(good, F.struct(*[f"parsed.{c}" for c in RECORD.names])).alias("record"))


def content_key(category: Column, record: Column) -> Column:
    """A digest of a record's category and fields; a missing field counts as null."""
    return F.sha2(F.to_json(F.struct(category.alias("category"), record.alias("record"))), 256)


def with_record_ids(rows: DataFrame) -> DataFrame:
    """Turn ``content_key`` into ``record_id``: the key and the number among identical rows.

    Identical rows are counted before the shuffle and written out again after it, so the ids depend
    on neither order nor partitioning, and other records do not change them.
    """
    others = [c for c in rows.columns if c != "content_key"]
    each = rows.groupBy(*rows.columns).agg(F.count("*").alias("n")).withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
    return each.select(F.concat_ws("-", "content_key", "k").alias("record_id"), *others)
