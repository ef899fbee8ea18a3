"""Readers for the catalogue tables, with fixed schemas.

A data folder holds ``product_meta``, ``load_manifest`` and
``category_sources``, each as Parquet (a file or a folder of files) named
``<table>.parquet``.  Columns are selected and cast explicitly, so a file that
lacks a required column fails at once instead of yielding silent nulls, and
only the selected columns are read from Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_COLUMNS = {
    "item_id": T.LongType(),
    "category": T.StringType(),
    "title": T.StringType(),
    "description": T.ArrayType(T.StringType()),
    "features": T.ArrayType(T.StringType()),
    "details": T.StringType(),
    "price": T.StringType(),
    "file_id": T.LongType(),
    "loaded_at": T.TimestampType(),
    "parent_asin": T.StringType(),
    "store": T.StringType(),
    "average_rating": T.DoubleType(),
    "rating_number": T.LongType(),
}
# What curation reads.
ITEM_SOURCE = ("item_id", "title", "description", "features", "details", "price", "category")
RAW_SCHEMA = T.StructType([T.StructField(k, v) for k, v in RAW_COLUMNS.items()])

MANIFEST_COLUMNS = {
    "delivery_id": T.LongType(),
    "file_id": T.LongType(),
    "category": T.StringType(),
    "file_name": T.StringType(),
    "delivered_at": T.TimestampType(),
    "status": T.StringType(),
}

CATEGORY_COLUMNS = {
    "category": T.StringType(),
    "config_name": T.StringType(),
    "sample_weight": T.DoubleType(),
    "list_order": T.IntegerType(),
    "added_at": T.TimestampType(),
}


class SchemaError(ValueError):
    """A source table lacks a column the job needs."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _read(df: DataFrame, name: str, columns: dict, wanted) -> DataFrame:
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise SchemaError(f"{name} lacks column(s) {', '.join(missing)}")
    return df.select(*[F.col(c).cast(columns[c]).alias(c) for c in wanted])


def with_item_ids(records: DataFrame) -> DataFrame:
    """Give records without ids a stable ``item_id``: a hash of their fields and, among
    identical records, the occurrence.

    The ids depend on neither order nor partitioning.  Identical records are counted
    before the shuffle and written out again after it.
    """
    counted = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_n"))
    each = counted.withColumn("_k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
    fields = F.to_json(F.struct(*sorted(records.columns)))
    return each.select(F.xxhash64(fields, "_k").alias("item_id"), *records.columns)


def import_json_lines(spark: SparkSession, source: str, data_dir: str) -> None:
    """Write raw records from JSON lines (a file, a folder or a pattern) as the
    ``product_meta`` table of a data folder, with ids if they have none.

    ``details`` may be a string or an object, whose JSON text is kept.  Fails if the
    table exists.
    """
    records = spark.read.schema(RAW_SCHEMA).json(source)
    ids = records.where("item_id is not null")
    new = with_item_ids(records.where("item_id is null").drop("item_id"))
    ids.unionByName(new).write.parquet(table_path(data_dir, "product_meta"))


def read_raw(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Raw product rows with the fixed raw schema (a subset of columns if given).

    A table without ``item_id`` gets ids from ``with_item_ids``, at the price of a
    shuffle in every job; ``import_json_lines`` stores them once."""
    wanted = list(columns or ITEM_SOURCE)
    table = spark.read.parquet(table_path(data_dir, "product_meta"))
    if "item_id" in wanted and "item_id" not in table.columns:
        table = with_item_ids(table.select(*[c for c in RAW_COLUMNS if c in table.columns]))
    return _read(table, "product_meta", RAW_COLUMNS, wanted)


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark.read.parquet(table_path(data_dir, "load_manifest")), "load_manifest", MANIFEST_COLUMNS, list(MANIFEST_COLUMNS))


def read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark.read.parquet(table_path(data_dir, "category_sources")), "category_sources", CATEGORY_COLUMNS, list(CATEGORY_COLUMNS))
