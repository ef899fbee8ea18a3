"""Table sinks: the split item table and the (text, price) export.

Both are written as Parquet partitioned by ``split`` and replace the target,
so writing twice leaves one copy and a rerun after a stop overwrites any
partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, CurationConfig
from ..functions.text import test_prompt


def write_items(items: DataFrame, path: str) -> None:
    """Write split items with all their fields, one folder per split."""
    items.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("split").parquet(path)


def export_frame(split_items: DataFrame, cfg: CurationConfig = DEFAULT_CONFIG,
                 keep_position: bool = False) -> DataFrame:
    """``item_id, split, text, price``: the prompt for train, the masked prompt for test."""
    text = F.when(F.col("split") == "train", F.col("prompt")) \
            .otherwise(test_prompt(F.col("prompt"), cfg.prefix))
    cols = ["item_id", "split"] + (["position"] if keep_position else [])
    return split_items.select(*cols, text.alias("text"), "price")


def export_text_price(split_items: DataFrame, path: str, cfg: CurationConfig = DEFAULT_CONFIG,
                      keep_position: bool = False) -> None:
    """Write the (text, price) export, one folder per split, replacing the target."""
    (export_frame(split_items, cfg, keep_position).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("split").parquet(path))
