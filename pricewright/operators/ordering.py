"""Repeatable shuffling, exact train/test cuts and positional lookups.

The shuffled order of items is the ascending order of ``(u, item_id)`` where
``u`` is hashed from the seed and the item's key.  Positions are computed
without ranking everything in one task and without collecting anything:

1. every item gets a bucket from the logarithm of its draw,
   ``floor(-log2(u) * LOG_STEPS)``, so smaller draws fall in higher buckets;
2. the bucket sizes (a narrow aggregate of at most ``MAX_BUCKETS`` rows) give
   each bucket's offset, the number of items in higher buckets;
3. items are ranked inside their bucket and shifted by the broadcast offset.

Because the buckets are logarithmic, a bucket holds about ``ln 2 /
LOG_STEPS`` (one in ~5,900) of the items whose draw is at most twice its own.
The first ``k`` positions are therefore spread over thousands of small buckets
however large the table is, and a cut at ``k`` keeps only the buckets whose
offset is below ``k``: two passes over the items, exact for any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, CurationConfig
from ..functions.draws import uniform
from ..functions.text import test_prompt

SHUFFLE_PURPOSE = "shuffle"

# Buckets per halving of the draw.  Draws lie in [2^-53, 1), so there are at
# most 53 * LOG_STEPS + 1 buckets.
LOG_STEPS = 4096
MAX_BUCKETS = 53 * LOG_STEPS + 1


def draw_bucket(u: Column) -> Column:
    """Bucket of a draw in (0, 1); it never increases as the draw grows."""
    return F.floor(-F.log2(u) * F.lit(float(LOG_STEPS))).cast("int")


def assign_positions(df: DataFrame, u_col: str, id_col: str, keep: int | None = None) -> DataFrame:
    """Add ``position``, the zero-based rank of ``(u, id)``.

    With ``keep``, only rows of buckets that start before position ``keep``
    are ranked and returned (every row with a position below ``keep`` is among
    them).
    """
    bucketed = df.withColumn("_bucket", draw_bucket(F.col(u_col)))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # sizes has at most MAX_BUCKETS narrow rows, so one ordered window over it is cheap.
    higher = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(higher), F.lit(0)).alias("_offset"))
    if keep is not None:
        offsets = offsets.where(F.col("_offset") < F.lit(keep))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(u_col, id_col)) - 1
    # offsets has at most MAX_BUCKETS rows of two numbers.
    return (bucketed.join(F.broadcast(offsets), "_bucket")
                    .withColumn("position", (F.col("_offset") + within).cast("long"))
                    .drop("_bucket", "_offset"))


def _with_shuffle_draw(items: DataFrame, cfg: CurationConfig) -> DataFrame:
    return items.withColumn("_u", uniform(cfg.seed, SHUFFLE_PURPOSE, F.col("item_id")))


def seeded_shuffle(items: DataFrame, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every item with its zero-based ``position`` in the seeded random order."""
    return assign_positions(_with_shuffle_draw(items, cfg), "_u", "item_id").drop("_u")


def train_test_split(items: DataFrame, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The first ``train_size`` shuffled items as 'train', the next ``test_size``
    as 'test'; the rest are dropped. Adds ``split`` and ``position``.

    Only the buckets that hold the first ``train_size + test_size`` positions
    are ranked, so the work of the cut does not grow with the rest of the table.
    """
    keep = cfg.train_size + cfg.test_size
    ranked = assign_positions(_with_shuffle_draw(items, cfg), "_u", "item_id", keep)
    split = (F.when(F.col("position") < cfg.train_size, F.lit("train"))
              .when(F.col("position") < keep, F.lit("test")))
    return (ranked.withColumn("split", split)
                  .where(F.col("split").isNotNull())
                  .drop("_u"))


def head_sample(split_items: DataFrame, cfg: CurationConfig = DEFAULT_CONFIG, n: int = 250) -> DataFrame:
    """The ``n`` test items with the smallest positions.

    Test positions are contiguous from ``train_size``, so this is a filter, not a sort.
    """
    return split_items.where((F.col("split") == "test")
                             & (F.col("position") < cfg.train_size + n))


def item_at_position(split_items: DataFrame, k: int, cfg: CurationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The train item at position ``k``, else the one at position 0; with its masked prompt."""
    picked = (split_items.where((F.col("split") == "train") & F.col("position").isin(k, 0))
                         .orderBy(F.col("position").desc()).limit(1))
    return picked.withColumn("masked", test_prompt(F.col("prompt"), cfg.prefix))


def nth_by_key(df: DataFrame, key: str, k: int) -> DataFrame:
    """The row at zero-based index ``k`` in ascending ``key`` order (none if fewer rows).

    A top-(k+1) that Spark takes per partition before merging, so at most
    ``k + 1`` rows meet in the final ranking.
    """
    head = df.orderBy(F.col(key).asc()).limit(k + 1)
    order = Window.orderBy(F.col(key).asc())
    return (head.withColumn("_rank", F.row_number().over(order))
                .where(F.col("_rank") == k + 1)
                .drop("_rank"))
