"""Totals over every subtree of a forest of any shape, by parallel tree contraction.

Each round rakes all leaves into their parents and compresses chains of nodes with a single
child: nodes whose depth has the round's bit set, and whose child's has not, are taken out, and
the child is hung on the grandparent.  A chain thus halves each round, so the rounds grow with
the logarithm of the depth.  Afterwards the rounds are undone in reverse order: a node taken out
has the total of its child plus what it held itself.  All joins are on unique keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import stored


def total_subtrees(tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, ``values``): the sum of each value column over the node's subtree, itself included.

    ``tree`` holds node (unique), parent (null for a root), depth (int, larger than the parent's),
    leaf (whether it has no children) and the columns ``values`` (long, not null).
    """
    bits = int(tree.agg(F.max("depth")).first()[0] or 0).bit_length() or 1
    extras = [f"extra_{v}" for v in values]
    # What a node adds to its parent's total beyond its own total: the nodes taken out between them.
    alive = tree.select("node", "parent", "depth", "leaf", *values,
                        *[F.lit(0).cast("long").alias(e) for e in extras])
    known = [tree.where("leaf").select("node", *values)]
    # The state after each round, and whether the round took nodes out.
    rounds, shortened, more = [], [], not tree.where("not leaf").isEmpty()
    while more:
        children = alive.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(~F.col("leaf")).alias("children"),
            F.max(F.when(~F.col("leaf"), F.struct("node", "depth", *extras))).alias("child"),
            *[F.sum(F.when(F.col("leaf"), F.col(v) + F.col(e)).otherwise(0)).alias(f"raked_{v}") for v, e in zip(values, extras)])
        bit = len(rounds) % bits
        out = ((F.col("children") == 1) & F.col("parent").isNotNull() & (F.getbit("depth", F.lit(bit)) == 1)
               & (F.getbit("child.depth", F.lit(bit)) == 0))
        raked = alive.where("not leaf").join(children, "node", "left").select(
            "node", "parent", "depth", F.coalesce("children", F.lit(0)).alias("children"), "child",
            F.coalesce(out, F.lit(False)).alias("out"),
            *[(F.col(v) + F.coalesce(f"raked_{v}", F.lit(0))).alias(v) for v in values], *extras)
        seen = Observation()
        rounds.append(stored(raked.observe(seen, F.count_if(F.col("children") > 0).alias("inner"), F.count_if("out").alias("out")),
                             "contracted-tree"))
        more = seen.get["inner"] > 0
        shortened.append(seen.get["out"] > 0)
        moved = rounds[-1].where("out").select(
            F.col("child.node").alias("node"), F.col("parent").alias("new_parent"),
            *[(F.col(v) + F.col(e)).alias(f"add_{v}") for v, e in zip(values, extras)])
        alive = rounds[-1].where("not out").join(moved, "node", "left").select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "depth", (F.col("children") == 0).alias("leaf"), *values,
            *[(F.col(e) + F.coalesce(f"add_{v}", F.lit(0))).alias(e) for v, e in zip(values, extras)])

    for state, taken in zip(reversed(rounds), reversed(shortened)):
        known.append(state.where("children = 0").select("node", *values))
        if not taken:
            continue
        below = reduce(DataFrame.unionByName, known).select(F.col("node").alias("via"), *[F.col(v).alias(f"below_{v}") for v in values])
        held = state.where("out").select("node", F.col("child.node").alias("via"),
                                         *[(F.col(v) + F.col(f"child.{e}")).alias(v) for v, e in zip(values, extras)])
        known.append(stored(held.join(below, "via").select("node", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values]),
                            "subtree-totals"))
    return reduce(DataFrame.unionByName, known)
