"""The tree of all conversation openings: how many conversations share each run of first turns.

It shows what a cache of prompt prefixes would save, and which openings dominate a corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .tree_totals import total_subtrees


def _running(rows: DataFrame, name: str, total: Callable[[str], Column], add: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace column ``name`` by its running total over each conversation's turns.

    ``rows`` lie in parts, in order.  Each part is added up on its own, then what a conversation
    brings along from earlier parts is added, so one very long conversation takes many tasks.
    """
    inside = Window.partitionBy("conv_id", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    brought = (rows.groupBy("conv_id", "part").agg(total(name).alias("brought"))
               .withColumn("brought", total("brought").over(earlier)).where("brought is not null"))
    # Only a part's first conversation can have begun in an earlier one: a row per part at most.
    return (rows.withColumn(name, total(name).over(inside)).join(F.broadcast(brought), ["conv_id", "part"], "left")
            .withColumn(name, add(F.col(name), F.coalesce("brought", F.lit(0)))).drop("brought"))


def number_turns(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) with ``place``: 1, 2, ... in each conversation.

    The order is that of ``turn``, null first; ties go by a hash of role and text, so repeated
    rows lie together.  Null roles and texts become empty.  Turns without a conv_id are left out.
    """
    clean = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = ["conv_id", "turn", "tie"]
    in_order = stored(clean.withColumn("tie", F.xxhash64("role", "text")).repartitionByRange(*order)
                      .sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()).drop("tie"), "ordered-turns")
    rows = in_order.withColumn("part", F.shiftright("row", 33)).withColumn("place", F.lit(1).cast("long"))
    return _running(rows, "place", F.sum, lambda own, brought: own + brought)


def hash_openings(turns: DataFrame) -> DataFrame:
    """For every turn: conv_id, depth (its place), key and parent_key (128-bit hashes of all turns up
    to it and up to the one before) and n_chars of its text."""
    hashes = {"a": F.xxhash64("place", "role", "text"), "b": F.xxhash64("text", F.lit("b"), "role", "place")}
    own = stored(number_turns(turns).select("conv_id", "part", "row", F.col("place").cast("int").alias("depth"),
                                            F.length("text").cast("long").alias("n_chars"),
                                            *[h.alias(name) for name, h in hashes.items()],
                                            *[h.alias(f"own_{name}") for name, h in hashes.items()]), "hashed-turns")
    for name in hashes:
        own = _running(own, name, F.bit_xor, lambda own, brought: own.bitwiseXOR(brought))
    before = [F.col(name).bitwiseXOR(F.col(f"own_{name}")).alias(name) for name in hashes]
    return own.select("conv_id", "depth", F.struct("a", "b", "depth").alias("key"),
                      F.struct(*before, (F.col("depth") - 1).alias("depth")).alias("parent_key"), "n_chars")


def _name_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id and n_children to nodes (key, parent_key, conv_id, ...)."""
    children = stored(nodes.where("parent_key is not null").groupBy(F.col("parent_key").alias("key"))
                      .agg(F.count("*").alias("n_children")), "child-counts")
    nodes = stored(nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "counted-nodes")
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    # Parents of over a thousandth of all nodes are sent to every task: a thousand at most.
    busy = F.col("n_children") * 1000 > nodes.count()
    few, many = F.broadcast(parents.where(busy).drop("n_children")), parents.where(~busy).drop("n_children")
    below = nodes.where("parent_key is not null")
    named = below.join(few, "parent_key").unionByName(below.join(few, "parent_key", "left_anti").join(many, "parent_key"))
    return named.unionByName(nodes.where("parent_key is null"), allowMissingColumns=True)


def build_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All distinct openings of conversations as the nodes of a tree, and where conversations end.

    An opening is a sequence of first turns, compared by role and text; the root is the empty one.
    ``turns`` holds conv_id, turn, role and text (see ``number_turns`` for order, ties and nulls).
    ``conversations`` (conv_id) names conversations that may have no turns; they end at the root.

    Returns the nodes: key, conv_id (smallest conversation that starts so), depth, parent_conv_id
    (the parent's conv_id; null for the root), n_convs, n_children, n_leaves (childless nodes in the
    subtree) and saved_chars (characters of last turns that a prefix cache saves in the subtree: all
    but the first occurrence); and the ends: key, conv_id, one row for each conversation.  No
    conversations give no nodes.  Other columns are ignored.
    """
    openings = stored(hash_openings(turns), "openings")
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).alias("depth"))
    all_ids = openings.select("conv_id")
    if conversations is not None:
        all_ids = all_ids.unionByName(conversations.select("conv_id").where("conv_id is not null"))
    starts = all_ids.distinct().select("conv_id", F.lit(0).alias("depth"), root.alias("key"),
                                       F.lit(None).cast(openings.schema["parent_key"].dataType).alias("parent_key"),
                                       F.lit(0).cast("long").alias("n_chars"))
    openings = stored(starts.unionByName(openings), "openings")
    nodes = openings.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                        F.max("parent_key").alias("parent_key"), F.max("n_chars").alias("n_chars"))
    named = stored(_name_parents(nodes).withColumn("depth", F.col("key.depth")), "tree-nodes")
    # A node's smallest conversation and its depth name it.
    node = F.struct("depth", "conv_id")
    totals = total_subtrees(named.select(
        node.alias("node"), F.when(F.col("depth") > 0, F.struct((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id"))).alias("parent"),
        "depth", (F.col("n_children") == 0).alias("leaf"), (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_chars")),
        ["n_leaves", "saved_chars"])
    result = (named.join(totals.select("node.*", "n_leaves", "saved_chars"), ["depth", "conv_id"])
              .select("key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"))
    ends = openings.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    return result, ends.select("key", "conv_id")


def digest_ends(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256): a digest of the ids of the conversations that end at each node, in
    ascending order and joined by commas.  The ids of a node are read as a stream, never held."""
    rows = ends.select("key.*", "conv_id").repartition("a", "b", "depth").sortWithinPartitions("a", "b", "depth", "conv_id")

    def digest(batches):
        current, state = None, None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch[c].to_numpy() for c in ("a", "b", "depth")])
            ids = batch["conv_id"].to_pylist()
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(ids)]
            done = []
            for start, end in zip(starts, starts[1:]):
                key, text = tuple(keys[:, start].tolist()), ",".join(map(str, ids[start:end]))
                if key == current:
                    state.update(f",{text}".encode())
                    continue
                if current is not None:
                    done.append((*current, state.hexdigest()))
                current, state = key, hashlib.sha256(text.encode())
            if done:
                yield _digests(done)
        if current is not None:
            yield _digests([(*current, state.hexdigest())])

    digests = rows.mapInArrow(digest, "a long, b long, depth int, ends_sha256 string")
    return digests.select(F.struct("a", "b", "depth").alias("key"), "ends_sha256")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int32(), pa.string()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["a", "b", "depth", "ends_sha256"])


def describe_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``build_tree``'s nodes, each with the digest of the conversations that end there."""
    nodes, ends = build_tree(turns, conversations)
    nothing = hashlib.sha256(b"").hexdigest()
    return (nodes.join(digest_ends(ends), "key", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
