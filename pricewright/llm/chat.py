"""Turn reply trees into training conversations.

Messages point to the message they answer.  Self-joins find every path from a root to a
leaf, the paths of a tree are ranked by score, and each chosen path becomes one text with
the spans that a model is trained on.

A user turn is ``[INST] text [/INST]``, an assistant turn ``[REPLY] text </s>``, and any
other role is spelled out: ``[ROLE name] text [/ROLE]``.  Where a text itself holds one of
these control strings, a backslash is put before it (one more, if there are some), which
``read_turns`` takes away again.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

CONTROL = r"(?:</?s>|\[/?INST\]|\[REPLY\]|\[ROLE |\[/ROLE\])"
_ESCAPED = re.compile(rf"\\(\\*{CONTROL})")
_TURN = re.compile(
    r"(?<!\\)(?:\[INST\] (?P<user>.*?) (?<!\\)\[/INST\]|\[REPLY\] (?P<assistant>.*?) (?<!\\)</s>"
    r"|\[ROLE (?P<role>.*?) (?<!\\)\[/ROLE\] (?P<other>.*?) (?<!\\)\[/ROLE\])", re.DOTALL)


def escape(text: Column) -> Column:
    """Put one more backslash before every control string."""
    return F.regexp_replace(text, rf"(\\*{CONTROL})", r"\\$1")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation, as they were before formatting."""
    turns = []
    for turn in _TURN.finditer(formatted):
        if turn["role"] is not None:
            turns.append((unescape(turn["role"]), unescape(turn["other"])))
        else:
            role = "user" if turn["user"] is not None else "assistant"
            turns.append((role, unescape(turn[role])))
    return turns


def find_paths(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf, node, above) for every message on the path of every leaf; ``above`` is
    its distance from the leaf.

    Each join doubles the distance that ``hops`` span, so a path of n messages takes about
    log2(n) joins, and the rows made are those of the result.  Hops are kept from the longest
    to the shortest to fill in the path.
    """
    keys = ["tree_id", "node"]
    nodes = messages.select(*keys)
    links = messages.where("parent is not null").select("tree_id", "node", F.col("parent").alias("to"))
    hop = stored(links.join(nodes.select("tree_id", F.col("node").alias("to")), ["tree_id", "to"]), "chat-hops")
    inner = hop.select("tree_id", F.col("to").alias("node")).distinct()
    paths = nodes.join(inner, keys, "left_anti").select("tree_id", F.col("node").alias("leaf"), "node",
                                                        F.lit(0).cast("long").alias("above"))
    # A cycle never ends; no path is longer than its tree.
    most = messages.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    hops = []
    while (1 << len(hops)) < most and not hop.isEmpty():
        hops.append(hop)
        further = hop.select("tree_id", F.col("node").alias("to"), F.col("to").alias("end"))
        hop = stored(hop.join(further, ["tree_id", "to"]).select("tree_id", "node", F.col("end").alias("to")), "chat-hops")
    for k in reversed(range(len(hops))):
        higher = (paths.join(hops[k], keys)
                  .select("tree_id", "leaf", F.col("to").alias("node"), (F.col("above") + (1 << k)).alias("above")))
        paths = stored(paths.unionByName(higher), "chat-paths")
    return paths


def format_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Format the root-to-leaf paths of reply trees as conversations.

    ``messages`` has tree_id, node (unique in its tree), parent (null for a root), role, text
    and score.  A path scores the mean of its messages; ``best`` keeps so many paths of each
    tree, None all of them.  Returns tree_id, leaf, branch (1 for the best path), score,
    formatted and loss_spans: where assistant texts lie in ``formatted``, as (start, length)
    in code points.

    Null roles and texts count as empty, null scores as 0.  A message whose parent is missing
    starts a path.  Messages that answer each other in a circle have no leaf and are left out;
    null tree ids and nodes are no messages.  Other columns are ignored.
    """
    messages = messages.where("tree_id is not null and node is not null")
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    opening = (F.when(role == "user", "[INST] ").when(role == "assistant", "[REPLY] ")
               .otherwise(F.concat(F.lit("[ROLE "), escape(role), F.lit(" [/ROLE] "))))
    closing = F.when(role == "user", " [/INST]").when(role == "assistant", " </s>").otherwise(" [/ROLE]")
    turns = messages.select("tree_id", "node", F.coalesce("score", F.lit(0.0)).alias("score"),
                            opening.alias("opening"), escape(text).alias("body"), closing.alias("closing"),
                            (role == "assistant").alias("learned"))
    paths = find_paths(messages)
    if best is not None:
        scores = (paths.join(turns.select("tree_id", "node", "score"), ["tree_id", "node"])
                  .groupBy("tree_id", "leaf").agg(F.avg("score").alias("path_score")))
        rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("path_score"), "leaf"))
        paths = paths.join(scores.withColumn("branch", rank).where(F.col("branch") <= best)
                           .select("tree_id", "leaf"), ["tree_id", "leaf"])
    gathered = (paths.join(turns, ["tree_id", "node"]).groupBy("tree_id", "leaf")
                .agg(F.avg("score").alias("score"), F.sort_array(F.collect_list(F.struct(
                    (-F.col("above")).alias("place"), "opening", "body", "closing", "learned"))).alias("turns")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("turns", start, lambda done, t: F.struct(
        (done.at + F.length(t.opening) + F.length(t.body) + F.length(t.closing)).alias("at"),
        F.when(t.learned, F.concat(done.spans, F.array(F.struct(
            (done.at + F.length(t.opening)).alias("start"), F.length(t.body).alias("length")))))
        .otherwise(done.spans).alias("spans")))
    branch = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf"))
    return gathered.select(
        "tree_id", "leaf", branch.alias("branch"), "score",
        F.array_join(F.transform("turns", lambda t: F.concat(t.opening, t.body, t.closing)), "").alias("formatted"),
        spans.spans.alias("loss_spans"))


def chain_turns(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees in which every row answers the
    one before it.  Rows of one turn follow each other by role and text."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select(F.col("conv_id").alias("tree_id"), place.cast("long").alias("node"), "role", "text",
                                F.lit(0.0).alias("score")).withColumn(
        "parent", F.when(F.col("node") > 1, F.col("node") - 1))


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations and read them back: one row per conversation with the number
    of turns, the text under the loss mask and hashes of both, to compare with the source."""
    import hashlib

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read_back(formatted: pd.Series, loss_spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, loss_spans):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"]:s["start"] + s["length"]]) for s in spans)
            rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return (format_trees(chain_turns(conversations)).withColumn("back", read_back("formatted", "loss_spans"))
            .select(F.col("tree_id").alias("conv_id"), "back.*"))
