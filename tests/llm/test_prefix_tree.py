"""The tree of conversation openings and subtree totals against plain Python."""

import hashlib
import random

import pytest

from pricewright.llm.prefix_tree import describe_openings
from pricewright.llm.tree_totals import total_subtrees

TURNS = "conv_id long, turn long, role string, text string, depth string"


def expected(turns, others=()):
    conversations = {c: [] for c in others}
    for c, turn, role, text, _ in turns:
        if c is not None:
            conversations.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(v)) for c, v in conversations.items()}
    members = {}
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(c)
    rows = []
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(inside) if len(paths[c]) == len(node))
        rows.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children),
                     leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, turns, others=()):
    rows = spark.createDataFrame(turns, TURNS).repartition(3)
    extra = spark.createDataFrame([(c,) for c in others], "conv_id long") if others else None
    return sorted(map(tuple, describe_openings(rows, extra).collect()), key=str)


def test_openings_with_odd_rows(spark):
    # Made-up turns that share openings, with nulls, gaps, repeated rows and 4-byte characters.
    words = ["hi", "hi", "", None, "héllo 🙂", "x" * 5000]
    draw = random.Random(5)
    turns = [(c, t * 3 if t else None, draw.choice(["user", "assistant", None]), draw.choice(words), "other")
             for c in range(60) for t in range(draw.randint(1, 6))]
    turns += turns[:7] + [(None, 0, "user", "nobody's", None)]
    assert found(spark, turns, [3, 900, 901]) == expected(turns, [3, 900, 901])


def test_one_very_long_conversation(spark):
    turns = [(1, t, "user", str(t % 7), None) for t in range(40)] + [(2, t, "user", str(t % 7), None) for t in range(25)]
    assert found(spark, turns) == expected(turns)


def test_no_turns_and_no_conversations(spark):
    assert found(spark, [], [4]) == expected([], [4])
    assert found(spark, []) == []


@pytest.mark.parametrize("shape", ["chain", "random"])
def test_subtree_totals(spark, shape):
    draw = random.Random(1)
    parent = {i: i - 1 if shape == "chain" else draw.randrange(max(0, i - 4), i) for i in range(1, 40)}
    depth, total = {0: 0}, {i: i + 1 for i in range(40)}
    for i in range(1, 40):
        depth[i] = depth[parent[i]] + 1
    for i in range(39, 0, -1):
        total[parent[i]] += total[i]
    inner = set(parent.values())
    tree = spark.createDataFrame([(i, parent.get(i), depth[i], i not in inner, i + 1) for i in range(40)],
                                 "node long, parent long, depth int, leaf boolean, held long")
    assert dict(map(tuple, total_subtrees(tree, ["held"]).collect())) == total
