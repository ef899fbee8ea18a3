"""Group vectors that point almost the same way.

Each pass hashes vectors by the signs of their products with random directions and sorts
them by these bits; close vectors share leading bits and so come to lie near each other.
Every vector is compared with the neighbours in a window, and the pairs confirmed in any
pass are united.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from ..session import stored
from .components import connect

BITS = 48
#: Half precision changes the cosine of two vectors by less than this.
SLACK = 0.0011


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_list()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def sort_passes(vectors: DataFrame, passes: int) -> DataFrame:
    """(id, label, turn, place): each vector once per pass (``turn``), with its position in the
    order of all passes."""
    def project(batches):
        for batch in batches:
            for size, same in batch.groupby(batch["vector"].map(len)):
                unit = _unit(same["vector"])
                for k in range(passes):
                    directions = np.random.default_rng([size, k]).standard_normal((size, BITS))
                    bits = (unit @ directions > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
                    yield same[["id", "label"]].assign(turn=k, bits=bits)

    hashed = vectors.select("id", "label", "vector").mapInPandas(project, "id long, label string, turn int, bits long")
    order = ["turn", "label", "bits", "id"]
    # Row numbers within sorted parts are written down, then shifted by the rows of earlier parts.
    in_order = stored(hashed.repartitionByRange(*order).sortWithinPartitions(*order).drop("bits")
                      .withColumn("row", F.monotonically_increasing_id()), "sorted-vectors")
    part = F.shiftright("row", 33)
    counts = in_order.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = counts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return (in_order.withColumn("part", part).join(shifts, "part")
            .select("id", "label", "turn", (F.col("row").bitwiseAND((1 << 33) - 1) + F.col("before")).alias("place")))


def halve(vectors: DataFrame) -> DataFrame:
    """(id, half): vectors of length one in half precision, which windows are compared by."""
    def write(batches):
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                yield same[["id"]].assign(half=[row.tobytes() for row in _unit(same["vector"]).astype(np.float16)])

    return vectors.select("id", "vector").mapInPandas(write, "id long, half binary")


def link_neighbours(unit: np.ndarray, window: int, cosine: float) -> list[tuple[int, int, bool]]:
    """Links (a, b, certain) between rows at most ``window`` apart (and some further ones): a
    spanning forest of the pairs that are similar for certain, and the pairs between its trees
    that half precision leaves open."""
    root, links = np.arange(len(unit)), []
    for start in range(0, len(unit), window):
        first, stop = max(0, start - window), start + window
        scores = unit[start:stop] @ unit[first:stop].T
        near = scores >= cosine + SLACK
        for i in np.flatnonzero(near.sum(axis=1) > 1):
            a = start + i
            for b in np.flatnonzero(near[i] & (root[first:stop] != root[a])) + first:
                if root[b] != root[a]:
                    links.append((a, b, True))
                    root[root == root[b]] = root[a]
        a, b = np.nonzero((scores >= cosine - SLACK) & ~near)
        a, b = a + start, b + first
        open_ = (b < a) & (root[a] != root[b])
        links += [(i, j, False) for i, j in zip(a[open_], b[open_])]
    return links


def compare_neighbours(ordered: DataFrame, vectors: DataFrame, window: int, cosine: float) -> DataFrame:
    """Links (a, b) that join every vector to similar ones among at least ``window`` rows on
    either side, each confirmed in double precision or beyond the error of half precision."""
    length = 8 * window
    stretch, at = F.floor(F.col("place") / length), F.col("place") % length
    # The last rows of a stretch are also compared with the next one.
    stretches = F.explode(F.when(at >= length - window, F.array(stretch, stretch + 1)).otherwise(F.array(stretch)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, same in rows.sort_values("place").groupby(["turn", "label", rows["half"].map(len)]):
            ids, unit = same["id"].to_numpy(), np.frombuffer(b"".join(same["half"]), np.float16).reshape(len(same), -1)
            found += [(ids[a], ids[b], certain) for a, b, certain in link_neighbours(unit.astype(np.float32), window, cosine)]
        return pd.DataFrame(found, columns=["a", "b", "certain"]).astype({"a": "int64", "b": "int64", "certain": bool})

    links = stored(ordered.join(halve(vectors), "id").withColumn("stretch", stretches)
                   .groupBy("stretch").applyInPandas(compare, "a long, b long, certain boolean"), "neighbour-links")
    pairs = links.where("not certain").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    left, right = [vectors.select(F.col("id").alias(x), F.col("vector").alias(f"{x}_vector")) for x in "ab"]

    def confirm(batches):
        for batch in batches:
            for _, same in batch.groupby(batch["a_vector"].map(len)):
                yield same.loc[(_unit(same["a_vector"]) * _unit(same["b_vector"])).sum(axis=1) >= cosine, ["a", "b"]]

    return links.where("certain").select("a", "b").unionByName(
        pairs.join(left, "a").join(right, "b").mapInPandas(confirm, "a long, b long"))


def count_links(grouped: DataFrame, cosine: float, slice_rows: int = 2048) -> DataFrame:
    """(id, linked): rows in other classes within ``cosine`` of each vector.

    All members of a group are compared; a large group is cut into slices, so no task holds
    more than two slices of it.
    """
    sizes = grouped.groupBy("component").agg(F.ceil(F.count("*") / slice_rows).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("id"), "slices").cast("int")
    dealt = grouped.join(sizes, "component").withColumn("slice", own)
    # Every two slices meet in one task, which counts the links of both.
    meetings = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda k: F.struct(
        F.least("slice", k).alias("low"), F.greatest("slice", k).alias("high")))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        ids, n, unit = rows["id"].to_numpy(), rows["n"].to_numpy(), _unit(rows["vector"])
        first = (rows["slice"] == rows["low"]).to_numpy()
        if first.all() or not first.any():
            if rows["low"].iloc[0] != rows["high"].iloc[0]:
                return pd.DataFrame({"id": [], "linked": []}, dtype="int64")
            near = unit @ unit.T >= cosine
            np.fill_diagonal(near, False)
            return pd.DataFrame({"id": ids, "linked": near @ n})
        near = unit[first] @ unit[~first].T >= cosine
        return pd.DataFrame({"id": np.concatenate([ids[first], ids[~first]]),
                             "linked": np.concatenate([near @ n[~first], n[first] @ near])})

    return (dealt.withColumn("meeting", F.explode(meetings)).select("component", "id", "n", "vector", "slice", "meeting.*")
            .groupBy("component", "low", "high").applyInPandas(count, "id long, linked long")
            .groupBy("id").agg(F.sum("linked").alias("linked")))


def group_vectors(embeddings: DataFrame, cosine: float = 0.98, passes: int = 12, window: int = 256) -> DataFrame:
    """Group vectors (``vec_id``, ``embedding``, ``label``) of equal labels by cosine similarity.

    Returns vec_id, n_links (other vectors of its group within ``cosine``), component_id (the
    smallest vec_id reachable by links) and kept (vec_id = component_id).  More passes or a
    wider window find more of the links between groups; every link is confirmed in double
    precision or by a margin above its error.  Equal vectors are compared as one.

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing,
    and neither do those without a label or with different lengths.  Other columns are ignored.
    """
    # Single precision is kept as it is, which halves what is moved; sums are taken in double precision.
    single = embeddings.schema["embedding"].dataType == ArrayType(FloatType(), embeddings.schema["embedding"].dataType.containsNull)
    vector = F.col("embedding").cast("array<float>" if single else "array<double>")
    infinite = F.lit(float("inf"))
    usable = (F.col("label").isNotNull() & F.coalesce(
        F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < infinite)), F.lit(False))
        & F.coalesce(F.exists(vector, lambda v: v != 0), F.lit(False)))
    rows = embeddings.select("vec_id", F.when(usable, vector).alias("vector"), F.col("label").cast("string").alias("label"))
    classes = stored(rows.where("vector is not null").groupBy("label", "vector")
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "distinct-vectors")
    groups = connect(compare_neighbours(sort_passes(classes, passes), classes, window, cosine)).withColumnRenamed("node", "id")
    grouped = stored(classes.select("id", "vector", "n").join(groups, "id"), "grouped-vectors")
    known = stored(grouped.select("id", "component").join(count_links(grouped, cosine), "id", "left"), "vector-groups")
    return (rows.join(classes, ["label", "vector"], "left").join(known, "id", "left")
            .select("vec_id", (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
