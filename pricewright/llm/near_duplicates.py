"""Find documents that share most of their word n-grams, and group them.

A document's shingles are XOR-hashed into a sparse sketch: each shingle belongs to one
of many cells, and a cell holds the XOR of its shingles.  Two sketches differ in at most as
many cells as the sets differ in shingles.  Sets similar enough differ in few shingles, so
among the cells of a document, taken in one fixed order, the first few must hold one that
the other document has too (the pigeonhole principle).  Joining on those cells, separately for
each band of sizes, misses no similar pair.  If the first common cell comes late in the order, the
cells before it already differ too much, and the pair is passed over.  Of the pairs found, those whose sketches of
parity bits differ in more bits than the sets may differ in shingles are dropped, and the
whole sets confirm the rest.

Cells are taken rarest first, by a count over all documents, so passages that many documents
share do not bring these documents together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored, stored_alone
from .batches import small_batches, stored_in_batches
from .components import connect
from .shingles import mix, shingle_set

#: Size bands start at 1, 16, 256, ...; a set near the upper edge also joins the next band.  A
#: sketch has 2 ** 24 cells for each shingle of the largest set of its band, so shingles hardly meet.
BAND = 16
#: Shingle counts are kept in so many hashed counters, 4 MB for each task.
COUNTERS = 1 << 22
#: The sets that a comparison needs are marked in at most so many bits, 8 MB.
MARKS = 1 << 26


def pack_set(shingles: np.ndarray) -> bytes:
    """48-bit hashes as 6 bytes each."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def draw_parities(shingles: np.ndarray) -> bytes:
    """One bit for each of 2 ** k >= len(shingles) cells (64 at least): whether it holds an odd
    number of shingles.  Folding the halves onto each other gives the sketch with k - 1."""
    bits = 1 << max(6, int(len(shingles) - 1).bit_length())
    cells = (mix(shingles) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=bits) & 1).tobytes()


def count_differences(left: bytes, right: bytes) -> int:
    """In how many bits two parity sketches differ, at the length of the shorter one."""
    x, y = sorted((np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)), key=len)
    y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def build_sets(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, set_id (hash of the set; null without words), shingles and parities.

    A task keeps the contents of a set only where it meets it first: copies add nothing.
    """
    def build(batches):
        seen = set()
        for batch in batches:
            sizes, ids, packed, parities = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py() or "", n)
                sizes.append(len(shingles))
                key = int(mix(np.bitwise_xor.reduce(mix(shingles), keepdims=True)).view(np.int64)[0]) \
                    if len(shingles) else None
                ids.append(key)
                known = key is None or key in seen
                packed.append(None if known else pack_set(shingles))
                parities.append(None if known else draw_parities(shingles))
                seen.add(key)
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                                   pa.array(packed, pa.binary()), pa.array(parities, pa.binary())],
                                  ["doc_id", "n_shingles", "set_id", "shingles", "parities"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        build, "doc_id long, n_shingles long, set_id long, shingles binary, parities binary")


def count_shingles(sets: DataFrame) -> np.ndarray:
    """How often shingles occur in distinct sets, in ``COUNTERS`` hashed counters of one byte, with
    eight steps for each doubling.  A task counts to 255 at most: the order of cells needs to
    know what is common, not how common."""
    def count(batches):
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for packed in batch["shingles"]:
                np.add.at(total, (unpack_set(packed.as_py()) % np.uint64(COUNTERS)).astype(np.int64), np.uint32(1))
        yield pa.record_batch([pa.array([np.minimum(total, 255).astype(np.uint8).tobytes()], pa.binary())], ["counts"])

    def add(batches):
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for packed in batch.column(0):
                held = packed.as_py()
                total += np.frombuffer(held, np.uint8 if len(held) == COUNTERS else np.uint32)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["counts"])

    def shorten(batches):
        for batch in add(batches):
            total = np.frombuffer(batch.column(0)[0].as_py(), np.uint32)
            steps = np.minimum(8 * np.log2(total + 1.0), 255).astype(np.uint8)
            yield pa.record_batch([pa.array([steps.tobytes()], pa.binary())], ["counts"])

    partial = sets.select("shingles").where("shingles is not null").mapInArrow(count, "counts binary")
    summed = partial.repartition(8).mapInArrow(add, "counts binary").repartition(1).mapInArrow(shorten, "counts binary")
    with small_batches(sets.sparkSession):
        return np.frombuffer(summed.collect()[0].counts, np.uint8)


def first_cells(shingles: np.ndarray, counts: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of a set and their places: for each band that a similar set can lie in, the first
    cells of its sketch.

    A set of n shingles has at least ``threshold * n`` in common with a similar one, so it differs in
    at most the rest of its cells.  One more is taken for a cell where shingles of both sets met.
    """
    size = len(shingles)
    differ = int(size * (1 - threshold) + 1e-9) + 1
    band = int(np.log(size + 0.5) / np.log(BAND))
    bands = [band] + ([band + 1] if size / threshold >= BAND ** (band + 1) - 1e-9 else [])
    keys = []
    for b in bands:
        # The leading bits of a shingle name its cell, so sorted shingles lie in order of cells.
        cell = shingles >> np.uint64(max(0, 24 - 4 * (b + 1)))
        new = np.ones(size, bool)
        np.not_equal(cell[1:], cell[:-1], out=new[1:])
        starts = np.flatnonzero(new)
        held = np.bitwise_xor.reduceat(shingles, starts)
        common = counts[(held % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
        spread = mix(held + (cell[starts] << np.uint64(16)) + np.uint64(b))
        rank = (common << np.uint64(56)) | (spread >> np.uint64(8))
        first = np.argpartition(rank, differ)[:differ + 1] if differ + 1 < len(rank) else np.arange(len(rank))
        keys.append(spread[first[np.argsort(rank[first])]])
    return np.concatenate(keys), np.concatenate([np.arange(len(k), dtype=np.int32) for k in keys])


def may_link(a_size: Column, a_place: Column, b_size: Column, b_place: Column, threshold: float) -> Column:
    """Whether two sets can be similar whose first common cell has these places in their orders."""
    common = (a_size + b_size) * (threshold / (1 + threshold)) - 1e-6
    return (a_place <= a_size - common + 1) & (b_place <= b_size - common + 1)


def share_cells(sets: DataFrame, threshold: float) -> DataFrame:
    """(cell, set_id, size, place, low) for all join keys that two or more sets have.

    ``low`` is the set in whose order the key comes first.  It has the fewest rare shingles, so of
    many near copies it is the one most like all others."""
    counts = sets.sparkSession.sparkContext.broadcast(count_shingles(sets))

    def emit(batches):
        for batch in batches:
            keys = [first_cells(unpack_set(packed.as_py()), counts.value, threshold) for packed in batch["shingles"]]
            if keys:
                ids, sizes = [np.repeat(batch[c].to_numpy(), [len(k) for k, _ in keys]) for c in ("set_id", "n_shingles")]
                places = np.concatenate([p for _, p in keys])
                yield pa.record_batch([pa.array(np.concatenate([k for k, _ in keys]).view(np.int64)),
                                       pa.array(sizes.astype(np.int64) << 32 | places), pa.array(ids)], ["cell", "at", "set_id"])

    # Size and place travel as one number, which makes the largest shuffle of all smaller.
    keys = (sets.where("shingles is not null").select("set_id", "n_shingles", "shingles")
            .mapInArrow(emit, "cell long, at long, set_id long").repartition("cell")
            .select("cell", "set_id", F.shiftright("at", 32).cast("int").alias("size"), (F.col("at") % (1 << 32)).cast("int").alias("place")))
    same = Window.partitionBy("cell")
    # A key that comes too late even for the smallest possible partner brings no link.
    partner = F.greatest(F.min("size").over(same), F.ceil(threshold * F.col("size") - 1e-6))
    return stored_in_batches(keys.withColumn("low", F.min(F.struct("place", "set_id", "size")).over(same))
                             .withColumn("mixed", F.min("set_id").over(same) < F.max("set_id").over(same)).withColumn("partner", partner)
                             .where("mixed").where(may_link(F.col("size"), F.col("place"), F.col("partner"), F.lit(0), threshold))
                             .select("cell", "set_id", "size", "place", "low"), "shared-cells")


def drop_unmarked(sets: DataFrame, needed: DataFrame, n: int) -> DataFrame:
    """Drop most of the sets that are not among the ``needed`` ones (set_id, about ``n`` rows), without a shuffle of ``sets``.

    Needed ids set one bit each, at 16 bits an id as long as ``MARKS`` allows, so a few others stay.
    """
    bits = min(MARKS, 1 << max(15, (16 * n).bit_length()))
    mark = F.pmod("set_id", F.lit(bits))
    marks = (needed.select(mark.alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("marks")))
    at = F.bitmap_bit_position(mark).cast("int")
    byte = F.conv(F.hex(F.substring("marks", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(mark) == F.col("bucket")) & (F.getbit(byte, at % 8) == 1)
    return sets.join(F.broadcast(marks), marked, "left_semi")


def _compare(pairs: DataFrame, sets: DataFrame, column: str, test, purpose: str) -> DataFrame:
    """The pairs (a, b) for which ``test(left size, right size, left, right)`` holds, with the
    sets' contents in ``column``.  Only sets that occur in a pair are moved."""
    needed = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    held = sets.where(F.col(column).isNotNull()).select("set_id", "n_shingles", column)
    own = stored(drop_unmarked(held, needed, 2 * pairs.count()).join(needed, "set_id").dropDuplicates(["set_id"]), "compared-sets")
    left, right = [own.select(F.col("set_id").alias(x), F.col("n_shingles").alias(f"{x}_size"),
                              F.col(column).alias(f"{x}_held")) for x in "ab"]

    def compare(batches):
        for batch in batches:
            keep = [test(*(v.as_py() for v in row)) for row in zip(*(batch[c] for c in ("a_size", "b_size", "a_held", "b_held")))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored_in_batches(pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a long, b long"), purpose)


def confirm(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough, by their whole contents."""
    def may_be_similar(a: int, b: int, left: bytes, right: bytes) -> bool:
        most = (a + b) * (1 - threshold) / (1 + threshold) + 1e-6
        return abs(a - b) <= most and count_differences(left, right) <= most

    def is_similar(a: int, b: int, left: bytes, right: bytes) -> bool:
        common = len(np.intersect1d(unpack_set(left), unpack_set(right), assume_unique=True))
        return common >= threshold * (a + b - common) - 1e-9

    likely = _compare(pairs, sets, "parities", may_be_similar, "likely-links")
    return _compare(likely, sets, "shingles", is_similar, "similar-sets")


def group_documents(docs: DataFrame, n: int = 5, threshold: float = 0.75) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) whose n-word shingle sets are similar.

    Two documents link if their sets have a Jaccard similarity of at least ``threshold``.
    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Copies are joined as one set.  Sets that share a cell are first compared with one of
    them; those that this leaves in different groups are then compared with each other, so
    large groups of copies cost little and no link between groups is lost.  A text of fewer
    than n words is one shingle.  Documents without words, or with a null text, link with
    nothing.  Repeated rows are copies; other columns are ignored.

    The result is stored; the sets and keys behind it take about as much disk as the texts and are removed.
    """
    return stored_alone(docs.sparkSession, lambda: _group(docs, n, threshold), "document-groups")


def _group(docs: DataFrame, n: int, threshold: float) -> DataFrame:
    sets = stored_in_batches(build_sets(docs, n), "shingle-sets")
    cells = share_cells(sets, threshold)
    star = stored(cells.where("set_id != low.set_id")
                  .where(may_link(F.col("size"), F.col("place"), F.col("low.size"), F.col("low.place"), threshold))
                  .select(F.col("set_id").alias("a"), F.col("low.set_id").alias("b")).distinct(), "candidate-links")
    links = confirm(star, sets, threshold)
    groups = connect(links)

    # Cells that still hold sets of different groups: compare these across groups.
    grouped = (cells.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("cell", "set_id", "size", "place", F.coalesce("component", "set_id").alias("group")))
    same = Window.partitionBy("cell")
    mixed = stored(grouped.withColumn("low", F.min("group").over(same)).withColumn("high", F.max("group").over(same))
                   .where("low < high").select("cell", "set_id", "size", "place", "group"), "mixed-cells")
    left, right = [mixed.select("cell", F.col("set_id").alias(x), F.col("group").alias(f"{x}_group"), F.col("size").alias(f"{x}_size"),
                                F.col("place").alias(f"{x}_place")) for x in "ab"]
    across = (left.join(right, "cell").where("a_group < b_group")
              .where(may_link(F.col("a_size"), F.col("a_place"), F.col("b_size"), F.col("b_place"), threshold))
              .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
              .join(star, ["a", "b"], "left_anti"))
    across = stored(across, "candidate-links")
    if not across.isEmpty():
        groups = connect(links.unionByName(confirm(across, sets, threshold)))

    firsts = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    named = stored(firsts.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                   .select("set_id", "first", F.coalesce("component", "set_id").alias("group")), "set-groups")
    roots = named.groupBy("group").agg(F.min("first").alias("component_id"))
    found = named.join(roots, "group").select("set_id", "component_id")
    return (sets.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
