"""Pack documents into fixed-length training sequences with as little slack as possible.

Minimum bin slack: each sequence takes the longest piece left and the fullest
combination of other lengths beside it, found by subset-sum over a bitset.  Only
the lengths matter for that, so the search runs on their histogram (at most one
count per possible length, whatever the size of the corpus), and a combination
serves as many sequences as the counts allow.  Spark then deals the pieces of each
length to the places reserved for it.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .batches import stored_in_batches
from .ranks import count_parts, number_rows, with_part
from .tokens import encode, read_vocabulary

PIECES = "doc_id long, piece int, start long, length long, input_ids array<int>, ids_crc32 long"


def fullest(counts: list[int], room: int) -> Counter:
    """The lengths, with repeats, that together come closest to ``room`` from below.

    ``counts[n]`` pieces of length n are left.  Bit s of ``reach`` says that a sum s
    is possible; the bitsets before each step lead back to the lengths used.
    """
    reach, steps, full = 1, [], (1 << (room + 1)) - 1
    for n in range(room, 0, -1):
        left, times = min(counts[n], room // n), 1
        while left and not reach >> room & 1:
            times = min(times, left)
            steps.append((n, times, reach))
            reach |= reach << (n * times) & full
            left, times = left - times, times * 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, Counter()
    for n, times, before in reversed(steps):
        if not before >> total & 1:
            used[n] += times
            total -= n * times
    return used


def plan_sequences(lengths: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """(number of sequences, lengths in each) for pieces of the given lengths."""
    counts = [lengths.get(n, 0) for n in range(size + 1)]
    plan = []
    for longest in range(size, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            used = fullest(counts, size - longest)
            counts[longest] += 1
            used[longest] += 1
            times = min(counts[n] // k for n, k in used.items())
            for n, k in used.items():
                counts[n] -= times * k
            plan.append((times, sorted(used.elements(), reverse=True)))
    return plan


def cut_pieces(docs: DataFrame, vocabulary_file: str, size: int, end_id: int) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``size``; the first is the short one."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def cut(batches):
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text.as_py() or "", vocabulary.value), end_id).astype("<u4")
                first = (len(ids) - 1) % size + 1
                for piece, start in enumerate([0, *range(first, len(ids), size)]):
                    own = ids[start:start + size if piece else first]
                    rows.append((doc_id.as_py(), piece, start, len(own), own.view("<i4"), zlib.crc32(own.tobytes())))
                held += len(ids)
                if held > 1 << 20:  # small batches keep the workers small
                    yield pack_rows(rows)
                    rows, held = [], 0
        if rows:
            yield pack_rows(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_rows(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, piece, start, length, ids, checksum = zip(*rows)
    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    return pa.record_batch([pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                            pa.array(length, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                            pa.array(checksum, pa.int64())],
                           ["doc_id", "piece", "start", "length", "input_ids", "ids_crc32"])


def pack(docs: DataFrame, vocabulary_file: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    Every document is encoded and closed with ``end_id``; only documents longer than
    ``size`` are cut.  Returns a row per piece: doc_id, piece, start (ids of the document
    before it), length, input_ids, ids_crc32 (checksum of the ids as little-endian 32-bit
    numbers), sequence_id and offset (its place there; places follow each other without
    gaps from 0).

    A null text counts as empty and still gives one piece of one token.  Null or repeated
    ids are packed like any other row; other columns are ignored.  No documents give no rows.
    """
    pieces = stored_in_batches(cut_pieces(docs, vocabulary_file, size, end_id), "pieces")
    keyed = with_part(pieces, ["doc_id", "piece"])
    parts = stored(count_parts(keyed, ["length"]), "piece-counts")
    lengths = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("count_").alias("n")).collect()}

    # Runs of ranks: the pieces of a length from one rank on fill one place in consecutive sequences.
    next_rank, sequence, runs = Counter(), 0, []
    for times, members in plan_sequences(lengths, size):
        offset = 0
        for n in members:
            runs.append((n, next_rank[n], sequence - next_rank[n], offset))
            next_rank[n] += times
            offset += n
        sequence += times
    runs.sort()
    n, first, shift, offset = np.array(runs, np.int64).reshape(-1, 4).T
    starts = (n << 48) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": rank.to_numpy() + shift[run], "offset": offset[run]})

    ranked = number_rows(keyed, parts, ["length"], ["doc_id", "piece"])
    return (ranked.withColumn("place_", place("length", "rank_"))
            .select("doc_id", "piece", "start", "length", "input_ids", "ids_crc32", "place_.*"))
