"""Tokenizer back ends, expressed as Column functions over whole tables.

Two back ends share one interface:

* :class:`PieceTokenizer` cuts text into successive longest matches of
  ``[ \\n]*[^ \\n]{1,4}|[ \\n]+`` and decodes by concatenation.  It runs as a
  JVM regular expression, is lossless, and gives the same pieces in any engine
  with RE2/Java-style regexes, which makes token-dependent results exactly
  checkable.
* :class:`SubwordTokenizer` loads any ``tokenizer.json`` (byte-level BPE and the
  like) with the ``tokenizers`` library inside an iterator pandas UDF, so text
  moves in Arrow batches and the vocabulary is loaded once per Python worker.

Interface (all return Columns):

``encode_head(text, n)``
    ``struct<n_tokens:int, head:string>``: number of tokens of the whole text
    (no special tokens added) and the decode of the first ``n`` tokens.
``count(text)``
    number of tokens, no special tokens added.
``tail(text, k)``
    ``struct<n_tokens:int, pieces:array<struct<k:int, piece:string>>>`` with the
    text encoded at the tokenizer's default special-token setting and each of
    the last ``k`` tokens decoded alone (``k`` 1 is the last token).
"""

from __future__ import annotations

import os
import re
from typing import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEAD_TYPE = T.StructType([
    T.StructField("n_tokens", T.IntegerType()),
    T.StructField("head", T.StringType()),
])
PIECE_TYPE = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("piece", T.StringType()),
])
TAIL_TYPE = T.StructType([
    T.StructField("n_tokens", T.IntegerType()),
    T.StructField("pieces", T.ArrayType(PIECE_TYPE)),
])


class PieceTokenizer:
    """Regex tokenizer: up to four non-space characters with their leading spaces
    and newlines, or a trailing run of spaces and newlines."""

    name = "pieces"
    pattern = "[ \n]*[^ \n]{1,4}|[ \n]+"

    def pieces(self, text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(self.pattern), F.lit(0))

    def encode_head(self, text: Column, n: int) -> Column:
        # The pieces are referenced only by unconditional children of one
        # struct, so code generation evaluates the regex once per row.
        tok = self.pieces(text)
        return F.struct(F.size(tok).alias("n_tokens"),
                        F.array_join(F.slice(tok, 1, n), "").alias("head"))

    def count(self, text: Column) -> Column:
        return F.size(self.pieces(text))

    def prompt_count(self, prompt: Column, head: Column, n_head: Column, question: str,
                     answer: Column) -> Column:
        """Tokens of ``prompt`` = question, blank line, ``head``, blank line, ``answer``,
        where ``head`` is the decode of the first ``n_head`` tokens of a text.

        Pieces never cross a space or newline, and the blank lines separate the
        parts, so the prompt's pieces are the question's, the head's and the
        answer's, except that a head ending in spaces or newlines (its last
        piece is then all white space) gives that run to the answer's first
        piece.  This avoids cutting the whole prompt into pieces again.
        """
        if not question or question[-1] in " \n":
            return self.count(prompt)
        fixed = len(re.findall(self.pattern, question))
        trailing = F.substring(head, -1, 1).isin(" ", "\n").cast("int")
        return F.lit(fixed) + n_head - trailing + self.count(answer)

    def tail(self, text: Column, k: int = 10) -> Column:
        tok = self.pieces(text)
        n = F.size(tok)
        last = F.reverse(F.slice(tok, F.greatest(n - k + 1, F.lit(1)), k))
        pieces = F.transform(last, lambda x, i: F.struct((i + 1).alias("k"), x.alias("piece")))
        return F.struct(n.alias("n_tokens"), pieces.alias("pieces"))


def _subword_udfs(vocabulary: Broadcast, batch_rows: int):
    """Pandas UDF bodies for one vocabulary (the broadcast text of its file).

    The bodies import only pandas, pyspark and tokenizers and load the
    vocabulary once per task, so executors need nothing from this package.
    """

    def encode(tok, texts, add_special):
        values = texts.tolist()
        present = [k for k, v in enumerate(values) if v is not None]
        ids = [None] * len(values)
        for start in range(0, len(present), batch_rows):
            chunk = present[start:start + batch_rows]
            for k, e in zip(chunk, tok.encode_batch([values[k] for k in chunk],
                                                    add_special_tokens=add_special)):
                ids[k] = e.ids
        return ids

    def load():
        import os

        # A task owns one core; batch encoding would otherwise start a thread
        # per core in every concurrently running task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        return Tokenizer.from_str(vocabulary.value)

    def head(batches: Iterator[pd.Series], n: int) -> Iterator[pd.DataFrame]:
        import pandas

        tok = load()
        for texts in batches:
            ids = encode(tok, texts, False)
            present = [k for k, x in enumerate(ids) if x is not None]
            heads = [None] * len(ids)
            for k, h in zip(present, tok.decode_batch([ids[k][:n] for k in present],
                                                      skip_special_tokens=False)):
                heads[k] = h
            counts = pandas.array([None if x is None else len(x) for x in ids], dtype="Int32")
            yield pandas.DataFrame({"n_tokens": counts, "head": pandas.Series(heads, dtype=object)})

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import pandas

        tok = load()
        for texts in batches:
            ids = encode(tok, texts, False)
            yield pandas.Series(pandas.array([None if x is None else len(x) for x in ids], dtype="Int32"))

    def tail(batches: Iterator[pd.Series], k: int) -> Iterator[pd.DataFrame]:
        import pandas

        tok = load()
        for texts in batches:
            counts, pieces = [], []
            for x in encode(tok, texts, True):
                if x is None:
                    counts.append(None)
                    pieces.append(None)
                    continue
                counts.append(len(x))
                pieces.append([{"k": j + 1, "piece": tok.decode([t], skip_special_tokens=False)}
                               for j, t in enumerate(reversed(x[-k:] if x else []))])
            yield pandas.DataFrame({"n_tokens": pandas.array(counts, dtype="Int32"),
                                    "pieces": pandas.Series(pieces, dtype=object)})

    return head, count, tail


class SubwordTokenizer:
    """A ``tokenizers`` vocabulary file, run in Arrow-batched pandas UDFs.

    The file's contents (some MB) are broadcast, so the path only has to be readable
    from the Spark driver, and vocabularies whose files share a name can be used in
    one session.  Each task loads the vocabulary once and encodes its rows in batches of ``batch_rows``.
    """

    name = "subword"

    def __init__(self, path: str, spark: SparkSession | None = None, batch_rows: int = 512):
        self.path = os.path.abspath(path)
        spark = spark or SparkSession.getActiveSession()
        with open(self.path, encoding="utf-8") as f:
            vocabulary = spark.sparkContext.broadcast(f.read())
        self._head, self._count, self._tail = _subword_udfs(vocabulary, batch_rows)

    def encode_head(self, text: Column, n: int) -> Column:
        body = self._head

        def head(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            return body(batches, n)

        return F.pandas_udf(head, HEAD_TYPE)(text)

    def count(self, text: Column) -> Column:
        return F.pandas_udf(self._count, T.IntegerType())(text)

    def prompt_count(self, prompt: Column, head: Column, n_head: Column, question: str,
                     answer: Column) -> Column:
        """Tokens of the finished prompt; subword merges can cross the parts, so
        the prompt is encoded whole."""
        return self.count(prompt)

    def tail(self, text: Column, k: int = 10) -> Column:
        body = self._tail

        def tail(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            return body(batches, k)

        return F.pandas_udf(tail, TAIL_TYPE)(text)


def default_tokenizer() -> PieceTokenizer:
    return PieceTokenizer()
