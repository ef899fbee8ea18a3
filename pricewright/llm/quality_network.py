"""Score the quality of texts with a small convolutional network on their bytes.

Filters slide over the whole text in overlapping chunks.  The strongest response of each
filter anywhere in the text, combined linearly, gives one probability.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRIDE, STEPS, WIDTH, FILTERS = 4, 4, 4, 32
CHUNK = 1 << 16


def read_bytes(text: str) -> np.ndarray:
    """The UTF-8 bytes of the text, followed by zeros, with at least one whole window."""
    raw = text.encode("utf-8", "surrogatepass")
    return np.frombuffer(raw + bytes(STRIDE * STEPS + -len(raw) % STRIDE), np.uint8)


class Network:
    """byte vectors (256 x WIDTH) -> filters over STRIDE * STEPS bytes -> maximum -> logit."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        size = STRIDE * WIDTH
        self.symbols = draw.normal(0, 0.5, (256, WIDTH)).astype(np.float32)
        self.filters = draw.normal(0, size ** -0.5, (STEPS, size, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.weights = draw.normal(0, 0.3, FILTERS).astype(np.float32)
        self.shift = np.zeros(1, np.float32)

    def parts(self) -> list[np.ndarray]:
        return [self.symbols, self.filters, self.bias, self.weights, self.shift]

    def strongest(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter, and the window (in strides) that gave it."""
        best, where = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        flat = self.filters.transpose(1, 0, 2).reshape(STRIDE * WIDTH, -1)
        for start in range(0, len(symbols) - STRIDE * (STEPS - 1), CHUNK):
            chunk = symbols[start:start + CHUNK + STRIDE * (STEPS - 1)]
            parts = (self.symbols[chunk].reshape(-1, STRIDE * WIDTH) @ flat).reshape(-1, STEPS, FILTERS)
            n = len(parts) - STEPS + 1
            response = parts[:n, 0].copy()
            for k in range(1, STEPS):
                response += parts[k:n + k, k]
            top = response.argmax(axis=0)
            value = response[top, np.arange(FILTERS)]
            better = value > best
            best, where = np.where(better, value, best), np.where(better, top + start // STRIDE, where)
        return best, where

    def score(self, text: str) -> float:
        best, _ = self.strongest(read_bytes(text))
        logit = float(np.maximum(best + self.bias, 0) @ self.weights + self.shift[0])
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 16, rate: float = 0.01) -> None:
        """Adam on the log loss; the gradient passes through the strongest windows only."""
        inputs, draw = [read_bytes(t) for t in texts], np.random.default_rng(1)
        moments, step = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parts()], 0
        for epoch in range(epochs):
            order = draw.permutation(len(inputs))
            for at in range(0, len(order), batch):
                grads = [np.zeros_like(p) for p in self.parts()]
                for i in order[at:at + batch]:
                    best, where = self.strongest(inputs[i])
                    hidden = np.maximum(best + self.bias, 0)
                    logit = np.clip(hidden @ self.weights + self.shift[0], -30, 30)
                    error = 1 / (1 + np.exp(-logit)) - labels[i]
                    back = np.where(hidden > 0, error * self.weights, 0).astype(np.float32)
                    grads[2] += back
                    grads[3] += error * hidden
                    grads[4] += error
                    windows = inputs[i][where[:, None] * STRIDE + np.arange(STRIDE * STEPS)]
                    patches = self.symbols[windows].reshape(FILTERS, STEPS, -1)
                    grads[1] += np.einsum("f,fsp->spf", back, patches)
                    np.add.at(grads[0], windows, np.einsum("f,spf->fsp", back, self.filters).reshape(
                        FILTERS, STRIDE * STEPS, WIDTH))
                step += 1
                pace = rate * (1 - epoch / epochs)
                for part, grad, (m, v) in zip(self.parts(), grads, moments):
                    grad /= batch
                    m += 0.1 * (grad - m)
                    v += 0.01 * (grad * grad - v)
                    part -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)


def train_network(docs: DataFrame, labels: DataFrame, sample: int = 1000) -> Network:
    """Fit a network to labelled documents (``doc_id``, ``quality`` 0 or 1).

    It learns from at most ``sample`` documents of each label, picked by a hash of doc_id, and
    its probabilities are then shifted to the labels' shares among all labelled documents.
    Rows with a null label are ignored; without labels of both kinds the network is untrained
    and scores stay near one half.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    totals = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    network = Network()
    if len(totals) < 2:
        return network
    picked = None
    for label in (0, 1):
        own = known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        picked = own if picked is None else picked.unionByName(own)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy("doc_id").collect()
    truth = np.array([r.quality for r in rows], np.float32)
    network.fit([r.text or "" for r in rows], truth)
    odds = lambda good, bad: np.log((good + 1) / (bad + 1))
    network.shift += odds(totals[1], totals[0]) - odds(truth.sum(), len(truth) - truth.sum())
    return network


def score_texts(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality: whole texts, null as empty.

    Only the text is looked at; every other column is returned as it is.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(text or "") for text in texts], dtype="float64")

    return docs.withColumn("score", score(F.col("text").cast("string")))
