"""Score the quality of whole texts with a small convolutional network over their bytes.

Bytes are embedded, learned filters run over windows of eight bytes every two
bytes, and the strongest answer of each filter over the whole text feeds one
logistic unit.  A text is read in overlapping chunks, so memory stays bounded and
every window of a long text is seen.  Training and scoring are plain numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from contrail.llm.rows import crc_fold, fit_in_task, labelled_sample

WIDTH, STRIDE, DEPTH, FILTERS = 8, 2, 8, 16
#: Bytes per chunk; neighbouring chunks share WIDTH bytes, so no window is lost at a seam.
CHUNK = 1 << 15


@dataclass
class ByteNetwork:
    """embed: 256 x DEPTH; filters: WIDTH*DEPTH x FILTERS; bias and out: FILTERS; intercept."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    intercept: float

    def strongest(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest answer of each filter over all windows, and the byte where that window starts."""
        best, where = np.full(FILTERS, -np.inf, dtype=np.float32), np.zeros(FILTERS, dtype=np.int64)
        for at in range(0, max(1, len(data) - WIDTH + STRIDE), CHUNK - WIDTH):
            vectors = self.embed[data[at : at + CHUNK]]
            for phase in range(0, WIDTH, STRIDE):
                count = (len(vectors) - phase) // WIDTH
                if count <= 0:
                    continue
                answers = vectors[phase : phase + count * WIDTH].reshape(count, WIDTH * DEPTH) @ self.filters
                top = answers.argmax(0)
                value = answers[top, np.arange(FILTERS)]
                better = value > best
                best[better], where[better] = value[better], at + phase + top[better] * WIDTH
        return best, where

    def score(self, text: str | None) -> float:
        """Probability of good quality."""
        best, _ = self.strongest(as_bytes(text))
        return float(1 / (1 + np.exp(-np.clip(self.intercept + np.tanh(best + self.bias) @ self.out, -40, 40))))


def as_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text between blanks, at least one window long."""
    data = b"  " + (text or "").encode("utf-8", "replace") + b" " * WIDTH
    return np.frombuffer(data, dtype=np.uint8)


def fit(sample: pd.DataFrame, epochs: int = 10, batch: int = 16, rate: float = 0.01, seed: int = 3) -> ByteNetwork:
    """Train by gradient descent with adaptive steps; max-pooling sends each gradient to one window per filter.

    Without rows of both labels the network gives the smoothed share of good rows.
    """
    rng = np.random.default_rng(seed)
    labels = sample["label"].to_numpy(dtype=np.float32) if len(sample) else np.empty(0, dtype=np.float32)
    positive = float(labels.sum())
    net = ByteNetwork(
        rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
        rng.normal(0, 0.15, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
        np.full(FILTERS, -1.0, dtype=np.float32),
        np.zeros(FILTERS, dtype=np.float32),
        float(np.log((positive + 1) / (len(labels) - positive + 1))),
    )
    if positive in (0.0, float(len(labels))):
        return net
    net.out = rng.normal(0, 0.3, FILTERS).astype(np.float32)
    texts = [as_bytes(t) for t in sample["text"]]
    parts = ("embed", "filters", "bias", "out", "intercept")
    first = {p: np.zeros_like(getattr(net, p), dtype=np.float32) for p in parts}
    second = {p: np.zeros_like(getattr(net, p), dtype=np.float32) for p in parts}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for k in range(0, len(order), batch):
            gradient = {p: np.zeros_like(first[p]) for p in parts}
            rows = order[k : k + batch]
            for i in rows:
                best, where = net.strongest(texts[i])
                hidden = np.tanh(best + net.bias)
                error = float(1 / (1 + np.exp(-np.clip(net.intercept + hidden @ net.out, -40, 40))) - labels[i])
                back = error * net.out * (1 - hidden**2)
                windows = texts[i][where[:, None] + np.arange(WIDTH)]
                gradient["intercept"] += error
                gradient["out"] += error * hidden
                gradient["bias"] += back
                gradient["filters"] += (net.embed[windows].reshape(FILTERS, -1) * back[:, None]).T
                np.add.at(gradient["embed"], windows, (net.filters.T * back[:, None]).reshape(FILTERS, WIDTH, DEPTH))
            step += 1
            for p in parts:
                g = gradient[p] / len(rows)
                first[p] = 0.9 * first[p] + 0.1 * g
                second[p] = 0.99 * second[p] + 0.01 * g * g
                slope = (first[p] / (1 - 0.9**step)) / (np.sqrt(second[p] / (1 - 0.99**step)) + 1e-7)
                setattr(net, p, getattr(net, p) - np.float32(rate * (1 - 0.8 * epoch / epochs)) * slope)
    net.intercept = float(net.intercept)
    return net


def train(docs: DataFrame, labels: DataFrame, fold: int = 0, folds: int = 5, rows: int = 4_000) -> ByteNetwork:
    """Fit on about ``rows`` labelled texts at most; rows of the held-out fold are never used."""
    return fit_in_task(labelled_sample(docs, labels, "quality", fold, folds, rows), fit)


def score_column(net: ByteNetwork, text: Column) -> Column:
    """The quality of a text column, 0 to 1; null counts as empty."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([net.score(t) for t in texts], dtype="float64")

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from ``threshold`` on).

    Held-out rows are those the network never learnt from.  Null and empty texts
    are scored like a blank text.  Repeated rows give repeated results, an empty
    table gives none, and other columns are ignored.
    """
    scored = docs.select(
        "doc_id",
        (crc_fold("doc_id", 5) == 0).alias("held_out"),
        score_column(train(docs, labels), F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
