"""Score the toxicity of whole texts with character n-grams.

Features are the hashed byte n-grams that occur in a text.  Each is scaled by its
naive Bayes log-count ratio, how much more often toxic texts hold it than others,
and a regularised logistic regression weighs the scaled features.  Only n-grams
with a telling ratio are kept, so the model is a short list of weights and
scoring is a table lookup per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from contrail.llm.rows import crc_fold, fit_in_task, labelled_sample

TABLE_BITS = 20
ORDERS = (6, 7)
#: Everything but letters and digits becomes a blank, and A-Z becomes a-z.
FOLD = bytes(
    i + 32 if 65 <= i <= 90 else i if chr(i).isalnum() and i < 128 or i >= 128 else 32 for i in range(256)
)
MULTIPLIER = np.uint32(0x9E3779B1)
#: A text is handled in pieces of this many bytes that overlap by the longest n-gram.
PIECE = 1 << 20


def ngram_slots(text: str | None) -> list[np.ndarray]:
    """Table slots of all byte n-grams of a text, in pieces; the text is framed by blanks so that its ends count."""
    data = b" " + (text or "").encode("utf-8", "replace").translate(FOLD) + b" "
    pieces = []
    for at in range(0, len(data), PIECE):
        b = np.frombuffer(data[at : at + PIECE + max(ORDERS) - 1], dtype=np.uint8).astype(np.uint32)
        rolling = np.zeros(len(b), dtype=np.uint32)
        for n in range(1, max(ORDERS) + 1):
            if n > len(b):
                break
            rolling = rolling[: len(b) - n + 1] * np.uint32(0x01000193) + b[n - 1 :]
            if n in ORDERS:
                pieces.append((rolling * MULTIPLIER) >> np.uint32(32 - TABLE_BITS))
    return pieces


@dataclass
class NgramModel:
    """Weights of the kept n-gram slots and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Which slots are kept, and the weight of every slot."""
        dense = np.zeros(1 << TABLE_BITS, dtype=np.float32)
        dense[self.slots] = self.weights
        return dense != 0, dense

    def score(self, text: str | None, table: tuple[np.ndarray, np.ndarray]) -> float:
        """Probability that the text is toxic; every kept n-gram counts once, however often it occurs."""
        kept, weights = table
        held = [slots[kept[slots]] for slots in ngram_slots(text)]
        present = np.unique(np.concatenate(held)) if held else np.empty(0, dtype=np.uint32)
        return sigmoid(self.intercept + float(weights[present].sum(dtype=np.float64)))


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -40, 40))))


def fit(
    sample: pd.DataFrame, kept: int = 5_000, smoothing: float = 1.0, penalty: float = 0.02, steps: int = 150
) -> NgramModel:
    """Train on texts with labels 0 and 1.  Without rows of both labels the model gives the smoothed share of toxic rows."""
    labels = sample["label"].to_numpy(dtype=float) if len(sample) else np.empty(0)
    positive, negative = float(labels.sum()), float(len(labels) - labels.sum())
    prior = float(np.log((positive + 1) / (negative + 1)))
    if not positive or not negative:
        return NgramModel(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.float32), prior)
    counts = np.zeros((2, 1 << TABLE_BITS), dtype=np.int32)
    rows = []
    for text, label in zip(sample["text"], labels, strict=True):
        present = np.unique(np.concatenate(ngram_slots(text) or [np.empty(0, dtype=np.uint32)]))
        counts[int(label), present] += 1
        rows.append(present)
    ratio = np.log((counts[1] + smoothing) / (positive + 2 * smoothing)) - np.log((counts[0] + smoothing) / (negative + 2 * smoothing))
    telling = np.abs(ratio) * np.sqrt(counts.sum(0))
    slots = np.sort(np.argpartition(-telling, kept)[:kept])
    place = np.full(1 << TABLE_BITS, -1, dtype=np.int32)
    place[slots] = np.arange(len(slots))
    columns = [place[r][place[r] >= 0] for r in rows]
    row = np.repeat(np.arange(len(rows)), [len(c) for c in columns])
    column = np.concatenate(columns)
    value = ratio[slots][column]
    scale = 1 / max(1.0, float(np.sqrt(np.bincount(row, value**2, len(rows)).mean())))
    value = value * scale

    weights, intercept = np.zeros(len(slots)), prior
    gradient_1, gradient_2 = np.zeros(len(slots) + 1), np.zeros(len(slots) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, value * weights[column], len(rows)) + intercept
        error = 1 / (1 + np.exp(-np.clip(margin, -40, 40))) - labels
        gradient = np.append(np.bincount(column, value * error[row], len(slots)) + penalty * weights, error.sum()) / len(rows)
        gradient_1 = 0.9 * gradient_1 + 0.1 * gradient
        gradient_2 = 0.99 * gradient_2 + 0.01 * gradient**2
        change = 0.1 * (gradient_1 / (1 - 0.9**step)) / (np.sqrt(gradient_2 / (1 - 0.99**step)) + 1e-8)
        weights, intercept = weights - change[:-1], intercept - float(change[-1])
    return NgramModel(slots, (weights * ratio[slots] * scale).astype(np.float32), intercept)


def train(docs: DataFrame, labels: DataFrame, fold: int = 2, folds: int = 4, rows: int = 12_000) -> NgramModel:
    """Fit on about ``rows`` labelled texts at most; rows of the held-out fold are never used."""
    return fit_in_task(labelled_sample(docs, labels, "toxic", fold, folds, rows), fit)


def score_column(model: NgramModel, text: Column) -> Column:
    """The toxicity of a text column, 0 to 1; null counts as empty."""

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.table()
        for texts in batches:
            yield pd.Series([model.score(t, table) for t in texts], dtype="float64")

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from ``threshold`` on).

    Held-out rows are those the model never learnt from.  Null and empty texts get
    the score of a text without telling n-grams.  Repeated rows give repeated
    results, an empty table gives none, and other columns are ignored.
    """
    scored = docs.select(
        "doc_id",
        (crc_fold("doc_id", 4) == 2).alias("held_out"),
        score_column(train(docs, labels), F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
