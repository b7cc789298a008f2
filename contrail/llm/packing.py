"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents longer than a sequence are cut into full sequences and a rest.  How
the pieces are combined is a cutting-stock problem over the histogram of their
lengths, which stays small whatever the corpus holds: a linear program weighs
patterns (which lengths share a sequence), and a knapsack dynamic program prices new
patterns until none helps.  The rounded patterns are then dealt to the ranked
pieces of each length in Spark.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.rows import CHUNK_CHARS
from contrail.llm.token_ids import batch_tokenizer
from contrail.session import ensure_checkpoint_dir

#: Lengths are grouped into classes of this many tokens, which bounds the linear program.
GRAIN = 16
#: The linear program is solved once no pattern can save more than this share of the sequences.
GAP = 0.002
#: Pieces of one class are ranked in groups of about this many.
RANKED_TOGETHER = 100_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int, keep_ids: bool) -> DataFrame:
    """The pieces of every document's ids, with ``end_id`` after the last: at most ``length`` ids each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = batch_tokenizer(tokenizer)
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids
        for batch in batches:
            for part in split_by_size(batch, "text"):
                columns: list[list] = [[] for _ in names]
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode_texts(part["text"]), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), length):
                        piece = ids[start : start + length]
                        row = (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), piece.astype(np.int32))
                        for column, value in zip(columns, row):
                            column.append(value)
                types = [pa.int64()] * 5 + [pa.list_(pa.int32())] * keep_ids
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES + ", ids array<int>" * keep_ids)


def split_by_size(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about CHUNK_CHARS bytes of text each, one row at least."""
    sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        before = sizes[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(sizes, before + CHUNK_CHARS, side="right")))
        yield batch.slice(at, upto - at)
        at = upto


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the pattern of sizes 1..capacity with the highest total price; prices[s - 1] is size s."""
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        totals = prices[:room] + value[room - 1 :: -1][:room]
        top = int(totals.argmax())
        if totals[top] > value[room - 1]:
            value[room], last[room] = totals[top], top + 1
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(capacity, dtype=np.int64), capacity
    while room > 0:
        if last[room]:
            pattern[last[room] - 1] += 1
            room -= last[room]
        else:
            room -= 1
    return float(value[capacity]), pattern


def cutting_patterns(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that together they hold exactly ``demand[s - 1]`` items of every size s.

    Column generation with the revised simplex method: the basis starts with one
    pattern per size, and each round adds the pattern that the knapsack prices
    above one sequence.  Fractions are rounded down; first-fit decreasing packs the
    few items left over.
    """
    sizes = np.flatnonzero(demand)
    patterns: list[tuple[np.ndarray, int]] = []
    left = demand.astype(np.int64).copy()
    if len(sizes):
        row_of = {int(s): i for i, s in enumerate(sizes)}
        basis = []
        for s in sizes:
            pattern = np.zeros(capacity, dtype=np.int64)
            pattern[s] = capacity // (s + 1)
            basis.append(pattern)
        inverse = np.diag([1.0 / basis[i][s] for i, s in enumerate(sizes)])
        amount = inverse @ demand[sizes].astype(float)
        prices = np.zeros(capacity)
        for _ in range(40 * len(sizes)):
            prices[sizes] = np.maximum(inverse.sum(0), 0)
            worth, pattern = best_pattern(prices, capacity)
            if worth <= 1 + GAP:
                break
            pattern[[s for s in np.flatnonzero(pattern) if int(s) not in row_of]] = 0
            direction = inverse @ pattern[sizes]
            usable = direction > 1e-9
            if not usable.any():
                break
            ratios = np.where(usable, amount / np.where(usable, direction, 1), np.inf)
            leave = int(ratios.argmin())
            step = ratios[leave]
            pivot = inverse[leave] / direction[leave]
            inverse -= np.outer(direction, pivot)
            inverse[leave] = pivot
            amount = np.maximum(amount - step * direction, 0)
            amount[leave] = step
            basis[leave] = pattern
        for pattern, x in sorted(zip(basis, amount, strict=True), key=lambda b: -b[1]):
            held = pattern > 0
            copies = min(int(x + 1e-6), int((left[held] // pattern[held]).min()))
            if copies:
                patterns.append((pattern, copies))
                left -= copies * pattern
    open_bins: list[tuple[int, np.ndarray]] = []
    for s in np.flatnonzero(left)[::-1]:
        for _ in range(int(left[s])):
            fit = min((b for b in range(len(open_bins)) if open_bins[b][0] > s), key=lambda b: open_bins[b][0], default=None)
            if fit is None:
                open_bins.append((capacity, np.zeros(capacity, dtype=np.int64)))
                fit = len(open_bins) - 1
            open_bins[fit][1][s] += 1
            open_bins[fit] = (open_bins[fit][0] - int(s) - 1, open_bins[fit][1])
    same = Counter(b.tobytes() for _, b in open_bins)
    return patterns + [(np.frombuffer(b, dtype=np.int64), n) for b, n in same.items()]


@dataclass
class Dealing:
    """For every size class, which ranks go to which sequences: runs of ranks sorted by class and first rank."""

    class_of: np.ndarray
    first_rank: np.ndarray
    per_sequence: np.ndarray
    first_sequence: np.ndarray

    @classmethod
    def of(cls, patterns: list[tuple[np.ndarray, int]]) -> "Dealing":
        runs, used, sequence = [], Counter(), 0
        for pattern, copies in patterns:
            for s in np.flatnonzero(pattern):
                runs.append((int(s) + 1, used[int(s)], int(pattern[s]), sequence))
                used[int(s)] += copies * int(pattern[s])
            sequence += copies
        table = np.array(sorted(runs), dtype=np.int64).reshape(len(runs), 4)
        return cls(*table.T)

    def sequences(self, size: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The sequence of each piece, given its size class and its rank in it."""
        key = self.class_of.astype(float) * 2.0**40 + self.first_rank
        run = np.searchsorted(key, size.astype(float) * 2.0**40 + rank, side="right") - 1
        return self.first_sequence[run] + (rank - self.first_rank[run]) // self.per_sequence[run]


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, keep_ids: bool = False
) -> DataFrame:
    """One row per piece of a document: where its ids start, how many, and where they lie in which sequence.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can
    read.  Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset, and the ids themselves with ``keep_ids``.  A null or empty text is the
    end id alone.  Repeated rows are packed as often as they occur, equal lengths are
    ranked by id, an empty table gives no rows, and other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, length, end_id, keep_ids)
    pieces = pieces.withColumn("size", F.expr(f"(length + {GRAIN - 1}) div {GRAIN}")).checkpoint()
    capacity = length // GRAIN
    demand = np.zeros(capacity, dtype=np.int64)
    for size, count in pieces.groupBy("size").count().collect():
        demand[size - 1] = count
    dealing = Dealing.of(cutting_patterns(demand, capacity))

    groups = max(1, int(demand.max(initial=0)) // RANKED_TOGETHER)
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = (
        pieces.groupBy("size", "group")
        .agg(F.count("*").alias("held"))
        .withColumn("before", F.sum("held").over(Window.partitionBy("size").orderBy("group")) - F.col("held"))
        .drop("held")
    )
    inside = Window.partitionBy("size", "group").orderBy("doc_id", "start", "length", "ids_crc32")
    ranked = pieces.withColumn("place", F.row_number().over(inside) - 1).join(before, ["size", "group"])

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, rank: pd.Series) -> pd.Series:
        return pd.Series(dealing.sequences(size.to_numpy(), rank.to_numpy()))

    placed = ranked.withColumn("sequence_id", sequence_of("size", F.col("before") + F.col("place")))
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "place", "before")
    earlier = F.coalesce(F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.withColumn("offset", earlier).drop("size", "group", "place", "before")
