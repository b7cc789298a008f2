"""Find documents that contain benchmark items, verbatim or with other numbers, names and units.

Items and documents are read as templates: numbers, capitalised names and units
after numbers become typed placeholders.  Windows of five template words are
joined by hash.  A document is reported for an item if it has most of the item's
windows and if the placeholders are filled consistently: each name or number of the
item stands for one value in the document.  Windows of the plain lower-case words
are joined as well, so a copy in capitals is found too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.word_hashes import among, hash_words, scrambled, window_hashes
from contrail.session import ensure_checkpoint_dir

WIDTH = 5
#: A template window says something only if at least this many of its words are no placeholders.
LITERAL_WORDS = 2
#: Up to this many distinct benchmark windows (8 bytes each) are sent to the tasks to drop other windows early.
SENT_WINDOWS = 1_000_000

LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))
IS_WORD = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])
IS_DIGIT = np.array([48 <= i <= 57 for i in range(256)])
IS_UPPER = np.array([65 <= i <= 90 for i in range(256)])
BETWEEN_DIGITS = re.compile(rb"(?<=[0-9])[.,](?=[0-9])")

#: Units of length, mass, volume, time, money, speed and energy.
UNITS = (
    "mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ton tons tonne tonnes "
    "ounce ounces oz pound pounds lb lbs ml l liter liters litre litres gallon gallons second seconds sec minute minutes min "
    "hour hours h day days week weeks month months year years cent cents dollar dollars euro euros usd eur gbp percent "
    "kmh mph watt watts kw kwh joule joules volt volts degree degrees"
)
UNIT_HASHES = np.sort(hash_words(UNITS.encode(), IS_WORD)[0])
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def template(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(plain word hashes, template words): numbers, names and units are replaced by their type."""
    data = (text or "").encode("utf-8", "replace")
    data = BETWEEN_DIGITS.sub(b"", data)
    plain, places = hash_words(data.translate(LOWER), IS_WORD)
    if not len(plain):
        return plain, plain
    raw = np.frombuffer(data + b"  ", dtype=np.uint8)
    number = IS_DIGIT[raw[places]]
    name = IS_UPPER[raw[places]] & IS_WORD[raw[places + 1]] & ~IS_UPPER[raw[places + 1]]
    after_number = np.concatenate([[False], number[:-1]])
    unit = np.zeros(len(plain), dtype=bool)
    candidates = np.flatnonzero(after_number)
    unit[candidates] = among(plain[candidates], UNIT_HASHES)
    words = plain.copy()
    words[name], words[unit], words[number] = NAME, UNIT, NUMBER
    return plain, words


class KeySet:
    """A fixed set of 64-bit keys.  A table over their low bits turns most others away before the exact search."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.sort(keys)
        self.mask = np.uint64((1 << max(16, (16 * len(keys)).bit_length())) - 1)
        self.maybe = np.zeros(int(self.mask) + 1, dtype=bool)
        self.maybe[self.keys & self.mask] = True

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The positions in ``keys`` of those that the set holds."""
        at = np.flatnonzero(self.maybe[keys & self.mask])
        return at[among(keys[at], self.keys)]


def windows(text: str | None, known: KeySet | None) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """(keys, word positions, placeholder values) of a text's plain and template windows, only those in ``known`` if given."""
    plain, words = template(text)
    count = max(0, len(plain) - WIDTH + 1)
    if not count:
        return np.empty(0, np.uint64), np.empty(0, np.int64), []
    as_template = scrambled(window_hashes(words, WIDTH) + np.uint64(1))
    keys = np.concatenate([window_hashes(plain, WIDTH), as_template])
    chosen = np.arange(2 * count) if known is None else known.places(keys)
    slots = (words[chosen[:, None] % count + np.arange(WIDTH)] <= UNIT).sum(1)
    chosen = chosen[(chosen < count) | ((slots > 0) & (WIDTH - slots >= LITERAL_WORDS))]
    values = np.where(words <= UNIT, plain, np.uint64(0)).view(np.int64)
    filled = [values[i - count : i - count + WIDTH].tolist() if i >= count else [] for i in chosen]
    return keys[chosen], chosen % count, filled


def window_table(texts: DataFrame, known=None) -> DataFrame:
    """Windows of a table with columns id and text: id, place, key, filled and windows (how many places the text has)."""
    schema = "id long, place long, key long, filled array<long>, windows long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = KeySet(known.value) if known is not None else None
        for batch in batches:
            ids, places, keys, filled, counts = [], [], [], [], []
            for own_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                own_keys, own_places, own_filled = windows(text, wanted)
                ids += [own_id] * len(own_keys)
                places.append(own_places)
                keys.append(own_keys.view(np.int64))
                filled += own_filled
                counts += [int(own_places.max()) + 1 if len(own_places) else 0] * len(own_keys)
            if ids:
                arrays = [pa.array(ids, pa.int64()), pa.array(np.concatenate(places)), pa.array(np.concatenate(keys))]
                arrays += [pa.array(filled, pa.list_(pa.int64())), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "place", "key", "filled", "windows"])

    return texts.select("id", "text").mapInArrow(run, schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8, consistency: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that it contains: doc_id, item_id, coverage and consistency.

    ``coverage`` is the share of the item's windows that the document has;
    ``consistency`` the share of placeholder values that follow one assignment.
    Items of fewer than five words say too little and are skipped, as are null texts.
    Repeated document or item rows give one row per pair of ids; rows without an id,
    empty tables and other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    items = window_table(benchmark.where("item_id is not null").selectExpr("cast(item_id as long) as id", "text"))
    items = items.selectExpr("id as item_id", "place as item_place", "key", "filled as item_filled", "windows").dropDuplicates(
        ["item_id", "item_place", "key"]
    )
    keys = items.select("key").distinct()
    known = None
    if keys.count() <= SENT_WINDOWS:
        held = np.array([r[0] for r in keys.collect()], dtype=np.int64).view(np.uint64)
        known = spark.sparkContext.broadcast(held)
    read = window_table(docs.where("doc_id is not null").selectExpr("doc_id as id", "text"), known)
    # Read twice below; the few windows that documents share with items are kept, so texts are read once.
    met = read.select(F.col("id").alias("doc_id"), "place", "key", "filled").join(items, "key").checkpoint()

    covered = (
        met.groupBy("doc_id", "item_id", "item_place")
        .agg(F.max("windows").alias("windows"))
        .groupBy("doc_id", "item_id")
        .agg((F.count("*") / F.max("windows")).alias("coverage"))
        .where(F.col("coverage") >= coverage)
    )
    # Within one alignment of item and document, count how often each item value meets each document value.
    pair = F.explode(F.arrays_zip(F.col("item_filled").alias("item"), F.col("filled").alias("own")))
    values = met.where(F.size("filled") > 0).select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"), pair.alias("pair"))
    consistent = (
        values.where("pair.item <> 0")
        .groupBy("doc_id", "item_id", "shift", F.col("pair.item").alias("item"), F.col("pair.own").alias("own"))
        .count()
        .groupBy("doc_id", "item_id", "shift", "item")
        .agg(F.max("count").alias("agreeing"), F.sum("count").alias("all"))
        .groupBy("doc_id", "item_id")
        .agg((F.sum("agreeing") / F.sum("all")).alias("consistency"))
    )
    return (
        covered.join(consistent, ["doc_id", "item_id"], "left")
        .withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
        .where(F.col("consistency") >= consistency)
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item; rows without a doc_id stay.  Columns stay as they are."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
