"""Mine phrases whose words occur together more often than their parts suggest.

Phrases are counted in stripes: the words before the last one, the prefix, key a counter
of the words that follow.  The empty prefix counts the single words.  Stripes are added up
element by element, so one table gives the extensions of a phrase, the total of a language
and the most frequent longer phrase around a shorter one.

Only frequent phrases matter, but a task cannot tell from its own texts which ones are frequent, and
nearly all phrases that it sees are rare.  So texts are read four times: for single words, for pairs
and for longer phrases by slots alone, and for the counts of the phrases that remain.  Slots are numbered
by a hash of the phrase and take few bytes to count.  A phrase in a slot with too few occurrences is rare.
Which slots are left travels to all tasks as a bitmap of bounded size.  A slot that holds several phrases costs
some work and never changes a count, since counts are compared again after adding up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.rows import CHUNK_CHARS
from contrail.llm.word_hashes import among, hash_words, scrambled, window_hashes
from contrail.session import ensure_checkpoint_dir

LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))
BREAKS = b".,;:!?\n\x0b\x0c\r"
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
IS_WORD = ~IS_BREAK & ~np.isin(np.arange(256), list(b" \t"))
WORD = re.compile(rb"[^ \t" + BREAKS + rb"]+")

#: Longest phrase in words.
LONGEST = 5
#: A task adds up its counts once it holds this many.
HELD_COUNTS = 2_000_000
#: Long stripes are cut by a hash of the following word, so that no prefix, however common, is added up in one task.
#: That goes for the empty prefix, which every word follows, and for those that start with a word as common as this
#: share of all words.  There are at most 1,000 such words.
FIRST_CUTS = 1024
COMMON_CUTS = 64
COMMON_SHARE = 1000
#: Stripes of several words are added up in this many shares for each language and size, whatever the number of prefixes.
SHARES = 128
#: A bitmap of frequent phrases takes up to this many bits, 32 MB.
MOST_BITS = 1 << 28
#: Slots are added up in blocks of this many, as many as two bytes can number.
BLOCK = 1 << 16

STRIPE = "lang string, prefix binary, cut int, next array<long>, count array<long>"


def chunks(texts: Iterator[tuple[str, bytes]]) -> Iterator[tuple[str, bytes]]:
    """(language, joined texts) in lower case, of a few MB each; a longer text is cut where no phrase goes on."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for lang, text in texts:
        at = 0
        while len(text) - at > CHUNK_CHARS:
            piece = np.frombuffer(text, np.uint8, offset=at + CHUNK_CHARS)
            step = next((i for i in range(0, len(piece), 1 << 16) if IS_BREAK[piece[i : i + (1 << 16)]].any()), None)
            if step is None:
                break
            end = at + CHUNK_CHARS + step + int(IS_BREAK[piece[step : step + (1 << 16)]].argmax()) + 1
            yield lang, text[at:end].translate(LOWER)
            at = end
        held.setdefault(lang, []).append(text[at:])
        sizes[lang] = sizes.get(lang, 0) + len(text) - at
        if sizes[lang] > CHUNK_CHARS:
            yield lang, b"\n".join(held.pop(lang)).translate(LOWER)
            sizes[lang] = 0
    for lang, parts in held.items():
        yield lang, b"\n".join(parts).translate(LOWER)


class Known(NamedTuple):
    """What all tasks know about the phrases that were counted before."""

    frequent: dict[int, np.ndarray]  # for each size, a bitmap of the keys of phrases that may be frequent
    common: np.ndarray  # the keys of the most common words, in order


def phrase_keys(words: np.ndarray, size: int, lang: str) -> np.ndarray:
    """One number for each run of ``size`` words of a language."""
    seed = np.uint64(int.from_bytes(lang.encode("utf-8", "replace")[-8:].rjust(8), "little"))
    return scrambled((words if size == 1 else window_hashes(words, size)) ^ seed)


def is_set(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    slots = keys & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


class Counter:
    """Counts of equal keys, each with a row of values that belong to the key."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, keys: np.ndarray, rows: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
        """Count the keys, once each or as given, and return where each distinct one stands."""
        order = np.argsort(keys)
        ordered = keys[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else order
        if counts is None:
            counts = np.diff(np.append(first, len(keys)))
        elif len(keys):
            counts = np.add.reduceat(counts[order], first)
        self.parts.append((ordered[first], rows[order[first]], counts))
        self.held += len(first)
        return order[first]

    def merge(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Add up equal keys of all parts and return (keys, rows, counts)."""
        parts, self.parts, self.held = self.parts, [], 0
        self.add(*(np.concatenate(column) for column in zip(*parts, strict=True)))
        return self.parts[0]


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(values))


def share_of(rows: np.ndarray, lang: str, common: np.ndarray) -> np.ndarray:
    """The share of the stripe that each phrase, given as a row of word hashes, belongs to."""
    prefix = window_hashes(rows[:, :-1].ravel(), rows.shape[1] - 1)[:: rows.shape[1] - 1]
    cut = np.where(among(phrase_keys(rows[:, 0], 1, lang), common), scrambled(rows[:, -1]) % np.uint64(COMMON_CUTS), np.uint64(0))
    return (scrambled(prefix + cut) % np.uint64(SHARES)).astype(np.int32)


def stripes(lang: str, rows: np.ndarray, counts: np.ndarray, cuts: np.ndarray, words: list[str] | None) -> pa.RecordBatch:
    """Group counted phrases, given as rows of word hashes, by prefix and cut."""
    width = rows.shape[1] - 1
    order = np.lexsort((cuts, *rows[:, :-1].T))
    rows, counts, cuts = rows[order], counts[order], cuts[order]
    prefix = rows[:, :-1]
    new = np.append(True, (cuts[1:] != cuts[:-1]) | (prefix[1:] != prefix[:-1]).any(axis=1))
    first = np.flatnonzero(new)
    data = prefix[first].astype(">u8").tobytes()
    ends = np.arange(len(first) + 1, dtype=np.int32) * 8 * width
    offsets = np.append(first, len(rows))
    columns = [
        pa.array([lang] * len(first), type=pa.string()),
        pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(data)]),
        pa.array(cuts[first]),
        list_array(rows[:, -1].view(np.int64), offsets),
        list_array(counts.astype(np.int64), offsets),
    ]
    names = ["lang", "prefix", "cut", "next", "count"]
    if words is not None:
        columns.append(pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array([words[i] for i in order], pa.string())))
        names.append("word")
    return pa.RecordBatch.from_arrays(columns, names)


def words_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes, np.ndarray, np.ndarray]]:
    """(language, text, word hashes, their places) of the texts in the columns lang and text, a few MB at a time."""
    texts = (pair for b in batches for pair in zip(b["lang"].to_pylist(), b["text"].to_pylist(), strict=True))
    for lang, data in chunks(texts):
        words, places = hash_words(data, IS_WORD)
        if len(words):
            yield lang, data, words, places


def phrases_in(
    batches: Iterator[pa.RecordBatch], sizes: tuple[int, ...], known: Known
) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
    """(language, size, word hashes, where phrases start) for the phrases whose known parts may all be frequent."""
    for lang, data, words, places in words_in(batches):
        breaks = np.cumsum(IS_BREAK[np.frombuffer(data, np.uint8)], dtype=np.int32)[places]
        allowed = {part: is_set(bitmap, phrase_keys(words, part, lang)) for part, bitmap in known.frequent.items()}
        for size in sizes:
            n = len(words) - size + 1
            if n <= 0:
                continue
            keep = breaks[:n] == breaks[size - 1 :]
            for part, frequent in allowed.items():
                for i in range(size - part + 1):
                    keep &= frequent[i : i + n]
            if keep.any():
                yield lang, size, words, np.flatnonzero(keep)


def count_words(texts: DataFrame) -> DataFrame:
    """Stripes of the empty prefix: each task counts the single words of its own texts, with their spelling."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, Counter] = {}
        spelling: dict[str, dict[int, str]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, counter in counters.items():
                keys, rows, counts = counter.merge()
                known = spelling.pop(lang)
                for i in range(0, len(keys), 500_000):
                    some = rows[i : i + 500_000]
                    cuts = (scrambled(some[:, 0]) % np.uint64(FIRST_CUTS)).astype(np.int32)
                    yield stripes(lang, some, counts[i : i + 500_000], cuts, [known[w] for w in some[:, 0].tolist()])
            counters.clear()

        for lang, data, words, places in words_in(batches):
            counter = counters.setdefault(lang, Counter())
            distinct = counter.add(words, words[:, None])
            known = spelling.setdefault(lang, {})
            for word, place in zip(words[distinct].tolist(), places[distinct].tolist(), strict=True):
                if word not in known:
                    known[word] = WORD.match(data, place).group().decode("utf-8", "replace")
            if counter.held > HELD_COUNTS:
                counter.merge()
            if sum(c.held for c in counters.values()) > HELD_COUNTS:
                yield from flush()
        yield from flush()

    return texts.mapInArrow(run, STRIPE + ", word array<string>")


def may_be_frequent(texts: DataFrame, sizes: tuple[int, ...], sent: Broadcast, least: int, total: int) -> np.ndarray:
    """A bitmap of the keys of phrases of the given sizes, set for all that occur ``least`` times or more.

    It has about one bit for each of the ``total`` words, up to the largest bitmap.
    """
    bits = min(MOST_BITS, max(BLOCK, (1 << total.bit_length()) // 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            slots, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            blocks = slots // BLOCK
            first = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
            offsets = np.append(first, len(slots))
            columns = [
                pa.array(blocks[first].astype(np.int32)),
                list_array(slots.astype(np.uint16).view(np.int16), offsets),
                list_array(counts.astype(np.int32), offsets),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["block", "slot", "count"])

        for lang, size, words, at in phrases_in(batches, sizes, sent.value):
            held.append((phrase_keys(words, size, lang)[at] & np.uint64(bits - 1)).astype(np.uint32))
            if sum(map(len, held)) > 4 * HELD_COUNTS:
                yield from flush()
        if held:
            yield from flush()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BLOCK)
        for batch in batches:
            block = batch["block"][0]
            slots = batch["slot"].flatten().to_numpy().view(np.uint16)
            counts += np.bincount(slots, batch["count"].flatten().to_numpy(), BLOCK)
        if (counts >= least).any():
            frequent = np.packbits(counts >= least, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([block.as_py()], pa.int32()), pa.array([frequent])], ["block", "bits"])

    counted = texts.mapInArrow(run, "block int, slot array<short>, count array<int>")
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for block, part in counted.groupBy("block").applyInArrow(add_up, "block int, bits binary").collect():
        bitmap[block * BLOCK // 8 : (block + 1) * BLOCK // 8] = np.frombuffer(part, np.uint8)
    return bitmap


def count_phrases(texts: DataFrame, sizes: tuple[int, ...], sent: Broadcast) -> DataFrame:
    """What each task counts of the phrases of two or more words that may be frequent by the broadcast :class:`Known`.

    A row holds all stripes of one share: the word hashes of its phrases, one phrase after the other, and their counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[tuple[str, int], Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, size), counter in counters.items():
                _, rows, counts = counter.merge()
                shares = share_of(rows, lang, sent.value.common)
                order = np.lexsort((*rows.T[::-1], shares))
                rows, counts, shares = rows[order], counts[order], shares[order]
                first = np.flatnonzero(np.append(True, shares[1:] != shares[:-1]))
                offsets = np.append(first, len(rows))
                columns = [
                    pa.array([lang] * len(first), type=pa.string()),
                    pa.array(np.full(len(first), size, dtype=np.int32)),
                    pa.array(shares[first]),
                    list_array(rows.ravel().view(np.int64), offsets * size),
                    list_array(counts.astype(np.int64), offsets),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "size", "share", "words", "count"])
            counters.clear()

        for lang, size, words, at in phrases_in(batches, sizes, sent.value):
            counter = counters.setdefault((lang, size), Counter())
            counter.add(window_hashes(words, size)[at], words[at[:, None] + np.arange(size)])
            if counter.held > HELD_COUNTS:
                counter.merge()
            if sum(c.held for c in counters.values()) > HELD_COUNTS:
                yield from flush()
        yield from flush()

    return texts.mapInArrow(run, "lang string, size int, share int, words array<long>, count array<long>")


def whole_stripes(partial: DataFrame, least: int) -> DataFrame:
    """Add up the counts of all tasks, share by share: stripes with their entries that occur ``least`` times or more."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter()
        for batch in batches:
            lang, size = batch["lang"][0].as_py(), batch["size"][0].as_py()
            words = batch["words"].flatten().to_numpy().view(np.uint64)
            counter.add(window_hashes(words, size)[::size], words.reshape(-1, size), batch["count"].flatten().to_numpy())
            if counter.held > HELD_COUNTS:
                counter.merge()
        _, rows, counts = counter.merge()
        frequent = counts >= least
        if frequent.any():
            yield stripes(lang, rows[frequent], counts[frequent], np.zeros(frequent.sum(), dtype=np.int32), None)

    merged = partial.groupBy("lang", "size", "share").applyInArrow(add_up, STRIPE)
    return merged.select("lang", "prefix", F.arrays_zip("count", "next").alias("entries")).checkpoint()


def added_up(partial: DataFrame, least: int) -> DataFrame:
    """Merge stripes element by element: the total of each and its entries that occur ``least`` times or more."""
    names = [c for c in ("next", "count", "word") if c in partial.columns]
    entries = partial.repartition("lang", "prefix", "cut").select("lang", "prefix", "cut", F.inline(F.arrays_zip(*names)))
    kinds = [c for c in names if c != "count"]
    counted = entries.groupBy("lang", "prefix", "cut", *kinds).agg(F.sum("count").alias("count"))
    entry = F.when(F.col("count") >= least, F.struct("count", *kinds))
    merged = counted.groupBy("lang", "prefix", "cut").agg(F.sum("count").alias("total"), F.collect_list(entry).alias("entries"))
    return merged.where((F.size("entries") > 0) | (F.length("prefix") == 0)).checkpoint()


def phrase_counts(merged: DataFrame) -> DataFrame:
    """lang, phrase (eight bytes for each word) and count of the entries of merged stripes."""
    last = F.unhex(F.lpad(F.hex("next"), 16, "0"))
    return merged.select("lang", "prefix", F.inline("entries")).select("lang", F.concat("prefix", last).alias("phrase"), "count")


def known_words(words: DataFrame, total: int) -> Known:
    """Which words are frequent, in about 32 bits for each up to the largest bitmap.

    ``total`` is the number of all words.
    """
    bits = min(MOST_BITS, max(1 << 15, 1 << (32 * words.count()).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [
                phrase_keys(np.frombuffer(phrase, ">u8").astype(np.uint64), 1, lang)[0]
                for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist(), strict=True)
            ]
            slots = np.array(keys, dtype=np.uint64) & np.uint64(bits - 1)
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64) + 1)], ["slot"])

    slots = words.select("lang", "phrase").mapInArrow(run, "slot long")
    blocks = slots.groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for block, part in blocks.toLocalIterator():
        start = (block - 1) * 4096
        bitmap[start : start + 4096] = np.frombuffer(part, np.uint8)[: len(bitmap) - start]
    common = [
        phrase_keys(np.frombuffer(r.phrase, ">u8").astype(np.uint64), 1, r.lang)[0]
        for r in words.where(F.col("count") * COMMON_SHARE >= total).collect()
    ]
    return Known({1: bitmap}, np.sort(np.array(common, dtype=np.uint64)))


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two or more words with the counts of their parts at the weakest cut and its score.

    The score of a cut is floor(1000 * a * n / (l * r)), in exact decimal arithmetic.  Phrases inside
    a longer one that is as frequent are left out.  It is enough to look at phrases with one more word,
    since those in between are at least as frequent as the longer one.
    """
    size = (F.length("phrase") / 8).cast("int")
    several = phrases.where(F.length("phrase") > 8)
    shorter = F.array(F.expr("substring(phrase, 1, length(phrase) - 8)"), F.expr("substring(phrase, 9)"))
    around = several.select("lang", F.explode(shorter).alias("phrase"), F.col("count").alias("longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = several.join(around, ["lang", "phrase"], "left").where("longer is null or longer < count")

    cuts = kept.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = cuts.withColumns({"head": F.expr("substring(phrase, 1, 8 * k)"), "rest": F.expr("substring(phrase, 8 * k + 1)")})
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    rests = phrases.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    joined = parts.join(heads, ["lang", "head"]).join(rests, ["lang", "rest"]).join(totals, "lang")
    score = F.expr("(1000 * cast(a as decimal(19)) * cast(n as decimal(15))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("cut")
    return joined.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def spelled_out(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Replace the word hashes of each phrase by the words, joined by blanks."""
    places = F.sequence(F.lit(0), (F.length("phrase") / 8).cast("int") - 1)
    singles = phrases.select("lang", "phrase", F.explode(places).alias("place")).withColumn(
        "one", F.expr("substring(phrase, 8 * place + 1, 8)")
    )
    spelled = singles.join(words, ["lang", "one"]).groupBy("lang", "phrase").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("text")
    )
    return phrases.join(spelled, ["lang", "phrase"]).withColumn("phrase", F.col("text")).drop("text")


def mine_phrases(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of each language, by how much more often they occur than expected.

    ``docs`` has the columns lang and text; others are ignored.  A phrase needs ``least``
    occurrences and lies between marks of punctuation and line ends.  Returns lang, rank, phrase,
    its count a, the counts l and r of the two parts at its weakest cut, the number n of words of
    the language, and the score.  Equal scores rank by count, then by spelling.

    A null language is read as ``und``.  Null and empty texts hold no words, repeated rows count
    again, and an empty table or one without frequent phrases gives no rows.  Words are told apart by
    64-bit hashes.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    single = added_up(count_words(texts), least)
    words = phrase_counts(single)
    total = single.agg(F.sum("total")).first()[0] or 0
    known = known_words(words, total)
    send = docs.sparkSession.sparkContext.broadcast
    for sizes in ((2,), tuple(range(3, LONGEST + 1))):
        frequent = may_be_frequent(texts, sizes, send(known), least, total)
        known = known._replace(frequent=known.frequent | dict.fromkeys(sizes, frequent))
    several = whole_stripes(count_phrases(texts, tuple(range(2, LONGEST + 1)), send(known)), least)
    phrases = words.unionByName(phrase_counts(several))

    totals = single.groupBy("lang").agg(F.sum("total").alias("n"))
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = scored(phrases, totals).withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= top).drop("rank")
    spelling = single.select("lang", F.inline("entries")).select("lang", F.unhex(F.lpad(F.hex("next"), 16, "0")).alias("one"), "word")
    ranked = spelled_out(best.checkpoint(), spelling).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    )
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
