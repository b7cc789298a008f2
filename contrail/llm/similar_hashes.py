"""Group near-duplicate texts by SimHash fingerprints that differ in few bits.

A 64-bit fingerprint is cut into three segments.  If two fingerprints differ in at
most four bits, one segment differs in at most one.  So every fingerprint is
indexed under each segment with each of its bits left out, 64 keys in all; close
fingerprints share a key, an equality join finds them, and the full distance is checked.

Equal fingerprints are folded first.  Within a key, links are kept as a
forest rather than as all pairs, and a key with very many fingerprints is split into
pairs of blocks, so no link between different fingerprints is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import smallest_reachable
from contrail.llm.rows import map_rows
from contrail.session import ensure_checkpoint_dir

LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))
SEED = 42
#: How often each bit is set in each byte value.
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
#: Shingles hashed at a time.
BLOCK_OF_SHINGLES = 100_000
#: Fingerprints of one key that are compared in one task.
BLOCK = 20_000
#: Keys with at most this many fingerprints are compared all at once.
FEW = 6


def simhash(text: str | None, shingle: int = 4) -> int:
    """Unsigned 64-bit fingerprint: a bit is set if it is set in over half of the hashes of the word shingles.

    A text of fewer words is one shingle; one without words has fingerprint zero.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle + 1)
    starts, ends = starts[:count], ends[-count:]
    hashed, totals = xxhash.xxh64_intdigest, np.zeros((8, 8), dtype=np.int64)
    for at in range(0, count, BLOCK_OF_SHINGLES):
        cuts = zip(starts[at : at + BLOCK_OF_SHINGLES].tolist(), ends[at : at + BLOCK_OF_SHINGLES].tolist(), strict=True)
        octets = np.array([hashed(joined[a:b], SEED) for a, b in cuts], dtype="<u8").view(np.uint8).reshape(-1, 8)
        for i in range(8):
            totals[i] += np.bincount(octets[:, i], minlength=256) @ BITS
    return int(np.packbits(2 * totals.ravel() > count, bitorder="little").view("<u8")[0])


def segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, bits) of as few segments as leave one with at most one differing bit."""
    count = distance // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def wildcard_keys(prints: np.ndarray, distance: int) -> np.ndarray:
    """A row of 64 keys per fingerprint: its segment with one bit left out, and which bit that is."""
    keys = np.empty((len(prints), 64), dtype=np.uint64)
    for first, bits in segments(distance):
        part = (prints >> np.uint64(first)) & np.uint64((1 << bits) - 1)
        for bit in range(bits):
            low = part & np.uint64((1 << bit) - 1)
            high = (part >> np.uint64(bit + 1)) << np.uint64(bit)
            keys[:, first + bit] = (np.uint64(first + bit) << np.uint64(57)) | high | low
    return keys


def index_variants(prints: DataFrame, distance: int) -> DataFrame:
    """The index: one row (key, print) per fingerprint and left-out bit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["print"].to_numpy().view(np.uint64)
            keys = wildcard_keys(own, distance).ravel().view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(own, 64).view(np.int64))], ["key", "print"])

    return prints.select("print").mapInArrow(run, "key long, print long")


def forest(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all of ``prints`` connected by steps of at most ``distance`` bits: one per newly reached print."""
    left = prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                found = left[near]
                yield np.full(len(found), at), found
                reached.extend(found)
                left = left[~near]


def links_in_groups(group: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within runs of equal ``group`` numbers."""
    borders = np.flatnonzero(np.diff(group, prepend=group[0] - 1, append=group[-1] + 1))
    sizes = np.diff(borders)
    small = np.repeat((sizes > 1) & (sizes <= FEW), sizes)
    for step in range(1, FEW):
        both = np.flatnonzero(small[step:] & (group[step:] == group[:-step]))
        near = both[np.bitwise_count(prints[both] ^ prints[both + step]) <= distance]
        if len(near):
            yield prints[near], prints[near + step]
    for k in np.flatnonzero(sizes > FEW):
        yield from forest(prints[borders[k] : borders[k + 1]], distance)


def close_pairs(prints: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``print`` reachable by steps of at most ``distance`` bits."""
    variants = index_variants(prints, distance)
    crowded = variants.groupBy("key").count().where(F.col("count") > block)
    blocks = F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    # A crowded key becomes one group per pair of its blocks, so every two of its fingerprints still meet.
    pairs = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.transform(
            F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")),
            lambda other: F.least(other, F.col("own")) * F.col("blocks") + F.greatest(other, F.col("own")),
        )
    )
    grouped = (
        variants.join(crowded, "key", "left")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .select("key", "print", F.explode(pairs).alias("pair"))
        .repartition("key", "pair")
        .sortWithinPartitions("key", "pair")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.empty(0, np.int64)] * 3

        def found(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            key, own_print, pair = columns
            if len(key) < 2:
                return
            new = (np.diff(key) != 0) | (np.diff(pair) != 0)
            group = np.concatenate([[0], np.cumsum(new)])
            links = list(links_in_groups(group, own_print.view(np.uint64), distance))
            if links:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*links, strict=True))
                unique = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(unique[0]), pa.array(unique[1])], ["a", "b"])

        for batch in batches:
            columns = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
            # The last group may go on in the next batch.
            last = np.flatnonzero((columns[0] != columns[0][-1]) | (columns[2] != columns[2][-1]))
            cut = last[-1] + 1 if len(last) else 0
            held = [c[cut:] for c in columns]
            yield from found([c[:cut] for c in columns])
        yield from found(held)

    return grouped.mapInArrow(run, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, block: int = BLOCK) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    component_id is the smallest doc_id that a document reaches over links.  Null and
    empty texts have fingerprint zero and are linked like any other.  Repeated rows
    give repeated results.  A row without a doc_id belongs to its component but never names it.
    An empty table gives no rows, and other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def make():
        def hashed(doc_id, text):
            value = simhash(text, shingle)
            return doc_id, value - (1 << 64) if value >> 63 else value

        return hashed

    prints = map_rows(docs, ["doc_id", "text"], "doc_id long, print long", make).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = smallest_reachable(close_pairs(distinct, distance, block))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(named, "root").select("print", "component_id")
    return prints.join(components, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents with one row of each near-duplicate group: the one with the smallest doc_id.

    Columns stay as they are.  Of rows with the same doc_id one stays.  Rows without
    a doc_id stay only if their group has no row with one, once per text.
    """
    groups = group_near_duplicates(docs, shingle, distance)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    nameless = docs.where("doc_id is null")
    if nameless.isEmpty():
        return named
    alone = groups.where("component_id is null").select("fingerprint").distinct()
    own = F.udf(lambda text: f"{simhash(text, shingle):016x}")
    kept_nameless = nameless.withColumn("_print", own("text")).join(alone.withColumnRenamed("fingerprint", "_print"), "_print", "left_semi")
    return named.unionByName(kept_nameless.dropDuplicates(["_print"]).drop("_print"))
