"""Fingerprint documents by their telling terms, with DataFrame functions only.

Terms that occur in too many or too few documents say little about which text
this is; those between form the lexicon.  A fingerprint holds one hash of all
lexicon terms of a text and one for each of several random parts of the lexicon.
A small edit changes few of these hashes, so the share of equal ones tells how alike
two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.rows import sent_if_small
from contrail.session import ensure_checkpoint_dir

#: A lexicon term occurs in at least this share of the documents (and two of them), and at most in that share.
LEAST_SHARE, MOST_SHARE = 0.0002, 0.05
#: Random lexicon parts as (first bit of a term's hash, mask, value): 8 parts of 1/8, 16 of 1/32, 16 of 1/128, 8 of 1/512.
#: Large parts tell short texts apart, small ones survive edits of long texts.
PARTS = [
    (first, (1 << bits) - 1, value)
    for first, bits, parts in ((20, 3, 8), (23, 5, 16), (28, 7, 16), (35, 9, 8))
    for value in range(parts)
]
#: Documents are dealt into id ranges of about this many to find each one's successor.
DOCUMENTS_PER_RANGE, MOST_RANGES = 2_000, 4_096


def term_hashes(text: Column) -> Column:
    """Hashes of the words of a text, repeats included: runs of letters and digits in lower case."""
    return F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda term: F.xxhash64(term))


def lexicon(texts: DataFrame) -> DataFrame:
    """The hashes of all lexicon terms (column ``known``) of the texts in column ``text``."""
    documents = texts.count()
    found = texts.select(F.explode(F.array_distinct(term_hashes(F.col("text")))).alias("known"))
    held_by = found.groupBy("known").agg(F.count("*").alias("held_by"))
    telling = held_by.where(F.col("held_by").between(max(2, documents * LEAST_SHARE), max(2, documents * MOST_SHARE)))
    return telling.select("known").checkpoint()


def with_fingerprints(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Replace the column ``text`` by ``hashes``: one of all lexicon terms, then one per lexicon part, null if it is empty.

    The other columns must tell the rows apart.  A text without any lexicon term
    is hashed as a whole, so different short texts differ.
    """
    keys = [c for c in texts.columns if c != "text"]
    each = texts.select(
        *keys, F.xxhash64("text", F.lit(0)).alias("whole"), F.explode_outer(F.array_distinct(term_hashes(F.col("text")))).alias("term")
    )
    places = {(first, mask): f"part_{first}" for first, mask, _ in PARTS}
    # A set of terms is told by the exclusive or of their hashes, which needs no order and no list of them.
    held = each.join(sent_if_small(terms), F.col("term") == F.col("known"), "left").select(
        *keys, "whole", "known", *[F.shiftright("known", a).bitwiseAND(F.lit(m)).alias(name) for (a, m), name in places.items()]
    )
    sets = [F.bit_xor("known").alias("all")] + [
        F.bit_xor(F.when(F.col(places[a, m]) == v, F.col("known"))).alias(f"set_{i}") for i, (a, m, v) in enumerate(PARTS)
    ]
    hashed = lambda name: F.when(F.col(name).isNotNull(), F.xxhash64(name))
    hashes = F.array(F.coalesce(hashed("all"), F.col("whole")), *[hashed(f"set_{i}") for i in range(len(PARTS))])
    return held.groupBy(*keys, "whole").agg(*sets).select(*keys, hashes.alias("hashes"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among those that at least one of two fingerprints has: 0 to 1."""
    same = F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() | y.isNotNull(), F.coalesce(x == y, F.lit(False)).cast("int")))
    counted = F.filter(same, lambda s: s.isNotNull())
    return F.aggregate(counted, F.lit(0), lambda total, s: total + s) / F.size(counted)


def as_text(hashes: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits per hash, dashes for parts without terms."""
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(F.right(F.lpad(F.hex(h), 16, "0"), F.lit(8)), F.lit("-" * 8))), "")


def id_range(docs: DataFrame) -> Column:
    """The number of the id range that a document lies in; ranges follow each other and hold about as many documents each."""
    count = docs.count()
    ranges = min(MOST_RANGES, count // DOCUMENTS_PER_RANGE + 1)
    if ranges < 2:
        return F.lit(0)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(cuts).bit_length()))])
    table = F.array(*[F.lit(c) for c in cuts])
    # Binary search: every step is taken if the cut it leads to is not beyond the id.
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at)
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited copy of it, and compare both and the next document.

    The edited copy has its second half replaced by the beginning of the document
    with the next id.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  Null texts count as empty.  A
    single document is its own successor, documents with one id follow each other in
    the order of their texts, an empty table gives no rows, and other columns are
    ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    part = id_range(texts)
    read = texts.withColumn("part", part)

    opening = read.groupBy("part").agg(F.min("doc_id").alias("doc_id"))
    firsts = texts.join(opening, "doc_id").groupBy("part").agg(F.min("text").alias("text"))
    in_order = Window.orderBy("part")
    follow = firsts.select("part", F.coalesce(F.lead("text").over(in_order), F.first("text").over(in_order)).alias("after_text"))

    inside = Window.partitionBy("part").orderBy("doc_id", "text")
    led = read.select("*", F.row_number().over(inside).alias("place"), F.lead("text").over(inside).alias("next_text"))
    half = F.expr("n_chars div 2").cast("int")
    edited = (
        led.join(follow, "part", "left")
        .withColumn("last", F.col("next_text").isNull())
        .withColumn("next_text", F.coalesce("next_text", "after_text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn(
            "edited",
            F.concat(
                F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - half).cast("int")),
                F.substring(F.col("next_text"), F.lit(1), half),
            ),
        )
        .withColumn("edited_sha256", F.sha2("edited", 256))
    )
    # Each document's text and edited text follow each other; after the last one of a range comes its successor's text.
    versions = F.when(F.col("last"), F.array("text", "edited", "next_text")).otherwise(F.array("text", "edited"))
    listed = edited.select("part", "place", "doc_id", "n_chars", "edited_sha256", F.posexplode(versions).alias("version", "text"))
    along = Window.partitionBy("part").orderBy("place", "version")
    return (
        with_fingerprints(listed, lexicon(texts))
        .withColumn("edited_hashes", F.lead("hashes", 1).over(along))
        .withColumn("next_hashes", F.lead("hashes", 2).over(along))
        .where("version = 0")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text(F.col("hashes")).alias("fingerprint"),
            as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
            likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
            likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
        )
    )
