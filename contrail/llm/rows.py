"""Small helpers for running numpy and plain-Python text code inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of text handled at a time, so that a task's working memory does not follow the batch size.
CHUNK_CHARS = 4_000_000


def map_rows(df: DataFrame, columns: list[str], schema: str, make: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """One output row per input row: ``make()`` runs once per task and returns the function of the named columns.

    Strings arrive as ``str`` or None and integers as ``int`` or None.  Only the
    named columns are sent to Python.
    """
    names = [part.strip().split(" ")[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = make()
        types = None
        for batch in batches:
            rows = [each(*values) for values in zip(*(column.to_pylist() for column in batch.columns), strict=True)]
            columns_out = list(zip(*rows, strict=True)) if rows else [[] for _ in names]
            types = types or arrow_types(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns_out, types, strict=True)], names=names
            )

    return df.select(*columns).mapInArrow(run, schema)


def arrow_types(schema: str) -> list[pa.DataType]:
    """Arrow types of a flat schema string made of the few types these operators return."""
    known = {
        "long": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "string": pa.string(),
        "boolean": pa.bool_(),
        "binary": pa.binary(),
        "array<long>": pa.list_(pa.int64()),
    }
    return [known[part.strip().split(" ", 1)[1]] for part in schema.split(",")]


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows (all, if there are fewer), chosen by a hash of ``key`` so that a rerun draws the same ones.

    The size is bounded in expectation whatever the table holds; the choice does
    not depend on how the table is split into files.
    """
    total = df.count()
    if total <= rows:
        return df
    buckets = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(buckets)) < int(buckets * rows / total))


def fit_in_task(sample: DataFrame, fit: Callable[[pd.DataFrame], object]):
    """Run ``fit`` on a bounded sample in one task and return the small model it makes.

    The sample never passes through Spark's driver; an empty sample reaches ``fit`` as an empty frame.
    """
    columns = sample.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        frame = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=columns)
        yield pd.DataFrame({"model": [pickle.dumps(fit(frame))]})

    return pickle.loads(sample.coalesce(1).mapInPandas(run, "model binary").collect()[0][0])


def crc_fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, fold: int, folds: int, rows: int) -> DataFrame:
    """Texts with their labels for training: no row of the held-out ``fold``, no null label, about ``rows`` rows.

    The sample is drawn from the label rows first, so only their ids meet the texts.
    """
    chosen = bounded_sample(
        labels.where(F.col(label).isNotNull() & (crc_fold("doc_id", folds) != fold)).select(
            "doc_id", F.col(label).cast("int").alias("label")
        ),
        "doc_id",
        rows,
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    joined = texts.join(chosen, "doc_id")
    return joined.repartition(1).sortWithinPartitions("doc_id").select("text", "label")


#: Tables of ids up to this many rows (some tens of MB) are sent to every executor; larger ones are joined by a shuffle.
SENT_ROWS = 1_000_000


def sent_if_small(ids: DataFrame) -> DataFrame:
    """A narrow, already computed table, marked for a broadcast join only if counting it shows that it is small."""
    return F.broadcast(ids) if ids.count() <= SENT_ROWS else ids


def without_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc_id is not in ``ids``, an already computed table; few texts are shuffled, however many ids there are.

    Many ids first mark bits by their hash, sixteen bits for each id.  Rows without a mark are surely
    not in ``ids``, and only the others are joined with it.
    """
    count = ids.count()
    if count <= SENT_ROWS:
        return texts.join(F.broadcast(ids), "doc_id", "left_anti")
    marked = with_marks(texts, ids, count)
    unmarked, rest = (marked.where(F.col("marked") == m).select(texts.columns) for m in (False, True))
    return unmarked.unionByName(rest.join(ids, "doc_id", "left_anti"))


def mostly_with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose doc_id is in ``ids``, an already computed table, and a few others if it is large.  No text is shuffled."""
    count = ids.count()
    if count <= SENT_ROWS:
        return texts.join(F.broadcast(ids), "doc_id", "left_semi")
    return with_marks(texts, ids, count).where("marked").select(texts.columns)


def with_marks(texts: DataFrame, ids: DataFrame, count: int) -> DataFrame:
    """``texts`` with a column ``marked``, which is true for every doc_id in ``ids`` and for about one in sixteen of the others."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(16 * max(1, count)))
    bucket, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bitmaps = ids.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) > 0, F.lit(False))
    return texts.join(F.broadcast(bitmaps), bucket == F.col("bucket"), "left").withColumn("marked", marked)
