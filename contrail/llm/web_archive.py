"""Write pages as WARC archives with an index, and read selected records back by byte range.

Each record is a gzip member of its own, so it can be read without the rest of
its file.  Writing returns the index (file, offset, length, URL, digest), which is
saved first; readers take ranges from it, sort them and fetch neighbouring
records with one read.  Files are written and read by the tasks through
``pyarrow.fs``, which opens local, HDFS and object-store paths alike.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Payloads of at least this many bytes are stored once; smaller ones are cheaper to repeat than to refer to.
SHARED_FROM_BYTES = 1000
#: An archive file is closed once it has this many bytes.
FILE_BYTES = 256 << 20
#: Neighbouring records are fetched together up to RANGE_BYTES, across gaps of up to GAP_BYTES.
RANGE_BYTES, GAP_BYTES = 8 << 20, 64 << 10

INDEX = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "file": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
    "payload_digest": pa.string(),
}
RECORDS = {
    "page_id": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
}
SQL_TYPES = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}


def sql_schema(columns: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {SQL_TYPES[kind]}" for name, kind in columns.items())


def file_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path there; Spark's ``s3a`` and ``s3n`` name the same stores as ``s3``."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


def record_uri(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, which states the payload's size, but no payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or record_uri(page_id))
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{record_uri(page_id)}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines[2:2] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{record_uri(refers_to)}>",
        ]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Page id, payload and stated facts of a WARC record that ``warc_record`` made."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    stated = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page = lambda field: int(n) if (n := fields.get(field, "").strip("<>").rpartition(":")[2]) else None
    return {
        "page_id": page("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload": payload,
        "payload_bytes": stated,
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
    }


def with_shared_payloads(pages: DataFrame) -> DataFrame:
    """Pages with their payload digest and, for a repeated payload, the page that stores it (the largest id)."""
    read = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    stored = (
        read.where(F.octet_length("html") >= SHARED_FROM_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored_by"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("stored_by")), F.col("stored_by"))
    return read.join(stored, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one WARC record per page into ``folder`` and return the saved index, one row per record.

    Of pages with equal payloads of SHARED_FROM_BYTES or more, the one with the
    largest id stores the payload and the others revisit it.  Every attempt of a
    task writes files of its own; the index names only those of attempts that
    ended well, so a lost executor leaves no wrong records.  Null html is an empty
    payload and a null URL is replaced by the page's own name.
    """
    spark = pages.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_store(folder)
        store.create_dir(path, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                member = gzip.compress(warc_record(page_id, url, html.encode(), digest, refers_to, date), 1, mtime=0)
                out.write(member)
                rows.append((page_id, url, name, at, len(member), digest))
                at += len(member)
                if at >= FILE_BYTES:
                    out.close()
                    out = None
            if rows:
                yield table(rows, INDEX)
        if out is not None:
            out.close()

    with_shared_payloads(pages).mapInArrow(write, sql_schema(INDEX)).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def table(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), columns.values(), strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def ranges(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted (file, offset, length) into (file, start, end, members) that one read each can fetch."""
    file, start, end, members = "", 0, 0, []
    for name, offset, length in rows:
        if members and (name != file or offset > end + GAP_BYTES or offset + length > start + RANGE_BYTES):
            yield file, start, end, members
            members = []
        if not members:
            file, start, end = name, offset, offset
        members.append((offset, length))
        end = max(end, offset + length)
    if members:
        yield file, start, end, members


def read_archives(index: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """Read the records that ``index`` selects: page_id, payload_bytes, payload_digest, record_type and refers_to.

    The digest of a stored payload is computed anew from its bytes and must
    match the one in the record; a mismatch raises.  ``with_payload`` adds the payload,
    which is null for revisits.
    """
    columns = RECORDS | ({"payload": pa.binary()} if with_payload else {})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_store(folder)
        wanted = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for name, start, end, members in ranges(wanted):
            with store.open_input_file(f"{path}/{name}") as file:
                data = file.read_at(end - start, start)
            rows = []
            for offset, length in members:
                record = parse_record(zlib.decompress(data[offset - start : offset - start + length], 31))
                if record["record_type"] == "response":
                    if hashlib.sha1(record["payload"]).hexdigest() != record["payload_digest"]:
                        raise ValueError(f"the payload at {name}:{offset} does not match its digest")
                else:
                    record["payload"] = None
                rows.append(tuple(record[c] for c in columns))
            yield table(rows, columns)

    near = F.expr(f"offset div {8 * RANGE_BYTES}")
    chosen = index.select("file", "offset", "length").repartition("file", near).sortWithinPartitions("file", "offset")
    return chosen.mapInArrow(read, sql_schema(columns))
