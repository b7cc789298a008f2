"""The operators on whole tables: odd rows, empty tables, planted cases and brute-force results."""

from __future__ import annotations

import os
import re
import zlib

import pytest
from prose import prose
from pyspark.sql import functions as F

from contrail.llm import (
    benchmark_leaks,
    packing,
    personal_data,
    rows,
    secret_scan,
    similar_hashes,
    term_match,
    toxicity,
    web_archive,
)
from contrail.llm.token_ids import BatchTokenizer


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("scan", [secret_scan.scan_secrets, personal_data.scan_personal_data, similar_hashes.group_near_duplicates])
def test_one_row_per_document(odd_docs, no_docs, scan):
    assert scan(odd_docs).count() == odd_docs.count()
    assert scan(no_docs).count() == 0


def test_near_duplicates_in_split_blocks(spark):
    # A dense group of fingerprints that lie in a chain of small steps, and some far away.
    near = [(1 << i) - 1 for i in range(0, 60, 3)] + [0x5555555555555555, 0x2AAAAAAAAAAAAAAA]
    prints = spark.createDataFrame([(p,) for p in near], "print long")
    for block in (2, 1000):
        links = similar_hashes.close_pairs(prints, 4, block)
        roots = similar_hashes.smallest_reachable(links)
        assert roots.select("root").distinct().count() == 1 and roots.count() == 20


def test_one_document_of_each_group_stays(odd_docs):
    kept = similar_hashes.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r[0] for r in kept.select("doc_id").where("doc_id is not null").collect()) == [0, 3, 4, 6, 7, 8]


def test_pieces_fill_sequences_without_gaps(odd_docs, no_docs):
    assert packing.pack_documents(no_docs, tokenizer()).count() == 0
    rows = packing.pack_documents(odd_docs, tokenizer(), length=512, keep_ids=True).collect()
    ids = {r.doc_id: r.text for r in odd_docs.select("doc_id", "text").collect()}
    for doc_id, text in ids.items():
        own = sorted({(r.start, tuple(r.ids)) for r in rows if r.doc_id == doc_id})
        assert [i for _, piece in own for i in piece] == BatchTokenizer(tokenizer()).encode(text or "").tolist() + [1]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at and r.length == len(r.ids)
            assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids))
            at += r.length
        assert at <= 512


def test_archives_round_trip(spark, scratch_dir):
    pages = [(1, "u", "é" * 600), (2, "u", "é" * 600), (3, None, "x"), (4, "u", "x"), (5, "u", None)]
    index = web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_dir)
    read = {r.page_id: r for r in web_archive.read_archives(index, scratch_dir, with_payload=True).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in read.items()} == {
        1: ("revisit", 2, 1200), 2: ("response", None, 1200), 3: ("response", None, 1), 4: ("response", None, 1), 5: ("response", None, 0)
    }
    assert bytes(read[2].payload).decode() == "é" * 600


def test_reparameterised_items_are_found(spark):
    item = "a man named Tom walks 12 km to the old mill and then Tom carries 30 kg of flour back home before night falls"
    other = item.replace("Tom", "Eve").replace("12", "7").replace("30", "55")
    mixed = other.replace("Eve carries", "Bob carries")
    docs = [(1, prose(5, 50) + " " + item), (2, prose(6, 50) + ". " + other), (3, prose(7, 90)), (4, None), (5, item.upper())]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")
    found = {r.doc_id: r.consistency for r in benchmark_leaks.find_leaks(frame, items).collect()}
    assert set(found) == {1, 2, 5}
    again = benchmark_leaks.find_leaks(spark.createDataFrame([(6, mixed)], "doc_id long, text string"), items, consistency=0)
    assert again.first().consistency < found[2] == 1


def test_fingerprints_tell_edited_from_next(spark, no_docs):
    docs = [(i * 3, " ".join(prose(i % 40 * 7 + k, 12) for k in range(9))) for i in range(80)] + [(1000, None), (1001, "")]
    rows = term_match.fingerprint_documents(spark.createDataFrame(docs, "doc_id long, text string")).orderBy("doc_id").collect()
    assert len(rows) == 82 and all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in rows)
    texts = [t or "" for _, t in docs]
    from hashlib import sha256

    for i, r in enumerate(rows):
        n, following = len(texts[i]), texts[(i + 1) % len(texts)]
        assert r.edited_sha256 == sha256((texts[i][: n - n // 2] + following[: n // 2]).encode()).hexdigest()
        assert r.fingerprint == rows[(i + 40) % 80].fingerprint or i >= 80
    assert term_match.fingerprint_documents(no_docs).count() == 0


def test_every_telling_term_counts(spark):
    docs = [(2 * i + k, f"shared{i} alone{i}x{k}") for i in range(1000) for k in range(2)]
    rows = term_match.fingerprint_documents(spark.createDataFrame(docs, "doc_id long, text string")).orderBy("doc_id").collect()
    prints = [r.fingerprint for r in rows]
    assert prints[::2] == prints[1::2] and len(set(prints)) == 1000


def test_toxicity_of_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001.replace('0.01', '0.1')}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, labels).where("held_out").join(labels.where("toxic is not null"), "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.97


def changed(text, place, word):
    words = text.split(" ")
    return " ".join([*words[:place], word, *words[place + 1 :]])


@pytest.mark.parametrize("sent_rows", [1000, -1])
def test_texts_are_chosen_by_few_and_by_very_many_ids(spark, monkeypatch, sent_rows):
    monkeypatch.setattr(rows, "SENT_ROWS", sent_rows)
    texts = spark.createDataFrame([(i * 7919 - 10**6, f"text {i}") for i in range(2000)] + [(5, "a"), (5, "b")], "doc_id long, text string")
    ids = texts.where("doc_id % 10 = 0 or doc_id = 5").select("doc_id").distinct().checkpoint()
    wanted, others = texts.where("doc_id % 10 = 0 or doc_id = 5"), texts.where("doc_id % 10 <> 0 and doc_id <> 5")
    assert sorted(rows.without_ids(texts, ids).collect()) == sorted(others.collect())
    chosen = rows.mostly_with_ids(texts, ids)
    assert wanted.exceptAll(chosen).isEmpty() and chosen.count() < 1.5 * wanted.count() + 100
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(doc_id", plan)
    assert rows.without_ids(texts, ids.limit(0)).count() == texts.count()
