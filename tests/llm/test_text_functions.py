"""The per-text functions against direct readings of their rules.  All credentials and persons here are made up."""

from __future__ import annotations

import os
import re
from functools import cache
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from prose import prose
from hypothesis import given, settings
from hypothesis import strategies as st

from contrail.llm import (
    benchmark_leaks,
    packing,
    personal_data,
    quality,
    secret_scan,
    similar_hashes,
    toxicity,
    web_archive,
)
from contrail.llm.token_ids import BatchTokenizer, batch_tokenizer


def test_constants_reach_sensitive_names():
    text = 'k = "9fA8xx71Qz!"\npassword = k\ncount = "abcdefgh12"'
    assert [text[a:b] for kind, a, b in secret_scan.find_secrets(text)] == ["9fA8xx71Qz!"]


def test_constants_made_of_constants_stay_small():
    lines = ['k0 = "9fA8xx71Qz!"', *(f"k{i + 1} = k{i} + k{i}" for i in range(200)), "password = k200"]
    text = "\n".join(lines)
    assert [text[a:b] for _, a, b in secret_scan.find_secrets(text)] == ["9fA8xx71Qz!"]


@pytest.mark.parametrize(
    ("before", "name"),
    [
        ("x, " + "a" * 5_000 + "_password ", "a" * 5_000 + "_password"),
        ("db['password']", "db['password']"),
        ("{'my password'\t", "my password"),
        ("9.password", "password"),
        ("f(password)", None),
        ('"', None),
        ("", None),
    ],
)
def test_assigned_names_are_read_whole(before, name):
    assert secret_scan.assigned_name(before) == name


def test_a_long_name_is_sensitive_by_its_beginning():
    text = "password_" + "z" * 500 + ' = "9fA8xx71Qz!"'
    assert [text[a:b] for kind, a, b in secret_scan.find_secrets(text)] == ["9fA8xx71Qz!"]


def test_base_secrets_are_leftmost_and_not_retried():
    text = "password=token:abcdef API_KEY: 'abcdef12' AKIA" + "A1" * 8 + " " + "0f" * 12
    found = secret_scan.find_secrets(text)
    assert [k for k, _, _ in found] == ["assign", "access", "hex"]
    assert text[found[0][1] : found[0][2]] == "API_KEY: 'abcdef12"


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="a.@-1+ (3", max_size=40))
def test_emails_match_the_plain_pattern(text):
    plain = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert personal_data.find_emails(text) == plain


def test_random_field_adds_what_patterns_miss():
    text = "call (614) 555-8001 or write to anna.lee(at)mail.example.org now, order 12 of 2024-05-13"
    base, added = personal_data.find_personal_data(text, personal_data.trained_field())
    assert base == []
    assert personal_data.redact(text, added) == "call [PHONE] or write to [EMAIL] now, order 12 of 2024-05-13"


@pytest.mark.parametrize(
    ("text", "clean"),
    [
        ("host 10.20.30.40 555-123-4567 ok", "host [IP] [PHONE] ok"),
        ("host 555-123-4567 10.20.30.40 ok", "host [PHONE] [IP] ok"),
        ("10.20.30.40 (555) 123-4567 10.20.30.41 614-555-8001", "[IP] [PHONE] [IP] [PHONE]"),
    ],
)
def test_numbers_beside_base_spans_are_found(text, clean):
    base, added = personal_data.find_personal_data(text, personal_data.trained_field())
    assert personal_data.redact(text, base + added) == clean


def test_long_rows_of_numbers_take_little_memory(monkeypatch):
    import tracemalloc

    weights = personal_data.trained_field()
    text = " ".join(["48151", "62342", "555-123-4567"] * 1_500)
    tracemalloc.start()
    whole = personal_data.find_personal_data(text, weights)
    assert tracemalloc.get_traced_memory()[1] < 14_000_000
    tracemalloc.stop()
    monkeypatch.setattr(personal_data, "BLOCK_TOKENS", 7)
    assert personal_data.find_personal_data(text, weights) == whole


def test_the_best_segmentation_scores_as_high_as_any():
    """Compared with every way to cut a short text."""
    weights = personal_data.trained_field()
    for text in ("a 614-555-8001 b", "(614) 555 8001 12", "x(at)y.org 5551234", "1 2 3 4 5 6 7 8"):
        starts, ends = personal_data.tokens_of(text, 0, len(text))

        def score(i, j):
            row = personal_data.segment_features(text, starts[i], ends[j - 1])
            return -np.inf if row is None else (np.array(row) @ weights).max()

        def best(i):
            return 0.0 if i == len(starts) else max(best(i + 1), *(score(i, j) + best(j) for j in range(i + 1, len(starts) + 1)))

        found = personal_data.best_segments(text, 0, len(text), weights)
        total = sum((np.array(personal_data.segment_features(text, a, b)) @ weights).max() for _, a, b in found)
        assert total == pytest.approx(best(0))


def test_simhash_matches_its_definition():
    for text in ("", "One", "a B c d e", " ".join(map(str, range(50)))):
        words = text.lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        bits = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
        assert similar_hashes.simhash(text) == bits


def test_close_fingerprints_always_share_a_key():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
    others = prints.copy()
    for i in range(len(others)):
        for bit in rng.choice(64, 4, replace=False):
            others[i] ^= np.uint64(1) << np.uint64(bit)
    assert (similar_hashes.wildcard_keys(prints, 4) == similar_hashes.wildcard_keys(others, 4)).any(1).all()


@cache
def plain_tokenizer(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def test_token_ids_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = plain_tokenizer(path)
    texts = [None, "", "  a", "a  b\n c\n\n  d", "it's 5,000 <|endoftext|> ñandú.\nUnd", "a\t b\x1c c", " " * 3000, "中文 字,", "é"]
    texts += ["<|endoftext|>", "a<|endoftext|>b", "one <|endoftext|> two <|endoftext|>", "a  <|endoftext|><|endoftext|>  b", "<|endoftext |>"]
    got = BatchTokenizer(path).encode_texts(pa.array(texts))
    assert [g.tolist() for g in got] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(alphabet="ab1. \n\t\r\x1c\x85\u00a0\u2003\u3000'sé", max_size=12), min_size=1, max_size=20))
def test_token_ids_are_right_beside_any_white_space(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = plain_tokenizer(path)
    got = batch_tokenizer(path).encode_texts(pa.array(texts))
    assert [g.tolist() for g in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_archives_open_object_stores_by_the_names_spark_uses(monkeypatch):
    asked = []
    monkeypatch.setattr(web_archive.fs, "FileSystem", SimpleNamespace(from_uri=asked.append))
    for folder in ("s3a://bucket/pages", "s3://bucket/pages", "/data/s3a://x"):
        web_archive.file_store(folder)
    assert asked == ["s3://bucket/pages", "s3://bucket/pages", "/data/s3a://x"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 40), min_size=32, max_size=32))
def test_patterns_hold_every_item_once(counts):
    demand = np.array(counts)
    patterns = packing.cutting_patterns(demand, 32)
    assert (sum((p * n for p, n in patterns), np.zeros(32, int)) == demand).all()
    assert all(p @ np.arange(1, 33) <= 32 for p, _ in patterns)


def test_warc_record_round_trip():
    record = web_archive.warc_record(7, "http://a.example/x y\n", "é\r\n\r\nz".encode(), "ab" * 20, None, "2024-01-01T00:00:00Z")
    read = web_archive.parse_record(record)
    assert (read["page_id"], read["payload"], read["payload_digest"]) == (7, "é\r\n\r\nz".encode(), "ab" * 20)
    assert web_archive.parse_record(web_archive.warc_record(1, None, b"abc", "00" * 20, 7, ""))["refers_to"] == 7


def test_templates_ignore_numbers_names_and_units():
    a = benchmark_leaks.template("the man Tom has 3 km and 1,200 sheep")[1]
    b = benchmark_leaks.template("the man Eve has 75 miles and 9 sheep")[1]
    assert (a == b).all()


@pytest.mark.parametrize("module", [toxicity, quality])
def test_classifiers_learn_and_survive_odd_samples(module):
    texts = [f"{prose(i, 30)} {'### @@@ zzz' if i % 2 else ''}" for i in range(120)]
    sample = pd.DataFrame({"text": texts, "label": [i % 2 for i in range(120)]})
    model = module.fit(sample)
    score = (lambda t: model.score(t, model.table())) if module is toxicity else model.score
    assert score(prose(999, 30) + " ### @@@ zzz") > 0.5 > score(prose(998, 30))
    for odd in (None, "", "x" * 100_000):
        assert 0 <= score(odd) <= 1
    for few in (sample[:0], sample[sample.label == 1]):
        model = module.fit(few.reset_index(drop=True))
        assert 0 <= (model.score("a", model.table()) if module is toxicity else model.score("a")) <= 1


def test_key_set_finds_exactly_its_keys():
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 5000, 400).astype(np.uint64)
    for known in (keys[:0], keys[:1], keys[:200]):
        expected = [i for i, key in enumerate(keys) if key in set(known)]
        assert benchmark_leaks.KeySet(known).places(keys).tolist() == expected
