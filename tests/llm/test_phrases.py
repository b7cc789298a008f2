"""Phrase mining against a plain count of all phrases of small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from contrail.llm import phrases


def plain_phrases(docs, least, top):
    """Count every phrase of every text and apply the rules one by one."""
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    rows = []
    for lang, seen in counts.items():
        candidates = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            inside = (
                len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()
            )
            if any(inside):
                continue
            cuts = [(1000 * a * totals[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def made_up_docs(seed, count):
    rng = random.Random(seed)
    vocabulary = ["a", "B", "cc", "d\x1ce", "é", "Éa", "ß", "x-y"]
    texts = []
    for _ in range(count):
        words = [rng.choice(vocabulary) + rng.choice(["", "", "", ".", ",", "\n", "\t", "\r\n", "?!"]) for _ in range(rng.randint(0, 60))]
        texts.append((rng.choice(["en", "de", None, "und"]), " ".join(words)))
    return texts + [("en", None), ("en", ""), ("fr", " . "), texts[0], texts[0]]


@pytest.mark.parametrize(("least", "top"), [(3, 2000), (8, 12), (2, 50)])
def test_phrases_equal_a_plain_count(spark, least, top):
    docs = made_up_docs(least, 60)
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, count int, phrase string")
    assert sorted(tuple(r) for r in phrases.mine_phrases(frame, least, top).collect()) == plain_phrases(docs, least, top)


def test_small_pieces_and_early_merges_change_nothing(spark, monkeypatch):
    docs = made_up_docs(7, 40)
    texts = [(lang or "und", (text or "").encode()) for lang, text in docs]
    monkeypatch.setattr(phrases, "CHUNK_CHARS", 40)
    cut = Counter()
    for lang, data in phrases.chunks(iter(texts)):
        cut[lang] += len(re.findall(rb"[^ \t.,;:!?\n\x0b\x0c\r]+", data))
    whole = Counter()
    for lang, data in texts:
        whole[lang] += len(re.findall(rb"[^ \t.,;:!?\n\x0b\x0c\r]+", data))
    assert cut == +whole


def test_counts_of_rare_phrases_stay_in_their_task(spark, monkeypatch):
    rng = random.Random(5)
    frequent_words = [f"w{i}" for i in range(300)]
    docs = [("en", " ".join(rng.choices(frequent_words, k=200)) + ". So it goes") for _ in range(400)]
    frame = spark.createDataFrame(docs, "lang string, text string").repartition(4)
    sent, add_up = [], phrases.whole_stripes
    monkeypatch.setattr(phrases, "whole_stripes", lambda partial, least: sent.append(partial) or add_up(partial, least))
    assert [r.phrase for r in phrases.mine_phrases(frame, 100, 10).collect()] == ["so it goes"]
    # Three phrases from each of four tasks, and a few of the 80,000 rare pairs that share a slot with one of them.
    assert 12 <= sum(len(r["count"]) for r in sent[0].collect()) < 60


def test_no_texts_give_no_phrases(no_docs):
    assert phrases.mine_phrases(no_docs).count() == 0
