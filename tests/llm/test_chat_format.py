"""Formatted conversations can be read back whatever their texts hold.  All chat turns are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from contrail.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, segments string, turns int"
PARTS = ["[INST]", "[/INST]", "<s>", "</s>", "\\", "[", "<", "[TURN]", "[ROLE]", "[NAMED]", "[/ROLE]", "s>", "TURN]", "é\n", " ", "$1", "ok"]


def read_back(frame):
    formatted = chat_format.format_conversations(frame)
    rows = formatted.select(
        "conv_id",
        "formatted",
        F.array_join("segments.text", "").alias("joined"),
        chat_format.parsed_turns(F.col("formatted")).alias("turns"),
        chat_format.learnt_text(F.col("segments")).alias("learnt"),
    ).collect()
    assert all(r.formatted == r.joined for r in rows)
    return {r.conv_id: r for r in rows}


def test_a_conversation_reads_as_its_template_says(spark):
    rows = [(1, 3, "assistant", "Yes."), (1, 1, "user", "Hello"), (1, 0, "system", "Be brief."), (1, 2, "user", "Anyone?"), (1, 4, "tool", "42")]
    frame = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    assert read_back(frame)[1].formatted == (
        "[SYS]Be brief.[/SYS][INST]Hello[TURN]Anyone?[/INST]<s>Yes.</s>[ROLE]tool[NAMED]42[/ROLE]"
    )


def test_any_turns_survive(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 9)):
            text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12)))
            role = rng.choice(["user", "assistant", "system", "user", "[ROLE]", "a[NAMED]\n", "", None])
            rows.append((conv, rng.choice([turn, turn, None, 1]), role, rng.choice([text, text, text, None])))
    rows += [(500, 0, "assistant", "word " * 200_000), (500, 1, "assistant", "")] + rows[:3]
    found = read_back(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    expected = {}
    for conv, turn, role, text in rows:
        expected.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    assert set(found) == set(expected)
    for conv, turns in expected.items():
        turns = [t[2:] for t in sorted(turns)]
        assert [tuple(t) for t in found[conv].turns] == turns
        assert found[conv].learnt == "".join(text for role, text in turns if role == "assistant")


def test_no_turns_give_no_text(spark):
    assert chat_format.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
