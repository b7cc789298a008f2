"""Format conversations as training texts, with a loss mask, in Spark expressions only.

The turns of a conversation are collected and sorted.  Adjacent turns of one role form one block.
Each block stands between the marks of its role and ``[TURN]`` parts its turns::

    [SYS]Be brief.[/SYS][INST]Hello[TURN]Anyone there?[/INST]<s>Yes.</s>

Roles without marks of their own are named: ``[ROLE]tool[NAMED]42[/ROLE]``.  A text may
hold such marks itself.  They get a backslash after their first character, or one more
if they have some, so that every formatted text can be taken apart again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Opening and closing mark of each role.
ROLE_MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
NAMED, NAME_END, NAMED_END = "[ROLE]", "[NAMED]", "[/ROLE]"
NEXT_TURN = "[TURN]"

# All marks: a bracket, which occurs nowhere else in a mark, and the rest.
MARK_REST = r"(/?SYS\]|/?INST\]|/?ROLE\]|NAMED\]|TURN\]|/?s>)"
ESCAPED = r"([\[<])\\(\\*)" + MARK_REST
PLAIN = r"([\[<])(\\*)" + MARK_REST


def escaped(text: Column) -> Column:
    """The text without marks of the template; :func:`unescaped` gives it back."""
    return F.regexp_replace(text, PLAIN, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def role_blocks(turns: Column) -> Column:
    """Merge adjacent turns of one role: an array of (role, texts) from an array of (turn, role, text)."""
    places = F.sequence(F.lit(0), F.size(turns) - 1)
    starts = F.filter(places, lambda i: (i == 0) | (turns[i]["role"] != turns[F.greatest(i - 1, F.lit(0))]["role"]))
    ends = F.concat(F.slice(starts, 2, F.size(turns)), F.array(F.size(turns)))
    return F.transform(
        F.arrays_zip(starts.alias("first"), ends.alias("end")),
        lambda b: F.struct(
            turns[b["first"]]["role"].alias("role"),
            F.transform(F.slice(turns, b["first"] + 1, b["end"] - b["first"]), lambda t: t["text"]).alias("texts"),
        ),
    )


def block_segments(block: Column) -> Column:
    """The pieces of one block in order, each with a flag: whether training learns to write it."""
    opening = F.concat(F.lit(NAMED), escaped(block["role"]), F.lit(NAME_END))
    closing = F.lit(NAMED_END)
    for role, marks in ROLE_MARKS.items():
        opening = F.when(block["role"] == role, marks[0]).otherwise(opening)
        closing = F.when(block["role"] == role, marks[1]).otherwise(closing)

    def mark(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(False).alias("loss"))

    turns = F.transform(
        block["texts"],
        lambda text, i: F.array(
            mark(F.when(i == 0, opening).otherwise(NEXT_TURN)),
            F.struct(escaped(text).alias("text"), (block["role"] == "assistant").alias("loss")),
        ),
    )
    return F.concat(F.flatten(turns), F.array(mark(closing)))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One training text per conversation: conv_id, formatted and segments, the same text in pieces.

    A segment holds a text and ``loss``, which is true for what the assistant says and false for marks and
    other roles.  Joined in order the segments give ``formatted``.

    Turns go by ``turn``, nulls first, then by role and text.  Null roles and texts count as empty.  Repeated
    rows stay, other columns are ignored and an empty table gives no rows.  A null conv_id is a
    conversation of its own.  A formatted conversation is one value, which Spark limits to 2 GB.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    blocks = turns.select("conv_id", role_blocks(F.col("turns")).alias("blocks"))
    segments = blocks.select("conv_id", F.flatten(F.transform("blocks", block_segments)).alias("segments"))
    return segments.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text) with merged turns apart again."""
    closings = "|".join(rf"\Q{end}\E" for _, end in [*ROLE_MARKS.values(), (NAMED, NAMED_END)])
    blocks = F.filter(F.split(formatted, closings), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        role = unescaped(F.regexp_extract(block, r"(?s)^\[ROLE\](.*?)\[NAMED\]", 1))
        texts = F.regexp_replace(block, r"(?s)^\[ROLE\].*?\[NAMED\]", "")
        for name, (opening, _) in ROLE_MARKS.items():
            role = F.when(F.startswith(block, F.lit(opening)), name).otherwise(role)
            texts = F.when(F.startswith(block, F.lit(opening)), F.substring(block, F.lit(len(opening) + 1), F.length(block))).otherwise(texts)
        return F.transform(F.split(texts, r"\Q" + NEXT_TURN + r"\E"), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
