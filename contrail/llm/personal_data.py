"""Find and redact personal data: e-mail addresses, IP addresses, payment cards and phone numbers.

Fixed patterns give the base spans.  A semi-Markov conditional random field adds
spans that they miss, such as phone numbers without a country code or addresses
written with ``(at)``.  It scores whole candidate segments (digit counts, groups,
separators, checksum, brackets), and a dynamic program over segments of bounded
length picks boundaries and types together.  The field is trained on generated
examples (``training_examples``), so no corpus row is needed as a label.
"""

from __future__ import annotations

import hashlib
import random
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from contrail.llm.rows import map_rows
from contrail.llm.spans import Covered

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Runs of digits and dots are cut out first, so that a long run of digits costs one pass.
DOTTED = re.compile(r"[0-9][0-9.]*+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

TOKEN = re.compile(r"[A-Za-z0-9_%+-]*[A-Za-z][A-Za-z0-9_%-]*|[0-9]+|[^\sA-Za-z0-9]")
#: Places that can hold an entity: seven or more digits with usual separators, or an at sign, perhaps written out.
MANY_DIGITS = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9]){6,}+")
AT_SIGN = re.compile(r"[@(\[](?:(?<=@)|at[\])])")
#: Longest entity in tokens, and how far around a seed segments may begin and end.
MAX_TOKENS, REACH = 16, 48
#: An entity without an at sign has this many digits and nothing but separators beside them.
LEAST_DIGITS, MOST_DIGITS = 7, 22
SEPARATED = re.compile(r"[0-9\s+().-]*")
#: Long regions are scored in blocks of this many tokens.
BLOCK_TOKENS = 1_000


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def is_octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def find_emails(text: str) -> list[tuple[int, int]]:
    """Addresses, leftmost first.  Walks from each at sign to the left, so a long run of letters costs one pass."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        window, start = 64, at
        while True:
            low = max(free, at - window)
            start = low + len(text[low:at].rstrip(LOCAL_PART))
            if start > low or low == free:
                break
            window *= 4
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            spans.append((start, domain.end()))
            free = domain.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", free)
    return spans


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns by kind, then start; each kind leftmost and not overlapping."""
    spans = [("email", *s) for s in find_emails(text)]
    if DIGIT.search(text):
        for run in DOTTED.finditer(text):
            if run[0].count(".") >= 3:
                spans += [("ip", *m.span()) for m in IP.finditer(text, *run.span()) if all(map(is_octet, m[0].split(".")))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 16 and 16 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return spans


# --- the semi-Markov field ---------------------------------------------------------------------------------------

FEATURES = 24
WRITTEN_EMAIL = re.compile(r"[\w.%+-]+(?:@|\s?[\[(]at[\])]\s?)[\w-]+(?:(?:\.|\s?[\[(]dot[\])]\s?)[\w-]+)+")


def segment_features(text: str, start: int, end: int) -> list[float] | None:
    """Features of a whole candidate segment, or None if no entity can look like it."""
    s = text[start:end]
    digits = digits_of(s)
    at = "@" in s or bool(re.search(r"[\[(]at[\])]", s))
    letters = bool(re.search(r"[^\W\d_]", s))
    if not at and (letters or not LEAST_DIGITS <= len(digits) <= MOST_DIGITS or re.search(r"[^0-9\s+().-]", s)):
        return None
    groups = re.findall(r"[0-9]+", s)
    dots = re.fullmatch(r"[0-9]+(\.[0-9]+){3}", s) is not None
    n = len(digits)
    glued = start > 0 and (text[start - 1].isalnum() or text[start - 1] in "@_")
    return [
        1.0,
        float(at),
        float(at and WRITTEN_EMAIL.fullmatch(s) is not None),
        float(at and re.search(r"[A-Za-z]{2,}$", s) is not None),
        float(n in (7, 8, 9)),
        float(n in (10, 11)),
        float(12 <= n <= 15),
        float(16 <= n <= 19),
        float(n > 19),
        float(16 <= n <= 19 and luhn(digits)),
        float(dots),
        float(dots and all(map(is_octet, groups))),
        float(s[0] == "+"),
        float(re.match(r"\(?[0-9]{2,4}\)", s) is not None),
        float(not at and len(groups) == 1),
        float(len(groups) == 3 and list(map(len, groups)) == [3, 3, 4]),
        float(len(groups) == 4 and list(map(len, groups[1:])) == [3, 3, 4]),
        float(len(set(map(len, groups))) == 1 and len(groups) > 2),
        float(s.count("(") != s.count(")")),
        float(s[-1] in "+().- "),
        float(glued),
        float(re.match(r"[-.]?[\w@]", text[end : end + 2]) is not None),
        float(re.search(r"[0-9][-.\s]?$", text[max(0, start - 2) : start]) is not None),
        float(re.match(r"[-.\s]?[0-9]", text[end : end + 2]) is not None),
    ]


def tokens_of(text: str, low: int, high: int) -> tuple[array, array]:
    """Where the tokens between two places start and end."""
    starts, ends = array("q"), array("q")
    for m in TOKEN.finditer(text, low, high):
        starts.append(m.start())
        ends.append(m.end())
    return starts, ends


def segments_from(text: str, starts: array, ends: array, i: int) -> Iterator[tuple[int, list[float]]]:
    """The candidate segments that begin with token ``i``: the place after their last token, and their features."""
    start, stop = starts[i], min(len(starts), i + MAX_TOKENS)
    reach = text[start : ends[stop - 1]]
    digits, separated = 0, ends[stop - 1]
    at = "@" in reach or "at)" in reach or "at]" in reach
    if not at:
        separated = SEPARATED.match(text, start, separated).end()
    for j in range(i + 1, stop + 1):
        end = ends[j - 1]
        if not at:
            if text[end - 1] in "0123456789":
                digits += end - starts[j - 1]
            if end > separated or digits > MOST_DIGITS:
                return
            if digits < LEAST_DIGITS:
                continue
        if (row := segment_features(text, start, end)) is not None:
            yield j, row


def best_segments(text: str, low: int, high: int, weights: np.ndarray) -> list[tuple[str, int, int]]:
    """The best segmentation: maximum over all ways to cut a region into entities and single other tokens.

    Features are held for one block of tokens at a time; what stays is a score and a back pointer for each token.
    """
    starts, ends = tokens_of(text, low, high)
    size = len(starts)
    total, entering = array("d", [0.0]) * (size + 1), array("d", [-np.inf]) * (size + 1)
    begin, kind = array("q", [-1]) * (size + 1), bytearray(size + 1)
    for first in range(0, size, BLOCK_TOKENS):
        block = range(first, min(size, first + BLOCK_TOKENS))
        segments = [(i, j, row) for i in block for j, row in segments_from(text, starts, ends, i)]
        scores = np.array([row for *_, row in segments]).reshape(len(segments), FEATURES) @ weights
        kinds, tops, c = scores.argmax(1), scores.max(1), 0
        for i in block:
            if i:
                total[i] = max(total[i - 1], entering[i])
            while c < len(segments) and segments[c][0] == i:
                j = segments[c][1]
                if total[i] + tops[c] > entering[j]:
                    entering[j], begin[j], kind[j] = total[i] + tops[c], i, kinds[c]
                c += 1
    if size:
        total[size] = max(total[size - 1], entering[size])
    found, j = [], size
    while j > 0:
        if entering[j] > total[j - 1]:
            found.append((KINDS[kind[j]], starts[begin[j]], ends[j - 1]))
            j = begin[j]
        else:
            j -= 1
    return found[::-1]


class Lattice:
    """The candidate segments of a training text, as token positions and a feature matrix."""

    def __init__(self, text: str):
        starts, ends = tokens_of(text, 0, len(text))
        self.size = len(starts)
        self.ends_at: list[list[int]] = [[] for _ in range(self.size + 1)]
        self.begins, self.spans, rows = [], [], []
        for i in range(self.size):
            for j, row in segments_from(text, starts, ends, i):
                self.ends_at[j].append(len(rows))
                self.begins.append(i)
                self.spans.append((starts[i], ends[j - 1]))
                rows.append(row)
        self.features = np.array(rows, dtype=float).reshape(len(rows), FEATURES)

    def gradient(self, weights: np.ndarray, gold: dict[tuple[int, int], str]) -> np.ndarray:
        """Gradient of the log-likelihood of the gold segments, by the forward and backward recursions."""
        scores = self.features @ weights
        forward, backward = np.zeros(self.size + 1), np.zeros(self.size + 1)
        for j in range(1, self.size + 1):
            terms = [forward[j - 1]] + [forward[self.begins[c]] + x for c in self.ends_at[j] for x in scores[c]]
            forward[j] = np.logaddexp.reduce(terms)
        leaving: list[list[tuple[int, int]]] = [[] for _ in range(self.size + 1)]
        for j, segments in enumerate(self.ends_at):
            for c in segments:
                leaving[self.begins[c]].append((c, j))
        for i in range(self.size - 1, -1, -1):
            terms = [backward[i + 1]] + [backward[j] + x for c, j in leaving[i] for x in scores[c]]
            backward[i] = np.logaddexp.reduce(terms)
        expected = np.zeros_like(scores)
        for j, segments in enumerate(self.ends_at):
            for c in segments:
                expected[c] = -np.exp(forward[self.begins[c]] + scores[c] + backward[j] - forward[-1])
        for c, span in enumerate(self.spans):
            if span in gold:
                expected[c, KINDS.index(gold[span])] += 1
        return self.features.T @ expected


def training_examples(count: int, seed: int = 7) -> list[tuple[str, dict[tuple[int, int], str]]]:
    """Generated texts with their entities: every kind in several notations, and look-alikes that are no entity."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeinorstlhdu") for _ in range(rng.randint(2, 9)))
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))

    def card(valid: bool) -> str:
        while luhn(digits := rng.choice("3456") + number(rng.choice((15, 15, 15, 18)))) != valid:
            pass
        gap = rng.choice(("", "", " ", "-"))
        return gap.join(digits[i : i + 4] for i in range(0, len(digits), 4))

    def entity() -> tuple[str, str | None]:
        pick = rng.randrange(14)
        if pick < 3:
            host = rng.choice((".", " (dot) ", ".")).join((*(word() for _ in range(rng.randint(1, 2))), rng.choice(("com", "org", "net"))))
            return word() + rng.choice(("", "." + number(2))) + rng.choice(("@", "(at)", " (at) ", "[at]")) + host, "email"
        if pick < 5:
            return ".".join(str(rng.randint(0, 255)) for _ in range(4)), "ip"
        if pick < 7:
            return card(True), "card"
        if pick < 10:
            area, mid, rest = number(3), number(3), number(4)
            prefix = rng.choice(("+1 ", "+" + number(2) + " ", "", "", ""))
            return prefix + rng.choice((f"({area}) {mid}-{rest}", f"{area}-{mid}-{rest}", f"({area}) {mid} {rest}")), "phone"
        return rng.choice(
            (
                card(False),
                number(rng.randint(7, 22)) if rng.random() < 0.5 else card(False),
                f"20{number(2)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}",
                f"{rng.randint(256, 999)}.{number(3)}.{number(3)}.{rng.randint(1, 255)}",
                f"19{number(2)}-20{number(2)}",
                " ".join(number(rng.randint(1, 5)) for _ in range(rng.randint(3, 7))),
                f"{number(3)}.{number(5)}",
                f"{number(3)}-{number(1)}-{number(5)}-{number(3)}-{number(1)}",
                f"@{word()}",
            )
        ), None

    examples = []
    for _ in range(count):
        text, gold = word() + " ", {}
        for _ in range(rng.randint(1, 3)):
            value, kind = entity()
            if kind:
                gold[(len(text), len(text) + len(value))] = kind
            text += value + rng.choice((" ", ". ", ", ")) + "".join(word() + " " for _ in range(rng.randint(0, 4)))
        examples.append((text, gold))
    return examples


@cache
def trained_field(examples: int = 500, epochs: int = 14, seed: int = 7) -> np.ndarray:
    """Feature weights per kind: likelihood training with adaptive steps over generated examples."""
    lattices = [(Lattice(text), gold) for text, gold in training_examples(examples, seed)]
    lattices = [x for x in lattices if len(x[0].features)]
    weights, squares = np.zeros((FEATURES, len(KINDS))), np.full((FEATURES, len(KINDS)), 1e-6)
    for epoch in range(epochs):
        for k in range(0, len(lattices), 10):
            step = sum(lattice.gradient(weights, gold) for lattice, gold in lattices[k : k + 10]) - 0.01 * weights
            squares += step**2
            weights += 0.7 * step / np.sqrt(squares)
    return weights


def find_personal_data(text: str | None, weights: np.ndarray) -> tuple[list, list]:
    """(base spans, added spans) of a text, each (kind, start, end) in code points by kind, then start."""
    if not text:
        return [], []
    base = base_spans(text)
    covered = Covered([s[1:] for s in base])
    # Base spans are blotted out, so that numbers beside them are read on their own.
    parts, at = [], 0
    for start, end in zip(covered.starts, covered.ends, strict=True):
        parts += [text[at:start], "|" * (end - start)]
        at = end
    text = "".join([*parts, text[at:]])
    added, done = [], 0
    seeds = [m.span() for m in MANY_DIGITS.finditer(text)]
    if "@" in text or "at)" in text or "at]" in text:
        seeds = sorted(seeds + [m.span() for m in AT_SIGN.finditer(text)])
    for first, last in seeds:
        if first < done:
            if not (left := MANY_DIGITS.search(text, done, last)):
                continue
            first = left.start()
        low, high = max(done, first - REACH), min(len(text), last + REACH)
        low = next((i for i in range(low, first) if i == 0 or text[i - 1].isspace()), first)
        high = next((i for i in range(high, min(len(text), high + REACH)) if text[i].isspace()), high)
        for kind, start, end in best_segments(text, low, high, weights):
            if start >= done and not covered.meets(start, end):
                added.append((kind, start, end))
                done = end
        done = max(done, last)
    return base, sorted(added, key=by_kind)


def by_kind(span: tuple[str, int, int]) -> tuple[int, int, int]:
    return KINDS.index(span[0]), span[1], span[2]


def joined(spans: list[tuple[str, int, int]]) -> str:
    """Spans as ``kind:start:end``, joined with commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with the personal data found in its whole text.

    Returns doc_id; the counts of base spans per kind; base_sha256, the digest of
    the base spans; spans, all of them as text; and n_added, how many the
    random field added.  A null text has no spans.  Repeated rows give repeated
    results, an empty table gives none, and other columns are ignored.
    """
    weights = trained_field()

    def make():
        def scan(doc_id, text):
            base, added = find_personal_data(text, weights)
            counts = Counter(kind for kind, _, _ in base)
            digest = hashlib.sha256(joined(base).encode()).hexdigest()
            return doc_id, *(counts[k] for k in KINDS), digest, joined(sorted(base + added, key=by_kind)), len(added)

        return scan

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long"
    return map_rows(docs, ["doc_id", "text"], schema, make)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans are replaced as one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redacted(text: Column) -> Column:
    """The text column with its personal data replaced; null stays null and texts without any stay as they are."""
    weights = trained_field()

    @F.pandas_udf(StringType())
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if not t else redact(t, [s for part in find_personal_data(t, weights) for s in part]))

    return clean(text)
