"""Find credentials in texts by reading assignments.

Three fixed patterns give the base spans.  On top of them a small lexer reads
source and configuration syntax into name-literal pairs: ``name = "literal"``,
``"name": "literal"``, ``name: literal``, ``export NAME=literal``.  Constants
are propagated, so in ``k = "9f…"; password = k`` the literal is scored under
``password`` too, as are the parts of ``"ab" + "cd"``.  A literal is reported
when the names it reaches are sensitive enough and it does not look like a
placeholder.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter

from pyspark.sql import DataFrame

from contrail.llm.rows import map_rows
from contrail.llm.spans import Covered

KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Every byte as "h" if it is a lower-case hexadecimal digit, else as a blank: finds long runs without a regular expression.
HEX_RUNS = bytes(ord("h") if chr(i) in "0123456789abcdef" else 32 for i in range(256))

OPERATOR = re.compile(r":=|=>|(?<![=!<>:])=(?![=>])|(?<!:):(?![:/=])")
NAME = re.compile(r"[A-Za-z_][\w.\- ]*", re.ASCII)
INDEX = re.compile(r"""\[["'][\w.\-]+["']\]""", re.ASCII)
NAME_CHARS = string.ascii_letters + string.digits + "_.-"
QUOTED = re.compile(r'''[ \t]*[bru]?("(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+')''')
BARE = re.compile(r"[ \t]*([^\s\"'`,;(){}\[\]<>]+)")
PLUS = re.compile(r"[ \t]*\+(?=[ \t]*[\"'A-Za-z_])")
#: How strongly a part of a name says that its value is a credential.
SENSITIVE = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "pwd": 0.9,
    "secret": 1.0,
    "token": 0.9,
    "apikey": 1.0,
    "credential": 0.9,
    "credentials": 0.9,
    "privatekey": 1.0,
    "accesskey": 1.0,
    "authorization": 0.8,
    "bearer": 0.8,
    "auth": 0.6,
    "pin": 0.4,
    "key": 0.4,
    "salt": 0.4,
}
#: Name parts that make a neighbouring part harmless, as in token_count or password_field.
HARMLESS = {"count", "length", "len", "size", "field", "label", "name", "file", "path", "url", "type", "id", "hint", "limit", "max", "min"}
PLACEHOLDER = re.compile(
    r"^(?:[<$%{\[].*|x+|\*+|\.+|-+|none|null|nil|true|false|undefined|changeme|example|sample|test|todo|your[-_ ]?.*|.*(?:environ|getenv).*)$",
    re.IGNORECASE,
)
REPORT_FROM = 0.5


def name_score(name: str) -> float:
    """0 to 1: how surely a variable or key of this name holds a credential."""
    parts = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name.replace("api_key", "apikey").replace("API_KEY", "APIKEY"))
    parts = [p.lower() for p in parts]
    pairs = ["".join(two) for two in zip(parts, parts[1:])]
    score = max((SENSITIVE.get(p, 0.0) for p in parts + pairs), default=0.0)
    return score * (0.3 if parts and parts[-1] in HARMLESS else 1.0)


def literal_score(value: str) -> float:
    """0 to 1: how much a literal looks like a credential: long enough, varied, and no placeholder."""
    if len(value) < 6 or PLACEHOLDER.match(value) or " " in value.strip() and len(value) < 20:
        return 0.0
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    kinds = sum(bool(re.search(p, value)) for p in (r"[a-z]", r"[A-Z]", r"[0-9]", r"[^A-Za-z0-9\s]"))
    return min(1.0, entropy / 3.0) * min(1.0, 0.5 + 0.25 * kinds)


def assigned_name(before: str) -> str | None:
    """The variable or key at the end of ``before``, the text between two operators; one with an index keeps it.

    A line may break between the name and its operator.
    """
    before = before.removesuffix("\n").rstrip(" \t")
    if before.endswith(('"', "'")):
        quoted = before[before.rfind(before[-1], 0, -1) + 1 : -1]
        return quoted if len(quoted) + 2 <= len(before) and NAME.fullmatch(quoted) else None
    index = ""
    if before.endswith("]") and (found := INDEX.fullmatch(before, max(0, before.rfind("[")))):
        index, before = found[0], before[: found.start()]
    name = before[len(before.rstrip(NAME_CHARS)) :].lstrip(string.digits + ".-")
    return name + index if name else None


def assigned_literals(text: str) -> list[tuple[int, int, float]]:
    """(start, end, score) of every literal that reaches a sensitive name, by assignment or through constants."""
    constants: dict[str, list[tuple[int, int]]] = {}
    best: dict[tuple[int, int], float] = {}
    after_last = 0
    for op in OPERATOR.finditer(text):
        name = assigned_name(text[after_last : op.start()])
        after_last = op.end()
        if not name:
            continue
        spans, at = [], op.end()
        while True:
            if quoted := QUOTED.match(text, at):
                spans.append((quoted.start(1) + 1, quoted.end(1) - 1))
                at = quoted.end()
            elif bare := BARE.match(text, at):
                word = bare[1]
                if word in constants:
                    spans += constants[word]
                elif not spans and re.search(r"\d", word):
                    spans.append(bare.span(1))
                at = bare.end()
            else:
                break
            if not (plus := PLUS.match(text, at)):
                break
            at = plus.end()
        if not spans:
            continue
        spans = list(dict.fromkeys(spans))  # each literal once, or constants that add up earlier ones double with every line
        constants[name] = spans
        sensitive = name_score(name)
        if sensitive:
            whole = literal_score("".join(text[a:b] for a, b in spans))
            for span in spans:
                best[span] = max(best.get(span, 0.0), sensitive * whole)
    return [(a, b, s) for (a, b), s in best.items()]


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, end exclusive, by start and then kind.  Null and empty texts have none."""
    if not text:
        return []
    spans = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    if b"h" * 24 in text.encode("utf-8", "replace").translate(HEX_RUNS):
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        covered = Covered([span[1:] for span in spans])
        spans += [("literal", a, b) for a, b, score in assigned_literals(text) if score >= REPORT_FROM and not covered.meets(a, b)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def joined(spans: list[tuple[str, int, int]]) -> str:
    """Spans as ``kind:start:end``, joined with commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document with the credentials found in its whole text.

    Returns doc_id; n_assign, n_access and n_hex, the counts of base spans;
    base_sha256, the digest of the base spans; spans, all of them as text; and
    n_literal, the spans that only the assignment lexer found.  A null text has
    no spans.  Rows are independent: repeated rows give repeated results, an
    empty table gives none, and other columns are ignored.
    """

    def make():
        def scan(doc_id, text):
            spans = find_secrets(text)
            counts = Counter(kind for kind, _, _ in spans)
            base = joined([s for s in spans if s[0] != "literal"])
            digest = hashlib.sha256(base.encode()).hexdigest()
            return doc_id, counts["assign"], counts["access"], counts["hex"], digest, joined(spans), counts["literal"]

        return scan

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_literal long"
    return map_rows(docs, ["doc_id", "text"], schema, make)
