"""A plain-Python reading of landed flight files, used only to check the Spark ingest in tests."""

from __future__ import annotations

import csv
import datetime
import hashlib
import re

FACTS = [
    ("date", "date"), ("day_of_week", "int"), ("airline", "str"), ("flight_number", "int"), ("tail_number", "str"),
    ("origin_airport", "str"), ("destination_airport", "str"), ("departure_delay", "float"), ("distance", "float"),
    ("arrival_delay", "float"), ("diverted", "int"), ("cancelled", "int"), ("cancellation_reason", "str"),
    ("air_system_delay", "float"), ("security_delay", "float"), ("airline_delay", "float"),
    ("late_aircraft_delay", "float"), ("weather_delay", "float"), ("departure_hour", "int"), ("arrival_hour", "int"),
]
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def encoding_of(content: bytes) -> str:
    if content[:2] == b"\xff\xfe":
        return "UTF-16LE BOM"
    if b"\x00" in content.split(b"\n", 1)[0]:
        return "UTF-16LE"
    if content[:3] == b"\xef\xbb\xbf":
        return "UTF-8 BOM"
    return "UTF-8"


def decode(content: bytes) -> str:
    text = content.decode("utf-16-le") if encoding_of(content).startswith("UTF-16") else content.decode("utf-8")
    return text[1:] if text.startswith("﻿") else text


def records(text: str) -> list[tuple[int, list[str], str]]:
    """(first line number, fields, record text) as the csv module reads them; blank records dropped, header included."""
    lines = text.split("\n")
    reader = csv.reader(line + "\n" for line in lines)
    out, start = [], 1
    for fields in reader:
        raw = "\n".join(lines[start - 1 : reader.line_num]).removesuffix("\r")
        if raw.strip(" ") or start == 1:
            out.append((start, fields or [""], raw))
        start = reader.line_num + 1
    return out


def clean(v: str | None):
    return (v or "").strip(" ") or None


def typed(v, kind):
    if v is None:
        return None
    if kind == "date":
        if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", v):
            return None
        try:
            return datetime.date.fromisoformat(v)
        except ValueError:
            return None
    if kind in ("int", "float"):
        if not NUM.match(v):
            return None
        d = float(v)
        if kind == "float":
            return d
        if d != int(d) or not (-(2**31) <= d < 2**31):
            return None
        return int(d)
    return v


def read_files(rows):
    """rows: iterable of (path, modified_at, content). Returns (typed rows, rejects, drift)."""
    rows = sorted(rows, key=lambda r: (r[1], r[0]))
    seen, typed_rows, rejects, drift = set(), [], [], []
    for path, _, content in rows:
        recs = records(decode(content))
        header = [clean(f) or "" for f in recs[0][1]]
        keys = [h.lower() for h in header]
        data = [r for r in recs if r[0] > 1]
        facts = [c for c, _ in FACTS]
        pos = [keys.index(c) + 1 for c in facts if c in keys]
        drift.append((path, encoding_of(content), len(header), [c for c in facts if c not in keys],
                      [h for h in header if h.lower() not in facts], pos == sorted(pos), len(data)))
        digest = hashlib.sha256(content).hexdigest()
        if digest in seen:
            continue
        seen.add(digest)
        for n, fs, rec in data:
            if len(fs) != len(header):
                rejects.append((path, n, rec, len(fs), len(header)))
                continue
            row = [path, n]
            for c, kind in FACTS:
                row.append(typed(clean(fs[keys.index(c)]) if c in keys else None, kind))
            typed_rows.append(tuple(row))
    return typed_rows, rejects, drift
