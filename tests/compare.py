"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        return tuple(norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return v.strftime("%Y-%m-%d")
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, datetime.date):
        return v.strftime("%Y-%m-%d")
    return v


def _key(x):
    if isinstance(x, (bool, int, float)):
        return (1, float(x), "")
    return (2 if x is None else 0, 0.0, str(x))


def canon(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(x) for x in r))


def same_rows(a: pd.DataFrame, b: pd.DataFrame, rel: float = 1e-9) -> tuple[bool, str]:
    ga, gb = canon(a), canon(b)
    if len(ga) != len(gb):
        return False, f"{len(ga)} rows against {len(gb)}"
    for x, y in zip(ga, gb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) and not isinstance(v, bool):
                if not math.isclose(u, float(v), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
