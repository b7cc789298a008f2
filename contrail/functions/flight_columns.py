"""Column expressions for flight records.

Every function returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.schemas import DOUBLE_COLUMNS, FACT_COLUMNS

ColumnOrName = Column | str

# Departure hour bands: (label, first hour, hour after the last).  Any other hour,
# NULL, 24 and negative values included, falls in the default band.
DAY_PART_BANDS: list[tuple[str, int, int]] = [("Morning", 6, 12), ("Day", 12, 18), ("Evening", 18, 24)]
DAY_PART_DEFAULT = "Night"

# The same bands with the bilingual labels of the time-of-day delay report.
TIME_OF_DAY_BANDS: list[tuple[str, int, int]] = [
    ("Утро/Morning", 6, 12),
    ("День/Day", 12, 18),
    ("Вечер/Evening", 18, 24),
]
TIME_OF_DAY_DEFAULT = "Ночь/Night"

LONG_HAUL_MILES = 1000.0

# Distance bands aligned with the long-haul threshold: (label, lower bound, lower
# inclusive, upper bound, upper inclusive).
DISTANCE_BANDS: list[tuple[str, float | None, bool, float | None, bool]] = [
    ("under 250", None, False, 250.0, False),
    ("250-499", 250.0, True, 500.0, False),
    ("500-1000", 500.0, True, 1000.0, True),
    ("1001-2000", 1000.0, False, 2000.0, True),
    ("over 2000", 2000.0, False, None, False),
]
DISTANCE_UNKNOWN = "unknown"

EARTH_RADIUS_MILES = 3958.8
MICROS_PER_DAY = 86_400_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_haul_flag(distance: ColumnOrName = "distance", threshold: float = LONG_HAUL_MILES) -> Column:
    """True when the distance is strictly above ``threshold``; NULL and NaN give false."""
    d = _col(distance)
    return F.coalesce((d > F.lit(threshold)) & ~F.isnan(d), F.lit(False))


def banded_label(hour: ColumnOrName, bands: Sequence[tuple[str, int, int]], default: str) -> Column:
    """Label of the half-open hour band ``[lo, hi)`` holding ``hour``, else ``default``."""
    h = _col(hour)
    expr = None
    for label, lo, hi in bands:
        cond = (h >= F.lit(lo)) & (h < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def day_part(hour: ColumnOrName = "departure_hour") -> Column:
    """Morning, Day, Evening or Night for a departure hour; never NULL."""
    return banded_label(hour, DAY_PART_BANDS, DAY_PART_DEFAULT)


def time_of_day(hour: ColumnOrName = "departure_hour") -> Column:
    """The bilingual time-of-day label of a departure hour; never NULL."""
    return banded_label(hour, TIME_OF_DAY_BANDS, TIME_OF_DAY_DEFAULT)


def distance_band(distance: ColumnOrName = "distance") -> Column:
    """Distance band label; NULL and NaN distances are ``unknown``."""
    d = _col(distance)
    expr = F.when(d.isNull() | F.isnan(d), F.lit(DISTANCE_UNKNOWN))
    for label, lo, lo_incl, hi, hi_incl in DISTANCE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & ((d >= F.lit(lo)) if lo_incl else (d > F.lit(lo)))
        if hi is not None:
            cond = cond & ((d <= F.lit(hi)) if hi_incl else (d < F.lit(hi)))
        expr = expr.when(cond, F.lit(label))
    return expr


def delay_bucket(delay: ColumnOrName = "departure_delay", width: int = 15, cap: int = 240) -> Column:
    """Start of the ``width``-minute bucket holding the delay; delays of ``cap`` or more share ``cap``."""
    d = _col(delay)
    start = (F.floor(d / F.lit(float(width))) * F.lit(width)).cast("int")
    return F.when(d >= F.lit(float(cap)), F.lit(cap)).otherwise(start)


def delay_midpoint(departure: ColumnOrName = "departure_delay", arrival: ColumnOrName = "arrival_delay") -> Column:
    """A flight's delay taken as the midpoint of its departure and arrival delays."""
    return (_col(departure) + _col(arrival)) / F.lit(2)


def is_empty_row(columns: Sequence[str] = FACT_COLUMNS) -> Column:
    """True when every given column is NULL (or NaN, for floating columns)."""
    conds = []
    for name in columns:
        c = F.col(name)
        conds.append((c.isNull() | F.isnan(c)) if name in DOUBLE_COLUMNS else c.isNull())
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def iso_weekday(date: ColumnOrName = "date") -> Column:
    """ISO day of week of a date: Monday 1 to Sunday 7."""
    return (F.weekday(_col(date)) + F.lit(1)).cast("int")


def flight_month(date: ColumnOrName = "date") -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def utc_date(ts: ColumnOrName = "ingested_at") -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def count_where(cond: Column) -> Column:
    """Number of rows for which ``cond`` is true; NULL counts as false."""
    return F.count_if(cond)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole * 100`` as a double; NULL when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def haversine_miles(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName, radius: float = EARTH_RADIUS_MILES
) -> Column:
    """Great-circle distance in miles between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
