"""Column expressions shared by the operators and reports."""

from contrail.functions.flight_columns import (
    count_where,
    day_part,
    delay_bucket,
    delay_midpoint,
    distance_band,
    flight_month,
    haversine_miles,
    is_empty_row,
    iso_weekday,
    long_haul_flag,
    percent,
    time_of_day,
    utc_date,
)

__all__ = [
    "count_where",
    "day_part",
    "delay_bucket",
    "delay_midpoint",
    "distance_band",
    "flight_month",
    "haversine_miles",
    "is_empty_row",
    "iso_weekday",
    "long_haul_flag",
    "percent",
    "time_of_day",
    "utc_date",
]
