"""Table layouts of the airline operations data.

The flight fact has 20 data-dictionary columns plus ``ingested_at``, the UTC
instant at which the record arrived.  The serving table holds the 20 fact
columns, a surrogate ``id`` and two derived columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 fact columns of the data dictionary, in table order, with their types.
FACT_FIELDS: list[tuple[str, T.DataType]] = [
    ("date", T.DateType()),
    ("day_of_week", T.IntegerType()),
    ("airline", T.StringType()),
    ("flight_number", T.IntegerType()),
    ("tail_number", T.StringType()),
    ("origin_airport", T.StringType()),
    ("destination_airport", T.StringType()),
    ("departure_delay", T.DoubleType()),
    ("distance", T.DoubleType()),
    ("arrival_delay", T.DoubleType()),
    ("diverted", T.IntegerType()),
    ("cancelled", T.IntegerType()),
    ("cancellation_reason", T.StringType()),
    ("air_system_delay", T.DoubleType()),
    ("security_delay", T.DoubleType()),
    ("airline_delay", T.DoubleType()),
    ("late_aircraft_delay", T.DoubleType()),
    ("weather_delay", T.DoubleType()),
    ("departure_hour", T.IntegerType()),
    ("arrival_hour", T.IntegerType()),
]

FACT_COLUMNS: list[str] = [name for name, _ in FACT_FIELDS]
FLIGHT_COLUMNS: list[str] = FACT_COLUMNS + ["ingested_at"]

INTEGER_COLUMNS = [n for n, t in FACT_FIELDS if isinstance(t, T.IntegerType)]
DOUBLE_COLUMNS = [n for n, t in FACT_FIELDS if isinstance(t, T.DoubleType)]
STRING_COLUMNS = [n for n, t in FACT_FIELDS if isinstance(t, T.StringType)]

# The eight measures the serving table stores as 32-bit floats.
MEASURE_COLUMNS = [
    "departure_delay",
    "distance",
    "arrival_delay",
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
]

# The five delay causes: report label and source column.
DELAY_CAUSES: list[tuple[str, str]] = [
    ("air_system", "air_system_delay"),
    ("security", "security_delay"),
    ("airline", "airline_delay"),
    ("late_aircraft", "late_aircraft_delay"),
    ("weather", "weather_delay"),
]

# A flight is identified by these four columns; later deliveries supersede earlier ones.
FLIGHT_KEY = ["date", "airline", "flight_number", "origin_airport"]

FLIGHT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FACT_FIELDS]
    + [T.StructField("ingested_at", T.TimestampType(), True)]
)

# Serving table: id, the 20 fact columns, and two derived columns.
SERVING_COLUMNS: list[str] = ["id"] + FACT_COLUMNS + ["is_long_haul", "day_part"]

SERVING_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [T.StructField(n, t, True) for n, t in FACT_FIELDS]
    + [
        T.StructField("is_long_haul", T.BooleanType(), True),
        T.StructField("day_part", T.StringType(), True),
    ]
)

# Maximum character lengths of the serving table's string columns.
SERVING_LIMITS: dict[str, int] = {
    "airline": 10,
    "origin_airport": 10,
    "destination_airport": 10,
    "tail_number": 20,
    "cancellation_reason": 1,
}

AIRLINES_SCHEMA = T.StructType(
    [
        T.StructField("iata_code", T.StringType(), True),
        T.StructField("airline_name", T.StringType(), True),
    ]
)

AIRPORTS_SCHEMA = T.StructType(
    [
        T.StructField("iata_code", T.StringType(), True),
        T.StructField("airport_name", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)


def normalize_name(name: str) -> str:
    """Column name in this library's convention: trimmed, lower case, blanks as underscores."""
    return "_".join(name.strip().lower().split())
