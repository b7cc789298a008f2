"""DuckDB SQL stating what the exactly-defined reports return, used to test them."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


#: Reports whose SQL reads the result of another report.
READS = {
    "airline_delay_like_for_like": "clean_flight_mart",
    "trace_late_aircraft_delays": "clean_flight_mart",
}


def report_sql(name: str) -> str:
    """SQL text of the report ``name`` over tables registered under their own names."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    if name in READS:
        return f"WITH {READS[name]} AS (\n{report_sql(READS[name])})\nSELECT * FROM (\n{text})"
    return text


def all_report_sql() -> dict[str, str]:
    """Every report that has SQL, by name."""
    return {p.stem: report_sql(p.stem) for p in sorted(_HERE.glob("*.sql"))}
