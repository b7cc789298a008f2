"""Hand-built flights, made up for the tests, for the delay analyses, monthly figures and month reloads."""

from __future__ import annotations

import datetime
from contrail.plans import delay_analysis, monthly_figures
from test_odd_rows import flight, flights_df

DAY = datetime.date(2025, 3, 3)
UTC = datetime.timezone.utc


def leg(number, start, end, hour, late=None, **other):
    fields = dict(date=DAY, airline="AA", flight_number=number, tail_number="N1", cancelled=0, departure_hour=hour)
    return flight(**{**fields, "origin_airport": start, "destination_airport": end, "late_aircraft_delay": late, **other})


def test_every_day_is_compared_with_the_four_weeks_before(spark):
    first, last = datetime.date(2025, 1, 1), datetime.date(2025, 2, 5)
    days = [(0, "AA"), (0, " aa"), (7, "AA"), (35, "AA"), (35, "AA "), (35, "Aa"), (400, "AA")]
    rows = [leg(i, "P", "Q", 8, airline=code, date=first + datetime.timedelta(n)) for i, (n, code) in enumerate(days)]
    rows.append(leg(0, "P", "Q", 8, airline="aa", date=first))  # the first flight again, spelt differently
    found = {r.date: tuple(r)[2:] for r in delay_analysis.delivery_completeness(flights_df(spark, rows), first, last).collect()}
    assert len(found) == 36
    assert found[first] == (2, None, None)
    assert found[first + datetime.timedelta(7)] == (1, 2.0, 50.0)
    assert found[first + datetime.timedelta(14)] == (0, 1.5, 0.0)
    assert found[last] == (3, 0.25, 1200.0)
    assert found[last - datetime.timedelta(1)] == (0, 0.0, None)


def test_figures_take_up_each_record_once(spark, scratch_dir):
    store = f"{scratch_dir}/figures"
    at = lambda month: datetime.datetime(2025, month, 1)
    earlier = [
        leg(1, "P", "Q", 8, arrival_delay=5.0, ingested_at=at(4)),
        leg(2, "P", "Q", 8, cancelled=1, ingested_at=at(4)),
        leg(3, "P", "Q", 8, date=datetime.date(2025, 2, 1), ingested_at=at(4)),
    ]
    later = [
        leg(1, "P", "Q", 8, arrival_delay=50.0, ingested_at=at(8)),  # a correction
        leg(1, "P", "Q", 8, arrival_delay=50.0, ingested_at=at(8)),
        leg(4, "P", "Q", 8, date=datetime.date(2025, 5, 1), ingested_at=None),
        flight(ingested_at=at(8)),
    ]
    flights = flights_df(spark, earlier + later)
    monthly_figures.refresh_figures(spark, store, flights, before=datetime.datetime(2025, 7, 1, tzinfo=UTC))
    expected = {
        ("AA", datetime.date(2025, 3, 1), 2, 1, 1, 0, 2, 1, 1, 1, "restated"),
        ("AA", datetime.date(2025, 2, 1), 1, 0, 0, 0, 1, 0, 0, 0, "unchanged"),
        ("AA", datetime.date(2025, 5, 1), 1, 0, 0, 0, None, None, None, None, "new"),
    }
    for _ in range(2):  # the second time, nothing has arrived
        monthly_figures.refresh_figures(spark, store, flights)
        assert {tuple(r) for r in monthly_figures.compare_with_previous(spark, store).collect()} == expected
