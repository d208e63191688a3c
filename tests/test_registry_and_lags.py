"""Places registered twice, holes to fetch again, and revision lags, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from aguacero.operators.history import duplicate_places, revision_lag
from aguacero.sources.requests import backfill_plan
from aguacero.sources.tables import STORED_MEASURES

PLACES = "location_id long, name string, latitude double, longitude double, timezone string, start_date date, active boolean"
ROWS = "location_id long, run_id long, date date, " + ", ".join(f"{m} double" for m in STORED_MEASURES) + ", loaded_at timestamp"


def day(number: int) -> dt.date:
    return dt.date(2024, 1, number)


def landed(location: int, run: int, date: dt.date | None, temperature: float | None, rain: float | None = None) -> tuple:
    return (location, run, date, None, None, temperature, rain, None, None, dt.datetime(2024, 2, run))


@pytest.fixture(scope="module")
def places(spark):
    rows = [(1, " FARO  Cal\u00ed", 1.5), (2, "Faro cali\u0301", 1.5), (3, "Faro Cali", 1.5), (4, "faro cal\u00ed", None), (5, "faro cal\u00ed ", 1.5)]
    return spark.createDataFrame([(i, name, lat, 2.0, "UTC", day(1), i < 4) for i, name, lat in rows], PLACES)


def test_places_registered_again(spark, places):
    rows = [landed(1, 1, day(1), 1.0), landed(1, 2, day(1), 1.0), landed(2, 1, day(1), 1.0), landed(2, 1, day(1), 1.0),
            landed(2, 1, day(2), 1.0), landed(2, 1, None, 1.0), landed(1, 1, None, 1.0)]
    got = duplicate_places(places, spark.createDataFrame(rows, ROWS)).collect()
    assert sorted(map(tuple, got)) == [(2, 1, 4, 1), (5, 1, 0, 0)]


def test_holes_are_planned_until_every_day_has_a_value(spark, places):
    rows = [landed(1, 1, day(2), 1.0), landed(1, 1, day(3), None), landed(1, 1, day(4), float("nan")), landed(1, 1, day(9), 1.0),
            *[landed(2, 1, day(n), 0.0) for n in range(1, 6)]]
    plan = backfill_plan(places, spark.createDataFrame(rows, ROWS), day(6), "http://archive").collect()
    assert sorted((r.location_id, r.start_date.day, r.end_date.day, r.days) for r in plan) == [(1, 1, 1, 1), (1, 3, 5, 3), (3, 1, 5, 5)]
    assert all(f"&start_date={r.start_date}&end_date={r.end_date}&" in r.url for r in plan)
    filled = [landed(r.location_id, 2, r.start_date + dt.timedelta(n), 1.0) for r in plan for n in range(r.days)]
    assert backfill_plan(places, spark.createDataFrame(rows + filled, ROWS), day(6), "http://archive").count() == 0


def test_lags_compare_earlier_fetches_with_the_latest(spark):
    runs = spark.createDataFrame([(1, day(2)), (2, day(4)), (3, day(9))], "run_id long, as_of date")
    rows = [landed(1, 1, day(1), 5.0, 1.0), landed(1, 1, day(1), 5.0, 1.0), landed(1, 2, day(1), 7.0), landed(1, 3, day(1), 7.0, 2.0),
            landed(1, 2, day(3), float("nan")), landed(1, 3, day(3), 4.0), landed(1, 9, day(3), 4.0), landed(1, 1, None, 1.0)]
    got = revision_lag(spark.createDataFrame(rows, ROWS), runs).collect()
    assert sorted(map(tuple, got)) == [(1, 3, 2, 2.0, 1.0), (3, 1, 0, 0.0, None), (6, 1, 0, 0.0, None)]
