"""Versions of daily values, what a run changes, and dry spells, against plain-Python versions of small random landings."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from aguacero.operators.history import changes_of_run, dry_spells, merge_latest, value_history
from aguacero.sources.tables import STORED_MEASURES

ROWS = "location_id long, run_id long, date date, " + ", ".join(f"{m} double" for m in STORED_MEASURES) + ", loaded_at timestamp"
TIMES = [dt.datetime(2024, 3, d) for d in range(1, 7)]


def _measures(row) -> tuple:
    return tuple(row[m] for m in STORED_MEASURES)


@pytest.fixture(scope="module")
def landings(spark):
    """Few days and few values, so that values repeat, return and share a landing time; some rows come twice."""
    rng = random.Random(5)
    rows = []
    for _ in range(250):
        day = None if rng.random() < 0.05 else dt.date(2024, 2, 26) + dt.timedelta(days=rng.randrange(12))
        rain = rng.choice([None, float("nan"), 0.0, 0.0, 0.0, 0.1])
        rows.append((rng.choice([1, 1, 2]), rng.randrange(1, 5), day, rng.choice([1.0, None]), None, 5.0, rain, None, 0.0, rng.choice(TIMES)))
    return spark.createDataFrame(rows + rows[:40], ROWS).repartition(5)


def _table(landings) -> dict:
    return {(r.location_id, r.date): _measures(r) for r in merge_latest(None, landings).collect()}


def test_history_gives_the_table_of_any_time(landings):
    versions = value_history(landings).collect()
    for time in TIMES:
        then = [r for r in versions if r.valid_from <= time and (r.valid_to is None or r.valid_to > time)]
        found = {(r.location_id, r.date): _measures(r) for r in then}
        assert len(found) == len(then)
        assert found == _table(landings.where(landings.loaded_at <= time))


def test_neighbouring_versions_differ(landings):
    versions = sorted(value_history(landings).collect(), key=lambda r: (r.location_id, r.date, r.valid_from))
    for one, after in zip(versions, versions[1:]):
        if (one.location_id, one.date) == (after.location_id, after.date):
            assert one.valid_to == after.valid_from and _measures(one) != _measures(after)
        else:
            assert one.valid_to is None


@pytest.mark.parametrize("run", [1, 4, 99])
def test_changes_lead_from_the_table_without_a_run_to_the_table_with_it(landings, run):
    before, after = _table(landings.where(landings.run_id != run)), _table(landings)
    changes = changes_of_run(landings, run).collect()
    want = {(*day, "update" if day in before else "insert"): values for day, values in after.items() if day not in before or before[day] != values}
    assert {(r.location_id, r.date, r.action): _measures(r) for r in changes} == want
    assert len(changes) == len(want) and (run != 99 or not want)


def test_dry_spells(landings):
    rain = STORED_MEASURES.index("precipitation_sum")
    dry = {day for day, values in _table(landings).items() if values[rain] is not None and values[rain] <= 0}
    step = dt.timedelta(days=1)
    want = set()
    for place, start in dry:
        if (place, start - step) not in dry:
            end = start
            while (place, end + step) in dry:
                end += step
            want.add((place, start, end, (end - start).days + 1))
    found = dry_spells(landings).collect()
    assert {(r.location_id, r.start_date, r.end_date, r.days) for r in found} == want and len(found) == len(want)


def test_no_landings(spark, landings):
    none = landings.limit(0)
    assert value_history(none).isEmpty() and changes_of_run(none, None).isEmpty() and dry_spells(none).isEmpty()
