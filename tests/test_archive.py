"""Requests, the run from requests to tables, the consolidated history and the load files."""

from __future__ import annotations

import datetime as dt
import json
import random
from itertools import count

import pytest
from pyspark.sql import functions as F

from aguacero.operators.history import SOURCES, consolidated_history
from aguacero.plans.archive import archive_refresh, fetch_payloads
from aguacero.plans.load_files import read_load_files, write_load_files
from aguacero.plans.storage import latest_version
from aguacero.sources.fetch import http_transport, recorded_transport
from aguacero.sources.payloads import DAILY_ARRAYS
from aguacero.sources.requests import request_plan
from aguacero.sources.tables import DAILY_NUMERIC

BASE, AS_OF = "https://weather.test/archive", "2024-01-03"
RECORDING = "recording_id BIGINT, request_url STRING, http_status INT, body STRING"


def _places(spark, latitudes):
    rows = [(i, float(lat), 2.0, dt.date(2024, 1, 1), True, "UTC") for i, lat in latitudes.items()]
    return spark.createDataFrame(rows, "location_id BIGINT, latitude DOUBLE, longitude DOUBLE, start_date DATE, active BOOLEAN, timezone STRING")


def _answer(value: float, **other) -> str:
    """An invented provider response for two days."""
    return json.dumps({"daily": {name: ["2024-01-01", "2024-01-02"] if name == "time" else [value, value] for name in DAILY_ARRAYS} | other})


def _recordings(spark, places, answers):
    """``answers`` lists status and body of each location's recordings, in order."""
    urls = {r.location_id: r.url for r in request_plan(places, AS_OF, BASE).collect()}
    number = count()
    return spark.createDataFrame([(next(number), urls[i], status, body) for i, given in answers.items() for status, body in given], RECORDING)


def test_each_request_is_tried_again_once(spark, scratch):
    places = _places(spark, {1: 10, 2: 20, 3: 30, 4: 40, 5: 50, 6: 10})
    answers = {1: [(200, "a"), (200, "later")], 2: [(500, None), (200, "b")], 3: [(None, None), (404, "c"), (200, "too late")], 4: [(429, "d")]}
    transport = recorded_transport(_recordings(spark, places, answers))
    want = {1: (1, 200, "a"), 6: (1, 200, "a"), 2: (2, 200, "b"), 3: (2, 404, "c"), 4: (2, None, None), 5: (2, None, None)}
    for _ in range(2):
        rows = fetch_payloads(spark, places, 7, AS_OF, BASE, transport, scratch).collect()
        assert {r.location_id: (r.attempt, r.http_status, r.body) for r in rows} == want
        assert len(rows) == 6
    landed = spark.read.parquet(latest_version(spark, f"{scratch}/run_id=7/responses"))
    assert landed.count() == 6
    status = spark.read.json(latest_version(spark, f"{scratch}/run_id=7/run_status")).first()
    assert (status.run_id, status.status) == (7, "failed")


def test_provider_is_asked_through_the_same_interface(spark, scratch):
    def send(url, timeout):  # stands in for the provider
        return (None, None) if "latitude=20.0" in url else (200, url[-3:])

    rows = fetch_payloads(spark, _places(spark, {1: 10, 2: 20}), 1, AS_OF, BASE, http_transport(send), scratch).collect()
    assert {r.location_id: (r.attempt, r.http_status, r.body) for r in rows} == {1: (1, 200, "UTC"), 2: (2, None, None)}


def test_failed_locations_keep_their_published_rows(spark, scratch):
    places = _places(spark, {1: 10, 2: 20, 3: 30})
    run = lambda run_id, answers: {r.location_id: r.temp_media for r in archive_refresh(
        spark, places, run_id, AS_OF, BASE, recorded_transport(_recordings(spark, places, answers)), scratch).collect()}
    assert run(1, {1: [(200, _answer(1.0))], 2: [(200, _answer(2.0))]}) == {1: 1.0, 2: 2.0}
    second = {1: [(200, _answer(5.0))], 2: [(200, _answer(6.0, time=["2024-01-01"]))], 3: [(200, _answer(7.0))]}
    for _ in range(2):
        assert run(2, second) == {1: 5.0, 2: 2.0, 3: 7.0}
        for table, rows in (("archive_raw.daily_weather", 6), ("archive_analytics.monthly_summary", 3), ("archive_analytics.seasonal_summary", 3)):
            assert spark.table(table).count() == rows
    quarantined = spark.read.parquet(latest_version(spark, f"{scratch}/landing/quarantine")).collect()
    assert [(r.location_id, r.reason) for r in quarantined] == [(2, "length_mismatch")]


def test_history_equals_a_plain_merge(spark):
    rng = random.Random(6)
    schema = "location_id BIGINT, date DATE, " + ", ".join(f"{c} DOUBLE" for c in DAILY_NUMERIC) + ", landed_at TIMESTAMP"
    value = lambda: rng.choice([None, -1.0, 0.0, 1.0])
    stores = [[(rng.randint(1, 3), rng.choice([None, *(dt.date(2024, 1, d) for d in range(1, 6))]), *(value() if rng.random() < 0.4 else None for _ in DAILY_NUMERIC),
                dt.datetime(2024, 2, rng.randint(1, 2))) for _ in range(60)] for _ in SOURCES]
    best, held = {}, {}
    for rank, rows in enumerate(stores):
        for place, date, *values, landed in rows:
            if date is not None and any(v is not None for v in values):
                order = landed, -rank, [(v is not None, v or 0.0) for v in values]
                held.setdefault((place, date), set()).add(rank)
                if (place, date) not in best or order > best[place, date][0]:
                    best[place, date] = order, (*values, landed, SOURCES[rank])
    want = {key: (*row, len(held[key])) for key, (_, row) in best.items()}
    frames = [spark.createDataFrame(rows + rows[:5], schema) for rows in stores]
    assert {(r.location_id, r.date): tuple(r)[2:] for r in consolidated_history(*frames).collect()} == want


def test_load_files_are_switched_as_a_whole(spark, scratch):
    daily = spark.createDataFrame([(1, dt.date(2024, 2, 9), "Otoño"), (1, None, None), (1, None, None)], "location_id INT, date DATE, season STRING")
    path = write_load_files(spark, {"daily": daily, "monthly": daily.limit(1)}, scratch)
    assert sorted((r.result, r.rows) for r in spark.read.json(f"{path}/rows_written").collect()) == [("daily", 3), ("monthly", 1)]
    stopped = daily.withColumn("season", F.raise_error(F.lit("stopped on purpose")).cast("string"))
    with pytest.raises(Exception, match="stopped on purpose"):
        write_load_files(spark, {"daily": daily.limit(1), "monthly": stopped}, scratch)
    for _ in range(2):
        got = read_load_files(spark, scratch, "daily")
        assert got.dtypes == [("LOCATION_ID", "int"), ("DATE", "string"), ("SEASON", "string")]
        assert sorted(map(tuple, got.collect()), key=str) == [(1, "2024-02-09", "Otoño"), (1, None, None), (1, None, None)]
        write_load_files(spark, {"daily": daily}, scratch)
