"""Provider responses, CSV texts and archive requests.

Response bodies and file texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from aguacero.sources import csv_text, payloads, requests

NAMES = ["time", "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean", "precipitation_sum",
         "wind_speed_10m_max", "sunshine_duration"]
PAYLOAD_SCHEMA = "payload_id BIGINT, run_id BIGINT, location_id BIGINT, http_status INT, body STRING"


def _body(n=2, **over):
    daily = {"time": [f"2024-01-0{i + 1}" for i in range(n)]}
    for k in NAMES[1:]:
        daily[k] = [1.5 + i for i in range(n)]
    daily.update(over)
    return json.dumps({"latitude": 1.0, "timezone": "UTC", "daily": daily})


def test_rejection_reasons_in_order(spark):
    rows = [
        (1, 9, 5, 200, None),
        (2, 9, 5, 200, "{oops"),
        (3, 9, 5, 200, json.dumps({"latitude": 1.0})),
        (4, 9, 5, 200, json.dumps({"daily": {"time": ["2024-01-01"]}})),
        (5, 9, 5, 200, _body(2, precipitation_sum=[0.0])),
        (6, 9, 5, 200, _body(2, time=["2024-01-01", "2024-02-30"])),
        (7, 9, 5, 200, _body(2, wind_speed_10m_max=[1.0, "2"])),
        (8, 9, 5, 200, _body(2)),
        (9, 9, 5, 200, _body(0)),
        (10, 9, 5, 500, None),
        (11, 9, 5, 200, _body(2, time=["2024-01-01", None])),
        (12, 9, 5, 200, "[1, 2]"),
        (13, 9, 5, 200, _body(2, precipitation_sum=[0.0, "Infinity"])),
        (14, 9, 5, 200, _body(2, precipitation_sum=[0.0, "-INF"])),
        (15, 9, 5, 200, _body(2) + " and more"),
        (16, 9, 5, 200, _body(2) + _body(2)),
        (17, 9, 5, 200, _body(2).replace('"', "'")),
        (18, 9, 5, 200, _body(2, precipitation_sum=[0.0, float("inf")])),
        (19, 9, 5, 200, _body(2, precipitation_sum=[0.0, 7]).replace("7]", "1e999]")),
        (20, 9, 5, 200, f" {_body(2)}\n"),
        *((21 + i, 9, 5, 200, _body(2) + more) for i, more in enumerate(("]}", '],"x":[0', "]", ",{}", '],"only":[{}'))),
    ]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    got = {r.payload_id: r.reason for r in payloads.payload_validation(df).collect()}
    assert got == {1: "body_null", 2: "not_json", 3: "no_daily", 4: "missing_array", 5: "length_mismatch",
                   6: "bad_date", 7: "bad_value", 11: "bad_date", 12: "not_json", 13: "bad_value", 14: "bad_value",
                   15: "not_json", 16: "not_json", 17: "not_json", 18: "not_json", 19: "bad_value",
                   **dict.fromkeys(range(21, 26), "not_json")}


def test_rows_from_accepted_bodies(spark):
    body = _body(2, sunshine_duration=[450.0, None], temperature_2m_max=[None, 3.0])
    df = spark.createDataFrame([(1, 9, 5, 200, body), (2, 9, 5, 200, _body(0)), (3, 9, 5, 200, "{x")], PAYLOAD_SCHEMA)
    got = payloads.payload_to_rows(df).orderBy("date").collect()
    assert [(r.payload_id, r.date, r.temperature_2m_max, r.sunshine_hours) for r in got] == [
        (1, dt.date(2024, 1, 1), None, 0.12), (1, dt.date(2024, 1, 2), 3.0, None)]


def test_escaped_and_raw_non_ascii_parse_alike(spark):
    raw = '{"daily_units": {"t": "°C"}, "daily": ' + json.dumps(json.loads(_body(1))["daily"]) + "}"
    esc = '{"daily_units": {"t": "\\u00b0C"}, "daily": ' + json.dumps(json.loads(_body(1))["daily"]) + "}"
    df = spark.createDataFrame([(1, 9, 5, 200, raw), (2, 9, 5, 200, esc)], PAYLOAD_SCHEMA)
    assert payloads.payload_to_rows(df).count() == 2


CSV_SCHEMA = "file_id BIGINT, location_id BIGINT, content STRING"


def test_csv_binds_by_header_name(spark):
    a = "date,temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum,wind_speed_10m_max," \
        "sunshine_hours\n2024-01-01,10.0,1.0,5.0,0.0,3.0,7.5\n"
    b = "Temperature 2m Min,Date,Temperature 2m Max,Temperature 2m Mean,Precipitation Sum,Wind Speed 10m Max," \
        "Sunshine Duration,Snowfall Sum\r\n1.0,2024-01-01,10.0,NA,NA,3.0,450,0.2\r\n1.0,2024-01-01,10.0,NA,NA,3.0,450,0.2"
    c = "date,temperature_2m_max\n2024-01-01,1.0\n"
    df = spark.createDataFrame([(1, 5, a), (2, 5, b), (3, 5, c)], CSV_SCHEMA)
    rows = sorted(csv_text.csv_scan(df).collect(), key=lambda r: r.file_id)
    assert [(r.file_id, r.temperature_2m_max, r.temperature_2m_min, r.temperature_2m_mean, r.sunshine_hours,
             r.snowfall_sum) for r in rows] == [(1, 10.0, 1.0, 5.0, 7.5, None), (2, 10.0, 1.0, None, 0.12, 0.2),
                                                (2, 10.0, 1.0, None, 0.12, 0.2)]
    assert [r.file_id for r in csv_text.rejected_files(df).collect()] == [3]
    audit = {r.file_id: r for r in csv_text.csv_header_audit(df).collect()}
    assert (audit[2].lines, audit[2].repeated_lines, audit[2].crlf, audit[2].sunshine_seconds) == (2, 1, True, True)
    assert audit[3].missing == sorted(["precipitation_sum", "sunshine", "temperature_2m_mean", "temperature_2m_min",
                                       "wind_speed_10m_max"])


def test_normalize_names_collisions(spark):
    df = spark.createDataFrame([(1, 5, "Wind  Speed,wind__speed,Date\n")], CSV_SCHEMA)
    got = [(r.position, r.normalized, r.collides) for r in csv_text.normalize_names(df).orderBy("position").collect()]
    assert got == [(0, "wind__speed", True), (1, "wind__speed", True), (2, "date", False)]


def test_request_plan(spark):
    locs = spark.createDataFrame(
        [(1, 38.118, -9.5, dt.date(2020, 1, 1), "Europe/Madrid", True),
         (2, None, 1.0, dt.date(2020, 1, 1), "UTC", True),
         (3, 1.0, 1.0, dt.date(2030, 1, 1), "UTC", True),
         (4, 1.0, 1.0, dt.date(2020, 1, 1), "UTC", False)],
        "location_id BIGINT, latitude DOUBLE, longitude DOUBLE, start_date DATE, timezone STRING, active BOOLEAN")
    got = requests.request_plan(locs, "2024-06-02", "https://example.test/archive").collect()
    assert len(got) == 1 and got[0].end_date == dt.date(2024, 6, 1)
    assert got[0].url == ("https://example.test/archive?latitude=38.118&longitude=-9.5&start_date=2020-01-01"
                          "&end_date=2024-06-01&daily=temperature_2m_max,temperature_2m_min,temperature_2m_mean,"
                          "precipitation_sum,wind_speed_10m_max,sunshine_duration&timezone=Europe/Madrid")


def test_coordinate_text(spark):
    df = spark.createDataFrame([(38.118,), (-11.18,), (0.0005,), (10.0,), (0.0,)], "x double")
    got = [r[0] for r in df.select(requests.coordinate_text(F.col("x"))).collect()]
    assert got == ["38.118", "-11.18", "0.0005", "10.0", "0.0"]


def test_empty_file_lacks_every_required_column(spark):
    files = spark.createDataFrame([(1, 5, ""), (2, 5, "\n")], "file_id BIGINT, location_id BIGINT, content STRING")
    assert csv_text.csv_scan(files).count() == 0
    for row in csv_text.rejected_files(files).collect():
        assert row.missing == sorted([*csv_text.REQUIRED, "sunshine"])
    assert csv_text.csv_header_audit(files).count() == csv_text.normalize_names(files).count() == 2
