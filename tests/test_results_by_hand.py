"""Summaries, jobs and bookkeeping on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from aguacero.operators.cleaning import clean_daily
from aguacero.operators.enrichment import enrich_daily
from aguacero.operators.exploration import temperature_series
from aguacero.operators.history import fetch_failures, revision_report, run_summary
from aguacero.operators.models import INTERMEDIATE, MONTHLY_MART, SEASONAL_MART, STAGING, build_all
from aguacero.operators.summaries import (
    climatology_anomaly, month_of_year_mean, monthly_anomaly, monthly_summary, profile_diff_monthly, rainy_day_count, row_audit,
)
from aguacero.plans import etl, refresh
from aguacero.sources.tables import STORED_MEASURES
from aguacero.streaming.jobs import file_stream, stream_quality_counts
from tests.fixtures import DAILY_SCHEMA, D, dirty_daily

LANDED = "location_id BIGINT, run_id BIGINT, date DATE, " + ", ".join(f"{m} DOUBLE" for m in STORED_MEASURES) + ", loaded_at TIMESTAMP"
FILLED = 14.0  # the median of the seven known mean temperatures, which the 7th of January lacks


@pytest.fixture(scope="module")
def enriched(spark):
    return enrich_daily(clean_daily(dirty_daily(spark)))


def _landed(spark, *rows):
    """Rows of ``(location, run, date, mean temperature, rain)``."""
    full = [(place, run, date, None, None, mean, rain, None, None, dt.datetime(2024, 2, run)) for place, run, date, mean, rain in rows]
    return spark.createDataFrame(full, LANDED)


def test_calendar_month_means(enriched):
    got = {r.month: r.temp_mean for r in month_of_year_mean(enriched).collect()}
    assert got == {12: 11.0, 1: 12.0, 2: 13.0, 3: 15.0, 6: 24.0, 9: 22.0, 11: 14.0}


def test_departures_from_the_climate(enriched):
    days = {r.date: r.anomaly for r in climatology_anomaly(enriched).collect()}
    assert len(days) == 8
    assert {d: a for d, a in days.items() if a} == {D(2024, 1, 1): -2.0, D(2024, 1, 7): 2.0}
    months = {(r.year, r.month): (r.days, r.anomaly_mean, r.anomaly_low, r.anomaly_high) for r in monthly_anomaly(enriched).collect()}
    assert months.pop((2024, 1)) == (2, 0.0, -2.0, 2.0)
    assert len(months) == 6 and set(months.values()) == {(1, 0.0, 0.0, 0.0)}


def test_rainy_days_and_temperatures(spark, enriched):
    assert {(r.year, r.rainy_days, r.days) for r in rainy_day_count(enriched).collect()} == {(2023, 0, 1), (2024, 6, 7)}
    series = [(r.date, r.temperature_2m_mean) for r in temperature_series(clean_daily(dirty_daily(spark))).collect()]
    assert [t for _, t in series] == [11.0, 10.0, FILLED, 13.0, 15.0, 24.0, 22.0, 14.0]
    assert series == sorted(series)


def test_audit_counts_repeated_and_undated_rows(spark):
    undated = spark.createDataFrame([(1, None, *[1.0] * 6), (2, None, *[1.0] * 6)], DAILY_SCHEMA)
    got = {tuple(r) for r in row_audit(dirty_daily(spark).union(undated)).collect()}
    assert got == {(1, 10, 9, 1, 7, 4), (2, 1, 1, 0, 0, 1)}


def test_months_where_the_profiles_disagree(spark, enriched):
    found = profile_diff_monthly(monthly_summary(enriched), build_all(dirty_daily(spark))[MONTHLY_MART]).collect()
    got = {r.month: (r.frame_temp_media, r.model_temp_media, r.frame_precipitacion_total, r.model_precipitacion_total,
                     r.frame_dias_con_lluvia, r.model_dias_con_lluvia, r.frame_horas_sol_media, r.model_horas_sol_media) for r in found}
    assert got == {1: (12.0, 10.0, 1.5, 2.0, 2, 3, 6.5, 6.67), 2: (13.0, 13.0, 1.0, 0.0, 1, 0, 5.0, 5.0), 3: (15.0, 15.0, 10.0, 10.0, 1, 1, 6.0, None)}


def test_stored_layers(spark, scratch):
    daily = dirty_daily(spark)
    daily.write.parquet(f"{scratch}/daily")
    stored = spark.read.parquet(f"{scratch}/daily")
    got = {r.name: (r.kind, r.rows) for r in refresh.materialize_layers(spark, stored, f"{scratch}/layers", "by_hand").collect()}
    assert got == {STAGING: ("view", 9), INTERMEDIATE: ("view", 9), MONTHLY_MART: ("table", 7), SEASONAL_MART: ("table", 4)}
    january = refresh.build_models(spark, stored, f"{scratch}/layers", "by_hand").where("year = 2024 AND month = 1").first()
    assert (january.temp_media, january.precipitacion_total, january.dias_con_lluvia, january.horas_sol_media) == (10.0, 2.0, 3, 6.67)


def test_raw_rows_survive_the_csv_folder(spark, scratch):
    daily = dirty_daily(spark)
    back = etl.raw_csv_export(spark, daily, scratch)
    assert sorted(map(str, back.select(*daily.columns).collect())) == sorted(map(str, daily.collect()))


def test_one_run_lands_its_accepted_responses(spark, scratch):
    def body(day: str, seconds: float | None) -> str:
        names = ("temperature_2m_max", "temperature_2m_min", "temperature_2m_mean", "precipitation_sum", "wind_speed_10m_max")
        return json.dumps({"daily": {"time": [day], **{n: [1.5] for n in names}, "sunshine_duration": [seconds]}})

    now = dt.datetime(2024, 1, 9)
    rows = [(1, 7, 1, "u", 1, 200, body("2024-01-01", 5400.0), now), (2, 7, 2, "u", 1, 200, "{}", now),
            (3, 7, 3, "u", 1, 500, body("2024-01-02", 1.0), now), (4, 8, 1, "u", 1, 200, body("2024-01-03", None), now)]
    responses = spark.createDataFrame(rows, "payload_id BIGINT, run_id BIGINT, location_id BIGINT, request_url STRING, attempt INT, "
                                            "http_status INT, body STRING, requested_at TIMESTAMP")
    got = etl.extract_landing(spark, responses, 7, scratch).collect()
    assert [(r.payload_id, r.location_id, r.date, r.precipitation_sum, r.sunshine_hours) for r in got] == [(1, 1, D(2024, 1, 1), 1.5, 1.5)]


def test_csv_files_become_a_monthly_export(spark, scratch):
    head = "Date,temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum,wind_speed_10m_max,sunshine_hours\n"
    texts = [head + "2024-01-01,9,1,5,0.5,3,2\n2024-01-01,9,1,5,0.5,3,2\n2024-01-02,11,3,,1,3,4\n", "date,rain\n2024-01-03,1\n"]
    files = spark.createDataFrame([(i, 1, f"f{i}.csv", text, dt.datetime(2024, 1, 9)) for i, text in enumerate(texts)],
                                  "file_id BIGINT, location_id BIGINT, path STRING, content STRING, written_at TIMESTAMP")
    got = etl.standalone_transform(spark, files, scratch).collect()
    assert [(r.location_id, r.year, r.month, r.temp_media, r.temp_max, r.temp_min, r.precipitacion_total, r.dias_con_lluvia, r.horas_sol_media)
            for r in got] == [(1, 2024, 1, 5.0, 11.0, 1.0, 1.5, 2, 3.0)]


def test_revised_days(spark):
    day, same = D(2024, 1, 1), D(2024, 1, 2)
    rows = _landed(spark, (1, 1, day, 1.0, 0.0), (1, 2, day, 1.0, 0.0), (1, 3, day, 2.0, None), (1, 1, same, 5.0, 0.0), (1, 2, same, 5.0, 0.0), (1, 3, None, 9.0, 9.0))
    got = [tuple(r) for r in revision_report(rows).collect()]
    assert got == [(1, day, 2, 3, dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 3), 1.0, 2.0, 0.0, 0.0)]


def test_failed_requests_and_runs(spark):
    def at(hour):
        return dt.datetime(2024, 1, 9, hour)

    responses = spark.createDataFrame([(1, 1, 1, 1, 500, at(1)), (2, 1, 1, 2, 200, at(2)), (3, 1, 2, 1, 404, at(1)), (4, 1, 2, 2, 503, at(3))],
                                      "payload_id BIGINT, run_id BIGINT, location_id BIGINT, attempt INT, http_status INT, requested_at TIMESTAMP")
    assert [tuple(r) for r in fetch_failures(responses).collect()] == [(1, 2, 2, 503, at(1), at(3))]
    runs = spark.createDataFrame([(1, D(2024, 1, 9), "success"), (2, D(2024, 1, 10), "failed")], "run_id BIGINT, as_of DATE, state STRING")
    rejected = responses.where("payload_id = 2").select("run_id")
    landed = _landed(spark, (1, 1, D(2024, 1, 1), 1.0, 0.0), (1, 1, None, 1.0, 0.0), (2, 1, D(2024, 1, 1), 1.0, 0.0))
    got = {tuple(r) for r in run_summary(runs, responses, rejected, landed).collect()}
    assert got == {(1, D(2024, 1, 9), "success", 4, 1, 1, 3, 2), (2, D(2024, 1, 10), "failed", 0, 0, 0, 0, 0)}


def test_running_counts_of_missing_values(spark, scratch):
    rows = _landed(spark, (1, 1, D(2024, 1, 1), float("nan"), 0.0), (1, 1, None, None, 0.0), (2, 1, D(2024, 1, 1), 1.0, 0.0))
    rows.write.parquet(f"{scratch}/in/observations.parquet")
    got = {r.location_id: r for r in stream_quality_counts(spark, file_stream(spark, f"{scratch}/in", "observations", rows.schema), f"{scratch}/out").collect()}
    assert [(got[i].rows, got[i].null_date, got[i].null_temperature_2m_mean, got[i].null_precipitation_sum, got[i].nan_values) for i in (1, 2)] == [(2, 1, 2, 0, 1), (1, 0, 0, 0, 0)]
