"""Model profile and declared checks on uncleaned and cleaned fixtures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aguacero.operators import cleaning, models, quality
from tests.fixtures import dirty_daily

RULES_SCHEMA = "rule_id INT, model STRING, column_name STRING, check_name STRING, accepted_values ARRAY<STRING>"
SEASONS = ["Invierno", "Primavera", "Verano", "Otoño"]
RAIN = ["Sin lluvia", "Inapreciable", "Lluvia débil", "Lluvia moderada", "Lluvia intensa"]
RULES = [
    (1, "stg_daily_weather", "date", "not_null", None),
    (2, "stg_daily_weather", "date", "unique", None),
    (3, "stg_daily_weather", "temp_max", "not_null", None),
    (4, "stg_daily_weather", "temp_min", "not_null", None),
    (5, "stg_daily_weather", "precipitation_sum", "not_null", None),
    (6, "int_daily_weather_enriched", "date", "not_null", None),
    (7, "int_daily_weather_enriched", "date", "unique", None),
    (8, "int_daily_weather_enriched", "season", "not_null", None),
    (9, "int_daily_weather_enriched", "season", "accepted_values", SEASONS),
    (10, "int_daily_weather_enriched", "rain_category", "not_null", None),
    (11, "int_daily_weather_enriched", "rain_category", "accepted_values", RAIN),
    (12, "int_daily_weather_enriched", "temp_range", "not_null", None),
    (13, "mart_monthly_summary", "year", "not_null", None),
    (14, "mart_monthly_summary", "month", "not_null", None),
    (15, "mart_monthly_summary", "temp_media", "not_null", None),
    (16, "mart_monthly_summary", "precipitacion_total", "not_null", None),
    (17, "mart_seasonal_summary", "season", "not_null", None),
    (18, "mart_seasonal_summary", "season", "unique", None),
    (19, "mart_seasonal_summary", "season", "accepted_values", SEASONS),
]


@pytest.fixture()
def rules(spark):
    return spark.createDataFrame(RULES, RULES_SCHEMA)


def test_monthly_mart_on_uncleaned_rows(spark):
    mart = {(r.year, r.month): r for r in models.build_all(dirty_daily(spark))[models.MONTHLY_MART].collect()}
    jan = mart[(2024, 1)]
    assert (jan.month_name, jan.temp_media, jan.precipitacion_total, jan.dias_con_lluvia, jan.horas_sol_media) == \
        ("Jan", 10.0, 2.0, 3, 6.67)
    assert mart[(2024, 2)].precipitacion_total == 0.0
    assert mart[(2024, 3)].horas_sol_media is None


def test_model_profile_calendar_and_rain(spark):
    enr = models.build_all(dirty_daily(spark))[models.INTERMEDIATE]
    row = enr.where(F.col("date") == dt.date(2024, 1, 7)).first()
    assert (row.weekday, row.month_name) == (0, "Jan")
    assert enr.where(F.col("date") == dt.date(2024, 2, 29)).first().rain_category == "Sin lluvia"


def test_staging_drops_undated_rows_and_keeps_nulls(spark, ):
    from tests.fixtures import DAILY_SCHEMA
    extra = spark.createDataFrame([(1, None, 1.0, 0.0, None, None, 1.0, 1.0)], DAILY_SCHEMA)
    stg = models.staging_model(dirty_daily(spark).unionByName(extra))
    assert stg.count() == 9
    row = stg.where(F.col("date") == dt.date(2024, 2, 29)).first()
    assert row.precipitation_sum is None and row.precipitation_clean == 0.0


def test_temp_range_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), 0.125, 0.0, 1.0, 0.0, 1.0, 1.0),
                                (1, dt.date(2024, 1, 2), 0.0, 0.125, 1.0, 0.0, 1.0, 1.0)],
                               "location_id BIGINT, date DATE, temperature_2m_max DOUBLE, temperature_2m_min DOUBLE, "
                               "temperature_2m_mean DOUBLE, precipitation_sum DOUBLE, wind_speed_10m_max DOUBLE, "
                               "sunshine_hours DOUBLE")
    got = sorted(r.temp_range for r in models.build_all(df)[models.INTERMEDIATE].collect())
    assert got == [-0.13, 0.13]


def test_report_on_uncleaned_input_fails_three_rules(spark, rules):
    report = quality.quality_report(models.build_all(dirty_daily(spark)), rules)
    failing = {(r.rule_id, r.failures) for r in report.where(~F.col("passed")).collect()}
    assert failing == {(2, 1), (5, 1), (7, 1)}
    assert report.count() == 19


def test_report_on_cleaned_input_passes(spark, rules):
    report = quality.quality_report(models.build_all(cleaning.clean_daily(dirty_daily(spark))), rules)
    assert report.where(~F.col("passed")).count() == 0


def test_unique_and_accepted_fixtures(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (1, None), (1, None)], "location_id BIGINT, c STRING")
    rules = spark.createDataFrame([(1, "m", "c", "unique", None), (2, "m", "c", "accepted_values", ["y"])], RULES_SCHEMA)
    got = {r.rule_id: r.failures for r in quality.evaluate({"m": df}, quality.load_rules(rules)).collect()}
    assert got == {1: 1, 2: 1}


def test_unknown_model_or_column_fails(spark):
    df = spark.createDataFrame([(1, "a")], "location_id BIGINT, c STRING")
    bad = spark.createDataFrame([(1, "m", "nope", "not_null", None)], RULES_SCHEMA)
    with pytest.raises(quality.RuleError):
        quality.quality_report({"m": df}, bad)
    bad_model = spark.createDataFrame([(1, "x", "c", "not_null", None)], RULES_SCHEMA)
    with pytest.raises(quality.RuleError):
        quality.quality_report({"m": df}, bad_model)


def test_aligned_evaluation_gives_the_same_report(spark, rules):
    built = models.build_all(dirty_daily(spark))
    plain = quality.quality_report(built, rules).orderBy("rule_id").collect()
    merged = quality.quality_report(built, rules, aligned=models.ROW_ALIGNED).orderBy("rule_id").collect()
    assert plain == merged


def test_each_model_is_read_once_for_all_its_rules(spark, rules, scratch):
    dirty_daily(spark).write.parquet(f"{scratch}/daily")
    report = quality.quality_report(models.build_all(spark.read.parquet(f"{scratch}/daily")), rules, aligned=models.ROW_ALIGNED)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3  # staging is checked with the intermediate model


def test_rules_on_the_key_and_on_equal_columns(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (1, "a", None), (1, "b", 2.0), (2, None, 2.0)], "location_id BIGINT, c STRING, d DOUBLE")
    wanted = [(1, "m", "location_id", "unique", None), (2, "m", "c", "unique", None), (3, "m", "c", "accepted_values", None),
              (4, "m", "c", "accepted_values", ["b"]), (5, "m", "d", "not_null", None), (6, "m", "location_id", "not_null", None), (7, "m", "c", "not_null", None)]
    found = quality.evaluate({"m": df}, quality.load_rules(spark.createDataFrame(wanted, RULES_SCHEMA))).collect()
    got = {place: [r.failures for r in sorted(found, key=lambda r: r.rule_id) if r.location_id == place] for place in (1, 2)}
    assert got == {1: [1, 1, 2, 1, 1, 0, 0], 2: [0, 0, 0, 0, 0, 0, 1]}
