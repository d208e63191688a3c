"""Cleaning, enrichment and the frame-profile summaries on the dirty fixture."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aguacero.operators import cleaning, enrichment, exploration, summaries
from tests.fixtures import DAILY_SCHEMA, dirty_daily


def _enriched(spark):
    return enrichment.enrich_daily(cleaning.clean_daily(dirty_daily(spark)))


def test_clean_deduplicates_before_filling(spark):
    clean = cleaning.clean_daily(dirty_daily(spark))
    assert clean.count() == 8
    row = clean.where(F.col("date") == dt.date(2024, 1, 7)).first()
    assert row.temperature_2m_mean == 14.0
    assert clean.where(F.col("date") == dt.date(2024, 2, 29)).first().precipitation_sum == 1.0
    assert clean.where(F.col("date") == dt.date(2024, 3, 1)).first().sunshine_hours == 6.0


def test_impute_without_dedup_uses_all_rows(spark):
    filled = cleaning.impute_median(dirty_daily(spark))
    assert filled.count() == 9
    assert filled.where(F.col("date") == dt.date(2024, 1, 7)).first().temperature_2m_mean == 13.5


def test_impute_integer_column_and_all_null_column(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, None), (1, None, None)], "k INT, v INT, w DOUBLE")
    got = sorted(cleaning.impute_median(df, keys=["k"]).collect(), key=lambda r: r.v)
    assert [r.v for r in got] == [1.0, 1.5, 2.0]
    assert all(r.w is None for r in got)


def test_medians_are_per_location(spark):
    both = dirty_daily(spark, 1).unionByName(
        spark.createDataFrame([(2, dt.date(2024, 1, 7), 1.0, 0.0, None, 0.0, 1.0, 1.0),
                               (2, dt.date(2024, 1, 8), 1.0, 0.0, 100.0, 0.0, 1.0, 1.0)], DAILY_SCHEMA))
    clean = cleaning.clean_daily(both)
    assert clean.where((F.col("location_id") == 2) & (F.col("date") == dt.date(2024, 1, 7))).first() \
        .temperature_2m_mean == 100.0
    assert clean.where((F.col("location_id") == 1) & (F.col("date") == dt.date(2024, 1, 7))).first() \
        .temperature_2m_mean == 14.0


def test_monthly_summary_fixture(spark):
    got = [tuple(r) for r in summaries.monthly_summary(_enriched(spark)).drop("location_id").collect()]
    assert got == [
        (2023, 12, "December", 11.0, 16.0, 6.0, 0.0, 0, 8.0),
        (2024, 1, "January", 12.0, 15.0, -1.0, 1.5, 2, 6.5),
        (2024, 2, "February", 13.0, 18.0, 8.0, 1.0, 1, 5.0),
        (2024, 3, "March", 15.0, 20.0, 10.0, 10.0, 1, 6.0),
        (2024, 6, "June", 24.0, 30.0, 18.0, 0.0, 0, 13.0),
        (2024, 9, "September", 22.0, 28.0, 17.0, 30.0, 1, 2.0),
        (2024, 11, "November", 14.0, 19.0, 9.0, 9.9, 1, 4.0),
    ]


def test_seasonal_summary_fixture(spark):
    got = [tuple(r) for r in summaries.seasonal_summary(_enriched(spark)).drop("location_id").collect()]
    assert got == [
        ("Invierno", 12.0, 18.0, -1.0, 2.5, 3),
        ("Otoño", 18.0, 28.0, 9.0, 39.9, 2),
        ("Primavera", 15.0, 20.0, 10.0, 10.0, 1),
        ("Verano", 24.0, 30.0, 18.0, 0.0, 0),
    ]


def test_yearly_precipitation_fixture(spark):
    got = {r.year: r.precipitation_total for r in summaries.yearly_precipitation(_enriched(spark)).collect()}
    assert got == {2023: 0.0, 2024: 52.4}


def test_undated_row_counts_in_autumn_only(spark):
    extra = spark.createDataFrame([(1, None, 10.0, 5.0, 7.0, 0.0, 5.0, 1.0)], DAILY_SCHEMA)
    enr = enrichment.enrich_daily(cleaning.clean_daily(dirty_daily(spark).unionByName(extra)))
    monthly = summaries.monthly_summary(enr)
    assert monthly.count() == 7
    seasonal = {r.season: r for r in summaries.seasonal_summary(enr).collect()}
    assert seasonal["Otoño"].temp_media == round((22.0 + 14.0 + 7.0) / 3, 2)


def test_all_null_rain_sums_to_zero(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), 1.0, 0.0, 0.5, None, 1.0, 1.0)], DAILY_SCHEMA)
    row = summaries.monthly_summary(enrichment.enrich_daily(cleaning.clean_daily(df))).first()
    assert row.precipitacion_total == 0.0 and row.dias_con_lluvia == 0


def test_category_counts_add_up(spark):
    enr = _enriched(spark)
    freq = summaries.rain_category_frequency(enr)
    assert freq.agg(F.sum("days")).first()[0] == enr.count()
    mix = summaries.seasonal_rain_mix(enr).groupBy("rain_category").agg(F.sum("days").alias("d"))
    assert sorted((r.rain_category, r.d) for r in mix.collect()) == sorted(
        (r.rain_category, r.days) for r in freq.collect())


def test_box_stats_fixture(spark):
    rows = [(1, dt.date(2024, 1, i), float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 100], start=1)]
    df = spark.createDataFrame(rows, "location_id BIGINT, date DATE, temperature_2m_mean DOUBLE") \
        .withColumn("season", F.lit("Invierno"))
    box = exploration.season_box_stats(df).first()
    assert (box.n, box.q1, box.median, box.q3, box.whisker_low, box.whisker_high) == (9, 3.0, 5.0, 7.0, 1.0, 8.0)
    out = exploration.season_outliers(df).collect()
    assert [(r.temperature_2m_mean, r.side) for r in out] == [(100.0, "high")]


def test_results_do_not_depend_on_partitioning(spark):
    enr = _enriched(spark)
    a = summaries.monthly_summary(enr).collect()
    b = summaries.monthly_summary(enrichment.enrich_daily(cleaning.clean_daily(
        dirty_daily(spark).repartition(7)))).collect()
    assert a == b


def test_keyed_run_equals_separate_runs(spark):
    one = summaries.monthly_summary(_enriched(spark)).drop("location_id").collect()
    both = dirty_daily(spark, 1).unionByName(dirty_daily(spark, 2))
    keyed = summaries.monthly_summary(enrichment.enrich_daily(cleaning.clean_daily(both)))
    assert keyed.where("location_id = 2").drop("location_id").collect() == one


def test_first_days_and_latest_months(spark):
    clean = cleaning.clean_daily(dirty_daily(spark))
    first = exploration.first_days(clean, n=3).collect()
    assert [r.pos for r in first] == [1, 2, 3]
    assert first[0].date == dt.date(2023, 12, 31)
    latest = exploration.latest_months(summaries.monthly_summary(_enriched(spark), ordered=False), n=2).collect()
    assert [(r.year, r.month) for r in latest] == [(2024, 9), (2024, 11)]


def test_season_order(spark):
    got = exploration.season_order(summaries.seasonal_summary(_enriched(spark))).collect()
    assert [r.season for r in got] == ["Invierno", "Primavera", "Verano", "Otoño"]


def test_null_counts_and_log(spark):
    log = {r.column_name: (r.nulls_filled, r.median) for r in cleaning.imputation_log(dirty_daily(spark)).collect()}
    assert log == {"temperature_2m_mean": (1, 14.0), "precipitation_sum": (1, 1.0), "sunshine_hours": (1, 6.0)}
    counts = cleaning.null_counts(dirty_daily(spark)).collect()
    assert len(counts) == 6 and all(r.rows == 8 for r in counts)


def test_column_names_normalised_and_collisions_rejected(spark):
    import pytest

    df = spark.createDataFrame([(1, 2.0)], "`Location Id` BIGINT, `Wind  Speed` DOUBLE")
    assert cleaning.normalize_column_names(df).columns == ["location_id", "wind__speed"]
    with pytest.raises(ValueError):
        cleaning.normalize_column_names(spark.createDataFrame([(1, 2)], "`A b` INT, a_b INT"))


def test_single_series_without_keys(spark):
    one = dirty_daily(spark).drop("location_id")
    clean = cleaning.clean_daily(one, keys=[])
    assert clean.count() == 8 and "location_id" not in clean.columns
    monthly = summaries.monthly_summary(enrichment.enrich_daily(clean), keys=[]).collect()
    assert [(r.year, r.month, r.temp_media, r.precipitacion_total) for r in monthly][:2] == [
        (2023, 12, 11.0, 0.0), (2024, 1, 12.0, 1.5)]
    seasonal = summaries.seasonal_summary(enrichment.enrich_daily(clean), keys=[]).collect()
    assert [r.season for r in seasonal] == ["Invierno", "Otoño", "Primavera", "Verano"]


def test_clean_daily_matches_pandas_on_random_rows(spark):
    import random

    import pandas as pd

    from tests.frames import assert_same_rows

    rng = random.Random(7)
    rows = []
    for loc in (1, 2, 3):
        for i in range(120):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 40)) if rng.random() > 0.05 else None

            def value(p_null=0.2):
                return None if rng.random() < p_null else round(rng.uniform(-5, 30), 1)

            row = (loc, day, value(), value(), value(), value(0.3), value(), None if loc == 3 else value())
            rows.append(row)
            if rng.random() < 0.15:
                rows.append(row)  # an exact repeat
    df = spark.createDataFrame(rows, DAILY_SCHEMA)
    got = cleaning.clean_daily(df).toPandas()

    pdf = pd.DataFrame(rows, columns=df.columns).astype({c: "float64" for c in df.columns[2:]})
    dedup = pdf.drop_duplicates()
    cols = list(df.columns[2:])
    filled = dedup.copy()
    for c in cols:
        filled[c] = dedup.groupby("location_id")[c].transform(lambda s: s.fillna(s.median()))
    assert_same_rows(got, filled.reset_index(drop=True))
