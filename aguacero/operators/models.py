"""Layered models: staging, intermediate (enriched) and the two marts.

These follow the *model* profile: NULL rain counts as 0 instead of a median,
exact duplicates are kept (a check reports them), rows without a date are
dropped, months are three-letter names, weekdays count from Sunday and rounding
ties go away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.functions.calendar import date_parts, month_name_short, weekday_from_sunday
from aguacero.functions.labels import rain_category, season
from aguacero.functions.rounding import (
    HALF_AWAY,
    exact_extreme,
    exact_mean,
    exact_sum,
    nan_to_null,
    round2_half_away,
)
from aguacero.sources.tables import DEFAULT_KEYS

# Model names as the checks refer to them.
STAGING = "stg_daily_weather"
INTERMEDIATE = "int_daily_weather_enriched"
MONTHLY_MART = "mart_monthly_summary"
SEASONAL_MART = "mart_seasonal_summary"

# The intermediate model holds every staging row once and keeps the staging
# columns it carries unchanged, so row-wise checks of staging can be evaluated
# on it in the same pass as its own.
ROW_ALIGNED = {STAGING: INTERMEDIATE}


def fill_zero(df: DataFrame, copies: dict[str, str]) -> DataFrame:
    """Add zero-filled copies (``{source: copy}``) of columns; the sources keep their NULLs."""
    return df.withColumns({copy: F.coalesce(F.col(src), F.lit(0.0)) for src, copy in copies.items()})


def drop_null_dates(df: DataFrame) -> DataFrame:
    """Rows with a date; the only row filter of the layered models."""
    return df.where(F.col("date").isNotNull())


def staging_model(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Short measure names, zero-filled copies of mean temperature and rain, non-NULL dates.

    ``daily`` carries the provider's measure names and ``sunshine_hours``.
    Original columns keep their NULLs; repeated rows stay repeated.
    """
    renamed = drop_null_dates(daily).select(
        *keys,
        "date",
        nan_to_null("temperature_2m_max").alias("temp_max"),
        nan_to_null("temperature_2m_min").alias("temp_min"),
        nan_to_null("temperature_2m_mean").alias("temp_mean"),
        nan_to_null("precipitation_sum").alias("precipitation_sum"),
        nan_to_null("wind_speed_10m_max").alias("wind_speed_max"),
        nan_to_null("sunshine_hours").alias("sunshine_hours"),
    )
    return fill_zero(renamed, {"temp_mean": "temp_mean_clean", "precipitation_sum": "precipitation_clean"})


def enriched_model(staging: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Staging rows with calendar parts, season, thermal range and rain category."""
    d = F.col("date")
    parts = date_parts(d)
    return staging.select(
        *keys,
        "date",
        "temp_max",
        "temp_min",
        "temp_mean",
        "precipitation_sum",
        "precipitation_clean",
        "wind_speed_max",
        "sunshine_hours",
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        weekday_from_sunday(d).alias("weekday"),
        month_name_short(d).alias("month_name"),
        season(parts["month"]).alias("season"),
        round2_half_away(F.col("temp_max").cast("decimal(38,18)") - F.col("temp_min").cast("decimal(38,18)"))
        .alias("temp_range"),
        rain_category(F.col("precipitation_clean")).alias("rain_category"),
    )


def _mart_measures() -> list:
    return [
        exact_mean("temp_mean", HALF_AWAY).alias("temp_media"),
        exact_extreme("temp_max", True, HALF_AWAY).alias("temp_max"),
        exact_extreme("temp_min", False, HALF_AWAY).alias("temp_min"),
        exact_sum("precipitation_clean", HALF_AWAY, empty_as_zero=False).alias("precipitacion_total"),
        F.count_if(F.col("precipitation_clean") > 0).alias("dias_con_lluvia"),
    ]


def monthly_mart(enriched: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per group and month: model-profile means, extremes, rain total and rainy days."""
    return enriched.groupBy(*keys, "year", "month", "month_name").agg(
        *_mart_measures(),
        exact_mean("sunshine_hours", HALF_AWAY).alias("horas_sol_media"),
    )


def seasonal_mart(enriched: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per group and season, all years pooled, the monthly mart's measures without sunshine."""
    return enriched.groupBy(*keys, "season").agg(*_mart_measures())


def build_all(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> dict[str, DataFrame]:
    """The four models by name, each built from the one before."""
    stg = staging_model(daily, keys)
    enr = enriched_model(stg, keys)
    return {
        STAGING: stg,
        INTERMEDIATE: enr,
        MONTHLY_MART: monthly_mart(enr, keys),
        SEASONAL_MART: seasonal_mart(enr, keys),
    }
