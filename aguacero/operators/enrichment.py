"""Daily enrichment: calendar parts, season, thermal range and rain category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.functions.calendar import (
    date_parts,
    month_name_full,
    month_name_short,
    weekday_from_monday,
    weekday_from_sunday,
)
from aguacero.functions.labels import rain_category, season
from aguacero.functions.rounding import nan_to_null, round2_even


def enrich_daily(clean: DataFrame) -> DataFrame:
    """Frame profile: append calendar, season, range and rain columns to cleaned rows.

    Columns already present pass through unchanged. Calendar columns are NULL for
    a NULL date, whose season is then autumn; a NULL rain amount is classified as
    heavy rain, exactly as the labelling rules read.
    """
    d = F.col("date")
    parts = date_parts(d)
    return clean.withColumns({
        **parts,
        "month_name": month_name_full(d),
        "weekday": weekday_from_monday(d),
        "season": season(parts["month"]),
        "temp_range": round2_even(F.col("temperature_2m_max") - F.col("temperature_2m_min")),
        "rain_category": rain_category(F.col("precipitation_sum")),
    })


def calendar_parts(dates: DataFrame) -> DataFrame:
    """Calendar attributes of each distinct non-NULL date under both profiles."""
    d = F.col("date")
    parts = date_parts(d)
    return (
        dates.select("date").where(d.isNotNull()).distinct()
        .select(
            "date",
            parts["year"].alias("year"),
            parts["month"].alias("month"),
            parts["day"].alias("day"),
            month_name_full(d).alias("month_name_frame"),
            month_name_short(d).alias("month_name_model"),
            weekday_from_monday(d).alias("weekday_frame"),
            weekday_from_sunday(d).alias("weekday_model"),
            season(parts["month"]).alias("season"),
        )
    )


def day_labels(observations: DataFrame) -> DataFrame:
    """Season and both profiles' rain categories for every landed row, repeats included."""
    rain = nan_to_null("precipitation_sum")
    return observations.select(
        "location_id",
        "run_id",
        "date",
        rain.alias("precipitation_sum"),
        season(F.month("date")).alias("season"),
        rain_category(rain).alias("rain_category_frame"),
        rain_category(F.coalesce(rain, F.lit(0.0))).alias("rain_category_model"),
    )
