"""Frame-profile summaries of enriched daily rows.

Every aggregate here is a hash aggregation with a partial (map-side) phase, so a
group holding a large share of the rows is combined before the shuffle. Means
and sums are exact decimals, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.functions.labels import season
from aguacero.functions.rounding import EXACT, HALF_EVEN, exact, exact_extreme, exact_mean, exact_sum
from aguacero.operators._frames import attach, dated
from aguacero.sources.tables import DEFAULT_KEYS


def _summary_measures() -> list:
    return [
        exact_mean("temperature_2m_mean", HALF_EVEN).alias("temp_media"),
        exact_extreme("temperature_2m_max", True, HALF_EVEN).alias("temp_max"),
        exact_extreme("temperature_2m_min", False, HALF_EVEN).alias("temp_min"),
        exact_sum("precipitation_sum", HALF_EVEN, empty_as_zero=True).alias("precipitacion_total"),
        F.count_if(F.col("precipitation_sum") > 0).alias("dias_con_lluvia"),
    ]


def _dated(groups: DataFrame, columns: Sequence[str], *measures) -> DataFrame:
    """Groups that hold a dated row. Tested after grouping, so that the rows' own input is still read only once."""
    made = groups.agg(F.count("date").alias("__dated"), *measures)
    return made.where(F.col("__dated") > 0).select(*columns, *[c for c in made.columns if c not in ("__dated", *columns)])


def monthly_summary(enriched: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, ordered: bool = True) -> DataFrame:
    """Per group, year and month of dated rows: mean, extremes, rain, rainy days, sunshine."""
    columns = [*keys, "year", "month", "month_name"]
    out = _dated(enriched.groupBy(*columns), columns, *_summary_measures(),
                 exact_mean("sunshine_hours", HALF_EVEN).alias("horas_sol_media"))
    return out.orderBy(*keys, "year", "month") if ordered else out


def seasonal_summary(enriched: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, ordered: bool = True) -> DataFrame:
    """Per group and season, all years pooled; undated rows count under autumn."""
    out = enriched.groupBy(*keys, "season").agg(*_summary_measures())
    return out.orderBy(*keys, "season") if ordered else out


def _exact_avg(c: str):
    """Unrounded mean of the exact decimals, as a double."""
    return F.avg(exact(c)).cast("double")


def month_of_year_mean(enriched: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per group and calendar month (years pooled), the mean daily mean temperature."""
    return _dated(enriched.groupBy(*keys, "month"), [*keys, "month"], _exact_avg("temperature_2m_mean").alias("temp_mean"))


def yearly_precipitation(enriched: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per group and year, total rain, unrounded; 0.0 when every value is NULL."""
    total = F.coalesce(F.sum(exact("precipitation_sum")), F.lit(0).cast(EXACT)).cast("double")
    return _dated(enriched.groupBy(*keys, "year"), [*keys, "year"], total.alias("precipitation_total"))


def rainy_day_count(enriched: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per group and year, days with rain above 0 (trace included) and all days."""
    return _dated(enriched.groupBy(*keys, "year"), [*keys, "year"],
                  F.count_if(F.col("precipitation_sum") > 0).alias("rainy_days"), F.count(F.lit(1)).alias("days"))


def rain_category_frequency(enriched: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Days per rain category, most frequent first within each group."""
    return (
        enriched.groupBy(*keys, "rain_category").agg(F.count(F.lit(1)).alias("days"))
        .orderBy(*keys, F.col("days").desc(), "rain_category")
    )


def seasonal_rain_mix(enriched: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Days per season and rain category."""
    return enriched.groupBy(*keys, "season", "rain_category").agg(F.count(F.lit(1)).alias("days"))


def climatology_anomaly(enriched: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Each dated day's mean temperature minus its group's mean for that calendar month."""
    days = dated(enriched).where(F.col("temperature_2m_mean").isNotNull())
    clim = month_of_year_mean(enriched, keys).withColumnRenamed("temp_mean", "climatology")
    joined = attach(days.select(*keys, "date", "month", "temperature_2m_mean"), clim, [*keys, "month"])
    return joined.select(
        *keys,
        "date",
        "temperature_2m_mean",
        "climatology",
        (F.col("temperature_2m_mean") - F.col("climatology")).alias("anomaly"),
    )


def monthly_anomaly(enriched: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per group, year and month: days with a mean temperature and their departures from climatology.

    The departure of a day is its mean temperature minus the group's mean for
    that calendar month over all years (:func:`climatology_anomaly`); a month
    whose departures are all large stands out against the location's climate.
    """
    days = climatology_anomaly(enriched, keys).select(
        *keys, F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month"), "anomaly")
    return days.groupBy(*keys, "year", "month").agg(
        F.count(F.lit(1)).alias("days"),
        _exact_avg("anomaly").alias("anomaly_mean"),
        F.min("anomaly").alias("anomaly_low"),
        F.max("anomaly").alias("anomaly_high"),
    )


def row_audit(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per group: rows read, kept and removed by cleaning, and rows of each summary.

    Summary row counts are the number of distinct (year, month) and season groups
    of the cleaned rows, which is what the summaries produce, without building them.
    """
    read = daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_read"))
    kept = (
        daily.distinct()
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows_kept"),
            F.count_distinct(F.trunc("date", "month")).alias("monthly_rows"),
            F.count_distinct(season(F.month("date"))).alias("seasonal_rows"),
        )
    )
    return read.join(kept, list(keys), "left").select(
        *keys,
        "rows_read",
        F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"),
        (F.col("rows_read") - F.coalesce("rows_kept", F.lit(0))).alias("rows_removed"),
        F.coalesce("monthly_rows", F.lit(0)).alias("monthly_rows"),
        F.coalesce("seasonal_rows", F.lit(0)).alias("seasonal_rows"),
    )


def profile_diff_monthly(frame: DataFrame, model: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Months where the frame summary and the model mart disagree or exist on one side only."""
    measures = ("temp_media", "precipitacion_total", "dias_con_lluvia", "horas_sol_media")
    on = [*keys, "year", "month"]
    f = frame.select(*on, *[F.col(m).alias(f"frame_{m}") for m in measures], F.lit(True).alias("in_frame"))
    m = model.select(*on, *[F.col(x).alias(f"model_{x}") for x in measures], F.lit(True).alias("in_model"))
    joined = f.join(m, on, "full_outer")
    differs = None
    for x in measures:
        d = ~F.col(f"frame_{x}").eqNullSafe(F.col(f"model_{x}"))
        differs = d if differs is None else differs | d
    in_frame = F.coalesce("in_frame", F.lit(False))
    in_model = F.coalesce("in_model", F.lit(False))
    cols = [c for x in measures for c in (f"frame_{x}", f"model_{x}")]
    return joined.where(differs | ~in_frame | ~in_model).select(
        *on, *cols, in_frame.alias("in_frame"), in_model.alias("in_model")
    )
