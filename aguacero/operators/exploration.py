"""The data behind the exploration charts, as tables.

Box-plot statistics, outliers, first days, latest months, seasonal order and the
temperature series. Top-k selections use ``row_number`` filters, which Spark
plans with a partial per-partition group limit before the shuffle, so a large
group never ships more than ``k`` rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aguacero.functions.labels import season_rank
from aguacero.operators._frames import attach, dated
from aguacero.sources.tables import DAILY_NUMERIC, DEFAULT_KEYS

_VALUE = "temperature_2m_mean"


def _box_input(enriched: DataFrame, keys: Sequence[str]) -> DataFrame:
    return enriched.where(F.col(_VALUE).isNotNull()).select(*keys, "season", _VALUE)


def season_box_stats(enriched: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per group and season: count, interpolated quartiles and box-plot whiskers.

    Quartiles interpolate linearly at position ``(n - 1) * p``. The low whisker is
    the least value at or above ``q1 - 1.5 * iqr`` but never above ``q1``; the
    high whisker mirrors it. The rows are reduced once to a histogram (distinct
    value and count per group, combined map-side); quartiles are weighted
    percentiles of the histogram and whiskers are found by joining it to the
    group's fences, so everything after the first aggregation is small.
    """
    gk = [*keys, "season"]
    hist = _box_input(enriched, keys).groupBy(*gk, _VALUE).agg(F.count(F.lit(1)).alias("__n"))
    quart = hist.groupBy(*gk).agg(
        F.sum("__n").alias("n"),
        F.percentile(_VALUE, [0.25, 0.5, 0.75], F.col("__n")).alias("__q"),
    ).select(
        *gk,
        "n",
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
    )
    fences = quart.select(
        *gk,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("__lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("__hi"),
    )
    reach = attach(hist, fences, gk).groupBy(*gk).agg(
        F.min(F.when(F.col(_VALUE) >= F.col("__lo"), F.col(_VALUE))).alias("__wl"),
        F.max(F.when(F.col(_VALUE) <= F.col("__hi"), F.col(_VALUE))).alias("__wh"),
    )
    return attach(quart, reach, gk).select(
        *gk,
        "n",
        "q1",
        "median",
        "q3",
        F.least("q1", "__wl").alias("whisker_low"),
        F.greatest("q3", "__wh").alias("whisker_high"),
    )


def season_outliers(enriched: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                    box: DataFrame | None = None) -> DataFrame:
    """Rows strictly beyond their group's whiskers, each as often as it occurs."""
    box = season_box_stats(enriched, keys) if box is None else box
    gk = [*keys, "season"]
    rows = enriched.where(F.col(_VALUE).isNotNull()).select(*gk, "date", _VALUE)
    joined = attach(rows, box.select(*gk, "whisker_low", "whisker_high"), gk)
    side = (
        F.when(F.col(_VALUE) < F.col("whisker_low"), F.lit("low"))
        .when(F.col(_VALUE) > F.col("whisker_high"), F.lit("high"))
    )
    return joined.select(*gk, "date", _VALUE, side.alias("side")).where(F.col("side").isNotNull())


def approx_season_quartiles(enriched: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                            accuracy: int = 10000) -> DataFrame:
    """Per group and season: exact count and approximate quartiles (values of the group).

    Spark's quantile sketch keeps a bounded summary per group and merges partial
    summaries, so memory does not grow with the group; rank error is ``1 / accuracy``.
    """
    vals = _box_input(enriched, keys)
    gk = [*keys, "season"]
    return vals.groupBy(*gk).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(_VALUE, [0.25, 0.5, 0.75], accuracy).alias("__q"),
    ).select(
        *gk,
        "n",
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
    )


def first_days(clean: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, n: int = 10,
               measures: Sequence[str] = DAILY_NUMERIC) -> DataFrame:
    """Per group, the first ``n`` dated rows by date, then measures ascending with NULL first."""
    w = Window.partitionBy(*keys).orderBy(
        F.col("date").asc(), *[F.col(m).asc_nulls_first() for m in measures]
    )
    return (
        dated(clean)
        .withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= n)
        .select(*keys, F.col("pos").cast("int").alias("pos"), "date", *measures)
    )


def latest_months(monthly: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, n: int = 6) -> DataFrame:
    """Per group, the ``n`` most recent monthly rows, shown in ascending order."""
    w = Window.partitionBy(*keys).orderBy(F.col("year").desc(), F.col("month").desc())
    return (
        monthly.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= n)
        .drop("__rn")
        .orderBy(*keys, "year", "month")
    )


def season_order(seasonal: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Seasonal rows with a calendar rank, ordered winter, spring, summer, autumn."""
    cols = [c for c in seasonal.columns if c not in (*keys, "season")]
    return (
        seasonal.select(*keys, "season", season_rank(F.col("season")).alias("season_rank"), *cols)
        .orderBy(*keys, F.col("season_rank").asc_nulls_last())
    )


def temperature_series(clean: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per group, dated rows' mean temperature in date order, filled values included."""
    return (
        dated(clean)
        .select(*keys, "date", _VALUE)
        .orderBy(*keys, "date")
    )
