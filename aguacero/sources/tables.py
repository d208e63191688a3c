"""Parquet tables of the landing zone and the daily-row view of observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.functions.rounding import nan_to_null, sunshine_hours

# The five provider measures, in the provider's column order.
MEASURES = (
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "wind_speed_10m_max",
)
# The six numeric columns of a daily row.
DAILY_NUMERIC = MEASURES + ("sunshine_hours",)
# The six measures as the provider stores them (sunshine in seconds).
STORED_MEASURES = MEASURES + ("sunshine_duration",)

DEFAULT_KEYS = ("location_id",)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def daily_rows(observations: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Landed observations as daily rows.

    NaN is read as NULL, sunshine seconds become two-decimal hours, and the fetch
    bookkeeping (``run_id``, ``loaded_at``) is dropped. Repeated rows stay.
    """
    return observations.select(
        *keys,
        "date",
        *[nan_to_null(c).alias(c) for c in MEASURES],
        sunshine_hours("sunshine_duration").alias("sunshine_hours"),
    )


def stored_measures_clean(observations: DataFrame) -> DataFrame:
    """Observations with NaN read as NULL in the six stored measures, other columns as stored."""
    return observations.withColumns({c: nan_to_null(c) for c in STORED_MEASURES})


def distinct_sunshine_hours(observations: DataFrame) -> DataFrame:
    """Every distinct stored sunshine duration with its value in hours."""
    d = observations.select(nan_to_null("sunshine_duration").alias("sunshine_duration"))
    return (
        d.where(F.col("sunshine_duration").isNotNull())
        .distinct()
        .select("sunshine_duration", sunshine_hours("sunshine_duration").alias("sunshine_hours"))
    )


def spread(df: DataFrame, per_core: int = 2, few: int = 64) -> DataFrame:
    """Spread the rows of a small table over the cluster's cores.

    Heavy per-row work (parsing response bodies or file texts) on a table whose
    files are small on disk would otherwise run in one or two tasks. Tables read in
    ``few`` partitions or more are left as they are, however many cores there are,
    so large landings are never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    target = cores * per_core
    if df.rdd.getNumPartitions() >= min(target, few):
        return df
    return df.repartition(target)
