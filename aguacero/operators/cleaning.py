"""Cleaning of daily rows: exact-duplicate removal and per-group median filling.

Cleaning deduplicates first, so repeated rows do not weight the medians, then
fills each NULL of a numeric column with its group's median of that column. The
group is given by ``keys`` (``location_id`` by default); empty ``keys`` treat the
whole frame as one series.

Medians use Spark's exact ``percentile`` aggregate, whose buffer is a map from
value to count. It aggregates partially before the shuffle, so a group holding a
large share of the rows costs memory in proportion to its *distinct* values (a
few thousand for measurements at 0.1 resolution), never to its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.operators._frames import attach, numeric_columns
from aguacero.sources.tables import DEFAULT_KEYS

_MEDIAN = "{}__median"
_NULLS = "{}__nulls"
_NON_NULL = "{}__non_null"


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case column names and turn each space into ``_``; colliding names are rejected."""
    names = [c.lower().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide once normalised: {df.columns}")
    return df.toDF(*names)


def drop_exact_duplicates(daily: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL. Rows differing anywhere both stay."""
    return daily.distinct()


def _fill_columns(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None) -> list[str]:
    return list(columns) if columns is not None else numeric_columns(df, keys)


def _median_expr(c: str, accuracy: int | None):
    if accuracy is None:
        return F.median(c)
    return F.percentile_approx(c, 0.5, accuracy).cast("double")


def group_medians(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  accuracy: int | None = None) -> DataFrame:
    """One row per group with ``<column>__median`` for every column.

    ``accuracy`` switches to Spark's approximate percentile with that accuracy
    (relative rank error ``1 / accuracy``); the result is then one of the values.
    """
    return df.groupBy(*keys).agg(
        *[_median_expr(c, accuracy).alias(_MEDIAN.format(c)) for c in columns]
    )


def counted_medians(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """As :func:`group_medians`, from how often each value occurs.

    Values are counted before and after the shuffle, which deals them out by value.
    So the task that finds a group's medians gets one row per distinct value, not a
    map of values from every task that read the group.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("__column"), F.col(c).cast("double").alias("__value")) for i, c in enumerate(columns)])
    counts = df.select(*keys, F.inline(cells)).where("__value is not null").groupBy(*keys, "__column", "__value").agg(F.count(F.lit(1)).alias("__n"))
    return counts.groupBy(*keys).agg(*[F.percentile(F.when(F.col("__column") == i, F.col("__value")), 0.5, F.col("__n")).alias(_MEDIAN.format(c))
                                       for i, c in enumerate(columns)])


def fill_from(df: DataFrame, stats: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Replace NULLs of ``columns`` by the group's ``<column>__median``; columns as doubles."""
    joined = attach(df, stats, keys)
    out = [
        F.coalesce(F.col(c).cast("double"), F.col(_MEDIAN.format(c))).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ]
    return joined.select(*out)


def impute_median(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                  columns: Sequence[str] | None = None, accuracy: int | None = None) -> DataFrame:
    """Fill NULLs with the group's median of each numeric column, rows as given.

    A column NULL in every row of a group stays NULL. Keys are never filled.
    """
    cols = _fill_columns(daily, keys, columns)
    medians = counted_medians(daily, keys, cols) if accuracy is None else group_medians(daily, keys, cols, accuracy)
    return fill_from(daily, medians, keys, cols)


def clean_daily(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                columns: Sequence[str] | None = None, accuracy: int | None = None) -> DataFrame:
    """Drop exact duplicates, then fill gaps with medians of the deduplicated rows.

    Rows made equal by filling stay separate; rows with a NULL date stay.
    Column names are normalised last, as the cleaning step always has.
    """
    dedup = drop_exact_duplicates(daily)
    cols = _fill_columns(dedup, keys, columns)
    return normalize_column_names(fill_from(dedup, group_medians(dedup, keys, cols, accuracy), keys, cols))


def approx_clean_daily(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                       columns: Sequence[str] | None = None, accuracy: int = 1000) -> DataFrame:
    """As :func:`clean_daily`, filling with an approximate median (one of the values)."""
    return clean_daily(daily, keys, columns, accuracy)


def _profile(dedup: DataFrame, keys: Sequence[str], columns: Sequence[str] | None) -> DataFrame:
    cols = _fill_columns(dedup, keys, columns)
    wide = dedup.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(_NULLS.format(c)) for c in cols],
        *[F.count(c).alias(_NON_NULL.format(c)) for c in cols],
        *[F.median(c).alias(_MEDIAN.format(c)) for c in cols],
    )
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(_NULLS.format(c)).alias("nulls"),
            F.col(_NON_NULL.format(c)).alias("non_null"),
            F.col(_MEDIAN.format(c)).alias("median"),
            F.col("__rows").alias("rows"),
        )
        for c in cols
    ])
    return wide.select(*keys, F.inline(rows))


def null_counts(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Per group and numeric column, NULLs after duplicate removal and the group's rows."""
    p = _profile(drop_exact_duplicates(daily), keys, columns)
    return p.select(*keys, "column_name", "nulls", "rows")


def column_medians(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Per group and numeric column, the exact median of deduplicated values and their count."""
    p = _profile(drop_exact_duplicates(daily), keys, columns)
    return p.select(*keys, "column_name", "median", "non_null")


def imputation_log(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Per group, the columns that had gaps after deduplication, gaps filled and the median used."""
    p = _profile(drop_exact_duplicates(daily), keys, columns)
    return p.where(F.col("nulls") > 0).select(
        *keys, "column_name", F.col("nulls").alias("nulls_filled"), "median"
    )
