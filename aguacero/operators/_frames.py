"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric columns outside ``exclude``, in schema order."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)
    ]


def attach(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join per-group statistics to every row of ``df``.

    The statistics hold one row per group, so the join never multiplies rows.
    Keys match NULL to NULL. Without keys the statistics are the single row of a
    global aggregate and are read through one scalar subquery (no join); with
    keys the join is left to adaptive execution, which broadcasts the statistics
    only once their measured size is under the broadcast threshold and otherwise
    sort-merges with skew splitting.
    """
    if not keys:
        row = stats.select(F.struct(*stats.columns).alias("__s")).scalar()
        return df.withColumns({c: row[c] for c in stats.columns})
    renamed = stats.select(*[F.col(k).alias(f"__key_{k}") for k in keys],
                           *[c for c in stats.columns if c not in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"__key_{k}"])
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"__key_{k}" for k in keys])


def highest_so_far(events: DataFrame, keys: Sequence[str], place: Sequence[str], value: str, name: str, stretch: int = 4096) -> DataFrame:
    """``events`` with ``name``, the greatest ``value`` of its group up to each row in order of ``place``.

    The first column of ``place`` is a number. Each stretch of it is a window of its
    own, and what earlier stretches reach is joined to it, so a group of any length
    is spread over many tasks.
    """
    cut = events.withColumn("__stretch", F.floor(F.col(place[0]) / stretch))
    tops = cut.groupBy(*keys, "__stretch").agg(F.max(value).alias("__top"))
    earlier = Window.partitionBy(*keys).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    reached = tops.select(*keys, "__stretch", F.max("__top").over(earlier).alias("__reached"))
    inside = F.max(value).over(Window.partitionBy(*keys, "__stretch").orderBy(*place).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return cut.withColumn("__inside", inside).join(reached, [*keys, "__stretch"]).withColumn(name, F.greatest("__inside", "__reached")).drop("__stretch", "__inside", "__reached")


def dated(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows that have a date.

    A plain condition would move below the removal of duplicates, but only for the
    rows and not for their medians, and the input would be read and shuffled once
    for each. One that counts as random stays where it is.
    """
    never = F.lit(float("-inf"))
    return cleaned.where(F.coalesce(F.unix_date("date") + F.rand(0), never) > never)
