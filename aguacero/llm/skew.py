"""Joins with keys that a large share of all rows may hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 1000  # a key is frequent if it holds more than one in this many rows, so fewer keys than this are
SLICES = 64


def join_by_frequency(rows: DataFrame, table: DataFrame, key: str, uses: str, spread: str) -> DataFrame:
    """Inner join of ``rows`` with ``table`` on ``key``, the rows of frequent keys dealt to many tasks.

    ``table`` has each key once, with the number of rows that hold it in
    ``uses``; pass it stored, since it is read three times. Rows of a frequent
    key are dealt by ``spread`` to slices, and the key's row of ``table`` is
    repeated for each. Only the list of frequent keys is broadcast, whose length
    is bounded. Null keys match nothing; an empty table gives an empty result.
    """
    total = table.agg(F.sum(uses)).first()[0] or 0
    frequent = F.col(uses) * FREQUENT > total
    keys = F.broadcast(table.where(frequent).select(key, F.lit(True).alias("_frequent")))
    dealt = rows.join(keys, key, "left").withColumn(
        "_slice", F.when(F.col("_frequent"), F.pmod(F.xxhash64(spread), F.lit(SLICES))).otherwise(0).cast("int")).drop("_frequent")
    slices = F.explode(F.when(frequent, F.sequence(F.lit(0), F.lit(SLICES - 1))).otherwise(F.array(F.lit(0))))
    return dealt.join(table.withColumn("_slice", slices), [key, "_slice"]).drop("_slice")
