"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.llm.store import stored


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id of ``links`` (``a, b`` of one type): ``id, component``.

    Alternating star contraction: each pass links every larger neighbour of an
    id to the id's smallest neighbour, first over all links, then over links to
    smaller ids. The links end as one star per component after a number of
    passes that grows with the logarithm of its size. Links to itself and
    repeated links change nothing; an empty table gives an empty result. A hub
    with very many links is combined before the shuffle and its join is split.
    """
    edge = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edge = stored(edge, "links")
    before = _signature(edge)
    while before[0]:
        both = edge.unionByName(edge.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_lowest_neighbours(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _lowest_neighbours(large)
        small = (large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        edge = stored(small, "links")
        after = _signature(edge)
        if after == before:
            break
        before = after
    stars = edge.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(stars.select("component", "component").distinct().toDF("id", "component"))
