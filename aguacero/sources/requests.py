"""Archive requests built from the location registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aguacero.sources.tables import STORED_MEASURES, stored_measures_clean


def coordinate_text(c: Column) -> Column:
    """Shortest decimal text of a double; tiny values are written without an exponent."""
    plain = F.regexp_replace(c.cast("decimal(38,18)").cast("string"), "0+$", "")
    return F.when((F.abs(c) < 1e-3) & (c != 0), plain).otherwise(c.cast("string"))


def _requested(locations: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Active, located places whose history has started, with ``end_date``, the day before ``as_of``."""
    dated = locations.withColumn("end_date", F.date_sub(F.lit(str(as_of)).cast("date"), 1))
    return dated.where(
        F.col("active")
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
    )


def _archive_url(base_url: str) -> Column:
    """The request for a row's place from its ``start_date`` to its ``end_date``."""
    return F.concat(
        F.lit(base_url + "?latitude="), coordinate_text(F.col("latitude")),
        F.lit("&longitude="), coordinate_text(F.col("longitude")),
        F.lit("&start_date="), F.date_format("start_date", "yyyy-MM-dd"),
        F.lit("&end_date="), F.date_format("end_date", "yyyy-MM-dd"),
        F.lit("&daily=" + ",".join(STORED_MEASURES) + "&timezone="), F.col("timezone"),
    )


def request_plan(locations: DataFrame, as_of: dt.date | str, base_url: str) -> DataFrame:
    """One archive request per active, located place whose history has started.

    The request covers ``start_date`` to the day before ``as_of``. Coordinates are
    written as the shortest decimal text of the stored doubles, the variable list
    keeps its literal commas and nothing is percent-encoded.
    """
    return _requested(locations, as_of).select("location_id", "start_date", "end_date", "timezone", _archive_url(base_url).alias("url"))


def backfill_plan(locations: DataFrame, observations: DataFrame, as_of: dt.date | str, base_url: str) -> DataFrame:
    """One request per run of days without any landed measure, for the places and ranges of ``request_plan``.

    Covered days are made distinct first; the days just outside each place's range
    count as covered, so every hole lies between two covered days.
    """
    places = _requested(locations, as_of).select("location_id", "latitude", "longitude", "timezone", "start_date", "end_date")
    measured = stored_measures_clean(observations).where(F.coalesce(*STORED_MEASURES).isNotNull())
    days = measured.select("location_id", "date").distinct()
    covered = days.join(places, "location_id").where(F.col("date").between(F.col("start_date"), F.col("end_date"))).select("location_id", "date")
    edges = places.select("location_id", F.explode(F.array(F.date_sub("start_date", 1), F.date_add("end_date", 1))).alias("date"))
    following = F.lead("date").over(Window.partitionBy("location_id").orderBy("date"))
    holes = covered.union(edges).withColumn("next", following).where(F.datediff("next", "date") > 1).select(
        "location_id", F.date_add("date", 1).alias("start_date"), F.date_sub("next", 1).alias("end_date"),
        (F.datediff("next", "date") - 1).alias("days"))
    return holes.join(places.drop("start_date", "end_date"), "location_id").select(
        "location_id", "start_date", "end_date", "days", _archive_url(base_url).alias("url"))
