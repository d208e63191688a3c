"""Fetch history: latest value per location-day, revisions, coverage and run bookkeeping."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aguacero.sources.tables import DAILY_NUMERIC, DEFAULT_KEYS, STORED_MEASURES, stored_measures_clean

CURRENT_COLUMNS = ("location_id", "date", *STORED_MEASURES, "run_id", "loaded_at")


def latest_per_day(rows: DataFrame, order: Sequence[str] = ("loaded_at", "run_id"),
                   keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per key and date: the greatest by ``order``, then by the six measures.

    Measures compare in column order with NULL lowest. Every column of ``rows``
    is kept. Taking the maximum of a struct is associative, commutative and
    idempotent, so merging batches in any split, in any order, or twice, gives
    the same result; it runs as a hash aggregation with map-side combining, so a
    location holding many rows is combined before the shuffle.
    """
    values = [c for c in rows.columns if c not in (*keys, "date")]
    ranked = F.struct(
        *[F.col(o).alias(f"__o{i}") for i, o in enumerate(order)],
        *[F.col(m).alias(f"__m{i}") for i, m in enumerate(STORED_MEASURES)],
        *[F.col(c).alias(c) for c in values],
    )
    best = rows.groupBy(*keys, "date").agg(F.max(ranked).alias("__best"))
    return best.select(*keys, "date", *[F.col(f"__best.{c}").alias(c) for c in values])


def landed_rows(observations: DataFrame) -> DataFrame:
    """Landed rows with NaN read as NULL and undated rows left out, in the current table's columns."""
    return stored_measures_clean(observations).where(F.col("date").isNotNull()).select(*CURRENT_COLUMNS)


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Upsert a batch of landed rows into the current table (NULL dates excluded)."""
    rows = landed_rows(batch)
    if current is not None:
        rows = current.select(*CURRENT_COLUMNS).unionByName(rows)
    return latest_per_day(rows, keys=keys)


def revision_report(observations: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Location-days landed with more than one distinct set of measures."""
    obs = stored_measures_clean(observations).where(F.col("date").isNotNull())
    versions = obs.groupBy(*keys, "date", *STORED_MEASURES).agg(
        F.collect_set("run_id").alias("runs"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    return (
        versions.groupBy(*keys, "date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.size(F.array_distinct(F.flatten(F.collect_list("runs")))).cast("long").alias("fetches"),
            F.min("first").alias("first_loaded"),
            F.max("last").alias("last_loaded"),
            F.min("temperature_2m_mean").alias("temp_mean_low"),
            F.max("temperature_2m_mean").alias("temp_mean_high"),
            F.min("precipitation_sum").alias("rain_low"),
            F.max("precipitation_sum").alias("rain_high"),
        )
        .where(F.col("versions") > 1)
    )


def revision_lag(observations: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """How earlier fetches differ from the latest value of a day, by days from that day to the fetch."""
    rows = landed_rows(observations)
    latest = latest_per_day(rows).select("location_id", "date", F.struct("run_id", *STORED_MEASURES).alias("latest"))
    earlier = rows.join(latest, ["location_id", "date"]).where(F.col("run_id") != F.col("latest.run_id"))
    differs = [F.coalesce(F.col(m) != F.col(f"latest.{m}"), F.lit(False)) for m in STORED_MEASURES]
    return (
        earlier.join(fetch_runs.select("run_id", "as_of"), "run_id")
        .groupBy(F.datediff("as_of", "date").alias("lag_days"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(reduce(or_, differs)).alias("changed"),
            *[F.avg(F.abs(F.col(m) - F.col(f"latest.{m}"))).alias(name)
              for m, name in (("temperature_2m_mean", "temp_change"), ("precipitation_sum", "rain_change"))],
        )
    )


def _differ(one: str, other: str):
    """Whether two structs differ in a stored measure, NULL equal to NULL."""
    return reduce(or_, [~F.col(f"{one}.{m}").eqNullSafe(F.col(f"{other}.{m}")) for m in STORED_MEASURES])


def value_history(observations: DataFrame) -> DataFrame:
    """Each location-day's values over time: one row per version, valid from its landing to the next version's.

    Rows landed at one time count as the upsert into the current table would take
    them. A landing that repeats the values before it makes no version; values that
    return later do. Undated rows are left out, and the last version has no end.
    """
    landings = latest_per_day(landed_rows(observations), ("run_id",), ("location_id", "loaded_at"))
    in_order = Window.partitionBy("location_id", "date").orderBy("loaded_at")
    measures = F.struct(*STORED_MEASURES)
    versions = landings.withColumn("__before", F.lag(measures).over(in_order)).where(~measures.eqNullSafe(F.col("__before")))
    return versions.select("location_id", "date", *STORED_MEASURES, "run_id", F.col("loaded_at").alias("valid_from"),
                           F.lead("loaded_at").over(in_order).alias("valid_to"))


def changes_of_run(observations: DataFrame, run_id: int | None) -> DataFrame:
    """What one run's rows change in the current daily table: the location-days to insert or update, with their values.

    The table with the run and the table without it come from one aggregation. A
    run whose values were there already, or are outdated by later landings, changes nothing.
    """
    row = F.struct("loaded_at", "run_id", *STORED_MEASURES)
    others = ~F.col("run_id").eqNullSafe(F.lit(run_id).cast("long"))
    days = landed_rows(observations).groupBy("location_id", "date").agg(F.max(row).alias("after"), F.max(F.when(others, row)).alias("before"))
    new = F.col("before").isNull()
    return days.where(new | _differ("after", "before")).select(
        "location_id", "date", F.when(new, "insert").otherwise("update").alias("action"), *[F.col(f"after.{m}").alias(m) for m in STORED_MEASURES])


def dry_spells(observations: DataFrame) -> DataFrame:
    """Per location, the longest possible runs of consecutive days without rain.

    Days have their latest landed value. Trace amounts are rain. A day without a row
    or without a value ends a spell.
    """
    dry = latest_per_day(landed_rows(observations)).where(F.col("precipitation_sum") <= 0)
    place = F.row_number().over(Window.partitionBy("location_id").orderBy("date"))
    return (
        dry.select("location_id", "date", (F.unix_date("date") - place).alias("__spell"))
        .groupBy("location_id", "__spell")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("days"))
        .drop("__spell")
    )


def duplicate_places(locations: DataFrame, observations: DataFrame) -> DataFrame:
    """Places registered again under a greater id, with the id to keep and the stored rows and shared days.

    The same place has equal coordinates and a name that is equal apart from case,
    spaces and the way accents are encoded.
    """
    name = F.collate(F.trim(F.regexp_replace("name", " +", " ")), "UNICODE_CI")
    located = locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "location_id", "latitude", "longitude", name.alias("name"))
    same = Window.partitionBy("latitude", "longitude", "name")
    again = located.withColumn("keep_id", F.min("location_id").over(same)).where("location_id != keep_id").select("location_id", "keep_id").distinct()
    days = observations.groupBy("location_id", "date").agg(F.count(F.lit(1)).alias("rows"))
    kept = days.where(F.col("date").isNotNull()).select(F.col("location_id").alias("keep_id"), "date", F.lit(1).alias("shared"))
    return (
        again.join(days, "location_id", "left").join(kept, ["keep_id", "date"], "left")
        .groupBy("location_id", "keep_id")
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count("shared").alias("shared_days"))
    )


def station_freshness(locations: DataFrame, observations: DataFrame, as_of) -> DataFrame:
    """Per registered location: latest observed day, landed rows and lag behind ``as_of - 1``."""
    seen = observations.groupBy("location_id").agg(
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows")
    )
    target = F.date_sub(F.lit(as_of).cast("date"), 1)
    return locations.select("location_id", "active").join(seen, "location_id", "left").select(
        "location_id",
        "active",
        "last_date",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.datediff(target, F.col("last_date")).cast("int").alias("lag_days"),
    )


def date_gaps(observations: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Maximal runs of missing days between each location's first and last observed day.

    Dates are made distinct first, so each window partition holds at most one row
    per calendar day of the location's history, whatever the row count.
    """
    days = observations.where(F.col("date").isNotNull()).select(*keys, "date").distinct()
    w = Window.partitionBy(*keys).orderBy("date")
    nxt = days.withColumn("__next", F.lead("date").over(w))
    gaps = nxt.where(F.datediff("__next", "date") > 1)
    return gaps.select(
        *keys,
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("__next", 1).alias("gap_end"),
        (F.datediff("__next", "date") - 1).cast("int").alias("days"),
    )


def approx_station_days(observations: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                        rsd: float = 0.01) -> DataFrame:
    """Per location and year: exact rows and a HyperLogLog estimate of distinct days.

    The estimate is capped at the number of days in the year.
    """
    year = F.year("date").cast("int")
    days_in_year = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    return (
        observations.where(F.col("date").isNotNull())
        .groupBy(*keys, year.alias("year"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("date", rsd).alias("__d"))
        .select(*keys, "year", "rows", F.least(F.col("__d"), days_in_year.cast("long")).alias("distinct_days"))
    )


def fetch_failures(payloads: DataFrame) -> DataFrame:
    """Requests of a run and location that never got a 200 response."""
    last = F.struct("requested_at", "attempt", "payload_id", "http_status")
    return (
        payloads.groupBy("run_id", "location_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("http_status") == 200).alias("__ok"),
            F.max(last).alias("__last"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .where(F.col("__ok") == 0)
        .select("run_id", "location_id", "attempts", F.col("__last.http_status").alias("last_status"),
                "first_requested_at", "last_requested_at")
    )


def run_summary(fetch_runs: DataFrame, payloads: DataFrame, rejected: DataFrame,
                observations: DataFrame) -> DataFrame:
    """Per scheduled run: state, responses, successful and rejected bodies, landed rows."""
    resp = payloads.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("payloads"), F.count_if(F.col("http_status") == 200).alias("ok_payloads")
    )
    rej = rejected.groupBy("run_id").agg(F.count(F.lit(1)).alias("rejected"))
    obs = observations.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("observation_rows"), F.count_distinct("location_id").alias("locations")
    )
    out = fetch_runs.select("run_id", "as_of", "state")
    for part in (resp, rej, obs):
        out = out.join(part, "run_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "run_id", "as_of", "state",
        *[F.coalesce(c, zero).alias(c) for c in ("payloads", "ok_payloads", "rejected", "observation_rows",
                                                 "locations")],
    )


def payload_rejections(rejected: DataFrame) -> DataFrame:
    """Per run and rejection reason: rejected responses and the locations they concern."""
    return rejected.groupBy("run_id", "reason").agg(
        F.count(F.lit(1)).alias("payloads"), F.count_distinct("location_id").alias("locations")
    )


# Where daily rows come from; of rows landed at the same time the first source counts.
SOURCES = ("observations", "payloads", "csv_files")


def consolidated_history(observations: DataFrame, payload_rows: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """One row per location and day from three stores of daily rows: the one landed last, taken whole.

    Each input has ``location_id, date``, the six values of a daily row and
    ``landed_at``. Rows without a date or any value are left out. Ties go to the
    earlier of :data:`SOURCES`, then to the greatest values in column order, NULL
    lowest. ``sources`` counts the stores that hold the day. The maximum of a struct
    is combined before the shuffle, however many rows a location has.
    """
    parts = [rows.select("location_id", "date", *DAILY_NUMERIC, "landed_at", F.lit(-rank).alias("rank"))
             for rank, rows in enumerate((observations, payload_rows, csv_rows))]
    rows = reduce(DataFrame.unionByName, parts).where(F.col("date").isNotNull() & F.coalesce(*DAILY_NUMERIC).isNotNull())
    best = rows.groupBy("location_id", "date").agg(
        F.max(F.struct("landed_at", "rank", *DAILY_NUMERIC)).alias("best"),
        sum(F.max((F.col("rank") == -rank).cast("int")) for rank in range(len(SOURCES))).alias("sources"))
    source = F.element_at(F.array(*map(F.lit, SOURCES)), 1 - F.col("best.rank"))
    return best.select("location_id", "date", *[F.col(f"best.{c}").alias(c) for c in (*DAILY_NUMERIC, "landed_at")], source.alias("source"), "sources")
