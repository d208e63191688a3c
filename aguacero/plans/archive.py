"""The daily run from archive requests to published tables.

A request that fails is asked once more; what came back last is landed, so no
request is ever repeated by a later step. Only locations with an accepted response
get new rows in the published tables, so one location's failure leaves its earlier
rows, and everyone else's, alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.operators.cleaning import clean_daily
from aguacero.operators.enrichment import enrich_daily
from aguacero.operators.summaries import monthly_summary, seasonal_summary
from aguacero.plans.etl import Tables, land_payloads
from aguacero.plans.refresh import write_status
from aguacero.plans.storage import join_path, write_version
from aguacero.sources.fetch import Transport
from aguacero.sources.requests import request_plan
from aguacero.sources.sinks import table_refresh, upper_names

ATTEMPTS = 2


def fetch_payloads(spark: SparkSession, locations: DataFrame, run_id: int, as_of: dt.date | str, base_url: str, transport: Transport, folder: str) -> DataFrame:
    """Issue a run's requests and land one response row for each.

    Places with the same url share its answers; each url is asked once per attempt. Each
    attempt's answers are stored before the next one starts. A request without a status
    of 200 is tried again once and then shows its last attempt, with null status and
    body if nothing came back. Landing a run again replaces its rows. The run's status
    is recorded as ``failed`` when any request got no 200 response.
    """
    own = join_path(folder, f"run_id={run_id}")
    requests = request_plan(locations, as_of, base_url).select("location_id", "url")
    open_urls, last = requests.select("url").distinct(), None
    for attempt in range(1, ATTEMPTS + 1):
        answers = open_urls.join(transport(open_urls, attempt).withColumnRenamed("url", "asked"), F.col("url") == F.col("asked"), "left")
        tried = write_version(answers.select("url", F.lit(attempt).alias("attempt"), "http_status", "body"), join_path(own, "attempts"))
        good = F.coalesce(F.col("http_status") == 200, F.lit(False))
        done = tried if attempt == ATTEMPTS else tried.where(good)
        last = done if last is None else last.unionByName(done)
        open_urls = tried.where(~good).select("url")
    rows = requests.join(last, "url").select(F.lit(run_id).cast("long").alias("run_id"), "location_id", F.col("url").alias("request_url"), "attempt", "http_status", "body")
    landed = write_version(rows, join_path(own, "responses"))
    write_status(spark, own, run_id, "success" if landed.where(~good).isEmpty() else "failed")
    return landed


def replace_locations(spark: SparkSession, table: str, rows: DataFrame, locations: DataFrame) -> int:
    """Put ``rows`` in place of what ``table`` holds for ``locations`` (``location_id``); returns the table's rows."""
    stored = spark.table(table)
    kept = stored.join(locations.select(F.col("location_id").alias("LOCATION_ID")), "LOCATION_ID", "left_anti")
    return table_refresh(spark, kept.unionByName(upper_names(rows).select(*stored.columns)), table)


def archive_refresh(spark: SparkSession, locations: DataFrame, run_id: int, as_of: dt.date | str, base_url: str, transport: Transport, folder: str,
                    tables: Tables | None = None) -> DataFrame:
    """Request, parse, clean, enrich, summarise and publish one run; returns the published monthly table.

    Rejected responses are quarantined. The daily table is published first and the
    summaries of the run's locations are computed from it.
    """
    tables = tables or Tables(join_path(folder, "warehouse"), raw_db="archive_raw", analytics_db="archive_analytics")
    tables.create(spark)
    responses = fetch_payloads(spark, locations, run_id, as_of, base_url, transport, join_path(folder, "responses"))
    landing = land_payloads(spark, responses.withColumn("payload_id", F.col("location_id")), join_path(folder, "landing"))
    accepted = write_version(landing.accepted, join_path(folder, "accepted"))
    daily_name, monthly_name, seasonal_name = tables.names()
    replace_locations(spark, daily_name, enrich_daily(clean_daily(landing.rows.drop("payload_id"))), accepted)
    lower = lambda table: table.toDF(*[c.lower() for c in table.columns])
    fresh = lower(spark.table(daily_name)).join(accepted, "location_id", "left_semi")
    replace_locations(spark, monthly_name, monthly_summary(fresh, ordered=False), accepted)
    replace_locations(spark, seasonal_name, seasonal_summary(fresh, ordered=False), accepted)
    return lower(spark.table(monthly_name))
