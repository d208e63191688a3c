"""Model builds, table publication and the nightly refresh.

Staging and intermediate models are exposed as views (recomputed on read, like
the SQL views they stand for); the two marts are stored as tables whose
contents are replaced on every build, so a second build changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.operators.models import INTERMEDIATE, MONTHLY_MART, ROW_ALIGNED, SEASONAL_MART, STAGING, build_all
from aguacero.operators.quality import quality_report
from aguacero.operators.cleaning import clean_daily
from aguacero.operators.enrichment import enrich_daily
from aguacero.operators.summaries import monthly_summary, seasonal_summary
from aguacero.plans.etl import Tables, etl_run
from aguacero.plans.storage import join_path, write_version
from aguacero.sources.sinks import ensure_database, switch_table, table_refresh
from aguacero.sources.tables import DEFAULT_KEYS


def materialize(spark: SparkSession, daily: DataFrame, folder: str, database: str = "weather",
                keys: Sequence[str] = DEFAULT_KEYS) -> dict[str, tuple[str, str]]:
    """Create or replace the two model views and overwrite the two mart tables.

    Returns, per model name, its kind and the catalog name to read it by.
    """
    ensure_database(spark, database, join_path(folder, f"{database}.db"))
    layers = build_all(daily, keys)
    layers[STAGING].createOrReplaceTempView(STAGING)
    layers[INTERMEDIATE].createOrReplaceTempView(INTERMEDIATE)
    out = {STAGING: ("view", STAGING), INTERMEDIATE: ("view", INTERMEDIATE)}
    for name in (MONTHLY_MART, SEASONAL_MART):
        full = f"{database}.{name}"
        switch_table(spark, full, layers[name], join_path(folder, database, name))
        out[name] = ("table", full)
    return out


def build_models(spark: SparkSession, daily: DataFrame, folder: str, database: str = "weather") -> DataFrame:
    """Build the layered models; returns the stored monthly mart."""
    objects = materialize(spark, daily, folder, database)
    return spark.table(objects[MONTHLY_MART][1])


def materialize_layers(spark: SparkSession, daily: DataFrame, folder: str, database: str = "weather") -> DataFrame:
    """Build the layered models and report each object's kind and row count."""
    objects = materialize(spark, daily, folder, database)
    rows = [(name, kind, int(spark.table(ref).count())) for name, (kind, ref) in objects.items()]
    return spark.createDataFrame(rows, "name STRING, kind STRING, rows BIGINT")


def models_from_catalog(spark: SparkSession, objects: dict[str, tuple[str, str]]) -> dict[str, DataFrame]:
    return {name: spark.table(ref) for name, (_, ref) in objects.items()}


def publish(spark: SparkSession, daily: DataFrame, tables: Tables) -> DataFrame:
    """Clean and enrich, then refresh the daily, monthly and seasonal tables in that order.

    The summaries are computed from the daily table just published, so cleaning
    runs once. A failed load raises and stops the later loads.
    """
    tables.create(spark)
    names = tables.names()
    loaded = [(names[0], table_refresh(spark, enrich_daily(clean_daily(daily)), names[0]))]
    published = spark.table(names[0])
    published = published.toDF(*[c.lower() for c in published.columns])
    loaded.append((names[1], table_refresh(spark, monthly_summary(published, ordered=False), names[1])))
    loaded.append((names[2], table_refresh(spark, seasonal_summary(published, ordered=False), names[2])))
    return spark.createDataFrame(loaded, "table_name STRING, rows_loaded BIGINT")


def refresh_table(spark: SparkSession, df: DataFrame, table: str, folder: str, times: int = 2) -> DataFrame:
    """Refresh the existing ``table`` with ``df``, record the rows of each load and read the table back."""
    loads = [(table, n + 1, table_refresh(spark, df, table)) for n in range(times)]
    record = spark.createDataFrame(loads, "table_name STRING, load INT, rows_loaded BIGINT")
    write_version(record.coalesce(1), join_path(folder, "loads"), "json")
    return spark.table(table)


def write_status(spark: SparkSession, folder: str, run_id: int | None, status: str) -> None:
    """Record how a run ended: ``success`` or ``failed``."""
    write_version(spark.createDataFrame([(run_id, status)], "run_id BIGINT, status STRING").coalesce(1), join_path(folder, "run_status"), "json")


def store_report(spark: SparkSession, report: DataFrame, folder: str, run_id: int | None = None) -> DataFrame:
    """Store a quality report with the status it gives its run: ``failed`` when any check fails."""
    stored = write_version(report, join_path(folder, "quality_report"))
    status = "success" if stored.where(~F.col("passed")).isEmpty() else "failed"
    write_status(spark, folder, run_id, status)
    return stored


def scheduled_refresh(spark: SparkSession, payloads: DataFrame, rules: DataFrame, run_id: int,
                      folder: str) -> DataFrame:
    """Nightly refresh: ETL for a run, models over the published daily table, then checks.

    The checks run after the marts are replaced, so failures never block
    publishing; the report is stored and the run's status is recorded as
    ``failed`` when any check fails. Returns the quality report.
    """
    tables = Tables(join_path(folder, "warehouse"), raw_db="nightly_raw", analytics_db="nightly_analytics")
    etl_run(spark, payloads, run_id, join_path(folder, "etl"), tables)
    published = spark.table(tables.names()[0])
    daily = published.toDF(*[c.lower() for c in published.columns])
    objects = materialize(spark, daily, join_path(folder, "models"), "nightly_models")
    report = quality_report(models_from_catalog(spark, objects), rules, aligned=ROW_ALIGNED)
    return store_report(spark, report, folder, run_id)
