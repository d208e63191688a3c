"""Batch jobs from landed inputs to published tables and CSV exports.

Each job takes its inputs as DataFrames and a folder for its outputs, writes its
intermediate results to that folder and reads them back, so later stages start
from stored data rather than recomputing (and re-parsing) the lineage. Every output
takes the place of the former one once it is complete, so re-running a job leaves
one copy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aguacero.operators.cleaning import clean_daily
from aguacero.operators.enrichment import enrich_daily
from aguacero.operators.summaries import monthly_summary, seasonal_summary
from aguacero.plans.storage import counted_write, join_path, new_version, write_version
from aguacero.sources.csv_text import csv_scan, rejected_files
from aguacero.sources.payloads import parse_bodies, rejected, rows_from_parsed
from aguacero.sources.sinks import create_table, ensure_database, read_csv, table_refresh, write_csv
from aguacero.sources.tables import DEFAULT_KEYS, MEASURES

RAW_DAILY_SCHEMA = T.StructType(
    [T.StructField("location_id", T.LongType()), T.StructField("date", T.DateType())]
    + [T.StructField(m, T.DoubleType()) for m in (*MEASURES, "sunshine_hours")]
)
LANDED_SCHEMA = T.StructType([T.StructField("payload_id", T.LongType()), *RAW_DAILY_SCHEMA.fields])
ENRICHED_SCHEMA = T.StructType(RAW_DAILY_SCHEMA.fields + [
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()), T.StructField("month_name", T.StringType()),
    T.StructField("weekday", T.IntegerType()), T.StructField("season", T.StringType()),
    T.StructField("temp_range", T.DoubleType()), T.StructField("rain_category", T.StringType()),
])
MONTHLY_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("month_name", T.StringType()),
    T.StructField("temp_media", T.DoubleType()), T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()), T.StructField("precipitacion_total", T.DoubleType()),
    T.StructField("dias_con_lluvia", T.LongType()), T.StructField("horas_sol_media", T.DoubleType()),
])
SEASONAL_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()), T.StructField("season", T.StringType()),
    T.StructField("temp_media", T.DoubleType()), T.StructField("temp_max", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()), T.StructField("precipitacion_total", T.DoubleType()),
    T.StructField("dias_con_lluvia", T.LongType()),
])


@dataclass
class Tables:
    """Names of the three published tables and the folder that stores them."""

    folder: str
    raw_db: str = "raw"
    analytics_db: str = "analytics"
    daily: str = field(default="daily_weather")
    monthly: str = field(default="monthly_summary")
    seasonal: str = field(default="seasonal_summary")

    def names(self) -> tuple[str, str, str]:
        return (f"{self.raw_db}.{self.daily}", f"{self.analytics_db}.{self.monthly}",
                f"{self.analytics_db}.{self.seasonal}")

    def create(self, spark: SparkSession, daily_schema: T.StructType = ENRICHED_SCHEMA) -> None:
        """Create the databases and the three tables once, if absent."""
        for db in (self.raw_db, self.analytics_db):
            ensure_database(spark, db, join_path(self.folder, f"{db}.db"))
        for name, schema in zip(self.names(), (daily_schema, MONTHLY_SCHEMA, SEASONAL_SCHEMA)):
            create_table(spark, name, schema, join_path(self.folder, name.replace(".", "/")))


@dataclass
class Landing:
    """Landed rows read back from the raw CSV folder, the quarantine, accepted locations and counts."""

    rows: DataFrame
    quarantine: DataFrame
    accepted: DataFrame
    rows_landed: int
    rejected: int


def land_payloads(spark: SparkSession, payloads: DataFrame, folder: str) -> Landing:
    """Validate responses, quarantine rejections and land accepted rows as a CSV folder.

    Bodies are parsed once: the parsed arrays are stored, then rejections and rows
    are both taken from the stored result and counted while they are written.
    """
    parsed = write_version(parse_bodies(payloads), join_path(folder, "_parsed"))
    quarantine_path, csv_path = new_version(join_path(folder, "quarantine")), new_version(join_path(folder, "raw_csv"))
    rejected_n = counted_write(rejected(parsed), lambda d: d.write.parquet(quarantine_path))
    landed_n = counted_write(rows_from_parsed(parsed), lambda d: write_csv(d, csv_path))
    record = spark.createDataFrame([(landed_n, rejected_n)], "rows_landed BIGINT, rejected_payloads BIGINT")
    write_version(record.coalesce(1), join_path(folder, "landing_audit"), "json")
    accepted = parsed.where(F.col("reason").isNull()).select("location_id").distinct()
    return Landing(read_csv(spark, csv_path, LANDED_SCHEMA), spark.read.parquet(quarantine_path), accepted, landed_n, rejected_n)


def quarantine(spark: SparkSession, rejections: DataFrame, folder: str) -> DataFrame:
    """Store rejected input with its reasons and read it back."""
    return write_version(rejections, join_path(folder, "quarantine"))


def accepted_rows(spark: SparkSession, payloads: DataFrame, folder: str) -> DataFrame:
    """Daily rows of accepted responses; the rejected ones are quarantined. Bodies are parsed once."""
    parsed = write_version(parse_bodies(payloads), join_path(folder, "_parsed"))
    quarantine(spark, rejected(parsed), folder)
    return rows_from_parsed(parsed)


def extract_landing(spark: SparkSession, payloads: DataFrame, run_id: int, folder: str) -> DataFrame:
    """Land one run's accepted responses as the raw CSV dataset and read it back."""
    run = payloads.where(F.col("run_id") == F.lit(run_id))
    return land_payloads(spark, run, folder).rows


def etl_run(spark: SparkSession, payloads: DataFrame, run_id: int, folder: str,
            tables: Tables | None = None) -> DataFrame:
    """Parse one run's responses, clean, enrich, summarise and publish three tables.

    Rejected responses are quarantined, never fatal. The enriched daily table is
    published first and the summaries are computed from it, so the daily frame
    is computed once. Publishing replaces the tables' contents. An audit of rows
    read, removed and written is stored beside the outputs. Returns the
    published monthly table.
    """
    tables = tables or Tables(join_path(folder, "warehouse"), raw_db="etl_raw", analytics_db="etl_analytics")
    tables.create(spark)
    landing = land_payloads(spark, payloads.where(F.col("run_id") == F.lit(run_id)), join_path(folder, "landing"))
    daily = landing.rows.drop("payload_id")
    enriched = enrich_daily(clean_daily(daily))
    daily_name, monthly_name, seasonal_name = tables.names()
    daily_rows = table_refresh(spark, enriched, daily_name)
    published = spark.table(daily_name)
    published = published.toDF(*[c.lower() for c in published.columns])
    monthly_rows = table_refresh(spark, monthly_summary(published, ordered=False), monthly_name)
    seasonal_rows = table_refresh(spark, seasonal_summary(published, ordered=False), seasonal_name)
    rows_read = landing.rows_landed
    audit = spark.createDataFrame(
        [(run_id, "rejected_payloads", landing.rejected),
         (run_id, "rows_read", rows_read),
         (run_id, "rows_removed", rows_read - daily_rows),
         (run_id, daily_name, daily_rows),
         (run_id, monthly_name, monthly_rows),
         (run_id, seasonal_name, seasonal_rows)],
        "run_id BIGINT, item STRING, rows BIGINT",
    )
    write_version(audit.coalesce(1), join_path(folder, "audit"))
    out = spark.table(monthly_name)
    return out.toDF(*[c.lower() for c in out.columns])


def export_summaries(spark: SparkSession, daily: DataFrame, folder: str,
                     keys: Sequence[str] = DEFAULT_KEYS) -> dict[str, str]:
    """Write the enriched daily rows, monthly and seasonal summaries as CSV folders.

    The enriched daily frame is written first and both summaries are computed
    from it as read back, so cleaning runs once. Returns the three folders.
    """
    enriched = enrich_daily(clean_daily(daily, keys))
    paths = {n: new_version(join_path(folder, n)) for n in ("daily", "monthly", "seasonal")}
    stored = write_version(enriched, join_path(folder, "_enriched"))
    write_csv(stored, paths["daily"])
    write_csv(monthly_summary(stored, keys, ordered=False), paths["monthly"])
    write_csv(seasonal_summary(stored, keys, ordered=False), paths["seasonal"])
    return paths


def processed_export(spark: SparkSession, daily: DataFrame, folder: str) -> DataFrame:
    """Export daily, monthly and seasonal CSV folders; returns the seasonal one read back."""
    paths = export_summaries(spark, daily, folder)
    return read_csv(spark, paths["seasonal"], SEASONAL_SCHEMA).orderBy("location_id", "season")


def standalone_transform(spark: SparkSession, csv_files: DataFrame, folder: str) -> DataFrame:
    """Raw CSV files to cleaned, enriched and summarised CSV exports; returns monthly.

    Files missing a required column are quarantined. Files of one location are
    pooled before cleaning, so a line repeated in two files counts once.
    """
    quarantine(spark, rejected_files(csv_files), folder)
    daily = csv_scan(csv_files).drop("file_id")
    paths = export_summaries(spark, daily, folder)
    return read_csv(spark, paths["monthly"], MONTHLY_SCHEMA).orderBy("location_id", "year", "month")


def raw_csv_export(spark: SparkSession, daily: DataFrame, folder: str) -> DataFrame:
    """Write raw daily rows as a CSV folder, in place of the former one, and read it back by header."""
    path = new_version(folder)
    write_csv(daily, path)
    return read_csv(spark, path, RAW_DAILY_SCHEMA)
