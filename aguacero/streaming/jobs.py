"""Structured Streaming jobs over landed tables.

Sources are Parquet folders read as file streams, so any split of the input into
micro-batches (``max_files`` per trigger) gives the same final result. Every
sink is idempotent per micro-batch, which together with the checkpoint makes a
restart neither lose nor repeat input:

* parsed rows and quarantines are written to a folder named after the batch id,
  overwritten if the batch is replayed;
* aggregations keep their state in the checkpoint and write the groups that a batch
  changed in the same way; the table takes them over once per run;
* upserts merge each batch into the current table with an idempotent rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aguacero.functions.rounding import EXACT, HALF_AWAY, round_ratio
from aguacero.operators.models import enriched_model, staging_model
from aguacero.plans.merge import current_table, merge_batch
from aguacero.plans.storage import join_path, latest_version, write_version
from aguacero.sources.csv_text import csv_scan, rejected_files
from aguacero.sources.payloads import parse_bodies, rejected, rows_from_parsed
from aguacero.sources.tables import DEFAULT_KEYS, STORED_MEASURES, daily_rows


def file_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of the table ``<folder>/<name>.parquet``, a single file or a folder of files.

    File sources take folders only, so the name is given as a pattern that
    nothing else matches. ``max_files`` limits the files of a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(join_path(folder, f"{name}.parque[t]"))


def _run(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
         output_mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(batch_fn)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_folder(root: str, batch_id: int) -> str:
    return join_path(root, f"batch={batch_id:010d}")


def stream_payload_parse(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Parse responses as they land: rows appended, rejected bodies quarantined.

    Returns every parsed row stored so far.
    """
    rows_root, quarantine_root = join_path(folder, "rows"), join_path(folder, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed_path = _batch_folder(join_path(folder, "_parsed"), batch_id)
        parse_bodies(batch).write.mode("overwrite").parquet(parsed_path)
        parsed = spark.read.parquet(parsed_path)
        rejected(parsed).write.mode("overwrite").parquet(_batch_folder(quarantine_root, batch_id))
        rows_from_parsed(parsed).write.mode("overwrite").parquet(_batch_folder(rows_root, batch_id))

    _run(stream, handle, join_path(folder, "_checkpoint"))
    return _read_batches(spark, rows_root)


def stream_csv_ingest(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Ingest raw CSV file texts as they land; files missing a column are quarantined."""
    rows_root, quarantine_root = join_path(folder, "rows"), join_path(folder, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rejected_files(batch).write.mode("overwrite").parquet(_batch_folder(quarantine_root, batch_id))
        csv_scan(batch).write.mode("overwrite").parquet(_batch_folder(rows_root, batch_id))

    _run(stream, handle, join_path(folder, "_checkpoint"))
    return _read_batches(spark, rows_root)


def _read_batches(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("basePath", root).parquet(join_path(root, "batch=*")).drop("batch")


def _keep_current(spark: SparkSession, groups: DataFrame, result: Callable[[DataFrame], DataFrame],
                  keys: list[str], folder: str, name: str) -> DataFrame:
    """Run a streamed aggregation and return its table, one row per ``keys``.

    A batch writes only the groups that it changed. At the end of the run the table
    takes over each group's newest row; a stopped run's batches are taken over by the next.
    """
    changes, table = join_path(folder, "changes"), join_path(folder, name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        result(batch).write.mode("overwrite").parquet(_batch_folder(changes, batch_id))

    _run(groups, handle, join_path(folder, "_checkpoint"), "update")
    rows = spark.read.option("basePath", changes).parquet(join_path(changes, "batch=*")).withColumn("batch", F.col("batch").cast("long"))
    before = latest_version(spark, table)
    if before is not None:
        stored = spark.read.parquet(before)
        taken = stored.agg(F.max("batch")).first()[0]
        rows = rows if taken is None else rows.where(F.col("batch") > taken)
        if rows.isEmpty():
            return stored.drop("batch")
        rows = stored.unionByName(rows)
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    return write_version(newest.select(*keys, "newest.*"), table).drop("batch")


def stream_monthly_summary(spark: SparkSession, observations: DataFrame, folder: str) -> DataFrame:
    """Keep the model-profile monthly summary current as landed rows arrive.

    Partial sums (exact decimals), counts and extremes live in the streaming
    state, one entry per location and month; no row is dropped for lateness. Each
    micro-batch rounds and writes only the months that it changed.
    """
    keys = list(DEFAULT_KEYS)
    enriched = enriched_model(staging_model(daily_rows(observations)))
    state = enriched.groupBy(*keys, "year", "month", "month_name").agg(
        F.sum(F.col("temp_mean").cast(EXACT)).alias("s_mean"), F.count("temp_mean").alias("n_mean"),
        F.max("temp_max").alias("hi"), F.min("temp_min").alias("lo"),
        F.sum(F.col("precipitation_clean").cast(EXACT)).alias("s_rain"),
        F.count_if(F.col("precipitation_clean") > 0).alias("rainy"),
        F.sum(F.col("sunshine_hours").cast(EXACT)).alias("s_sun"), F.count("sunshine_hours").alias("n_sun"),
    )

    def finish(df: DataFrame) -> DataFrame:
        one = F.lit(1)
        return df.select(
            *keys, "year", "month", "month_name",
            round_ratio(F.col("s_mean"), F.col("n_mean"), HALF_AWAY).alias("temp_media"),
            round_ratio(F.col("hi").cast(EXACT), one, HALF_AWAY).alias("temp_max"),
            round_ratio(F.col("lo").cast(EXACT), one, HALF_AWAY).alias("temp_min"),
            round_ratio(F.col("s_rain"), one, HALF_AWAY).alias("precipitacion_total"),
            F.col("rainy").alias("dias_con_lluvia"),
            round_ratio(F.col("s_sun"), F.col("n_sun"), HALF_AWAY).alias("horas_sol_media"),
        )

    return _keep_current(spark, state, finish, [*keys, "year", "month", "month_name"], folder, "monthly_summary")


def stream_quality_counts(spark: SparkSession, observations: DataFrame, folder: str) -> DataFrame:
    """Running counts per location: rows, undated rows, missing values and NaN cells."""
    missing = [F.count_if(F.col(m).isNull() | F.isnan(m)).alias(f"null_{m}") for m in STORED_MEASURES]
    nan_cells = sum((F.when(F.isnan(m), 1).otherwise(0) for m in STORED_MEASURES), F.lit(0))
    counts = observations.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("null_date"),
        *missing,
        F.sum(nan_cells).cast("long").alias("nan_values"),
    )
    return _keep_current(spark, counts, lambda df: df, ["location_id"], folder, "quality_counts")


def stream_latest_daily(spark: SparkSession, observations: DataFrame, folder: str) -> DataFrame:
    """Upsert each micro-batch into the current daily table; returns the table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, folder, f"{batch_id:010d}")

    _run(observations, handle, join_path(folder, "_checkpoint"))
    return current_table(spark, folder)
