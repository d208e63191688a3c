"""Upserts into the current daily table, and the resumable replay of runs.

The current table holds one row per location and day: the latest landed value. An
upsert unites the stored table with the batch, reduces both to one row per
location-day and writes the result to a new folder, which readers take from then
on. A batch applied twice, or a job restarted after a stop, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aguacero.operators.history import CURRENT_COLUMNS, landed_rows, latest_per_day, merge_latest
from aguacero.plans.storage import CommitLog, join_path, latest_version, new_folder, write_version
from aguacero.sources.tables import STORED_MEASURES

CURRENT_SCHEMA = T.StructType(
    [T.StructField("location_id", T.LongType()), T.StructField("date", T.DateType())]
    + [T.StructField(m, T.DoubleType()) for m in STORED_MEASURES]
    + [T.StructField("run_id", T.LongType()), T.StructField("loaded_at", T.TimestampType())]
)
# Replayed rows also carry the date of their run, which orders application.
REPLAY_SCHEMA = T.StructType(CURRENT_SCHEMA.fields + [T.StructField("as_of", T.DateType())])


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current daily table kept under ``folder``, empty before the first merge."""
    path = latest_version(spark, join_path(folder, "current"))
    return spark.read.schema(CURRENT_SCHEMA).parquet(path) if path else spark.createDataFrame([], CURRENT_SCHEMA)


def merge_batch(spark: SparkSession, batch: DataFrame, folder: str, batch_name: str) -> DataFrame:
    """Upsert one batch of landed rows and return the new current table.

    Latest ``loaded_at``, then ``run_id``, wins. The rule gives the same table for any
    order and repetition of batches. Undated rows are set aside under the batch's
    name, so a repeated batch replaces its own.
    """
    batch.where(F.col("date").isNull()).write.mode("overwrite").parquet(join_path(folder, "undated", f"batch={batch_name}"))
    return write_version(merge_latest(current_table(spark, folder), batch), join_path(folder, "current"))


def incremental_merge(spark: SparkSession, observations: DataFrame, folder: str,
                      batch_name: str = "all") -> DataFrame:
    """Merge landed rows into the stored current table and return it."""
    return merge_batch(spark, observations, folder, batch_name)


def undated_count(spark: SparkSession, folder: str) -> int:
    """Rows set aside for having no date, over all merged batches."""
    return spark.read.parquet(join_path(folder, "undated")).count()


def successful_runs(fetch_runs: DataFrame) -> DataFrame:
    """Successful runs with their run date: ``run_id, as_of``."""
    return fetch_runs.where(F.col("state") == "success").select("run_id", "as_of")


def _run_contents(rows: DataFrame, runs: DataFrame) -> list[dict]:
    """Each run with the number and checksum of its landed rows, in order of application.

    The Spark driver gets one short record per scheduled run, never rows.
    """
    landed = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"),
                                        F.sum(F.xxhash64(*CURRENT_COLUMNS).cast("decimal(38,0)")).cast("string").alias("checksum"))
    found = runs.join(landed, "run_id", "left").orderBy("as_of", "run_id").collect()
    return [{"run_id": r.run_id, "as_of": str(r.as_of), "rows": r.rows or 0, "checksum": r.checksum} for r in found]


def run_replay(spark: SparkSession, observations: DataFrame, fetch_runs: DataFrame, folder: str,
               stop_after: int | None = None) -> DataFrame:
    """Apply successful runs in order of ``as_of`` then ``run_id``; resume after a stop.

    A row of a later-applied run always wins over an earlier run's row, and within
    a run the latest ``loaded_at``, then the measures decide. A run is pending until
    a commit records it with the rows it has now, so a run that succeeds later on
    an applied date, and rows that land after their run was applied, are applied by
    the next call. The rows of all pending runs are written once; each run is then
    committed by itself. ``stop_after`` stops after that many runs.
    """
    runs = successful_runs(fetch_runs)
    rows = landed_rows(observations)
    log = CommitLog(spark, join_path(folder, "replay", "_commits"))
    applied = {r["run_id"]: r for r in log.records()}
    state = ("as_of", "rows", "checksum")
    pending = [r for r in _run_contents(rows, runs) if [applied.get(r["run_id"], {}).get(k) for k in state] != [r[k] for k in state]]
    pending = pending[:stop_after]
    if pending:
        path = new_folder(join_path(folder, "replay"), "runs")
        chosen = spark.createDataFrame([(r["run_id"],) for r in pending], "run_id BIGINT")
        staged = rows.join(runs, "run_id").join(F.broadcast(chosen), "run_id", "left_semi")
        staged.select(*REPLAY_SCHEMA.names, F.col("run_id").alias("run")).repartition("run", F.pmod(F.xxhash64("location_id", "date"), F.lit(16))).write.partitionBy("run").parquet(path)
        for run in pending:
            log.append({**run, "path": path})
            applied[run["run_id"]] = {**run, "path": path}
    live = [join_path(r["path"], f"run={i}") for i, r in applied.items() if r["rows"]]
    stored = spark.read.schema(REPLAY_SCHEMA).parquet(*live) if live else spark.createDataFrame([], REPLAY_SCHEMA)
    return latest_per_day(stored, ("as_of", "run_id", "loaded_at")).select(*CURRENT_COLUMNS)
