"""Bulk-load files for an outside SQL warehouse.

A set holds one folder of Parquet files per result. It counts once its last part,
the report of rows written, is complete; until then readers take the former set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.functions.calendar import date_text
from aguacero.plans.storage import counted_write, join_path, latest_version, new_version
from aguacero.sources.sinks import upper_names

REPORT = "rows_written"


def load_frame(result: DataFrame) -> DataFrame:
    """A result as the warehouse takes it: upper-case names, and dates as ISO text with null staying null."""
    return upper_names(result.withColumns({name: date_text(F.col(name)) for name, kind in result.dtypes if kind == "date"}))


def write_load_files(spark: SparkSession, results: dict[str, DataFrame], folder: str) -> str:
    """Write each result's files and, at last, the rows of each; returns the new set's folder.

    A failed write raises and leaves the former set in its place.
    """
    path = new_version(folder)
    rows = [(name, counted_write(load_frame(result), lambda d, name=name: d.write.parquet(join_path(path, name)))) for name, result in results.items()]
    spark.createDataFrame(rows, "result STRING, rows BIGINT").coalesce(1).write.json(join_path(path, REPORT))
    return path


def read_load_files(spark: SparkSession, folder: str, result: str) -> DataFrame:
    """The files of one result in the newest complete set."""
    path = latest_version(spark, folder, REPORT)
    if path is None:
        raise FileNotFoundError(f"no complete set of load files below {folder}")
    return spark.read.parquet(join_path(path, result))
