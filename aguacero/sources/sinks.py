"""CSV folders and catalog tables as sinks.

CSV folders are written with a header and no index and read back by header
name. Catalog tables are external Parquet tables under a caller-given folder;
a refresh replaces their contents, binding columns by upper-cased name.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableMismatch(ValueError):
    """The target table is missing or its columns differ from the frame's."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV folder: header line, no index, NULL as an empty field."""
    df.write.option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder by header name and cast each column to ``schema``'s type."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    have = {c.lower(): c for c in raw.columns}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.try_to_date(F.col(src), "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(src).try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def upper_names(df: DataFrame) -> DataFrame:
    """Column names upper-cased; collisions are rejected."""
    names = [c.upper() for c in df.columns]
    if len(set(names)) != len(names):
        raise TableMismatch(f"column names collide once upper-cased: {df.columns}")
    return df.toDF(*names)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def create_table(spark: SparkSession, table: str, schema: T.StructType, location: str) -> None:
    """Create an empty external Parquet table with upper-cased column names, if absent."""
    cols = ", ".join(f"`{f.name.upper()}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet LOCATION '{location}'")


def _location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type


def switch_table(spark: SparkSession, table: str, rows: DataFrame, location: str) -> None:
    """Write ``rows`` to a new folder beside ``location`` and let ``table`` read that one from then on.

    A failed write changes nothing, and frames read from the table before keep
    their rows. Folders of earlier contents stay until their owner clears them.
    """
    path = f"{re.sub('-[0-9a-f]{32}$', '', location.rstrip('/'))}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")


def table_refresh(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Replace an existing table's contents with ``df``; returns rows loaded.

    The table must exist and hold the frame's columns, upper-cased, in any order;
    otherwise nothing is written. The frame is reordered to the table's columns
    and counted while it is written, without a second pass.
    """
    if not spark.catalog.tableExists(table):
        raise TableMismatch(f"table {table} does not exist")
    frame = upper_names(df)
    target = spark.table(table).schema
    if {c.upper() for c in target.names} != set(frame.columns) or len(target) != len(frame.columns):
        raise TableMismatch(f"table {table} has columns {target.names}, frame has {frame.columns}")
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    ordered = frame.select(*[F.col(f.name.upper()).cast(f.dataType).alias(f.name) for f in target]).observe(obs, F.count(F.lit(1)).alias("n"))
    switch_table(spark, table, ordered, _location(spark, table))
    return int(obs.get["n"])
