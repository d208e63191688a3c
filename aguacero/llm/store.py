"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a folder in the warehouse is set where there is none."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        default = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", default))
    return context.getCheckpointDir()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint folder and read it back.

    This cuts the lineage: what is built on the result survives lost executors
    without computing ``df`` again. The folder stays, since the result may be
    read at any later time; clear the checkpoint folder as for any Spark job.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
