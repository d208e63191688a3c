"""Session settings for running the library on a cluster.

The jobs are written to let adaptive query execution size shuffles at run time:
it coalesces small shuffle partitions, splits skewed ones in joins, and turns a
join into a broadcast only after measuring that the smaller side is under the
broadcast threshold. The settings below make those choices explicit; the
partition counts follow from the input size so that each task handles about
``target_partition_mb`` of data whatever the scale.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(input_bytes: int, target_partition_mb: int = 256,
                     broadcast_mb: int = 64) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` (compressed Parquet on disk)."""
    target = target_partition_mb * 1024 * 1024
    shuffle_partitions = max(200, int(3 * input_bytes / target))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_mb * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_mb * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def build_session(app_name: str, input_bytes: int, checkpoint_folder: str, **overrides: str) -> SparkSession:
    """A session with the recommended settings and a shared checkpoint folder.

    ``checkpoint_folder`` must be reachable from every executor (a distributed
    file system or object store); jobs keep their stored outputs and commit
    logs below it.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**recommended_conf(input_bytes), **overrides}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_folder)
    return spark
