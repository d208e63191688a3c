"""Where jobs keep their outputs.

Each output is written to a new folder below its root, and the newest complete one
counts. So a run that fails half-way leaves what was there before, and frames read
from an earlier run stay readable. Clear the earlier folders as for any Spark
output, when nothing reads them any more.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

OUTPUT_SETTING = "spark.aguacero.outputFolder"


def output_folder(spark: SparkSession) -> str:
    """The shared folder of stored outputs: the session's ``spark.aguacero.outputFolder``, else one in its warehouse."""
    return spark.conf.get(OUTPUT_SETTING, None) or join_path(spark.conf.get("spark.sql.warehouse.dir"), "_aguacero")


def new_folder(root: str, name: str) -> str:
    """A path below ``root`` that no earlier write has used."""
    return join_path(root, f"{name}-{uuid.uuid4().hex}")


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts if p]])


def write_version(df: DataFrame, root: str, form: str = "parquet", **options: object) -> DataFrame:
    """Write ``df`` to a new folder below ``root`` and read it back with its own columns and types."""
    path = new_version(root)
    df.write.format(form).options(**options).save(path)
    return df.sparkSession.read.schema(df.schema).format(form).options(**options).load(path)


def new_version(root: str) -> str:
    """A path below ``root`` that sorts after all earlier ones."""
    return join_path(root, f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def latest_version(spark: SparkSession, root: str, last: str = "") -> str | None:
    """The newest folder below ``root`` whose write has ended; ``last`` names the part of it that is written last."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(hadoop.Path(root)):
        return None
    found = sorted((f.getPath().toString() for f in files.listStatus(hadoop.Path(root)) if f.getPath().getName().startswith("v")), reverse=True)
    return next((path for path in found if files.exists(hadoop.Path(join_path(path, last, "_SUCCESS")))), None)


def counted_write(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return its row count, observed during the write (no second pass)."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    write(df.observe(obs, F.count(F.lit(1)).alias("n")))
    return int(obs.get["n"])


@dataclass
class CommitLog:
    """Append-only JSON commit records in a folder, one small file per commit.

    Records go through the file system of the folder's own store. Each is written
    under a temporary name and then renamed, so it is visible only once complete.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        self._path = lambda name: hadoop.Path(join_path(self.folder, name))
        self._files = hadoop.Path(self.folder).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        self._records: list[dict] | None = None

    def records(self) -> list[dict]:
        """All records in commit order, read once per log object."""
        if self._records is None:
            if not self._files.exists(self._path("")):
                self._records = []
            else:
                rows = self.spark.read.schema("seq BIGINT, record STRING").option("pathGlobFilter", "c_*.json").json(self.folder).collect()
                self._records = [{"seq": seq, **json.loads(record)} for seq, record in sorted(map(tuple, rows))]
        return list(self._records)

    def append(self, record: dict) -> None:
        done = self.records()
        seq = done[-1]["seq"] + 1 if done else 1
        text = json.dumps(record, default=str)
        partial = self._path(f"partial-{uuid.uuid4().hex}")
        out = self._files.create(partial)
        out.write(bytearray(json.dumps({"seq": seq, "record": text}).encode()))
        out.close()
        if not self._files.rename(partial, self._path(f"c_{seq:010d}.json")):
            raise RuntimeError(f"another job has committed to {self.folder}")
        self._records = [*done, {"seq": seq, **json.loads(text)}]
