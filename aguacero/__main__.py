"""Run one query from the command line and write its result.

    python -m aguacero QUERY LANDING_FOLDER --out OUTPUT [--format parquet|csv]
        [--checkpoint SHARED_FOLDER]

``LANDING_FOLDER`` holds the landed tables as ``<name>.parquet``. The query runs
in the active Spark session (for example under ``spark-submit``) or in a new one
with the recommended settings sized from the landing folder's size. The output
must not exist yet; stored intermediate results go to the session's checkpoint
folder, or to ``OUTPUT_work`` beside the output when none is set.
"""

from __future__ import annotations

import argparse
import inspect
import os

from pyspark.sql import SparkSession

from aguacero import entrypoints
from aguacero.session import build_session


def available_queries() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == entrypoints.__name__
    }


def _folder_bytes(folder: str) -> int:
    if "://" in folder and not folder.startswith("file:"):
        return 0
    path = folder[len("file:"):] if folder.startswith("file:") else folder
    total = 0
    for root, _, files in os.walk(path):
        total += sum(os.path.getsize(os.path.join(root, f)) for f in files)
    return total


def main(argv: list[str] | None = None) -> None:
    queries = available_queries()
    parser = argparse.ArgumentParser(prog="python -m aguacero", description="Run one aguacero query.")
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("landing", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--out", required=True, help="where to write the result (must not exist yet)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--checkpoint", help="shared folder for stored outputs, when the session has none")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = build_session(f"aguacero-{args.query}", _folder_bytes(args.landing),
                              args.checkpoint or args.out.rstrip("/") + "_work")
    elif args.checkpoint and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint)
    result = queries[args.query](spark, args.landing)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
