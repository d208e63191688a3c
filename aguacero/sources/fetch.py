"""Archive requests answered through an exchangeable transport.

A transport takes a table of distinct ``url``s and the number of the attempt, and
returns ``url, http_status, body`` for those that got an answer. One replays
recorded answers; the other asks the provider from the executors, where the number
of partitions caps the connections.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Transport = Callable[[DataFrame, int], DataFrame]


def recorded_transport(recordings: DataFrame) -> Transport:
    """Answers attempt n of a request with the n-th recording of exactly its url, by ``recording_id``.

    A url without such a recording gets no answer, and neither does one whose recording has no status.
    """
    numbered = recordings.withColumn("n", F.row_number().over(Window.partitionBy("request_url").orderBy("recording_id")))

    def ask(urls: DataFrame, attempt: int) -> DataFrame:
        answers = numbered.where((F.col("n") == attempt) & F.col("http_status").isNotNull())
        return urls.join(answers.select(F.col("request_url").alias("url"), "http_status", "body"), "url")

    return ask


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """One GET; an HTTP error status comes with its body, and a request without an answer gives nothing."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as answer:
            return answer.status, answer.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace") if error.fp is not None else None
    except OSError:
        return None, None


def http_transport(send: Callable[[str, float], tuple[int | None, str | None]] = http_get, connections: int = 4, timeout: float = 30.0) -> Transport:
    """Asks the provider, at most ``connections`` requests at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url in batch["url"]:
                status, body = send(url, timeout)
                if status is not None:
                    yield pd.DataFrame({"url": [url], "http_status": [status], "body": [body]})

    return lambda urls, attempt: urls.repartition(connections).mapInPandas(run, "url STRING, http_status INT, body STRING")
