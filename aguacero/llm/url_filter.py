"""URL verdicts from host rules, and from character models where no rule fits.

URLs that rules decide train two character models, one of accepted and one of
rejected URLs. Each is a smoothed Markov model of variable order: a longer
context counts as far as it was seen, shorter ones fill the rest. The counts are
a table with one row per distinct run of bytes, which grows with the input; URLs
are scored by a join with it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aguacero.llm.store import stored
from aguacero.sources.tables import read_table

ORDERS = 5
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1), _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits the host or a parent domain of it and starts the path, as ``rule, verdict``; else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number of each byte, and that byte with those before it as one number; 255 stands before a text and 254 after it."""
    joined = [b"\xff" * (ORDERS - 1) + (text or "").encode() + b"\xfe" for text in texts]
    data = np.frombuffer(b"".join(joined), np.uint8).astype(np.int64)
    owner = np.repeat(np.arange(len(joined)), [len(x) for x in joined])
    real = np.flatnonzero(data != 255)
    return owner[real], sum(data[real - back] << 8 * back for back in range(ORDERS))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, grams = _grams(batch.column("text").to_pylist())
        distinct, which = np.unique(grams, return_inverse=True)
        sums = [np.bincount(which, batch.column(c).to_numpy()[owner], len(distinct)).astype(np.int64) for c in ("rejected", "accepted")]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (distinct, *sums)], ["gram", "rejected", "accepted"])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, grams = _grams(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(batch.column("id").to_numpy()[owner]), pa.array(grams)], ["id", "gram"])


def _gram_scores(grams: DataFrame, strength: float = 4.0) -> DataFrame:
    """``gram, value``: log-likelihood of its last byte after the others as accepted less that as rejected, in units of 1e-9.

    Whole numbers add up to the same sum in any order.
    """
    kinds, shorter = ("rejected", "accepted"), None
    for size in range(1, ORDERS + 1):
        end = lambda n: F.col("gram").bitwiseAND(F.lit((1 << 8 * n) - 1))
        context = Window.partitionBy(F.shiftright("gram", 8))
        level = grams.groupBy(end(size).alias("gram")).agg(*[F.sum(k).alias(k) for k in kinds])
        level = level.select("gram", end(size - 1).alias("end"), *kinds, *[F.sum(k).over(context).alias(f"{k}_context") for k in kinds])
        level = level.join(shorter, "end") if shorter is not None else level.withColumns({f"{k}_p": F.lit(1 / 256) for k in kinds})
        level = level.select("gram", *[((F.col(k) + strength * F.col(f"{k}_p")) / (F.col(f"{k}_context") + strength)).alias(f"{k}_p") for k in kinds])
        shorter = level.withColumnRenamed("gram", "end")
    return level.select("gram", F.round((F.log("accepted_p") - F.log("rejected_p")) * 1e9).cast("long").alias("value"))


def _scores(texts: DataFrame) -> DataFrame:
    """``texts`` (``id, text, n, accepted, apart``) with the ``score`` per byte under the models of the ruled ones that are not set apart."""
    learned = [F.when((F.col("accepted") == k) & ~F.col("apart"), F.col("n")).otherwise(0).alias(name) for k, name in enumerate(("rejected", "accepted"))]
    counts = texts.select("text", *learned).mapInArrow(_count, "gram long, rejected long, accepted long")
    counts = stored(counts.groupBy("gram").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")), "url_grams")
    values = stored(_gram_scores(counts), "url_gram_scores")
    sums = texts.select("id", "text").mapInArrow(_occurrences, "id long, gram long").join(values, "gram").groupBy("id")
    return texts.join(sums.agg((F.sum("value") / F.count("value") / 1e9).alias("score")), "id")


def _threshold(ruled: DataFrame) -> float:
    """The score that best parts accepted from rejected URLs, both counting alike; from a histogram of fixed size."""
    bins = ruled.groupBy(F.greatest(F.lit(-200), F.least(F.lit(200), F.floor(F.col("score") * 50))).alias("bin"), "accepted").agg(F.sum("n").alias("n")).collect()
    seen = np.zeros((2, 401))
    for row in bins:
        seen[int(row.accepted), int(row.bin) + 200] = row.n
    share = seen / np.maximum(seen.sum(axis=1, keepdims=True), 1)
    wrong = np.concatenate([[0], np.cumsum(share[1])]) + share[0].sum() - np.concatenate([[0], np.cumsum(share[0])])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    return float(best[len(best) // 2] - 200) / 50


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the model's ``score``.

    A rule like ``example.com/en/`` fits a host and its subdomains where the path
    starts with the rule's; the longest rule wins. Other URLs are allowed if their
    score reaches a threshold calibrated on a fifth of the ruled URLs, which the
    counts leave out. Where the rules decide nothing at all, everything is
    allowed. Null URLs and those without ``://`` have an empty host and path.
    Columns with the names of results are replaced; rows are judged one by one,
    so repeated rows agree.
    """
    made = ("host", "path", "rule", "verdict", "score")
    others = [c for c in pages.columns if c not in made]
    rest = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("rest")
    split = pages.select(rest, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    split = split.select("rest", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("match"), F.concat("host", "path").alias("text"))
    accepted = (F.col("match.verdict") == "allow").cast("int").alias("accepted")
    texts = split.groupBy("text", accepted).agg(F.count(F.lit(1)).alias("n"))
    texts = stored(texts.select(F.monotonically_increasing_id().alias("id"), "*", (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("apart")), "url_texts")
    scores = stored(_scores(texts), "url_scores")
    ruled = scores.where("accepted is not null")
    threshold = _threshold(ruled.where("apart"))
    verdict = F.lit("allow") if ruled.where("not apart").isEmpty() else F.when(F.col("score") >= threshold, "allow").otherwise("block")
    scored = split.join(scores.select("text", "score"), "text", "left")
    return scored.select(*[F.col(f"rest.c{i}").alias(c) for i, c in enumerate(others)], "host", "path", F.col("match.rule").alias("rule"),
                         F.coalesce("match.verdict", verdict).alias("verdict"), "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for the URL of each of ``pages``."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).drop("url")
