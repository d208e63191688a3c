"""Text statistics and a cascade of quality rules, cheapest rejection first.

The base statistics of a text are computed for every document. Texts that pass
the base rule go through further rules, which stop at the first rejection. Their
order is set on a sample, by the share of texts that a rule rejects for the time
it takes; the order changes the cost, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.llm.words import run_hashes, word_hashes
from aguacero.sources.tables import read_table

_SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(set(range(256)) - set(_SYMBOLS))
_SPACE = bytes([32, 9, 10, 11, 12, 13])
_CONTINUATION = bytes(range(0x80, 0xC0))
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(hashes: np.ndarray, length: int = 5) -> int:
    """Words covered by windows of ``length`` words that occur twice or more, the first occurrence included."""
    runs = run_hashes(hashes, length)
    if not len(runs):
        return 0
    order = np.sort(runs)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(runs, twice))
    edges = np.bincount(at, minlength=len(hashes) + 1) - np.bincount(at + length, minlength=len(hashes) + 1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def _base(text: bytes, hashes: np.ndarray) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    return (len(hashes), len(text.translate(None, _SPACE + _CONTINUATION)), len(text.translate(None, _NOT_SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(hashes))


# Each rule tells whether a text is to be rejected, from the text and its base statistics.
def _many_symbols(text: str, base: tuple[int, ...]) -> bool:
    return base[2] > 0.5 * base[0]


def _odd_word_length(text: str, base: tuple[int, ...]) -> bool:
    return not 2 * base[0] <= base[1] <= 15 * base[0]


def _repeated_lines(text: str, base: tuple[int, ...]) -> bool:
    return base[3] > 0.3 * (text.count("\n") + 1)


def _shouting(text: str, base: tuple[int, ...]) -> bool:
    words = text.split()
    return 2 * sum(map(str.isupper, words)) > len(words)


def _one_word(text: str, base: tuple[int, ...]) -> bool:
    words = Counter(text.split())
    return not words or words.most_common(1)[0][1] > 0.4 * words.total()


def _few_letters(text: str, base: tuple[int, ...]) -> bool:
    return sum(map(len, re.findall(r"[^\W\d_]+", text))) < 0.6 * base[1]


RULES: dict[str, Callable[[str, tuple[int, ...]], bool]] = {
    "many_symbols": _many_symbols, "odd_word_length": _odd_word_length, "repeated_lines": _repeated_lines,
    "shouting": _shouting, "one_word": _one_word, "few_letters": _few_letters,
}


def base_failed(base: tuple[int, ...]) -> bool:
    """Fewer than ten words, or more than a fifth of them in repeated five-word windows."""
    return base[0] < 10 or 100 * base[4] > 20 * base[0]


def rejecting_rule(text: str, base: tuple[int, ...], order: list[str]) -> str | None:
    """The first of :data:`RULES` that rejects a text, found by trying them in ``order`` until one does."""
    found = next((name for name in order if RULES[name](text, base)), None)
    return found and next(name for name in RULES if name == found or RULES[name](text, base))


def _statistics(texts: pa.Array) -> Iterator[tuple[str, tuple[int, ...]]]:
    bounds, hashes = word_hashes(texts)
    for row, text in enumerate(texts.to_pylist()):
        text = text or ""
        yield text, _base(text.encode(), hashes[bounds[row]:bounds[row + 1]])


def order_rules(docs: DataFrame, sample_rows: int = 1000, text_col: str = "text") -> list[str]:
    """Rule names by rejected texts per second, highest first, measured on at most ``sample_rows`` texts.

    Each rule is measured on all sampled texts that pass the base rule. The
    sample only sets the order of evaluation.
    """
    names = list(RULES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = np.zeros(len(names)), np.zeros(len(names))
        for batch in batches:
            rows = [(text, base) for text, base in _statistics(batch.column(0)) if not base_failed(base)]
            for i, name in enumerate(names):
                began = time.perf_counter()
                rejected[i] += sum(RULES[name](*row) for row in rows)
                spent[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(spent), pa.array(rejected)], ["rule", "spent", "rejected"])

    measured = (docs.select(F.col(text_col).alias("text")).limit(sample_rows).mapInArrow(measure, "rule string, spent double, rejected double")
                .groupBy("rule").agg((F.sum("rejected") / (F.sum("spent") + 1e-9)).alias("worth")).collect())
    worth = {r.rule: r.worth for r in measured}
    return sorted(names, key=lambda name: -worth.get(name, 0.0))


def judge(docs: DataFrame, order: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict of every text.

    Returns ``doc_id``, the base statistics (``n_words``; ``word_chars``, the
    characters in words; ``n_symbols``; ``n_dup_lines``, lines with a word that
    equal an earlier line; ``n_repeat_words``), ``base_failed``, ``kept`` and
    ``failed_rule``, the first of :data:`RULES` that rejects the text, whatever the ``order``. Null and
    empty texts have zeros and fail the base rule; texts of odd spaces alone are rejected by ``one_word``. Every row is judged by itself,
    so repeated rows and null ids change nothing; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows, failed, rule = [], [], []
                for text, base in _statistics(part.column(1)):
                    rows.append(base)
                    failed.append(base_failed(base))
                    rule.append(None if failed[-1] else rejecting_rule(text, base, order))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns, pa.array(failed), pa.array(rule, pa.string())],
                                                 ["doc_id", *BASE, "base_failed", "failed_rule"])

    schema = f"doc_id {kind}, " + ", ".join(f"{c} long" for c in BASE) + ", base_failed boolean, failed_rule string"
    judged = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
    return judged.select("doc_id", *BASE, "base_failed", (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"), "failed_rule")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and quality verdict of each of ``documents``."""
    docs = read_table(spark, folder, "documents")
    return judge(docs, order_rules(docs))
