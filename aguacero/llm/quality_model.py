"""Quality of texts from pooled random-indexing word vectors and a small neural network.

Random indexing: every word has a fixed random sign vector, and a word's meaning
is the sum of those of its neighbours over the training texts. Words are hashed
to a fixed number of terms, once by spelling and once by form (case, digits and
symbols), so an unseen word still says something. A text is the mean of its
words' vectors; a two-layer network turns it into a probability, whose
temperature is set on training rows that the network has not seen.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.sources.tables import read_table

SPELLINGS, FORMS, WIDTH = 1 << 14, 1 << 11, 32
REPEAT = SPELLINGS + FORMS - 1  # the form of a word that follows itself
THRESHOLD = 0.3
_SUMS = [f"v{i}" for i in range(WIDTH)]
_LOWER, _UPPER, _DIGITS = re.compile(r"[^\W\d_]*[a-zß-öø-ÿ][^\W\d_]*"), re.compile(r"[^\W\d_]+"), re.compile(r"\d+")


def _form(word: str) -> str:
    """The word with lower-case or mixed runs of letters as ``a``, others as ``A`` and digits as ``0``."""
    marked = _LOWER.sub("\0", word)
    return _DIGITS.sub("0", _UPPER.sub("A", marked).replace("\0", "a"))


class _Terms(dict):
    """Spelling and form of each word as one number; emptied when large."""

    def __missing__(self, word: bytes) -> int:
        stem = word.rstrip(b".,;:!?")
        if stem.isalpha() and not stem.isupper():  # the usual case, without a search for patterns
            spelling, form = word.lower(), b"a" + word[len(stem):]
        else:
            text = word.decode()
            spelling, form = text.lower().encode(), _form(text).encode()
        both = (zlib.crc32(spelling) % SPELLINGS) * FORMS + zlib.crc32(form) % (FORMS - 1)
        if len(word) <= 64:
            self[word] = both
        return both

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        if len(self) > 400_000:
            self.clear()
        words = (text or "").encode().split()
        both = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        forms = both % FORMS + SPELLINGS
        forms[1:][both[1:] == both[:-1]] = REPEAT
        return both // FORMS, forms


def _signs() -> np.ndarray:
    """The fixed random vector of each term."""
    return np.random.default_rng(7).choice(np.array([-1, 0, 0, 1], np.int8), (SPELLINGS + FORMS, WIDTH))


def _grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts ``values``, where each distinct one starts in it, and the distinct ones."""
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(np.diff(values[order], prepend=-1))
    return order, starts, values[order[starts]]


def _add(total: np.ndarray, which: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the one of ``total`` that ``which`` names."""
    if len(which):
        order, starts, own = _grouped(which)
        total[own] += np.add.reduceat(np.take(rows, order, axis=0), starts, axis=0)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the neighbours' vectors for each term over all texts of a task, as whole numbers."""
    terms, signs = _Terms(), _signs()
    total = np.zeros(signs.shape, np.int64)
    gap = np.full(2, SPELLINGS * FORMS)  # keeps the last words of a text from the first of the next
    for batch in batches:
        for first in range(0, len(batch), 256):
            codes = [gap]
            for text in batch.column("text").slice(first, 256).to_pylist():
                spelling, form = terms.of(text)
                codes += [spelling * FORMS + form - SPELLINGS, gap]
            code = np.concatenate(codes)
            order, starts, own = _grouped(code)
            known = own < gap[0]
            vectors = np.zeros((len(own), WIDTH), np.int8)
            vectors[known] = signs[own[known] // FORMS] + signs[own[known] % FORMS + SPELLINGS]
            number = np.empty(len(code), np.int64)
            number[order] = np.repeat(np.arange(len(own)), np.diff(starts, append=len(code)))
            index = np.take(vectors, number, axis=0)
            around = np.zeros_like(index)
            around[2:-2] = index[:-4] + index[1:-3] + index[3:-1] + index[4:]
            sums = np.add.reduceat(np.take(around, order, axis=0), starts, axis=0, dtype=np.int32)[known]
            _add(total, own[known] // FORMS, sums)
            _add(total, own[known] % FORMS + SPELLINGS, sums)
    used = np.flatnonzero(total.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], ["term", *_SUMS])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of each term, from its neighbours in all of ``docs``; the Spark driver gets one row per term."""
    made = docs.select("text").mapInArrow(_contexts, "term long, " + ", ".join(f"{c} long" for c in _SUMS))
    total = np.zeros((SPELLINGS + FORMS, WIDTH))
    for term, *sums in made.groupBy("term").agg(*[F.sum(c) for c in _SUMS]).collect():
        total[term] = sums
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(text: str | None, terms: _Terms, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of a text's words, for spellings and forms apart, and its length's logarithm."""
    spelling, form = terms.of(text)
    if not len(spelling):
        return np.zeros(2 * WIDTH + 1, np.float32)
    count = lambda t, at, size: np.bincount(t - at, minlength=size).astype(np.float32) @ vectors[at:at + size] / len(t)
    lexical = vectors[spelling].mean(axis=0) if len(spelling) < SPELLINGS // 4 else count(spelling, 0, SPELLINGS)
    return np.concatenate([lexical, count(form, SPELLINGS, FORMS), [np.log1p(len(spelling)) / 10]]).astype(np.float32)


def _pool(vectors: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _Terms()
        for batch in batches:
            rows = [pooled(text, terms, vectors).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "vector"])

    return run


class Network:
    """Two dense layers with a logistic output, trained by Adam on numpy arrays."""

    def __init__(self, inputs: int, hidden: int = 24, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.mean, self.scale, self.temperature = np.zeros(inputs), np.ones(inputs), 1.0
        self.weights = [rng.normal(0, inputs ** -0.5, (inputs, hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        return np.tanh((x - self.mean) / self.scale @ w + b) @ v + c[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 40, rate: float = 0.01, decay: float = 1e-3) -> Network:
        rng = np.random.default_rng(5)
        held = np.arange(len(x)) % 5 == 4
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        z, t = (x[~held] - self.mean) / self.scale, y[~held]
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in self.weights]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(z)), max(1, len(z) // 128)):
                w, b, v, c = self.weights
                inner = np.tanh(z[rows] @ w + b)
                error = (1 / (1 + np.exp(-np.clip(inner @ v + c[0], -30, 30))) - t[rows]) / len(rows)
                back = error[:, None] * v * (1 - inner ** 2)
                step += 1
                for p, g, m in zip(self.weights, (z[rows].T @ back + decay * w, back.sum(0), inner.T @ error + decay * v, error.sum(keepdims=True)), moments, strict=True):
                    m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g * g
                    p -= rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
        if held.any():
            losses = {}
            for self.temperature in np.geomspace(0.5, 8, 30):
                p = np.clip(self.probability(x[held]), 1e-6, 1 - 1e-6)
                losses[self.temperature] = -np.mean(y[held] * np.log(p) + (1 - y[held]) * np.log(1 - p))
            self.temperature = min(losses, key=losses.get)
        return self


def _score(vectors: np.ndarray, network: Network | None, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _Terms()
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                x = np.array([pooled(text, terms, vectors) for text in part.column("text").to_pylist()])
                scores = network.probability(x) if network else np.full(len(x), 0.5)
                yield pa.RecordBatch.from_arrays([*part.column("rest").flatten(), pa.array(scores)], [*columns, "score"])

    return run


def fit_quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = 12_000) -> tuple[np.ndarray, Network | None]:
    """Word vectors from all ``docs`` (``doc_id, text``), and a network from those with ``labels`` (``doc_id, label`` 0 or 1).

    The network learns from at most ``most_rows`` labelled rows, those whose ids have
    the lowest hashes; this bounds neither the word vectors nor what the model is applied to.
    Only fixed-size vectors reach the Spark driver. Null labels are left out.
    Without any labelled text the network is None.
    """
    chosen = labels.where("label is not null").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int").alias("label"))
    vectors = word_vectors(docs)
    rows = sorted((r.label, bytes(r.vector)) for r in sample.mapInArrow(_pool(vectors), "label int, vector binary").collect())
    if not rows:
        return vectors, None
    order = np.random.default_rng(11).permutation(len(rows))
    x = np.array([np.frombuffer(rows[i][1], np.float32) for i in order], np.float64)
    return vectors, Network(x.shape[1]).fit(x, np.array([rows[i][0] for i in order], np.float64))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, Network | None], text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that the text is good, and ``predicted`` (1 from 0.3 on).

    Only the text is looked at, all of it. Null and empty texts get the score that
    the model gives to a text without words; without a trained network every
    score is 0.5. Columns named ``score`` or ``predicted`` are replaced.
    """
    others = [c for c in docs.columns if c not in ("score", "predicted")]
    source = docs.select(F.col(text_col).alias("text"), F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("rest"))
    schema = ", ".join([*[f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(others)], "score double"])
    scored = source.mapInArrow(_score(*model, [f"c{i}" for i in range(len(others))]), schema)
    return scored.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(others)], "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def held_out(doc_id: str = "doc_id"):
    """The fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, folder: str) -> tuple[np.ndarray, Network | None]:
    """The model learned from ``labels`` that are not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return fit_quality_model(read_table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each of ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), "text")
    return score_quality(docs, quality_model(spark, folder)).drop("text")
