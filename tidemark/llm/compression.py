"""Document quality by compression.

Two zstandard dictionaries are built from good and from bad labelled texts. A
text that reads like the good ones is smaller with the good dictionary; the
difference of both sizes, as a share of them, becomes a score. How well the
text compresses at all is the second input, since a text that repeats itself
needs no dictionary. A logistic curve, fitted on labelled texts that did not
build the dictionaries, turns both into a calibrated probability.

Every text is compressed whole. Defined results: null and empty texts get the
score of the neutral point; repeated rows score alike; extra columns are
ignored; without labels of both classes every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled import class_counts, held_out, training_sample
from tidemark.sources.tables import read_table

PER_CLASS = 3000  # labelled texts of each class at most
DICTIONARY_BYTES = 64 << 10
LEVEL = 3


def dictionary(texts: list[str]) -> bytes:
    """A compression dictionary for texts like these."""
    samples = [piece for t in texts if t for piece in (t[i:i + 1000].encode() for i in range(0, len(t), 1000))]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: the texts themselves serve as a plain dictionary
        return b"".join(samples)[-DICTIONARY_BYTES:]


class Sizes:
    """Measures texts against a good and a bad dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d)) for d in (good, bad)]

    def features(self, text: str | None) -> tuple[float, float, float]:
        """The normalised size difference, the compression ratio, and their constant."""
        data = (text or "").encode("utf-8", "replace")
        good, bad = (len(c.compress(data)) for c in self.compressors)
        return (bad - good) / (good + bad) * 10, min(good, bad) / (len(data) + 20), 1.0


def logistic_fit(x: np.ndarray, y: np.ndarray, counts: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; each row counts as often as ``counts`` says."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (counts * (p * (1 - p) + 1e-9))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (counts * (y - p)) - ridge * w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def curve(measured: list[tuple[int, list[float]]], shares: dict[int, float] | None) -> list[float]:
    """The logistic curve for ``(label, features)`` of a sample, with each class weighted to its real share."""
    y = np.array([c for c, _ in measured])
    counts = np.ones(len(y))
    if shares:
        for c in (0, 1):
            counts[y == c] = len(y) * shares[c] / (sum(shares.values()) * max((y == c).sum(), 1))
    return logistic_fit(np.array([x for _, x in measured]), y, counts).tolist()


def fit(sample: DataFrame, shares: dict[int, float] | None = None) -> tuple[bytes, bytes, list[float]] | None:
    """Both dictionaries and the curve's weights; none without both classes.

    ``shares`` are how common the classes really are, where the sample holds them in other proportions.

    Texts are compressed whole where they are read; only dictionaries and sizes come back.
    """
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if min(sizes.get(c, 0) for c in (0, 1)) < 4:
        return None

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("place", "ascending"), ("text", "ascending")])
        return pa.table({"label": rows["label"][:1], "dictionary": pa.array([dictionary(rows["text"].to_pylist())], pa.binary())})

    # Odd places build the dictionaries, even ones fit the curve.
    built = sample.filter("place % 2 = 1").groupBy("label").applyInArrow(build, "label int, dictionary binary").collect()
    bad, good = (bytes(r.dictionary) for r in sorted(built, key=lambda r: r.label))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measured = Sizes(good, bad)
        for batch in batches:
            found = [measured.features(text) for text in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.float64()))], names=["label", "features"])

    rest = sorted(tuple(r) for r in sample.filter("place % 2 = 0").mapInArrow(measure, "label int, features array<double>").collect())
    return good, bad, curve(rest, shares)


def score(docs: DataFrame, model: tuple[bytes, bytes, list[float]] | None) -> DataFrame:
    """``doc_id, score`` (the chance of good quality) for each row of ``docs(doc_id, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = Sizes(*model[:2]) if model else None
        for batch in batches:
            texts = batch.column(1).to_pylist()
            scores = [1 / (1 + np.exp(-np.clip(np.dot(sizes.features(t), model[2]), -30, 30))) for t in texts] if model else [0.5] * len(texts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = fit(training_sample(docs, labels, "quality", PER_CLASS), class_counts(labels, "quality"))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                     (F.col("score") >= 0.3).cast("int").alias("predicted"))
