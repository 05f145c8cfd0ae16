"""Toxicity by the nearest labelled examples.

A bounded sample of labelled texts gives the examples. Every term of theirs counts,
by its frequency in the text, its inverse document frequency over all documents, and
how unevenly toxic and other examples use it, so that one rare insult outweighs much
ordinary prose. A document's score is the vote of its nearest examples by exact cosine
of these weights; near ones count far more than distant ones, and each class as much as
its real share. The examples and similarities are returned as evidence.

The nearest examples come from an inverted index in blocks. Rare and heavy terms are read
first; for the others each block of examples stores their largest weights, which bound
what they can still add. Only examples that could get among the nearest are compared in
full, so the result is exact.

Defined results: null and empty texts, and texts without any term of the examples, get
the real share of toxic texts; repeated rows score alike; extra columns are ignored;
without labels of both classes every score is 0. Terms that no example has can't bring
a text nearer to any and are left out of its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled import class_counts, held_out, training_sample
from tidemark.sources.tables import read_table

PER_CLASS = 2000  # labelled texts of each class at most
NEIGHBOURS = 15
NEARNESS = 3  # the power of the cosine with which an example votes
IMAGINED = 8  # examples
BLOCK = 128
RARE = 200  # terms that at most so many examples have are always read
TERM_SPLIT = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits."""
    return (text or "").lower().encode("utf-8", "replace").translate(TERM_SPLIT).decode("utf-8", "replace").split()


def known_terms(numbers: dict[str, int], text_words: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and counts of the known ones among a text's words."""
    found = [(at, n) for word, n in text_words.items() if (at := numbers.get(word)) is not None]
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def word_counts(sample: DataFrame) -> list[tuple[dict[str, int], int, int]]:
    """``(words and their counts, label, doc_id)`` of each labelled text, counted where the texts are read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(words(text)) for text in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([list(c) for c in counts], pa.list_(pa.string())), pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))],
                names=["doc_id", "label", "place", "words", "counts"])

    rows = sample.mapInArrow(run, "doc_id long, label int, place int, words array<string>, counts array<long>").collect()
    return [(dict(zip(r.words, r.counts)), r.label, r.doc_id) for r in sorted(rows, key=lambda r: (r.place, r.label))]


def document_frequencies(docs: DataFrame, numbers: dict[str, int]) -> tuple[int, np.ndarray]:
    """The number of documents, and in how many each known term occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, documents = shared.value, 0
        seen = np.zeros(len(numbers) + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen[[at for word in set(words(text)) if (at := numbers.get(word)) is not None]] += 1
                documents += 1
        seen[-1] = documents
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], names=["term", "documents"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "term long, documents long")
    found = counted.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    seen = np.zeros(len(numbers) + 1, dtype=np.int64)
    seen[found["term"].to_numpy()] = found["documents"].to_numpy()
    return int(seen[-1]), seen[:-1]


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> dict | None:
    """Terms, their weights, and the index of examples; none without both classes."""
    sample = word_counts(training_sample(docs, labels, label, per_class))
    sizes = Counter(c for _, c, _ in sample)
    if len(sizes) < 2:
        return None
    numbers = {t: i for i, t in enumerate(sorted({word for text_words, _, _ in sample for word in text_words}))}
    # The sample holds as many texts of either class; votes are weighted back to the real shares.
    real = class_counts(labels, label)
    documents, seen = document_frequencies(docs, numbers)
    model = index([(*known_terms(numbers, text_words), c) for text_words, c, _ in sample], np.log((2 + documents) / (1 + seen)))
    return model | {"numbers": numbers, "doc_ids": np.array([i for _, _, i in sample])[model["order"]],
                    "votes": np.array([real[c] / sizes[c] for c in model["classes"].tolist()]), "none": real[1] / (real[0] + real[1])}


def index(examples: list[tuple[np.ndarray, np.ndarray, int]], idf: np.ndarray) -> dict:
    """The examples ``(terms, counts, class)`` as unit vectors, by example and by term, with the largest weights per block."""
    classes = np.array([c for _, _, c in examples])
    used = [np.bincount(np.concatenate([t for t, _, c in examples if c == k]), minlength=len(idf)) for k in (0, 1)]
    sizes = np.bincount(classes, minlength=2)
    share = sizes / len(examples)
    rate = (used[0] + used[1] + 1) / (len(examples) + 2)
    # How clearly the classes differ in using a term, in standard errors, and by what factor; a few imagined
    # examples that use it as often as any keep single finds from counting much.
    errors = np.abs(used[1] / sizes[1] - used[0] / sizes[0]) / np.sqrt(rate * (1 - rate) * (1 / sizes).sum())
    usual = [(used[k] + IMAGINED * share[k]) / share[k] for k in (0, 1)]
    weight = idf * errors * np.abs(np.log(usual[1] / usual[0])) + 1e-6
    rows = [(t, (1 + np.log(n)) * weight[t]) for t, n, _ in examples]
    # Examples with the same heaviest term lie together, which keeps the blocks' bounds tight.
    order = np.array(sorted(range(len(rows)), key=lambda i: (int(rows[i][0][rows[i][1].argmax()]), i) if len(rows[i][0]) else (-1, i)))
    rows = [(rows[i][0], rows[i][1] / np.linalg.norm(rows[i][1])) for i in order]
    sizes = np.array([len(t) for t, _ in rows])
    term, value = (np.concatenate([r[k] for r in rows]) for k in (0, 1))
    example = np.repeat(np.arange(len(rows)), sizes)
    by_term = np.argsort(term, kind="stable")
    length = np.bincount(term, minlength=len(idf))
    frequent = np.cumsum(length > RARE) * (length > RARE) - 1  # a row of the table of largest weights; -1: none
    most = np.zeros((int((length > RARE).sum()), -(-len(rows) // BLOCK)))
    common = frequent[term] >= 0
    np.maximum.at(most, (frequent[term[common]], example[common] // BLOCK), value[common])
    return {"weight": weight, "order": order, "classes": classes[order], "begin": np.concatenate(([0], np.cumsum(sizes))), "terms": term, "values": value,
            "lists": np.concatenate(([0], np.cumsum(length))), "list_examples": example[by_term], "list_values": value[by_term], "frequent": frequent, "most": most}


def runs(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the given runs, one run after another."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def nearest(model: dict, at: np.ndarray, weights: np.ndarray, count: int) -> list[tuple[int, float]]:
    """Places and cosines of the ``count`` nearest examples of a unit vector with these terms and weights."""
    examples, scores = len(model["classes"]), np.zeros(len(model["classes"]))

    def read(chosen: np.ndarray) -> None:
        begin = model["lists"][at[chosen]]
        size = model["lists"][at[chosen] + 1] - begin
        place = runs(begin, size)
        scores[:] += np.bincount(model["list_examples"][place], np.repeat(weights[chosen], size) * model["list_values"][place], examples)

    frequent = model["frequent"][at]
    read(np.flatnonzero(frequent < 0))
    rest = np.flatnonzero(frequent >= 0)
    most = model["most"][frequent[rest]] * weights[rest, None]
    heavy = np.argsort(-most.max(axis=1, initial=0))
    rest, most = rest[heavy], most[heavy]
    done, step = 0, 32
    while True:
        # What the terms not read yet can add, for each block of examples.
        bound = np.repeat(most[done:].sum(axis=0), BLOCK)[:examples]
        least = np.partition(scores, -count)[-count] if examples > count else 0.0
        open_places = np.flatnonzero((scores + bound >= least - 1e-9) & (scores + bound > 0))
        if done >= len(rest) or len(open_places) <= 4 * count:
            break
        read(rest[done:done + step])
        done, step = done + step, 2 * step
    if done < len(rest) and len(open_places):
        query = np.zeros(len(model["weight"]))
        query[at] = weights
        begin = model["begin"][open_places]
        size = model["begin"][open_places + 1] - begin
        place = runs(begin, size)
        exact = np.bincount(np.repeat(np.arange(len(size)), size), query[model["terms"][place]] * model["values"][place], len(size))
    else:
        exact = scores[open_places]
    best = np.lexsort((open_places, -exact))[:count]
    return [(int(open_places[i]), float(exact[i])) for i in best if exact[i] > 0]


def score(docs: DataFrame, model: dict | None, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``doc_id, score, evidence`` for each row of ``docs(doc_id, text)``; evidence lists the nearest examples."""
    evidence_type = "array<struct<doc_id: bigint, cosine: double, toxic: int>>"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if model is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"), F.array().cast(evidence_type).alias("evidence"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value

        def judged(text: str | None) -> tuple[float, list[dict]]:
            at, counts = known_terms(m["numbers"], Counter(words(text)))
            if not len(at):
                return m["none"], []
            weights = (1 + np.log(counts)) * m["weight"][at]
            near = nearest(m, at, weights / np.linalg.norm(weights), neighbours)
            votes = [(c ** NEARNESS * m["votes"][i], m["classes"][i]) for i, c in near]
            evidence = [{"doc_id": int(m["doc_ids"][i]), "cosine": c, "toxic": int(m["classes"][i])} for i, c in near]
            return sum(v for v, c in votes if c) / sum(v for v, _ in votes), evidence

        for batch in batches:
            found = [judged(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([float(s) for s, _ in found], pa.float64()),
                 pa.array([e for _, e in found], pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())])))],
                names=["doc_id", "score", "evidence"])

    return rows.mapInArrow(run, f"doc_id long, score double, evidence {evidence_type}")


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned from labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    return score(docs, fit(docs, read_table(spark, folder, "labels"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
