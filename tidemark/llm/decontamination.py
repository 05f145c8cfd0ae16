"""Benchmark decontamination: n-gram seeds, then local alignment.

1. Every n-gram of words in a test item is a seed, however many documents hold
   it: an item that leaked often has only common ones. Each document is searched
   for all seeds at once.
2. An item is aligned with the words around its seeds (Smith-Waterman). Edited
   and paraphrased copies score lower than exact ones but far above chance.

A stock phrase brings many items to a document that holds none of them. An
alignment can't match more of an item's words than occur there, so items with
too few of them for the lowest score are passed over without aligning; this
never changes the result.

Test items are read in blocks of bounded size, and each block meets all
documents; document texts are never shuffled. Words are runs of characters
other than white space and ASCII punctuation, in lower case.

Defined results: null or empty texts and items match nothing; repeated rows
match alike; items with fewer words than a seed are seeds of their own length;
extra columns are ignored; without items or documents there are no matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import chunks, ngram_hashes, word_hashes
from tidemark.sources.tables import read_table

SEED_WORDS = 3
MIN_SCORE = 0.4
BLOCK_CHARS = 4_000_000
PUNCTUATION = bytes(32 if chr(c) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else c for c in range(256))
MATCH, MISMATCH, GAP = 2, -1, -1


def item_blocks(items: DataFrame, chars: int) -> Iterator[list[tuple[int, str]]]:
    """The test items in runs of at most ``chars`` characters (or one item)."""
    block, size = [], 0
    for row in items.filter("text is not null and item_id is not null").select("item_id", "text").toLocalIterator():
        if block and size + len(row.text) > chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    if block:
        yield block


def by_width(block: list[tuple[int, str]], n: int) -> list[tuple[int, list[tuple[int, str]]]]:
    """The items by the length of their seeds: ``n`` words, or all words of an item that has fewer."""
    groups: dict[int, list[tuple[int, str]]] = {}
    for item in block:
        groups.setdefault(min(n, len(item[1].lower().encode("utf-8", "replace").translate(PUNCTUATION).split())), []).append(item)
    return sorted((width, items) for width, items in groups.items() if width)


class Seeds:
    """Sorted seed hashes of a block, each with the items and places where it occurs."""

    def __init__(self, block: list[tuple[int, str]], n: int):
        self.ids, self.n, self.words = [i for i, _ in block], n, []
        for _, run in chunks([text.lower() for _, text in block]):
            hashes, bounds = word_hashes([t.translate(PUNCTUATION) for t in run])
            self.words += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        self.sizes = np.array([len(w) for w in self.words], dtype=np.int64)
        grams = [ngram_hashes(w, n) for w in self.words]
        hashes = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else item
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]

    def plain(self) -> SimpleNamespace:
        """The same values in a standard type, which workers can load without this package."""
        return SimpleNamespace(**vars(self))


def _found(batches: Iterator[pa.RecordBatch], seeds: SimpleNamespace):
    """``(doc_id, words, places, hashes)`` of documents in which seeds occur."""
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for first, run in chunks([text and text.lower() for text in texts]):
            words, bounds = word_hashes([t.translate(PUNCTUATION) for t in run])
            if not len(words) or not len(seeds.hashes):
                continue
            grams = ngram_hashes(words, seeds.n)  # windows that cross two texts are dropped below
            at = np.searchsorted(seeds.hashes, grams)
            hits = np.flatnonzero(seeds.hashes[np.minimum(at, len(seeds.hashes) - 1)] == grams)
            text = np.searchsorted(bounds, hits, side="right") - 1
            inside = hits + seeds.n <= bounds[text + 1]
            hits, text = hits[inside], text[inside]
            for rows in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(text)) + 1):
                if len(rows):
                    k = text[rows[0]]
                    yield ids[first + k], words[bounds[k]:bounds[k + 1]], hits[rows] - bounds[k], grams[hits[rows]]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The best local alignment's score, as a share of a perfect one, and the passage position where it ends."""
    steps = -GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, dtype=np.int64), 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + steps) - steps  # gaps in the item
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best / (MATCH * len(item)), end


def _alignable(items: np.ndarray, words: np.ndarray, seeds: SimpleNamespace, min_score: float) -> np.ndarray:
    """Those of ``items`` of which enough words occur among ``words`` for an alignment to reach ``min_score``."""
    known, sizes = np.unique(words), seeds.sizes[items]
    own = np.concatenate([seeds.words[k] for k in items])
    shared = known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own
    return items[np.add.reduceat(shared, np.cumsum(sizes) - sizes, dtype=np.int64) / sizes >= min_score]


def _matches(batches: Iterator[pa.RecordBatch], seeds: SimpleNamespace, min_score: float) -> Iterator[pa.RecordBatch]:
    out = []
    for doc_id, words, places, grams in _found(batches, seeds):
        low, high = np.searchsorted(seeds.hashes, grams), np.searchsorted(seeds.hashes, grams, side="right")
        row = np.repeat(np.arange(len(grams)), high - low)
        entry = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        starts = places[row] - seeds.place[entry]  # where the item would begin
        item = seeds.item[entry]
        for k in _alignable(np.unique(item), words, seeds, min_score):
            size, own, best = len(seeds.words[k]), np.unique(starts[item == k]), (0.0, 0, 0)
            slack = size // 4 + 2
            for run in np.split(own, np.flatnonzero(np.diff(own) > slack) + 1):
                a, b = max(0, run[0] - slack), run[-1] + size + slack
                if not len(_alignable(np.array([k]), words[a:b], seeds, max(min_score, best[0]))):
                    continue
                score, end = align(seeds.words[k], words[a:b])
                best = max(best, (score, int(a + end), len(run)))
            if best[0] >= min_score:
                out.append((doc_id, seeds.ids[k], best[0], best[1]))
    yield pa.RecordBatch.from_arrays(
        [pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
        names=["doc_id", "item_id", "score", "end_word"])


def contaminated(docs: DataFrame, items: DataFrame, seed_words: int = SEED_WORDS, min_score: float = MIN_SCORE,
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, item_id, score, end_word`` for each document of ``docs(doc_id, text)`` that holds a test item of ``items(item_id, text)``."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    result = spark.createDataFrame([], "doc_id long, item_id long, score double, end_word long")
    for width, block in ((w, b) for whole in item_blocks(items, block_chars) for w, b in by_width(whole, seed_words)):
        shared = spark.sparkContext.broadcast(Seeds(block, width).plain())
        result = result.union(texts.mapInArrow(
            lambda batches, s=shared: _matches(batches, s.value, min_score),
            "doc_id long, item_id long, score double, end_word long"))
    return result


def query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a benchmark item."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
