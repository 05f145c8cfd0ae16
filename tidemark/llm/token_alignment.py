"""Which tokens of two vocabularies cover the same bytes, over a whole corpus.

Both tokenizers split the same bytes (a space and the text), so each token is a
byte range and the two lists of end offsets say how they line up. Where both
lists step together, tokens match one to one: such a stretch is measured by
comparing slices of doubling length at the current shift between the lists, and
jumped as a whole. Where they part, tokens are taken one by one until both end at the
same byte; that irregular group changes the shift, and the next stretch begins.

Every pair of tokens whose bytes overlap is a *link*. How often two ids are
linked in the corpus says how well one stands for the other. Tasks count the
pairs of a few megabytes of text at a time, so pairs, not links, are shuffled to
add up the counts, and each block's counts return to it alone.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import written
from tidemark.sources.tables import read_table

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
BLOCK_BYTES = 2 << 20  # texts that a task aligns at once; a longer text is a block of its own
#: How the byte-level vocabulary splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PAIR_BASE = 1 << 32    # a pair of ids as one number: first id * PAIR_BASE + second id
#: A byte-level vocabulary spells printable bytes by themselves and the others by the letters from 256 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in PRINTED} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in PRINTED)}

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "block long, places binary, pairs array<long>, times array<long>")


class Spelling:
    """The bytes of every id of a vocabulary, laid end to end."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.bytes[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Pair:
    """Two tokenizers and the bytes of their ids.

    The byte-level vocabulary numbers its tokens in the order in which they were merged, which is all that the faster
    of two libraries for it needs to know.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        content = json.loads(byte_level)
        special = {t["content"] for t in content["added_tokens"]}
        spelled = {i: bytes(map(BYTE_OF.get, name)) for name, i in content["model"]["vocab"].items() if name not in special}
        self.first = Encoding("byte level", pat_str=WORDS, mergeable_ranks={t: i for i, t in spelled.items()}, special_tokens={})
        self.first_bytes = Spelling([spelled.get(i, b"") for i in range(max(spelled) + 1)])
        self.second = SentencePieceProcessor(model_proto=pieces)
        self.second_bytes = Spelling([bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                                      for i, p in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))])

    def encode(self, texts: list[str]) -> list[tuple[list[int], np.ndarray]]:
        """For each tokenizer, the number of ids of each text and all ids in order."""
        first = [self.first.encode_ordinary(" " + t) for t in texts]
        second = self.second.encode(texts, num_threads=1)
        return [(list(map(len, ids)), np.fromiter(chain.from_iterable(ids), dtype=np.int64)) for ids in (first, second)]


def irregular_links(a: list[int], b: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Links ``(i, j)`` of all groups other than one to one, and where each such group begins among them.

    ``a`` and ``b`` are ascending end offsets over the same bytes; both reach the same last one.
    """
    i = j = 0
    last, links_a, links_b, begins = len(a), [], [], []
    while i < last:
        if a[i] == b[j]:
            i, j, step = i + 1, j + 1, 2
            while i < last and a[i:i + step] == b[j:j + step]:
                i, j, step = i + step, j + step, 2 * step
            while step > 1:
                step //= 2
                if a[i:i + step] == b[j:j + step]:
                    i, j = i + step, j + step
            if i >= last:
                break
        begins.append(len(links_a))
        x, y = a[i], b[j]
        while True:
            links_a.append(i)
            links_b.append(j)
            if x < y:
                i += 1
                x = a[i]
            elif y < x:
                j += 1
                y = b[j]
            else:
                break
        i, j = i + 1, j + 1
    return links_a, links_b, begins


def linked(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All links ``(i, j)`` in byte order, and for each token of either side whether it begins a group."""
    odd_a, odd_b, begins = (np.array(x, dtype=np.int64) for x in irregular_links(ends_a.tolist(), ends_b.tolist()))
    sides = []
    for count, odd in ((len(ends_a), odd_a), (len(ends_b), odd_b)):
        opens = np.ones(count, dtype=bool)
        opens[odd] = False
        regular = np.flatnonzero(opens)
        opens[odd[begins]] = True
        sides.append((np.concatenate((regular, odd)), opens))
    (i, opens_a), (j, opens_b) = sides
    # Before link (i, j) lie i + j steps of either side, of which each finished group made one for both.
    place = i + j - (np.cumsum(opens_a) - 1)[i]
    links = np.empty((2, len(place)), dtype=np.int64)
    links[:, place] = i, j
    return links[0], links[1], opens_a, opens_b


def written_groups(a: np.ndarray, b: np.ndarray, opens_a: np.ndarray, opens_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2,b3;`` as bytes, and where the text of each id begins among them; ids of ``a`` come first in a group."""
    total = len(a) + len(b)
    starts_a, starts_b = (np.append(np.flatnonzero(o), len(o)) for o in (opens_a, opens_b))
    at_a = np.arange(len(a)) + starts_b[np.cumsum(opens_a) - 1]
    at_b = np.arange(len(b)) + starts_a[np.cumsum(opens_b)]
    ids, marks = np.empty(total, dtype=np.int32), np.empty(total, dtype=np.uint8)
    ids[at_a], ids[at_b] = a, b
    marks[at_a] = np.where(np.append(opens_a[1:], True), ord("|"), ord(","))
    marks[at_b] = np.where(np.append(opens_b[1:], True), ord(";"), ord(","))
    width = len(str(ids.max()))
    letters = np.zeros((total, width + 1), dtype=np.uint8)
    for k in range(width):
        rest = ids // 10 ** (width - 1 - k)
        letters[:, k] = np.where((rest > 0) | (k == width - 1), rest % 10 + ord("0"), 0)
    letters[:, width] = marks
    begins = np.concatenate(([0], np.cumsum(np.count_nonzero(letters, axis=1))))
    return letters[letters > 0], begins


def same_bytes(spelling: Spelling, counts: list[int], ids: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Whether each text's ids spell exactly its bytes."""
    whole = spelling.joined(ids).tobytes()
    ends = np.concatenate(([0], np.cumsum(spelling.sizes[ids])))[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))].tolist()
    return np.array([whole[p:q] == t for p, q, t in zip(ends[:-1], ends[1:], texts)], dtype=bool)


def align_block(pair: Pair, doc_ids: pa.Array, texts: list[str | None], block: int) -> pa.RecordBatch:
    """One row for each text, then one that holds the block's distinct id pairs and how often each is linked."""
    kept = [i for i, t in enumerate(texts) if t]
    given = [texts[i] for i in kept]
    (n_a, a), (n_b, b) = pair.encode(given)
    spelled = [b" " + t.encode() for t in given]
    sound = same_bytes(pair.first_bytes, n_a, a, spelled) & same_bytes(pair.second_bytes, n_b, b, spelled)
    n_a, n_b, a, b = (*(np.array(n, dtype=np.int64) for n in (n_a, n_b)), a, b)
    a, b = a[np.repeat(sound, n_a)], b[np.repeat(sound, n_b)]
    kept, n_a, n_b = np.array(kept, dtype=np.int64)[sound], n_a[sound], n_b[sound]
    numbers = np.zeros((4, len(texts)), dtype=np.int64)
    digests, places = [""] * len(texts), [b""] * len(texts)
    pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(kept):
        i, j, opens_a, opens_b = linked(np.cumsum(pair.first_bytes.sizes[a]), np.cumsum(pair.second_bytes.sizes[b]))
        pairs, at, times = np.unique(a[i] * PAIR_BASE + b[j], return_inverse=True, return_counts=True)
        at = at.astype(place_type(len(pairs)))
        ends_a, ends_b = (np.concatenate(([0], np.cumsum(n))) for n in (n_a, n_b))
        ends_g = np.concatenate(([0], np.cumsum(opens_a)))[ends_a]
        ends_l = ends_a + ends_b - ends_g
        letters, begins = written_groups(a, b, opens_a, opens_b)
        ends_t = begins[ends_a + ends_b]
        numbers[:, kept] = n_a, n_b, np.diff(ends_g), np.diff(ends_l)
        for k, doc in enumerate(kept.tolist()):
            digests[doc] = hashlib.sha256(letters[ends_t[k]:ends_t[k + 1] - 1]).hexdigest()
            places[doc] = at[ends_l[k]:ends_l[k + 1]].tobytes()
    rows = len(texts)
    own = [*(pa.array(np.append(n, 0)) for n in numbers), pa.array([*digests, None], pa.string())]
    lists = [pa.array([*[None] * rows, x], pa.list_(pa.int64())) for x in (pairs, times)]
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([doc_ids.cast(pa.int64()), pa.nulls(1, pa.int64())]), *own, pa.array([block] * (rows + 1), pa.int64()),
         pa.array([*places, None], pa.binary()), *lists], names=[c.split()[0] for c in ALIGNED.split(", ")])


def place_type(count: int) -> type:
    """The smallest number type for positions in a block's list of pairs."""
    return np.uint16 if count <= 1 << 16 else np.uint32


def align(docs: DataFrame, folder: str | None = None, byte_level: str = BYTE_LEVEL, pieces: str = PIECES) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``; other columns are ignored) how its tokens line up.

    ``n_a, n_b``: tokens of the byte-level and the piece vocabulary;
    ``n_groups``: smallest runs that both end together; ``n_links``: pairs of
    tokens that share bytes; ``n_best``: links whose id pair is the corpus's most
    frequent one for its second id, ties included; ``count_sum``: the links' pair
    counts, added up; ``groups_sha256``: of the groups' ids, written out.

    A null or empty text, or one whose tokens don't spell it, has zeros and an
    empty digest and counts nowhere. Repeated rows each count. An empty table
    gives an empty one. ``folder`` holds the vocabulary files; by default it is
    the one that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as one, open(os.path.join(folder, pieces), "rb") as two:
        files = spark.sparkContext.broadcast((one.read(), two.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block = Pair(*files.value), TaskContext.get().partitionId() * PAIR_BASE
        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).fill_null(0).to_pylist()
            first, size = 0, 0
            for i, own in enumerate(sizes):
                if i > first and size + own > BLOCK_BYTES:
                    yield align_block(pair, batch.column(0)[first:i], batch.column(1)[first:i].to_pylist(), block)
                    first, size, block = i, 0, block + 1
                size += own
            if sizes:
                yield align_block(pair, batch.column(0)[first:], batch.column(1)[first:].to_pylist(), block)
                block += 1

    rows = written(docs.select("doc_id", "text").mapInArrow(aligned, ALIGNED), "aligned")
    own = rows.filter("pairs is not null").select(F.col("block").alias("part"), F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "entry")).select(
        "part", "place", F.col("entry.pairs").alias("pair"), F.col("entry.times").alias("times"))
    counts = written(own.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    second = F.col("pair") % PAIR_BASE
    # One row for each id of a vocabulary, whatever the corpus.
    highest = F.broadcast(counts.groupBy(second.alias("second")).agg(F.max("count").alias("highest")))
    judged = counts.join(highest, second == F.col("second")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))

    def summed(texts: pa.Table, known: pa.Table) -> pa.Table:
        at = known["place"].to_numpy()
        count, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        count[at], best[at] = known["count"].to_numpy(), known["best"].to_numpy()
        found = [np.frombuffer(p, dtype=place_type(len(at))) for p in texts["places"].to_pylist()]
        return texts.drop_columns(["block", "places"]).append_column("n_best", pa.array([int(best[p].sum()) for p in found], pa.int64())).append_column(
            "count_sum", pa.array([int(count[p].sum()) for p in found], pa.int64()))

    texts = rows.filter("pairs is null").select(*[c for c in rows.columns if c not in ("pairs", "times")])
    back = own.join(judged, "pair").select("part", "place", "count", "best")
    return texts.groupBy("block").cogroup(back.groupBy("part")).applyInArrow(
        summed, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of all documents."""
    return align(read_table(spark, folder, "documents"))
