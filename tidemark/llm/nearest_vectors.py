"""Nearest vectors by inner product, found through an index over parts of binary codes.

A rotation learned from a sample (principal directions, then alternating sign
codes and rotation until both fit) turns each vector into a short binary code in
which close vectors differ in few bits. Codes are split into bytes, each indexed
on its own. Two codes that differ in at most ``r`` bits must be close in one of
their bytes, so looking up all near values of each byte finds every code within
that radius; only these vectors are compared exactly.

The radius is measured, not guessed: some queries are compared with every vector,
and the smallest radius that holds enough of their true neighbours is used. Vectors
and queries are dealt into blocks, so a task holds one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import written
from tidemark.sources.tables import read_table

NEAREST = 20
CODE_BITS = 64
SAMPLE_ROWS = 10_000      # vectors that the rotation is learned from
MEASURED_QUERIES = 200    # queries that are compared with every vector to choose the radius
WANTED_RECALL = 0.97
BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 1024
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Coder:
    """Binary codes: the signs of a centred vector's rotated principal components."""

    mean: np.ndarray
    turned: np.ndarray

    @staticmethod
    def learned(sample: np.ndarray, bits: int = CODE_BITS, rounds: int = 40) -> Coder:
        mean = sample.mean(axis=0)
        centred = sample - mean
        directions = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
        seen = centred @ directions
        turn = np.linalg.qr(np.random.default_rng(1).normal(size=(seen.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(seen @ turn > 0, 1.0, -1.0).T @ seen)
            turn = (left @ right).T
        return Coder(mean, directions @ turn)

    @property
    def parts(self) -> int:
        """Bytes of a code that can differ."""
        return -(-self.turned.shape[1] // 8)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of eight bytes for each vector."""
        packed = np.packbits((vectors - self.mean) @ self.turned > 0, axis=1)
        return np.pad(packed, ((0, 0), (0, 8 - packed.shape[1])))


def whole(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(codes).view(np.uint64).ravel()


def within_radius(codes: np.ndarray, queries: np.ndarray, parts: int, radius: int) -> np.ndarray:
    """For each query and code, whether they differ in at most ``radius`` bits, by looking up near values of each byte.

    If every byte of the first ``radius % parts + 1`` differed in more than ``radius // parts`` bits, and every
    other one in at least so many, the codes would differ in more than ``radius`` bits.
    """
    found = np.zeros((len(queries), len(codes)), dtype=bool)
    all_codes, all_queries = whole(codes), whole(queries)
    near, closer = divmod(radius, parts)
    for part in range(parts):
        limit = near if part <= closer else near - 1
        order = np.argsort(codes[:, part], kind="stable")
        bounds = np.searchsorted(codes[order, part], np.arange(257))
        for value in np.flatnonzero(np.diff(bounds)):
            asking = np.flatnonzero(np.bitwise_count(queries[:, part] ^ np.uint8(value)) <= limit) if limit >= 0 else []
            if len(asking):
                rows = order[bounds[value]:bounds[value + 1]]
                found[np.ix_(asking, rows)] |= np.bitwise_count(all_queries[asking, None] ^ all_codes[rows]) <= radius
    return found


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties to the smaller id."""
    if len(ids) > count:
        rest = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return rest[np.lexsort((ids[rest], -scores[rest]))[:count]]
    return np.lexsort((ids, -scores))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that take part."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")).filter("vec_id is not null").filter(sound)
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.filter(F.size("vector") == (usual.width if usual else 0))


def measured_radius(rows: DataFrame, coder: Coder, asked: pa.Table, nearest: int, recall: float) -> int:
    """The smallest radius that holds a share of ``recall`` of the true neighbours of the ``asked`` queries among all rows."""
    ids, queries = asked["vec_id"].to_numpy(), matrix(asked["vector"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = whole(coder.codes(queries))
        for batch in batches:
            table = pa.Table.from_batches([batch])
            own, vectors = table["vec_id"].to_numpy(), matrix(table["vector"])
            bits = np.bitwise_count(codes[:, None] ^ whole(coder.codes(vectors)))
            scores = np.where(ids[:, None] == own, -np.inf, queries @ vectors.T)
            top = [best(own, s, nearest) for s in scores]
            asking = np.repeat(np.arange(len(ids)), [len(t) for t in top])
            top = np.concatenate(top)
            yield pa.RecordBatch.from_arrays([pa.array(asking), pa.array(scores[asking, top]), pa.array(bits[asking, top].astype(np.int64))], ["query", "score", "bits"])

    near = rows.mapInArrow(compared, "query long, score double, bits long").filter(F.col("score") > float("-inf"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    # At most MEASURED_QUERIES * nearest numbers.
    bits = [r.bits for r in near.withColumn("place", place).filter(F.col("place") <= nearest).select("bits").collect()]
    return int(np.quantile(bits, recall, method="higher")) if bits else CODE_BITS


def each(count: int) -> Column:
    """One row for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def search_blocks(rows: DataFrame, queries: DataFrame, coder: Coder, radius: int, nearest: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the best vectors within ``radius`` of each query, its own id left out."""
    blocks, query_blocks = (max(1, -(-frame.count() // size)) for frame, size in ((rows, BLOCK_ROWS), (queries, QUERY_BLOCK_ROWS)))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
        "query_block", each(query_blocks))
    asked = queries.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).alias("asked_block")).withColumn(
        "in_block", each(blocks))

    def searched(block: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(block) or not len(asking):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids, vectors = block["vec_id"].to_numpy(), matrix(block["vector"])
        query_ids, wanted = asking["vec_id"].to_numpy(), matrix(asking["vector"])
        found = within_radius(coder.codes(vectors), coder.codes(wanted), coder.parts, radius) & (query_ids[:, None] != ids)
        out = []
        for query, vector, hits in zip(query_ids, wanted, found):
            rows = np.flatnonzero(hits)
            # Row by row sums give equal vectors equal scores, which a matrix product doesn't promise.
            scores = (vectors[rows] * vector).sum(axis=1)
            top = best(ids[rows], scores, nearest)
            out.append((np.full(len(top), query), ids[rows][top], scores[top]))
        return pa.table([np.concatenate(x) for x in zip(*out)], names=["query_id", "vec_id", "score"])

    pairs = dealt.groupBy("query_block", "block").cogroup(asked.groupBy("asked_block", "in_block")).applyInArrow(searched, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, recall: float = WANTED_RECALL) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` with the largest inner product, for each row of ``queries``.

    Both have ``vec_id, embedding``; a query's own ``vec_id`` is never its neighbour. Ties go to the smaller id.
    Of true neighbours a share of about ``recall`` is found; a query with too few vectors in its radius is compared
    with all, so fewer than ``nearest`` rows mean that there are no more. Null vectors and ids, zero vectors, those with a null or
    non-finite component, and those of another length than most take no part. A repeated row can be found
    repeatedly; a repeated query counts once. Empty tables give no rows.
    """
    rows = written(usable(vectors), "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    asked = written(usable(queries).dropDuplicates(["vec_id"]), "queries")
    if not len(sample):
        return search_blocks(rows, asked.limit(0), Coder(np.zeros(1), np.ones((1, 1))), 0, nearest)
    asked = asked.filter(F.size("vector") == len(sample["vector"][0]))
    coder = Coder.learned(matrix(sample["vector"]))
    measured = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED_QUERIES).toArrow()
    radius = measured_radius(rows, coder, measured, nearest, recall)
    found = written(search_blocks(rows, asked, coder, radius, nearest), "nearest")
    full = found.groupBy(F.col("query_id").alias("vec_id")).count().filter(F.col("count") >= nearest)
    short = written(asked.join(full, "vec_id", "left_anti"), "short")
    if short.isEmpty():
        return found
    rest = search_blocks(rows, short, coder, CODE_BITS, nearest)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(rest)


def query(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
