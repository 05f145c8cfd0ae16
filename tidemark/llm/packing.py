"""Packing: concatenate all documents' tokens and cut the stream into fixed windows.

Pass 1 encodes each document once and stores its ids with the running total
inside its partition. The partition totals, one row each, give every partition
its global offset. Pass 2 cuts each document at the window edges; a piece is
the boundary record that says which part of which document lies where in which
sequence. Only the last sequence can be shorter than the window; it is padded
to the window unless its length is a power of two.

Defined results: a null text counts as an empty one and gives just the end id;
repeated rows are packed once each; extra columns are ignored; an empty table
gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import written
from tidemark.llm.tokens import encoded, shared_vocabulary
from tidemark.sources.tables import read_table

WINDOW = 4096
END_ID = 2


def _counted(batches: Iterator[pa.RecordBatch], vocabulary, end_id: int) -> Iterator[pa.RecordBatch]:
    part, total = TaskContext.get().partitionId(), 0
    for doc_ids, ids, bounds in encoded(batches, vocabulary.value, end_id):
        offsets = pa.array(2 * bounds, pa.int64())
        yield pa.RecordBatch.from_arrays([
            doc_ids, pa.array(np.full(len(doc_ids), part)), pa.array(total + bounds[:-1]), pa.array(np.diff(bounds)),
            pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc_ids), [None, offsets.buffers()[1], pa.py_buffer(ids.tobytes())]).cast(pa.binary()),
        ], names=["doc_id", "part", "part_start", "doc_tokens", "ids"])
        total += int(bounds[-1])


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [np.frombuffer(x, dtype=np.uint16) for x in batch.column("ids").to_pylist()]
        begin = batch.column("begin").to_numpy()
        size = np.array([len(x) for x in ids])
        first = begin // window
        pieces = (begin + size - 1) // window - first + 1
        row = np.repeat(np.arange(len(ids)), pieces)
        sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.maximum(sequence * window - begin[row], 0)
        stop = np.minimum((sequence + 1) * window - begin[row], size[row])
        filled = np.minimum(window, batch.column("all_tokens").to_numpy()[row] - sequence * window)
        padded = np.where(filled & (filled - 1), window, filled)
        for at in range(0, len(row), 2000):
            here = slice(at, at + 2000)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row[here])), pa.array(start[here]), pa.array((stop - start)[here]),
                pa.array([ids[r][a:b].astype("<u4").tobytes() for r, a, b in zip(row[here], start[here], stop[here])], pa.binary()),
                pa.array(size[row[here]]), pa.array(sequence[here]),
                pa.array((begin[row] + start - sequence * window)[here]), pa.array(padded[here]),
            ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "padded_length"])


def pack(docs: DataFrame, window: int = WINDOW, end_id: int = END_ID, vocabulary_path: str | None = None) -> DataFrame:
    """One row per piece of ``docs(doc_id, text)``.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers,
    ``start`` counts its document's ids before it, ``offset`` is its place in
    sequence ``sequence_id``, and ``padded_length`` is that sequence's length
    with padding.
    """
    vocabulary = shared_vocabulary(docs.sparkSession, vocabulary_path)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tokens = written(rows.mapInArrow(
        lambda batches: _counted(batches, vocabulary, end_id),
        "doc_id long, part long, part_start long, doc_tokens long, ids binary"), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row for each partition, so this window and the broadcast stay as small as the task list.
    bases = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"),
                          F.sum("tokens").over(whole).alias("all_tokens"))
    placed = tokens.join(F.broadcast(bases), "part").withColumn("begin", F.col("base") + F.col("part_start"))
    return placed.select("doc_id", "begin", "all_tokens", "ids").mapInArrow(
        lambda batches: _cut(batches, window),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, padded_length long")


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents, with a checksum in place of the ids."""
    return digest(pack(read_table(spark, folder, "documents")))


def digest(pieces: DataFrame) -> DataFrame:
    """Pieces with ``ids_crc32`` in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "padded_length")
