"""Near-duplicate documents by a fast similarity sketch, banding and exact verification.

A document is the set of its distinct word shingles. Two documents are linked
when ``100 * |intersection| >= percent * |union|``.

1. *Sketch.* Round after round, every shingle is hashed into one of the
   sketch's bins and the smallest value of the earliest round stays. A few
   rounds fill all bins of a long text; in the later half of the rounds each
   shingle falls into one given bin, so every bin is sure to fill. Each
   coordinate agrees with a chance equal to the Jaccard similarity.
2. *Banding.* Documents that agree on a whole band of coordinates are
   candidates. With 48 bands of 9, a pair at similarity 0.85 is missed with a
   chance of about 3 in a million. Sets that are equal are merged first, so
   exact copies never meet in a band.
3. *Verification.* Candidates that hang together form a family. Within it the
   full shingle sets are compared, block against block, so that a large family
   is spread over many tasks; each block pair returns only links that connect
   something new.

Defined results: a text that is null or has no words has an empty set and is
linked with nothing; a row without ``doc_id`` is linked with nothing and kept;
rows that share a ``doc_id`` count as one document; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import connected_components, written
from tidemark.llm.shingles import mix, shingle_sets
from tidemark.sources.tables import read_table

BLOCK_DOCS = 256
FILTER_BITS = 1 << 26
EMPTY_BIN = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates for each non-empty set."""
    out = np.full((len(sets), bins), EMPTY_BIN)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets)
    unfilled = np.arange(len(sets))
    for k in range(2 * bins):
        hashed = mix(items + np.uint64((k + 1) * 0xD1342543DE82EF95 % (1 << 64)))
        value = (hashed & np.uint64((1 << 48) - 1)) | np.uint64(k << 48)
        place = (((hashed >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).astype(np.int64) if k < bins else k - bins
        np.minimum.at(flat, owner * bins + place, value)
        waits = (out[unfilled] == EMPTY_BIN).any(axis=1)
        if not waits.any():
            break
        if not waits.all():
            unfilled = unfilled[waits]
            stays = np.isin(owner, unfilled)
            owner, items = owner[stays], items[stays]
    return out


def _described(batches: Iterator[pa.RecordBatch], shingle: int, bands: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).to_pylist()
        for at in range(0, len(texts), 2000):
            sets = list(shingle_sets(texts[at:at + 2000], shingle))
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            full = [s for s in sets if len(s)]
            keys = np.zeros((len(sets), bands), dtype=np.uint64)
            if full:
                parts = sketches(full, bands * width).reshape(len(full), bands, width)
                folded = np.zeros((len(full), bands), dtype=np.uint64)
                for k in range(width):
                    folded = mix(folded * np.uint64(31) + parts[:, :, k])
                keys[sizes > 0] = folded + np.arange(bands, dtype=np.uint64)
            marks = [int(np.add.reduce(mix(s))) << 64 | int(np.add.reduce(mix(s ^ np.uint64(0x5851F42D4C957F2D)))) for s in sets]
            yield pa.RecordBatch.from_arrays([
                ids[at:at + len(sets)], pa.array(sizes),
                pa.array([m.to_bytes(16, "big") if n else None for m, n in zip(marks, sizes)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)), pa.array(keys.reshape(-1).view(np.int64))),
            ], names=["doc_id", "n_shingles", "mark", "bands"])


def member_bits(ids: DataFrame) -> np.ndarray:
    """A bit for each remainder of ``doc_id`` that occurs: eight megabytes, however many ids there are."""
    place = F.pmod("doc_id", F.lit(FILTER_BITS)) + 1  # Spark's bitmaps count from 1
    rows = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for bucket, part in rows.collect():
        bits[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(bytes(part), dtype=np.uint8)
    return bits


def _sets(batches: Iterator[pa.RecordBatch], shingle: int, bits) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the documents whose bit is set; few others pass, and the join that follows drops them."""
    for batch in batches:
        place = np.mod(batch.column("doc_id").fill_null(0).to_numpy(), FILTER_BITS)
        rows = batch.filter(pa.array((bits.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))
        for at in range(0, len(rows), 500):
            part = rows.slice(at, 500)
            sets = [s.tobytes() for s in shingle_sets(part.column("text").to_pylist(), shingle)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "items"])


def linked(ids: list[int], sides: list[int], sets: list[np.ndarray], percent: int, same_block: bool) -> list[tuple[int, int]]:
    """Links that join the documents into the components of all their links; across blocks only pairs of two sides count."""
    parent = list(range(len(ids)))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    member = np.zeros(codes.max() + 1, dtype=np.int32)
    side = np.array(sides)
    found = []
    for i in range(len(ids)):
        own = codes[starts[i]:starts[i] + sizes[i]]
        member[own] = 1
        shared = np.add.reduceat(member[codes], starts)
        member[own] = 0
        near = 100 * shared >= percent * (sizes[i] + sizes - shared)
        near[:i + 1] = False
        if not same_block:
            near = near & (side != side[i])
        for j in np.flatnonzero(near):
            a, b = top(i), top(j)
            if a != b:
                parent[b] = a
                found.append((ids[i], ids[j]))
    return found


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 85, bands: int = 48, width: int = 9) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself
    included; ``kept`` marks that document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = written(texts.mapInArrow(
        lambda batches: _described(batches, shingle, bands, width),
        "doc_id long, n_shingles long, mark binary, bands array<long>"), "sketches")

    usable = described.filter("mark is not null and doc_id is not null")
    copies = usable.groupBy("mark").agg(F.min("doc_id").alias("first_id"))
    firsts = copies.select(F.col("first_id").alias("doc_id")).distinct()
    keys = usable.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    lowest = keys.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    candidates = keys.join(lowest, "band").filter("doc_id > low").select(F.col("doc_id").alias("a"), F.col("low").alias("b"))
    families = written(connected_components(candidates).withColumnRenamed("component", "family"), "families")

    sized = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    members = families.join(sized, "family").select(F.col("node").alias("doc_id"), "family", "blocks")
    bits = docs.sparkSession.sparkContext.broadcast(member_bits(members))
    items = texts.mapInArrow(lambda batches: _sets(batches, shingle, bits), "doc_id long, items binary").join(members, "doc_id")
    # A row goes to every pair of blocks that has its own block on one side.
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = items.withColumn("side", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side", "doc_id", "items")

    def compared(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("items").to_pylist()]
        same = table.column("low")[0] == table.column("high")[0]
        links = linked(table.column("doc_id").to_pylist(), table.column("side").to_pylist(), sets, percent, same)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    links = dealt.groupBy("family", "low", "high").applyInArrow(compared, "a long, b long")
    joined = connected_components(links)
    result = (described.select("doc_id", "n_shingles", "mark")
              .join(copies, "mark", "left")
              .join(joined.withColumnRenamed("node", "first_id"), "first_id", "left"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
