"""Bounded samples of labelled documents to learn from, and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import written


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id, label, place, text`` of at most ``per_class`` labelled documents of each class, none held out.

    The sample is the smallest hashes of the ids, so it stays the same from run
    to run; ``place`` counts from 1 in each class. Texts are whole and stored in
    the shared folder, to be measured where they are read.
    """
    known = (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).withColumn("order", F.xxhash64("doc_id")))
    parts = [known.filter(F.col("label") == c).orderBy("order", "doc_id").limit(per_class) for c in (0, 1)]
    place = F.row_number().over(Window.partitionBy("label").orderBy("order", "doc_id"))
    chosen = F.broadcast(parts[0].union(parts[1]).select("doc_id", "label", place.alias("place")))  # at most 2 * per_class ids
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return written(texts.join(chosen, "doc_id").select(F.col("doc_id").cast("long").alias("doc_id"), "label", "place", "text"), "labelled")


def class_counts(labels: DataFrame, label: str) -> dict[int, int]:
    """How many documents that aren't held out have each label."""
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return {c: n for c, n in known.groupBy(F.col(label).cast("int")).count().collect()}
