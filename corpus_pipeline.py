"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the
last return the columns of ``docs``. ``run`` writes each stage's result to the
shared folder and reads it back as the next one's documents, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, near_duplicates, packing, quality_rules, surrogates
from tidemark.llm.graph import written
from tidemark.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    rejected = written(quality_rules.judge(docs).filter("not kept").select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = written(near_duplicates.near_duplicates(docs).filter("not kept").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    found = decontamination.contaminated(docs, read_table(spark, folder, "benchmark"))
    return docs.join(written(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    return surrogates.pseudonymise(docs, b"tidemark").select(*docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of token sequences."""
    return packing.digest(packing.pack(docs))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_first_copies),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", replace_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
