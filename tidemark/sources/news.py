"""News stories from the provider's CSV files.

A file holds about ten stories in ISO-8859-1, so it is read as a whole, one row per file,
and cut into records where it lies. Its first record names the columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import stored, write_table

COLUMNS = ["article_id", "date", "headline", "ws_content"]
# A field, in quotes (where two stand for one) or plain, and what ends it.
FIELD = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\n]*))(,|\n|\Z)')


def records(text: str) -> Iterator[list[str]]:
    """The fields of each record of a CSV text; a line feed at the very end begins no record."""
    record, at = [], 0
    while at < len(text) or record:
        found = FIELD.match(text, at)
        quoted, plain, end = found.groups()
        record.append(plain if quoted is None else quoted.replace('""', '"'))
        at = found.end()
        if end != ",":
            yield record
            record = []


def cut_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(*(batch.column(c).to_pylist() for c in ("file_name", "content"))):
            header, *rows = list(records((content or b"").decode("latin-1"))) or [[]]
            whole = [len(r) == len(header) for r in rows]
            named = [dict(zip(header, r)) if ok else {} for r, ok in zip(rows, whole)]
            strings = [pa.array([n.get(c) or None for n in named], pa.string()) for c in COLUMNS]
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(rows), pa.string()), pa.array(range(len(rows)), pa.int32()), *strings,
                                              pa.array(whole, pa.bool_()), pa.array(rows, pa.list_(pa.string()))],
                                             names=["file_name", "place", *COLUMNS, "whole", "fields"])


def import_articles(files: DataFrame, out: str) -> DataFrame:
    """``article_id, date, headline, ws_content``: the latest version of each story in ``files`` (``file_name, content``).

    A later file name counts, then a later record. Empty fields are null. Records with too many or too few fields, or
    whose ``article_id`` is no whole number, go to ``out/rejects`` with their file's name; stories go to ``out/articles``.
    """
    schema = ", ".join(["file_name string, place int", *[f"{c} string" for c in COLUMNS], "whole boolean, fields array<string>"])
    cut = files.select("file_name", "content").dropDuplicates(["file_name"]).mapInArrow(cut_files, schema)
    rows = stored(cut.withColumn("id", F.when(F.col("whole") & F.col("article_id").rlike(r"^[0-9]+$"), F.col("article_id").try_cast("long"))), "news-records")
    write_table(rows.where("id is null").select("file_name", "place", "fields"), f"{out}/rejects")
    latest = rows.where("id is not null").groupBy(F.col("id").alias("article_id")).agg(
        F.max_by(F.struct(*COLUMNS[1:]), F.struct("file_name", "place")).alias("story"))
    write_table(latest.select("article_id", "story.*"), f"{out}/articles")
    return files.sparkSession.read.parquet(f"{out}/articles")
