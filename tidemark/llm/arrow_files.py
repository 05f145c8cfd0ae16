"""Token sequences in Arrow files that allow random access without copying.

Documents are ordered by ``doc_id`` over all files. Each file holds record
batches of equal-length sequences: a fixed-size list of token ids and one of
mask bits that are set for real tokens. Sequence ``k`` lies at a known place,
so a reader maps the file and takes it without parsing or copying. A second
file lists the documents: id, first token in the file, token count. The
manifest, one row for each pair of files, lists only what finished tasks
wrote; files of lost attempts are never read.

Defined results: a null text counts as an empty one; rows without ``doc_id``
come first; repeated rows are stored once each; extra columns are ignored; an
empty table gives an empty manifest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import written
from tidemark.llm.tokens import encoded, shared_vocabulary
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table

END_ID = 2
BATCH_SEQUENCES = 64
MANIFEST = "sequences_path string, documents_path string, first_doc long, file_id string, tokens long, documents long, sequences long"


def _sequence_schema(length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length))])


DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("first_token", pa.int64()), ("n_tokens", pa.int64())])


def _write(batches: Iterator[pa.RecordBatch], folder: str, vocabulary, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write one partition's pair of files and return its manifest row."""
    files, root = pa.fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    name, schema = uuid.uuid4().hex, _sequence_schema(length)
    names = [f"sequences-{name}.arrow", f"documents-{name}.arrow"]
    rest, total, documents, sequences, first = np.zeros(0, np.uint16), 0, 0, 0, None
    with (files.open_output_stream(f"{root}/{names[0]}") as a, pa.ipc.new_file(a, schema) as tokens,
          files.open_output_stream(f"{root}/{names[1]}") as b, pa.ipc.new_file(b, DOCUMENT_SCHEMA) as index):

        def store(ids: np.ndarray, real: int) -> None:
            mask = np.arange(len(ids)) < real
            tokens.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask), length)], schema=schema))

        for doc_ids, ids, bounds in encoded(batches, vocabulary.value, end_id):
            index.write_batch(pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(total + bounds[:-1]), pa.array(np.diff(bounds))], schema=DOCUMENT_SCHEMA))
            first = doc_ids[0].as_py() if not documents else first
            documents, total = documents + len(doc_ids), total + int(bounds[-1])
            rest = np.concatenate((rest, ids))
            while len(rest) >= BATCH_SEQUENCES * length:
                store(rest[:BATCH_SEQUENCES * length], BATCH_SEQUENCES * length)
                rest, sequences = rest[BATCH_SEQUENCES * length:], sequences + BATCH_SEQUENCES
        if len(rest):
            last = -(-len(rest) // length)
            store(np.concatenate((rest, np.zeros(last * length - len(rest), np.uint16))), len(rest))
            sequences += last
    if documents:
        yield pa.RecordBatch.from_pydict({
            "sequences_path": [f"{folder}/{names[0]}"], "documents_path": [f"{folder}/{names[1]}"], "first_doc": pa.array([first], pa.int64()),
            "file_id": [name], "tokens": [total], "documents": [documents], "sequences": [sequences]})


def write_sequences(docs: DataFrame, folder: str, length: int = 4096, end_id: int = END_ID,
                    vocabulary_path: str | None = None) -> DataFrame:
    """Write ``docs(doc_id, text)`` below ``folder``, which all executors must reach, and return the manifest."""
    vocabulary = shared_vocabulary(docs.sparkSession, vocabulary_path)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    return written(ordered.mapInArrow(lambda batches: _write(batches, folder, vocabulary, length, end_id), MANIFEST), "manifest")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            files, path = pa.fs.FileSystem.from_uri(row["sequences_path"])
            index_path = pa.fs.FileSystem.from_uri(row["documents_path"])[1]
            with files.open_input_file(path) as a, files.open_input_file(index_path) as b:
                tokens, index = pa.ipc.open_file(a), pa.ipc.open_file(b)
                at, held, begin = 0, np.zeros(0, np.uint16), 0  # held: the tokens read so far from `begin` on
                for k in range(index.num_record_batches):
                    docs = index.get_batch(k)
                    first, size = docs.column(1).to_numpy(), docs.column(2).to_numpy()
                    parts = [held[first[0] - begin:]]
                    have = len(parts[0])
                    while have < first[-1] + size[-1] - first[0]:
                        parts.append(tokens.get_batch(at).column(0).flatten().to_numpy())
                        have, at = have + len(parts[-1]), at + 1
                    held, begin = np.concatenate(parts), first[0]
                    yield pa.RecordBatch.from_arrays([
                        docs.column(0), pa.array(row["base"] + first), pa.array(size),
                        pa.array([held[x - begin:x - begin + n].astype("<u4").tobytes() for x, n in zip(first, size)], pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])


def read_documents(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files; ``start`` counts the tokens of all documents before it."""
    order = Window.orderBy(F.col("first_doc").asc_nulls_first(), "file_id").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file: the window holds the file list, not the corpus.
    placed = manifest.withColumn("base", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
    # The file list is tiny, so without a fixed count Spark would merge it into one task that reads all files.
    files = placed.select("sequences_path", "documents_path", "base").repartition(max(1, manifest.count()))
    return files.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")


def query(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents, read the files back, and give each document's place and checksum."""
    manifest = write_sequences(read_table(spark, folder, "documents"), scratch_path(spark, "sequences"))
    return read_documents(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
