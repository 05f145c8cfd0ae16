"""Reading the landed Parquet tables and writing stage outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan ``folder/name.parquet``; selecting ``columns`` early lets the scan prune the rest."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def table_files(folder: str, name: str) -> str:
    """The table ``folder/name.parquet`` as a path for stream readers, be it one file or a folder of files.

    File streams refuse the path of a single file, but take a pattern; this one matches the table alone.
    """
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a stage as Parquet, optionally partitioned (for example by trading day)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a fresh table in the shared folder; loops use it to keep their plans short."""
    path = scratch_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
