"""Streaming jobs read a landed table alike whether it is one file or a folder of files."""

import pytest

from tidemark import jobs
from tidemark.session import scratch_path

STREAMED = [
    "decode_envelopes",
    "ingest_posts",
    "dedupe_redeliveries",
    "posts_per_minute_stream",
    "live_posts_by_bar",
    "reject_malformed_messages",
    "live_forecast",
    "stream_append_restart",
    "stream_counts",
]


@pytest.fixture(scope="module")
def folders_dir(spark, small_dir):
    folder = scratch_path(spark, "tables")
    for table in ("stream_envelopes", "minute_bars"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", STREAMED)
def test_folder_of_files_is_read_whole(spark, small_dir, folders_dir, name):
    once, parted = (getattr(jobs, name)(spark, d) for d in (small_dir, folders_dir))
    first = once.columns[0]
    values = sorted(r[0] for r in once.select(first).collect())
    assert values and values == sorted(r[0] for r in parted.select(first).collect())
