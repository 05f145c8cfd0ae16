"""Counts, filters and encoding of the message stream, on messages made up for these tests."""

import base64
import json

from pyspark.sql import functions as F

from tidemark.session import scratch_path
from tidemark.streaming import envelopes as E
from tidemark.streaming import ingest as IN


def encoded(message):
    text = message if isinstance(message, str) else json.dumps(message)
    return base64.urlsafe_b64encode(text.encode()).decode()


def post(i, text):
    return encoded({"id": i, "id_str": str(i), "text": text, "created_at": "Wed Dec 12 14:30:59 +0000 2018", "user": {"id": 7}})


def deliveries(spark):
    rows = [("a", post(1, "buy $KQZN now")), ("b", post(2, "nothing")), ("b", post(2, "nothing")), ("c", None), ("d", ""),
            ("e", encoded('{"id": 1} x')), ("f", encoded({"delete": {"id": 1}})), ("g", encoded({"limit": {"track": 3}})),
            ("h", encoded({"limit": {"track": 4}})), ("i", "no base64!")]
    return spark.createDataFrame(rows, "message_id string, data string").select("message_id", F.current_timestamp().alias("publish_time"), "data")


def test_counts_of_a_stream(spark):
    source, out = scratch_path(spark, "deliveries"), scratch_path(spark, "stored")
    deliveries(spark).repartition(3).write.parquet(source)
    IN.run_ingest(spark, source, out, max_files_per_trigger=1)
    assert IN.stream_counts(spark, out).first().asDict() == {
        "deliveries": 10, "distinct_messages": 9, "empty": 2, "rejected": 4, "deletes": 1, "limits": 2, "posts": 2}
    IN.run_ingest(spark, source, out)
    assert IN.stream_counts(spark, out).first().deliveries == 10


def test_tracked_and_sampled_posts(spark):
    assert [r.id for r in E.stream_track(deliveries(spark)).collect()] == [1]
    assert sorted(r.id for r in E.stream_sample(deliveries(spark), percent=100).collect()) == [1, 2]
    assert E.stream_sample(deliveries(spark), percent=0).count() == 0


def test_published_messages_decode_to_the_same_rows(spark):
    messages = spark.createDataFrame([(1, "a\nb é", None), (2, "~~~???", 5), (2, "~~~???", 5)], "id long, text string, n int")
    data = {r.id: r.data for r in E.publish_envelopes(messages, scratch_path(spark, "published")).collect()}
    assert {i: json.loads(base64.urlsafe_b64decode(d)) for i, d in data.items()} == {1: {"id": 1, "text": "a\nb é"}, 2: {"id": 2, "text": "~~~???", "n": 5}}
