"""Structured Streaming jobs over delivered envelopes.

The ingest job reads envelope files as a stream, keeps the first delivery of
each message_id, classifies it, and writes posts, rejects and control notices
to their own tables, each partitioned by batch id. A batch writes only its own
partition and overwrites it, so a batch that is re-run after a failure or a
restart produces the same files again: with the checkpoint this gives
exactly-once tables. The ids seen so far are keyed streaming state, so a
batch costs as much as its own deliveries and reads no stored table; for a
long history, keep that state in Spark's RocksDB state store. A progress table
holds the delivery counts, and a listener reports them as batches finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from tidemark.functions.records import cleaned, message_shape
from tidemark.functions.text import contains_any
from tidemark.functions.timeparse import STREAM_RE, normalized_created_at
from tidemark.streaming.envelopes import ENVELOPE_SCHEMA, REJECT_KINDS, classify, decode_envelopes, field

TABLES = ("posts", "rejects", "controls", "progress")


def read_envelope_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                         glob: str = "*.parquet") -> DataFrame:
    """Envelope Parquet files in the folder ``source`` (names matching ``glob``) as a streaming DataFrame."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def read_envelopes(spark: SparkSession, source: str, glob: str = "*.parquet") -> DataFrame:
    """The same files read as a static table."""
    return spark.read.schema(ENVELOPE_SCHEMA).option("pathGlobFilter", glob).parquet(source)


class ProgressReporter(StreamingQueryListener):
    """Reports rows read and the running delivery total after every micro-batch."""

    def __init__(self, name: str):
        self.name = name
        self.total = 0

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        if p.name != self.name:
            return
        self.total += p.numInputRows
        print(f"[{p.name}] batch {p.batchId}: {p.numInputRows} deliveries, {self.total} so far")

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


def _write_batch(df: DataFrame, out: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out}/{table}/batch={batch_id}")


def ingest_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store one micro-batch of first deliveries; safe to run again for the same batch id."""
    fresh = classify(batch).persist()
    try:
        created = field("created_at", "string")
        schema = message_shape(fresh.where(F.col("kind") == "post"))
        posts = fresh.where(F.col("kind") == "post").select(
            "message_id", field("id", "bigint").alias("id"),
            F.when(created.isNotNull() & (created != ""), normalized_created_at(created)).otherwise(created)
             .alias("created_at"),
            field("text", "string").alias("text"), field("lang", "string").alias("lang"),
            "publish_time", cleaned(F.col("message"), schema).alias("record"))
        _write_batch(posts, out, "posts", batch_id)
        rejected = fresh.where(F.col("kind").isin(*REJECT_KINDS)).select(
            "message_id", "publish_time", "data", F.col("kind").alias("reason"))
        _write_batch(rejected, out, "rejects", batch_id)
        controls = fresh.where(F.col("kind").isin("delete", "limit")).select("message_id", "publish_time", "kind")
        _write_batch(controls, out, "controls", batch_id)
    finally:
        fresh.unpersist()


def run_ingest(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
               query_name: str = "ingest_posts", glob: str = "*.parquet") -> None:
    """Process every envelope file now under ``source`` into the tables under ``out``, then stop.

    The checkpoints live below ``out``; calling this again resumes from them,
    so files already processed are never read twice. A second query counts
    deliveries, repeats included; it reads no column of the files.
    """
    reporter = ProgressReporter(query_name)
    spark.streams.addListener(reporter)
    try:
        stream = read_envelope_stream(spark, source, max_files_per_trigger, glob)
        ingest = (stream.dropDuplicates(["message_id"]).writeStream.queryName(query_name)
                  .foreachBatch(lambda df, bid: ingest_batch(df, bid, out))
                  .option("checkpointLocation", f"{out}/_checkpoint")
                  .trigger(availableNow=True).start())
        ingest.awaitTermination()
        count = F.count(F.lit(1)).alias("deliveries")
        counts = (stream.select(F.lit(1).alias("delivery")).writeStream.queryName(f"{query_name}_counts")
                  .foreachBatch(lambda df, bid: _write_batch(df.agg(count), out, "progress", bid))
                  .option("checkpointLocation", f"{out}/_progress_checkpoint")
                  .trigger(availableNow=True).start())
        counts.awaitTermination()
    finally:
        spark.streams.removeListener(reporter)


def ingest_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The ingest job's tables (posts, rejects, controls, progress) as written so far."""
    return {t: spark.read.parquet(f"{out}/{t}") for t in TABLES}


def stored_posts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/posts").select("message_id", "id", "created_at", "text")


def stream_counts(spark: SparkSession, out: str) -> DataFrame:
    """One summary row over everything ingested into ``out``, from the stored tables alone.

    Each message_id is stored once, as a reject, a control notice or a post.
    """
    t = ingest_tables(spark, out)
    parts = [t["progress"].agg(F.sum("deliveries").alias("deliveries")),
             t["rejects"].agg(F.count(F.lit(1)).alias("rejected"), F.count_if(F.col("reason") == "empty").alias("empty")),
             t["controls"].agg(F.count_if(F.col("kind") == "delete").alias("deletes"), F.count_if(F.col("kind") == "limit").alias("limits")),
             t["posts"].agg(F.count(F.lit(1)).alias("posts"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    totals = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in rows.columns])
    messages = (F.col("rejected") + F.col("deletes") + F.col("limits") + F.col("posts")).alias("distinct_messages")
    return totals.select("deliveries", messages, "empty", "rejected", "deletes", "limits", "posts")


# --- simpler streaming jobs --------------------------------------------------

def _sink_and_read(spark: SparkSession, stream: DataFrame, out: str, mode: str = "append") -> DataFrame:
    query = (stream.writeStream.format("parquet").outputMode(mode)
             .option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/data")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/data")


def decode_stream(spark: SparkSession, source: str, out: str, glob: str = "*.parquet") -> DataFrame:
    """Decoded message text of every delivery, written by a streaming query and read back."""
    return _sink_and_read(spark, decode_envelopes(read_envelope_stream(spark, source, glob=glob)), out)


def dedupe_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
                  glob: str = "*.parquet") -> DataFrame:
    """One delivery per message_id, independent of batch boundaries (keyed streaming state)."""
    stream = read_envelope_stream(spark, source, max_files_per_trigger, glob).dropDuplicates(["message_id"])
    return _sink_and_read(spark, stream, out)


def created_instant(text) -> F.Column:
    """The post's created_at (stream form ``Wed Dec 12 14:30:59 +0000 2018``) as a UTC instant."""
    s = F.trim(text)
    return F.when(s.rlike(STREAM_RE), F.try_to_timestamp(F.substring(s, 5, 64), F.lit("MMM d HH:mm:ss xx yyyy")))


def _minute_posts(envelopes: DataFrame, phrase: str) -> DataFrame:
    c = classify(envelopes).where(F.col("kind") == "post")
    fields = c.select(field("id", "bigint").alias("id"), field("created_at", "string").alias("created_at"),
                      field("text", "string").alias("text"))
    return fields.select("id", created_instant(F.col("created_at")).alias("created"),
                         contains_any(F.col("text"), [phrase]).alias("tracked")).where(F.col("created").isNotNull())


def posts_per_minute(spark: SparkSession, source: str, out: str, phrase: str = "kqzn",
                     lateness: str = "10 minutes", max_files_per_trigger: int | None = None,
                     glob: str = "*.parquet") -> DataFrame:
    """Posts and tracked posts per minute of creation, each minute emitted once it can no longer change.

    Event time is the post's created_at with a watermark of ``lateness``;
    repeated deliveries of a post are dropped within the watermark. Minutes
    still open when the input is exhausted are computed from the same
    deduplicated posts and added, so the result covers every minute.
    """
    posts = _minute_posts(read_envelope_stream(spark, source, max_files_per_trigger, glob), phrase)
    counted = (posts.withWatermark("created", lateness).dropDuplicatesWithinWatermark(["id"])
               .groupBy(F.window("created", "1 minute").alias("w"))
               .agg(F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("tracked"), 1)).alias("tracked")))
    query = (counted.select(F.col("w.start").alias("minute"), "posts", "tracked")
             .writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/data")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    final = spark.read.parquet(f"{out}/data")
    closed = final.agg(F.max("minute").alias("__last")).withColumn("__k", F.lit(1))
    batch = _minute_posts(read_envelopes(spark, source, glob), phrase).dropDuplicates(["id"])
    open_minutes = (batch.groupBy(F.date_trunc("minute", "created").alias("minute"))
                    .agg(F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("tracked"), 1)).alias("tracked"))
                    .withColumn("__k", F.lit(1)).join(closed, "__k", "left")
                    .where(F.col("__last").isNull() | (F.col("minute") > F.col("__last"))).drop("__last", "__k"))
    return final.unionByName(open_minutes)
