"""The table of posts per trading bar, kept up to date from the message stream.

A post belongs to the first bar at or after its minute, however late it arrives. Each
batch stores its posts, finds the bars that they change, and writes new rows for those
bars alone, marked with the batch. A bar's newest row counts, so readers always see the
same table as after one run over all messages.

Minutes without posts count too: every minute from the first to the last post is a bin,
and a bar joins the texts of its bins. So a batch that moves the first or last post also
changes the bars in between.

Everything a batch writes goes to folders of its own and is worked out from itself and
earlier batches, so a batch that is repeated after a stop writes the same again.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeparse import minute_of, wall_clock_time
from tidemark.operators.asof import asof_join
from tidemark.operators.ordered import carry_last
from tidemark.plans.posts import ordered_text
from tidemark.sources.tables import write_table
from tidemark.streaming.envelopes import REJECT_KINDS, classify, field
from tidemark.streaming.ingest import read_envelope_stream

POSTS = "message_id string, id long, created timestamp_ntz, minute timestamp_ntz, text string, date_col timestamp_ntz, batch long, day date"
SPANS = "first timestamp_ntz, last timestamp_ntz, batch long"
BARS = "date_col timestamp_ntz, text string, tweet_count long, stock_price_col double, batch long"
MINUTE = timedelta(minutes=1)


def bar_spans(spine: DataFrame) -> DataFrame:
    """``date_col, stock_price_col, before``: one symbol's bars with the bar before each."""
    own = spine.select("date_col", "stock_price_col", F.col("date_col").alias("before"), F.lit(0).alias("series"), F.to_date("date_col").alias("day"))
    return carry_last(own, ["before"], ["series"], ["date_col"], "day", include_current=False).drop("series", "day")


def stored_rows(spark: SparkSession, out: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{out}/{table}")


def bars_with_bins(bars: DataFrame, span: DataFrame) -> DataFrame:
    """``bars`` that hold a minute of ``span``'s one row ``(first, last)``, with their own ``low`` and ``high`` minute in it."""
    low = F.greatest("first", F.coalesce(F.col("before") + F.lit(MINUTE), "first"))
    return bars.join(F.broadcast(span.where("first is not null")), F.lit(True)).withColumn("low", low).withColumn("high", F.least("last", "date_col")).where("low <= high").drop("first", "last")


def update_bars(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store one batch of first deliveries and write the bars that it changes; safe to run again for the same batch."""
    spark = batch.sparkSession
    bars = spark.read.parquet(f"{out}/spine")
    fresh = classify(batch).persist()
    try:
        write_table(fresh.where(F.col("kind").isin(*REJECT_KINDS)).select("message_id", "publish_time", "data", F.col("kind").alias("reason")),
                    f"{out}/rejects/batch={batch_id}")
        posts = fresh.where((F.col("kind") == "post") & (field("lang", "string") == "en")).select(
            "message_id", field("id", "long").alias("id"), wall_clock_time(field("created_at", "string")).alias("created"),
            F.coalesce(field("text", "string"), F.lit("")).alias("text")).where("created is not null").withColumn("minute", minute_of(F.col("created")))
        matched = asof_join(posts, bars, "minute", "date_col", direction="forward", payload=["date_col"])
        write_table(matched.select("message_id", "id", "created", "minute", "text", "date_col", F.to_date("date_col").alias("day")),
                    f"{out}/posts/batch={batch_id}", partition_by=["day"])
    finally:
        fresh.unpersist()
    known = stored_rows(spark, out, "posts", POSTS).where(F.col("batch") <= batch_id)
    new = known.where(F.col("batch") == batch_id)
    write_table(new.agg(F.min("minute").alias("first"), F.max("minute").alias("last")), f"{out}/spans/batch={batch_id}")
    spans = stored_rows(spark, out, "spans", SPANS)
    span, earlier = (spans.where(when).agg(F.min("first").alias("first"), F.max("last").alias("last"))
                     for when in (F.col("batch") <= batch_id, F.col("batch") < batch_id))
    # A bar changes when it gets a post, or minutes that were outside the span before.
    now = bars_with_bins(bars, span)
    same = bars_with_bins(bars, earlier).select("date_col", "low", "high").join(new.select("date_col").distinct(), "date_col", "left_anti")
    changed = now.join(same, ["date_col", "low", "high"], "left_anti").select("date_col", "stock_price_col", "low", "high").checkpoint()
    days = changed.select(F.to_date("date_col").alias("day")).distinct()
    texts = known.join(F.broadcast(days), "day").join(changed.select("date_col"), "date_col").groupBy("date_col", "minute").agg(
        ordered_text("text", "created", "id", "message_id").alias("text"), F.count("*").alias("posts"))
    minutes = changed.select("date_col", "stock_price_col", F.explode(F.sequence("low", "high", F.lit(MINUTE))).alias("minute"))
    rows = minutes.join(texts, ["date_col", "minute"], "left").groupBy("date_col").agg(
        ordered_text("text", "minute").alias("text"), F.coalesce(F.sum("posts"), F.lit(0)).cast("long").alias("tweet_count"),
        F.first("stock_price_col").alias("stock_price_col"))
    write_table(rows, f"{out}/bars/batch={batch_id}")


def prepare_live_bars(spine: DataFrame, out: str) -> None:
    """Store one symbol's bars (``date_col, stock_price_col``) for :func:`follow_posts`."""
    write_table(bar_spans(spine), f"{out}/spine")


def follow_posts(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None, glob: str = "*.parquet") -> DataFrame:
    """Take in every envelope file now under ``source`` and return the table per bar; call it again to resume."""
    stream = read_envelope_stream(spark, source, max_files_per_trigger, glob).dropDuplicates(["message_id"])
    query = (stream.writeStream.queryName("live_posts_by_bar").foreachBatch(lambda df, batch: update_bars(df, batch, out))
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_bars(spark, out)


def current_bars(spark: SparkSession, out: str) -> DataFrame:
    """The newest row of each bar."""
    newest = stored_rows(spark, out, "bars", BARS).groupBy("date_col").agg(F.max_by(F.struct("text", "tweet_count", "stock_price_col"), "batch").alias("row"))
    return newest.select("date_col", "row.*")
