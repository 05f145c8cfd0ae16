"""Exported posts per minute and per trading bar.

Posts are cut to their wall-clock minute, binned into every minute from the
first to the last post (quiet minutes included), and each bin is matched
forward to the first bar of the tracked symbol at or after it, so night and
weekend posts land on the next opening bar. Binning happens before the
as-of join, so the join sees one row per minute rather than one per post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timeparse import minute_of, wall_clock_time
from tidemark.operators.asof import asof_join
from tidemark.sources.tables import stored

TRACKED_SYMBOL = "KQZN"


def post_minutes(posts: DataFrame) -> DataFrame:
    """One row per distinct id_str whose created_at parses: created_ts and post_minute, plus the post's text."""
    dedup = posts.dropDuplicates(["id_str"])
    ts = wall_clock_time(F.col("created_at"))
    return (dedup.select("id_str", "text", ts.alias("created_ts"))
            .where(F.col("created_ts").isNotNull())
            .withColumn("post_minute", minute_of(F.col("created_ts"))))


def post_minute(posts: DataFrame) -> DataFrame:
    return post_minutes(posts).select("id_str", "created_ts", "post_minute")


def _minute_range(lo_hi: DataFrame) -> DataFrame:
    """Every minute between ``lo`` and ``hi`` inclusive, generated day by day in parallel."""
    days = lo_hi.select(F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("day"), "lo", "hi")
    days = days.repartition("day")
    start = F.greatest(F.col("day").cast("timestamp_ntz"), F.col("lo"))
    end = F.least(F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 1439 MINUTES"), F.col("hi"))
    return days.select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MINUTE"))).alias("minute"))


def ordered_text(texts: str, *order: str) -> F.Column:
    """Texts of a group joined by one space in the given order (a NULL text counts as '')."""
    keys = ", ".join(order)
    return F.expr(f"listagg(coalesce({texts}, ''), ' ') WITHIN GROUP (ORDER BY {keys})")


def post_minute_bins(posts: DataFrame) -> DataFrame:
    """Every minute from the first to the last post: texts joined in time order and the post count."""
    p = post_minutes(posts).withColumn("__idn", F.col("id_str").try_cast("decimal(38,0)"))
    bins = p.groupBy(F.col("post_minute").alias("minute")).agg(
        ordered_text("text", "created_ts", "__idn", "id_str").alias("text"),
        F.count(F.lit(1)).alias("tweet_count"))
    span = p.agg(F.min("post_minute").alias("lo"), F.max("post_minute").alias("hi")).where(F.col("lo").isNotNull())
    minutes = _minute_range(span)
    return (minutes.join(bins, "minute", "left")
            .select("minute", F.coalesce("text", F.lit("")).alias("text"),
                    F.coalesce("tweet_count", F.lit(0)).cast("bigint").alias("tweet_count")))


def symbol_spine(spine: DataFrame, symbol: str) -> DataFrame:
    return spine.where(F.col("symbol") == symbol).select("date_col", "stock_price_col")


def asof_forward_bins(bins: DataFrame, spine: DataFrame, symbol: str = TRACKED_SYMBOL) -> DataFrame:
    """Each minute bin with the first bar of ``symbol`` at or after it (NULLs when none is that late)."""
    bars = symbol_spine(spine, symbol)
    return asof_join(bins, bars, "minute", "date_col", direction="forward")


def posts_by_bar(posts: DataFrame, spine: DataFrame, symbol: str = TRACKED_SYMBOL) -> DataFrame:
    """Post text and post count per bar of ``symbol``, bins matched forward; bins after the last bar are lost."""
    matched = asof_forward_bins(post_minute_bins(posts), spine, symbol).where(F.col("date_col").isNotNull())
    return matched.groupBy("date_col").agg(
        F.expr("listagg(text, ' ') WITHIN GROUP (ORDER BY minute)").alias("text"),
        F.sum("tweet_count").cast("bigint").alias("tweet_count"),
        F.min("stock_price_col").alias("stock_price_col"))


def texts_on_bars(posts: DataFrame, spine: DataFrame, symbol: str = TRACKED_SYMBOL) -> tuple[DataFrame, DataFrame]:
    """What :func:`posts_by_bar` has, with each post's text in a row of its own.

    Returns the bars (``date_col, tweet_count, stock_price_col``) and the texts (``date_col, minute, created_ts,
    id_number, id_str, text``), which follow one another in that order. A bar's text is never gathered in one row.
    Posts are made distinct and timed once, and minutes matched once: both are stored.
    """
    p = stored(post_minutes(posts).withColumn("id_number", F.col("id_str").try_cast("decimal(38,0)")), "timed-posts")
    span = p.agg(F.min("post_minute").alias("lo"), F.max("post_minute").alias("hi")).where(F.col("lo").isNotNull())
    minutes = stored(asof_forward_bins(_minute_range(span), spine, symbol).where(F.col("date_col").isNotNull()), "minutes")
    counts = p.groupBy(F.col("post_minute").alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    bars = minutes.join(counts, "minute", "left").groupBy("date_col").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tweet_count"), F.min("stock_price_col").alias("stock_price_col"))
    texts = p.withColumnRenamed("post_minute", "minute").join(minutes.select("minute", "date_col"), "minute")
    return bars, texts.select("date_col", "minute", "created_ts", "id_number", "id_str", "text")


# DuckDB reference: bins, then DuckDB's own ASOF JOIN to the tracked symbol's spine.
POST_MINUTE_BINS_SQL = """
WITH p AS (
  SELECT DISTINCT ON (id_str) id_str, coalesce(text, '') AS text,
    coalesce(try_strptime(substr(created_at, 1, 19), '%Y-%m-%d %H:%M:%S'),
             try_strptime(substr(created_at, 5, 15) || ' ' || substr(created_at, 27, 4), '%b %d %H:%M:%S %Y')) AS created_ts
  FROM post_exports
), q AS (
  SELECT *, date_trunc('minute', created_ts) AS post_minute FROM p WHERE created_ts IS NOT NULL
), bins AS (
  SELECT post_minute AS minute, string_agg(text, ' ' ORDER BY created_ts, id_str::HUGEINT, id_str) AS text,
         count(*) AS tweet_count
  FROM q GROUP BY post_minute
), minutes AS (
  SELECT unnest(generate_series(min(post_minute), max(post_minute), INTERVAL 1 MINUTE)) AS minute FROM q
)
SELECT m.minute, coalesce(b.text, '') AS text, coalesce(b.tweet_count, 0)::BIGINT AS tweet_count
FROM minutes m LEFT JOIN bins b USING (minute)
"""
