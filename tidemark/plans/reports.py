"""Warehouse reports over the cleaned post table.

The post table holds one row per captured post with nested user and repost
fields. Reports filter by keywords, rank reposted texts, list the newest
matching posts and compare repost with favourite engagement per language.
Every report first removes redelivered copies (rows equal in ``id``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import contains_any
from tidemark.functions.timeparse import wall_clock_time
from tidemark.sources.csv import read_posts_csv, write_csv

# Keywords the reports track.
TRACKED_TERMS = ["kubernetes", "bigquery", "redis"]
REPOST_TERM = "android"


def distinct_posts(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(["id"])


def keyword_filter(messages: DataFrame, terms: Sequence[str] = TRACKED_TERMS) -> DataFrame:
    """Posts whose lowercased text contains any lowercased term: id, text."""
    # Copies of a post are identical, so the filter can run at the scan and only matches are shuffled.
    return distinct_posts(messages.select("id", "text").where(contains_any(F.col("text"), terms)))


def top_reposted(messages: DataFrame, term: str = REPOST_TERM, k: int = 1000) -> DataFrame:
    """Per exact text and original author, the highest repost count among posts mentioning ``term``; top ``k``."""
    posts = distinct_posts(messages.select("id", "text", "retweeted_status").where(contains_any(F.col("text"), [term])))
    grouped = (posts.groupBy(F.col("text"), F.col("retweeted_status.user.screen_name").alias("screen_name"))
               .agg(F.max("retweeted_status.retweet_count").alias("max_retweets")))
    ranked = grouped.orderBy(F.col("max_retweets").desc_nulls_last(), F.col("text").asc_nulls_first(),
                             F.col("screen_name").asc_nulls_first()).limit(k)
    return ranked.select("text", F.col("max_retweets").cast("bigint"), "screen_name")


def latest_matching(messages: DataFrame, terms: Sequence[str] = TRACKED_TERMS, k: int = 1000) -> DataFrame:
    """The ``k`` newest posts mentioning any term, with repost count and author."""
    posts = messages.select("id", "created_at", "text", "retweeted_status", "user").where(contains_any(F.col("text"), terms))
    matched = distinct_posts(posts).withColumn(
        "__ts", wall_clock_time(F.col("created_at")))
    top = matched.orderBy(F.col("__ts").desc_nulls_last(), F.col("id").desc()).limit(k)
    return top.select("created_at", "text", "id",
                      F.col("retweeted_status.retweet_count").alias("retweet_count"),
                      F.col("user.screen_name").alias("screen_name"))


def safe_corr(x: str, y: str) -> F.Column:
    """Pearson correlation over rows where both are non-null; NULL with fewer than two or zero variance."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def _corr_or_null(c: F.Column) -> F.Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def engagement_corr(messages: DataFrame, min_rows: int = 2_000_000) -> DataFrame:
    """Per language with more than ``min_rows`` posts: correlation of repost and favourite counts."""
    posts = distinct_posts(messages.select("id", "lang", "retweeted_status")).select(
        "lang", F.col("retweeted_status.retweet_count").alias("rt"),
        F.col("retweeted_status.favorite_count").alias("fv"))
    agg = posts.groupBy("lang").agg(_corr_or_null(safe_corr("rt", "fv")).alias("corr"),
                                    F.count(F.lit(1)).alias("c"))
    return agg.where(F.col("c") > min_rows).select("lang", "corr", "c")


def engagement_ratio(messages: DataFrame, min_rows: int = 1_000_000) -> DataFrame:
    """Per language, over posts with both counts above one: correlation, both means and their ratio."""
    posts = distinct_posts(messages.select("id", "lang", "retweeted_status")).select(
        "lang", F.col("retweeted_status.retweet_count").alias("rt"),
        F.col("retweeted_status.favorite_count").alias("fv")).where((F.col("rt") > 1) & (F.col("fv") > 1))
    agg = posts.groupBy("lang").agg(
        _corr_or_null(safe_corr("rt", "fv")).alias("corr"), F.count(F.lit(1)).alias("c"),
        F.avg("rt").alias("avg_rt"), F.avg("fv").alias("avg_fv"))
    return (agg.where(F.col("c") > min_rows)
            .withColumn("ratio_rt_fv", F.try_divide(F.col("avg_rt"), F.col("avg_fv")))
            .select("lang", "corr", "c", "avg_rt", "avg_fv", "ratio_rt_fv"))


EXPORT_COLUMNS = ["created_at", "id_str", "text", "truncated", "verified", "followers_count", "favourites_count"]


def export_posts(messages: DataFrame, lang: str = "en", out: str | None = None) -> DataFrame:
    """Flatten one language's posts to the seven export columns; with ``out`` written as CSV and read back."""
    flat = (distinct_posts(messages.where(F.col("lang") == lang))
            .select("created_at", "id_str", "text", "truncated", F.col("user.verified").alias("verified"),
                    F.col("user.followers_count").alias("followers_count"),
                    F.col("user.favourites_count").alias("favourites_count")))
    if out:
        write_csv(flat, out)
        return read_posts_csv(messages.sparkSession, out)
    return flat


KEYWORD_FILTER_SQL = """
SELECT DISTINCT ON (id) id, text FROM tweet_messages
WHERE lower(text) LIKE '%kubernetes%' OR lower(text) LIKE '%bigquery%' OR lower(text) LIKE '%redis%'
"""

TOP_REPOSTED_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM tweet_messages)
SELECT text, max(retweeted_status.retweet_count)::BIGINT AS max_retweets, retweeted_status."user".screen_name AS screen_name
FROM p WHERE lower(text) LIKE '%android%'
GROUP BY text, retweeted_status."user".screen_name
ORDER BY max_retweets DESC NULLS LAST, text ASC NULLS FIRST, screen_name ASC NULLS FIRST
LIMIT 1000
"""

LATEST_MATCHING_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM tweet_messages)
SELECT created_at, text, id, retweeted_status.retweet_count AS retweet_count, "user".screen_name AS screen_name
FROM p WHERE lower(text) LIKE '%kubernetes%' OR lower(text) LIKE '%bigquery%' OR lower(text) LIKE '%redis%'
ORDER BY coalesce(try_strptime(substr(created_at, 1, 19), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(substr(created_at, 5, 15) || ' ' || substr(created_at, 27, 4), '%b %d %H:%M:%S %Y'))
         DESC NULLS LAST, id DESC
LIMIT 1000
"""

EXPORT_POSTS_SQL = """
SELECT DISTINCT ON (id) created_at, id_str, text, truncated, "user".verified AS verified,
  "user".followers_count AS followers_count, "user".favourites_count AS favourites_count
FROM tweet_messages WHERE lang = 'en'
"""
