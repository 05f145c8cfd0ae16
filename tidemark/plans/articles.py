"""News articles aligned backward to trading bars.

Each bar of the tracked symbol takes the latest article at or before its
minute; of the articles between two bars only the latest survives, and it
repeats on every bar until the next one. The age of that article in minutes
becomes a model input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timeparse import minute_of, wall_clock_time
from tidemark.operators.asof import asof_join
from tidemark.plans.posts import TRACKED_SYMBOL


def article_times(articles: DataFrame) -> DataFrame:
    """One row per article_id with a parseable date: full wall-clock time and its minute."""
    dedup = articles.dropDuplicates(["article_id"])
    ts = wall_clock_time(F.col("date"), long_form=True)
    return (dedup.select("article_id", "ws_content", ts.alias("article_ts"))
            .where(F.col("article_ts").isNotNull())
            .withColumn("article_minute", minute_of(F.col("article_ts"))))


def articles_by_bar(articles: DataFrame, spine: DataFrame, symbol: str = TRACKED_SYMBOL) -> DataFrame:
    """Each bar of ``symbol`` with the latest article at or before it and that article's age in minutes."""
    bars = spine.where(F.col("symbol") == symbol).select("date_col", "stock_price_col")
    arts = article_times(articles)
    # Texts are joined to the chosen articles afterwards, so that none passes through the sorted windows.
    joined = asof_join(bars, arts.drop("ws_content"), "date_col", "article_minute", direction="backward",
                       right_tiebreak=["article_ts", "article_id"], payload=["article_id", "article_minute"])
    age = F.timestamp_diff("SECOND", F.col("article_minute"), F.col("date_col")) / F.lit(60.0)
    matched = joined.select("date_col", "stock_price_col", "article_id", age.cast("double").alias("time_since_col"))
    return matched.join(arts.select("article_id", "ws_content"), "article_id", "left").select(
        "date_col", "stock_price_col", "article_id", "ws_content", "time_since_col")
