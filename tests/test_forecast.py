"""The combined forecast on feeds made up for the test, with a signal in one feed at a time."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidemark.plans import forecast as C
from tidemark.session import scratch_path

TIMES = [dt.datetime(2018, 12, 3 + i // 40, 10, i % 40) for i in range(400)]


def feeds(spark, late_text="", late_change=0.0, late=400):
    """Clean bars, posts and articles; the next price follows a word of the posts. Rows from ``late`` on can be changed."""
    draw, bars, posts, articles = random.Random(8), [], [], []
    for i, t in enumerate(TIMES):
        up = draw.random() < 0.5
        price, words = 50 + 6 * up + draw.random(), draw.sample(["market", "coffee", "weather", "train", "music", "garden"], 3)
        extra, change = (late_text, late_change) if i >= late else ("", 0.0)
        bars.append(("KQZN", t, 50 + draw.random() + change))
        posts.append((t, " ".join(["rally" if up else "quiet", *words, extra]), 3 + i % 5, price + change))
        articles.append((t, price + change, i // 10 if i > 2 else None, f"story {words[0]} number {extra}" if i > 2 else None, float(i % 10)))
    stamp = F.col("date_col").cast("timestamp_ntz")
    return [spark.createDataFrame(rows, schema).withColumn("date_col", stamp) for rows, schema in (
        (bars, "symbol string, date_col timestamp, average double"), (posts, "date_col timestamp, text string, tweet_count long, stock_price_col double"),
        (articles, "date_col timestamp, stock_price_col double, article_id long, ws_content string, time_since_col double"))]


@pytest.fixture(scope="module")
def run(spark):
    out = scratch_path(spark, "forecast")
    return C.stacked_forecast(*feeds(spark), out).toPandas().set_index("date_col").sort_index(), spark.read.parquet(f"{out}/test_loss").first()


def test_a_signal_in_the_posts_reaches_the_forecast(run):
    forecasts, loss = run
    assert list(forecasts.index) == TIMES[3 + 317:] and loss.n == 60
    assert loss.twitter_pred < loss.mean_price / 4 and loss.forecast < loss.mean_price / 4
    assert loss.iex_pred > loss.mean_price / 2


def test_later_rows_leave_earlier_forecasts_alone(spark, run):
    changed = C.stacked_forecast(*feeds(spark, "panic sell unseen", 900.0, 360), scratch_path(spark, "forecast")).toPandas().set_index("date_col").sort_index()
    before = [t for t in run[0].index if t < TIMES[360]]
    columns = ["iex_pred", "twitter_pred", "wallstreet_pred", "forecast"]
    assert len(before) == 40 and np.allclose(changed.loc[before, columns], run[0].loc[before, columns], atol=1e-8)
    assert not np.allclose(changed.loc[TIMES[370:], "iex_pred"], run[0].loc[TIMES[370:], "iex_pred"])
