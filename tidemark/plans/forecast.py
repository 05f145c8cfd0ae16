"""One price forecast from three raw feeds: minute bars, posts and news articles.

Each feed has its own linear model of the next bar's price; the combined forecast is
their weighted mean. The weights must come from bars that the models have not seen, so
train bars are cut into blocks in time order, and each block is predicted by models
fitted on the blocks before it. All these models come from the same sums of products,
added up once per block (:func:`tidemark.operators.ridge.fit_forward`).

Whatever is learned (weights, strengths, document frequencies) comes from train
bars alone, and a bar's inputs from nothing later than the bar.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import tfidf as X
from tidemark.operators.projection import project
from tidemark.operators.ridge import fit_forward, fit_shares, predicted
from tidemark.plans.bars import calendar_columns, with_split
from tidemark.plans.features import ARTICLE_ORDERS, POST_ORDERS
from tidemark.plans.scores import MODEL_COLUMNS, bar_feature_names, fold_of
from tidemark.sources.tables import stored, write_table

BLOCKS = 5
TEXT_WIDTH = 200
STRENGTHS = (0.0, 0.001, 0.01, 0.1, 1.0, 10.0, 1e9)
WARMUP = 20


def forecast_bars(posts: DataFrame, articles: DataFrame) -> DataFrame:
    """``date_col, label, day, row_index, is_train, block``: bars with both posts and an article; test bars are the last block."""
    both = posts.select("date_col", F.col("stock_price_col").alias("label"), F.to_date("date_col").alias("day"), F.lit(0).alias("series")).join(
        articles.where(F.col("article_id").isNotNull()).select("date_col"), "date_col", "left_semi")
    split = with_split(both, ["series"], "date_col", "day")
    train = split.where("is_train").groupBy("series").agg(F.count("*").alias("n_train"))
    block = F.when(F.col("is_train"), fold_of(F.col("row_index"), F.col("n_train"), BLOCKS)).otherwise(BLOCKS)
    return split.join(train, "series").withColumn("block", block.cast("int")).drop("series", "n_train")


def bar_inputs(clean: DataFrame) -> DataFrame:
    """``date_col, features`` from clean bars of one symbol."""
    timed = calendar_columns(clean)
    return timed.select("date_col", F.array(*[F.col(c).cast("double") for c in bar_feature_names(timed)]).alias("features"))


def text_inputs(docs: DataFrame, key: str, text: str, orders: tuple[int, int], covered: DataFrame, width: int) -> DataFrame:
    """``key, features``: projected TF-IDF vectors of texts.

    ``covered`` has, for each key that train bars use, how many do (``bars``); they alone shape document frequencies.
    """
    tf = stored(X.hashed_tf(X.doc_grams(docs, [key], text, *orders), [key]), "text-counts")
    counted = tf.join(covered, key)
    n_docs = covered.agg(F.coalesce(F.sum("bars"), F.lit(0)).cast("double").alias("n_docs"))
    weighted = X.tfidf_l2(tf.withColumn("bars", F.lit(1)), [key], n_docs, "bars", counted)
    return docs.select(key).join(project(weighted, [key], width), key, "left").select(
        key, F.coalesce("features", F.array_repeat(F.lit(0.0), width)).alias("features"))


def feed_inputs(bars: DataFrame, clean: DataFrame, posts: DataFrame, articles: DataFrame, width: int = TEXT_WIDTH) -> DataFrame:
    """``feed, date_col, day, block, label, features`` for every bar and feed."""
    train = bars.where("is_train").select("date_col")
    post_text = text_inputs(posts.join(bars.select("date_col"), "date_col", "left_semi"), "date_col", "text", POST_ORDERS, train.withColumn("bars", F.lit(1)), width)
    counts = posts.select("date_col", F.array(F.log1p(F.col("tweet_count").cast("double"))).alias("count"))
    own = articles.join(bars.select("date_col"), "date_col", "left_semi")
    covered = own.join(train, "date_col").groupBy("article_id").agg(F.count("*").alias("bars"))
    article_text = text_inputs(own.select("article_id", "ws_content").dropDuplicates(["article_id"]), "article_id", "ws_content", ARTICLE_ORDERS, covered, width)
    ages = own.select("date_col", "article_id", F.array(F.log1p("time_since_col")).alias("age"))
    feeds = {
        "bars": bar_inputs(clean),
        "posts": post_text.join(counts, "date_col").select("date_col", F.concat("features", "count").alias("features")),
        "articles": ages.join(article_text, "article_id").select("date_col", F.concat("features", "age").alias("features")),
    }
    return reduce(DataFrame.unionByName, [bars.join(inputs, "date_col").select(F.lit(feed).alias("feed"), "date_col", "day", "block", "label", "features")
                                          for feed, inputs in feeds.items()])


def stacked_forecast(clean: DataFrame, posts: DataFrame, articles: DataFrame, out: str, width: int = TEXT_WIDTH) -> DataFrame:
    """Per test bar the three feeds' forecasts, the combined one and the true next price.

    ``clean`` are one symbol's clean bars, ``posts`` its posts and ``articles`` its articles per bar. Models go to
    ``out/feed_models`` and ``out/combiner``, forecasts to ``out/forecasts``, test errors to ``out/test_loss``.
    """
    spark = clean.sparkSession
    bars = stored(forecast_bars(posts, articles), "forecast-bars")
    inputs = stored(feed_inputs(bars, clean, posts, articles, width), "feed-inputs")
    write_table(fit_forward(inputs.where(F.col("block") < BLOCKS), "feed", "day", "block", STRENGTHS), f"{out}/feed_models")
    scored = predicted(inputs, spark.read.parquet(f"{out}/feed_models"), ["feed", "block"])
    wide = scored.groupBy("date_col", "day", "block", "label").agg(
        *[F.max(F.when(F.col("feed") == feed, F.col("prediction"))).alias(c) for feed, c in MODEL_COLUMNS.items()])
    wide = stored(wide.withColumn("features", F.array(*MODEL_COLUMNS.values())).withColumn("feed", F.lit("combined")), "feed-forecasts")
    write_table(fit_shares(wide.where(F.col("block") < BLOCKS), "feed", "day"), f"{out}/combiner")
    tests = predicted(wide.where(F.col("block") == BLOCKS), spark.read.parquet(f"{out}/combiner"), ["feed"])
    write_table(tests.select("date_col", *MODEL_COLUMNS.values(), F.col("prediction").alias("forecast"), F.col("label").alias("stock_price_col")), f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    write_table(test_loss(forecasts, bars), f"{out}/test_loss")
    return forecasts


def test_loss(forecasts: DataFrame, bars: DataFrame, warmup: int = WARMUP) -> DataFrame:
    """One row: the mean squared error of each column and of the mean train price over the test bars after the first ``warmup``."""
    first = bars.where("not is_train").agg(F.min("row_index").alias("first"))
    mean = bars.where("is_train").agg(F.avg("label").alias("mean_price"))
    late = forecasts.join(bars.select("date_col", "row_index"), "date_col").join(F.broadcast(first), F.col("row_index") >= F.col("first") + warmup).join(
        F.broadcast(mean), F.lit(True))
    return late.agg(F.count("*").alias("n"), *[F.avg((F.col(c) - F.col("stock_price_col")) ** 2).alias(c) for c in (*MODEL_COLUMNS.values(), "forecast", "mean_price")])
