"""Runnable jobs: each takes a SparkSession and the folder holding the landed tables.

These are the entry points a scheduler calls. Each reads only the tables it
needs (column pruning reaches the Parquet scan), runs one plan from
:mod:`tidemark.plans` or :mod:`tidemark.streaming`, and returns the result
DataFrame lazily. Jobs that must also write (spines, feature sets, models,
stream sinks) write below a fresh folder inside ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import articles as A
from tidemark.plans import bars as B
from tidemark.operators import tfidf as X
from tidemark.plans import features as F_
from tidemark.plans import forecast as C
from tidemark.plans import models as M
from tidemark.plans import posts as P
from tidemark.plans import reports as R
from tidemark.plans import scores as S
from tidemark.session import scratch_path, shared_dir
from tidemark.sources.news import import_articles as import_news
from tidemark.sources.tables import read_table, stored, table_files, write_table
from tidemark.streaming import envelopes as E
from tidemark.streaming import ingest as IN
from tidemark.streaming import live_bars as LB
from tidemark.streaming import live_forecast as LF


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "minute_bars")


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write a job's table and return it as stored."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _spine(spark: SparkSession, folder: str) -> DataFrame:
    return B.price_spine(_bars(spark, folder))


# --- minute bars -----------------------------------------------------------

def read_bars_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    return B.read_bars_sentinels(_bars(spark, folder)).select(
        "symbol", "date", "minute", "average", "high", "volume", "market_average")


def bar_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return B.bar_timestamp(_bars(spark, folder))


def forward_fill_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.forward_fill_bars(_bars(spark, folder)).select(
        "symbol", "date_col", "average", "volume", "market_average")


def drop_incomplete_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.drop_incomplete_bars(_bars(spark, folder))


def next_bar_target(spark: SparkSession, folder: str) -> DataFrame:
    return B.next_bar_target(_bars(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return B.calendar_features(_bars(spark, folder))


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    return B.chronological_split(_bars(spark, folder))


def slice_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    return B.slice_test_rows(_bars(spark, folder))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return B.pack_sequences(_bars(spark, folder))


def price_spine(spark: SparkSession, folder: str) -> DataFrame:
    return B.price_spine(_bars(spark, folder), out=scratch_path(spark, "spine"))


def prepare_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.prepare_bars(_bars(spark, folder), out=scratch_path(spark, "prepared-bars"))


def collect_bar_history(spark: SparkSession, folder: str) -> DataFrame:
    hist = B.collect_bar_history(_bars(spark, folder), out=scratch_path(spark, "bar-history"))
    return hist.select("symbol", "date", "minute", "label", "average", "volume")


def sample_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return B.sample_bar_sequences(_bars(spark, folder))


# --- posts and articles ----------------------------------------------------

def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_exports")


def post_minute(spark: SparkSession, folder: str) -> DataFrame:
    return P.post_minute(_posts(spark, folder))


def post_minute_bins(spark: SparkSession, folder: str) -> DataFrame:
    return P.post_minute_bins(_posts(spark, folder))


def asof_forward_bins(spark: SparkSession, folder: str) -> DataFrame:
    return P.asof_forward_bins(P.post_minute_bins(_posts(spark, folder)), _spine(spark, folder))


def posts_by_bar(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(P.posts_by_bar(_posts(spark, folder), _spine(spark, folder)), scratch_path(spark, "posts-by-bar"))


def articles_by_bar(spark: SparkSession, folder: str) -> DataFrame:
    return A.articles_by_bar(read_table(spark, folder, "news_articles"), _spine(spark, folder))


def import_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The provider's news files as one table of stories."""
    return import_news(read_table(spark, folder, "news_files"), scratch_path(spark, "news"))


# --- warehouse reports -----------------------------------------------------

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweet_messages")


def keyword_filter(spark: SparkSession, folder: str) -> DataFrame:
    return R.keyword_filter(_messages(spark, folder))


def top_reposted(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_reposted(_messages(spark, folder))


def latest_matching(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_matching(_messages(spark, folder))


def engagement_corr(spark: SparkSession, folder: str) -> DataFrame:
    return R.engagement_corr(_messages(spark, folder))


def engagement_corr_small(spark: SparkSession, folder: str, min_rows: int = 0) -> DataFrame:
    """The engagement correlation for every language, however few its posts."""
    return R.engagement_corr(_messages(spark, folder), min_rows)


def engagement_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return R.engagement_ratio(_messages(spark, folder))


def export_posts(spark: SparkSession, folder: str) -> DataFrame:
    return R.export_posts(_messages(spark, folder), out=scratch_path(spark, "post-export"))


# --- text features -----------------------------------------------------------

def _bar_posts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The tracked symbol's bars, stored because text jobs read them several times, and their posts' texts."""
    tracked = _bars(spark, folder).where(F.col("symbol") == P.TRACKED_SYMBOL)
    bars, texts = P.texts_on_bars(_posts(spark, folder), B.price_spine(tracked))
    return stored(bars, "bars"), texts


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    return F_.clean_text(_posts(spark, folder))


def clean_text_keep_case(spark: SparkSession, folder: str) -> DataFrame:
    return F_.clean_text(_posts(spark, folder), keep_case=True)


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    return F_.tokenize_words(_posts(spark, folder))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return F_.remove_stop_words(_posts(spark, folder))


def word_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    return F_.word_ngrams(_posts(spark, folder))


def hashed_tf(spark: SparkSession, folder: str) -> DataFrame:
    return F_.hashed_tf(_bar_posts(spark, folder)[1])


def tfidf_l2(spark: SparkSession, folder: str) -> DataFrame:
    return F_.tfidf_l2(*_bar_posts(spark, folder))


def vocabulary_tf(spark: SparkSession, folder: str) -> DataFrame:
    return F_.vocabulary_tf(_bar_posts(spark, folder)[1])


def idf_min_doc_freq(spark: SparkSession, folder: str) -> DataFrame:
    return F_.idf_min_doc_freq(*_bar_posts(spark, folder))


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    return F_.minmax_scale(_bar_posts(spark, folder)[0])


def standard_scale_counts(spark: SparkSession, folder: str) -> DataFrame:
    return F_.standard_scale_counts(_bar_posts(spark, folder)[0])


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return F_.assemble_features(*_bar_posts(spark, folder), out=scratch_path(spark, "post-features"))


def post_features(spark: SparkSession, folder: str) -> DataFrame:
    return F_.post_features(*_bar_posts(spark, folder), out=scratch_path(spark, "post-features"))


def vocabulary_features(spark: SparkSession, folder: str) -> DataFrame:
    return F_.vocabulary_features(*_bar_posts(spark, folder))


def term_influence(spark: SparkSession, folder: str, symbol: str = P.TRACKED_SYMBOL) -> DataFrame:
    """Which words and phrases of posts go with the next price move of ``symbol``."""
    tracked = _bars(spark, folder).where(F.col("symbol") == symbol)
    clean = stored(B.clean_bars(tracked).select("symbol", "date_col", "average", "stock_price_col"), "bars")
    bars, texts = P.texts_on_bars(_posts(spark, folder), clean, symbol)
    return F_.term_influence(stored(bars, "bars"), texts, clean.select("date_col", "average"))


def article_features(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    return F_.article_features(articles_by_bar(spark, folder).checkpoint(), out=scratch_path(spark, "article-features"))


# --- outside scores and the stacking set --------------------------------------

def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_scores")


def attach_scores(spark: SparkSession, folder: str) -> DataFrame:
    return S.attach_scores(_scores(spark, folder), _spine(spark, folder))


def warmup_mse(spark: SparkSession, folder: str) -> DataFrame:
    return S.warmup_mse(S.attach_scores(_scores(spark, folder), _spine(spark, folder)))


def forecast_skill(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    clean = B.clean_bars(_bars(spark, folder)).select("symbol", "date_col", "average", "stock_price_col").checkpoint()
    return S.forecast_skill(S.attach_scores(_scores(spark, folder), B.price_spine_of(clean)), clean)


def stacking_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return S.stacking_dataset(_scores(spark, folder), _spine(spark, folder),
                              out=scratch_path(spark, "stacking-scalers"))


def contiguous_folds(spark: SparkSession, folder: str) -> DataFrame:
    return S.contiguous_folds(_scores(spark, folder), _spine(spark, folder))


def minmax_inverse(spark: SparkSession, folder: str) -> DataFrame:
    rows = S.stacking_rows(_scores(spark, folder), _spine(spark, folder))
    scalers = S.stack_scalers(rows)
    scaled = S.scale_by(rows, scalers)
    return S.minmax_inverse(scaled, scalers)


def forecast_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return S.forecast_comparison(_scores(spark, folder), _spine(spark, folder))


def bar_features(spark: SparkSession, folder: str) -> DataFrame:
    return S.bar_features(_bars(spark, folder), out=scratch_path(spark, "bar-scalers"))


# --- the delivered message stream ---------------------------------------------
# Stream readers take every file of the envelope table, as table readers do; a
# landing folder of envelope files uses the default "*.parquet".

ALL_FILES = "*"


def _envelope_files(folder: str) -> str:
    return table_files(folder, "stream_envelopes")


def _envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stream_envelopes")


def decode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return IN.decode_stream(spark, _envelope_files(folder), scratch_path(spark, "decoded"), glob=ALL_FILES)


def reject_malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "ingest")
    IN.run_ingest(spark, _envelope_files(folder), out, glob=ALL_FILES)
    return IN.ingest_tables(spark, out)["rejects"].select("message_id", "publish_time", "data", "reason")


def drop_control_messages(spark: SparkSession, folder: str) -> DataFrame:
    return E.drop_control_messages(_envelopes(spark, folder))


def normalize_created_at(spark: SparkSession, folder: str) -> DataFrame:
    return E.normalize_created_at(_envelopes(spark, folder))


def flatten_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return E.flatten_coordinates(_envelopes(spark, folder))


def drop_denied_fields(spark: SparkSession, folder: str) -> DataFrame:
    return E.drop_denied_fields(_envelopes(spark, folder))


def prune_empty_values(spark: SparkSession, folder: str) -> DataFrame:
    return E.prune_empty_values(_envelopes(spark, folder))


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    return E.clean_records(_envelopes(spark, folder))


def stream_track(spark: SparkSession, folder: str) -> DataFrame:
    return E.stream_track(_envelopes(spark, folder))


def stream_sample(spark: SparkSession, folder: str) -> DataFrame:
    return E.stream_sample(_envelopes(spark, folder))


def stream_publish(spark: SparkSession, folder: str) -> DataFrame:
    messages = read_table(spark, folder, "tweet_messages")
    return E.publish_envelopes(messages, scratch_path(spark, "published"))


def ingest_posts(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "ingest")
    IN.run_ingest(spark, _envelope_files(folder), out, glob=ALL_FILES)
    return IN.ingest_tables(spark, out)["posts"].drop("batch")


def stream_append_restart(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "ingest")
    IN.run_ingest(spark, _envelope_files(folder), out, glob=ALL_FILES)
    return IN.stored_posts(spark, out)


def stream_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "ingest")
    IN.run_ingest(spark, _envelope_files(folder), out, glob=ALL_FILES)
    return IN.stream_counts(spark, out)


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return IN.dedupe_stream(spark, _envelope_files(folder), scratch_path(spark, "deduped"), glob=ALL_FILES)


def posts_per_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    return IN.posts_per_minute(spark, _envelope_files(folder), scratch_path(spark, "posts-per-minute"), glob=ALL_FILES)


def live_posts_by_bar(spark: SparkSession, folder: str, symbol: str = P.TRACKED_SYMBOL) -> DataFrame:
    """Post text, post count and target price per bar of ``symbol``, kept up to date from the message stream."""
    shared_dir(spark)
    out = scratch_path(spark, "live-bars")
    LB.prepare_live_bars(P.symbol_spine(_spine(spark, folder), symbol), out)
    return LB.follow_posts(spark, _envelope_files(folder), out, glob=ALL_FILES)


# --- source models ------------------------------------------------------------------
# Each source model is fitted below a fresh folder of the shared folder, where
# its label scaler, the saved model, its test predictions and losses stay.

SOURCE_KEYS = {"bars": ["symbol"], "posts": ["series"], "articles": ["series"]}


def _source_rows(spark: SparkSession, folder: str, name: str, out: str) -> DataFrame:
    if name == "bars":
        wide, feats = S.bar_features_wide(_bars(spark, folder), out=f"{out}/bar_features")
        return M.bar_model_rows(wide, feats)
    if name == "posts":
        feature_rows = F_.assemble_features(*_bar_posts(spark, folder), out=f"{out}/post_features")
        return M.post_model_rows(feature_rows, X.N_FEATURES + 1)
    shared_dir(spark)
    feats = F_.article_features(articles_by_bar(spark, folder).checkpoint(), out=f"{out}/article_features")
    return M.article_model_rows(feats)


def _fit_source(spark: SparkSession, folder: str, name: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Fit one source model, write its test predictions and warm-up loss, and return the predictions and candidates.

    The model's input rows, with the features of every bar, are kept in ``out/<name>_rows``.
    """
    return _fit_rows(_stored(_source_rows(spark, folder, name, out), f"{out}/{name}_rows"), name, out)


def _fit_rows(rows: DataFrame, name: str, out: str) -> tuple[DataFrame, DataFrame]:
    keys, spark = SOURCE_KEYS[name], rows.sparkSession
    preds, candidates = M.fit_series(rows, keys, out, name)
    write_table(preds, f"{out}/{name}_test_predictions")
    preds = spark.read.parquet(f"{out}/{name}_test_predictions")
    loss = M.warmup_loss(preds, keys)
    write_table(loss, f"{out}/{name}_test_loss")
    M.log_test_loss(spark.read.parquet(f"{out}/{name}_test_loss"), f"fit_{name}_model")
    return preds, candidates


def _fit_sources(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Fit every source model below ``out/<name>`` and return each one's candidates.

    A text model is fitted in hundreds of short jobs that leave most cores idle, so it is fitted while the next
    source's features are made.
    """
    fits = {}
    with ThreadPoolExecutor(max_workers=len(SOURCE_KEYS)) as pool:
        for name in SOURCE_KEYS:
            rows = _stored(_source_rows(spark, folder, name, f"{out}/{name}"), f"{out}/{name}/{name}_rows")
            fits[name] = pool.submit(_fit_rows, rows, name, f"{out}/{name}")
            if name not in M.TEXT_SOURCES:
                fits[name].result()
    return {name: fit.result()[1] for name, fit in fits.items()}


def fit_bar_model(spark: SparkSession, folder: str) -> DataFrame:
    preds, _ = _fit_source(spark, folder, "bars", scratch_path(spark, "bar-model"))
    return preds.select("symbol", "date_col", "pred", "price")


def fit_with_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's boosted price model, round by round until loss on later bars no longer falls."""
    out = scratch_path(spark, "boosted-bars")
    wide, inputs = S.bar_features_wide(_bars(spark, folder), out=out)
    rounds = M.fit_in_rounds(_stored(wide, f"{out}/rows"), inputs, out)
    M.log_test_loss(spark.read.parquet(f"{out}/test_loss"), "fit_with_early_stopping")
    return rounds


def live_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The next price of every symbol from each bar after the train bars, the newest included, read as a stream."""
    shared_dir(spark)
    out = scratch_path(spark, "live-forecast")
    _fit_source(spark, folder, "bars", f"{out}/models")
    return LF.follow_bars(spark, table_files(folder, "minute_bars"), _bars(spark, folder).schema, f"{out}/models", out, glob=ALL_FILES)


def fit_post_model(spark: SparkSession, folder: str) -> DataFrame:
    preds, _ = _fit_source(spark, folder, "posts", scratch_path(spark, "post-model"))
    return preds.select("date_col", "pred", "price")


def fit_article_model(spark: SparkSession, folder: str) -> DataFrame:
    preds, _ = _fit_source(spark, folder, "articles", scratch_path(spark, "article-model"))
    return preds.select("date_col", "pred", "price")


def select_on_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate setting of the three source models with its validation loss and the chosen one."""
    candidates = _fit_sources(spark, folder, scratch_path(spark, "source-models"))
    bars, posts, articles = [candidates[name].select(F.lit(name).alias("model"), "*") for name in SOURCE_KEYS]
    return bars.unionByName(posts).unionByName(articles)


def score_sources(spark: SparkSession, folder: str, symbol: str = P.TRACKED_SYMBOL) -> DataFrame:
    """Fit and save the three source models, then score every bar of ``symbol`` that has features with the saved models."""
    out = scratch_path(spark, "source-models")
    _fit_sources(spark, folder, out)
    scored = []
    for name, keys in SOURCE_KEYS.items():
        rows = spark.read.parquet(f"{out}/{name}/{name}_rows")
        if "symbol" in rows.columns:
            rows = rows.where(F.col("symbol") == symbol)
        scored.append(M.score_saved(rows, keys, f"{out}/{name}", name).select(
            F.lit(name).alias("model"), "date_col", "pred"))
    result = scored[0].unionByName(scored[1]).unionByName(scored[2])
    write_table(result, f"{out}/predictions", partition_by=["model"])
    return spark.read.parquet(f"{out}/predictions").select("model", "date_col", "pred")


def stacked_forecast(spark: SparkSession, folder: str, symbol: str = P.TRACKED_SYMBOL) -> DataFrame:
    """From raw bars, posts and articles to one combined price forecast per test bar of ``symbol``."""
    out = scratch_path(spark, "stacked-forecast")
    clean = _stored(B.clean_bars(_bars(spark, folder)), f"{out}/clean_bars")
    spine = B.price_spine_of(clean)
    posts = _stored(P.posts_by_bar(_posts(spark, folder), spine, symbol), f"{out}/posts_by_bar")
    articles = _stored(A.articles_by_bar(read_table(spark, folder, "news_articles"), spine, symbol), f"{out}/articles_by_bar")
    forecasts = C.stacked_forecast(clean.where(F.col("symbol") == symbol), posts, articles, out)
    print("[stacked_forecast] test loss " + json.dumps(spark.read.parquet(f"{out}/test_loss").first().asDict()))
    return forecasts


# --- stacked models -------------------------------------------------------------------

def _stack(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    shared_dir(spark)
    stack = S.stacking_dataset(_scores(spark, folder), _spine(spark, folder)).checkpoint()
    return M.stack_grid_search(stack, kind, out=scratch_path(spark, f"stack-{kind}"))


def stack_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    return _stack(spark, folder, "decision_tree")


def stack_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _stack(spark, folder, "random_forest")


def stack_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    return _stack(spark, folder, "boosted_trees")


def stack_boosted_trees_timing(spark: SparkSession, folder: str, budget: float = 303.0) -> DataFrame:
    """The best boosted-tree setting per symbol, and whether the whole search took at most ``budget`` seconds a symbol."""
    shared_dir(spark)
    start = time.monotonic()
    stack = S.stacking_dataset(_scores(spark, folder), _spine(spark, folder)).checkpoint()
    enough = stack.where("is_train").groupBy("symbol").count().where("count >= 10").select("symbol")
    found = M.stack_grid_search(stack.join(enough, "symbol", "left_semi"), "boosted_trees")
    points = found.groupBy("symbol").agg(F.count("*").alias("points"))
    best = found.where("chosen").drop("chosen").join(points, "symbol").checkpoint()
    seconds, symbols = time.monotonic() - start, best.count()
    return best.select("symbol", "points", *M.BOOSTED_TREES_GRID, "mean_r2", F.lit(seconds).alias("seconds"),
                       F.lit(seconds <= budget * symbols).alias("within_budget"))


def stack_robust_linear(spark: SparkSession, folder: str) -> DataFrame:
    return _stack(spark, folder, "robust_linear")


# What reports call each saved stacked model.
STACK_NAMES = {"decision_tree": "tree", "random_forest": "forest", "boosted_trees": "boosted", "robust_linear": "linear"}


def score_saved_stacks(spark: SparkSession, folder: str, least_rows: int = 10) -> DataFrame:
    """Search and save the stacked models, then forecast every bar of the stacking set with the saved ones, in price units.

    Symbols with fewer than ``least_rows`` train rows are left out. Each model's mean squared error on the
    test bars is logged per symbol.
    """
    out = scratch_path(spark, "saved-stacks")
    stack = _stored(S.stacking_dataset(_scores(spark, folder), _spine(spark, folder), out=out), f"{out}/stack")
    enough = stack.where("is_train").groupBy("symbol").count().where(F.col("count") >= least_rows).select("symbol")
    stack = stack.join(enough, "symbol", "left_semi")
    for kind in STACK_NAMES:
        M.stack_grid_search(stack, kind, out=f"{out}/models")
    scaler = spark.read.parquet(f"{out}/scalers").select("symbol", F.col("stock_price_col_min").alias("low"), F.col("stock_price_col_max").alias("high"))

    def price(scaled: str) -> Column:
        return (F.col(scaled) * (F.col("high") - F.col("low")) + F.col("low")).alias(scaled)

    scored = reduce(DataFrame.unionByName, [M.score_saved_stack(stack, kind, f"{out}/models").withColumn("model", F.lit(name)) for kind, name in STACK_NAMES.items()])
    result = _stored(scored.join(scaler, "symbol").select("model", "symbol", "date_col", "is_train", price("forecast"), price("stock_price_col")), f"{out}/forecasts")
    error = F.avg((F.col("forecast") - F.col("stock_price_col")) ** 2).alias("test_mse")
    for r in result.where("not is_train").groupBy("model", "symbol").agg(error).toLocalIterator():
        print("[score_saved_stacks] " + json.dumps(r.asDict()))
    return result
