"""Text and count features per trading bar.

Posts per bar come from :func:`tidemark.plans.posts.texts_on_bars`: ``bars``
with their counts and prices, and ``texts``, one row per post. A bar's texts, one
after another, are one document, so n-grams may span neighbouring posts. Article text is hashed once per article and then shared by every bar
that article covers, with document frequencies weighted by that bar count.
Results are long-form sparse rows ``(date_col, index, value)``; the
assembled post feature set has width 75,001 (75,000 hashed buckets and the
scaled post count at index 75,000).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import text as T
from tidemark.operators import tfidf as X
from tidemark.sources.tables import write_table

POST_ORDERS = (1, 4)
ARTICLE_ORDERS = (2, 5)
VOCAB_ORDERS = (1, 5)
KEY = ["date_col"]


def _one_row(df: DataFrame, expr: F.Column, name: str) -> DataFrame:
    return df.agg(expr.alias(name))


# --- single posts ------------------------------------------------------------

def distinct_post_text(posts: DataFrame) -> DataFrame:
    return posts.select("id_str", "text").dropDuplicates(["id_str"])


def clean_text(posts: DataFrame, keep_case: bool = False) -> DataFrame:
    return distinct_post_text(posts).select("id_str", T.clean_text(F.col("text"), keep_case).alias("clean"))


def tokenize_words(posts: DataFrame) -> DataFrame:
    toks = clean_text(posts).select("id_str", T.tokens(F.col("clean")).alias("__t"))
    return toks.select("id_str", F.posexplode("__t").alias("position", "token"))


def remove_stop_words(posts: DataFrame, stop_words=None) -> DataFrame:
    stop = X.english_stop_words() if stop_words is None else stop_words
    toks = clean_text(posts).select("id_str", T.remove_stop_words(T.tokens(F.col("clean")), stop).alias("__t"))
    return toks.select("id_str", F.posexplode("__t").alias("position", "token"))


def word_ngrams(posts: DataFrame, lo: int = 1, hi: int = 4, stop_words=None) -> DataFrame:
    stop = X.english_stop_words() if stop_words is None else stop_words
    toks = clean_text(posts).select("id_str", T.remove_stop_words(T.tokens(F.col("clean")), stop).alias("__t"))
    grams = toks.select("id_str", F.explode(T.ngrams_by_order(F.col("__t"), lo, hi)).alias("__g"))
    return grams.select("id_str", F.col("__g.n").cast("int").alias("n"),
                        F.col("__g.position").cast("int").alias("position"), F.col("__g.gram").alias("gram"))


# --- per-bar post documents ------------------------------------------------------

def post_grams(texts: DataFrame, lo: int, hi: int) -> DataFrame:
    """``date_col, n, gram`` of every gram occurrence in the bars' texts."""
    return X.grams_across_rows(texts, KEY, "minute", ["created_ts", "id_number", "id_str"], "text", lo, hi)


def bar_count(bars: DataFrame) -> DataFrame:
    """One-row table ``n_docs``: the number of bar documents, bars without grams included."""
    return _one_row(bars, F.count(F.lit(1)).cast("double"), "n_docs")


def hashed_tf(texts: DataFrame, n_features: int = X.N_FEATURES) -> DataFrame:
    grams = post_grams(texts, *POST_ORDERS)
    return X.hashed_tf(grams, KEY, n_features).select("date_col", "bucket", "value")


def tfidf_l2(bars: DataFrame, texts: DataFrame, n_features: int = X.N_FEATURES) -> DataFrame:
    tf = hashed_tf(texts, n_features)
    return X.tfidf_l2(tf, KEY, bar_count(bars)).select("date_col", "bucket", "value")


def vocabulary_tf(texts: DataFrame, vocab_size: int = X.VOCAB_SIZE) -> DataFrame:
    lo, hi = VOCAB_ORDERS
    grams = post_grams(texts, lo, hi)
    return X.vocabulary_tf(grams, KEY, list(range(lo, hi + 1)), vocab_size).withColumn("n", F.col("n").cast("int"))


def idf_min_doc_freq(bars: DataFrame, texts: DataFrame, vocab_size: int = X.VOCAB_SIZE, min_doc_freq: int = 5) -> DataFrame:
    vtf = vocabulary_tf(texts, vocab_size)
    return X.idf_min_doc_freq(vtf, KEY, bar_count(bars), min_doc_freq).select("date_col", "n", "gram", "value")


def minmax_scale(bars: DataFrame, column: str = "tweet_count") -> DataFrame:
    """(x - min) / (max - min) over all bars; 0 everywhere when the column is constant."""
    stats = bars.agg(F.min(column).alias("__lo"), F.max(column).alias("__hi"))
    joined = bars.withColumn("__one", F.lit(1)).join(F.broadcast(stats.withColumn("__one", F.lit(1))), "__one")
    span = F.col("__hi") - F.col("__lo")
    scaled = F.when(span == 0, F.lit(0.0)).otherwise((F.col(column) - F.col("__lo")) / span)
    return joined.select("date_col", scaled.cast("double").alias("scaled"))


def standard_scale_counts(bars: DataFrame, column: str = "tweet_count") -> DataFrame:
    """x / sample standard deviation, without centring; 0 when the deviation is 0 or undefined."""
    stats = bars.agg(F.stddev_samp(F.col(column).cast("double")).alias("__s"))
    joined = bars.withColumn("__one", F.lit(1)).join(F.broadcast(stats.withColumn("__one", F.lit(1))), "__one")
    scaled = F.when(F.col("__s").isNull() | F.isnan("__s") | (F.col("__s") == 0), F.lit(0.0)).otherwise(
        F.col(column) / F.col("__s"))
    return joined.select("date_col", scaled.cast("double").alias("scaled"))


def assemble_features(bars: DataFrame, texts: DataFrame, n_features: int = X.N_FEATURES, out: str | None = None) -> DataFrame:
    """TF-IDF buckets plus the min-max scaled post count at index ``n_features``, with each bar's label.

    With ``out``, the feature set, the count scaler's statistics and the
    bucket document frequencies are written below it.
    """
    tfidf = tfidf_l2(bars, texts, n_features).select("date_col", F.col("bucket").alias("index"), "value")
    count = minmax_scale(bars).select("date_col", F.lit(n_features).alias("index"), F.col("scaled").alias("value"))
    labels = bars.select("date_col", F.col("stock_price_col").alias("label"))
    rows = tfidf.unionByName(count).join(labels, "date_col", "inner").select(
        "date_col", F.col("index").cast("int"), "value", "label")
    if out:
        spark = bars.sparkSession
        write_table(rows, f"{out}/features")
        write_table(bars.agg(F.min("tweet_count").alias("min"), F.max("tweet_count").alias("max")),
                    f"{out}/count_scaler")
        rows = spark.read.parquet(f"{out}/features")
        # No weight is zero, so a bucket has a row for every bar whose text falls into it.
        write_table(rows.where(F.col("index") < n_features).groupBy(F.col("index").alias("bucket")).agg(F.count(F.lit(1)).alias("df")),
                    f"{out}/doc_freq")
    return rows


def post_features(bars: DataFrame, texts: DataFrame, out: str | None = None) -> DataFrame:
    """The post feature set: per bar and index, value and label (the next bar's price)."""
    return assemble_features(bars, texts, out=out)


def vocabulary_features(bars: DataFrame, texts: DataFrame, vocab_size: int = X.VOCAB_SIZE) -> DataFrame:
    """Five IDF-weighted count blocks (orders 1 to 5) traceable to their grams, plus the scaled post count.

    Index of a gram: ``(n - 1) * vocab_size + rank``; the count sits at
    ``5 * vocab_size``. Every row keeps its gram so features trace back to terms.
    """
    lo, hi = VOCAB_ORDERS
    weights = idf_min_doc_freq_ranked(bars, texts, vocab_size)
    grams = weights.select("date_col", ((F.col("n") - lo) * vocab_size + F.col("rank")).cast("int").alias("index"),
                           "n", "gram", "value")
    count = standard_scale_counts(bars).select(
        "date_col", F.lit((hi - lo + 1) * vocab_size).cast("int").alias("index"),
        F.lit(None).cast("int").alias("n"), F.lit("__post_count__").alias("gram"), F.col("scaled").alias("value"))
    labels = bars.select("date_col", F.col("stock_price_col").alias("label"))
    return grams.unionByName(count).join(labels, "date_col", "inner")


def idf_min_doc_freq_ranked(bars: DataFrame, texts: DataFrame, vocab_size: int = X.VOCAB_SIZE) -> DataFrame:
    vtf = vocabulary_tf(texts, vocab_size)
    return X.idf_min_doc_freq(vtf, KEY, bar_count(bars))


def term_influence(bars: DataFrame, texts: DataFrame, prices: DataFrame, min_bars: int = 5, vocab_size: int = X.VOCAB_SIZE) -> DataFrame:
    """``n, gram, bars, corr``: how each vocabulary gram's count in a bar goes with the bar's next price move.

    ``prices`` has each bar's own price (``date_col, average``). The correlation runs over all bars, but sums are
    made from the bars that hold the gram alone: zero counts add nothing once moves are taken from their mean.
    """
    moves = bars.join(prices, "date_col").select("date_col", (F.col("stock_price_col") - F.col("average")).alias("move"))
    totals = moves.agg(F.count("*").alias("all_bars"), F.avg("move").alias("mean"), (F.max("move") > F.min("move")).alias("moving"),
                       F.var_pop("move").alias("spread"))
    counts = vocabulary_tf(texts, vocab_size).join(moves, "date_col").join(F.broadcast(totals), F.lit(True))
    x, y = F.col("count"), F.col("move") - F.col("mean")
    sums = counts.groupBy("n", "gram").agg(F.count("*").alias("bars"), F.sum(x).alias("x"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"),
                                           *[F.first(c).alias(c) for c in ("all_bars", "moving", "spread")]).where(F.col("bars") >= min_bars)
    spread = F.col("all_bars") * F.col("xx") - F.col("x") * F.col("x")  # whole numbers, so a constant count gives exactly 0
    corr = F.col("xy") / F.sqrt(spread * F.col("spread"))
    return sums.select("n", "gram", "bars", F.when((spread > 0) & F.col("moving"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr"))


# --- articles ---------------------------------------------------------------

def article_features(by_bar: DataFrame, n_features: int = X.N_FEATURES, out: str | None = None) -> DataFrame:
    """Per bar: 2- to 5-gram TF-IDF of its latest article plus the min-max scaled article age.

    Each article is cleaned and hashed once; the IDF counts bars (a bar with
    no article is an empty document), so an article's buckets weigh as many
    documents as the bars it covers. The article's vector is packed once as
    sorted ``indices`` / ``values`` arrays (at most ``n_features`` entries)
    and shared by every bar it covers, with the scaled age appended at index
    ``n_features``. Bars without an article keep an empty vector and a NULL age.
    With ``out``, the feature set, the age scaler's statistics and the bucket document
    frequencies are written below it.
    """
    covered = by_bar.where(F.col("article_id").isNotNull()).groupBy("article_id").agg(
        F.count(F.lit(1)).alias("bars"))
    arts = (by_bar.where(F.col("article_id").isNotNull()).select("article_id", "ws_content")
            .dropDuplicates(["article_id"]))
    grams = X.doc_grams(arts, ["article_id"], "ws_content", *ARTICLE_ORDERS)
    tf = X.hashed_tf(grams, ["article_id"], n_features).join(covered, "article_id", "inner")
    vectors = X.tfidf_l2(tf, ["article_id"], bar_count(by_bar), doc_weight="bars")
    packed = vectors.groupBy("article_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("bucket").alias("i"), F.col("value").alias("v")))).alias("__e"))
    age = minmax_scale(by_bar.where(F.col("time_since_col").isNotNull()), "time_since_col").withColumnRenamed(
        "scaled", "age_scaled")
    rows = (by_bar.select("date_col", "article_id", F.col("stock_price_col").alias("label"))
            .join(packed, "article_id", "left").join(age, "date_col", "left"))
    entries = F.coalesce(F.col("__e"), F.array().cast("array<struct<i:int,v:double>>"))
    with_age = F.when(F.col("age_scaled").isNotNull(), F.array_append(
        entries, F.struct(F.lit(n_features).alias("i"), F.col("age_scaled").alias("v")))).otherwise(entries)
    result = rows.select("date_col", "article_id", F.lit(n_features + 1).alias("size"),
                         F.transform(with_age, lambda e: e["i"]).alias("indices"),
                         F.transform(with_age, lambda e: e["v"]).alias("values"),
                         "age_scaled", "label")
    if out:
        write_table(by_bar.agg(F.min("time_since_col").alias("min"), F.max("time_since_col").alias("max")), f"{out}/age_scaler")
        write_table(tf.groupBy("bucket").agg(F.sum("bars").alias("df")), f"{out}/doc_freq")
        write_table(result, f"{out}/features")
        result = by_bar.sparkSession.read.schema(result.schema).parquet(f"{out}/features")
    return result
