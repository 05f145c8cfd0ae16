"""Sparse text features in long form: (document key, index or term, value).

Vectors stay as rows until a model needs them, so a wide vocabulary never
becomes a dense column and every step is a native aggregate or join. The
only tables that are broadcast are bounded by construction: per-bucket
document frequencies (at most ``n_features`` rows) and the vocabulary (at
most ``vocab_size`` rows per order).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import text as T
from tidemark.functions.hashing import bucket_and_sign, md5_prefix_signed
from tidemark.sources.tables import stored

N_FEATURES = 75_000
VOCAB_SIZE = 50_000


def english_stop_words() -> list[str]:
    """Spark's built-in English stop list (181 words; it contains "not")."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def _gram_tokens(text: str, stop_words: Sequence[str] | None, clean: bool = True) -> Column:
    stop = english_stop_words() if stop_words is None else list(stop_words)
    body = T.clean_text(F.col(text)) if clean else F.col(text)
    return T.remove_stop_words(T.tokens(body), stop) if stop else T.tokens(body)


def _grams(docs: DataFrame, keys: Sequence[str], tokens: str, following: Column | None, lo: int, hi: int) -> DataFrame:
    """``keys, n, gram`` of every gram that begins in ``tokens``; it may run on into the tokens ``following`` them."""
    keys = list(keys)
    whole = F.col(tokens) if following is None else F.concat(tokens, following)
    places = docs.select(*keys, F.size(tokens).alias("__own"), whole.alias("__all")).where(F.col("__own") > 0)
    # One row per token with the tokens after it, null past the end; then one row per gram.
    ahead = [F.slice("__all", i + 1, F.col("__own")).alias(f"t{i}") for i in range(hi)]
    places = places.select(*keys, F.inline(F.arrays_zip(*ahead)))
    grams = [F.struct(F.lit(n).alias("n"), reduce(lambda gram, i: F.concat(gram, F.lit(" "), f"t{i}"), range(1, n), F.col("t0")).alias("gram"))
             for n in range(lo, hi + 1)]
    return places.select(*keys, F.inline(F.array(*grams))).where(F.col("gram").isNotNull())


def grams_across_rows(texts: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], text: str, lo: int, hi: int,
                      stop_words: Sequence[str] | None = None) -> DataFrame:
    """:func:`doc_grams` of documents whose text lies in many rows, without joining it.

    A document is the rows of one ``keys`` value in the order of ``bucket`` and ``order``; texts are cleaned one by
    one, and once: their tokens are stored. Each row forms the grams that begin in it, for which it needs the first
    ``hi - 1`` tokens after it: from the next rows of its bucket, or from the next buckets, of which only their first
    tokens are read.
    """
    keys, ahead = list(keys), max(hi - 1, 1)
    rows = stored(texts.select(*keys, bucket, *order, _gram_tokens(text, stop_words).alias("__tok")), "tokens").where(F.size("__tok") > 0)
    # A row grows to many grams, so a fixed number of partitions keeps rows from being merged into few tasks.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(tasks, *keys, bucket).withColumn("__head", F.slice("__tok", 1, ahead))
    within = Window.partitionBy(*keys, bucket).orderBy(*order)
    rows = rows.select(*keys, bucket, "__tok", "__head", F.row_number().over(within).alias("__place"),
                       F.flatten(F.collect_list("__head").over(within.rowsBetween(1, ahead))).alias("__next"))
    heads = F.transform(F.array_sort(F.collect_list(F.struct("__place", "__head"))), lambda h: h["__head"])
    begins = rows.where(F.col("__place") <= ahead).groupBy(*keys, bucket).agg(F.slice(F.flatten(heads), 1, ahead).alias("__first"))
    later = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(1, ahead)
    begins = begins.select(*keys, bucket, F.flatten(F.collect_list("__first").over(later)).alias("__later"))
    # Rows lie sorted by key and bucket already. Without the hint a small table of rows may be broadcast, and one task forms all grams.
    return _grams(rows.join(begins.hint("merge"), [*keys, bucket]), keys, "__tok", F.slice(F.concat("__next", "__later"), 1, ahead), lo, hi)


def doc_grams(docs: DataFrame, keys: Sequence[str], text: str, lo: int, hi: int,
              stop_words: Sequence[str] | None = None, clean: bool = True) -> DataFrame:
    """One row per gram occurrence: keys, n, gram. Text is cleaned, tokenised and stop words removed."""
    return _grams(stored(docs.select(*keys, _gram_tokens(text, stop_words, clean).alias("__tok")), "tokens"), keys, "__tok", None, lo, hi)


def l2_normalize(rows: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Divide each document's values by its Euclidean norm (documents are whole groups of ``keys``).

    The norms are stored, so that Spark knows their size and leaves the values where they are if the norms are few.
    """
    norms = stored(rows.groupBy(*keys).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("__norm")), "norms")
    return (rows.join(norms, list(keys), "inner")
            .withColumn(value, F.col(value) / F.col("__norm")).drop("__norm"))


def hashed_tf(grams: DataFrame, keys: Sequence[str], n_features: int = N_FEATURES) -> DataFrame:
    """Signed feature hashing: per document and bucket the sum of gram signs, L2-normalised; zeros dropped."""
    bucket, sign = bucket_and_sign(F.col("__h"), n_features)
    raw = (grams.select(*keys, md5_prefix_signed(F.col("gram")).alias("__h")).select(*keys, bucket.alias("bucket"), sign.alias("__s"))
           .groupBy(*keys, "bucket").agg(F.sum("__s").alias("value"))
           .where(F.col("value") != 0))
    # Norms, document frequencies and weights all read these rows; stored, the grams are formed once.
    return l2_normalize(stored(raw, "text-counts"), keys)


def smooth_idf(doc_freq: DataFrame, n_docs: DataFrame, key: str) -> DataFrame:
    """``ln((1 + N) / (1 + df)) + 1`` per ``key``; ``n_docs`` is a one-row table with column ``n_docs``."""
    joined = doc_freq.withColumn("__one", F.lit(1)).join(
        F.broadcast(n_docs.withColumn("__one", F.lit(1))), "__one").drop("__one")
    return joined.select(key, (F.log((F.lit(1.0) + F.col("n_docs")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))


def tfidf_l2(tf: DataFrame, keys: Sequence[str], n_docs: DataFrame, doc_weight: str | None = None,
             counted: DataFrame | None = None) -> DataFrame:
    """Reweight hashed vectors by smoothed IDF over documents, then L2-normalise again.

    ``counted`` limits the document frequencies to some rows (those of train documents); a bucket that
    none of them holds counts as found in no document.

    ``doc_weight`` (optional column of ``tf``) says how many documents each
    row stands for, so a text shared by many bars is hashed once but counted
    once per bar in the document frequency.
    """
    weight = F.col(doc_weight) if doc_weight else F.lit(1)
    df = (tf if counted is None else counted).groupBy("bucket").agg(F.sum(weight).alias("df"))
    if counted is not None:
        df = tf.select("bucket").distinct().join(df, "bucket", "left").select("bucket", F.coalesce("df", F.lit(0)).alias("df"))
    idf = smooth_idf(df, n_docs, "bucket")
    weighted = (tf.join(F.broadcast(idf), "bucket", "inner")
                .withColumn("value", F.col("value") * F.col("idf")).drop("idf"))
    cols = [*keys, "bucket", "value"] + ([doc_weight] if doc_weight else [])
    return l2_normalize(weighted.select(*cols), keys)


def top_vocabulary(grams: DataFrame, orders: Sequence[int], vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """Per order n, the ``vocab_size`` grams that occur most often (ties by gram), ranked from 0.

    Each order is a bounded top-k (partial top-k per partition, then a merge
    of at most ``vocab_size`` rows per partition), never a sort of all grams
    in one task.
    """
    # Every order reads the totals; stored, the grams are counted once.
    totals = stored(grams.groupBy("n", "gram").agg(F.count(F.lit(1)).alias("__total")), "gram-totals")
    parts = [totals.where(F.col("n") == n).orderBy(F.col("__total").desc(), F.col("gram").asc()).limit(vocab_size)
             for n in orders]
    top = parts[0]
    for p in parts[1:]:
        top = top.unionByName(p)
    w = Window.partitionBy("n").orderBy(F.col("__total").desc(), F.col("gram").asc())
    return top.select("n", "gram", (F.row_number().over(w) - 1).cast("int").alias("rank"))


def vocabulary_tf(grams: DataFrame, keys: Sequence[str], orders: Sequence[int],
                  vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """Per document, order and vocabulary gram: rank and count.

    Most long grams occur once or twice, so counts per document are made of vocabulary grams alone.
    """
    vocab = stored(top_vocabulary(grams, orders, vocab_size), "vocabulary")
    ranked = grams.join(F.broadcast(vocab), ["n", "gram"]).groupBy(*keys, "n", "rank").agg(F.count(F.lit(1)).alias("count"))
    return ranked.join(F.broadcast(vocab), ["n", "rank"]).select(*keys, "n", "gram", "rank", "count")


def idf_min_doc_freq(vtf: DataFrame, keys: Sequence[str], n_docs: DataFrame, min_doc_freq: int = 5) -> DataFrame:
    """``count * ln((N + 1) / (df + 1))``, or 0 for grams found in fewer than ``min_doc_freq`` documents."""
    # Document frequencies and weights both read the counts; stored, they are made once.
    vtf = stored(vtf, "vocabulary-counts")
    df = vtf.groupBy("n", "gram").agg(F.count(F.lit(1)).alias("df"))
    df = df.withColumn("__one", F.lit(1)).join(F.broadcast(n_docs.withColumn("__one", F.lit(1))), "__one")
    idf = df.select("n", "gram", F.when(F.col("df") < min_doc_freq, F.lit(0.0))
                    .otherwise(F.log((F.col("n_docs") + 1.0) / (F.col("df") + 1.0))).alias("idf"))
    return (vtf.join(F.broadcast(idf), ["n", "gram"], "inner")
            .select(*keys, "n", "gram", "rank", (F.col("count") * F.col("idf")).alias("value")))
