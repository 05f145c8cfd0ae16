"""Text features per bar against plain computations."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions import text as T
from tidemark.operators import tfidf as X
from tidemark.plans import features as FE
from tidemark.plans.bars import price_spine
from tidemark.plans.posts import posts_by_bar, texts_on_bars
from tidemark.session import scratch_path

TEXTS = "date_col int, minute int, created_ts int, id_number int, id_str string, text string"


def counted(frame):
    return Counter((r.date_col, r.n, r.gram) for r in frame.collect())


def test_grams_of_a_document_in_many_rows(spark):
    """Texts made up for the test, some without a word, are one document per bar however they are cut into rows."""
    draw = random.Random(9)
    rows = [(i % 3, i // 30, i, i, str(i), " ".join(draw.choices(["red", "blue", "green", "the", "5%", "sun"], k=draw.choice([0, 1, 1, 2, 9])))) for i in range(200)]
    joined = {bar: " ".join(r[5] for r in rows if r[0] == bar) for bar in range(3)}
    whole = spark.createDataFrame(list(joined.items()), "date_col int, text string")
    texts = spark.createDataFrame(rows, TEXTS).repartition(5)
    for lo, hi in ((1, 5), (1, 1), (2, 3)):
        got = counted(X.grams_across_rows(texts, ["date_col"], "minute", ["created_ts"], "text", lo, hi))
        assert got and got == counted(X.doc_grams(whole, ["date_col"], "text", lo, hi))


def test_texts_stay_spread_over_tasks_when_grams_are_formed(spark):
    """Texts are never broadcast to the few tasks that hold the first tokens of each minute."""
    texts = spark.createDataFrame([(0, 0, 0, 0, "0", "red sun"), (0, 1, 1, 1, "1", "blue sun")], TEXTS)
    plan = FE.post_grams(texts, 1, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_texts_are_cleaned_once_for_all_grams(spark):
    """Grams are read several times, so their plan starts from stored tokens and cleans no text."""
    texts = spark.createDataFrame([(0, 0, 0, 0, "0", "red sun"), (0, 1, 1, 1, "1", "blue sun")], TEXTS)
    whole = spark.createDataFrame([(0, "red sun blue sun")], "date_col int, text string")
    for grams in (FE.post_grams(texts, 1, 2), X.doc_grams(whole, ["date_col"], "text", 1, 2)):
        plan = grams._jdf.queryExecution().optimizedPlan().toString()
        assert grams.count() == 7 and "regexp" not in plan


def test_counts_are_made_of_vocabulary_grams_alone(spark):
    """A gram outside the vocabulary is left out before counts per document are made."""
    grams = spark.createDataFrame([(0, 1, "sun"), (0, 1, "sun"), (1, 1, "sun"), (1, 1, "red")], "date_col int, n int, gram string")
    counts = X.vocabulary_tf(grams, ["date_col"], [1], 1)
    assert sorted(map(tuple, counts.collect())) == [(0, 1, "sun", 0, 2), (1, 1, "sun", 0, 1)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.rindex("Join")


def test_weights_read_stored_counts(spark):
    """Document frequencies and weights both read the counts, which are made once."""
    counts = spark.createDataFrame([(bar, 1, "SUN", 0, 2) for bar in range(3)], "date_col int, n int, gram string, rank int, count long")
    weights = X.idf_min_doc_freq(counts.withColumn("gram", F.regexp_replace(F.lower("gram"), "u", "o")), ["date_col"], spark.sql("SELECT 5D AS n_docs"), 3)
    assert [(r.gram, r.value) for r in weights.collect()] == [("son", pytest.approx(2 * math.log(6 / 4)))] * 3
    assert "regexp" not in weights._jdf.queryExecution().optimizedPlan().toString()


def test_texts_on_bars_hold_what_posts_by_bar_joins(spark, odd_dir):
    posts, spine = (spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")) for t in ("post_exports", "minute_bars"))
    spine = price_spine(spine).checkpoint()
    bars, texts = texts_on_bars(posts, spine)
    joined = posts_by_bar(posts, spine).checkpoint()
    assert sorted(map(tuple, bars.collect())) == sorted(map(tuple, joined.select("date_col", "tweet_count", "stock_price_col").collect()))
    assert counted(FE.post_grams(texts, 1, 4)) == counted(X.doc_grams(joined, ["date_col"], "text", 1, 4))


def test_vocabulary_and_assembled_features(spark):
    rows = [(bar, 0, i, i, str(i), text) for bar, texts in enumerate([["apple pie", "apple"], ["pie pie tin"], [], ["apple tin"]]) for i, text in enumerate(texts)]
    texts = spark.createDataFrame(rows, TEXTS)
    bars = spark.createDataFrame([(0, 2, 10.0), (1, 1, 11.0), (2, 0, 12.0), (3, 1, 13.0)], "date_col int, tweet_count long, stock_price_col double")
    found = {(r.date_col, r.n, r.gram): (r["rank"], r["count"]) for r in FE.vocabulary_tf(texts, 2).collect()}
    assert found[0, 1, "apple"] == (0, 2) and found[1, 1, "pie"] == (1, 2) and (1, 1, "tin") not in found and found[0, 3, "apple pie apple"] == (0, 1)
    weights = {(r.date_col, r.gram): r.value for r in FE.idf_min_doc_freq(bars, texts, 3, 2).where("n = 1").collect()}
    assert weights[0, "apple"] == pytest.approx(2 * math.log(5 / 3))
    vectors = {}
    for r in FE.assemble_features(bars, texts, 1000).collect():
        vectors.setdefault((r.date_col, r.label), {})[r["index"]] = r.value
    assert {k: v[1000] for k, v in vectors.items()} == {(0, 10.0): 1.0, (1, 11.0): 0.5, (2, 12.0): 0.0, (3, 13.0): 0.5}
    assert all(sum(x * x for i, x in v.items() if i < 1000) == pytest.approx(1.0) for (bar, _), v in vectors.items() if bar != 2) and len(vectors[2, 12.0]) == 1


def test_article_features(spark):
    rows = [(1, 10.0, 7, "apple pie tin", 0.0), (2, 11.0, 7, "apple pie tin", 5.0), (3, 12.0, 8, "apple pie", 10.0), (4, 13.0, None, None, None)]
    frame = spark.createDataFrame(rows, "date_col int, stock_price_col double, article_id long, ws_content string, time_since_col double")
    path = scratch_path(spark, "articles")
    out = {r.date_col: r for r in FE.article_features(frame, 100_000, path).collect()}
    assert tuple(spark.read.parquet(f"{path}/age_scaler").first()) == (0.0, 10.0)
    assert sorted(r.df for r in spark.read.parquet(f"{path}/doc_freq").collect()) == [2, 2, 3]
    assert [(out[i].age_scaled, out[i].label) for i in range(1, 5)] == [(0.0, 10.0), (0.5, 11.0), (1.0, 12.0), (None, 13.0)]
    assert out[1]["indices"] == out[2]["indices"] and len(out[1]["indices"]) == 4 and out[1]["indices"][-1] == 100_000 and out[4]["indices"] == []
    # "apple pie" stands for three of four bars, "pie tin" and "apple pie tin" for two.
    weights = [math.log(5 / 4) + 1, math.log(5 / 3) + 1, math.log(5 / 3) + 1]
    norm = math.sqrt(sum(w * w for w in weights))
    assert sorted(map(abs, out[1]["values"][:-1])) == pytest.approx(sorted(w / norm for w in weights))


def test_term_influence_equals_a_dense_correlation(spark):
    draw = random.Random(10)
    bars = [(i, draw.randint(0, 3), float(draw.randint(90, 110)), 100.0) for i in range(30)]
    words = {b[0]: draw.choices(["up", "down", "flat", "news"], k=b[1] * 2) for b in bars}
    rows = [(bar, 0, i, i, str(i), w) for bar, own in words.items() for i, w in enumerate([*own, "daily"])]
    frame = spark.createDataFrame(bars, "date_col int, tweet_count long, stock_price_col double, average double")
    out = {(r.n, r.gram): r for r in FE.term_influence(frame.drop("average"), spark.createDataFrame(rows, TEXTS), frame.select("date_col", "average"), 3).collect()}
    moves = np.array([b[2] - b[3] for b in bars])
    for word in ("news", "flat"):
        counts = np.array([words[b[0]].count(word) for b in bars])
        assert out[1, word].corr == pytest.approx(np.corrcoef(counts, moves)[0, 1]) and out[1, word].bars == (counts > 0).sum()
    assert out[1, "daily"].corr is None and all(r.bars >= 3 for r in out.values())
