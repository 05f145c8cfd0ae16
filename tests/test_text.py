from pyspark.sql import functions as F

from tidemark.functions import text as T
from tidemark.functions.hashing import signed_bucket
from tidemark.operators import tfidf as X
from tidemark.plans import features as FE

CASES = [
    # Made-up post texts covering mentions, links, contractions and non-ASCII letters.
    ("@bob I don't like https://t.co/x ACME!!", "i do not like  acme"),
    ("Can't won't", "can not will not"),
    ("don’t", "dont"),
    ("awww so cute", "a cute"),
    ("HTTP://X.CO", "httpxco"),
    ("up\ndown 5%", "updown"),
    ("a@b.com café", "acom caf"),
    ("  padded  ", "padded"),
    ("link https://a.b/c\nnext word", "link  word"),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)] + [(99, None)], "id int, text string")
    got = dict(df.select("id", T.clean_text(F.col("text")).alias("c")).collect())
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, CASES[i]
    assert got[99] is None


def test_negations_are_whole_words(spark):
    """Texts made up for the test: only a whole known word before n't is expanded."""
    cases = {"isn't aren'tx xisn't": "is not arentx xisnt", "can't've 'won't'": "can notve will not", "cann't n't": "cannt nt", "don't-didn't": "do notdid not"}
    df = spark.createDataFrame([(c,) for c in cases], "text string")
    assert {r.text: r.clean for r in df.select("text", T.clean_text(F.col("text")).alias("clean")).collect()} == cases


def test_clean_text_keeps_letters_rather_than_replacing_all_else(spark):
    """Replacing each sign by itself took most of the time of cleaning."""
    df = spark.createDataFrame([("5% up",)], "text string").select(T.clean_text(F.col("text")).alias("clean"))
    assert df.first().clean == "up" and "[^A-Za-z ]" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_keep_case_variant(spark):
    df = spark.createDataFrame([("Can't won't",)], "text string")
    assert df.select(T.clean_text(F.col("text"), keep_case=True)).first()[0] == "Cant wont"


def test_tfidf_worked_case(spark):
    docs = spark.createDataFrame([(1, "aa bb"), (2, "aa")], "date_col int, text string")
    grams = X.doc_grams(docs, ["date_col"], "text", 1, 1, stop_words=[])
    tf = X.hashed_tf(grams, ["date_col"], 1_000_000)
    out = X.tfidf_l2(tf, ["date_col"], docs.agg(F.count(F.lit(1)).cast("double").alias("n_docs")))
    vals = {}
    for r in out.collect():
        vals.setdefault(r.date_col, []).append(abs(r.value))
    assert sorted(round(v, 6) for v in vals[1]) == [0.579739, 0.814802]
    assert [round(v, 6) for v in vals[2]] == [1.0]


def test_ngrams_and_stop_words(spark):
    df = spark.createDataFrame([("the quick fox is not quick",)], "text string")
    toks = T.remove_stop_words(T.tokens(F.col("text")), X.english_stop_words())
    row = df.select(toks.alias("t"), T.ngrams_by_order(toks, 1, 4).alias("g")).first()
    assert row.t == ["quick", "fox", "quick"]
    grams = [(g.n, g.gram) for g in row.g]
    assert (3, "quick fox quick") in grams and (2, "fox quick") in grams
    assert not [g for g in grams if g[0] == 4]


def test_standard_scale(spark):
    df = spark.createDataFrame([(1, 1), (2, 3)], "date_col int, tweet_count bigint")
    got = sorted(r.scaled for r in FE.standard_scale_counts(df).collect())
    assert [round(x, 6) for x in got] == [0.707107, 2.12132]


def test_minmax_constant(spark):
    df = spark.createDataFrame([(1, 5), (2, 5)], "date_col int, tweet_count bigint")
    assert [r.scaled for r in FE.minmax_scale(df).collect()] == [0.0, 0.0]


def test_stop_list_size():
    assert len(X.english_stop_words()) == 181
    assert "not" in X.english_stop_words()


def test_hashing_repeats_and_uses_both_signs(spark):
    words = spark.range(400).select(F.concat(F.lit("w"), (F.col("id") % 200).cast("string")).alias("w"))
    bucket, sign = signed_bucket(F.col("w"), 50)
    rows = words.select("w", bucket.alias("bucket"), sign.alias("sign")).collect()
    assert len(set(rows)) == 200 and {r.bucket for r in rows} <= set(range(50)) and len({r.bucket for r in rows}) > 40
    assert {r.sign for r in rows} == {1.0, -1.0}
