"""Score pairing, folds, scalers, sampled windows and articles on small worked cases."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.plans import articles as A
from tidemark.plans import bars as B
from tidemark.plans import scores as S


def timed(spark, rows, schema, time="date_col"):
    df = spark.createDataFrame(rows, schema)
    return df.withColumn(time, F.col(time).cast("timestamp_ntz"))


def spine(spark, n, symbol="KQZN", base=10.0):
    """``n`` bars, four a day."""
    rows = [(symbol, f"2018-12-{11 + i // 4} 09:3{i % 4}:00", base + i) for i in range(n)]
    return timed(spark, rows, "symbol string, date_col string, stock_price_col double")


def test_scores_take_the_time_of_their_position(spark):
    scores = [("bars", "KQZN", 5, 1.0), ("bars", "KQZN", 5, 1.0), ("bars", "KQZN", 0, None), ("bars", "KQZN", 8, 3.0), ("bars", "OTHR", 1, 7.0)]
    both = spine(spark, 8).unionByName(spine(spark, 2, "OTHR", 50.0))
    got = S.attach_scores(spark.createDataFrame(scores, "model string, symbol string, seq long, pred double"), both).collect()
    assert sorted((r.symbol, r.seq, str(r.date_col), r.pred, r.stock_price_col) for r in got) == [
        ("KQZN", 0, "2018-12-11 09:30:00", None, 10.0), ("KQZN", 5, "2018-12-12 09:31:00", 1.0, 15.0), ("OTHR", 1, "2018-12-11 09:31:00", 7.0, 51.0)]


def test_loss_leaves_warmup_and_missing_predictions_out(spark):
    errors = [9.0, 9.0, 1.0, None, 3.0]
    rows = [("bars", "KQZN", 40 + i, e and 100.0 + e, 100.0) for i, e in enumerate(errors)]
    attached = spark.createDataFrame(rows, "model string, symbol string, seq long, pred double, stock_price_col double")
    assert [(r.mse, r.n) for r in S.warmup_mse(attached, warmup=2).collect()] == [(5.0, 2)]


def test_folds_are_contiguous_and_the_first_ones_longer(spark):
    folds = [r.fold for r in S.with_folds(spine(spark, 12)).orderBy("date_col").collect()]
    assert folds == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]


def all_scores(spark, n):
    rows = [(m, "KQZN", i, 10.0 + i + k) for k, m in enumerate(S.MODEL_COLUMNS) for i in range(n) if (m, i) != ("posts", 3)]
    return spark.createDataFrame(rows, "model string, symbol string, seq long, pred double")


def test_stacking_set_is_scaled_split_and_maps_back(spark):
    scores, bars = all_scores(spark, 11), spine(spark, 11)
    scaled = S.stacking_dataset(scores, bars).orderBy("date_col").collect()
    assert [r.is_train for r in scaled] == [True] * 8 + [False] * 2
    assert (scaled[0].iex_pred, scaled[-1].iex_pred, scaled[5].stock_price_col) == (0.0, 1.0, 0.6)
    rows = S.stacking_rows(scores, bars)
    scalers = S.stack_scalers(rows)
    back = S.minmax_inverse(S.scale_by(rows, scalers), scalers)
    key = lambda df: [[round(x, 9) for x in r[2:]] for r in df.select("symbol", "date_col", *S.STACK_COLUMNS).orderBy("date_col").collect()]
    assert key(back) == key(rows)


def test_forecast_window_marks_its_warmup(spark):
    got = S.forecast_comparison(all_scores(spark, 11), spine(spark, 11), start=2, length=5, warmup=2).orderBy("position").collect()
    assert [(r.position, r.stock_price_col, r.is_warmup) for r in got] == [
        (2, 12.0, True), (3, 14.0, True), (4, 15.0, False), (5, 16.0, False), (6, 17.0, False)]


def test_bar_scalers_see_train_rows_only(spark):
    rows = spark.createDataFrame([("A", 1.0, True), ("A", 3.0, True), ("A", 99.0, False)], "symbol string, x double, is_train boolean")
    assert tuple(S.bar_scalers(rows, ["x"]).first()) == ("A", 1.0, 3.0)


def test_sampled_windows_are_contiguous_and_repeatable(spark):
    train = spine(spark, 30).withColumn("row_index", F.row_number().over(Window.partitionBy("symbol").orderBy("date_col")).cast("long") - 1)
    draw = lambda seed: sorted(map(tuple, B.sample_sequences(train, draws=40, length=5, seed=seed).select("draw", "step", "row_index").collect()))
    rows = draw(1)
    assert len(rows) == 200 and rows == draw(1) != draw(2)
    starts = {d: i for d, s, i in rows if s == 0}
    assert all(i == starts[d] + s for d, s, i in rows)
    assert min(starts.values()) >= 0 and max(i for *_, i in rows) <= 28 and len(set(starts.values())) > 5


def test_sampled_windows_are_written_out_after_the_join(spark):
    """Windows hold many times the rows of their series, so a join must not have to broadcast or shuffle them."""
    train = spark.range(30).selectExpr("'A' AS symbol", "id AS row_index", "timestamp_ntz'2018-12-11 09:30:00' AS date_col")
    plan = B.sample_sequences(train, draws=4, length=5)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan and "Generate" not in plan[plan.index("Join"):]


def test_each_bar_takes_the_latest_article(spark):
    articles = spark.createDataFrame([
        (1, "2018-12-11 09:30:40", "first"), (2, "2018-12-11T09:31:10-05:00", "second"), (3, "2018-12-11T09:31:10-05:00", "same second"),
        (3, "2018-12-11T09:31:10-05:00", "same second"), (4, "December 12, 2018 09:29 AM", "overnight"), (5, None, "undated")],
        "article_id long, date string, ws_content string")
    got = A.articles_by_bar(articles, spine(spark, 5).where("date_col <> timestamp_ntz'2018-12-11 09:32:00'").unionByName(
        timed(spark, [("KQZN", "2018-12-11 09:29:00", 9.0)], "symbol string, date_col string, stock_price_col double"))).orderBy("date_col").collect()
    assert [(r.article_id, r.time_since_col) for r in got] == [(None, None), (1, 0.0), (3, 0.0), (3, 2.0), (4, 1.0)]


def test_skill_against_repeating_the_price(spark):
    """One warm-up row, then a hit, a miss, a bar that did not move, and a missing prediction."""
    rows = [("bars", "KQZN", 0, 0.0, 9.0, 5.0), ("bars", "KQZN", 1, 13.0, 12.0, 10.0), ("bars", "KQZN", 2, 11.0, 9.0, 10.0), ("bars", "KQZN", 3, 10.0, 10.0, 10.0),
            ("bars", "KQZN", 4, None, 9.0, 8.0)]
    frame = timed(spark, [(m, s, q, p, t, a, f"2018-12-11 09:3{q}:00") for m, s, q, p, t, a in rows],
                  "model string, symbol string, seq long, pred double, stock_price_col double, average double, date_col string")
    (got,) = S.forecast_skill(frame.drop("average"), frame.select("symbol", "date_col", "average"), warmup=1).collect()
    assert (got.n, got.model_mse, got.naive_mse, got.moved, got.hits) == (3, 5 / 3, 5 / 3, 2, 1)
