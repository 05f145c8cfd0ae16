"""Outside model scores: pairing by position, stacking set, folds, scaling and comparison tables.

Outside scores carry only a symbol and a position ``seq`` in that symbol's
spine. Positions are turned into bar times by numbering the spine per symbol
(a bucketed running count, see :func:`tidemark.operators.ordered.row_index`)
and equi-joining on ``(symbol, seq)``; nothing is ever paired by collecting a
series in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import row_index
from tidemark.plans.bars import calendar_columns, clean_bars, numeric_columns, with_split
from tidemark.plans.posts import TRACKED_SYMBOL
from tidemark.sources.tables import stored, write_table

# Which outside model each stacking column holds.
MODEL_COLUMNS = {"bars": "iex_pred", "posts": "twitter_pred", "articles": "wallstreet_pred"}
STACK_COLUMNS = ["iex_pred", "twitter_pred", "wallstreet_pred", "stock_price_col"]


def numbered_spine(spine: DataFrame) -> DataFrame:
    """The spine with ``seq`` from 0 per symbol in time order."""
    staged = spine.withColumn("__day", F.to_date("date_col"))
    return row_index(staged, ["symbol"], ["date_col"], "__day", out="seq").drop("__day")


def attach_scores(scores: DataFrame, spine: DataFrame) -> DataFrame:
    """Each score whose position exists in its symbol's spine, with that bar's time and true next price."""
    s = scores.dropDuplicates(["model", "symbol", "seq"])
    return (s.join(numbered_spine(spine), ["symbol", "seq"], "inner")
            .select("model", "symbol", "seq", "date_col", "pred", "stock_price_col"))


def warmup_mse(attached: DataFrame, warmup: int = 20) -> DataFrame:
    """Per model and symbol: MSE of pred against the true price for steps >= ``warmup`` and its row count."""
    first = attached.groupBy("model", "symbol").agg(F.min("seq").alias("__first"))
    rows = attached.join(first, ["model", "symbol"], "inner")
    live = (F.col("seq") - F.col("__first") >= warmup) & F.col("pred").isNotNull()
    err = F.when(live, (F.col("pred") - F.col("stock_price_col")) ** 2)
    return rows.groupBy("model", "symbol").agg(F.avg(err).alias("mse"), F.count(err).alias("n"))


def forecast_skill(attached: DataFrame, clean: DataFrame, warmup: int = 20) -> DataFrame:
    """Per model, symbol and day: its squared error beside that of repeating the current price, and how often it had the direction.

    ``clean`` gives each bar's own price (``average``). The first ``warmup`` positions of a series are left out.
    """
    first = attached.groupBy("model", "symbol").agg(F.min("seq").alias("first"))
    rows = attached.join(first, ["model", "symbol"]).where((F.col("seq") - F.col("first") >= warmup) & F.col("pred").isNotNull())
    pred, target, price = F.col("pred"), F.col("stock_price_col"), F.col("average")
    moved = target != price
    hit = moved & (F.signum(pred - price) == F.signum(target - price))
    return rows.join(clean.select("symbol", "date_col", "average"), ["symbol", "date_col"]).groupBy(
        "model", "symbol", F.to_date("date_col").alias("day")).agg(
        F.count("*").alias("n"), F.avg((pred - target) ** 2).alias("model_mse"), F.avg((price - target) ** 2).alias("naive_mse"),
        F.count_if(moved).alias("moved"), F.count_if(hit).alias("hits"))


def wide_scores(attached: DataFrame) -> DataFrame:
    """One row per symbol and bar with the three models' predictions side by side (conditional aggregation)."""
    aggs = [F.max(F.when(F.col("model") == m, F.col("pred"))).alias(c) for m, c in MODEL_COLUMNS.items()]
    have = [F.max(F.when(F.col("model") == m, F.lit(1))).alias(f"__has_{m}") for m in MODEL_COLUMNS]
    return attached.groupBy("symbol", "date_col").agg(*aggs, *have, F.first("stock_price_col").alias("stock_price_col"))


def stacking_rows(scores: DataFrame, spine: DataFrame) -> DataFrame:
    """Bars where all three models have a non-null score, unscaled."""
    wide = wide_scores(attach_scores(scores, spine))
    cond = F.lit(True)
    for c in MODEL_COLUMNS.values():
        cond = cond & F.col(c).isNotNull()
    return wide.where(cond).select("symbol", "date_col", *STACK_COLUMNS)


def stack_scalers(rows: DataFrame) -> DataFrame:
    """Per symbol, the min and max of each stacking column: the fitted min-max scalers."""
    return rows.groupBy("symbol").agg(*[x for c in STACK_COLUMNS for x in (F.min(c).alias(f"{c}_min"),
                                                                             F.max(c).alias(f"{c}_max"))])


def scale_by(rows: DataFrame, scalers: DataFrame, columns=STACK_COLUMNS) -> DataFrame:
    joined = rows.join(scalers, "symbol", "inner")
    for c in columns:
        span = F.col(f"{c}_max") - F.col(f"{c}_min")
        joined = joined.withColumn(c, F.when(span == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"{c}_min")) / span))
    return joined.drop(*[f"{c}_{b}" for c in columns for b in ("min", "max")])


def stacking_dataset(scores: DataFrame, spine: DataFrame, out: str | None = None) -> DataFrame:
    """Scaled stacking set per symbol and bar with the chronological train flag (first floor(0.8 m) kept rows)."""
    rows = stacking_rows(scores, spine)
    if out:  # stored once, since the scalers and the scaled rows both read them
        rows = stored(rows, "stacking-rows")
    scalers = stack_scalers(rows)
    if out:
        write_table(scalers, f"{out}/scalers")
        scalers = rows.sparkSession.read.parquet(f"{out}/scalers")
    scaled = scale_by(rows, scalers).withColumn("__day", F.to_date("date_col"))
    split = with_split(scaled, ["symbol"], "date_col", "__day")
    return split.select("symbol", "date_col", *STACK_COLUMNS, "is_train")


def minmax_inverse(scaled: DataFrame, scalers: DataFrame) -> DataFrame:
    """Map scaled stacking values back to prices with each column's own per-symbol scaler."""
    joined = scaled.join(scalers, "symbol", "inner")
    cols = [(F.col(c) * (F.col(f"{c}_max") - F.col(f"{c}_min")) + F.col(f"{c}_min")).alias(c) for c in STACK_COLUMNS]
    return joined.select("symbol", "date_col", *cols)


def fold_of(index: F.Column, count: F.Column, k: int = 5) -> F.Column:
    """Contiguous fold of row ``index`` among ``count`` rows: the first ``count mod k`` folds are one longer."""
    q = F.floor(count / k)
    r = count % k
    big = r * (q + 1)
    return F.when(index < big, F.floor(index / (q + 1))).otherwise(r + F.floor((index - big) / q)).cast("int")


def with_folds(train: DataFrame, k: int = 5) -> DataFrame:
    """Number ``k`` contiguous, unshuffled folds over each symbol's train rows in time order."""
    staged = train.withColumn("__day", F.to_date("date_col"))
    idx = row_index(staged, ["symbol"], ["date_col"], "__day", out="__i", total="__m")
    return idx.withColumn("fold", fold_of(F.col("__i"), F.col("__m"), k)).drop("__i", "__m", "__day")


def contiguous_folds(scores: DataFrame, spine: DataFrame, k: int = 5) -> DataFrame:
    train = stacking_dataset(scores, spine).where("is_train")
    return with_folds(train, k).select("symbol", "date_col", "fold")


def forecast_comparison(scores: DataFrame, spine: DataFrame, symbol: str = TRACKED_SYMBOL,
                        start: int = 20, length: int = 2000, warmup: int = 20) -> DataFrame:
    """True price beside the three outside predictions (price units) for a window of bars, warm-up marked.

    Bars of ``symbol`` with a score row from all three models (a NULL
    prediction allowed) are numbered from 0 in time order; positions
    ``start`` .. ``start + length - 1`` are kept and the first ``warmup``
    kept rows are marked. Feeds are joined on bar time.
    """
    wide = wide_scores(attach_scores(scores.where(F.col("symbol") == symbol), spine))
    cond = F.lit(True)
    for m in MODEL_COLUMNS:
        cond = cond & F.col(f"__has_{m}").isNotNull()
    rows = wide.where(cond).withColumn("__day", F.to_date("date_col"))
    numbered = row_index(rows, ["symbol"], ["date_col"], "__day", out="position")
    kept = numbered.where((F.col("position") >= start) & (F.col("position") < start + length))
    return kept.select("date_col", "position", "stock_price_col", *MODEL_COLUMNS.values(),
                       (F.col("position") < start + warmup).alias("is_warmup"))


# --- bar model training set ------------------------------------------------------

def bar_feature_names(clean: DataFrame) -> list[str]:
    return numeric_columns(clean) + ["day_of_year", "hour"]


def bar_training_rows(clean: DataFrame) -> DataFrame:
    """Clean bars with calendar columns and the chronological split, unscaled."""
    return with_split(calendar_columns(clean))


def bar_scalers(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per symbol, min and max of each column over the train rows only."""
    train = rows.where("is_train")
    return train.groupBy("symbol").agg(*[x for c in columns for x in (F.min(c).cast("double").alias(f"{c}_min"),
                                                                        F.max(c).cast("double").alias(f"{c}_max"))])


def scale_bars(rows: DataFrame, scalers: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with ``columns`` mapped by their symbol's scaler; a constant column becomes 0."""
    def scaled(c: str) -> F.Column:
        span = F.col(f"{c}_max") - F.col(f"{c}_min")
        return F.when(span == 0, F.lit(0.0)).otherwise((F.col(c).cast("double") - F.col(f"{c}_min")) / span)

    return rows.join(scalers, "symbol", "inner").withColumns({c: scaled(c) for c in columns})


def bar_features_wide(bars: DataFrame, out: str | None = None) -> tuple[DataFrame, list[str]]:
    clean = clean_bars(bars)
    if out:  # stored once, since a symbol's bars are counted as well as numbered
        clean = stored(clean, "clean-bars")
    rows = bar_training_rows(clean)
    if out:  # stored once, since the scalers and the scaled rows both read them
        rows = stored(rows, "bar-rows")
    feats = bar_feature_names(rows)
    cols = feats + ["stock_price_col"]
    scalers = bar_scalers(rows, cols)
    if out:
        write_table(scalers, f"{out}/scalers")
        scalers = rows.sparkSession.read.parquet(f"{out}/scalers")
    scaled = scale_bars(rows.withColumn("price_raw", F.col("stock_price_col").cast("double")), scalers, cols)
    return scaled.select("symbol", "date_col", "row_index", "is_train", *cols, "price_raw"), feats


def bar_features(bars: DataFrame, out: str | None = None) -> DataFrame:
    """Long form of the bar model's training set: one row per symbol, bar and feature (plus the label)."""
    wide, feats = bar_features_wide(bars, out)
    cols = feats + ["stock_price_col"]
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in cols]))
    return wide.select("symbol", "date_col", "is_train", stacked.alias("__f")).select(
        "symbol", "date_col", "__f.feature", "__f.value", "is_train")
