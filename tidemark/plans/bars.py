"""Minute-bar preparation: sentinels, timestamps, gap filling, next-bar targets, splits.

Bars land one row per symbol and trading minute with ``-1`` meaning missing.
Preparation turns them into gap-filled bars with the next bar's price as the
target and a *spine* ``(symbol, date_col, stock_price_col)`` that the text
feeds align to. All order-dependent steps use the bucketed windows of
:mod:`tidemark.operators.ordered` with the trading day as bucket, so a symbol
is never processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timeparse import bar_time
from tidemark.operators.ordered import carry_last, next_row_value, row_index
from tidemark.sources.csv import write_csv
from tidemark.sources.tables import write_table

# The numeric columns of a landed bar, in landing order.
NUMERIC_COLUMNS = [
    "high", "low", "average", "volume", "notional", "number_of_trades",
    "market_high", "market_low", "market_average", "market_volume", "market_notional",
    "market_number_of_trades", "open", "close", "market_open", "market_close",
    "change_over_time", "market_change_over_time",
]
KEYS = ["symbol"]
DAY = "date"           # yyyyMMdd text: the bucket for every bar window
TIME = "date_col"      # zone-less minute timestamp


def numeric_columns(df: DataFrame) -> list[str]:
    return [c for c in NUMERIC_COLUMNS if c in df.columns]


def read_bars_sentinels(bars: DataFrame) -> DataFrame:
    """Turn the ``-1`` / ``-1.0`` sentinel into NULL in every numeric column; rows and text untouched."""
    cols = []
    for c in bars.columns:
        if c in NUMERIC_COLUMNS:
            cols.append(F.when(F.col(c) == F.lit(-1), F.lit(None)).otherwise(F.col(c)).cast(bars.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return bars.select(*cols)


def bar_timestamp(bars: DataFrame) -> DataFrame:
    """One row per distinct (symbol, date, minute) with its zone-less minute ``date_col``."""
    return (bars.select("symbol", "date", "minute").dropDuplicates(["symbol", "date", "minute"])
            .withColumn(TIME, bar_time(F.col("date"), F.col("minute"))))


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Sentinels removed and one row per (symbol, date, minute).

    A key that landed twice is merged: each numeric column takes the value
    present in any copy (copies of a day differ only by missing cells).
    Rows are hash-partitioned by (symbol, trading day) once; the merge and
    every later per-day window reuse that partitioning without shuffling
    the bars again.
    """
    clean = read_bars_sentinels(bars).repartition("symbol", "date")
    nums = numeric_columns(clean)
    merged = clean.groupBy("symbol", "date", "minute").agg(*[F.max(c).alias(c) for c in nums])
    return (merged.withColumn(TIME, bar_time(F.col("date"), F.col("minute")))
            .where(F.col(TIME).isNotNull()))


def forward_fill_bars(bars: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill each missing value with the symbol's last known value, across days, without limit."""
    base = distinct_bars(bars)
    cols = list(columns) if columns else numeric_columns(base)
    return carry_last(base, cols, KEYS, [TIME], DAY)


def complete_bars(filled: DataFrame) -> DataFrame:
    """Filled bars without a missing value."""
    cond = F.lit(True)
    for c in numeric_columns(filled):
        cond = cond & F.col(c).isNotNull()
    return filled.where(cond)


def drop_incomplete_bars(bars: DataFrame) -> DataFrame:
    """Per symbol: bars, bars still incomplete after filling, and the first complete bar's time."""
    filled = forward_fill_bars(bars)
    complete = F.lit(True)
    for c in numeric_columns(filled):
        complete = complete & F.col(c).isNotNull()
    return (filled.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(~complete, True)).alias("dropped"),
        F.min(F.when(complete, F.col(TIME))).alias("first_complete")))


def clean_bars(bars: DataFrame) -> DataFrame:
    """Filled, complete bars with ``next_date_col`` and ``stock_price_col`` of the next complete bar.

    A symbol's last complete bar has no next bar and is dropped, so Friday's
    last bar takes Monday's first price.
    """
    complete = complete_bars(forward_fill_bars(bars))
    nxt = next_row_value(complete, F.struct(F.col(TIME).alias("t"), F.col("average").alias("p")),
                         KEYS, [TIME], DAY, "__next")
    return (nxt.where(F.col("__next").isNotNull())
            .withColumn("next_date_col", F.col("__next.t"))
            .withColumn("stock_price_col", F.col("__next.p"))
            .drop("__next"))


def write_days(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by trading day, each day from as few tasks as its size allows, so that files stay few and large."""
    write_table(df.hint("rebalance", DAY), path, partition_by=[DAY])


def prepare_bars(bars: DataFrame, out: str | None = None) -> DataFrame:
    """Raw bars of every symbol to clean bars with a next-bar target: symbol, date_col, average, stock_price_col.

    With ``out``, the clean bars (all filled numeric columns) and the spine
    are written below it, partitioned by trading day, and the result is read
    back from the written clean bars.
    """
    clean = clean_bars(bars)
    if out:
        spark = bars.sparkSession
        write_days(clean.drop("next_date_col"), f"{out}/clean_bars")
        write_days(price_spine_of(spark.read.parquet(f"{out}/clean_bars")), f"{out}/spine")
        clean = spark.read.parquet(f"{out}/clean_bars")
    return clean.select("symbol", TIME, "average", "stock_price_col")


def price_spine_of(clean: DataFrame) -> DataFrame:
    cols = ["symbol", TIME, "stock_price_col"] + ([DAY] if DAY in clean.columns else [])
    return clean.select(*cols)


def price_spine(bars: DataFrame, out: str | None = None) -> DataFrame:
    """The spine (symbol, date_col, stock_price_col); with ``out`` written partitioned by day and read back."""
    spine = price_spine_of(clean_bars(bars))
    if out:
        write_days(spine, out)
        spine = bars.sparkSession.read.parquet(out)
    return spine.select("symbol", TIME, "stock_price_col")


def next_bar_target(bars: DataFrame) -> DataFrame:
    return clean_bars(bars).select("symbol", TIME, "next_date_col", "stock_price_col")


def calendar_columns(df: DataFrame, time: str = TIME) -> DataFrame:
    return (df.withColumn("day_of_year", F.dayofyear(time).cast("int"))
            .withColumn("hour", F.hour(time).cast("int")))


def calendar_features(bars: DataFrame) -> DataFrame:
    """Day of year and hour of each clean bar, read as wall-clock time."""
    return calendar_columns(clean_bars(bars)).select("symbol", TIME, "day_of_year", "hour")


def with_split(df: DataFrame, keys: Sequence[str] = KEYS, time: str = TIME, bucket: str = DAY,
               train_fraction: float = 0.8) -> DataFrame:
    """Add ``row_index`` (from 0 in time order per key) and ``is_train`` (first floor(0.8 n) rows)."""
    idx = row_index(df, keys, [time], bucket, out="row_index", total="__n")
    frac = Fraction(train_fraction).limit_denominator(10_000)
    cut = F.expr(f"(__n * {frac.numerator}) div {frac.denominator}")
    return idx.withColumn("is_train", F.col("row_index") < cut).drop("__n")


def chronological_split(bars: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Per symbol, the first floor(0.8 n) clean bars in time order are train, the rest test."""
    return with_split(clean_bars(bars), train_fraction=train_fraction).select("symbol", TIME, "row_index", "is_train")


def test_rows(bars: DataFrame) -> DataFrame:
    """Clean test bars with ``test_index`` from 0 in time order per symbol."""
    split = with_split(clean_bars(bars))
    first_test = split.where("is_train").groupBy("symbol").agg(F.count(F.lit(1)).alias("__ntrain"))
    tests = split.where(~F.col("is_train")).join(first_test, "symbol", "left")
    return tests.withColumn("test_index", F.col("row_index") - F.coalesce(F.col("__ntrain"), F.lit(0))).drop("__ntrain")


def slice_test_rows(bars: DataFrame, start: int = 20, length: int = 2000) -> DataFrame:
    """Test rows numbered ``start`` to ``start + length - 1`` of each symbol, for model comparison."""
    t = test_rows(bars)
    return (t.where((F.col("test_index") >= start) & (F.col("test_index") < start + length))
            .select("symbol", TIME, "test_index", "stock_price_col"))


def pack_sequences(bars: DataFrame) -> DataFrame:
    """Each symbol's train rows and test rows as one sequence each, with a step number from 0."""
    split = with_split(clean_bars(bars))
    ntrain = split.where("is_train").groupBy("symbol").agg(F.count(F.lit(1)).alias("__ntrain"))
    out = split.join(ntrain, "symbol", "left")
    return out.select(
        "symbol",
        F.when(F.col("is_train"), "train").otherwise("test").alias("split"),
        F.when(F.col("is_train"), F.col("row_index"))
         .otherwise(F.col("row_index") - F.coalesce(F.col("__ntrain"), F.lit(0))).cast("bigint").alias("step"),
        TIME)


def collect_bar_history(bars: DataFrame, symbol: str = "KQZN", start: str = "2018-12-11",
                        end: str = "2019-01-22", out: str | None = None) -> DataFrame:
    """One symbol's landed rows for an inclusive date range, as landed; with ``out`` written as CSV."""
    lo, hi = start.replace("-", ""), end.replace("-", "")
    hist = bars.where((F.col("symbol") == symbol) & F.col("date").rlike(r"^\d{8}$")
                      & (F.col("date") >= lo) & (F.col("date") <= hi))
    if out:
        write_csv(hist, out)
    return hist


def window_sample_starts(n_train: int, length: int) -> int:
    """Number of valid window starts: 0 .. n_train - length - 1."""
    return max(n_train - length, 0)


def sample_sequences(train: DataFrame, draws: int = 100, length: int = 3200, seed: int = 7,
                     keys: Sequence[str] = KEYS) -> DataFrame:
    """Random contiguous windows of train rows, drawn with replacement; same seed, same rows.

    ``train`` has ``row_index`` (0 .. t-1 per key) and ``date_col``. Each draw
    ``d`` of a key starts at a seeded hash of (key, seed, d) modulo
    ``t - length``, so the last train row is never drawn. Each row looks up
    which of its key's windows cover it, so the windows are written out only
    in the result, never shuffled or broadcast.
    """
    counts = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("__t")).where(F.col("__t") > length)

    def window(draw: F.Column) -> F.Column:
        start = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed), draw), F.col("__t") - F.lit(length))
        return F.struct(draw.alias("draw"), start.alias("start"))

    windows = counts.select(*keys, F.transform(F.sequence(F.lit(0), F.lit(draws - 1)), window).alias("__windows"))
    step = F.col("row_index") - F.col("__window.start")
    return (train.select(*keys, "row_index", TIME).join(windows, list(keys))
            .select(*keys, "row_index", TIME, F.explode("__windows").alias("__window"))
            .where((step >= 0) & (step < length))
            .select(*keys, "row_index", F.col("__window.draw").cast("int").alias("draw"), step.cast("int").alias("step"), TIME))


def sample_bar_sequences(bars: DataFrame, draws: int = 100, length: int = 3200, seed: int = 7) -> DataFrame:
    train = with_split(clean_bars(bars)).where("is_train")
    return sample_sequences(train, draws, length, seed).select("symbol", "draw", "step", "row_index", TIME)


# DuckDB reference for the spine: fill with the last known value, keep complete rows, take the next row's price.
PREPARE_BARS_SQL = """
WITH raw AS (
  SELECT symbol, date, minute,
    max(nullif(high, -1)) high, max(nullif(low, -1)) low, max(nullif(average, -1)) average,
    max(nullif(volume, -1)) volume, max(nullif(notional, -1)) notional,
    max(nullif(number_of_trades, -1)) number_of_trades, max(nullif(market_high, -1)) market_high,
    max(nullif(market_low, -1)) market_low, max(nullif(market_average, -1)) market_average,
    max(nullif(market_volume, -1)) market_volume, max(nullif(market_notional, -1)) market_notional,
    max(nullif(market_number_of_trades, -1)) market_number_of_trades, max(nullif(open, -1)) open,
    max(nullif(close, -1)) close, max(nullif(market_open, -1)) market_open,
    max(nullif(market_close, -1)) market_close, max(nullif(change_over_time, -1)) change_over_time,
    max(nullif(market_change_over_time, -1)) market_change_over_time
  FROM minute_bars GROUP BY symbol, date, minute
), timed AS (
  SELECT *, strptime(date || ' ' || minute, '%Y%m%d %H:%M')::TIMESTAMP AS date_col FROM raw
), filled AS (
  SELECT symbol, date_col,
    last_value(high IGNORE NULLS) OVER w high, last_value(low IGNORE NULLS) OVER w low,
    last_value(average IGNORE NULLS) OVER w average, last_value(volume IGNORE NULLS) OVER w volume,
    last_value(notional IGNORE NULLS) OVER w notional,
    last_value(number_of_trades IGNORE NULLS) OVER w number_of_trades,
    last_value(market_high IGNORE NULLS) OVER w market_high,
    last_value(market_low IGNORE NULLS) OVER w market_low,
    last_value(market_average IGNORE NULLS) OVER w market_average,
    last_value(market_volume IGNORE NULLS) OVER w market_volume,
    last_value(market_notional IGNORE NULLS) OVER w market_notional,
    last_value(market_number_of_trades IGNORE NULLS) OVER w market_number_of_trades,
    last_value(open IGNORE NULLS) OVER w open, last_value(close IGNORE NULLS) OVER w close,
    last_value(market_open IGNORE NULLS) OVER w market_open,
    last_value(market_close IGNORE NULLS) OVER w market_close,
    last_value(change_over_time IGNORE NULLS) OVER w change_over_time,
    last_value(market_change_over_time IGNORE NULLS) OVER w market_change_over_time
  FROM timed
  WINDOW w AS (PARTITION BY symbol ORDER BY date_col ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), complete AS (
  SELECT * FROM filled WHERE COLUMNS(*) IS NOT NULL
), targeted AS (
  SELECT symbol, date_col, average,
    lead(average) OVER (PARTITION BY symbol ORDER BY date_col) AS stock_price_col,
    lead(date_col) OVER (PARTITION BY symbol ORDER BY date_col) AS next_date_col
  FROM complete
)
SELECT symbol, date_col, average, stock_price_col FROM targeted WHERE next_date_col IS NOT NULL
"""
