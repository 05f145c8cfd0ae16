"""Order-dependent operators that stay parallel on long series.

A plain ``Window.partitionBy(key).orderBy(time)`` sends a whole key to one
task; a hot symbol or a single tracked series would then run serially. The
operators here window inside ``(keys, bucket)`` instead, where a bucket is a
coarse, order-compatible slice of time (a trading day, a calendar day).
Each bucket is reduced to one summary row, a second window runs over those
few summary rows per key, and the carry is joined back. Buckets that hold no
rows are crossed naturally because the carry skips them.

``bucket`` must be non-decreasing along ``order`` within a key, and keys and
bucket must be non-null (rows with a NULL key or bucket get no carry from
other buckets).

The bucket summary is aggregated from the windowed frame itself, which is
already hash-partitioned on ``(keys, bucket)``, and joined back on exactly
those columns, so the large side is shuffled once per chain of operators
that share a partitioning; only the summaries move again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


def _order_cols(order: Sequence[str], reverse: bool) -> list[Column]:
    if reverse:
        return [F.col(c).desc_nulls_last() for c in order]
    return [F.col(c).asc_nulls_first() for c in order]


def carry_last(df: DataFrame, columns: Sequence[str], keys: Sequence[str], order: Sequence[str],
               bucket: str, include_current: bool = True, reverse: bool = False,
               suffix: str = "") -> DataFrame:
    """For each row, the last non-null value of each column before it.

    With ``reverse=False`` "before" means earlier in ``order``; with
    ``reverse=True`` it means later, which gives the first non-null value at
    or after the row (used for forward as-of joins and ``lead``).
    ``include_current`` decides whether the row itself may supply the value.
    The result replaces each column (or adds ``column + suffix``).

    Cost: one window over ``(keys, bucket)``, one aggregate to a summary row
    per ``(keys, bucket)``, one window over the summary per key, and one join
    of the summary back. The summary has one row per key and bucket, so it is
    orders of magnitude smaller than the input.
    """
    keys = list(keys)
    order = list(order)
    end = 0 if include_current else -1
    inner = (Window.partitionBy(*keys, bucket).orderBy(*_order_cols(order, reverse))
             .rowsBetween(UNBOUNDED, end))
    local = df.select("*", *[F.last(c, ignorenulls=True).over(inner).alias(f"__loc_{c}") for c in columns])

    # The bucket's last non-null value of each column, in walk order, is its
    # last row's own value, or the value carried to that row when its own is
    # null: one max_by per bucket instead of one per column.
    rank = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if reverse else F.max_by
    ends = F.struct(*[F.coalesce(F.col(c), F.col(f"__loc_{c}")).alias(c) for c in columns])
    summary = local.groupBy(*keys, bucket).agg(pick(ends, rank).alias("__end"))
    bucket_order = F.col(bucket).desc_nulls_last() if reverse else F.col(bucket).asc_nulls_first()
    outer = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(UNBOUNDED, -1)
    summary = summary.select(
        *keys, bucket,
        *[F.last(f"__end.{c}", ignorenulls=True).over(outer).alias(f"__car_{c}") for c in columns])

    out = local.join(summary, [*keys, bucket], "left")
    for c in columns:
        filled = F.coalesce(F.col(f"__loc_{c}"), F.col(f"__car_{c}"))
        out = out.withColumn(c + suffix, filled)
    return out.drop(*[f"__loc_{c}" for c in columns], *[f"__car_{c}" for c in columns])


def next_row_value(df: DataFrame, value: Column, keys: Sequence[str], order: Sequence[str],
                   bucket: str, out: str) -> DataFrame:
    """``lead(value)`` per key in ``order``, crossing bucket edges.

    ``value`` must be non-null on every row (wrap several columns in a
    struct); the result is null only on the key's last row.
    """
    tmp = f"__val_{out}"
    staged = df.withColumn(tmp, value)
    staged = carry_last(staged, [tmp], keys, order, bucket, include_current=False, reverse=True)
    return staged.withColumnRenamed(tmp, out)


def row_index(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
              out: str = "row_index", total: str | None = None) -> DataFrame:
    """Number rows per key from 0 in ``order``; optionally add the key's row count.

    Row numbers inside each ``(keys, bucket)`` plus the running count of all
    earlier buckets of the key, so no task ever sees a whole key.
    """
    keys = list(keys)
    inner = Window.partitionBy(*keys, bucket).orderBy(*_order_cols(order, False))
    local = df.withColumn("__local", F.row_number().over(inner) - 1)
    counts = local.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("__bn"))
    outer = Window.partitionBy(*keys).orderBy(F.col(bucket).asc_nulls_first()).rowsBetween(UNBOUNDED, -1)
    counts = counts.select(*keys, bucket, "__bn",
                           F.coalesce(F.sum("__bn").over(outer), F.lit(0)).alias("__offset"))
    if total:
        counts = counts.withColumn(total, F.sum("__bn").over(Window.partitionBy(*keys)))
    res = local.join(counts, [*keys, bucket], "left")
    res = res.withColumn(out, (F.col("__local") + F.col("__offset")).cast("bigint"))
    return res.drop("__local", "__offset", "__bn")
