"""As-of joins as a union plus a bucketed window.

Spark has no keyed as-of join. Both sides are stacked into one frame, the
right side's payload is packed into one struct (so its null fields are never
filled from another row), and :func:`carry_last` carries the nearest right
struct to every left row. Time is bucketed by calendar day, so the work is
spread over (key, day) windows and a tiny per-day summary carries matches
across nights, weekends and holidays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import carry_last


def asof_join(left: DataFrame, right: DataFrame, left_time: str, right_time: str,
              direction: str = "backward", keys: Sequence[str] = (),
              right_tiebreak: Sequence[str] = (), payload: Sequence[str] | None = None) -> DataFrame:
    """Give every left row the nearest right row in time, equal times allowed, no tolerance.

    ``backward`` takes the latest right row at or before the left time (among
    equal right times, the greatest ``right_tiebreak``); ``forward`` takes the
    earliest right row at or after it (among equal times, the smallest).
    Every left row is kept; unmatched rows get NULL payload columns.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    keys = list(keys)
    payload = list(payload) if payload is not None else [c for c in right.columns if c not in keys]
    backward = direction == "backward"
    left_tag, right_tag = (1, 0) if backward else (0, 1)
    tbs = [f"__tb{i}" for i in range(len(right_tiebreak))]

    r = right.where(F.col(right_time).isNotNull()).select(
        *keys, F.col(right_time).alias("__t"), F.lit(right_tag).alias("__tag"),
        *[F.col(c).alias(t) for c, t in zip(right_tiebreak, tbs)],
        F.struct(*[F.col(c) for c in payload]).alias("__r"))
    struct_type = r.schema["__r"].dataType
    lcols = left.columns
    l_ = left.select(*[F.col(c) for c in lcols], F.col(left_time).alias("__t"),
                     F.lit(left_tag).alias("__tag"), F.lit(None).cast(struct_type).alias("__r"))
    stacked = l_.unionByName(r, allowMissingColumns=True).withColumn("__b", F.to_date("__t"))
    carried = carry_last(stacked, ["__r"], keys, ["__t", "__tag", *tbs], "__b",
                         include_current=True, reverse=not backward)
    return (carried.where(F.col("__tag") == left_tag)
            .select(*[F.col(c) for c in lcols], *[F.col(f"__r.{c}").alias(c) for c in payload]))
