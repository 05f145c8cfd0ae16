"""Sparse random projection: wide sparse vectors to a few hundred dense numbers.

Every input is added, with a random sign, to a few of the outputs. Distances and
linear signals survive well enough for a linear model, whose sums of products then
have a fixed, small size. Inputs are told apart by hashes, so nothing is stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(entries: DataFrame, keys: Sequence[str], width: int, index: str = "bucket", value: str = "value",
            copies: int = 4, seed: int = 11) -> DataFrame:
    """``keys, features``: the entries ``(keys, index, value)`` of each vector as an array of ``width`` numbers."""
    spread = entries.select(*keys, value, F.explode(F.transform(F.sequence(F.lit(1), F.lit(copies)), lambda c: F.xxhash64(index, c, F.lit(seed)))).alias("hash"))
    sign = F.when(F.col("hash") > 0, F.col(value)).otherwise(-F.col(value)) / copies ** 0.5
    sums = spread.groupBy(*keys, F.pmod("hash", F.lit(width)).cast("int").alias("place")).agg(F.sum(sign).alias("sum"))
    # At most ``width`` entries for each vector.
    dense = sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("place", "sum"))).alias("sums"))
    return dense.select(*keys, F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: F.coalesce(F.try_element_at("sums", k), F.lit(0.0))).alias("features"))
