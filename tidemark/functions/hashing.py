"""Stable hashes shared by feature hashing and id-based sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_unsigned(text: Column) -> Column:
    """The first 8 hex digits of the MD5 of the UTF-8 text, as an unsigned 32-bit number."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def md5_prefix_signed(text: Column) -> Column:
    """The same 32 bits read as a signed two's-complement integer."""
    return (md5_prefix_unsigned(text) + F.lit(2**31)) % F.lit(2**32) - F.lit(2**31)


def bucket_and_sign(h: Column, n_features: int) -> tuple[Column, Column]:
    """Feature-hashing bucket ``abs(h) mod n`` and sign (+1 for h >= 0, else -1) of a signed hash."""
    return (F.abs(h) % F.lit(n_features)).cast("int"), F.when(h >= 0, F.lit(1.0)).otherwise(F.lit(-1.0))


def signed_bucket(text: Column, n_features: int) -> tuple[Column, Column]:
    """:func:`bucket_and_sign` of a text's own hash."""
    return bucket_and_sign(md5_prefix_signed(text), n_features)
