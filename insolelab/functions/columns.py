"""Column expressions shared by the operators. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(c: str | Column) -> Column:
    """True when a double value is null or NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)


def valid_number(c: str | Column) -> Column:
    """The value itself, or NULL when it is NaN, so aggregates skip NaN like NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def count_true(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a + b, [c.cast("int") for c in conditions])


def clamp_negative(c: str | Column) -> Column:
    """Negative values become 0; NULL stays NULL (unlike ``greatest(x, 0)``)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < 0, F.lit(0.0)).otherwise(col)


def two_decimals(c: str | Column) -> Column:
    """Text with exactly two decimals, rounding half away from zero.

    Java's ``%.2f`` rounds the shortest decimal form half up and keeps the sign of a negative
    value that rounds to zero ('-0.00'), as the correlation report always showed it.
    """
    col = F.col(c) if isinstance(c, str) else c
    # Java formats a null argument as the text "null" cut to the precision ("nu"): keep NULL.
    return F.when(col.isNotNull(), F.format_string("%.2f", col))


def unit_hash(seed: int | Column, key: str | Column) -> Column:
    """A reproducible pseudo-random number in [0, 2^60) from a seed and a key.

    The first 15 hex digits of ``md5('<seed>:<key>')``: it depends only on the seed and the key,
    never on partitioning or row order, and any SQL engine with ``md5`` can recompute it.
    """
    seed_col = F.lit(str(seed)) if isinstance(seed, int) else seed.cast("string")
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(seed_col, F.lit(":"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


HASH_RANGE = float(16**15)
