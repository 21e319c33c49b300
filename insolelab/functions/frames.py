"""Whole-frame helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types whose aggregation buffer has a fixed width, which keeps a grouped aggregate hash-based.
_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                T.DateType, T.TimestampType, T.TimestampNTZType)


def distinct_by_key(df: DataFrame, keys: list[str], extra: list[Column] | None = None) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are exact copies.

    A grouped aggregate shuffled on the key (combined map-side first). Fixed-width columns take
    ``max``, which returns the copies' common value and, unlike ``first``, is deterministic;
    variable-width columns (strings) join the grouping keys instead, which yields the same groups
    because copies are equal, and keeps the aggregate hash-based rather than sort-based.
    ``extra`` aggregates (for example a copy count) are added after the columns.
    Column order is preserved.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    others = [c for c in df.columns if c not in keys]
    grouped = [c for c in others if not isinstance(types[c], _FIXED_WIDTH)]
    aggregated = [c for c in others if c not in grouped]
    out = df.groupBy(*keys, *grouped).agg(*[F.max(c).alias(c) for c in aggregated], *(extra or []))
    return out.select(*df.columns, *[c for c in out.columns if c not in df.columns])
