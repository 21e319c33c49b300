"""Joins that stay even when one key holds a large part of all rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def fresh_name(taken: list[str], name: str) -> str:
    """``name``, lengthened until no column in ``taken`` has it (Spark ignores case)."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name += "_"
    return name


def spread_lookup(rows: DataFrame, table: DataFrame, keys: list[str], spread_by: str, parts: int = 16,
                  how: str = "left") -> DataFrame:
    """Join ``rows`` with ``table``, which has one row per key, without gathering a hot key's rows.

    The rows of a key are dealt over ``parts`` partitions by their ``spread_by`` column, and each
    row of ``table`` is repeated for every part.
    """
    part = fresh_name([*rows.columns, *table.columns], "part")
    dealt = rows.withColumn(part, F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    repeated = table.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(repeated, [*keys, part], how).drop(part)


class KeyParts:
    """Deals the rows of long keys over several parts, in proportion to their number.

    After one shuffle by key and part (:meth:`spread`), rows can be grouped within a key and joined
    with tables that have one row per key (:meth:`join`) without moving again. No part holds much more
    than one of ``pieces`` equal shares of all rows, however many keys there are and however long one is.
    """

    def __init__(self, rows: DataFrame, key: str, pieces: int | None = None) -> None:
        spark = rows.sparkSession
        self.key, self.part = key, fresh_name([key], "part_of_key")
        self.pieces = pieces or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        share = max(1, math.ceil(rows.count() / self.pieces))
        # Fewer than ``pieces`` keys can have more rows than an equal share.
        long = rows.groupBy(key).count().where(F.col("count") > share).select(
            key, F.ceil(F.col("count") / share).cast("int").alias("parts_of_key")).collect()
        self.long = F.broadcast(spark.createDataFrame(long, StructType([rows.schema[key], StructField("parts_of_key", IntegerType())])))

    def spread(self, rows: DataFrame, by: str) -> DataFrame:
        """``rows`` with the column ``part``, shuffled by key and part; ``by`` tells the rows of a key apart."""
        parts = F.coalesce("parts_of_key", F.lit(1))
        dealt = rows.join(self.long, self.key, "left").withColumn(
            self.part, F.when(parts > 1, F.pmod(F.xxhash64(by), parts).cast("int")).otherwise(0)).drop("parts_of_key")
        return dealt.repartition(self.key, self.part)

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join spread ``rows`` with ``table``, which has one row per key; only ``table`` moves."""
        repeated = table.join(self.long, self.key, "left").withColumn(
            self.part, F.explode(F.sequence(F.lit(0), F.coalesce("parts_of_key", F.lit(1)) - 1))).drop("parts_of_key")
        return rows.join(repeated.hint("shuffle_hash"), [self.key, self.part], how)
