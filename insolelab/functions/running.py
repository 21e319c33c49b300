"""Running totals of long groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insolelab.functions.joins import fresh_name


def running_totals(rows: DataFrame, keys: list[str], order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """``rows`` with running sums within each group of ``keys`` in the given order, the row itself included.

    Rows are dealt over partitions by ranges of the order and stored there. Each partition sums up its
    own part of a group, and the state at its start comes from a small table with one row per group and
    partition. ``order`` must tell the rows of a group apart; keys are never null.
    """
    block = fresh_name([*rows.columns, *totals], "block")
    ranged = rows.repartitionByRange(*keys, *order).withColumn(block, F.spark_partition_id()).checkpoint(eager=True)
    here = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    start = ranged.groupBy(*keys, block).agg(*[F.sum(c).alias(f"{name}__here") for name, c in totals.items()]).select(
        *keys, block, *[F.coalesce(F.sum(f"{name}__here").over(earlier), F.lit(0)).alias(f"{name}__before") for name in totals])
    summed = ranged.select("*", *[F.sum(c).over(here).alias(f"{name}__upto") for name, c in totals.items()])
    return summed.join(start, [*keys, block]).select(
        *rows.columns, *[(F.col(f"{name}__before") + F.col(f"{name}__upto")).alias(name) for name in totals])
