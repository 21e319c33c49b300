"""Exact order statistics (k-th smallest value per group) without sorting a group in one task.

``percentile_disc`` or a window ordered within each group sorts the whole group in one task. Here
the groups may hold billions of values, so a bracket around each wanted value is narrowed in rounds:

1. A grouped ``percentile_approx`` of the values inside the bracket (bounded memory per group, combined
   map-side) gives evenly ranked border values. Those next to the wanted rank make a new bracket, which
   holds about a three-hundredth of the old one.
2. One aggregate counts the values below and up to the new borders. It proves that the wanted value
   lies between them. A border that fails the proof stays where it was, so the answer is exact whatever
   the sketch returned.

When at most about ``PICKED`` values are left, they are counted per distinct value, and a window over
these picks the wanted one. Small groups need no round at all.

Every value is one row in all rounds: the brackets of all targets are one row per group. Callers restrict
groups to a known, small domain (for example two modalities times 31 columns), which is what makes
broadcasting that table safe.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insolelab.functions.columns import any_of

#: Values of a group that one task may sort.
PICKED = 100_000
DEFAULT_ACCURACY = 10_000
#: Rounds where the size of the groups is not known, enough for ten billion values each.
DEFAULT_ROUNDS = 2


@dataclass(frozen=True)
class Target:
    """A wanted order statistic: ``rank(n)`` gives the 1-based rank k for a group of n values."""

    name: str
    rank: Callable[[Column], Column]


def _inside(v: Column, bracket: Column) -> Column:
    above = bracket["lo"].isNull() | (v >= bracket["lo"])
    return above & (bracket["hi"].isNull() | (v <= bracket["hi"]))


def _narrowed(values: DataFrame, keys: list[str], value: str, brackets: DataFrame, targets: int, accuracy: int) -> DataFrame:
    """One round: the same brackets, proven to hold their values in fewer others.

    The brackets are among the grouping keys, so they travel through the aggregates: a sketch computed
    a second time may differ.
    """
    v, steps = F.col(value), max(4, accuracy // 10)
    bracket = [F.col("brackets")[i] for i in range(targets)]
    ranked = values.join(F.broadcast(brackets), keys).groupBy(*keys, "n", "brackets").agg(*[
        F.percentile_approx(F.when(_inside(v, b), v), [j / steps for j in range(steps + 1)], accuracy).alias(f"borders_{i}")
        for i, b in enumerate(bracket)])
    # The step in which the wanted value should lie, and one more on both sides.
    step = [F.floor(steps * (b["k"] - b["below"] - 1) / b["held"]).cast("int") for b in bracket]
    tried = F.array(*[
        F.struct(F.get(f"borders_{i}", F.greatest(step[i] - 1, F.lit(0))).alias("lo"),
                 F.get(f"borders_{i}", F.least(step[i] + 2, F.lit(steps))).alias("hi")) for i in range(targets)])
    ranked = ranked.select(*keys, "n", "brackets", tried.alias("tried"))
    new = [F.col("tried")[i] for i in range(targets)]
    counted = values.join(F.broadcast(ranked), keys).groupBy(*keys, "n", "brackets", "tried").agg(
        *[F.count_if(v < t["lo"]).alias(f"below_{i}") for i, t in enumerate(new)],
        *[F.count_if(v <= t["hi"]).alias(f"upto_{i}") for i, t in enumerate(new)])

    def proven(i: int) -> Column:
        old, below, upto = bracket[i], F.col(f"below_{i}"), F.col(f"upto_{i}")
        low, high = below < old["k"], upto >= old["k"]
        start, end = F.when(low, below).otherwise(old["below"]), F.when(high, upto).otherwise(old["below"] + old["held"])
        return F.struct(old["target"].alias("target"), old["k"].alias("k"),
                        F.when(low, new[i]["lo"]).otherwise(old["lo"]).alias("lo"),
                        F.when(high, new[i]["hi"]).otherwise(old["hi"]).alias("hi"),
                        start.alias("below"), (end - start).alias("held"))

    return counted.select(*keys, "n", F.array(*[proven(i) for i in range(targets)]).alias("brackets"))


def rounds_for(at_most: int | None, accuracy: int = DEFAULT_ACCURACY, picked: int = PICKED) -> int:
    """Rounds that groups of at most this many values need."""
    if at_most is None:
        return DEFAULT_ROUNDS
    rounds = 0
    while at_most > picked:
        at_most, rounds = at_most * 3 // max(4, accuracy // 10), rounds + 1
    return rounds


def order_statistics(
    values: DataFrame,
    keys: list[str],
    value: str,
    targets: list[Target],
    at_most: int | None = None,
    accuracy: int = DEFAULT_ACCURACY,
    picked: int = PICKED,
) -> DataFrame:
    """k-th smallest ``value`` per group of ``keys`` for each target.

    ``values`` must hold no NULL (and no NaN) in ``value``. ``at_most`` is a known bound on the values of
    a group; it only saves rounds. Groups where the rank is below 1 get no row.
    Columns: keys..., target, n, k, below (values strictly smaller than the answer), value.
    """
    v = F.col(value)
    nothing = F.lit(None).cast(values.schema[value].dataType)
    whole = F.array(*[
        F.struct(F.lit(t.name).alias("target"), t.rank(F.col("n")).cast("bigint").alias("k"), nothing.alias("lo"),
                 nothing.alias("hi"), F.lit(0).cast("bigint").alias("below"), F.col("n").alias("held")) for t in targets])
    brackets = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(*keys, "n", whole.alias("brackets"))
    for _ in range(rounds_for(at_most, accuracy, picked)):
        brackets = _narrowed(values, keys, value, brackets, len(targets), accuracy)

    left = values.join(F.broadcast(brackets), keys).where(any_of(_inside(v, F.col("brackets")[i]) for i in range(len(targets))))
    distinct = left.groupBy(*keys, "n", "brackets", value).agg(F.count(F.lit(1)).alias("copies"))
    held = distinct.select(*keys, "n", value, "copies", F.explode("brackets").alias("bracket")).where(
        _inside(v, F.col("bracket")) & (F.col("bracket.k") >= 1)).select(*keys, "bracket.target", "n", "bracket.k", "bracket.below", value, "copies")
    order = Window.partitionBy(*keys, "target").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("below") + F.sum("copies").over(order)
    # The first value whose running count reaches the rank.
    return held.withColumn("upto", upto).where((F.col("upto") >= F.col("k")) & (F.col("upto") - F.col("copies") < F.col("k"))).select(
        *keys, "target", "n", "k", (F.col("upto") - F.col("copies")).alias("below"), value)
