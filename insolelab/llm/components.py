"""Connected components of a large graph by random contraction.

In every round each node moves to the neighbour that comes first in that round's random order, and
the links are rewritten between the nodes moved to. A constant share of the nodes disappears each
round, also in long chains, so a few rounds suffice. Each round is stored, so a lost executor costs
no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.functions.joins import spread_lookup
from insolelab.llm.texts import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Nodes of ``links`` (columns ``a`` and ``b``, long) with the ``component`` they belong to.

    ``component`` is one of the component's nodes. Links from a node to itself are ignored, and
    nodes without other links do not appear.
    """
    links = _tidy(links)
    rounds: list[DataFrame] = []
    while True:
        links = stored(spark, links, "component-links")
        if links.isEmpty():
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both = both.unionByName(both.select("a", F.col("a").alias("b")))
        order = F.xxhash64("b", F.lit(len(rounds)))
        moves = stored(spark, both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", order).alias("to")),
                       "component-moves")
        rounds.append(moves)
        for end, other in (("a", "b"), ("b", "a")):
            table = moves.select(F.col("node").alias(end), F.col("to").alias("moved"))
            links = spread_lookup(links, table, [end], spread_by=other, how="inner").select(
                F.col("moved").alias(end), other)
        links = _tidy(links)
    if not rounds:
        return spark.createDataFrame([], "node long, component long")
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("to"), F.col("to").alias("last"))
        found = spread_lookup(rounds.pop(), later, ["to"], spread_by="node").select(
            "node", F.coalesce("last", "to").alias("to"))
    return found.select("node", F.col("to").alias("component"))


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, smaller node first, without links from a node to itself."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
