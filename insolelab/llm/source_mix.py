"""Mixing sources to target weights by a low-discrepancy schedule.

Every source gets a weight, and from it a target in words, of at most three times what the source
holds. The documents of a source are shuffled and cut into blocks of nearly equal numbers of words.
The mix is a schedule of slots: slot ``i`` has the point ``i * golden ratio`` modulo 1, and the
source whose share of the unit interval holds that point fills the slot with its next block. Any
stretch of the schedule thus mixes the sources in their target proportions. A source that runs out
starts again, up to three times.

The block size follows the corpus size, so the schedule has about a million slots for any corpus, and
a few dozen more for every small source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insolelab.functions.joins import fresh_name, spread_lookup
from insolelab.functions.running import running_totals
from insolelab.llm.texts import WORD, document_key, stored

GOLDEN = 0.6180339887498949
MAX_REPEATS = 3
SLOTS = 1 << 20
WEIGHTS = (1, 2, 3)
#: Blocks of a source that has as many words, so that its target is met within a percent.
LEAST_BLOCKS = 64
CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, slots: int = SLOTS) -> DataFrame:
    """One row per source: its place in code-point order (null last), size, target, blocks and slots.

    The targets share the corpus size by weight. Where a target would exceed three times its
    source's size it stops there, and the others share the excess by weight. A source's slots are
    those of the schedule from ``lower`` up to ``upper``.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        F.lit(0).alias("mix"), F.isnull("source").alias("unnamed"), "source", "source_size")
    sources = running_totals(sources, ["mix"], [F.col("unnamed"), F.col("source")], {"source_no": F.lit(1)})
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (
        (F.col("source_no") - 1) % len(weights) + 1).cast("int"))).withColumn("most", MAX_REPEATS * F.col("source_size"))
    total, all_weights = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0))).first()
    # In order of size for their weight, the first sources stop at their most. The level is what
    # a unit of weight gets once they are out.
    for_weight = F.col("most") / F.col("weight")
    sources = running_totals(sources, ["mix"], [for_weight, F.col("source_no")], {"most_upto": F.col("most"), "weight_upto": F.col("weight")})
    level = (total - F.col("most_upto") + F.col("most")) / (all_weights - F.col("weight_upto") + F.col("weight"))
    level = sources.agg(F.max(F.when(for_weight >= level, level))).first()[0] or 0.0
    sources = sources.withColumn("target", F.least(F.col("most").cast("double"), level * F.col("weight")))
    size = F.col("source_size")
    blocks = F.greatest(F.lit(1), F.least(size, F.greatest(F.lit(LEAST_BLOCKS), F.round(size / max(1, -(-total // slots))))))
    sources = sources.withColumn("blocks", blocks.cast("long")).withColumn(
        "slots", F.when(size > 0, F.round(F.col("target") * F.col("blocks") / size)).otherwise(0).cast("long"))
    return running_totals(sources, ["mix"], [F.col("source_no")], {"upper": F.col("slots")}).select(
        "source", "source_no", "source_size", "target", "blocks", "slots", (F.col("upper") - F.col("slots")).alias("lower"), "upper")


def block_schedule(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """The mix in order: ``slot``, ``source_no``, ``block`` and ``repeat`` (0 for its first use).

    The points give a source its slots but for one or two. What it has too much is left out, and what
    it lacks comes last, so that small sources meet their targets too.
    """
    length, n = sources.agg(F.coalesce(F.max("upper"), F.lit(0)), F.count("*")).first()
    cells = max(CELLS, n)
    cell = lambda x: F.floor(x / length * cells) if length else F.lit(0)
    point = (((F.col("id") + 0.5) * GOLDEN) % 1.0) * length
    slots = spark.range(length).select(F.col("id").alias("slot"), point.alias("point")).withColumn(
        "cell", cell(F.col("point")))
    shares = sources.where("upper > lower").select(
        "source_no", "lower", "upper", F.explode(F.sequence(cell(F.col("lower")), cell(F.col("upper")))).alias("cell"))
    filled = slots.join(shares, "cell").where("point >= lower AND point < upper")
    filled = filled.select("slot", "source_no", (F.row_number().over(Window.partitionBy("source_no").orderBy("slot")) - 1).alias("turn"))
    given = filled.groupBy("source_no").agg(F.count("*").alias("given"))
    lacking = sources.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < slots").select(
        F.lit(length).cast("long").alias("slot"), "source_no", F.explode(F.sequence("given", F.col("slots") - 1)).alias("turn"))
    return filled.unionByName(lacking).join(sources.select("source_no", "blocks", "slots"), "source_no").where("turn < slots").select(
        "slot", "source_no", (F.col("turn") % F.col("blocks")).alias("block"), F.floor(F.col("turn") / F.col("blocks")).alias("repeat"))


def _key() -> Column:
    return document_key(F.col("doc_id"), F.col("source"), F.col("text"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, slots: int = SLOTS) -> DataFrame:
    """How much of every document the mix takes.

    Reads ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns one row per row of
    ``docs``: ``doc_id``, ``size`` (its words), ``source_size``, ``target`` (words wanted of its
    source), ``taken`` (its words in the mix, repeats counted) and ``copies`` (how often the mix
    takes the block in which the document begins). Null sources form one source. Documents without
    words take no part: they have ``taken`` 0 and one copy. An empty table gives an empty result.
    """
    return _mixed(spark, docs, weights, slots).drop("document_key")


def _mixed(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...], slots: int = SLOTS) -> DataFrame:
    """``mix_sources`` with the ``document_key`` of every row."""
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        _key().alias("document_key"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    sized = stored(spark, sized, "document-sizes")
    sources = stored(spark, source_targets(sized, weights, slots), "source-targets")
    uses = block_schedule(spark, sources).groupBy("source_no", "block").agg(F.count("*").alias("uses"))

    named = sized.withColumn("no_source", F.isnull("source")).withColumn("source", F.coalesce("source", F.lit("")))
    table = sources.select(F.isnull("source").alias("no_source"), F.coalesce("source", F.lit("")).alias("source"),
                           "source_no", "source_size", "target", "blocks")
    rows = spread_lookup(named, table, ["no_source", "source"], spread_by="document_key", how="inner")
    rows = stored(spark, _shuffled(rows, sized.count()).withColumn("row_id", F.monotonically_increasing_id()), "shuffled-documents")

    small, longer = F.expr("source_size div blocks"), F.expr("source_size % blocks")
    begin = lambda block: block * small + F.least(block, longer)
    holder = lambda word: F.when(word < longer * (small + 1), F.floor(word / (small + 1))).otherwise(
        longer + F.floor((word - longer * (small + 1)) / F.greatest(small, F.lit(1)))).cast("long")
    last = F.col("first_word") + F.greatest("size", F.lit(1)) - 1
    pieces = rows.withColumn("start", holder(F.col("first_word"))).withColumn(
        "block", F.explode(F.sequence("start", F.greatest("start", holder(last)))))
    words = F.least(F.col("first_word") + F.col("size"), begin(F.col("block") + 1)) - F.greatest(
        "first_word", begin(F.col("block")))
    used = pieces.withColumn("words", words).join(uses, ["source_no", "block"], "left")
    uses_here = F.coalesce("uses", F.lit(0))
    kept = ["row_id", "doc_id", "document_key", "size", "source_size", "target"]
    return used.groupBy(*kept).agg(
        F.sum(F.when(F.col("size") > 0, F.col("words") * uses_here).otherwise(0)).alias("taken"),
        F.max(F.when(F.col("size") == 0, 1).when(F.col("block") == F.col("start"), uses_here)).alias("copies"),
    ).drop("row_id")


def _shuffled(rows: DataFrame, n: int) -> DataFrame:
    """Each document's first word in its source's shuffled order.

    The order is by hashed key, as ids may repeat or be missing. Offsets are summed within groups of hashes and over the groups. With
    the square root of the number of documents as the number of groups, both sums stay short.
    """
    groups = math.isqrt(n) + 1
    rows = rows.withColumn("order", F.xxhash64("document_key")).withColumn(
        "group", F.pmod("order", F.lit(groups)))
    within = Window.partitionBy("source_no", "group").orderBy("order", "document_key").rowsBetween(
        Window.unboundedPreceding, 0)
    over = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, 0)
    before = rows.groupBy("source_no", "group").agg(F.sum("size").alias("words")).select(
        "source_no", "group", (F.sum("words").over(over) - F.col("words")).alias("before"))
    return rows.withColumn("upto", F.sum("size").over(within)).join(before, ["source_no", "group"]).select(
        "doc_id", "document_key", "size", "source_no", "source_size", "target", "blocks",
        (F.col("before") + F.col("upto") - F.col("size")).alias("first_word"))


def apply_mix(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``docs`` as the mix takes them: each document as often as its ``copies`` say.

    Rows equal in id, source and text are taken as often as the one of them with most copies.
    """
    key, times = (fresh_name(docs.columns, c) for c in ("document_key", "copies"))
    copies = _mixed(spark, docs, weights).groupBy(F.col("document_key").alias(key)).agg(
        F.max("copies").alias(times)).where(F.col(times) > 0)
    return docs.select("*", _key().alias(key)).join(copies, key).withColumn(
        times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*[F.col(f"`{c}`") for c in docs.columns])
