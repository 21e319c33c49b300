"""Helpers that the text operators share: reading text as bytes, storing intermediate tables, and
keeping chosen documents."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.functions.joins import fresh_name
from insolelab.sources.storage import checkpoint_root, fresh_path

#: Runs of ASCII white space, the separators of words. ``bytes.split()`` splits at the same bytes.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once below the cluster's shared checkpoint folder and read back.

    Later steps then neither recompute the rows nor depend on the executors that made them.
    """
    path = fresh_path(checkpoint_root(spark), name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Tables that are stored inside this block pass their rows to Python in batches of ``rows``.

    For steps that keep a model in memory beside the texts. The session's setting returns after it.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def document_key(*values: Column) -> Column:
    """One text for each combination of values, for telling rows apart whose ids repeat or are missing.

    It is a SHA-256 digest; null differs from an empty text.
    """
    return F.sha2(F.concat(*[F.coalesce(F.sha2(v.cast("string").cast("binary"), 256), F.lit("-")) for v in values]).cast("binary"), 256)


def keep_documents(docs: DataFrame, key: Column, chosen: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in the column ``document_key`` of ``chosen``.

    With ``once``, of rows that repeat a key only one stays, the same for any order of the rows.
    """
    name = fresh_name(docs.columns, "document_key")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.select("*", key.alias(name))
    if once:
        # An aggregate merges the copies of a row before they move, so that many do not meet in one task.
        keyed = keyed.groupBy(name).agg(F.min_by(F.struct(*columns), F.xxhash64(F.struct(*columns).cast("string"))).alias("row"))
        columns = [F.col("row").getField(c).alias(c) for c in docs.columns]
    return keyed.join(chosen.select(F.col("document_key").alias(name)), name, "left_semi").select(*columns)
