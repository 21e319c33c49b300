"""Committed per-batch output folders for ``foreachBatch`` sinks.

``foreachBatch`` runs at least once per batch id: after a failure a batch can run again. Each run
writes its own folder ``epoch-<id>-<attempt>`` with Spark's commit marker, and a batch id that
already has a committed folder is skipped, so a replay neither loses nor repeats output and
nothing is ever overwritten. Readers take only committed folders and keep, per key, the row of
the latest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insolelab.sources import storage

PREFIX = "epoch-"


def _epoch_of(folder: str) -> int:
    return int(folder.rstrip("/").rsplit("/", 1)[-1][len(PREFIX):].split("-", 1)[0])


def committed_epochs(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id -> one committed folder of that batch."""
    out: dict[int, str] = {}
    for folder in storage.subdirectories(spark, root):
        name = folder.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith(PREFIX) and storage.is_complete(spark, folder):
            out.setdefault(_epoch_of(folder), folder)
    return out


def write_epoch(batch: DataFrame, root: str, epoch: int, fmt: str = "orc") -> str | None:
    """Write one micro-batch's rows with an ``epoch`` column, unless that batch is committed."""
    spark = batch.sparkSession
    if epoch in committed_epochs(spark, root):
        return None
    folder = f"{root.rstrip('/')}/{PREFIX}{epoch:012d}-{uuid.uuid4().hex[:12]}"
    batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("errorifexists").format(fmt).save(folder)
    return folder


def read_epochs(spark: SparkSession, root: str, fmt: str = "orc") -> DataFrame | None:
    folders = list(committed_epochs(spark, root).values())
    if not folders:
        return None
    return spark.read.format(fmt).load(folders)


def latest_per_key(spark: SparkSession, root: str, keys: list[str], fmt: str = "orc") -> DataFrame:
    """Per key, the row of the latest committed batch (a handful of rows per key)."""
    rows = read_epochs(spark, root, fmt)
    if rows is None:
        raise FileNotFoundError(f"no committed batches under {root}")
    order = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return rows.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") == 1).drop("_n", "epoch")
