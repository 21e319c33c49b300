"""Stored feature tables in ORC, one table per modality.

Two layouts are read:

* a **plain table**: one Spark write into the table folder, complete when Spark's ``_SUCCESS``
  marker exists. One-shot builds write this layout and refuse to overwrite an existing folder.
  Later appends add batches below it.
* a **batched table**: the table folder holds one subfolder per append and a log (``_log``) of
  numbered versions, each a file that lists the batches of the table. An append becomes visible
  all at once, when its version is created. Only one run can create a version, so of two runs that
  append at once, the second sees what the first stored and leaves it out. A stopped run leaves a
  batch in no version, which is ignored. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import json
import time
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.schema import FEATURE_ROW_SCHEMA, MODALITIES
from insolelab.sources import storage

BATCH_PREFIX = "rows-"
LOG = "_log"


class Version(NamedTuple):
    """What a table's log says: the number of the latest version (0 for none) and its batches."""

    number: int
    batches: list[str]


def table_path(root: str, modality: str) -> str:
    return f"{root.rstrip('/')}/{modality}"


def write_table(rows: DataFrame, path: str) -> None:
    """Write a plain, unpartitioned ORC table; an existing target is an error and stays unchanged."""
    rows.write.mode("errorifexists").orc(path)


def latest_version(spark: SparkSession, path: str) -> Version:
    names = [n for n in storage.file_names(spark, f"{path.rstrip('/')}/{LOG}") if n.isdigit()]
    if not names:
        return Version(0, [])
    return Version(int(names[-1]), json.loads(storage.read_text(spark, f"{path.rstrip('/')}/{LOG}/{names[-1]}")))


def commit(spark: SparkSession, path: str, seen: Version, batches: list[str]) -> bool:
    """Make ``batches`` the table's next version, unless another run committed since ``seen``."""
    return storage.create_once(spark, f"{path.rstrip('/')}/{LOG}/{seen.number + 1:012d}", json.dumps(batches))


def committed_batches(spark: SparkSession, path: str) -> list[str]:
    return [f"{path.rstrip('/')}/{name}" for name in latest_version(spark, path).batches]


def is_stored(spark: SparkSession, path: str) -> bool:
    """True when the table is complete: a committed plain write or at least one version."""
    return storage.is_complete(spark, path) or latest_version(spark, path).number > 0


def read_feature_table(spark: SparkSession, path: str, version: Version | None = None) -> DataFrame | None:
    """The stored rows of a table, by default of its latest version, or None when nothing is committed.

    A plain table can have grown by later batches; both are read.
    """
    batches = (version or latest_version(spark, path)).batches
    parts = [path] * storage.is_complete(spark, path) + [f"{path.rstrip('/')}/{name}" for name in batches]
    if not parts:
        return None
    return spark.read.orc(parts)


def read_or_empty(spark: SparkSession, path: str) -> DataFrame:
    table = read_feature_table(spark, path)
    return table if table is not None else spark.createDataFrame([], FEATURE_ROW_SCHEMA)


def write_batch(rows: DataFrame, path: str) -> str:
    """Write rows as a batch that is in no version yet; returns its name."""
    name = f"{BATCH_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").orc(f"{path.rstrip('/')}/{name}")
    return name


def create_table(rows: DataFrame, path: str) -> bool:
    """Store rows as a new batched table, or return False if another run has stored it meanwhile."""
    batch = write_batch(rows, path)
    return commit(rows.sparkSession, path, Version(0, []), [batch])


def append_missing(rows: DataFrame, path: str) -> None:
    """Append the rows of recordings that the table does not hold yet.

    When another run commits first, the recordings it stored are left out in a new attempt.
    """
    spark = rows.sparkSession
    while True:
        seen = latest_version(spark, path)
        held = read_feature_table(spark, path, seen)
        new = rows if held is None else rows.join(held.select("recording_id"), "recording_id", "left_anti")
        if new.isEmpty() or commit(spark, path, seen, [*seen.batches, write_batch(new.select(rows.columns), path)]):
            return


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """Both modality tables of a store as one frame with a modality column."""
    parts = [
        read_or_empty(spark, table_path(root, m)).select(F.lit(m).alias("modality"), *FEATURE_ROW_SCHEMA.names)
        for m in MODALITIES
    ]
    both = reduce(DataFrame.unionByName, parts)
    return both.select("recording_id", "modality", *[n for n in FEATURE_ROW_SCHEMA.names if n != "recording_id"])


def write_store(rows: DataFrame, root: str) -> dict[str, str]:
    """Write feature rows with a modality column as two plain tables, one per modality.

    Both targets are checked before anything is written, so an existing table fails the job
    without writing the other one.
    """
    spark = rows.sparkSession
    paths = {m: table_path(root, m) for m in MODALITIES}
    existing = [p for p in paths.values() if storage.exists(spark, p)]
    if existing:
        raise FileExistsError(f"feature table already exists: {', '.join(existing)}")
    for modality, path in paths.items():
        write_table(rows.filter(F.col("modality") == modality).drop("modality"), path)
    return paths


def new_store_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for a store below the session's checkpoint folder."""
    return storage.fresh_path(storage.checkpoint_root(spark), name)

