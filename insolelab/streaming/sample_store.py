"""A store of streamed samples whose many small batches are merged while the stream keeps running.

Every micro-batch adds a folder of rows, and a log of numbered versions lists the folders that make up
the store. A merge writes the rows of some folders as one and replaces them in the next version, so a
reader finds every row once at any time, whichever version it started with. Samples that arrive in several
batches count once.

Folder names carry the number of the latest batch they hold. A batch that a restarted stream repeats is
thus known and left out, also after it has been merged. What a stopped run leaves is in no version and
ignored. Nothing is deleted here: :func:`merge` returns the folders that it replaced.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from insolelab.functions.frames import distinct_by_key
from insolelab.schema import SHEET_ROW_SCHEMA
from insolelab.sources import storage
from insolelab.sources.feature_store import commit, latest_version

KEY = ["recording_id", "row_no"]
BATCH, MERGED = "batch", "merged"
#: Stored bytes that a merge aims at for each file.
FILE_BYTES = 128 << 20
SECONDS_BETWEEN_MERGES = 10


def _new_folder(kind: str, last_batch: int) -> str:
    return f"{kind}-{last_batch:012d}-{uuid.uuid4().hex[:12]}"


def _last_batch(folders: list[str]) -> int:
    return max((int(name.split("-")[1]) for name in folders), default=-1)


def _change(spark: SparkSession, root: str, change: Callable[[list[str]], list[str] | None]) -> bool:
    """Commit the folders that ``change`` makes of the current ones, or return False if it makes None.

    It is asked again whenever another run commits first.
    """
    while True:
        seen = latest_version(spark, root)
        folders = change(seen.batches)
        if folders is None:
            return False
        if commit(spark, root, seen, folders):
            return True


def _rows(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    return spark.read.schema(SHEET_ROW_SCHEMA).orc([f"{root}/{name}" for name in folders])


def append(batch: DataFrame, root: str, number: int) -> None:
    """Store the stream's micro-batch ``number``, unless the store already holds it."""
    spark = batch.sparkSession
    if number <= _last_batch(latest_version(spark, root).batches):
        return
    name = _new_folder(BATCH, number)
    batch.write.mode("errorifexists").orc(f"{root}/{name}")
    _change(spark, root, lambda now: [*now, name] if number > _last_batch(now) else None)


def due_for_merge(sizes: list[int]) -> int:
    """How many of the latest folders to merge, given the sizes of all from the oldest to the latest.

    A folder joins in once those after it exceed half its size, so that batches of similar size do. Both
    the number of folders and the times that a row is rewritten thus grow with the logarithm of the store.
    """
    due = later = 0
    for count, size in enumerate(reversed(sizes), 1):
        if size < 2 * later:
            due = count
        later += size
    return due if due > 1 else 0


def merge(spark: SparkSession, root: str, whole: bool = False) -> list[str]:
    """Merge the folders that are due, or the ``whole`` store, while batches keep arriving.

    Rows are ordered by recording and sample, so readers of single recordings skip most files. Returns
    the paths of the replaced folders, which can be deleted once no reader uses them; none if nothing was
    due or another merge was first.
    """
    folders = latest_version(spark, root).batches
    sizes = [storage.total_bytes(spark, f"{root}/{name}") for name in folders]
    if whole:
        due = [] if len(folders) == 1 and folders[0].startswith(MERGED) else folders
    else:
        due = folders[len(folders) - due_for_merge(sizes):]
    if not due:
        return []
    name = _new_folder(MERGED, _last_batch(due))
    files = max(1, math.ceil(sum(sizes[-len(due):]) / FILE_BYTES))
    # Copies meet in the same range, so they are dropped without another shuffle.
    ranges = _rows(spark, root, due).repartitionByRange(files, *KEY)
    distinct_by_key(ranges, KEY).sortWithinPartitions(*KEY).write.mode("errorifexists").orc(f"{root}/{name}")

    def replaced(now: list[str]) -> list[str] | None:
        if not set(due) <= set(now):
            return None
        place = now.index(due[0])
        return [*now[:place], name, *now[place + len(due):]]

    return [f"{root}/{old}" for old in due] if _change(spark, root, replaced) else []


def read_samples(spark: SparkSession, root: str) -> DataFrame:
    """Every stored sample once, in the layout of sheet rows, as of the latest version."""
    root = root.rstrip("/")
    folders = latest_version(spark, root).batches
    if not folders:
        return spark.createDataFrame([], SHEET_ROW_SCHEMA)
    rows = _rows(spark, root, folders)
    return rows if len(folders) == 1 and folders[0].startswith(MERGED) else distinct_by_key(rows, KEY)


def start(spark: SparkSession, source_dir: str, root: str, file_filter: str = "*.parquet",
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start storing the sheet-row files that arrive in ``source_dir``."""
    root = root.rstrip("/")
    reader = spark.readStream.schema(SHEET_ROW_SCHEMA).option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(lambda batch, number: append(batch, root, number))
    writer = writer.option("checkpointLocation", f"{root}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def merge_while_running(spark: SparkSession, query: StreamingQuery, root: str,
                        seconds: float = SECONDS_BETWEEN_MERGES) -> None:
    """Merge what is due every few seconds until the stream ends."""
    while not query.awaitTermination(seconds):
        merge(spark, root.rstrip("/"))


def run_to_completion(spark: SparkSession, source_dir: str, root: str, file_filter: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Store every sheet-row file available now, merge the whole store, and return its samples."""
    merge_while_running(spark, start(spark, source_dir, root, file_filter, max_files_per_trigger), root)
    merge(spark, root.rstrip("/"), whole=True)
    return read_samples(spark, root)
