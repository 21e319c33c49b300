"""Feature tables kept current while sheet rows stream in.

A recording's features depend on all of its samples (its peak decides rescaling, its statistics
bound the outlier filter), so they cannot be updated from a batch alone. Each micro-batch:

1. appends its raw rows to a row store: one committed folder per batch, replay-safe, and inside
   it one partition per hash bucket of recording_id,
2. collects the recordings (and buckets) it touched,
3. recomputes the feature rows of exactly those recordings from all of their stored rows
   (repeated rows count once), reading only the touched buckets of committed batches, so a
   batch's work does not grow with the whole history, and
4. writes them, plus a tombstone for a modality a recording no longer has, as that batch's
   committed update.

The current tables are the latest update per (recording_id, modality). Source offsets live in
the query's checkpoint folder, so a restart resumes where it stopped; a replayed batch finds its
committed folders and writes nothing twice. Listing and cohort lookup are static inputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from insolelab.functions.sizing import DEFAULT_BROADCAST_ROWS, bounded_row_count
from insolelab.plans.cohort_pipeline import CohortData
from insolelab.schema import FEATURES, MODALITIES, SHEET_ROW_SCHEMA
from insolelab.sources import storage
from insolelab.streaming.epochs import latest_per_key, write_epoch

# Hash buckets of recording_id in the raw row store; a batch rereads only the buckets it touched.
ROW_BUCKETS = 1024
# Writers per bucket and batch: bounds the files per batch while a hot recording's bucket is still
# written by several tasks.
WRITERS_PER_BUCKET = 8
# Raw rows that one task sorts by bucket and writes, on average. A batch too large for the session's usual
# number of partitions gets more of them.
ROWS_PER_WRITER = 250_000


# Raw rows as stored, with the two partition columns; typed explicitly, never inferred.
_STORED_ROW_SCHEMA = T.StructType(
    SHEET_ROW_SCHEMA.fields + [T.StructField("batch", T.StringType()), T.StructField("bucket", T.IntegerType())]
)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("recording_id"), F.lit(ROW_BUCKETS)).cast("int")


def _committed_row_batches(spark: SparkSession, rows_root: str) -> dict[int, str]:
    """Batch id -> partition value (``<id>-<attempt>``) of one committed raw-row folder."""
    out: dict[int, str] = {}
    for folder in storage.subdirectories(spark, rows_root):
        name = folder.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith("batch=") and storage.is_complete(spark, folder):
            value = name[len("batch="):]
            out.setdefault(int(value.split("-", 1)[0]), value)
    return out


def _append_rows(spark: SparkSession, batch: DataFrame, rows_root: str, epoch: int) -> str:
    """Store a micro-batch's raw rows once, partitioned by bucket; returns its partition value."""
    committed = _committed_row_batches(spark, rows_root)
    if epoch in committed:
        return committed[epoch]
    value = f"{epoch:012d}-{uuid.uuid4().hex[:12]}"
    salt = F.pmod(F.xxhash64("row_no"), F.lit(WRITERS_PER_BUCKET))
    writers = -(-batch.count() // ROWS_PER_WRITER)
    more = [writers] if writers > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    rows = batch.withColumn("bucket", _bucket()).repartition(*more, "bucket", salt)
    rows.write.mode("errorifexists").partitionBy("bucket").orc(f"{rows_root}/batch={value}")
    return value


def _update_batch(spark: SparkSession, workbooks: DataFrame, cohorts: DataFrame, root: str, batch: DataFrame,
                  epoch: int) -> None:
    rows_root = f"{root}/sheet_rows"
    value = _append_rows(spark, batch, rows_root, epoch)
    stored = spark.read.schema(_STORED_ROW_SCHEMA).orc(rows_root)
    mine = stored.filter(F.col("batch") == value)
    touched = mine.select("recording_id").distinct()
    # At most ROW_BUCKETS values: the list prunes the store's partitions.
    buckets = [r.bucket for r in mine.select("bucket").distinct().collect()]
    if not buckets:
        return
    if bounded_row_count(touched, DEFAULT_BROADCAST_ROWS) is not None:
        touched = F.broadcast(touched)
    committed = list(_committed_row_batches(spark, rows_root).values())
    all_rows = (
        stored.filter(F.col("batch").isin(committed) & F.col("bucket").isin(buckets))
        .drop("batch", "bucket")
        .join(touched, "recording_id", "left_semi")
    )
    data = CohortData(workbooks=workbooks, cohorts=cohorts, sheet_rows=all_rows, warn_empty=False)
    features = data.feature_rows().withColumn("present", F.lit(True))
    touched_recordings = data.recordings.join(touched, "recording_id", "left_semi").select("recording_id", "label")
    every_modality = touched_recordings.select(
        "recording_id", F.explode(F.array(*[F.lit(m) for m in MODALITIES])).alias("modality"), "label"
    )
    gone = every_modality.join(features.select("recording_id", "modality"), ["recording_id", "modality"], "left_anti")
    tombstones = gone.select(
        "recording_id", "modality", *[F.lit(None).cast("double").alias(f) for f in FEATURES], "label",
        F.lit(False).alias("present"),
    )
    write_epoch(features.unionByName(tombstones), f"{root}/features", epoch)


def start(spark: SparkSession, data_dir_or_tables, source_dir: str, root: str, file_filter: str = "*.parquet",
          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest stream over the sheet-row files in ``source_dir``.

    ``data_dir_or_tables`` is the folder of the static inputs or a (workbooks, cohorts) pair.
    Returns the running StreamingQuery.
    """
    if isinstance(data_dir_or_tables, str):
        static = CohortData.from_dir(spark, data_dir_or_tables)
        workbooks, cohorts = static.workbooks, static.cohorts
    else:
        workbooks, cohorts = data_dir_or_tables
    root = root.rstrip("/")
    reader = spark.readStream.schema(SHEET_ROW_SCHEMA).option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_dir)

    def update(batch: DataFrame, epoch: int) -> None:
        _update_batch(spark, workbooks, cohorts, root, batch, epoch)

    writer = rows.writeStream.foreachBatch(update).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature tables as of the last committed batch, both modalities.

    Columns: recording_id, modality, the 30 features, label.
    """
    latest = latest_per_key(spark, f"{root.rstrip('/')}/features", ["recording_id", "modality"])
    return latest.filter(F.col("present")).select("recording_id", "modality", *FEATURES, "label")


def run_to_completion(spark: SparkSession, data_dir: str, source_dir: str, root: str,
                      file_filter: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every sheet-row file available now, then return the current feature rows."""
    query = start(spark, data_dir, source_dir, root, file_filter, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    return current_features(spark, root)
