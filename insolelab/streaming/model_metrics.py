"""Per-run, per-model metrics maintained while prediction logs stream in.

Structured Streaming keeps the progress: the source offsets, the set of score ids already counted
(stateful de-duplication, so a repeated log counts once) and the running confusion cells per run
and model all live in the query's checkpoint folder, so a restart resumes without loss or double
counting. No watermark is set, because logs may arrive weeks late and must never be dropped; the
de-duplication state therefore holds every score id seen, which a RocksDB state store keeps on
disk on a large cluster.

Each micro-batch emits the updated cells of the groups it touched (update mode); they are written
as one committed folder per batch. The current metrics are the latest cells of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from insolelab.operators.evaluation import CELLS, cell_counts, metric_columns
from insolelab.streaming.epochs import latest_per_key, write_epoch

MODEL_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("modality", T.StringType()),
        T.StructField("feature_set", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("recording_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)


def start(spark: SparkSession, source_dir: str, root: str, file_filter: str = "*.parquet",
          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the metrics stream over the prediction-log files in ``source_dir``.

    State and progress go to ``<root>/_checkpoint``, cell updates to ``<root>/cells``.
    Returns the running StreamingQuery.
    """
    reader = spark.readStream.schema(MODEL_SCORE_SCHEMA).option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    logs = reader.parquet(source_dir)
    cells = (
        logs.dropDuplicates(["score_id"])
        .filter(F.col("prediction").isNotNull())
        .groupBy("run_id", "model")
        .agg(
            F.max("modality").alias("modality"),
            F.max("feature_set").alias("feature_set"),
            F.count(F.lit(1)).alias("n"),
            *cell_counts(),
        )
    )
    out = f"{root.rstrip('/')}/cells"

    def write(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, out, epoch)

    writer = cells.writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", f"{root.rstrip('/')}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics as of the last committed batch: one row per run and model.

    Columns: run_id, model, modality, feature_set, n, tn, fp, fn, tp, accuracy, precision,
    recall, f1.
    """
    latest = latest_per_key(spark, f"{root.rstrip('/')}/cells", ["run_id", "model"])
    return latest.select("run_id", "model", "modality", "feature_set", "n", *CELLS, *metric_columns())


def run_to_completion(spark: SparkSession, source_dir: str, root: str, file_filter: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every log file available now, then return the current metrics."""
    query = start(spark, source_dir, root, file_filter, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    return current_metrics(spark, root)
