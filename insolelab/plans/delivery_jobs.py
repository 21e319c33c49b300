"""Handling a delivery of workbook files end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.operators import copies
from insolelab.plans.cohort_pipeline import CohortData
from insolelab.plans.model_jobs import DEFAULT_FEATURE_SET, score_features
from insolelab.schema import MODALITIES
from insolelab.sources import workbook_files
from insolelab.sources.feature_store import new_store_root
from insolelab.sources.tables import read_table


def screen_deliveries(spark: SparkSession, data_dir: str, root: str | None = None,
                      feature_set: str = DEFAULT_FEATURE_SET) -> DataFrame:
    """Decode every delivered file, turn away what is unusable or already held, and screen the rest.

    The first status that applies is given: ``other_folder`` (not directly in a cohort folder),
    ``unreadable`` (no intact workbook), ``no_samples`` (none that can be cleaned), ``repeated`` (the samples
    of a recording in use, or of one with a smaller id in the delivery), else ``scored``. The probabilities
    of the diabetic cohort come from models of the feature archive. Decoded rows are stored in ``root``.
    Columns: recording_id, path, status, temperature_probability, pressure_probability.
    """
    root = root or new_store_root(spark, "delivery")
    delivered = CohortData.from_workbook_table(spark, data_dir, root)
    held = CohortData.from_dir(spark, data_dir)
    repeated = copies.already_held(
        copies.sample_fingerprints(delivered.scanned).checkpoint(eager=True), copies.sample_fingerprints(held.scanned))
    # One row per file and modality: stored once for the status and for both models.
    features = delivered.feature_rows().checkpoint(eager=True)
    scores = score_features(
        spark, data_dir, {m: features.filter(F.col("modality") == m) for m in MODALITIES}, feature_set)
    by_file = scores.groupBy("recording_id").agg(*[
        F.max(F.when(F.col("modality") == m, F.col("probability"))).alias(f"{m}_probability") for m in MODALITIES])

    def marked(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("recording_id", F.lit(True).alias(name))

    files = read_table(spark, data_dir, "workbook_files").select("recording_id", "path")
    for found in (marked(delivered.recordings, "in_cohort"), marked(workbook_files.unreadable_files(spark, root), "unreadable"),
                  marked(repeated, "repeated"), by_file.withColumn("has_samples", F.lit(True))):
        files = files.join(found, "recording_id", "left")
    status = (
        F.when(F.col("in_cohort").isNull(), "other_folder")
        .when(F.col("unreadable"), "unreadable")
        .when(F.col("has_samples").isNull(), "no_samples")
        .when(F.col("repeated"), "repeated")
        .otherwise("scored"))
    judged = files.withColumn("status", status)
    return judged.select("recording_id", "path", "status", *[
        F.when(F.col("status") == "scored", F.col(f"{m}_probability")).alias(f"{m}_probability") for m in MODALITIES])
