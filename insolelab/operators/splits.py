"""Reproducible training/test splits of labelled feature rows.

Which rows train depends only on a seed and the recording id (an md5-derived number), never on
partitioning or row order. The stratified split trains exactly floor(fraction * n) rows of each
modality and label: the rows with the smallest hash numbers. The cut-off is found with exact
distributed order statistics, so no task ever ranks a whole label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insolelab.functions.columns import HASH_RANGE, all_of, is_missing, unit_hash
from insolelab.functions.order_stats import Target, order_statistics
from insolelab.operators.profiling import distinct_feature_rows
from insolelab.schema import FEATURES

DEFAULT_SEED = 11
TRAIN_FRACTION = 0.8
RANDOM_TRAIN_FRACTION = 0.7


def eligible_rows(stored: DataFrame) -> DataFrame:
    """Distinct stored rows labelled 0 or 1 with all 30 features present and not NaN."""
    rows = distinct_feature_rows(stored)
    complete = all_of(~is_missing(f) for f in FEATURES)
    return rows.filter(F.col("label").isin(0.0, 1.0) & complete)


def stratified_split(eligible: DataFrame, seed: int = DEFAULT_SEED, fraction: float = TRAIN_FRACTION,
                     at_most: int | None = None) -> DataFrame:
    """Exactly floor(fraction * n) training rows within each modality and label.

    Keeps every input column and adds split ('train' or 'test'). ``at_most`` is a known bound on the
    number of rows, which saves work on small tables.
    """
    columns = eligible.columns
    keyed = eligible.withColumn("h", unit_hash(seed, "recording_id"))
    target = Target("train", lambda n: F.floor(F.lit(fraction) * n))
    cut = order_statistics(keyed, ["modality", "label"], "h", [target], at_most).select(
        "modality", "label", F.col("h").alias("cut_h"), (F.col("k") - F.col("below")).alias("ties_in")
    )
    # The cut table has one row per modality and label, both from a two-value domain.
    joined = keyed.join(F.broadcast(cut), ["modality", "label"], "left")
    clear = joined.filter(F.col("cut_h").isNull() | (F.col("h") != F.col("cut_h"))).select(
        *columns,
        F.when(F.col("h") < F.col("cut_h"), "train").otherwise("test").alias("split"),
    )
    # Rows whose number equals the cut-off (normally one per label) are split by recording_id.
    tie_order = Window.partitionBy("modality", "label").orderBy("recording_id")
    tied = joined.filter(F.col("h") == F.col("cut_h")).select(
        *columns,
        F.when(F.row_number().over(tie_order) <= F.col("ties_in"), "train").otherwise("test").alias("split"),
    )
    return clear.unionByName(tied)


def random_split(eligible: DataFrame, seed: int = DEFAULT_SEED, fraction: float = RANDOM_TRAIN_FRACTION) -> DataFrame:
    """Each row trains with probability ``fraction``, decided by the seed and recording_id alone.

    Keeps every input column and adds split.
    """
    u = unit_hash(seed, "recording_id") / F.lit(HASH_RANGE)
    return eligible.select(
        *eligible.columns, F.when(u < F.lit(fraction), "train").otherwise("test").alias("split")
    )


def class_distribution(split: DataFrame) -> DataFrame:
    """Rows per modality, split and label. Columns: modality, split, label, count."""
    return split.groupBy("modality", "split", "label").agg(F.count(F.lit(1)).alias("count"))


def participant_folds(workbooks: DataFrame, folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """A fold from 1 to ``folds`` for every recording, the same for all recordings of a participant.

    It depends on the seed and the participant alone. A recording without a subject code is a
    participant of its own. Columns: recording_id, fold.
    """
    participant = F.coalesce(F.concat(F.lit("subject "), "subject_code"), F.concat(F.lit("recording "), "recording_id"))
    fold = F.pmod(unit_hash(seed, participant), F.lit(folds)) + 1
    return workbooks.select("recording_id", fold.cast("int").alias("fold"))
