"""Recordings that were delivered more than once under different names.

Copies leak between training and test sets, and may carry contradicting labels. A recording's fingerprint
is a sum over its samples, so it ignores their order and partial sums can be merged: no task needs to see
a whole recording, and none is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insolelab.functions.joins import spread_lookup
from insolelab.schema import SENSOR_CHANNELS

#: Two hashes of each sample are summed up in halves, which leaves room for two billion samples.
_SUMS = ("low_1", "high_1", "low_2", "high_2")


def sample_fingerprints(samples: DataFrame) -> DataFrame:
    """One row per recording: recording_id, label, samples and the four sums of its fingerprint.

    A sample is its 16 sensor channels and the ambient temperature. Null, NaN and numbers differ from
    each other; -0.0 equals 0.0.
    """
    channels = [F.col(c) for c in (*SENSOR_CHANNELS, "env_t")]
    # The hash skips nulls, so their places are hashed too. Adding 0.0 turns -0.0 into 0.0.
    places = F.concat(*[F.when(c.isNull(), "n").otherwise("v") for c in channels])
    values = [F.when(F.isnan(c), float("nan")).otherwise(c + 0.0) for c in channels]
    hashed = samples.select("recording_id", "label", *[
        F.xxhash64(F.lit(seed), places, *values).alias(f"hash_{seed}") for seed in (1, 2)])
    return hashed.groupBy("recording_id", "label").agg(F.count("*").alias("samples"), *[
        F.sum(part).alias(f"{name}_{seed}") for seed in (1, 2)
        for name, part in (("low", F.col(f"hash_{seed}").bitwiseAND(0xFFFFFFFF)), ("high", F.shiftrightunsigned(f"hash_{seed}", 32)))])


def repeated_recordings(fingerprints: DataFrame) -> DataFrame:
    """For every recording the first of its copies, their number, and whether their labels differ.

    Columns: recording_id, first_id, recordings, mixed_labels.
    """
    same = ["samples", *_SUMS]
    groups = fingerprints.groupBy(*same).agg(
        F.min("recording_id").alias("first_id"), F.count("*").alias("recordings"),
        (F.min("label") != F.max("label")).alias("mixed_labels"))
    return spread_lookup(fingerprints, groups, same, spread_by="recording_id").select(
        "recording_id", "first_id", "recordings", "mixed_labels")


def already_held(delivered: DataFrame, held: DataFrame) -> DataFrame:
    """The recordings of a delivery that repeat a held one, or one with a smaller id in the same delivery.

    Both inputs are fingerprints as of :func:`sample_fingerprints`. Column: recording_id.
    """
    same = ["samples", *_SUMS]
    groups = delivered.groupBy(*same).agg(F.min("recording_id").alias("first_id")).join(
        held.select(*same).distinct().withColumn("is_held", F.lit(True)), same, "left")
    return spread_lookup(delivered, groups, same, spread_by="recording_id").where(
        F.col("is_held").isNotNull() | (F.col("recording_id") > F.col("first_id"))).select("recording_id")
