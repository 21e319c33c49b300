"""Jobs over the raw inputs (cohort listing, cohort lookup, decoded sheet rows).

Each job takes a Spark session and the folder holding the input tables, and returns a lazy
DataFrame. Jobs that store tables take the output folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.operators import cleaning, correlation, episodes, features, profiling
from insolelab.plans.cohort_pipeline import CohortData
from insolelab.schema import SENSOR_CHANNELS
from insolelab.sources import listing
from insolelab.sources.tables import read_table


def _recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted recordings; warns (and does not fail) about cohort folders without entries."""
    return listing.cohort_recordings(
        read_table(spark, data_dir, "workbooks"), read_table(spark, data_dir, "cohorts"), warn_empty=True
    )


def cohort_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings of both cohorts: regular files directly inside a cohort folder, with the label."""
    return _recordings(spark, data_dir)


def label_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort name and numeric label of every recording."""
    return listing.label_cohorts(_recordings(spark, data_dir))


def listing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing entry, accepted or skipped with the reason; warns about skipped entries."""
    audit = listing.listing_audit(
        read_table(spark, data_dir, "workbooks"),
        read_table(spark, data_dir, "cohorts"),
        read_table(spark, data_dir, "sheet_rows"),
    )
    listing.warn_skipped(audit)
    return audit


def spreadsheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sheet rows of accepted recordings under the fixed sample layout, with the label."""
    return CohortData.from_dir(spark, data_dir).scanned


def select_channels(spark: SparkSession, data_dir: str, modality: str = "temperature") -> DataFrame:
    """One modality's eight sensor channels of every scanned sample."""
    return cleaning.select_channels(CohortData.from_dir(spark, data_dir).scanned, modality)


def recording_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recording's peak over all 16 channels and whether its pressures are rescaled."""
    return cleaning.recording_peaks(CohortData.from_dir(spark, data_dir).statistics)


def rescale_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure channels of every valid sample after device-unit rescaling."""
    return cleaning.rescale_range(CohortData.from_dir(spark, data_dir).judged)


def clamp_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned pressure samples: rescaled where needed, negatives set to zero."""
    return cleaning.clamp_negatives(CohortData.from_dir(spark, data_dir).judged)


def sigma_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording and channel: mean, sample stddev, minimum and the upper outlier bound."""
    return cleaning.sigma_bounds(CohortData.from_dir(spark, data_dir).statistics)


def sigma_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature samples within the 3-sigma bounds on all 16 channels."""
    return cleaning.sigma_filter(CohortData.from_dir(spark, data_dir).judged)


def channel_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording and channel: the samples over the 3-sigma bound, and those over no other."""
    return cleaning.channel_rejections(CohortData.from_dir(spark, data_dir).judged)


def temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 temperature features per recording, with its label."""
    return CohortData.from_dir(spark, data_dir).temperature_features()


def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature features and ambient temperature of every recording for every clock hour."""
    return CohortData.from_dir(spark, data_dir).hourly_features()


def hot_spot_episodes(spark: SparkSession, data_dir: str, margin: float = episodes.HOT_MARGIN) -> DataFrame:
    """When and how long a sensor stays more than ``margin`` degrees warmer than the others."""
    return episodes.hot_spot_episodes(CohortData.from_dir(spark, data_dir).timed_samples(), margin)


def pressure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 pressure features per recording, sensors aligned by name, with its label."""
    return CohortData.from_dir(spark, data_dir).pressure_features()


def pressure_features_shifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy pressure features, each sensor name holding the next sensor's channel."""
    return CohortData.from_dir(spark, data_dir).pressure_features(shift_sensors=True)


def unlabelled_features(spark: SparkSession, data_dir: str, modality: str = "temperature") -> DataFrame:
    """The 30 features of one modality without the label, for scoring unlabelled recordings."""
    data = CohortData.from_dir(spark, data_dir)
    if modality == "temperature":
        return data.temperature_features(with_label=False)
    return data.pressure_features(with_label=False)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feature tables in one frame: one row per recording and modality."""
    return CohortData.from_dir(spark, data_dir).feature_rows()


def sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording, modality and sensor: the mean, minimum and maximum, in long form."""
    return features.sensor_stats(CohortData.from_dir(spark, data_dir).feature_rows())


def _composite(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows = CohortData.from_dir(spark, data_dir).feature_rows()
    return rows.select("recording_id", "modality", *[f"{name}_{stat}" for stat in ("mean", "min", "max")])


def toes_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording and modality: the mean of the 8 sensors' mean, min and max."""
    return _composite(spark, data_dir, "toes")


def foot_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording and modality: (8 sensors + l + c) / 10 for the mean, min and max."""
    return _composite(spark, data_dir, "foot")


def union_cohorts(spark: SparkSession, data_dir: str, modality: str = "temperature") -> DataFrame:
    """Control feature rows followed by diabetic ones for one modality, every row kept."""
    data = CohortData.from_dir(spark, data_dir)
    table = data.temperature_features() if modality == "temperature" else data.pressure_features()
    # One row per recording: stored once, so that each cohort's part does not build it anew.
    table = table.checkpoint(eager=True)
    parts = [table.filter(F.col("label") == F.lit(label)) for label in (0.0, 1.0)]
    return features.union_cohorts(parts)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per recording accounting for rows read, repeated, invalid, kept, and its peak.

    Rows read come from an aggregate over the scan (it shuffles one row per recording and
    partition). The distinct samples, invalid ones included, feed both the recording statistics
    and one aggregate over the samples joined to them; both branches read the same columns, so
    they share a single sample shuffle.
    """
    data = CohortData.from_dir(spark, data_dir)
    reads = data.sheet_rows.groupBy(F.col("recording_id").cast("long").alias("recording_id")).agg(
        F.count(F.lit(1)).alias("rows_read")
    )
    bad = F.lit(False)
    for c in SENSOR_CHANNELS:
        bad = bad | F.col(c).isNull() | F.isnan(F.col(c))
    samples = data.distinct_channels.select(*data.sample_key, *SENSOR_CHANNELS, "label")
    flagged = samples.withColumn("bad", bad)
    stats = cleaning.recording_statistics(flagged.filter(~F.col("bad")), keys=("recording_id", "label"))
    decisions = stats.select("recording_id", "peak", *[f"{c}__bound" for c in SENSOR_CHANNELS])
    if data.parts is None:
        judged = flagged.join(F.broadcast(decisions), "recording_id", "left")
    else:
        judged = data.parts.join(flagged, decisions, how="left")
    per_recording = (
        judged
        .groupBy("recording_id", "label")
        .agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("bad")).alias("invalid_samples"),
            F.count_if(~F.col("bad") & cleaning.within_bounds()).alias("temperature_kept"),
            F.max("peak").alias("peak"),
        )
        .drop("label")
    )
    zero = F.lit(0).cast("bigint")
    return (
        data.recordings.select("recording_id", "label")
        .join(reads, "recording_id", "left")
        .join(per_recording, "recording_id", "left")
        .select(
            "recording_id",
            "label",
            F.coalesce("rows_read", zero).alias("rows_read"),
            F.coalesce(F.col("rows_read") - F.col("distinct_rows"), zero).alias("repeated_rows"),
            F.coalesce("invalid_samples", zero).alias("invalid_samples"),
            F.coalesce(F.col("distinct_rows") - F.col("invalid_samples"), zero).alias("valid_samples"),
            F.coalesce("temperature_kept", zero).alias("temperature_kept"),
            "peak",
            F.coalesce(F.col("peak") > F.lit(cleaning.RESCALE_THRESHOLD), F.lit(False)).alias("rescaled"),
        )
    )


def cohort_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort label: recordings, recordings with usable samples, sample counts, rescaled ones."""
    summary = cleaning_summary(spark, data_dir)
    return summary.groupBy("label").agg(
        F.count(F.lit(1)).alias("recordings"),
        F.count_if(F.col("valid_samples") > 0).alias("with_samples"),
        F.sum("valid_samples").alias("valid_samples"),
        F.sum("invalid_samples").alias("invalid_samples"),
        F.sum("temperature_kept").alias("temperature_kept"),
        F.count_if(F.col("rescaled")).alias("rescaled"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether current recordings still resemble the archive that models are trained on, feature by feature."""
    archive = profiling.distinct_feature_rows(read_table(spark, data_dir, "stored_features"))
    return profiling.feature_drift(archive, CohortData.from_dir(spark, data_dir).feature_rows())


def _ranking_from(table: DataFrame) -> DataFrame:
    correlations = correlation.label_correlation(table.withColumn("modality", F.lit("")))
    return correlation.rank_features(correlations).select("feature", "correlation", "rank")


def pressure_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pressure features best separate the cohorts: label correlations of freshly built
    features, strongest first."""
    return _ranking_from(CohortData.from_dir(spark, data_dir).pressure_features())


def temperature_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which temperature features best separate the cohorts, from freshly built features."""
    return _ranking_from(CohortData.from_dir(spark, data_dir).temperature_features())

