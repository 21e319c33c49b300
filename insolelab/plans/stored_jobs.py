"""Jobs over stored feature tables and logged model predictions.

Each job takes a Spark session and the folder holding the input tables (``stored_features``,
``model_scores``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.operators import correlation, evaluation, profiling, splits, vectors
from insolelab.sources.tables import read_table


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_features")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_feature_rows(_stored(spark, data_dir))


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min, exact quartiles and max of every feature and the label."""
    return profiling.profile(_rows(spark, data_dir), at_most=_stored(spark, data_dir).count())


def profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile with approximate quartiles, for tables too large to sort."""
    return profiling.profile_approx(_rows(spark, data_dir))


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and stddev of every feature per modality and cohort label."""
    return profiling.cohort_profile(_rows(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten stored rows of each modality by recording id."""
    return profiling.preview(_stored(spark, data_dir))


def filter_cohort(spark: SparkSession, data_dir: str, modality: str = "temperature", label: float = 1.0) -> DataFrame:
    """Stored rows of one modality and cohort label."""
    return profiling.filter_cohort(_stored(spark, data_dir), modality, label)


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each feature (except the c sensor's) with the label, per modality."""
    return correlation.label_correlation(_rows(spark, data_dir))


def group_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute label correlation of each sensor group's mean, min and max."""
    return correlation.group_correlation(label_correlation(spark, data_dir))


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each modality ranked by absolute label correlation."""
    return correlation.rank_features(label_correlation(spark, data_dir))


def rank_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor groups of each modality ranked by their score."""
    return correlation.rank_feature_groups(group_correlation(spark, data_dir))


def eligible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.eligible_rows(_stored(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = splits.DEFAULT_SEED) -> DataFrame:
    """80/20 split within each modality and label, reproducible for a seed."""
    split = splits.stratified_split(eligible_rows(spark, data_dir), seed, at_most=_stored(spark, data_dir).count())
    return split.select("modality", "recording_id", "label", "split")


def random_split(spark: SparkSession, data_dir: str, seed: int = splits.DEFAULT_SEED) -> DataFrame:
    """70/30 split without stratification, reproducible for a seed."""
    split = splits.random_split(eligible_rows(spark, data_dir), seed)
    return split.select("modality", "recording_id", "label", "split")


def class_distribution(spark: SparkSession, data_dir: str, seed: int = splits.DEFAULT_SEED) -> DataFrame:
    """Recordings per label in the training and test sets of each modality."""
    return splits.class_distribution(stratified_split(spark, data_dir, seed))


def assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible row's features packed per feature set, in set order."""
    return vectors.assemble_vectors(eligible_rows(spark, data_dir))


def select_feature_set(spark: SparkSession, data_dir: str, modality: str = "pressure",
                       feature_set: str = "correlated") -> DataFrame:
    """Distinct stored rows of one modality restricted to a named feature set, in set order."""
    rows = _rows(spark, data_dir).filter(F.col("modality") == modality)
    return vectors.select_feature_set(rows, modality, feature_set)


def _logged(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.logged_predictions(read_table(spark, data_dir, "model_scores"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions counted by actual and predicted label per run and model."""
    return evaluation.confusion_matrix(_logged(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and label-1 precision, recall and F1 per logged run and model."""
    return evaluation.classification_metrics(_logged(spark, data_dir))


def model_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which compared classifiers differ by more than chance, run by run."""
    return evaluation.model_differences(read_table(spark, data_dir, "model_scores"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by mean accuracy over all logged runs, per modality and feature set."""
    return evaluation.model_leaderboard(classification_metrics(spark, data_dir))
