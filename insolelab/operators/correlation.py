"""Label correlation of features and the rankings built on it.

All correlations of a table come from one grouped aggregate over the wide rows (no per-feature
pass): Pearson r is ``covar_samp / (stddev_samp * stddev_samp)`` over the rows where the feature
is a number, with ``try_divide`` so that a constant side gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insolelab.functions.columns import two_decimals, valid_number
from insolelab.schema import FEATURES

# The c sensor's features are left out of the correlation report.
EXCLUDED_PREFIXES: tuple[str, ...] = ("c_",)


def correlated_features(excluded_prefixes: tuple[str, ...] = EXCLUDED_PREFIXES) -> tuple[str, ...]:
    return tuple(f for f in FEATURES if not f.startswith(excluded_prefixes))


def label_correlation(
    rows: DataFrame, features: tuple[str, ...] | None = None, group: str = "modality"
) -> DataFrame:
    """Pearson correlation between the label and each feature, per ``group``.

    Only rows labelled 0 or 1 take part. NULL when fewer than two rows have a number for the
    feature or either side is constant. Columns: modality, feature, correlation.
    """
    features = features or correlated_features()
    labelled = rows.filter(F.col("label").isin(0.0, 1.0))
    aggregates = []
    for i, f in enumerate(features):
        x = valid_number(f)
        y = F.when(x.isNotNull(), F.col("label"))
        r = F.try_divide(F.covar_samp(y, x), F.stddev_samp(x) * F.stddev_samp(y))
        aggregates.append(F.struct(F.lit(f).alias("feature"), r.alias("correlation")).alias(f"r{i}"))
    wide = labelled.groupBy(group).agg(*aggregates)
    return wide.select(
        F.col(group).alias("modality"), F.inline(F.array(*[F.col(f"r{i}") for i in range(len(features))]))
    )


def _position():
    """Stored column order of a feature name."""
    return F.array_position(F.array(*[F.lit(f) for f in FEATURES]), F.col("feature"))


def rank_features(correlations: DataFrame) -> DataFrame:
    """Features ranked by |r| descending per modality; NULL last; ties to the later stored column.

    The input has a handful of rows per modality, so the window is small.
    Columns: modality, feature, correlation, shown, rank.
    """
    order = Window.partitionBy("modality").orderBy(
        F.abs(F.col("correlation")).desc_nulls_last(), _position().desc()
    )
    return correlations.select(
        "modality",
        "feature",
        "correlation",
        two_decimals("correlation").alias("shown"),
        F.row_number().over(order).alias("rank"),
    )


def group_correlation(correlations: DataFrame) -> DataFrame:
    """Per sensor group (name before '_'): mean |r| of its mean, min and max features.

    NULL when any of the three is NULL. Columns: modality, feature_group, score.
    """
    return (
        correlations.withColumn("feature_group", F.substring_index("feature", "_", 1))
        .groupBy("modality", "feature_group")
        .agg(
            F.when(
                (F.count("correlation") == 3) & (F.count(F.lit(1)) == 3),
                F.sum(F.abs("correlation")) / F.lit(3.0),
            ).alias("score")
        )
    )


def rank_feature_groups(groups: DataFrame) -> DataFrame:
    """Groups ranked by score descending per modality, NULL last, ties alphabetical.

    Columns: modality, feature_group, score, rank.
    """
    order = Window.partitionBy("modality").orderBy(F.col("score").desc_nulls_last(), F.col("feature_group"))
    return groups.select("modality", "feature_group", "score", F.row_number().over(order).alias("rank"))
