"""Profiles of stored feature tables: summary statistics per modality and column.

Counts, means, standard deviations, minima and maxima of every column come from one grouped
aggregate over the wide rows (no per-column pass). Quartiles are exact by default, found with the
distributed order statistics of :mod:`insolelab.functions.order_stats`, or approximate with
``percentile_approx`` for tables too large to sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insolelab.functions.columns import valid_number
from insolelab.functions.frames import distinct_by_key
from insolelab.functions.order_stats import Target, order_statistics
from insolelab.functions.running import running_totals
from insolelab.schema import FEATURES, MODALITIES

PROFILED_COLUMNS: tuple[str, ...] = FEATURES + ("label",)
QUARTILES: dict[str, float] = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def distinct_feature_rows(stored: DataFrame) -> DataFrame:
    """Stored feature rows of the known modalities, one per (modality, recording_id)."""
    known = stored.filter(F.col("modality").isin(*MODALITIES))
    return distinct_by_key(known, ["modality", "recording_id"])


def _moments(rows: DataFrame, group: list[str], columns: tuple[str, ...], with_extremes: bool) -> DataFrame:
    """Long form: group..., feature, count, mean, stddev[, min, max], NaN and NULL left out."""
    aggregates = []
    for i, c in enumerate(columns):
        x = valid_number(c)
        fields = [
            F.lit(c).alias("feature"),
            F.count(x).alias("count"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"),
        ]
        if with_extremes:
            fields += [F.min(x).alias("min"), F.max(x).alias("max")]
        aggregates.append(F.struct(*fields).alias(f"s{i}"))
    wide = rows.groupBy(*group).agg(*aggregates)
    return wide.select(*group, F.inline(F.array(*[F.col(f"s{i}") for i in range(len(columns))])))


def long_values(rows: DataFrame, columns: tuple[str, ...] = PROFILED_COLUMNS) -> DataFrame:
    """(modality, feature, value) for every number in the given columns; NULL and NaN dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), valid_number(c).alias("value")) for c in columns])
    return rows.select("modality", F.inline(pairs)).filter(F.col("value").isNotNull())


def _ceil_rank(q: float):
    return lambda n: F.ceil(F.lit(q) * n)


def profile(rows: DataFrame, columns: tuple[str, ...] = PROFILED_COLUMNS, at_most: int | None = None) -> DataFrame:
    """Exact profile per modality and column.

    ``at_most`` is a known bound on the number of rows, which saves work on small tables.

    p25, p50 and p75 are the smallest values v with at least 25, 50, 75 % of the values <= v.
    Columns: modality, feature, count, mean, stddev, min, p25, p50, p75, max.
    """
    moments = _moments(rows, ["modality"], columns, with_extremes=True)
    targets = [Target(name, _ceil_rank(q)) for name, q in QUARTILES.items()]
    quartiles = (
        order_statistics(long_values(rows, columns), ["modality", "feature"], "value", targets, at_most)
        .groupBy("modality", "feature")
        .pivot("target", list(QUARTILES))
        .agg(F.first("value"))
    )
    return moments.join(quartiles, ["modality", "feature"], "left").select(
        "modality", "feature", "count", "mean", "stddev", "min", *QUARTILES, "max"
    )


def profile_approx(rows: DataFrame, columns: tuple[str, ...] = PROFILED_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """As :func:`profile`, with quartiles from ``percentile_approx`` (rank error <= n / accuracy)."""
    aggregates = []
    for i, c in enumerate(columns):
        x = valid_number(c)
        q = F.percentile_approx(x, list(QUARTILES.values()), accuracy)
        aggregates.append(
            F.struct(
                F.lit(c).alias("feature"),
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("stddev"),
                F.min(x).alias("min"),
                q[0].alias("p25"),
                q[1].alias("p50"),
                q[2].alias("p75"),
                F.max(x).alias("max"),
            ).alias(f"s{i}")
        )
    wide = rows.groupBy("modality").agg(*aggregates)
    return wide.select("modality", F.inline(F.array(*[F.col(f"s{i}") for i in range(len(columns))])))


def cohort_profile(rows: DataFrame, columns: tuple[str, ...] = FEATURES) -> DataFrame:
    """count, mean and sample stddev of each feature per modality and label (0 and 1 only).

    Columns: modality, label, feature, count, mean, stddev.
    """
    labelled = rows.filter(F.col("label").isin(0.0, 1.0))
    return _moments(labelled, ["modality", "label"], columns, with_extremes=False)


def preview(rows: DataFrame, n: int = 10) -> DataFrame:
    """Per modality, the ``n`` rows with the smallest recording_id.

    The filter on a ranking window lets Spark keep only ``n`` rows per modality in each partition
    before the shuffle, so no task sorts a whole modality. Copies share a rank and are removed
    after the cut.
    """
    order = Window.partitionBy("modality").orderBy("recording_id")
    top = rows.filter(F.col("modality").isin(*MODALITIES)).withColumn("_rank", F.dense_rank().over(order))
    cut = top.filter(F.col("_rank") <= n).drop("_rank")
    return distinct_by_key(cut, ["modality", "recording_id"]).select("modality", "recording_id", *FEATURES, "label")


def filter_cohort(stored: DataFrame, modality: str, label: float) -> DataFrame:
    """Stored rows of one modality and label, repeats kept, without the modality column."""
    return stored.filter((F.col("modality") == modality) & (F.col("label") == F.lit(float(label)))).drop("modality")


def feature_drift(archive: DataFrame, current: DataFrame, columns: tuple[str, ...] = FEATURES) -> DataFrame:
    """How far the distribution of each feature has moved: the Kolmogorov-Smirnov distance.

    That is the largest difference, over all values, between the shares of both sides up to the value.
    Values are rounded to ten decimals first; null and NaN are left out. Without values on a side the
    distance is null. Columns: modality, feature, archive_count, current_count, distance.
    """
    sides = [long_values(rows, columns).withColumn("current", F.lit(side)) for side, rows in enumerate((archive, current))]
    # Adding 0.0 turns -0.0 into 0.0, so that both are one value.
    levels = sides[0].unionByName(sides[1]).groupBy("modality", "feature", (F.round("value", 10) + 0.0).alias("level")).agg(
        F.count_if(F.col("current") == 0).alias("old"), F.count_if(F.col("current") == 1).alias("new"))
    running = running_totals(levels, ["modality", "feature"], [F.col("level")], {"old_upto": F.col("old"), "new_upto": F.col("new")})
    counts = running.groupBy("modality", "feature").agg(F.sum("old").alias("archive_count"), F.sum("new").alias("current_count"))
    apart = F.abs(F.try_divide(F.col("old_upto").cast("double"), F.col("archive_count").cast("double"))
                  - F.try_divide(F.col("new_upto").cast("double"), F.col("current_count").cast("double")))
    # One row per modality and feature.
    found = running.join(F.broadcast(counts), ["modality", "feature"]).groupBy("modality", "feature").agg(
        F.max("archive_count").alias("archive_count"), F.max("current_count").alias("current_count"), F.max(apart).alias("distance"))
    names = archive.sparkSession.createDataFrame([(m, c) for m in MODALITIES for c in columns], "modality string, feature string")
    zero = F.lit(0).cast("bigint")
    return names.join(found, ["modality", "feature"], "left").select(
        "modality", "feature", F.coalesce("archive_count", zero).alias("archive_count"),
        F.coalesce("current_count", zero).alias("current_count"), "distance")
