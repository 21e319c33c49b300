"""Feature extraction: each cleaned recording becomes one row of 30 features per modality.

For every sensor the mean, minimum and maximum over the recording's samples; then two composites
of those statistics. ``toes_X`` is the sum of the eight sensors' ``X`` over 8 and ``foot_X`` adds
``l_X`` and ``c_X`` once more and divides by 10. Composites combine statistics: ``toes_min`` is the
mean of the eight minima. All aggregates are grouped by recording and combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insolelab.functions.clock import hour_text
from insolelab.operators.cleaning import cleaned_pressure, within_bounds
from insolelab.schema import COMPOSITES, FEATURES, SENSORS, STATISTICS

_AGGREGATES = {"mean": "avg", "min": "min", "max": "max"}


def sensor_aggregates(sources: dict[str, str], mask: str | None = None, prefix: str = "") -> list[Column]:
    """mean, min and max of each sensor's source column, over the rows where ``mask`` holds.

    Sources and mask are column names; the aggregates are built as SQL expression text.
    """
    out = []
    for stat in STATISTICS:
        for sensor, source in sources.items():
            value = source if mask is None else f"CASE WHEN {mask} THEN {source} END"
            out.append(F.expr(f"{_AGGREGATES[stat]}({value}) AS {prefix}{sensor}_{stat}"))
    return out


def composite(stat: str, name: str, prefix: str = "") -> Column:
    """toes or foot composite of one statistic, from the per-sensor columns."""
    terms = [f"{prefix}{s}_{stat}" for s in SENSORS]
    if name == "toes":
        return F.expr(f"({' + '.join(terms)}) / 8.0D")
    return F.expr(f"({' + '.join(terms)} + {prefix}l_{stat} + {prefix}c_{stat}) / 10.0D")


def feature_columns(prefix: str = "") -> list[Column]:
    """The 30 features in stored order, from aggregated per-sensor columns named with ``prefix``."""
    cols = [F.expr(f"{prefix}{s}_{stat} AS {s}_{stat}") for stat in STATISTICS for s in SENSORS]
    cols += [composite(stat, c, prefix).alias(f"{c}_{stat}") for c in ("toes", "foot") for stat in STATISTICS]
    return cols


def temperature_sources() -> dict[str, Column]:
    return {s: F.col(f"{s}_t") for s in SENSORS}


def pressure_sources(shift_sensors: bool = False) -> dict[str, Column]:
    """Cleaned pressure per sensor name.

    With ``shift_sensors`` every name takes the next sensor's channel and ``c`` becomes the
    constant 0, the layout of feature tables written by the legacy pipeline.
    """
    if not shift_sensors:
        return {s: cleaned_pressure(f"{s}_p") for s in SENSORS}
    shifted = {s: cleaned_pressure(f"{nxt}_p") for s, nxt in zip(SENSORS, SENSORS[1:])}
    shifted[SENSORS[-1]] = F.lit(0.0)
    return shifted


def _feature_table(aggregated: DataFrame, prefix: str, with_label: bool) -> DataFrame:
    label = [F.col("label")] if with_label else []
    return aggregated.select("recording_id", *feature_columns(prefix), *label)


def _cleaned(judged: DataFrame, shift_sensors: bool, *more: str | Column) -> DataFrame:
    """Per sample, once: the kept flag, raw temperatures and cleaned pressures per sensor name, and
    any further columns."""
    return judged.select(
        "recording_id",
        "label",
        *more,
        within_bounds().alias("kept"),
        *[c.alias(f"t__{s}") for s, c in temperature_sources().items()],
        *[c.alias(f"p__{s}") for s, c in pressure_sources(shift_sensors).items()],
    )


def _sources(prefix: str) -> dict[str, str]:
    return {s: f"{prefix}{s}" for s in SENSORS}


def temperature_features(judged: DataFrame, with_label: bool = True) -> DataFrame:
    """Features of the samples the sigma filter keeps; recordings with none kept have no row."""
    kept = _cleaned(judged, False).filter(F.col("kept"))
    aggregated = kept.groupBy("recording_id", "label").agg(*sensor_aggregates(_sources("t__")))
    return _feature_table(aggregated, "", with_label)


def pressure_features(judged: DataFrame, with_label: bool = True, shift_sensors: bool = False) -> DataFrame:
    """Features of the cleaned pressures of every valid sample."""
    cleaned = _cleaned(judged, shift_sensors)
    aggregated = cleaned.groupBy("recording_id", "label").agg(*sensor_aggregates(_sources("p__")))
    return _feature_table(aggregated, "", with_label)


def feature_rows(judged: DataFrame, shift_sensors: bool = False) -> DataFrame:
    """Both modalities from one aggregate pass: one row per recording and modality.

    Temperature statistics are masked to the samples the sigma filter keeps, pressure statistics
    use every valid sample. A recording without kept samples has no temperature row.
    Columns: recording_id, modality, the 30 features, label.
    """
    aggregated = _cleaned(judged, shift_sensors).groupBy("recording_id", "label").agg(
        F.count_if(F.col("kept")).alias("kept_samples"),
        *sensor_aggregates(_sources("t__"), mask="kept", prefix="t__"),
        *sensor_aggregates(_sources("p__"), prefix="p__"),
    )
    rows = F.array(
        F.struct(F.lit("temperature").alias("modality"), (F.col("kept_samples") > 0).alias("present"),
                 *feature_columns("t__")),
        F.struct(F.lit("pressure").alias("modality"), F.lit(True).alias("present"), *feature_columns("p__")),
    )
    return (
        aggregated.select("recording_id", "label", F.inline(rows))
        .filter(F.col("present"))
        .select("recording_id", "modality", *FEATURES, "label")
    )


def hourly_features(judged: DataFrame) -> DataFrame:
    """Temperature features of every recording and clock hour, with the ambient temperature.

    ``judged`` also has ``env_t`` and ``hour`` (see :func:`insolelab.functions.clock.clock_hour`).
    Samples without an hour are left out. Ambient statistics skip null and NaN, and enter no
    composite. Columns: recording_id, time, mean, min and max of the sensors and of env, composites.
    """
    kept = _cleaned(judged.filter(F.col("hour").isNotNull()), False, "hour",
                    F.when(~F.isnan("env_t"), F.col("env_t")).alias("env")).filter(F.col("kept"))
    hours = kept.groupBy("recording_id", "label", "hour").agg(*sensor_aggregates(_sources("t__") | {"env": "env"}))
    return hours.select(
        "recording_id", hour_text("hour").alias("time"),
        *[f"{s}_{stat}" for stat in STATISTICS for s in (*SENSORS, "env")],
        *[composite(stat, c).alias(f"{c}_{stat}") for c in COMPOSITES for stat in STATISTICS])


def sensor_stats(features: DataFrame) -> DataFrame:
    """Long form of the per-sensor statistics of feature rows with a modality column.

    Columns: recording_id, modality, sensor, mean, min, max.
    """
    per_sensor = F.array(
        *[
            F.struct(
                F.lit(s).alias("sensor"),
                F.col(f"{s}_mean").alias("mean"),
                F.col(f"{s}_min").alias("min"),
                F.col(f"{s}_max").alias("max"),
            )
            for s in SENSORS
        ]
    )
    return features.select("recording_id", "modality", F.inline(per_sensor))


def union_cohorts(parts: list[DataFrame]) -> DataFrame:
    """Stack per-cohort feature rows, keeping every row (UNION ALL by column name)."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
