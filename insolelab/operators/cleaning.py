"""Per-recording cleaning: peak detection, pressure rescaling and clamping, 3-sigma outlier
rejection for temperatures.

Every statistic a sample is judged against (peak, per-channel bounds) is a property of its whole
recording. Instead of partitioning the samples by recording, which would put one long recording
into a single task, the statistics are computed with a grouped aggregate (combined map-side, so a
hot recording is spread over all tasks) and joined back to the samples. The statistics side has
one row per recording. It is broadcast when the number of recordings is proven small; beyond that,
the samples have been shuffled by recording and part of the recording, and only the statistics move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insolelab.functions.joins import KeyParts
from insolelab.schema import (
    PRESSURE_CHANNELS,
    RESCALE_DIVISOR,
    RESCALE_THRESHOLD,
    SENSOR_CHANNELS,
    SENSORS,
    SIGMA_MULTIPLE,
    TEMPERATURE_CHANNELS,
)


def recording_statistics(
    valid: DataFrame,
    sigma_multiple: float = SIGMA_MULTIPLE,
    threshold: float = RESCALE_THRESHOLD,
    channels: tuple[str, ...] = SENSOR_CHANNELS,
    keys: tuple[str, ...] = ("recording_id",),
) -> DataFrame:
    """One row per recording (grouped by ``keys``, which start with recording_id) with its peak, the rescale decision and per-channel bounds.

    peak is the largest of the 16 channels over all valid samples; rescaled is peak > threshold.
    For each channel ``c``: ``c__mean``, ``c__stddev`` (sample, NULL for one sample), ``c__min``
    and ``c__bound = greatest(mean + k * stddev, min, 0)``. ``greatest`` skips the NULL first term
    of a one-sample recording, and the ``min`` term keeps a constant channel from rejecting all of
    its samples when the mean rounds below the common value.
    """
    # Built as SQL expression text: one call per expression keeps plan construction cheap.
    aggregates = [F.expr(f"max(greatest({', '.join(channels)})) AS peak")]
    for c in channels:
        aggregates.append(F.expr(f"avg({c}) AS {c}__mean"))
        aggregates.append(F.expr(f"stddev_samp({c}) AS {c}__stddev"))
        aggregates.append(F.expr(f"min({c}) AS {c}__min"))
    stats = valid.groupBy(*keys).agg(*aggregates)
    bounds = [
        f"greatest({c}__mean + {float(sigma_multiple)!r} * {c}__stddev, {c}__min, 0.0D) AS {c}__bound"
        for c in channels
    ]
    return stats.selectExpr("*", f"peak > {float(threshold)!r} AS rescaled", *bounds)


def join_statistics(valid: DataFrame, stats: DataFrame, parts: KeyParts | None) -> DataFrame:
    """Attach each sample's recording decisions: the rescale flag and the 16 channel bounds.

    ``parts`` are those that the samples were spread by; without them the statistics are broadcast.
    """
    needed = stats.select("recording_id", "rescaled", *[f"{c}__bound" for c in SENSOR_CHANNELS])
    return valid.join(F.broadcast(needed), "recording_id") if parts is None else parts.join(valid, needed)


def within_bounds(channels: tuple[str, ...] = SENSOR_CHANNELS) -> Column:
    """True when every channel satisfies ``max(x, 0) <= bound``; needs :func:`join_statistics`."""
    return F.expr(" AND ".join(f"greatest({c}, 0.0D) <= {c}__bound" for c in channels))


def _rescaled_sql(channel: str, divisor: float) -> str:
    x = channel
    return (f"CASE WHEN rescaled THEN (CASE WHEN {x} > 1 THEN {x} / {float(divisor)!r} WHEN {x} <= 0 THEN 0.0D "
            f"ELSE {x} END) ELSE {x} END")


def rescaled_pressure(channel: str, divisor: float = RESCALE_DIVISOR) -> Column:
    """Above 1 divided, at or below 0 zero, in between unchanged, in recordings flagged for
    rescaling; needs :func:`join_statistics`."""
    return F.expr(_rescaled_sql(channel, divisor))


def cleaned_pressure(channel: str, divisor: float = RESCALE_DIVISOR) -> Column:
    """Rescaled where the recording needs it, then negatives clamped to zero (NULL stays NULL)."""
    inner = _rescaled_sql(channel, divisor)
    return F.expr(f"CASE WHEN ({inner}) < 0 THEN 0.0D ELSE ({inner}) END")


def recording_peaks(stats: DataFrame) -> DataFrame:
    """Columns: recording_id, peak, rescaled."""
    return stats.select("recording_id", "peak", "rescaled")


def sigma_bounds(stats: DataFrame) -> DataFrame:
    """Long form of the per-channel statistics.

    Columns: recording_id, channel, mean, stddev, min, bound.
    """
    per_channel = F.array(
        *[
            F.struct(
                F.lit(c).alias("channel"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__bound").alias("bound"),
            )
            for c in SENSOR_CHANNELS
        ]
    )
    return stats.select("recording_id", F.inline(per_channel))


def channel_rejections(judged: DataFrame) -> DataFrame:
    """How many samples each channel's bound rejects, in long form.

    rejected counts a recording's samples over the channel's bound, rejected_alone those of them
    that are within the bounds of all other channels.
    Columns: recording_id, channel, valid_samples, rejected, rejected_alone.
    """
    over = {c: f"greatest({c}, 0.0D) > {c}__bound" for c in SENSOR_CHANNELS}
    counted = judged.selectExpr(
        "recording_id", *[f"{test} AS {c}" for c, test in over.items()],
        " + ".join(f"CAST({test} AS INT)" for test in over.values()) + " AS channels_over")
    totals = counted.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("valid_samples"),
        *[F.count_if(c).alias(c) for c in SENSOR_CHANNELS],
        *[F.count_if(F.col(c) & (F.col("channels_over") == 1)).alias(f"{c}__alone") for c in SENSOR_CHANNELS])
    per_channel = F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col("valid_samples"), F.col(c).alias("rejected"),
                 F.col(f"{c}__alone").alias("rejected_alone")) for c in SENSOR_CHANNELS])
    return totals.select("recording_id", F.inline(per_channel))


def sigma_filter(judged: DataFrame) -> DataFrame:
    """Kept temperature samples, raw values. Columns: recording_id, row_no, mtk1_t ... c_t."""
    return judged.filter(within_bounds()).select("recording_id", "row_no", *TEMPERATURE_CHANNELS)


def rescale_range(judged: DataFrame, divisor: float = RESCALE_DIVISOR) -> DataFrame:
    """Pressure channels after rescaling only. Columns: recording_id, row_no, mtk1_p ... c_p."""
    return judged.select("recording_id", "row_no", *[rescaled_pressure(c, divisor).alias(c) for c in PRESSURE_CHANNELS])


def clamp_negatives(judged: DataFrame, divisor: float = RESCALE_DIVISOR) -> DataFrame:
    """Cleaned pressure samples: rescaled where needed, no negative left; none is dropped."""
    return judged.select("recording_id", "row_no", *[cleaned_pressure(c, divisor).alias(c) for c in PRESSURE_CHANNELS])


def select_channels(samples: DataFrame, modality: str = "temperature") -> DataFrame:
    """One modality's eight channels under the sensor names, dropping ambient temperature and the
    id, time and date cells. Columns: recording_id, row_no, label, mtk1 ... c."""
    suffix = {"temperature": "_t", "pressure": "_p"}[modality]
    return samples.select("recording_id", "row_no", "label", *[F.col(f"{s}{suffix}").alias(s) for s in SENSORS])
