"""Hot spots: how long a sensor stays warmer than the rest of the foot.

A spot that stays warm is a warning sign of a beginning ulcer. The baseline is the median of the other
seven sensors, so a warm foot or a cold room makes no sensor hot, and one faulty sensor hardly moves it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insolelab.functions.clock import second_text
from insolelab.functions.running import running_totals
from insolelab.schema import SENSORS, TEMPERATURE_CHANNELS

#: Degrees above the other sensors from which a sensor is hot.
HOT_MARGIN = 1.0


def excess(channel: str) -> Column:
    """A sensor's temperature minus the median of the other seven; needs the sorted array ``warmth``."""
    t = F.col(channel)
    # Without the sensor itself, the fourth of the remaining values moves up if the sensor is among the lower half.
    return t - F.when(t <= F.col("warmth")[3], F.col("warmth")[4]).otherwise(F.col("warmth")[3])


def hot_spot_episodes(samples: DataFrame, margin: float = HOT_MARGIN) -> DataFrame:
    """The longest runs of successive samples in which a sensor is hot.

    ``samples`` has recording_id, row_no, ``at`` (see :func:`insolelab.functions.clock.clock_millis`) and the
    temperature channels. Within a run, the number of a sample and the number of hot samples so far grow
    together, so their difference names the run, wherever the recording is split.
    Columns: recording_id, sensor, first_row, start, seconds, samples, peak_excess.
    """
    warm = samples.withColumn("warmth", F.array_sort(F.array(*TEMPERATURE_CHANNELS))).select(
        "recording_id", "row_no", "at", *[excess(c).alias(s) for s, c in zip(SENSORS, TEMPERATURE_CHANNELS)])
    counted = running_totals(warm, ["recording_id"], [F.col("at"), F.col("row_no")], {
        "number": F.lit(1), **{f"{s}__hot": (F.col(s) > margin).cast("int") for s in SENSORS}})
    per_sensor = F.array(*[
        F.struct(F.lit(s).alias("sensor"), F.col(s).alias("excess"), (F.col("number") - F.col(f"{s}__hot")).alias("run"))
        for s in SENSORS])
    hot = counted.select("recording_id", "row_no", "at", F.inline(per_sensor)).where(F.col("excess") > margin)
    runs = hot.groupBy("recording_id", "sensor", "run").agg(
        F.min(F.struct("at", "row_no")).alias("first"), F.max("at").alias("last"), F.count("*").alias("samples"),
        F.max("excess").alias("peak_excess"))
    return runs.select("recording_id", "sensor", F.col("first.row_no").alias("first_row"), second_text(F.col("first.at")).alias("start"),
                       ((F.col("last") - F.col("first.at")) / 1000).alias("seconds"), "samples", "peak_excess")
