"""Sample validation: a sample can only be cleaned when all 16 sensor channels hold numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insolelab.functions.columns import all_of, any_of, count_true, is_missing
from insolelab.schema import SENSOR_CHANNELS


def _bad_count():
    return count_true(is_missing(c) for c in SENSOR_CHANNELS)


def quarantined_samples(samples: DataFrame) -> DataFrame:
    """Samples with at least one null or NaN sensor channel.

    bad_channels counts the offending channels (1 to 16); reason is 'null' when any of them is
    null, else 'nan'. Ambient temperature and the id, time and date cells are never checked.
    Columns: recording_id, row_no, bad_channels, reason.
    """
    bad = _bad_count()
    any_null = any_of(F.col(c).isNull() for c in SENSOR_CHANNELS)
    return samples.select(
        "recording_id",
        "row_no",
        bad.alias("bad_channels"),
        F.when(any_null, "null").otherwise("nan").alias("reason"),
    ).filter(F.col("bad_channels") > 0)


def valid_samples(samples: DataFrame, strict: bool = False) -> DataFrame:
    """Samples whose 16 sensor channels are all numbers.

    With ``strict``, the first invalid sample met raises an error instead of being left out.
    """
    valid = all_of(~is_missing(c) for c in SENSOR_CHANNELS)
    if strict:
        message = F.format_string(
            "invalid sample: recording %s, row %s has a null or NaN sensor channel",
            F.col("recording_id"),
            F.col("row_no"),
        )
        return samples.filter(F.when(valid, F.lit(True)).otherwise(F.raise_error(message)))
    return samples.filter(valid)
