"""Layout of the sensor data: sensors, channels, feature columns and feature sets.

An insole carries eight sensors. Each one measures temperature (channel suffix ``_t``)
and pressure (``_p``). A recording is one workbook of timed samples; after cleaning it is
reduced to 30 features per modality: the mean, minimum and maximum of every sensor plus
two composites ("toes" and "foot") of those statistics.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Sensor order used everywhere: five metatarsal heads, first toe, lateral, heel.
SENSORS: tuple[str, ...] = ("mtk1", "mtk2", "mtk3", "mtk4", "mtk5", "d1", "l", "c")

MODALITIES: dict[str, str] = {"temperature": "_t", "pressure": "_p"}

TEMPERATURE_CHANNELS: tuple[str, ...] = tuple(f"{s}_t" for s in SENSORS)
PRESSURE_CHANNELS: tuple[str, ...] = tuple(f"{s}_p" for s in SENSORS)
# The 16 channels every validity, peak and outlier test looks at (ambient temperature excluded).
SENSOR_CHANNELS: tuple[str, ...] = TEMPERATURE_CHANNELS + PRESSURE_CHANNELS

STATISTICS: tuple[str, ...] = ("mean", "min", "max")

# 24 per-sensor features in stored order: 8 means, 8 minima, 8 maxima.
SENSOR_FEATURES: tuple[str, ...] = tuple(f"{s}_{stat}" for stat in STATISTICS for s in SENSORS)
COMPOSITES: tuple[str, ...] = ("toes", "foot")
COMPOSITE_FEATURES: tuple[str, ...] = tuple(f"{c}_{stat}" for c in COMPOSITES for stat in STATISTICS)
# All 30 features in stored order.
FEATURES: tuple[str, ...] = SENSOR_FEATURES + COMPOSITE_FEATURES

# The same 30 as models see them: the toes minimum stands before the toes mean.
MODEL_FEATURES: tuple[str, ...] = SENSOR_FEATURES + (
    "toes_min", "toes_mean", "toes_max", "foot_mean", "foot_min", "foot_max",
)

# Rescaling of raw device pressure units.
RESCALE_THRESHOLD = 4096.0
RESCALE_DIVISOR = 8.0
SIGMA_MULTIPLE = 3.0

# Named feature subsets per modality, columns in the order the model sees them.
FEATURE_SETS: dict[str, dict[str, tuple[str, ...]]] = {
    "pressure": {
        "all": MODEL_FEATURES,
        "sensors": SENSOR_FEATURES,
        "correlated": ("d1_max", "d1_mean", "l_min", "l_mean", "mtk2_min"),
        "group_correlated": (
            "l_mean", "l_min", "l_max", "d1_mean", "d1_min", "d1_max", "mtk4_min", "mtk4_mean", "mtk4_max",
        ),
    },
    "temperature": {
        "all": MODEL_FEATURES,
        "sensors": SENSOR_FEATURES,
        "correlated": ("foot_mean", "foot_max", "foot_min", "l_max"),
        "group_correlated": (
            "foot_mean", "foot_min", "foot_max", "l_mean", "l_min", "l_max", "toes_min", "toes_mean", "toes_max",
        ),
    },
}
FEATURE_SET_NAMES: tuple[str, ...] = ("all", "sensors", "correlated", "group_correlated")

# Fixed sample layout of one workbook row (never inferred from the data).
SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("sample_time", T.StringType()),
        T.StructField("sample_date", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in TEMPERATURE_CHANNELS],
        T.StructField("env_t", T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in PRESSURE_CHANNELS],
    ]
)
SAMPLE_COLUMNS: tuple[str, ...] = tuple(f.name for f in SAMPLE_SCHEMA.fields)

# Decoded sheet rows: the sample layout keyed by workbook and 1-based data-row position.
SHEET_ROW_SCHEMA = T.StructType(
    [T.StructField("recording_id", T.LongType()), T.StructField("row_no", T.IntegerType())]
    + list(SAMPLE_SCHEMA.fields)
)

FEATURE_ROW_SCHEMA = T.StructType(
    [T.StructField("recording_id", T.LongType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField("label", T.DoubleType())]
)
