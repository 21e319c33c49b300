"""Hand-computed cases for cleaning, features, correlation, metrics, naive Bayes and profiles."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row

from insolelab.operators import classifiers, correlation, evaluation, profiling
from insolelab.plans.cohort_pipeline import CohortData
from insolelab.schema import FEATURES, SENSORS, SHEET_ROW_SCHEMA

TOL = 1e-9
WHEN = dt.datetime(2024, 1, 1)


def _inputs(spark, recordings):
    """recordings: {recording_id: (folder, [(temps8, pressures8), ...])} -> CohortData."""
    cohorts = spark.createDataFrame(
        [("control_group", 0.0, "control"), ("diabetics", 1.0, "diabetic")], "folder string, label double, description string"
    )
    workbooks = spark.createDataFrame(
        [(rid, folder, f"r{rid}.xlsx", True, 1, WHEN, WHEN, None, None) for rid, (folder, _) in recordings.items()],
        "recording_id bigint, folder string, file_name string, is_file boolean, size_bytes bigint, "
        "modified_at timestamp, uploaded_at timestamp, subject_code string, notes string",
    )
    rows = []
    for rid, (_, samples) in recordings.items():
        for i, (temps, pressures) in enumerate(samples, start=1):
            rows.append((rid, i, i, "12:00:00", "2024-01-01", *map(float_or_none, temps), 21.0,
                         *map(float_or_none, pressures)))
    sheet_rows = spark.createDataFrame(rows, SHEET_ROW_SCHEMA)
    return CohortData(workbooks=workbooks, cohorts=cohorts, sheet_rows=sheet_rows, warn_empty=False)


def float_or_none(v):
    return None if v is None else float(v)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def _check(row, expected: dict):
    for name, value in expected.items():
        assert row[name] == pytest.approx(value, abs=TOL), name


def test_features_and_sensor_shift(spark):
    data = _inputs(spark, {1: ("diabetics", [
        ([20, 21, 22, 23, 24, 25, 26, 27], [8, 16, 24, 32, 40, 48, 56, 64]),
        ([22, 23, 24, 25, 26, 27, 28, 29], [8000, -8, 0.5, 1, 80, 96, 112, 128]),
    ])})
    t = _one(data.temperature_features())
    _check(t, dict(zip([f"{s}_mean" for s in SENSORS], [21, 22, 23, 24, 25, 26, 27, 28])))
    _check(t, {"toes_mean": 24.5, "foot_mean": 25.1, "toes_min": 23.5, "foot_min": 24.1, "toes_max": 25.5,
               "foot_max": 26.1, "label": 1.0})
    p = _one(data.pressure_features())
    _check(p, dict(zip([f"{s}_mean" for s in SENSORS], [500.5, 1, 1.75, 2.5, 7.5, 9, 10.5, 12])))
    _check(p, dict(zip([f"{s}_min" for s in SENSORS], [1, 0, 0.5, 1, 5, 6, 7, 8])))
    _check(p, dict(zip([f"{s}_max" for s in SENSORS], [1000, 2, 3, 4, 10, 12, 14, 16])))
    _check(p, {"toes_mean": 68.09375, "foot_mean": 56.725, "toes_min": 3.5625, "foot_min": 4.35,
               "toes_max": 132.625, "foot_max": 109.1})
    shifted = _one(data.pressure_features(shift_sensors=True))
    _check(shifted, dict(zip([f"{s}_mean" for s in SENSORS], [1, 1.75, 2.5, 7.5, 9, 10.5, 12, 0])))
    _check(shifted, dict(zip([f"{s}_min" for s in SENSORS], [0, 0.5, 1, 5, 6, 7, 8, 0])))
    _check(shifted, {"toes_mean": 5.53125, "foot_mean": 5.625, "toes_min": 3.4375, "foot_min": 3.55,
                     "toes_max": 7.625, "foot_max": 7.7})


@pytest.mark.parametrize("peak, expected", [
    (4096, [4096, 2, 1, 0.5, 0]),
    (4097, [512.125, 0.25, 1, 0.5, 0]),
])
def test_rescale_boundary(spark, peak, expected):
    values = [peak, 2, 1, 0.5, -3]
    data = _inputs(spark, {1: ("control_group", [([20] * 8, [v] + [0] * 7) for v in values])})
    from insolelab.operators import cleaning

    rescaled = sorted(r.mtk1_p for r in cleaning.rescale_range(data.judged).collect())
    clamped = sorted(r.mtk1_p for r in cleaning.clamp_negatives(data.judged).collect())
    assert clamped == sorted(expected)
    if peak == 4096:
        assert rescaled == sorted(values)
    else:
        assert rescaled == sorted(expected)


def test_sigma_filter_drops_spikes_in_any_channel(spark):
    samples = []
    for i in range(20):
        temps, pressures = [30] * 8, [100] * 8
        if i == 0:
            temps[0] = 90
        if i == 1:
            pressures[7], temps[1] = 4000, 29
        if i == 2:
            temps[2] = -5
        samples.append((temps, pressures))
    data = _inputs(spark, {1: ("control_group", samples)})
    t = _one(data.temperature_features())
    _check(t, {"mtk1_max": 30, "mtk2_min": 30, "mtk3_min": -5, "mtk3_mean": 505 / 18, "toes_min": 25.625,
               "foot_min": 26.5})
    p = _one(data.pressure_features())
    _check(p, {"c_max": 4000, "c_mean": 295})


@pytest.mark.parametrize("others, kept", [(9, True), (10, False)])
def test_three_sigma_needs_eleven_samples(spark, others, kept):
    samples = [([90] + [30] * 7, [100] * 8)] + [([30] * 8, [100] * 8)] * others
    data = _inputs(spark, {1: ("control_group", samples)})
    assert _one(data.temperature_features()).mtk1_max == (90 if kept else 30)


def test_degenerate_recordings(spark):
    data = _inputs(spark, {
        1: ("control_group", [([30] * 8, [10] * 8)]),
        2: ("control_group", [([0.1] + [30] * 7, [10] * 8)] * 1 + [([0.1] + [30 + i] * 7, [10] * 8) for i in range(9)]),
        3: ("diabetics", [([None] + [30] * 7, [10] * 8), ([float("nan")] + [30] * 7, [10] * 8), ([31] * 8, [12] * 8)]),
        4: ("diabetics", []),
    })
    t = {r.recording_id: r for r in data.temperature_features().collect()}
    assert t[1].mtk1_mean == t[1].mtk1_min == t[1].mtk1_max == 30
    assert t[2].mtk1_mean == pytest.approx(0.1) and t[2].mtk1_min == 0.1
    assert t[3].mtk1_mean == 31
    assert 4 not in t
    summary = {r.recording_id: r for r in data.valid.groupBy("recording_id").count().collect()}
    assert summary[2]["count"] == 10 and summary[3]["count"] == 1


def test_strict_mode_fails_on_invalid_sample(spark):
    data = _inputs(spark, {1: ("control_group", [([None] + [30] * 7, [10] * 8), ([30] * 8, [10] * 8)])})
    strict = CohortData(workbooks=data.workbooks, cohorts=data.cohorts, sheet_rows=data.sheet_rows,
                        warn_empty=False, strict=True)
    with pytest.raises(Exception, match="invalid sample"):
        strict.temperature_features().collect()


def test_correlation_cases(spark):
    labels = [0.0, 0.0, 1.0, 1.0]
    columns = {"mtk1_mean": [1, 1, 0, 0], "mtk2_mean": [1, 2, 3, 4], "mtk3_mean": [1, 2, 2, 1],
               "mtk4_mean": [0, 0, 0, 0]}
    rows = [Row(modality="pressure", label=labels[i], **{k: float(v[i]) for k, v in columns.items()})
            for i in range(4)]
    df = spark.createDataFrame(rows)
    r = correlation.label_correlation(df, features=tuple(columns))
    ranked = {x.feature: x for x in correlation.rank_features(r).collect()}
    assert ranked["mtk1_mean"].correlation == pytest.approx(-1) and ranked["mtk1_mean"].rank == 1
    assert ranked["mtk2_mean"].correlation == pytest.approx(0.8944271910) and ranked["mtk2_mean"].rank == 2
    assert ranked["mtk3_mean"].correlation == pytest.approx(0, abs=1e-12) and ranked["mtk3_mean"].rank == 3
    assert ranked["mtk4_mean"].correlation is None and ranked["mtk4_mean"].rank == 4
    assert ranked["mtk1_mean"].shown == "-1.00" and ranked["mtk4_mean"].shown is None


@pytest.mark.parametrize("cells, expected", [
    ((4, 1, 2, 3), (0.7, 0.75, 0.6, 2 / 3)),
    ((3, 0, 1, 0), (0.75, 0, 0, 0)),
    ((1, 1, 0, 0), (0.5, 0, 0, 0)),
])
def test_metrics(spark, cells, expected):
    pairs = [(0.0, 0.0)] * cells[0] + [(0.0, 1.0)] * cells[1] + [(1.0, 0.0)] * cells[2] + [(1.0, 1.0)] * cells[3]
    df = spark.createDataFrame([("m", a, p) for a, p in pairs], "model string, label double, prediction double")
    row = _one(evaluation.prediction_metrics(df, ["model"]))
    assert (row.tn, row.fp, row.fn, row.tp) == cells
    for name, value in zip(("accuracy", "precision", "recall", "f1"), expected):
        assert row[name] == pytest.approx(value)


def test_naive_bayes_scores_unclamped_test_features(spark):
    train = spark.createDataFrame([(1, 0.0, 3.0, 0.0), (2, 0.0, 2.0, 1.0), (3, 1.0, 0.0, 4.0)],
                                  "recording_id bigint, label double, a double, b double")
    test = spark.createDataFrame([(9, 1.0, -1.0, 0.0)], "recording_id bigint, label double, a double, b double")
    assert _one(classifiers.naive_bayes(train, test, ("a", "b"))).prediction == 1.0


def test_profile_quartiles(spark):
    rows = [Row(modality="pressure", recording_id=i, **{f: float(v) for f in FEATURES}, label=0.0)
            for i, v in enumerate([1, 2, 3, 10])]
    df = spark.createDataFrame(rows)
    p = {r.feature: r for r in profiling.profile(df).collect()}["mtk1_mean"]
    assert (p["count"], p.mean, p.min, p.p25, p.p50, p.p75, p.max) == (4, 4, 1, 1, 2, 3, 10)
    assert p.stddev == pytest.approx(4.0824829046)
    assert math.isclose(p.stddev, 4.0824829046, rel_tol=1e-9)
