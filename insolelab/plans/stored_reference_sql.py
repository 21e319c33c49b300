"""Reference SQL for the jobs over stored feature tables and prediction logs, written for DuckDB
over the input tables registered as views (``stored_features``, ``model_scores``). Each constant
states in plain SQL what the job of the same purpose returns; the tests compare them on small data.
"""

from __future__ import annotations

# NaN is tested as text: DuckDB can fold isnan() to false from column statistics that
# leave NaN out, which would let NaN values through a filter.

from insolelab.schema import FEATURE_SET_NAMES, FEATURE_SETS, FEATURES

_PROFILED = FEATURES + ("label",)
_FEATURES = ", ".join(FEATURES)
_CORRELATED = tuple(f for f in FEATURES if not f.startswith("c_"))

DISTINCT_ROWS = f"""
rows AS (
  SELECT DISTINCT modality, recording_id, {_FEATURES}, label
  FROM stored_features WHERE modality IN ('temperature', 'pressure')
)"""


def _long(columns: tuple[str, ...], with_label: bool) -> str:
    label = ", label" if with_label else ""
    return "\nUNION ALL\n".join(
        f"SELECT modality{label}, '{c}' AS feature, CASE WHEN CAST({c} AS VARCHAR) LIKE '%nan' THEN NULL ELSE {c} END AS value FROM rows"
        for c in columns
    )


PROFILE = f"""
WITH {DISTINCT_ROWS},
long AS ({_long(_PROFILED, False)}),
ranked AS (
  SELECT modality, feature, value,
    row_number() OVER (PARTITION BY modality, feature ORDER BY value) AS rn,
    count(*) OVER (PARTITION BY modality, feature) AS n
  FROM long WHERE value IS NOT NULL
),
quartiles AS (
  SELECT modality, feature,
    min(value) FILTER (WHERE rn = ceil(0.25 * n)) AS p25,
    min(value) FILTER (WHERE rn = ceil(0.5 * n)) AS p50,
    min(value) FILTER (WHERE rn = ceil(0.75 * n)) AS p75
  FROM ranked GROUP BY modality, feature
),
moments AS (
  SELECT modality, feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min, max(value) AS max
  FROM long GROUP BY modality, feature
)
SELECT m.modality, m.feature, m.count, m.mean, m.stddev, m.min, q.p25, q.p50, q.p75, m.max
FROM moments m LEFT JOIN quartiles q ON q.modality = m.modality AND q.feature = m.feature"""

COHORT_PROFILE = f"""
WITH {DISTINCT_ROWS},
long AS ({_long(FEATURES, True)})
SELECT modality, label, feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev
FROM long WHERE label IN (0.0, 1.0)
GROUP BY modality, label, feature"""

LABEL_CORRELATION = f"""
WITH {DISTINCT_ROWS},
long AS ({_long(_CORRELATED, True)})
SELECT modality, feature,
  CASE WHEN stddev_samp(value) > 0 AND stddev_samp(label) FILTER (WHERE value IS NOT NULL) > 0
       THEN covar_samp(label, value)
            / (stddev_samp(value) * stddev_samp(label) FILTER (WHERE value IS NOT NULL)) END AS correlation
FROM long WHERE label IN (0.0, 1.0)
GROUP BY modality, feature"""

GROUP_CORRELATION = f"""
WITH r AS ({LABEL_CORRELATION})
SELECT modality, split_part(feature, '_', 1) AS feature_group,
  CASE WHEN count(correlation) = 3 THEN sum(abs(correlation)) / 3 END AS score
FROM r GROUP BY modality, split_part(feature, '_', 1)"""

_POSITIONS = "[" + ", ".join(f"'{f}'" for f in FEATURES) + "]"

RANKED_FEATURES = f"""
WITH r AS ({LABEL_CORRELATION})
SELECT modality, feature, correlation, printf('%.2f', round(correlation, 2)) AS shown,
  CAST(row_number() OVER (PARTITION BY modality
       ORDER BY abs(correlation) DESC NULLS LAST, list_position({_POSITIONS}, feature) DESC) AS INTEGER) AS rank
FROM r"""

RANKED_FEATURE_GROUPS = f"""
WITH g AS ({GROUP_CORRELATION})
SELECT modality, feature_group, score,
  CAST(row_number() OVER (PARTITION BY modality ORDER BY score DESC NULLS LAST, feature_group) AS INTEGER) AS rank
FROM g"""

PREVIEW = f"""
WITH {DISTINCT_ROWS}
SELECT modality, recording_id, {_FEATURES}, label FROM (
  SELECT *, row_number() OVER (PARTITION BY modality ORDER BY recording_id) AS rn FROM rows
) WHERE rn <= 10"""

TEMPERATURE_DIABETIC_ROWS = f"""
SELECT recording_id, {_FEATURES}, label FROM stored_features
WHERE modality = 'temperature' AND label = 1.0"""

_COMPLETE = " AND ".join(f"{f} IS NOT NULL AND NOT (CAST({f} AS VARCHAR) LIKE '%nan')" for f in FEATURES)
ELIGIBLE_ROWS = f"""
eligible AS (SELECT * FROM rows WHERE label IN (0.0, 1.0) AND {_COMPLETE})"""

SPLIT_ROWS = f"""
{DISTINCT_ROWS}, {ELIGIBLE_ROWS},
hashed AS (
  SELECT *, ('0x' || substr(md5('11:' || CAST(recording_id AS VARCHAR)), 1, 15))::BIGINT AS h
  FROM eligible
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY modality, label ORDER BY h, recording_id) AS rn,
    count(*) OVER (PARTITION BY modality, label) AS n
  FROM hashed
),
split_rows AS (
  SELECT * EXCLUDE (h, rn, n), CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
  FROM ranked
)"""

STRATIFIED_SPLIT = f"""
WITH {SPLIT_ROWS}
SELECT modality, recording_id, label, split FROM split_rows"""

RANDOM_SPLIT = f"""
WITH {DISTINCT_ROWS}, {ELIGIBLE_ROWS}
SELECT modality, recording_id, label,
  CASE WHEN ('0x' || substr(md5('11:' || CAST(recording_id AS VARCHAR)), 1, 15))::BIGINT / 16.0 ^ 15 < 0.7
       THEN 'train' ELSE 'test' END AS split
FROM eligible"""

CLASS_DISTRIBUTION = f"""
WITH s AS ({STRATIFIED_SPLIT})
SELECT modality, split, label, count(*) AS count FROM s GROUP BY modality, split, label"""


def _set_arrays() -> str:
    parts = []
    for modality, sets in FEATURE_SETS.items():
        for name in FEATURE_SET_NAMES:
            cols = ", ".join(sets[name])
            parts.append(
                f"SELECT modality, '{name}' AS feature_set, recording_id, label, [{cols}]::DOUBLE[] AS features "
                f"FROM eligible WHERE modality = '{modality}'"
            )
    return "\nUNION ALL\n".join(parts)


ASSEMBLED_VECTORS = f"""
WITH {DISTINCT_ROWS}, {ELIGIBLE_ROWS}
{_set_arrays()}"""

PRESSURE_CORRELATED_SET = f"""
WITH {DISTINCT_ROWS}
SELECT recording_id, {", ".join(FEATURE_SETS["pressure"]["correlated"])}, label
FROM rows WHERE modality = 'pressure'"""

LOGGED = """
logged AS (SELECT DISTINCT * FROM model_scores WHERE prediction IS NOT NULL)"""

_CELLS = """
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp"""

CLASSIFICATION_METRICS = f"""
WITH {LOGGED},
c AS (
  SELECT run_id, model, max(modality) AS modality, max(feature_set) AS feature_set, count(*) AS n,{_CELLS}
  FROM logged GROUP BY run_id, model
),
m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT run_id, model, modality, feature_set, n, tn, fp, fn, tp,
  CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m"""

CONFUSION_MATRIX = f"""
WITH {LOGGED},
c AS (SELECT run_id, model,{_CELLS} FROM logged GROUP BY run_id, model)
SELECT run_id, model, 0.0::DOUBLE AS actual, 0.0::DOUBLE AS predicted, tn AS count FROM c
UNION ALL SELECT run_id, model, 0.0::DOUBLE, 1.0::DOUBLE, fp FROM c
UNION ALL SELECT run_id, model, 1.0::DOUBLE, 0.0::DOUBLE, fn FROM c
UNION ALL SELECT run_id, model, 1.0::DOUBLE, 1.0::DOUBLE, tp FROM c"""

MODEL_LEADERBOARD = f"""
WITH m AS ({CLASSIFICATION_METRICS}),
s AS (
  SELECT modality, feature_set, model, count(*) AS runs, avg(accuracy) AS mean_accuracy, avg(f1) AS mean_f1
  FROM m GROUP BY modality, feature_set, model
)
SELECT *, CAST(row_number() OVER (PARTITION BY modality, feature_set
                                  ORDER BY mean_accuracy DESC, model) AS INTEGER) AS rank
FROM s"""

ROWS_WRITTEN_PER_MODALITY = """
SELECT modality, count(*) AS rows_written FROM stored_features GROUP BY modality"""

STORED_TEMPERATURE_ROWS = f"""
SELECT recording_id, {_FEATURES}, label FROM stored_features WHERE modality = 'temperature'"""

# Model references below use the pressure rows, the 'all' feature set and seed 11.
_TRAIN = "SELECT * FROM split_rows WHERE modality = 'pressure' AND split = 'train'"
_TEST = "SELECT * FROM split_rows WHERE modality = 'pressure' AND split = 'test'"

CONSTANT_BASELINE = f"""
WITH {SPLIT_ROWS}
SELECT recording_id, label, 0.0::DOUBLE AS prediction FROM ({_TEST})"""

SINGLE_CLUSTER_CENTRE = f"""
WITH {SPLIT_ROWS}, train AS ({_TRAIN})
""" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{f}' AS feature, avg({f}) AS centre FROM train" for i, f in enumerate(FEATURE_SETS["pressure"]["all"])
)


def _long_rows(source: str, clamp: bool) -> str:
    value = "greatest({f}, 0)" if clamp else "{f}"
    return "\nUNION ALL\n".join(
        f"SELECT recording_id, label, '{f}' AS feature, {value.format(f=f)} AS x FROM {source}" for f in FEATURES
    )


NAIVE_BAYES = f"""
WITH {SPLIT_ROWS}, train AS ({_TRAIN}), test AS ({_TEST}),
train_long AS ({_long_rows("train", True)}),
test_long AS ({_long_rows("test", False)}),
class_n AS (SELECT label, count(*) AS n_c FROM train GROUP BY label),
total AS (SELECT count(*) AS n FROM train),
sums AS (SELECT label, feature, sum(x) AS s_cj FROM train_long GROUP BY label, feature),
class_sums AS (SELECT label, sum(s_cj) AS s_c FROM sums GROUP BY label),
theta AS (
  SELECT s.label, s.feature, ln(s.s_cj + 1) - ln(c.s_c + {len(FEATURES)}) AS lt
  FROM sums s JOIN class_sums c ON c.label = s.label
),
prior AS (SELECT label, ln(n_c + 1) - ln(n + 2) AS lp FROM class_n, total),
scores AS (
  SELECT t.recording_id, t.label AS actual, th.label AS cls, sum(t.x * th.lt) + max(p.lp) AS score
  FROM test_long t JOIN theta th ON th.feature = t.feature JOIN prior p ON p.label = th.label
  GROUP BY t.recording_id, t.label, th.label
)
SELECT recording_id, actual AS label,
  CASE WHEN max(score) FILTER (WHERE cls = 1.0) > max(score) FILTER (WHERE cls = 0.0) THEN 1.0 ELSE 0.0 END
    AS prediction
FROM scores GROUP BY recording_id, actual"""

_DIST = " + ".join(f"(t.{f} - r.{f}) * (t.{f} - r.{f})" for f in FEATURES)

NEAREST_NEIGHBOUR = f"""
WITH {SPLIT_ROWS}, train AS ({_TRAIN}), test AS ({_TEST}),
pairs AS (
  SELECT t.recording_id, t.label, r.recording_id AS train_id, r.label AS train_label, sqrt({_DIST}) AS d
  FROM test t, train r
),
nearest AS (
  SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY d, train_id) AS rn FROM pairs
)
SELECT recording_id, label, train_label AS prediction FROM nearest WHERE rn = 1"""

MODEL_DIFFERENCES = """
WITH latest AS (
  SELECT run_id, model, recording_id, arg_max(struct_pack(l := label, p := prediction), score_id) AS s
  FROM model_scores GROUP BY ALL
),
scored AS (SELECT run_id, model, recording_id, s.p = s.l AS right_ FROM latest WHERE s.p IS NOT NULL),
pairs AS (
  SELECT a.run_id, a.model AS model_a, b.model AS model_b, count(*) AS compared,
    count(*) FILTER (WHERE a.right_ AND NOT b.right_) AS only_a_right,
    count(*) FILTER (WHERE b.right_ AND NOT a.right_) AS only_b_right
  FROM scored a JOIN scored b ON a.run_id = b.run_id AND a.recording_id = b.recording_id AND a.model < b.model
  GROUP BY ALL
)
SELECT *, coalesce((only_a_right - only_b_right) ^ 2 / nullif(only_a_right + only_b_right, 0), 0.0) AS statistic,
  coalesce((only_a_right - only_b_right) ^ 2 / nullif(only_a_right + only_b_right, 0), 0.0) > 3.841 AS differs
FROM pairs"""
