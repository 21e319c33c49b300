"""Reference SQL for the raw-data jobs, written for DuckDB over the input tables registered as views
(``workbooks``, ``cohorts``, ``sheet_rows``). Each constant states in plain SQL what the job of the
same name returns; the tests compare the Spark jobs with it on small data.
"""

from __future__ import annotations

# NaN is tested as text: DuckDB can fold isnan() to false from column statistics that
# leave NaN out, which would let NaN values through a filter.

from insolelab.schema import (
    FEATURES,
    PRESSURE_CHANNELS,
    SENSOR_CHANNELS,
    SENSORS,
    SHEET_ROW_SCHEMA,
    STATISTICS,
    TEMPERATURE_CHANNELS,
)

_CH = ", ".join(SENSOR_CHANNELS)
_VALID = " AND ".join(f"{c} IS NOT NULL AND NOT (CAST({c} AS VARCHAR) LIKE '%nan')" for c in SENSOR_CHANNELS)
_STATS = ",\n    ".join(
    f"avg({c}) AS {c}__mean, stddev_samp({c}) AS {c}__stddev, min({c}) AS {c}__min" for c in SENSOR_CHANNELS
)
_BOUNDS = ",\n    ".join(
    f"greatest({c}__mean + 3 * {c}__stddev, {c}__min, 0) AS {c}__bound" for c in SENSOR_CHANNELS
)
_KEPT = " AND ".join(f"greatest(v.{c}, 0) <= b.{c}__bound" for c in SENSOR_CHANNELS)
_CLEAN = ",\n    ".join(
    f"CASE WHEN b.rescaled THEN (CASE WHEN v.{c} > 1 THEN v.{c} / 8 WHEN v.{c} <= 0 THEN 0.0 ELSE v.{c} END)"
    f" ELSE v.{c} END AS {c}__rescaled"
    for c in PRESSURE_CHANNELS
)

# Accepted recordings, distinct valid samples, per-recording statistics and judged samples.
CLEANED_SAMPLES_CTES = f"""
WITH recordings AS (
  SELECT w.recording_id, w.folder, w.file_name, c.label
  FROM workbooks w JOIN cohorts c ON w.folder = c.folder
  WHERE w.is_file
),
scanned AS (
  SELECT DISTINCT s.recording_id, s.row_no, s.sample_id, s.sample_time, s.sample_date,
    {", ".join("s." + c for c in TEMPERATURE_CHANNELS)}, s.env_t,
    {", ".join("s." + c for c in PRESSURE_CHANNELS)}, r.label
  FROM sheet_rows s JOIN recordings r ON s.recording_id = r.recording_id
),
valid AS (SELECT * FROM scanned WHERE {_VALID}),
stats0 AS (
  SELECT recording_id, max(greatest({_CH})) AS peak,
    {_STATS}
  FROM valid GROUP BY recording_id
),
stats AS (
  SELECT *, peak > 4096 AS rescaled,
    {_BOUNDS}
  FROM stats0
),
judged AS (
  SELECT v.*, b.rescaled, ({_KEPT}) AS kept,
    {_CLEAN}
  FROM valid v JOIN stats b ON v.recording_id = b.recording_id
)"""


def _feature_select(sources: dict[str, str], where: str, label: bool = True) -> str:
    aggs = ",\n    ".join(
        f"{fn}({sources[s]}) AS {s}_{stat}" for stat, fn in zip(STATISTICS, ("avg", "min", "max")) for s in SENSORS
    )
    comps = []
    for stat in STATISTICS:
        eight = " + ".join(f"{s}_{stat}" for s in SENSORS)
        comps.append(f"({eight}) / 8 AS toes_{stat}")
    for stat in STATISTICS:
        eight = " + ".join(f"{s}_{stat}" for s in SENSORS)
        comps.append(f"({eight} + l_{stat} + c_{stat}) / 10 AS foot_{stat}")
    sensor_cols = ", ".join(f"{s}_{stat}" for stat in STATISTICS for s in SENSORS)
    return f"""
SELECT recording_id, {sensor_cols},
  {", ".join(comps)}{", label" if label else ""}
FROM (
  SELECT recording_id, label,
    {aggs}
  FROM judged {where}
  GROUP BY recording_id, label
) a"""


_TEMPERATURE_SOURCES = {s: f"{s}_t" for s in SENSORS}
_PRESSURE_SOURCES = {s: f"greatest({s}_p__rescaled, 0)" for s in SENSORS}
_SHIFTED_SOURCES = {s: f"greatest({nxt}_p__rescaled, 0)" for s, nxt in zip(SENSORS, SENSORS[1:])} | {"c": "0.0"}

COHORT_RECORDINGS = """
SELECT w.recording_id, w.folder, w.file_name, c.label
FROM workbooks w JOIN cohorts c ON w.folder = c.folder
WHERE w.is_file"""

LABELLED_RECORDINGS = """
SELECT w.recording_id, w.folder AS cohort, c.label
FROM workbooks w JOIN cohorts c ON w.folder = c.folder
WHERE w.is_file"""

LISTING_AUDIT = """
SELECT w.recording_id, w.folder, w.file_name,
  CASE
    WHEN NOT w.is_file THEN 'directory'
    WHEN EXISTS (SELECT 1 FROM cohorts c WHERE starts_with(w.folder, c.folder || '/')) THEN 'subfolder'
    WHEN NOT EXISTS (SELECT 1 FROM cohorts c WHERE c.folder = w.folder) THEN 'other_folder'
    WHEN coalesce(n.cnt, 0) = 0 THEN 'no_rows'
    ELSE 'accepted'
  END AS status,
  coalesce(n.cnt, 0) AS sheet_row_count
FROM workbooks w
LEFT JOIN (SELECT recording_id, count(*) AS cnt FROM sheet_rows GROUP BY recording_id) n
  ON n.recording_id = w.recording_id"""

SPREADSHEET_SCAN = CLEANED_SAMPLES_CTES + "\nSELECT * FROM scanned"

STORED_SAMPLES = f"SELECT DISTINCT {', '.join(SHEET_ROW_SCHEMA.names)} FROM sheet_rows"

QUARANTINED_SAMPLES = (
    CLEANED_SAMPLES_CTES
    + f"""
SELECT recording_id, row_no,
  ({" + ".join(f"CAST(({c} IS NULL OR CAST({c} AS VARCHAR) LIKE '%nan') AS INTEGER)" for c in SENSOR_CHANNELS)}) AS bad_channels,
  CASE WHEN {" OR ".join(f"{c} IS NULL" for c in SENSOR_CHANNELS)} THEN 'null' ELSE 'nan' END AS reason
FROM scanned
WHERE NOT ({_VALID})"""
)

TEMPERATURE_CHANNEL_SELECTION = (
    CLEANED_SAMPLES_CTES
    + f"\nSELECT recording_id, row_no, label, {', '.join(f'{s}_t AS {s}' for s in SENSORS)} FROM scanned"
)

RECORDING_PEAKS = CLEANED_SAMPLES_CTES + "\nSELECT recording_id, peak, rescaled FROM stats"

RESCALED_PRESSURES = (
    CLEANED_SAMPLES_CTES
    + f"\nSELECT recording_id, row_no, {', '.join(f'{c}__rescaled AS {c}' for c in PRESSURE_CHANNELS)} FROM judged"
)

CLAMPED_PRESSURES = (
    CLEANED_SAMPLES_CTES
    + "\nSELECT recording_id, row_no, "
    + ", ".join(f"CASE WHEN {c}__rescaled < 0 THEN 0.0 ELSE {c}__rescaled END AS {c}" for c in PRESSURE_CHANNELS)
    + " FROM judged"
)

_OVER = {c: f"(greatest(v.{c}, 0) > b.{c}__bound)" for c in SENSOR_CHANNELS}
CHANNEL_REJECTIONS = (
    CLEANED_SAMPLES_CTES
    + ",\nover AS (SELECT v.recording_id, "
    + ", ".join(f"{test} AS {c}" for c, test in _OVER.items())
    + ", "
    + " + ".join(f"CAST({test} AS INTEGER)" for test in _OVER.values())
    + " AS channels FROM valid v JOIN stats b ON v.recording_id = b.recording_id)\n"
    + "\nUNION ALL\n".join(
        f"SELECT recording_id, '{c}' AS channel, count(*) AS valid_samples, count(*) FILTER (WHERE {c}) AS rejected, "
        f"count(*) FILTER (WHERE {c} AND channels = 1) AS rejected_alone FROM over GROUP BY recording_id"
        for c in SENSOR_CHANNELS
    )
)

SIGMA_BOUNDS = (
    CLEANED_SAMPLES_CTES
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT recording_id, '{c}' AS channel, {c}__mean AS mean, {c}__stddev AS stddev, {c}__min AS min, "
        f"{c}__bound AS bound FROM stats"
        for c in SENSOR_CHANNELS
    )
)

SIGMA_FILTERED_TEMPERATURES = (
    CLEANED_SAMPLES_CTES + f"\nSELECT recording_id, row_no, {', '.join(TEMPERATURE_CHANNELS)} FROM judged WHERE kept"
)

TEMPERATURE_FEATURES = CLEANED_SAMPLES_CTES + _feature_select(_TEMPERATURE_SOURCES, "WHERE kept")
PRESSURE_FEATURES = CLEANED_SAMPLES_CTES + _feature_select(_PRESSURE_SOURCES, "")
SHIFTED_PRESSURE_FEATURES = CLEANED_SAMPLES_CTES + _feature_select(_SHIFTED_SOURCES, "")
UNLABELLED_TEMPERATURE_FEATURES = CLEANED_SAMPLES_CTES + _feature_select(_TEMPERATURE_SOURCES, "WHERE kept", False)

_FEATURE_LIST = ", ".join(FEATURES)
FEATURE_TABLES = f"""
{CLEANED_SAMPLES_CTES},
t AS ({_feature_select(_TEMPERATURE_SOURCES, "WHERE kept")}),
p AS ({_feature_select(_PRESSURE_SOURCES, "")})
SELECT recording_id, 'temperature' AS modality, {_FEATURE_LIST}, label FROM t
UNION ALL
SELECT recording_id, 'pressure' AS modality, {_FEATURE_LIST}, label FROM p"""

LEGACY_FEATURE_TABLES = f"""
{CLEANED_SAMPLES_CTES},
t AS ({_feature_select(_TEMPERATURE_SOURCES, "WHERE kept")}),
p AS ({_feature_select(_SHIFTED_SOURCES, "")})
SELECT recording_id, 'temperature' AS modality, {_FEATURE_LIST}, label FROM t
UNION ALL
SELECT recording_id, 'pressure' AS modality, {_FEATURE_LIST}, label FROM p"""

SENSOR_STATISTICS = (
    f"WITH f AS ({FEATURE_TABLES})\n"
    + "\nUNION ALL\n".join(
        f"SELECT recording_id, modality, '{s}' AS sensor, {s}_mean AS mean, {s}_min AS min, {s}_max AS max FROM f"
        for s in SENSORS
    )
)

CLEANING_SUMMARY = f"""
{CLEANED_SAMPLES_CTES},
reads AS (SELECT recording_id, count(*) AS rows_read, count(DISTINCT row_no) AS distinct_rows
          FROM sheet_rows GROUP BY recording_id),
invalid AS (SELECT recording_id, count(*) AS n FROM scanned WHERE NOT ({_VALID}) GROUP BY recording_id),
kept AS (SELECT recording_id, count(*) FILTER (WHERE kept) AS n FROM judged GROUP BY recording_id)
SELECT r.recording_id, r.label,
  coalesce(reads.rows_read, 0) AS rows_read,
  coalesce(reads.rows_read - reads.distinct_rows, 0) AS repeated_rows,
  coalesce(invalid.n, 0) AS invalid_samples,
  coalesce(reads.distinct_rows, 0) - coalesce(invalid.n, 0) AS valid_samples,
  coalesce(kept.n, 0) AS temperature_kept,
  stats.peak,
  coalesce(stats.rescaled, false) AS rescaled
FROM recordings r
LEFT JOIN reads ON reads.recording_id = r.recording_id
LEFT JOIN invalid ON invalid.recording_id = r.recording_id
LEFT JOIN kept ON kept.recording_id = r.recording_id
LEFT JOIN stats ON stats.recording_id = r.recording_id"""

COHORT_OVERVIEW = f"""
WITH summary AS ({CLEANING_SUMMARY})
SELECT label, count(*) AS recordings, count(*) FILTER (WHERE valid_samples > 0) AS with_samples,
  sum(valid_samples) AS valid_samples, sum(invalid_samples) AS invalid_samples,
  sum(temperature_kept) AS temperature_kept, count(*) FILTER (WHERE rescaled) AS rescaled
FROM summary GROUP BY label"""


_POSITIONS = "[" + ", ".join(f"'{f}'" for f in FEATURES) + "]"
_CORRELATED = tuple(f for f in FEATURES if not f.startswith("c_"))


def _ranking(features_sql: str) -> str:
    long = "\nUNION ALL\n".join(
        f"SELECT label, '{c}' AS feature, CASE WHEN CAST({c} AS VARCHAR) LIKE '%nan' THEN NULL ELSE {c} END AS value FROM f"
        for c in _CORRELATED
    )
    return f"""
WITH f AS ({features_sql}),
long AS ({long}),
r AS (
  SELECT feature,
    CASE WHEN stddev_samp(value) > 0 AND stddev_samp(label) FILTER (WHERE value IS NOT NULL) > 0
         THEN covar_samp(label, value)
              / (stddev_samp(value) * stddev_samp(label) FILTER (WHERE value IS NOT NULL)) END AS correlation
  FROM long WHERE label IN (0.0, 1.0) GROUP BY feature
)
SELECT feature, correlation,
  CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST,
                                   list_position({_POSITIONS}, feature) DESC) AS INTEGER) AS rank
FROM r"""


PRESSURE_FEATURE_RANKING = _ranking(PRESSURE_FEATURES)
TEMPERATURE_FEATURE_RANKING = _ranking(TEMPERATURE_FEATURES)

TOES_COMPOSITES = f"WITH f AS ({FEATURE_TABLES})\nSELECT recording_id, modality, toes_mean, toes_min, toes_max FROM f"
FOOT_COMPOSITES = f"WITH f AS ({FEATURE_TABLES})\nSELECT recording_id, modality, foot_mean, foot_min, foot_max FROM f"

_HOUR_AGGREGATES = ", ".join(
    f"{fn}({'CASE WHEN NOT isnan(env_t) THEN env_t END' if s == 'env' else s + '_t'}) AS {s}_{stat}"
    for stat, fn in zip(STATISTICS, ("avg", "min", "max")) for s in (*SENSORS, "env")
)
_HOUR_COMPOSITES = ", ".join(
    f"({' + '.join(f'{s}_{stat}' for s in SENSORS)}{more}) / {n} AS {name}_{stat}"
    for name, n in (("toes", 8), ("foot", 10)) for stat in STATISTICS
    for more in ["" if name == "toes" else f" + l_{stat} + c_{stat}"]
)
HOURLY_FEATURES = f"""
{CLEANED_SAMPLES_CTES},
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(sample_date, '\\d{{4}}-\\d\\d-\\d\\d') THEN try_cast(sample_date AS DATE)
         WHEN regexp_full_match(sample_date, '\\d\\d\\.\\d\\d\\.\\d{{4}}') THEN CAST(try_strptime(sample_date, '%d.%m.%Y') AS DATE)
         WHEN regexp_full_match(sample_date, '\\d{{5}}') THEN DATE '1899-12-30' + try_cast(sample_date AS INTEGER)
    END AS day,
    CASE WHEN regexp_full_match(sample_time, '\\d\\d:\\d\\d:\\d\\d(\\.\\d{{3}})?') THEN date_part('hour', try_cast(sample_time AS TIME))
         WHEN regexp_full_match(sample_time, '0\\.\\d+') THEN floor(round(try_cast(sample_time AS DOUBLE) * 86400) / 3600)
    END AS hour
  FROM judged WHERE kept
),
hours AS (
  SELECT recording_id, strftime(day + to_hours(CAST(hour AS BIGINT)), '%Y-%m-%d %H:00:00') AS time, {_HOUR_AGGREGATES}
  FROM timed WHERE day IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
)
SELECT *, {_HOUR_COMPOSITES} FROM hours"""

_EXCESSES = " UNION ALL ".join(
    f"SELECT recording_id, row_no, moment, '{s}' AS sensor, {s}_t - list_sort([{', '.join(f'{o}_t' for o in SENSORS if o != s)}])[4] AS excess"
    " FROM timed WHERE moment IS NOT NULL" for s in SENSORS
)
HOT_SPOT_EPISODES = f"""
{CLEANED_SAMPLES_CTES},
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(sample_date, '\\d{{4}}-\\d\\d-\\d\\d') THEN try_cast(sample_date AS DATE)
         WHEN regexp_full_match(sample_date, '\\d\\d\\.\\d\\d\\.\\d{{4}}') THEN CAST(try_strptime(sample_date, '%d.%m.%Y') AS DATE)
         WHEN regexp_full_match(sample_date, '\\d{{5}}') THEN DATE '1899-12-30' + try_cast(sample_date AS INTEGER)
    END + CASE WHEN regexp_full_match(sample_time, '\\d\\d:\\d\\d:\\d\\d(\\.\\d{{3}})?') THEN to_milliseconds(CAST(round(date_part('epoch', try_cast(sample_time AS TIME)) * 1000) AS BIGINT))
         WHEN regexp_full_match(sample_time, '0\\.\\d+') THEN to_seconds(round(try_cast(sample_time AS DOUBLE) * 86400))
    END AS moment
  FROM judged WHERE kept
),
excesses AS ({_EXCESSES}),
numbered AS (
  SELECT *, excess > 1 AS hot,
    row_number() OVER (PARTITION BY recording_id, sensor ORDER BY moment, row_no)
    - row_number() OVER (PARTITION BY recording_id, sensor, excess > 1 ORDER BY moment, row_no) AS run
  FROM excesses
)
SELECT recording_id, sensor, arg_min(row_no, (moment, row_no)) AS first_row, strftime(min(moment), '%Y-%m-%d %H:%M:%S') AS start,
  (epoch_ms(max(moment)) - epoch_ms(min(moment))) / 1000 AS seconds, count(*) AS samples, max(excess) AS peak_excess
FROM numbered WHERE hot GROUP BY recording_id, sensor, run"""

_DRIFT_LONG = " UNION ALL ".join(
    f"SELECT side, modality, '{c}' AS feature, round({c}, 10) + 0.0 AS x FROM both_sides"
    f" WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT LIKE '%nan'" for c in FEATURES
)
_DRIFT_COLUMNS = ", ".join(FEATURES)
FEATURE_DRIFT = f"""
WITH current_rows AS ({FEATURE_TABLES}),
both_sides AS (
  SELECT 'old' AS side, modality, {_DRIFT_COLUMNS} FROM (SELECT DISTINCT * FROM stored_features)
  UNION ALL SELECT 'new', modality, {_DRIFT_COLUMNS} FROM current_rows
),
long AS ({_DRIFT_LONG}),
shares AS (
  SELECT modality, feature,
    count(*) FILTER (WHERE side = 'old') OVER upto / nullif(count(*) FILTER (WHERE side = 'old') OVER every, 0) AS old_share,
    count(*) FILTER (WHERE side = 'new') OVER upto / nullif(count(*) FILTER (WHERE side = 'new') OVER every, 0) AS new_share
  FROM long
  WINDOW every AS (PARTITION BY modality, feature), upto AS (PARTITION BY modality, feature ORDER BY x)
),
counts AS (
  SELECT modality, feature, count(*) FILTER (WHERE side = 'old') AS archive_count, count(*) FILTER (WHERE side = 'new') AS current_count
  FROM long GROUP BY ALL
)
SELECT modality, feature, archive_count, current_count, max(abs(old_share - new_share)) AS distance
FROM shares JOIN counts USING (modality, feature) GROUP BY ALL"""
