import pytest

from insolelab.plans import raw_jobs, store_jobs
from insolelab.plans import reference_sql as ref
from tests.conftest import compare_with_sql, data_dir

CASES = {
    "cohort_scan": (raw_jobs.cohort_scan, ref.COHORT_RECORDINGS),
    "label_cohorts": (raw_jobs.label_cohorts, ref.LABELLED_RECORDINGS),
    "listing_audit": (raw_jobs.listing_audit, ref.LISTING_AUDIT),
    "spreadsheet_scan": (raw_jobs.spreadsheet_scan, ref.SPREADSHEET_SCAN),
    "validate_sheet_rows": (store_jobs.validate_sheet_rows, ref.QUARANTINED_SAMPLES),
    "channel_rejections": (raw_jobs.channel_rejections, ref.CHANNEL_REJECTIONS),
    "select_channels": (raw_jobs.select_channels, ref.TEMPERATURE_CHANNEL_SELECTION),
    "recording_peak": (raw_jobs.recording_peak, ref.RECORDING_PEAKS),
    "rescale_range": (raw_jobs.rescale_range, ref.RESCALED_PRESSURES),
    "clamp_negatives": (raw_jobs.clamp_negatives, ref.CLAMPED_PRESSURES),
    "sigma_bounds": (raw_jobs.sigma_bounds, ref.SIGMA_BOUNDS),
    "sigma_filter": (raw_jobs.sigma_filter, ref.SIGMA_FILTERED_TEMPERATURES),
    "temperature_features": (raw_jobs.temperature_features, ref.TEMPERATURE_FEATURES),
    "hourly_features": (raw_jobs.hourly_features, ref.HOURLY_FEATURES),
    "feature_drift": (raw_jobs.feature_drift, ref.FEATURE_DRIFT),
    "hot_spot_episodes": (raw_jobs.hot_spot_episodes, ref.HOT_SPOT_EPISODES),
    "pressure_features": (raw_jobs.pressure_features, ref.PRESSURE_FEATURES),
    "pressure_features_shifted": (raw_jobs.pressure_features_shifted, ref.SHIFTED_PRESSURE_FEATURES),
    "unlabelled_features": (raw_jobs.unlabelled_features, ref.UNLABELLED_TEMPERATURE_FEATURES),
    "feature_rows": (raw_jobs.feature_rows, ref.FEATURE_TABLES),
    "sensor_stats": (raw_jobs.sensor_stats, ref.SENSOR_STATISTICS),
    "toes_composite": (raw_jobs.toes_composite, ref.TOES_COMPOSITES),
    "foot_composite": (raw_jobs.foot_composite, ref.FOOT_COMPOSITES),
    "union_cohorts": (raw_jobs.union_cohorts, ref.TEMPERATURE_FEATURES),
    "cleaning_summary": (raw_jobs.cleaning_summary, ref.CLEANING_SUMMARY),
    "cohort_overview": (raw_jobs.cohort_overview, ref.COHORT_OVERVIEW),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    compare_with_sql(job(spark, data_dir(folder)), data_dir(folder), sql)


def test_cohort_scan_warns_about_empty_cohort_folder(spark, scratch, caplog):
    import logging

    folder = f"{scratch}/tables"
    extra = spark.createDataFrame([("pilot", 2.0, "made-up cohort without entries")],
                                  "folder string, label double, description string")
    cohorts = spark.read.parquet(f"{data_dir('sf0.001')}/cohorts.parquet").unionByName(extra)
    cohorts.write.parquet(f"{folder}/cohorts.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/workbooks.parquet").write.parquet(f"{folder}/workbooks.parquet")
    with caplog.at_level(logging.WARNING):
        rows = raw_jobs.cohort_scan(spark, folder).collect()
    assert rows and not any(r.folder == "pilot" for r in rows)
    assert any("pilot" in m for m in caplog.messages)
