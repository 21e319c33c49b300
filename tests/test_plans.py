"""Plan shape of the feature build, read from the plan that actually ran."""

import pytest
from pyspark.sql import functions as F

from insolelab.functions.joins import KeyParts
from insolelab.plans import raw_jobs
from insolelab.plans import reference_sql as ref
from insolelab.plans.cohort_pipeline import CohortData
from tests.conftest import compare_with_sql, data_dir


def _final_plan(df) -> list[str]:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    final = text.split("== Final Plan ==", 1)[-1].split("== Initial Plan ==", 1)[0]
    return final.splitlines()


@pytest.mark.parametrize("job", [raw_jobs.feature_rows, raw_jobs.temperature_features, raw_jobs.pressure_features,
                                 raw_jobs.cleaning_summary])
def test_feature_build_shuffles_the_samples_once(spark, job):
    lines = _final_plan(job(spark, data_dir("sf0.01")))
    sample_shuffles = [l for l in lines if "Exchange hashpartitioning(recording_id" in l and "row_no" in l]
    assert len([l for l in sample_shuffles if "Reused" not in l]) == 1
    assert not any(node in l for l in lines for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"))
    assert not any("SortAggregate" in l or "CartesianProduct" in l or "BroadcastNestedLoopJoin" in l for l in lines)


def test_scan_reads_only_needed_columns(spark):
    df = raw_jobs.pressure_features(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [l for l in text.splitlines() if "sheet_rows.parquet" in l]
    assert scans and all("sample_time" not in l and "env_t" not in l for l in scans)


def test_many_recordings_never_gather_a_long_one(spark):
    """Beyond the broadcast bound, samples are shuffled once, by recording and part of the recording."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        data = CohortData.from_dir(spark, data_dir("sf0.01"), broadcast_rows=0)
        for job, sql in ((data.feature_rows, ref.FEATURE_TABLES), (data.hourly_features, ref.HOURLY_FEATURES)):
            compare_with_sql(job(), data_dir("sf0.01"), sql)
        lines = _final_plan(data.feature_rows())
        samples = [l for l in lines if "Exchange hashpartitioning(recording_id" in l and "REPARTITION_BY_COL" in l]
        assert len([l for l in samples if "Reused" not in l]) == 1
        assert not any("Exchange" in l and "row_no" in l for l in lines if "Reused" not in l)
        assert not any("SortMergeJoin" in l and "recording_id" in l for l in lines)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("recordings", [50, 2000])
def test_a_dominant_recording_is_dealt_in_proportion(spark, recordings):
    """One recording owns half of all samples; no part has more than twice an equal share."""
    rows = spark.range(100_000).select(
        F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % recordings).cast("long").alias("recording_id"),
        F.col("id").cast("int").alias("row_no"))
    parts = KeyParts(rows, "recording_id", pieces=64)
    spread = parts.spread(rows, by="row_no")
    assert spread.groupBy("recording_id", parts.part).count().agg(F.max("count")).first()[0] <= 2 * 100_000 / 64
    labels = rows.select("recording_id").distinct().withColumn("label", F.lit(1.0))
    assert parts.join(spread, labels).select("row_no").distinct().count() == 100_000
