import pytest

from insolelab.plans import stored_jobs
from insolelab.plans import stored_reference_sql as ref
from tests.conftest import compare_with_sql, data_dir

CASES = {
    "profile": (stored_jobs.profile, ref.PROFILE),
    "cohort_profile": (stored_jobs.cohort_profile, ref.COHORT_PROFILE),
    "label_correlation": (stored_jobs.label_correlation, ref.LABEL_CORRELATION),
    "group_correlation": (stored_jobs.group_correlation, ref.GROUP_CORRELATION),
    "rank_features": (stored_jobs.rank_features, ref.RANKED_FEATURES),
    "rank_feature_groups": (stored_jobs.rank_feature_groups, ref.RANKED_FEATURE_GROUPS),
    "preview": (stored_jobs.preview, ref.PREVIEW),
    "filter_cohort": (stored_jobs.filter_cohort, ref.TEMPERATURE_DIABETIC_ROWS),
    "stratified_split": (stored_jobs.stratified_split, ref.STRATIFIED_SPLIT),
    "random_split": (stored_jobs.random_split, ref.RANDOM_SPLIT),
    "class_distribution": (stored_jobs.class_distribution, ref.CLASS_DISTRIBUTION),
    "assemble_vectors": (stored_jobs.assemble_vectors, ref.ASSEMBLED_VECTORS),
    "select_feature_set": (stored_jobs.select_feature_set, ref.PRESSURE_CORRELATED_SET),
    "confusion_matrix": (stored_jobs.confusion_matrix, ref.CONFUSION_MATRIX),
    "classification_metrics": (stored_jobs.classification_metrics, ref.CLASSIFICATION_METRICS),
    "model_leaderboard": (stored_jobs.model_leaderboard, ref.MODEL_LEADERBOARD),
    "model_differences": (stored_jobs.model_differences, ref.MODEL_DIFFERENCES),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    compare_with_sql(job(spark, data_dir(folder)), data_dir(folder), sql)
