"""Classifier jobs: one prediction per test row, reproducible, and the comparison line-ups."""

import random

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from insolelab.operators import classifiers
from insolelab.operators.vectors import feature_set, to_model_input
from insolelab.plans import model_jobs, raw_jobs, stored_jobs
from insolelab.plans import stored_reference_sql as ref
from insolelab.schema import FEATURES
from tests.conftest import compare_with_sql, data_dir, duck_rows

SF = data_dir("sf0.001")


@pytest.fixture(scope="module")
def test_rows(spark):
    split = stored_jobs.stratified_split(spark, SF).filter("modality = 'pressure' AND split = 'test'")
    return {r.recording_id: r.label for r in split.collect()}


@pytest.mark.parametrize("model", sorted(classifiers.CLASSIFIERS))
def test_one_binary_prediction_per_test_row(spark, model, test_rows):
    rows = getattr(model_jobs, model)(spark, SF).collect()
    assert {r.recording_id: r.label for r in rows} == test_rows
    assert {r.prediction for r in rows} <= {0.0, 1.0}


@pytest.mark.parametrize("model", ["random_forest", "gbt_shallow", "multilayer_perceptron", "logistic_regression"])
def test_models_repeat_on_reordered_rows(spark, scratch, model):
    first = sorted(tuple(r) for r in getattr(model_jobs, model)(spark, SF).collect())
    rows = spark.read.parquet(f"{SF}/stored_features.parquet")
    rows.orderBy(F.xxhash64("recording_id", "modality")).repartition(4).write.parquet(f"{scratch}/stored_features.parquet")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(tuple(r) for r in getattr(model_jobs, model)(spark, scratch).collect()) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_forest_predicts_the_majority_of_its_trees(spark):
    pick = random.Random(4)
    rows = [(k, float(pick.random() < 0.5), pick.gauss(0, 1), pick.gauss(0, 1)) for k in range(400)]
    table = spark.createDataFrame(rows, "recording_id long, label double, x double, y double")
    found = {r.recording_id: r.prediction for r in classifiers.random_forest(table, table, ("x", "y")).collect()}
    forest = RandomForestClassifier(numTrees=20, maxDepth=5, seed=11).fit(to_model_input(table, ("x", "y")))
    disagree = 0
    for k, _, x, y in rows:
        votes = sum(tree.predict(Vectors.dense(x, y)) for tree in forest.trees)
        assert found[k] == float(votes > 10)
        disagree += found[k] != forest.predict(Vectors.dense(x, y))
    assert disagree  # the library's own prediction is another one


def test_naive_bayes_by_hand(spark):
    rows = lambda data: spark.createDataFrame(data, "recording_id long, label double, x double, y double")
    predict = lambda train, x, y: classifiers.naive_bayes(rows(train), rows([(9, 0.0, x, y)]), ("x", "y")).first().prediction
    assert predict([(1, 0.0, 3.0, 0.0), (2, 0.0, 2.0, 1.0), (3, 1.0, 0.0, 4.0)], -1.0, 0.0) == 1.0
    assert predict([(1, 1.0, 3.0, 1.0), (2, 1.0, 2.0, 1.0)], 1.0, 0.0) == 1.0


def test_all_features_in_model_order():
    sensors = ["mtk1", "mtk2", "mtk3", "mtk4", "mtk5", "d1", "l", "c"]
    expected = [f"{s}_{stat}" for stat in ("mean", "min", "max") for s in sensors]
    expected += ["toes_min", "toes_mean", "toes_max", "foot_mean", "foot_min", "foot_max"]
    assert list(feature_set("pressure", "all")) == list(feature_set("temperature", "all")) == expected


def test_scores_do_not_depend_on_other_recordings(spark):
    rows = model_jobs.score_recordings(spark, SF).collect()
    assert all(0 <= r.probability <= 1 and r.prediction == float(r.probability > 0.5) for r in rows)
    features = raw_jobs.feature_rows(spark, SF).select("recording_id", "modality").collect()
    assert sorted((r.recording_id, r.modality) for r in rows) == sorted(map(tuple, features))


@pytest.mark.parametrize("name, sql", [
    ("naive_bayes", ref.NAIVE_BAYES),
    ("nearest_neighbours", ref.NEAREST_NEIGHBOUR),
    ("constant_baseline", ref.CONSTANT_BASELINE),
    ("kmeans_one_cluster", ref.SINGLE_CLUSTER_CENTRE),
])
def test_models_with_reference_sql(spark, name, sql):
    compare_with_sql(getattr(model_jobs, name)(spark, SF), SF, sql)


def test_comparison_lineups(spark):
    modern = {r.model: r for r in model_jobs.compare_models(spark, SF, report=False).collect()}
    legacy = {r.model: r for r in model_jobs.compare_models_legacy(spark, SF, report=False).collect()}
    assert [m for m, _ in sorted(((m, r.position) for m, r in modern.items()), key=lambda x: x[1])] == list(
        classifiers.MODELS)
    for rows in (modern, legacy):
        for r in rows.values():
            assert all(0.0 <= v <= 1.0 for v in (r.accuracy, r.precision, r.recall, r.f1))
    _, counts = duck_rows(SF, f"WITH {ref.SPLIT_ROWS} SELECT avg(CASE WHEN label = 0 THEN 1.0 ELSE 0.0 END) "
                              "FROM split_rows WHERE modality = 'pressure' AND split = 'test'")
    nn = legacy["nearest_neighbours"]
    assert nn.accuracy == pytest.approx(float(counts[0][0]))
    assert (nn.precision, nn.recall, nn.f1) == (0.0, 0.0, 0.0)
    for name in ("accuracy", "precision", "recall", "f1"):
        assert legacy["random_forest"][name] == pytest.approx(legacy["decision_tree_gini"][name])
        assert legacy["naive_bayes"][name] == pytest.approx(modern["naive_bayes"][name])


def _store_features(spark, folder, recordings):
    """Made-up feature rows of both modalities."""
    spark.range(recordings).select(
        F.col("id").alias("recording_id"), F.explode(F.array(F.lit("pressure"), F.lit("temperature"))).alias("modality"),
        *[((F.col("id") * (place + 3)) % 17).cast("double").alias(name) for place, name in enumerate(FEATURES)],
        (F.col("id") % 2).cast("double").alias("label")).write.parquet(f"{folder}/stored_features.parquet")


def test_a_split_is_partitioned_by_the_rows_of_its_modality(spark, scratch, monkeypatch):
    """Every partition adds to what a tree shuffles, so rows of the other modality must not count."""
    _store_features(spark, scratch, 60)
    monkeypatch.setattr(model_jobs, "ROWS_PER_PARTITION", 60)
    rows = model_jobs.split_rows(spark, scratch, "pressure").rows
    assert rows.count() == 60 and rows.rdd.getNumPartitions() == 1


def test_fits_read_the_shared_split_from_memory_and_release_it(spark, scratch, monkeypatch):
    plans = []

    def baseline(train, test, columns):
        plans.append(train._jdf.queryExecution().executedPlan().toString())
        return classifiers.constant_baseline(train, test, columns)

    _store_features(spark, scratch, 60)
    monkeypatch.setattr(classifiers, "lineup", lambda legacy=False: {"baseline": baseline})
    held = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert len(model_jobs.experiment_grid(spark, scratch).collect()) == 8
    assert len(plans) == 8 and all("InMemoryTableScan" in plan for plan in plans)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= held
