"""Classifier jobs over stored feature tables: fit on the training part of the stratified split,
predict the test part, and compare models.

The split of a modality is computed once per job, put into a fixed order and its lineage cut with
``checkpoint()`` into the cluster's checkpoint folder. The many passes of a fit thus reread stored
rows, a lost executor only rereads checkpoint files, and seeded fits repeat exactly.
Model comparisons fit concurrently from a thread pool; each fit writes its test predictions to
its own committed folder, and the metrics are read back from all of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.operators import classifiers, evaluation, neighbours, splits
from insolelab.operators.vectors import feature_set as feature_set_columns
from insolelab.plans.cohort_pipeline import CohortData
from insolelab.schema import FEATURE_SET_NAMES, MODALITIES
from insolelab.sources.storage import checkpoint_root, fresh_path
from insolelab.sources.tables import read_table

DEFAULT_MODALITY = "pressure"
DEFAULT_FEATURE_SET = "all"
MAX_CONCURRENT_FITS = 8
# Feature rows per partition of a materialised split, about 25 megabytes. Iterative fits launch one
# job per iteration, and growing a tree shuffles the histograms of all its nodes from every partition,
# so partitions are sized by the data, not by the cluster, and are few.
ROWS_PER_PARTITION = 100_000


@dataclass
class SplitRows:
    """The stratified split of one modality, feature columns included."""

    rows: DataFrame

    def part(self, name: str, columns: tuple[str, ...]) -> DataFrame:
        return self.rows.filter(F.col("split") == name).select("recording_id", "label", *columns)

    def train(self, columns: tuple[str, ...]) -> DataFrame:
        return self.part("train", columns)

    def test(self, columns: tuple[str, ...]) -> DataFrame:
        return self.part("test", columns)


def _in_fixed_order(rows: DataFrame, n: int) -> DataFrame:
    """``rows`` stored with partitions and row order that depend on the data alone.

    Seeded fits draw by partition and position, so they only repeat on equally ordered rows. The
    checkpoint also cuts the history that every small job of a fit would otherwise carry.
    """
    checkpoint_root(rows.sparkSession)
    partitions = max(1, -(-n // ROWS_PER_PARTITION))
    return rows.repartition(partitions, "recording_id").sortWithinPartitions("recording_id").checkpoint(eager=True)


def split_rows(spark: SparkSession, data_dir: str, modality: str, seed: int = splits.DEFAULT_SEED) -> SplitRows:
    """The stratified split of one modality, stored once in a fixed order."""
    stored = read_table(spark, data_dir, "stored_features").filter(F.col("modality") == modality)
    n = stored.count()
    eligible = splits.eligible_rows(stored).persist()  # finding the cut-off reads the rows several times
    try:
        return SplitRows(_in_fixed_order(splits.stratified_split(eligible, seed, at_most=n), n))
    finally:
        eligible.unpersist()


def predict(spark: SparkSession, data_dir: str, model: str, modality: str = DEFAULT_MODALITY,
            feature_set: str = DEFAULT_FEATURE_SET, seed: int = splits.DEFAULT_SEED) -> DataFrame:
    """Test-set predictions of one classifier. Columns: recording_id, label, prediction."""
    split = split_rows(spark, data_dir, modality, seed)
    columns = feature_set_columns(modality, feature_set)
    return classifiers.CLASSIFIERS[model](split.train(columns), split.test(columns), columns)


def _model_job(model: str):
    def job(spark: SparkSession, data_dir: str, modality: str = DEFAULT_MODALITY,
            feature_set: str = DEFAULT_FEATURE_SET, seed: int = splits.DEFAULT_SEED) -> DataFrame:
        return predict(spark, data_dir, model, modality, feature_set, seed)

    job.__name__ = model
    job.__doc__ = (classifiers.CLASSIFIERS[model].__doc__ or "").strip().splitlines()[0]
    return job


logistic_regression = _model_job("logistic_regression")
naive_bayes = _model_job("naive_bayes")
decision_tree_gini = _model_job("decision_tree_gini")
decision_tree_entropy = _model_job("decision_tree_entropy")
random_forest = _model_job("random_forest")
gbt_shallow = _model_job("gbt_shallow")
gbt_deep = _model_job("gbt_deep")
linear_svm = _model_job("linear_svm")
multilayer_perceptron = _model_job("multilayer_perceptron")
nearest_neighbours = _model_job("nearest_neighbours")
constant_baseline = _model_job("constant_baseline")


def score_features(spark: SparkSession, data_dir: str, features: dict[str, DataFrame],
                   feature_set: str = DEFAULT_FEATURE_SET) -> DataFrame:
    """Screen feature rows, given by modality, with logistic regressions trained on the whole archive.

    Columns: recording_id, modality, label, probability, prediction.
    """
    stored = read_table(spark, data_dir, "stored_features")
    archive, n = splits.eligible_rows(stored), stored.count()
    scored = []
    for modality, rows in features.items():
        train = _in_fixed_order(archive.filter(F.col("modality") == modality), n)
        scores = classifiers.logistic_probabilities(train, rows, feature_set_columns(modality, feature_set))
        scored.append(scores.withColumn("modality", F.lit(modality)))
    return reduce(DataFrame.unionByName, scored).select("recording_id", "modality", "label", "probability", "prediction")


def score_recordings(spark: SparkSession, data_dir: str, feature_set: str = DEFAULT_FEATURE_SET) -> DataFrame:
    """Screen freshly built recordings with the models of :func:`score_features`."""
    data = CohortData.from_dir(spark, data_dir)
    features = {"temperature": data.temperature_features(), "pressure": data.pressure_features()}
    return score_features(spark, data_dir, features, feature_set)


def cross_validate_participants(spark: SparkSession, data_dir: str, folds: int = 5, feature_set: str = DEFAULT_FEATURE_SET,
                                seed: int = splits.DEFAULT_SEED) -> DataFrame:
    """How well screening works on people never seen before: each recording is scored by a logistic regression
    trained without any recording of its participant.

    Participants are dealt over ``folds``. Where the other folds lack one of the labels, nothing can be
    trained, and probability and prediction are null. :func:`evaluation.roc_curve` takes the scored rows.
    Columns: recording_id, modality, fold, label, probability, prediction.
    """
    data = CohortData.from_dir(spark, data_dir)
    folded = data.feature_rows().join(splits.participant_folds(data.workbooks, folds, seed), "recording_id")
    rows = _in_fixed_order(folded, len(MODALITIES) * data.recordings.count())
    labels = rows.select("modality", "fold", "label").distinct().collect()

    def score(task: tuple[str, int]) -> DataFrame:
        modality, fold = task
        of_modality = rows.filter(F.col("modality") == modality)
        test = of_modality.filter(F.col("fold") == fold)
        if {r.label for r in labels if r.modality == modality and r.fold != fold} >= {0.0, 1.0}:
            train = of_modality.filter(F.col("fold") != fold)
            scored = classifiers.logistic_probabilities(train, test, feature_set_columns(modality, feature_set))
        else:
            unknown = F.lit(None).cast("double")
            scored = test.select("recording_id", "label", unknown.alias("probability"), unknown.alias("prediction"))
        return scored.select("recording_id", F.lit(modality).alias("modality"), F.lit(fold).alias("fold"), "label",
                             "probability", "prediction")

    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_FITS) as pool:
        return reduce(DataFrame.unionByName, pool.map(score, [(m, fold) for m in MODALITIES for fold in range(1, folds + 1)]))


def screening_roc(spark: SparkSession, data_dir: str, feature_set: str = DEFAULT_FEATURE_SET) -> DataFrame:
    """The ROC curve of :func:`score_recordings`, for choosing from which probability a recording counts as diabetic."""
    # Scored once: every row of the curve must count the same probabilities.
    return evaluation.roc_curve(score_recordings(spark, data_dir, feature_set).checkpoint(eager=True))


def approximate_nearest_neighbours(spark: SparkSession, data_dir: str, modality: str = DEFAULT_MODALITY,
                                   feature_set: str = DEFAULT_FEATURE_SET,
                                   seed: int = splits.DEFAULT_SEED) -> DataFrame:
    """Each test row's approximately nearest training row, its true distance and label."""
    split = split_rows(spark, data_dir, modality, seed)
    columns = feature_set_columns(modality, feature_set)
    return classifiers.approximate_nearest_neighbours(split.train(columns), split.test(columns), columns)


def kmeans_one_cluster(spark: SparkSession, data_dir: str, modality: str = DEFAULT_MODALITY,
                       feature_set: str = DEFAULT_FEATURE_SET, seed: int = splits.DEFAULT_SEED) -> DataFrame:
    """Centre of the legacy single-cluster k-means over the training vectors, per feature."""
    split = split_rows(spark, data_dir, modality, seed)
    columns = feature_set_columns(modality, feature_set)
    return neighbours.single_cluster_centre(split.train(columns), columns)


def _compare(spark: SparkSession, data_dir: str, modalities: tuple[str, ...], feature_sets: tuple[str, ...],
             seed: int, legacy: bool, report: bool) -> DataFrame:
    """Fit the line-up on one split per modality; metrics per modality, feature set and model."""
    lineup = classifiers.lineup(legacy)
    out_path = fresh_path(checkpoint_root(spark), "model-comparison")
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_FITS) as pool:
        splits_by_modality = dict(zip(modalities, pool.map(lambda m: split_rows(spark, data_dir, m, seed), modalities)))
    for split in splits_by_modality.values():
        split.rows.persist()  # every fit reads the columns of its feature set from memory
    if report:
        for split in splits_by_modality.values():
            splits.class_distribution(split.rows).orderBy("modality", "split", "label").show()
    # The slowest fits stand last in the report. They start first, so that none is left running alone.
    tasks = [(m, fs, name, fit) for name, fit in reversed(lineup.items()) for m in modalities for fs in feature_sets]

    def run(task):
        # Each fit writes its own predictions right away: a small plan per write, and the
        # partition-style folder names carry modality, feature set and model.
        m, fs, name, fit = task
        columns = feature_set_columns(m, fs)
        split = splits_by_modality[m]
        predictions = fit(split.train(columns), split.test(columns), columns)
        folder = f"{out_path}/modality={m}/feature_set={fs}/model={name}"
        predictions.select("recording_id", "label", "prediction").write.mode("errorifexists").parquet(folder)

    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_FITS) as pool:
        list(pool.map(run, tasks))
    for split in splits_by_modality.values():
        split.rows.unpersist()
    predictions = spark.read.parquet(out_path)
    metrics = evaluation.prediction_metrics(predictions, ["modality", "feature_set", "model"])
    order = F.array_position(F.array(*[F.lit(n) for n in lineup]), F.col("model")).cast("int")
    return metrics.select(
        "modality", "feature_set", order.alias("position"), "model", "accuracy", "precision", "recall", "f1"
    )


def compare_models(spark: SparkSession, data_dir: str, modality: str = DEFAULT_MODALITY,
                   feature_set: str = DEFAULT_FEATURE_SET, seed: int = splits.DEFAULT_SEED,
                   report: bool = True) -> DataFrame:
    """Nine classifiers on one shared stratified split: one metrics row per model, in report order."""
    metrics = _compare(spark, data_dir, (modality,), (feature_set,), seed, legacy=False, report=report)
    return metrics.select("position", "model", "accuracy", "precision", "recall", "f1")


def compare_models_legacy(spark: SparkSession, data_dir: str, modality: str = DEFAULT_MODALITY,
                          feature_set: str = DEFAULT_FEATURE_SET, seed: int = splits.DEFAULT_SEED,
                          report: bool = True) -> DataFrame:
    """The legacy line-up: the forest is one Gini tree, nearest neighbours always predicts control."""
    metrics = _compare(spark, data_dir, (modality,), (feature_set,), seed, legacy=True, report=report)
    return metrics.select("position", "model", "accuracy", "precision", "recall", "f1")


def experiment_grid(spark: SparkSession, data_dir: str, seed: int = splits.DEFAULT_SEED,
                    report: bool = False) -> DataFrame:
    """Nine classifiers on four feature sets for both modalities: 72 metrics rows."""
    metrics = _compare(spark, data_dir, tuple(MODALITIES), FEATURE_SET_NAMES, seed, legacy=False, report=report)
    return metrics.select("modality", "feature_set", "model", "accuracy", "precision", "recall", "f1")
