"""The nine classifiers of the model comparison, as Spark ML estimators.

Every classifier takes training and test rows holding recording_id, label and the feature columns,
fits on the training rows (unscaled features) and returns one prediction per test row:
recording_id, label, prediction in {0.0, 1.0}. Fitting and scoring run on the executors; only
model parameters (a few numbers per feature) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insolelab.functions.columns import clamp_negative
from insolelab.operators import neighbours
from insolelab.operators.vectors import to_model_input

# Order of the comparison report.
MODELS: tuple[str, ...] = (
    "logistic_regression",
    "naive_bayes",
    "decision_tree_gini",
    "decision_tree_entropy",
    "random_forest",
    "linear_svm",
    "gbt_shallow",
    "gbt_deep",
    "nearest_neighbours",
)

Classifier = Callable[[DataFrame, DataFrame, tuple[str, ...]], DataFrame]


def _fit_predict(estimator, train: DataFrame, test: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    model = estimator.fit(to_model_input(train, columns))
    return model.transform(to_model_input(test, columns)).select("recording_id", "label", "prediction")


def _logistic_regression() -> LogisticRegression:
    return LogisticRegression(
        fitIntercept=False, regParam=0.0, elasticNetParam=0.0, standardization=True, maxIter=100, tol=1e-6,
        family="binomial", threshold=0.5,
    )


def logistic_regression(train, test, columns):
    """Binary logistic regression: no intercept, no penalty, standardised inside the fit."""
    return _fit_predict(_logistic_regression(), train, test, columns)


def logistic_probabilities(train, rows, columns):
    """The same model's probability of label 1 for each row, with the prediction it leads to."""
    model = _logistic_regression().fit(to_model_input(train, columns))
    scored = model.transform(to_model_input(rows, columns))
    return scored.select("recording_id", "label", vector_to_array("probability")[1].alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))


def naive_bayes(train, test, columns):
    """Multinomial naive Bayes, smoothing 1, on training features clamped at zero.

    Test features are scored unclamped, so the scores are computed here as a column expression
    ``log prior_c + sum_j x_j log theta_cj`` (the library model refuses negative inputs). Both
    classes count, also one without training rows. Ties go to 0.0.
    """
    of_class = {c: F.col("label") == F.lit(c) for c in (0.0, 1.0)}
    row = train.agg(*[
        total for mine in of_class.values()
        for total in (F.count_if(mine), *[F.coalesce(F.sum(F.when(mine, clamp_negative(c))), F.lit(0.0)) for c in columns])
    ]).first()
    width = len(columns) + 1
    n = row[0] + row[width]
    scores = []
    for count, *sums in (row[:width], row[width:]):
        total = math.log(sum(sums) + len(columns))
        terms = [F.col(c) * F.lit(math.log(s + 1) - total) for c, s in zip(columns, sums)]
        scores.append(sum(terms, F.lit(math.log((count + 1) / (n + 2)))))
    prediction = F.when(scores[1] > scores[0], 1.0).otherwise(0.0)
    return test.select("recording_id", "label", prediction.alias("prediction"))


def decision_tree_gini(train, test, columns):
    """One tree, Gini impurity, depth 5, 32 bins."""
    return _fit_predict(DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=11), train, test, columns)


def decision_tree_entropy(train, test, columns):
    """One tree, entropy impurity, depth 10, 32 bins."""
    tree = DecisionTreeClassifier(impurity="entropy", maxDepth=10, maxBins=32, seed=11)
    return _fit_predict(tree, train, test, columns)


def random_forest(train, test, columns):
    """20 bootstrapped Gini trees of depth 5, a random feature subset per split, seed 11.

    The prediction is the label that most trees predict, 0.0 in a tie. (The library's own prediction
    adds up the class shares in the leaves instead, which can go against the majority.)
    """
    forest = RandomForestClassifier(
        numTrees=20, impurity="gini", maxDepth=5, maxBins=32, featureSubsetStrategy="auto", bootstrap=True, seed=11
    )
    scored = to_model_input(test, columns)
    trees = forest.fit(to_model_input(train, columns)).trees
    for number, tree in enumerate(trees):
        scored = tree.setRawPredictionCol("").setProbabilityCol("").setPredictionCol(f"tree_{number}").transform(scored)
    votes = sum(F.col(f"tree_{number}") for number in range(len(trees)))
    return scored.select("recording_id", "label", F.when(votes > len(trees) / 2, 1.0).otherwise(0.0).alias("prediction"))


def gbt_shallow(train, test, columns):
    """Gradient-boosted trees with logistic loss: 3 rounds of depth 5, rate 0.1, no subsampling."""
    gbt = GBTClassifier(maxIter=3, maxDepth=5, maxBins=32, stepSize=0.1, lossType="logistic",
                        subsamplingRate=1.0, seed=11)
    return _fit_predict(gbt, train, test, columns)


def gbt_deep(train, test, columns):
    """Gradient-boosted trees with logistic loss: 20 rounds of depth 10, rate 0.1, no subsampling."""
    gbt = GBTClassifier(maxIter=20, maxDepth=10, maxBins=32, stepSize=0.1, lossType="logistic",
                        subsamplingRate=1.0, seed=11)
    return _fit_predict(gbt, train, test, columns)


def linear_svm(train, test, columns):
    """Hinge loss plus 0.01/2 |w|^2, no intercept, no scaling, 100 iterations."""
    svm = LinearSVC(maxIter=100, regParam=0.01, fitIntercept=False, standardization=False, threshold=0.0)
    return _fit_predict(svm, train, test, columns)


def multilayer_perceptron(train, test, columns):
    """Sigmoid hidden layers of 5 and 4 units, softmax output, 100 iterations, seed 1234."""
    mlp = MultilayerPerceptronClassifier(layers=[len(columns), 5, 4, 2], blockSize=128, seed=1234, maxIter=100)
    return _fit_predict(mlp, train, test, columns)


def _as_arrays(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return rows.select("recording_id", "label", F.array(*[F.col(c).cast("double") for c in columns]).alias("features"))


def nearest_neighbours(train, test, columns, k: int = 1):
    """Label vote of the k nearest training rows by Euclidean distance (exact)."""
    return neighbours.k_nearest_neighbours(_as_arrays(train, columns), _as_arrays(test, columns), k=k)


def approximate_nearest_neighbours(train, test, columns):
    """A training row nearly as near as the nearest; returns neighbour_id and distance too."""
    return neighbours.approximate_nearest_neighbour(_as_arrays(train, columns), _as_arrays(test, columns))


def constant_baseline(train, test, columns):
    """The legacy nearest-neighbour result: control (0.0) for every test row."""
    return neighbours.constant_prediction(test, 0.0)


CLASSIFIERS: dict[str, Classifier] = {
    "logistic_regression": logistic_regression,
    "naive_bayes": naive_bayes,
    "decision_tree_gini": decision_tree_gini,
    "decision_tree_entropy": decision_tree_entropy,
    "random_forest": random_forest,
    "linear_svm": linear_svm,
    "gbt_shallow": gbt_shallow,
    "gbt_deep": gbt_deep,
    "nearest_neighbours": nearest_neighbours,
    "multilayer_perceptron": multilayer_perceptron,
    "constant_baseline": constant_baseline,
}


def lineup(legacy: bool = False) -> dict[str, Classifier]:
    """The nine compared models in report order. The legacy line-up's forest is a single Gini
    tree and its nearest neighbours always predicts control."""
    chosen = {name: CLASSIFIERS[name] for name in MODELS}
    if legacy:
        chosen["random_forest"] = decision_tree_gini
        chosen["nearest_neighbours"] = constant_baseline
    return chosen
