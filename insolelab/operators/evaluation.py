"""Evaluation of binary predictions: confusion cells and the label-1 metrics.

Label 1.0 is the positive class. accuracy = (TP + TN) / n; precision = TP / (TP + FP),
recall = TP / (TP + FN) and f1 = 2PR / (P + R), each 0 when its denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from insolelab.functions.frames import distinct_by_key
from insolelab.functions.running import running_totals

CELLS = {
    "tn": (0.0, 0.0),
    "fp": (0.0, 1.0),
    "fn": (1.0, 0.0),
    "tp": (1.0, 1.0),
}


def cell_counts(label: str = "label", prediction: str = "prediction") -> list[Column]:
    return [
        F.count_if((F.col(label) == F.lit(a)) & (F.col(prediction) == F.lit(p))).alias(name)
        for name, (a, p) in CELLS.items()
    ]


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def metric_columns() -> list[Column]:
    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "n"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return [
        _ratio(tp + tn, n).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    ]


def prediction_metrics(predictions: DataFrame, group: list[str]) -> DataFrame:
    """n, the four cells and the metrics per group of a (label, prediction) frame."""
    counts = predictions.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *cell_counts())
    return counts.select(*group, "n", *CELLS, *metric_columns())


def logged_predictions(model_scores: DataFrame) -> DataFrame:
    """Logged predictions, each score_id once, without failed (NULL) predictions."""
    return distinct_by_key(model_scores, ["score_id"]).filter(F.col("prediction").isNotNull())


def classification_metrics(logged: DataFrame) -> DataFrame:
    """Per run and model: modality, feature_set, n, tn, fp, fn, tp, accuracy, precision, recall, f1."""
    counts = logged.groupBy("run_id", "model").agg(F.count(F.lit(1)).alias("n"), *cell_counts())
    # Modality and feature set of each run, from the distinct (run, modality, feature set)
    # triples: the string maximum then runs over one row per run, not per prediction.
    runs = (
        logged.select("run_id", "modality", "feature_set").distinct()
        .groupBy("run_id").agg(F.max("modality").alias("modality"), F.max("feature_set").alias("feature_set"))
    )
    return counts.join(runs, "run_id").select("run_id", "model", "modality", "feature_set", "n", *CELLS, *metric_columns())


def confusion_matrix(logged: DataFrame) -> DataFrame:
    """Four cells per run and model, zero cells included.

    Columns: run_id, model, actual, predicted, count.
    """
    counts = logged.groupBy("run_id", "model").agg(*cell_counts())
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("count"))
            for name, (a, p) in CELLS.items()
        ]
    )
    return counts.select("run_id", "model", F.inline(cells))


def model_leaderboard(metrics: DataFrame) -> DataFrame:
    """Models ranked within modality and feature set by mean accuracy over runs, ties alphabetical.

    Columns: modality, feature_set, model, runs, mean_accuracy, mean_f1, rank.
    """
    summary = metrics.groupBy("modality", "feature_set", "model").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("accuracy").alias("mean_accuracy"), F.avg("f1").alias("mean_f1")
    )
    order = Window.partitionBy("modality", "feature_set").orderBy(F.col("mean_accuracy").desc(), F.col("model"))
    return summary.select("*", F.row_number().over(order).alias("rank"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """What each probability, taken as the threshold for label 1, would catch, and the area under the curve.

    ``scored`` has modality, label and probability. The area is the share of pairs of a label-1 and a
    label-0 row in which the former has the higher probability, equal ones counting half.
    Columns: modality, threshold, true_positives, false_positives, recall, false_positive_rate, area.
    """
    levels = scored.groupBy("modality", F.col("probability").alias("threshold")).agg(
        F.count_if(F.col("label") == 1.0).alias("ones"), F.count_if(F.col("label") == 0.0).alias("zeros"))
    curve = running_totals(levels, ["modality"], [F.desc("threshold")],
                           {"true_positives": F.col("ones"), "false_positives": F.col("zeros")})
    # Twice the pairs that are in order: equal probabilities count once, higher ones twice.
    ordered = F.col("zeros").cast("decimal(19,0)") * (2 * F.col("true_positives") - F.col("ones")).cast("decimal(19,0)")
    totals = curve.groupBy("modality").agg(F.sum("ones").alias("all_ones"), F.sum("zeros").alias("all_zeros"),
                                           F.sum(ordered).cast("double").alias("ordered"))
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return curve.join(F.broadcast(totals), "modality").select(  # one row per modality
        "modality", "threshold", "true_positives", "false_positives", share("true_positives", "all_ones").alias("recall"),
        share("false_positives", "all_zeros").alias("false_positive_rate"),
        F.try_divide(F.col("ordered"), 2.0 * F.col("all_ones") * F.col("all_zeros")).alias("area"))


#: Chi-squared with one degree of freedom exceeds this by chance in one of twenty cases.
CHI_SQUARED_5_PERCENT = 3.841


def model_differences(model_scores: DataFrame) -> DataFrame:
    """McNemar's test for every pair of models of a run, on the recordings that both predicted.

    A model that scored a recording more than once counts with its latest ``score_id``, and not at all
    if that prediction is null. Columns: run_id, model_a, model_b (the later name), compared,
    only_a_right, only_b_right, statistic, differs.
    """
    latest = model_scores.groupBy("run_id", "recording_id", "model").agg(
        F.max_by(F.struct("label", "prediction"), "score_id").alias("score")).where(F.col("score.prediction").isNotNull())
    # A run compares a handful of models, so the list of a recording is short.
    scored = latest.groupBy("run_id", "recording_id").agg(F.sort_array(F.collect_list(
        F.struct("model", (F.col("score.prediction") == F.col("score.label")).alias("right")))).alias("models"))
    first = scored.select("run_id", "models", F.posexplode("models").alias("place", "a"))
    pairs = first.select("run_id", "a", F.explode(F.slice("models", F.col("place") + 2, F.size("models"))).alias("b"))
    counted = pairs.groupBy("run_id", F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.count("*").alias("compared"), F.count_if(F.col("a.right") & ~F.col("b.right")).alias("only_a_right"),
        F.count_if(F.col("b.right") & ~F.col("a.right")).alias("only_b_right"))
    apart, together = F.col("only_a_right") - F.col("only_b_right"), F.col("only_a_right") + F.col("only_b_right")
    statistic = F.coalesce(F.try_divide((apart * apart).cast("double"), together.cast("double")), F.lit(0.0))
    return counted.withColumn("statistic", statistic).withColumn("differs", F.col("statistic") > CHI_SQUARED_5_PERCENT)
