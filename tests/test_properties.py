"""Properties: exact order statistics, partition-independent splits, exact nearest neighbours."""

import math
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from insolelab.functions.order_stats import Target, _narrowed, order_statistics
from insolelab.operators import neighbours, splits
from insolelab.schema import FEATURES
from tests.conftest import data_dir


@pytest.mark.parametrize("at_most, accuracy, picked", [(400, 10_000, 1000), (None, 10_000, 10), (400, 100, 50), (400, 20, 250)])
def test_order_statistics_match_sorting(spark, at_most, accuracy, picked):
    rng = random.Random(7)
    rows = []
    sizes = {"a": 1, "b": 2, "c": 57, "d": 400}
    for g, n in sizes.items():
        for _ in range(n):
            # In one half few distinct values, so ties straddle the quantiles.
            rows.append((g, float(rng.randint(0, 12)) if rng.random() < 0.5 else rng.gauss(6, 5)))
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    targets = [Target(f"q{q}", (lambda q: lambda n: F.ceil(F.lit(q) * n))(q)) for q in (0.1, 0.25, 0.5, 0.9, 1.0)]
    found = order_statistics(df, ["g"], "v", targets, at_most, accuracy, picked)
    got = {(r.g, r.target): (r.k, r.below, r.v) for r in found.collect()}
    for g in sizes:
        values = sorted(v for gg, v in rows if gg == g)
        for t in targets:
            q = float(t.name[1:])
            k = math.ceil(q * len(values))
            assert got[(g, t.name)][0] == k
            assert got[(g, t.name)][2] == values[k - 1]
            assert got[(g, t.name)][1] == sum(1 for v in values if v < values[k - 1])


def test_narrowing_leaves_few_values(spark):
    """Each round leaves about a three-hundredth of a group for the last step, however values are spread."""
    values = spark.range(1_000_000).select(F.lit("g").alias("g"), F.exp(F.col("id") % 999_983 / 50_000).alias("v"))
    target = Target("middle", lambda n: F.floor(n / 2))
    whole = values.groupBy("g").agg(F.count("*").alias("n")).select("g", "n", F.array(F.struct(
        F.lit("middle").alias("target"), F.floor(F.col("n") / 2).alias("k"), F.lit(None).cast("double").alias("lo"),
        F.lit(None).cast("double").alias("hi"), F.lit(0).cast("bigint").alias("below"), F.col("n").alias("held"))).alias("brackets"))
    left = _narrowed(values, ["g"], "v", whole, 1, 10_000).first().brackets[0]
    assert left.below < left.k <= left.below + left.held and left.held < 1_000_000 / 250
    found = order_statistics(values, ["g"], "v", [target], at_most=1_000_000, picked=5000).first()
    assert (found.k, found.n) == (500_000, 1_000_000) and found.below < 500_000


def _stored(spark, n, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = float(i % 2)
        values = {f: rng.uniform(0, 100) + 10 * label for f in FEATURES}
        rows.append(Row(recording_id=1000 + i, modality="pressure", **values, label=label))
    return spark.createDataFrame(rows)


def test_stratified_split_is_exact_and_partition_independent(spark):
    stored = _stored(spark, 203)
    eligible = splits.eligible_rows(stored)
    a = {(r.recording_id, r.split) for r in splits.stratified_split(eligible, 5).collect()}
    b = {(r.recording_id, r.split) for r in splits.stratified_split(eligible.repartition(7).orderBy(F.rand()), 5)
         .collect()}
    c = {(r.recording_id, r.split) for r in splits.stratified_split(eligible, 6).collect()}
    assert a == b
    assert a != c
    trains = [rid for rid, s in a if s == "train"]
    assert len(a) == 203
    assert len(trains) == math.floor(0.8 * 102) + math.floor(0.8 * 101)


def test_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(11)
    dims = 4
    # Integer coordinates on a small grid give many exact distance ties.
    train = [(i, float(rng.randint(0, 1)), [float(rng.randint(0, 6)) for _ in range(dims)]) for i in range(300)]
    test = [(10_000 + i, float(rng.randint(0, 1)), [float(rng.randint(0, 6)) for _ in range(dims)]) for i in range(60)]
    schema = "recording_id bigint, label double, features array<double>"
    train_df, test_df = spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)
    for k in (1, 3):
        got = {r.recording_id: r.prediction for r in neighbours.k_nearest_neighbours(train_df, test_df, k=k).collect()}
        for rid, _, x in test:
            ranked = sorted(train, key=lambda t: (math.dist(x, t[2]), t[0]))[:k]
            ones = sum(1 for t in ranked if t[1] == 1.0)
            assert got[rid] == (1.0 if ones > k - ones else 0.0), (rid, k)
    approx = neighbours.approximate_nearest_neighbour(train_df, test_df).collect()
    by_id = {t[0]: t for t in train}
    assert len(approx) == len(test)
    for r in approx:
        x = next(t[2] for t in test if t[0] == r.recording_id)
        assert r.distance == pytest.approx(math.dist(x, by_id[r.neighbour_id][2]))
        assert r.prediction == by_id[r.neighbour_id][1]


def test_nearest_neighbours_in_small_boxes_match_brute_force(spark):
    rng = random.Random(5)
    train = [(i, float(i % 2), [rng.gauss(0, 1) for _ in range(3)]) for i in range(400)]
    train += [(1000 + i, 1.0, [0.5, 0.5, 0.5]) for i in range(40)]  # copies
    train += [(2000, 0.0, [900.0, 0.0, 0.0]), (2001, 1.0, [0.0, -5000.0, 0.0])]  # outliers
    test = [(10_000 + i, 0.0, [rng.gauss(0, 1) for _ in range(3)]) for i in range(40)]
    test += [(20_000, 0.0, [800.0, 1.0, 0.0]), (20_001, 0.0, [0.5, 0.5, 0.5]), (20_002, 0.0, [0.0, 0.0, 1e6])]
    schema = "recording_id bigint, label double, features array<double>"
    train_df, test_df = spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)
    for k in (1, 5):
        found = neighbours.k_nearest_neighbours(train_df, test_df, k=k, box_rows=4).collect()
        got = {r.recording_id: r.prediction for r in found}
        assert len(found) == len(test)
        for rid, _, x in test:
            ranked = sorted(train, key=lambda t: (math.dist(x, t[2]), t[0]))[:k]
            ones = sum(1 for t in ranked if t[1] == 1.0)
            assert got[rid] == (1.0 if ones > k - ones else 0.0), (rid, k)


@pytest.mark.parametrize("modality", ["pressure", "temperature"])
def test_share_of_compared_pairs_falls_as_the_training_rows_grow(spark, modality):
    shares = []
    for folder in ("sf0.01", "sf0.1"):
        rows = spark.read.parquet(f"{data_dir(folder)}/stored_features.parquet").where(
            (F.col("modality") == modality) & (F.col("label") >= 0)).dropna().distinct()
        rows = rows.select("recording_id", "label", F.array(*FEATURES).alias("features"))
        train, test = rows.where("recording_id % 5 != 0"), rows.where("recording_id % 5 = 0")
        index = neighbours.BoxIndex(train)
        pairs = index.compared(index.boxes_within(neighbours.bounded(index, test, 1))).count()
        shares.append(pairs / (train.count() * test.count()))
    assert shares[1] < 0.7 * shares[0] and shares[1] < 0.5


def test_approximate_neighbours_keep_their_tolerance(spark):
    rng = random.Random(8)
    schema = "recording_id bigint, label double, features array<double>"
    train = [(i, float(i % 2), [rng.gauss(0, 1) for _ in range(6)]) for i in range(600)]
    test = [(10_000 + i, 0.0, [rng.gauss(0, 1) for _ in range(6)]) for i in range(80)]
    found = neighbours.approximate_nearest_neighbour(spark.createDataFrame(train, schema), spark.createDataFrame(test, schema))
    found = {r.recording_id: r.distance for r in found.collect()}
    for rid, _, x in test:
        assert found[rid] <= neighbours.TOLERANCE * min(math.dist(x, t[2]) for t in train) * (1 + 1e-9)


def _clouds(spark, seed, rows, tests, dims=5):
    rng = random.Random(seed)
    point = lambda: [rng.gauss(0, 1) for _ in range(dims)]
    schema = "recording_id bigint, label double, features array<double>"
    train = [(i, float(rng.random() < 0.5), point()) for i in range(rows)]
    test = [(10_000 + i, 0.0, point()) for i in range(tests)]
    return train, test, spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)


def test_regions_return_only_the_nearest_rows(spark):
    """What is shuffled after the comparison grows with the test rows, not with the compared pairs."""
    _, test, train_df, test_df = _clouds(spark, 21, 1500, 60)
    index = neighbours.BoxIndex(train_df)
    within = index.boxes_within(neighbours.bounded(index, test_df, 1))
    assert within.count() <= neighbours.REGIONS * len(test)
    assert index.compared(within, 1).count() < 2 * len(test) < index.compared(within).count() / 10


def test_neighbours_do_not_depend_on_how_regions_are_dealt(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "REGION_ROWS", 8)
    monkeypatch.setattr(neighbours, "TEST_ROWS", 20)
    monkeypatch.setattr(neighbours, "BLOCK_TESTS", 7)
    monkeypatch.setattr(neighbours, "BLOCK_BOXES", 2)
    train, test, train_df, test_df = _clouds(spark, 22, 400, 50)
    close = {r.recording_id: r for r in neighbours.approximate_nearest_neighbour(train_df, test_df, tolerance=1.0).collect()}
    votes = {r.recording_id: r.prediction for r in neighbours.k_nearest_neighbours(train_df, test_df, k=3).collect()}
    for rid, _, x in test:
        ranked = sorted(train, key=lambda t: (math.dist(x, t[2]), t[0]))
        assert close[rid].neighbour_id == ranked[0][0]
        assert votes[rid] == float(sum(t[1] for t in ranked[:3]) >= 2)


def test_nearest_neighbours_of_few_or_no_training_rows(spark):
    schema = "recording_id bigint, label double, features array<double>"
    test = spark.createDataFrame([(1, 0.0, [1.0, 2.0]), (2, 1.0, [5.0, 5.0])], schema)
    for train, expected in (([], 0.0), ([(7, 1.0, [0.0, 0.0])], 1.0), ([(7, 1.0, [0.0, 0.0]), (8, 1.0, [9.0, 9.0])], 1.0)):
        found = neighbours.k_nearest_neighbours(spark.createDataFrame(train, schema), test, k=3).collect()
        assert {r.recording_id: r.prediction for r in found} == {1: expected, 2: expected}


def test_features_ignore_row_order_partitioning_and_other_recordings(spark):
    from insolelab.plans.cohort_pipeline import CohortData
    from tests.conftest import assert_same_rows, data_dir

    folder = data_dir("sf0.001")
    full = CohortData.from_dir(spark, folder, warn_empty=False)
    expected = [tuple(r) for r in full.feature_rows().collect()]
    shuffled = CohortData(
        workbooks=full.workbooks, cohorts=full.cohorts,
        sheet_rows=full.sheet_rows.repartition(11).orderBy(F.rand(5)), warn_empty=False,
    )
    assert_same_rows([tuple(r) for r in shuffled.feature_rows().collect()], expected)
    # Leaving out half of the recordings changes nothing for the others.
    half = full.sheet_rows.filter(F.col("recording_id") % 2 == 0)
    subset = CohortData(workbooks=full.workbooks, cohorts=full.cohorts, sheet_rows=half, warn_empty=False)
    kept_ids = {r.recording_id for r in half.select("recording_id").distinct().collect()}
    assert_same_rows([tuple(r) for r in subset.feature_rows().collect()],
                     [r for r in expected if r[0] in kept_ids])


def test_random_split_is_repeatable_and_near_seventy_percent(spark):
    stored = _stored(spark, 2000, seed=9)
    eligible = splits.eligible_rows(stored)
    a = {(r.recording_id, r.split) for r in splits.random_split(eligible, 11).collect()}
    b = {(r.recording_id, r.split) for r in splits.random_split(eligible.repartition(3), 11).collect()}
    assert a == b
    share = sum(1 for _, s in a if s == "train") / len(a)
    assert 0.65 < share < 0.75
