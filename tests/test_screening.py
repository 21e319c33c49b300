"""Running totals, the ROC curve built on them, and recordings that were delivered twice."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from insolelab.functions.running import running_totals
from insolelab.operators import copies, evaluation, splits
from insolelab.operators.classifiers import logistic_probabilities
from insolelab.operators.vectors import feature_set
from insolelab.plans import delivery_jobs, model_jobs, raw_jobs, store_jobs
from insolelab.schema import SENSOR_CHANNELS
from tests.conftest import data_dir


def test_running_totals_carry_over_partitions(spark):
    pick = random.Random(1)
    rows = [("long", k, pick.randrange(5)) for k in range(3000)] + [(f"short {k}", 0, 7) for k in range(50)]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "g string, at int, v int").repartition(8)
    found = running_totals(table, ["g"], [F.desc("at")], {"upto": F.col("v"), "place": F.lit(1)})
    assert found.columns == ["g", "at", "v", "upto", "place"]
    found = found.collect()
    assert len(found) == len(rows)
    upto, place = 0, 0
    for r in sorted((r for r in found if r.g == "long"), key=lambda r: -r.at):
        upto, place = upto + r.v, place + 1
        assert (r.upto, r.place) == (upto, place)
    assert all((r.upto, r.place) == (7, 1) for r in found if r.g != "long")


def test_roc_curve_matches_all_pairs(spark):
    pick = random.Random(2)
    scored = [("a", float(pick.random() < 0.4), pick.randrange(12) / 12) for _ in range(300)] + [("b", 1.0, 0.5), ("b", 1.0, 0.25)]
    rows = evaluation.roc_curve(spark.createDataFrame(scored, "modality string, label double, probability double")).collect()
    ones, zeros = ([p for m, label, p in scored if m == "a" and label == wanted] for wanted in (1.0, 0.0))
    area = sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))
    assert sorted(r.threshold for r in rows if r.modality == "a") == sorted({*ones, *zeros})
    for r in (r for r in rows if r.modality == "a"):
        caught, wrong = (sum(p >= r.threshold for p in side) for side in (ones, zeros))
        assert (r.true_positives, r.false_positives) == (caught, wrong)
        assert (r.recall, r.false_positive_rate, r.area) == pytest.approx((caught / len(ones), wrong / len(zeros), area))
    assert [(r.recall, r.false_positive_rate, r.area) for r in rows if r.modality == "b" and r.threshold == 0.25] == [(1.0, None, None)]


def test_screening_roc_ends_with_every_recording(spark):
    rows = model_jobs.screening_roc(spark, data_dir("sf0.001")).collect()
    for modality in ("temperature", "pressure"):
        last = min((r for r in rows if r.modality == modality), key=lambda r: r.threshold)
        assert last.recall == last.false_positive_rate == 1.0 and 0 <= last.area <= 1


def test_fingerprints_ignore_order_only(spark):
    """Made-up recordings of three samples; each changed one differs from the first in a single respect."""
    nan, base = math.nan, [(1.0, 0.0, None), (2.0, math.nan, 5.0), (2.0, math.nan, 5.0)]
    changed = {
        1: base, 2: [base[2], (1.0, -0.0, None), base[1]], 3: [base[0], *base], 4: [base[0], base[0], base[1]], 5: base[:2],
        6: [(1.0, None, 0.0), *base[1:]], 7: [(1.0, nan, None), *base[1:]], 8: [(0.0, 1.0, None), *base[1:]], 9: base,
    }
    rows = [(k, n, float(k == 9), *sample) for k, samples in changed.items() for n, sample in enumerate(samples)]
    first, second, *others = (*SENSOR_CHANNELS, "env_t")
    table = spark.createDataFrame(rows, f"recording_id long, row_no int, label double, {first} double, {second} double, {others[-1]} double")
    table = table.select("*", *[F.lit(3.0).alias(c) for c in others[:-1]])
    found = {r.recording_id: tuple(r)[1:] for r in copies.repeated_recordings(copies.sample_fingerprints(table)).collect()}
    assert found == {k: (1, 3, True) if k in (1, 2, 9) else (k, 1, False) for k in changed}


def test_repeated_recordings_match_their_samples(spark):
    folder = data_dir("sf0.001")
    rows = {r.recording_id: r for r in store_jobs.repeated_recordings(spark, folder).collect()}
    held = {}
    for r in raw_jobs.spreadsheet_scan(spark, folder).select("recording_id", *SENSOR_CHANNELS, "env_t").collect():
        held.setdefault(r.recording_id, Counter())[repr([None if v is None else v + 0.0 for v in r[1:]])] += 1
    assert held.keys() < rows.keys()
    for key, samples in held.items():
        same = [k for k, other in held.items() if other == samples]
        assert rows[key].first_id == min(same) or rows[key].recordings > len(same)


def test_participants_stay_in_one_fold(spark):
    # Codes are compared exactly, and one that looks like a recording's id is no recording.
    people = [(1, "A"), (2, "A"), (3, "a"), (4, None), (5, None), (6, "4"), (7, "A ")] + [(k, f"S-{k % 400}") for k in range(8, 2008)]
    table = spark.createDataFrame(people, "recording_id long, subject_code string")
    found = {r.recording_id: r.fold for r in splits.participant_folds(table, 5).collect()}
    again = {r.recording_id: r.fold for r in splits.participant_folds(table.repartition(7, "subject_code"), 5).collect()}
    assert found == again and found[1] == found[2]
    assert all(found[k] == found[k + 400] for k in range(8, 1608))
    sizes = Counter(found.values())
    assert sorted(sizes) == [1, 2, 3, 4, 5] and min(sizes.values()) > 200
    other = {r.recording_id: r.fold for r in splits.participant_folds(table, 5, seed=12).collect()}
    assert other != found
    many = {r.recording_id: r.fold for r in splits.participant_folds(table, 10**9).collect()}
    assert len({many[k] for k in (1, 3, 4, 5, 6, 7)}) == 6


def test_cross_validation_scores_each_recording_without_its_participant(spark):
    folder = data_dir("sf0.01")
    rows = model_jobs.cross_validate_participants(spark, folder, folds=3, feature_set="correlated").collect()
    built = {(r.recording_id, r.modality): r for r in raw_jobs.feature_rows(spark, folder).collect()}
    assert {(r.recording_id, r.modality) for r in rows} == built.keys() and len(rows) == len(built)
    assert all(r.prediction == float(r.probability > 0.5) and r.label == built[r.recording_id, r.modality].label for r in rows)
    # One fold again, with a model fitted here on the other folds' rows.
    fold_of = {r.recording_id: r.fold for r in rows}
    parts = {held: spark.createDataFrame([b for b in built.values() if b.modality == "pressure" and (fold_of[b.recording_id] == 2) == held])
             for held in (True, False)}
    columns = feature_set("pressure", "correlated")
    expected = {r.recording_id: r.probability for r in logistic_probabilities(parts[False], parts[True], columns).collect()}
    assert {r.recording_id: r.probability for r in rows if r.modality == "pressure" and r.fold == 2} == pytest.approx(expected, abs=1e-6)


def test_cross_validation_without_training_rows_gives_no_score(spark):
    rows = model_jobs.cross_validate_participants(spark, data_dir("sf0.001"), folds=1).collect()
    assert rows and all((r.fold, r.probability, r.prediction) == (1, None, None) for r in rows)


def test_delivered_copies_are_found_among_held_and_delivered(spark):
    def prints(rows):
        return spark.createDataFrame([(k, n, n, n, n, n) for k, n in rows], "recording_id long, samples long, " + ", ".join(
            f"{name} long" for name in ("low_1", "high_1", "low_2", "high_2")))

    found = copies.already_held(prints([(1, 10), (2, 20), (3, 20), (4, 20), (5, 30)]), prints([(9, 10), (8, 10), (7, 40)]))
    assert sorted(r.recording_id for r in found.collect()) == [1, 3, 4]


def test_screened_delivery_gives_every_file_its_status(spark, scratch):
    """A delivery with made-up paths and contents beside intact workbooks."""
    folder = f"{scratch}/tables"
    files = spark.read.parquet(f"{data_dir('sf0.01')}/workbook_files.parquet")
    built = {r.recording_id for r in store_jobs.import_workbooks(spark, data_dir("sf0.01")).select("recording_id").collect()}
    good = sorted(built)[:3]
    (copied,) = files.where(F.col("recording_id") == good[0]).collect()
    extra = [(-1, "diabetics/copy.xlsx", copied.modified_at, copied.content), (-2, "Diabetics/copy.xlsx", copied.modified_at, copied.content),
             (-3, "diabetics/old/copy.xlsx", copied.modified_at, copied.content), (-4, "copy.xlsx", copied.modified_at, copied.content),
             (-5, "diabetics/broken.xlsx", copied.modified_at, bytearray(b"broken")), (-6, "diabetics/empty.xlsx", copied.modified_at, bytearray())]
    files.unionByName(spark.createDataFrame(extra, files.schema)).write.parquet(f"{folder}/workbook_files.parquet")
    for name in ("cohorts", "workbooks", "sheet_rows", "stored_features"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    found = delivery_jobs.screen_deliveries(spark, folder, feature_set="correlated").collect()
    status = {r.recording_id: r.status for r in found}
    assert len(found) == len(status) == files.count() + len(extra)
    assert [status[k] for k in (-1, -2, -3, -4, -5, -6)] == ["scored", *["other_folder"] * 3, *["unreadable"] * 2]
    assert status[good[0]] == "repeated" and status[good[1]] == status[good[2]] == "scored"
    assert {k for k, s in status.items() if s in ("scored", "repeated")} == built | {-1}
    for r in found:
        known = [p for p in (r.temperature_probability, r.pressure_probability) if p is not None]
        assert bool(known) == (r.status == "scored") and all(0 <= p <= 1 for p in known)
