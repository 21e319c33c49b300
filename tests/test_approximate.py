"""Approximate queries stay within their stated error against the exact answers."""

import bisect

from insolelab.plans import model_jobs, stored_jobs
from insolelab.plans import stored_reference_sql as ref
from insolelab.schema import FEATURES
from tests.conftest import data_dir, duck_rows

SF = data_dir("sf0.01")


def test_approximate_quartiles_rank_within_one_percent(spark):
    approx = {(r.modality, r.feature): r for r in stored_jobs.profile_approx(spark, SF).collect()}
    exact = {(r.modality, r.feature): r for r in stored_jobs.profile(spark, SF).collect()}
    assert approx.keys() == exact.keys()
    _, rows = duck_rows(SF, f"WITH {ref.DISTINCT_ROWS} SELECT * FROM rows")
    cols = ["modality", "recording_id", *FEATURES, "label"]
    for (modality, feature), a in approx.items():
        e = exact[(modality, feature)]
        assert a["count"] == e["count"]
        values = sorted(r[cols.index(feature)] for r in rows
                        if r[0] == modality and r[cols.index(feature)] is not None
                        and r[cols.index(feature)] == r[cols.index(feature)])
        n = len(values)
        for q in ("p25", "p50", "p75"):
            if n == 0:
                assert a[q] is None
                continue
            assert a[q] in values
            lo, hi = bisect.bisect_left(values, a[q]) + 1, bisect.bisect_right(values, a[q])
            target = bisect.bisect_left(values, e[q]) + 1
            assert lo - 0.01 * n <= target <= hi + 0.01 * n or lo <= target <= hi


def test_approximate_neighbours_are_close_enough(spark):
    approx = {r.recording_id: r for r in model_jobs.approximate_nearest_neighbours(spark, SF).collect()}
    sql = ref.NEAREST_NEIGHBOUR.replace(
        "SELECT recording_id, label, train_label AS prediction FROM nearest WHERE rn = 1",
        "SELECT recording_id, d, train_id, train_label FROM nearest WHERE rn = 1",
    )
    _, exact = duck_rows(SF, sql)
    assert set(approx) == {r[0] for r in exact}
    close = sum(1 for rid, d, _, _ in exact if approx[rid].distance <= 1.05 * d or approx[rid].distance == d)
    assert close >= 0.95 * len(exact)
    _, distances = duck_rows(SF, sql.replace("WHERE rn = 1", ""))
    real = {(rid, tid): d for rid, d, tid, _ in distances}
    for rid, r in approx.items():
        assert abs(real[(rid, r.neighbour_id)] - r.distance) <= 1e-9 * max(1.0, r.distance)
