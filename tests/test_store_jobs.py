import os
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from insolelab.plans import reference_sql as ref
from insolelab.plans import store_jobs
from insolelab.sources import feature_store as store
from insolelab.sources import storage
from tests.conftest import compare_with_sql, data_dir, duck_rows

SF = "sf0.001"


def test_build_feature_tables_matches_sql_and_refuses_overwrite(spark, scratch):
    root = os.path.join(scratch, "store")
    out = store_jobs.build_feature_tables(spark, data_dir(SF), root)
    compare_with_sql(out, data_dir(SF), ref.FEATURE_TABLES)
    assert storage.is_complete(spark, f"{root}/quarantine")
    with pytest.raises(FileExistsError):
        store_jobs.build_feature_tables(spark, data_dir(SF), root)


def test_legacy_build_uses_shifted_pressures(spark, scratch):
    out = store_jobs.build_feature_tables_legacy(spark, data_dir(SF), os.path.join(scratch, "legacy"))
    compare_with_sql(out, data_dir(SF), ref.LEGACY_FEATURE_TABLES)


def test_orc_sink_counts_and_refuses_existing_target(spark, scratch):
    root = os.path.join(scratch, "sink")
    counts = {r.modality: r.rows_written for r in store_jobs.orc_sink(spark, data_dir(SF), root).collect()}
    _, expected = duck_rows(data_dir(SF), "SELECT modality, count(*) FROM stored_features GROUP BY modality")
    assert counts == dict(expected)
    before = sorted(os.listdir(os.path.join(root, "temperature")))
    with pytest.raises(FileExistsError):
        store_jobs.orc_sink(spark, data_dir(SF), root)
    assert sorted(os.listdir(os.path.join(root, "temperature"))) == before


def test_orc_scan_round_trip_keeps_repeats_nulls_and_nan(spark, scratch):
    out = store_jobs.orc_scan(spark, data_dir("odd"), "pressure")
    from insolelab.schema import FEATURES

    cols = ", ".join(FEATURES)
    compare_with_sql(
        out, data_dir("odd"),
        f"SELECT recording_id, {cols}, label FROM stored_features WHERE modality = 'pressure'",
    )


def test_materialize_if_absent_writes_only_missing_tables(spark, scratch):
    root = os.path.join(scratch, "mat")
    first = store_jobs.materialize_if_absent(spark, data_dir(SF), root)
    compare_with_sql(first, data_dir(SF), ref.FEATURE_TABLES)
    listing = {m: sorted(os.listdir(store.table_path(root, m))) for m in ("temperature", "pressure")}
    again = store_jobs.materialize_if_absent(spark, data_dir(SF), root)
    compare_with_sql(again, data_dir(SF), ref.FEATURE_TABLES)
    assert {m: sorted(os.listdir(store.table_path(root, m))) for m in listing} == listing


def test_materialize_rebuilds_only_the_missing_one(spark, scratch):
    root = os.path.join(scratch, "half")
    full = store_jobs.build_feature_tables(spark, data_dir(SF), os.path.join(scratch, "full"))
    temperature = full.filter("modality = 'temperature'").drop("modality")
    store.write_table(temperature, store.table_path(root, "temperature"))
    # A stopped write: a folder without its completion marker counts as missing.
    os.makedirs(store.table_path(root, "pressure"))
    out = store_jobs.materialize_if_absent(spark, data_dir(SF), root)
    compare_with_sql(out, data_dir(SF), ref.FEATURE_TABLES)
    assert store.committed_batches(spark, store.table_path(root, "temperature")) == []
    assert len(store.committed_batches(spark, store.table_path(root, "pressure"))) == 1


def test_incremental_refresh_resumes_without_duplicates(spark, scratch):
    root = os.path.join(scratch, "inc")
    full = store_jobs.build_feature_tables(spark, data_dir(SF), os.path.join(scratch, "full2"))
    # Start state: a committed partial batch of some recordings, plus an uncommitted batch.
    some = full.filter("modality = 'pressure' AND recording_id % 3 = 0").drop("modality")
    store.append_missing(some, store.table_path(root, "pressure"))
    store.write_batch(full.drop("modality").limit(3), store.table_path(root, "temperature"))
    out = store_jobs.incremental_feature_refresh(spark, data_dir(SF), root)
    compare_with_sql(out, data_dir(SF), ref.FEATURE_TABLES)
    batches = {m: store.committed_batches(spark, store.table_path(root, m)) for m in ("temperature", "pressure")}
    again = store_jobs.incremental_feature_refresh(spark, data_dir(SF), root)
    compare_with_sql(again, data_dir(SF), ref.FEATURE_TABLES)
    assert {m: store.committed_batches(spark, store.table_path(root, m)) for m in batches} == batches


@pytest.mark.parametrize("job", [store_jobs.materialize_if_absent, store_jobs.incremental_feature_refresh])
def test_runs_at_the_same_time_store_every_recording_once(spark, scratch, monkeypatch, job):
    """Both runs find an empty store and build all features before either of them stores any."""
    root, together, build = os.path.join(scratch, "both"), threading.Barrier(2), store_jobs.CohortData.feature_rows

    def wait_for_the_other(self):
        rows = build(self).checkpoint(eager=True)
        together.wait(timeout=300)
        return rows

    monkeypatch.setattr(store_jobs.CohortData, "feature_rows", wait_for_the_other)
    with ThreadPoolExecutor(2) as pool:
        for result in [pool.submit(job, spark, data_dir(SF), root) for _ in range(2)]:
            result.result()
    compare_with_sql(store.read_store(spark, root), data_dir(SF), ref.FEATURE_TABLES)


def test_only_one_of_many_can_create_a_file(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda k: storage.create_once(spark, f"{scratch}/log/1", str(k)), range(40)))
    assert sum(won) == 1 and storage.read_text(spark, f"{scratch}/log/1") == str(won.index(True))


def test_incremental_refresh_completes_a_plain_table_and_then_rests(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "plain")
    full = store_jobs.build_feature_tables(spark, data_dir(SF), os.path.join(scratch, "full3"))
    store.write_store(full.filter("recording_id % 2 = 0"), root)
    compare_with_sql(store_jobs.incremental_feature_refresh(spark, data_dir(SF), root), data_dir(SF), ref.FEATURE_TABLES)

    def no_samples(self):
        raise AssertionError("a run without new recordings must not build features")

    monkeypatch.setattr(store_jobs.CohortData, "feature_rows", no_samples)
    compare_with_sql(store_jobs.incremental_feature_refresh(spark, data_dir(SF), root), data_dir(SF), ref.FEATURE_TABLES)
