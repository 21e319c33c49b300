import os
import random

import duckdb
from pyspark.sql import functions as F

from insolelab.plans import reference_sql as ref
from insolelab.plans import stored_reference_sql as sref
from insolelab.plans import stream_jobs
from insolelab.schema import SHEET_ROW_SCHEMA
from insolelab.sources.feature_store import latest_version
from insolelab.streaming import feature_ingest, model_metrics, sample_store
from tests.conftest import compare_with_sql, data_dir

SF = "sf0.001"


def _split_into_files(table: str, folder: str, parts: int, repeat_share: float = 0.05):
    """Write a table as several files in a shuffled order, with some rows written twice."""
    os.makedirs(folder, exist_ok=True)
    src = os.path.join(data_dir(SF), f"{table}.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t0 AS SELECT *, row_number() OVER () AS _i FROM read_parquet('{src}')")
    con.execute("CREATE TABLE t AS SELECT * EXCLUDE (_i), row_number() OVER (ORDER BY hash(_i * 7919)) AS rn FROM t0")
    n = con.execute("SELECT count(*) FROM t").fetchone()[0]
    step = -(-n // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        repeats = f"UNION ALL SELECT * EXCLUDE (rn) FROM t WHERE rn <= {int(n * repeat_share)}" if i == parts - 1 else ""
        con.execute(
            f"COPY (SELECT * EXCLUDE (rn) FROM t WHERE rn > {i * step} AND rn <= {(i + 1) * step} {repeats}) "
            f"TO '{path}' (FORMAT parquet)"
        )
        paths.append(path)
    return paths


def test_feature_stream_equals_batch_build_across_batches_and_restart(spark, scratch):
    source = os.path.join(scratch, "rows")
    files = _split_into_files("sheet_rows", os.path.join(scratch, "all"), 4)
    os.makedirs(source)
    root = os.path.join(scratch, "stream")
    for f in files[:2]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    feature_ingest.run_to_completion(spark, data_dir(SF), source, root, max_files_per_trigger=1)
    # More rows of the same recordings arrive; the restarted query resumes from its checkpoint.
    for f in files[2:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    out = feature_ingest.run_to_completion(spark, data_dir(SF), source, root, max_files_per_trigger=1)
    compare_with_sql(out, data_dir(SF), ref.FEATURE_TABLES)


def test_metrics_stream_counts_repeats_once(spark, scratch):
    source = os.path.join(scratch, "logs")
    _split_into_files("model_scores", source, 3)
    root = os.path.join(scratch, "metrics")
    out = model_metrics.run_to_completion(spark, source, root, max_files_per_trigger=1)
    compare_with_sql(out, data_dir(SF), sref.CLASSIFICATION_METRICS)
    again = model_metrics.run_to_completion(spark, source, root, max_files_per_trigger=1)
    compare_with_sql(again, data_dir(SF), sref.CLASSIFICATION_METRICS)


def test_registered_stream_jobs_read_the_table_file(spark):
    compare_with_sql(stream_jobs.streaming_model_metrics(spark, data_dir(SF)), data_dir(SF),
                     sref.CLASSIFICATION_METRICS)
    compare_with_sql(stream_jobs.streaming_feature_ingest(spark, data_dir(SF)), data_dir(SF), ref.FEATURE_TABLES)


def test_stream_jobs_read_tables_stored_as_folders(spark, scratch):
    folder = f"{scratch}/tables"
    for name in ("workbooks", "cohorts", "sheet_rows", "model_scores"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    compare_with_sql(stream_jobs.streaming_feature_ingest(spark, folder), data_dir("sf0.001"), ref.FEATURE_TABLES)
    compare_with_sql(stream_jobs.streaming_model_metrics(spark, folder), data_dir("sf0.001"),
                     sref.CLASSIFICATION_METRICS)


def test_merges_keep_few_folders_and_rewrite_rows_seldom():
    pick = random.Random(1)
    folders, rewritten, stored = [], 0, 0
    for _ in range(2000):
        size = pick.randint(1, 9)
        folders, stored = [*folders, size], stored + size
        if due := sample_store.due_for_merge(folders):
            rewritten += sum(folders[-due:])
            folders = [*folders[:-due], sum(folders[-due:])]
        assert len(folders) <= stored.bit_length() and sum(folders) == stored
    assert rewritten <= 2 * stored * stored.bit_length()


def test_sample_store_merges_between_batches_and_after_a_restart(spark, scratch):
    source, root = os.path.join(scratch, "rows"), os.path.join(scratch, "store")
    files = _split_into_files("sheet_rows", os.path.join(scratch, "all"), 6)
    os.makedirs(source)
    for f in files[:4]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    query = sample_store.start(spark, source, root, max_files_per_trigger=1)
    sample_store.merge_while_running(spark, query, root, seconds=0.2)
    before = sample_store.read_samples(spark, root)
    rows = before.count()
    sample_store.merge(spark, root, whole=True)
    assert before.count() == sample_store.read_samples(spark, root).count() == rows
    for f in files[4:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    out = sample_store.run_to_completion(spark, source, root, max_files_per_trigger=1)
    compare_with_sql(out, data_dir(SF), ref.STORED_SAMPLES)
    assert len(latest_version(spark, root).batches) == 1
    assert sample_store.merge(spark, root, whole=True) == []


def _samples(spark, *keys):
    return spark.createDataFrame([(1, k, *[None] * (len(SHEET_ROW_SCHEMA) - 2)) for k in keys], SHEET_ROW_SCHEMA)


def _row_numbers(spark, root):
    return sorted(r.row_no for r in sample_store.read_samples(spark, root).collect())


def test_batches_arrive_during_a_merge_and_repeated_ones_are_known(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "store")
    assert _row_numbers(spark, root) == []
    sample_store.append(_samples(spark, 1, 2), root, 0)
    sample_store.append(_samples(spark, 2, 3), root, 1)
    plain = sample_store.distinct_by_key

    def interrupted(rows, keys):
        monkeypatch.setattr(sample_store, "distinct_by_key", plain)
        sample_store.append(_samples(spark, 3, 4), root, 2)
        assert _row_numbers(spark, root) == [1, 2, 3, 4]
        return plain(rows, keys)

    monkeypatch.setattr(sample_store, "distinct_by_key", interrupted)
    assert len(sample_store.merge(spark, root, whole=True)) == 2
    kinds = [name.split("-")[0] for name in latest_version(spark, root).batches]
    assert kinds == [sample_store.MERGED, sample_store.BATCH]
    # A restarted stream repeats its last batch; a stopped run left rows that no version names.
    sample_store.append(_samples(spark, 3, 4), root, 2)
    _samples(spark, 9).write.orc(f"{root}/batch-000000000003-stopped")
    assert len(latest_version(spark, root).batches) == 2
    sample_store.merge(spark, root, whole=True)
    sample_store.append(_samples(spark, 3, 4), root, 2)
    assert _row_numbers(spark, root) == [1, 2, 3, 4]


def test_of_two_merges_at_once_only_one_counts(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "store")
    for number in range(2):
        sample_store.append(_samples(spark, number), root, number)
    plain = sample_store.distinct_by_key

    def overtaken(rows, keys):
        monkeypatch.setattr(sample_store, "distinct_by_key", plain)
        assert len(sample_store.merge(spark, root)) == 2
        return plain(rows, keys)

    monkeypatch.setattr(sample_store, "distinct_by_key", overtaken)
    assert sample_store.merge(spark, root) == []
    assert _row_numbers(spark, root) == [0, 1]


def test_large_batches_are_written_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(feature_ingest, "ROWS_PER_WRITER", 500)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SHEET_ROW_SCHEMA.fields if f.name not in ("recording_id", "row_no")]
    made = spark.range(8000).select((F.col("id") % 900).alias("recording_id"), F.col("id").alias("row_no"), *missing)
    batch = made.select(*[F.col(f.name).cast(f.dataType) for f in SHEET_ROW_SCHEMA.fields])
    value = feature_ingest._append_rows(spark, batch, f"{scratch}/rows", 0)
    stored = spark.read.orc(f"{scratch}/rows/batch={value}")
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    written = [r["count"] for r in stored.groupBy(task.alias("task")).count().collect()]
    assert sum(written) == 8000 and max(written) <= 2 * 500
