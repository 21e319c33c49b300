"""Jobs that store feature tables: one-shot builds, build-if-absent and incremental refresh.

Each job takes the folder of input tables and, optionally, the folder to store into; without one
it uses a fresh folder below the session's checkpoint folder (shared storage on a cluster).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.operators import copies, validation
from insolelab.plans.cohort_pipeline import CohortData
from insolelab.schema import FEATURE_ROW_SCHEMA, MODALITIES
from insolelab.sources import feature_store as store
from insolelab.sources import storage, workbook_files
from insolelab.sources.tables import read_table

log = logging.getLogger(__name__)


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root if root is not None else store.new_store_root(spark, name)


def _stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_features")


def orc_sink(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write every stored feature row, repeats and nulls kept, as one ORC table per modality.

    Fails if a target table exists. Returns rows_written per modality, counted from the tables.
    """
    root = _root(spark, root, "orc-sink")
    rows = _stored_rows(spark, data_dir).select("modality", *FEATURE_ROW_SCHEMA.names)
    paths = store.write_store(rows, root)
    counts = [
        spark.read.orc(path).agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(modality).alias("modality"), "rows_written"
        )
        for modality, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def orc_scan(spark: SparkSession, data_dir: str, modality: str = "temperature", root: str | None = None) -> DataFrame:
    """One stored feature table read back with its stored schema.

    Without ``root`` the stored rows are first written to a fresh store, then read back.
    """
    if root is None:
        root = store.new_store_root(spark, "orc-scan")
        store.write_store(_stored_rows(spark, data_dir).select("modality", *FEATURE_ROW_SCHEMA.names), root)
    table = store.read_feature_table(spark, store.table_path(root, modality))
    if table is None:
        raise FileNotFoundError(f"no stored {modality} table under {root}")
    return table


def _refuse_existing(spark: SparkSession, root: str) -> None:
    targets = [store.table_path(root, m) for m in MODALITIES] + [f"{root}/quarantine"]
    existing = [p for p in targets if storage.exists(spark, p)]
    if existing:
        raise FileExistsError(f"target already exists: {', '.join(existing)}")


def _build(spark: SparkSession, data: CohortData, root: str, shift_sensors: bool = False) -> DataFrame:
    validation.quarantined_samples(data.distinct_channels).write.mode("errorifexists").orc(f"{root}/quarantine")
    # Feature rows are one per recording: cut the lineage once so both tables are written from it.
    rows = data.feature_rows(shift_sensors=shift_sensors).checkpoint(eager=True)
    store.write_store(rows, root)
    return store.read_store(spark, root)


def validate_sheet_rows(spark: SparkSession, data_dir: str, strict: bool = False, root: str | None = None) -> DataFrame:
    """Store the samples that cannot be cleaned, with the number of bad channels and the reason.

    Returns the stored samples. With ``strict`` the job fails on the first invalid sample instead.
    """
    path = f"{_root(spark, root, 'validation')}/quarantine"
    data = CohortData.from_dir(spark, data_dir, strict=strict)
    samples = data.valid if strict else data.distinct_channels
    validation.quarantined_samples(samples).write.mode("errorifexists").orc(path)
    return spark.read.orc(path)


def build_feature_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build both feature tables from the cohort workbooks and store them; quarantined samples are
    stored alongside. Fails rather than overwrite. Returns the stored rows."""
    root = _root(spark, root, "feature-tables")
    _refuse_existing(spark, root)
    return _build(spark, CohortData.from_dir(spark, data_dir), root)


def build_feature_tables_legacy(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """As :func:`build_feature_tables`, with the legacy sensor-shifted pressure features."""
    root = _root(spark, root, "feature-tables-legacy")
    _refuse_existing(spark, root)
    return _build(spark, CohortData.from_dir(spark, data_dir), root, shift_sensors=True)


def workbook_decode(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Decode the delivered workbooks of the cohort folders into sheet rows.

    The rows are stored, and beside them the list of files that are not readable workbooks.
    """
    files = workbook_files.cohort_files(read_table(spark, data_dir, "workbook_files"), read_table(spark, data_dir, "cohorts"))
    return workbook_files.decode_files(spark, files, _root(spark, root, "workbook-decode"))


def repeated_recordings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Recordings with the same samples, among those in use and those newly delivered as workbook files."""
    delivered = CohortData.from_workbook_table(spark, data_dir, _root(spark, root, "delivered-workbooks"))
    found = [copies.sample_fingerprints(data.scanned) for data in (CohortData.from_dir(spark, data_dir), delivered)]
    # One row per recording: stored once, as both sides of the next join need it.
    return copies.repeated_recordings(found[0].unionByName(found[1]).checkpoint(eager=True))


def import_workbooks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """From delivered workbook files to both stored feature tables.

    Unreadable files and quarantined samples are listed beside the tables and do not stop the job.
    Fails rather than overwrite. Returns the stored rows.
    """
    root = _root(spark, root, "workbook-import")
    _refuse_existing(spark, root)
    return _build(spark, CohortData.from_workbook_table(spark, data_dir, root), root)


def materialize_if_absent(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build and store each modality's table only when it is not stored yet, then read both back.

    Each table is checked on its own; one without a completion marker or version counts as missing
    and is written as a first version (nothing is deleted). A second run writes nothing, and of two
    runs at once only one stores its table.
    """
    root = _root(spark, root, "feature-store")
    missing = [m for m in MODALITIES if not store.is_stored(spark, store.table_path(root, m))]
    if missing:
        rows = CohortData.from_dir(spark, data_dir).feature_rows()
        if len(missing) > 1:
            rows = rows.checkpoint(eager=True)
        for modality in missing:
            log.info("building the missing %s feature table", modality)
            path = store.table_path(root, modality)
            if not store.create_table(rows.filter(F.col("modality") == modality).drop("modality"), path):
                log.info("another run has stored the %s feature table meanwhile", modality)
    return store.read_store(spark, root)


def incremental_feature_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add feature rows for accepted recordings missing from each stored table.

    Finished recordings are not recomputed. The store also lists the recordings it has processed,
    so those without usable samples are not tried again, and a run without new recordings reads no
    samples. Each append is one committed batch: a stopped run leaves no partial recording, and the
    next run resumes without duplicates. Runs at the same time store every recording once. Returns
    the stored rows.
    """
    root = _root(spark, root, "feature-store")
    stored = {m: store.read_or_empty(spark, store.table_path(root, m)).select("recording_id") for m in MODALITIES}
    finished = reduce(lambda a, b: a.join(b, "recording_id", "left_semi"), stored.values())
    processed = store.read_feature_table(spark, f"{root}/processed")
    if processed is not None:
        finished = finished.unionByName(processed)
    data = CohortData.from_dir(spark, data_dir, skip_recordings=finished.distinct())
    if data.recordings.isEmpty():
        return store.read_store(spark, root)
    pending = data.recordings.select("recording_id").checkpoint(eager=True)
    fresh = data.feature_rows().checkpoint(eager=True)
    for modality in MODALITIES:
        store.append_missing(fresh.filter(F.col("modality") == modality).drop("modality"), store.table_path(root, modality))
    store.append_missing(pending, f"{root}/processed")
    return store.read_store(spark, root)
