"""Cohort folder listing: which storage entries are recordings, and of which cohort.

A recording is every regular file directly inside a cohort folder. The folder decides the
cohort and its numeric label; file names and contents never do. The listing is small next to
the samples (one entry per workbook), so it is the side that gets broadcast after a size check.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insolelab.functions.sizing import broadcast_if_bounded

log = logging.getLogger(__name__)

# A lookup of up to this many cohort folders is broadcast.
MAX_COHORTS = 10_000


def cohort_lookup(cohorts: DataFrame) -> DataFrame:
    return broadcast_if_bounded(
        cohorts.select("folder", F.col("label").cast("double").alias("label")), MAX_COHORTS, "cohorts"
    )


def cohort_recordings(workbooks: DataFrame, cohorts: DataFrame, warn_empty: bool = True) -> DataFrame:
    """Regular files whose folder equals a cohort folder exactly, labelled by that cohort.

    No extension filter and no recursion: subfolder entries and directories are not recordings.
    With ``warn_empty``, logs a warning (and does not fail) for cohort folders without entries.
    Columns: recording_id, folder, file_name, label.
    """
    recordings = (
        workbooks.filter(F.col("is_file"))
        .select("recording_id", "folder", "file_name")
        .join(cohort_lookup(cohorts), "folder")
        .select("recording_id", "folder", "file_name", "label")
    )
    if warn_empty:
        warn_empty_cohorts(recordings, cohorts)
    return recordings


def warn_empty_cohorts(recordings: DataFrame, cohorts: DataFrame) -> None:
    """Log a warning for every cohort folder without recordings."""
    for row in cohorts.select("folder").join(recordings.select("folder"), "folder", "left_anti").collect():
        log.warning("cohort folder %r has no entries; it contributes no recordings", row.folder)


def label_cohorts(recordings: DataFrame) -> DataFrame:
    """Cohort name and numeric label of each recording. Columns: recording_id, cohort, label."""
    return recordings.select("recording_id", F.col("folder").alias("cohort"), "label")


def _proper_prefixes(path: Column) -> Column:
    """All leading folder paths of ``path`` shorter than the path itself: 'a/b/c' -> ['a', 'a/b']."""
    parts = F.split(path, "/", -1)
    lengths = F.filter(F.sequence(F.lit(1), F.size(parts)), lambda k: k < F.size(parts))
    return F.transform(lengths, lambda k: F.array_join(F.slice(parts, 1, k), "/"))


def sheet_row_counts(sheet_rows: DataFrame) -> DataFrame:
    """Sheet rows per workbook, repeats included. Columns: recording_id, sheet_row_count."""
    return sheet_rows.groupBy("recording_id").agg(F.count(F.lit(1)).alias("sheet_row_count"))


def listing_audit(workbooks: DataFrame, cohorts: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Every listing entry with the reason it is or is not a recording.

    status is 'directory', 'subfolder' (inside a cohort folder, below it), 'other_folder',
    'no_rows' (a recording without sheet rows) or 'accepted'. Logs a warning with the number of
    skipped entries per status and never fails on them.
    Columns: recording_id, folder, file_name, status, sheet_row_count.
    """
    lookup = cohort_lookup(cohorts)
    exact = lookup.select("folder", F.lit(True).alias("is_cohort_folder"))
    in_subfolder = (
        workbooks.select("recording_id", F.explode(_proper_prefixes(F.col("folder"))).alias("folder"))
        .join(lookup.select("folder"), "folder", "left_semi")
        .select("recording_id", F.lit(True).alias("in_subfolder"))
        .distinct()
    )
    audited = (
        workbooks.select("recording_id", "folder", "file_name", "is_file")
        .join(exact, "folder", "left")
        .join(in_subfolder, "recording_id", "left")
        .join(sheet_row_counts(sheet_rows), "recording_id", "left")
        .select(
            "recording_id",
            "folder",
            "file_name",
            F.when(~F.col("is_file"), "directory")
            .when(F.col("in_subfolder").isNotNull(), "subfolder")
            .when(F.col("is_cohort_folder").isNull(), "other_folder")
            .when(F.col("sheet_row_count").isNull(), "no_rows")
            .otherwise("accepted")
            .alias("status"),
            F.coalesce(F.col("sheet_row_count"), F.lit(0)).cast("bigint").alias("sheet_row_count"),
        )
    )
    return audited


def warn_skipped(audit: DataFrame) -> None:
    """Log how many listing entries were skipped, per reason."""
    skipped = (
        audit.filter(~F.col("status").isin("accepted", "no_rows")).groupBy("status").count().collect()
    )
    for row in skipped:
        log.warning("skipped %d listing entries: %s", row["count"], row.status)
