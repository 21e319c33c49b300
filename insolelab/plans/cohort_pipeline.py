"""From cohort folders to cleaned samples: the shared front half of every raw-data job.

Plan shape, per feature table:

    sheet_rows scan (pruned columns)
      -> join with the accepted recordings (id -> label), broadcast after a size check
      -> drop repeated rows: one shuffle on (recording_id, row_no), which spreads a hot
         recording over all partitions
      -> [recording statistics: grouped aggregate, combined map-side] -> broadcast
      -> join the statistics back (same shuffle output, reused) -> filter / rescale / clamp
      -> grouped feature aggregate, combined map-side

With too many recordings for a broadcast, the one shuffle is on (recording_id, part) instead. A
recording has as many parts as its number of rows asks for, so the tasks stay even. Labels and
statistics then move to the samples, which stay where they are.

No sample is ever collected, and no task holds a whole long recording.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.functions.clock import clock_hour, clock_millis
from insolelab.functions.frames import distinct_by_key
from insolelab.functions.joins import KeyParts
from insolelab.functions.sizing import DEFAULT_BROADCAST_ROWS
from insolelab.operators import cleaning, features, validation
from insolelab.schema import SENSOR_CHANNELS, SHEET_ROW_SCHEMA, TEMPERATURE_CHANNELS
from insolelab.sources import listing, workbook_files
from insolelab.sources.tables import read_table

SCAN_COLUMNS = tuple(f.name for f in SHEET_ROW_SCHEMA.fields)


@dataclass
class CohortData:
    """The three raw inputs (listing, cohort lookup, decoded sheet rows) and the cleaning steps."""

    workbooks: DataFrame
    cohorts: DataFrame
    sheet_rows: DataFrame
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    strict: bool = False
    warn_empty: bool = True
    # Recordings to leave out (recording_id), for example those already stored.
    skip_recordings: DataFrame | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, **options) -> "CohortData":
        return cls(
            workbooks=read_table(spark, data_dir, "workbooks"),
            cohorts=read_table(spark, data_dir, "cohorts"),
            sheet_rows=read_table(spark, data_dir, "sheet_rows"),
            **options,
        )

    @classmethod
    def from_workbook_folder(cls, spark: SparkSession, root: str, cohorts: DataFrame, **options) -> "CohortData":
        """Start from a folder tree of workbooks instead of decoded tables.

        ``cohorts`` is the lookup of cohort folders (relative to ``root``) and labels. Decoded rows
        are stored below the session's checkpoint folder.
        """
        folders = [r.folder for r in cohorts.select("folder").collect()]
        return cls(
            workbooks=workbook_files.listing_from_folder(spark, root),
            cohorts=cohorts,
            sheet_rows=workbook_files.decode_workbooks(spark, root, folders),
            **options,
        )

    @classmethod
    def from_workbook_table(cls, spark: SparkSession, data_dir: str, store_root: str, **options) -> "CohortData":
        """Start from the table of delivered workbook files; decoded rows are stored in ``store_root``."""
        files, cohorts = read_table(spark, data_dir, "workbook_files"), read_table(spark, data_dir, "cohorts")
        return cls(
            workbooks=workbook_files.listing_from_table(files),
            cohorts=cohorts,
            sheet_rows=workbook_files.decode_files(spark, workbook_files.cohort_files(files, cohorts), store_root),
            **options,
        )

    @cached_property
    def recordings(self) -> DataFrame:
        """Accepted recordings: recording_id, folder, file_name, label."""
        accepted = listing.cohort_recordings(self.workbooks, self.cohorts, warn_empty=False)
        if self.skip_recordings is not None:
            accepted = accepted.join(self.skip_recordings.select("recording_id"), "recording_id", "left_anti")
        return accepted

    @cached_property
    def recordings_fit_broadcast(self) -> bool:
        """Whether one row per recording is proven small enough to broadcast.

        Counting the listing is one cheap job. The same bound covers every per-recording table
        derived from the samples, so one check guards all broadcasts of the plan.
        """
        if self.warn_empty:
            listing.warn_empty_cohorts(self.recordings, self.cohorts)
        return self.recordings.count() <= self.broadcast_rows

    @cached_property
    def parts(self) -> KeyParts | None:
        """How samples are dealt where one row per recording is too much to broadcast, else None."""
        return None if self.recordings_fit_broadcast else KeyParts(self.sheet_rows, "recording_id")

    def sheet_rows_of_recordings(self, columns: tuple[str, ...] = SCAN_COLUMNS) -> DataFrame:
        """Sheet rows of accepted recordings with the label, repeats included, bound by name."""
        kept = {*columns, "row_no"}
        rows = self.sheet_rows.select(*[F.col(f.name).cast(f.dataType) for f in SHEET_ROW_SCHEMA.fields
                                        if f.name in kept])
        labels = self.recordings.select("recording_id", "label")
        if self.parts is None:
            return rows.join(F.broadcast(labels), "recording_id")
        return self.parts.join(self.parts.spread(rows, by="row_no"), labels)

    @property
    def sample_key(self) -> list[str]:
        """What tells samples apart, with the part that they were dealt to."""
        return ["recording_id", "row_no"] + ([] if self.parts is None else [self.parts.part])

    def _distinct(self, columns: tuple[str, ...]) -> DataFrame:
        """One row per (recording_id, row_no) of accepted recordings with ``copies`` counted.

        The single shuffle is on the sample key, so even a recording holding a large share of all
        rows is spread evenly over the partitions.
        """
        rows = self.sheet_rows_of_recordings(columns)
        return distinct_by_key(rows, self.sample_key, [F.count(F.lit(1)).alias("copies")])

    @cached_property
    def distinct_samples(self) -> DataFrame:
        """Every column of the distinct samples, plus label and copies."""
        return self._distinct(SCAN_COLUMNS)

    @cached_property
    def distinct_channels(self) -> DataFrame:
        """Key, the 16 sensor channels, label and copies of the distinct samples: all cleaning
        needs, so the id, time and date cells are never shuffled for it."""
        return self._distinct(("recording_id", "row_no", *SENSOR_CHANNELS))

    @cached_property
    def scanned(self) -> DataFrame:
        """Distinct samples of accepted recordings in the fixed layout, plus the label."""
        return self.distinct_samples.select(*SCAN_COLUMNS, "label")

    @cached_property
    def valid(self) -> DataFrame:
        """Distinct samples whose 16 sensor channels are all numbers."""
        channels = self.distinct_channels.select(*self.sample_key, *SENSOR_CHANNELS, "label")
        return validation.valid_samples(channels, strict=self.strict)

    @cached_property
    def statistics(self) -> DataFrame:
        # Grouping by the label too (one per recording) keeps the columns this branch reads equal
        # to those of the branch that joins the statistics back, so both reuse one shuffle.
        return cleaning.recording_statistics(self.valid, keys=("recording_id", "label"))

    @cached_property
    def judged(self) -> DataFrame:
        """Valid samples with their recording's rescale flag and channel bounds attached."""
        return cleaning.join_statistics(self.valid, self.statistics, self.parts)

    def temperature_features(self, with_label: bool = True) -> DataFrame:
        return features.temperature_features(self.judged, with_label=with_label)

    def pressure_features(self, with_label: bool = True, shift_sensors: bool = False) -> DataFrame:
        return features.pressure_features(self.judged, with_label=with_label, shift_sensors=shift_sensors)

    def hourly_features(self) -> DataFrame:
        """Temperature features by recording and clock hour.

        The hour and the ambient temperature are keys of the shuffle that drops repeated rows. The
        statistics branch then reads the same columns and reuses its output.
        """
        rows = self.sheet_rows_of_recordings().select(
            *self.sample_key, clock_hour("sample_date", "sample_time").alias("hour"), "env_t",
            *SENSOR_CHANNELS, "label")
        distinct = distinct_by_key(rows, [*self.sample_key, "hour", "env_t"])
        samples = validation.valid_samples(distinct, strict=self.strict)
        statistics = cleaning.recording_statistics(samples, keys=("recording_id", "label"))
        return features.hourly_features(cleaning.join_statistics(samples, statistics, self.parts))

    def timed_samples(self) -> DataFrame:
        """The samples that the sigma filter keeps and whose time is known: recording_id, row_no, ``at`` and
        the temperature channels."""
        rows = self.sheet_rows_of_recordings().select(
            *self.sample_key, clock_millis("sample_date", "sample_time").alias("at"), *SENSOR_CHANNELS, "label")
        samples = validation.valid_samples(distinct_by_key(rows, [*self.sample_key, "at"]), strict=self.strict)
        statistics = cleaning.recording_statistics(samples, keys=("recording_id", "label"))
        kept = cleaning.join_statistics(samples, statistics, self.parts).where(cleaning.within_bounds() & F.col("at").isNotNull())
        return kept.select("recording_id", "row_no", "at", *TEMPERATURE_CHANNELS)

    def feature_rows(self, shift_sensors: bool = False) -> DataFrame:
        return features.feature_rows(self.judged, shift_sensors=shift_sensors)
