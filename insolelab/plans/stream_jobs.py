"""Streaming jobs over the input folder: a table's file, or folder of files, is read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from insolelab.sources import storage
from insolelab.sources.feature_store import new_store_root
from insolelab.sources.tables import table_path
from insolelab.streaming import feature_ingest, model_metrics, sample_store


def _table_source(spark: SparkSession, data_dir: str, name: str, root: str) -> tuple[str, str, str]:
    """Folder to watch, store folder and file filter, for a table that is one file or a folder of files."""
    path = table_path(data_dir, name)
    if storage.is_directory(spark, path):
        return path, root, "*.parquet"
    return data_dir, root, f"{name}.parquet"


def streaming_feature_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep both feature tables current while ``sheet_rows`` streams in; returns them once every
    available row has been processed."""
    root = root or new_store_root(spark, "feature-stream")
    return feature_ingest.run_to_completion(spark, data_dir, *_table_source(spark, data_dir, "sheet_rows", root))


def streaming_model_metrics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Maintain per-run, per-model metrics while ``model_scores`` streams in; returns them once
    every available log has been processed."""
    root = root or new_store_root(spark, "metrics-stream")
    return model_metrics.run_to_completion(spark, *_table_source(spark, data_dir, "model_scores", root))


def compact_sample_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store ``sheet_rows`` as it streams in, merging small batches meanwhile; returns every sample once."""
    root = root or new_store_root(spark, "sample-store")
    return sample_store.run_to_completion(spark, *_table_source(spark, data_dir, "sheet_rows", root))
