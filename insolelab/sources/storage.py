"""File-system helpers on the cluster's shared storage, through Hadoop's FileSystem API.

Paths are whatever the cluster uses (HDFS, object stores, or local files in tests). Nothing here
deletes anything.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go there. Raises when the session has none, rather than
    falling back to a machine-local folder.
    """
    directory = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return directory.rstrip("/")


def fresh_path(root: str, prefix: str) -> str:
    """A new, unused path below ``root``."""
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority), as Spark sources report it."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def subdirectories(spark: SparkSession, path: str) -> list[str]:
    """Immediate subdirectories of ``path`` (empty when it does not exist), sorted by name."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` (empty when it does not exist), sorted."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    fs, p = _fs_and_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _fs_and_path(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file with all of its content, or return False if it exists.

    Of several callers only one succeeds. The file is written aside and then given its name, which
    shared file systems such as HDFS refuse if the name is taken. Local ones would replace the
    file, so there the name is a hard link. The file written aside stays behind if the name is taken.
    """
    fs, p = _fs_and_path(spark, path)
    aside = fs.makeQualified(p.getParent().suffix(f"/.{p.getName()}-{uuid.uuid4().hex}"))
    out = fs.create(aside, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if aside.toUri().getScheme() != "file":
        return bool(fs.rename(aside, p))
    try:
        os.link(aside.toUri().getPath(), fs.makeQualified(p).toUri().getPath())
    except FileExistsError:
        return False
    return True
