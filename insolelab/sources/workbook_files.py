"""Reading ``.xlsx`` workbooks, from a table of files or from cohort folders.

An ``.xlsx`` file is a zip archive of XML parts. Executors decode it with ``zipfile`` and
``iterparse``. A workbook cannot be split, so the smallest unit of work is one file; a worksheet
holds at most 1,048,576 rows, which bounds the work and memory of it.

Columns are bound by header name if the header names all of them, else by position. An empty or
omitted cell is null and shifts no other cell.
"""

from __future__ import annotations

import io
import logging
import math
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree.ElementTree import Element, ParseError, iterparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from insolelab.schema import SAMPLE_COLUMNS, SAMPLE_SCHEMA, SHEET_ROW_SCHEMA
from insolelab.sources import storage
from insolelab.sources.listing import cohort_lookup

log = logging.getLogger(__name__)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
BATCH_ROWS = 50_000
#: Files that a task holds in memory at a time.
FILES_AT_ONCE = 8
FILES_PER_TASK = 10_000
UNREADABLE_FILES = "unreadable_files"
#: What reading a broken or foreign file raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ParseError, EOFError, LookupError, ValueError, RuntimeError)

#: Sheet rows; a file that cannot be read has one row with its path and the problem instead.
DECODED_SCHEMA = T.StructType(
    [*SHEET_ROW_SCHEMA.fields, T.StructField("path", T.StringType()), T.StructField("problem", T.StringType())])
_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}
_ARROW_SCHEMA = pa.schema([(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in DECODED_SCHEMA.fields])


def header_key(text: str) -> str:
    """Header cell text to a column name: 'MTK1-T' -> 'mtk1_t', 'ID' -> 'sample_id'."""
    key = re.sub(r"[^0-9a-z]+", "_", str(text).strip().lower()).strip("_")
    return {"id": "sample_id", "time": "sample_time", "date": "sample_date"}.get(key, key)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node: Element | None) -> str:
    """A string's text, plain or in formatted runs; phonetic guides are left out."""
    if node is None:
        return ""
    return "".join(t.text or "" for t in [*node.findall(f"{_MAIN}t"), *node.findall(f"{_MAIN}r/{_MAIN}t")])


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    out = []
    with archive.open("xl/sharedStrings.xml") as part:
        for _, elem in iterparse(part):
            if elem.tag == f"{_MAIN}si":
                out.append(_text(elem))
                elem.clear()
    return out


def _first_sheet(archive: zipfile.ZipFile) -> str:
    """Path of the first worksheet in workbook order."""
    names = set(archive.namelist())
    try:
        with archive.open("xl/workbook.xml") as part:
            first = next(e for _, e in iterparse(part) if e.tag == f"{_MAIN}sheet")
            rel_id = first.get(f"{_REL}id")
        with archive.open("xl/_rels/workbook.xml.rels") as part:
            for _, e in iterparse(part):
                if e.tag == f"{_PKG_REL}Relationship" and e.get("Id") == rel_id:
                    target = e.get("Target").lstrip("/")
                    path = target if target.startswith("xl/") else f"xl/{target}"
                    if path in names:
                        return path
    except (KeyError, StopIteration):
        pass
    sheets = sorted(n for n in names if n.startswith("xl/worksheets/sheet"))
    if not sheets:
        raise ValueError("workbook has no worksheet")
    return sheets[0]


def _cell_text(cell: Element, shared: list[str]) -> str | None:
    """A cell's text or number as stored; None when it is empty."""
    kind = cell.get("t")
    if kind == "inlineStr":
        return _text(cell.find(f"{_MAIN}is")) or None
    value = cell.findtext(f"{_MAIN}v") or None
    return shared[int(value)] or None if kind == "s" and value else value


def filled_rows(content: bytes) -> Iterator[dict[int, str]]:
    """{column index: cell text} of every row of the first worksheet that has a filled cell."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = _shared_strings(archive)
        with archive.open(_first_sheet(archive)) as part:
            for _, elem in iterparse(part):
                if elem.tag != f"{_MAIN}row":
                    continue
                cells, column = {}, -1
                for cell in elem.iter(f"{_MAIN}c"):
                    match = _CELL_REF.match(cell.get("r") or "")
                    column = _column_index(match.group(1)) if match else column + 1
                    if (text := _cell_text(cell, shared)) is not None:
                        cells[column] = text
                if cells:
                    yield cells
                elem.clear()


def _to_number(text: str | None) -> float | None:
    try:
        return None if text is None else float(text)
    except ValueError:
        return None


def _sample_id(text: str | None) -> int | None:
    number = _to_number(text)
    if number is None or not math.isfinite(number):
        return None
    return int(text) if text.isdecimal() else int(number)


_CONVERT = {f.name: (_sample_id if f.name == "sample_id" else
                     (lambda t: t) if f.dataType.typeName() == "string" else _to_number)
            for f in SAMPLE_SCHEMA.fields}


def decode_workbook(recording_id: int, content: bytes) -> Iterator[pa.RecordBatch]:
    """One workbook's data rows in the sheet-row layout, in batches.

    The first filled row is the header. ``row_no`` counts the filled rows below it from 1.
    """
    rows = filled_rows(content)
    header = {header_key(text): index for index, text in next(rows, {}).items()}
    if not header.keys() >= set(SAMPLE_COLUMNS):
        header = {name: index for index, name in enumerate(SAMPLE_COLUMNS)}
    bound = [(name, header[name], convert) for name, convert in _CONVERT.items()]
    numbered = enumerate(rows, 1)
    while batch := list(islice(numbered, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(
            [{"recording_id": recording_id, "row_no": row_no}
             | {name: convert(cells.get(index)) for name, index, convert in bound} for row_no, cells in batch],
            schema=_ARROW_SCHEMA)


def _decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decoded rows of intact workbooks, and one row with the problem for every other file.

    A file's rows are held back until it has been read to its end: at most 1,048,575 rows.
    """
    for files in batches:
        for recording_id, path, content in zip(*files.columns):
            try:
                decoded = list(decode_workbook(recording_id.as_py(), content.as_py() or b""))
            except UNREADABLE as problem:
                found = {"recording_id": recording_id.as_py(), "path": path.as_py(),
                         "problem": f"{type(problem).__name__}: {problem}"}
                decoded = [pa.RecordBatch.from_pylist([found], schema=_ARROW_SCHEMA)]
            yield from decoded


def unreadable_files(spark: SparkSession, store_root: str) -> DataFrame:
    """The files that :func:`decode_files` could not read: recording_id, path, problem."""
    return spark.read.schema("recording_id long, path string, problem string").orc(f"{store_root}/{UNREADABLE_FILES}")


def decode_files(spark: SparkSession, files: DataFrame, store_root: str) -> DataFrame:
    """Decode workbook files (``recording_id``, ``path``, ``content``) once, and return the stored rows.

    Content alone decides what a workbook is, never its name. Below ``store_root``, ``decoded_rows``
    gets the rows, and ``unreadable_files`` the id, path and problem of every other file.

    Parsing takes far longer than moving the compressed files, so they are dealt over all cores first.
    """
    tasks = max(spark.sparkContext.defaultParallelism, files.count() // FILES_PER_TASK)
    rows_path, report_path = f"{store_root}/decoded_rows", f"{store_root}/{UNREADABLE_FILES}"
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(FILES_AT_ONCE))
    try:
        files.select(F.col("recording_id").cast("long"), "path", "content").repartition(tasks, "recording_id").mapInArrow(
            _decode_partition, DECODED_SCHEMA).write.mode("errorifexists").parquet(rows_path)
    finally:
        spark.conf.set(setting, before)
    decoded = spark.read.schema(DECODED_SCHEMA).parquet(rows_path)
    decoded.filter(F.col("problem").isNotNull()).select("recording_id", "path", "problem").write.mode(
        "errorifexists").orc(report_path)
    unreadable = unreadable_files(spark, store_root).count()
    if unreadable:
        log.warning("%d files are no readable workbooks; their paths are in %s", unreadable, report_path)
    return decoded.filter(F.col("problem").isNull()).select(*SHEET_ROW_SCHEMA.names)


def _folder_and_name() -> list[Column]:
    return [F.regexp_extract("path", r"(?s)^(.*)/[^/]+\z", 1).alias("folder"),
            F.substring_index("path", "/", -1).alias("file_name")]


def listing_from_table(files: DataFrame) -> DataFrame:
    """A table of files by path, as a listing: recording_id, folder, file_name, is_file."""
    return files.select("recording_id", *_folder_and_name(), F.lit(True).alias("is_file"))


def cohort_files(files: DataFrame, cohorts: DataFrame) -> DataFrame:
    """The files directly inside a cohort folder: recording_id, path, content."""
    return files.select("recording_id", "path", "content", *_folder_and_name()).join(
        cohort_lookup(cohorts), "folder", "left_semi").select("recording_id", "path", "content")


def listing_from_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` in the layout of the ``workbooks`` listing table.

    recording_id is a 64-bit hash of the file's full path; folder is its folder relative to
    ``root``. Only file metadata is read, never the contents.
    """
    base = storage.qualified(spark, root)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
        .select("path", "length", "modificationTime")
    )
    relative = F.expr(f"substring(path, {len(base) + 2})")
    parts = F.split(relative, "/")
    return files.select(
        F.xxhash64("path").alias("recording_id"),
        F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/").alias("folder"),
        F.element_at(parts, -1).alias("file_name"),
        F.lit(True).alias("is_file"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.col("modificationTime").alias("uploaded_at"),
        F.lit(None).cast("string").alias("subject_code"),
        F.lit(None).cast("string").alias("notes"),
    )


def decode_workbooks(spark: SparkSession, root: str, cohort_folders: list[str]) -> DataFrame:
    """Decoded sheet rows of every workbook directly inside the given cohort folders.

    Subfolders are not read. recording_id matches :func:`listing_from_folder`. Files that are no
    workbooks are recordings without rows; see :func:`decode_files` for where they are reported.
    """
    base = storage.qualified(spark, root)
    folders = [path for folder in cohort_folders if storage.is_directory(spark, path := f"{base}/{folder}")]
    if not folders:
        return spark.createDataFrame([], SHEET_ROW_SCHEMA)
    files = spark.read.format("binaryFile").load(folders).select(F.xxhash64("path").alias("recording_id"), "path", "content")
    return decode_files(spark, files, storage.fresh_path(storage.checkpoint_root(spark), "workbook-decode"))
