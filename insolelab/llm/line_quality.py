"""Quality rules: text statistics, and lines that recur across the documents of a host.

Menus, disclaimers and other page furniture show up as lines that stand in many documents of one
host. Such lines are removed, and documents of which too little is left are rejected.

Copies of a document also share their lines, but always in the same place. Furniture stands between
changing texts. A line is therefore removed only if both the number of documents and the number of
different places exceed the limit, which leaves copied documents whole. The place of a line is given
by the nearest lines around it that are in few documents, so all lines of a block of furniture have
the changing places of the block. In documents with hardly any text of their own, which may be copies
with small changes, the place is given by the lines next to it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.functions.joins import spread_lookup
from insolelab.llm.texts import document_key, keep_documents, stored, text_bytes

#: A line in more documents of a host than this is page furniture.
MAX_DOCUMENTS = 20
#: A document is rejected if less than this share of its words is left.
LEAST_LEFT = 0.5
#: With less than this share of its words in lines of few documents, a document may be a changed copy.
LEAST_OWN = 0.1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
_INNER_BYTES = bytes(range(0x80, 0xC0))

LINES = "array<struct<line: long, words: long>>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class TextStatistics(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three words that occur twice or more, the first time included."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) >= 1 << 21:  # three numbers would not fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(len(words), bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(3):
        again[starts + k] = True
    return int(again.sum())


def text_statistics(text: bytes) -> TextStatistics:
    """Counts on one text; characters are code points, lines end at a line feed."""
    words = text.split()
    lines = Counter(line for line in text.split(b"\n") if line.strip(_SPACE))
    return TextStatistics(
        len(words), len(text.translate(None, _SPACE + _INNER_BYTES)), len(text) - len(text.translate(None, SYMBOLS)),
        lines.total() - len(lines), repeated_words(words))


def hashed_lines(text: bytes) -> list[tuple[int, int]]:
    """The hash and the number of words of every line that has words, in text order.

    Lines are compared without case (A-Z) and with white space runs as one space.
    """
    lines = (line.split() for line in text.lower().split(b"\n"))
    return [(_signed(xxhash.xxh64_intdigest(b" ".join(words))), len(words)) for words in lines if words]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _key() -> Column:
    """Rows with equal keys get equal verdicts."""
    return document_key(F.col("doc_id"), F.col("source"), F.col("text"))


def _measured(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))
        for batch in batches:
            numbers, starts, parts = [], [0], []
            for text in batch.column("text"):
                raw = text.as_py()
                numbers.append(text_statistics(raw))
                parts.extend(hashed_lines(raw))
                starts.append(len(parts))
            flat = np.array(parts, dtype=np.int64).reshape(-1, 2)
            lines = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(flat[:, k]) for k in range(2)], names=["line", "words"]))
            table = np.array(numbers, dtype=np.int64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), batch.column("document_key"),
                 *[pa.array(table[:, k]) for k in range(len(STATISTICS))], lines.cast(kind)],
                names=["doc_id", "source", "document_key", *STATISTICS, "lines"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), _key().alias("document_key"),
                       text_bytes().alias("text")).mapInArrow(
        run, "doc_id long, source string, document_key string, " + "".join(f"{c} long, " for c in STATISTICS) + f"lines {LINES}")


def places_of_lines(lines: np.ndarray, words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """One row for each distinct line of a text that is in ``frequent``: the line, the lines before and
    after it that give its first place (0 at the ends of the text), and its words in total."""
    often = np.isin(lines, frequent)
    at = np.arange(len(lines))
    before, after = at - 1, at + 1
    if words[~often].sum() >= LEAST_OWN * words.sum():
        before = np.maximum.accumulate(np.where(often, -1, at))
        after = np.minimum.accumulate(np.where(often, len(lines), at)[::-1])[::-1]
    ends = np.concatenate([[0], lines, [0]])
    found, first, which = np.unique(lines[often], return_index=True, return_inverse=True)
    total = np.bincount(which, words[often], len(found)).astype(np.int64)
    return np.stack([found, ends[before[often][first] + 1], ends[after[often][first] + 1], total], axis=1)


def line_places(rows: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The lines in more than ``max_documents`` documents of a host, with their place in each document.

    Reads ``row_id``, ``host`` and ``lines``. One row per document and distinct line: ``row_id``,
    ``host``, ``line``, ``before``, ``after`` and ``words``.
    """
    distinct = rows.select("row_id", "host", F.explode(F.array_distinct("lines.line")).alias("line"))
    frequent = distinct.groupBy("host", "line").count().where(F.col("count") > max_documents).select("host", "line")
    here = spread_lookup(distinct, frequent, ["host", "line"], "row_id", how="inner").groupBy("row_id").agg(
        F.collect_list("line").alias("frequent"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, sizes = [np.zeros((0, 4), np.int64)], []
            for lines, words, frequent in zip(*(batch.column(c) for c in ("line", "words", "frequent"))):
                parts.append(places_of_lines(*(x.values.to_numpy() for x in (lines, words, frequent))))
                sizes.append(len(parts[-1]))
            owner = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            table = np.concatenate(parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id").take(owner), batch.column("host").take(owner), *[pa.array(table[:, k]) for k in range(4)]],
                names=["row_id", "host", "line", "before", "after", "words"])

    return rows.join(here, "row_id").select(
        "row_id", "host", F.col("lines.line").alias("line"), F.col("lines.words").alias("words"), "frequent").mapInArrow(
        run, "row_id long, host long, line long, before long, after long, words long")


def recurring_lines(places: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``host`` and ``line`` of those in more than ``max_documents`` documents and places."""
    return (
        places.groupBy("host", "line", "before", "after").agg(F.count("*").alias("documents"))
        .groupBy("host", "line").agg(F.sum("documents").alias("documents"), F.count("*").alias("places"))
        .where((F.col("documents") > max_documents) & (F.col("places") > max_documents))
        .select("host", "line")
    )


def judge_quality(spark: SparkSession, docs: DataFrame, max_documents: int = MAX_DOCUMENTS,
                  least_left: float = LEAST_LEFT) -> DataFrame:
    """Text statistics and a verdict for every document.

    Reads ``doc_id``, ``source`` (the host) and ``text``; other columns are ignored. Returns one row
    per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of them in repeated windows),
    ``kept`` and ``n_removed_words`` (in recurring lines). A null text has no words and fails; null
    sources form one host; repeated rows are judged each. An empty table gives an empty result.
    """
    return _judged(spark, docs, max_documents, least_left).drop("document_key")


def _judged(spark: SparkSession, docs: DataFrame, max_documents: int = MAX_DOCUMENTS,
            least_left: float = LEAST_LEFT) -> DataFrame:
    """``judge_quality`` with the ``document_key`` of every row."""
    # Numbered before they are stored, so that a row has the same number whenever it is read.
    rows = stored(spark, _measured(docs).withColumn("row_id", F.monotonically_increasing_id()), "line-hashes")
    rows = rows.withColumn("host", F.xxhash64(F.isnull("source"), F.coalesce("source", F.lit(""))))
    places = stored(spark, line_places(rows, max_documents), "line-places")
    removed = spread_lookup(places, recurring_lines(places, max_documents), ["host", "line"], "row_id", how="inner").groupBy(
        "row_id").agg(F.sum("words").alias("n_removed_words"))
    judged = rows.select("row_id", "doc_id", "document_key", *STATISTICS).join(removed, "row_id", "left").withColumn(
        "n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = F.col("n_words") - F.col("n_removed_words") >= least_left * F.col("n_words")
    return judged.select("doc_id", "document_key", *STATISTICS, failed.alias("base_failed"), (~failed & enough).alias("kept"),
                         "n_removed_words")


def drop_low_quality(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the quality rules reject, all columns as they were."""
    return keep_documents(docs, _key(), _judged(spark, docs).where("kept"))
