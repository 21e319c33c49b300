"""Token counts of the sections of a document, from one encoding of the whole document.

Encoding every section by itself would count other tokens than training sees, as tokens can cross
section borders. Here a document is encoded once, each token gets its span of characters, and the
spans are joined with those of the sections. A token that crosses a border counts for the section
with most of its characters, and for the earlier one if they hold equally many.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.llm.byte_bpe import RANK_FILE, SPLIT, read_ranks
from insolelab.llm.texts import text_bytes


def character_spans(text: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and the one after the last, for consecutive tokens of the given byte lengths.

    A token that holds only part of a character's bytes spans that character.
    """
    character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1
    ends = np.cumsum(lengths)
    return character[ends - lengths], character[ends - 1] + 1


def allocate(begins: np.ndarray, ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Tokens per section, where ``borders`` holds the first character of every section and the end."""
    sections = len(borders) - 1
    first = np.searchsorted(borders, begins, "right") - 1
    last = np.searchsorted(borders, ends, "left") - 1
    best, most = first.copy(), np.minimum(ends, borders[first + 1]) - begins
    for step in range(1, int((last - first).max(initial=0)) + 1):
        at = np.minimum(first + step, sections - 1)
        held = np.where(first + step <= last, np.minimum(ends, borders[at + 1]) - borders[at], 0)
        best, most = np.where(held > most, at, best), np.maximum(held, most)
    return np.bincount(best, minlength=sections)


def section_borders(text: str) -> np.ndarray:
    """Where the lines of a text begin, and its end; a line feed belongs to the line it ends."""
    characters = np.frombuffer(text.encode("utf-32-le"), "<u4")
    starts = np.flatnonzero(characters == 10) + 1
    return np.unique(np.concatenate([[0], starts, [len(characters)]]))


_latest: list[tuple[dict[bytes, int], tiktoken.Encoding, np.ndarray]] = []


def _encoding(ranks: dict[bytes, int]) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The worker's encoding and the byte length of every token, kept between its tasks."""
    if not _latest or _latest[0][0] is not ranks:
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = [len(t) for t in ranks]
        encoding = tiktoken.Encoding("sections", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        _latest[:] = [(ranks, encoding, lengths)]
    return _latest[0][1:]


def section_tokens(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each line of every document, with the whole document encoded once.

    ``tokenizer_dir`` is the folder with the rank file, by default the one that TOKENIZER_DIR names.
    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per line: ``doc_id``,
    ``section`` (from 0), ``first_char``, ``n_chars``, ``n_tokens`` and ``doc_tokens``, the
    document's total, which its lines add up to. An empty or null text has one section without
    tokens. Repeated rows are counted each.
    """
    ranks = spark.sparkContext.broadcast(  # a vocabulary: about a megabyte
        read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, length_of = _encoding(ranks.value)
        for batch in batches:
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = raw.as_py().decode("utf-8", "replace")
                tokens = encoding.encode_to_numpy(text, disallowed_special=())
                borders = section_borders(text) if text else np.array([0, 0])
                counts = np.zeros(1, np.int64)
                if len(tokens):
                    counts = allocate(*character_spans(text.encode(), length_of[tokens]), borders)
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id] * n, pa.int64()), pa.array(np.arange(n)), pa.array(borders[:-1]),
                     pa.array(np.diff(borders)), pa.array(counts), pa.array(np.full(n, len(tokens)))],
                    names=["doc_id", "section", "first_char", "n_chars", "n_tokens", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        run, "doc_id long, section long, first_char long, n_chars long, n_tokens long, doc_tokens long")
