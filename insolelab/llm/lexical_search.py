"""Ranked lexical search: the documents that match each of a set of items best, without an index.

An automaton of all terms of the items reads every document once and counts how often each term occurs
in it. A term counts only between borders, so "art" is not found in "party". The number of documents
that hold a term gives its weight, and an item's score of a document adds up the weights of its terms
there, damped for repeats and for long documents.

Each task keeps only the best documents of every item, which are then merged. Items are searched in
blocks of bounded size, so that the automaton fits into every task however many items there are.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insolelab.llm.texts import small_batches, stored, text_bytes

#: ASCII letters and digits and everything beyond ASCII form terms.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BEST = 50
#: Terms of items that one pass over the documents looks for, and the items they may belong to.
BLOCK_TERMS = 1_000_000
BLOCK_ITEMS = 10_000
#: Scores of documents and items that a task has in memory together.
SCORES = 1 << 22
BATCH_ROWS = 1000
#: Parts in which the best documents of an item are merged first.
PARTS = 64

_TERM_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
#: Bytes with A-Z as a-z, and a space for each that is in no term.
_PLAIN = bytes(ord(chr(b).lower()) if b < 0x80 else b for b in range(256)).translate(
    bytes(b if b in _TERM_BYTES else 0x20 for b in range(256)))


class Items(NamedTuple):
    """The items' terms, and for each term the items that hold it: ``holders[starts[t]:starts[t + 1]]``."""

    terms: list[str]
    starts: np.ndarray
    holders: np.ndarray


class TermCounter:
    """Counts the terms of a text, and how often each of the wanted ones occurs.

    The automaton reads bytes as characters, and finds each term with a space on both sides.
    """

    def __init__(self, terms: list[str]) -> None:
        self.terms = terms
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term.encode().decode('latin-1')} ", number)
        if terms:
            self.automaton.make_automaton()

    def count(self, text: bytes) -> tuple[int, Counter[int]]:
        plain = text.translate(_PLAIN)
        found = self.automaton.iter(f" {plain.decode('latin-1')} ") if self.terms else ()
        return len(plain.split()), Counter(map(itemgetter(1), found))


#: The worker's automaton, kept between tasks.
_latest: list[TermCounter] = []


def _counter(terms: list[str]) -> TermCounter:
    if not _latest or _latest[0].terms is not terms:
        _latest[:] = [TermCounter(terms)]
    return _latest[0]


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and ``term``, each pair once. Rows that share an id are one item."""
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return items.select(F.col("item_id").cast("long").alias("item_id"), F.explode(
        F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")).distinct()


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id``, ``n_terms``, and the wanted terms in each document with their ``times`` in it."""
    wanted = docs.sparkSession.sparkContext.broadcast(terms)  # at most BLOCK_TERMS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(wanted.value)
        for batch in batches:
            sizes, found, times, ends = [], [], [], [0]
            for text in batch.column("text"):
                size, counts = counter.count(text.as_py())
                sizes.append(size)
                found.extend(counts)
                times.extend(counts.values())
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], names=["doc_id", "n_terms", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        run, "doc_id long, n_terms long, terms array<int>, times array<long>")


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """What a term counts for that ``holding`` of all documents hold: the rarer, the more."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)


class _Best:
    """The best documents of every item so far; equal scores are ordered by id, null last."""

    def __init__(self, best: int) -> None:
        self.best = best
        self.rows = np.zeros((0, 4), np.int64)  # item, score, whether the id is null, id
        self.least: np.ndarray | None = None

    def add(self, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        if self.least is None:
            self.least = np.ones(scores.shape[1], np.int64)
        row, item = np.nonzero(scores >= self.least)
        rows = np.concatenate([self.rows, np.column_stack([item, scores[row, item], missing[row], ids[row]])])
        rows = rows[np.lexsort((rows[:, 3], rows[:, 2], -rows[:, 1], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], rows[:, 0])
        place = np.arange(len(rows)) - first
        self.rows = rows[place < self.best]
        full = rows[place == self.best - 1]
        self.least[full[:, 0]] = full[:, 1]


def _best_here(counted: DataFrame, items: Items, weights: np.ndarray, documents: int, words: int, best: int) -> DataFrame:
    """The best documents of every item in each partition: ``item``, ``doc_id`` and ``score``."""
    model = counted.sparkSession.sparkContext.broadcast((items.starts, items.holders, weights))
    n_items = int(items.holders.max(initial=-1)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, holders, weights = model.value
        found = _Best(best)
        size = max(1, SCORES // max(1, n_items))
        for batch in (b.slice(at, size) for b in batches for at in range(0, b.num_rows, size)):
            terms, times = batch.column("terms"), batch.column("times").flatten().to_numpy()
            row = np.repeat(np.arange(len(terms)), np.diff(terms.offsets.to_numpy()))
            terms = terms.flatten().to_numpy()
            # Whole numbers without a bound, as the product may exceed 64 bits.
            damping = np.array([50 + 50 * n * documents // words if words else 50
                                for n in batch.column("n_terms").to_pylist()], np.int64)
            worth = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * damping[row]))
            # Every term's worth goes to all items that hold it.
            copies = starts[terms + 1] - starts[terms]
            first = np.repeat(starts[terms] - np.cumsum(copies) + copies, copies)
            place = np.repeat(row, copies) * n_items + holders[first + np.arange(len(first))]
            scores = np.zeros(batch.num_rows * n_items, np.int64)
            np.add.at(scores, place, np.repeat(worth, copies))
            ids = batch.column("doc_id")
            found.add(scores.reshape(-1, n_items), np.asarray(ids.is_null()).astype(np.int64), ids.fill_null(0).to_numpy())
        item, score, missing, ids = found.rows.T
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=missing.astype(bool)), pa.array(score)],
                                         names=["item", "doc_id", "score"])

    return counted.mapInArrow(run, "item long, doc_id long, score long")


def _ranked(rows: DataFrame, by: list[str], best: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _search_block(spark: SparkSession, docs: DataFrame, pairs: DataFrame, best: int) -> DataFrame:
    table = pairs.toArrow().sort_by([("term", "ascending")])  # at most about BLOCK_TERMS rows
    terms, held = np.unique(np.array(table.column("term").to_pylist(), object), return_inverse=True)
    item_ids = table.column("item_id").combine_chunks().dictionary_encode("encode")
    items = Items(terms.tolist(), np.searchsorted(held, np.arange(len(terms) + 1)), item_ids.indices.to_numpy().astype(np.int64))
    with small_batches(spark, BATCH_ROWS):
        counted = stored(spark, count_terms(docs, items.terms), "term-counts")
    documents, words = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    for term, rows in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = rows
    found = _best_here(counted, items, term_weights(documents, holding), documents, words, best)
    found = _ranked(found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(PARTS))), ["item", "part"], best)
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(item_ids.dictionary)), pa.int64()),
                                            "item_id": item_ids.dictionary}))
    return _ranked(found, ["item"], best).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(spark: SparkSession, docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Reads ``doc_id`` and ``text`` of ``docs``, and ``item_id`` and ``text`` of ``items``; other columns
    are ignored. Only documents with a score above 0 are listed; equal scores are ordered by
    ``doc_id``, null last. Rows of ``docs`` that repeat are ranked each, while rows of ``items`` that
    share an id are one item with the terms of all. Null texts have no terms, and items without terms
    find nothing. Empty tables give no rows.
    """
    pairs = stored(spark, item_terms(items), "item-terms")
    n_pairs, n_items = pairs.agg(F.count("*"), F.count_distinct(F.coalesce("item_id", F.lit(-1)))).first()
    blocks = max(1, -(-n_pairs // BLOCK_TERMS), -(-n_items // BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_search_block(spark, docs, pairs.where(block == k), best) for k in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
