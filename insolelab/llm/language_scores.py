"""How likely documents are under a language model trained on the corpus, beside a word baseline.

One tenth of the documents, chosen by a checksum of their id, is held out: it is scored but never
counted. The model is the byte model of ``context_tree``. The baseline gives each word its share
among all training words, with 0.1 added to every count.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.llm.context_tree import DEPTH, MAX_SEQUENCES, ShardedTree, count_sequences, is_frequent, text_code_lengths
from insolelab.llm.texts import small_batches, stored, text_bytes

#: Words whose counts every task gets; the rest are looked up with a join.
MAX_WORDS = 1 << 18
ADDED = 0.1
#: Documents that a task has in memory together.
BATCH_ROWS = 1000
#: Distinct words that a task counts before it passes them on.
GATHERED_WORDS = 250_000
#: Stands for the end of a text among its words.
TEXT_END = b" "


def _with_held_out(docs: DataFrame) -> DataFrame:
    number = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), (number % 10 == 0).alias("held_out"),
                       text_bytes().alias("text"))


def _counted(found: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "count"])


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts (binary column ``text``), with one end for each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(text.as_py().lower().split())
            found[TEXT_END] += batch.num_rows
            if len(found) >= GATHERED_WORDS:
                yield _counted(found)
                found.clear()
        yield _counted(found)

    return texts.select("text").mapInArrow(run, "word binary, count long").groupBy("word").agg(
        F.sum("count").alias("count"))


def _normal_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [b" ".join(t.as_py().lower().split()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], names=["text"])


def score_documents(spark: SparkSession, docs: DataFrame, depth: int = DEPTH, max_sequences: int = MAX_SEQUENCES,
                    max_words: int = MAX_WORDS) -> DataFrame:
    """Log10 probability of every document under the byte model and under the word baseline.

    Tasks hold the ``max_sequences`` most frequent sequences of each depth and the ``max_words`` most
    frequent words. The others are looked up, so these numbers do not change any score.

    Both read a text with A-Z as a-z and white space runs as one space, and count its end. Reads
    ``doc_id`` and ``text``; other columns are ignored. Returns one row per row of ``docs``:
    ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte``. A null text is
    scored as an empty one and a null id like an empty id. Repeated rows are scored each. With
    nothing to train on, every bit has probability one half.
    """
    texts = _with_held_out(docs)
    training = texts.where(~F.col("held_out"))
    with small_batches(spark, BATCH_ROWS):
        words = stored(spark, count_words(training), "word-counts")
    n, v = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    common = words.where(is_frequent(words, max_words, [])).toArrow()
    common = spark.sparkContext.broadcast(dict(zip(common.column("word").to_pylist(), common.column("count").to_pylist())))
    normal = training.select("text").mapInArrow(_normal_text, "text binary")
    with small_batches(spark, BATCH_ROWS):
        counts = stored(spark, count_sequences(normal, depth), "sequence-counts")
    whole_tree = ShardedTree(counts, depth)
    tree = spark.sparkContext.broadcast(whole_tree.frequent(max_sequences))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_of = common.value.get
        for batch in batches:
            normal, tokens, known, logs = [], [], [], []
            rare_words, rare_times, rare_ends = [], [], [0]
            for text in batch.column("text"):
                found = text.as_py().lower().split()
                normal.append(b" ".join(found))
                found.append(TEXT_END)
                seen = np.array([count_of(w, 0) for w in found], np.int64)
                common_here = seen[seen > 0]
                tokens.append(len(found))
                known.append(len(common_here))
                logs.append(float(np.log10(common_here + ADDED).sum()))
                rest = Counter(found[k] for k in np.flatnonzero(seen == 0).tolist())
                rare_words.extend(rest)
                rare_times.extend(rest.values())
                rare_ends.append(len(rare_words))
            coded = text_code_lengths(tree.value, normal)
            size = np.array([len(t) + 1 for t in normal])
            rare = pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(rare_words, pa.binary()), pa.array(rare_times, pa.int64())], names=["word", "times"]))
            missing = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(coded.owners, np.arange(len(normal) + 1)), pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(coded.sequences), pa.array(coded.times)], names=["sequence", "times"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(tokens, pa.int64()), pa.array(known, pa.int64()),
                 pa.array(logs, pa.float64()), pa.array(coded.bits), pa.array(size), rare, missing],
                names=["doc_id", "held_out", "n_tokens", "known", "logs", "bits", "n_bytes", "rare", "missing"])

    scored = texts.mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, known long, logs double, bits double, n_bytes long, "
             "rare array<struct<word: binary, times: long>>, missing array<struct<sequence: long, times: long>>")
    with small_batches(spark, BATCH_ROWS):
        scored = stored(spark, scored.withColumn("row_id", F.monotonically_increasing_id()), "scored-texts")
    common.destroy()
    tree.destroy()
    looked_up = scored.select("row_id", F.explode("rare").alias("at")).select("row_id", "at.*").join(words, "word", "left")
    seen = F.coalesce("count", F.lit(0))
    looked_up = looked_up.groupBy("row_id").agg(
        F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(seen + ADDED)).alias("more_logs"))
    missing = scored.select("row_id", F.explode("missing").alias("at")).select("row_id", "at.*")
    found = stored(spark, whole_tree.look_up(missing.select("sequence").distinct()), "rare-sequences")
    more_bits = missing.join(found, "sequence").groupBy("row_id").agg(F.sum(F.col("times") * F.col("bits")).alias("more_bits"))
    total = math.log10(n + ADDED * (v + 1))
    bits = F.col("bits") + F.coalesce("more_bits", F.lit(0.0))
    return scored.drop("rare", "missing").join(looked_up, "row_id", "left").join(more_bits, "row_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * total).alias("base_score"),
        (bits * -math.log10(2)).alias("score"), (bits / F.col("n_bytes")).alias("bits_per_byte"))
