"""Exact duplicates by content-defined chunk recipes.

A text is cut into chunks at sentence ends, so that equal passages give equal chunks wherever they
stand. Each distinct chunk gets one verified identifier, and a document becomes its recipe: the
ordered list of its chunks' identifiers. Documents with equal recipes have equal texts. Texts are
read once and never shuffled; what moves between machines are a few bytes per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.functions.joins import spread_lookup
from insolelab.functions.sizing import broadcast_if_bounded
from insolelab.llm.texts import WHITE_SPACE, document_key, keep_documents, stored

#: A chunk ends at the first sentence end after 1,024 characters, or after 8,192 without one.
CHUNK = r"(?s).{1024,8192}?(?<=[.!?] )|.{1,8192}"
BROADCAST_CHUNKS = 100_000


def _normal_text() -> Column:
    return F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")


def chunk_occurrences(docs: DataFrame) -> DataFrame:
    """One row per chunk of each document: its place and its SHA-256 digest.

    White space runs count as one space, a null text as empty. An empty text has one empty chunk.
    """
    normal = docs.select("doc_id", _normal_text().alias("normal"))
    cut = normal.select(
        "doc_id",
        F.sha2("normal", 256).alias("text_sha256"),
        F.when(F.col("normal") == "", F.array(F.lit("")))
        .otherwise(F.regexp_extract_all("normal", F.lit(CHUNK), F.lit(0))).alias("chunks"),
    )
    return cut.select("doc_id", "text_sha256", F.posexplode("chunks").alias("position", "chunk")).select(
        "doc_id", "text_sha256", "position", F.unhex(F.sha2("chunk", 256)).alias("digest"))


def chunk_recipes(occurrences: DataFrame) -> DataFrame:
    """One row per document with its recipe, the ordered identifiers of its chunks.

    A chunk's identifier is the first 8 bytes of its digest. The distinct chunks of the corpus are
    checked for this to be unique; chunks that share their first 8 bytes keep the whole digest.
    """
    short = occurrences.withColumn("short", F.substring("digest", 1, 8))
    distinct = short.select("short", "digest").distinct()
    shared = distinct.groupBy("short").agg(F.count("*").alias("chunks")).where("chunks > 1")
    shared = broadcast_if_bounded(shared, BROADCAST_CHUNKS, "chunks with a shared identifier")
    named = short.join(shared, "short", "left").withColumn(
        "chunk_id", F.when(F.isnull("chunks"), F.col("short")).otherwise(F.col("digest")))
    parts = F.sort_array(F.collect_set(F.struct("position", "chunk_id")))
    return named.groupBy("doc_id", "text_sha256").agg(parts.alias("parts")).select(
        "doc_id", "text_sha256", F.col("parts.chunk_id").alias("recipe"))


def exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Group documents with equal texts (up to white space) and keep the smallest ``doc_id`` of each.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per document:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``n_chunks``. Null texts
    count as empty, and empty texts equal each other. Rows repeating both id and text are one
    document. A null id sorts after all others. An empty table gives an empty result.
    """
    occurrences = stored(spark, chunk_occurrences(docs), "text-chunks")
    recipes = stored(spark, chunk_recipes(occurrences), "text-recipes")
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("documents")).where(
        "documents > 1")
    rows = spread_lookup(recipes, groups, ["recipe"], spread_by="doc_id")
    return rows.select(
        "doc_id",
        F.coalesce("first_id", "doc_id").alias("keep_id"),
        F.coalesce("documents", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("first_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
    )


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns as they were."""
    chosen = exact_duplicates(spark, docs).where("kept").select(
        document_key(F.col("doc_id"), F.col("text_sha256")).alias("document_key"))
    return keep_documents(docs, document_key(F.col("doc_id"), F.sha2(_normal_text(), 256)), chosen, once=True)
