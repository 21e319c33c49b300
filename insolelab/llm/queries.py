"""The text operators applied to the tables of a folder: ``documents`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.llm import (
    byte_bpe,
    exact_dedup,
    language_scores,
    lexical_search,
    licence_scan,
    line_quality,
    periodic_runs,
    simhash_groups,
    source_mix,
    text_density,
    token_attribution,
    url_rules,
)
from insolelab.sources.tables import read_table

#: Which addresses may be read.
URL_RULES = [
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
]


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays."""
    return exact_dedup.exact_duplicates(spark, read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    return simhash_groups.near_duplicates(spark, read_table(spark, data_dir, "documents"))


def source_mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return source_mix.mix_sources(spark, read_table(spark, data_dir, "documents")).drop("copies")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return line_quality.judge_quality(spark, read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded to byte-level BPE tokens and decoded."""
    return byte_bpe.encode_documents(spark, read_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a byte model trained on nine tenths of them."""
    return language_scores.score_documents(spark, read_table(spark, data_dir, "documents"))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    return token_attribution.section_tokens(spark, read_table(spark, data_dir, "documents"))


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licence_scan.scan_licences(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return text_density.extract_pages(read_table(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be read, and the rule that says so."""
    return url_rules.judge_urls(spark, read_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most terms with each benchmark item, the first place to look for leaks."""
    return lexical_search.search(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def periodic_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all its runs and of the text without repeats.

    One row per row of ``docs``: ``doc_id``, ``n_runs``, ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of a period that the run is long) of the longest run, the first of
    equals, null without runs; ``runs_sha256`` and ``collapsed_sha256``.
    """
    found = periodic_runs.collapse_runs(spark, docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
