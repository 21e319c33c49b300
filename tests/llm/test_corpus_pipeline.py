"""The whole corpus pipeline on a few documents that the test makes up."""

import random

import corpus_pipeline
from tests.llm.test_tokens import RANKS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _documents():
    """Clean documents by id, and rows that the pipeline has to drop or merge."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(5000)]
    clean = {k: " ".join(pick.choices(words, k=120)) for k in range(1, 41)}
    rows = [(k, text, "en", f"host {k % 3}", len(text)) for k, text in clean.items()]
    rows += [(100 + k, clean[k].replace(" ", "\n", 3), "en", None, None) for k in range(1, 11)]
    rows += [rows[0], (200, None, None, None, None), (201, "", "en", "host 1", 0), (202, "too short", "en", "host 1", 9),
             (203, "again and again " * 60, "en", "host 1", None)]
    return clean, rows


def test_stages_keep_one_of_each_clean_text(spark, scratch):
    clean, rows = _documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.repartition(5).write.parquet(f"{scratch}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(clean)

    tokens = corpus_pipeline.run(spark, scratch).collect()
    uses = {}
    for r in tokens:
        uses[r.doc_id] = uses.get(r.doc_id, 0) + 1
    assert set(uses) <= set(clean) and max(uses.values()) <= 3 and len(uses) > len(clean) / 2
    pieces = {rank: piece for piece, rank in RANKS.items()}
    decoded = {r.doc_id: b"".join(pieces[i] for i in r.ids).decode() for r in tokens}
    assert decoded == {k: clean[k] for k in decoded}


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
