"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import pytest

from insolelab.llm import lexical_search

DOCS = ["", None, "...", "the cat sat", "The CAT, the cat; the-cat", "the party art", "ÄRT ärt art", "dog " * 300 + "cat", "the cat sat",
        "cat_dog", "a\x00b\x7fc", "été 漢字 cat", "ART", "the the the the"]
ITEMS = [(1, "the cat"), (2, "ART part 漢字"), (3, None), (4, "..."), (1, "dog Cat"), (None, "ärt"), (5, "absent"), (6, "the cat the cat art dog b")]


def terms_of(text):
    return re.findall(lexical_search.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, best):
    docs = [(key, Counter(terms_of(text))) for key, text in docs]
    total, every = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    rows = []
    for item in {i for i, _ in items}:
        scored = []
        for key, counts in docs:
            m = 50 + 50 * counts.total() * total // max(1, every)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in {t for i, text in items if i == item for t in terms_of(text)} if counts[t])
            if score > 0:
                scored.append((-score, key is None, key))
        rows.extend((item, rank + 1, key, -score) for rank, (score, _, key) in enumerate(sorted(scored)[:best]))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("best, block_items, scores", [(50, 10_000, 1 << 22), (2, 2, 1 << 22), (3, 10_000, 8)])
def test_matches_plain_search(spark, monkeypatch, best, block_items, scores):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block_items)
    monkeypatch.setattr(lexical_search, "SCORES", scores)
    docs = [(k if k != 4 else None, t) for k, t in enumerate(DOCS)]
    table = spark.createDataFrame([(k, t, "x", 1) for k, t in docs], "doc_id long, text string, terms string, score int")
    items = spark.createDataFrame([(*i, 2) for i in ITEMS], "item_id long, text string, doc_id int")
    found = lexical_search.search(spark, table, items, best).collect()
    assert sorted(map(tuple, found), key=repr) == plain_search(docs, ITEMS, best)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(spark, docs.where("false"), items).count() == 0
    assert lexical_search.search(spark, docs, items.where("false")).count() == 0
