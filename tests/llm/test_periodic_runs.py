"""Periodic runs against a comparison of every text with itself at all distances."""

import random

import numpy as np
import pytest

from insolelab.llm import periodic_runs, queries


def plain_runs(words, min_length=12):
    """Start, end and smallest period of every run."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - lag:
            end = at
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            if end - at >= lag and end + lag - at >= min_length:
                found.setdefault((at, end + lag), lag)
            at = max(end, at + 1)
    return sorted((*place, lag) for place, lag in found.items())


def repetitive(pick, size):
    """Random words, powers of short words with faults, and Fibonacci words, which hold the most runs."""
    kind = pick.randrange(4)
    if kind == 0:
        return [pick.randrange(2) for _ in range(size)]
    if kind == 1:
        a, b = [0, 1], [0]
        while len(a) < size:
            a, b = a + b, a
        return a[:size]
    unit = [pick.randrange(3) for _ in range(pick.randrange(1, 6))] * pick.randrange(1, 15)
    words = (unit + [pick.randrange(3) for _ in range(pick.randrange(4))]) * 40
    words = words[:size]
    for _ in range(pick.randrange(3) if size else 0):
        words[pick.randrange(len(words))] = pick.randrange(4)
    return words


@pytest.mark.parametrize("block", [2, 4, 16])
def test_finds_the_runs_of_a_plain_search(monkeypatch, block):
    monkeypatch.setattr(periodic_runs, "FIRST_BLOCK", block)
    pick = random.Random(block)
    for _ in range(1500):
        words = repetitive(pick, pick.randrange(200))
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words), words


TEXTS = ["", None, " \n", "a b c", "a " * 11, "a " * 12, "x " + "a b c \n" * 5 + "a y", " ".join(f"w{k % 70}" for k in range(200)),
         "one two three four five six " * 2, "é ü " * 9, "a " * 12, " ".join(map(str, range(3000))) + " " + " ".join(map(str, range(3000)))]


@pytest.mark.parametrize("together", [1, 100, 500_000])
def test_collapsed_texts(spark, monkeypatch, together):
    monkeypatch.setattr(periodic_runs, "SEARCHED_WORDS", together)
    docs = spark.createDataFrame([(k or None, t, "x", 3) for k, t in enumerate(TEXTS)], "doc_id long, text string, runs string, n_words int")
    rows = {r.doc_id or 0: r for r in periodic_runs.collapse_runs(spark, docs).collect()}
    assert len(rows) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, 6000, 3000)]
        again = {i for start, end, lag in runs for i in range(start + lag, end)}
        assert (rows[k].n_words, rows[k].text) == (len(words), " ".join(w for i, w in enumerate(words) if i not in again))
        assert [tuple(r) for r in rows[k].runs] == sorted(((s, e - s, q) for s, e, q in runs), key=lambda r: (r[0], r[2]))
    assert periodic_runs.collapse_runs(spark, docs.where("false")).count() == 0


def test_summary_names_the_first_of_the_longest_runs(spark):
    docs = spark.createDataFrame([(1, "a " * 12 + "b " * 12), (2, None)], "doc_id long, text string")
    first, second = queries.periodic_passages(spark, docs).orderBy("doc_id").collect()
    assert first[1:6] == (2, 0, 12, 1, 12000)
    assert second[1:6] == (0, None, None, None, None) and second.runs_sha256 == second.collapsed_sha256
