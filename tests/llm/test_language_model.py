"""The byte model against a plain recursive version, and the scores' baseline against its formula."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from insolelab.llm import context_tree, language_scores

SCHEMA = "doc_id long, text string, word string, count int, level int"


def frame(spark, rows):
    return spark.createDataFrame([(k, t, "w", 1, 2) for k, t in rows], SCHEMA)


def plain_bits(training, text, depth):
    return plain_bits_of_all(training, [text], depth)[0]


def plain_bits_of_all(training, texts, depth):
    """Context-tree weighting by its definition, one recursive call per context."""
    counts, below = defaultdict(lambda: [0, 0]), defaultdict(set)

    def decisions(data):
        padded = b"\xff" * depth + data + b"\xff"
        for at in range(depth, len(padded)):
            for bit in range(8):
                start = (1 << bit) | (padded[at] >> (8 - bit))
                yield start, padded[at - depth: at][::-1], (padded[at] >> (7 - bit)) & 1

    for data in training:
        for start, before, one in decisions(data):
            for d in range(depth + 1):
                counts[start, before[:d]][one] += 1
                if d < depth:
                    below[start, before[:d]].add((start, before[:d + 1]))

    def block(zeros, ones):
        return math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @cache
    def weighted(node):
        own = block(*counts[node])
        if len(node[1]) == depth:
            return own
        longer = sum(weighted(n) for n in below[node])
        return np.logaddexp(own, longer) - math.log(2)

    def one(start, before, d):
        node = (start, before[:d])
        zeros, ones = counts[node]
        own = (ones + .5) / (zeros + ones + 1)
        if d == depth:
            return own
        weight = 1 / (1 + math.exp(min(700, sum(weighted(n) for n in below[node]) - block(zeros, ones))))
        longer = (start, before[:d + 1])
        return weight * own + (1 - weight) * (one(start, before, d + 1) if longer in below[node] else .5)

    totals = []
    for text in texts:
        totals.append(0.0)
        for start, before, bit in decisions(text):
            p = one(start, before, 0) if (start, b"") in counts else .5
            totals[-1] -= math.log2(p if bit else 1 - p)
    return totals


def tree_of(training, depth):
    counts = Counter(s for found, _ in context_tree.sequences(training, depth) for s in found.tolist())
    levels = []
    for d in range(depth + 1):
        short = Counter()
        for s, n in counts.items():
            short[s >> (8 * (depth - d))] += n
        keys = sorted(short)
        levels.append((np.array(keys, np.int64), np.array([short[k] for k in keys], np.int64)))
    return context_tree.build_tree(levels)


def whole_bits(tree, texts):
    """All bits of each text, for a tree that holds everything."""
    coded = context_tree.text_code_lengths(tree, texts)
    more = context_tree.code_lengths(tree, coded.sequences)[0] * coded.times
    return coded.bits + np.bincount(coded.owners, more, len(texts))


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_tree_matches_plain_version(depth):
    pick = random.Random(depth)
    training = [bytes(pick.choice(b"aab c") for _ in range(pick.randrange(60))) for _ in range(12)]
    texts = [b"", b"aab aab", b"zebra", "é".encode(), b"c" * 30]
    found = whole_bits(tree_of(training, depth), texts)
    assert found == pytest.approx([plain_bits(training, t, depth) for t in texts], rel=1e-4)


def test_a_small_tree_keeps_the_shorter_contexts_of_all_it_holds(spark):
    pick = random.Random(6)
    texts = [("".join(pick.choice("aaaabbbcd ef") for _ in range(300)).encode(),) for _ in range(40)]
    counts = context_tree.count_sequences(spark.createDataFrame(texts, "text binary"), 4).cache()
    for limit in (5, 60, 500):
        nodes = context_tree.ShardedTree(counts, 4, shard_sequences=50).frequent(limit).nodes
        assert len(nodes[0])
        for shorter, longer in zip(nodes, nodes[1:]):
            assert np.isin(longer >> 8, shorter).all()


def test_probabilities_of_the_next_byte_add_up_to_one():
    tree = tree_of([b"the cat sat on the mat", b"the end"], 3)
    for before in (b"the", b"xyz", b"at "):
        context = sum(c << (8 * k) for k, c in enumerate(before))
        every = np.arange(256, dtype=np.int64) << 24 | context
        assert (2.0 ** -context_tree.code_lengths(tree, every)[0]).sum() == pytest.approx(1, rel=1e-5)


def test_long_texts_are_worked_on_in_chunks(monkeypatch):
    texts = [b"abc" * 50, b"", b"x" * 101, b"last"]
    whole = [s for s, _ in context_tree.sequences(texts, 2)]
    tree = tree_of(texts, 2)
    bits = whole_bits(tree, texts)
    monkeypatch.setattr(context_tree, "CHUNK_BYTES", 40)
    assert np.array_equal(np.concatenate([s for s, _ in context_tree.sequences(texts, 2)]), np.concatenate(whole))
    assert whole_bits(tree, texts) == pytest.approx(bits)


@pytest.mark.parametrize("max_words, max_sequences, depth", [(1, 3, 5), (1000, 50, 4), (1000, 1 << 19, 5), (1000, 10, 2)])
def test_scores(spark, monkeypatch, max_words, max_sequences, depth):
    """Scores are those of the whole model, however little of it the tasks hold."""
    monkeypatch.setattr(context_tree.ShardedTree.__init__, "__defaults__", (5, 300))
    pick = random.Random(4)
    rows = [(k, " ".join(pick.choice(["The", "cat", "sat", "\n", f"rare{k}"]) for _ in range(pick.randrange(30)))) for k in range(80)]
    rows += [(80, None), (81, ""), (5, "The same id"), (5, "The same id"), (None, "no id")]
    found = language_scores.score_documents(spark, frame(spark, rows), depth, max_sequences, max_words).collect()
    held_out = lambda k: zlib.crc32(b"" if k is None else str(k).encode()) % 10 == 0
    tokens = lambda t: [*(t or "").lower().split(), " "]
    counts = Counter(w for k, t in rows if not held_out(k) for w in tokens(t))
    n, v = counts.total(), len(counts)
    expected = sorted((str(k), held_out(k), len(tokens(t)), sum(w in counts for w in tokens(t)), n, round(sum(
        math.log10((counts[w] + .1) / (n + .1 * (v + 1))) for w in tokens(t)), 6)) for k, t in rows)
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    normal = lambda t: " ".join((t or "").lower().split()).encode()
    training = [normal(t) for k, t in rows if not held_out(k)]
    bits = dict(zip([t for _, t in rows], plain_bits_of_all(training, [normal(t) for _, t in rows], depth)))
    expected = sorted((str(k), round(-bits[t] * math.log10(2), 2)) for k, t in rows)
    assert [v for _, v in sorted((str(r.doc_id), r.score) for r in found)] == pytest.approx([v for _, v in expected], rel=1e-3, abs=0.02)


def test_nothing_to_train_on(spark):
    key = next(k for k in range(100) if zlib.crc32(str(k).encode()) % 10 == 0)
    row = language_scores.score_documents(spark, frame(spark, [(key, "ab")])).first()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0)
    assert row.bits_per_byte == pytest.approx(8)
    assert language_scores.score_documents(spark, frame(spark, [(1, "a")]).where("false")).count() == 0
