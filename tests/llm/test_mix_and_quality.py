"""Source mixing and quality rules against plain versions on small rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from insolelab.llm import line_quality, source_mix

SCHEMA = "doc_id long, text string, source string, size int, lines int, block int"


def frame(spark, rows):
    return spark.createDataFrame([(k, t, s, 1, 2, 3) for k, t, s in rows], SCHEMA)


def plain_targets(sizes):
    """Share by weight; stop at three times the size; share the excess again until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: k % 3 + 1 for k, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        level = (total - sum(fixed.values())) / max(sum(weight[s] for s in free), 1)
        above = [s for s in free if level * weight[s] > 3 * sizes[s]]
        if not above:
            return {s: fixed.get(s, level * weight[s]) for s in names}
        fixed |= {s: 3 * sizes[s] for s in above}


def test_mix_reaches_targets(spark):
    pick = random.Random(3)
    rows = [(k, "w " * pick.randrange(0, 400), pick.choice(["a", "a", "a", "b", "ä", None, "Z"])) for k in range(400)]
    rows += [(900, "tiny source", "q"), (901, None, "empty"), (902, "x y z", "a"), (902, "x y z", "a")]
    found = source_mix.mix_sources(spark, frame(spark, rows)).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets, taken = plain_targets(sizes), Counter()
    source_of = {k: s for k, _, s in rows}
    for row in found:
        source = source_of[row.doc_id]
        assert row.source_size == sizes[source]
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 3 * row.size
        taken[source] += row.taken
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, abs=5)
    again = source_mix.mix_sources(spark, frame(spark, rows[::-1]).repartition(5)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_thousands_of_small_sources_meet_their_targets(spark):
    pick = random.Random(9)
    words = {f"host {k}": pick.randrange(1, 300) for k in range(3000)} | {"large": 3_000_000}
    rows = spark.createDataFrame([(k, s, min(n, 30_000)) for k, (s, n) in enumerate(words.items())], "doc_id long, source string, n int")
    more = spark.range(99).select((F.col("id") + 10_000).alias("doc_id"), F.lit("large").alias("source"), F.lit(30_000).alias("n"))
    docs = rows.unionByName(more).withColumn("text", F.expr("repeat('w ', n)"))
    targets = plain_targets(words)
    per_source = source_mix.mix_sources(spark, docs).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()
    for r in per_source:
        assert r.target == pytest.approx(targets[r.source])
        assert r.taken == pytest.approx(r.target, rel=0.02, abs=1)


def test_schedule_mixes_every_stretch(spark):
    sizes = spark.createDataFrame([("a", 3000), ("b", 3000), ("c", 3000)], "source string, size long")
    sources = source_mix.source_targets(sizes)
    slots = [r.source_no for r in source_mix.block_schedule(spark, sources).orderBy("slot").collect()]
    for at in range(0, len(slots) - 600, 600):
        counts = Counter(slots[at: at + 600])
        assert [counts[k] for k in (1, 2, 3)] == pytest.approx([100, 200, 300], abs=5)


def test_applied_mix_repeats_and_leaves_out(spark):
    docs = frame(spark, [(k, "w " * 100, s) for k, s in enumerate(["a"] * 30 + ["b"] * 3 + ["c"] * 20)])
    mixed = source_mix.apply_mix(spark, docs)
    assert mixed.columns == docs.columns
    counts = Counter(r.source for r in mixed.collect())
    assert counts["b"] == 9 and counts["a"] == pytest.approx(11, abs=2) and counts["c"] == pytest.approx(33, abs=2)
    assert source_mix.apply_mix(spark, docs.where("false")).count() == 0


def plain_repeated(words):
    windows = Counter(tuple(words[k: k + 3]) for k in range(len(words) - 2))
    return len({k + d for k in range(len(words) - 2) if windows[tuple(words[k: k + 3])] > 1 for d in range(3)})


@pytest.mark.parametrize("text", [
    "", " \n\t", "a b c", "a a a a", "a b c a b c", "é ü\n\né ü\n x #*$ <|>", "a b c d\r\na b c d\r\n", "one\x0btwo one two one two"])
def test_statistics_match_plain_version(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    assert line_quality.text_statistics(text.encode()) == (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        plain_repeated(words))


def test_repeated_words_match_plain_version_on_random_texts():
    pick = random.Random(1)
    for _ in range(200):
        words = [pick.choice([b"a", b"b", b"c", b"d", b"e"]) for _ in range(pick.randrange(40))]
        assert line_quality.repeated_words(words) == plain_repeated(words)


def test_recurring_lines_reject_depleted_documents_but_not_copies(spark):
    pick = random.Random(2)
    fresh = lambda n: " ".join(f"w{pick.randrange(10 ** 9)}" for _ in range(n))
    menu = "Home News Sport Weather " * 3
    rows = [(k, f"{fresh(9)}\n{menu}{k % 3}\n{fresh(70)}\n{menu}{k % 3}", "host") for k in range(90)]
    rows += [(100 + k, "\n".join(f"{fresh(1)}\n{menu}{m}" for m in range(3) for _ in range(3)), "host") for k in range(5)]
    article = "\n".join(fresh(20) for _ in range(5))
    rows += [(200 + k, article, "host") for k in range(60)] + [(300, None, None), (301, fresh(49), "host"), (302, fresh(50), None)]
    found = {r.doc_id: r for r in line_quality.judge_quality(spark, frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert all(found[k].kept and found[k].n_removed_words == 26 for k in range(90))
    assert not any(found[100 + k].kept for k in range(5))
    assert all(found[200 + k].kept for k in range(60))
    assert found[300].base_failed and found[301].base_failed and found[302].kept
    assert line_quality.drop_low_quality(spark, frame(spark, rows)).count() == 151


def test_blocks_of_recurring_lines_are_removed_whole_but_changed_copies_stay(spark):
    pick = random.Random(6)
    fresh = lambda n: " ".join(f"w{pick.randrange(10 ** 9)}" for _ in range(n))
    footer = "\n".join(fresh(10) for _ in range(8))
    article = [fresh(20) for _ in range(12)]
    rows = [(k, f"{fresh(30)}\n{footer}", "thin") for k in range(40)]
    rows += [(100 + k, f"{fresh(200)}\n{footer}", "full") for k in range(40)]
    rows += [(200 + k, "\n".join([*article[:6], fresh(5), *article[6:]]), "copies") for k in range(40)]
    found = {r.doc_id: r for r in line_quality.judge_quality(spark, frame(spark, rows)).collect()}
    assert all(found[k].n_removed_words == 80 and not found[k].kept for k in range(40))
    assert all(found[100 + k].n_removed_words == 80 and found[100 + k].kept for k in range(40))
    assert all(found[200 + k].kept for k in range(40))


def test_verdicts_do_not_depend_on_how_stored_tables_are_read(spark):
    pick = random.Random(4)
    rows = [(k, " ".join(f"w{pick.randrange(10 ** 9)}" for _ in range(k % 100)), "host") for k in range(400)]
    partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = line_quality.judge_quality(spark, frame(spark, rows).repartition(6))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # what more cores do to small tables
        assert all((r.n_words, r.kept) == (r.doc_id % 100, r.doc_id % 100 >= 50) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", partition_bytes)


def test_documents_without_ids_are_judged_and_mixed_one_by_one(spark):
    good = " ".join(f"w{k}" for k in range(100))
    docs = frame(spark, [(None, good, "a"), (None, "too short", "a"), (None, None, "a")])
    assert [r.text for r in line_quality.drop_low_quality(spark, docs).collect()] == [good]
    docs = frame(spark, [(None, f"{k} " * 100, s) for k, s in enumerate(["a"] * 30 + ["b"] * 3 + ["c"] * 20)])
    counts = Counter(r.source for r in source_mix.apply_mix(spark, docs).collect())
    assert counts["b"] == 9 and counts["a"] == pytest.approx(11, abs=2) and counts["c"] == pytest.approx(33, abs=2)
