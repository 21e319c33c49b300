"""Exact and near-duplicates against brute force on small rows."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from insolelab.llm import exact_dedup, simhash_groups
from insolelab.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, part string, chunks string, copy_no int"


def frame(spark, texts, first=0):
    return spark.createDataFrame([(k + first, t, None, "x", "y", 7) for k, t in enumerate(texts)], SCHEMA)


def long_text(seed, words=3000):
    pick = random.Random(seed)
    return " ".join(pick.choice(["alpha", "beta.", "gamma", "delta", "eps!"]) for _ in range(words))


TEXTS = ["", None, " ", "a b", "a \t\n b", "a  b ", "a b ", long_text(1), long_text(1).replace(" ", "\n"), long_text(2),
         long_text(1) + "x", "x" * 20000, "x" * 20000, "x" * 20001, "é ü", "é ü"]


def test_exact_duplicates_match_brute_force(spark):
    rows = exact_dedup.exact_duplicates(spark, frame(spark, TEXTS)).collect()
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    assert len(rows) == len(TEXTS)
    for row in rows:
        same = [k for k, t in enumerate(normal) if t == normal[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (same[0], len(same), same[0] == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(normal[row.doc_id].encode()).hexdigest()


def test_exact_duplicates_count_repeated_rows_and_null_ids_once(spark):
    docs = frame(spark, ["a", "a", "b"]).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    docs = docs.unionByName(docs)
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(spark, docs).collect()}
    assert rows == {(None, 1, 2, False), (1, 1, 2, True), (2, 2, 1, True)}
    kept = exact_dedup.drop_exact_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_chunks_sharing_a_short_identifier_stay_apart(spark):
    digests = [bytes(8) + bytes([k]) * 24 for k in (1, 2, 1)]  # made up: real digests do not collide
    rows = spark.createDataFrame([(k, str(k), 0, bytearray(d)) for k, d in enumerate(digests)],
                                 "doc_id long, text_sha256 string, position int, digest binary")
    first, second, third = [bytes(r.recipe[0]) for r in exact_dedup.chunk_recipes(rows).orderBy("doc_id").collect()]
    assert first == third != second


def test_empty_table(spark):
    none = frame(spark, ["a"]).where("false")
    assert exact_dedup.exact_duplicates(spark, none).count() == 0
    assert simhash_groups.near_duplicates(spark, none).count() == 0


def plain_fingerprint(text, width=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[k: k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_matches_plain_version(text):
    assert simhash_groups.fingerprint((text or "").encode()) == plain_fingerprint(text)


def groups_by_brute_force(values, distance):
    label = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= distance and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("crowded", [1, 5, 64])
def test_links_connect_the_same_groups_as_all_pairs(spark, distance, crowded):
    pick = random.Random(distance)
    values = [pick.getrandbits(64) for _ in range(12)]
    for _ in range(120):  # chains of close values
        values.append(pick.choice(values) ^ sum({1 << pick.randrange(64) for _ in range(pick.randrange(5))}))
    values = list(dict.fromkeys(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash_groups.fingerprint_links(spark, spark.createDataFrame([(v,) for v in signed], "fingerprint long"),
                                             distance, crowded)
    found = {r.node: r.component for r in connected_components(spark, links).collect()}
    labels = groups_by_brute_force(values, distance)
    pairs = {(label, found.get(v, v)) for label, v in zip(labels, signed)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_near_duplicates_name_the_smallest_id(spark):
    text = long_text(5)
    docs = frame(spark, [text + " tail", "other words here", text, None, "", "OTHER words here"], first=10)
    rows = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups.near_duplicates(spark, docs).collect()}
    assert rows[12][1] == 10 and rows[15][1] == 11 and rows[14] == ("0" * 16, 13)
    assert rows[10][0] == f"{plain_fingerprint(text + ' tail'):016x}"
    assert {r.doc_id for r in simhash_groups.drop_near_duplicates(spark, docs).collect()} == {10, 11, 13}


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(spark, links).select("component").distinct().count() == 1


def test_different_texts_under_a_missing_or_repeated_id_all_stay(spark):
    texts = sorted(long_text(k, 60) + f" {k}" for k in range(20, 32))
    for doc_id in (F.lit(None).cast("long"), F.lit(7).cast("long")):
        docs = frame(spark, texts + texts[:3]).withColumn("doc_id", doc_id)
        for drop in (exact_dedup.drop_exact_duplicates, simhash_groups.drop_near_duplicates):
            assert sorted(r.text for r in drop(spark, docs).collect()) == texts


def test_the_row_that_stays_does_not_depend_on_row_order(spark):
    docs = frame(spark, ["same"] * 30).withColumn("part", F.col("doc_id").cast("string")).withColumn("doc_id", F.lit(1).cast("long"))
    kept = {exact_dedup.drop_exact_duplicates(spark, docs.orderBy(order)).first().part for order in (F.asc("part"), F.desc("part"))}
    assert len(kept) == 1
