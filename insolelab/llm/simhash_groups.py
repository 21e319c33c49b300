"""Near-duplicates by SimHash fingerprints and the generalised pigeonhole principle.

A document's 64-bit fingerprint holds, for each bit, the majority over the hashes of its word
shingles. Fingerprints within a few bits of each other are linked, and linked documents form groups.

To find the links, the 64 bits are grouped into partitions of correlated bits. If two fingerprints
differ in at most ``d`` bits, they differ in at most ``t_i`` bits of some partition ``i``, for any
thresholds that add up to ``d - partitions + 1`` (-1 skips a partition). Dynamic programming picks
the thresholds with the lowest estimated number of candidates. Documents then probe the values
within the threshold, and candidates are verified on all bits.

Values shared by very many fingerprints would give a quadratic number of candidates. Fingerprints
with such a value meet in the middle instead: two fingerprints differ in at most ``d`` bits exactly
when some value lies within half of ``d`` of both, so each lists the values around it. That work is
proportional to their number and finds the same links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.functions.joins import spread_lookup
from insolelab.llm.components import connected_components
from insolelab.llm.texts import document_key, keep_documents, stored, text_bytes

BITS = 64
SEED = 42
#: A value with more fingerprints than this is handled by meeting in the middle.
CROWDED = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text: bit ``b`` is set if over half of all shingle hashes have it.

    A-Z count as a-z. Fewer words than a shingle holds are hashed as one; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - width + 1]
    ends = ends[width - 1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 1_000_000):
        spans = zip(starts[at: at + 1_000_000].tolist(), ends[at: at + 1_000_000].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], dtype="<u8")
        lanes = hashes.view(np.uint8).reshape(-1, 8)
        ones += np.concatenate([np.bincount(lanes[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _key() -> Column:
    return document_key(F.col("doc_id"), F.col("text"))


def document_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``document_key`` and ``fingerprint`` (a signed 64-bit number) of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("document_key"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "document_key", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), _key().alias("document_key"), text_bytes().alias("text")).mapInArrow(
        run, "doc_id long, document_key string, fingerprint long")


def bit_statistics(fingerprints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits ``i`` and ``j`` both set, as a 64 x 64 matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
            total += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())],
                                         names=["cell", "both"])

    cells = fingerprints.select("fingerprint").mapInArrow(run, "cell long, both long")
    matrix = np.zeros(BITS * BITS, np.int64)
    for cell, both in cells.groupBy("cell").agg(F.sum("both")).collect():
        matrix[cell] = both
    return matrix.reshape(BITS, BITS)


def group_bits(both: np.ndarray, n: int, partitions: int) -> list[list[int]]:
    """Split the bits into partitions of nearly equal size, correlated bits together."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tied = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for k in range(partitions):
        size = BITS // partitions + (k < BITS % partitions)
        group = [max(free, key=lambda b: tied[b, free].sum())]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: tied[b, group].sum()))
            free.remove(group[-1])
        groups.append(group)
    return groups


def plan_search(both: np.ndarray, n: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Partitions of the bits with their thresholds, for the lowest estimated cost.

    The cost counts the values to probe and the pairs expected to share one. A pair agrees in a bit
    with the probability that the bit's frequency gives, raised by what agreement in the bit before
    it, with which it is correlated, already tells.
    """
    n = max(n, 1)
    share = np.diag(both) / n

    def agrees(bit: int, before: int | None) -> float:
        alone = share[bit] ** 2 + (1 - share[bit]) ** 2
        if before is None:
            return alone
        joint = both[bit, before] / n
        cells = (joint, share[bit] - joint, share[before] - joint, 1 - share[bit] - share[before] + joint)
        return min(1.0, sum(c * c for c in cells) / (share[before] ** 2 + (1 - share[before]) ** 2))

    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for partitions in range(1, max_distance + 3):
        groups = group_bits(both, n, partitions)
        budget = max_distance - partitions + 1
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in groups:
            apart = np.zeros(max_distance + 1)
            apart[0] = 1.0
            for bit, before in zip(group, [None, *group]):
                same = agrees(bit, before)
                apart = apart * same + np.concatenate([[0.0], apart[:-1]]) * (1 - same)
            costs = {-1: 0.0}
            for t in range(max_distance + 1):
                costs[t] = n * sum(comb(len(group), k) for k in range(t + 1)) + n * n / 2 * apart[: t + 1].sum()
            longer: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for used, (cost, chosen) in plans.items():
                for t, more in costs.items():
                    if used + t not in longer or cost + more < longer[used + t][0]:
                        longer[used + t] = (cost + more, [*chosen, (group, t)])
            plans = longer
        if budget in plans and (best is None or plans[budget][0] < best[0]):
            best = plans[budget]
    assert best is not None
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _around(bits: list[int], radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of the given bits."""
    return [_signed(flips) for k in range(radius + 1) for flips in combinations(bits, k)]


def fingerprint_links(spark: SparkSession, fingerprints: DataFrame, max_distance: int = 2,
                      crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that differ in at most ``max_distance`` bits.

    All pairs within the distance are linked, directly or through others within the distance.
    ``fingerprints`` has one row per distinct value in the column ``fingerprint``.
    """
    plan = plan_search(bit_statistics(fingerprints), fingerprints.count(), max_distance)
    probes = F.array(*[
        F.struct(F.lit(k).alias("partition"), F.lit(_signed(bits)).alias("mask"), F.lit(flip).alias("flip"))
        for k, (bits, threshold) in enumerate(plan) if threshold >= 0 for flip in _around(bits, threshold)])
    probed = fingerprints.select("fingerprint", F.explode(probes).alias("probe")).select(
        "fingerprint", "probe.partition", (F.col("probe.flip") == 0).alias("own"),
        F.col("fingerprint").bitwiseXOR(F.col("probe.flip")).bitwiseAND(F.col("probe.mask")).alias("value"))
    place = ["partition", "value"]
    busy = probed.groupBy(*place).count().where(F.col("count") > crowded)
    marked = stored(spark, spread_lookup(probed, busy, place, spread_by="fingerprint"), "fingerprint-probes")

    quiet = marked.where(F.isnull("count"))
    found = quiet.select(*place, F.col("fingerprint").alias("a")).join(
        quiet.where("own").select(*place, F.col("fingerprint").alias("b")), place)
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = found.where((F.col("a") != F.col("b")) & (distance <= max_distance)).select("a", "b")
    rest = marked.where(F.isnotnull("count")).select("fingerprint").distinct()
    return found.unionByName(_links_by_middle(rest, max_distance))


def _links_by_middle(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all fingerprints within ``max_distance``, through the values between them.

    Every fingerprint lists the values up to half the distance away. For an odd distance the two
    halves differ, so a value links those at the longer half only to one at the shorter half.
    """
    short, long = max_distance // 2, (max_distance + 1) // 2
    flips = F.array(*[F.struct(F.lit(m).alias("flip"), F.lit(bin(m & (2 ** BITS - 1)).count("1") <= short).alias("near"))
                      for m in _around(list(range(BITS)), long)])
    middles = fingerprints.select("fingerprint", F.explode(flips).alias("to")).select(
        F.col("fingerprint").bitwiseXOR(F.col("to.flip")).alias("middle"), "fingerprint", "to.near")
    meeting = middles.groupBy("middle").agg(
        F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("a"), F.collect_set("fingerprint").alias("others"))
    return meeting.where(F.isnotnull("a") & (F.size("others") > 1)).select("a", F.explode("others").alias("b")).where(
        "a != b").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per row of ``docs``:
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` in the group. Texts without words, null texts among them, have the fingerprint zero
    and are linked like any other. Repeated rows share a group. A null id is never the smallest
    unless its group has no other. An empty table gives an empty result.
    """
    return _grouped(spark, docs, shingle_words, max_distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(spark: SparkSession, docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Every row's ``doc_id``, ``document_key``, ``fingerprint``, ``component`` (one value for each
    group) and ``component_id``."""
    rows = stored(spark, document_fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(spark, rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-values")
    groups = connected_components(spark, fingerprint_links(spark, distinct, max_distance))
    member = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    member = stored(spark, member, "fingerprint-groups")
    first = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = spread_lookup(member.select("fingerprint", "component"), first, ["component"], spread_by="fingerprint")
    return spread_lookup(rows, named, ["fingerprint"], spread_by="document_key")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns as they were."""
    # The smallest id stays, and of several rows with that id the one with the smallest key.
    firsts = _grouped(spark, docs, shingle_words, max_distance).where(
        F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(F.min("document_key").alias("document_key"))
    return keep_documents(docs, _key(), firsts, once=True)
