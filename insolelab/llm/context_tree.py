"""Context-tree weighting: a language model over bytes.

Each byte is coded as eight binary decisions. A decision's context is the bits of the byte so far and
the bytes before it, up to a depth. Every context keeps a Krichevsky-Trofimov estimate, and the tree
mixes the estimates of all depths: a context's weight says how well its own estimate explains the
training data compared with those of the longer contexts below it.

The counts come from the whole corpus and stay on the cluster, and so does the tree, which grows with
the corpus. It is worked out in shards: contexts that share their latest three bytes are in one shard,
and the few shorter ones are above all shards. Tasks that score texts hold the contexts seen most often.
Whatever else a text needs is looked up in the shards, so that its score is that of the whole tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPTH = 5
#: Sequences of context and byte of each depth that tasks hold, at most; the others are looked up.
MAX_SEQUENCES = 1 << 19
#: Contexts of fewer bytes than this are above the shards.
SHARD_DEPTH = 3
#: Sequences in a shard, on average.
SHARD_SEQUENCES = 200_000
#: Ends a text and stands before its start; no UTF-8 text holds this byte.
END = b"\xff"
#: Bytes of text that are worked on together.
CHUNK_BYTES = 1_000_000
#: Counted sequences that a task gathers before it merges them, and before it passes them on.
GATHERED = 1_000_000


class Tree(NamedTuple):
    """Contexts and the mixed probability that the next bit is 1, by depth; nodes are sorted."""

    nodes: list[np.ndarray]
    ones: list[np.ndarray]


class Shorter(NamedTuple):
    """The tree above the shards, and what its longest contexts pass on: the probability mixed so far,
    and the share that is left for longer contexts."""

    tree: Tree
    mixed: np.ndarray
    share: np.ndarray


def sequences(texts: Iterable[bytes], depth: int = DEPTH) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of the texts with the bytes before it, and the text's index, in bounded chunks.

    A sequence holds the byte in its highest place, then the bytes before it, the latest first.
    Each text ends with END. Long texts span several chunks.
    """
    parts: list[bytes] = []
    owners: list[int] = []
    size = 0
    for index, text in enumerate(texts):
        whole = END * depth + text + END
        for at in range(depth, len(whole), CHUNK_BYTES):
            parts.append(whole[at - depth: at + CHUNK_BYTES])
            owners.append(index)
            size += len(parts[-1])
            if size >= CHUNK_BYTES or len(parts) == 1 << 15:
                yield _sequences(parts, owners, depth)
                parts, owners, size = [], [], 0
    if parts:
        yield _sequences(parts, owners, depth)


def _sequences(parts: list[bytes], owners: list[int], depth: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    data = np.frombuffer(b"".join(parts), np.uint8)
    found = np.zeros(len(data) - depth, np.uint64)
    for back in range(depth + 1):
        found |= data[depth - back: len(data) - back].astype(np.uint64) << np.uint64(8 * (depth - back))
    own = np.ones(len(data), bool)
    for k in range(depth):
        own[np.cumsum(lengths) - lengths + k] = False
    return found[own[depth:]], np.repeat(np.array(owners, np.int64), lengths - depth)


def count_sequences(texts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``level``, ``sequence`` and ``count`` over all texts (binary column ``text``), for every
    context length from 0 to ``depth``, which is at most DEPTH."""
    if depth > DEPTH:
        raise ValueError(f"contexts of {depth} bytes do not fit; the longest have {DEPTH}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (t.as_py() for batch in batches for t in batch.column("text"))
        for values, counts in _merged(np.unique(found, return_counts=True) for found, _ in sequences(texts, depth)):
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)],
                                             names=["sequence", "count"])

    longest = texts.select("text").mapInArrow(run, "sequence long, count long").groupBy("sequence").agg(
        F.sum("count").alias("count"))
    levels = F.explode(F.array(*[
        F.struct(F.lit(d).alias("level"), F.shiftright("sequence", 8 * (depth - d)).alias("sequence")) for d in range(depth + 1)]))
    return longest.select(levels.alias("at"), "count").groupBy("at.level", "at.sequence").agg(F.sum("count").alias("count"))


def _merged(counted: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Add up counts of equal sequences, as far as they fit into GATHERED places."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for part in counted:
        parts.append(part)
        if sum(len(values) for values, _ in parts) >= GATHERED:
            parts = [_added(parts)]
            if len(parts[0][0]) >= GATHERED // 2:
                yield parts.pop()
    if parts:
        yield _added(parts)


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    values, place = np.unique(np.concatenate([v for v, _ in parts]), return_inverse=True)
    return values, np.bincount(place, np.concatenate([c for _, c in parts]), len(values)).astype(np.int64)


def is_frequent(counts: DataFrame, limit: int, by: list[str]) -> Column:
    """Whether a row is among those with the highest counts, at most ``limit`` for each value of ``by``.

    Counts are compared in steps of a quarter of a power of two; rows of one step stay or go together.
    The least count never falls from one value of ``by`` to the next. A longer sequence is at most as
    frequent as the shorter one in it, so the shorter ones of all that are frequent by level are frequent too.
    """
    steps = F.floor(4 * F.log2("count")).cast("int")
    left: dict[tuple, int] = {}
    least: dict[tuple, int] = {}
    for *key, step, rows in counts.groupBy(*by, steps.alias("step")).count().orderBy(F.desc("step")).collect():
        left[tuple(key)] = left.get(tuple(key), limit) - rows
        if left[tuple(key)] >= 0:
            least[tuple(key)] = step
    kept, step = F.lit(False), -1
    for key in sorted(left):
        if key not in least:
            break
        step = max(step, least[key])
        here = steps >= step
        for column, value in zip(by, key):
            here &= F.col(column) == value
        kept |= here
    return kept


def build_tree(levels: list[tuple[np.ndarray, np.ndarray]]) -> Tree:
    """The weighted tree from the sequences of every depth and their counts."""
    return _spread(_Counts(levels, 0), None).tree


class _Counts:
    """Binary contexts of consecutive depths with their zeros and ones, and how the tree weighs them.

    ``weight`` says how well each context explains its data, compared with the longer ones below it, and
    ``explained`` how likely all data is under each of the shortest contexts. Where the longest ones are
    continued in shards, ``below`` is what those explain.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], first: int, below: tuple[np.ndarray, np.ndarray] | None = None) -> None:
        self.nodes, self.zeros, self.ones = zip(*(_binary_counts(*level, first + d) for d, level in enumerate(levels)))
        self.above = [None, *(np.searchsorted(shorter, longer >> 8) for shorter, longer in zip(self.nodes, self.nodes[1:]))]
        self.weight = [np.ones(len(n)) for n in self.nodes]
        longer = None
        if below is not None:
            longer = np.bincount(np.searchsorted(self.nodes[-1], below[0]), below[1], len(self.nodes[-1]))
        for d in range(len(levels) - 1, -1, -1):
            self.explained = _block_log_probability(self.zeros[d], self.ones[d])
            if longer is not None:
                self.weight[d] = 1 / (1 + np.exp(np.clip(longer - self.explained, -700, 700)))
                self.explained = np.logaddexp(self.explained, longer) - np.log(2)
            if d:
                longer = np.bincount(self.above[d], self.explained, len(self.nodes[d - 1]))


def _spread(counts: _Counts, shorter: Shorter | None) -> Shorter:
    """From the shortest contexts down: the mixed estimate if a context is the longest that is known."""
    mixed, share, stop = np.zeros(len(counts.nodes[0])), np.ones(len(counts.nodes[0])), []
    if shorter is not None:
        place = np.searchsorted(shorter.tree.nodes[-1], counts.nodes[0] >> 8)
        mixed, share = shorter.mixed[place], shorter.share[place]
    for d, weight in enumerate(counts.weight):
        if d:
            mixed, share = mixed[counts.above[d]], share[counts.above[d]]
        mixed = mixed + share * weight * (counts.ones[d] + 0.5) / (counts.zeros[d] + counts.ones[d] + 1)
        share = share * (1 - weight)
        stop.append((mixed + share / 2).astype(np.float32))
    return Shorter(Tree(list(counts.nodes), stop), mixed, share)


def _by_level(table: pa.Table, levels: range) -> list[tuple[np.ndarray, np.ndarray]]:
    level, found, count = (table.column(c).to_numpy() for c in ("level", "sequence", "count"))
    return [(found[level == d], count[level == d]) for d in levels]


class ShardedTree:
    """The weighted tree of all counted sequences, from ``count_sequences``; ``counts`` must be stored."""

    def __init__(self, counts: DataFrame, depth: int = DEPTH, shard_sequences: int = SHARD_SEQUENCES) -> None:
        if not 0 < depth <= 5:
            raise ValueError("contexts have one to five bytes, as a sequence must fit into 48 bits")
        self.depth, self.inner = depth, range(SHARD_DEPTH, depth + 1)
        self.shards = max(1, -(-counts.where(F.col("level") >= SHARD_DEPTH).count() // shard_sequences))
        self.counts = counts.where(F.col("level") >= SHARD_DEPTH).withColumn("shard", self._shard(F.col("sequence"), F.col("level")))
        inner = self.inner

        def explain(table: pa.Table) -> pa.Table:
            found = _Counts(_by_level(table, inner), SHARD_DEPTH)
            nodes, place = np.unique(found.nodes[0] >> 8, return_inverse=True)
            return pa.table({"node": nodes, "explained": np.bincount(place, found.explained, len(nodes))})

        below = None
        if self.inner:
            # One row for each context of two bytes and bits of the next, at most 2 ** 24.
            rows = self.counts.groupBy("shard").applyInArrow(explain, "node long, explained double").toArrow()
            below = rows.column("node").to_numpy(), rows.column("explained").to_numpy()
        top = counts.where(F.col("level") < SHARD_DEPTH).toArrow()  # at most 2 ** 24 sequences of each level
        self.shorter = _spread(_Counts(_by_level(top, range(min(SHARD_DEPTH, depth + 1))), 0, below), None)

    def _shard(self, sequence: Column, level: Column | int) -> Column:
        """Sequences whose contexts share their latest bytes are in one shard."""
        shorter = F.call_function("shiftright", sequence, (8 * (F.lit(level) - SHARD_DEPTH)).cast("int"))
        return F.pmod(F.xxhash64(shorter.bitwiseAND((1 << 8 * SHARD_DEPTH) - 1)), F.lit(self.shards))

    def frequent(self, max_sequences: int = MAX_SEQUENCES) -> Tree:
        """The part of the tree that tasks hold: the contexts of the most frequent sequences."""
        if not self.inner:
            return self.shorter.tree
        shorter, inner = self.counts.sparkSession.sparkContext.broadcast(self.shorter), self.inner

        def pick(table: pa.Table) -> pa.Table:
            tree = _spread(_Counts(_by_level(table, inner), SHARD_DEPTH), shorter.value).tree
            wanted = _by_level(table.filter(table.column("held")), inner)
            parts = [(np.full(0, 0), np.full(0, 0), np.full(0, 0, np.float32))]
            for d, nodes, ones, held in zip(inner, tree.nodes, tree.ones, wanted):
                known = np.isin(nodes, _binary_counts(*held, d)[0])
                parts.append((np.full(known.sum(), d), nodes[known], ones[known]))
            level, node, one = (np.concatenate(p) for p in zip(*parts))
            return pa.table({"level": level, "node": node, "one": one})

        held = self.counts.withColumn("held", is_frequent(self.counts, max_sequences, ["level"]))
        table = held.groupBy("shard").applyInArrow(pick, "level long, node long, one float").toArrow()
        level, node, one = (table.column(c).to_numpy() for c in ("level", "node", "one"))
        nodes, ones = list(self.shorter.tree.nodes), list(self.shorter.tree.ones)
        for d in inner:
            here = np.flatnonzero(level == d)
            here = here[np.argsort(node[here])]
            nodes.append(node[here])
            ones.append(one[here])
        return Tree(nodes, ones)

    def look_up(self, wanted: DataFrame) -> DataFrame:
        """``sequence`` and the ``bits`` that the whole tree needs for its byte, for distinct sequences of full depth."""
        shorter, inner = self.counts.sparkSession.sparkContext.broadcast(self.shorter), self.inner

        def find(counted: pa.Table, asked: pa.Table) -> pa.Table:
            found = asked.column("sequence").to_numpy()
            nodes, ones = list(shorter.value.tree.nodes), list(shorter.value.tree.ones)
            if len(counted) and len(found):
                tree = _spread(_Counts(_by_level(counted, inner), SHARD_DEPTH), shorter.value).tree
                nodes, ones = nodes + tree.nodes, ones + tree.ones
            elif inner:
                nodes, ones = nodes + [np.zeros(0, np.int64)] * len(inner), ones + [np.zeros(0, np.float32)] * len(inner)
            return pa.table({"sequence": found, "bits": code_lengths(Tree(nodes, ones), found)[0]})

        wanted = wanted.withColumn("shard", self._shard(F.col("sequence"), self.depth) if self.inner else F.lit(0).cast("long"))
        return self.counts.groupBy("shard").cogroup(wanted.groupBy("shard")).applyInArrow(find, "sequence long, bits double")


def _binary_counts(found: np.ndarray, count: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary contexts (bits of the byte so far, then the bytes before) with their zeros and ones."""
    byte, before = found >> (8 * depth), found & ((1 << 8 * depth) - 1)
    parts = []
    for bit in range(8):
        nodes, place = np.unique((((1 << bit) | (byte >> (8 - bit))) << (8 * depth)) | before, return_inverse=True)
        one = (byte >> (7 - bit)) & 1
        total, ones = np.bincount(place, count, len(nodes)), np.bincount(place, count * one, len(nodes))
        parts.append((nodes, total - ones, ones))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps further up where it is accurate."""
    up = x + 8
    steps = np.zeros_like(x)
    for k in range(8):
        steps += np.log(x + k)
    return (up - 0.5) * np.log(up) - up + 0.5 * np.log(2 * np.pi) + 1 / (12 * up) - 1 / (360 * up ** 3) - steps


def _block_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The Krichevsky-Trofimov probability of the zeros and ones, as a natural logarithm."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def code_lengths(tree: Tree, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits needed for the byte of every sequence, and whether the tree holds its whole context for all of them.

    A context that is not in the tree is shortened.
    """
    depth = len(tree.nodes) - 1
    byte, before = found >> (8 * depth), found & ((1 << 8 * depth) - 1)
    bits, whole = np.zeros(len(found)), np.ones(len(found), bool)
    for bit in range(8):
        start = (1 << bit) | (byte >> (8 - bit))
        one = np.full(len(found), 0.5)
        open_ = np.arange(len(found))
        for d in range(depth, -1, -1):
            nodes = tree.nodes[d]
            if len(nodes) and len(open_):
                wanted = (start[open_] << (8 * d)) | (before[open_] >> (8 * (depth - d)))
                place = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
                known = nodes[place] == wanted
                one[open_[known]] = tree.ones[d][place[known]]
                open_ = open_[~known]
            if d == depth:
                whole[open_] = False
        bits -= np.log2(np.where((byte >> (7 - bit)) & 1, one, 1 - one))
    return bits, whole


class Coded(NamedTuple):
    """Bits for each text but for the sequences that are not in the tree as a whole: those, and their texts."""

    bits: np.ndarray
    owners: np.ndarray
    sequences: np.ndarray
    times: np.ndarray


def text_code_lengths(tree: Tree, texts: list[bytes]) -> Coded:
    """Bits that the model needs for each text, its end included, as far as the tree holds its contexts."""
    total = np.zeros(len(texts))
    missing = [np.zeros((0, 3), np.int64)]
    for found, owner in sequences(texts, len(tree.nodes) - 1):
        # Equal sequences need equal bits, so each is looked up once. Sorting them together with the
        # place of their text keeps the way back.
        first = owner[0]
        joined = np.sort((found << np.uint64(16)) | (owner - first).astype(np.uint64))
        found, owner = (joined >> np.uint64(16)).astype(np.int64), (joined & np.uint64(0xFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        bits, whole = code_lengths(tree, found[starts])
        size = np.diff(np.append(starts, len(found)))
        sums = np.bincount(owner, np.repeat(np.where(whole, bits, 0.0), size))
        total[first: first + len(sums)] += sums
        rare = joined[np.repeat(~whole, size)]
        if len(rare):
            rare, times = np.unique(rare, return_counts=True)
            missing.append(np.column_stack([(rare & np.uint64(0xFFFF)).astype(np.int64) + first, (rare >> np.uint64(16)).astype(np.int64), times]))
    table = np.concatenate(missing)
    table = table[np.argsort(table[:, 0], kind="stable")]
    return Coded(total, table[:, 0], table[:, 1], table[:, 2])
