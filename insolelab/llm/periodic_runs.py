"""Passages that repeat themselves: runs of words with a period.

A run is a stretch of words in which every word equals the one a period later, as in a sentence that a
broken page prints again and again. Periods may be as long as half the text, so comparing a text with
itself at every distance is out of the question.

Short periods are found by such direct comparison. Longer ones are found by minimizers on several
scales. A block of words is represented by its hash, and a window by the smallest hash of the blocks
in it. Inside a run, the window one period later holds the same blocks, so both have the same smallest
hash, one period apart. Equal window minima at a distance that fits the scale are thus candidates. Each
is checked on the words and extended to the whole run.

Blocks that repeat within themselves occur so often that pairing them all would take too long. They lie
in stretches of a short period, and of two such stretches only the ends can belong to each other, or,
where the stretches touch, distances that differ by their short period.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insolelab.llm.texts import text_bytes

#: A run has at least this many words, and at least two periods.
MIN_LENGTH = 12
#: Words in a block on the smallest scale. Periods below twice as many are compared directly.
FIRST_BLOCK = 16
#: Words of several texts that are searched together.
SEARCHED_WORDS = 500_000
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX[0]
    return values ^ (values >> np.uint64(29))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    size = -(-len(values) // width) * width
    blocks = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(onward[:count], upto[width - 1: width - 1 + count])


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the smallest of some window of ``width`` blocks."""
    minima = _window_minima(hashes, width)
    # A place is chosen if the largest minimum of the windows that hold it is its own hash.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), minima, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero(~_window_minima(~padded, width) == hashes)


def _matching(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The stretch of places around ``at`` whose words equal those ``lag`` later; empty if ``at`` itself differs."""
    end, step = at, 64
    while end < len(words) - lag:
        differs = words[end: min(end + step, len(words) - lag)] != words[end + lag: end + lag + step]
        if differs.any():
            end += int(differs.argmax())
            break
        end, step = end + len(differs), 4 * step
    if end == at:
        return at, at
    start, step = at, 64
    while start > 0:
        low = max(0, start - step)
        differs = (words[low:start] != words[low + lag: start + lag])[::-1]
        if differs.any():
            start -= int(differs.argmax())
            break
        start, step = low, 4 * step
    return start, end


def _short_periods(words: np.ndarray, below: int) -> Iterator[np.ndarray]:
    """Runs with periods under ``below``: start, end and period."""
    for lag in range(1, min(below, len(words))):
        equal = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
        borders = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2)
        borders = borders[borders[:, 1] - borders[:, 0] >= lag]
        yield np.column_stack([borders[:, 0], borders[:, 1] + lag, np.full(len(borders), lag)])


def _candidates(words: np.ndarray, places: np.ndarray, values: np.ndarray, block: int) -> set[tuple[int, int]]:
    """Distances of two to four blocks at which equal blocks stand: (distance, place)."""
    order = np.lexsort((places, values))
    places, values = places[order], values[order]
    near = (values[1:] == values[:-1]) & (np.diff(places) < 4 * block)
    if not near.any():
        return set()
    useful = np.concatenate([near, [False]]) | np.concatenate([[False], near])
    places, values = places[useful], values[useful]
    # Equal blocks at less than a quarter of their length have that distance as a period.
    inside = (values[1:] == values[:-1]) & (np.diff(places) <= block // 4)
    first = np.flatnonzero(np.concatenate([[True], ~inside]))
    last = np.append(first[1:], len(places)) - 1
    values, periods = values[first], np.where(last > first, places[np.minimum(first + 1, last)] - places[first], 0)
    first, last = places[first], places[last]
    found: set[tuple[int, int]] = set()
    step = 1
    while True:  # each group of places with its next, then with the one after it, and so on
        pairs = np.flatnonzero((values[step:] == values[:-step]) & (first[step:] - last[:-step] < 4 * block))
        if not len(pairs):
            return found
        single = (periods[pairs] == 0) & (periods[pairs + step] == 0)
        alone = pairs[single]
        distance = first[alone + step] - first[alone]
        fits = distance >= 2 * block
        found.update(zip(distance[fits].tolist(), first[alone[fits]].tolist()))
        for a in pairs[~single].tolist():
            b = a + step
            found.update(_aligned(words, int(first[a]), int(first[b]), int(periods[a] or periods[b]), block))
        step += 1


def _aligned(words: np.ndarray, a: int, b: int, period: int, block: int) -> Iterator[tuple[int, int]]:
    """Candidates from two stretches of a short period, which hold equal blocks at ``a`` and ``b``."""
    (start, end), (start_b, end_b) = _matching(words, a, period), _matching(words, b, period)
    if start == start_b:
        return
    distances = {end_b - end, start_b - start}
    if end + period >= start_b:
        distances.update(range(2 * block + (b - a) % period - 2 * block % period, 4 * block, period))
    for distance in distances:
        if 2 * block <= distance < 4 * block:
            # A place of the first stretch whose partner lies in the second.
            yield distance, max(start, start_b - distance)


def find_runs(words: np.ndarray, longest: int | None = None, min_length: int = MIN_LENGTH) -> np.ndarray:
    """All runs in a sequence of numbers, one row each: start, end and smallest period, sorted.

    ``longest`` bounds the length of the runs, where it is known.
    """
    longest = len(words) if longest is None else longest
    parts = [np.zeros((0, 3), np.int64), *_short_periods(words, min(2 * FIRST_BLOCK, longest // 2 + 1))]
    hashes, block = _mixed(words.astype(np.uint64) + _MIX[1]), 1
    while 4 * block <= longest:
        if block >= FIRST_BLOCK:
            places = _minimizers(hashes, block)
            done: dict[int, int] = {}
            for distance, place in sorted(_candidates(words, places, hashes[places], block)):
                if place < done.get(distance, 0):
                    continue
                start, end = _matching(words, place, distance)
                done[distance] = end
                if end - start >= distance:
                    parts.append(np.array([[start, end + distance, distance]]))
        hashes = _mixed(hashes[:-block] * _MIX[1] + hashes[block:])
        block *= 2
    runs = np.concatenate(parts)
    runs = runs[runs[:, 1] - runs[:, 0] >= min_length]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a period gives the same stretch again.
    new = np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[: len(runs)]
    return runs[new]


def repeated_words(runs: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words some run contains after its first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _searched(texts: list[list[bytes]], min_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The runs of every text (start, length and period) and its repeated words, in order of the texts."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    joined = np.empty(int(sizes.sum()) + len(sizes), np.int64)
    numbers: dict[bytes, int] = {}
    for k, (words, at) in enumerate(zip(texts, starts.tolist())):
        joined[at: at + len(words)] = [numbers.setdefault(w, len(numbers)) for w in words]
        joined[at + len(words)] = -1 - k  # a border that equals nothing else, so no run crosses it
    runs = find_runs(joined, int(sizes.max(initial=0)), min_length)
    again = repeated_words(runs, len(joined))
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(joined)))
    for k, at in enumerate(starts.tolist()):
        own = runs[bounds[k]: bounds[k + 1]]
        yield np.column_stack([own[:, 0] - at, own[:, 1] - own[:, 0], own[:, 2]]), again[at: at + sizes[k]]


def _groups(texts: Iterator[list[bytes]]) -> Iterator[list[list[bytes]]]:
    """Consecutive texts, as many as are searched together; a longer text stands alone."""
    group: list[list[bytes]] = []
    size = 0
    for words in texts:
        if group and size + len(words) > SEARCHED_WORDS:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def collapse_runs(spark: SparkSession, docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Find the periodic runs of every text, and leave each run's first period only.

    Words are separated by ASCII white space. A run has at least ``min_length`` words and two periods,
    and cannot be extended. Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (``start`` as a word number from 0,
    ``length`` and ``period``, sorted by start and period) and ``text``, the words left, joined by one
    space. A null or empty text has no runs and gives an empty text. An empty table gives no rows.
    """
    names = ["start", "length", "period"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py().split() for t in batch.column("text")]
            parts, ends, left = [np.zeros((0, 3), np.int64)], [0], []
            for group in _groups(iter(texts)):
                for words, (runs, again) in zip(group, _searched(group, min_length)):
                    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
                    parts.append(runs)
                    ends.append(ends[-1] + len(runs))
                    left.append(b" ".join(compress(words, (~again).tolist()) if len(runs) else words))
            flat = np.concatenate(parts)
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(flat[:, k]) for k in range(3)], names=names))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), found, pa.array(left, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
