"""Nearest-neighbour classification without comparing all pairs.

The features of a recording are correlated, so a few principal components tell most rows apart. The
training rows are cut along the leading ones into boxes of a few rows each. The distance from a point to
a box, measured along these components only, is never more than to any row inside. The search
therefore runs in two rounds:

1. Compare each test row with the training rows around it. The k-th smallest distance found is an upper
   bound.
2. Compare it with the rows of all boxes within the bound, and keep the k nearest. No other box can hold
   a closer row, so the result is exact.

Neighbouring boxes form a few dozen regions, whose borders are part of the query plan. A test row is sent
once to every region within its bound. There the task compares blocks of rows by matrix products and
returns only the nearest, so what is shuffled grows with the rows, not with the pairs. The approximate
variant leaves out regions that could improve the distance by a few percent at most.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Training rows in a box, on average.
BOX_ROWS = 16
#: Regions up to two million training rows; beyond that, one for every ``REGION_ROWS``.
REGIONS = 32
#: Training rows, and test rows, that one task compares at once; larger groups are dealt over several tasks.
REGION_ROWS = 65_536
TEST_ROWS = 131_072
#: Principal components along which boxes have borders.
AXES = 12
#: Halvings of the training rows along one component, at most.
MAX_HALVINGS = 10
#: The approximate distance is at most this many times the exact one.
TOLERANCE = 1.05
# Relative slack on the pruning test, so that rounding in the distances never drops a box.
SLACK = 1e-9
# The same for squared distances from matrix products, relative to the squared lengths of both rows.
PRODUCT_SLACK = 1e-12
# Test rows and boxes in one matrix product: small enough for the processor's cache.
BLOCK_TESTS, BLOCK_BOXES = 1024, 64

REGION = "struct<region: bigint, n: bigint>"
PAIR = "test_id bigint, test_label double, train_id bigint, train_label double, distance double"


def _squared_apart(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each place to the nearest point between the borders of each box, 0 inside."""
    apart = np.zeros((len(places), len(low)))
    for x, lo, hi in zip(places.T[:, :, None], low.T, high.T):
        apart += np.maximum(np.maximum(lo - x, x - hi), 0.0) ** 2
    return apart


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays, one row each."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _near_pairs(tests: np.ndarray, reach: np.ndarray, train: np.ndarray, box: np.ndarray, axes: np.ndarray,
                k: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of test and training rows, the latter sorted by box, whose box is within reach.

    With ``k``, only pairs within reach that may be among the k nearest of their test row.
    """
    starts = np.flatnonzero(np.r_[True, box[1:] != box[:-1]])
    ends, at = np.r_[starts[1:], len(box)], train @ axes.T
    low, high = np.minimum.reduceat(at, starts), np.maximum.reduceat(at, starts)
    lengths = np.einsum("ij,ij->i", train, train)
    for first in range(0, len(tests), BLOCK_TESTS):
        rows = tests[first:first + BLOCK_TESTS]
        places, squares, limit = rows @ axes.T, np.einsum("ij,ij->i", rows, rows), reach[first:first + BLOCK_TESTS] ** 2
        for b in range(0, len(starts), BLOCK_BOXES):
            boxes = slice(b, b + BLOCK_BOXES)
            apart = _squared_apart(places, low[boxes], high[boxes])
            within = apart <= (limit + SLACK * (limit + squares + 1.0))[:, None]
            mine, start, end = np.flatnonzero(within.any(axis=1)), starts[b], ends[boxes][-1]
            if not len(mine):
                continue
            if k is None:
                i, j = np.nonzero(np.repeat(within[mine], (ends - starts)[boxes], axis=1))
            else:
                size = squares[mine, None] + lengths[start:end]
                squared = size - 2.0 * (rows[mine] @ train[start:end].T)
                slack = PRODUCT_SLACK * size.max(axis=1)
                if k <= end - start:
                    kth = squared.min(axis=1) if k == 1 else np.partition(squared, k - 1, axis=1)[:, k - 1]
                    limit[mine] = np.minimum(limit[mine], np.maximum(kth, 0.0) + slack)
                i, j = np.nonzero(squared <= (limit[mine] * (1.0 + SLACK) + slack)[:, None])
            yield first + mine[i], start + j


def _comparison(axes: list[list[float]], k: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Pairs the test rows of a region with its training rows; see :meth:`BoxIndex.compared`."""

    def compare(tests: pa.Table, train: pa.Table) -> pa.Table:
        found = []
        if len(tests) and len(train):
            train = train.sort_by("box")
            points, others = _matrix(tests["features"]), _matrix(train["train_features"])
            ids, boxes = train["train_id"].to_numpy(), train["box"].to_numpy()
            along = np.array(axes, dtype=float).reshape(-1, points.shape[1])
            for i, j in _near_pairs(points, tests["reach"].to_numpy(), others, boxes, along, k):
                squared = np.zeros(len(i))
                for x, y in zip(points.T, others.T):
                    squared += (x[i] - y[j]) ** 2
                found.append((i, j, np.sqrt(squared)))
        i, j, distance = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        if k is not None and len(i):
            order = np.lexsort((ids[j], distance, i))
            i, j, distance = i[order], j[order], distance[order]
            rank = np.arange(len(i)) - np.searchsorted(i, i)
            i, j, distance = i[rank < k], j[rank < k], distance[rank < k]
        return pa.table({"test_id": tests["recording_id"].take(pa.array(i)), "test_label": tests["label"].take(pa.array(i)),
                         "train_id": train["train_id"].take(pa.array(j)), "train_label": train["train_label"].take(pa.array(j)),
                         "distance": pa.array(distance, pa.float64())})

    return compare


class BoxIndex:
    """The training rows in boxes along their leading principal components.

    ``members`` holds the rows with their ``box`` and ``region``. Of rows with equal features only the
    first ``k`` by id are kept, as no search for ``k`` neighbours returns more.
    """

    def __init__(self, train: DataFrame, k: int = 1, box_rows: int = BOX_ROWS, regions: int = REGIONS) -> None:
        copies = Window.partitionBy("features").orderBy("recording_id")
        # Stored once: the steps below each read the rows again.
        train = train.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k).drop("copy").checkpoint(eager=True)
        n = train.count()
        halvings = max(0, math.ceil(math.log2(max(1, n) / box_rows)))
        self.model = self._components(train) if halvings else None
        self.axes = self.model.pc.toArray().T.tolist() if self.model else []
        spread = self.model.explainedVariance.toArray().tolist() if self.model else []
        cuts, near = [0] * len(self.axes), [0] * len(self.axes)
        for number in range(halvings):
            open_ = [a for a in range(len(cuts)) if cuts[a] < MAX_HALVINGS]
            if not open_:
                break
            widest = max(open_, key=lambda a: spread[a] / 4 ** cuts[a])
            cuts[widest] += 1
            near[widest] += 2 ** (number + 1) <= max(regions, n / REGION_ROWS)
        placed = self.located(train)
        placed = placed.withColumn("place", self._place(placed, cuts)).select(
            *train.columns, "at", self._number("place", cuts, cuts).alias("box"), self._number("place", cuts, near).alias("region"))
        self.members = placed.drop("at")
        borders = [F.array(*[side(F.col("at")[a]) for a in range(len(self.axes))]).cast("array<double>").alias(name)
                   for name, side in (("lo", F.min), ("hi", F.max))]
        found = placed.groupBy("region").agg(F.count("*").alias("n"), *borders).collect()  # a few numbers per region
        self.regions = F.from_json(F.lit(json.dumps([{"region": r.region, "n": r.n} for r in found])), f"array<{REGION}>")
        self.borders = [np.array([r[side] for r in found], dtype=float).reshape(len(found), len(self.axes)) for side in ("lo", "hi")]
        #: Tasks over which the training rows of a region are dealt.
        self.pieces = max([1, *(-(-r.n // (4 * REGION_ROWS)) for r in found)])

    @staticmethod
    def _components(train: DataFrame) -> PCAModel:
        """The leading principal components and how much of the variance each explains."""
        size = len(train.first().features)
        return PCA(k=min(size, AXES), inputCol="vector", outputCol="found").fit(train.select(array_to_vector("features").alias("vector")))

    def located(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their place ``at`` along the principal components."""
        if not self.model:
            return rows.withColumn("at", F.array().cast("array<double>"))
        found = self.model.transform(rows.withColumn("vector", array_to_vector("features")))
        return found.withColumn("at", vector_to_array("found")).drop("vector", "found")

    def _place(self, placed: DataFrame, cuts: list[int]) -> Column:
        """How many of each component's cuts a row lies beyond; cuts part the rows evenly."""
        used = [a for a, n in enumerate(cuts) if n]
        found = placed.agg(*[F.percentile_approx(F.col("at")[a], [j / 2 ** cuts[a] for j in range(1, 2 ** cuts[a])]).alias(f"a{a}")
                             for a in used]).first() if used else {}
        borders = F.from_json(F.lit(json.dumps([list(found[f"a{a}"]) if a in used else [] for a in range(len(cuts))])), "array<array<double>>")
        return F.zip_with(borders, "at", lambda border, x: F.size(F.filter(border, lambda b: b < x)))

    @staticmethod
    def _number(place: str, cuts: list[int], kept: list[int]) -> Column:
        """One number for a place, exact to ``kept`` halvings of each component."""
        number = F.lit(0).cast("bigint")
        for a, (every, some) in enumerate(zip(cuts, kept)):
            if some:
                number = number * 2 ** some + F.shiftright(F.col(place)[a], every - some)
        return number

    def _regions_by_distance(self) -> Column:
        low, high = self.borders

        @F.pandas_udf("array<double>")
        def apart(at: pd.Series) -> pd.Series:
            places = np.array(at.tolist(), dtype=float).reshape(len(at), low.shape[1])
            return pd.Series(list(np.sqrt(_squared_apart(places, low, high))), dtype=object)

        return F.array_sort(F.zip_with(apart("at"), self.regions, lambda d, r: F.struct(
            d.alias("apart"), r["region"].alias("region"), r["n"].alias("n"))))

    def nearest_boxes(self, test: DataFrame, k: int) -> DataFrame:
        """Test rows with the nearest ``region``, or as many as hold ``k`` training rows."""
        state = F.struct(F.lit(0).cast("bigint").alias("n"), F.array().cast("array<bigint>").alias("regions"))
        near = F.aggregate(self._regions_by_distance(), state, lambda s, r: F.when(
            s["n"] < k, F.struct((s["n"] + r["n"]).alias("n"), F.array_append(s["regions"], r["region"]).alias("regions"))).otherwise(s))
        return test.withColumn("reach", F.lit(math.inf)).withColumn("region", F.explode(near["regions"]))

    def boxes_within(self, test: DataFrame) -> DataFrame:
        """Test rows with every ``region`` that can hold a training row within their ``bound``."""
        size = F.sqrt(sum((F.col("at")[a] * F.col("at")[a] for a in range(len(self.axes))), F.lit(0.0)))
        test = test.withColumn("reach", F.col("bound") + (F.col("bound") + size + 1.0) * SLACK)
        regions = F.transform(F.filter(self._regions_by_distance(), lambda r: r["apart"] <= F.col("reach")), lambda r: r["region"])
        return test.withColumn("region", F.explode(regions))

    def compared(self, test: DataFrame, k: int | None = None, parts: int = 1) -> DataFrame:
        """Test rows paired with the training rows of their region's boxes within ``reach``, with exact distances.

        With ``k``, each region only returns the k nearest of a test row. The test rows of a region are
        dealt over ``parts`` tasks.
        """
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        dealt = lambda n: F.pmod(F.xxhash64("recording_id"), F.lit(n)).cast("int")
        rows = test.select("recording_id", "label", "features", "reach", "region", dealt(parts).alias("part")).withColumn("piece", every(self.pieces))
        train = self.members.select(
            F.col("recording_id").alias("train_id"), F.col("label").alias("train_label"), F.col("features").alias("train_features"),
            "box", F.col("region").alias("train_region"), dealt(self.pieces).alias("train_piece"), every(parts).alias("train_part"))
        return rows.groupBy("region", "piece", "part").cogroup(train.groupBy("train_region", "train_piece", "train_part")).applyInArrow(
            _comparison(self.axes, k), PAIR)


def _k_nearest(pairs: DataFrame, k: int) -> DataFrame:
    """The k nearest training rows per test row, ties to the smaller training id."""
    order = Window.partitionBy("test_id").orderBy("distance", "train_id")
    return pairs.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= k)


def _parts(test: DataFrame) -> int:
    return max(1, -(-test.count() // TEST_ROWS))


def bounded(index: BoxIndex, test: DataFrame, k: int, parts: int = 1) -> DataFrame:
    """Test rows with a ``bound`` on the distance of their k-th neighbour, infinite if there are fewer rows."""
    test = index.located(test)
    found = _k_nearest(index.compared(index.nearest_boxes(test, k), k, parts), k).groupBy("test_id").agg(
        F.when(F.count("*") == k, F.max("distance")).alias("found"))
    return test.join(found, test["recording_id"] == found["test_id"], "left").withColumn(
        "bound", F.coalesce("found", F.lit(math.inf))).drop("test_id")


def k_nearest_neighbours(train: DataFrame, test: DataFrame, k: int = 1, box_rows: int = BOX_ROWS) -> DataFrame:
    """Exact k-nearest-neighbour vote: the label held by most of the k nearest training rows,
    a tie between labels giving 0.0.

    ``train`` and ``test`` have recording_id, label and features (array<double>).
    Columns: recording_id, label, prediction.
    """
    index, parts = BoxIndex(train, k, box_rows), _parts(test)
    exact = _k_nearest(index.compared(index.boxes_within(bounded(index, test, k, parts)), k, parts), k)
    votes = exact.groupBy("test_id").agg(
        F.count_if(F.col("train_label") == 1.0).alias("ones"), F.count_if(F.col("train_label") == 0.0).alias("zeros")
    )
    return test.join(votes, test["recording_id"] == votes["test_id"], "left").select(
        "recording_id",
        "label",
        F.when(F.col("ones") > F.col("zeros"), 1.0).otherwise(0.0).alias("prediction"),
    )


def approximate_nearest_neighbour(train: DataFrame, test: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """A training row at most ``tolerance`` times as far from each test row as the nearest one.

    Columns: recording_id, label, neighbour_id, distance (true distance), prediction.
    """
    index, parts = BoxIndex(train), _parts(test)
    test = index.located(test)
    first = _k_nearest(index.compared(index.nearest_boxes(test, 1), 1, parts), 1)
    reach = first.select(F.col("test_id").alias("recording_id"), (F.col("distance") / tolerance).alias("bound"))
    # Regions that cannot improve the distance enough are left out; in all others any closer row counts.
    within = index.boxes_within(test.join(reach, "recording_id")).withColumn("reach", F.col("reach") * tolerance)
    more = index.compared(within, 1, parts)
    best = _k_nearest(first.drop("_rank").unionByName(more), 1)
    return best.select(
        F.col("test_id").alias("recording_id"),
        F.col("test_label").alias("label"),
        F.col("train_id").alias("neighbour_id"),
        "distance",
        F.col("train_label").alias("prediction"),
    )


def constant_prediction(test: DataFrame, value: float = 0.0) -> DataFrame:
    """Every test row predicted as ``value`` (the legacy nearest-neighbour result)."""
    return test.select("recording_id", "label", F.lit(float(value)).alias("prediction"))


def single_cluster_centre(train: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The fixed point of one-cluster k-means: the mean of each feature over the training rows.

    Columns: position (1-based), feature, centre.
    """
    means = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)])
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"), F.col(f"m{i}").alias("centre"))
            for i, c in enumerate(columns)
        ]
    )
    return means.select(F.inline(rows))
