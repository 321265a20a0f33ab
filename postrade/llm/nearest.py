"""Approximate nearest neighbours by low-dimensional projections.

Vectors are projected onto a few random directions drawn from the normal distribution,
which is stable: the ratio of projected to true distance then follows a chi-square law
whatever the data. A kd-tree over the projections hands out neighbours by rising
projected distance; each is verified on its original vector, until the law says that a
vector nearer than the k-th best would, with the wanted probability, have come already.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

N_PROJECTIONS = 32
LEAF_ROWS = 128
# Vectors verified between two stopping tests.
STEP_ROWS = 64
# Probability with which a nearer vector would already have been seen.
CONFIDENCE = 0.95
# Vectors in one tree, and queries searched in it together.
BLOCK_ROWS = 8192
QUERY_ROWS = 4096


def chi_square_below(x: float, degrees: int) -> float:
    """Probability that a chi-square value with an even number of degrees is below x."""
    term = total = 1.0
    for i in range(1, degrees // 2):
        term *= x / 2 / i
        total += term
    return 1.0 - float(np.exp(-x / 2)) * total


def stopping_ratio(confidence: float = CONFIDENCE, degrees: int = N_PROJECTIONS) -> float:
    """Squared projected over squared true distance that holds with this confidence."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_below(middle, degrees) < confidence else (low, middle)
    return high


class ProjectionTree:
    """A kd-tree over the projections of some vectors, kept as nested boxes."""

    def __init__(self, projected: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.points = projected
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.below: list[tuple[int, int] | np.ndarray] = []
        self._add(np.arange(len(projected)), leaf_rows)

    def _add(self, rows: np.ndarray, leaf_rows: int) -> int:
        points, node = self.points[rows], len(self.below)
        self.low.append(points.min(0))
        self.high.append(points.max(0))
        self.below.append(rows)
        widths = self.high[node] - self.low[node]
        if len(rows) > leaf_rows and widths.max() > 0:
            axis = int(widths.argmax())
            order = rows[np.argpartition(points[:, axis], len(rows) // 2)]
            half = len(rows) // 2
            self.below[node] = (self._add(order[:half], leaf_rows), self._add(order[half:], leaf_rows))
        return node

    def neighbours(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """All rows in order of their squared projected distance, a few at a time. Each few
        come with the least of these distances, a bound for all rows still to come."""

        def distance(node: int) -> float:
            gap = np.maximum(0, np.maximum(self.low[node] - query, query - self.high[node]))
            return float(gap @ gap)

        waiting = [(distance(0), 0)]
        # Rows of opened leaves that something still in the tree may come before.
        held: list[tuple[np.ndarray, np.ndarray]] = []
        nearest = np.inf
        while waiting or held:
            bound = waiting[0][0] if waiting else np.inf
            if held and nearest <= bound:
                distances, rows = map(np.concatenate, zip(*held))
                ready = distances <= bound
                order = np.argsort(distances[ready])
                near, near_rows = distances[ready][order], rows[ready][order]
                held = [] if ready.all() else [(distances[~ready], rows[~ready])]
                nearest = held[0][0].min() if held else np.inf
                for i in range(0, len(near), STEP_ROWS):
                    yield float(near[i]), near_rows[i : i + STEP_ROWS]
                continue
            _, node = heapq.heappop(waiting)
            if isinstance(self.below[node], tuple):
                for child in self.below[node]:
                    heapq.heappush(waiting, (distance(child), child))
            else:
                gaps = self.points[self.below[node]] - query
                distances = np.einsum("ij,ij->i", gaps, gaps)
                held.append((distances, self.below[node]))
                nearest = min(nearest, distances.min())


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float = CONFIDENCE) -> Iterator[tuple[int, int, float]]:
    """(query id, id, distance) of each query's k nearest vectors in one block, other than
    its own row. Equal distances go to smaller ids."""
    # Copies of a vector share one point; only the k + 1 smallest ids can be among k.
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    points, copy_of = np.unique(vectors, axis=0, return_inverse=True)
    by_point = np.argsort(copy_of.ravel(), kind="stable")
    first = np.searchsorted(copy_of.ravel()[by_point], np.arange(len(points) + 1))
    directions = np.random.default_rng(11).standard_normal((vectors.shape[1], N_PROJECTIONS))
    tree, limit = ProjectionTree(points @ directions), stopping_ratio(confidence)
    for query_id, query, projected in zip(query_ids.tolist(), queries, queries @ directions):
        best: list[tuple[float, int]] = []
        for bound, rows in tree.neighbours(projected):
            if len(best) == k and bound > limit * best[-1][0] ** 2:
                break
            gaps = points[rows] - query
            distances = np.sqrt(np.einsum("ij,ij->i", gaps, gaps))
            near = distances <= best[-1][0] if len(best) == k else np.ones(len(rows), bool)
            for row, distance in zip(rows[near].tolist(), distances[near].tolist()):
                copies = ids[by_point[first[row] : min(first[row + 1], first[row] + k + 1)]].tolist()
                best.extend((distance, i) for i in copies if i != query_id)
            best = sorted(best)[:k]
        for distance, i in best:
            yield query_id, i, distance


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, confidence: float = CONFIDENCE) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k nearest vectors, nearest first.

    Both tables have ``vec_id`` and ``embedding``; a query is not its own neighbour. The
    score is the Euclidean distance in double precision; ties go to the smaller id. Rows
    whose vector is null, empty, zero, of another length than most, or holds a null or
    non-finite number take no part, nor do rows without an id. Fewer candidates than k
    give fewer rows, an empty table gives none.

    Vectors are hashed into blocks, each with its own tree, and queries into sets; every
    set meets every block in a task of its own, so tasks stay the same size as the table
    grows. The k best of each block are then merged.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)

    def usable(frame: DataFrame) -> DataFrame:
        return frame.where(F.col("vec_id").isNotNull() & sound).select(F.col("vec_id").cast("long"), values.alias("embedding"))

    vectors, queries = usable(vectors), usable(queries)
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (f.where(F.size("embedding") == lengths.length) for f in (vectors, queries))
    n_blocks = -(-lengths["count"] // BLOCK_ROWS)
    n_sets = max(1, -(-queries.count() // QUERY_ROWS))

    # Copies of a row hash apart, so that one common vector does not fill a block.
    block, query_set = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(n_sets))
    placed = vectors.withColumn("block", block).withColumn("query_set", F.explode(F.sequence(F.lit(0), F.lit(n_sets - 1))))
    asked = queries.withColumn("query_set", query_set.cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column("embedding").combine_chunks()
        return flat.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if held.num_rows and wanted.num_rows:
            found = list(
                search_block(held["vec_id"].to_numpy(), matrix(held), wanted["vec_id"].to_numpy(), matrix(wanted), k, confidence)
            )
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
            ["query_id", "vec_id", "score"],
        )

    found = placed.groupBy("block", "query_set").cogroup(asked.groupBy("block", "query_set")).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
