"""Hard negatives for contrastive training: rows of another label that score almost as
high against an anchor as its positives do.

Vectors are compared by integer inner products. Each task holds one block of them in an
R-tree packed by sort-tile-recursive order. A box of the tree bounds every coordinate, hence
also the inner product with an anchor, so a best-first search reads boxes by the highest
score they can hold and leaves out those that can't reach the wanted scores or the best few.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF_ROWS = 64
FANOUT = 16
# Vectors in one tree, and anchors searched in it together: with both this large, moving a
# block costs little beside searching it.
BLOCK_ROWS = 8192
ANCHOR_ROWS = 8192
NO_LIMIT = float("inf")

# One row found: its negated score, then its id, so that the best come first.
Found = tuple[int, int]


def tile_order(labels: np.ndarray, points: np.ndarray, ids: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """Rows in sort-tile-recursive order: by label, then cut into slabs along the coordinates
    that spread most, one after another. Equal rows go by id."""
    n_leaves = max(1, len(points) // leaf_rows)
    axes = np.argsort(-points.std(0), kind="stable")[: max(1, round(np.log(n_leaves) / np.log(4)))] if len(points) else []

    def tile(rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
        if len(rows) <= leaf_rows or not len(axes):
            return rows
        rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
        n_slabs = int(np.ceil((len(rows) / leaf_rows) ** (1 / len(axes))))
        return np.concatenate([tile(slab, axes[1:]) for slab in np.array_split(rows, n_slabs)])

    rows = np.lexsort((ids, labels))
    ends = np.flatnonzero(np.diff(labels[rows])) + 1
    return np.concatenate([tile(part, axes) for part in np.split(rows, ends)])


class PackedTree:
    """An R-tree over the vectors of one block; each box also knows its labels and least id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        order = tile_order(labels, points, ids)
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        low = high = self.points
        first = last = self.labels
        least = self.ids
        levels, size, offset = [], LEAF_ROWS, 0
        self.below: list[range] = []
        while True:
            starts = np.arange(0, len(low), size)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            first, last, least = np.minimum.reduceat(first, starts), np.maximum.reduceat(last, starts), np.minimum.reduceat(least, starts)
            n_below = len(self.points) if not levels else len(levels[-1][0])
            self.below += [range(offset + s, offset + min(s + size, n_below)) for s in starts.tolist()]
            offset = offset + n_below if levels else 0
            levels.append((low, high, first, last, least))
            if len(starts) == 1:
                break
            size = FANOUT
        self.n_leaves = len(levels[0][0])
        self.low, self.high, self.first, self.last, self.least = (np.concatenate(part) for part in zip(*levels))

    def searcher(self, anchor_id: int, label: int, anchor: np.ndarray) -> Callable[..., list[Found]]:
        """A function that finds an anchor's best rows, of its own label or of others, with
        scores from ``least`` to ``most``."""
        plus, minus = np.maximum(anchor, 0), np.minimum(anchor, 0)
        upper = (self.high @ plus + self.low @ minus).tolist()
        lower = (self.low @ plus + self.high @ minus).tolist()
        all_own = ((self.first == label) & (self.last == label)).tolist()
        some_own = ((self.first <= label) & (self.last >= label)).tolist()
        scores: dict[int, np.ndarray] = {}

        def search(own: bool, k: int, least: float = -NO_LIMIT, most: float = NO_LIMIT) -> list[Found]:
            best: list[Found] = []

            def open_box(box: int) -> bool:
                wanted = some_own[box] if own else not all_own[box]
                return wanted and upper[box] >= least and lower[box] <= most

            root = len(upper) - 1
            waiting = [(-min(upper[root], most), root)] if open_box(root) else []
            while waiting:
                reach, box = heapq.heappop(waiting)
                if len(best) == k:
                    if reach > best[-1][0]:
                        break
                    if reach == best[-1][0] and self.least[box] > best[-1][1]:
                        continue
                if box >= self.n_leaves:
                    for child in self.below[box]:
                        if open_box(child):
                            heapq.heappush(waiting, (-min(upper[child], most), child))
                    continue
                rows = slice(self.below[box].start, self.below[box].stop)
                if box not in scores:
                    scores[box] = self.points[rows] @ anchor
                floor = max(least, -best[-1][0]) if len(best) == k else least
                held = scores[box]
                fits = (held >= floor) & (held <= most) & ((self.labels[rows] == label) == own) & (self.ids[rows] != anchor_id)
                at = np.flatnonzero(fits)
                if len(at):
                    found = zip((-held[at]).tolist(), self.ids[rows][at].tolist())
                    best = heapq.nsmallest(k, [*best, *found])
            return best

        return search


def _search_blocks(vectors: DataFrame, anchors: DataFrame, n_vectors: int, search: Callable, schema: str) -> DataFrame:
    """``search(tree, anchor row)`` for every anchor in the tree of every block."""
    n_blocks = -(-n_vectors // BLOCK_ROWS)
    n_sets = max(1, -(-anchors.count() // ANCHOR_ROWS))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = vectors.withColumn("block", part(n_blocks)).withColumn("anchor_set", every(n_sets))
    asked = anchors.withColumn("anchor_set", part(n_sets)).withColumn("block", every(n_blocks))
    names = [field.split()[0] for field in schema.split(", ")]

    def run(block: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if block.num_rows and wanted.num_rows:
            tree = PackedTree(block["vec_id"].to_numpy(), block["label"].to_numpy(), _matrix(block))
            rest = wanted.drop_columns(["embedding"]).to_pylist()
            for row, anchor in zip(rest, _matrix(wanted)):
                found += search(tree.searcher(row["vec_id"], row["label"], anchor), row)
        columns = list(zip(*found)) or [()] * len(names)
        return pa.table([pa.array([int(x) for x in c], pa.int64()) for c in columns], names)

    return held.groupBy("block", "anchor_set").cogroup(asked.groupBy("block", "anchor_set")).applyInArrow(run, schema)


def _matrix(table: pa.Table) -> np.ndarray:
    """Vectors as rows; doubles hold these whole numbers and their products exactly."""
    flat = table.column("embedding").combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1).astype(np.float64)


def _best(found: DataFrame, key: list[str], score: str, name: str, k: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 5, window: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``vec_id``, ``embedding`` and ``label``. Each component x counts as
    floor(scale * x), and a score is the inner product of two such vectors, below 2**53 in
    size. An anchor's positives are the ``n_positives`` other rows of its label with the
    highest scores. For each of them come the ``n_negatives`` best rows of other labels whose
    score lies within ``window``, in percent of the positive's score; for a positive with a
    score below 0 that window is empty. Ties go to the smaller id.

    Rows without an id or a label take no part, nor do those whose vector is null, empty, of
    another length than most, or holds a null or non-finite number. Of rows that share an id
    one counts. Fewer candidates give fewer rows, and an empty table none.

    Rows are hashed into blocks and anchors into sets, whatever their labels, so that no
    common label or vector fills a task; every set meets every block in a task of its own.
    """
    numbers = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def usable(frame: DataFrame) -> DataFrame:
        rows = frame.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & sound)
        row = F.struct(F.col("label").cast("long").alias("label"), numbers.alias("embedding"))
        return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")

    vectors, anchors = usable(vectors), usable(anchors)
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    vectors, anchors = (f.where(F.size("embedding") == lengths.length) for f in (vectors, anchors))

    def positives(search: Callable, row: dict) -> Iterator[tuple]:
        return ((row["vec_id"], i, -score) for score, i in search(True, n_positives))

    def negatives(search: Callable, row: dict) -> Iterator[tuple]:
        for positive in row["positives"]:
            score = positive["positive_score"]
            # The nearest whole scores inside the window.
            found = search(False, n_negatives, -(-window[0] * score // 100), window[1] * score // 100)
            yield from ((row["vec_id"], positive["positive_id"], score, i, -s) for s, i in found)

    found = _search_blocks(vectors, anchors, lengths["count"], positives, "vec_id long, positive_id long, positive_score long")
    best = _best(found, ["vec_id"], "positive_score", "positive_id", n_positives)
    known = best.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _search_blocks(
        vectors, anchors.join(known, "vec_id"), lengths["count"], negatives,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
