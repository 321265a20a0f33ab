import numpy as np

from postrade.llm import hard_negatives
from postrade.llm.hard_negatives import PackedTree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, block string"


def plain_hard_negatives(rows, anchor_ids, k):
    """Every pair scored."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    points = np.array([[int(np.floor(256 * np.float32(x).astype(float))) for x in r[1]] for r in rows])
    for i in np.flatnonzero(np.isin(ids, anchor_ids)):
        scores = points @ points[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:k]:
            fits = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            yield from ((ids[i], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(fits[:k], 1))


def test_every_hard_negative_is_found(spark, monkeypatch):
    # Several blocks and sets, with copies, ties, a common label and rows that take no part.
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 40)
    r = np.random.default_rng(3)
    points = r.normal(size=(900, 6)).round(1)
    points[::3] = points[0]
    rows = [(i, p.tolist(), int(label)) for i, (p, label) in enumerate(zip(points, r.choice(5, 900, p=[0.6, 0.1, 0.1, 0.1, 0.1])))]
    odd = [(2000, None, 1), (2010, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (2020, [float("nan")] * 6, 1), (2030, [float("inf")] * 6, 2), (2040, [9.0] * 6, None), (2050, [], 1), (2060, [1.0], 1), (None, [9.0] * 6, 1)]
    frame = spark.createDataFrame([(*x, 1, "x") for x in rows + odd + rows[:50]], SCHEMA)
    found = mine_hard_negatives(frame, frame.where("vec_id % 10 = 0"), 3, 3).collect()
    expected = [tuple(map(int, x)) for x in plain_hard_negatives(rows, range(0, 900, 10), 3)]
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 200
    assert mine_hard_negatives(frame.limit(0), frame).collect() == []


def test_boxes_out_of_reach_are_not_read():
    r = np.random.default_rng(4)
    points = np.concatenate([r.normal(c, 1, (500, 3)) for c in (-60, 0, 60)]).round()
    tree = PackedTree(np.arange(1500), np.zeros(1500, int), points)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            if isinstance(rows, slice):
                read.append(rows)
            return super().__getitem__(rows)

    tree.points = tree.points.view(Counted)
    assert len(tree.searcher(-1, 0, np.array([1.0, 1.0, 1.0]))(True, 5)) == 5
    assert 0 < len(read) <= tree.n_leaves / 3
