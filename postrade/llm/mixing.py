"""Mixing overlapping sources to target weights.

Documents are added up by the set of sources that they belong to. A minimum-cost flow
sends words from these groups to the sources' quotas, where each further copy of a
group costs more than the one before, so repetition is spread as evenly as the quotas
allow. The flow gives each group a number of copies, and seeded hashes choose which
documents carry the part of a copy that is left.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postrade.llm.stages import stored

MAX_COPIES = 3


def capped_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Share ``total`` by weight; a source stops at ``max_copies`` times its size and the
    rest is shared again among the others."""
    targets: dict[str | None, float] = {}
    open_sources, left = dict(weights), float(total)
    while open_sources:
        weight = sum(open_sources.values())
        full = {s for s, w in open_sources.items() if left * w / weight >= max_copies * sizes[s]}
        if not full:
            return targets | {s: left * w / weight for s, w in open_sources.items()}
        for s in full:
            targets[s] = float(max_copies * sizes[s])
            del open_sources[s]
            left -= targets[s]
    return targets


@dataclass
class _Arc:
    to: int
    room: int
    cost: int
    back: int


class _Network:
    """Minimum-cost maximum flow by shortest augmenting paths, for small networks."""

    def __init__(self, n_nodes: int):
        self.arcs: list[list[_Arc]] = [[] for _ in range(n_nodes)]

    def connect(self, a: int, b: int, room: int, cost: int = 0) -> _Arc:
        self.arcs[a].append(_Arc(b, room, cost, len(self.arcs[b])))
        self.arcs[b].append(_Arc(a, 0, -cost, len(self.arcs[a]) - 1))
        return self.arcs[a][-1]

    def _cheapest_path(self, start: int, end: int) -> list[_Arc] | None:
        cost, came, queue = {start: 0}, {}, deque([start])
        while queue:
            node = queue.popleft()
            for arc in self.arcs[node]:
                if arc.room > 0 and cost[node] + arc.cost < cost.get(arc.to, float("inf")):
                    cost[arc.to], came[arc.to] = cost[node] + arc.cost, (node, arc)
                    queue.append(arc.to)
        if end not in came:
            return None
        path, node = [], end
        while node != start:
            node, arc = came[node]
            path.append(arc)
        return path

    def fill(self, start: int, end: int) -> None:
        while path := self._cheapest_path(start, end):
            amount = min(arc.room for arc in path)
            for arc in path:
                arc.room -= amount
                self.arcs[arc.to][arc.back].room += amount


def words_per_group(groups: dict[tuple, int], quotas: dict[str | None, int], max_copies: int = MAX_COPIES) -> dict[tuple, int]:
    """Words that each group gives, copies counted, when the quotas are filled as far as
    they can be and repetition costs least.

    ``groups`` maps tuples of sources to the words of the documents that belong to
    exactly these. The first copy of a group is free, and each further copy costs one
    more a word than the copy before it.
    """
    order, sources = list(groups), list(quotas)
    end = 1 + len(order) + len(sources)
    network = _Network(end + 1)
    copies = []
    for i, group in enumerate(order, 1):
        copies.append([network.connect(0, i, groups[group], cost) for cost in range(max_copies)])
        for source in group:
            network.connect(i, 1 + len(order) + sources.index(source), max_copies * groups[group])
    for j, source in enumerate(sources, 1 + len(order)):
        network.connect(j, end, quotas[source])
    network.fill(0, end)
    return {g: max_copies * groups[g] - sum(arc.room for arc in arcs) for g, arcs in zip(order, copies)}


def mix_sources(
    docs: DataFrame,
    weights: Callable[[dict[str | None, int]], dict[str | None, float]],
    total: Callable[[dict[str | None, int]], float] | None = None,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """How often to take each document so that the sources meet their target weights.

    ``docs`` has ``doc_id``, ``size`` (words) and ``sources``, the sources it belongs to;
    null stands for a source of its own, as an element or as the whole array. ``weights``
    and ``total`` get the sources' sizes and give their weights and the words to take in
    all, which by default are as many as there are. No target exceeds ``max_copies``
    times its source's size.

    Returns the documents with ``copies`` (0 to ``max_copies``; an input column of that name
    is replaced), and the targets as
    ``source, source_size, target``. A source misses its target by half a document at
    most for each set of sources it shares in. The choice depends on ids, sizes and the
    seed alone, so reruns agree; rows with equal ids and sizes may differ in their copies
    only with each other. Documents without words are taken like their neighbours, or
    once where no document of their sources has words.

    The driver gets one row for each distinct set of sources, never documents.
    """
    spark = docs.sparkSession
    sources = F.coalesce("sources", F.array(F.lit(None).cast("string")))
    # The documents' own columns travel as one, so that none clashes with those used here.
    drawn = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "copies")).alias("row"),
        "doc_id",
        "size",
        F.to_json(F.array_sort(F.array_distinct(sources))).alias("group"),
        F.xxhash64(F.lit(seed), "doc_id", "size").alias("draw"),
    )
    # Sizes often come from whole texts, so they are worked out once.
    drawn = stored(drawn.withColumn("slot", F.shiftrightunsigned("draw", 52)), "mix-sizes")

    sizes = {r.group: r.size for r in drawn.groupBy("group").agg(F.sum("size").alias("size")).collect()}
    groups = {tuple(json.loads(g)): g for g in sizes}
    source_sizes: dict[str | None, int] = {}
    for members, group in groups.items():
        for source in members:
            source_sizes[source] = source_sizes.get(source, 0) + sizes[group]
    words = total(source_sizes) if total else sum(sizes.values())
    targets = capped_targets(source_sizes, weights(source_sizes), words, max_copies)
    given = words_per_group({m: sizes[g] for m, g in groups.items()}, {s: round(t) for s, t in targets.items()}, max_copies)
    plan = [(groups[m], *(divmod(n, sizes[groups[m]]) if sizes[groups[m]] else (1, 0))) for m, n in given.items()]
    plan = F.broadcast(spark.createDataFrame(plan, "group string, whole long, part long"))

    # The part of a copy goes to the documents with the lowest draws. Sums by slot show
    # where it ends, so only one slot of each group is put in order.
    by_slot = drawn.groupBy("group", "slot").agg(F.sum("size").alias("in_slot")).join(plan, "group")
    running = F.sum("in_slot").over(Window.partitionBy("group").orderBy("slot"))
    by_slot = by_slot.withColumn("left", F.col("part") - running + F.col("in_slot"))
    placed = drawn.join(by_slot, ["group", "slot"]).withColumn("open", (F.col("left") > 0) & (F.col("left") < F.col("in_slot")))
    order = Window.partitionBy("group").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("size").over(order) - F.col("size")
    kept = ["row", "whole"]
    chosen = placed.where("NOT open").select(*kept, (F.col("left") > 0).alias("more")).unionAll(
        placed.where("open").select(*kept, (before + F.col("size") / 2 <= F.col("left")).alias("more"))
    )
    chosen = chosen.withColumn("copies", (F.col("whole") + F.col("more").cast("long")).cast("int")).select("row.*", "copies")
    rows = [(s, source_sizes[s], float(t)) for s, t in targets.items()]
    return chosen, spark.createDataFrame(rows, "source string, source_size long, target double")
