"""Repair of conversations whose turns are missing, repeated, blank or under a wrong role.

A sound conversation starts with an optional system turn and goes on in pairs of user and
assistant. Repairs keep a turn, give it another role, delete it, or insert an empty one.
They form a lattice: its nodes say how many turns are read and what was written last, its
edges are edits with their costs. The cheapest way through is found by Dijkstra's search from
both ends at once; of equally cheap ones the first in the order of its letters is taken.

Long conversations are cut into segments. Each is searched by itself between all states that
it may start and end in, and a short pass over these results picks the ones that fit together.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postrade.llm.stages import stored

# What was written last: nothing, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# The role that a changed or inserted turn gets after each state; no state allows both.
FITTING = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
# Empty turns that complete a conversation from each state.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

REROLE, DELETE, INSERT, LEAVE_TRUNCATED = 3, 4, 3, 3
LEGAL_PAIRS = {"su", "ua", "au"}
# Turns in one segment: a power of two, since segments are cut by row number.
SEGMENT_BITS = 8

Node = tuple[int, int]


def _edges(initials: str, faults: str, node: Node) -> Iterator[tuple[int, str, Node]]:
    """Edits from a node: cost, letter, next node. Faults are ``-`` none, ``t`` truncated,
    ``x`` must go. Turns are inserted before another one only; ends are completed later."""
    read, state = node
    if read == len(initials):
        return
    fitting = NEXT[FITTING[state]][state]
    yield DELETE, "D", (read + 1, state)
    yield INSERT, "I", (read, fitting)
    if faults[read] != "x":
        extra = LEAVE_TRUNCATED if faults[read] == "t" else 0
        yield REROLE + extra, "R", (read + 1, fitting)
        kept = NEXT.get(initials[read], {}).get(state)
        if kept is not None:
            yield extra, "K", (read + 1, kept)


def cheapest_edits(initials: str, faults: str, start: int, end: int) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from one state to another over a
    segment, the least letters if several are; None if none do."""
    n = len(initials)
    back: dict[Node, list[tuple[int, str, Node]]] = {}
    for node in ((i, s) for i in range(n) for s in STATES):
        for cost, letter, after in _edges(initials, faults, node):
            back.setdefault(after, []).append((cost, letter, node))
    # Edits that cost nothing read a turn, so among equal costs nodes come in reading order,
    # and each has its least letters by the time it is settled.
    sides = (
        (lambda node: _edges(initials, faults, node), lambda a, b: a + b, 1),
        (lambda node: back.get(node, ()), lambda a, b: b + a, -1),
    )
    found: list[dict[Node, tuple[int, str]]] = [{(0, start): (0, "")}, {(n, end): (0, "")}]
    heaps = [[(0, 0, start)], [(0, -n, end)]]
    settled: list[set[Node]] = [set(), set()]
    best = (float("inf"), "")
    # Crossings that cost the same as the best are finished too.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best[0]:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        edges, join, direction = sides[side]
        _, place, state = heapq.heappop(heaps[side])
        node = (place * direction, state)
        if node in settled[side]:
            continue
        settled[side].add(node)
        cost, letters = found[side][node]
        for step, letter, after in edges(node):
            reached = (cost + step, join(letters, letter))
            if after in settled[1 - side]:
                rest = found[1 - side][after]
                best = min(best, (reached[0] + rest[0], join(reached[1], rest[1])))
            if after not in settled[side] and reached < found[side].get(after, (float("inf"), "")):
                found[side][after] = reached
                heapq.heappush(heaps[side], (reached[0], after[0] * direction, after[1]))
    return best if best[1] else None


@lru_cache(maxsize=4096)
def segment_paths(initials: str, faults: str) -> list[dict]:
    """The cheapest edits of a segment between every two states."""
    pairs = ((a, b, cheapest_edits(initials, faults, a, b)) for a in STATES for b in STATES)
    return [{"start": a, "end": b, "cost": path[0], "letters": path[1]} for a, b, path in pairs if path]


def _with_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())]))
    for batch in batches:
        paths = [segment_paths(a, b) for a, b in zip(batch["initials"].to_pylist(), batch["faults"].to_pylist())]
        yield batch.append_column("paths", pa.array(paths, kind))


class Route:
    """The cheapest edits over the segments of one conversation read so far, for each state.

    Letters of different states never begin with one another, since each ends with a turn
    that was read. So their order is settled by the first segment in which they differ, and
    a rank for each state stands for all letters before.
    """

    def __init__(self):
        self.best = {START: (0, 0)}
        self.steps: list[tuple[dict, dict[int, tuple[int, str]]]] = []
        self.illegal, self.last = 0, ""

    def add(self, segment: dict) -> None:
        ways: dict[int, tuple] = {}
        for path in segment["paths"]:
            if path["start"] in self.best:
                cost, rank = self.best[path["start"]]
                way = (cost + path["cost"], rank, path["letters"], path["start"])
                ways[path["end"]] = min(way, ways.get(path["end"], way))
        in_order = sorted(ways, key=lambda state: ways[state][1:3])
        self.best = {state: (ways[state][0], rank) for rank, state in enumerate(in_order)}
        initials = self.last + segment["initials"]
        self.illegal += sum(initials[i : i + 2] not in LEGAL_PAIRS for i in range(len(initials) - 1))
        self.last = initials[-1]
        held = {"conv_id": segment["conv_id"], "segment": segment["segment"], "first": segment["first"], "initials": segment["initials"]}
        self.steps.append((held, {state: (way[3], way[2]) for state, way in ways.items()}))

    def rows(self) -> Iterator[dict]:
        """One row for each segment, the last first, with its edits in order."""
        end = min(self.best, key=lambda s: (self.best[s][0] + INSERT * MISSING[s], self.best[s][1]))
        cost, illegal, tail = self.best[end][0] + INSERT * MISSING[end], self.illegal, "I" * MISSING[end]
        for segment, ways in reversed(self.steps):
            end, letters = ways[end]
            state, row, edits = end, segment["first"], []
            for letter in letters + tail:
                role = FITTING[state] if letter in "RI" else segment["initials"][row - segment["first"]]
                edits.append({"edit": letter, "row": None if letter == "I" else row, "role": ROLES[role] if letter in "RI" else None})
                state = state if letter == "D" else NEXT[role][state]
                row += letter != "I"
            # Whole sums stand in one row of each conversation.
            yield {"conv_id": segment["conv_id"], "segment": segment["segment"], "cost": cost, "illegal": illegal, "edits": edits}
            cost, illegal, tail = 0, 0, ""


ROUTE_ROWS = pa.schema(
    [
        ("conv_id", pa.int64()), ("segment", pa.int64()), ("cost", pa.int64()), ("illegal", pa.int64()),
        ("edits", pa.list_(pa.struct([("edit", pa.string()), ("row", pa.int64()), ("role", pa.string())]))),
    ]
)


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of all segments, from segments in order of conversation and place."""
    route, conversation, waiting = None, None, []

    def full() -> Iterator[pa.RecordBatch]:
        for row in route.rows():
            waiting.append(row)
            if len(waiting) == 1000:
                yield pa.RecordBatch.from_pylist(waiting, ROUTE_ROWS)
                waiting.clear()

    for batch in batches:
        for segment in batch.to_pylist():
            if route is None or segment["conv_id"] != conversation:
                if route:
                    yield from full()
                route, conversation = Route(), segment["conv_id"]
            route.add(segment)
    if route:
        yield from full()
    yield pa.RecordBatch.from_pylist(waiting, ROUTE_ROWS)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired turns, and a summary of every conversation.

    ``turns`` has ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``; turns go by
    ``turn``, null first, then by role and text. A null role or text counts as empty, and
    rows without a conv_id form a conversation of their own. Blank turns and those that
    repeat an earlier role and text are always deleted; a text that doesn't end in ``.``,
    ``!`` or ``?`` is truncated, and leaving it costs extra.

    The first table holds ``conv_id, position, role, text`` with positions that rise along
    the conversation. The second holds for each conversation ``gaps`` (turn numbers that
    are missing between others), the number of turns whose first fault is ``blank``,
    ``duplicate`` or ``truncated``, ``illegal`` pairs of neighbouring roles, the ``cost``
    of the repair and its ``audit``, one of the letters K, R, D and I for each edit.

    Rows are spread by their place in the conversation, so one of any length takes many
    tasks; only its letters, a few bytes a turn, come together in one.
    """
    keys = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "text", "copy")]
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = stored(ordered.drop("copy").select(F.monotonically_increasing_id().alias("row"), "*"), "conversation-turns")

    first = numbered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x09-\x0D\x20]"), "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x09-\x0D\x20]*\z"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    judged = stored(
        numbered.join(first, "row", "left").select(
            "conv_id", "turn", "row", fault.alias("fault"), F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial")
        ),
        "conversation-faults",
    )

    place = F.struct("row", "initial", F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNull(), "-").otherwise("x").alias("fault"))
    segments = (
        judged.groupBy("conv_id", F.shiftright("row", SEGMENT_BITS).alias("segment"))
        .agg(F.sort_array(F.collect_list(place)).alias("places"))
        .select("conv_id", "segment", F.col("places")[0]["row"].alias("first"), *(F.array_join(f"places.{c}", "").alias(f"{c}s") for c in ("initial", "fault")))
    )
    fields = "conv_id long, segment long, first long, initials string, faults string"
    paths = segments.select(F.col("conv_id").cast("long"), "segment", "first", "initials", "faults").mapInArrow(
        _with_paths, f"{fields}, paths array<struct<start:int,end:int,cost:long,letters:string>>"
    )
    routes = stored(
        paths.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(_join_segments, "conv_id long, segment long, cost long, illegal long, edits array<struct<edit:string,row:long,role:string>>"),
        "conversation-edits",
    )

    edits = routes.select("conv_id", "segment", F.posexplode("edits").alias("step", "edit")).select("conv_id", "segment", "step", "edit.*")
    texts = numbered.select("row", F.col("role").alias("old_role"), "text")
    position = F.shiftleft("segment", SEGMENT_BITS + 3) + F.col("step")
    repaired = edits.where("edit <> 'D'").join(texts, "row", "left").select(
        "conv_id", position.alias("position"), F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = judged.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated"))
    )
    letters = F.array_sort(F.collect_list(F.struct("segment", F.array_join("edits.edit", "").alias("letters"))))
    audits = routes.groupBy(F.col("conv_id").alias("id")).agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(letters["letters"], "").alias("audit")
    )
    return repaired, counts.join(audits, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its lines ``role:text`` in order of ``position``, to
    compare versions of a conversation. Texts are read one after another, never together."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(conversation, state) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"conv_id": pa.array([conversation], pa.int64()), "sha256": pa.array([state.hexdigest()])})

        state, current = None, None
        for batch in batches:
            for conversation, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if state is None or conversation != current:
                    if state:
                        yield row(current, state)
                    state, current = hashlib.sha256(), conversation
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
        if state:
            yield row(current, state)

    ordered = turns.select("conv_id", "position", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(digest, "conv_id long, sha256 string")
