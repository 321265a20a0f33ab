"""Removing passages that already stand in an earlier document.

Every window of 13 words has an anchor, the five words in it with the smallest hash, so
equal windows have equal anchors wherever they stand. Stretches of text around anchors
that several documents share are gathered by anchor. There the passages that really
recur are confirmed and compiled into Aho-Corasick automata, one for each shard of anchors, and
all stretches are streamed through their shard's automaton, which finds every occurrence.

At the edges of a common passage each document has a stretch of its own, with its own
neighbouring words. Anchors with that many stretches are dealt over several shards, and
windows that recur across those are added to each shard that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postrade.llm.stages import stored
from postrade.llm.words import Words, slices, words_of

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
# Text whose recurring windows make up one automaton; their nodes take about 100 times it.
AUTOMATON_BYTES = 1_000_000


def _stretches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each run of neighbouring windows
    that share an anchor."""
    starts = words.run_starts(WINDOW_WORDS)
    if not len(starts):
        return np.zeros(0, np.int64), starts, starts
    pieces = words.run_hashes(np.arange(len(words.starts) - ANCHOR_WORDS + 1), ANCHOR_WORDS)
    anchors = pieces[starts]
    for k in range(1, WINDOW_WORDS - ANCHOR_WORDS + 1):
        anchors = np.minimum(anchors, pieces[starts + k])
    new = np.concatenate(([True], (np.diff(starts) > 1) | (anchors[1:] != anchors[:-1])))
    first = np.flatnonzero(new)
    return anchors[first].view(np.int64), starts[first], np.diff(np.append(first, len(starts)))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, ids = words_of(batch.column("text")), batch.column("doc_id").to_numpy()
        anchors, starts, _ = _stretches(words)
        order = np.lexsort((anchors, words.text_of[starts]))
        anchors, rows = anchors[order], words.text_of[starts][order]
        once = np.concatenate(([True], (np.diff(anchors) != 0) | (np.diff(rows) != 0)))[: len(anchors)]
        yield pa.RecordBatch.from_arrays([pa.array(anchors[once]), pa.array(ids[rows[once]])], ["anchor", "doc_id"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, in order of anchor, that have a neighbour with their anchor. The first and
    last row stay too, since their neighbours may lie in the next partition."""
    held, before = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is None:
            held = batch
            continue
        yield _with_neighbour(held, before, batch.column("anchor")[0].as_py())
        before, held = held.column("anchor")[-1].as_py(), batch
    if held is not None:
        yield _with_neighbour(held, before, None)


def _with_neighbour(batch: pa.RecordBatch, before: int | None, after: int | None) -> pa.RecordBatch:
    anchors = batch.column("anchor").to_numpy()
    same = anchors[1:] == anchors[:-1]
    left = np.concatenate(([before is None or before == anchors[0]], same))
    right = np.concatenate((same, [after is None or after == anchors[-1]]))
    return batch.filter(pa.array(left | right))


def _marked_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = words_of(batch.column("text"))
        anchors, starts, counts = _stretches(words)
        rows, marks = words.text_of[starts], batch.column("anchors")
        keep = np.zeros(len(anchors), bool)
        bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        for i in range(batch.num_rows):
            here = slice(bounds[i], bounds[i + 1])
            keep[here] = np.isin(anchors[here], marks[i].values.to_numpy())
        anchors, starts, counts, rows = anchors[keep], starts[keep], counts[keep], rows[keep]
        lengths = counts + WINDOW_WORDS - 1
        data, begins, ends = words.data.tobytes(), words.starts[starts], words.ends[starts + lengths - 1]
        columns = [
            pa.array(anchors),
            pa.array(batch.column("doc_id").to_numpy()[rows]),
            pa.array(starts - words.offsets[rows], pa.int64()),
            pa.array(words.run_hashes(starts, lengths).view(np.int64)),
            pa.array([data[a:b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "at", "stretch", "words"])


def recurring_passages(texts: pa.Array, first_ids: np.ndarray, last_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where passages of several documents stand in distinct texts: text, first word, word
    after the last, and the smallest id of a document that has the passage.

    Each text stands in documents from its first to its last id. A text that recurs as a
    whole is one passage; a window that also stands in another text, of an earlier
    document, is one of its own. Every window that recurs for some document lies in one
    of these.
    """
    words = words_of(texts)
    starts = words.run_starts(WINDOW_WORDS)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    hashes, text = words.run_hashes(starts, WINDOW_WORDS), words.text_of[starts]
    order = np.argsort(hashes, kind="stable")
    groups = np.flatnonzero(np.concatenate(([True], np.diff(hashes[order]) != 0)))
    first = np.minimum.reduceat(first_ids[text][order], groups)
    apart = first < np.maximum.reduceat(first_ids[text][order], groups)
    whole = np.flatnonzero((first_ids < last_ids) & (words.counts >= WINDOW_WORDS))
    begins = np.concatenate((words.offsets[whole], starts[order[groups[apart]]]))
    lengths = np.concatenate((words.counts[whole], np.full(apart.sum(), WINDOW_WORDS)))
    earliest = np.concatenate((first_ids[whole], first[apart]))

    symbols = np.unique(words.hashes, return_inverse=True)[1].ravel() + 1
    # A zero between the texts keeps passages from running over their ends.
    line = np.zeros(len(symbols) + len(texts), np.int64)
    line[np.arange(len(symbols)) + words.text_of] = symbols
    line, symbols = tuple(line.tolist()), tuple(symbols.tolist())
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for i, (a, b) in enumerate(zip(begins.tolist(), (begins + lengths).tolist())):
        automaton.add_word(symbols[a:b], i)
    if not len(automaton):
        return (np.zeros(0, np.int64),) * 4
    automaton.make_automaton()
    found = np.fromiter(automaton.iter(line), np.dtype((np.int64, 2)))
    ends, passage = found[:, 0] + 1, found[:, 1]
    text = np.searchsorted(words.offsets[1:] + np.arange(len(texts)), ends)
    ends = ends - words.offsets[text] - text
    return text, ends - lengths[passage], ends, earliest[passage]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the stretches, with the ids of its stretch."""
    for batch in slices(batches, "words"):
        words = words_of(batch.column("words"))
        starts = words.run_starts(WINDOW_WORDS)
        data, rows = words.data.tobytes(), pa.array(words.text_of[starts])
        begins, ends = words.starts[starts], words.ends[starts + WINDOW_WORDS - 1]
        columns = [
            pa.array(words.run_hashes(starts, WINDOW_WORDS).view(np.int64)),
            *(batch.column(name).take(rows) for name in ("shard", "first_id", "last_id")),
            pa.array([data[a:b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["window", "shard", "first_id", "last_id", "words"])


def sharded(stretches: DataFrame) -> DataFrame:
    """``shard, stretch, first_id, last_id, words``: the distinct stretches, so dealt that a
    shard is enough to find what recurs in it. Rows without ``stretch`` are windows that
    its stretches share with other shards, with the ids of all documents that have them.
    """
    size = F.sum(F.octet_length("words"))
    large = stretches.groupBy("anchor").agg(F.ceil(size / AUTOMATON_BYTES).alias("shards")).where("shards > 1")
    dealt = stretches.join(F.broadcast(stored(large, "large-anchors")), "anchor", "left")
    own = F.xxhash64("anchor", F.pmod("stretch", "shards"))
    dealt = dealt.withColumn("shard", F.when(F.col("shards").isNull(), F.col("anchor")).otherwise(own))

    def distinct(rows: DataFrame) -> DataFrame:
        """Copies of a stretch are merged before they travel, so a common one is no burden."""
        return rows.groupBy("shard", "stretch").agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.first("words").alias("words")
        )

    windows = distinct(dealt.where("shards IS NOT NULL")).mapInArrow(
        _windows, "window long, shard long, first_id long, last_id long, words binary"
    )
    across = windows.groupBy("window").agg(
        F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"), F.first("words").alias("words"), F.collect_set("shard").alias("held")
    ).where("first_id < last_id AND size(held) > 1")
    across = across.select(F.explode("held").alias("shard"), F.lit(None).cast("long").alias("stretch"), "first_id", "last_id", "words")
    return distinct(dealt).unionAll(across)


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recurring passages of each distinct stretch. Rows come in order of shard; whole
    shards are taken together until they make up an automaton."""

    def searched(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        columns = recurring_passages(rows["words"].combine_chunks(), rows["first_id"].to_numpy(), rows["last_id"].to_numpy())
        text, *places = columns
        order = np.argsort(text, kind="stable")
        kept, at = np.unique(text[order], return_index=True)
        offsets = pa.array(np.append(at, len(text)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order], pa.int64())) for c in places]
        return pa.RecordBatch.from_arrays([rows["stretch"].combine_chunks().take(pa.array(kept)), *lists], ["stretch", "starts", "ends", "first_ids"])

    held: list[pa.RecordBatch] = []
    for batch in slices(batches, "words", AUTOMATON_BYTES):
        shards = batch.column("shard").to_numpy()
        if held:
            # The shard that ended the rows before may go on here.
            going_on = int(np.argmax(np.append(shards != held[-1].column("shard")[-1].as_py(), True)))
            held.append(batch.slice(0, going_on))
            if going_on == len(shards):
                continue
            yield searched(pa.Table.from_batches(held))
            batch = batch.slice(going_on)
        held = [batch]
    if held:
        yield searched(pa.Table.from_batches(held))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: ranges of words, as start and end, whose 13-word windows also stand
    in a document with a smaller id. Documents without such windows have no row."""
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    anchors = docs.mapInArrow(_anchors, "anchor long, doc_id long")
    shared = anchors.repartitionByRange("anchor", "doc_id").sortWithinPartitions("anchor", "doc_id").mapInArrow(_shared, anchors.schema)
    marks = shared.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    stretches = stored(
        docs.join(marks.hint("shuffle_hash"), "doc_id").mapInArrow(
            _marked_stretches, "anchor long, doc_id long, at long, stretch long, words binary"
        ),
        "shared-stretches",
    )
    located = sharded(stretches).repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _located, "stretch long, starts array<long>, ends array<long>, first_ids array<long>"
    )
    earlier = F.filter(F.arrays_zip("starts", "ends", "first_ids"), lambda p: p["first_ids"] < F.col("doc_id"))
    spans = F.flatten(F.transform(earlier, lambda p: F.array(p["starts"] + F.col("at"), p["ends"] + F.col("at"))))
    return (
        stretches.select("doc_id", "at", "stretch")
        .join(located, "stretch")
        .select("doc_id", spans.alias("spans"))
        .where(F.size("spans") > 0)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts, spans = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans")
        kept, n_words, n_removed = [], [], []
        for i, text in enumerate(texts):
            words = (text or b"").split()
            if spans[i].is_valid:
                starts, ends = spans[i].values.to_numpy().reshape(-1, 2).T
                size = len(words) + 1
                steps = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
                left = [w for w, covered in zip(words, np.cumsum(steps).tolist()) if not covered]
            else:
                left = words
            kept.append(b" ".join(left))
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
        columns = [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` of every row of ``docs``, where ``text`` is the
    words that are kept, joined by single spaces.

    Words are split at ASCII white space and otherwise left as they are. A word goes if
    any 13 consecutive words around it also stand, in the same order, in a document with a
    smaller id; this is judged on the texts as given. Null text has no words. Ids are
    taken to be unique; a row without an id keeps its text and removes no other's.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    spans = stored(repeated_spans(docs), "repeated-spans")
    return docs.join(spans.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _cut, "doc_id long, text string, n_words long, n_removed long"
    )
