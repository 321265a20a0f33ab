"""Near-duplicate documents by MinHash signatures and an inverted join on them.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity
of at least 0.75. The chance that one coordinate of their signatures agrees equals that
similarity, so linked documents agree in about three quarters of all coordinates, and
fewer than ``MIN_MATCHES`` agreements rule a link out (one miss in some millions at the
very threshold). Documents are posted under each (coordinate, value) pair:

* values that one document alone has are never joined;
* a pair with enough agreements also agrees in one of the rarest values of each, so
  common values, such as those of a licence text, are skipped;
* documents that meet this way form clusters, in which agreements are counted and the
  remaining pairs confirmed on their full sets.

Documents with equal sets are merged before all this, so copies cost next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postrade.llm.components import connected_components
from postrade.llm.stages import stored
from postrade.llm.words import mixed, slices, words_of

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
COORDINATES = 64
MIN_MATCHES = 30
# Shingles of the documents that one task compares with each other, about 8 bytes each.
BLOCK_SHINGLES = 500_000

_random = np.random.default_rng(3)
_FACTORS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Ascending 64-bit hashes of each text's distinct shingles; a text of fewer words
    has its whole sequence as one, a text without words none."""
    words = words_of(texts, lower=True)
    starts = words.run_starts(SHINGLE_WORDS)
    hashes, bounds = words.run_hashes(starts, SHINGLE_WORDS), np.searchsorted(starts, words.offsets)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    for i, whole in zip(short.tolist(), words.run_hashes(words.offsets[short], words.counts[short])):
        sets[i] = np.array([whole])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of coordinates for each set, none of which is empty."""
    if not sets:
        return np.zeros((0, COORDINATES), np.int32)
    values, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = [np.minimum.reduceat(values * f + s, starts) >> np.uint64(32) for f, s in zip(_FACTORS, _SHIFTS)]
    return np.stack(least, 1).astype(np.uint32).view(np.int32)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"))
        full = [i for i, s in enumerate(sets) if len(s)]
        digests, rows = [None] * len(sets), [None] * len(sets)
        for i, row in zip(full, signatures([sets[i] for i in full])):
            sums = [int(x.sum()) for x in (mixed(sets[i]), mixed(sets[i] ^ _SHIFTS[0]))]
            digests[i], rows[i] = np.array([*sums, len(sets[i])], np.uint64).tobytes(), row
        columns = [
            batch.column("doc_id"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array(digests, pa.binary()),
            pa.array(rows, pa.list_(pa.int32())),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "signature"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "shingles"])


def link_block(sets: list[np.ndarray], side: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all linked sets of a block, by their places: no more of them than
    sets. Where ``side`` has two values, only pairs across them are compared."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    signs, across = signatures(sets), len(set(side.tolist())) > 1
    found = np.unique(np.concatenate(sets), return_inverse=True)[1].ravel()
    owners = np.repeat(np.arange(n), sizes)[np.argsort(found, kind="stable")]
    lists = np.concatenate(([0], np.cumsum(np.bincount(found))))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    group, links = np.arange(n), []
    for i in range(n - 1):
        others = np.flatnonzero((group[i + 1 :] != group[i]) & ((side[i + 1 :] != side[i]) | (not across))) + i + 1
        if not len(others):
            continue
        others = others[(signs[others] == signs[i]).sum(1) >= MIN_MATCHES]
        if not len(others):
            continue
        own = found[bounds[i] : bounds[i + 1]]
        lengths = lists[own + 1] - lists[own]
        at = np.arange(lengths.sum()) + np.repeat(lists[own] - np.cumsum(lengths) + lengths, lengths)
        shared = np.bincount(owners[at], minlength=n)[others]
        for j in others[100 * shared >= MIN_SIMILARITY_PERCENT * (sizes[i] + sizes[others] - shared)].tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((i, j))
    return links


def _links(block: pa.Table) -> pa.Table:
    sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
    ids, links = block["doc_id"].to_pylist(), link_block(sets, block["part"].to_numpy())
    return pa.table([pa.array([ids[x[k]] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _candidate_clusters(classes: DataFrame) -> DataFrame:
    """``doc_id, cluster`` of the documents that may be linked with another one."""
    coordinate = F.shiftleft(F.col("at").cast("long"), 32)
    posted = classes.select("doc_id", F.posexplode("signature").alias("at", "value")).select(
        "doc_id", (coordinate + F.col("value")).alias("key")
    )
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    ordered = posted.join(shared, "key").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
    rare = F.slice("keys", F.lit(1), F.size("keys") - MIN_MATCHES + 1)
    prefixes = stored(
        ordered.where(F.size("keys") >= MIN_MATCHES).select("doc_id", F.explode(rare).alias("k")).select("doc_id", "k.key"), "postings"
    )
    first = prefixes.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    met = prefixes.join(first, "key").select(F.col("doc_id").alias("a"), "b").distinct()
    return connected_components(met).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``.

    Reads ``doc_id`` and ``text``, splits words at ASCII white space and lower-cases A-Z.
    ``component_id`` is the smallest id that can be reached over links, the document's
    own if there are none. Text that is null or has no words has no shingles and no
    links. Rows with equal text are always in one component; a row without an id joins
    the component of its copies, if any.
    """
    signed = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _signed, "doc_id long, n_shingles long, digest binary, signature array<int>"
    ), "signatures")
    firsts = signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    classes = signed.join(firsts, "digest").where("doc_id = first_id").dropDuplicates(["doc_id"])
    clusters = stored(_candidate_clusters(classes.select("doc_id", "signature")), "clusters")

    sizes = classes.select("doc_id", "n_shingles").join(clusters, "doc_id")
    parts = sizes.groupBy("cluster").agg((1 + F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    placed = clusters.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    # Every two parts of a cluster meet in one task, and each part meets itself.
    meets = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least(F.col("part"), other) * F.col("parts") + F.greatest(F.col("part"), other),
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(clusters.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")
    sets = texts.mapInArrow(_full_sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"])
    blocks = sets.join(placed.withColumn("meeting", F.explode(meets)), "doc_id")
    links = stored(blocks.groupBy("cluster", "meeting").applyInArrow(_links, "a long, b long"), "near-links")

    components = connected_components(links).withColumnRenamed("node", "first_id")
    reached = firsts.join(components, "first_id", "left").select("digest", F.coalesce("component", "first_id").alias("reached"))
    return signed.join(reached, "digest", "left").select("doc_id", "n_shingles", F.coalesce("reached", "doc_id").alias("component_id"))
