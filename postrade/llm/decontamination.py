"""Finding benchmark passages in training documents with an FM-index per shard.

Each task indexes a shard of documents and searches every test phrase in the index at
once. Words that no test item uses cannot be part of a match, so each stretch of them
enters the index as one separator.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postrade.llm.fm_index import FMIndex
from postrade.llm.stages import stored
from postrade.llm.words import ALPHANUMERIC, Words, slices, words_of

PHRASE_WORDS = 10
SHARD_BYTES = 1_500_000
# Test items are searched in sets of about this much text.
ITEM_BYTES = 8_000_000
SEPARATOR = 1


class Phrases:
    """The distinct phrases of some test items and the items that hold each."""

    def __init__(self, ids: list[str | None], texts: list[str | None], phrase_words: int = PHRASE_WORDS):
        words = words_of(pa.array(texts, pa.string()), lower=True, is_word=ALPHANUMERIC)
        self.vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
        symbols = symbols.ravel().astype(np.int64) + SEPARATOR + 1
        short = np.flatnonzero((words.counts > 0) & (words.counts < phrase_words))
        starts = np.concatenate((words.run_starts(phrase_words), words.offsets[short]))
        lengths = np.concatenate((np.full(len(starts) - len(short), phrase_words), words.counts[short])).astype(np.int64)
        place = np.arange(phrase_words)[None] - (phrase_words - lengths[:, None])
        rows = np.where(place >= 0, symbols[np.minimum(starts[:, None] + np.maximum(place, 0), max(len(symbols) - 1, 0))], 0) if len(starts) else np.zeros((0, phrase_words), np.int64)
        self.patterns, phrase_of = np.unique(rows, axis=0, return_inverse=True)
        self.lengths = (self.patterns > 0).sum(1)
        pairs = np.unique(np.stack([phrase_of.ravel(), words.text_of[starts]], 1), axis=0) if len(starts) else np.zeros((0, 2), np.int64)
        self.items, self.ids = pairs[:, 1], ids
        self.first_item = np.searchsorted(pairs[:, 0], np.arange(len(self.patterns) + 1))

    def found_in(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(word, phrase) of every occurrence of a phrase in the documents."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.patterns) or not len(words.starts):
            return none
        at = np.searchsorted(self.vocabulary, words.hashes).clip(max=len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hashes
        # Stretches of known words within one document that could hold the shortest phrase.
        breaks = np.flatnonzero(np.diff(words.text_of, prepend=-1) | ~known | np.concatenate(([True], ~known[:-1])))
        ends = np.append(breaks[1:], len(known))
        long = known[breaks] & (ends - breaks >= self.lengths.min())
        breaks, sizes = breaks[long], (ends - breaks)[long]
        if not len(breaks):
            return none
        before = np.concatenate(([0], np.cumsum(sizes + 1)))
        source = np.full(before[-1], -1, np.int64)
        offset = np.arange(before[-1]) - np.repeat(before[:-1], sizes + 1)
        inside = offset < np.repeat(sizes, sizes + 1)
        source[inside] = (np.repeat(breaks, sizes + 1) + offset)[inside]
        index = FMIndex(np.where(inside, at[source] + SEPARATOR + 1, SEPARATOR))
        low, high = index.search(self.patterns, self.lengths)
        phrase = np.repeat(np.arange(len(low)), high - low)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[phrase]
        return source[index.locate(rows)], phrase


def _scan(phrases: Phrases):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SHARD_BYTES):
            words = words_of(batch.column("text"), lower=True, is_word=ALPHANUMERIC)
            at, phrase = phrases.found_in(words)
            order = np.lexsort((phrase, at))
            at, phrase = at[order], phrase[order]
            bounds = np.searchsorted(at, words.offsets)
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            for i in np.flatnonzero(np.diff(bounds)).tolist():
                here = slice(bounds[i], bounds[i + 1])
                starts = at[here] - words.offsets[i]
                spans[i] = merged([*map(tuple, spans[i]), *zip(starts.tolist(), (starts + phrases.lengths[phrase[here]]).tolist())])
                held = {phrases.ids[j] for p in set(phrase[here].tolist()) for j in phrases.items[phrases.first_item[p] : phrases.first_item[p + 1]]}
                items[i] = sorted({*items[i], *(h for h in held if h is not None)})
            columns = {
                "n_words": pa.array(words.counts, pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                "items": pa.array(items, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([columns.get(n, batch.column(n)) for n in batch.schema.names], batch.schema.names)

    return scan


def merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Spans as few separate ones in ascending order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def find_benchmark_phrases(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` and ``items``.

    A word is a run of ASCII letters and digits or of other characters beyond ASCII, with
    A-Z lower-cased. A phrase is ``phrase_words`` consecutive words of an item's ``text``,
    or all words of a shorter item. ``spans`` holds [start, end) word ranges that
    phrases cover, merged where they touch; ``items`` the sorted ids, as strings, of the
    items whose phrases occur. Null text has no words, an item without words no phrases;
    phrases of items without an id give spans only. Columns of these names are replaced,
    and all others stay as they are.

    Items go to the tasks in sets of bounded size, and documents are scanned once for
    each set; most benchmarks are one set.
    """
    kept = docs.drop("n_words", "spans", "items")
    marked = kept.select(
        "*",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<array<bigint>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    texts = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text") + 8), F.lit(0))).first()[0]
    n_sets = 1 + size // ITEM_BYTES
    for i in range(n_sets):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_sets)) == i).collect()
        phrases = Phrases([r.item_id for r in rows], [r.text for r in rows], phrase_words)
        marked = marked.mapInArrow(_scan(phrases), marked.schema)
        if i + 1 < n_sets:
            marked = stored(marked, "benchmark-phrases")
    return marked
