"""Words of whole batches of texts as numpy arrays, for use inside Spark tasks.

A word is a run of bytes that belong to words; since the separators are ASCII, cutting
the UTF-8 bytes gives the same words as cutting the characters. Hashes are 64-bit and
depend only on a word's own bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
# Texts are taken this many bytes at a time; one longer text makes a slice of its own.
SLICE_BYTES = 500_000
# What a row counts for besides its text, so that slices of short texts stay small, too.
ROW_BYTES = 1000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
NOT_SPACE = ~_IS_SPACE
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
ALPHANUMERIC[128:] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_RUN_BASE = 0xD6E8FEB86659FD93 | 1
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, up to exponent n."""
    known = _powers.get(base)
    if known is None or len(known[0]) <= n:
        size = max(n + 1, SLICE_BYTES // 4)
        tables = []
        for b in (base, pow(base, -1, 2**64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        known = tables[0], tables[1]
        if n < 4 * SLICE_BYTES:
            _powers[base] = known
    return known


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each range, the same wherever the range lies."""
    up, down = _powers_of(base, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of several texts: word i is data[starts[i]:ends[i]], and text t holds
    the words offsets[t] to offsets[t + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word lies in."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return _range_hashes(_BYTE_VALUES[self.data], self.starts, self.ends, _BASE)

    def run_starts(self, length: int) -> np.ndarray:
        """Words at which ``length`` consecutive words of one text start."""
        last = np.repeat(self.offsets[1:], self.counts)
        return np.flatnonzero(np.arange(len(self.starts)) + length <= last)

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash of the word sequence that starts at each given word."""
        return _range_hashes(self.hashes, starts, starts + lengths, _RUN_BASE)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def words_of(texts: pa.Array, lower: bool = False, is_word: np.ndarray = NOT_SPACE) -> Words:
    """Words of a string array; a null text has none. ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[bounds[0] : bounds[-1]] if held and len(texts) else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0] if len(bounds) else np.zeros(1, np.int64)
    if lower:
        data = _LOWER[data]
    inside = is_word[data]
    edge = bounds[:-1][np.diff(bounds) > 0]
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    before[edge] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside.copy()
    after[edge[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces that hold about ``max_bytes`` of text, so that arrays made
    from them stay small; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes + ROW_BYTES, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
