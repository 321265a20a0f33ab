"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier for each bit, over hashed
character n-grams, predicts that bit of a text's language; the nearest codeword, with
each bit's disagreement weighted by the loss of its margin, names the language. A wrong
bit or two is outvoted, and a text whose two nearest codewords are about as far away is
flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postrade.llm.words import mixed, slices, words_of

N_FEATURES = 2048
UNKNOWN = "und"
# Texts are counted this many bytes at a time; each byte needs about a hundred while it is.
SLICE_BYTES = 500_000
# Labelled rows that a model learns from, for each language.
SAMPLE_PER_LANGUAGE = 1000
# Below this share of the loss between the two nearest codewords a text is ambiguous.
AMBIGUOUS_MARGIN = 0.05


def codewords(n: int, n_bits: int | None = None, seed: int = 0) -> np.ndarray:
    """n rows of +1 and -1, far from each other. Up to seven languages get the exhaustive
    code, in which any two differ in half of all bits; more get the best of many random
    codes of about ten bits for each doubling of n."""
    if n <= 7:
        splits = np.arange(1, 2 ** max(n - 1, 1)) if n > 1 else np.array([1])
        return np.array([[1 if i and (s >> (i - 1)) & 1 else -1 for s in splits] for i in range(n)], np.float64)
    n_bits = n_bits or int(10 * np.ceil(np.log2(n)))
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (n, n_bits))
        distance = (n_bits - code @ code.T) / 2 + n_bits * np.eye(n)
        if distance.min() > apart and (np.abs(code.sum(0)) < n).all():
            best, apart = code, distance.min()
    return best


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit-length rows of hashed counts of the 1- to 3-byte pieces that start in a
    lower-cased word, and whether each text has a letter at all."""
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    has_letter = pc.match_substring_regex(lowered, r"\p{L}").to_numpy(zero_copy_only=False)
    # Two spaces after each text keep its pieces clear of the next one.
    words = words_of(pc.binary_join_element_wise(lowered, "  ", ""))
    n, size = len(texts), len(words.data)
    edges, text_of = np.zeros(size + 1, np.int8), np.zeros(size + 1, np.int64)
    edges[words.starts] += 1
    edges[words.ends] -= 1
    inside = np.cumsum(edges[:-1]).astype(bool)
    text_of[words.starts] = np.diff(words.text_of, prepend=0)
    row = np.cumsum(text_of[:-1])[inside] * N_FEATURES
    letter = np.where(inside, words.data, 32).astype(np.uint64)
    following = np.roll(letter, -1)
    pair = letter << np.uint64(8) | following
    counts = np.zeros(n * N_FEATURES)
    for k, piece in enumerate((letter, pair, pair << np.uint64(8) | np.roll(letter, -2)), 1):
        cell = mixed(piece[inside] + np.uint64(k << 32)) % np.uint64(N_FEATURES)
        counts += np.bincount(row + cell.astype(np.int64), minlength=n * N_FEATURES)
    rows = np.sqrt(counts.reshape(n, N_FEATURES))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12), has_letter


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def decode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the nearest language, its share of the likelihood, and the margin to
        the second nearest as a share of the loss."""
        margins = rows @ self.weights[:-1] + self.weights[-1]
        # Logistic loss of every bit under each language's codeword, steepened so that a
        # margin of one stands for a sure bit.
        losses = np.logaddexp(0, -3 * margins[:, None, :] * self.code[None]).sum(2)
        likelihood = np.exp(losses.min(1, keepdims=True) - losses)
        ordered = np.sort(losses, axis=1)
        gap = (ordered[:, 1] - ordered[:, 0]) / np.maximum(ordered[:, 1], 1e-12) if losses.shape[1] > 1 else np.ones(len(rows))
        best = losses.argmin(1)
        return best, likelihood[np.arange(len(rows)), best] / likelihood.sum(1), gap


def fit_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE, penalty: float = 1e-3) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are ignored.

    At most ``sample_per_language`` rows of each language are used, those with the
    smallest hashes of their text, so a rerun learns the same. Each bit's classifier is a
    ridge regression to +1 and -1 in which all languages weigh alike.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((N_FEATURES + 1, 1)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            values = features(batch.column("text"))[0].astype("<f4")
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([v.tobytes() for v in values], pa.binary())], ["lang", "values"])

    order = F.xxhash64("text")
    gram, target = np.zeros((N_FEATURES + 1, N_FEATURES + 1)), np.zeros((N_FEATURES + 1, len(languages)))
    for i, language in enumerate(languages):
        sample = known.where(F.col("lang") == language).orderBy(order, "text").limit(sample_per_language)
        x = np.array([np.frombuffer(r["values"], "<f4") for r in sample.mapInArrow(rows, "lang string, values binary").collect()], np.float64)
        x = np.hstack([x, np.ones((len(x), 1))])
        gram += x.T @ x / len(x)
        target[:, i] = x.mean(0)
    code = codewords(len(languages))
    weights = np.linalg.solve(gram + penalty * len(languages) * np.eye(len(gram)), target @ code)
    return LanguageModel(languages, code, weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous``.

    Only ``text`` is read. Text that is null or holds no letter, and all text under a
    model without languages, is ``und`` with score 0, not ambiguous. Columns of these
    names are replaced.
    """
    added = {"lang_pred": pa.string(), "lang_score": pa.float64(), "lang_ambiguous": pa.bool_()}
    kept = docs.drop(*added)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            rows, has_letter = features(batch.column("text"))
            if model.languages:
                best, score, gap = model.decode(rows)
            else:
                best, score, gap, has_letter = np.zeros(len(rows), int), np.zeros(len(rows)), np.ones(len(rows)), np.zeros(len(rows), bool)
            names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)]
            columns = [pa.array(names, pa.string()), pa.array(np.where(has_letter, score, 0.0)), pa.array(has_letter & (gap < AMBIGUOUS_MARGIN))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    schema = kept.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in zip(added, ("string", "double", "boolean")))).schema
    return kept.mapInArrow(predicted, schema)
