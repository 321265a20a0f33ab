"""Public tokenizer files as encoders that run inside Spark tasks.

The file is read once where the job is built and travels with the tasks, so executors
need no copy of it. Tokenizers that drop white space encode each piece of a word on its
own; the distinct pieces of many texts are encoded once and remembered, which makes
encoding a large corpus several times faster with the same ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
from array import array
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postrade.llm.words import NOT_SPACE, words_of

# Texts are best encoded this many bytes at a time: more share more pieces.
ENCODED_BYTES = 2_000_000
# What a worker process may remember of pieces and their ids.
KNOWN_BYTES = 32_000_000
# Pieces encoded in one call, as the words of one text.
PIECES_A_TEXT = 500
# A split pattern whose pieces hold no white space, so that words are encoded apart.
_PIECES_WITHOUT_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE_SAFE_NORMALIZERS = {"NFC", "Lowercase"}
# Words of plain Western European characters are split into these pieces here. Others are
# encoded whole: their characters may normalise to others, and "<|" may start a special token.
_NOT_PLAIN = re.compile(r"<\||[^!-~À-ÖØ-öø-ÿ]")
_LETTER, _DIGIT, _OTHER = 1, 2, 3
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = _LETTER
_KINDS[list(b"0123456789")] = _DIGIT
_CONTROL = NOT_SPACE & (np.arange(256) < 32) | (np.arange(256) == 127)
# In UTF-8, À to ÿ are this byte and a second one, of which two are signs (× and ÷).
_ACCENTED, _SIGNS = 0xC3, (0x97, 0xB7)


def _pieces_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The parts that a tokenizer which drops white space encodes apart, of all texts in
    order: pieces of plain words in lower case, and other words whole. Text t holds the
    pieces offsets[t] to offsets[t + 1]."""
    words = words_of(texts)
    data = np.concatenate((words.data, np.zeros(3, np.uint8)))
    kinds = _KINDS[data]
    word_starts = np.zeros(len(data), bool)
    word_starts[words.starts] = True
    starts = word_starts | (kinds == _DIGIT)
    starts[1:] |= kinds[1:] != kinds[:-1]

    high = np.flatnonzero(data >= 128)
    second = data[high - 1] == _ACCENTED
    sign = np.isin(np.where(second, data[high], data[high + 1]), _SIGNS)
    accented = (second | (data[high] == _ACCENTED)) & ~sign
    special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    odd = np.concatenate((high[~accented], special, np.flatnonzero(_CONTROL[words.data])))
    upper = (data >= ord("A")) & (data <= ord("Z"))
    upper[high[accented & second & (data[high] < 0x9F)]] = True
    if len(odd):
        whole = np.unique(np.searchsorted(words.starts, odd, "right") - 1)
        edges = np.zeros(len(data), np.int8)
        edges[words.starts[whole]] += 1
        edges[words.ends[whole]] -= 1
        split = np.cumsum(edges, dtype=np.int8) == 0
        upper &= split
        starts &= split | word_starts
    data += upper.view(np.uint8) << 5

    # An apostrophe between other pieces takes the letters of a contraction along.
    quotes = np.flatnonzero((data == ord("'")) & starts)
    quotes = quotes[starts[quotes + 1] & ~word_starts[quotes + 1]]
    one = quotes[np.isin(data[quotes + 1], list(b"stmd"))]
    pairs = data[quotes + 1].astype(np.uint16) << 8 | data[quotes + 2]
    two = quotes[np.isin(pairs, [a << 8 | b for a, b in (b"re", b"ve", b"ll")]) & ~word_starts[quotes + 2]]
    starts[np.concatenate((one, two)) + 1] = False
    starts[np.concatenate((one + 2, two + 3))] = True

    inside = NOT_SPACE[data]
    inside[-3:] = False
    at = np.flatnonzero(starts & inside)
    held = data[inside]
    bounds = np.append(np.flatnonzero(starts[inside]), len(held))
    pieces = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(held))
    return pieces, np.searchsorted(at, np.append(words.starts, len(data))[words.offsets])


_open: dict[str, "Encoder"] = {}


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer as its file's bytes: ``.json`` for the tokenizers library, ``.model``
    for sentencepiece."""

    kind: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        with open(path, "rb") as f:
            return cls(os.path.splitext(path)[1], f.read())

    @property
    def version(self) -> str:
        """Digest that changes with any change to the tokenizer."""
        return hashlib.sha256(self.kind.encode() + b":" + self.content).hexdigest()

    @property
    def drops_spaces(self) -> bool:
        """Whether white space only separates words and never enters a token."""
        if self.kind != ".json":
            return False
        config = json.loads(self.content)
        normalizer, splitter = config.get("normalizer") or {}, config.get("pre_tokenizer") or {}
        steps = normalizer.get("normalizers", [normalizer] if normalizer else [])
        first = splitter.get("pretokenizers", [splitter])[0]
        return (
            all(s["type"] in _SPACE_SAFE_NORMALIZERS or s.get("pattern") == {"Regex": r"\s+"} and s["content"] == " " for s in steps)
            and first.get("type") == "Split"
            and first["pattern"].get("Regex") == _PIECES_WITHOUT_SPACES
            and first["behavior"] == "Removed"
            and first["invert"]
            and config.get("post_processor") is None
            and not any(" " in t["content"] for t in config.get("added_tokens", []))
        )

    def encoder(self) -> Encoder:
        """The encoder of this worker process, opened at first use."""
        key = self.version
        if key not in _open:
            _open[key] = Encoder(self)
        return _open[key]


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class Encoder:
    """Token ids of texts, without begin, end or added special tokens."""

    def __init__(self, file: TokenizerFile):
        self.by_piece = file.drops_spaces
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        # The call that last met each known piece, and the number of calls.
        self._met, self._calls = np.zeros(0, np.int64), 0
        self._is_end = np.zeros(0, bool)
        if file.kind == ".model":
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=file.content)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(file.content.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
            if self.by_piece and suffix:
                vocabulary = tokenizer.get_vocab()
                self._is_end = np.zeros(max(vocabulary.values()) + 1, bool)
                self._is_end[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece. Plain ones are encoded together, as the words of a text, and
        told apart by the tokens that end a word."""
        found: dict[str, bytes] = {}
        plain = [p for p in pieces if not _NOT_PLAIN.search(p)] if len(self._is_end) else []
        groups = [plain[i : i + PIECES_A_TEXT] for i in range(0, len(plain), PIECES_A_TEXT)]
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups])):
            ends = 4 * (np.flatnonzero(self._is_end[np.array(ids, np.int64)]) + 1)
            # A vocabulary without an ending for some character leaves its pieces open.
            if len(ends) == len(group):
                packed, ends = _packed(ids), ends.tolist()
                found.update(zip(group, [packed[a:b] for a, b in zip([0, *ends], ends)]))
        alone = [p for p in pieces if p not in found]
        found.update(zip(alone, map(_packed, self._encode(alone))))
        return [found[p] for p in pieces]

    def _ids_of_pieces(self, pieces: pa.Array) -> pa.Array:
        """Ids of distinct pieces. New ones are encoded and remembered; when they take too
        much room, those that were not met for longest are forgotten."""
        places = pc.index_in(pieces, value_set=self._pieces)
        new = pieces.filter(places.is_null())
        places = places.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = np.arange(len(self._pieces), len(self._pieces) + len(new))
        encoded = self._encode_pieces(new.to_numpy(zero_copy_only=False).tolist())
        self._pieces = pa.concat_arrays([self._pieces, new])
        self._ids = pa.concat_arrays([self._ids, pa.array(encoded, pa.large_binary())])
        self._calls += 1
        self._met = np.append(self._met, np.zeros(len(new), np.int64))
        self._met[places] = self._calls
        ids = self._ids.take(pa.array(places))
        if self._pieces.nbytes + self._ids.nbytes > KNOWN_BYTES:
            kept = self._met > np.median(self._met)
            self._pieces, self._ids = self._pieces.filter(pa.array(kept)), self._ids.filter(pa.array(kept))
            self._met = self._met[kept]
        return ids

    def ids(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_piece:
            return [_packed(i) for i in self._encode([t or "" for t in texts])]
        pieces, offsets = _pieces_of(pa.array(texts, pa.large_string()))
        distinct = pieces.dictionary_encode()
        joined = self._ids_of_pieces(distinct.dictionary).take(distinct.indices)
        ends = np.frombuffer(joined.buffers()[1], np.int64)[offsets].tolist()
        ids = memoryview(joined.buffers()[2] or b"")
        return [bytes(ids[a:b]) for a, b in zip(ends, ends[1:])]

    def counts(self, texts: Iterable[str | None]) -> list[int]:
        return [len(ids) // 4 for ids in self.ids(texts)]
