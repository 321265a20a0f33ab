"""Token ids in files of independent zstandard frames with a trailing seek table.

A file holds documents in ascending id order, a few thousand tokens' worth to a frame:

    frame ...      zstandard; inside: count n, n ids (int64), n lengths, all token ids
    index          skippable frame: for each frame its first document id and the number
                   of tokens before it (both int64)
    seek table     skippable frame of the public zstandard seekable format: compressed
                   size, plain size and checksum (low half of XXH64) of each frame

All numbers are little-endian and unsigned, 32 bits wide unless said otherwise. Any
zstandard tool can unpack the file; a reader that wants some documents fetches the end
of the file and decompresses only the frames that hold them.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postrade.llm.encoders import ENCODED_BYTES, TokenizerFile
from postrade.llm.stages import stored
from postrade.llm.words import slices

FRAME_TOKENS = 262_144
INDEX_MAGIC, SEEK_TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUM_FLAG = 0x80
# Stands in the files for a document without an id.
NO_ID = -(2**63)

MANIFEST_SCHEMA = "path string, first_id long, last_id long, n_docs long, n_tokens long"


class FileWriter:
    def __init__(self, stream, frame_tokens: int = FRAME_TOKENS):
        self._stream, self._frame_tokens = stream, frame_tokens
        self._ids: list[int] = []
        self._tokens: list[bytes] = []
        self._held = 0
        self._frames: list[tuple[int, int, int]] = []
        self._index: list[tuple[int, int]] = []
        self._written = 0

    def add(self, doc_id: int, tokens: bytes) -> None:
        """``tokens``: the document's ids as little-endian unsigned 32-bit integers."""
        self._ids.append(doc_id)
        self._tokens.append(tokens)
        self._held += len(tokens) // 4
        if self._held >= self._frame_tokens:
            self._end_frame()

    def _end_frame(self) -> None:
        if not self._ids:
            return
        lengths = np.array([len(t) // 4 for t in self._tokens], "<u4")
        plain = b"".join(
            [struct.pack("<I", len(self._ids)), np.array(self._ids, "<i8").tobytes(), lengths.tobytes(), *self._tokens]
        )
        packed = zstandard.ZstdCompressor(level=3).compress(plain)
        self._stream.write(packed)
        self._frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self._index.append((self._ids[0], self._written))
        self._written += self._held
        self._ids, self._tokens, self._held = [], [], 0

    def close(self) -> None:
        self._end_frame()
        n = len(self._frames)
        self._stream.write(struct.pack("<II", INDEX_MAGIC, 16 * n) + np.array(self._index, "<i8").tobytes())
        entries = b"".join(struct.pack("<III", *frame) for frame in self._frames)
        self._stream.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(entries) + 9) + entries)
        self._stream.write(struct.pack("<IBI", n, CHECKSUM_FLAG, FOOTER_MAGIC))
        self._stream.close()


class FileReader:
    """Documents of one file, given as a seekable binary stream of ``size`` bytes."""

    def __init__(self, stream, size: int):
        self._stream = stream
        stream.seek(size - 9)
        n, flags, magic = struct.unpack("<IBI", stream.read(9))
        if magic != FOOTER_MAGIC or not flags & CHECKSUM_FLAG:
            raise ValueError("not a token file: it has no seek table with checksums")
        stream.seek(size - 9 - 12 * n - 8 - 16 * n)
        self.first_ids, self.tokens_before = np.frombuffer(stream.read(16 * n), "<i8").reshape(n, 2).T
        stream.seek(8, 1)
        self.frames = np.frombuffer(stream.read(12 * n), "<u4").reshape(n, 3)
        self.positions = np.concatenate(([0], np.cumsum(self.frames[:, 0], dtype=np.int64)))

    def frame(self, k: int) -> Iterator[tuple[int, int, bytes]]:
        """(id, tokens of the file before it, tokens) of frame k's documents, after
        checking the frame."""
        self._stream.seek(int(self.positions[k]))
        plain = zstandard.ZstdDecompressor().decompress(self._stream.read(int(self.frames[k, 0])), int(self.frames[k, 1]))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.frames[k, 2]:
            raise ValueError(f"frame {k} is damaged: its checksum differs")
        (n,) = struct.unpack_from("<I", plain)
        ids = np.frombuffer(plain, "<i8", n, 4)
        at, before = 4 + 12 * n, int(self.tokens_before[k])
        for doc_id, length in zip(ids.tolist(), np.frombuffer(plain, "<u4", n, 4 + 8 * n).tolist()):
            yield doc_id, before, plain[at : at + 4 * length]
            at, before = at + 4 * length, before + length

    def frames_of(self, wanted: Iterable[int] | None = None) -> list[int]:
        """Frames that may hold the wanted ids: all of them by default."""
        if wanted is None:
            return list(range(len(self.frames)))
        needed: set[int] = set()
        for doc_id in wanted:
            first = int(np.searchsorted(self.first_ids, doc_id, "left")) - 1
            last = int(np.searchsorted(self.first_ids, doc_id, "right"))
            needed.update(range(max(first, 0), last))
        return sorted(needed)


def write_token_files(docs: DataFrame, tokenizer: TokenizerFile, folder: str, end_id: int | None = None) -> DataFrame:
    """Encode every text, write the files under ``folder`` and return their manifest.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Documents are dealt
    to files by ranges of ids, so files in order of ``first_id`` hold all documents in
    ascending order; rows with one id follow in order of their text. Null text is empty,
    a null id comes first and reads back as null. ``end_id`` is appended to each
    document. An empty table gives no files.

    A task that is run again writes another file; the manifest names the finished one,
    and readers go by the manifest. ``folder`` must be one that all executors reach.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokenizer.encoder(), b"" if end_id is None else struct.pack("<I", end_id)
        store, root = fs.FileSystem.from_uri(folder)
        writer, path, ids, n_docs, n_tokens = None, f"{uuid.uuid4().hex}.tokens", [], 0, 0
        for batch in slices(batches, max_bytes=ENCODED_BYTES):
            if writer is None:
                store.create_dir(root, recursive=True)
                writer = FileWriter(store.open_output_stream(f"{root}/{path}"))
            doc_ids = batch.column("doc_id").fill_null(NO_ID).to_pylist()
            ids = [ids[0] if ids else doc_ids[0], doc_ids[-1]]
            for doc_id, tokens in zip(doc_ids, encoder.ids(batch.column("text").to_pylist())):
                writer.add(doc_id, tokens + end)
                n_docs += 1
                n_tokens += (len(tokens) + len(end)) // 4
        if writer is not None:
            writer.close()
            row = {"path": f"{folder}/{path}", "first_id": ids[0], "last_id": ids[1], "n_docs": n_docs, "n_tokens": n_tokens}
            yield pa.RecordBatch.from_pylist([row])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    dealt = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(dealt.mapInArrow(written, MANIFEST_SCHEMA), "token-files")


def read_token_files(manifest: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """doc_id, start (tokens in all files before the document) and ``tokens`` (binary) of
    every document, or of those with the wanted ids."""
    # A manifest has one row for each file, far fewer than there are documents.
    files = sorted(manifest.collect(), key=lambda f: f.first_id)
    keep = None if wanted is None else set(wanted)
    parts, start = [], 0
    for f in files:
        if wanted is None or any(f.first_id <= w <= f.last_id for w in wanted):
            parts.append((f.path, start))
        start += f.n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as stream:
                    reader = FileReader(stream, stream.size())
                    for k in reader.frames_of(wanted):
                        kept = [d for d in reader.frame(k) if keep is None or d[0] in keep]
                        ids, before, tokens = zip(*kept) if kept else ((), (), ())
                        columns = [
                            pa.array([None if i == NO_ID else i for i in ids], pa.int64()),
                            pa.array([row["start"] + b for b in before], pa.int64()),
                            pa.array(tokens, pa.binary()),
                        ]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "tokens"])

    spark = manifest.sparkSession
    listed = spark.createDataFrame(parts, "path string, start long").repartition(max(1, len(parts)))
    return listed.mapInArrow(read, "doc_id long, start long, tokens binary")
