import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from postrade.llm import encoders
from postrade.llm.encoders import TokenizerFile
from postrade.llm.token_counts import count_tokens
from postrade.llm.token_files import FileReader, read_token_files, write_token_files

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name, texts):
    tokenizer = Tokenizer.from_file(path(name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


# Text invented to hold what a split at spaces could get wrong.
TRICKY = ["<|endoftext|> a<|startoftext|>b", "é ́x", "ΑΣ ΑΣΑ ΣΑΣ.", "it's 12 o'clock now", "İI ǅ", "a b\u0085c"]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_the_plain_encoding(name, odd_texts):
    texts = odd_texts + TRICKY
    found = TokenizerFile.read(path(name)).encoder().ids(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in found] == plain_ids(name, texts)


def test_split_pieces_have_the_ids_of_whole_texts():
    # Random text made up for the test, of what normalising and splitting treat specially.
    parts = [*("'" * 4 + "asStTmdDrevElL019.!<|>  \t\n"), "'LL", "'re", *"éÉ×÷ÿÞßœ漢Σςİ\u0301\x85\xa0\x00\x7f½Ж’", "<|endoftext|>", "<|ENDOFTEXT|>"]
    chosen = random.Random(5)
    texts = ["".join(chosen.choices(parts[: chosen.choice([20, 34, len(parts)])], k=chosen.randrange(25))) for _ in range(20_000)]
    found = TokenizerFile.read(path(FILES[0])).encoder().ids(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in found] == plain_ids(FILES[0], texts)


def test_new_words_are_encoded_together_and_only_once(monkeypatch):
    encoder = encoders.Encoder(TokenizerFile.read(path(FILES[0])))
    asked, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: asked.extend(texts) or encode(texts))
    # Words made up for the test.
    texts = [" ".join(f"{a}{b}{c}x" for b in "abcdefghij" for c in "klmnopqrst") for a in "uvwxyz"]
    expected = plain_ids(FILES[0], texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.ids(texts)] == expected
    assert 0 < len(asked) < 10
    asked.clear()
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.ids(texts)] == expected
    assert asked == []


def test_ids_stay_right_when_pieces_are_forgotten(monkeypatch):
    monkeypatch.setattr(encoders, "KNOWN_BYTES", 2000)
    encoder = encoders.Encoder(TokenizerFile.read(path(FILES[0])))
    for i in range(30):
        texts = [f"common words and word{chr(97 + i % 26)}{chr(97 + j)} 漢{i}" for j in range(20)]
        assert [np.frombuffer(t, "<u4").tolist() for t in encoder.ids(texts)] == plain_ids(FILES[0], texts)
        assert encoder._pieces.nbytes + encoder._ids.nbytes <= 2000


def test_sentencepiece_counts():
    from sentencepiece import SentencePieceProcessor

    name = path("piece_bpe_32k.model")
    assert TokenizerFile.read(name).encoder().counts(["two words", None]) == [
        len(SentencePieceProcessor(model_file=name).encode("two words")),
        0,
    ]


@pytest.mark.parametrize("name", FILES)
def test_counts_come_from_the_cache_once_stored(spark, documents, odd_texts, out_dir, name):
    tokenizer = TokenizerFile.read(path(name))
    docs = documents(list(enumerate(odd_texts)))
    expected = {i: (len((t or "").encode()), len(ids)) for i, (t, ids) in enumerate(zip(odd_texts, plain_ids(name, odd_texts)))}
    for _ in range(2):
        rows = count_tokens(docs, tokenizer, out_dir).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == expected
    cached = spark.read.parquet(out_dir)
    assert cached.count() == cached.select("digest").distinct().count() <= len(set(odd_texts))

    # A count planted in the cache is used, so known text is not encoded again.
    known = cached.withColumn("n_tokens", cached.n_tokens + 1000)
    known.write.parquet(out_dir + "-planted")
    assert {r.n_tokens for r in count_tokens(docs, tokenizer, out_dir + "-planted").collect()} == {n + 1000 for _, n in expected.values()}


def test_counts_of_an_empty_table(documents, out_dir):
    assert count_tokens(documents([]), TokenizerFile.read(path(FILES[0])), out_dir).collect() == []


def test_token_files_round_trip(documents, odd_texts, out_dir):
    texts = odd_texts + [f"text {i} " * (i % 7) for i in range(300)]
    ids = list(range(0, 5 * len(texts), 5))
    rows = [*zip(ids, texts), (None, "no id")]
    random.Random(0).shuffle(rows)
    manifest = write_token_files(documents(rows), TokenizerFile.read(path(FILES[0])), out_dir, 2)
    found = sorted(read_token_files(manifest).collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    expected = [i + [2] for i in plain_ids(FILES[0], ["no id", *texts])]
    assert [r.doc_id for r in found] == [None, *ids]
    assert [np.frombuffer(r.tokens, "<u4").tolist() for r in found] == expected
    assert [r.start for r in found] == np.cumsum([0] + [len(e) for e in expected])[:-1].tolist()

    some = read_token_files(manifest, [ids[3], ids[200], 1]).collect()
    assert {(r.doc_id, r.start) for r in some} == {(r.doc_id, r.start) for r in found if r.doc_id in (ids[3], ids[200])}


def test_readers_unpack_only_wanted_frames_and_notice_damage():
    import io

    from postrade.llm.token_files import FileWriter

    class Kept(io.BytesIO):
        def close(self):
            pass

    out = Kept()
    writer = FileWriter(out, frame_tokens=10)
    for i in range(100):
        writer.add(i, np.arange(i % 5, dtype="<u4").tobytes())
    writer.close()
    data = bytearray(out.getvalue())
    reader = FileReader(io.BytesIO(data), len(data))
    assert len(reader.frames) > 10 and len(reader.frames_of([52])) == 1
    assert [d[0] for k in reader.frames_of() for d in reader.frame(k)] == list(range(100))

    k = reader.frames_of([52])[0]
    data[int(reader.positions[k + 1]) - 3] ^= 1
    damaged = FileReader(io.BytesIO(data), len(data))
    with pytest.raises(Exception):
        list(damaged.frame(k))
    assert list(damaged.frame(k - 1))


def test_no_files_for_an_empty_table(documents, out_dir):
    manifest = write_token_files(documents([]), TokenizerFile.read(path(FILES[0])), out_dir, 2)
    assert read_token_files(manifest).collect() == []
