"""Token ids against the tokenizer libraries, exact round trips, and the wavelet matrix against NumPy."""

from __future__ import annotations

import base64
import os
import zlib
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm import bpe, wavelet

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, JSON = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/byte_bpe_50k.json"
# Made up for the test: white space of all kinds, contractions, special tokens' strings, split characters.
ODD = ["", None, " ", "  a  b ", "a \n b\n\n c \t", "x\n y", "\x1c \x1d a", "a \xa0 b\u2003 c \u3000d", "it's I'M we'll 12ab 3 !?", "<|endoftext|> a",
       "🎉🎉 é", " lead", "tail ", "a" * 3000, "\x00 \x7f", "ok \u200b z \x85 y",
       "ates.\nOnwh it.\nb c\nd! e?\n\nf \ta\n5 .\n. x\n", "\nab \u3000\ncd.\n\te"]


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    odd = spark.createDataFrame([(-i, t) for i, t in enumerate(ODD, 1)], "doc_id bigint, text string")
    return spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").union(odd).withColumn("ids", F.lit("clash"))


def test_ids_equal_tiktoken_and_decode_to_the_text(docs):
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = bpe.tokenizer_from_ranks(RANKS)
    encoded = bpe.encode(docs, tokenizer)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in encoded.collect():
        assert row.ids == library.encode_ordinary(texts[row.doc_id]), row.doc_id
    for row in bpe.decode(encoded, tokenizer).collect():
        assert bytes(row.decoded).decode() == texts[row.doc_id]
    assert bpe.encode(docs.limit(0), tokenizer).collect() == []


def test_words_are_remembered_without_their_neighbours():
    encoder, library = bpe.Encoder(bpe.read_tokenizer(JSON)), Tokenizer.from_file(JSON)
    text = "one two.\nthree!!\nfour (two)"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert set(encoder) == {"\none", "two", "two.", "\nthree", "\nthree!!", "\nfour", "(two)"}


@pytest.mark.parametrize("memory", [0, bpe.MEMORY_BYTES])
def test_texts_encoded_together_equal_the_library(monkeypatch, memory):
    monkeypatch.setattr(bpe, "MEMORY_BYTES", memory)
    encoder, library = bpe.Encoder(bpe.read_tokenizer(JSON)), Tokenizer.from_file(JSON)
    library.encode_special_tokens = True
    for texts in (ODD, ODD[::-1], ["two! " + (text or "") for text in ODD], [None], []):
        got = encoder.encode_all(pa.array(texts, pa.string()))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_a_word_of_many_texts_is_encoded_once(monkeypatch):
    encoder, encoded = bpe.Encoder(bpe.read_tokenizer(JSON)), []
    encode_word = encoder._encode_word
    monkeypatch.setattr(encoder, "_encode_word", lambda word: encoded.append(word) or encode_word(word))
    encoder.encode_all(pa.array(["a word, a word", "word! word"]))
    encoder.encode_all(pa.array(["one word."], pa.large_string()))
    assert sorted(encoded) == ["\na", "\none", "\nword", "a", "word"]


def _peak_memory() -> float:
    """The most memory that encoding a batch took, as a multiple of the batch."""
    words = np.array([f"w{i:05d}" for i in range(20_000)])  # made up for the test
    texts = [" ".join(words[part]) for part in np.random.default_rng(1).integers(0, len(words), (4_000, 600))]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    assert sum(len(rows) for rows, _ in bpe.encoded_rows(iter([batch]), bpe.read_tokenizer(JSON))) == len(texts)
    return pa.default_memory_pool().max_memory() / batch.nbytes


def test_a_large_batch_is_encoded_in_little_memory():
    with ProcessPoolExecutor(1, get_context("spawn")) as fresh:
        assert fresh.submit(_peak_memory).result() < 4


def test_decoding_in_parts_keeps_null_and_empty_ids(spark):
    rows = spark.sql("""SELECT * FROM VALUES (1, array_repeat(64, 900000)), (2, NULL), (3, array()), (4, array_repeat(65, 900000)),
                        (5, array(66)) AS t(doc_id, ids)""").coalesce(1)
    got = dict(bpe.decode(rows, bpe.tokenizer_from_ranks(RANKS)).collect())
    table = bpe.token_bytes(bpe.tokenizer_from_ranks(RANKS))
    assert got == {1: table[64] * 900_000, 2: None, 3: b"", 4: table[65] * 900_000, 5: table[66]}


def test_offsets_equal_the_library():
    tokenizer = bpe.read_tokenizer(JSON)
    library, table = Tokenizer.from_file(JSON), bpe.token_bytes(tokenizer)
    library.post_processor = None
    for text in ("a 🎉🎉 é", "plain words", "日本語 text"):
        found = library.encode(text, add_special_tokens=False)
        spans = bpe.character_offsets(np.array(found.ids), table)
        assert all(text[a:b] for a, b in spans) and spans[0][0] == 0 and spans[-1][1] == len(text)
        assert [tuple(map(int, s)) for s in spans] == found.offsets


def test_encode_returns_offsets(docs):
    library = Tokenizer.from_file(JSON)
    library.post_processor, library.encode_special_tokens = None, True
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in bpe.encode(docs, bpe.read_tokenizer(JSON), offsets=True).collect():
        found = library.encode(texts[row.doc_id], add_special_tokens=False)
        assert (row.ids, [tuple(x) for x in row.offsets]) == (found.ids, found.offsets), row.doc_id


def test_shards_hold_all_ids_in_order(spark, docs, scratch_dir):
    library = Tokenizer.from_file(JSON)
    library.encode_special_tokens = True
    path = f"{scratch_dir}/shards"
    wavelet.write_shards(docs, path, bpe.read_tokenizer(JSON), end_id=2, block_tokens=5000)
    got, start, found = wavelet.read_tokens(spark, path).orderBy("doc_id").collect(), 0, []
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert [r.doc_id for r in got] == sorted(texts)
    for row in got:
        ids = [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        found += [(row.doc_id, i) for i, t in enumerate(ids) if t == 262]
    assert sorted(map(tuple, wavelet.find_token(spark, path, 262).collect())) == found
    wavelet.write_shards(docs.limit(0), f"{scratch_dir}/none", bpe.read_tokenizer(JSON), end_id=2)
    assert wavelet.read_tokens(spark, f"{scratch_dir}/none").collect() == []


@pytest.mark.parametrize("size", [0, 1, 7, 8, 512, 20_000])
def test_wavelet_matrix(size):
    values = np.random.default_rng(size).integers(0, 40, size)
    matrix = wavelet.WaveletMatrix.of(values, 6)
    assert (matrix.values() == values).all()
    assert [matrix.access(i) for i in range(min(size, 50))] == values[:50].tolist()
    for token in range(41):
        assert matrix.count(token) == (values == token).sum()
        assert (matrix.find(token) == np.flatnonzero(values == token)).all()


def test_ids_beyond_the_vocabulary_are_an_error():
    with pytest.raises(ValueError, match="64 doesn't fit in 6 bits"):
        wavelet.WaveletMatrix.of(np.array([3, 64]), 6)
