"""Byte-level BPE over Arrow batches: texts to token ids with offsets, and back.

The tokenizers library works on characters, so each byte stands for one printable character. A
rank file lists the tokens' bytes in merge order; replaying the merges gives the library's merge
list. Decoding turns ids back into bytes and joins them before anything is read as text, so a
character that was split between tokens comes back whole.
"""

from __future__ import annotations

import base64
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

#: Text is cut into these pieces, and each is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A Python worker remembers words of up to this many characters with their ids. Once they take more
#: than this many bytes, all but those of the latest texts are forgotten.
LONGEST_REMEMBERED, MEMORY_BYTES = 32, 16_000_000

#: Texts are encoded together up to about this many bytes, which takes some thirty times as much memory.
TEXT_BYTES = 1 << 22

#: Ids are decoded together up to about this many.
DECODED_IDS = 1 << 20

#: A space or line break that no visible character follows.
SPACE_BEFORE_SPACE = r"[ \n](?:[\s\x0B\x1C-\x1F\x{85}\pZ]|\z)"

#: Punctuation marks that split patterns cut from the letters before them.
MARKS = punctuation.replace("_", "")


def byte_characters() -> list[str]:
    """The character of each byte: itself if it prints, else the next one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in prints else next(others)) for b in range(256)]


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts whose merge makes the token, after all merges of lower rank."""
    parts = [bytes([b]) for b in token]
    while len(parts) > 2:
        i = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def tokenizer_from_ranks(path: str, pattern: str = SPLIT_PATTERN) -> str:
    """A tokenizer, as JSON, for a rank file: a line for each token of its base64 bytes and its id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    characters = byte_characters()
    written = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    tokenizer = Tokenizer(models.BPE(vocab={written[t]: r for t, r in ranks.items()},
                                     merges=[(written[a], written[b]) for a, b in merges]))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


def read_tokenizer(path: str) -> str:
    """A byte-level tokenizer file as JSON."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def _load(tokenizer: str) -> Tokenizer:
    loaded = Tokenizer.from_str(tokenizer)
    loaded.encode_special_tokens = True  # in a text, their strings are ordinary text
    return loaded


class Encoder:
    """Ids of whole texts, as little-endian 32-bit integers.

    Byte-level split patterns always cut before a space that a visible character follows, and most
    also before such a line break. So the ids of ``" word"`` and ``"\\nword"`` don't depend on their
    neighbours: each distinct word of many texts is looked up once, and encoded only if it isn't
    remembered. Words are remembered without the space, but with the break. The patterns also keep a
    word of letters whole and cut it from punctuation marks, so such a word needs no search for pieces:
    its bytes, written as characters, go straight to the merges.
    """

    def __init__(self, tokenizer: str):
        self._tokenizer = _load(tokenizer)
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.large_binary())
        self._merges = self._tokenizer.model
        self._written = "".join(byte_characters())
        self._marks = lru_cache(maxsize=1 << 12)(self._encode)
        self._break = self._encode("\n")
        self._cuts_breaks = all(self._encode(f"a{before}\nb") == self._encode("a" + before) + self._break + self._encode("b")
                                for before in ["", *MARKS, " ", "\t", "\n"])
        self._before_word = re.compile(r" (?=\S)|(?=\n\S)" if self._cuts_breaks else r" (?=\S)")

    def __iter__(self) -> Iterator[str]:
        """The words it remembers."""
        return iter(self._words.to_pylist())

    def _encode(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _encode_word(self, word: str) -> bytes:
        before, piece = (self._break, word[1:]) if word[:1] == "\n" else (b"", " " + word)
        if not piece[not before:].isalpha():
            return before + self._encode(piece)
        tokens = self._merges.tokenize(charmap_decode(piece.encode(), "strict", self._written)[0])
        return before + array("I", [token.id for token in tokens]).tobytes()

    def _cut(self, texts: pa.Array) -> pa.Array:
        """The words of each text, as if a break stood before it."""
        spaced = pc.replace_substring(texts, "\n", " \n") if self._cuts_breaks else texts
        words = pc.split_pattern(pc.binary_join_element_wise("\n", spaced, ""), " ")
        uncut = np.flatnonzero(pc.match_substring_regex(texts, SPACE_BEFORE_SPACE))
        if not len(uncut):
            return words
        found = [self._before_word.split(text) for text in texts.take(pa.array(uncut)).to_pylist()]
        places = np.arange(len(texts))
        places[uncut] = len(texts) + np.arange(len(uncut))
        return pa.concat_arrays([words, pa.array([["\n" + first, *others] for first, *others in found], words.type)]).take(pa.array(places))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words."""
        known, size = len(self._words), len(words)
        letters = pc.utf8_rtrim(words, MARKS)
        letters = pc.if_else(pc.utf8_is_alpha(pc.utf8_ltrim(letters, "\n")), letters, words)
        every = pa.concat_arrays([self._words, words, letters]).dictionary_encode()
        places = every.indices.to_numpy()[known:]
        stems = np.arange(len(every.dictionary))  # where each word without its last marks stands
        stems[places[:size]] = places[size:]
        marked = stems[known:] != np.arange(known, len(stems))
        # NumPy makes Python's strings several times as fast as Arrow does.
        new = every.dictionary[known:].to_numpy(zero_copy_only=False)
        ids = np.full(len(new), None)
        ids[~marked] = list(map(self._encode_word, new[~marked]))
        starts = pa.concat_arrays([self._ids, pa.array(ids, pa.large_binary())]).take(pa.array(stems[known:][marked]))
        ids[marked] = [start + self._marks(word[len(word.rstrip(MARKS)):])
                       for start, word in zip(starts.to_numpy(zero_copy_only=False), new[marked])]
        found = pa.concat_arrays([self._ids, pa.array(ids, pa.large_binary())])
        self._remember(every.dictionary, found, places)
        return found.take(pa.array(places[:size]))

    def _remember(self, words: pa.Array, ids: pa.Array, latest: np.ndarray) -> None:
        keep = pc.less_equal(pc.utf8_length(words), LONGEST_REMEMBERED).to_numpy(zero_copy_only=False)
        if words.nbytes + ids.nbytes > MEMORY_BYTES:
            used = np.zeros(len(words), bool)
            used[latest] = True
            keep &= used
        self._words, self._ids = words.filter(pa.array(keep)), ids.filter(pa.array(keep))

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; none for null."""
        cut = self._cut(texts.cast(pa.string()).fill_null(""))
        words = cut.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        _, ends, data = ids.buffers()
        starts = np.frombuffer(ends, np.int64)[np.cumsum([0, *pc.list_value_length(cut).to_numpy()])].tolist()
        view = memoryview(data)
        return [bytes(view[a + len(self._break):b]) for a, b in pairwise(starts)]

    def encode(self, text: str | None) -> bytes:
        return self.encode_all(pa.array([text], pa.string()))[0]


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """The encoder of this Python worker, which keeps what it remembers from task to task."""
    return Encoder(tokenizer)


def _parts(sizes: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """First row of each part and the one after its last; a part's sizes add up to about ``most``."""
    before = np.cumsum([0, *sizes.fill_null(0).to_numpy()])[:-1] // most
    return pairwise([*np.flatnonzero(np.diff(before, prepend=-1)).tolist(), len(sizes)])


def encoded_rows(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows of (doc_id, text) in order, as many at a time as are encoded together, with each text's ids."""
    encode_all = encoder(tokenizer).encode_all
    for batch in batches:
        for low, high in _parts(pc.binary_length(batch.column(1)), TEXT_BYTES):
            rows = batch.slice(low, high - low)
            ids = encode_all(rows.column(1))
            pa.default_memory_pool().release_unused()  # else the worker holds it while it does other tasks
            yield rows, ids


def token_bytes(tokenizer: str) -> list[bytes]:
    """The bytes of each id; empty for ids that the vocabulary leaves out."""
    loaded, byte_of = _load(tokenizer), {c: b for b, c in enumerate(byte_characters())}
    vocabulary = loaded.get_vocab(with_added_tokens=False)
    table = [b""] * (1 + max(vocabulary.values()))
    for token, i in vocabulary.items():
        table[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return table


def encode(docs: DataFrame, tokenizer: str, offsets: bool = False) -> DataFrame:
    """Encode every whole text: doc_id and ids (array of int), a row for each row of docs.

    docs: ``doc_id``, ``text``; other columns are ignored. tokenizer: its JSON. Null and empty texts
    have no ids. Strings of special tokens are encoded as ordinary text. With ``offsets``, a column of
    that name holds each id's first character in the text, ``start``, and the one after its last, ``stop``.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(tokenizer) if offsets else None
        for batch, encoded in encoded_rows(batches, tokenizer):
            for low in range(0, len(batch), 256):
                rows, ids = batch.slice(low, 256), encoded[low:low + 256]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                values = np.frombuffer(b"".join(ids), np.int32)
                columns = {"doc_id": rows.column(0), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))}
                if offsets:
                    spans, sizes = character_offsets(values, table), np.diff(ends)
                    spans -= np.repeat(spans[ends[:-1][sizes > 0], 0], sizes[sizes > 0])[:, None]
                    places = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in spans.T], ["start", "stop"])
                    columns["offsets"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), places)
                yield pa.record_batch(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    places = ", offsets array<struct<start: int, stop: int>>" if offsets else ""
    return docs.select("doc_id", "text").mapInArrow(emit, f"doc_id {kind}, ids array<int>{places}")


def _join_tokens(ids: pa.ListArray, table: pa.Array) -> pa.Array:
    """The bytes of each list of ids; null for null."""
    ends = ids.offsets.to_numpy()
    tokens = table.take(ids.values[ends[0]:ends[-1]])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), tokens, mask=ids.is_null()), b"")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Replace the column ``ids`` by ``decoded``, the bytes that the ids stand for.

    All other columns stay. Null ids decode to null. The bytes of a whole text are valid UTF-8;
    those of a part of its ids may begin or end inside a character.
    """
    others = [c for c in encoded.columns if c != "ids"]
    table = pa.array(token_bytes(tokenizer), pa.binary())

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in _parts(pc.list_value_length(batch.column(len(others))), DECODED_IDS):
                rows = batch.slice(low, high - low)
                yield pa.record_batch([*rows.columns[:-1], _join_tokens(rows.column(len(others)), table)], [*others, "decoded"])

    return encoded.select(*others, "ids").mapInArrow(
        emit, StructType([*encoded.select(*others).schema, StructField("decoded", BinaryType())]))


def character_offsets(ids: np.ndarray, table: list[bytes]) -> np.ndarray:
    """First character and the one after the last of each id; a split character counts for all its ids."""
    sizes = np.array([len(table[i]) for i in ids], np.int64)
    data = np.frombuffer(b"".join(table[i] for i in ids), np.uint8)
    seen = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters begun before each byte
    end = np.cumsum(sizes)
    return np.stack([seen[np.minimum(end - sizes + 1, len(data))] - 1, seen[end]], axis=1)
