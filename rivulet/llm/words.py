"""Words of a whole Arrow text column as NumPy arrays: spans, hashes and k-grams.

The operators that compare word sequences (winnowing, repeated passages) need a hash for
every run of k words of every text. Here a block of texts is one byte array, and each step
works on the whole block. UTF-8 makes this exact: every byte of a non-ASCII character is
0x80 or above, so an ASCII separator byte is always a separator character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are processed in blocks of about this many bytes; a longer text is its own block.
BLOCK_BYTES = 1 << 20


def separators(*spans: tuple[int, int]) -> np.ndarray:
    """256 flags, true for the bytes of a word; ``spans`` are the separators' inclusive ranges."""
    flags = np.ones(256, bool)
    for low, high in spans:
        flags[low:high + 1] = False
    return flags


#: Words between ASCII white space.
PLAIN = separators((0x20, 0x20), (0x09, 0x0D))
#: Runs of digits, lower-case letters and non-ASCII characters, after lower-casing A-Z.
FOLDED = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of a common 64-bit hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = (np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


class Sums:
    """Prefix sums of a sequence of 64-bit values that give the hash of any of its runs."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(10, int(len(values)).bit_length())
        power, self._inverse = _powers(size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:len(values)], out=self._sums[1:])

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the runs from ``start`` to before ``end``."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + _STEP)


class Words:
    """The words of one block of texts.

    ``start`` and ``end`` are byte offsets in ``data``, ``first`` is the index of each text's
    first word with the total at its end, and ``sums`` hashes runs of words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, fold: bool):
        if fold:
            data = data + (((data >= 65) & (data <= 90)) * np.uint8(32))
        self.data, self.offsets = data, offsets
        inside = word_bytes[data]
        before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
        before[1:], after[:-2] = inside, inside[1:]
        before[offsets] = False
        after[offsets[offsets > 0] - 1] = False
        self.start = np.flatnonzero(inside & ~before[:-1])
        self.end = np.flatnonzero(inside & ~after[:-1]) + 1
        self.first = np.searchsorted(self.start, offsets)
        letters = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
        self.hashes = Sums(letters[data]).runs(self.start, self.end)
        self.sums = Sums(self.hashes)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def grams(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on, as far as the block goes."""
        start = np.arange(max(0, len(self) - size + 1))
        return self.sums.runs(start, start + size)


def blocks(texts: pa.Array, word_bytes: np.ndarray, fold: bool = False,
           block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Cut a text column into blocks; yield each block's first and last + 1 row and its words.

    A null text has no words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes)))
        last = min(last, len(texts))
        low, high = offsets[row], offsets[last]
        yield row, last, Words(data[low:high], offsets[row:last + 1] - low, word_bytes, fold)
        row = last


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values, by doubling."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:]) if step < len(values) else values[:0]
        reach += step
    return values


def winnow(words: Words, size: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the k-grams of ``size`` words that winnowing keeps.

    In every run of ``span`` words of one text, the smallest k-gram hash is kept, with its
    ties. So two texts that share ``span`` words share a kept k-gram there.
    """
    width = span - size + 1
    if len(words) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = words.grams(size) | np.uint64(1)
    least = _sliding(grams, width, np.minimum)
    text = words.text_of()
    least[text[:len(text) - span + 1] != text[span - 1:]] = 0
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    kept = np.flatnonzero(_sliding(around, width, np.maximum) == grams)
    return kept, grams[kept]
