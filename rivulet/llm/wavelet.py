"""Token shards as wavelet matrices: compact files that can be searched without unpacking.

Documents are sorted by doc_id and encoded; each partition becomes one file, a shard. Its rows are
blocks of whole documents. A block holds its token ids as a wavelet matrix: one plane for each bit
of an id, from the highest on, where every plane is ordered by the bits above it. Beside each plane
stand its ranks, the number of ones before every stride. They find the id at a position, count an id
and locate its occurrences without unpacking the planes.

The files are Parquet, written through Spark, so any store works and a lost task leaves no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.bpe import encoded_rows

#: A block ends with the document that brings it to this many ids.
BLOCK_TOKENS = 1 << 19


#: Bytes of a plane between two of its stored ranks.
STRIDE = 64


class WaveletMatrix:
    """A sequence of integers as bit-planes with rank and select."""

    def __init__(self, planes: np.ndarray, ranks: np.ndarray, size: int):
        """planes: packed bits, one row for each bit of a value, highest first, padded to whole strides.

        ranks: for each plane the ones before every stride, and all of them at the end.
        """
        self.planes, self.ranks, self.size = planes, ranks, size

    @classmethod
    def of(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        if len(values) and int(values.max()) >> bits:
            raise ValueError(f"{values.max()} doesn't fit in {bits} bits")
        values = values.astype(np.uint16 if bits <= 16 else np.uint32)
        strides = -(-len(values) // (8 * STRIDE))
        planes = np.zeros((bits, strides * STRIDE), np.uint8)
        for level in range(bits):
            ones = (values >> (bits - 1 - level)) & 1 == 1
            planes[level, :-(-len(values) // 8)] = np.packbits(ones)
            # Taking by position is about twice as fast as by mask.
            values = np.concatenate([values.take(np.flatnonzero(~ones)), values.take(np.flatnonzero(ones))])
        ranks = np.zeros((bits, strides + 1), np.int32)
        np.cumsum(np.bitwise_count(planes.view(np.uint64)).reshape(bits, strides, STRIDE // 8).sum(axis=2, dtype=np.int32), axis=1, out=ranks[:, 1:])
        return cls(planes, ranks, len(values))

    def _rank(self, level: int, position: int) -> int:
        """Ones before a position of a plane."""
        stride, byte = position // (8 * STRIDE), position // 8
        ones = int(self.ranks[level, stride]) + int(np.bitwise_count(self.planes[level, stride * STRIDE:byte]).sum())
        return ones + (int(self.planes[level, byte]) >> (8 - position % 8)).bit_count() if position % 8 else ones

    def _select(self, level: int, bit: int, places: np.ndarray) -> np.ndarray:
        """Positions of the ones (or zeros) of a plane that have so many others before them."""
        ranks = self.ranks[level] if bit else np.arange(self.ranks.shape[1]) * 8 * STRIDE - self.ranks[level]
        found = np.empty_like(places)
        for low in range(0, len(places), 1 << 12):
            part = places[low:low + (1 << 12)]
            stride = np.searchsorted(ranks, part, side="right") - 1
            inside = np.unpackbits(self.planes[level].reshape(-1, STRIDE)[stride], axis=1) == bit
            at = (np.cumsum(inside, axis=1, dtype=np.int16) > (part - ranks[stride])[:, None]).argmax(axis=1)
            found[low:low + (1 << 12)] = stride * 8 * STRIDE + at
        return found

    def _zeros(self, level: int) -> int:
        return self.size - int(self.ranks[level, -1])

    def values(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        bits = len(self.planes)
        values = np.zeros(self.size, np.uint16 if bits <= 16 else np.uint32)
        for level in reversed(range(bits)):
            ones = np.unpackbits(self.planes[level], count=self.size).view(bool)
            zeros = self._zeros(level)
            values[zeros:] |= values.dtype.type(1 << (bits - 1 - level))
            above = np.empty_like(values)
            above[np.flatnonzero(~ones)] = values[:zeros]
            above[np.flatnonzero(ones)] = values[zeros:]
            values = above
        return values

    def access(self, position: int) -> int:
        """The value at a position."""
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level, position // 8]) >> (7 - position % 8) & 1
            ones = self._rank(level, position)
            position = self._zeros(level) + ones if bit else position - ones
            value = value * 2 + bit
        return value

    def _range(self, value: int) -> tuple[int, int]:
        """Where the value's occurrences stand below the lowest plane."""
        low, high = 0, 0 if value >> len(self.planes) else self.size
        for level in range(len(self.planes)):
            one, two = self._rank(level, low), self._rank(level, high)
            if value >> (len(self.planes) - 1 - level) & 1:
                low, high = self._zeros(level) + one, self._zeros(level) + two
            else:
                low, high = low - one, high - two
        return low, high

    def count(self, value: int) -> int:
        low, high = self._range(value)
        return high - low

    def find(self, value: int) -> np.ndarray:
        """All positions of a value, ascending: each plane's selects lead them back to the one above it."""
        at = np.arange(*self._range(value))
        for level in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - (self._zeros(level) if bit else 0))
        return at


def _read_matrix(planes: pa.ListScalar, ranks: pa.ListScalar, size: pa.Scalar) -> WaveletMatrix:
    """The matrix of a block from its columns."""
    return WaveletMatrix(np.stack([np.frombuffer(p.as_buffer(), np.uint8) for p in planes]),
                         np.stack([np.frombuffer(r.as_buffer(), np.int32) for r in ranks]), size.as_py())


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, vocabulary: int = 1 << 16,
                 block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text, end it with ``end_id``, and write the ids to new files below ``path``.

    docs: ``doc_id`` (orderable), ``text``; other columns are ignored. Documents are in ascending
    doc_id order over all shards, those without one first, rows of equal doc_id by text. A null or
    empty text is just the end id. vocabulary: an upper bound of the ids; a larger one is an error.
    """
    bits = (vocabulary - 1).bit_length()

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        shard, start = TaskContext.get().partitionId(), 0
        keys, ids, held = [], [], 0

        def block() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(ids), "<u4")
            matrix = WaveletMatrix.of(tokens, bits)
            return pa.record_batch([
                pa.array([shard], pa.int32()), pa.array([start]), pa.array([len(tokens)]),
                pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), pa.concat_arrays(keys)),
                pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int32())),
                *[pa.array([[row.tobytes() for row in rows]], pa.list_(pa.binary())) for rows in (matrix.planes, matrix.ranks)]],
                ["shard", "start", "n_tokens", "doc_ids", "lengths", "planes", "ranks"])

        for rows, encoded in encoded_rows(batches, tokenizer):
            for i, tokens in enumerate(encoded):
                keys.append(rows.column(0).slice(i, 1))
                ids.append(tokens + end)
                held += len(ids[-1]) // 4
                if held >= block_tokens:
                    yield block()
                    keys, ids, start, held = [], [], start + held, 0
        if ids:
            yield block()

    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(emit, f"shard int, start bigint, n_tokens bigint, doc_ids array<{kind}>, lengths array<int>, "
                       "planes array<binary>, ranks array<binary>")
     .write.option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards: doc_id, start (ids before it), n_tokens and ids.

    ids are little-endian unsigned 32-bit integers, with the end id.
    """
    blocks = spark.read.parquet(path)
    # One number for each file, of which the driver holds the name and state anyway.
    sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size")).orderBy("shard").collect()
    before = dict(zip((row.shard for row in sizes), accumulate((row.size for row in sizes), initial=0)))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shard, start, size, keys, lengths, planes, ranks = (batch.column(c)[i] for c in range(7))
                values = _read_matrix(planes, ranks, size).values().astype("<u4").tobytes()
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths, dtype=np.int64)
                yield pa.record_batch([
                    keys.values, pa.array(before[shard.as_py()] + start.as_py() + ends - lengths), pa.array(lengths.astype(np.int64)),
                    pa.array([values[4 * a:4 * b] for a, b in zip(ends - lengths, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    blocks = blocks.select("shard", "start", "n_tokens", "doc_ids", "lengths", "planes", "ranks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(emit, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of an id: doc_id and position, counted from the document's first id."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                size, keys, lengths, planes, ranks = (batch.column(c)[i] for c in range(5))
                at = _read_matrix(planes, ranks, size).find(token)
                ends = np.cumsum(lengths.values.to_numpy(), dtype=np.int64)
                doc = np.searchsorted(ends, at, side="right")
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.record_batch([keys.values.take(pa.array(doc)), pa.array(at - starts[doc])], ["doc_id", "position"])

    blocks = spark.read.parquet(path).select("n_tokens", "doc_ids", "lengths", "planes", "ranks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(emit, f"doc_id {kind}, position bigint")
