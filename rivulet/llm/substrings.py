"""Remove repeated passages by compacting a de Bruijn graph of word k-mers.

Every run of ``window`` words that also starts in a document with a smaller doc_id is removed.
Holding each run of the corpus would cost a row per word. Instead, each text becomes a path
through a sparse de Bruijn graph: its nodes are the k-mers that winnowing keeps (at least one in
every run of ``window`` words), and its edges are the words from one node to the next.

A node is nonbranching if all its occurrences have the same edge before and after. Along a path
of nonbranching nodes every occurrence reads the same words, so the path is one compact unit: all
runs inside it occur exactly where its nodes do, and the smallest doc_id of a node decides for
them. Only runs around a branching node (where a passage begins or ends, or two copies differ)
are hashed one by one and looked up by their source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rivulet.llm.staging import staged
from rivulet.llm.words import PLAIN, Words, blocks, mix, winnow
from rivulet.session import stage


def _nodes(texts: DataFrame, window: int, size: int, kind: str) -> DataFrame:
    """The path of each text: key, position, node and a hash of the edges around it."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, words in blocks(batch.column(1), PLAIN):
                at, grams = winnow(words, size, window)
                text = words.text_of()[at]
                first, last = words.first[text], words.first[text + 1]
                # From the node before, or the text's start, to the node after, or its end.
                opens, closes = np.ones(len(at), bool), np.ones(len(at), bool)
                opens[1:] = closes[:-1] = text[1:] != text[:-1]
                start = np.where(opens, first, np.roll(at, 1))
                end = np.where(closes, last, np.roll(at, -1) + size)
                edges = mix(words.sums.runs(start, at) + opens) ^ words.sums.runs(at, end) + closes
                yield pa.record_batch([
                    batch.column(0).take(pa.array(text + low)), pa.array((at - first).astype(np.int32)),
                    pa.array(grams.view(np.int64)), pa.array(edges.view(np.int64))],
                    ["doc_id", "position", "node", "edges"])

    return texts.mapInArrow(emit, f"doc_id {kind}, position int, node bigint, edges bigint")


def _cover(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags of the positions below ``size`` in any range from a start to before its end."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, np.clip(starts, 0, size), 1)
    np.add.at(steps, np.clip(ends, 0, size), -1)
    return np.cumsum(steps[:-1]) > 0


def _runs_with(positions: list[int], n_words: int, window: int, size: int) -> np.ndarray:
    """Flags of the starts of those runs of a text that hold one of the k-mers at ``positions``."""
    at = np.array(positions, np.int64)
    return _cover(max(0, n_words - window + 1), at + size - window, at + 1)


def _kept_text(words: Words, text: int, removed: np.ndarray) -> bytes:
    """The text without its removed words and the white space after each."""
    first, last = words.first[text], words.first[text + 1]
    low, high = words.offsets[text], words.offsets[text + 1]
    bounds = np.append(words.start[first:last], high)
    keep = np.ones(high - low, bool)
    flips = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8)))
    for a, b in zip(flips[::2], flips[1::2]):
        keep[bounds[a] - low:bounds[b] - low] = False
    return words.data[low:high][keep].tobytes()


def remove_repeats(docs: DataFrame, window: int = 50, size: int = 16) -> DataFrame:
    """Cut repeated passages from every document.

    docs: ``doc_id`` (an orderable key) and ``text``. ``size`` is the k-mer length, below ``window``.
    Returns the rows of docs with text replaced by what is left of it (with its white space;
    unchanged if nothing is removed), and with n_words and n_removed added or replaced. Words lie
    between ASCII white space. A null text stays null and an empty one empty; texts below
    ``window`` words keep all. Rows with the same doc_id are one source, so they don't remove each
    other's words. Rows without a doc_id neither lose words nor count as a source.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    nodes = _nodes(texts.where("doc_id IS NOT NULL"), window, size, kind)
    # Staged, so that the join reads two plain shuffles, of which Spark can split a hot node's.
    shared = staged(nodes.groupBy("node")
                    .agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"),
                         (F.min("edges") != F.max("edges")).alias("branching"))
                    .where("source < last").drop("last"))
    # Per document, its nodes on compact paths that an earlier document holds, and its branching nodes.
    marks = staged(nodes.join(shared, "node").where("branching OR source < doc_id")
                   .groupBy(F.col("doc_id").alias("marked"))
                   .agg(F.collect_set(F.when(~F.col("branching"), F.col("position"))).alias("paths"),
                        F.collect_set(F.when(F.col("branching"), F.col("position"))).alias("branches")))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in blocks(batch.column(1), PLAIN):
                grams, starts, owners = words.grams(window), [], []
                for i, branches in enumerate(batch.column(2).slice(low, high - low).to_pylist()):
                    found = np.flatnonzero(_runs_with(branches, words.counts[i], window, size))
                    starts.append(found)
                    owners.append(np.full(len(found), i))
                start, owner = np.concatenate(starts), np.concatenate(owners)
                yield pa.record_batch([
                    batch.column(0).take(pa.array(owner + low)), pa.array(start.astype(np.int32)),
                    pa.array(grams[start + words.first[owner]].view(np.int64))], ["doc_id", "start", "run"])

    branching = marks.where(F.size("branches") > 0).select("marked", "branches")
    # Read twice below; written once, so that the texts aren't shuffled for each reading.
    around = stage(texts.join(branching, texts.doc_id == branching.marked)
                   .select("doc_id", "text", "branches")
                   .mapInArrow(runs, f"doc_id {kind}, start int, run bigint"), "runs")
    sources = staged(around.groupBy("run").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
                     .where("source < last"))
    verified = (around.join(sources, "run").where("source < doc_id")
                .groupBy(F.col("doc_id").alias("marked")).agg(F.collect_set("start").alias("starts")))
    decided = marks.join(verified, "marked", "left").select("marked", "paths", "branches", "starts")

    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    whole = docs.select("doc_id", "text", *[F.col(c).alias(f"other_{i}") for i, c in enumerate(others)])
    names = whole.columns
    counts = [StructField(name, LongType()) for name in ("n_words", "n_removed")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in blocks(batch.column(1), PLAIN):
                rows = batch.slice(low, high - low)
                kept, n_removed = rows.column(1).to_pylist(), np.zeros(high - low, np.int64)
                marked = zip(*(rows.column(i).to_pylist() for i in (2, 3, 4)))
                for i, (paths, branches, starts) in enumerate(marked):
                    if not paths and not starts:
                        continue
                    n_words = words.counts[i]
                    gone = _runs_with(paths, n_words, window, size) & ~_runs_with(branches, n_words, window, size)
                    gone[np.array(starts or [], np.int64)] = True
                    at = np.flatnonzero(gone)
                    removed = _cover(n_words, at, at + window)
                    n_removed[i] = removed.sum()
                    if n_removed[i]:
                        kept[i] = _kept_text(words, i, removed).decode()
                yield pa.record_batch([rows.column(0), pa.array(kept, pa.string()), *rows.columns[5:],
                                       pa.array(words.counts.astype(np.int64)), pa.array(n_removed)],
                                      [*names, "n_words", "n_removed"])

    return (whole.join(decided, whole.doc_id == decided.marked, "left")
            .select("doc_id", "text", "paths", "branches", "starts", *names[2:])
            .mapInArrow(cut, StructType([*whole.schema, *counts]))
            .select("doc_id", "text", *[F.col(f"other_{i}").alias(c) for i, c in enumerate(others)], "n_words", "n_removed"))
