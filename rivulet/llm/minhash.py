"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A document is the set of its word shingles. Its sketch has a fixed number of coordinates. In each
round every shingle is hashed to one coordinate, which keeps its smallest value; a coordinate that is
still empty after all random rounds takes the smallest value of all shingles. So every coordinate
fills, long texts need a few rounds only, and the share of equal coordinates of two sketches stays
close to the similarity of their sets.

Coordinates are joined to bands. Sets that share a band's bucket are compared in full: a matrix product
over their shingles gives the sizes of all intersections at once. A few bands link most groups. The
other bands then only compare sets that are not yet in one group, so a large group of near copies
isn't compared again and again. What is compared is cut into tiles, of which a task holds two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.staging import staged
from rivulet.llm.words import PLAIN, Words, blocks, mix
from rivulet.session import stage

#: A similarity of 0.8 is missed by all 40 bands of 5 coordinates in about one pair of 10 million.
BANDS, ROWS = 40, 5

#: Bands whose buckets are compared first.
FIRST_BANDS = 8

#: Shingles in a tile, about.
TILE_SHINGLES = 1 << 18


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, and where each text's begin and end.

    A text of fewer words than ``size`` has all its words as one shingle; without words it has none.
    """
    text, first = words.text_of(), words.first
    start = np.flatnonzero(np.arange(len(words)) + np.minimum(size, words.counts)[text] <= first[text + 1])
    text = text[start]
    hashes = words.sums.runs(start, np.minimum(start + size, first[text + 1]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(first)))


def sketch(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch of each set: a row of ``size`` values; all ones for an empty set."""
    sets = len(bounds) - 1
    owner, empty = np.repeat(np.arange(sets), np.diff(bounds)), ~np.uint64(0)
    sketches = np.full(sets * size, empty)
    for turn in range(2 * size):
        placed = mix(hashes ^ mix(np.array([turn + 1], np.uint64)))
        # In the first rounds the hash picks the coordinate, in the later ones the round does.
        bins = ((placed & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(sketches, owner * size + bins, placed >> np.uint64(16) | np.uint64(turn << 48))
        open_sets = (sketches.reshape(sets, size) == empty).any(axis=1)[owner]
        hashes, owner = hashes[open_sets], owner[open_sets]
        if not len(hashes):
            break
    return sketches.reshape(sets, size)


def _sketched(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, n_shingles, text_hash, node (a hash of the whole set, null for an empty one) and bands of every row."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in blocks(batch.column(1), PLAIN, fold=True):
                hashes, bounds = shingle_sets(words, shingle)
                sizes = np.diff(bounds)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
                node = mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64))
                rows = sketch(hashes, bounds, BANDS * ROWS).reshape(-1, BANDS, ROWS)
                bands = np.zeros(rows.shape[:2], np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                for i in range(ROWS):
                    bands = mix(bands * np.uint64(31) + rows[:, :, i])
                yield pa.record_batch([
                    batch.column(0).slice(low, high - low), pa.array(sizes.astype(np.int64)),
                    batch.column(2).slice(low, high - low), pa.array(node.view(np.int64), mask=sizes == 0),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(node) + 1) * BANDS, pa.int32()), pa.array(bands.ravel().view(np.int64)))],
                    ["doc_id", "n_shingles", "text_hash", "node", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("*", F.xxhash64("text")).mapInArrow(
        emit, f"doc_id {kind}, n_shingles bigint, text_hash bigint, node bigint, bands array<bigint>")


def _sets(texts: DataFrame, shingle: int) -> DataFrame:
    """The whole set of each text as packed hashes: node, hashes. texts: ``node``, ``text``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in blocks(batch.column(1), PLAIN, fold=True):
                hashes, bounds = shingle_sets(words, shingle)
                yield pa.record_batch([batch.column(0).slice(low, high - low),
                                       pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], ["node", "hashes"])

    return texts.mapInArrow(emit, "node bigint, hashes binary")


def similar(one: list[np.ndarray], two: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each set of one and each of two have a Jaccard similarity of ``percent`` or more."""
    sizes = np.array([len(x) for x in [*one, *two]])
    _, column, times = np.unique(np.concatenate([*one, *two]), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sizes)), sizes), times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    common = np.zeros((len(one), len(two)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    step = max(1, (1 << 24) // len(sizes))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [low, low + step])
        held = np.zeros((len(sizes), min(step, int(column[-1]) + 1 - low)), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        common += held[:len(one)] @ held[len(one):].T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:len(one), None] + sizes[None, len(one):] - common)


def _joined(near: np.ndarray) -> np.ndarray:
    """For each column of a table of links, the first row that it reaches, or its own number if it has none."""
    rows, none = np.arange(len(near)), len(near)
    while True:
        columns = np.where(near, rows[:, None], none).min(axis=0, initial=none)
        reached = np.minimum(rows, np.where(near, columns, none).min(axis=1, initial=none))
        if (reached == rows).all():
            return np.where(columns == none, np.arange(near.shape[1]), columns)
        rows = reached


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of an arena of which one is ``ahead``.

    members: arena, node, ahead, and the arena's number of ``tiles``, and of ``heads``, the tiles of
    those that are ahead. Each of these meets every tile of the arena.
    """
    def tile(count: str):
        return F.pmod(F.xxhash64("node"), F.col(count))

    sides = F.expr("transform(sequence(0, heads - 1), i -> struct(i AS head, tile AS tile, false AS side))")
    ahead = F.expr("transform(sequence(0, tiles - 1), i -> struct(head AS head, i AS tile, true AS side))")
    placed = (members.withColumn("tile", tile("tiles")).withColumn("head", tile("heads"))
              .select("arena", "node", F.inline(F.when(~F.col("ahead"), sides).when(F.col("tiles") == 1, ahead)
                                                .otherwise(F.concat(sides, ahead)))))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, ([], [])
        for row in chain((row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))), [None]):
            if row is None or row[:3] != key:
                if held[1] and len(held[0]) + len(held[1]) > 1:
                    ahead, (nodes, sets) = held[1], zip(*held[1], *held[0])
                    first = _joined(similar(sets[:len(ahead)], sets, percent))
                    yield pa.record_batch([pa.array(nodes), pa.array([nodes[i] for i in first], pa.int64())], ["a", "b"])
                key, held = row and row[:3], ([], [])
            if row:
                held[row[3]].append((row[4], np.frombuffer(row[5], np.uint64)))

    return (placed.join(sets, "node").select("arena", "head", "tile", "side", "node", "hashes")
            .repartition("arena", "head", "tile").sortWithinPartitions("arena", "head", "tile")
            .mapInArrow(emit, "a bigint, b bigint").where("a != b"))


def _arenas(buckets: DataFrame, sizes: DataFrame, whole: bool) -> DataFrame:
    """Where sets of different groups have to be compared: the members of :func:`_links`.

    buckets: bucket, node, its group and that group's weight; sizes: node and size. Buckets of one group
    are done. All others with the same heaviest group make one arena, so that sets which share many
    bands meet once. With ``whole``, each set that isn't in the heaviest group is ahead, and so is
    compared with all others. Without, those of one tile are.
    """
    mixed = buckets.groupBy("bucket").agg(F.max(F.struct("weight", "group"))["group"].alias("arena"), F.min("group").alias("least"),
                                          F.max("group").alias("most")).where("least != most")
    weight = F.col("size") + 256  # so a tile of tiny sets is bounded as well
    members = staged(buckets.join(mixed, "bucket").select("arena", "node", "group").distinct().join(sizes, "node"))
    tiles = members.groupBy("arena").agg(F.ceil(F.sum(weight) / TILE_SHINGLES).alias("tiles"))
    ahead = F.col("group") != F.col("arena") if whole else F.pmod(F.xxhash64("node"), F.col("tiles")) == 0
    members = members.join(tiles, "arena").withColumn("ahead", ahead)
    heads = members.where("ahead").groupBy("arena").agg(F.ceil(F.sum(weight) / TILE_SHINGLES).alias("heads"))
    return members.join(heads, "arena").select("arena", "node", "ahead", "tiles", "heads")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    docs: ``doc_id`` (orderable) and ``text``; other columns are ignored. Words lie between ASCII white
    space, with A-Z lower-cased; a text of fewer words than a shingle has all of them as its one
    shingle. Returns a row for each row of docs: doc_id, n_shingles (distinct ones), component_id (the
    smallest doc_id reached over any number of links, itself included) and kept (whether that is its
    own). Null texts and those without words are linked with nothing. A null doc_id is never a
    component_id unless no other document is in the group.
    """
    docs = docs.select("doc_id", "text")
    rows = stage(_sketched(docs, shingle), "sketches")
    # One text stands for each set: that of its smallest doc_id.
    firsts = stage(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.coalesce(F.min_by("text_hash", "doc_id"), F.min("text_hash")).alias("text_hash"),
        F.any_value("n_shingles").alias("size"), F.any_value("bands").alias("bands")), "sets")
    buckets = firsts.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = stage(buckets.groupBy("bucket").agg(F.count("*").alias("sets")).where("sets > 1").select("bucket"), "buckets")
    buckets, links = stage(buckets.join(shared, "bucket"), "buckets"), None
    chosen = buckets.select("node").distinct().join(firsts.select("node", "first_id", "text_hash"), "node")
    # Their number grows with the corpus, so the texts are shuffled once rather than the list sent to all tasks.
    texts = docs.join(chosen.hint("merge"), docs.doc_id.eqNullSafe(chosen.first_id) & (F.xxhash64("text") == chosen.text_hash))
    sets = stage(_sets(texts.select("node", "text"), shingle), "shingles")
    for some in (buckets.where(F.col("band") < FIRST_BANDS), buckets):
        if links is None:
            some = some.select("bucket", "node", F.col("node").alias("group"), F.lit(1).alias("weight"))
        else:
            groups = connected_components(links)
            weights = groups.groupBy("component").agg(F.count("*").alias("weight"))
            some = some.join(groups.join(weights, "component"), "node", "left").select(
                "bucket", "node", F.coalesce("component", "node").alias("group"), F.coalesce("weight", F.lit(1)).alias("weight"))
        members = stage(_arenas(some, firsts.select("node", "size"), whole=links is not None), "members")
        found = staged(_links(members, sets, percent))
        links = found if links is None else links.union(found)
    groups = connected_components(links)
    grouped = firsts.select("node", "first_id").join(groups, "node", "left").select(
        "node", "first_id", F.coalesce("component", "node").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = rows.join(grouped.join(least, "component").select("node", "component_id"), "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
