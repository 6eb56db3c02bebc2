"""Near-duplicate documents by SimHash, joined through binary tries.

A fingerprint is a path of 64 bits through a binary trie. The self-join walks pairs of nodes down
the trie together, adds up the bits in which they differ, and drops a pair that differs in more
than ``distance``. One trie over all fingerprints would pair most nodes near its root. So the bits
are put in several orders: cut into ``distance`` + 2 blocks, any two linked fingerprints agree in
two blocks at least, and in the trie that has these two on top they share a node there. Each such
node is a subtree of few fingerprints that one task can join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.staging import staged

#: Node pairs walked down at once; more are walked in turns.
PAIRS = 1 << 20


def simhash(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash over runs of ``shingle`` words; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        part = hashes[low:low + (1 << 16)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (bigint holding the 64 bits) of every row of docs.

    Words lie between ASCII white space, with A-Z lower-cased. A text of fewer words than a
    shingle has all its words as its one shingle; a null or empty text has fingerprint 0.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.array([simhash(text.as_py(), shingle) for text in texts], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(emit, f"doc_id {kind}, fingerprint bigint")


def _tries(prints: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint in every trie: trie, top (the bits of the two blocks on top), path."""
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    block = [F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1)
             for low, high in zip(edges, edges[1:])]
    width = [high - low for low, high in zip(edges, edges[1:])]
    orders = []
    for trie, top in enumerate(combinations(range(distance + 2), 2)):
        path, head = F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
        for i in [*top, *(i for i in range(distance + 2) if i not in top)]:
            path = F.shiftleft(path, width[i]).bitwiseOR(block[i])
            if i in top:
                head = F.shiftleft(head, width[i]).bitwiseOR(block[i])
        orders.append(F.struct(F.lit(trie).alias("trie"), head.alias("top"), path.alias("path")))
    return prints.select("fingerprint", F.explode(F.array(*orders)).alias("at")).select("fingerprint", "at.*")


def _walk(paths: np.ndarray, tops: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of indexes of the sorted ``paths`` that differ in ``distance`` bits or fewer.

    tops: bounds of the subtrees to join, each with itself. A node is a range of paths that agree
    in all bits so far.
    """
    ones = [np.concatenate([[0], np.cumsum((paths >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
            for bit in range(64)]
    split = lambda low, high, bit: high - (ones[bit][high] - ones[bit][low])
    none = np.zeros((5, 0), np.int64)
    # (low, high) of the first node, of the second, and the bits in which the two differ.
    waiting = [(63, np.stack([tops[:-1], tops[1:]]), none)]
    while waiting:
        bit, own, pairs = waiting.pop()
        if pairs.shape[1] > PAIRS:
            waiting += [(bit, own, none), *((bit, own[:, :0], pairs[:, i:i + PAIRS // 2])
                                            for i in range(0, pairs.shape[1], PAIRS // 2))]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        one, two = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(paths[one] ^ paths[two]) <= distance
        yield one[near], two[near]
        pairs, own = pairs[:, ~single], own[:, own[1] - own[0] > 1]
        if bit < 0 or not (pairs.size or own.size):
            continue
        low, high = own
        middle = split(low, high, bit)
        a, b, c, d, apart = pairs
        ab, cd = split(a, b, bit), split(c, d, bit)
        below = np.concatenate([
            np.stack([low, middle, middle, high, np.ones_like(low)]),
            np.stack([a, ab, c, cd, apart]), np.stack([ab, b, cd, d, apart]),
            np.stack([a, ab, cd, d, apart + 1]), np.stack([ab, b, c, cd, apart + 1])], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= distance)]
        waiting.append((bit - 1, np.concatenate([np.stack([low, middle]), np.stack([middle, high])], axis=1), below))


def _forest(paths: np.ndarray, tops: np.ndarray, distance: int) -> np.ndarray:
    """For each path, the first path of its subtree that links reach from it."""
    root = np.arange(len(paths))
    for one, two in _walk(paths, tops, distance):
        while len(one):
            a, b = root[one], root[two]
            apart = a != b
            one, two, a, b = one[apart], two[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``distance`` bits or fewer apart.

    prints: ``fingerprint``, each value once. Within a subtree only a spanning forest is returned,
    so dense groups don't give a row for each pair.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            parts = [x for x in (rest, batch) if x is not None and len(x)]
            if not parts:
                continue
            rows = pa.concat_batches(parts)
            trie, top = (rows.column(i).to_numpy() for i in (1, 2))
            tops = np.concatenate([[0], 1 + np.flatnonzero((trie[1:] != trie[:-1]) | (top[1:] != top[:-1])), [len(rows)]])
            if batch is not None:  # the last subtree may go on in the next batch
                rest, tops = rows.slice(tops[-2]), tops[:-1]
            fingerprint, paths = rows.column(0).to_numpy(), rows.column(3).to_numpy().view(np.uint64)
            root = _forest(paths[:tops[-1]], tops, distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.record_batch([pa.array(fingerprint[linked]), pa.array(fingerprint[root[linked]])], ["a", "b"])

    return (_tries(prints, distance).repartition("trie", "top").sortWithinPartitions("trie", "top", "path")
            .mapInArrow(join, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints link within ``distance`` bits.

    docs: ``doc_id`` (orderable) and ``text``; other columns are ignored. Returns a row for each
    row of docs: doc_id, fingerprint, component_id (the smallest doc_id of the documents reached
    over any number of links, itself included). Null and empty texts share fingerprint 0. A null
    doc_id is never a component_id unless no other document is in the group.
    """
    prints = staged(fingerprints(docs, shingle))
    firsts = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(links(firsts.select("fingerprint"), distance))
    grouped = staged(firsts.join(groups, firsts.fingerprint == groups.node, "left")
                     .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def first_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of docs, unchanged, for each near-duplicate group: that of its smallest doc_id.

    A missing doc_id comes last. Where rows of a group share the smallest doc_id, one with the smallest
    hash of its text stays, and of rows that are equal in both, any one.
    """
    keyed = docs.withColumn("row_key", F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", F.xxhash64("text").alias("text")))
    groups = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle, distance)
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias("first_key")).distinct()
    kept = keyed.join(firsts, keyed.row_key.eqNullSafe(firsts.first_key), "left_semi")
    return kept.dropDuplicates(["row_key"]).select(docs.columns)
