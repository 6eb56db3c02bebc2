"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from rivulet.llm.components import connected_components
from rivulet.llm.simhash import first_of_each, links, near_duplicates, simhash


def reference_simhash(text: str) -> int:
    """Bit by bit, from the definition."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    runs = [words[i:i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict, distance: int) -> dict:
    """Smallest id reachable over links, by a plain search."""
    left, out = sorted(prints), {}
    while left:
        first, todo = left[0], [left[0]]
        while todo:
            k = todo.pop()
            out[k] = first
            todo += [x for x in left if x not in out and x not in todo and (prints[x] ^ prints[k]).bit_count() <= distance]
        left = [x for x in left if x not in out]
    return out


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(300):
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split(" ")
            words[rng.randrange(len(words))] = f"É{rng.randrange(99)}"
        else:
            words = [f"W{rng.randrange(400)}" for _ in range(rng.choice([1, 2, 3, 60, 200]))]
        texts.append(" ".join(words))
    docs = [(i, t) for i, t in enumerate([*texts, "", None, "  "])]
    prints = {i: reference_simhash(t) for i, t in docs}
    got = near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == groups(prints, 3)


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_trie_join_finds_every_link(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for x in list(prints):
        for _ in range(12):
            x ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, distance + 3)))
            prints.add(x)
    rows = [(int(np.uint64(x).view(np.int64)),) for x in prints]
    got = connected_components(links(spark.createDataFrame(rows, "fingerprint bigint"), distance)).collect()
    want, found = groups({x: x for x in prints}, distance), {}
    for row in got:
        found.setdefault(row.component, set()).add(row.node % 2**64)
    classes = {}
    for k, first in want.items():
        classes.setdefault(first, set()).add(k)
    assert sorted(map(sorted, found.values())) == sorted(sorted(c) for c in classes.values() if len(c) > 1)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 200)]
    star = [(1000, x) for x in range(1001, 1100)]
    got = connected_components(spark.createDataFrame(chain + star + [(7, 7), (3, 2)], "a bigint, b bigint")).collect()
    assert len(got) == 301
    assert all(r.component == (0 if r.node < 1000 else 1000) for r in got)


def test_odd_rows(spark):
    rows = [(1, "a b c d", 0), (1, "a b c d", 1), (None, "a b c d", 2), (4, None, 3), (3, "", 4), (None, "q r s t", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint int")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicates(docs).collect())
    assert got == [("1", "1"), ("1", "1"), ("3", "3"), ("4", "3"), ("None", "1"), ("None", "None")]
    first, *others = sorted(r.fingerprint for r in first_of_each(docs).collect())
    assert first in (0, 1) and others == [4, 5]  # one of two equal rows stays
    other_text = docs.union(spark.createDataFrame([(1, "w x y z", 6)], docs.schema))
    assert 6 in [r.fingerprint for r in first_of_each(other_text).collect()]
    assert near_duplicates(docs.limit(0)).collect() == []
    assert simhash(None, 3) == 0
