"""Groups of near copies against comparing the sets of all pairs of documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from rivulet.llm import minhash
from rivulet.llm.minhash import near_duplicates, shingle_sets, sketch
from rivulet.llm.words import PLAIN, blocks


def plain_set(text: str | None, size: int) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return frozenset(" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def plain_groups(sets: dict, percent: int) -> dict:
    """Smallest id reachable over links, by a plain search."""
    def linked(a: frozenset, b: frozenset) -> bool:
        return bool(a) and 100 * len(a & b) >= percent * len(a | b)

    out = {}
    for first in sorted(sets):
        todo = [] if first in out else [first]
        while todo:
            k = todo.pop()
            if k not in out:
                out[k] = first
                todo += [x for x in sets if x not in out and linked(sets[k], sets[x])]
    return out


def some_texts(rng: random.Random) -> list[str | None]:
    """Made-up texts: unrelated ones, chains of small changes, and one large group of near copies."""
    texts = [None, "", " \n", "One", "one", "one two", "One  two", "É é", "é é"]
    base = [f"w{rng.randrange(3000)}" for _ in range(150)]
    for _ in range(150):
        words = list(base)
        for _ in range(rng.randrange(14)):
            words[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    for _ in range(150):
        words = rng.choice(texts[5:]).split() if rng.random() < 0.5 else [f"W{rng.randrange(900)}" for _ in range(rng.choice([3, 20, 90]))]
        words[rng.randrange(len(words))] = f"y{rng.randrange(99)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("tile", [1 << 18, 4000])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(minhash, "TILE_SHINGLES", tile)
    docs = list(enumerate(some_texts(random.Random(tile))))
    sets = {i: plain_set(text, 4) for i, text in docs}
    got = near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3), shingle=4).collect()
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    want = plain_groups(sets, 80)
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id for r in got if r.kept} == set(want.values())


def test_every_coordinate_fills_and_estimates_the_similarity():
    rng = np.random.default_rng(4)
    common, own = rng.integers(0, 2**63, 600, np.uint64), rng.integers(0, 2**63, (2, 200), np.uint64)
    sets = [np.concatenate([common, x]) for x in own] + [common[:1], common[:0]]
    rows = sketch(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 400)
    empty = rows == ~np.uint64(0)
    assert not empty[:3].any() and empty[3].all()
    assert abs((rows[0] == rows[1]).mean() - 0.6) < 0.1


def test_shingles_stay_inside_their_text():
    texts = ["a b c d e a b c d", None, "a b", "b c d A B C D"]
    (_, _, words), = blocks(pa.array(texts), PLAIN, fold=True)
    hashes, bounds = shingle_sets(words, 4)
    assert np.diff(bounds).tolist() == [len(plain_set(t, 4)) for t in texts]
    assert len(np.intersect1d(hashes[:bounds[1]], hashes[bounds[3]:])) == 1


def test_odd_rows(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "y"), (None, "a b c", "z"), (5, None, ""), (None, "q r", ""), (None, "q s", ""), (4, "", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, node string")
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicates(docs).collect())
    assert got == [("1", "1", True), ("1", "1", True), ("4", "4", True), ("5", "5", True),
                   ("None", "1", False), ("None", "None", True), ("None", "None", True)]
    assert near_duplicates(docs.limit(0)).collect() == []
