"""Benchmark passages found by winnowing against a brute-force search for every window."""

from __future__ import annotations

import random
import re

import pytest

from rivulet.llm.decontaminate import clean_documents, contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall(text.translate(LOWER)) if text else []


def brute_force(text, items, window):
    w, hit, found = words(text), set(), set()
    for item_id, item in items:
        v = words(item)
        span = min(window, len(v))
        runs = {tuple(v[i:i + span]) for i in range(len(v) - span + 1)} if v else set()
        for i in range(len(w) - span + 1):
            if tuple(w[i:i + span]) in runs:
                hit.update(range(i, i + span))
                found.add(str(item_id))
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize("seed,vocabulary", [(1, 300), (2, 3), (3, 12)])
def test_equals_brute_force(spark, seed, vocabulary):
    rng = random.Random(seed)
    text = lambda n: rng.choice([" ", ", ", ".\n"]).join(rng.choice(["W%d", "w%d", "é%d"]) % rng.randrange(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 4, 9, 10, 15, 30]) if vocabulary > 12 else rng.randrange(8, 20))) for i in range(25)]
    docs = []
    for i in range(120):
        parts = [text(rng.randrange(25))]
        if rng.random() < 0.5:
            copied = words(rng.choice(items)[1])
            parts += [" ".join(copied[rng.randrange(4):]).upper().replace("É", "é"), text(5)]
        docs.append((i, " ".join(parts)))
    got = contamination(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
                        spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert len(got) == len(docs)
    texts = dict(docs)
    for row in got:
        assert (row.n_words, row.n_hit, row["items"]) == brute_force(texts[row.doc_id], items, 10), row.doc_id


def test_odd_rows(spark):
    passage = " ".join(f"q{i}" for i in range(12))
    docs = spark.createDataFrame([(1, passage, 5), (1, "other words", 6), (None, passage, 7), (2, None, 8), (3, "", 9)],
                                 "doc_id bigint, text string, n_hit int")
    items = spark.createDataFrame([(7, passage, 1), (7, passage, 2), (None, passage, 3), (8, None, 4), (9, "", 5)],
                                  "item_id bigint, text string, doc_id int")
    got = sorted(((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in contamination(docs, items).collect()))
    assert got == [(0, 12, 12, ["7"]), (1, 2, 0, []), (1, 12, 12, ["7"]), (2, 0, 0, []), (3, 0, 0, [])]
    assert sorted(r.doc_id for r in clean_documents(docs, items).collect()) == [1, 2, 3]  # of the two rows 1, one is clean
    assert all(r.n_hit == 0 for r in contamination(docs, items.limit(0)).collect())
    assert contamination(docs.limit(0), items).collect() == []
