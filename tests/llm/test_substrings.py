"""Repeated-passage removal against a brute-force version over random texts."""

from __future__ import annotations

import random

import pytest

from rivulet.llm.substrings import remove_repeats


def brute_force(docs: list[tuple], window: int) -> dict:
    """Kept words and the number of removed ones per doc_id, by holding every run's smallest doc_id."""
    words = {k: text.split() if text else [] for k, text in docs}
    source: dict = {}
    for k, w in words.items():
        for i in range(len(w) - window + 1):
            run = tuple(w[i:i + window])
            source[run] = min(source.get(run, k), k)
    out = {}
    for k, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if source[tuple(w[i:i + window])] < k:
                gone.update(range(i, i + window))
        out[k] = ([x for i, x in enumerate(w) if i not in gone], len(gone))
    return out


def random_docs(seed: int, vocabulary: int) -> list[tuple]:
    """Texts made up for the test: copies, near copies, shared passages and loops."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(vocabulary)}"
    passages = [[word() for _ in range(rng.randrange(5, 60))] for _ in range(12)]
    texts = []
    for _ in range(150):
        kind = rng.random()
        if texts and kind < 0.25:
            text = list(rng.choice(texts))
            for _ in range(rng.randrange(3)):
                if text:
                    text[rng.randrange(len(text))] = word()
        elif kind < 0.35:
            text = rng.choice(passages)[:4] * rng.randrange(1, 15)
        else:
            text = []
            for _ in range(rng.randrange(5)):
                text += rng.choice(passages) if rng.random() < 0.6 else [word() for _ in range(rng.randrange(30))]
        texts.append(text)
    rng.shuffle(texts)
    return [(i * 3, rng.choice([" ", "\n", " \t"]).join(t)) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,vocabulary,window,size", [(1, 1000, 12, 4), (2, 6, 12, 4), (3, 40, 20, 7), (4, 2, 10, 3)])
def test_equals_brute_force(spark, seed, vocabulary, window, size):
    docs = random_docs(seed, vocabulary)
    got = remove_repeats(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4), window, size).collect()
    want = brute_force(docs, window)
    assert len(got) == len(docs)
    for row in got:
        assert (row.text.split(), row.n_removed) == want[row.doc_id], row.doc_id
    assert any(row.n_removed for row in got)


def test_odd_rows(spark):
    long = " ".join(f"x{i}" for i in range(30))
    rows = [(1, long, "a"), (1, long, "b"), (2, long, None), (None, long, "c"), (3, None, "d"), (4, "", "e"),
            (5, "été " * 3, "f")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumnRenamed("source", "marked")
    got = sorted(((r.doc_id or 0, r.text, r.n_words, r.n_removed) for r in remove_repeats(docs, 10, 4).collect()), key=str)
    assert got == sorted([(1, long, 30, 0), (1, long, 30, 0), (2, "", 30, 30), (0, long, 30, 0), (3, None, 0, 0),
                          (4, "", 0, 0), (5, "été " * 3, 3, 0)], key=str)
    assert remove_repeats(docs.limit(0)).collect() == []
