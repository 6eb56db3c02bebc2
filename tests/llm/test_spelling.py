"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from rivulet.llm import spelling
from rivulet.llm.spelling import count_words, group_variants, near_pairs


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def plain_variants(words: dict[str, int], ratio: int) -> dict:
    form, out = {}, {}
    for word, n in words.items():
        near = sorted((-words[other], other) for other in words if one_edit(word, other))
        form[word] = near[0][1] if near and -near[0][0] >= ratio * n else None
        out[word] = [form[word], word, n, len(near), words.get(form[word])]
    for word in words:
        while form[out[word][1]]:
            out[word][1] = form[out[word][1]]
    return out


def some_words(rng: random.Random) -> dict[str, int]:
    """Made-up words with chains of edits, letters of several scripts, and ties."""
    words = {"".join(rng.choice("aeintstéöxж中") for _ in range(rng.randrange(1, 9))): rng.choice([2, 50, 3000]) for _ in range(60)}
    for _ in range(500):
        word = rng.choice(list(words))
        at = rng.randrange(len(word) + 1)
        other = word[:at] + rng.choice(["", rng.choice("aeozéж中")]) + word[at + rng.randrange(2):]
        if other:
            words.setdefault(other, rng.choice([1, 2, 20, 20, 400, 9000]))
    return words


@pytest.mark.parametrize("block_letters", [1 << 16, 40])
def test_variants_equal_comparing_all_pairs(spark, monkeypatch, block_letters):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block_letters)
    words = some_words(random.Random(block_letters))
    got = group_variants(spark.createDataFrame([*words.items(), (None, 5)], "word string, n bigint"), ratio=7).collect()
    assert {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in got} == plain_variants(words, 7)
    assert len(got) == len(words)


def test_very_long_words():
    word = np.frombuffer(("ab" * 3000).encode("utf-32-le"), np.uint32)
    other = word.copy()
    other[[7, 9]] = ord("z")
    longer = np.insert(word, 4000, ord("q"))
    assert [len(x) for x in near_pairs(np.stack([word, other]), np.stack([word, other]))] == [0, 0]
    assert [x.tolist() for x in near_pairs(np.stack([other, word]), longer[None])] == [[1], [0]]


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Straßen straßen STRASSEN x", "naïveté,naïveté1naïvetés É É" * 2, None, "", "abcdefg" * 5000, "ÉCOLIERS écoliers"]
    want = Counter(run for text in texts for run in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
                   if len(run) >= 7)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    assert {r.word: r.n for r in count_words(docs, least_count=1).collect()} == want
    assert {r.word for r in count_words(docs).collect()} == {w for w, n in want.items() if n > 1}


def test_no_words(spark):
    docs = spark.createDataFrame([], "text string")
    assert group_variants(count_words(docs)).collect() == []
