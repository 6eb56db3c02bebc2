"""Text statistics against plain Python, and the fit against NumPy."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.outliers import STATISTICS, fit_groups, judge_quality


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered.update((i, i + 1, i + 2))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_statistics(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    extra = spark.createDataFrame([(-1, " a b\n\na b \na b \x0b a b\xa0"), (-2, ""), (-3, None), (-4, "x y"), (-5, "\n \n")],
                                  "doc_id bigint, text string")
    docs = docs.unionByName(extra, allowMissingColumns=True).withColumn("start", F.lit("clash"))
    texts = Counter((r.doc_id, *statistics(r.text)) for r in docs.collect())
    got = judge_quality(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == texts
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept is not None and not (r.kept and r.base_failed)


def test_rejects_junk_and_keeps_clean(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = judge_quality(spark.read.parquet(f"{sf001}/documents.parquet")).where("NOT base_failed").join(labels, "doc_id")
    kept = {r.quality: (r.n, r.kept) for r in judged.groupBy("quality").agg(F.count("*").alias("n"), F.count_if("kept").alias("kept")).collect()}
    assert kept[1][1] == kept[1][0]
    assert kept[0][1] <= 0.05 * kept[0][0]


def made_up(rng, n_words, length=5):
    """A text of random words, made up for the test."""
    return " ".join("".join(rng.choice(list("abcdefghij"), length)) for _ in range(n_words))


def test_repetition_alone_rejects(spark):
    rng = np.random.default_rng(5)
    rows = [(i, made_up(rng, 100), "en", "a") for i in range(150)]
    rows += [(150, " ".join([made_up(rng, 55), *[made_up(rng, 15)] * 3]), "en", "a")]
    judged = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()}
    assert judged[150].n_repeat_words == 45 and not judged[150].base_failed
    assert [i for i, r in judged.items() if not r.kept] == [150]


def test_small_source_may_have_its_own_style(spark):
    """Its usual documents stay, a single odd one among small sources doesn't; a null language is one too."""
    rng = np.random.default_rng(6)
    rows = [(lang, source, made_up(rng, 60, 12 if source == "long" else 5))
            for lang in ("en", None) for source in ("a", "b", "c", "d", "long") for _ in range(40)]
    rows += [("en", "a", made_up(rng, 60, 25))]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id int, lang string, source string, text string")
    judged = judge_quality(docs).collect()
    assert len(judged) == len(rows)
    assert [r.doc_id for r in judged if not r.kept] == [len(rows) - 1]


def test_fit_ignores_a_minority(spark):
    rng = np.random.default_rng(3)
    clean = rng.normal(size=(2000, 4)) @ np.diag([1.0, 2.0, 3.0, 1.0]) + 5
    rows = np.concatenate([clean, np.full((500, 4), 60.0)])
    frame = spark.createDataFrame([("en", *map(float, r)) for r in rows],
                                  "peers string, " + ", ".join(f"{c} double" for c in STATISTICS))
    fit = fit_groups(frame).collect()[0].fit
    assert np.allclose([fit[f"centre_{c}"] for c in STATISTICS], 5, atol=0.4)
    spread = 1 / np.array([fit[f"w_{i}_{i}"] for i in range(4)])
    assert np.allclose(spread, [1, 2, 3, 1], rtol=0.2)


def test_empty(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")).collect() == []
