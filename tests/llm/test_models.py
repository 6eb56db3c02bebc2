"""Held-out accuracy of the quality classifier and of language identification, and odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import language, quality


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def test_language_held_out(spark, docs):
    held = F.col("doc_id") % 3 == 0
    model = language.train(docs.where(~held))
    rows = language.identify(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98
    assert np.mean([r.accepted for r in rows]) > 0.97
    odd = spark.createDataFrame([(1, None, 0), (1, "", 0), (None, "12 -- 3", 0), (2, "的一是不了人我在有他" * 5, 0)],
                                "doc_id bigint, text string, score int")
    got = language.identify(odd, model).collect()
    assert [(r.lang_pred, r.score, r.accepted) for r in got[:3]] == [("und", 0.0, False)] * 3
    assert got[3].lang_pred != "und" and not got[3].accepted
    letters = spark.createDataFrame([(1, "a"), (2, "7 x"), (3, "é")], "doc_id bigint, text string")
    assert all(r.lang_pred != "und" and r.score > 0 for r in language.identify(letters, model).collect())
    assert language.identify(odd, language.train(odd.withColumn("lang", F.lit(None).cast("string")))).count() == 4


def test_every_language_has_a_limit(spark, docs):
    """Also one whose texts come after thousands of others, and one that has a single text."""
    first = docs.where("lang = 'en'").select("text", "lang", F.explode(F.sequence(F.lit(1), F.lit(10)))).limit(2500)
    german, french = (docs.where(F.col("lang") == x).orderBy("doc_id") for x in ("de", "fr"))
    learned = first.drop("col").union(german.limit(50).select("text", "lang")).union(french.limit(1).select("text", "lang"))
    model = language.train(learned.coalesce(1))
    assert np.isfinite(model.limit).all()
    new = german.offset(50).union(french.offset(1))
    assert np.mean([r.accepted for r in language.identify(new, model).collect()]) > 0.95
    # Made up for the test: letters in an order that no language has.
    noise = spark.createDataFrame([(1, "ßqxäjvßzkqäüxßjwq " * 5)], "doc_id bigint, text string")
    assert not language.identify(noise, model).first().accepted


def test_entropies_equal_a_plain_kneser_ney_model(spark):
    # Made-up words; the second language has letters that the first lacks.
    learned = [("aba abc cab abba", "x"), ("bab a", "x"), ("的一 是的一 的a", "y")]
    asked = ["aba", "cc", "是的", "zz a", "abca 的", "文"]
    model = language.train(spark.createDataFrame(learned, "text string, lang string"))
    got, sizes = model.entropies(asked)

    def trigrams(text):
        letters = re.sub("_+", "_", "_" + text.replace(" ", "_") + "_")
        return [letters[i:i + 3] for i in range(len(letters) - 2)]

    alphabet = {c for text, _ in learned for gram in trigrams(text) for c in gram}
    for i, lang in enumerate("xy"):
        tables = [Counter(g for text, of in learned if of == lang for g in trigrams(text))]
        tables.append(Counter(g[1:] for g in tables[0]))
        ends = Counter(g[1:] for g in tables[1])

        def chance(gram, level=0):
            if level == 2:
                return (ends[gram] + 1) / (sum(ends.values()) + len(alphabet) + 1)
            table = tables[level]
            once, twice = (sum(n == k for n in table.values()) for k in (1, 2))
            discount = once / (once + 2 * twice) if once and twice else 0.5
            inside = [n for g, n in table.items() if g[:-1] == gram[:-1]]
            lower = chance(gram[1:], level + 1)
            if not inside:
                return lower
            return (max(table[gram] - discount, 0) + discount * len(inside) * lower) / sum(inside)

        want = [-np.mean([np.log(chance(g)) for g in trigrams(text)]) for text in asked]
        assert np.allclose(got[:, i], want, atol=1e-4)
    assert list(sizes) == [len(trigrams(text)) for text in asked]


def test_a_bounded_model_keeps_the_most_frequent_trigrams(spark):
    docs = spark.createDataFrame([("ab ab ab cd cd e", "x"), ("ab", "y")], "text string, lang string")
    model = language.train(docs, most=5)
    assert len(model.grams) == 5 and model.languages == ["x", "y"]


def test_quality_held_out(spark, docs, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held = F.col("doc_id") % 4 == 0
    model = quality.train(docs, labels.where(~held))
    rows = quality.score_quality(docs, model).join(labels.where(held), "doc_id").collect()
    good, poor = ([r.score for r in rows if r.label == x] for x in (1, 0))
    assert np.mean([np.mean(np.array(good) > p) for p in poor]) > 0.98
    assert np.mean(np.array(good) >= 0.3) > 0.98
    odd = spark.createDataFrame([(1, None, 0), (1, "", 0), (None, "a", 0)], "doc_id bigint, text string, words int")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert [r.score for r in quality.score_quality(odd, quality.train(docs, labels.where("label = 1"))).collect()] == [0.5] * 3
    scored = docs.withColumn("score", F.lit("own"))
    assert quality.accept(scored, model, 0.0).collect() == scored.collect()
    assert 0 < quality.accept(scored, model, 0.3).count() < docs.count()
