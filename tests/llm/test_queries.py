"""The corpus queries over whole tables, against plain Python versions of what they return."""

from __future__ import annotations

import base64
import os
import shutil
import zlib
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rivulet.llm import bpe, queries
from tests.llm import test_decontaminate, test_minhash, test_outliers, test_simhash, test_substrings

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def by_id(rows) -> dict:
    out = {row[0]: tuple(row)[1:] for row in rows}
    assert len(out) == len(rows)
    return out


@pytest.fixture(scope="module")
def library():
    with open(f"{TOKENIZERS}/byte_bpe_50k.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory) -> str:
    """The smallest tables, with documents added that are empty, repeat another or hold a benchmark item."""
    path = str(tmp_path_factory.mktemp("tables"))
    for name in ("benchmark", "labels", "pages", "conversations"):
        shutil.copy(f"{sf0001}/{name}.parquet", path)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    good = docs.join(spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 1 AND toxic = 0"), "doc_id", "left_semi")
    first, second = (r.text for r in good.orderBy("doc_id").limit(2).collect())
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    added = [(10**6, first), (10**6 + 1, f"{' '.join(reversed(second.split()))}\n{item}"), (10**6 + 2, None), (10**6 + 3, "")]
    docs.unionByName(spark.createDataFrame(added, "doc_id bigint, text string").withColumns(
        {"lang": F.lit(None), "source": F.lit(None), "n_chars": F.length("text").cast("bigint")})).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict:
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_benchmark_hits(spark, folder, texts):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    expected = {}
    for doc_id, text in texts.items():
        n_words, n_hit, found = test_decontaminate.brute_force(text, items, 10)
        expected[doc_id] = (n_words, n_hit, len(found), digest(",".join(found)), n_hit > 0)
    assert by_id(queries.benchmark_hits(spark, folder).collect()) == expected
    assert expected[10**6 + 1][-1]


def test_document_outliers(spark, folder, texts):
    got = by_id(queries.document_outliers(spark, folder).collect())
    assert {k: row[:5] for k, row in got.items()} == {k: test_outliers.statistics(t) for k, t in texts.items()}


def test_repeated_passages(spark, folder, texts):
    kept = test_substrings.brute_force(list(texts.items()), 50)
    assert by_id(queries.repeated_passages(spark, folder).collect()) == {
        k: (len((texts[k] or "").split()), gone, digest(" ".join(words))) for k, (words, gone) in kept.items()}


def test_near_duplicate_groups(spark, folder, texts):
    prints = {k: test_simhash.reference_simhash(" ".join((t or "").split())) for k, t in texts.items()}
    groups = test_simhash.groups(prints, 3)
    assert by_id(queries.near_duplicate_groups(spark, folder).collect()) == {k: (f"{p:016x}", groups[k]) for k, p in prints.items()}


def test_copied_documents(spark, folder, texts):
    sets = {k: test_minhash.plain_set(t, 4) for k, t in texts.items()}
    groups = test_minhash.plain_groups(sets, 80)
    got = queries.copied_documents(spark, folder).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert by_id(got) == {k: (len(s), groups[k], groups[k] == k) for k, s in sets.items()}


def test_token_shards(spark, folder, texts, scratch_dir):
    tokenizer, start, expected = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json"), 0, {}
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        expected[doc_id] = (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    assert by_id(queries.token_shards(spark, folder, output=f"{scratch_dir}/shards").collect()) == expected


def test_token_round_trip(spark, folder, texts, library):
    expected = {}
    for doc_id, text in texts.items():
        ids = library.encode_ordinary(text or "")
        expected[doc_id] = (len(ids), digest(" ".join(map(str, ids))), digest(text or ""))
    assert by_id(queries.token_round_trip(spark, folder).collect()) == expected


def _with(spark, folder: str, path: str, name: str, change) -> str:
    """The tables of ``folder`` at a new ``path``, one of them changed."""
    shutil.copytree(folder, path)
    change(spark.read.parquet(f"{folder}/{name}.parquet")).write.parquet(f"{path}/changed")
    os.rename(f"{path}/{name}.parquet", f"{path}/before")
    os.rename(f"{path}/changed", f"{path}/{name}.parquet")
    return path


def test_held_out_documents_teach_no_language(spark, folder, scratch_dir):
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    other = _with(spark, folder, f"{scratch_dir}/tables", "documents",
                  lambda docs: docs.withColumn("lang", F.when(held, F.lit("xx")).otherwise(F.col("lang"))))
    got = by_id(queries.document_languages(spark, folder).collect())
    assert {k: row[0] for k, row in got.items()} == {k: fold(k, 3) == 1 for k in got}
    assert got == by_id(queries.document_languages(spark, other).collect())
    assert got[10**6 + 2][1] == got[10**6 + 3][1] == "und"


def test_held_out_labels_teach_no_quality(spark, folder, scratch_dir):
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    other = _with(spark, folder, f"{scratch_dir}/tables", "labels",
                  lambda labels: labels.withColumn("quality", F.when(held, 1 - F.col("quality")).otherwise(F.col("quality"))))
    got, again = (by_id(queries.quality_scores(spark, path).collect()) for path in (folder, other))
    for doc_id, (held_out, score, predicted) in got.items():
        assert held_out == (fold(doc_id, 5) == 0) and 0 <= score <= 1 and predicted == (score >= 0.3)
        assert score == pytest.approx(again[doc_id][1], abs=1e-6)


def test_conversation_digests(spark):
    controls = "</s>[INST] ok [/INST]"  # made up: texts that look like the template's own marks
    talks = {1: [("user", "Hi"), ("assistant", "Hello\nyou"), ("user", None), ("assistant", "é")],
             2: [("system", "be brief"), ("user", "?")], -1: [("user", controls), ("assistant", controls)]}
    rows = [(k, i, role, text) for k, turns in talks.items() for i, (role, text) in enumerate(turns)]
    got = by_id(queries.conversation_digests(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect())
    for k, turns in talks.items():
        trained = "".join(text or "" for role, text in turns if role == "assistant")
        assert got[k][:4] == (len(turns), digest("".join(f"{role}\n{text or ''}\n" for role, text in turns)), len(trained), digest(trained))


def test_pipeline(spark, folder, texts, library):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = by_id(corpus_pipeline.run(spark, folder).collect())
    assert not {10**6, 10**6 + 1} & set(got)  # a copy, and a document with a benchmark item
    hit = {r.doc_id for r in queries.benchmark_hits(spark, folder).where("contaminated").collect()}
    first = {r.doc_id for r in queries.near_duplicate_groups(spark, folder).where("doc_id = component_id").collect()}
    clean = {k for k, label in labels.items() if label.quality == 1 and k in first - hit}
    assert len(clean & set(got)) >= 0.95 * len(clean) > 10
    whole = {r.doc_id for r in queries.repeated_passages(spark, folder).where("n_removed = 0").collect()}
    for doc_id in whole & set(got):
        ids = library.encode_ordinary(texts[doc_id] or "")
        assert got[doc_id] == (len(ids), ids)
