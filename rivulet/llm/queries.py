"""The corpus operators applied to the tables of a data folder.

Each function takes a session and the folder and returns a digest of the operator's whole result,
so that two runs can be compared without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm import (audit, bpe, chat, decontaminate, language, minhash, outliers, quality, simhash, substrings, urls, wavelet)
from rivulet.session import work_path
from rivulet.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL, by address rules or else by the URL vocabulary."""
    return urls.judge_urls(_table(spark, data_dir, "pages"))


def document_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the base rules and the outlier test keep it."""
    return outliers.judge_quality(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and the items they come from."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned without the fifth of them that is held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.train(docs, labels.where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label")))
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without the third of them that is held out."""
    docs = _table(spark, data_dir, "documents")
    return language.identify(docs, language.train(docs.where(_fold(3) != 1))).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because an earlier one holds them in a run of 50."""
    kept = substrings.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format every conversation and read its turns and its trained texts back from the result.

    messages: conv_id, turn, role, text. A conversation is a tree of one branch, where each turn
    replies to the one before it; rows that share a turn are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    chain = messages.withColumn("place", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree_id"), F.struct("conv_id", "place").alias("message_id"),
        F.when(F.col("place") > 1, F.struct("conv_id", F.col("place") - 1)).alias("parent_id"),
        "role", "text", F.lit(None).cast("double").alias("score"))
    turns = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    trained = F.array_join("trained", "")
    return (chat.format_trees(chain)
            .withColumn("turns", chat.read_turns(F.col("formatted")))
            .withColumn("trained", chat.read_trained(F.col("formatted"), F.col("loss_spans")))
            .select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length(trained).cast("bigint").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_shards(spark: SparkSession, data_dir: str, tokenizers: str | None = None, output: str | None = None) -> DataFrame:
    """Write all documents' token ids as searchable shards, and read each document's ids back."""
    path = output or work_path(spark, "token-shards")
    tokenizer = bpe.read_tokenizer(_tokenizer_file(tokenizers, "byte_bpe_50k.json"))
    wavelet.write_shards(_table(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    return wavelet.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document by a rank file, and decode its ids again."""
    tokenizer = bpe.tokenizer_from_ranks(_tokenizer_file(tokenizers, "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode(_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return bpe.decode(encoded, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes at every place in every order, by source."""
    combinations, names = audit.failed_combinations(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return audit.audit_orders(combinations, names)


def copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, by the similarity of their sets of four-word shingles."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4)
