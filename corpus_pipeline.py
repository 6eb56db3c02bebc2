"""Prepare a corpus for training: filter, deduplicate, decontaminate and encode its documents.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and returns the documents
that the next one works on; the last returns their token ids. ``run`` applies them all to the
``documents`` table of a data folder, and writes every stage's result so that a failure later on
doesn't repeat it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import bpe, decontaminate, quality, simhash, substrings
from rivulet.session import work_path
from rivulet.sources.tables import table_path

#: Documents below this quality score go.
LEAST_QUALITY = 0.3


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts; it learns from the ``labels`` table.

    Null and empty texts are judged as a text without words.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    return quality.accept(docs, quality.train(docs, labels), LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group. All null and empty texts are one group."""
    return simhash.first_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds. No document goes, even if nothing is left."""
    return (substrings.remove_repeats(docs).select(docs.columns)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents without a passage of the ``benchmark`` table, null and empty texts among them."""
    return decontaminate.clean_documents(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens, ids. Null and empty texts have none."""
    tokenizer = bpe.tokenizer_from_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode(docs, tokenizer).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        path = work_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
