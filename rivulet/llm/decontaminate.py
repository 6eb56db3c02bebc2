"""Find benchmark passages in documents by winnowing.

A document is contaminated where it repeats ``window`` consecutive words of a benchmark item
(or a whole item that is shorter). Winnowing keeps the smallest k-gram hash of every run of
``window`` words, so a shared run always shares a kept hash. The kept hashes of documents and
items are joined, and each match is extended word by word, which decides.

Words are digits, letters and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.staging import staged
from rivulet.llm.words import FOLDED, Words, blocks, winnow


def _fingerprints(texts: DataFrame, window: int, gram: int, spans: list[int] | None) -> DataFrame:
    """Kept k-grams of each text: key, span, position of the first word, hash.

    With ``spans``, every text is winnowed for each of those run lengths. Without, a text is
    winnowed for its own: ``window``, or all its words if it has fewer.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, words in blocks(batch.column(1), FOLDED, fold=True):
                own = np.minimum(words.counts, window)
                text = words.text_of()
                for span in spans or np.unique(own[own > 0]).tolist():
                    at, grams = winnow(words, min(gram, span), span)
                    if not spans:
                        fits = own[text[at]] == span
                        at, grams = at[fits], grams[fits]
                    yield pa.record_batch([
                        batch.column(0).take(pa.array(text[at] + low)),
                        pa.array(np.full(len(at), span, np.int32)),
                        pa.array((at - words.first[text[at]]).astype(np.int32)),
                        pa.array(grams.view(np.int64))], ["key", "span", "position", "gram"])

    kind = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(emit, f"key {kind}, span int, position int, gram bigint")


def _hits(words: np.ndarray, items: list[dict], window: int) -> tuple[int, list[str]]:
    """Words of one text inside an occurring window, and the ids of the items these come from."""
    hit, found = np.zeros(len(words) + 1, np.int64), set()
    for item in items:
        theirs, shift = item["words"], item["shift"]
        span = min(window, len(theirs))
        low, high = max(0, shift), min(len(words), shift + len(theirs))
        same = np.concatenate([[0], np.cumsum(words[low:high] == theirs[low - shift:high - shift])])
        starts = low + np.flatnonzero(same[span:] - same[:-span] == span)
        if len(starts):
            found.add(item["item_id"])
            np.add.at(hit, starts, 1)
            np.add.at(hit, starts + span, -1)
    return int((np.cumsum(hit) > 0).sum()), sorted(x for x in found if x is not None)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """Judge every document against every benchmark item.

    docs: ``doc_id``, ``text``; benchmark: ``item_id``, ``text``. Other columns are ignored.
    Returns a row for each row of docs: doc_id, n_words, n_hit (words inside an occurring
    window) and items (ids of the items found, as sorted strings). A null or empty text has no
    words and no hits; an empty benchmark hits nothing. Rows that repeat a doc_id, or have none,
    are judged each by its own text. Items without an id count as hits but are not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("item_text"))
    kept = staged(_fingerprints(
        items.withColumn("key", F.struct("item_id", "item_text")).select("key", "item_text"), window, gram, None))
    spans = sorted(row.span for row in kept.select("span").distinct().collect())  # at most `window` values
    texts = docs.select("doc_id", "text")
    aligned = (_fingerprints(texts, window, gram, spans or [window])
               .join(kept.select("span", "gram", F.col("key").alias("item"), F.col("position").alias("item_position")),
                     ["span", "gram"])
               .select(F.col("key").alias("doc"), "item", (F.col("position") - F.col("item_position")).alias("shift"))
               .distinct()
               .groupBy("doc").agg(F.collect_list(F.struct("item.item_id", "item.item_text", "shift")).alias("items")))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in blocks(batch.column(1), FOLDED, fold=True):
                hits = []
                for i, items in enumerate(batch.column(2).slice(low, high - low).to_pylist()):
                    if items:
                        for item in items:
                            item["words"] = _hashes(item["item_text"])
                        hits.append(_hits(words.hashes[words.first[i]:words.first[i + 1]], items, window))
                    else:
                        hits.append((0, []))
                yield pa.record_batch([
                    batch.column(0).slice(low, high - low), pa.array(words.counts.astype(np.int64)),
                    pa.array([n for n, _ in hits], pa.int64()),
                    pa.array([ids for _, ids in hits], pa.list_(pa.string()))],
                    ["doc_id", "n_words", "n_hit", "items"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(aligned, texts.doc_id.eqNullSafe(aligned.doc), "left")
            .select("doc_id", "text", "items")
            .mapInArrow(extend, f"doc_id {kind}, n_words bigint, n_hit bigint, items array<string>"))


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return Words(data, np.array([0, len(data)]), FOLDED, True).hashes


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """The rows of docs, unchanged, whose text isn't contaminated.

    Each row is judged by its own text, also where doc_ids repeat or are missing. Null and empty texts stay.
    """
    judged = docs.withColumn("row_key", F.struct("doc_id", F.xxhash64("text")))
    hit = (contamination(judged.select(F.col("row_key").alias("doc_id"), "text"), benchmark, window, gram)
           .where("n_hit > 0").select(F.col("doc_id").alias("hit_key")).distinct())
    return judged.join(hit, judged.row_key.eqNullSafe(hit.hit_key), "left_anti").select(docs.columns)
