"""How a chain of filters shares the work, over every order in which the filters can run.

A document that fails several filters is removed by the first of them. Which one that is depends on
the order, so a filter's removals in one order say little about it. This audit counts all orders at
once. Spark first reduces the corpus to a count for each combination of failed filters. Then two small
matrices meet in a min-plus product: the mask matrix (0 where a combination fails a filter, infinity
where it passes) and the position matrix (the inverse of each order: at which step a filter runs).
Its entries are the steps at which combinations are removed, and the counts are scattered by them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.staging import staged

#: A document and its labels as counted by the audit.
WEIGHTS = ("documents", "good", "toxic")

_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column, least_words: int = 200, distinct_percent: int = 50, capital_percent: int = 2,
                  symbols: str = "#$%&*|") -> dict[str, Column]:
    """Four plain text rules: for each, whether a text fails it. Null counts as empty.

    A: fewer than ``least_words`` words. B: less than ``distinct_percent`` of its words are distinct.
    C: more than ``capital_percent`` of its characters are A-Z. D: it has any of the ``symbols``.
    Words lie between ASCII white space and keep their case.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    words = F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    return {
        "A": F.size(words) < least_words,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * distinct_percent,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * capital_percent,
        "D": text.rlike("[" + "".join(f"\\{c}" for c in symbols) + "]"),
    }


def failed_combinations(docs: DataFrame, labels: DataFrame, copies: str = "E") -> tuple[DataFrame, list[str]]:
    """Documents of each part by the filters that they fail: part, failed, and the sums of ``WEIGHTS``.

    docs: ``doc_id``, ``text``, ``source`` (the part; null counts as empty); labels: ``doc_id``,
    ``quality``, ``toxic`` (1 where true). Other columns are ignored. ``failed`` has a bit for each of
    the returned filter names, the first one lowest. The last filter, ``copies``, fails every text but
    its first: the row of the smallest doc_id, null ids last, and one of those that share that id. The
    first rows come from a minimum, and all rows less these are the copies, so none is joined with them.
    """
    rules = text_failures(F.col("text"))
    mask = sum((failed.cast("int") * (1 << i) for i, failed in enumerate(rules.values())), F.lit(0))
    known = labels.groupBy("doc_id").agg(
        *[F.coalesce(F.max((F.col(label) == 1).cast("int")), F.lit(0)).alias(name) for label, name in (("quality", "good"), ("toxic", "toxic"))])
    rows = staged(
        docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), mask.alias("failed"),
                    F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
        .join(known, "doc_id", "left").na.fill(0, ["good", "toxic"]))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "part", "failed", "good", "toxic"))
    copied = F.col("failed") + (1 << len(rules))
    passes, copy = (F.struct(failed.alias("failed"), F.lit(sign).alias("sign")) for failed, sign in ((F.col("failed"), 1), (copied, -1)))
    one = rows.select("part", copied.alias("failed"), F.lit(1).alias("sign"), "good", "toxic").union(
        rows.groupBy("digest").agg(first.alias("first")).select("first.*")
        .select("part", F.inline(F.array(passes, copy)), "good", "toxic"))
    weights = (F.lit(1), F.col("good"), F.col("toxic"))
    return (one.groupBy("part", "failed").agg(*[F.sum(F.col("sign") * x).alias(name) for name, x in zip(WEIGHTS, weights)]),
            [*rules, copies])


def removal_steps(masks: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step from 0 on at which each order removes each combination; the number of filters if none does.

    masks: a row of failed flags for each combination. orders: a row of filter numbers for each order.
    """
    positions = np.argsort(orders, axis=1)  # the inverse permutation: when each filter runs
    never = orders.shape[1]
    return np.where(masks[:, None, :], positions[None], never).min(axis=2)


def _count_orders(masks: np.ndarray, weights: np.ndarray, orders: np.ndarray) -> dict[str, np.ndarray]:
    """The audit's counts for one part: for each a matrix of orders by steps.

    weights: documents, good and toxic ones of each combination.
    """
    step, shape = removal_steps(masks, orders), (len(orders), orders.shape[1] + 1)
    rows = np.broadcast_to(np.arange(len(orders)), step.shape)
    removed = np.zeros((3, *shape), np.int64)
    for total, weight in zip(removed, weights.T):
        np.add.at(total, (rows, step), np.broadcast_to(weight[:, None], step.shape))
    removed = removed[:, :, :-1]
    fails = masks.T.astype(np.int64) @ weights[:, 0]
    alone = (masks & (masks.sum(axis=1) == 1)[:, None]).T.astype(np.int64) @ weights[:, 0]
    every_order = np.bincount(orders.ravel(), removed[0].ravel(), orders.shape[1]).round().astype(np.int64)
    return {
        "kept": weights[:, 0].sum() - removed[0].cumsum(axis=1), "removed": removed[0], "redundant": fails[orders] - removed[0],
        "unique_fails": alone[orders], "good_lost": removed[1], "toxic_lost": removed[2], "shapley": every_order[orders]}


def audit_orders(combinations: DataFrame, names: list[str]) -> DataFrame:
    """Judge every step of every order of the filters ``names``, for each part.

    combinations: the result of :func:`failed_combinations`. Returns part, filter_order (the names in
    order), step (from 1) and, for the filter at that step, long counts of documents: kept (left after
    it), removed (by it), redundant (fail it, but are gone already), unique_fails (fail no other),
    good_lost and toxic_lost (among the removed), and shapley (removed by it, summed over all orders).
    An empty input has no parts. A part has at most 2 ** len(names) rows, so it always fits in a task.
    """
    orders = np.array(list(permutations(range(len(names)))))
    labels = ["".join(names[i] for i in order) for order in orders]
    steps = orders.shape[1]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(batch.column(0), batch.column(1).to_pylist()):
                masks = np.array([row["failed"] >> np.arange(steps) & 1 for row in found], bool)
                counts = _count_orders(masks, np.array([[row[w] for w in WEIGHTS] for row in found], np.int64), orders)
                yield pa.record_batch([
                    pa.array([part.as_py()] * orders.size, pa.string()), pa.array(np.repeat(labels, steps)),
                    pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(orders))),
                    *[pa.array(counts[name].ravel()) for name in _COUNTS]], ["part", "filter_order", "step", *_COUNTS])

    parts = combinations.groupBy("part").agg(F.collect_list(F.struct("failed", *WEIGHTS)).alias("found"))
    return parts.mapInArrow(emit, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in _COUNTS))
