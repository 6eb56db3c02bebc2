"""Group spelling variants: words one letter apart, of which one is far more common.

Comparing all words letter by letter would be hopeless, but most pairs already differ in how often
they hold each letter. Words become vectors of letter counts. One letter inserted moves a word to a
squared distance of 1, one replaced to 2 at most. A matrix product of two blocks of words (a Gram
matrix) gives the distances of all their pairs at once, and only the few near ones are compared.

A block holds words of one cell: equal in length and in the number of letters from each of a few
classes. One edit changes these by 1 at most, so a block meets only those of its own and the adjacent
cells. Large cells have several blocks of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.staging import staged

#: Letters that are about equally frequent in Latin scripts as a class; all others are one more.
CLASSES = ("ae", "int", "hors")

#: Letters in a block, about.
BLOCK_LETTERS = 1 << 16

#: How a word's cell (its length and its letters of each class) moves by no change of class, by a letter
#: more, and by a letter replaced by one of another class. The opposite moves are those of the other word.
_MOVES = [[0, 0, 0, 0],
          [1, 0, 0, 0], [1, 1, 0, 0], [1, 0, 1, 0], [1, 0, 0, 1],
          [0, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1], [0, 1, -1, 0], [0, 1, 0, -1], [0, 0, 1, -1]]


def count_words(docs: DataFrame, letters: str = r"A-Za-zÀ-ÿ", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """The words of all texts with their number of occurrences: word, n.

    docs: ``text``; other columns are ignored, and null texts have no words. A word is a whole run of
    ``letters``, with A-Z lower-cased, of at least ``least_length`` characters.
    """
    run = re.compile(f"[{letters}]{{{least_length},}}")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                if text.is_valid:
                    counts.update(run.findall(text.as_py().lower().decode()))  # bytes lower-case only A-Z
                if len(counts) > 500_000:
                    yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return (docs.select("text").mapInArrow(emit, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _letter_counts(points: np.ndarray) -> np.ndarray:
    """How often each word (a row of code points) has each letter; far apart letters may share a column."""
    size, length = points.shape
    at = (np.arange(size)[:, None] * 32 + (points & 31)).ravel()
    return np.bincount(at, minlength=size * 32).reshape(size, 32).astype(np.float32 if length < 2048 else np.float64)


def _one_edit(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether each pair of words differs in one replaced letter, or by one letter more in the second."""
    if one.shape[1] == two.shape[1]:
        return (one != two).sum(axis=1) == 1
    ahead, behind = one != two[:, :-1], one != two[:, 1:]
    first = np.where(ahead.any(axis=1), ahead.argmax(axis=1), one.shape[1])
    last = np.where(behind.any(axis=1), one.shape[1] - 1 - behind[:, ::-1].argmax(axis=1), -1)
    return last < first


def near_pairs(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of words that are one edit apart.

    one and two: a row of code points for each word. Those of two are as long as those of one, or
    one letter longer.
    """
    a, b = _letter_counts(one), _letter_counts(two)
    # The last two columns add the squared lengths, so that one product gives the squared distance.
    a = np.column_stack([a, (a * a).sum(axis=1), np.ones(len(a), a.dtype)])
    b = np.column_stack([-2 * b, np.ones(len(b), b.dtype), (b * b).sum(axis=1)]).T.copy()
    found, rows, checked = [], max(1, (1 << 20) // b.shape[1]), max(1, (1 << 22) // one.shape[1])
    for low in range(0, len(a), rows):
        i, j = np.nonzero(a[low:low + rows] @ b <= 2)
        for at in range(0, len(i), checked):
            x, y = i[at:at + checked] + low, j[at:at + checked]
            near = _one_edit(one[x], two[y])
            found.append((x[near], y[near]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _blocks(words: DataFrame) -> DataFrame:
    """Words by cell: cell, block (a number in it), and its words, the most frequent first."""
    cell = F.array(F.length("word"), *[F.regexp_count("word", F.lit(f"[{letters}]")) for letters in CLASSES])
    placed = words.select("word", (-F.col("n")).alias("rank"), cell.alias("cell"))
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") * F.col("cell")[0] / BLOCK_LETTERS).alias("blocks"))
    return (placed.join(blocks, "cell").groupBy("cell", F.pmod(F.xxhash64("word"), F.col("blocks")).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("words")))


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has any others one edit away: word, n_near and near, the most frequent of them.

    words: ``word`` (each once, not empty), ``n``. Ties go to the first word in code-point order. near
    holds its rank (minus n) and word.
    """
    blocks = staged(_blocks(words))
    moves = F.array(*[F.array(*map(F.lit, move)) for move in _MOVES])
    left = blocks.select(F.col("words").alias("one"), F.col("block").alias("left"), F.posexplode(moves).alias("move", "by"), "cell").select(
        "one", "left", "move", F.zip_with("cell", "by", lambda x, y: x + y).alias("cell"))
    pairs = (left.join(blocks.select("cell", F.col("block").alias("right"), F.col("words").alias("two")), "cell")
             .where("move > 0 OR left <= right"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one, two = (batch.column(c)[i].values for c in (0, 1))
                points = [np.frombuffer("".join(side.field("word").to_pylist()).encode("utf-32-le"), np.uint32).reshape(len(side), -1)
                          for side in (one, two)]
                a, b = near_pairs(*points)
                sides = [(one, a, two, b)] if batch.column(2)[i].as_py() else [(one, a, two, b), (two, b, one, a)]
                for words, at, others, other in sides:
                    n_near, best = np.bincount(at, minlength=len(words)), np.full(len(words), len(others))
                    np.minimum.at(best, at, other)  # words stand by rank
                    found = np.flatnonzero(n_near)
                    yield pa.record_batch([words.field("word").take(pa.array(found)), pa.array(n_near[found]),
                                           others.take(pa.array(best[found]))], ["word", "n_near", "near"])

    same = (F.col("move") == 0) & (F.col("left") == F.col("right"))
    return (pairs.select("one", "two", same.alias("same"))
            .mapInArrow(emit, "word string, n_near bigint, near struct<rank: bigint, word: string>")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near")))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow forms to their end: word, root. Each round doubles how far words have been followed."""
    ends = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = staged(ends.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if longer.where("next IS NOT NULL").isEmpty():
            return longer.select("word", "root")
        ends = longer.select("word", "root")


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Give every word its more usual form: word, form, root, n, n_near, form_n, a row for each word.

    words: ``word`` (each once; null ones are left out), ``n``. Words are near if they differ by one
    inserted, deleted or replaced character. A word's form is its most frequent near word (ties: the
    first in code-point order), if that occurs at least ``ratio`` (above 1) times as often; else null.
    root is the last form reached from the word, or the word itself; n_near is 0 without near words.
    """
    words = staged(words.where("word != ''").select("word", "n"))
    near = near_words(words)
    known = -F.col("near.rank") >= ratio * F.col("n")
    formed = staged(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("near.word")).alias("form"),
        F.when(known, -F.col("near.rank")).alias("form_n")))
    roots = _last_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
