"""Language identification with interpolated Kneser-Ney character models.

Spark counts the letter trigrams of all labelled texts. Each language gets a model: a discounted
trigram probability, interpolated with the bigram and letter models, which count in how many
contexts a letter appears rather than how often. The trigrams' 64-bit keys are held in one sorted array
beside a column of log-probabilities for each language. A text gets the language with the lowest
cross-entropy per letter, and is rejected if that is unusually high for the language's own texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.staging import staged

#: A trigram's key holds its three code points, so different trigrams never share one.
LETTER_BITS = 21
LETTER, PAIR = (1 << LETTER_BITS) - 1, (1 << 2 * LETTER_BITS) - 1
#: Text that is worked on at once, unless a single text is longer.
BLOCK_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Trigrams that end in a letter or a word's end, and the index of each one's text.

    What isn't a letter counts as one word boundary, 0, and each text begins and ends with one.
    """
    points = [np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32) for text in texts]
    sizes, edge = np.array([len(p) for p in points]) + 2, np.zeros(1, np.uint32)
    codes = np.concatenate([x for p in points for x in (edge, p, edge)])
    codes = np.where(_letters()[codes], codes, 0)
    ends = np.cumsum(sizes)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)
    keep[ends - sizes] = True
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[keep]
    codes = codes[keep].astype(np.int64)
    grams = (codes[:-2] << 2 * LETTER_BITS) | (codes[1:-1] << LETTER_BITS) | codes[2:]
    inside = (owner[:-2] == owner[2:]) & (grams != 0)
    return grams[inside], owner[2:][inside]


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of at most BLOCK_BYTES, or of one text, and the index of each run's first."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    low = 0
    while low < len(texts):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
        yield low, texts.slice(low, high - low).to_pylist()
        low = high


def _labelled(docs: DataFrame) -> DataFrame:
    """text and lang of the rows that have both."""
    return docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", F.col("lang").cast("string"))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Blocks of texts that share a language, with that language."""
    for batch in batches:
        languages = batch.column(1).dictionary_encode()
        for code, language in enumerate(languages.dictionary):
            rows = np.flatnonzero(languages.indices.to_numpy() == code)
            for _, texts in _blocks(batch.column(0).take(pa.array(rows))):
                yield language.as_py(), texts


def count_trigrams(docs: DataFrame) -> DataFrame:
    """lang, gram and n over all rows of docs that have a text and a lang."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, texts in _by_language(batches):
            found, counts = np.unique(_trigrams(texts)[0], return_counts=True)
            yield pa.record_batch([pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(counts)],
                                  ["lang", "gram", "n"])

    return (_labelled(docs).mapInArrow(emit, "lang string, gram bigint, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Each language's most frequent trigrams, at most ``most``; those with equal counts stay or go together."""
    so_far = F.sum("kinds").over(Window.partitionBy("lang").orderBy(F.desc("n")))
    least = (counts.groupBy("lang", "n").agg(F.count("*").alias("kinds")).withColumn("so_far", so_far)
             .where(F.col("so_far") <= most).groupBy("lang").agg(F.min("n").alias("least")))
    return counts.join(least, "lang").where("n >= least").select("lang", "gram", "n")


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value in the sorted keys, or their number where it is missing."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, len(keys))


class Model(NamedTuple):
    """Log-probabilities with a column for each language, beside the sorted keys of their rows.

    known belongs to ``grams``, left and bigram to ``pairs``, rest and letter to ``letters``. An unseen
    trigram takes the weight that its first two letters leave (left) to the bigram of its last two, and
    an unseen bigram likewise what its first letter leaves (rest) to its last letter. left, rest and
    letter end with a row for keys that aren't there.
    """

    languages: list[str]
    grams: np.ndarray
    pairs: np.ndarray
    letters: np.ndarray
    known: np.ndarray
    left: np.ndarray
    bigram: np.ndarray
    rest: np.ndarray
    letter: np.ndarray
    limit: np.ndarray

    def entropies(self, texts: list[str | None], counted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per trigram of each text in each language, and the number of trigrams.

        counted: for texts that the model has learned from, how often it saw each of ``grams``. What
        it saw in the text alone then counts as unseen, as in a new text.
        """
        grams, owner = _trigrams(texts)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        sizes = np.bincount(owner, minlength=len(texts))
        new = self.grams[at] != grams
        if counted is not None:
            rare = np.flatnonzero(~new & (counted[at] <= sizes[owner]))
            _, same, times = np.unique(owner[rare].astype(np.int64) << 32 | at[rare], return_inverse=True, return_counts=True)
            new[rare] |= times[same] == counted[at[rare]]
        unseen = np.flatnonzero(new)
        context, pair = (_find(self.pairs, x) for x in (grams[unseen] >> LETTER_BITS, grams[unseen] & PAIR))
        lone = np.flatnonzero(pair == len(self.pairs))
        pair[lone] = 0
        first, last = (_find(self.letters, x & LETTER) for x in (grams[unseen[lone]] >> LETTER_BITS, grams[unseen[lone]]))
        total = np.empty((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            logs, lower = self.known[:, i][at], self.bigram[:, i][pair]
            lower[lone] = self.rest[first, i] + self.letter[last, i]
            logs[unseen] = self.left[context, i] + lower
            total[:, i] = np.bincount(owner, logs, minlength=len(texts))
        return -total / np.maximum(sizes, 1)[:, None], sizes

    def only(self, language: str) -> Model:
        """The model of one language."""
        i = self.languages.index(language)
        return Model([language], self.grams, self.pairs, self.letters, *(x[:, i:i + 1] for x in self[4:9]), self.limit[i:i + 1])


def _interpolate(keys: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Discounted probability of each key plus its share of ``lower``; the contexts, and what each leaves to that."""
    contexts, context = np.unique(keys >> LETTER_BITS, return_inverse=True)
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    total = np.bincount(context, counts)
    left = discount * np.bincount(context) / total
    return (counts - discount) / total[context] + left[context] * lower, contexts, left


def _fit(model: Model, i: int, grams: np.ndarray, counts: np.ndarray) -> None:
    """Fill column i of the model from the counts of a language's sorted trigrams.

    Bigrams count the letters seen before them, and letters the bigrams that they end. Each letter
    counts once more than that, and so does a letter that no language has.
    """
    pairs, before = np.unique(grams & PAIR, return_counts=True)
    ends, kinds = np.unique(pairs & LETTER, return_counts=True)
    letter = np.ones(len(model.letters) + 1)
    letter[np.searchsorted(model.letters, ends)] += kinds
    letter /= letter.sum()
    bigram, firsts, rest = _interpolate(pairs, before, letter[np.searchsorted(model.letters, pairs & LETTER)])
    known, contexts, left = _interpolate(grams, counts, bigram[np.searchsorted(pairs, grams & PAIR)])
    model.letter[:, i] = np.log(letter)
    model.rest[np.searchsorted(model.letters, firsts), i] = np.log(rest)
    model.left[np.searchsorted(model.pairs, contexts), i] = np.log(left)
    first, last = (np.searchsorted(model.letters, x) for x in (model.pairs >> LETTER_BITS, model.pairs & LETTER))
    model.bigram[:, i] = model.rest[first, i] + model.letter[last, i]
    model.bigram[np.searchsorted(model.pairs, pairs), i] = np.log(bigram)
    context, pair = (np.searchsorted(model.pairs, x) for x in (model.grams >> LETTER_BITS, model.grams & PAIR))
    model.known[:, i] = model.left[context, i] + model.bigram[pair, i]
    model.known[np.searchsorted(model.grams, grams), i] = np.log(known)


def _own_entropies(docs: DataFrame, model: Model, counted: np.ndarray) -> DataFrame:
    """lang and entropy in that language, for every labelled text that has a letter.

    docs are those the model has learned from, and counted has their trigrams' counts by language.
    Without it, the few texts of a rare language would look far more usual than any new one.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, texts in _by_language(batches):
            entropies, sizes = model.only(language).entropies(texts, counted[:, model.languages.index(language)])
            own = entropies[sizes > 0, 0]
            yield pa.record_batch([pa.array([language] * len(own), pa.string()), pa.array(own)], ["lang", "entropy"])

    return _labelled(docs).mapInArrow(emit, "lang string, entropy double")


def train(docs: DataFrame, reject: float = 0.001, most: int = 1 << 21) -> Model | None:
    """Learn a model for every language from the labelled rows of docs; None if there are none.

    docs: ``text``, ``lang``. Counts cover all texts, and so do the limits: the highest usual entropy
    of a language is what about the share ``reject`` of its texts exceeds, plus their deviation. A
    model holds a language's ``most`` most frequent trigrams, which bounds its size; rarer ones are
    scored by their bigrams.
    """
    counts = _most_frequent(staged(count_trigrams(docs)), most).toPandas()
    if not len(counts):
        return None
    languages = sorted(counts.lang.unique())
    grams = np.unique(counts.gram.to_numpy())
    pairs = np.union1d(grams >> LETTER_BITS, grams & PAIR)
    letters = np.union1d(pairs >> LETTER_BITS, pairs & LETTER)
    model = Model(languages, grams, pairs, letters, *(
        np.zeros((rows, len(languages)), np.float32, order="F")
        for rows in (len(grams), len(pairs) + 1, len(pairs), len(letters) + 1, len(letters) + 1)),
        np.full(len(languages), np.inf))
    counted = np.zeros(model.known.shape, np.int64, order="F")
    for i, language in enumerate(languages):
        own = counts[counts.lang == language].sort_values("gram")
        _fit(model, i, own.gram.to_numpy(), own.n.to_numpy())
        counted[np.searchsorted(grams, own.gram.to_numpy()), i] = own.n
    usual = _own_entropies(docs, model, counted).groupBy("lang").agg(
        (F.percentile_approx("entropy", 1 - reject, 10_000) + F.stddev_pop("entropy")).alias("highest"))
    for row in usual.collect():
        model.limit[languages.index(row.lang)] = row.highest
    return model


def identify(docs: DataFrame, model: Model | None, certain_after: int = 20) -> DataFrame:
    """The language of every text: doc_id, lang_pred, score and accepted, a row for each row of docs.

    docs: ``doc_id``, ``text``; other columns are ignored. Texts that are null or have no letter, and
    all texts without a model, are ``und`` with score 0. Otherwise lang_pred is the likeliest language
    (the first by name on a tie), score its probability after ``certain_after`` letters like these,
    and accepted is false if the text fits even that language badly.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in _blocks(batch.column(1)):
                rows = batch.slice(low, len(texts))
                if model is None:
                    language, score, accepted = ["und"] * len(rows), np.zeros(len(rows)), np.zeros(len(rows), bool)
                else:
                    entropies, sizes = model.entropies(texts)
                    best, some = entropies.argmin(axis=1), sizes > 0
                    least = entropies[np.arange(len(rows)), best]
                    language = [model.languages[i] if x else "und" for i, x in zip(best, some)]
                    score = some / np.exp((least[:, None] - entropies) * certain_after).sum(axis=1)
                    accepted = some & (least <= model.limit[best])
                yield pa.record_batch([rows.column(0), pa.array(language, pa.string()), pa.array(score), pa.array(accepted)],
                                      ["doc_id", "lang_pred", "score", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        emit, f"doc_id {kind}, lang_pred string, score double, accepted boolean")
