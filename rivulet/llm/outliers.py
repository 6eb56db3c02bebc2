"""Quality rules: plain text rules first, then robust multivariate outliers.

Each document becomes a vector of transformed statistics. For every language and source, the
centre and covariance of the vectors come from a minimum-covariance-determinant fit: the share
``core`` of the documents whose covariance has the smallest determinant. Junk can't drag such a
fit towards itself. The fewer documents a source has, the more its fit is mixed with that of its
whole language. Documents whose Mahalanobis distance from the mixture exceeds ``limit`` are rejected.

All work is Spark SQL. Texts are read once; the fit then repeats aggregates over one small row
per document, so a source that holds a third of all documents is merged map-side.
"""

from __future__ import annotations

from functools import reduce
from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.staging import staged

#: The statistics, and the least scale on which each may count as unusual. Most are zero in
#: nearly all clean documents, where an unlimited fit would reject the first symbol it meets.
#: Clean documents repeat up to 0.28 of their words, so 0.07 keeps these and rejects from 0.35 on.
STATISTICS = {
    "log_word_length": ("ln(word_chars / n_words)", 0.08),
    "symbol_rate": ("sqrt(n_symbols / n_words)", 0.1),
    "repeated_lines": ("sqrt(n_dup_lines / n_words)", 0.1),
    "repeated_words": ("n_repeat_words / n_words", 0.07),
}
_NAMES = list(STATISTICS)
_GROUP = ["peers", "start"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to doc_id, lang, source.

    Words lie between ASCII white space. A null text has none. Repeated words are those inside a
    run of three words that the text holds at least twice.
    """
    return (docs
            .select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("trimmed", F.btrim("text", F.lit(" \t\n\v\f\r")))
            .withColumn("words", F.expr(r"CASE WHEN trimmed = '' THEN array() ELSE split(trimmed, '[\\x20\\x09-\\x0D]+') END"))
            .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
            .withColumn("runs", F.expr("""CASE WHEN size(words) >= 3 THEN transform(sequence(0, size(words) - 3),
                i -> xxhash64(words[i], words[i + 1], words[i + 2])) ELSE array() END"""))
            .withColumn("sorted", F.expr("""CASE WHEN size(array_distinct(runs)) < size(runs)
                THEN sort_array(transform(runs, (run, i) -> struct(run, i))) ELSE array() END"""))
            .withColumn("repeated", F.expr("""filter(sorted, (x, i) ->
                x.run = get(sorted, i - 1).run OR x.run = get(sorted, i + 1).run)"""))
            .selectExpr(
                "doc_id", "lang", "source", "cast(size(words) AS bigint) AS n_words",
                "cast(length(array_join(words, '')) AS bigint) AS word_chars",
                "cast(regexp_count(text, '[#*$%&|<>]') AS bigint) AS n_symbols",
                "cast(size(lines) - size(array_distinct(lines)) AS bigint) AS n_dup_lines",
                """cast(size(array_distinct(flatten(transform(repeated, x -> array(x.i, x.i + 1, x.i + 2)))))
                   AS bigint) AS n_repeat_words"""))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's statistics from its group's fit."""
    centred = [F.col(name) - F.col(f"fit.centre_{name}") for name in _NAMES]
    whitened = [reduce(Column.__add__, [F.col(f"fit.w_{i}_{j}") * centred[j] for j in range(i + 1)])
                for i in range(len(_NAMES))]
    return reduce(Column.__add__, [y * y for y in whitened])


def _whiten(fits: DataFrame) -> DataFrame:
    """Turn each group's covariance c_i_j into w_i_j, the inverse of its Cholesky factor, and log_det."""
    size = range(len(_NAMES))
    for i in size:
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - reduce(
                Column.__add__, [F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)], F.lit(0.0))
            fits = fits.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    for i in size:
        for j in range(i, -1, -1):
            known = reduce(Column.__add__, [F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)], F.lit(0.0))
            fits = fits.withColumn(f"w_{i}_{j}", (F.lit(float(i == j)) - known) / F.col(f"l_{i}_{i}"))
    log_det = reduce(Column.__add__, [F.log(f"l_{i}_{i}") for i in size])
    return fits.select(*_GROUP, log_det.alias("log_det"), F.struct(
        "n", *[f"centre_{name}" for name in _NAMES],
        *[f"{x}_{i}_{j}" for x in "cw" for i in size for j in range(i + 1)]).alias("fit"))


def fit_groups(vectors: DataFrame, core: float = 0.75, steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant fit for each value of ``peers``: columns peers, fit.

    Starts from the documents nearest the medians, measured in two ways. Each step fits the
    nearest share ``core`` and measures all distances anew, which never raises the determinant.
    The start that ends with the smaller one is kept.
    """
    medians = vectors.groupBy("peers").agg(
        *[F.percentile_approx(name, 0.5, 10_000).alias(f"median_{name}") for name in _NAMES])
    off = [F.abs(F.col(name) - F.col(f"median_{name}")) / STATISTICS[name][1] for name in _NAMES]
    starts = F.explode(F.array(
        F.struct(F.lit(0).alias("start"), reduce(Column.__add__, [x * x for x in off]).alias("distance")),
        F.struct(F.lit(1).alias("start"), F.greatest(*off).alias("distance"))))
    rows = staged(vectors.join(medians, "peers").select("peers", *_NAMES, starts.alias("s")).select("peers", *_NAMES, "s.*"))
    measured, fits = rows, None
    for _ in range(steps):
        if fits is not None:
            measured = rows.drop("distance").join(fits.drop("log_det"), _GROUP).withColumn("distance", _distance())
        bound = measured.groupBy(*_GROUP).agg(F.percentile_approx("distance", core, 10_000).alias("bound"))
        nearest = measured.join(bound, _GROUP).where("distance <= bound")
        # The core's spread is that of a truncated normal; `widen` restores the whole one's.
        fits = staged(_whiten(nearest.groupBy(*_GROUP).agg(
            F.count("*").alias("n"), *[F.avg(name).alias(f"centre_{name}") for name in _NAMES],
            *[(F.covar_pop(_NAMES[i], _NAMES[j]) * _widen(core) + (STATISTICS[_NAMES[i]][1] ** 2 if i == j else 0.0))
              .alias(f"c_{i}_{j}") for i in range(len(_NAMES)) for j in range(i + 1)])))
    return fits.groupBy("peers").agg(F.min_by("fit", F.struct("log_det", "start")).alias("fit"))


def _mix_fits(fits: DataFrame, even_at: int) -> DataFrame:
    """Each source's fit mixed with its language's: columns origin, fit.

    fits: those of :func:`fit_groups` for peers of a lang and an origin, which is null for the whole
    language. Both count the same for a source whose fit rests on ``even_at`` documents. The mixture
    also spreads from one centre to the other, so a small source of another style isn't an outlier.
    """
    language = F.struct("peers.lang").alias("language")
    pairs = (fits.where("peers.origin IS NOT NULL").select(language, "peers.origin", F.col("fit").alias("own"))
             .join(fits.where("peers.origin IS NULL").select(language, F.col("fit").alias("whole")), "language"))
    share = F.col("own.n") / (F.col("own.n") + even_at)
    apart = [F.col(f"own.centre_{name}") - F.col(f"whole.centre_{name}") for name in _NAMES]

    def mixed(name: str) -> Column:
        return share * F.col(f"own.{name}") + (1 - share) * F.col(f"whole.{name}")

    return staged(_whiten(pairs.select(
        F.col("origin").alias("peers"), F.lit(0).alias("start"), F.col("own.n").alias("n"),
        *[mixed(f"centre_{name}").alias(f"centre_{name}") for name in _NAMES],
        *[(mixed(f"c_{i}_{j}") + share * (1 - share) * apart[i] * apart[j]).alias(f"c_{i}_{j}")
          for i in range(len(_NAMES)) for j in range(i + 1)]))).select(F.col("peers").alias("origin"), "fit")


def _widen(core: float) -> float:
    """core / P(chi-square with 6 degrees of freedom < the core's quantile with 4)."""
    low, high = 0.0, 100.0
    for _ in range(60):
        x = (low + high) / 2
        low, high = (x, high) if 1 - exp(-x / 2) * (1 + x / 2) < core else (low, x)
    return core / (1 - exp(-x / 2) * (1 + x / 2 + x * x / 8))


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, limit: float = 5.0,
                  core: float = 0.75, even_at: int = 100) -> DataFrame:
    """Judge every document: its text statistics, base_failed, distance and kept.

    docs: ``doc_id``, ``text``, ``lang``, ``source``; other columns are ignored. base_failed: below
    ``min_words`` words, or over ``max_repeated`` of them repeated. Only the others enter the fit
    and have a distance; they are kept up to ``limit``. Null and empty texts fail the base rules.
    A document's peers are those of its language and source, mixed with all of its language; both
    count the same where the source's fit rests on ``even_at`` documents. A null language or source
    counts as a value. Every row is judged by itself, also where doc_ids repeat.
    """
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    rows = staged(text_statistics(docs).withColumn("base_failed", failed))
    passed = rows.where("NOT base_failed").selectExpr(
        "*", "struct(lang, source) AS origin", *[f"{rule} AS {name}" for name, (rule, _) in STATISTICS.items()])
    whole = F.lit(None).cast(passed.schema["origin"].dataType)
    vectors = passed.select(*_NAMES, F.explode(F.array(
        *[F.struct("lang", origin.alias("origin")) for origin in (F.col("origin"), whole)])).alias("peers"))
    judged = (passed.join(_mix_fits(fit_groups(vectors, core), even_at), "origin")
              .withColumn("distance", F.sqrt(_distance())).select(*rows.columns, "distance"))
    return (judged.unionByName(rows.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit)))
