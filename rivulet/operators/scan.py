"""Ordered per-key scans that do not send a whole key to one task.

Changelog semantics are sequential per key: a running total, the previous row, the
number of copies of a row present before a removal. A plain window partitioned by key
sorts every row of a key in one task, so one hot key would hold a large share of the
data in a single task. These helpers split each key's sequence into *buckets* (a seq
range or a time slice given by the caller, rising with the order), scan inside each
``(key, bucket)`` with a window, summarise every bucket in one row, scan those
summaries per key (one row per bucket, bounded by the key's range, not by its row
count), and join the carry back.

Plan shape: the bucket summaries are aggregated from the windowed rows themselves, so
the rows are shuffled once per helper (the summary branch reuses that shuffle), and the
carry is joined back on the same columns the rows are already partitioned by, so only
the small summary side moves. Keys get non-null surrogate columns (value or a default,
plus an is-null flag), which keeps null keys as keys of their own without a null-safe
join condition that would force a re-shuffle.

All helpers are exact. Rows tied in the order are taken in an arbitrary fixed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNBOUNDED = Window.unboundedPreceding


def seq_bucket(col: str, width: int = 1 << 16) -> Column:
    """Bucket of a dense position column: at most ``width`` rows per key and bucket."""
    return F.floor(F.col(col) / F.lit(width)).cast("bigint")


def _default(dtype: T.DataType) -> Column | None:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01").cast(dtype)
    return None


def _with_surrogates(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Add non-null ``_kc<i>``/``_kn<i>`` columns standing for each key, nulls included."""
    cols: list[str] = []
    for i, key in enumerate(keys):
        default = _default(df.schema[key].dataType)
        value = F.col(key) if default is not None else F.col(key).cast("string")
        df = (df.withColumn(f"_kc{i}", F.coalesce(value, default if default is not None
                                                   else F.lit("")))
              .withColumn(f"_kn{i}", F.col(key).isNull()))
        cols += [f"_kc{i}", f"_kn{i}"]
    return df, cols


def prefix_sums(df: DataFrame, keys: list[str], bucket: Column, order: list[str],
                values: dict[str, Column], suffix: str = "_before") -> DataFrame:
    """Add, per key in ``order``, the sum of each value over all earlier rows (0 for the first).

    ``values`` maps an output name to a numeric column; the output column is
    ``name + suffix``.
    """
    names = list(values)
    staged, kcols = _with_surrogates(df.withColumn("_bucket", bucket), keys)
    part = kcols + ["_bucket"]
    for name, expr in values.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    ordered = Window.partitionBy(*part).orderBy(*order)
    before = ordered.rowsBetween(_UNBOUNDED, -1)
    staged = staged.withColumn("_rn", F.row_number().over(ordered))
    for name in names:
        staged = staged.withColumn(f"_l_{name}",
                                   F.coalesce(F.sum(f"_v_{name}").over(before), F.lit(0)))
    totals = staged.groupBy(*part).agg(
        *[F.max_by(F.col(f"_l_{n}") + F.col(f"_v_{n}"), F.col("_rn")).alias(f"_t_{n}")
          for n in names])
    earlier = Window.partitionBy(*kcols).orderBy("_bucket").rowsBetween(_UNBOUNDED, -1)
    carry = totals.select(*part, *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0))
                                   .alias(f"_c_{n}") for n in names])
    joined = staged.join(carry, part, "left")
    for name in names:
        joined = joined.withColumn(f"{name}{suffix}",
                                   F.col(f"_l_{name}") + F.coalesce(F.col(f"_c_{name}"), F.lit(0)))
    return joined.drop(*part, "_rn", *[f"_{p}_{n}" for p in "vlc" for n in names])


def neighbour(df: DataFrame, keys: list[str], bucket: Column, order: list[str],
              cols: list[str], direction: str = "previous", alias: str = "_prev") -> DataFrame:
    """Add struct column ``alias`` holding ``cols`` of the previous (or next) row per key.

    Null for the first (or last) row of a key. Inside a bucket this is ``lag`` over the
    order (reversed for ``next``); across buckets the edge row of the nearest earlier
    (later) non-empty bucket is carried from a one-row-per-bucket summary.
    """
    forward = direction == "previous"
    staged, kcols = _with_surrogates(df.withColumn("_bucket", bucket), keys)
    part = kcols + ["_bucket"]
    row = F.struct(*[F.col(c) for c in cols])
    ordering = [F.col(c).asc() if forward else F.col(c).desc() for c in order]
    inside = Window.partitionBy(*part).orderBy(*ordering)
    staged = (staged.withColumn("_rn", F.row_number().over(inside))
              .withColumn("_in", F.lag(row).over(inside)))
    edge = staged.groupBy(*part).agg(F.max_by(row, F.col("_rn")).alias("_edge"))
    across = Window.partitionBy(*kcols).orderBy(F.col("_bucket").asc() if forward
                                                else F.col("_bucket").desc())
    carry = edge.select(*part, F.lag("_edge").over(across).alias("_carry"))
    joined = staged.join(carry, part, "left")
    return (joined.withColumn(alias, F.when(F.col("_rn") == 1, F.col("_carry"))
                              .otherwise(F.col("_in")))
            .drop(*part, "_rn", "_in", "_carry"))


def clamped_counts(df: DataFrame, keys: list[str], bucket: Column, order: list[str],
                   delta: Column, per_row: bool = True) -> DataFrame:
    """Multiset counts under adds (+1) and removes (-1) that never go below zero.

    A remove when the count is zero removes nothing. The count after the k-th change is
    ``S_k - min(0, S_1, ..., S_k)`` with ``S`` the plain running sum, so only sums and
    minima of prefixes are needed, and both compose bucket by bucket.

    With ``per_row`` the rows get ``count_before`` (the count each change meets);
    otherwise the result is one row per key with its final ``count``.
    """
    staged, kcols = _with_surrogates(df.withColumn("_bucket", bucket), keys)
    part = kcols + ["_bucket"]
    staged = staged.withColumn("_d", delta.cast("bigint"))
    ordered = Window.partitionBy(*part).orderBy(*order)
    staged = (staged.withColumn("_rn", F.row_number().over(ordered))
              .withColumn("_s", F.sum("_d").over(ordered.rowsBetween(_UNBOUNDED, 0))))
    if per_row:
        staged = staged.withColumn(
            "_ml", F.least(F.coalesce(F.min("_s").over(ordered.rowsBetween(_UNBOUNDED, -1)),
                                      F.lit(0)), F.lit(0)))
    summary = staged.groupBy(*part).agg(
        F.max_by("_s", F.col("_rn")).alias("_t"), F.least(F.min("_s"), F.lit(0)).alias("_m"),
        *[F.first(k).alias(k) for k in keys])
    earlier = Window.partitionBy(*kcols).orderBy("_bucket").rowsBetween(_UNBOUNDED, -1)
    summary = summary.withColumn("_tb", F.coalesce(F.sum("_t").over(earlier), F.lit(0)))
    summary = summary.withColumn("_lowest", F.col("_tb") + F.col("_m"))
    if not per_row:
        return (summary.groupBy(*kcols)
                .agg(*[F.first(k).alias(k) for k in keys],
                     (F.sum("_t") - F.least(F.min("_lowest"), F.lit(0))).alias("count"))
                .drop(*kcols))
    summary = summary.select(*part, "_tb",
                             F.least(F.coalesce(F.min("_lowest").over(earlier), F.lit(0)),
                                     F.lit(0)).alias("_mb"))
    joined = staged.join(summary, part, "left")
    s_before = F.col("_tb") + F.col("_s") - F.col("_d")
    min_before = F.least(F.col("_mb"), F.col("_tb") + F.col("_ml"))
    return (joined.withColumn("count_before", s_before - min_before)
            .drop(*part, "_rn", "_d", "_s", "_tb", "_mb", "_ml"))


def walk_totals(df: DataFrame, keys: list[str], bucket: Column, order: list[str],
                delta: Column) -> DataFrame:
    """Per key, the plain sum of ``delta`` (``walk_sum``) and the lowest running sum
    (``walk_low``, at most 0, the empty prefix included), both in ``order``.

    A count that starts at ``c`` and never drops below zero ends at
    ``c + walk_sum - min(0, c + walk_low)``.
    """
    staged, kcols = _with_surrogates(df.withColumn("_bucket", bucket), keys)
    part = kcols + ["_bucket"]
    ordered = Window.partitionBy(*part).orderBy(*order)
    staged = (staged.withColumn("_d", delta.cast("bigint"))
              .withColumn("_rn", F.row_number().over(ordered))
              .withColumn("_s", F.sum("_d").over(ordered.rowsBetween(_UNBOUNDED, 0))))
    summary = staged.groupBy(*part).agg(
        F.max_by("_s", F.col("_rn")).alias("_t"), F.least(F.min("_s"), F.lit(0)).alias("_m"),
        *[F.first(k).alias(k) for k in keys])
    earlier = Window.partitionBy(*kcols).orderBy("_bucket").rowsBetween(_UNBOUNDED, -1)
    summary = (summary.withColumn("_tb", F.coalesce(F.sum("_t").over(earlier), F.lit(0)))
               .withColumn("_lowest", F.col("_tb") + F.col("_m")))
    return (summary.groupBy(*kcols)
            .agg(*[F.first(k).alias(k) for k in keys], F.sum("_t").alias("walk_sum"),
                 F.least(F.min("_lowest"), F.lit(0)).alias("walk_low"))
            .drop(*kcols))
