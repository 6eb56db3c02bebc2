"""Changelog operators: turn change rows into tables, sums and other changelogs.

A changelog row carries a change kind: ``+I`` insert, ``-U`` retraction of an update's
old row, ``+U`` the update's new row, ``-D`` delete. Rows carry a position (``seq``)
that orders a key's changes; rows sharing a position are redelivered copies.

Retract changelogs describe a multiset of whole rows: ``+I``/``+U`` add a row and
``-U``/``-D`` remove one equal row (null-safe); a removal that finds no equal row does
nothing. Upsert changelogs are keyed: the last change per key decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import clamped_counts, neighbour, prefix_sums, seq_bucket
from rivulet.session import stage

ADDS = ("+I", "+U")
REMOVES = ("-U", "-D")
KINDS = ADDS + REMOVES


def _emit(value: Column, op: str, position: Column, keep: Column) -> Column:
    """One candidate output change; ``keep`` says whether it is emitted."""
    return F.struct(value.alias("v"), F.lit(op).alias("op"), position.alias("s"),
                    keep.alias("keep"))


def change_delta(kind: str = "kind") -> Column:
    """+1 for an added row, -1 for a removed row, 0 for anything else."""
    k = F.col(kind)
    return F.when(k.isin(*ADDS), 1).when(k.isin(*REMOVES), -1).otherwise(0)


def retract_row_counts(changes: DataFrame, row_cols: list[str], seq: str = "seq",
                       kind: str = "kind", bucket_width: int = 1 << 16) -> DataFrame:
    """Copies of each distinct row present after the whole retract changelog.

    One row per distinct ``row_cols`` value that is still present, with ``count``.
    ``changes`` must hold one row per change (repeated deliveries removed).
    """
    counts = clamped_counts(changes, row_cols, seq_bucket(seq, bucket_width), [seq],
                            change_delta(kind), per_row=False)
    return counts.where(F.col("count") > 0)


def repeat_rows(counted: DataFrame, count_col: str = "count", chunk: int = 4096) -> DataFrame:
    """One output row per copy: each row is repeated ``count_col`` times.

    Copies are generated in chunks of at most ``chunk`` so a row with a huge count
    never materialises one huge array.
    """
    n = F.col(count_col)
    return (counted
            .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                       F.floor((n - 1) / chunk).cast("bigint"))))
            .withColumn("_n", F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))))
            .drop("_chunk", "_n", "_copy", count_col))


def retract_table(changes: DataFrame, row_cols: list[str], seq: str = "seq",
                  kind: str = "kind") -> DataFrame:
    """The multiset a retract changelog describes: one output row per remaining copy."""
    return repeat_rows(retract_row_counts(changes, row_cols, seq, kind)).select(*row_cols)


def retract_sum(changes: DataFrame, key: str, value: str, seq: str = "seq",
                kind: str = "kind", total: str = "total") -> DataFrame:
    """Sum of ``value`` per ``key`` over the rows a retract changelog leaves present.

    A key holding no row disappears; a key whose rows are all null has a null total; a
    key whose values cancel keeps total 0.
    """
    return sum_copies(retract_row_counts(changes, [key, value], seq, kind), key, value, total)


def sum_copies(counts: DataFrame, key: str, value: str, total: str = "total") -> DataFrame:
    """Sum of ``value`` per ``key`` over rows that are present ``count`` times; null if all are null."""
    return (counts.groupBy(key)
            .agg(F.sum(F.when(F.col(value).isNotNull(), F.col("count"))).alias("_nn"),
                 F.sum(F.col("count") * F.col(value)).alias("_sum"))
            .select(key, F.when(F.col("_nn") > 0, F.col("_sum")).cast("bigint").alias(total)))


def upsert_table(changes: DataFrame, keys: list[str], value_cols: list[str], seq: str = "seq",
                 kind: str = "kind") -> DataFrame:
    """The table an upsert changelog describes: per key the change with the highest position
    decides, present with its values for ``+I``/``+U``, absent for ``-D``."""
    latest = F.max_by(F.struct(F.col(kind).alias("_kind"), *[F.col(c) for c in value_cols]),
                      F.col(seq))
    return (changes.groupBy(*keys).agg(latest.alias("_last"))
            .where(F.col("_last._kind").isin(*ADDS))
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in value_cols]))


def upsert_to_retract(changes: DataFrame, key: str, value: str, seq: str = "seq",
                      kind: str = "kind", bucket_width: int = 1 << 16) -> DataFrame:
    """Restore before-images: turn a keyed upsert changelog into a full retract changelog.

    Per key in position order: an insert or update of an absent key emits ``+I``; of a
    present key with a changed value (null-safe) ``-U`` old, ``+U`` new, and nothing if
    the value is unchanged; a delete of a present key emits ``-D`` old; a delete of an
    absent key nothing. ``_seq`` numbers a key's emitted rows 1, 2, 3, ...
    Columns: ``key, value, _op, _seq``.
    """
    bucket = seq_bucket(seq, bucket_width)
    with_prev = neighbour(changes, [key], bucket, [seq], [kind, value])
    prev_present = F.coalesce(F.col(f"_prev.{kind}").isin(*ADDS), F.lit(False))
    prev_value = F.col(f"_prev.{value}")
    adds = F.col(kind).isin(*ADDS)
    emitted = (F.when(adds & ~prev_present, 1)
               .when(adds & prev_present & ~F.col(value).eqNullSafe(prev_value), 2)
               .when((F.col(kind) == "-D") & prev_present, 1)
               .otherwise(0))
    staged = stage(with_prev.withColumn("_e", emitted).withColumn("_old", prev_value)
                   .drop("_prev"), "upsert_before_images")
    staged = prefix_sums(staged, [key], bucket, [seq], {"_e": F.col("_e")})
    first = F.col("_e_before") + 1
    rows = F.array(
        _emit(F.col(value), "+I", first, adds & (F.col("_e") == 1)),
        _emit(F.col("_old"), "-D", first, (F.col(kind) == "-D") & (F.col("_e") == 1)),
        _emit(F.col("_old"), "-U", first, F.col("_e") == 2),
        _emit(F.col(value), "+U", first + 1, F.col("_e") == 2))
    out = staged.where(F.col("_e") > 0).select(
        key, F.inline(F.filter(rows, lambda r: r["keep"])))
    return out.select(key, F.col("v").alias(value), F.col("op").alias("_op"),
                      F.col("s").cast("bigint").alias("_seq"))


def sum_changelog(rows: DataFrame, key: str, order: list[str], bucket: Column,
                  d_rows: Column, d_nn: Column, d_sum: Column,
                  total: str = "total", offsets: dict[str, Column] | None = None) -> DataFrame:
    """Changelog of a grouped sum, given each row's effect on its group.

    Each input row changes its key's group by ``d_rows`` rows, ``d_nn`` non-null values
    and ``d_sum``; rows are applied per key in ``order``. The total is the sum of the
    non-null values, null while there are none. Emission per row:

    - the group had no rows and now has some: ``+I`` new total;
    - the group had rows and now has none: ``-D`` old total;
    - the group keeps rows and its total changed (null-safe): ``-U`` old, ``+U`` new;
    - otherwise nothing.

    ``_seq`` numbers a key's emitted rows 1, 2, 3, ...  ``bucket`` slices each key's
    order so that a hot key is scanned in many tasks.

    ``offsets`` (``rows``, ``nn``, ``sum``, ``emitted``: per-row columns, constant per
    key) start each key from an earlier state, as a stream does for each micro-batch.
    Columns: ``key, total, _op, _seq``.
    """
    offsets = offsets or {}
    start = rows.withColumn("_dr", d_rows).withColumn("_dn", d_nn).withColumn(
        "_ds", d_sum.cast("bigint"))
    for name, col in (("_or", "rows"), ("_on", "nn"), ("_os", "sum"), ("_oe", "emitted")):
        start = start.withColumn(name, F.coalesce(offsets.get(col, F.lit(0)).cast("bigint"),
                                                  F.lit(0).cast("bigint")))
    staged = prefix_sums(start, [key], bucket, order,
                         {"_r": F.col("_dr"), "_n": F.col("_dn"), "_s": F.col("_ds")})
    rows_b = F.col("_r_before") + F.col("_or")
    rows_a = rows_b + F.col("_dr")
    nn_b = F.col("_n_before") + F.col("_on")
    nn_a = nn_b + F.col("_dn")
    sum_b = F.col("_s_before") + F.col("_os")
    before = F.when(nn_b > 0, sum_b)
    after = F.when(nn_a > 0, sum_b + F.col("_ds"))
    kind = (F.when((rows_b == 0) & (rows_a > 0), F.lit("I"))
            .when((rows_b > 0) & (rows_a == 0), F.lit("D"))
            .when((rows_b > 0) & (rows_a > 0) & ~before.eqNullSafe(after), F.lit("U")))
    emitted = F.when(kind == "U", 2).when(kind.isNotNull(), 1).otherwise(0)
    staged = stage(staged.withColumn("_kind", kind).withColumn("_e", emitted)
                   .withColumn("_tb", before).withColumn("_ta", after)
                   .withColumn("_earlier", F.col("_r_before"))
                   .select(key, *order, "_earlier", "_kind", "_e", "_tb", "_ta", "_oe"), "sum_changes")
    # Copies of a row tie in ``order``; the rows before them tell which total came first.
    staged = prefix_sums(staged, [key], bucket, [*order, "_earlier"], {"_e": F.col("_e")})
    first = F.col("_e_before") + F.col("_oe") + 1
    changes = F.array(
        _emit(F.col("_ta"), "+I", first, F.col("_kind") == "I"),
        _emit(F.col("_tb"), "-D", first, F.col("_kind") == "D"),
        _emit(F.col("_tb"), "-U", first, F.col("_kind") == "U"),
        _emit(F.col("_ta"), "+U", first + 1, F.col("_kind") == "U"))
    out = staged.where(F.col("_e") > 0).select(key, F.inline(F.filter(changes, lambda r: r["keep"])))
    return out.select(key, F.col("v").cast("bigint").alias(total), F.col("op").alias("_op"),
                      F.col("s").cast("bigint").alias("_seq"))


def running_sum_changelog(rows: DataFrame, key: str, value: str, order: list[str],
                          bucket: Column, total: str = "total") -> DataFrame:
    """Changelog of a running grouped sum over insert-only rows.

    Per key in ``order``: the total is the sum of non-null values so far (null while none
    has been seen). The key's first row emits ``+I`` total; a later row that changes the
    total (null-safe) emits ``-U`` old and ``+U`` new; otherwise nothing. ``_seq``
    numbers a key's emitted rows 1, 2, 3, ...  ``bucket`` slices each key's order
    (for example seconds of the order time) so a hot key is scanned in many tasks.
    Columns: ``key, total, _op, _seq``.
    """
    v = F.col(value)
    return sum_changelog(rows, key, order, bucket, F.lit(1),
                         F.when(v.isNotNull(), 1).otherwise(0),
                         F.coalesce(v.cast("bigint"), F.lit(0)), total)


def retract_sum_changelog(changes: DataFrame, key: str, value: str, seq: str = "seq",
                          kind: str = "kind", bucket_width: int = 1 << 16,
                          total: str = "total") -> DataFrame:
    """Changelog of the per-key sum over a retract changelog.

    Adds count in; a removal counts only if it finds an equal row present (a removal
    that matches nothing changes nothing), so the final totals equal :func:`retract_sum`.
    Columns: ``key, total, _op, _seq``.
    """
    bucket = seq_bucket(seq, bucket_width)
    counted = stage(clamped_counts(changes.select(key, value, seq, kind), [key, value], bucket,
                                   [seq], change_delta(kind)), "retract_matches")
    effect = (F.when(F.col(kind).isin(*ADDS), 1)
              .when(F.col(kind).isin(*REMOVES) & (F.col("count_before") > 0), -1)
              .otherwise(0))
    v = F.col(value)
    return sum_changelog(counted, key, [seq], bucket, effect,
                         effect * F.when(v.isNotNull(), 1).otherwise(0),
                         effect * F.coalesce(v.cast("bigint"), F.lit(0)), total)


def upsert_sum_changelog(changes: DataFrame, key: str, value: str, seq: str = "seq",
                         kind: str = "kind", bucket_width: int = 1 << 16,
                         total: str = "total") -> DataFrame:
    """Changelog of the per-key sum over an upsert changelog keyed by ``key``.

    Before-images are restored first (:func:`upsert_to_retract`), so a new value
    replaces the old one instead of adding to it. Columns: ``key, total, _op, _seq``.
    """
    restored = stage(upsert_to_retract(changes, key, value, seq, kind, bucket_width),
                     "restored_changelog")
    return retract_sum_changelog(restored, key, value, "_seq", "_op", bucket_width, total)


def retract_flags(changes: DataFrame, kind: str = "kind") -> DataFrame:
    """Boolean retract stream: ``_add`` true for ``+I``/``+U``, false for ``-U``/``-D``."""
    return changes.withColumn("_add", F.col(kind).isin(*ADDS))


def validate_retract(changes: DataFrame, row_cols: list[str], name_col: str, seq: str = "seq",
                     kind: str = "kind", bucket_width: int = 1 << 16) -> DataFrame:
    """Every change that breaks a well-formed retract changelog, one row per problem.

    ``unknown_kind``: kind is none of ``+I -U +U -D``. ``no_match``: a ``-U``/``-D`` finds
    no equal row present. ``unpaired_update``: a ``-U`` not directly followed (next
    change in position order) by a ``+U`` of the same ``name_col``, or a ``+U`` not
    directly preceded by such a ``-U``. Columns: ``seq, name, kind, problem``.
    """
    bucket = seq_bucket(seq, bucket_width)
    counted = stage(clamped_counts(changes, row_cols, bucket, [seq], change_delta(kind)),
                    "retract_matches")
    prev = stage(neighbour(counted, [], bucket, [seq], [kind, name_col], "previous", "_p"),
                 "previous_changes")
    both = neighbour(prev, [], bucket, [seq], [kind, name_col], "next", "_n")
    k = F.col(kind)
    name = F.col(name_col)
    next_pairs = (F.coalesce(F.col(f"_n.{kind}") == "+U", F.lit(False))
                  & name.eqNullSafe(F.col(f"_n.{name_col}")))
    prev_pairs = (F.coalesce(F.col(f"_p.{kind}") == "-U", F.lit(False))
                  & name.eqNullSafe(F.col(f"_p.{name_col}")))
    problems = F.array(
        F.when(~k.isin(*KINDS), F.lit("unknown_kind")),
        F.when(k.isin(*REMOVES) & (F.col("count_before") == 0), F.lit("no_match")),
        F.when(((k == "-U") & ~next_pairs) | ((k == "+U") & ~prev_pairs),
               F.lit("unpaired_update")))
    return (both.select(seq, name_col, kind,
                        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")))
