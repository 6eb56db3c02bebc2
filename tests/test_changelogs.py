"""Changelog operators against plain SQL, a row-by-row simulation, and the small worked cases."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from rivulet.operators import changelog as cl
from rivulet.plans import changelogs as jobs
from tests.frames import assert_same_rows, normalize

CASES = [
    (jobs.retract_changelog_table, jobs.RETRACT_TABLE_SQL),
    (jobs.retract_sum, jobs.RETRACT_SUM_SQL),
    (jobs.upsert_changelog_table, jobs.UPSERT_TABLE_SQL),
    (jobs.upsert_sum, jobs.UPSERT_SUM_SQL),
    (jobs.upsert_to_retract_changelog, jobs.UPSERT_TO_RETRACT_SQL),
    (jobs.retract_flag_stream, jobs.RETRACT_FLAGS_SQL),
    (jobs.retract_changelog_validate, jobs.RETRACT_VALIDATE_SQL),
    (jobs.running_sum_changelog, jobs.RUNNING_SUM_CHANGELOG_SQL),
    (jobs.retract_sum_changelog, jobs.RETRACT_SUM_CHANGELOG_SQL),
    (jobs.upsert_sum_changelog, jobs.UPSERT_SUM_CHANGELOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    assert_same_rows(job(spark, f"{data_root}/odd"), sql, f"{data_root}/odd")


def _simulate(changes):
    """Row-by-row replay of a retract changelog: final multiset and per-change problems."""
    present = collections.Counter()
    problems = []
    ordered = sorted(changes, key=lambda r: r[0])
    for i, (seq, name, score, kind) in enumerate(ordered):
        if kind not in ("+I", "-U", "+U", "-D"):
            problems.append((seq, name, kind, "unknown_kind"))
        elif kind in ("+I", "+U"):
            present[(name, score)] += 1
        elif present[(name, score)] > 0:
            present[(name, score)] -= 1
        else:
            problems.append((seq, name, kind, "no_match"))
        nxt = ordered[i + 1] if i + 1 < len(ordered) else None
        prv = ordered[i - 1] if i > 0 else None
        if kind == "-U" and not (nxt and nxt[3] == "+U" and nxt[1] == name):
            problems.append((seq, name, kind, "unpaired_update"))
        if kind == "+U" and not (prv and prv[3] == "-U" and prv[1] == name):
            problems.append((seq, name, kind, "unpaired_update"))
    return present, problems


@pytest.mark.parametrize("width", [3, 64, 1 << 16])
def test_retract_walk_matches_simulation(spark, sf001, width):
    changes = jobs.score_changes(spark, sf001)
    rows = [(r.seq, r.name, r.score, r.kind) for r in changes.collect()]
    present, problems = _simulate(rows)
    counts = cl.retract_row_counts(changes, ["name", "score"], bucket_width=width)
    got = {(r.name, r.score): r["count"] for r in counts.collect()}
    assert got == {k: v for k, v in present.items() if v > 0}
    found = cl.validate_retract(changes, ["name", "score"], "name", bucket_width=width)
    assert normalize(found.collect()) == normalize(problems)


@pytest.mark.parametrize("width", [2, 5])
def test_upsert_to_retract_small_buckets(spark, sf001, width):
    changes = jobs.score_upserts(spark, sf001)
    got = cl.upsert_to_retract(changes, "name", "score", bucket_width=width)
    assert_same_rows(got, jobs.UPSERT_TO_RETRACT_SQL, sf001)


def test_running_sum_small_buckets(spark, sf001):
    # Buckets must follow the scan order; 20 ms slices of arrival time split every user.
    orders = spark.read.parquet(f"{sf001}/order_log.parquet")
    bucket = F.floor(F.unix_micros(F.col("ingest_ts").cast("timestamp")) / 20_000)
    got = cl.running_sum_changelog(orders, "user_id", "amount", ["ingest_ts", "order_id"], bucket)
    assert_same_rows(got, jobs.RUNNING_SUM_CHANGELOG_SQL, sf001)


def _changes(spark, rows, value_type="int"):
    return spark.createDataFrame(rows, f"name string, score {value_type}, kind string, seq bigint")


def test_running_sum_worked_case(spark):
    rows = spark.createDataFrame([("Alice", 12, 1), ("Bob", 10, 2), ("Alice", 100, 3)],
                                 "name string, score int, seq bigint")
    got = cl.running_sum_changelog(rows, "name", "score", ["seq"], F.lit(0))
    assert sorted(map(tuple, got.collect())) == [
        ("Alice", 12, "+I", 1), ("Alice", 12, "-U", 2), ("Alice", 112, "+U", 3),
        ("Bob", 10, "+I", 1)]


def test_running_sum_null_then_zero(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", None, 2), ("a", 0, 3), ("a", 0, 4)],
                                 "name string, score int, seq bigint")
    got = cl.running_sum_changelog(rows, "name", "score", ["seq"], F.col("seq"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[3]) == [
        ("a", None, "+I", 1), ("a", None, "-U", 2), ("a", 0, "+U", 3)]


def test_retract_sum_worked_case(spark):
    df = _changes(spark, [("Alice", 12, "+I", 1), ("Bob", 5, "+I", 2), ("Alice", 12, "-U", 3),
                          ("Alice", 100, "+U", 4)])
    assert sorted(map(tuple, cl.retract_sum(df, "name", "score").collect())) == [
        ("Alice", 100), ("Bob", 5)]


def test_retract_edges(spark):
    df = _changes(spark, [("a", None, "+I", 1), ("b", 3, "+I", 2), ("b", -3, "+I", 3),
                          ("c", 1, "+I", 4), ("c", 1, "+I", 5), ("c", 1, "-D", 6),
                          ("d", 7, "-D", 7), ("d", 7, "+I", 8), ("e", 2, "+I", 9),
                          ("e", 2, "-D", 10)])
    sums = dict(map(tuple, cl.retract_sum(df, "name", "score").collect()))
    assert sums == {"a": None, "b": 0, "c": 1, "d": 7}
    table = sorted(map(tuple, cl.retract_table(df, ["name", "score"]).collect()),
                   key=lambda r: (r[0], r[1] or 0))
    assert table == [("a", None), ("b", -3), ("b", 3), ("c", 1), ("d", 7)]


def test_upsert_worked_case(spark):
    df = _changes(spark, [("Alice", 12, "+I", 1), ("Bob", 5, "+I", 2), ("Alice", 100, "+U", 3)])
    assert sorted(map(tuple, cl.upsert_table(df, ["name"], ["score"]).collect())) == [
        ("Alice", 100), ("Bob", 5)]
    restored = sorted(map(tuple, cl.upsert_to_retract(df, "name", "score").collect()))
    assert restored == [("Alice", 12, "+I", 1), ("Alice", 12, "-U", 2),
                        ("Alice", 100, "+U", 3), ("Bob", 5, "+I", 1)]


def test_upsert_dirty_kinds(spark):
    df = _changes(spark, [("x", 1, "-D", 1), ("x", 2, "+U", 2), ("x", 2, "+I", 3),
                          ("x", None, "+U", 4), ("x", None, "-D", 5), ("x", None, "-D", 6)])
    restored = sorted(map(tuple, cl.upsert_to_retract(df, "name", "score").collect()),
                      key=lambda r: r[3])
    assert restored == [("x", 2, "+I", 1), ("x", 2, "-U", 2), ("x", None, "+U", 3),
                        ("x", None, "-D", 4)]
    assert cl.upsert_table(df, ["name"], ["score"]).count() == 0


def _apply(changelog_rows):
    """Replay a changelog per key: the last +I/+U total, or nothing after a -D."""
    final = {}
    for key, total, op, seq in sorted(changelog_rows, key=lambda r: (r[0], r[3])):
        if op in ("+I", "+U"):
            final[key] = total
        elif op == "-D":
            final.pop(key, None)
    return final


@pytest.mark.parametrize("changelog,table", [
    (jobs.retract_sum_changelog, jobs.retract_sum),
    (jobs.upsert_sum_changelog, jobs.upsert_sum),
])
def test_sum_changelog_law(spark, sf001, changelog, table):
    replayed = _apply(map(tuple, changelog(spark, sf001).collect()))
    assert replayed == dict(map(tuple, table(spark, sf001).collect()))


def test_retract_sum_changelog_worked_case(spark):
    df = _changes(spark, [("Alice", 12, "+I", 1), ("Bob", 5, "+I", 2), ("Alice", 12, "-U", 3),
                          ("Alice", 100, "+U", 4), ("Bob", 0, "+I", 5), ("Bob", 9, "-D", 6)])
    got = sorted(map(tuple, cl.retract_sum_changelog(df, "name", "score", bucket_width=2)
                     .collect()), key=lambda r: (r[0], r[3]))
    assert got == [("Alice", 12, "+I", 1), ("Alice", 12, "-D", 2), ("Alice", 100, "+I", 3),
                   ("Bob", 5, "+I", 1)]


def test_upsert_sum_changelog_replaces(spark):
    df = _changes(spark, [("Alice", 12, "+I", 1), ("Bob", 5, "+I", 2), ("Alice", 100, "+U", 3)])
    got = sorted(map(tuple, cl.upsert_sum_changelog(df, "name", "score").collect()),
                 key=lambda r: (r[0], r[3]))
    assert got == [("Alice", 12, "+I", 1), ("Alice", 12, "-D", 2), ("Alice", 100, "+I", 3),
                   ("Bob", 5, "+I", 1)]


def test_repeat_rows_in_chunks(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 3)], "k string, count bigint")
    got = collections.Counter(r.k for r in cl.repeat_rows(df, chunk=3).collect())
    assert got == {"a": 7, "b": 1, "c": 3}
