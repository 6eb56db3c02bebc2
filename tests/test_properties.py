"""Property tests: operators against brute-force replays on random small inputs.

Bucket widths are drawn too, so the carries between buckets are exercised.
"""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators import changelog as cl
from rivulet.operators.joins import interval_join
from rivulet.operators.windows import arrival_watermark

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

names = st.sampled_from(["a", "b", "C"])
scores = st.one_of(st.none(), st.integers(-2, 3))
kinds = st.sampled_from(["+I", "+I", "+U", "-U", "-D", "?"])


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def _replay_retract(changes):
    present = collections.Counter()
    for _, name, score, kind in sorted(changes):
        if kind in ("+I", "+U"):
            present[(name, score)] += 1
        elif kind in ("-U", "-D") and present[(name, score)] > 0:
            present[(name, score)] -= 1
    return {k: v for k, v in present.items() if v}


@SETTINGS
@given(st.lists(st.tuples(names, scores, kinds), max_size=25), st.integers(1, 6))
def test_retract_counts_and_sum(spark, body, width):
    changes = [(i + 1, n, s, k) for i, (n, s, k) in enumerate(body)]
    df = _frame(spark, changes, "seq bigint, name string, score int, kind string")
    want = _replay_retract(changes)
    got = {(r.name, r.score): r["count"] for r in
           cl.retract_row_counts(df, ["name", "score"], bucket_width=width).collect()}
    assert got == want
    sums = dict(map(tuple, cl.retract_sum(df, "name", "score").collect()))
    expected = {}
    for (name, score), count in want.items():
        expected.setdefault(name, None)
        if score is not None:
            expected[name] = (expected[name] or 0) + score * count
    assert sums == expected


def _replay_upserts(changes):
    state, out = {}, []
    counters = collections.Counter()
    for _, name, score, kind in sorted(changes):
        present = name in state
        emit = []
        if kind in ("+I", "+U"):
            if not present:
                emit = [(score, "+I")]
            elif state[name] != score:
                emit = [(state[name], "-U"), (score, "+U")]
            state[name] = score
        elif kind == "-D" and present:
            emit = [(state.pop(name), "-D")]
        for value, op in emit:
            counters[name] += 1
            out.append((name, value, op, counters[name]))
    return sorted(out, key=repr), state


@SETTINGS
@given(st.lists(st.tuples(names, scores, st.sampled_from(["+I", "+U", "-D"])), max_size=25),
       st.integers(1, 5))
def test_upsert_to_retract(spark, body, width):
    changes = [(i + 1, n, s, k) for i, (n, s, k) in enumerate(body)]
    df = _frame(spark, changes, "seq bigint, name string, score int, kind string")
    want, final = _replay_upserts(changes)
    got = cl.upsert_to_retract(df, "name", "score", bucket_width=width).collect()
    assert sorted(map(tuple, got), key=repr) == want
    table = dict(map(tuple, cl.upsert_table(df, ["name"], ["score"]).collect()))
    assert table == final


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2]), st.one_of(st.none(), st.integers(-3, 3))),
                max_size=25), st.integers(1, 4))
def test_running_sum_changelog(spark, body, width):
    rows = [(i + 1, u, a) for i, (u, a) in enumerate(body)]
    df = _frame(spark, rows, "pos bigint, user_id int, amount int")
    got = cl.running_sum_changelog(df, "user_id", "amount", ["pos"],
                                   F.floor(F.col("pos") / width))
    totals, counters, want = {}, collections.Counter(), []
    for _, user, amount in rows:
        seen = user in totals
        old = totals.get(user)
        new = old if amount is None else (old or 0) + amount
        totals[user] = new
        emit = [(new, "+I")] if not seen else ([(old, "-U"), (new, "+U")] if old != new else [])
        for value, op in emit:
            counters[user] += 1
            want.append((user, value, op, counters[user]))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def _t(ms: int) -> dt.datetime:
    return dt.datetime(2026, 3, 2) + dt.timedelta(milliseconds=ms)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 20_000), st.integers(0, 20)), min_size=1, max_size=30))
def test_arrival_watermark(spark, body):
    rows = [(i, _t(ev), _t(arr * 700)) for i, (ev, arr) in enumerate(body)]
    df = _frame(spark, rows, "id int, ts timestamp_ntz, arrived timestamp_ntz")
    got = {r.id: r.watermark for r in
           arrival_watermark(df, "ts", "arrived", "1 second", bucket="2 seconds").collect()}
    for i, ts, arrived in rows:
        earlier = [t for _, t, a in rows if a < arrived]
        want = max(earlier) - dt.timedelta(seconds=1) if earlier else None
        assert got[i] == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 900)), max_size=12),
       st.lists(st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 1200)), max_size=12))
def test_interval_join(spark, left, right):
    u = _frame(spark, [(i, k, _t(s * 1000)) for i, (k, s) in enumerate(left)],
               "vid int, uid int, ts timestamp_ntz")
    o = _frame(spark, [(i, k, _t(s * 1000)) for i, (k, s) in enumerate(right)],
               "oid int, uid int, ts timestamp_ntz")
    got = sorted(tuple(r) for r in interval_join(u, o, "uid", "uid", "ts", "ts", "5 minutes")
                 .select("u.vid", "o.oid").collect())
    want = sorted((i, j) for i, (ku, su) in enumerate(left) for j, (ko, so) in enumerate(right)
                  if ku is not None and ku == ko and su <= so <= su + 300)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30_000), st.integers(0, 20)), min_size=1, max_size=30),
       st.sampled_from([0, 1, 3]))
def test_late_by_arrival(spark, body, delay):
    from rivulet.operators.windows import late_by_arrival
    rows = [(i, _t(ev), _t(arr * 700)) for i, (ev, arr) in enumerate(body)]
    df = _frame(spark, rows, "id int, ts timestamp_ntz, arrived timestamp_ntz")
    got = {r.id: r.late for r in
           late_by_arrival(df, "ts", "arrived", f"{delay} seconds", "5 seconds").collect()}
    for i, ts, arrived in rows:
        earlier = [t for _, t, a in rows if a < arrived]
        mark = max(earlier) - dt.timedelta(seconds=delay) if earlier else None
        start = dt.datetime(2026, 3, 2) + dt.timedelta(
            seconds=((ts - dt.datetime(2026, 3, 2)).total_seconds() // 5) * 5)
        assert got[i] == (mark is not None and start + dt.timedelta(seconds=5) <= mark)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from([1, -1, 0])), max_size=30),
       st.integers(0, 3), st.integers(1, 5))
def test_walk_totals_from_a_start_count(spark, body, start, width):
    from rivulet.operators.scan import seq_bucket, walk_totals
    rows = [(i + 1, k, d) for i, (k, d) in enumerate(body)]
    df = _frame(spark, rows, "seq bigint, k string, d int")
    got = {r.k: start + r.walk_sum - min(0, start + r.walk_low) for r in
           walk_totals(df, ["k"], seq_bucket("seq", width), ["seq"], F.col("d")).collect()}
    want = {}
    for _, k, d in rows:
        want[k] = max(0, want.get(k, start) + d)
    assert got == want
