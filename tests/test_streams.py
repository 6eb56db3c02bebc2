"""Stateful streams: the final result equals the batch job however the input is split,
and a restart from the checkpoint neither repeats nor skips anything."""

from __future__ import annotations

import numpy as np
import pytest

from rivulet.plans import alerts, changelogs, streams
from rivulet.streaming.changelogs import STATE_STORE, revisions
from tests.frames import assert_same_rows
from tests.splits import split_table


@pytest.mark.parametrize("parts", [1, 4])
def test_running_sum_changelog_stream(spark, sf001, parts):
    split = split_table(sf001, "order_log", parts, order_by="ingest_ts")
    got = streams.stream_running_sum_changelog(spark, split, files_per_batch=1)
    assert_same_rows(got, changelogs.RUNNING_SUM_CHANGELOG_SQL, sf001)


def test_revisions_equal_applying_rows_one_by_one():
    rng = np.random.default_rng(2)
    for size in (1, 2, 40):
        known = rng.random(size) < 0.6
        values = np.where(known, rng.integers(-2, 3, size), 0)
        for rows, numbers, total in ((0, 0, 0), (3, 0, 0), (5, 2, 7)):
            want, now, seen = [], total if numbers else None, rows
            for value, valid in zip(values.tolist(), known):
                new = (now or 0) + value if valid else now
                if not seen:
                    want.append((new, "+I"))
                elif new != now:
                    want += [(now, "-U"), (new, "+U")]
                now, seen = new, seen + 1
            totals, null, kinds = revisions(values, known, rows, numbers, total)
            assert [(None if gone else t, k) for t, gone, k in zip(totals.tolist(), null, kinds)] == want


def test_running_sum_leaves_the_session_settings(spark, sf0001):
    streams.stream_running_sum_changelog(spark, sf0001)
    assert all(spark.conf.get(key, None) != value for key, value in STATE_STORE.items())


@pytest.mark.parametrize("parts", [1, 5])
def test_retract_sum_stream(spark, sf001, parts):
    split = split_table(sf001, "score_changes", parts, order_by="seq")
    got = streams.stream_retract_sum(spark, split, files_per_batch=1)
    assert_same_rows(got, changelogs.RETRACT_SUM_SQL, sf001)


@pytest.mark.parametrize("parts", [1, 5])
def test_upsert_sum_stream(spark, sf001, parts):
    split = split_table(sf001, "score_upserts", parts, order_by="seq")
    got = streams.stream_upsert_sum(spark, split, files_per_batch=1)
    assert_same_rows(got, changelogs.UPSERT_SUM_SQL, sf001)


@pytest.mark.parametrize("parts,order", [(1, None), (6, "ts"), (6, None)])
def test_small_then_large_stream(spark, sf001, parts, order):
    split = split_table(sf001, "account_txns", parts, order_by=order)
    got = streams.stream_small_then_large_alerts(spark, split, files_per_batch=1)
    assert_same_rows(got, alerts.SMALL_THEN_LARGE_SQL, sf001)


def test_restart_does_not_repeat_revisions(spark, sf001, scratch_dir):
    split = split_table(sf001, "order_log", 3, order_by="ingest_ts")
    first = streams.stream_running_sum_changelog(spark, split, scratch_dir, files_per_batch=1)
    n = first.count()
    again = streams.stream_running_sum_changelog(spark, split, scratch_dir, files_per_batch=1)
    assert again.count() == n


@pytest.mark.parametrize("job,sql", [(streams.stream_retract_sum, changelogs.RETRACT_SUM_SQL),
                                     (streams.stream_upsert_sum, changelogs.UPSERT_SUM_SQL)])
def test_changelog_streams_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), sql, odd)


def _resume(spark, job, sf_dir, table, order, scratch, **kwargs):
    """Run ``job`` over the first files, add the rest, run again from the same checkpoint."""
    import glob
    import os
    import shutil
    parts = split_table(sf_dir, table, 4, order_by=order)
    live = os.path.join(scratch, "input")
    os.makedirs(live)
    files = sorted(glob.glob(f"{parts}/{table}_*.parquet"))
    for path in files[:2]:
        shutil.copy2(path, live)
    job(spark, live, f"{scratch}/out", files_per_batch=1, **kwargs)
    for path in files[2:]:
        shutil.copy2(path, live)
    return job(spark, live, f"{scratch}/out", files_per_batch=1, **kwargs)


@pytest.mark.parametrize("job,table,order,sql,extra", [
    (streams.stream_retract_sum, "score_changes", "seq", changelogs.RETRACT_SUM_SQL, {}),
    (streams.stream_upsert_sum, "score_upserts", "seq", changelogs.UPSERT_SUM_SQL, {}),
    (streams.stream_running_sum_changelog, "order_log", "ingest_ts",
     changelogs.RUNNING_SUM_CHANGELOG_SQL, {}),
    (streams.stream_small_then_large_alerts, "account_txns", "ts", alerts.SMALL_THEN_LARGE_SQL, {}),
], ids=["retract_sum", "upsert_sum", "running_sum", "small_then_large"])
def test_resume_with_new_files(spark, sf001, scratch_dir, job, table, order, sql, extra):
    got = _resume(spark, job, sf001, table, order, scratch_dir, **extra)
    assert_same_rows(got, sql, sf001)
