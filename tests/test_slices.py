"""Streams that compute touched slices again: any order, repeated files and resumed runs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from rivulet.plans import alerts, changelogs, joins, streams
from rivulet.streaming.slices import rows_around
from tests.frames import assert_same_rows
from tests.splits import split_table

NOON = dt.datetime(2026, 3, 2, 12)


def _write(folder: str, table: str, number: int, **columns) -> None:
    path = f"{folder}/{table}_{number}.parquet"
    pq.write_table(pa.table(columns), path)
    os.utime(path, (1_700_000_000 + number,) * 2)


def _payments(folder: str, number: int, *rows: tuple[int, float, float]) -> None:
    """Payments of one account: id, amount, seconds after noon."""
    _write(folder, "account_txns", number, txn_id=[r[0] for r in rows], account_id=[1] * len(rows),
           amount=[r[1] for r in rows], ts=[NOON + dt.timedelta(seconds=r[2]) for r in rows])


def _alerted(spark, folder: str, output: str) -> list[tuple[int, int]]:
    got = streams.stream_small_then_large_alerts(spark, folder, output, files_per_batch=1)
    return sorted((r.small_txn_id, r.large_txn_id) for r in got.collect())


def test_small_payment_after_the_large_one_across_an_hour(spark, scratch_dir):
    folder, output = f"{scratch_dir}/in", f"{scratch_dir}/out"
    os.makedirs(folder)
    _payments(folder, 0, (2, 600.0, 10), (9, 1.0, 90_000))
    _payments(folder, 1, (1, 0.5, -20))
    assert _alerted(spark, folder, output) == [(1, 2)]
    _payments(folder, 2, (3, 50.0, 0))  # comes between the two: the alert no longer holds
    assert _alerted(spark, folder, output) == []


def test_later_position_first(spark, scratch_dir):
    for number, seq in enumerate((9, 2, 9)):
        _write(scratch_dir, "score_changes", number, seq=[seq], name=["a"], score=pa.array([5], pa.int32()), kind=["+I"],
               event_time=[NOON])
    got = streams.stream_retract_sum(spark, scratch_dir, files_per_batch=1)
    assert [tuple(r) for r in got.collect()] == [("a", 10)]


@pytest.mark.parametrize("width", [1 << 22, 97])
def test_retract_sum_with_files_in_reverse_and_one_twice(spark, sf0001, width):
    split = split_table(sf0001, "score_changes", 4, order_by="seq")
    for i in range(4):
        os.utime(f"{split}/score_changes_{i:03d}.parquet", (1_700_000_000 - i,) * 2)
    shutil.copy(f"{split}/score_changes_001.parquet", f"{split}/score_changes_again.parquet")
    got = streams.stream_retract_sum(spark, split, files_per_batch=1, slice_width=width)
    assert_same_rows(got, changelogs.RETRACT_SUM_SQL, sf0001)


def test_alerts_with_shuffled_payments(spark, sf0001):
    split = split_table(sf0001, "account_txns", 4, order_by="amount")
    got = streams.stream_small_then_large_alerts(spark, split, files_per_batch=1)
    assert_same_rows(got, alerts.SMALL_THEN_LARGE_SQL, sf0001)


def test_new_order_meets_an_old_visit(spark, scratch_dir):
    folder, output = f"{scratch_dir}/in", f"{scratch_dir}/out"
    os.makedirs(folder)

    def order(number: int, user: int) -> None:
        _write(folder, "order_log", number, order_id=[number], user_id=pa.array([user], pa.int32()), product=["x"],
               amount=pa.array([1], pa.int32()), ts=[NOON + dt.timedelta(minutes=2)], ingest_ts=[NOON])

    _write(folder, "user_visits", 0, visit_id=[1, 2, 3], uid=pa.array([1, 2, 1], pa.int32()), name=["Ann", "Bob", None],
           ts=[NOON - dt.timedelta(minutes=1)] * 3)
    order(1, 1)
    assert [r.name for r in joins.first_seen_names(spark, folder, output, files_per_batch=1).collect()] == ["Ann"]
    order(2, 2)
    order(3, 1)
    got = joins.first_seen_names(spark, folder, output, files_per_batch=1)
    assert sorted(r.name for r in got.collect()) == ["Ann", "Bob"]


def test_a_late_batch_opens_no_files_of_untouched_slices(spark, scratch_dir):
    rows = "id int, hour bigint"
    for batch_id, hours in enumerate(([1, 2, 3, 9], [9], [2])):
        batch = spark.createDataFrame([(batch_id, h) for h in hours], rows)
        near, computed = rows_around(batch, batch_id, scratch_dir, F.col("hour"), before=1)
        opened = {path.split("slice=")[1].split("/")[0] for path in near.inputFiles()}
        assert (computed, opened) == (hours, {str(h) for h in (1, 2, 3, 8, 9) if h in hours or h + 1 in hours} - {"8"})
    assert sorted(map(tuple, near.select("id", "slice").collect())) == [(0, 1), (0, 2), (2, 2)]
