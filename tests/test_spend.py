"""Spend reports, grouped sums, union and ingest against plain SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.operators import windows
from rivulet.operators.windows import (approx_window_distinct, arrival_watermark, is_late,
                                       merged_report, partial_report, tumbling_report)
from rivulet.plans import spend
from rivulet.sources.files import CSV_FORMAT, ORDER_CSV_SCHEMA, read_orders_csv
from rivulet.sources.tables import SCHEMAS
from rivulet.streaming.reports import partials_without
from tests.frames import assert_same_rows
from tests.splits import split_table

CASES = [
    (spend.order_window_report, spend.WINDOW_REPORT_5S_SQL),
    (spend.hourly_order_report, spend.WINDOW_REPORT_HOURLY_SQL),
    (spend.stream_order_window_report, spend.STREAM_WINDOW_REPORT_SQL),
    (spend.order_window_report_by_arrival, spend.STREAM_WINDOW_REPORT_SQL),
    (spend.late_order_rows, spend.LATE_ORDER_ROWS_SQL),
    (spend.product_amount_sum, spend.PRODUCT_AMOUNT_SUM_SQL),
    (spend.inline_values_sum, spend.INLINE_VALUES_SUM_SQL),
    (spend.union_all_feeds, spend.UNION_ALL_FEEDS_SQL),
    (spend.order_file_ingest, spend.ORDER_FILE_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    assert_same_rows(job(spark, f"{data_root}/odd"), sql, f"{data_root}/odd")


def _t(seconds: float) -> dt.datetime:
    return dt.datetime(2026, 3, 2) + dt.timedelta(seconds=seconds)


def test_window_report_edges(spark):
    rows = [("a", 10, _t(0)), ("a", 5, _t(1)), ("b", 7, _t(4.999)), ("b", 1, _t(5)),
            (None, None, _t(6)), ("c", 2, _t(15))]
    df = spark.createDataFrame(rows, "product string, amount int, ts timestamp_ntz")
    got = sorted(tuple(r) for r in tumbling_report(df, "ts", "5 seconds").collect())
    assert got == [(_t(0), 2, 22, 3), (_t(5), 1, 1, 2), (_t(15), 1, 2, 1)]


def test_window_report_all_null_amounts(spark):
    df = spark.createDataFrame([("a", None, _t(0)), (None, None, _t(1))],
                               "product string, amount int, ts timestamp_ntz")
    assert [tuple(r) for r in tumbling_report(df, "ts", "5 seconds").collect()] == [(_t(0), 1, None, 2)]


def test_arrival_watermark_and_lateness(spark):
    # Arrival groups at 1..4 s carrying event times; zero delay, 5 s windows.
    rows = [(1, _t(101), _t(1)), (2, _t(112), _t(1)), (3, _t(102), _t(2)),
            (4, _t(103), _t(3)), (5, _t(111), _t(3)), (6, _t(200), _t(4))]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz, arrived timestamp_ntz")
    marked = arrival_watermark(df, "ts", "arrived", "0 seconds", bucket="1 millisecond")
    got = {r.id: (r.watermark, r.late) for r in
           marked.withColumn("late", is_late("ts", "5 seconds")).collect()}
    assert got[1] == (None, False) and got[2] == (None, False)
    assert got[3] == (_t(112), True)      # window [100, 105) closed once 112 was seen
    assert got[5] == (_t(112), False)     # window [110, 115) still open
    assert got[6] == (_t(112), False)


def test_approx_distinct_exact_when_small(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/order_log.parquet")
    approx = approx_window_distinct(orders, "ts", "1 hour", "product")
    exact = tumbling_report(orders, "ts", "1 hour")
    joined = approx.join(exact, "window_start").collect()
    assert joined and all(r.distinct_count == r.product_count for r in joined)


def test_approx_distinct_within_bound_when_large(spark):
    df = spark.range(0, 200_000).select(
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("v"),
        F.lit(_t(0)).cast("timestamp_ntz").alias("ts"))
    (row,) = approx_window_distinct(df, "ts", "1 hour", "v").collect()
    assert abs(row.distinct_count - 200_000) / 200_000 < 0.05


def test_approx_report_matches_exact_counts(spark, sf001):
    got = spend.approx_hourly_order_report(spark, sf001)
    assert_same_rows(got, spend.WINDOW_REPORT_HOURLY_SQL, sf001)


def test_order_file_ingest_writes_idempotently(spark, sf0001, scratch_dir):
    first = spend.order_file_ingest(spark, sf0001, f"{scratch_dir}/orders")
    n = first.count()
    second = spend.order_file_ingest(spark, sf0001, f"{scratch_dir}/orders")
    assert second.count() == n
    assert second.groupBy("order_id").count().where("count > 1").count() == 0


def test_order_file_ingest_sets_every_invalid_row_aside(spark, scratch_dir):
    good, bad = (1, 7, "a", 2, _t(0), _t(1)), (None, 7, "a", 2, _t(0), _t(1))
    rows = [good, good, (2, 7, None, None, _t(0), _t(1)), bad, bad, (3, None, "b", 1, _t(0), _t(1)), (1, 7, "a", 2, None, _t(1))]
    spark.createDataFrame(rows, SCHEMAS["order_log"]).write.parquet(f"{scratch_dir}/in/order_log.parquet")
    landed = spend.order_file_ingest(spark, f"{scratch_dir}/in", f"{scratch_dir}/orders")
    assert sorted(r.order_id for r in landed.collect()) == [1, 2]
    assert spark.read.parquet(f"{scratch_dir}/orders/valid=false").count() == 4


@pytest.mark.parametrize("parts", [1, 5])
def test_hourly_report_from_stored_sketches(spark, sf001, parts):
    got = spend.stream_approx_hourly_order_report(spark, split_table(sf001, "order_log", parts), files_per_batch=1)
    assert_same_rows(got, spend.WINDOW_REPORT_HOURLY_SQL, sf001)


def test_merged_sketches_estimate_large_counts(spark):
    def part(low: int, high: int):
        rows = spark.range(low, high).select(F.lit(_t(0)).cast("timestamp_ntz").alias("ts"), F.col("id").cast("string").alias("product"), F.lit(1).alias("amount"))
        return partial_report(rows, "ts", "1 hour")

    parts = part(0, 300_000).union(part(200_000, 500_000)).union(part(100_000, 400_000))
    row = merged_report(parts).first()
    assert abs(row.product_count - 500_000) < 25_000 and row.total_amount == row.order_nums == 900_000


def test_proctime_projection_stream(spark, sf0001):
    got = spend.proctime_projection(spark, sf0001)
    total = spark.read.parquet(f"{sf0001}/order_log.parquet").count()
    assert got.count() == total
    assert got.where("user_action_time IS NULL OR NOT _add").count() == 0
    assert got.columns == ["product", "amount", "user_action_time", "_add"]


@pytest.mark.parametrize("parts", [1, 5])
def test_stream_report_exact_over_batches(spark, sf001, scratch_dir, parts):
    folder = split_table(sf001, "order_log", parts, order_by="ingest_ts")
    got = spend.stream_order_window_report(spark, folder, f"{scratch_dir}/run", files_per_batch=1)
    assert_same_rows(got, spend.STREAM_WINDOW_REPORT_SQL, sf001)
    late = spark.read.parquet(f"{scratch_dir}/run/late").drop("batch_id")
    assert_same_rows(late.select("order_id", "user_id", "product", "amount", "ts", "ingest_ts",
                                 "watermark"), spend.LATE_ORDER_ROWS_SQL, sf001)
    n = got.count()
    again = spend.stream_order_window_report(spark, folder, f"{scratch_dir}/run",
                                             files_per_batch=1)
    assert again.count() == n


@pytest.mark.parametrize("job,sql", [(spend.stream_order_window_report, spend.STREAM_WINDOW_REPORT_SQL),
                                     (spend.stream_order_window_report_batches, spend.WINDOW_REPORT_BY_MINUTE_SQL)])
def test_batches_may_split_an_arrival(spark, job, sql):
    arrivals = [0, 1, 60, 60, 60, 61, 61, 130, 130, 200, 200, 260, 330]
    times = [0, 9, 60, 2, 58, 55, 61, 130, 59, 125, 62, 131, 200]
    folder = tempfile.mkdtemp(prefix="rivulet-orders-")
    pq.write_table(pa.table({
        "order_id": range(13), "user_id": pa.array([1] * 13, pa.int32()), "product": list("aabbcaabbccab"),
        "amount": pa.array([1] * 13, pa.int32()), "ts": [_t(s) for s in times], "ingest_ts": [_t(s) for s in arrivals]}),
        f"{folder}/order_log.parquet")
    for parts in (1, 4, 13):
        got = job(spark, split_table(folder, "order_log", parts), files_per_batch=1)
        assert_same_rows(got, sql, folder)


@pytest.mark.parametrize("job,first", [(spend.stream_order_window_report, (2, 6, 2)), (spend.stream_order_window_report_batches, (2, 13, 3))])
def test_stream_reports_with_missing_values_and_copies(spark, scratch_dir, job, first):
    orders = [(0, 1, "a", 5), (0, 11, "e", None), (10, 100, "b", None), (70, 2, "a", 7),  # the last is late only order by order
              (130, 3, "a", None), (130, 3, "a", None), (130, 12, "e", 9), (130, 4, "d", 1),  # late
              (130, 101, None, None), (None, 4, "c", 1), (200, None, "a", 1)]
    rows = [(i, 1, product, amount, None if at is None else _t(at), None if arrived is None else _t(arrived))
            for i, (arrived, at, product, amount) in enumerate(orders)]
    spark.createDataFrame(rows, SCHEMAS["order_log"]).write.parquet(f"{scratch_dir}/in/order_log.parquet")
    got = sorted(tuple(r) for r in job(spark, f"{scratch_dir}/in").collect())
    assert got == [(_t(0), *first), (_t(10), 1, None, 1), (_t(100), 1, None, 2)]


def test_partials_leave_out_late_orders(spark):
    def orders(*rows):
        return spark.createDataFrame(rows, "product string, amount int, ts timestamp_ntz")

    late = [("a", 7, _t(1)), ("a", None, _t(1)), ("b", 3, _t(2)), ("c", 4, _t(3)), (None, 1, _t(6)), ("d", -2, None)]
    on_time = [("a", 7, _t(1)), ("a", 5, _t(4)), ("b", None, _t(2)), (None, None, _t(6)), (None, 2, _t(7)), ("d", 1, None)]
    got = {tuple(r) for r in partials_without(orders(*late, *on_time), orders(*late), "5 seconds").collect()}
    assert got == {(_t(0), "a", 12, 2), (_t(0), "b", None, 1), (_t(5), None, 2, 2)}


def test_stream_report_groups_arrivals_once(spark, sf0001, monkeypatch):
    stored, marks_by_arrival = [], windows.marks_by_arrival

    def spy(arrivals, *args):
        stored.append(arrivals.storageLevel.useDisk)
        return marks_by_arrival(arrivals, *args)

    monkeypatch.setattr(windows, "marks_by_arrival", spy)
    spend.stream_order_window_report(spark, sf0001)
    assert stored == [True]


@pytest.mark.parametrize("job,sql", [(spend.stream_order_window_report_batches, spend.WINDOW_REPORT_BY_MINUTE_SQL),
                                     (spend.spend_report_corrections, spend.SPEND_REPORT_CORRECTIONS_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_order_reports(spark, data_root, folder, job, sql):
    assert_same_rows(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_orders_come_through_csv_unchanged(spark, scratch_dir):
    products = [None, "", " a ", 'say "x"', "a,b", "back\\slash\\", "two\nlines", "two\r\nlines", "é", '"', "\\\""]
    rows = [(i, p, None if i == 3 else i, _t(i)) for i, p in enumerate(products)]
    orders = spark.createDataFrame(rows, ORDER_CSV_SCHEMA)
    orders.write.options(**CSV_FORMAT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{scratch_dir}/csv")
    assert sorted(tuple(r) for r in read_orders_csv(spark, f"{scratch_dir}/csv").collect()) == rows
    table = f"report_{os.path.basename(scratch_dir).replace('-', '_')}"
    got = spend.order_csv_report(spark, f"{scratch_dir}/csv", table, f"{scratch_dir}/report")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, tumbling_report(orders, "ts", "5 seconds").collect()))
