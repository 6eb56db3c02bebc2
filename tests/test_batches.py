"""Streams give the same result whatever the batches, and decoders follow their value rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.functions.cdc import image_struct
from rivulet.functions.text import space_tokens
from rivulet.functions.time import epoch_micros, epoch_millis
from rivulet.operators.changelog import running_sum_changelog
from rivulet.plans import cdc, text


def test_late_lines_are_counted(spark):
    folder, noon = tempfile.mkdtemp(prefix="rivulet-lines-"), dt.datetime(2026, 3, 2, 12)
    for i, hours in enumerate((0, 2, -2)):
        pq.write_table(pa.table({"line_id": [i], "line": ["a b"], "ingest_ts": [noon + dt.timedelta(hours=hours)]}),
                       f"{folder}/text_lines_{i}.parquet")
    got = text.windowed_word_count(spark, folder, files_per_batch=1).collect()
    assert sorted({r.window_start.hour for r in got}) == [10, 12, 14] and len(got) == 6


def test_feed_without_the_table_gives_an_empty_mirror(spark):
    folder = tempfile.mkdtemp(prefix="rivulet-feed-")
    feed = pa.table({"pos": [1], "topic": ["s.ops.audit_trail"], "op": ["c"], "ts_ms": [0], "before": pa.array([None], pa.string()),
                     "after": ['{"id": 1}']})
    pq.write_table(feed, f"{folder}/binlog_changes.parquet")
    assert cdc.cdc_mirror(spark, folder).collect() == []
    assert cdc.cdc_mirror_name_counts(spark, folder).collect() == []


def test_value_rules(spark):
    row = spark.createDataFrame([("a \r", '{"id": 8.0, "name": "x"}')], "line string, image string").select(
        space_tokens("line").alias("tokens"), image_struct("image", "id int, name string").alias("image")).first()
    assert row.tokens == ["a", "\r"]
    assert tuple(row.image) == (8, "x")


def test_running_sum_keeps_copies_in_order(spark):
    orders = spark.range(3000).selectExpr("1 AS user", "id DIV 3 AS at", "1 AS amount").union(
        spark.range(500).selectExpr("2", "0", "1")).repartition(7)
    got = running_sum_changelog(orders, "user", "amount", ["at"], F.floor(F.col("at") / 100)).collect()
    for user, last in ((1, 3000), (2, 500)):
        totals = [r.total for r in sorted((r for r in got if r.user == user), key=lambda r: r._seq)]
        assert totals == [1, *(x for i in range(1, last) for x in (i, i + 1))]


def test_epoch_times_do_not_depend_on_the_zone(spark):
    times = [dt.datetime(2026, 3, 8, 2, 30, 0, 1), dt.datetime(2026, 7, 1), dt.datetime(1969, 12, 31, 23, 59, 59, 999_000)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(epoch_micros("t"), epoch_millis("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    micros = [(t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for t in times]
    assert [tuple(r) for r in got] == [(m, m // 1000) for m in micros]


def test_dropped_files_count_once_at_their_own_time(spark, scratch_dir):
    folder = tempfile.mkdtemp(prefix="rivulet-drop-")

    def drop(name, body, at):
        with open(f"{folder}/{name}", "w", newline="") as f:
            f.write(body)
        os.utime(f"{folder}/{name}", (at, at))

    def counts():
        rows = text.text_drop_word_count(spark, folder, scratch_dir, files_per_batch=1).collect()
        return {(r.window_start, r.word): r["count"] for r in rows}

    noon = dt.datetime(2026, 3, 2, 12)
    at = int(noon.replace(tzinfo=dt.timezone.utc).timestamp())
    drop("a.txt", "x y\r\nx  \n\n   \n", at)
    drop("b.txt", "x\ty\n", at + 59)
    first = {(noon, "x"): 2, (noon, "y"): 1, (noon, ""): 1, (noon, "x\ty"): 1}
    assert counts() == first
    assert counts() == first
    drop("older.txt", "x\n", at - 30 * 86_400)
    assert counts() == first | {(noon - dt.timedelta(days=30), "x"): 1}
