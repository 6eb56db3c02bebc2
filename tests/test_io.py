"""Sources and sinks: the streaming report, CSV and text-file inputs, JDBC sinks on an
embedded Derby database (inside the test's own JVM, no server)."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from rivulet.plans import spend
from rivulet.plans.text import count_words
from rivulet.sinks.jdbc import jdbc_append_writer, jdbc_upsert_writer
from rivulet.sources.files import read_orders_csv, stream_orders_csv, stream_text_lines
from rivulet.sources.tables import SCHEMAS
from rivulet.streaming.reports import run_window_report_stream, window_report_stream
from rivulet.streaming.runner import run_stream
from tests.frames import assert_same_rows

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _t(seconds: float) -> dt.datetime:
    return dt.datetime(2026, 3, 2) + dt.timedelta(seconds=seconds)


def _single_file(spark, rows, schema, path):
    tmp = tempfile.mkdtemp(prefix="rivulet-rows-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(tmp + "/x")
    shutil.copy(glob.glob(f"{tmp}/x/part-*.parquet")[0], path)


def test_stream_report_late_rows_and_flush(spark):
    folder = tempfile.mkdtemp(prefix="rivulet-orders-")
    os.makedirs(f"{folder}/in")
    batches = [[101, 112], [102], [103, 111], [200]]
    for i, secs in enumerate(batches):
        rows = [(i * 10 + j, 1, "p", 1, _t(s), _t(i)) for j, s in enumerate(secs)]
        _single_file(spark, rows, SCHEMAS["order_log"], f"{folder}/in/order_log_{i:03d}.parquet")
    stream = (spark.readStream.schema(SCHEMAS["order_log"]).option("maxFilesPerTrigger", 1)
              .parquet(f"{folder}/in"))
    got = run_window_report_stream(spark, stream, f"{folder}/run", f"{folder}/marker",
                                   delay="0 seconds")
    # Spark counts a row one micro-batch behind the watermark (102) and drops one two
    # batches behind (103); the end marker flushes window 200.
    assert sorted(map(tuple, got.collect())) == [(_t(100), 1, 2, 2), (_t(110), 1, 2, 2),
                                                 (_t(200), 1, 1, 1)]


def test_spend_report_stream_single_batch_equals_batch_report(spark, sf0001):
    assert_same_rows(spend.spend_report_stream(spark, sf0001), spend.WINDOW_REPORT_5S_SQL, sf0001)


def test_orders_csv_batch_and_stream(spark, scratch_dir):
    csv = f"{scratch_dir}/csv"
    os.makedirs(csv)
    with open(f"{csv}/orders.csv", "w") as fh:
        fh.write("1,apple,10,2026-03-02 00:00:00.000\n2,apple,5,2026-03-02 00:00:01.000\n"
                 "3,pear,7,2026-03-02 00:00:04.999\n4,,,2026-03-02 00:00:06.000\n")
    batch = read_orders_csv(spark, csv)
    assert batch.count() == 4 and batch.schema["ts"].dataType.simpleString() == "timestamp_ntz"
    stream = window_report_stream(stream_orders_csv(spark, csv), delay="0 seconds")
    run_stream(stream, f"{scratch_dir}/ck", f"{scratch_dir}/out")
    # The watermark (6 s) closes [0, 5); [5, 10) stays open without later input.
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").collect()] == [
        (_t(0), 2, 22, 3)]


def test_text_lines_stream(spark, scratch_dir):
    src = f"{scratch_dir}/lines"
    os.makedirs(src)
    with open(f"{src}/a.txt", "w") as fh:
        fh.write("Hello Spark\nhello\n")
    counts = count_words(stream_text_lines(spark, src))
    run_stream(counts, f"{scratch_dir}/ck", output_mode="complete",
               foreach_batch=lambda df, _id: df.write.mode("overwrite").parquet(f"{scratch_dir}/o"))
    got = {r.word: r["count"] for r in spark.read.parquet(f"{scratch_dir}/o").collect()}
    assert got == {"hello": 2, "spark": 1}


def test_jdbc_append_and_upsert(spark, scratch_dir):
    url = f"jdbc:derby:{scratch_dir}/db;create=true"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    jdbc_append_writer(url, "appended", DERBY)(rows, 0)
    assert spark.read.jdbc(url, "appended", properties=DERBY).count() == 2


def test_jdbc_upsert_keeps_the_newest_change(spark, scratch_dir):
    url = f"jdbc:derby:{scratch_dir}/db;create=true"
    schema = "id int, name string, present boolean, pos bigint"
    spark.createDataFrame([], schema).write.jdbc(url, "mirror", properties=DERBY)
    upsert = jdbc_upsert_writer(url, "mirror", ["id"], "pos", ["name"], properties=DERBY)
    batches = [[(1, "one", True, 1), (2, "two", True, 2), (3, "three", True, 3), (2, "TWO", True, 4)],
               [(3, None, False, 5), (1, "old", True, 0)],  # an older change of row 1 comes late
               [(3, "three", True, 3), (4, None, False, 7)],  # row 3 is delivered again after its deletion
               [(4, "four", True, 6), (5, "five", True, 8), (3, "back", True, 9)]]
    for i in (0, 1, 1, 2, 3, 0):  # some batches are written again
        upsert(spark.createDataFrame(batches[i], schema), i)
    got = spark.read.jdbc(url, "mirror", properties=DERBY).where("present").select("id", "name").collect()
    assert sorted(map(tuple, got)) == [(1, "one"), (2, "TWO"), (3, "back"), (5, "five")]


def test_jdbc_snapshot_then_changes(spark, scratch_dir):
    from rivulet.operators.changelog import upsert_table
    from rivulet.sources.files import jdbc_snapshot_changelog
    url = f"jdbc:derby:{scratch_dir}/src;create=true"
    spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "id int, name string") \
        .write.jdbc(url, "source_rows", properties=DERBY)
    snapshot = jdbc_snapshot_changelog(spark, url, "source_rows", ["id", "name"], "id", 1, 4, 2,
                                       DERBY)
    assert snapshot.rdd.getNumPartitions() == 2
    changes = spark.createDataFrame([(2, "TWO", "+U", 10), (3, None, "-D", 11)],
                                    "id int, name string, _op string, _seq bigint")
    table = upsert_table(snapshot.unionByName(changes), ["id"], ["name"], "_seq", "_op")
    assert sorted(map(tuple, table.collect())) == [(1, "one"), (2, "TWO")]


def test_catalog_table_sinks(spark, sf0001, scratch_dir):
    from rivulet.sinks.tables import append_to_catalog_table, stream_to_catalog_table
    from rivulet.sources.tables import stream_table
    name = f"alerts_{os.path.basename(scratch_dir).replace('-', '_')}"
    rows = spark.createDataFrame([(1,), (2,)], "id bigint")
    append_to_catalog_table(rows, name)
    append_to_catalog_table(rows, name)
    assert spark.table(name).count() == 4
    alerts = stream_table(spark, sf0001, "account_txns").select(F.col("account_id").alias("id"))
    stream_to_catalog_table(alerts, name + "_stream", f"{scratch_dir}/ck")
    stream_to_catalog_table(alerts, name + "_stream", f"{scratch_dir}/ck")
    n = spark.read.parquet(f"{sf0001}/account_txns.parquet").count()
    assert spark.table(name + "_stream").count() == n


def test_first_seen_on_a_stream(spark, sf001, scratch_dir):
    from rivulet.plans.joins import first_seen, visit_orders
    from rivulet.sources.tables import read_table, stream_table
    visits = stream_table(spark, sf001, "user_visits")
    orders = read_table(spark, sf001, "order_log")
    names = first_seen(visit_orders(visits, orders))
    run_stream(names, f"{scratch_dir}/ck", f"{scratch_dir}/out")
    from rivulet.plans.joins import FIRST_SEEN_NAMES_SQL
    assert_same_rows(spark.read.parquet(f"{scratch_dir}/out"), FIRST_SEEN_NAMES_SQL, sf001)
