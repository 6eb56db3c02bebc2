"""Spend-report jobs over the order feed (``order_log``) and card payments (``account_txns``).

Each job is a function ``(spark, data_dir, output=None) -> DataFrame``. With ``output``
the result is also written there as a Parquet table (overwritten on rerun) and the
returned frame reads it back. The ``*_SQL`` constants state the same results in plain
SQL over the raw tables; the test suite runs them on DuckDB as an independent check.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import tumble_start
from rivulet.operators.windows import (PARTIAL_REPORT_SCHEMA, approx_tumbling_report, arrival_marks, late_by_arrival,
                                       merged_report, partial_report, tumbling_report, with_watermark_column)
from rivulet.session import work_path
from rivulet.sinks.tables import append_to_catalog_table, batch_log_writer, read_batch_log, write_table
from rivulet.sources.files import read_orders_csv
from rivulet.sources.tables import SCHEMAS, read_table, stream_table
from rivulet.streaming.reports import run_arrival_report, run_window_report_stream
from rivulet.streaming.runner import run_stream

ORDER_COLUMNS = ["order_id", "user_id", "product", "amount", "ts", "ingest_ts"]


def _deliver(df: DataFrame, output: str | None) -> DataFrame:
    return write_table(df, output) if output else df


def order_window_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Spend report per 5-second event-time window over all orders, every window emitted.

    Per window: distinct non-null products (exact strings), total of non-null amounts,
    number of rows. Repeated deliveries count again, as every received row is an order.
    The report is written to the table ``output``, or to a fresh work folder.
    """
    orders = read_table(spark, data_dir, "order_log")
    return write_table(tumbling_report(orders, "ts", "5 seconds"), output or work_path(spark, "order_window_report"))


def order_csv_report(spark: SparkSession, csv_dir: str, table: str, location: str | None = None) -> DataFrame:
    """The 5-second spend report over order CSV files, inserted into the catalog table ``table``.

    The table is created on first use, at ``location`` or in the warehouse.
    """
    report = tumbling_report(read_orders_csv(spark, csv_dir), "ts", "5 seconds")
    append_to_catalog_table(report, table, location)
    return spark.table(table)


def hourly_order_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The spend report over 1-hour event-time windows, exact."""
    orders = read_table(spark, data_dir, "order_log")
    return _deliver(tumbling_report(orders, "ts", "1 hour"), output)


def approx_hourly_order_report(spark: SparkSession, data_dir: str,
                               output: str | None = None) -> DataFrame:
    """Hourly spend report with a sketched distinct-product count for very large windows.

    The count is exact up to thousands of products and within about 1% above; totals stay exact.
    """
    orders = read_table(spark, data_dir, "order_log")
    return _deliver(approx_tumbling_report(orders, "ts", "1 hour"), output)


def stream_approx_hourly_order_report(spark: SparkSession, data_dir: str, output: str | None = None,
                                      files_per_batch: int | None = None) -> DataFrame:
    """The hourly report with a sketched product count, kept over the order stream.

    Each micro-batch stores one sketch and two totals for every hour it touches, and reading merges
    them. So late orders count, no product is kept, and a batch that runs again replaces its own rows.
    """
    base = output or work_path(spark, "stream_approx_hourly_order_report")
    write = batch_log_writer(f"{base}/hours")
    run_stream(stream_table(spark, data_dir, "order_log", files_per_batch).select("ts", "product", "amount"), f"{base}/_checkpoint",
               foreach_batch=lambda batch, batch_id: write(partial_report(batch, "ts", "1 hour"), batch_id))
    return merged_report(read_batch_log(spark, f"{base}/hours", f"{PARTIAL_REPORT_SCHEMA}, batch_id bigint"))


def _orders_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "order_log")
    return late_by_arrival(orders, "ts", "ingest_ts", "3 seconds", "5 seconds")


def stream_order_window_report(spark: SparkSession, data_dir: str, output: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """The streaming spend report: 5 s event-time windows, 3 s watermark, late rows dropped.

    Orders are read as a stream in arrival order. A row's watermark is the largest event
    time among rows that arrived before it, minus 3 s, kept exactly across and inside
    micro-batches (:func:`rivulet.streaming.reports.run_arrival_report`); a row whose
    window ended at or before it is dropped to the ``late`` table. Each window is
    appended once when the watermark passes its end, and the windows still open at the
    end of input are flushed. Rerunning with the same ``output`` resumes from the
    checkpoint; replayed batches rewrite their own files.
    """
    base = output or work_path(spark, "stream_order_window_report")
    orders = stream_table(spark, data_dir, "order_log", files_per_batch)
    return run_arrival_report(orders, base)


def stream_order_window_report_batches(spark: SparkSession, data_dir: str, output: str | None = None,
                                       files_per_batch: int | None = None) -> DataFrame:
    """The streaming spend report when orders are taken in minute by minute.

    The watermark moves only between minutes that brought orders, and holds from the minute after the
    next one on, as in an engine that moves it at the end of each micro-batch and applies it one batch
    later. So an order one minute behind still counts. Each window is written once.
    """
    base = output or work_path(spark, "stream_order_window_report_batches")
    orders = stream_table(spark, data_dir, "order_log", files_per_batch)
    return run_arrival_report(orders, base, together="1 minute", behind=2)


def spend_report_corrections(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Changes that bring the published streaming report up to date with late orders.

    For each window with late orders: its published row as ``-U`` and the full one as ``+U``, or only
    the full one as ``+I`` if nothing was published.
    """
    on_time = ~F.col("late")
    per_product = (_orders_with_lateness(spark, data_dir)
                   .groupBy(tumble_start("ts", "5 seconds").alias("window_start"), "product")
                   .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("rows"),
                        F.sum(F.when(on_time, F.col("amount"))).alias("early_amount"), F.count_if(on_time).alias("early_rows")))
    windows = per_product.groupBy("window_start").agg(
        F.struct(F.count("product").alias("product_count"), F.sum("amount").alias("total_amount"),
                 F.sum("rows").alias("order_nums")).alias("full"),
        F.struct(F.count(F.when(F.col("early_rows") > 0, F.col("product"))).alias("product_count"),
                 F.sum("early_amount").alias("total_amount"), F.sum("early_rows").alias("order_nums")).alias("published"))
    published = F.col("published.order_nums") > 0
    changes = F.when(published, F.array(F.col("published").withField("_op", F.lit("-U")),
                                        F.col("full").withField("_op", F.lit("+U")))).otherwise(
        F.array(F.col("full").withField("_op", F.lit("+I"))))
    return _deliver(windows.where("full.order_nums > published.order_nums").select("window_start", F.inline(changes)), output)


def order_window_report_by_arrival(spark: SparkSession, data_dir: str,
                                   output: str | None = None) -> DataFrame:
    """The same result as :func:`stream_order_window_report`, computed on the bounded table."""
    on_time = _orders_with_lateness(spark, data_dir).where(~F.col("late"))
    return _deliver(tumbling_report(on_time, "ts", "5 seconds"), output)


def spend_report_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """The 5 s spend report as a Structured Streaming query with a 3 s watermark.

    Orders are read as a stream; each window is appended once, when Spark's watermark
    passes its end, and an end-of-input marker flushes the last windows. Spark moves
    its watermark between micro-batches, so lateness is judged per batch: with the
    whole table in one batch nothing is late.
    """
    base = output or work_path(spark, "spend_report_stream")
    orders = stream_table(spark, data_dir, "order_log", files_per_batch)
    return run_window_report_stream(spark, orders, base, f"{base}/_end_marker")


def late_order_rows(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Side output of the streaming spend report: the rows it drops as late, with the
    watermark each met on arrival (computed over all orders, attached to late rows only).

    They are written to the table ``output``, or to a fresh work folder.
    """
    orders = read_table(spark, data_dir, "order_log")
    late = (late_by_arrival(orders, "ts", "ingest_ts", "3 seconds", "5 seconds")
            .where(F.col("late")).select(*ORDER_COLUMNS))
    marks = arrival_marks(orders, "ts", "ingest_ts", "3 seconds")
    return write_table(with_watermark_column(late, marks, "ingest_ts"), output or work_path(spark, "late_order_rows"))


def product_amount_sum(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Total ordered amount per exact product name; null products form one group."""
    orders = read_table(spark, data_dir, "order_log")
    result = orders.groupBy("product").agg(F.sum("amount").alias("total_amount"))
    return _deliver(result, output)


#: The literal word-frequency rows of the batch SQL word count.
INLINE_WORDS_SQL = "SELECT * FROM VALUES ('Hello', 1), ('Ciao', 1), ('Hello', 2) AS t(word, frequency)"


def inline_values_sum(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Grouped sum over an inline VALUES table followed by one (product, amount) row per order."""
    literal = spark.sql(INLINE_WORDS_SQL)
    orders = read_table(spark, data_dir, "order_log").select(
        F.col("product").alias("word"), F.col("amount").alias("frequency"))
    result = (literal.unionByName(orders).groupBy("word")
              .agg(F.sum("frequency").alias("frequency")))
    return _deliver(result, output)


def union_all_feeds(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Orders and card payments as one spend feed, concatenated with duplicates kept."""
    orders = read_table(spark, data_dir, "order_log").select(
        F.lit("order").alias("source"), F.col("order_id").alias("event_id"),
        F.col("user_id").cast("bigint").alias("owner_id"),
        F.col("amount").cast("double").alias("amount"), "ts")
    payments = read_table(spark, data_dir, "account_txns").select(
        F.lit("payment").alias("source"), F.col("txn_id").alias("event_id"),
        F.col("account_id").alias("owner_id"), "amount", "ts")
    return _deliver(orders.unionByName(payments), output)


def order_file_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Land raw orders as a clean table: declared schema, one row per order_id.

    One pass over the input writes both parts of the table ``output`` (or of one in a fresh work
    folder): clean rows to ``valid=true``, and to ``valid=false`` all rows that miss ``order_id``,
    ``user_id`` or ``ts``. Repeated deliveries are identical rows, so one copy per ``order_id`` is kept;
    the aggregate behind ``dropDuplicates`` merges copies map-side, so a heavily repeated order
    costs one row per task. Writes overwrite, so a rerun on the same input yields the same table.
    """
    valid = F.col("order_id").isNotNull() & F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    routed = (read_table(spark, data_dir, "order_log").withColumn("valid", valid)
              .withColumn("_own", F.when(~F.col("valid"), F.monotonically_increasing_id()))  # keeps each invalid row
              .dropDuplicates(["order_id", "valid", "_own"]).select(*ORDER_COLUMNS, "valid"))
    path = output or work_path(spark, "order_file_ingest")
    routed.write.mode("overwrite").partitionBy("valid").parquet(path)
    landed = spark.read.schema(f"{SCHEMAS['order_log']}, valid boolean").parquet(path)
    return landed.where("valid").select(*ORDER_COLUMNS)


def proctime_projection(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Orders read as a stream, stamped with processing time, selected through a view.

    The stream is named as a temporary view and queried with ``SELECT *``; every row is
    an addition (``_add`` true), as the input only inserts. Runs over everything
    available and returns the sink table.
    """
    view = f"orders_{uuid.uuid4().hex[:8]}"
    (stream_table(spark, data_dir, "order_log").select("product", "amount")
     .withColumn("user_action_time", F.current_timestamp())
     .createOrReplaceTempView(view))
    stream = spark.sql(f"SELECT *, true AS _add FROM {view}")
    base = output or work_path(spark, "proctime_projection")
    run_stream(stream, f"{base}/_checkpoint", f"{base}/table")
    spark.catalog.dropTempView(view)
    return spark.read.parquet(f"{base}/table")


# The same results as plain SQL over the raw tables (DuckDB dialect), used by the tests.

WINDOW_REPORT_5S_SQL = """
SELECT make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS window_start,
       count(DISTINCT product) AS product_count,
       CAST(sum(amount) AS BIGINT) AS total_amount,
       count(*) AS order_nums
FROM order_log GROUP BY 1
"""

WINDOW_REPORT_HOURLY_SQL = """
SELECT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start,
       count(DISTINCT product) AS product_count,
       CAST(sum(amount) AS BIGINT) AS total_amount,
       count(*) AS order_nums
FROM order_log GROUP BY 1
"""

_ARRIVAL_MARKS_SQL = """
WITH arrivals AS (SELECT ingest_ts, max(ts) AS tmax FROM order_log GROUP BY 1),
marks AS (
  SELECT ingest_ts,
         max(tmax) OVER (ORDER BY ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 3 SECOND AS watermark
  FROM arrivals),
marked AS (
  SELECT o.*, m.watermark,
         make_timestamp((epoch_us(o.ts) // 5000000) * 5000000 + 5000000) AS window_end
  FROM order_log o JOIN marks m USING (ingest_ts))
"""

STREAM_WINDOW_REPORT_SQL = _ARRIVAL_MARKS_SQL + """
SELECT make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS window_start,
       count(DISTINCT product) AS product_count,
       CAST(sum(amount) AS BIGINT) AS total_amount,
       count(*) AS order_nums
FROM marked WHERE watermark IS NULL OR window_end > watermark GROUP BY 1
"""

LATE_ORDER_ROWS_SQL = _ARRIVAL_MARKS_SQL + """
SELECT order_id, user_id, product, amount, ts, ingest_ts, watermark
FROM marked WHERE window_end <= watermark
"""

SPEND_REPORT_CORRECTIONS_SQL = _ARRIVAL_MARKS_SQL + """,
judged AS (SELECT *, window_end - INTERVAL 5 SECOND AS window_start, coalesce(window_end <= watermark, false) AS late
           FROM marked),
full_report AS (
  SELECT window_start, count(DISTINCT product) AS product_count, CAST(sum(amount) AS BIGINT) AS total_amount,
         count(*) AS order_nums
  FROM judged GROUP BY 1),
published AS (
  SELECT window_start, count(DISTINCT product) AS product_count, CAST(sum(amount) AS BIGINT) AS total_amount,
         count(*) AS order_nums
  FROM judged WHERE NOT late GROUP BY 1),
touched AS (SELECT DISTINCT window_start FROM judged WHERE late)
SELECT p.*, '-U' AS _op FROM published p SEMI JOIN touched USING (window_start)
UNION ALL SELECT f.*, CASE WHEN p.window_start IS NULL THEN '+I' ELSE '+U' END
FROM full_report f SEMI JOIN touched USING (window_start) LEFT JOIN published p USING (window_start)
"""

WINDOW_REPORT_BY_MINUTE_SQL = """
WITH minutes AS (SELECT date_trunc('minute', ingest_ts) AS minute, max(ts) AS tmax FROM order_log GROUP BY 1),
marks AS (
  SELECT minute, max(tmax) OVER (ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
                   - INTERVAL 3 SECOND AS watermark
  FROM minutes),
marked AS (
  SELECT o.*, m.watermark, make_timestamp((epoch_us(o.ts) // 5000000) * 5000000) AS window_start
  FROM order_log o JOIN marks m ON m.minute = date_trunc('minute', o.ingest_ts))
SELECT window_start, count(DISTINCT product) AS product_count, CAST(sum(amount) AS BIGINT) AS total_amount,
       count(*) AS order_nums
FROM marked WHERE watermark IS NULL OR window_start + INTERVAL 5 SECOND > watermark GROUP BY 1
"""

PRODUCT_AMOUNT_SUM_SQL = """
SELECT product, CAST(sum(amount) AS BIGINT) AS total_amount FROM order_log GROUP BY 1
"""

INLINE_VALUES_SUM_SQL = """
SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency FROM (
  SELECT * FROM (VALUES ('Hello', 1), ('Ciao', 1), ('Hello', 2)) AS t(word, frequency)
  UNION ALL SELECT product, amount FROM order_log) GROUP BY 1
"""

UNION_ALL_FEEDS_SQL = """
SELECT 'order' AS source, order_id AS event_id, CAST(user_id AS BIGINT) AS owner_id,
       CAST(amount AS DOUBLE) AS amount, ts FROM order_log
UNION ALL
SELECT 'payment', txn_id, account_id, amount, ts FROM account_txns
"""

ORDER_FILE_INGEST_SQL = """
SELECT DISTINCT order_id, user_id, product, amount, ts, ingest_ts FROM order_log
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
"""
