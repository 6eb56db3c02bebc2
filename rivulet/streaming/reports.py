"""The spend report as a Structured Streaming query with an event-time watermark.

Rows are aggregated per ``(window, product)`` and then per window, both in append
mode, so each window is emitted once, when the watermark passes its end, and rows
behind the watermark are dropped by Spark. Spark moves the watermark between
micro-batches: a row is late when its window closed before the batch it arrives in.

A bounded run would leave the last windows open, because the watermark only moves past
them when newer rows arrive. :func:`run_window_report_stream` therefore ends the input
with a marker row far in the future: it moves the watermark past every real window,
and its own window never closes, so it is never emitted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from rivulet.functions.time import (epoch_micros, instant, ntz_from_micros, ntz_of_instant,
                                    tumble_start)
from rivulet.operators import windows
from rivulet.sinks.tables import batch_log_writer, read_batch_log
from rivulet.streaming.runner import run_stream

END_MARKER_TIME = dt.datetime(9999, 1, 1)


def window_report_stream(orders: DataFrame, time_col: str = "ts", size: str = "5 seconds",
                         delay: str = "3 seconds") -> DataFrame:
    """Streaming spend report: ``window_start, product_count, total_amount, order_nums``."""
    timed = orders.withColumn("_event", instant(time_col)).withWatermark("_event", delay)
    per_product = (timed.groupBy(F.window("_event", size).alias("_w"), "product")
                   .agg(F.sum("amount").alias("_amount"), F.count(F.lit(1)).alias("_rows")))
    per_window = (per_product.groupBy(F.window("_w", size).alias("_w2"))
                  .agg(F.count("product").alias("product_count"),
                       F.sum("_amount").alias("total_amount"),
                       F.sum("_rows").alias("order_nums")))
    return per_window.select(ntz_of_instant("_w2.start").alias("window_start"),
                             "product_count", "total_amount", "order_nums")


def run_window_report_stream(spark: SparkSession, orders_stream: DataFrame, base: str,
                             marker_dir: str, size: str = "5 seconds",
                             delay: str = "3 seconds") -> DataFrame:
    """Run the streaming report over all input, flush every window, return the result table.

    ``orders_stream`` must have the order columns; ``marker_dir`` is a folder this run
    owns, into which the end-of-input marker file is written once the input is consumed.
    The report is appended to ``base/table`` with its checkpoint in ``base/_checkpoint``.
    """
    schema = orders_stream.schema
    spark.createDataFrame([], schema).write.mode("append").parquet(marker_dir)
    marker_reader = spark.readStream.schema(schema).parquet(marker_dir)
    report = window_report_stream(orders_stream.unionByName(marker_reader), "ts", size, delay)
    run_stream(report, f"{base}/_checkpoint", f"{base}/table")
    marker = {f.name: None for f in schema.fields}
    marker["ts"] = END_MARKER_TIME
    spark.createDataFrame([marker], schema).write.mode("append").parquet(marker_dir)
    run_stream(report, f"{base}/_checkpoint", f"{base}/table")
    return spark.read.parquet(f"{base}/table")


# Exact per-row watermark, micro-batch by micro-batch ----------------------------------

#: Arrivals that later watermarks depend on, and up to where windows are closed (microseconds).
_MARKS_SCHEMA = "_a bigint, _tmax bigint, closed_to bigint"
_PARTIALS_SCHEMA = "window_start timestamp_ntz, product string, _amount bigint, _rows bigint, batch_id bigint, day date"
_WINDOWS_SCHEMA = "window_start timestamp_ntz, product_count bigint, total_amount bigint, order_nums bigint, batch_id bigint"


def partials_without(orders: DataFrame, late: DataFrame, size: str) -> DataFrame:
    """Total amount and number of ``orders`` per window and product, leaving out the ``late`` ones among them.

    The late orders are taken off the sums. So all others are grouped as they are, without a join that
    tells them apart.
    """
    signed = (orders.select("ts", "product", "amount", F.lit(1).alias("_sign"))
              .union(late.select("ts", "product", "amount", F.lit(-1))))
    sums = signed.groupBy(tumble_start("ts", size).alias("window_start"), "product").agg(
        F.sum(F.col("amount") * F.col("_sign").cast("bigint")).alias("_amount"), F.sum("_sign").alias("_rows"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("_sign"))).alias("_amounts"))
    return sums.where("_rows > 0").select(
        "window_start", "product", F.when(F.col("_amounts") > 0, F.col("_amount")).alias("_amount"), "_rows")


def arrival_report_writer(base: str, size: str = "5 seconds", delay: str = "3 seconds",
                          together: str = "1 microsecond", behind: int = 1) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for the spend report under a watermark that follows arrivals.

    Orders whose ``ingest_ts`` lies in the same span of length ``together`` arrive together. Their
    watermark is the latest event time among arrivals at least ``behind`` places earlier, minus
    ``delay``. Late rows go to ``base/late``; the others add partial results per window and product
    to ``base/partials``; windows that no later row can reach go to ``base/windows``, each once.

    A batch hands on its last ``behind`` arrivals, one row that stands for all earlier ones, and how
    far windows are closed. So micro-batches may split an arrival, but must follow arrival order.
    Every output is written under its batch id, so a replayed batch rewrites the same files.
    """
    size_us, delay_us, span = (windows._interval_micros(d) for d in (size, delay, together))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("_a", (F.floor(epoch_micros("ingest_ts") / span) * span).cast("bigint")).persist()
        try:
            arrivals = batch.select("_a", epoch_micros("ts").alias("_tmax"))
            closed_before = None
            if batch_id > 0:
                known = spark.read.schema(_MARKS_SCHEMA).parquet(f"{base}/marks/batch_id={batch_id - 1}")
                closed_before = known.agg(F.max("closed_to")).first()[0]
                arrivals = arrivals.union(known.where("_a IS NOT NULL").select("_a", "_tmax"))
            # Marks read the arrivals several times, so they are stored. This also takes in the batch, and only once:
            # later jobs read it in several stages at a time.
            arrivals = arrivals.groupBy("_a").agg(F.max("_tmax").alias("_tmax")).persist(StorageLevel.DISK_ONLY)
            last = [(r[0], r[1]) for r in arrivals.orderBy(F.desc("_a")).limit(behind).collect()]
            marks = windows.marks_by_arrival(arrivals, delay, behind)
            t = epoch_micros("ts")
            window_end = t - F.pmod(t, F.lit(size_us)) + size_us
            late = (batch.join(marks, "_a").where(window_end <= F.col("_mark"))
                    .withColumn("watermark", ntz_from_micros("_mark")).drop("_a", "_mark"))
            batch_log_writer(f"{base}/late")(late, batch_id)
            late = spark.read.schema(late.schema).parquet(f"{base}/late/batch_id={batch_id}")
            (partials_without(batch, late, size).withColumn("day", F.col("window_start").cast("date"))
             .write.mode("overwrite").partitionBy("day").parquet(f"{base}/partials/batch_id={batch_id}"))

            closed_to = closed_before
            if last:
                earlier = arrivals.where(F.col("_a") < last[-1][0]).agg(F.max("_a"), F.max("_tmax")).first()
                if earlier[1] is not None:
                    last.append(tuple(earlier))
                    closed_to = earlier[1] - delay_us
            spark.createDataFrame([(*a, closed_to) for a in last] or [(None, None, closed_to)], _MARKS_SCHEMA).coalesce(
                1).write.mode("overwrite").parquet(f"{base}/marks/batch_id={batch_id}")
            _emit_windows(spark, base, batch_id, closed_before, closed_to, size_us)
        finally:
            arrivals.unpersist()
            batch.unpersist()
    return write


def _emit_windows(spark: SparkSession, base: str, out_id: int, low: int | None, high: int | None, size_us: int) -> None:
    """Write, as ``windows/batch_id=<out_id>``, the report rows of windows that end in ``(low, high]``.

    None stands for no bound below; with no bound above, no window is closed yet. The bounds are
    plain times, so that folders of other days and files of other hours are skipped.
    """
    def start(end_us: int):
        return F.lit(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=end_us - size_us)).cast("timestamp_ntz")

    partials = spark.read.schema(_PARTIALS_SCHEMA).parquet(f"{base}/partials")
    if low is not None:
        partials = partials.where((F.col("window_start") > start(low)) & (F.col("day") >= start(low).cast("date")))
    partials = partials.where(F.lit(False) if high is None else (F.col("window_start") <= start(high))
                              & (F.col("day") <= start(high).cast("date")))
    report = (partials.groupBy("window_start", "product")
              .agg(F.sum("_amount").alias("_amount"), F.sum("_rows").alias("_rows"))
              .groupBy("window_start")
              .agg(F.count("product").alias("product_count"), F.sum("_amount").alias("total_amount"),
                   F.sum("_rows").alias("order_nums")))
    batch_log_writer(f"{base}/windows")(report, out_id)


FLUSH_BATCH = -1


def run_arrival_report(orders: DataFrame, base: str, size: str = "5 seconds", **watermark) -> DataFrame:
    """Run the report of :func:`arrival_report_writer` to the end of its input; return all windows.

    Windows that are still open at the end are written to a folder of their own. A later run on the
    same ``base`` takes up new orders and replaces that folder.
    """
    spark = orders.sparkSession
    run_stream(orders, f"{base}/_checkpoint", foreach_batch=arrival_report_writer(base, size, **watermark))
    closed_to = read_batch_log(spark, f"{base}/marks", f"{_MARKS_SCHEMA}, batch_id bigint").agg(F.max("closed_to")).first()[0]
    end_of_time = int((END_MARKER_TIME - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    _emit_windows(spark, base, FLUSH_BATCH, closed_to, end_of_time, windows._interval_micros(size))
    return read_batch_log(spark, f"{base}/windows", _WINDOWS_SCHEMA).drop("batch_id")
