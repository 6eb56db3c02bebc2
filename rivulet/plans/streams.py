"""Stateful stream jobs: running-sum changelog, changelog sums and payment alerts.

Each job reads its table as a stream and keeps its state and results in tables under ``output``
(or a fresh folder under the session's checkpoint root). Rerunning with the same ``output``
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.time import epoch_micros
from rivulet.operators.changelog import change_delta, sum_copies
from rivulet.operators.scan import seq_bucket, walk_totals
from rivulet.plans.alerts import ALERT_COLUMNS, small_then_large
from rivulet.session import work_path
from rivulet.sources.tables import stream_table
from rivulet.streaming.changelogs import STATE_STORE, running_sum_changes
from rivulet.streaming.latest import latest_rows
from rivulet.streaming.runner import run_stream
from rivulet.streaming.slices import hour_number, results_by_slice


def stream_running_sum_changelog(spark: SparkSession, data_dir: str, output: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Running order total per user from the order stream, every revision appended as a changelog row.

    Each user's totals and change counter live in Spark's state store, so a restart goes on with the
    next revision. Orders must come in arrival order across micro-batches; within one they are sorted.
    """
    base = output or work_path(spark, "stream_running_sum_changelog")
    orders = stream_table(spark, data_dir, "order_log", files_per_batch).select(
        "user_id", "amount", epoch_micros("ingest_ts").alias("arrived"), "order_id")
    run_stream(running_sum_changes(orders, "user_id", "amount", ["arrived", "order_id"]), f"{base}/_checkpoint",
               f"{base}/table", settings=STATE_STORE)
    return spark.read.schema("user_id int, total bigint, _op string, _seq bigint").parquet(f"{base}/table")


def stream_retract_sum(spark: SparkSession, data_dir: str, output: str | None = None,
                       files_per_batch: int | None = None, slice_width: int = 1 << 22) -> DataFrame:
    """Sum of scores per name kept over the retract changelog stream; final totals.

    The state holds, per range of ``slice_width`` positions and (name, score), how the changes
    move the number of copies and how far they would take it below its start. A micro-batch works
    out again the ranges it touches, so changes may come in any order and more than once.
    """
    base = output or work_path(spark, "stream_retract_sum")
    row = ["name", "score"]

    def walks(changes: DataFrame) -> DataFrame:
        return walk_totals(changes.dropDuplicates(["seq"]), ["slice", *row], seq_bucket("seq"), ["seq"],
                           change_delta())

    ranges = results_by_slice(stream_table(spark, data_dir, "score_changes", files_per_batch), base,
                              seq_bucket("seq", slice_width), walks)
    earlier = Window.partitionBy(*row).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("walk_sum").over(earlier), F.lit(0))
    counts = (ranges.where("walk_sum IS NOT NULL").withColumn("lowest", start + F.col("walk_low"))
              .groupBy(*row).agg((F.sum("walk_sum") - F.least(F.min("lowest"), F.lit(0))).alias("count")))
    return sum_copies(counts.where("count > 0"), "name", "score")


def stream_upsert_sum(spark: SparkSession, data_dir: str, output: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Sum per name over the upsert changelog stream; the state holds each name's last row.

    Each micro-batch keeps its last change per name (``max_by`` on the position, merged
    map-side, so a hot name costs one row per task), and the last of all batches counts: an
    older redelivered change never replaces a newer one. The total is the present row's score.
    """
    base = output or work_path(spark, "stream_upsert_sum")
    changes = stream_table(spark, data_dir, "score_upserts", files_per_batch)
    rows = changes.withColumn("present", F.col("kind").isin("+I", "+U"))
    return latest_rows(rows, base, ["name"], "seq", ["score"]).select("name", F.col("score").cast("bigint").alias("total"))


def stream_small_then_large_alerts(spark: SparkSession, data_dir: str, output: str | None = None,
                                   files_per_batch: int | None = None) -> DataFrame:
    """The small-then-large rule on the payment stream; returns the alerts that hold at its end.

    The state holds the payments by hour. A micro-batch applies the rule again to the hours that it
    touches and the hour after each, so a late payment can still raise an alert or end one.
    """
    base = output or work_path(spark, "stream_small_then_large_alerts")

    def hourly_alerts(payments: DataFrame) -> DataFrame:
        return small_then_large(payments.dropDuplicates(["txn_id"])).withColumn("slice", hour_number("large_ts"))

    alerts = results_by_slice(stream_table(spark, data_dir, "account_txns", files_per_batch), base,
                              hour_number("ts"), hourly_alerts, before=1, after=1)
    return alerts.where("large_txn_id IS NOT NULL").select(ALERT_COLUMNS)
