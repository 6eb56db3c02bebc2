"""Visit-order interval join jobs (``user_visits`` and ``order_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import interval_join as band_join
from rivulet.operators.joins import latest_before
from rivulet.operators.joins import stream_interval_join as stream_band_join
from rivulet.functions.time import tumble_start
from rivulet.session import work_path
from rivulet.sinks.tables import batch_log_writer, read_batch_log, write_table
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.runner import run_stream
from rivulet.streaming.slices import hour_number, rows_around


def _join_columns():
    return [F.col("u.visit_id").alias("visit_id"), F.col("o.order_id").alias("order_id"),
            F.col("u.name").alias("name"), F.col("o.amount").alias("amount")]


def _deliver(df: DataFrame, output: str | None) -> DataFrame:
    return write_table(df, output) if output else df


def visit_orders(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order placed by the visiting user within 5 minutes after a visit, both ends
    inclusive: ``visit_id, order_id, name, amount``."""
    joined = band_join(visits, orders, "uid", "user_id", "ts", "ts", "5 minutes")
    return joined.select(*_join_columns())


def interval_join(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Batch interval join of all visits and orders; every matching pair, hot users included."""
    visits = read_table(spark, data_dir, "user_visits")
    orders = read_table(spark, data_dir, "order_log")
    return _deliver(visit_orders(visits, orders), output)


def first_seen(names: DataFrame, name_col: str = "name") -> DataFrame:
    """Each non-null name once, the first time it appears.

    On a stream this is ``dropDuplicates`` without a watermark: seen names stay in the
    state store for good, so a name is never emitted twice.
    """
    return names.where(F.col(name_col).isNotNull()).select(name_col).dropDuplicates([name_col])


def first_seen_names(spark: SparkSession, data_dir: str, output: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Each visitor name of the visit-order interval join, emitted once, the first time seen.

    Visits and orders arrive as one stream and are stored by hour. A micro-batch joins the hours
    that it touches with their neighbours, so each pair is found whichever side comes first, and
    appends the names that no earlier batch has emitted. Rerunning with the same ``output``
    resumes and never repeats a name.
    """
    base = output or work_path(spark, "first_seen_names")
    visits = stream_table(spark, data_dir, "user_visits", files_per_batch)
    orders = stream_table(spark, data_dir, "order_log", files_per_batch)
    rows = visits.select(F.lit(True).alias("is_visit"), "uid", "name", "ts").union(
        orders.select(F.lit(False), "user_id", F.lit(None).cast("string"), "ts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        near, _ = rows_around(batch, batch_id, f"{base}/rows", hour_number("ts"), before=1, after=1)
        pairs = band_join(near.where("is_visit"), near.where("NOT is_visit"), "uid", "uid", "ts", "ts", "5 minutes")
        names = first_seen(pairs.select("u.name"))
        if batch_id > 0:
            emitted = read_batch_log(batch.sparkSession, f"{base}/table").where(F.col("batch_id") < batch_id)
            names = names.join(emitted.select("name"), "name", "left_anti")
        batch_log_writer(f"{base}/table")(names, batch_id)

    run_stream(rows, f"{base}/_checkpoint", foreach_batch=write)
    return read_batch_log(spark, f"{base}/table").select("name")


def stream_interval_join(spark: SparkSession, data_dir: str, output: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """The visit-order interval join on two streams with 1-second watermarks.

    Rows that arrive behind their side's watermark may miss their pairs, as in any
    watermarked stream join; join state older than the band plus the watermark is
    dropped. Returns the appended join output.
    """
    visits = stream_table(spark, data_dir, "user_visits", files_per_batch)
    orders = stream_table(spark, data_dir, "order_log", files_per_batch)
    joined = stream_band_join(visits, orders, "uid", "user_id", "ts", "ts", "5 minutes")
    base = output or work_path(spark, "stream_interval_join")
    run_stream(joined.select(*_join_columns()), f"{base}/_checkpoint", f"{base}/table")
    return spark.read.parquet(f"{base}/table")


def visit_conversion_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Hourly conversion report: visits, those followed by an order within 5 minutes, and their orders.

    An order belongs to its user's latest visit in the 5 minutes before it, so it counts once, in the
    hour of that visit. Repeated deliveries of a visit or an order count once.
    """
    visits = read_table(spark, data_dir, "user_visits").dropDuplicates(["visit_id"])
    orders = read_table(spark, data_dir, "order_log").dropDuplicates(["order_id"]).select("user_id", "amount", "ts")
    by_visit = (latest_before(visits.withColumn("visited", F.col("ts")), orders, "uid", "user_id", "ts", "ts", "5 minutes",
                              ["visit_id", "visited"])
                .groupBy("u.visit_id", "u.visited").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")))
    converted = (by_visit.groupBy(tumble_start("visited", "1 hour").alias("hour_start"))
                 .agg(F.count(F.lit(1)).alias("converted_visits"), F.sum("orders").alias("orders"),
                      F.sum("amount").alias("total_amount")))
    report = (visits.groupBy(tumble_start("ts", "1 hour").alias("hour_start")).agg(F.count(F.lit(1)).alias("visits"))
              .join(converted, "hour_start", "left").na.fill(0, ["converted_visits", "orders"]))
    return _deliver(report.select("hour_start", "visits", "converted_visits", "orders", "total_amount"), output)


VISIT_CONVERSION_SQL = """
WITH visits AS (SELECT DISTINCT visit_id, uid, ts FROM user_visits),
orders AS (SELECT DISTINCT order_id, user_id, amount, ts FROM order_log),
matched AS (
  SELECT o.order_id, o.amount, v.visit_id, v.ts
  FROM orders o JOIN visits v ON v.uid = o.user_id AND o.ts BETWEEN v.ts AND v.ts + INTERVAL 5 MINUTE
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY v.ts DESC, v.visit_id DESC) = 1),
converted AS (
  SELECT date_trunc('hour', ts) AS hour_start, count(DISTINCT visit_id) AS converted_visits, count(*) AS orders,
         CAST(sum(amount) AS BIGINT) AS total_amount
  FROM matched GROUP BY 1)
SELECT hour_start, visits, coalesce(converted_visits, 0) AS converted_visits, coalesce(orders, 0) AS orders, total_amount
FROM (SELECT date_trunc('hour', ts) AS hour_start, count(*) AS visits FROM visits GROUP BY 1)
LEFT JOIN converted USING (hour_start)
"""

INTERVAL_JOIN_SQL = """
SELECT u.visit_id, o.order_id, u.name, o.amount
FROM user_visits u JOIN order_log o
  ON u.uid = o.user_id AND o.ts BETWEEN u.ts AND u.ts + INTERVAL 5 MINUTE
"""

FIRST_SEEN_NAMES_SQL = """
SELECT DISTINCT u.name
FROM user_visits u JOIN order_log o
  ON u.uid = o.user_id AND o.ts BETWEEN u.ts AND u.ts + INTERVAL 5 MINUTE
WHERE u.name IS NOT NULL
"""
