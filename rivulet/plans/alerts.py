"""Per-account payment alerts (``account_txns``).

``transaction_alerts`` emits one alert per payment carrying the account id (it also
runs from the command line: ``python -m rivulet transaction_alerts``). The alert keeps
no state and reads no threshold, so it is a projection of each payment. The alert table is
partitioned by a hash of the account while it is written: that needs no shuffle, and a hot
account never lands in one task.

``small_then_large_alerts`` flags a payment under 1.00 directly followed, within a
minute, by one over 500.00 on the same account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import epoch_micros, epoch_millis
from rivulet.operators.scan import neighbour
from rivulet.session import work_path
from rivulet.sinks.tables import write_table
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.runner import run_stream

#: Alert thresholds: a small payment is under 1.00, a large one over 500.00, and the
#: large one must follow within one minute.
SMALL_AMOUNT = 1.00
LARGE_AMOUNT = 500.00
ONE_MINUTE_MS = 60 * 1000

#: Folders of the alert table. A task writes at most this many files in a micro-batch.
ALERT_PARTITIONS = 16

ALERT_COLUMNS = ["account_id", "small_txn_id", "large_txn_id", "small_amount", "large_amount",
                 "small_ts", "large_ts"]


def _deliver(df: DataFrame, output: str | None) -> DataFrame:
    return write_table(df, output) if output else df


def alerts_for(payments: DataFrame) -> DataFrame:
    """One alert per payment: ``id`` is the payment's account."""
    return payments.select(F.col("account_id").alias("id"))


def transaction_alerts(spark: SparkSession, data_dir: str, output: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Read payments as a stream and deliver one alert per payment to the alert table.

    All alerts of an account lie in one partition of the table.
    """
    base = output or work_path(spark, "transaction_alerts")
    alerts = alerts_for(stream_table(spark, data_dir, "account_txns", files_per_batch))
    alerts = alerts.withColumn("account_part", F.pmod(F.hash("id"), F.lit(ALERT_PARTITIONS)))
    run_stream(alerts, f"{base}/_checkpoint", f"{base}/table", partition_by=["account_part"])
    return spark.read.parquet(f"{base}/table").select("id")


def small_then_large(payments: DataFrame, small: float = SMALL_AMOUNT,
                     large: float = LARGE_AMOUNT, within_ms: int = ONE_MINUTE_MS) -> DataFrame:
    """Consecutive payment pairs (s, l) of one account with s under ``small``, l over
    ``large`` and l at most ``within_ms`` after s.

    ``payments`` holds one row per payment. Consecutive means adjacent in (ts, txn_id)
    order; each account's order is scanned in one-second slices, so a hot account is
    spread over many tasks.
    """
    bucket = F.floor(epoch_micros("ts") / 1_000_000).cast("bigint")
    paired = neighbour(payments, ["account_id"], bucket, ["ts", "txn_id"],
                       ["txn_id", "amount", "ts"], "previous", "_s")
    hit = ((F.col("_s.amount") < small) & (F.col("amount") > large)
           & (epoch_millis("ts") - epoch_millis("_s.ts") <= within_ms))
    return paired.where(hit).select(
        "account_id", F.col("_s.txn_id").alias("small_txn_id"),
        F.col("txn_id").alias("large_txn_id"), F.col("_s.amount").alias("small_amount"),
        F.col("amount").alias("large_amount"), F.col("_s.ts").alias("small_ts"),
        F.col("ts").alias("large_ts"))


def small_then_large_alerts(spark: SparkSession, data_dir: str,
                            output: str | None = None) -> DataFrame:
    """The small-then-large rule over all payments; redelivered payments count once."""
    payments = read_table(spark, data_dir, "account_txns").dropDuplicates(["txn_id"])
    return _deliver(small_then_large(payments), output)


TRANSACTION_ALERTS_SQL = "SELECT account_id AS id FROM account_txns"

SMALL_THEN_LARGE_SQL = """
WITH p AS (SELECT DISTINCT txn_id, account_id, amount, ts FROM account_txns),
q AS (SELECT *, lag(txn_id) OVER w AS s_id, lag(amount) OVER w AS s_amount, lag(ts) OVER w AS s_ts
      FROM p WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id))
SELECT account_id, s_id AS small_txn_id, txn_id AS large_txn_id, s_amount AS small_amount,
       amount AS large_amount, s_ts AS small_ts, ts AS large_ts
FROM q WHERE s_amount < 1.00 AND amount > 500.00 AND ts - s_ts <= INTERVAL 60 SECOND
"""
