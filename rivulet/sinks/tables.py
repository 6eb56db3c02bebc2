"""Table sinks: bounded writes, exactly-once stream appends and per-batch upsert logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write a bounded result as Parquet and return the table as read back.

    Overwrite mode makes a rerun on the same input replace, not add to, the table.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def batch_log_writer(path: str, partition_col: str = "batch_id") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch to ``path/batch_id=<id>``.

    A replayed batch (after a restart from a checkpoint) overwrites its own folder with
    the same rows, so the log holds every committed batch exactly once. Readers resolve
    the latest row per key with :func:`latest_per_key`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(partition_col, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{path}/{partition_col}={batch_id}"))
    return write


def read_batch_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a log written by :func:`batch_log_writer`, with its ``batch_id`` column."""
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(f"{path}/batch_id=*")


def latest_per_key(log: DataFrame, keys: list[str], order_cols: list[str],
                   value_cols: list[str]) -> DataFrame:
    """Latest value columns per key, latest meaning greatest ``order_cols``.

    One aggregate with ``max_by`` over a struct; it merges partially before the shuffle,
    so a key updated in every batch costs one row per task, not one per update.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    latest = F.max_by(F.struct(*[F.col(c) for c in value_cols]), order)
    return (log.groupBy(*keys).agg(latest.alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in value_cols]))


def append_to_catalog_table(df: DataFrame, table: str, location: str | None = None) -> None:
    """Insert a bounded result into a catalog table (``INSERT INTO table SELECT ...``).

    Creates the table from the frame's schema on first use, at ``location`` or in the warehouse;
    columns then match by position, as ``insertInto`` does.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df.write.insertInto(table)
    else:
        (df.write.option("path", location) if location else df.write).saveAsTable(table)


def stream_to_catalog_table(stream: DataFrame, table: str, checkpoint: str):
    """Append a stream to a catalog table over everything available now; returns the query.

    The stream's file sink commits each micro-batch once through its own log, and
    readers then list files through that log: a table fed this way should be written by
    that stream only.
    """
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).toTable(table))
    query.awaitTermination()
    return query
