"""JDBC sinks: batched appends and keyed upserts through a staging table.

Both are ``foreachBatch`` functions. Spark's JDBC writer runs on the executors, one
connection per task and ``batchsize`` rows per round trip.

- :func:`jdbc_append_writer` appends each micro-batch. JDBC appends are at-least-once:
  a batch replayed after a failure between the write and the checkpoint commit is
  appended again.
- :func:`jdbc_upsert_writer` keeps the last change per key in the batch, writes it to a
  staging table, and applies it with one ``MERGE`` statement per batch. The target keeps each
  row's position, so a change that arrives late or again never replaces a newer one. Deleted
  keys stay as marked rows for the same reason; readers leave them out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.sinks.tables import latest_per_key


def jdbc_append_writer(url: str, table: str, properties: dict[str, str] | None = None,
                       batch_size: int = 1000) -> Callable[[DataFrame, int], None]:
    """Append every micro-batch to ``table`` over JDBC."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.jdbc(url, table, mode="append", properties=props)
    return write


def merge_statement(target: str, staging: str, keys: list[str], order_col: str, value_cols: list[str]) -> str:
    """The ``MERGE`` that applies a staging table of last changes per key to ``target``.

    A row is replaced only by a change with a greater ``order_col``. Column names are quoted, as
    Spark's JDBC writer creates them quoted.
    """
    def q(name: str) -> str:
        return '"' + name.replace('"', '""') + '"'
    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
    sets = ", ".join(f"{q(c)} = s.{q(c)}" for c in [order_col] + value_cols)
    cols = ", ".join(q(c) for c in keys + [order_col] + value_cols)
    vals = ", ".join(f"s.{q(c)}" for c in keys + [order_col] + value_cols)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED AND s.{q(order_col)} > t.{q(order_col)} THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def execute_sql(spark_session, url: str, statement: str,
                properties: dict[str, str] | None = None) -> None:
    """Run one statement over a JDBC connection opened from the Spark driver's JVM."""
    jvm = spark_session.sparkContext._jvm
    if properties and "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.close()
    finally:
        conn.close()


def jdbc_upsert_writer(url: str, target: str, keys: list[str], order_col: str,
                       value_cols: list[str], present_col: str = "present",
                       properties: dict[str, str] | None = None,
                       staging: str | None = None) -> Callable[[DataFrame, int], None]:
    """Upsert and delete by key into ``target`` through a staging table and ``MERGE``.

    The batch and the target have ``keys``, ``order_col``, ``value_cols`` and a boolean
    ``present_col``, which is false for a deleted key. The result is the same in whatever order
    and batches the changes arrive, repeated ones included.
    """
    props = dict(properties or {})
    staging_table = staging or f"{target}_staging"
    changed = value_cols + [present_col]

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, keys, [order_col], [order_col] + changed)
        latest = latest.withColumn(present_col, F.col(present_col).cast("boolean"))
        latest.write.jdbc(url, staging_table, mode="overwrite", properties=props)
        execute_sql(batch.sparkSession, url, merge_statement(target, staging_table, keys, order_col, changed), props)
    return write
