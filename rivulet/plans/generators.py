"""Generated-data jobs: a sized generated table, a generated tick stream, and one job
running two unrelated flows into a shared sink.

Sizes come from real tables: ``count()`` is the only value brought to the driver.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import work_path
from rivulet.sinks.tables import write_table
from rivulet.sources.generated import GENERATED_SCHEMA, generated_rows, tick_stream
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.runner import run_stream


def _deliver(df: DataFrame, output: str | None) -> DataFrame:
    return write_table(df, output) if output else df


def generated_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One generated ``(my_col, my_other_col)`` row per ``order_log`` row."""
    n = read_table(spark, data_dir, "order_log").count()
    return _deliver(generated_rows(spark, n), output)


def generated_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """A generated tick stream stopped after as many rows as ``bus_messages`` holds.

    The stream runs as one micro-batch of N rows (the generator spreads it over tasks)
    into a checkpointed sink; rows beyond N are never produced.
    """
    n = read_table(spark, data_dir, "bus_messages").count()
    if n == 0:
        return spark.createDataFrame([], "f0 string, f1 string, f2 bigint")
    base = output or work_path(spark, "generated_stream")
    stream = tick_stream(spark, n).where(F.col("value") < n).drop("value")
    run_stream(stream, f"{base}/_checkpoint", f"{base}/table")
    return spark.read.parquet(f"{base}/table")


def multi_sink_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Two unrelated flows submitted together into one sink table, partitioned by flow.

    ``generated``: a stream that turns every ``order_log`` row into one generated row.
    ``literals``: the integers 1, 2 and 3. Both start at once and the job waits for
    both; each flow owns its partition of the sink, so neither overwrites the other.
    """
    base = output or work_path(spark, "multi_sink_job")
    sink = f"{base}/sink"
    orders = stream_table(spark, data_dir, "order_log")
    h = F.xxhash64("order_id", "ingest_ts", F.lit(42))
    generated = orders.select(F.pmod(h, F.lit(2_147_483_647)).cast("int").alias("my_col"),
                              (F.pmod(h, F.lit(2)) == 1).alias("my_other_col"))
    literals = spark.sql("SELECT CAST(col1 AS INT) AS my_col, CAST(NULL AS BOOLEAN) AS my_other_col "
                         "FROM VALUES (1), (2), (3)")
    errors: list[BaseException] = []

    def write_literals() -> None:
        try:
            literals.write.mode("overwrite").parquet(f"{sink}/flow=literals")
        except BaseException as exc:
            errors.append(exc)

    writer = threading.Thread(target=write_literals)
    writer.start()
    run_stream(generated, f"{base}/_checkpoint", f"{sink}/flow=generated")
    writer.join()
    if errors:
        raise errors[0]
    table = (spark.read.schema(f"{GENERATED_SCHEMA}, flow string").option("basePath", sink)
             .parquet(f"{sink}/flow=*"))
    return table.select("flow", "my_col", "my_other_col")
