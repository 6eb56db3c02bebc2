"""Generated tables and streams, for load tests and stand-in feeds.

Generated columns are hash expressions over a row number, so every executor produces
its own share of rows and a rerun produces the same values.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GENERATED_SCHEMA = "my_col int, my_other_col boolean"


def generated_rows(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``n`` rows of ``(my_col int, my_other_col boolean)``, never null, spread over tasks."""
    h = F.xxhash64(F.col("id"), F.lit(seed))
    return spark.range(n).select(
        F.pmod(h, F.lit(2_147_483_647)).cast("int").alias("my_col"),
        (F.pmod(F.xxhash64(F.col("id"), F.lit(seed + 1)), F.lit(2)) == 1).alias("my_other_col"))


def tick_stream(spark: SparkSession, rows_per_batch: int, partitions: int | None = None) -> DataFrame:
    """Unbounded tick stream ``(f0, f1, f2)``: ``'a' + i``, ``'b'`` and the generation time
    in epoch milliseconds, ``rows_per_batch`` rows per micro-batch.

    Built on the ``rate-micro-batch`` source, whose row number ``value`` runs 0, 1, 2, ...
    across batches, so ``f0`` is unique and ``f2`` never decreases as ``i`` rises.
    """
    reader = (spark.readStream.format("rate-micro-batch")
              .option("rowsPerBatch", str(rows_per_batch))
              .option("startTimestamp", str(int(time.time() * 1000))))
    if partitions:
        reader = reader.option("numPartitions", str(partitions))
    return reader.load().select(
        F.concat(F.lit("a"), F.col("value").cast("string")).alias("f0"),
        F.lit("b").alias("f1"), F.unix_millis("timestamp").alias("f2"), "value")
