"""Streams whose results depend only on rows nearby in time or position.

Rows are stored as they arrive, in a folder for each slice (an hour, or a range of log positions). A
micro-batch computes the slices that it touches again, from all rows stored for them, and replaces
their results. So the results are the same in whatever order and batches the rows arrive, no row is
ever too late, and a batch opens the files of the slices it touches only, however old the stream is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import epoch_micros
from rivulet.streaming.runner import run_stream

_HOUR_MICROS = 3_600_000_000

#: Stands for the slice of a batch without rows, so that its results exist, if empty.
_NO_SLICE = -(1 << 63)


def hour_number(ts: str) -> Column:
    """Hours since 1970 of a zone-less time column."""
    return F.floor(epoch_micros(ts) / _HOUR_MICROS).cast("bigint")


def write_slices(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write rows into a folder for each value of ``partitions``, replacing those folders and no others.

    Rows are gathered by slice before that, in as many tasks as its size asks for.
    """
    (rows.hint("rebalance", "slice").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def read_slices(spark: SparkSession, path: str, schema: str, slices: list[int]) -> DataFrame:
    """The rows of the given slices, of which one at least must exist; no other folder is listed."""
    return (spark.read.schema(schema).option("basePath", path)
            .parquet(f"{path}/slice={{{','.join(map(str, slices))}}}"))


def rows_around(batch: DataFrame, batch_id: int, path: str, slice_no: Column, before: int = 0,
                after: int = 0) -> tuple[DataFrame, list[int]]:
    """Store a micro-batch; return the stored rows its results depend on, and the slices to compute.

    The slices to compute are those of the batch's rows and the ``after`` slices behind each. The
    rows are those of these slices and of the ``before`` slices ahead of each, with their ``slice``.
    A replayed batch replaces its own rows. Rows whose slice is null are left out. Only slice numbers
    reach Spark's driver: one for each hour or position range in the batch.
    """
    rows = batch.withColumn("slice", slice_no).where("slice IS NOT NULL")
    touched = [row[0] for row in rows.select("slice").distinct().collect()]
    if not touched:
        return rows, []
    write_slices(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, "slice", "batch_id")
    slices = sorted({s + i for s in touched for i in range(after + 1)})
    needed = sorted({s - i for s in slices for i in range(before + 1)})
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return read_slices(batch.sparkSession, path, schema, needed), slices


def results_by_slice(stream: DataFrame, base: str, slice_no: Column, compute: Callable[[DataFrame], DataFrame],
                     before: int = 0, after: int = 0) -> DataFrame:
    """Run ``stream`` to its end and return the newest results of each slice, with its number.

    ``compute`` turns stored rows into results with a ``slice`` column. Every batch also writes a row
    with nothing but the slice number for each slice that it computed, so that results which no
    longer hold are replaced even if nothing takes their place; callers filter these rows out.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows, slices = rows_around(batch, batch_id, f"{base}/rows", slice_no, before, after)
        computed = batch.sparkSession.createDataFrame([(s,) for s in slices or [_NO_SLICE]], "slice bigint")
        results = compute(rows).where(F.col("slice").isin(slices))
        write_slices(results.unionByName(computed, allowMissingColumns=True), f"{base}/results", "slice")

    run_stream(stream, f"{base}/_checkpoint", foreach_batch=write)
    return stream.sparkSession.read.parquet(f"{base}/results").withColumn("slice", F.col("slice").cast("bigint"))
