"""Run a streaming DataFrame over all input available now, into a sink with a checkpoint.

Every run keeps its state and commit log in ``checkpoint``; starting the same query
again with the same checkpoint resumes after the last committed micro-batch, so no
batch is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(stream: DataFrame, checkpoint: str, sink_path: str | None = None,
                 output_mode: str = "append", fmt: str = "parquet",
                 foreach_batch: Callable[[DataFrame, int], None] | None = None,
                 available_now: bool = True, processing_time: str | None = None,
                 query_name: str | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Start ``stream`` into a file sink (``sink_path``) or a ``foreach_batch`` function.

    A file sink gets a folder for each value of the columns ``partition_by``.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    if sink_path is None:
        raise ValueError("a file sink needs sink_path")
    return writer.partitionBy(*partition_by or []).format(fmt).start(sink_path)


def run_stream(stream: DataFrame, checkpoint: str, sink_path: str | None = None,
               output_mode: str = "append", fmt: str = "parquet",
               foreach_batch: Callable[[DataFrame, int], None] | None = None,
               query_name: str | None = None, settings: dict[str, str] | None = None,
               partition_by: list[str] | None = None) -> None:
    """Process everything available now, then stop; raises if the query failed.

    ``settings`` of the session hold for this query only, which takes them over as it starts.
    """
    conf = stream.sparkSession.conf
    before = {key: conf.get(key, None) for key in settings or {}}
    try:
        for key, value in (settings or {}).items():
            conf.set(key, value)
        query = start_stream(stream, checkpoint, sink_path, output_mode, fmt, foreach_batch,
                             available_now=True, query_name=query_name, partition_by=partition_by)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
