"""A keyed table that follows a change stream.

The table is written in versions, each complete in itself. A micro-batch adds its latest row per key
to the change log; every ``MERGE_EVERY`` batches, and at the end of a run, the changes since the newest
version are merged into the next one. So reading the table costs its present size, not its history.
A version counts once Spark has marked its write as successful. That is one step, so readers see
either the old version or the new one, and a merge that failed is done again.

Deleted keys stay in a partition of their own, which readers of the table skip. Merging needs it: an
older change that arrives again must not bring its key back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import delete_path
from rivulet.sinks.tables import latest_per_key
from rivulet.streaming.runner import run_stream

MERGE_EVERY = 20


def _completed(spark: SparkSession, path: str, name: str) -> list[int]:
    """Numbers of the folders ``name=<number>`` below path whose write was successful."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(mark.getPath().getParent().getName().split("=")[1]) for mark in found or [])


class KeyedTable:
    """The latest row per key of all changes written so far, below the folder ``base``."""

    def __init__(self, spark: SparkSession, base: str, schema: str, keys: list[str], order_col: str):
        """schema: keys, order_col, ``present`` (false for a deletion) and the values."""
        self._spark, self._base, self._schema = spark, base, schema
        self._keys, self._order = keys, order_col
        self._made: list[str] = []

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self._keys, [self._order], [c for c in rows.columns if c not in self._keys])

    def _read(self, path: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(path)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Take up a micro-batch; one that is written again replaces itself."""
        if batch_id % MERGE_EVERY == 0:
            self._merge(batch_id, batch)
        else:
            path = f"{self._base}/changes/batch={batch_id}"
            self._latest(batch).write.mode("overwrite").parquet(path)
            self._made.append(path)

    def _merge(self, version: int, batch: DataFrame | None = None) -> None:
        """Write ``version``: the newest one before it with all later changes and the given batch."""
        before = [v for v in _completed(self._spark, f"{self._base}/table", "version") if v < version][-1:]
        since = [b for b in _completed(self._spark, f"{self._base}/changes", "batch")
                 if (before or [-1])[0] < b <= version - (batch is not None)]
        paths = [f"{self._base}/table/version={v}" for v in before] + [f"{self._base}/changes/batch={b}" for b in since]
        rows = reduce(DataFrame.unionByName, [self._read(p) for p in paths] + ([] if batch is None else [batch]))
        path = f"{self._base}/table/version={version}"
        self._latest(rows).write.mode("overwrite").partitionBy("present").parquet(path)
        for old in set(self._made) & set(paths):  # what this run wrote and now replaced
            delete_path(self._spark, old)
            self._made.remove(old)
        self._made.append(path)

    def read(self) -> DataFrame:
        """All present rows."""
        changes = _completed(self._spark, f"{self._base}/changes", "batch")
        versions = _completed(self._spark, f"{self._base}/table", "version")
        if changes and changes[-1] > (versions or [-1])[-1]:
            self._merge(changes[-1])
            versions.append(changes[-1])
        if not versions:
            return self._spark.createDataFrame([], self._schema)
        return self._read(f"{self._base}/table/version={versions[-1]}").where("present")


def latest_rows(changes: DataFrame, base: str, keys: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """Run ``changes`` to its end and return the present rows: of each key the one with the greatest ``order_col``.

    changes: the named columns and ``present``, which is false where a key was deleted. The result is
    the same in whatever order and batches the changes arrive, repeated ones included.
    """
    rows = changes.select(*keys, order_col, "present", *value_cols)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    table = KeyedTable(changes.sparkSession, f"{base}/latest", schema, keys, order_col)
    run_stream(rows, f"{base}/_checkpoint", foreach_batch=table.write)
    return table.read()
