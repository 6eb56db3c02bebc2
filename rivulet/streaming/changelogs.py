"""Running sums on a stream, with every revision emitted, kept in Spark's state store.

Each key has four numbers of state: its rows, its non-null values, their sum, and the changes emitted
so far. Spark keeps them with the stream's checkpoint, so a replayed micro-batch starts from the state
before it and emits the same changes again, and the sink's own log keeps them once.

A key's rows of one micro-batch meet in one task, because each revision builds on the one before. They
are held as plain numbers, so a user with a third of all rows costs that task 24 bytes for each of the
user's rows in the batch, and no more however long the stream runs. Smaller batches bound it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: The state store that Spark needs for keyed processors. Set it when the stream starts.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}

#: Changes passed on at once.
_CHANGES = 1 << 18


def revisions(values: np.ndarray, known: np.ndarray, rows: int, numbers: int, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The changes that a key's next rows make to its running sum: total, whether it is null, and kind.

    values: the rows' numbers in order, 0 where not ``known``. The rest is the key's state before them.
    The first row of all inserts the total; later ones replace it if they change it. Null and 0 differ.
    """
    after, seen = total + np.cumsum(values), numbers + np.cumsum(known)
    before, seen_before = after - values, seen - known
    times = np.where(known & ((values != 0) | (seen_before == 0)), 2, 0)
    if rows == 0 and len(times):
        times[0] = 1
    row = np.repeat(np.arange(len(values)), times)
    old = np.zeros(len(row), bool)
    old[:-1] = row[1:] == row[:-1]
    kinds = np.where(old, "-U", "+U").astype(object)
    if rows == 0 and len(kinds):
        kinds[0] = "+I"
    return np.where(old, before[row], after[row]), np.where(old, seen_before[row], seen[row]) == 0, kinds


class RunningSum(StatefulProcessor):
    """Emits the revisions of each key's running sum. Rows: the key, ``value`` and the order columns."""

    def __init__(self, key: str, order: list[str]):
        self._key, self._order = key, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState("running_sum", "rows bigint, numbers bigint, total bigint, emitted bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        parts = [[part[name].to_numpy(np.int64) for name in ("known", "value", *self._order)] for part in rows]
        known, values, *order = (np.concatenate(columns) for columns in zip(*parts))
        places = np.lexsort(order[::-1])
        known, values = known[places], values[places]
        count, numbers, total, emitted = self._state.get() or (0, 0, 0, 0)
        totals, null, kinds = revisions(values, known.astype(bool), count, numbers, total)
        self._state.update((count + len(values), numbers + int(known.sum()), total + int(values.sum()), emitted + len(totals)))
        for low in range(0, len(totals), _CHANGES):
            part = slice(low, low + _CHANGES)
            numbered = np.arange(low, low + len(totals[part])) + emitted + 1
            yield pd.DataFrame({self._key: key[0], "total": pd.arrays.IntegerArray(totals[part], null[part]),
                                "_op": kinds[part], "_seq": numbered})

    def close(self) -> None:
        pass


def running_sum_changes(rows: DataFrame, key: str, value: str, order: list[str]) -> DataFrame:
    """The changelog of each key's running sum over a stream: key, total, _op, _seq.

    order: integer columns that order a key's rows within a micro-batch; the batches themselves must
    follow it. Rows that are equal in all of them may come in either order, so they should be copies.
    _seq numbers a key's changes from 1. Start the stream with the settings in ``STATE_STORE``.
    """
    kind = rows.schema[key].dataType.simpleString()
    numbers = rows.select(key, F.col(value).isNotNull().cast("bigint").alias("known"),
                          F.coalesce(F.col(value).cast("bigint"), F.lit(0)).alias("value"), *order)
    return numbers.groupBy(key).transformWithStateInPandas(
        RunningSum(key, order), f"{key} {kind}, total bigint, _op string, _seq bigint", "Append", "None")
