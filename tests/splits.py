"""Split a table into several Parquet files so a stream reads it as several micro-batches."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq


def split_table(data_dir: str, name: str, parts: int, order_by: str | None = None,
                also: tuple[str, ...] = ()) -> str:
    """Copy ``name`` into a new folder as ``parts`` files ``<name>_NNN.parquet``, in order,
    with the tables named in ``also`` copied whole beside it."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    if order_by:
        table = table.take(pc.sort_indices(table, sort_keys=[(order_by, "ascending")]))
    out = tempfile.mkdtemp(prefix=f"rivulet-split-{name}-")
    step = -(-table.num_rows // parts)
    start = time.time() - 3600
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = f"{out}/{name}_{i:03d}.parquet"
        pq.write_table(chunk, path)
        # A file stream reads files in modification-time order: make it the log order.
        os.utime(path, (start + i, start + i))
    for other in also:
        shutil.copy(f"{data_dir}/{other}.parquet", f"{out}/{other}.parquet")
    return out
