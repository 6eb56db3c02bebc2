"""Cut a plan's lineage where its result is read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.session import checkpoint_root


def staged(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared folder of ``spark.checkpoint.dir``.

    All executors can read it, so a lost one costs no recomputation. Spark deletes the files
    once nothing refers to them if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
