"""Session helpers: a configured SparkSession and the shared work folder for stream state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every rivulet job assumes: adaptive execution for skew and partition
#: coalescing, UTC as the session zone so zone-less times read as UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rivulet",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with rivulet's defaults applied on top of the cluster's."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or a directory set on the SparkContext).
    On a local master with neither set, a folder in the warehouse is registered as the
    session's checkpoint directory; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_rivulet")
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; streaming jobs keep their state and output "
        "under it, so it must name a folder every executor can reach")


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


#: Tables that :func:`stage` wrote in this process.
_staged: list[str] = []


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once under the checkpoint root and continue from the written table.

    Spark plans a DataFrame as a tree, so a result used by two branches (rows and their
    per-bucket summary) is computed twice, and operators nested k deep would compute
    their input 2^k times. Staging cuts the lineage: the input is computed and shuffled
    once, and a lost executor re-reads the table instead of recomputing the chain.
    Results are read from these tables, so they stay until :func:`drop_staged`.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    _staged.append(path)
    return spark.read.parquet(path)


def delete_path(spark: SparkSession, name: str) -> None:
    """Delete a folder that this process wrote."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def drop_staged(spark: SparkSession) -> None:
    """Delete the tables that :func:`stage` wrote in this process, once all results are written or read."""
    while _staged:
        delete_path(spark, _staged.pop())
