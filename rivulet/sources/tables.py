"""Declared schemas of the input tables and their batch and stream readers.

Every reader applies a declared schema instead of inferring one, so a changed file
fails loudly and a stream can start before any file exists. Each table is
``<name>.parquet`` in a data folder: one Parquet file, or a folder of them as Spark writes it.
Streams read everything of the name pattern ``<name>*.parquet``, so more files or folders
of such names, and more files in these folders, are picked up as new micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Declared schemas (Spark DDL) of the raw tables.
SCHEMAS: dict[str, str] = {
    "order_log": "order_id bigint, user_id int, product string, amount int, "
                 "ts timestamp_ntz, ingest_ts timestamp_ntz",
    "user_visits": "visit_id bigint, uid int, name string, ts timestamp_ntz",
    "account_txns": "txn_id bigint, account_id bigint, amount double, ts timestamp_ntz",
    "text_lines": "line_id bigint, line string, ingest_ts timestamp_ntz",
    "score_changes": "seq bigint, name string, score int, kind string, event_time timestamp_ntz",
    "score_upserts": "seq bigint, name string, score int, kind string, event_time timestamp_ntz",
    "binlog_changes": "pos bigint, topic string, op string, ts_ms bigint, before string, after string",
    "bus_messages": "msg_offset bigint, msg_key string, msg_value string, msg_ts timestamp_ntz",
}


#: Files that a stream takes into one micro-batch unless told otherwise: a backlog is worked off in
#: steps of some hundred GB at usual file sizes.
FILES_PER_BATCH = 1000

#: A file source forgets, and never reads, files this much older than the newest one it has seen.
OLDEST_FILE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Bounded read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of one table: every file named ``<name>*.parquet``, or in a folder of such a name, is new input."""
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH).option("maxFileAge", OLDEST_FILE)
            .parquet(f"{data_dir.rstrip('/')}/{name}*.parquet"))
