"""Other inputs: CSV order files, text-line folders, and a message-bus topic.

Each reader yields the same columns as the corresponding Parquet table, so every
operator and job runs unchanged on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import ntz_of_instant
from rivulet.sources.csv import read_csv
from rivulet.sources.tables import FILES_PER_BATCH, OLDEST_FILE

#: Declared schema of order CSV files: the columns the spend report reads.
ORDER_CSV_SCHEMA = "user_id int, product string, amount int, ts timestamp_ntz"

#: CSV as most tools write it: a quote inside a quoted value is doubled, backslashes are plain
#: characters, a value may span lines, and ``""`` is an empty text while nothing at all is null.
CSV_FORMAT = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n"}

#: What the reader puts for a missing value. With Spark's default, empty text, it takes ``""`` for null too.
_MISSING = "\u0000"


def read_orders_csv(spark: SparkSession, path: str, schema: str = ORDER_CSV_SCHEMA,
                    header: bool = False) -> DataFrame:
    """Bounded read of order CSV files with a declared schema; no inference. Large files are read by many tasks."""
    return read_csv(spark, path, schema, {**CSV_FORMAT, "nullValue": _MISSING}, header)


def stream_orders_csv(spark: SparkSession, path: str, schema: str = ORDER_CSV_SCHEMA,
                      header: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order CSV files arriving in a folder, read as a stream with a declared schema."""
    return (spark.readStream.schema(schema).options(**CSV_FORMAT, nullValue=_MISSING, header=header)
            .option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH).option("maxFileAge", OLDEST_FILE)
            .csv(path))


def stream_text_lines(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files arriving in a folder, one ``line`` per row with its arrival time.

    ``ingest_ts`` is the file's modification time (zone-less, UTC), the closest a file
    source has to a socket's arrival clock.
    """
    lines = (spark.readStream.format("text").option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
             .option("maxFileAge", OLDEST_FILE).load(path))
    return lines.select(F.col("value").alias("line"),
                        ntz_of_instant(F.col("_metadata.file_modification_time"))
                        .alias("ingest_ts"))


def stream_bus_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "earliest") -> DataFrame:
    """A message-bus topic (Kafka) as the ``bus_messages`` columns.

    Needs the Kafka connector on the classpath. Keys and values are read as UTF-8 text;
    ``msg_ts`` is the broker timestamp as a zone-less UTC time.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("offset").alias("msg_offset"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"),
                      ntz_of_instant(F.col("timestamp")).alias("msg_ts"))


def jdbc_snapshot_changelog(spark: SparkSession, url: str, table: str, columns: list[str],
                            partition_column: str | None = None, lower: int = 0, upper: int = 0,
                            partitions: int = 1, properties: dict[str, str] | None = None,
                            seq: int = -1) -> DataFrame:
    """A source table's current rows as the first part of its changelog.

    Rows are read over JDBC, split into ``partitions`` range reads on
    ``partition_column`` when given, and marked ``+I`` with ``_seq`` = ``seq``, below
    every change position, so the change feed applied after them always wins.
    """
    props = dict(properties or {})
    if partition_column:
        rows = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    else:
        rows = spark.read.jdbc(url, table, properties=props)
    return rows.select(*columns, F.lit("+I").alias("_op"), F.lit(seq).cast("bigint").alias("_seq"))
