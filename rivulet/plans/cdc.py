"""Change-data-capture jobs over the raw change feed (``binlog_changes``).

The feed interleaves several servers; topics name ``<server>.<database>.<table>``.
Jobs that read the feed "as a stream" run a Structured Streaming query over every file
available now into a checkpointed sink and return the sink table, so rerunning them
with the same ``output`` resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.cdc import image_struct
from rivulet.operators import cdc
from rivulet.session import work_path
from rivulet.sinks.tables import write_table
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.latest import latest_rows
from rivulet.streaming.runner import run_stream

#: Row schema of the replicated source table ``test.test_cdc``.
TEST_CDC_SCHEMA = "id int, name string, description string"
TEST_CDC_COLUMNS = ["id", "name", "description"]


def _deliver(df: DataFrame, output: str | None) -> DataFrame:
    return write_table(df, output) if output else df


def _feed(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return stream_table(spark, data_dir, "binlog_changes", files_per_batch)


def cdc_normalize(spark: SparkSession, data_dir: str, output: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Normalize every change record to database, table, operation type and after-image JSON.

    Reads the feed as a stream; heartbeats and tombstones are skipped, repeated
    deliveries kept. Null fields are left out of ``data``; a delete has no ``data``.
    """
    base = output or work_path(spark, "cdc_normalize")
    run_stream(cdc.normalize(_feed(spark, data_dir, files_per_batch)),
               f"{base}/_checkpoint", f"{base}/table")
    return spark.read.parquet(f"{base}/table")


def cdc_feed_ingest(spark: SparkSession, data_dir: str, output: str | None = None,
                    set_aside: str | None = None) -> DataFrame:
    """Land the raw feed as a typed change table, one row per change.

    Heartbeats and tombstones go to the table ``set_aside``; repeated deliveries of a position
    count once. Without paths, both tables are written to a fresh work folder.
    """
    raw = read_table(spark, data_dir, "binlog_changes")
    base = work_path(spark, "cdc_feed_ingest")
    write_table(cdc.split_changes(raw)[1], set_aside or f"{base}/set_aside")
    return write_table(cdc.typed_feed(raw), output or f"{base}/changes")


def _test_cdc_changes(raw: DataFrame) -> DataFrame:
    return cdc.changes_of(raw, "test", "test_cdc")


def cdc_snapshot_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The initial snapshot of ``test.test_cdc``: its snapshot-read rows, once per position."""
    changes = _test_cdc_changes(read_table(spark, data_dir, "binlog_changes"))
    snapshot = changes.where(F.col("op") == "r").dropDuplicates(["pos"])
    parsed = image_struct("after", TEST_CDC_SCHEMA)
    return _deliver(snapshot.select(*[parsed[c].alias(c) for c in TEST_CDC_COLUMNS]), output)


def cdc_changelog(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Changes of ``test.test_cdc`` as ``+I``/``-U``/``+U``/``-D`` rows ordered by position."""
    changes = _test_cdc_changes(read_table(spark, data_dir, "binlog_changes")).dropDuplicates(["pos"])
    return _deliver(cdc.to_changelog(changes, TEST_CDC_SCHEMA, TEST_CDC_COLUMNS), output)


def cdc_row_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every version of every row of ``test.test_cdc``, with the time span in which it was valid."""
    changes = _test_cdc_changes(read_table(spark, data_dir, "binlog_changes"))
    return _deliver(cdc.row_versions(changes, TEST_CDC_SCHEMA, TEST_CDC_COLUMNS), output)


def cdc_insert_replication(spark: SparkSession, data_dir: str, output: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Append every insert of ``test.test_cdc`` to an analytic table of id, name, description.

    Snapshot reads, updates and deletes are ignored; each insert record is appended,
    a redelivered one again. The Parquet sink commits each micro-batch once, so a
    restart from the checkpoint never appends a committed batch twice.
    """
    base = output or work_path(spark, "cdc_insert_replication")
    inserts = _test_cdc_changes(_feed(spark, data_dir, files_per_batch)).where(F.col("op") == "c")
    parsed = image_struct("after", TEST_CDC_SCHEMA)
    rows = inserts.select(*[parsed[c].alias(c) for c in TEST_CDC_COLUMNS])
    run_stream(rows, f"{base}/_checkpoint", f"{base}/table")
    return spark.read.parquet(f"{base}/table")


def mirror_feed(feed: DataFrame, base: str, only_table: tuple[str, str] | None) -> DataFrame:
    """Maintain the latest state of every key in the feed's tables under ``base``; returns the present rows.

    Key events resolve by log position, with delete markers kept, so snapshot rows, later
    changes and replays give the same state whatever order the batches come in.
    """
    changes = cdc.changes_of(feed, *only_table) if only_table else cdc.split_changes(feed)[0]
    return latest_rows(cdc.key_events(changes), base, ["database", "table", "id"], "pos", ["after"])


def cdc_mirror(spark: SparkSession, data_dir: str, output: str | None = None,
               files_per_batch: int | None = None) -> DataFrame:
    """Keep a table keyed by id equal to the source table ``test.test_cdc``."""
    base = output or work_path(spark, "cdc_mirror")
    state = mirror_feed(_feed(spark, data_dir, files_per_batch), base, ("test", "test_cdc"))
    return cdc.mirror_rows(state, TEST_CDC_SCHEMA, TEST_CDC_COLUMNS)


def cdc_mirror_name_counts(spark: SparkSession, data_dir: str, output: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Live rows per name in the mirrored ``test.test_cdc``; null names form one group.

    An update or delete replaces its key's row in the mirror, so it leaves the old name's count.
    """
    base = output or work_path(spark, "cdc_mirror_name_counts")
    state = mirror_feed(_feed(spark, data_dir, files_per_batch), base, ("test", "test_cdc"))
    return (cdc.mirror_rows(state, TEST_CDC_SCHEMA, ["name"])
            .groupBy("name").agg(F.count("*").alias("row_count")))


def cdc_multi_table_mirror(spark: SparkSession, data_dir: str, output: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Mirror every table of every database at once, rows kept as their JSON after-images."""
    base = output or work_path(spark, "cdc_multi_table_mirror")
    state = mirror_feed(_feed(spark, data_dir, files_per_batch), base, None)
    return state.select("database", "table", "id", F.col("after").alias("row"))


# The same results as plain SQL over the raw tables (DuckDB dialect), used by the tests.

_CHANGES = """
WITH changes AS (
  SELECT *, split_part(topic, '.', 1) AS server, split_part(topic, '.', 2) AS db,
         split_part(topic, '.', 3) AS tbl
  FROM binlog_changes WHERE len(string_split(topic, '.')) >= 3 AND op IS NOT NULL),
distinct_changes AS (SELECT DISTINCT * FROM changes)
"""

CDC_NORMALIZE_SQL = _CHANGES + """
SELECT pos, db AS "database", tbl AS "table",
       CASE op WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete'
               WHEN 'r' THEN 'read' END AS type,
       CASE WHEN after IS NOT NULL THEN
         (SELECT coalesce(json_group_object(key, value), '{}') FROM json_each(after)
          WHERE json_type(value) <> 'NULL') END AS data
FROM changes
"""

CDC_FEED_INGEST_SQL = _CHANGES + """
SELECT pos, server, db AS "database", tbl AS "table", op,
       make_timestamp(ts_ms * 1000) AS commit_ts, before, after
FROM distinct_changes
"""

CDC_SNAPSHOT_SQL = _CHANGES + """
SELECT CAST(after ->> 'id' AS INTEGER) AS id, after ->> 'name' AS name,
       after ->> 'description' AS description
FROM distinct_changes WHERE op = 'r' AND db = 'test' AND tbl = 'test_cdc'
"""

CDC_CHANGELOG_SQL = _CHANGES + """,
t AS (SELECT * FROM distinct_changes WHERE db = 'test' AND tbl = 'test_cdc')
SELECT CAST(after ->> 'id' AS INTEGER) AS id, after ->> 'name' AS name,
       after ->> 'description' AS description, '+I' AS _op, pos AS _seq
  FROM t WHERE op IN ('r', 'c')
UNION ALL SELECT CAST(before ->> 'id' AS INTEGER), before ->> 'name', before ->> 'description',
       '-U', pos FROM t WHERE op = 'u'
UNION ALL SELECT CAST(after ->> 'id' AS INTEGER), after ->> 'name', after ->> 'description',
       '+U', pos FROM t WHERE op = 'u'
UNION ALL SELECT CAST(before ->> 'id' AS INTEGER), before ->> 'name', before ->> 'description',
       '-D', pos FROM t WHERE op = 'd'
"""

CDC_ROW_HISTORY_SQL = _CHANGES + """,
t AS (SELECT op, pos, ts_ms, after, CAST(CAST(before ->> 'id' AS DOUBLE) AS INTEGER) AS old_id,
             CAST(CAST(after ->> 'id' AS DOUBLE) AS INTEGER) AS new_id
      FROM distinct_changes WHERE db = 'test' AND tbl = 'test_cdc'),
events AS (
  SELECT new_id AS id, pos, ts_ms, true AS opens, after FROM t WHERE op <> 'd' AND new_id IS NOT NULL
  UNION ALL SELECT old_id, pos, ts_ms, false, NULL FROM t
   WHERE (op = 'd' AND old_id IS NOT NULL) OR (op = 'u' AND old_id <> new_id)),
spans AS (SELECT *, lead(pos) OVER w AS to_pos, lead(ts_ms) OVER w AS to_ms FROM events
          WINDOW w AS (PARTITION BY id ORDER BY pos))
SELECT id, after ->> 'name' AS name, after ->> 'description' AS description, pos AS from_pos, to_pos,
       make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(to_ms * 1000) AS valid_to
FROM spans WHERE opens
"""

CDC_INSERT_REPLICATION_SQL = _CHANGES + """
SELECT CAST(after ->> 'id' AS INTEGER) AS id, after ->> 'name' AS name,
       after ->> 'description' AS description
FROM changes WHERE op = 'c' AND db = 'test' AND tbl = 'test_cdc'
"""

_KEY_STATE = _CHANGES + """,
events AS (
  SELECT db, tbl, CAST(after ->> 'id' AS BIGINT) AS id, pos, true AS present, after
    FROM distinct_changes WHERE op IN ('r', 'c', 'u')
  UNION ALL
  SELECT db, tbl, CAST(before ->> 'id' AS BIGINT), pos, false, NULL
    FROM distinct_changes
   WHERE op = 'd' OR (op = 'u' AND (before ->> 'id') IS DISTINCT FROM (after ->> 'id'))),
state AS (SELECT * FROM events WHERE id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY db, tbl, id ORDER BY pos DESC) = 1)
"""

CDC_MIRROR_SQL = _KEY_STATE + """
SELECT CAST(after ->> 'id' AS INTEGER) AS id, after ->> 'name' AS name,
       after ->> 'description' AS description
FROM state WHERE present AND db = 'test' AND tbl = 'test_cdc'
"""

CDC_MIRROR_NAME_COUNTS_SQL = _KEY_STATE + """
SELECT after ->> 'name' AS name, count(*) AS row_count
FROM state WHERE present AND db = 'test' AND tbl = 'test_cdc' GROUP BY 1
"""

CDC_MULTI_TABLE_MIRROR_SQL = _KEY_STATE + """
SELECT db AS "database", tbl AS "table", id, after AS row FROM state WHERE present
"""
