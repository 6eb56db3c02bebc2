"""Schema-shaping jobs: views, positional renames, declared schemas, struct and time columns.

These are projections: Catalyst collapses the views and selects into one scan that
reads only the columns used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.shaping import not_null
from rivulet.functions.time import epoch_millis, instant, to_millisecond
from rivulet.session import work_path
from rivulet.sinks.tables import write_table
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.runner import run_stream


def _deliver(df: DataFrame, output: str | None) -> DataFrame:
    return write_table(df, output) if output else df


def _view_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def upper_names(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Visitor names read as a stream, named as a view and upper-cased by a SQL query.

    Upper-casing is full Unicode (``ß`` becomes ``SS``); nothing is trimmed. The result
    is emitted as an insert-only stream into the sink table, which is returned.
    """
    view = _view_name("visits")
    stream_table(spark, data_dir, "user_visits").createOrReplaceTempView(view)
    result = spark.sql(f"SELECT visit_id, upper(name) AS upper_name FROM {view}")
    base = output or work_path(spark, "upper_names")
    run_stream(result, f"{base}/_checkpoint", f"{base}/table")
    spark.catalog.dropTempView(view)
    return spark.read.parquet(f"{base}/table")


def rename_view(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Visits as a view with a declared schema (non-nullable id), renamed by position."""
    visits = read_table(spark, data_dir, "user_visits")
    declared = visits.select(not_null("visit_id", "bigint", "visit_id"),
                             F.col("name").cast("string"))
    view = _view_name("visits_declared")
    declared.createOrReplaceTempView(view)
    return _deliver(spark.table(view).toDF("id", "name"), output)


def struct_column(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each score change's name and score as one nested record column ``user``."""
    changes = read_table(spark, data_dir, "score_changes")
    return _deliver(changes.select(F.struct("name", "score").alias("user")), output)


def declare_score_events(changes: DataFrame, watermark_delay: str = "10 seconds") -> DataFrame:
    """Score rows with computed time columns, ``event_time`` first.

    ``rowtime`` is ``event_time`` cut to milliseconds as an instant (UTC), carrying an
    event-time watermark of ``watermark_delay``; ``event_ms`` is epoch milliseconds;
    ``proc_time`` is the processing time.
    """
    declared = changes.select(
        "event_time", "name", "score",
        instant(to_millisecond("event_time")).alias("rowtime"),
        epoch_millis("event_time").alias("event_ms"),
        F.current_timestamp().alias("proc_time"))
    return declared.withWatermark("rowtime", watermark_delay)


def declared_schema_view(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """A declared table over score events with millisecond rowtime, epoch ms and proc_time."""
    view = _view_name("score_events")
    declare_score_events(read_table(spark, data_dir, "score_changes")).createOrReplaceTempView(view)
    return _deliver(spark.table(view), output)


def rowtime_to_metadata(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Score rows as an insert-only changelog with event time moved into ``_rowtime``."""
    changes = read_table(spark, data_dir, "score_changes")
    result = changes.select("name", "score", F.col("event_time").alias("_rowtime"),
                            F.lit("+I").alias("_op"))
    return _deliver(result, output)


RENAME_VIEW_SQL = "SELECT visit_id AS id, name FROM user_visits"

STRUCT_COLUMN_SQL = "SELECT {'name': name, 'score': score} AS \"user\" FROM score_changes"

ROWTIME_TO_METADATA_SQL = """
SELECT name, score, event_time AS _rowtime, '+I' AS _op FROM score_changes
"""
