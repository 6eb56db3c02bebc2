"""Word-count jobs over text lines (``text_lines``): batch, running, and per-minute windows.

Tokens are exploded with native generators and counted with a grouped count, which
Spark merges per task before the shuffle, so a very common word costs one row per
task. Long lines stay whole: every token of every line is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import space_tokens, word_tokens
from rivulet.functions.time import instant, ntz_of_instant
from rivulet.session import work_path
from rivulet.sinks.tables import batch_log_writer, latest_per_key, read_batch_log, write_table
from rivulet.sources.files import stream_text_lines
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.runner import run_stream


def _deliver(df: DataFrame, output: str | None) -> DataFrame:
    return write_table(df, output) if output else df


def count_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Word count of lower-cased word tokens: ``word, count``. Works on streams too."""
    words = lines.select(F.explode(word_tokens(line_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Batch word count over all text lines."""
    return _deliver(count_words(read_table(spark, data_dir, "text_lines")), output)


def word_tokens_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every word token with its line and 1-based position: the word count's flat-map step."""
    lines = read_table(spark, data_dir, "text_lines")
    tokens = lines.select("line_id", F.posexplode(word_tokens("line")).alias("pos", "token"))
    return _deliver(tokens.select("line_id", (F.col("pos") + 1).cast("int").alias("pos"), "token"),
                    output)


def space_tokens_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every single-space token with its line and 1-based position, empty tokens included."""
    lines = read_table(spark, data_dir, "text_lines")
    tokens = lines.select("line_id", F.posexplode(space_tokens("line")).alias("pos", "token"))
    return _deliver(tokens.select("line_id", (F.col("pos") + 1).cast("int").alias("pos"), "token"),
                    output)


def stream_word_count(spark: SparkSession, data_dir: str, output: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Running word count over text lines read as a stream; returns the final counts.

    Counts live in the streaming aggregate's state store. Each micro-batch's updated
    counts are written to a per-batch log (idempotent on replay), and the final table is
    the latest count per word. Restarting from the checkpoint resumes without counting
    a committed batch twice.
    """
    base = output or work_path(spark, "stream_word_count")
    counts = count_words(stream_table(spark, data_dir, "text_lines", files_per_batch))
    run_stream(counts, f"{base}/_checkpoint", output_mode="update",
               foreach_batch=batch_log_writer(f"{base}/updates"))
    log = read_batch_log(spark, f"{base}/updates", "word string, count bigint, batch_id bigint")
    return latest_per_key(log, ["word"], ["batch_id"], ["count"])


def count_space_words_per_window(lines: DataFrame, clock_col: str, size: str = "60 seconds") -> DataFrame:
    """Per-window count of single-space tokens, windows tumbling on an arrival clock.

    ``clock_col`` is a zone-less arrival time standing in for the wall clock, so a rerun
    gives the same windows. Columns: ``window_start, word, count``.
    """
    clocked = lines.select(instant(clock_col).alias("_clock"), F.explode(space_tokens("line")).alias("word"))
    counts = clocked.groupBy(F.window("_clock", size).alias("_w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(ntz_of_instant("_w.start").alias("window_start"), "word", "count")


def windowed_word_count(spark: SparkSession, data_dir: str, output: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Per-minute word count of the text-line stream split at single spaces.

    ``ingest_ts`` is the arrival clock. Each micro-batch writes the counts of its own lines under
    its batch id, and the result adds them up. So no line is too late for its window.
    """
    lines = stream_table(spark, data_dir, "text_lines", files_per_batch)
    return _words_per_minute(lines, output or work_path(spark, "windowed_word_count"))


def text_drop_word_count(spark: SparkSession, data_dir: str, output: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per-minute word count of text files dropped into the folder ``data_dir``, split at single spaces.

    A line arrives when its file was last modified. Rerunning with the same ``output`` counts only
    files that are new since, however old their time is.
    """
    lines = stream_text_lines(spark, data_dir, files_per_batch)
    return _words_per_minute(lines, output or work_path(spark, "text_drop_word_count"))


def _words_per_minute(lines: DataFrame, base: str) -> DataFrame:
    """Run a stream of lines with their ``ingest_ts`` to its end and add up all batches' counts."""
    write = batch_log_writer(f"{base}/counts")
    run_stream(lines, f"{base}/_checkpoint",
               foreach_batch=lambda batch, batch_id: write(count_space_words_per_window(batch, "ingest_ts"), batch_id))
    log = read_batch_log(lines.sparkSession, f"{base}/counts",
                         "window_start timestamp_ntz, word string, count bigint, batch_id bigint")
    return log.groupBy("window_start", "word").agg(F.sum("count").alias("count"))


# The same results as plain SQL over the raw tables (DuckDB dialect), used by the tests.

_WORD_TOKENS = "list_filter(regexp_split_to_array(lower(line), '[^a-z0-9_]+'), lambda x: x <> '')"
_SPACE_TOKENS = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
                 "ELSE string_split(rtrim(line, ' '), ' ') END")

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_WORD_TOKENS}) AS word FROM text_lines) GROUP BY 1
"""

WORD_TOKENS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT line_id, {_WORD_TOKENS} AS toks FROM text_lines)
"""

SPACE_TOKENS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT line_id, {_SPACE_TOKENS} AS toks FROM text_lines)
"""

WINDOWED_WORD_COUNT_SQL = f"""
SELECT make_timestamp((epoch_us(ingest_ts) // 60000000) * 60000000) AS window_start,
       word, count(*) AS count
FROM (SELECT ingest_ts, unnest({_SPACE_TOKENS}) AS word FROM text_lines) GROUP BY 1, 2
"""
