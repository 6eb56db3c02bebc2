"""Score changelog jobs: retract (``score_changes``) and upsert (``score_upserts``) logs,
and the running-total changelog of the order feed.

Rows sharing a ``seq`` are redelivered copies of one change; every job keeps one copy
with ``dropDuplicates(["seq"])``, an aggregate that merges copies map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import epoch_micros
from rivulet.operators import changelog as cl
from rivulet.sinks.tables import write_table
from rivulet.sources.tables import read_table


def _deliver(df: DataFrame, output: str | None) -> DataFrame:
    return write_table(df, output) if output else df


def score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retract score changelog, one row per change."""
    return read_table(spark, data_dir, "score_changes").dropDuplicates(["seq"])


def score_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upsert score changelog keyed by name, one row per change."""
    return read_table(spark, data_dir, "score_upserts").dropDuplicates(["seq"])


def retract_changelog_table(spark: SparkSession, data_dir: str,
                            output: str | None = None) -> DataFrame:
    """The multiset of (name, score) rows the retract changelog leaves, one row per copy."""
    return _deliver(cl.retract_table(score_changes(spark, data_dir), ["name", "score"]), output)


def retract_sum(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Sum of scores per name over the retract changelog; emptied names disappear."""
    return _deliver(cl.retract_sum(score_changes(spark, data_dir), "name", "score"), output)


def upsert_changelog_table(spark: SparkSession, data_dir: str,
                           output: str | None = None) -> DataFrame:
    """The table the upsert changelog describes: the last change per name wins."""
    return _deliver(cl.upsert_table(score_upserts(spark, data_dir), ["name"], ["score"]), output)


def upsert_sum(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Sum per name over the upsert changelog: a new score replaces the old one."""
    table = cl.upsert_table(score_upserts(spark, data_dir), ["name"], ["score"])
    result = table.groupBy("name").agg(F.sum("score").cast("bigint").alias("total"))
    return _deliver(result, output)


def upsert_to_retract_changelog(spark: SparkSession, data_dir: str,
                                output: str | None = None) -> DataFrame:
    """The upsert changelog with its before-images restored, as a retract changelog."""
    return _deliver(cl.upsert_to_retract(score_upserts(spark, data_dir), "name", "score"), output)


def retract_flag_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The score changelog as a boolean retract stream: true adds a row, false removes one."""
    flagged = cl.retract_flags(score_changes(spark, data_dir))
    return _deliver(flagged.select("_add", "name", "score", "seq"), output)


def retract_changelog_validate(spark: SparkSession, data_dir: str,
                               output: str | None = None) -> DataFrame:
    """Every change that breaks the retract changelog's rules, labelled by problem."""
    problems = cl.validate_retract(score_changes(spark, data_dir), ["name", "score"], "name")
    return _deliver(problems, output)


def retract_sum_changelog(spark: SparkSession, data_dir: str,
                          output: str | None = None) -> DataFrame:
    """The changelog of the per-name score sum over the retract changelog: ``+I`` when a
    name gains its first row, ``-D`` when it loses its last, ``-U``/``+U`` on a change."""
    result = cl.retract_sum_changelog(score_changes(spark, data_dir), "name", "score")
    return _deliver(result, output)


def upsert_sum_changelog(spark: SparkSession, data_dir: str,
                         output: str | None = None) -> DataFrame:
    """The changelog of the per-name score sum over the upsert changelog, before-images
    restored, so a replaced score leaves the sum before the new one enters it."""
    result = cl.upsert_sum_changelog(score_upserts(spark, data_dir), "name", "score")
    return _deliver(result, output)


def running_sum_changelog(spark: SparkSession, data_dir: str,
                          output: str | None = None) -> DataFrame:
    """Running order total per user as a changelog of every revision.

    Orders are insert-only and taken in arrival order (``ingest_ts``, then ``order_id``);
    each user's sequence is scanned in one-second slices of arrival time.
    """
    orders = read_table(spark, data_dir, "order_log")
    bucket = F.floor(epoch_micros("ingest_ts") / 1_000_000).cast("bigint")
    result = cl.running_sum_changelog(orders, "user_id", "amount", ["ingest_ts", "order_id"],
                                      bucket)
    return _deliver(result, output)


# The same results as plain SQL over the raw tables (DuckDB dialect), used by the tests.

_RETRACT_COUNTS = """
WITH c AS (SELECT DISTINCT seq, name, score, kind FROM score_changes),
d AS (SELECT *, CASE WHEN kind IN ('+I', '+U') THEN 1 WHEN kind IN ('-U', '-D') THEN -1
                     ELSE 0 END AS d FROM c),
s AS (SELECT *, sum(d) OVER (PARTITION BY name, score ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM d),
g AS (SELECT name, score, CAST(arg_max(s, seq) - least(min(s), 0) AS BIGINT) AS cnt
      FROM s GROUP BY ALL)
"""

RETRACT_TABLE_SQL = _RETRACT_COUNTS + """
SELECT name, score FROM (SELECT name, score, unnest(range(cnt)) FROM g WHERE cnt > 0)
"""

RETRACT_SUM_SQL = _RETRACT_COUNTS + """
SELECT name, CASE WHEN sum(cnt) FILTER (WHERE score IS NOT NULL) > 0
                  THEN CAST(sum(cnt * score) AS BIGINT) END AS total
FROM g WHERE cnt > 0 GROUP BY name
"""

_UPSERT_LAST = """
WITH c AS (SELECT DISTINCT seq, name, score, kind FROM score_upserts),
last AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq DESC) = 1)
"""

UPSERT_TABLE_SQL = _UPSERT_LAST + "SELECT name, score FROM last WHERE kind IN ('+I', '+U')"

UPSERT_SUM_SQL = _UPSERT_LAST + """
SELECT name, CAST(score AS BIGINT) AS total FROM last WHERE kind IN ('+I', '+U')
"""

UPSERT_TO_RETRACT_SQL = """
WITH c AS (SELECT DISTINCT seq, name, score, kind FROM score_upserts),
p AS (SELECT *, coalesce(lag(kind) OVER w IN ('+I', '+U'), false) AS pp, lag(score) OVER w AS ps
      FROM c WINDOW w AS (PARTITION BY name ORDER BY seq)),
e AS (SELECT *, CASE WHEN kind IN ('+I', '+U') AND NOT pp THEN 1
                     WHEN kind IN ('+I', '+U') AND pp AND score IS DISTINCT FROM ps THEN 2
                     WHEN kind = '-D' AND pp THEN 1 ELSE 0 END AS e FROM p),
f AS (SELECT *, coalesce(sum(e) OVER (PARTITION BY name ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS eb FROM e)
SELECT name, score, '+I' AS _op, CAST(eb + 1 AS BIGINT) AS _seq FROM f WHERE e = 1 AND kind <> '-D'
UNION ALL SELECT name, ps, '-D', eb + 1 FROM f WHERE e = 1 AND kind = '-D'
UNION ALL SELECT name, ps, '-U', eb + 1 FROM f WHERE e = 2
UNION ALL SELECT name, score, '+U', eb + 2 FROM f WHERE e = 2
"""

RETRACT_FLAGS_SQL = """
SELECT DISTINCT kind IN ('+I', '+U') AS _add, name, score, seq FROM score_changes
"""

RETRACT_VALIDATE_SQL = """
WITH c AS (SELECT DISTINCT seq, name, score, kind FROM score_changes),
d AS (SELECT *, CASE WHEN kind IN ('+I', '+U') THEN 1 WHEN kind IN ('-U', '-D') THEN -1
                     ELSE 0 END AS d FROM c),
s AS (SELECT *, sum(d) OVER (PARTITION BY name, score ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM d),
m AS (SELECT *, s - d AS sb,
             least(0, coalesce(min(s) OVER (PARTITION BY name, score ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS mb FROM s),
n AS (SELECT *, lead(kind) OVER o AS nk, lead(name) OVER o AS nn,
                lag(kind) OVER o AS pk, lag(name) OVER o AS pn
      FROM m WINDOW o AS (ORDER BY seq))
SELECT seq, name, kind, 'unknown_kind' AS problem FROM n
 WHERE kind NOT IN ('+I', '-U', '+U', '-D')
UNION ALL SELECT seq, name, kind, 'no_match' FROM n WHERE kind IN ('-U', '-D') AND sb - mb = 0
UNION ALL SELECT seq, name, kind, 'unpaired_update' FROM n
 WHERE (kind = '-U' AND NOT (coalesce(nk = '+U', false) AND coalesce(nn = name, false)))
    OR (kind = '+U' AND NOT (coalesce(pk = '-U', false) AND coalesce(pn = name, false)))
"""

RUNNING_SUM_CHANGELOG_SQL = """
WITH p AS (
  SELECT user_id, amount,
         count(*) OVER wb AS rows_b, count(amount) OVER wb AS nn_b,
         coalesce(sum(amount) OVER wb, 0) AS s_b, ingest_ts, order_id
  FROM order_log
  WINDOW wb AS (PARTITION BY user_id ORDER BY ingest_ts, order_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
e AS (SELECT *, CASE WHEN nn_b > 0 THEN s_b END AS tb,
             CASE WHEN nn_b + CAST(amount IS NOT NULL AS INTEGER) > 0
                  THEN s_b + coalesce(amount, 0) END AS ta,
             CASE WHEN rows_b = 0 THEN 1
                  WHEN amount IS NOT NULL AND (nn_b = 0 OR amount <> 0) THEN 2 ELSE 0 END AS e
      FROM p),
f AS (SELECT *, coalesce(sum(e) OVER (PARTITION BY user_id ORDER BY ingest_ts, order_id, rows_b
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS eb FROM e)
SELECT user_id, CAST(ta AS BIGINT) AS total, '+I' AS _op, CAST(eb + 1 AS BIGINT) AS _seq
  FROM f WHERE e = 1
UNION ALL SELECT user_id, tb, '-U', eb + 1 FROM f WHERE e = 2
UNION ALL SELECT user_id, ta, '+U', eb + 2 FROM f WHERE e = 2
"""


def _sum_changelog_sql(source: str, seq: str, kind: str) -> str:
    """Changelog of the per-name sum over a retract changelog held in CTE ``src``."""
    return source + f""",
d AS (SELECT name, score, {seq} AS q, CASE WHEN {kind} IN ('+I', '+U') THEN 1
                                         WHEN {kind} IN ('-U', '-D') THEN -1 ELSE 0 END AS d
      FROM src),
s AS (SELECT *, sum(d) OVER (PARTITION BY name, score ORDER BY q
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM d),
m AS (SELECT *, s - d AS sb,
             least(0, coalesce(min(s) OVER (PARTITION BY name, score ORDER BY q
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS mb FROM s),
x AS (SELECT *, CASE WHEN d = 1 THEN 1 WHEN d = -1 AND sb - mb > 0 THEN -1 ELSE 0 END AS eff,
             CASE WHEN score IS NOT NULL THEN 1 ELSE 0 END AS nn FROM m),
p AS (SELECT *, coalesce(sum(eff) OVER w, 0) AS rb, coalesce(sum(eff * nn) OVER w, 0) AS nb,
             coalesce(sum(eff * coalesce(score, 0)) OVER w, 0) AS tsb
      FROM x WINDOW w AS (PARTITION BY name ORDER BY q
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
r AS (SELECT *, rb + eff AS ra, CASE WHEN nb > 0 THEN tsb END AS tb,
             CASE WHEN nb + eff * nn > 0 THEN tsb + eff * coalesce(score, 0) END AS ta FROM p),
k AS (SELECT *, CASE WHEN rb = 0 AND ra > 0 THEN 'I' WHEN rb > 0 AND ra = 0 THEN 'D'
                     WHEN rb > 0 AND ra > 0 AND tb IS DISTINCT FROM ta THEN 'U' END AS kd FROM r),
f AS (SELECT *, coalesce(sum(CASE kd WHEN 'U' THEN 2 WHEN 'I' THEN 1 WHEN 'D' THEN 1 ELSE 0 END)
                OVER (PARTITION BY name ORDER BY q
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS eb FROM k)
SELECT name, CAST(ta AS BIGINT) AS total, '+I' AS _op, CAST(eb + 1 AS BIGINT) AS _seq
  FROM f WHERE kd = 'I'
UNION ALL SELECT name, tb, '-D', eb + 1 FROM f WHERE kd = 'D'
UNION ALL SELECT name, tb, '-U', eb + 1 FROM f WHERE kd = 'U'
UNION ALL SELECT name, ta, '+U', eb + 2 FROM f WHERE kd = 'U'
"""


RETRACT_SUM_CHANGELOG_SQL = _sum_changelog_sql(
    "WITH src AS (SELECT DISTINCT seq, name, score, kind FROM score_changes)", "seq", "kind")

UPSERT_SUM_CHANGELOG_SQL = _sum_changelog_sql(
    "WITH src AS (" + UPSERT_TO_RETRACT_SQL + ")", "_seq", "_op")
