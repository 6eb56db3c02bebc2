"""Change-data-capture jobs: SQL comparisons, a hand-built feed, batch splits and replays."""

from __future__ import annotations

import json
import shutil
import tempfile

import pytest

from rivulet.operators.cdc import row_versions
from rivulet.plans import cdc
from tests.frames import assert_same_rows
from tests.splits import split_table

CASES = [
    (cdc.cdc_normalize, cdc.CDC_NORMALIZE_SQL, ("data",)),
    (cdc.cdc_feed_ingest, cdc.CDC_FEED_INGEST_SQL, ()),
    (cdc.cdc_snapshot_table, cdc.CDC_SNAPSHOT_SQL, ()),
    (cdc.cdc_changelog, cdc.CDC_CHANGELOG_SQL, ()),
    (cdc.cdc_row_history, cdc.CDC_ROW_HISTORY_SQL, ()),
    (cdc.cdc_insert_replication, cdc.CDC_INSERT_REPLICATION_SQL, ()),
    (cdc.cdc_mirror, cdc.CDC_MIRROR_SQL, ()),
    (cdc.cdc_mirror_name_counts, cdc.CDC_MIRROR_NAME_COUNTS_SQL, ()),
    (cdc.cdc_multi_table_mirror, cdc.CDC_MULTI_TABLE_MIRROR_SQL, ("row",)),
]


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, json_cols):
    assert_same_rows(job(spark, sf001), sql, sf001, json_cols=json_cols)


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql, json_cols):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), sql, odd, json_cols=json_cols)


def test_normalized_data_drops_nulls(spark, sf001):
    rows = cdc.cdc_normalize(spark, sf001).where("data IS NOT NULL").collect()
    assert rows and all(None not in json.loads(r.data).values() for r in rows)
    assert cdc.cdc_normalize(spark, sf001).where("type = 'delete' AND data IS NOT NULL").count() == 0


@pytest.mark.parametrize("job,sql", [(cdc.cdc_mirror, cdc.CDC_MIRROR_SQL),
                                     (cdc.cdc_multi_table_mirror, cdc.CDC_MULTI_TABLE_MIRROR_SQL)])
def test_mirror_over_batches(spark, sf001, job, sql):
    split = split_table(sf001, "binlog_changes", 5, order_by="pos")
    json_cols = ("row",) if job is cdc.cdc_multi_table_mirror else ()
    assert_same_rows(job(spark, split, files_per_batch=1), sql, sf001, json_cols=json_cols)


def test_mirror_ignores_replayed_old_changes(spark, sf001, scratch_dir):
    split = split_table(sf001, "binlog_changes", 4, order_by="pos")
    out = f"{scratch_dir}/mirror"
    cdc.cdc_mirror(spark, split, out, files_per_batch=1)
    # Redeliver the oldest part as a new file: older changes must not revive deleted rows.
    shutil.copy(f"{split}/binlog_changes_000.parquet", f"{split}/binlog_changes_900.parquet")
    again = cdc.cdc_mirror(spark, split, out, files_per_batch=1)
    assert_same_rows(again, cdc.CDC_MIRROR_SQL, sf001)


def test_insert_replication_restart_appends_nothing_twice(spark, sf0001, scratch_dir):
    first = cdc.cdc_insert_replication(spark, sf0001, scratch_dir).count()
    assert cdc.cdc_insert_replication(spark, sf0001, scratch_dir).count() == first


def _feed_rows():
    # A made-up change feed in the shape of the raw table.
    def after(i, name):
        return json.dumps({"id": i, "name": name, "description": None})
    return [
        (1, "s1.test.test_cdc", "r", 0, None, after(1, "one")),
        (2, "s1.test.test_cdc", "c", 1, None, after(2, "two")),
        (3, "s1.test.test_cdc", "u", 2, after(2, "two"), after(2, "TWO")),
        (4, "s1.test.test_cdc", "c", 3, None, after(3, "three")),
        (5, "s1.test.test_cdc", "d", 4, after(3, "three"), None),
        (6, "s1.test.test_cdc", None, 4, after(3, "three"), None),
        (7, "s1.other.test_cdc", "c", 5, None, after(4, "four")),
        (8, "__heartbeat.s1", None, 6, None, None),
    ]


def test_hand_built_feed(spark):
    folder = tempfile.mkdtemp(prefix="rivulet-feed-")
    spark.createDataFrame(_feed_rows(), "pos bigint, topic string, op string, ts_ms bigint, "
                          "before string, after string").toPandas().to_parquet(
        f"{folder}/binlog_changes.parquet")
    inserts = sorted(map(tuple, cdc.cdc_insert_replication(spark, folder).collect()))
    assert inserts == [(2, "two", None), (3, "three", None)]
    mirror = sorted(map(tuple, cdc.cdc_mirror(spark, folder).collect()))
    assert mirror == [(1, "one", None), (2, "TWO", None)]
    normalized = {r.pos: r for r in cdc.cdc_normalize(spark, folder).collect()}
    assert set(normalized) == {1, 2, 3, 4, 5, 7}
    assert normalized[5].type == "delete" and normalized[5].data is None
    assert json.loads(normalized[1].data) == {"id": 1, "name": "one"}
    assert normalized[2].type == "insert" and normalized[1].type == "read"


def test_name_counts_drop_emptied_buckets(spark):
    # A made-up feed: two rows are created in one batch and both deleted in the next.
    folder = tempfile.mkdtemp(prefix="rivulet-feed-")
    schema = "pos bigint, topic string, op string, ts_ms bigint, before string, after string"

    def img(i, name):
        return json.dumps({"id": i, "name": name, "description": "d"})
    first = [(1, "s.test.test_cdc", "c", 0, None, img(1, "x")),
             (2, "s.test.test_cdc", "c", 0, None, img(2, "y"))]
    second = [(3, "s.test.test_cdc", "d", 1, img(1, "x"), None),
              (4, "s.test.test_cdc", "u", 1, img(2, "y"), img(2, "z"))]
    for i, rows in enumerate([first, second]):
        tmp = tempfile.mkdtemp()
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp}/x")
        import glob
        shutil.copy(glob.glob(f"{tmp}/x/part-*.parquet")[0], f"{folder}/binlog_changes_{i}.parquet")
    got = cdc.cdc_mirror_name_counts(spark, folder, files_per_batch=1)
    assert sorted(map(tuple, got.collect())) == [("z", 1)]


def test_row_history_follows_moved_and_returning_ids(spark):
    def change(pos, op, before, after):
        image = [None if i is None else json.dumps({"id": i, "name": f"n{pos}"}) for i in (before, after)]
        return (pos, op, pos * 1000, *image, "test", "test_cdc")

    changes = [change(1, "r", None, 1), change(2, "u", 1, 1.0), change(70_000, "u", 1, 2), change(70_001, "d", 2, None),
               change(70_001, "d", 2, None), change(200_000, "c", None, 2), change(200_001, "u", 2, None)]
    df = spark.createDataFrame(changes, "pos bigint, op string, ts_ms bigint, before string, after string, "
                                        "`database` string, `table` string")
    rows = row_versions(df, cdc.TEST_CDC_SCHEMA, cdc.TEST_CDC_COLUMNS).collect()
    assert sorted((r.from_pos, r.id, r.name, r.to_pos) for r in rows) == [
        (1, 1, "n1", 2), (2, 1, "n2", 70_000), (70_000, 2, "n70000", 70_001), (200_000, 2, "n200000", None)]


def test_mirror_reads_its_newest_version_only(spark, scratch_dir, monkeypatch):
    from rivulet.streaming import latest
    monkeypatch.setattr(latest, "MERGE_EVERY", 3)
    schema = "id int, pos bigint, present boolean, name string"

    def follow(*batches: tuple[int, list[tuple]]) -> list[tuple]:
        table = latest.KeyedTable(spark, scratch_dir, schema, ["id"], "pos")
        for batch_id, rows in batches:
            table.write(spark.createDataFrame(rows, schema), batch_id)
        rows = table.read()
        assert len({path.split("version=")[1].split("/")[0] for path in rows.inputFiles()}) == 1
        return sorted((r.id, r.name) for r in rows.collect())

    assert follow((0, [(1, 1, True, "a"), (2, 2, True, "b")]), (1, [(2, 5, False, None)])) == [(1, "a")]
    # A restart that writes batch 1 again, then an older change of a deleted row, and one of a present row.
    assert follow((1, [(2, 5, False, None)]), (2, [(2, 3, True, "old"), (1, 0, True, "older")])) == [(1, "a")]
    assert follow((3, [(1, 7, True, "A"), (3, 6, True, "")]), (4, [(2, 8, True, "back")]), (5, [(3, 2, False, None)])) == [
        (1, "A"), (2, "back"), (3, "")]
