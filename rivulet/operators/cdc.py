"""Change-data-capture operators over a raw row-change feed.

All work is native column expressions: the topic is split with ``split``, images are
parsed with ``from_json`` or the variant type, and per-key state is resolved with
``max_by`` over the log position, so the same code runs on a bounded feed and on a
stream, and a key updated very often merges map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.cdc import (UPSERT_OPS, image_field, image_struct, image_without_nulls, is_change,
                                   op_name, topic_part)
from rivulet.functions.time import ntz_from_millis
from rivulet.operators.scan import neighbour, seq_bucket


def with_topic(raw: DataFrame, topic: str = "topic") -> DataFrame:
    """Add ``server``, ``database`` and ``table`` from the topic's three parts."""
    return raw.select("*", topic_part(topic, 0).alias("server"),
                      topic_part(topic, 1).alias("database"),
                      topic_part(topic, 2).alias("table"))


def split_changes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changes, set-aside rows): heartbeats and tombstones are not changes."""
    change = is_change("topic", "op")
    return with_topic(raw.where(change)), raw.where(~change)


def changes_of(raw: DataFrame, database: str, table: str) -> DataFrame:
    """The changes of one source table, on any server.

    The filter on the topic's parts runs before any image is parsed.
    """
    changes, _ = split_changes(raw)
    return changes.where((F.col("database") == database) & (F.col("table") == table))


def normalize(raw: DataFrame) -> DataFrame:
    """Normalize each change to ``pos, database, table, type, data``.

    ``data`` is the after-image as JSON with its null fields left out, null when there is
    no after-image (so a normalized delete carries no key). Repeated deliveries are kept.
    """
    changes, _ = split_changes(raw)
    return changes.select("pos", "database", "table", op_name("op").alias("type"),
                          image_without_nulls("after").alias("data"))


def typed_feed(raw: DataFrame) -> DataFrame:
    """One typed row per distinct change: ``pos, server, database, table, op, commit_ts,
    before, after``, the commit time as a zone-less UTC time."""
    changes, _ = split_changes(raw)
    return (changes.dropDuplicates(["pos"])
            .select("pos", "server", "database", "table", "op",
                    ntz_from_millis("ts_ms").alias("commit_ts"), "before", "after"))


def to_changelog(changes: DataFrame, row_schema: str, row_cols: list[str]) -> DataFrame:
    """Changelog rows of one table's changes: ``+I`` for reads and creates, ``-U`` and
    ``+U`` for updates, ``-D`` for deletes, with ``_seq`` the log position."""
    before = image_struct("before", row_schema)
    after = image_struct("after", row_schema)
    op = F.col("op")

    def emit(image, kind, keep):
        return F.struct(*[image[c].alias(c) for c in row_cols], F.lit(kind).alias("_op"),
                        keep.alias("_keep"))
    rows = F.array(emit(after, "+I", op.isin("r", "c")), emit(before, "-U", op == "u"),
                   emit(after, "+U", op == "u"), emit(before, "-D", op == "d"))
    out = changes.select(F.col("pos").alias("_seq"),
                         F.inline(F.filter(rows, lambda r: r["_keep"])))
    return out.select(*row_cols, "_op", "_seq")


def key_events(changes: DataFrame, id_type: str = "bigint", also: tuple[str, ...] = ()) -> DataFrame:
    """What each change says about each key: ``database, table, id, pos, present, after``, and the
    change's columns named in ``also``.

    Reads, creates and updates make ``after.id`` present with the after-image; a delete
    makes ``before.id`` absent; an update that changes the id also makes ``before.id``
    absent. Absent events keep their position, so they act as delete markers.
    """
    after_id = image_field("after", "id", id_type)
    before_id = image_field("before", "id", id_type)
    op = F.col("op")
    moved = (op == "u") & before_id.isNotNull() & ~before_id.eqNullSafe(after_id)
    events = F.array(
        F.struct(after_id.alias("id"), F.lit(True).alias("present"), F.col("after").alias("after"),
                 op.isin(*UPSERT_OPS).alias("_keep")),
        F.struct(before_id.alias("id"), F.lit(False).alias("present"),
                 F.lit(None).cast("string").alias("after"), ((op == "d") | moved).alias("_keep")))
    out = changes.select("database", "table", "pos", *also,
                         F.inline(F.filter(events, lambda e: e["_keep"])))
    return out.where(F.col("id").isNotNull()).drop("_keep")


def row_versions(changes: DataFrame, row_schema: str, row_cols: list[str]) -> DataFrame:
    """Every version of every row of one table, with the log positions and times it was valid between.

    A version lasts until the next change to its key; ``to_pos`` and ``valid_to`` are null while it is
    open. Upserts whose after-image has no id are skipped whole. Keys are scanned in ranges of log
    positions, so a row that changes very often doesn't load one task.
    """
    known = (F.col("op") == "d") | image_field("after", "id", "int").isNotNull()
    events = key_events(changes.where(known).dropDuplicates(["pos"]), "int", also=("ts_ms",))
    versions = neighbour(events, ["id"], seq_bucket("pos"), ["pos"], ["pos", "ts_ms"], "next", "_next").where("present")
    parsed = image_struct("after", row_schema)
    return versions.select(*[parsed[c].alias(c) for c in row_cols], F.col("pos").alias("from_pos"),
                           F.col("_next.pos").alias("to_pos"), ntz_from_millis("ts_ms").alias("valid_from"),
                           ntz_from_millis("_next.ts_ms").alias("valid_to"))


def mirror_rows(state: DataFrame, row_schema: str, row_cols: list[str]) -> DataFrame:
    """Present rows of a resolved key state, parsed from their after-images."""
    parsed = image_struct("after", row_schema)
    return state.where("present").select(*[parsed[c].alias(c) for c in row_cols])
