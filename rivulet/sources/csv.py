"""CSV files whose values may span lines, read by many tasks per file.

A line break ends a record only outside quotes, and whether a line starts inside them depends on all
quotes before it. So the text is read in blocks and stored in pieces with the parity of their quotes. The
parities, added up along each file, tell how every piece starts, and then each is cut into records on
its own. Only records that cross from one piece into another are put together again afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import stage

_PLACE = ["file", "block", "piece"]


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each batch as one piece per file block, numbered within the block."""
    last, piece = None, 0
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        for place, lines in groupby(rows, key=lambda row: row[:2]):
            piece = piece + 1 if place == last else 0
            last = place
            text = "\n".join(line for _, _, line in lines)
            yield pa.record_batch([[place[0]], [place[1]], [piece], [text.count('"') % 2], [text]],
                                  [*_PLACE, "odd", "text"])


def _cut(text: str, inside: bool) -> Iterator[tuple[int, str]]:
    """Records of a piece that starts inside quotes or not, each with its edge.

    The edge is 0 for a whole record, 1 for one that stays open at the end of the piece, and -1 for
    the rest of one that an earlier piece left open. Empty lines between records are left out.
    """
    held, edge = [], -1 if inside else 0
    for line in text.split("\n"):
        held.append(line)
        inside ^= line.count('"') % 2 == 1
        if not inside:
            if edge or held != [""]:
                yield edge, "\n".join(held)
            held, edge = [], 0
    if held:
        yield edge or 1, "\n".join(held)


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            edges, records = zip(*_cut(row["text"], row["inside"])) if row["text"] or row["inside"] else ((), ())
            n = len(records)
            yield pa.record_batch(
                [pa.array([row[name]] * n, batch.schema.field(name).type) for name in _PLACE]
                + [pa.array(edges, pa.int32()), pa.array(records, pa.string()),
                   pa.array([row["block"] == row["piece"] == i == 0 for i in range(n)], pa.bool_())],
                [*_PLACE, "edge", "record", "first"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files under ``path``: record, and whether it is the first of its file.

    A quote inside a quoted value must be doubled, and a value with a quote must be quoted. If a file's
    last quote is never closed, everything after it is one record. The text is stored once on the way.
    """
    lines = spark.read.text(path, lineSep="\n").select("_metadata.file_path", "_metadata.file_block_start", "value")
    pieces = stage(lines.mapInArrow(_join_lines, "file string, block bigint, piece bigint, odd bigint, text string"), "csv")
    before = Window.partitionBy("file").orderBy("block", "piece").rowsBetween(Window.unboundedPreceding, -1)
    inside = (pieces.select(*_PLACE, (F.sum("odd").over(before) % 2 == 1).alias("inside")).where("inside"))
    placed = pieces.join(inside, _PLACE, "left").withColumn("inside", F.coalesce("inside", F.lit(False)))

    def cut(rows: DataFrame) -> DataFrame:
        return rows.select(*_PLACE, "text", "inside").mapInArrow(
            _cut_pieces, "file string, block bigint, piece bigint, edge int, record string, first boolean")

    along = Window.partitionBy("file").orderBy("block", "piece", "edge")
    parts = F.array_sort(F.collect_list(F.struct("block", "piece", "edge", "record")))
    crossing = (cut(placed.where("inside OR odd = 1")).where("edge <> 0")
                .withColumn("opened", F.sum(F.greatest("edge", F.lit(0))).over(along))
                .groupBy("file", "opened")
                .agg(F.array_join(F.transform(parts, lambda part: part.record), "\n").alias("record"),
                     F.max("first").alias("first")))
    return cut(placed).where("edge = 0").select("record", "first").unionByName(crossing.select("record", "first"))


def read_csv(spark: SparkSession, path: str, schema: str, options: dict[str, str], header: bool = False) -> DataFrame:
    """CSV files under ``path`` with a declared schema; ``header`` leaves out the first record of each file."""
    records = csv_records(spark, path)
    if header:
        records = records.where("NOT first")
    # A generator's output is computed once per record, however many columns are read from it.
    return records.select(F.inline(F.array(F.from_csv("record", schema, options))))
