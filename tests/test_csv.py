"""CSV files cut into blocks give the rows that a reader of whole files gives."""

from __future__ import annotations

import csv
import os
import random

import pytest

from rivulet.sources.csv import csv_records
from rivulet.sources.files import CSV_FORMAT, read_orders_csv

SCHEMA = "id int, note string, amount int"


@pytest.fixture()
def small_blocks(spark):
    """Blocks of 2 kB and pieces of at most 7 lines, so that records cross both."""
    changed = {"spark.sql.files.maxPartitionBytes": "2048", "spark.sql.files.openCostInBytes": "0",
               "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _write(path: str, rows: list[tuple], header: bool) -> None:
    with open(path, "w", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerows([("id", "a note\nover two lines", "amount")] * header + rows)


@pytest.mark.parametrize("header", [False, True])
def test_rows_equal_reading_whole_files(spark, scratch_dir, small_blocks, header):
    rng = random.Random(5)
    parts = ["plain", "\n", '"', ",", "\n\n", '""', "é", " ", "\\", "x" * 300]
    folder = f"{scratch_dir}/csv"
    os.makedirs(folder)
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(1, 9))), i % 7) for i in range(600)]
    rows[300] = (300, "line\n" * 2000, 6)  # longer than several blocks
    _write(f"{folder}/a.csv", rows[:550], header)
    _write(f"{folder}/b.csv", rows[550:], header)
    _write(f"{folder}/c.csv", [], header)
    got = read_orders_csv(spark, folder, SCHEMA, header)
    whole = spark.read.schema(SCHEMA).options(**CSV_FORMAT, nullValue="\u0000", header=header).csv(folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect())) == rows


def test_one_file_is_read_by_several_tasks(spark, scratch_dir, small_blocks):
    _write(f"{scratch_dir}/a.csv", [(i, "two\nlines", 1) for i in range(1000)], False)
    assert spark.read.text(f"{scratch_dir}/a.csv", lineSep="\n").rdd.getNumPartitions() > 4
    assert csv_records(spark, f"{scratch_dir}/a.csv").count() == 1000


def test_missing_values_and_empty_lines(spark, scratch_dir):
    with open(f"{scratch_dir}/a.csv", "w") as file:
        file.write('1,,\n\n2,"",5\n3,short\n4,bad,number\n\n')
    got = sorted(map(tuple, read_orders_csv(spark, f"{scratch_dir}/a.csv", SCHEMA).collect()))
    assert got == [(1, None, None), (2, "", 5), (3, "short", None), (4, "bad", None)]
