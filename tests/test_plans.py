"""Plan checks: batch jobs stay in native operators, never build a Cartesian product,
and read only the columns they use."""

from __future__ import annotations

import pytest

from rivulet.operators.windows import arrival_marks, late_by_arrival, tumbling_report
from rivulet.plans import cdc, text
from rivulet.sources.tables import read_table

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_used_columns(spark, sf0001):
    plan = _plan(tumbling_report(read_table(spark, sf0001, "order_log"), "ts", "5 seconds"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<product:string,amount:int,ts:timestamp_ntz>" in scan


def test_lateness_is_judged_without_a_global_sort_of_rows(spark, sf0001):
    orders = read_table(spark, sf0001, "order_log")
    for df in (late_by_arrival(orders, "ts", "ingest_ts", "3 seconds", "5 seconds"),
               arrival_marks(orders, "ts", "ingest_ts", "3 seconds")):
        assert not [op for op in FORBIDDEN if op in _plan(df)]


def test_cdc_routing_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(cdc.cdc_snapshot_table(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "IsNotNull(op), EqualTo(op,r)]" in scan
    assert "ReadSchema: struct<pos:bigint,topic:string,op:string,after:string>" in scan
