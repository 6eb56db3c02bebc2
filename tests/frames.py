"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(value, json_cols_value=False):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _json_value(value):
    """Parsed JSON as a comparable value: numbers by value (537 equals 537.0), keys sorted."""
    if isinstance(value, decimal.Decimal):
        return ("num", str(value.normalize()))
    if isinstance(value, dict):
        return ("obj", tuple(sorted((k, _json_value(v)) for k, v in value.items())))
    if isinstance(value, list):
        return ("arr", tuple(_json_value(v) for v in value))
    return ("val", repr(value))


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalize(rows, json_cols: list[int] = ()) -> list[tuple]:
    out = []
    for row in rows:
        vals = list(row)
        for i in json_cols:
            if vals[i] is not None:
                vals[i] = _json_value(json.loads(vals[i], parse_float=decimal.Decimal,
                                                 parse_int=decimal.Decimal))
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df, sql: str, data_dir: str, json_cols: tuple[str, ...] = ()):
    """The Spark frame and the SQL result hold the same rows, in any order."""
    names, expected = duck_rows(sql, data_dir)
    got_cols = spark_df.columns
    assert [n.lower() for n in names] == [c.lower() for c in got_cols], (names, got_cols)
    idx = [got_cols.index(c) for c in json_cols]
    got = normalize(spark_df.collect(), idx)
    want = normalize(expected, idx)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
