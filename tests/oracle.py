"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("impressions", "order_lines", "preferences", "title_dim", "goods_dim", "spu_map", "preference_trials", "keyed_impressions")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(input_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{input_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(df, input_dir: str, sql: str) -> None:
    """The Spark DataFrame holds the same multiset of rows as the SQL, in the same columns."""
    cols, expected = duckdb_rows(input_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = normalise(spark_rows(df))
    want = normalise(expected)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
