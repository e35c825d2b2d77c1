"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["feature_lines", "feature_files", "catalog_features", "catalog_links", "search_requests",
          "lookup_requests", "next_feature_lines", "next_feature_files"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns, digits=6, unordered_lists=()):
    out = []
    for r in records:
        row = []
        for c, v in zip(columns, r):
            if c in unordered_lists and v is not None:
                v = sorted(v)
            row.append(_norm(v, digits))
        out.append(tuple(row))
    return sorted(out, key=repr)


def assert_matches(spark_df, folder: str, sql: str, digits: int = 6, unordered_lists=()):
    columns = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], columns, digits, unordered_lists)
    con = duck(folder)
    res = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql}) AS ref")
    want = rows_of(res.fetchall(), columns, digits, unordered_lists)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; only in result: {only_got}; "
                             f"only expected: {only_want}")
