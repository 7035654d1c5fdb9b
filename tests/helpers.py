"""Comparison helpers for tests: DuckDB views over the tables and bag equality."""

from __future__ import annotations

import math
import os
from collections import Counter

TABLES = ["json_messages", "proto_messages", "report_archive", "prediction_writes"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_bag(left, right, limit: int = 10) -> None:
    a, b = bag(left), bag(right)
    if a != b:
        only_a = list((a - b).items())[:limit]
        only_b = list((b - a).items())[:limit]
        raise AssertionError(
            f"bags differ: {sum(a.values())} vs {sum(b.values())} rows\n"
            f"only left: {only_a}\nonly right: {only_b}"
        )
