"""Result comparison between a Spark DataFrame and a DuckDB query over the same tables.

Both sides go through Arrow so that null and NaN stay distinct; timestamps are
compared as UTC epoch microseconds and doubles with a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pyarrow as pa

TABLES = ["readings", "feed_messages", "word_lines", "seen_words", "word_store",
          "latest_temps", "commit_log"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - EPOCH
        return ("ts", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    if isinstance(v, bool):
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    return v


def rows(table: pa.Table) -> list[tuple]:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    out = [tuple(_value(v) for v in r) for r in zip(*cols)] if cols else []

    def key(row):
        k = []
        for v in row:
            if v is None:
                k.append((0, 0.0, ""))
            elif isinstance(v, float) and math.isnan(v):
                k.append((1, 0.0, ""))
            elif isinstance(v, (int, float)):
                k.append((2, float(v), ""))
            else:
                k.append((3, 0.0, repr(v)))
        return k
    return sorted(out, key=key)


def same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if not isinstance(a, (int, float)) or not isinstance(b, (int, float)):
            return False
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(spark_tbl: pa.Table, sql_tbl: pa.Table, limit: int = 5) -> list[str]:
    """Differences between two results as readable lines (empty when equal)."""
    if spark_tbl.column_names != sql_tbl.column_names:
        return [f"columns {spark_tbl.column_names} != {sql_tbl.column_names}"]
    problems = []
    if spark_tbl.num_rows != sql_tbl.num_rows:
        problems.append(f"rows {spark_tbl.num_rows} != {sql_tbl.num_rows}")
    for ra, rb in zip(rows(spark_tbl), rows(sql_tbl)):
        if len(ra) != len(rb) or not all(same(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != sql {rb}")
            if len(problems) >= limit:
                break
    return problems
