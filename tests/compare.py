"""Compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["landing_files", "landing_rows", "sale_messages", "order_payloads"]


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.normalize()) if value == value.to_integral() else str(value.normalize()))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", str(decimal.Decimal(value)))
    if isinstance(value, float):
        return ("num", repr(round(value, 6)))
    return ("val", value)


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> list:
    return normalise(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list]:
    rel = con.sql(sql)
    return rel.columns, normalise(rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    s = spark_rows(spark_df)
    cols, d = duck_rows(con, sql)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    if s == d:
        return None
    s_set, d_set = {}, {}
    for r in s:
        s_set[r] = s_set.get(r, 0) + 1
    for r in d:
        d_set[r] = d_set.get(r, 0) + 1
    only_s = [r for r in s_set if s_set[r] != d_set.get(r, 0)][:limit]
    only_d = [r for r in d_set if d_set[r] != s_set.get(r, 0)][:limit]
    return f"rows spark={len(s)} sql={len(d)}\n only spark: {only_s}\n only sql: {only_d}"
