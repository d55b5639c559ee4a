"""Helpers comparing a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("cart_messages", "recovery_log", "engagement_events", "stream_recovery_log")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "is_integer") and not isinstance(value, (int, float)):
        return float(value)
    return value


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = normalize(spark_rows), normalize(sql_rows)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (f"{sum(a.values())} spark rows, {sum(b.values())} sql rows\n"
            f"only in spark: {only_spark}\nonly in sql: {only_sql}")


def same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> tuple[bool, str]:
    cols, sql_rows = duckdb_rows(tables_dir, sql)
    spark_rows = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark {spark_df.columns} sql {cols}"
    if ordered:
        ok = [tuple(map(_norm, r)) for r in spark_rows] == [tuple(map(_norm, r)) for r in sql_rows]
    else:
        ok = normalize(spark_rows) == normalize(sql_rows)
    return ok, "" if ok else diff(spark_rows, sql_rows)
