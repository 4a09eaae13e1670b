"""Comparison helpers: Spark results against SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ["providers", "ratings", "search_responses", "locations", "place_contacts", "details_responses"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm_value(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(norm_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm_value(x, digits) for x in v.values())
    return v


def norm_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(norm_value(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, tables_dir: str, digits: int = 6) -> int:
    """Assert that a Spark DataFrame and a SQL statement give the same multiset of rows."""
    con = duck(tables_dir)
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_rows = rel.fetchall()
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    spark_rows = spark_df.collect()
    a, b = norm_rows(spark_rows, digits), norm_rows(duck_rows, digits)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_sql = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: spark={len(spark_rows)} sql={len(duck_rows)}\n"
            f"only in spark: {only_spark}\nonly in sql: {only_sql}"
        )
    return len(spark_rows)
