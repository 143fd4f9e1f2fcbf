"""Order-insensitive comparison of Spark results with DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

VIEWS = ("sheet_rows", "file_manifest", "food_sales", "workbook_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(value):
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(decimal.Decimal("0.01"))
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    index = [rel.columns.index(c) for c in columns]
    return Counter(tuple(norm(row[i]) for i in index) for row in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
