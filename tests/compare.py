"""Compare a Spark result with a DuckDB statement over the same tables, as
multisets of normalised rows (timestamps as UTC epoch microseconds, doubles
to 10 significant digits, arrays kept in order)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, functions as F, types as T

TABLES = ["purchase_feed", "members", "stock_trades", "quote_feed", "click_feed",
          "beer_sales", "listed_companies", "news_feed"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(f"{float(value):.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df: DataFrame, columns: list[str]) -> Counter:
    cols = []
    for name in columns:
        field = df.schema[name]
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return Counter(tuple(norm(v) for v in row) for row in df.select(*cols).collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def diff(df: DataFrame, con, sql: str) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB)."""
    columns = df.columns
    got, want = spark_rows(df, columns), duck_rows(con, sql, columns)
    return got - want, want - got
