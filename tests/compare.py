"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "dfs", "fg_batters_daily", "fg_batters", "fg_batter_splits", "fg_pitchers", "fg_pitcher_splits",
    "statcast_batters", "player_link", "team_link", "park_factor", "weather_today", "payloads", "vegas_lines",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<null>"
        return f"{v + 0.0:.9g}"
    if isinstance(v, decimal.Decimal):
        return f"{float(v):.9g}"
    if isinstance(v, datetime.datetime):
        return v.date().isoformat() if v.time() == datetime.time() else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return f"{float(v):.9g}" if abs(v) < 2**53 else str(v)
    return str(v)


def rows_of_spark(df):
    return Counter(tuple(canon(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql):
    return Counter(tuple(canon(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(spark_df, con, sql):
    duck_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_cols]
    got, want = rows_of_spark(spark_df), rows_of_duck(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
