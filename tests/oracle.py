"""Compare a Spark result with DuckDB SQL over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from tillroll.sources.landed import LANDED_TABLES, table_path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v, "f").rstrip("0")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(expected: list[tuple], actual: list[tuple], ordered: bool = False) -> str:
    if ordered:
        if expected == actual:
            return ""
        return f"ordered mismatch\nexpected {expected[:5]}\nactual   {actual[:5]}"
    e, a = Counter(expected), Counter(actual)
    if e == a:
        return ""
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    return f"{sum((e - a).values())} missing, {sum((a - e).values())} extra\nmissing {missing}\nextra   {extra}"
