"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb

TABLES = [
    "airports", "aircrafts", "seats", "flights", "tickets", "ticket_flights", "boarding_passes",
    "shop_orders", "passengers", "flowers", "employees", "images", "orders", "customer", "part",
    "lineitem", "embeddings", "nation", "region", "supplier",
    "flights_next_day", "airports_next_day", "aircrafts_next_day",
]


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_matches(spark_df, sql: str, source_dir: str, digits: int = 6) -> None:
    """Same columns, same multiset of rows (floats compared to ``digits`` places)."""
    cols, expected = duckdb_rows(sql, source_dir)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    g = normalise(got, digits)
    e = normalise(expected, digits)
    for a, b in zip(g, e):
        if a != b:
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float):
                    assert math.isclose(x, y, rel_tol=1e-9, abs_tol=10 ** (-digits)), (a, b)
                else:
                    assert x == y, (a, b)


def strip_sql(sql: str) -> str:
    return re.sub(r"\s+", " ", sql).strip()
