"""Compare a Spark DataFrame with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "relays",
    "relay_responses",
    "builder_bids",
    "all_builder_pubkeys",
    "best_bids",
    "delivered_payloads",
    "builder_names",
]


def duck(root: str, tables: dict[str, str] | None = None) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per stored table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = (tables or {}).get(name, f"{root}/{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, Decimal):
        return ("num", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("str", str(v))


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, label: str = "") -> None:
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
