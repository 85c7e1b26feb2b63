"""Shared helpers: small warehouses built from rows, and row comparisons."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from bidscope import schemas as S
from bidscope.sources import sinks


def data_root(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def new_warehouse(spark, tables: dict) -> str:
    """A fresh warehouse folder holding the given DataFrames as stored tables."""
    root = tempfile.mkdtemp(prefix="bidscope-wh-")
    for name, df in tables.items():
        sinks.overwrite(df, root, name)
    return root


def copy_tables(spark, src: str, names: list[str]) -> str:
    from bidscope.sources.tables import read_table

    return new_warehouse(spark, {n: read_table(spark, src, n) for n in names})


def bid(slot, builder, value, url, ts_ms=None, block="0xb", parent="0xp"):
    """One builder_bids row; unlisted columns get fixed placeholder values."""
    return (
        slot,
        parent,
        block,
        builder,
        "0xfee",
        30000000,
        12000000,
        None if value is None else Decimal(value),
        17700000,
        100,
        None,
        ts_ms,
        url,
    )


def bids_df(spark, rows):
    return spark.createDataFrame(rows, S.BIDS_SCHEMA)


def best_rows(df) -> list[tuple]:
    return sorted(
        (r["slot"], r["builder_pubkey"], int(r["highest_value"]), r["url"]) for r in df.collect()
    )
