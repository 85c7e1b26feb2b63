"""Session helpers shared by jobs and reports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Bid timestamps are epoch seconds and every date in the reports is a UTC
    date, so all jobs run with a UTC session regardless of the host zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def few_rows_at_once(spark: SparkSession, rows: int = 16) -> Iterator[None]:
    """Within the block, Parquet scans decode so few rows at a time that answers of many megabytes fit in memory."""
    key = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return None


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the cluster's shared checkpoint folder.

    Jobs use it for staging data that must outlive a lost executor. It is
    never a machine-local temporary folder: when the session names no shared
    folder this raises instead of guessing one.
    """
    root = shared_dir(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for staging data"
        )
    return f"{root}/bidscope-{label}-{uuid.uuid4().hex[:12]}"
