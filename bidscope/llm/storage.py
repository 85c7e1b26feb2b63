"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bidscope.session import scratch_path, shared_dir


def _ensure_shared_dir(spark: SparkSession) -> None:
    """Keep the cluster's checkpoint folder; a one-machine session without one gets its own."""
    if shared_dir(spark) is not None:
        return
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bidscope-checkpoints-"))


def saved(df: DataFrame) -> DataFrame:
    """Compute a narrow table once, keep it in the shared checkpoint folder and cut its lineage."""
    _ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def _write(df: DataFrame, label: str) -> tuple[str, DataFrame]:
    spark = df.sparkSession
    _ensure_shared_dir(spark)
    folder = scratch_path(spark, label)
    df.write.parquet(folder)
    return folder, spark.read.schema(df.schema).parquet(folder)


def keep_table(df: DataFrame, label: str) -> DataFrame:
    """A wide table as compressed Parquet in the shared folder, where it stays."""
    return _write(df, label)[1]


@contextmanager
def written(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """A wide table as compressed Parquet in the shared folder, removed when the block ends."""
    folder, table = _write(df, label)
    try:
        yield table
    finally:
        spark = df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
