"""Keeping the builder registry current from the bid stream.

A streaming distinct (an aggregation keyed by builder, with map-side partial
aggregation, so a builder sending a large share of bids costs one partial row
per task) keeps the set of keys seen in checkpointed state. Each micro-batch
emits the keys it touched; the sink inserts those not yet in the registry
table. The insert is an anti-join against the table, so re-running a batch
after a restart adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope import schemas as S
from bidscope.sources import sinks
from bidscope.sources.tables import Tables
from bidscope.streaming.common import file_stream, run


def add_unseen_keys(spark: SparkSession, keys: DataFrame, warehouse: str) -> list[str]:
    """Insert the keys of ``keys`` that the registry table lacks; return the keys added.

    The keys added by one micro-batch are builders never seen before, a
    handful at most, so they are returned to the caller as a list.
    """
    t = Tables(spark, warehouse)
    fresh = keys.where(F.col("builder_pubkey").isNotNull()).select("builder_pubkey").distinct().join(
        t.registry().select("builder_pubkey"), "builder_pubkey", "left_anti"
    )
    added = [r["builder_pubkey"] for r in fresh.collect()]
    if added or not t.exists(S.REGISTRY):
        rows = spark.createDataFrame([(k,) for k in added], S.REGISTRY_SCHEMA)
        sinks.append(rows, warehouse, S.REGISTRY)
    return added


def stream_registry(
    spark: SparkSession,
    source: str,
    warehouse: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the registry stream over the bid files in ``source``."""
    bids = file_stream(spark, source, S.BIDS_SCHEMA, max_files_per_trigger)
    keys = (
        bids.where(F.col("builder_pubkey").isNotNull())
        .groupBy("builder_pubkey")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        add_unseen_keys(spark, batch, warehouse)

    writer = (
        keys.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    return run(writer, available_now)
