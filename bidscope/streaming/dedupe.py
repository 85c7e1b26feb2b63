"""Dropping repeated rows from the bid stream.

The output table is the dedupe state. Each micro-batch is put together with the
stored rows of its slots, and one aggregation over all 13 columns keeps each row
that is not stored yet, once. Rows move once, dealt out by slot, and are written
where they lie. Ranges of slots would need a sample first, for which Spark reads
the batch and the stored rows once more. Re-running a batch after a restart finds
its rows there and appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope import schemas as S
from bidscope.sources import sinks
from bidscope.sources.tables import Tables
from bidscope.streaming.common import file_stream, run

OUTPUT = S.UNIQUE_BIDS

# A slot's bids compress well together, but a busy slot is too much for one task.
PARTS_OF_A_SLOT = 16


def unseen_rows(batch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The distinct rows of ``batch`` that ``stored`` lacks; nulls equal nulls."""
    rows = batch.select(*S.BID_COLUMNS, F.lit(False).alias("known"))
    if stored is not None:
        rows = rows.unionByName(stored.select(*S.BID_COLUMNS, F.lit(True).alias("known")))
    part = F.pmod(F.hash("block_hash"), F.lit(PARTS_OF_A_SLOT))
    dealt = rows.withColumn("part", part).repartition("slot", "part")
    found = dealt.groupBy("part", *S.BID_COLUMNS).agg(F.bool_or("known").alias("known"))
    return found.where("not known").drop("part", "known")


def append_unseen_rows(spark: SparkSession, batch: DataFrame, warehouse: str, name: str) -> None:
    t = Tables(spark, warehouse)
    if not t.exists(name):
        sinks.append(unseen_rows(batch), warehouse, name, gathered=True)
        return
    # A micro-batch is read anew, with all its columns, each time it is used; its few slots are kept.
    slots = batch.select(F.col("slot").alias("touched")).distinct().persist()
    try:
        # Only the days that the batch touches are read; an old row does not bring in all days since.
        touched = [r[0] for r in slots.select(sinks.bucket_of("touched")).distinct().collect()]
        bucket = F.col("slot_bucket")
        stored = spark.read.parquet(t.path(name)).where(
            bucket.isin([b for b in touched if b is not None]) | bucket.isNull()
        )
        # Equal rows have equal slots, so most of what is stored stays where it is.
        near = stored.join(F.broadcast(slots), F.col("slot").eqNullSafe(F.col("touched")), "left_semi")
        sinks.append(unseen_rows(batch, near), warehouse, name, gathered=True)
    finally:
        slots.unpersist()


def stream_dedupe_bids(
    spark: SparkSession,
    source: str,
    warehouse: str,
    checkpoint: str,
    output: str = OUTPUT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the dedupe stream over the bid files in ``source`` into table ``output``."""
    bids = file_stream(spark, source, S.BIDS_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_unseen_rows(spark, batch, warehouse, output)

    writer = bids.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(writer, available_now)

