"""Per-slot relay coverage maintained from the response stream.

A streaming aggregation keyed by slot keeps, in checkpointed state, the set
of relays serving, answering empty, and asked at all (bounded by the relay
list). Output mode is update: each micro-batch emits the slots whose
coverage changed, so a late answer updates its slot however old that is. The
state is one small row per slot and is never dropped.

The sink appends each batch's updates to a changelog table with the batch
id; :func:`current_coverage` reads the latest row per slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscope import schemas as S
from bidscope.functions import wire
from bidscope.operators.coverage import EMPTY, SERVING
from bidscope.streaming.common import batch_done, file_stream, mark_batch, run

CHANGELOG = "relay_coverage_log"


def relays_by_slot(responses: DataFrame) -> DataFrame:
    """Per slot, the relays serving, answering empty and asked at all.

    Each answer is reduced to its state before the grouping: past a few slots a
    task the sets are built by sorting, which would otherwise hold whole answers.
    """
    return (
        responses.select("slot", "url", wire.response_state().alias("state"))
        .groupBy("slot")
        .agg(
            F.collect_set(F.when(F.col("state") == SERVING, F.col("url"))).alias("serving"),
            F.collect_set(F.when(F.col("state") == EMPTY, F.col("url"))).alias("empty"),
            F.collect_set("url").alias("asked"),
        )
    )


def stream_relay_coverage(
    spark: SparkSession,
    source: str,
    warehouse: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the coverage stream over the response files in ``source``."""
    from bidscope.sources import sinks

    responses = file_stream(spark, source, S.RESPONSES_SCHEMA, max_files_per_trigger)
    counts = relays_by_slot(responses)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_done(spark, checkpoint, batch_id):
            return
        empty_only = F.array_except("empty", "serving")
        rows = batch.select(
            "slot",
            F.size("serving").cast("int").alias("n_serving"),
            F.size(empty_only).cast("int").alias("n_empty"),
            (F.size("asked") - F.size("serving") - F.size(empty_only)).cast("int").alias("n_failed"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        rows.write.mode("append").parquet(sinks.table_path(warehouse, CHANGELOG))
        mark_batch(spark, checkpoint, batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    return run(writer, available_now)


def current_coverage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Latest coverage per slot from the changelog."""
    from bidscope.sources.tables import table_path

    log = spark.read.parquet(table_path(warehouse, CHANGELOG))
    latest = Window.partitionBy("slot").orderBy(F.desc("batch_id"))
    return (
        log.withColumn("rn", F.row_number().over(latest))
        .where(F.col("rn") == 1)
        .select("slot", "n_serving", "n_empty", "n_failed")
    )
