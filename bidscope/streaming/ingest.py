"""Continuous collection: relay responses in, typed bids out.

Responses land as Parquet files in a folder; the stream reads them in
arrival order with the fixed response schema. Each micro-batch is parsed
once and written to ``builder_bids`` (accepted), ``rejected_bids`` and
``failed_requests``. Offsets are checkpointed, and a per-batch commit marker
makes a re-run batch a no-op, so a stop and restart neither loses nor
repeats a response's bids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope import schemas as S
from bidscope.plans.jobs import write_ingested
from bidscope.session import use_utc
from bidscope.streaming.common import batch_done, file_stream, mark_batch, run


def stream_ingest(
    spark: SparkSession,
    source: str,
    warehouse: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    trigger_seconds: int = 12,
):
    """Start the ingest stream from ``source`` into ``warehouse``.

    With ``available_now`` it processes every file present and stops;
    otherwise it runs every ``trigger_seconds`` (one slot) until stopped.
    Returns the ``StreamingQuery``.
    """
    use_utc(spark)
    responses = file_stream(spark, source, S.RESPONSES_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_done(spark, checkpoint, batch_id):
            return
        stage = f"{checkpoint.rstrip('/')}/staged/{batch_id}"
        write_ingested(spark, batch, warehouse, stage, f"b{batch_id}")
        mark_batch(spark, checkpoint, batch_id)

    writer = responses.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if not available_now:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        return writer.start()
    return run(writer, True)


def stream_collect(
    spark: SparkSession,
    relays: list[str],
    warehouse: str,
    checkpoint: str,
    start_slot: int | None = None,
    source_format: str = "relay_bids",
    options: dict | None = None,
    available_now: bool = False,
    trigger_seconds: int = 12,
):
    """Continuous collection from the relays themselves.

    The ``relay_bids`` source (see :mod:`bidscope.sources.relay_source`)
    fetches each due slot from every relay with the slot as the stream
    offset. Each micro-batch first appends the raw answers to the
    warehouse's ``relay_responses`` (a refetch may differ, so answers are
    kept as received), then ingests them like :func:`stream_ingest`.
    ``available_now`` processes the due slots and stops (with an
    ``end_slot`` option it replays a fixed range).
    """
    from bidscope.sources import sinks
    from bidscope.sources.relay_source import RelayBidsSource

    use_utc(spark)
    if source_format == RelayBidsSource.name():
        spark.dataSource.register(RelayBidsSource)
    reader = spark.readStream.format(source_format).option("relays", "\n".join(relays))
    if start_slot is not None:
        reader = reader.option("start_slot", str(start_slot))
    for key, value in (options or {}).items():
        reader = reader.option(key, str(value))
    answers = reader.load()

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_done(spark, checkpoint, batch_id):
            return
        stage = f"{checkpoint.rstrip('/')}/staged/{batch_id}"
        tag = f"b{batch_id}"
        stored = sinks.append_once(
            spark, batch, warehouse, S.RELAY_RESPONSES, f"{stage}/{S.RELAY_RESPONSES}", tag
        )
        if stored:
            # Parse the answers as stored: a recomputed batch would fetch again.
            answers = spark.read.schema(S.RESPONSES_SCHEMA).parquet(*stored)
            write_ingested(spark, answers, warehouse, stage, tag)
        mark_batch(spark, checkpoint, batch_id)

    writer = answers.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.start()
        query.processAllAvailable()
        query.stop()
        return query
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
