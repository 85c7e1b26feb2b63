"""Streaming best-bid job.

Bids stream in arrival order, which is not slot order: a bid can arrive
after a newer slot has already been seen, and a stray bid with a far-future
slot moves the horizon early. The job therefore keeps what it has read as
per-batch partial maxima per (slot, builder, relay) in a ``pending`` table
next to the checkpoint (a maximum is idempotent, so a re-run batch changes
nothing), and after each micro-batch makes ``best_bids`` equal to what the
batch job would produce from the bids read so far:

* slots after the stream's start cursor up to the newest slot seen minus
  two are emitted with real rows and zero rows for registered builders;
* a slot that receives bids after it was emitted is recomputed, and a
  builder first seen later gets zero rows in the slots already emitted, by
  replacing only the slot buckets concerned;
* bids at or below the start cursor are left out and counted as late.

The registry is kept current in the same sink (new keys are anti-joined
into it). Once all input is read, ``best_bids`` holds exactly the rows a
batch resume over the same bids appends. In a live feed, bids arrive close
to slot order, so nearly every micro-batch is a plain append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope import schemas as S
from bidscope.operators import best_bids as BB
from bidscope.session import use_utc
from bidscope.sources import sinks
from bidscope.sources.tables import BUCKET, Tables, read_table
from bidscope.streaming.common import (
    batch_done,
    file_stream,
    mark_batch,
    read_text,
    run,
    write_text,
)
from bidscope.streaming.registry import add_unseen_keys

PENDING = S.PENDING_BEST


def _start_cursor(spark: SparkSession, warehouse: str, checkpoint: str) -> int | None:
    """The stream's cursor, fixed when it first starts and kept across restarts."""
    path = f"{checkpoint.rstrip('/')}/start_cursor"
    text = read_text(spark, path)
    if text is not None:
        return None if text == "none" else int(text)
    _, cur = Tables(spark, warehouse).slot_bounds(S.BEST_BIDS)
    write_text(spark, path, "none" if cur is None else str(cur))
    return cur


def _pending(spark: SparkSession, checkpoint: str, first_slot=None, last_slot=None) -> DataFrame:
    return read_table(spark, checkpoint, PENDING, first_slot=first_slot, last_slot=last_slot)


def _batch_new_keys(spark, checkpoint: str, batch_id: int, batch: DataFrame, warehouse: str):
    """Builders first seen in this batch, recorded so a re-run sees the same list."""
    import json

    path = f"{checkpoint.rstrip('/')}/new_keys/{batch_id}"
    text = read_text(spark, path)
    if text is not None:
        add_unseen_keys(spark, batch, warehouse)
        return json.loads(text)
    t = Tables(spark, warehouse)
    fresh = [
        r["builder_pubkey"]
        for r in batch.where(F.col("builder_pubkey").isNotNull())
        .select("builder_pubkey")
        .distinct()
        .join(t.registry().select("builder_pubkey"), "builder_pubkey", "left_anti")
        .collect()
    ]
    write_text(spark, path, json.dumps(fresh))
    add_unseen_keys(spark, batch, warehouse)
    return fresh


def _merge(old, new, pick):
    values = [v for v in (old, new) if v is not None]
    return pick(values) if values else None


def _seen_span(spark: SparkSession, checkpoint: str, lo, hi):
    """Smallest and largest live slot read so far, kept next to the checkpoint.

    Updating them is idempotent (a minimum and a maximum), so a re-run batch
    leaves them as they were.
    """
    path = f"{checkpoint.rstrip('/')}/seen_span"
    text = read_text(spark, path)
    old_lo = old_hi = None
    if text:
        old_lo, old_hi = (None if v == "none" else int(v) for v in text.split(","))
    new_lo, new_hi = _merge(old_lo, lo, min), _merge(old_hi, hi, max)
    write_text(spark, path, ",".join("none" if v is None else str(v) for v in (new_lo, new_hi)))
    return new_lo, new_hi


def settle(spark: SparkSession, warehouse: str, checkpoint: str, start: int | None,
           new_keys: list[str], touched_min: int | None, seen_lo, newest) -> None:
    """Bring best_bids in line with the pending maxima read so far.

    Slots up to the horizon that were never emitted are appended. Emitted
    slots that received bids in this batch are recomputed by replacing their
    buckets. Builders seen for the first time get zero rows in the other
    emitted slots by a plain append: they had no rows in earlier batches.
    """
    t = Tables(spark, warehouse)
    if newest is None:
        return
    horizon = newest - BB.HOLD_BACK
    base = start if start is not None else seen_lo - 1
    if horizon <= base:
        return
    emitted = None
    if t.exists(S.BEST_BIDS):
        emitted = t.best_bids(first_slot=base + 1).agg(F.max("slot").alias("m")).first()["m"]
    done = emitted if emitted is not None else base
    lo = done + 1
    if touched_min is not None and touched_min <= done:
        lo = max(touched_min, base + 1)
    if new_keys and lo > base + 1:
        first, last = base + 1, min(lo - 1, done)
        keys = spark.createDataFrame([(k,) for k in new_keys], "builder_pubkey string")
        stored = t.best_bids(first_slot=first, last_slot=last).join(keys, "builder_pubkey", "left_semi")
        zeros = BB.absent_builders(BB.slot_grid(spark, keys, first, last), stored)
        sinks.append(zeros, warehouse, S.BEST_BIDS)
    if lo > horizon:
        return
    rng = BB.SlotRange(lo - 1, horizon)
    real_input = _pending(spark, checkpoint, first_slot=lo, last_slot=horizon).select(
        "slot", "builder_pubkey", "url", F.col("highest_value").alias("value")
    )
    fresh = BB.process_range(spark, real_input, t.registry(), rng)
    if lo > done:
        sinks.append(fresh, warehouse, S.BEST_BIDS)
        return
    stored = spark.read.parquet(t.path(S.BEST_BIDS))
    b_lo, b_hi = sinks.slot_buckets_between(lo, horizon)
    if BUCKET in stored.columns:
        kept = t.best_bids(
            first_slot=b_lo * sinks.SLOTS_PER_BUCKET,
            last_slot=(b_hi + 1) * sinks.SLOTS_PER_BUCKET - 1,
        ).where(~F.col("slot").between(F.lit(lo), F.lit(horizon)))
        sinks.staged_replace_buckets(spark, kept.unionByName(fresh), warehouse, S.BEST_BIDS)
    else:
        kept = t.best_bids().where(~F.col("slot").between(F.lit(lo), F.lit(horizon)))
        sinks.staged_overwrite(spark, kept.unionByName(fresh), warehouse, S.BEST_BIDS)


def stream_best_bids(
    spark: SparkSession,
    source: str,
    warehouse: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the best-bid stream over the bid files in ``source``."""
    use_utc(spark)
    start = _start_cursor(spark, warehouse, checkpoint)
    bids = file_stream(spark, source, S.BIDS_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_done(spark, checkpoint, batch_id):
            return
        batch = batch.persist()
        try:
            rows = batch.where(F.col("slot").isNotNull())
            is_live = F.lit(True) if start is None else F.col("slot") > F.lit(start)
            stats = rows.agg(
                F.min(F.when(is_live, F.col("slot"))).alias("touched_min"),
                F.max(F.when(is_live, F.col("slot"))).alias("live_max"),
            ).first()
            live = rows.where(is_live)
            partial = live.groupBy("slot", "builder_pubkey", "url").agg(
                F.max(F.when(F.col("builder_pubkey").isNotNull(), F.col("value"))).alias(
                    "highest_value"
                )
            )
            sinks.append(partial, checkpoint, PENDING)
            # A batch that runs again replaces its own counts.
            late_slot = F.when(F.col("slot").isNotNull() & ~is_live, F.col("slot"))
            late = batch.agg(
                F.count("*").alias("n_bids"), F.count(late_slot).alias("n_late"),
                F.min(late_slot).alias("first_late_slot"), F.max(late_slot).alias("last_late_slot"),
            )
            late.where("n_bids > 0").write.mode("overwrite").parquet(f"{sinks.table_path(warehouse, S.LATE_BIDS)}/batch_id={batch_id}")
            new_keys = _batch_new_keys(spark, checkpoint, batch_id, batch, warehouse)
            seen_lo, newest = _seen_span(spark, checkpoint, stats["touched_min"], stats["live_max"])
            settle(spark, warehouse, checkpoint, start, new_keys, stats["touched_min"], seen_lo, newest)
        finally:
            batch.unpersist()
        mark_batch(spark, checkpoint, batch_id)

    writer = bids.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(writer, available_now)


def settled_best_bids(
    bids: DataFrame, after_slot: int | None = None, clock=None
) -> DataFrame:
    """Per-relay best bids of settled slots, as a watermarked window aggregation.

    Each bid's slot start is its event time; a tumbling window of one slot,
    offset to the clock's anchor, groups a slot's bids per builder and relay.
    A 12-second watermark releases a slot's window once a bid two slots newer
    has been seen (the window of slot s ends at the start of s + 1, and the
    watermark trails the newest slot start by one slot), so the two newest
    slots are held back. State is dropped after release, so it stays bounded
    by the open slots. Bids arriving after their slot was released are
    dropped by the watermark: this form suits feeds that arrive in slot
    order; :func:`stream_best_bids` handles any arrival order.
    """
    from bidscope.functions.clock import DEFAULT_CLOCK

    clock = clock or DEFAULT_CLOCK
    per_slot = f"{clock.seconds_per_slot} seconds"
    offset = f"{clock.anchor_seconds % clock.seconds_per_slot} seconds"
    valid = bids.where(
        F.col("slot").isNotNull()
        & F.col("builder_pubkey").isNotNull()
        & F.col("value").isNotNull()
    )
    if after_slot is not None:
        valid = valid.where(F.col("slot") > F.lit(after_slot))
    timed = valid.withColumn("slot_ts", clock.start_time("slot")).withWatermark("slot_ts", per_slot)
    return (
        timed.groupBy(F.window("slot_ts", per_slot, per_slot, offset), "slot", "builder_pubkey", "url")
        .agg(F.max("value").alias("highest_value"))
        .select("slot", "builder_pubkey", "url", "highest_value")
    )


def stream_settled_best_bids(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    after_slot: int | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append settled per-relay best bids to the Parquet folder ``output``.

    Uses Spark's file sink, which commits each micro-batch exactly once
    through its own log, so a restart neither loses nor repeats rows.
    """
    use_utc(spark)
    bids = file_stream(spark, source, S.BIDS_SCHEMA, max_files_per_trigger)
    writer = (
        settled_best_bids(bids, after_slot)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return run(writer, available_now)


def late_bids_by_batch(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per micro-batch that read any bids: how many, how many came too late, and the slots to replay for them.

    A bid is late if its slot is at or below the stream's start cursor.
    """
    if not Tables(spark, warehouse).exists(S.LATE_BIDS):
        return spark.createDataFrame([], S.LATE_BIDS_SCHEMA)
    return spark.read.schema(S.LATE_BIDS_SCHEMA).parquet(sinks.table_path(warehouse, S.LATE_BIDS)).select(S.LATE_BIDS_SCHEMA.fieldNames())


def late_bid_count(spark: SparkSession, warehouse: str) -> int:
    """Bids the stream left out because their slot was at or below its start cursor."""
    return int(late_bids_by_batch(spark, warehouse).agg(F.sum("n_late").alias("n")).first()["n"] or 0)
