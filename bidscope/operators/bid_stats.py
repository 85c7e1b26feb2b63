"""Analytics over the raw bids.

Every report here is a hash aggregation on its own keys, with map-side
partial aggregation, so a builder or relay that sends a large share of all
bids collapses to one partial row per task before any shuffle. Where a
per-group ranking is needed, the bids are first reduced to one row per
(slot, builder), so a window's partition holds the builders of one slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.clock import DEFAULT_CLOCK, SlotClock
from bidscope.functions.units import wei_to_eth
from bidscope.operators.auction import builder_slot_best


def relay_bid_share(bids: DataFrame, relays: DataFrame) -> DataFrame:
    """Per listed relay: bids, distinct blocks and builders, and share of all bids."""
    per_url = bids.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_bids"),
        F.countDistinct("block_hash").alias("n_blocks"),
        F.countDistinct("builder_pubkey").alias("n_builders"),
    )
    # One row per relay URL: the total over this small table is a single-task sum.
    with_total = per_url.withColumn("total", F.sum("n_bids").over(Window.partitionBy()))
    joined = relays.select("url").join(with_total, "url", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "url",
        F.coalesce("n_bids", zero).alias("n_bids"),
        F.coalesce("n_blocks", zero).alias("n_blocks"),
        F.coalesce("n_builders", zero).alias("n_builders"),
        F.coalesce(
            F.col("n_bids").cast("double") / F.col("total").cast("double"), F.lit(0.0)
        ).alias("share"),
    )


def builder_relay_matrix(bids: DataFrame) -> DataFrame:
    """Per (builder, relay): bid rows, distinct slots and the top value."""
    return (
        bids.where(F.col("builder_pubkey").isNotNull())
        .groupBy("builder_pubkey", "url")
        .agg(
            F.count(F.lit(1)).alias("n_bids"),
            F.countDistinct("slot").alias("n_slots"),
            F.max("value").alias("max_value"),
        )
    )


def multi_relay_blocks(bids: DataFrame) -> DataFrame:
    """Per block: relays it reached, rows, first and last arrival, distinct values."""
    agg = (
        bids.where(F.col("block_hash").isNotNull())
        .groupBy("block_hash")
        .agg(
            F.countDistinct("url").alias("n_relays"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("timestamp_ms").alias("first_ms"),
            F.max("timestamp_ms").alias("last_ms"),
            F.countDistinct("value").alias("n_values"),
        )
    )
    return agg.select(
        "block_hash",
        F.col("n_relays").cast("int").alias("n_relays"),
        "n_rows",
        "first_ms",
        "last_ms",
        (F.col("last_ms") - F.col("first_ms")).alias("spread_ms"),
        F.col("n_values").cast("int").alias("n_values"),
    )


def _ranked_builders(bids: DataFrame) -> DataFrame:
    """Builder best values per slot, ranked by value desc then key asc."""
    best = builder_slot_best(bids)
    order = Window.partitionBy("slot").orderBy(F.desc("value"), F.asc("builder_pubkey"))
    return best.withColumn("rank", F.row_number().over(order))


def slot_competition(bids: DataFrame) -> DataFrame:
    """Per slot: competing builders, bids, and the best-to-second margin."""
    ranked = _ranked_builders(bids)
    agg = ranked.groupBy("slot").agg(
        F.count(F.lit(1)).alias("n_builders"),
        F.sum("n_rows").alias("n_bids"),
        F.max(F.when(F.col("rank") == 1, F.col("value"))).alias("top_value"),
        F.max(F.when(F.col("rank") == 2, F.col("value"))).alias("second_value"),
    )
    return agg.select(
        "slot",
        "n_builders",
        F.col("n_bids").cast("long").alias("n_bids"),
        "top_value",
        "second_value",
        (F.col("top_value") - F.col("second_value")).cast("decimal(38,0)").alias("margin"),
    )


def top_builders_per_slot(bids: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-bidding builders of each slot (the top-k is the report)."""
    ranked = _ranked_builders(bids).where(F.col("rank") <= k)
    return ranked.select(
        "slot",
        F.col("rank").cast("int").alias("rank"),
        "builder_pubkey",
        "value",
        wei_to_eth("value").alias("value_eth"),
    )


def bid_ladder(bids: DataFrame) -> DataFrame:
    """How each builder raised its bid during a slot.

    Counts are of distinct block hashes and extremes are unaffected by
    repeated rows, so repeats need no separate deduplication.
    """
    agg = (
        bids.where(
            F.col("slot").isNotNull()
            & F.col("builder_pubkey").isNotNull()
            & F.col("value").isNotNull()
        )
        .groupBy("slot", "builder_pubkey")
        .agg(
            F.countDistinct("block_hash").alias("n_bids"),
            F.min("timestamp_ms").alias("first_ms"),
            F.max("timestamp_ms").alias("last_ms"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return agg.withColumn(
        "raise", (F.col("max_value") - F.col("min_value")).cast("decimal(38,0)")
    )


def builder_daily_summary(bids: DataFrame, clock: SlotClock = DEFAULT_CLOCK) -> DataFrame:
    """Per builder and UTC day of the slot start: bids, slots, relays, top bid."""
    agg = (
        bids.where(F.col("slot").isNotNull() & F.col("builder_pubkey").isNotNull())
        .withColumn("day", clock.start_date("slot"))
        .groupBy("builder_pubkey", "day")
        .agg(
            F.count(F.lit(1)).alias("n_bids"),
            F.countDistinct("slot").alias("n_slots"),
            F.countDistinct("url").alias("n_relays"),
            F.max("value").alias("max_value"),
        )
    )
    return agg.select(
        "builder_pubkey",
        "day",
        "n_bids",
        "n_slots",
        "n_relays",
        wei_to_eth("max_value").alias("max_eth"),
    )


def proposer_relay_usage(bids: DataFrame) -> DataFrame:
    """Per fee recipient and relay: share of the recipient's slots the relay carried."""
    cells = (
        bids.where(F.col("slot").isNotNull() & F.col("proposer_fee_recipient").isNotNull())
        .select("proposer_fee_recipient", "url", "slot")
        .distinct()
    )
    per_relay = cells.groupBy("proposer_fee_recipient", "url").agg(
        F.count(F.lit(1)).alias("relay_slots")
    )
    per_recipient = cells.groupBy("proposer_fee_recipient").agg(
        F.countDistinct("slot").alias("n_slots")
    )
    joined = per_relay.join(per_recipient, "proposer_fee_recipient")
    return joined.select(
        "proposer_fee_recipient",
        "url",
        "n_slots",
        "relay_slots",
        (F.col("relay_slots").cast("double") / F.col("n_slots").cast("double")).alias("share"),
    )


def relay_slot_best(bids: DataFrame) -> DataFrame:
    """Per (slot, relay): the top value, who bid it (ties: smallest key), builders seen.

    Bids are first reduced to each builder's best value, which hashes. The winner
    is the minimum of ``struct(-value, builder)`` in that small table: the largest
    value first, then the smallest key.
    """
    agg = (
        bids.where(
            F.col("slot").isNotNull()
            & F.col("builder_pubkey").isNotNull()
            & F.col("value").isNotNull()
        )
        .groupBy("slot", "url", "builder_pubkey")
        .agg(F.max("value").alias("value"))
        .groupBy("slot", "url")
        .agg(
            F.min(F.struct((-F.col("value")).alias("neg"), F.col("builder_pubkey").alias("b"))).alias(
                "top"
            ),
            F.count("*").alias("n_builders"),
        )
    )
    top_value = (-F.col("top.neg")).cast("decimal(38,0)")
    return agg.select(
        "slot",
        "url",
        top_value.alias("top_value"),
        wei_to_eth(top_value).alias("top_eth"),
        F.col("top.b").alias("top_builder"),
        "n_builders",
    )


def builder_first_seen(bids: DataFrame, registry: DataFrame) -> DataFrame:
    """Per builder key: first and last slot, first bid time, relays, registered flag."""
    agg = (
        bids.where(F.col("builder_pubkey").isNotNull())
        .groupBy("builder_pubkey")
        .agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            F.min("timestamp_ms").alias("first_ms"),
            F.countDistinct("url").alias("n_relays"),
        )
    )
    reg = registry.select("builder_pubkey").distinct().withColumn("registered", F.lit(True))
    joined = agg.join(reg, "builder_pubkey", "left")
    return joined.select(
        "builder_pubkey",
        "first_slot",
        "last_slot",
        "first_ms",
        "n_relays",
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )


def late_bids(bids: DataFrame, cursor: int | None) -> DataFrame:
    """Bids at or below the processed cursor, which an incremental run leaves out."""
    if cursor is None:
        return bids.where(F.lit(False))
    return bids.where(F.col("slot") <= F.lit(cursor))


def slot_clock(bids: DataFrame, clock: SlotClock = DEFAULT_CLOCK) -> DataFrame:
    """Per distinct bid timestamp: its clock slot and the start of the next slot."""
    ts = bids.where(F.col("timestamp").isNotNull()).select(F.col("timestamp").alias("ts")).distinct()
    return ts.select(
        "ts",
        clock.slot_of("ts").alias("clock_slot"),
        clock.next_start("ts").alias("next_slot_start"),
        clock.seconds_to_next("ts").alias("seconds_to_next"),
    )


def timely_best_bids(
    bids: DataFrame, first_slot: int, last_slot: int, cutoff_ms: int = 0,
    clock: SlotClock = DEFAULT_CLOCK,
) -> DataFrame:
    """Best bid per (slot, builder, relay) counting only bids up to slot start + cutoff.

    ``n_dropped`` counts the group's rows left out by the cut-off or by a
    missing ``timestamp_ms``.
    """
    timely = F.col("timestamp_ms").isNotNull() & (
        F.col("timestamp_ms") <= clock.start_ms("slot") + F.lit(cutoff_ms)
    )
    agg = (
        bids.where(
            F.col("slot").between(F.lit(first_slot), F.lit(last_slot))
            & F.col("builder_pubkey").isNotNull()
        )
        .groupBy("slot", "builder_pubkey", "url")
        .agg(
            F.max(F.when(timely, F.col("value"))).alias("highest_value"),
            F.count(F.when(~F.coalesce(timely, F.lit(False)), F.lit(1))).alias("n_dropped"),
        )
    )
    return agg.where(F.col("highest_value").isNotNull())


def relay_disagreement(bids: DataFrame) -> DataFrame:
    """(slot, builder) pairs whose best bid differs between the relays that carried it.

    A builder usually sends the same block to several relays; different
    per-relay maxima mean a relay missed the builder's later (higher) bids,
    for instance through propagation delay. Per-relay maxima are aggregated
    first, so the pair-level step sees at most one row per relay.
    """
    per_relay = (
        bids.where(
            F.col("slot").isNotNull()
            & F.col("builder_pubkey").isNotNull()
            & F.col("value").isNotNull()
        )
        .groupBy("slot", "builder_pubkey", "url")
        .agg(F.max("value").alias("best"))
    )
    pairs = per_relay.groupBy("slot", "builder_pubkey").agg(
        F.count(F.lit(1)).alias("n_relays"),
        F.min("best").alias("low_value"),
        F.max("best").alias("high_value"),
    )
    return pairs.where(F.col("low_value") < F.col("high_value")).select(
        "slot",
        "builder_pubkey",
        F.col("n_relays").cast("int").alias("n_relays"),
        "low_value",
        "high_value",
        (F.col("high_value") - F.col("low_value")).cast("decimal(38,0)").alias("spread"),
    )


def bid_arrival_profile(bids: DataFrame, clock: SlotClock = DEFAULT_CLOCK) -> DataFrame:
    """Per builder and relay: when bids arrive relative to their slot's start.

    ``offset_ms`` is ``timestamp_ms`` minus the slot start in epoch ms;
    negative offsets are bids made before the slot began. Median and 90th
    percentile are sketch-based (rank error at most 1/1000 of the rows).
    """
    offset = F.col("timestamp_ms") - clock.start_ms("slot")
    agg = (
        bids.where(
            F.col("slot").isNotNull()
            & F.col("builder_pubkey").isNotNull()
            & F.col("timestamp_ms").isNotNull()
        )
        .withColumn("offset_ms", offset)
        .groupBy("builder_pubkey", "url")
        .agg(
            F.count(F.lit(1)).alias("n_bids"),
            F.min("offset_ms").alias("first_offset_ms"),
            F.max("offset_ms").alias("last_offset_ms"),
            F.percentile_approx("offset_ms", [0.5, 0.9], 1000).alias("q"),
            F.avg((F.col("offset_ms") > 0).cast("double")).alias("share_after_start"),
        )
    )
    return agg.select(
        "builder_pubkey",
        "url",
        "n_bids",
        "first_offset_ms",
        F.col("q")[0].alias("p50_offset_ms"),
        F.col("q")[1].alias("p90_offset_ms"),
        "last_offset_ms",
        "share_after_start",
    )


def relay_propagation(bids: DataFrame) -> DataFrame:
    """Per relay: how much later than the first relay it received shared blocks.

    Only blocks that reached at least two relays count. Each relay's arrival
    time of a block is its earliest ``timestamp_ms`` for that block; the
    delay is that minus the earliest arrival over all relays. Arrival times
    are aggregated per (block, relay) first and the block minimum is joined
    back, so no step holds all copies of a block. ``n_first`` counts blocks
    the relay received first (ties count for every relay tied).
    """
    arrivals = (
        bids.where(F.col("block_hash").isNotNull() & F.col("timestamp_ms").isNotNull())
        .groupBy("block_hash", "url")
        .agg(F.min("timestamp_ms").alias("arrived_ms"))
    )
    blocks = (
        arrivals.groupBy("block_hash")
        .agg(F.min("arrived_ms").alias("first_ms"), F.count(F.lit(1)).alias("n_relays"))
        .where(F.col("n_relays") >= 2)
    )
    delays = arrivals.join(blocks, "block_hash").withColumn(
        "delay_ms", F.col("arrived_ms") - F.col("first_ms")
    )
    agg = delays.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.count(F.when(F.col("delay_ms") == 0, F.lit(1))).alias("n_first"),
        F.percentile_approx("delay_ms", [0.5, 0.9], 1000).alias("q"),
        F.max("delay_ms").alias("max_delay_ms"),
    )
    return agg.select(
        "url",
        "n_blocks",
        "n_first",
        (F.col("n_first").cast("double") / F.col("n_blocks").cast("double")).alias("share_first"),
        F.col("q")[0].alias("p50_delay_ms"),
        F.col("q")[1].alias("p90_delay_ms"),
        "max_delay_ms",
    )
