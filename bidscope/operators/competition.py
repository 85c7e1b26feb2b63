"""How builders compete: the course of an auction, builders against each other, and the market by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.clock import DEFAULT_CLOCK, SlotClock
from bidscope.functions.units import wei_to_eth
from bidscope.operators.names import name_map

PIECE_MS = 1000


def auction_timeline(bids: DataFrame, clock: SlotClock = DEFAULT_CLOCK) -> DataFrame:
    """Every moment at which a slot's leading bid rose, by how much, and who took the lead.

    A slot's bids are reduced to the best one of each millisecond. The running
    maximum is taken within a second, on top of the maxima of the seconds before,
    so a busy slot is spread over several tasks.
    """
    known = bids.where("slot is not null and builder_pubkey is not null and value is not null and timestamp_ms is not null")
    best = known.groupBy("slot", "timestamp_ms").agg(F.min(F.struct((-F.col("value")).alias("lower"), "builder_pubkey")).alias("best"))
    moments = best.select(
        "slot", "timestamp_ms", F.floor(F.col("timestamp_ms") / PIECE_MS).alias("second"),
        "best.builder_pubkey", (-F.col("best.lower")).cast("decimal(38,0)").alias("best_value"),
    )
    earlier = Window.partitionBy("slot").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = moments.groupBy("slot", "second").agg(F.max("best_value").alias("peak"))
    seconds = seconds.select("slot", "second", F.max("peak").over(earlier).alias("peak_before"))
    within = Window.partitionBy("slot", "second").orderBy("timestamp_ms").rowsBetween(Window.unboundedPreceding, -1)
    led = moments.join(seconds, ["slot", "second"]).withColumn("led", F.greatest("peak_before", F.max("best_value").over(within)))
    return led.where("led is null or best_value > led").select(
        "slot", (F.col("timestamp_ms") - clock.start_ms("slot")).alias("offset_ms"), "builder_pubkey", "best_value",
        (F.col("best_value") - F.col("led")).cast("decimal(38,0)").alias("rise"),
    )


def builder_head_to_head(bids: DataFrame) -> DataFrame:
    """Every two builders over the slots where both bid: who bid higher how often, and by how much on average.

    Pairs are made inside a slot, from one row per builder, and summed by each
    task before they are shuffled.
    """
    best = bids.where("slot is not null and builder_pubkey is not null and value is not null")
    best = best.groupBy("slot", "builder_pubkey").agg(F.max("value").alias("value"))
    slots = best.groupBy("slot").agg(F.array_sort(F.collect_list(F.struct("builder_pubkey", "value"))).alias("bidders"))
    one = slots.select("bidders", F.posexplode("bidders").alias("at", "own"))
    pairs = one.select("own", F.explode(F.slice("bidders", F.col("at") + 2, F.size("bidders"))).alias("rival"))
    own, rival = F.col("own.value"), F.col("rival.value")
    return pairs.groupBy(F.col("own.builder_pubkey").alias("builder_pubkey"), F.col("rival.builder_pubkey").alias("rival_pubkey")).agg(
        F.count("*").alias("n_slots"), F.count_if(own > rival).alias("n_higher"), F.count_if(own == rival).alias("n_equal"),
        F.count_if(own < rival).alias("n_lower"), (F.avg((own - rival).cast("double")) / 1e18).alias("avg_lead_eth"),
    )


def market_report(delivered: DataFrame, names: DataFrame, clock: SlotClock = DEFAULT_CLOCK) -> DataFrame:
    """Delivered blocks, their value and market share by day, relay and builder entity, with totals.

    A null ``url`` stands for all relays, a null ``entity`` for all builders. A block
    that several relays report counts once under each and once in totals over them.
    """
    entities = name_map(names).select("builder_pubkey", "entity")
    per_relay = delivered.groupBy("slot", "block_hash", "url").agg(F.max("builder_pubkey").alias("builder_pubkey"), F.max("value").alias("value"))
    over_all = per_relay.groupBy("slot", "block_hash").agg(F.max("builder_pubkey").alias("builder_pubkey"), F.max("value").alias("value"))
    blocks = per_relay.unionByName(over_all.withColumn("url", F.lit(None).cast("string"))).join(entities, "builder_pubkey", "left")
    blocks = blocks.select(clock.start_date("slot").alias("day"), "url", F.coalesce("entity", "builder_pubkey").alias("entity"), "value")
    by_entity = blocks.groupBy("day", "url", "entity").agg(F.count("*").alias("n_blocks"), F.sum("value").alias("value"))
    totals = by_entity.groupBy("day", "url").agg(F.sum("n_blocks").alias("all_blocks"), F.sum("value").alias("value"))
    same = F.col("e.day").eqNullSafe(F.col("t.day")) & F.col("e.url").eqNullSafe(F.col("t.url"))
    shares = by_entity.alias("e").join(totals.alias("t"), same).select("e.*", (F.col("n_blocks") / F.col("all_blocks")).alias("share"))
    whole = totals.select("day", "url", F.lit(None).cast("string").alias("entity"), F.col("all_blocks").alias("n_blocks"), "value", F.lit(1.0).alias("share"))
    return shares.unionByName(whole).select("day", "url", "entity", "n_blocks", wei_to_eth("value").alias("value_eth"), "share")
