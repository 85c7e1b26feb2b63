"""Runs: stretches of neighbouring rows in the same state.

A key with a long history is cut into chunks of slots. Runs are found inside the
chunks first; only those that touch a chunk's border can go on in another one,
at most two a chunk, and these are joined in a second step. So no task holds a
key's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.operators import coverage as C
from bidscope.operators.best_bids import NO_RELAY

CHUNK_SLOTS = 4096


def state_runs(rows: DataFrame, keys: list[str], chunk_slots: int = CHUNK_SLOTS) -> DataFrame:
    """(keys, state, first_slot, last_slot, n_slots) of each longest run of equal ``state``.

    ``rows`` has the keys, slot and state, once per key and slot. Slots that a key
    has no row for don't break a run.
    """
    chunk = F.floor(F.col("slot") / chunk_slots).alias("chunk")
    in_chunk = Window.partitionBy(*keys, "chunk").orderBy("slot")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(in_chunk)) | (F.row_number().over(in_chunk) == 1)
    parts = (
        rows.select(*keys, "slot", "state", chunk)
        .withColumn("changed", changed.cast("int"))
        .withColumn("part", F.sum("changed").over(in_chunk))
        .groupBy(*keys, "chunk", "part", "state")
        .agg(F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"), F.count("*").alias("n_slots"))
        .withColumn("last_part", F.max("part").over(Window.partitionBy(*keys, "chunk")))
    )
    at_border = (F.col("part") == 1) | (F.col("part") == F.col("last_part"))
    in_order = Window.partitionBy(*keys).orderBy("first_slot")
    goes_on = (F.lag("chunk").over(in_order) < F.col("chunk")) & F.col("state").eqNullSafe(F.lag("state").over(in_order))
    joined = (
        parts.where(at_border)
        .withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("run", F.sum("new").over(in_order))
        .groupBy(*keys, "run", "state")
        .agg(F.min("first_slot").alias("first_slot"), F.max("last_slot").alias("last_slot"), F.sum("n_slots").alias("n_slots"))
    )
    columns = [*keys, "state", "first_slot", "last_slot", "n_slots"]
    return parts.where(~at_border).select(columns).unionByName(joined.select(columns))


def builder_outages(best: DataFrame) -> DataFrame:
    """Stretches of slots in which a known builder stayed silent while others bid.

    A builder is silent in a slot that holds only its zero row. Slots without any
    bid say nothing about a builder and are left out. ``resumed`` tells whether it
    has bid again since.
    """
    real = F.col("url") != NO_RELAY
    states = best.groupBy("builder_pubkey", "slot").agg(F.max(real).alias("state"))
    with_bids = best.where(real).select("slot").distinct()
    last_active = states.where("state").groupBy("builder_pubkey").agg(F.max("slot").alias("last_active"))
    runs = state_runs(states.join(with_bids, "slot"), ["builder_pubkey"]).where(~F.col("state"))
    return runs.join(last_active, "builder_pubkey", "left").select(
        "builder_pubkey", "first_slot", "last_slot", "n_slots",
        F.coalesce(F.col("last_active") > F.col("last_slot"), F.lit(False)).alias("resumed"),
    )


def proposer_registration(responses: DataFrame, bids: DataFrame) -> DataFrame:
    """The relays that each proposer fee recipient appears registered with, over time.

    ``bids`` are those of ``responses``; they name the recipients of a slot. A relay
    that serves bids for it knows the proposer; one that answers with an empty list
    does not; a failed request says nothing.
    """
    recipients = bids.where("proposer_fee_recipient <> ''").select("slot", "proposer_fee_recipient").distinct()
    cells = C.cell_states(responses).where(F.col("state") != C.FAILED)
    states = cells.join(recipients, "slot").select("proposer_fee_recipient", "url", "slot", (F.col("state") == C.SERVING).alias("state"))
    return state_runs(states, ["proposer_fee_recipient", "url"]).select(
        "proposer_fee_recipient", "url", "first_slot", "last_slot", "n_slots", F.col("state").alias("registered")
    )
