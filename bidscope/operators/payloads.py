"""Reading the relays' answers to "payloads delivered in slot S".

They come as the answers about received bids do: a status and a JSON array of
objects, whose fields are read by name and as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope import schemas as S
from bidscope.functions import wire

FIELDS = [f for f in S.DELIVERED_SCHEMA if f.name != "url"]
BODY = T.ArrayType(T.StructType([T.StructField(f.name, T.StringType()) for f in FIELDS]))


def payload_objects(answers: DataFrame) -> DataFrame:
    """(slot, url, fetched_at, position, obj, typed, reason) for each object; reason is null if it can be stored.

    An object must name its block, its builder and the slot that was asked for, and
    every number that it has must be one.
    """
    body = F.from_json("body", BODY)
    objects = answers.where(wire.is_success()).select("slot", "url", "fetched_at", F.posexplode(body).alias("position", "obj"))
    typed = F.struct(*(F.col(f"obj.{f.name}").try_cast(f.dataType).alias(f.name) for f in FIELDS))
    unread = [F.col(f"obj.{f.name}").isNotNull() & F.col(f"typed.{f.name}").isNull() for f in FIELDS]
    reason = (
        F.when(~F.col("typed.slot").eqNullSafe(F.col("slot")), F.lit(wire.SLOT_MISMATCH))
        .when(F.col("obj.builder_pubkey").isNull() | F.col("obj.block_hash").isNull(), F.lit(wire.MISSING_BUILDER))
        .when(F.greatest(*unread), F.lit(wire.BAD_NUMBER))
    )
    return objects.withColumn("typed", typed).withColumn("reason", reason)


def delivered_blocks(objects: DataFrame) -> DataFrame:
    """One delivered block per slot and relay; of different ones, the smallest in all columns."""
    usable = objects.where("reason is null").groupBy("slot", "url").agg(F.min("typed").alias("typed"))
    return usable.select(*(f"typed.{f.name}" for f in FIELDS), "url")
