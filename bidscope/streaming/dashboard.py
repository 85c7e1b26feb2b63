"""Live dashboard: the state of every slot, kept current from bids and deliveries.

Both arrive as streams and in any order. They are read as one query, so their
progress is checkpointed together. Each micro-batch is reduced to counts and
maxima per slot and builder and stored under its batch id; a batch that runs
again after a restart replaces its own rows. The days that the batch touched are
then summed up anew from all stored parts and replaced in the dashboard table,
whatever arrived first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope import schemas as S
from bidscope.functions.clock import DEFAULT_CLOCK
from bidscope.functions.units import wei_to_eth
from bidscope.operators.names import name_map
from bidscope.session import use_utc
from bidscope.sources.tables import BUCKET, Tables, bucket_of, read_or_empty, table_path
from bidscope.streaming.common import file_stream, run

PARTS = "dashboard_parts"


def slot_states(parts: DataFrame, names: DataFrame) -> DataFrame:
    """One row per slot from ``parts`` (slot, builder_pubkey, delivered, n, value), whose rows may be partial sums."""
    known = F.col("builder_pubkey").isNotNull() & F.col("value").isNotNull()
    ranked = F.when(known, F.struct((-F.col("value")).alias("lower"), "builder_pubkey"))
    builders = parts.groupBy("slot", "delivered", "builder_pubkey").agg(F.sum("n").alias("n"), F.max("value").alias("value"))
    bid = ~F.col("delivered")
    slots = builders.groupBy("slot").agg(
        F.coalesce(F.sum(F.when(bid, F.col("n"))), F.lit(0)).alias("n_bids"),
        F.count(F.when(bid, F.col("builder_pubkey"))).alias("n_builders"),
        F.min(F.when(bid, ranked)).alias("top"),
        F.min(F.when(~bid, ranked)).alias("won"),
    )
    shown = name_map(names).select("builder_pubkey", "display_name")
    top, won = (shown.select(F.col("builder_pubkey").alias(f"{x}_key"), F.col("display_name").alias(f"{x}_name")) for x in ("top", "won"))
    slots = slots.withColumn("top_key", F.col("top.builder_pubkey")).withColumn("won_key", F.col("won.builder_pubkey"))
    eth = lambda x: wei_to_eth((-F.col(f"{x}.lower")).cast(S.WEI))
    return slots.join(top, "top_key", "left").join(won, "won_key", "left").select(
        "slot", DEFAULT_CLOCK.start_time("slot").alias("slot_start"), "n_bids", "n_builders",
        F.coalesce("top_name", "top_key").alias("top_builder"), eth("top").alias("top_eth"),
        F.coalesce("won_name", "won_key").alias("winner"), eth("won").alias("winner_eth"),
    )


def _update(spark: SparkSession, warehouse: str, batch: DataFrame, batch_id: int) -> None:
    parts = table_path(warehouse, PARTS)
    counted = batch.where("slot is not null").groupBy("slot", "delivered", "builder_pubkey").agg(F.count("*").alias("n"), F.max("value").alias("value"))
    own = f"{parts}/batch={batch_id}"
    bucketed = counted.withColumn(BUCKET, bucket_of("slot"))
    bucketed.hint("rebalance", F.col(BUCKET)).write.mode("overwrite").partitionBy(BUCKET).parquet(own)
    stored = spark.read.schema(bucketed.schema.add("batch", "long")).parquet(parts)
    touched = [row[BUCKET] for row in stored.where(F.col("batch") == batch_id).select(BUCKET).distinct().collect()]
    if touched:
        states = slot_states(stored.where(F.col(BUCKET).isin(touched)), read_or_empty(spark, warehouse, S.BUILDER_NAMES))
        days = states.withColumn(BUCKET, bucket_of("slot")).hint("rebalance", F.col(BUCKET)).sortWithinPartitions(BUCKET, "slot")
        days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(table_path(warehouse, S.DASHBOARD))


def stream_dashboard(
    spark: SparkSession, bids: str, delivered: str, warehouse: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Keep ``live_dashboard`` in ``warehouse`` current from the folders ``bids`` and ``delivered``.

    With ``available_now`` the stream takes what is there and stops; otherwise it
    runs until stopped. Names come from the warehouse's ``builder_names``.
    """
    use_utc(spark)
    columns = ["slot", "builder_pubkey", "value"]
    news = [
        file_stream(spark, folder, schema, max_files_per_trigger).select(*columns, F.lit(won).alias("delivered"))
        for folder, schema, won in ((bids, S.BIDS_SCHEMA, False), (delivered, S.DELIVERED_SCHEMA, True))
    ]
    writer = news[0].unionByName(news[1]).writeStream.option("checkpointLocation", checkpoint)
    return run(writer.foreachBatch(lambda batch, batch_id: _update(spark, warehouse, batch, batch_id)), available_now)


def current_dashboard(spark: SparkSession, warehouse: str) -> DataFrame:
    """The dashboard as it is now, a row per slot."""
    return Tables(spark, warehouse).read_or_empty(S.DASHBOARD)
