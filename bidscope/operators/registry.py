"""The builder registry: every builder key ever seen bidding.

Keys are compared exactly as stored (case and white space matter, so an
upper-case spelling of a key is another builder); null keys are never
registered; existing entries are never removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bid_builders(bids: DataFrame) -> DataFrame:
    """Distinct non-null builder keys with their number of bid rows.

    The count aggregates map-side first, so a builder sending a large share
    of all bids costs one partial row per task before the shuffle.
    """
    return (
        bids.where(F.col("builder_pubkey").isNotNull())
        .groupBy("builder_pubkey")
        .agg(F.count(F.lit(1)).alias("n_bids"))
    )


def new_builders(bids: DataFrame, registry: DataFrame) -> DataFrame:
    """Keys that bid but are not registered yet."""
    seen = bids.where(F.col("builder_pubkey").isNotNull()).select("builder_pubkey").distinct()
    return seen.join(registry.select("builder_pubkey"), "builder_pubkey", "left_anti")


def refreshed_registry(bids: DataFrame, registry: DataFrame) -> DataFrame:
    """Stored registry plus every key seen in ``bids`` (all slots)."""
    seen = bids.where(F.col("builder_pubkey").isNotNull()).select("builder_pubkey")
    stored = registry.where(F.col("builder_pubkey").isNotNull()).select("builder_pubkey")
    return stored.unionByName(seen).distinct()
