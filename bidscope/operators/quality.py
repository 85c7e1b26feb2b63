"""Data quality: repeated rows in the raw bids and rule checks on best_bids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators.best_bids import NO_RELAY, slot_grid
from bidscope.schemas import BEST_BID_COLUMNS, BID_COLUMNS


def dedupe_bids(bids: DataFrame) -> DataFrame:
    """One row per distinct bid row (nulls equal nulls) with its number of copies.

    A group-by over all columns aggregates map-side first, so even a row
    stored a very large number of times is counted per task before the
    shuffle instead of being sent whole to one task.
    """
    return bids.groupBy(*BID_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def dedupe_best_bids(best: DataFrame) -> DataFrame:
    """Distinct rows of best_bids."""
    return best.select(BEST_BID_COLUMNS).distinct()


REPEATED = "repeated_row"
ZERO_WITH_REAL = "zero_with_real"
UNREGISTERED = "unregistered"
MISSING = "missing"


def best_bids_check(
    spark: SparkSession, best: DataFrame, registry: DataFrame, first_slot, last_slot
) -> DataFrame:
    """Every rule violation of best_bids, one row per (slot, builder, problem).

    ``first_slot``/``last_slot`` bound the stored range used for missing
    (slot, registered builder) pairs.
    """
    copies = best.groupBy(*BEST_BID_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    pairs = copies.groupBy("slot", "builder_pubkey").agg(
        F.sum("copies").alias("n_rows"),
        F.max("copies").alias("max_copies"),
        F.max((F.col("url") == F.lit(NO_RELAY)).cast("int")).alias("has_zero"),
        F.max((F.col("url") != F.lit(NO_RELAY)).cast("int")).alias("has_real"),
    )
    reg = registry.select("builder_pubkey").distinct().withColumn("registered", F.lit(True))
    flagged = pairs.join(reg, "builder_pubkey", "left")
    problems = F.filter(
        F.array(
            F.when(F.col("max_copies") > 1, F.lit(REPEATED)),
            F.when((F.col("has_zero") == 1) & (F.col("has_real") == 1), F.lit(ZERO_WITH_REAL)),
            F.when(F.col("registered").isNull(), F.lit(UNREGISTERED)),
        ),
        lambda p: p.isNotNull(),
    )
    found = flagged.select(
        "slot",
        "builder_pubkey",
        F.explode(problems).alias("problem"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )
    if first_slot is None or last_slot is None:
        return found
    grid = slot_grid(spark, registry.select("builder_pubkey").distinct(), first_slot, last_slot)
    missing = grid.join(
        pairs.select("slot", "builder_pubkey"), ["slot", "builder_pubkey"], "left_anti"
    ).select(
        "slot", "builder_pubkey", F.lit(MISSING).alias("problem"), F.lit(0).cast("long").alias("n_rows")
    )
    return found.unionByName(missing)
