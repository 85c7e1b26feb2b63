"""Approximate statistics over the raw bids.

Sketch-based aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna
style summaries for quantiles) merge partial results across tasks, so each
group costs a fixed-size sketch per task instead of its raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.units import wei_to_double

# Relative standard deviation asked of the distinct-count sketch; the reports
# promise at most 5% relative error, five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_builders(bids: DataFrame) -> DataFrame:
    """Per relay and UTC day: estimated distinct builders and exact bid rows."""
    return (
        bids.where(F.col("timestamp").isNotNull() & F.col("builder_pubkey").isNotNull())
        .withColumn("day", F.to_date("timestamp"))
        .groupBy("url", "day")
        .agg(
            F.approx_count_distinct("builder_pubkey", DISTINCT_RSD).alias("n_builders"),
            F.count(F.lit(1)).alias("n_bids"),
        )
    )


def approx_value_quantiles(bids: DataFrame) -> DataFrame:
    """Per builder: exact bid count and approximate p50, p90, p99 of value in ETH."""
    agg = (
        bids.where(F.col("builder_pubkey").isNotNull() & F.col("value").isNotNull())
        .groupBy("builder_pubkey")
        .agg(
            F.count(F.lit(1)).alias("n_bids"),
            F.percentile_approx(
                wei_to_double("value"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("q"),
        )
    )
    return agg.select(
        "builder_pubkey",
        "n_bids",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heavy_builders(bids: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Builders sending at least ``threshold`` of all bids, with their share.

    Per-builder counts are exact: they aggregate map-side to one partial row
    per builder and task, which is cheaper than a frequency sketch and has no
    estimation error. The total comes from the same small per-builder table.
    """
    counts = (
        bids.where(F.col("builder_pubkey").isNotNull())
        .groupBy("builder_pubkey")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.agg(F.sum("n").alias("total"))  # one row
    shares = counts.join(F.broadcast(total)).withColumn(
        "share", F.col("n").cast("double") / F.col("total").cast("double")
    )
    return shares.where(F.col("share") >= F.lit(threshold)).select("builder_pubkey", "share")
