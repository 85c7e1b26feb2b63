"""Which relays a proposer gains most from, given those it already uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.units import wei_to_eth


def relay_selection(bids: DataFrame, relays: DataFrame) -> DataFrame:
    """Rank all relays, each by how much it adds to the best bids of those ranked before it.

    A set of relays is worth the sum over all slots of the best bid on any of
    them. Bids are brought down to one row per slot, with the best bid of each
    relay, and cached; each rank then takes one pass over those rows. Only a gain
    for each relay reaches the driver. Of relays that add equally much, the one
    with the smallest url comes first.
    """
    spark = bids.sparkSession
    left = {row["url"] for row in relays.select("url").collect()}
    offers = (
        bids.where(F.col("slot").isNotNull() & (F.col("value") > 0))
        .join(F.broadcast(relays.select("url")), "url", "left_semi")
        .groupBy("slot", "url")
        .agg(F.max("value").alias("value"))
        .groupBy("slot")
        .agg(F.collect_list(F.struct("url", "value")).alias("offers"))
        .persist()
    )
    nothing = F.lit(0).cast("decimal(38,0)")
    ranked: list[str] = []
    rows, total = [], 0
    while left:
        chosen = F.filter("offers", lambda offer: offer["url"].isin(ranked))
        best = F.coalesce(F.array_max(F.transform(chosen, lambda offer: offer["value"])), nothing)
        raised = (
            offers.select(best.alias("best"), F.inline("offers"))
            .where(~F.col("url").isin(ranked) & (F.col("value") > F.col("best")))
            .groupBy("url")
            .agg(F.sum(F.col("value") - F.col("best")).alias("gain"))
        )
        gains = {row["url"]: int(row["gain"]) for row in raised.collect()}
        url = min(left, key=lambda url: (-gains.get(url, 0), url))
        left.remove(url)
        ranked.append(url)
        total += gains.get(url, 0)
        rows.append((len(ranked), url, str(gains.get(url, 0)), str(total)))
    offers.unpersist()
    found = spark.createDataFrame(rows, "rank int, url string, gain string, total string")
    return found.select("rank", "url", wei_to_eth("gain").alias("gain_eth"), wei_to_eth("total").alias("total_eth"))
