"""A mix of sources at target weights by weighted fair queueing.

Every source serves its shuffled documents in turn. A document's virtual
finish time is the words its source has served by then, divided by the
source's target. Documents of all sources are sorted by finish time and cut
off at the total budget, so each source comes out near its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
BUCKETS = 1 << 10


def source_targets(sized: DataFrame) -> DataFrame:
    """(source, source_size, target) from (source, size).

    Sources in code point order, null last, weigh 1, 2, 3 and so on again. They
    share the sum of all sizes by weight; none gets more than ``MAX_COPIES``
    times its own size, and the others share the excess. The global windows
    hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    filled = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("cap", F.col("source_size") * MAX_COPIES)
        # With the sources of least room full, the rest share what is left. This
        # share per weight is largest when exactly the right sources are full.
        .withColumn(
            "share",
            (F.sum("source_size").over(everything) - filled("cap"))
            / (F.sum("weight").over(everything) - filled("weight")),
        )
        .withColumn("target", F.least(F.max("share").over(everything) * F.col("weight"), F.col("cap").cast("double")))
        .select("source", "source_size", "target")
    )


def _running(rows: DataFrame, parts: list[str], bucket: str, order: list[str]) -> DataFrame:
    """``rows`` with ``served``: the sum of sizes up to and with each row, in the order of bucket and ``order``.

    Sums of whole buckets are added up first, so that no task sorts more than one bucket.
    """
    sums = rows.groupBy(*parts, bucket).agg(F.sum("size").alias("bucket_size"))
    ahead = Window.partitionBy(*parts).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("ahead", F.coalesce(F.sum("bucket_size").over(ahead), F.lit(0)))
    inside = Window.partitionBy(*parts, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    left, right = rows.alias("l"), sums.alias("r")
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*parts, bucket]]
    return left.join(right, same).select("l.*", "ahead").withColumn("served", F.col("ahead") + F.sum("size").over(inside)).drop("ahead")


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns a row for each row of ``docs``: doc_id, text_hash (xxhash64 of the
    text), size (words; null text: 0), source_size, target, copies (0 to 3) and
    taken (size times copies). The order of documents depends on ``seed``,
    doc_id and text only, so reruns agree; rows that repeat all of these are
    interchangeable. Other columns are ignored.
    """
    sized = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            F.xxhash64("text").alias("text_hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    targets = saved(source_targets(sized))
    budget = F.lit(targets.agg(F.sum("source_size")).first()[0] or 0)
    order = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    shuffled = sized.where("size > 0").select(
        "row", "doc_id", "source", "size", order.alias("order"), F.shiftrightunsigned(order, 54).alias("bucket")
    )
    turns = _running(shuffled, ["source"], "bucket", ["order", "doc_id", "size", "row"]).alias("d")
    # All targets are served by time 1, but for the last document of each source; later than 2 nothing is taken.
    finish = (F.col("served") + F.col("turn") * F.col("source_size")) / F.col("target")
    queue = (
        turns.join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("row", "d.source", "order", "size", "served", "source_size", "target", F.explode(F.array(*map(F.lit, range(MAX_COPIES)))).alias("turn"))
        .select("row", "source", "order", "size", finish.alias("finish"))
        .where("finish <= 2")
        .withColumn("bucket", F.floor(F.col("finish") * BUCKETS))
    )
    taken = (
        _running(queue, [], "bucket", ["finish", "source", "order", "row"])
        .where(F.col("served") <= budget)
        .groupBy("row")
        .agg(F.count("*").alias("copies"))
    )
    copies = F.coalesce("copies", F.lit(0))
    return (
        sized.join(taken, "row", "left")
        .alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "text_hash", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))
    )
