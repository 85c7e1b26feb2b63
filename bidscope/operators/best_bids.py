"""Best bid per slot, builder and relay, with zero rows for absent builders.

A best-bid run processes the slots after a cursor up to a horizon two slots
behind the newest stored bid, so slots that may still receive bids are held
back. For every slot of the range it emits:

* real rows - one per (slot, builder, relay) with the highest non-null bid
  value, exact in wei;
* zero rows - ``(slot, builder, 0, 'N/A')`` for each registered builder with
  no real row in the slot, including slots that have no bids at all.

So every (slot, registered builder) pair of the range has its real rows or
exactly one zero row. Only ``url = 'N/A'`` tells a zero row from a real bid
of 0 wei.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.functions.units import zero_wei

NO_RELAY = "N/A"
HOLD_BACK = 2
# Slots per grid cell: the registry is expanded to (builder, cell) rows first,
# which are spread over the cluster before each cell expands to its slots.
CELL_SLOTS = 1024


@dataclass(frozen=True)
class SlotRange:
    """Slots ``after_slot + 1 .. horizon`` of one best-bid run."""

    after_slot: int | None
    horizon: int | None
    cursor: int | None = None

    @property
    def first(self) -> int | None:
        return None if self.after_slot is None else self.after_slot + 1

    @property
    def last(self) -> int | None:
        return self.horizon

    @property
    def n_slots(self) -> int:
        if self.after_slot is None or self.horizon is None:
            return 0
        return max(self.horizon - self.after_slot, 0)

    @property
    def empty(self) -> bool:
        return self.n_slots == 0


def _bounds(bids: DataFrame, best: DataFrame) -> DataFrame:
    parts = bids.select(
        F.col("slot").alias("bid_slot"), F.lit(None).cast("long").alias("best_slot")
    ).unionByName(
        best.select(F.lit(None).cast("long").alias("bid_slot"), F.col("slot").alias("best_slot"))
    )
    return parts.agg(
        F.min("bid_slot").alias("min_bid"),
        F.max("bid_slot").alias("max_bid"),
        F.max("best_slot").alias("max_best"),
    )


def range_row(bids: DataFrame, best: DataFrame, after_slot: int | None = None) -> DataFrame:
    """One row ``(after_slot, horizon, n_slots)`` resolving a run's range.

    ``after_slot`` is the parameter when given (0 counts as given), else the
    largest stored best-bid slot, else the smallest raw slot minus one. The
    horizon is the largest raw slot minus two, NULL when there are no bids.
    Both tables reduce to one column each and are combined by a union, so
    the whole resolution is one aggregate.
    """
    agg = _bounds(bids, best)
    given = F.lit(after_slot).cast("long")
    after = F.coalesce(given, F.col("max_best"), F.col("min_bid") - 1)
    horizon = F.col("max_bid") - F.lit(HOLD_BACK)
    n = F.when(horizon.isNull() | after.isNull(), F.lit(0).cast("long")).otherwise(
        F.greatest(horizon - after, F.lit(0).cast("long"))
    )
    return agg.select(
        after.cast("long").alias("after_slot"),
        horizon.cast("long").alias("horizon"),
        n.cast("long").alias("n_slots"),
        F.col("max_best").alias("cursor"),
    )


def range_from_bounds(
    after_slot: int | None, bid_min: int | None, bid_max: int | None, best_max: int | None
) -> SlotRange:
    """The same rule as :func:`range_row`, from already known slot bounds."""
    if after_slot is not None:
        after = after_slot
    elif best_max is not None:
        after = best_max
    else:
        after = None if bid_min is None else bid_min - 1
    horizon = None if bid_max is None else bid_max - HOLD_BACK
    return SlotRange(after, horizon, best_max)


def resolve_range(bids: DataFrame, best: DataFrame, after_slot: int | None = None) -> SlotRange:
    """Compute the range as driver-side scalars (one small aggregate job)."""
    row = range_row(bids, best, after_slot).first()
    return SlotRange(row["after_slot"], row["horizon"], row["cursor"])


def best_per_relay(bids: DataFrame, first_slot: int, last_slot: int) -> DataFrame:
    """Highest non-null value per (slot, builder, relay) for slots in range.

    Hash aggregation with a map-side partial max: repeated rows and hot
    builders collapse before the shuffle.
    """
    return (
        bids.where(
            F.col("slot").between(F.lit(first_slot), F.lit(last_slot))
            & F.col("builder_pubkey").isNotNull()
            & F.col("value").isNotNull()
        )
        .groupBy("slot", "builder_pubkey", "url")
        .agg(F.max("value").alias("highest_value"))
    )


def slot_grid(
    spark: SparkSession,
    keys: DataFrame,
    first_slot: int,
    last_slot: int,
    cell_slots: int = CELL_SLOTS,
    partitions: int | None = None,
) -> DataFrame:
    """Every (slot, key row) for slots ``first_slot..last_slot`` and rows of ``keys``.

    Built by expansion rather than a join: each key row expands to its cells
    of ``cell_slots`` slots, the cells are spread round-robin over
    ``partitions`` tasks, and each cell then expands to its slots. No task
    expands more than its share of the grid, whatever the number of keys or
    slots. Columns: ``slot`` followed by the columns of ``keys``.
    """
    key_cols = list(keys.columns)
    if last_slot < first_slot:
        return keys.select(F.lit(None).cast("long").alias("slot"), *key_cols).where(F.lit(False))
    lo, hi = first_slot, last_slot
    if partitions is None:
        # Spread enough tasks for the range: a short range (a micro-batch)
        # needs few, a long one gets the full shuffle parallelism.
        n_cells = hi // cell_slots - lo // cell_slots + 1
        partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 8 * n_cells)
    parts = partitions
    cells = keys.select(
        *key_cols,
        F.explode(F.sequence(F.lit(lo // cell_slots), F.lit(hi // cell_slots))).alias("cell"),
    ).repartition(parts)
    start = F.greatest(F.col("cell") * F.lit(cell_slots), F.lit(lo))
    end = F.least(F.col("cell") * F.lit(cell_slots) + F.lit(cell_slots - 1), F.lit(hi))
    return cells.select(
        F.explode(F.sequence(start.cast("long"), end.cast("long"))).alias("slot"),
        *key_cols,
    )


def absent_builders(grid: DataFrame, real: DataFrame) -> DataFrame:
    """Zero rows for grid cells without any real row."""
    return grid.join(
        real.select("slot", "builder_pubkey"), ["slot", "builder_pubkey"], "left_anti"
    ).select(
        "slot",
        "builder_pubkey",
        zero_wei().alias("highest_value"),
        F.lit(NO_RELAY).alias("url"),
    )


def best_bid_rows(grid: DataFrame, real: DataFrame) -> DataFrame:
    """Real rows plus zero rows in one pass.

    A full outer join of the grid with the real rows on (slot, builder)
    keeps every real row and turns every unmatched grid cell into a zero
    row, evaluating the aggregation once.
    """
    joined = grid.join(real, ["slot", "builder_pubkey"], "full_outer")
    return joined.select(
        "slot",
        "builder_pubkey",
        F.coalesce(F.col("highest_value"), zero_wei()).alias("highest_value"),
        F.coalesce(F.col("url"), F.lit(NO_RELAY)).alias("url"),
    )


def process_range(
    spark: SparkSession, bids: DataFrame, registry: DataFrame, rng: SlotRange
) -> DataFrame:
    """All rows a best-bid run appends for ``rng`` (empty for an empty range)."""
    if rng.empty:
        return spark.createDataFrame(
            [], "slot long, builder_pubkey string, highest_value decimal(38,0), url string"
        )
    real = best_per_relay(bids, rng.first, rng.last)
    grid = slot_grid(spark, registry.select("builder_pubkey"), rng.first, rng.last)
    return best_bid_rows(grid, real)
