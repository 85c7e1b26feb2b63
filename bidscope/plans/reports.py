"""Read-only reports over a folder of stored tables.

Each report takes the session and the folder holding the tables (each table
as ``<root>/<name>.parquet``) and returns a DataFrame; nothing is written.
Parameters default as documented on each function. Jobs that write tables
live in :mod:`bidscope.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import best_bids as BB
from bidscope.operators import registry as R
from bidscope.operators import series as SE
from bidscope.session import use_utc
from bidscope.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


# ---------------------------------------------------------------- registry


def distinct_bid_builders(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct builder key in the raw bids with its number of rows."""
    return R.bid_builders(_tables(spark, root).bids())


def new_builders(spark: SparkSession, root: str) -> DataFrame:
    """Builders that bid but are not in the stored registry yet."""
    t = _tables(spark, root)
    return R.new_builders(t.bids(), t.registry())


def refresh_registry_preview(spark: SparkSession, root: str) -> DataFrame:
    """The registry as a refresh would leave it, without writing it."""
    t = _tables(spark, root)
    return R.refreshed_registry(t.bids(), t.registry())


# --------------------------------------------------------------- best bids


def processing_range(spark: SparkSession, root: str, after_slot: int | None = None) -> DataFrame:
    """The slot range the next best-bid run processes (one row)."""
    t = _tables(spark, root)
    return BB.range_row(t.bids(), t.best_bids(), after_slot).drop("cursor")


def _range(t: Tables, after_slot: int | None) -> BB.SlotRange:
    """The processing range from slot bounds (edge buckets only on bucketed tables)."""
    from bidscope import schemas as S

    bid_min, bid_max = t.slot_bounds(S.BUILDER_BIDS)
    _, best_max = t.slot_bounds(S.BEST_BIDS)
    return BB.range_from_bounds(after_slot, bid_min, bid_max, best_max)


def best_bid_per_relay(spark: SparkSession, root: str, after_slot: int | None = None) -> DataFrame:
    """Highest bid per slot, builder and relay over the processing range."""
    t = _tables(spark, root)
    rng = _range(t, after_slot)
    if rng.empty:
        return BB.best_per_relay(t.bids(), 1, 0)
    bids = t.bids(first_slot=rng.first, last_slot=rng.last)
    return BB.best_per_relay(bids, rng.first, rng.last).select(
        "slot", "builder_pubkey", "url", "highest_value"
    )


def absent_builders(spark: SparkSession, root: str, after_slot: int | None = None) -> DataFrame:
    """Zero rows for registered builders without a best bid in a slot of the range."""
    t = _tables(spark, root)
    rng = _range(t, after_slot)
    registry = R.refreshed_registry(t.bids(), t.registry())
    if rng.empty:
        grid = BB.slot_grid(spark, registry.select("builder_pubkey"), 1, 0)
        return BB.absent_builders(grid, BB.best_per_relay(t.bids(), 1, 0))
    real = BB.best_per_relay(t.bids(first_slot=rng.first, last_slot=rng.last), rng.first, rng.last)
    grid = BB.slot_grid(spark, registry.select("builder_pubkey"), rng.first, rng.last)
    return BB.absent_builders(grid, real)


def process_best_bids_preview(
    spark: SparkSession, root: str, after_slot: int | None = None
) -> DataFrame:
    """Rows the next best-bid run would append, without writing them."""
    t = _tables(spark, root)
    rng = _range(t, after_slot)
    registry = R.refreshed_registry(t.bids(), t.registry())
    bids = t.bids(first_slot=rng.first, last_slot=rng.last) if not rng.empty else t.bids()
    return BB.process_range(spark, bids, registry, rng)


# ------------------------------------------------------------------ series


def busiest_builder(best: DataFrame) -> str | None:
    """The builder with the most real rows in ``best`` (ties: smallest key).

    Used as the default case-study builder; computed by one aggregate.
    """
    row = (
        best.where(F.col("url") != F.lit(BB.NO_RELAY))
        .groupBy("builder_pubkey")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("builder_pubkey"))
        .first()
    )
    return None if row is None else row["builder_pubkey"]


def builder_series(
    spark: SparkSession, root: str, builder_pubkey: str | None = None, newest_first: bool = False
) -> DataFrame:
    """One builder's highest bid per processed slot, in exact ETH and as a double.

    ``builder_pubkey`` is matched exactly; when omitted the builder with the
    most real rows in ``best_bids`` is taken. Oldest slot first unless
    ``newest_first``.
    """
    t = _tables(spark, root)
    best = t.best_bids()
    key = builder_pubkey if builder_pubkey is not None else busiest_builder(best)
    return SE.builder_series(best, "" if key is None else key, newest_first)


def builder_series_all(spark: SparkSession, root: str) -> DataFrame:
    """Every builder's highest bid per slot across relays, in wei and ETH."""
    return SE.series_all(_tables(spark, root).best_bids()).select(
        "builder_pubkey", "slot", "max_wei", "max_bid_eth", "is_zero"
    )


def series_downsample(spark: SparkSession, root: str, points: int = 10) -> DataFrame:
    """Each builder's series thinned to about ``points`` evenly spaced slots."""
    return SE.downsample(SE.series_all(_tables(spark, root).best_bids()), points)


def processed_builders(spark: SparkSession, root: str) -> DataFrame:
    """Builders present in best_bids, including those with only zero rows."""
    return SE.processed_builders(_tables(spark, root).best_bids())


def windowed_builder_stats(spark: SparkSession, root: str, width: int = 75) -> DataFrame:
    """Per builder, statistics of its per-slot best bid over fixed slot windows."""
    return SE.windowed_stats(SE.series_all(_tables(spark, root).best_bids()), width)


def rolling_builder_stats(spark: SparkSession, root: str, width: int = 10) -> DataFrame:
    """Rolling max and mean of each builder's per-slot best bid over ``width`` slots."""
    return SE.rolling_stats(SE.series_all(_tables(spark, root).best_bids()), width)


def builder_series_from_bids(
    spark: SparkSession,
    root: str,
    builder_pubkey: str | None = None,
    after_slot: int | None = None,
) -> DataFrame:
    """From raw bids: one builder's highest bid in ETH per settled slot, 0 where absent.

    ``after_slot`` defaults to the smallest raw slot minus one; the horizon
    is the largest raw slot minus two. A builder outside the refreshed
    registry gives no rows. ``builder_pubkey`` defaults to the builder with
    the most raw bid rows (ties: smallest key).
    """
    from bidscope.functions.units import wei_to_eth

    t = _tables(spark, root)
    bids = t.bids()
    key = builder_pubkey
    if key is None:
        row = (
            R.bid_builders(bids).orderBy(F.desc("n_bids"), F.asc("builder_pubkey")).first()
        )
        key = None if row is None else row["builder_pubkey"]
    empty = spark.createDataFrame([], "slot long, max_bid_eth decimal(38,18), had_bid boolean")
    if key is None:
        return empty
    rng = BB.resolve_range(bids, spark.createDataFrame([], "slot long"), after_slot)
    if rng.empty:
        return empty
    registry = R.refreshed_registry(bids, t.registry()).where(F.col("builder_pubkey") == F.lit(key))
    grid = BB.slot_grid(spark, registry.select("builder_pubkey"), rng.first, rng.last)
    one = (
        t.bids(first_slot=rng.first, last_slot=rng.last)
        .where((F.col("builder_pubkey") == F.lit(key)) & F.col("value").isNotNull())
        .groupBy("slot")
        .agg(F.max("value").alias("max_wei"))
    )
    joined = grid.join(one, "slot", "left")
    return joined.select(
        "slot",
        F.coalesce(wei_to_eth("max_wei"), wei_to_eth(F.lit(0))).alias("max_bid_eth"),
        F.col("max_wei").isNotNull().alias("had_bid"),
    )


# ------------------------------------------------------------------ ingest


def ingest_preview(spark: SparkSession, root: str) -> DataFrame:
    """Typed bids that ingesting the stored relay responses yields."""
    from bidscope.operators import ingest as I

    return I.parse_responses(_tables(spark, root).responses())


def rejected_bids(spark: SparkSession, root: str) -> DataFrame:
    """Bid objects in successful responses that ingest refuses, with the reason."""
    from bidscope.operators import ingest as I

    return I.rejected_bids(I.bid_objects(_tables(spark, root).responses()))


def failed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Relay responses that carry no usable bid list."""
    from bidscope.operators import ingest as I

    return I.failed_requests(_tables(spark, root).responses())


def response_entry_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bid entries in each stored relay response (NULL for a failed request)."""
    from bidscope.operators import ingest as I

    return I.entry_counts(_tables(spark, root).responses())


# ---------------------------------------------------------------- coverage


def relay_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per slot: relays serving bids, answering empty, and failing."""
    from bidscope.operators import coverage as C

    return C.relay_coverage(_tables(spark, root).responses())


def relay_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Relays that served nothing or failed while another relay served the slot."""
    from bidscope.operators import coverage as C

    return C.relay_gaps(_tables(spark, root).responses())


def relay_health(spark: SparkSession, root: str) -> DataFrame:
    """Per relay: how often it answered with bids, empty, or failed."""
    from bidscope.operators import coverage as C

    t = _tables(spark, root)
    return C.relay_health(t.responses(), t.relays())


def refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Requests answered more than once and how the answers differ."""
    from bidscope.operators import coverage as C

    return C.refetch_changes(_tables(spark, root).responses())


def _response_slots(t: Tables):
    row = t.responses().agg(F.min("slot").alias("lo"), F.max("slot").alias("hi")).first()
    return row["lo"], row["hi"]


def request_grid(
    spark: SparkSession, root: str, first_slot: int | None = None, last_slot: int | None = None
) -> DataFrame:
    """The request URL for every slot of a range and every relay.

    The range defaults to the smallest and largest slot of the stored responses.
    """
    from bidscope.operators import coverage as C

    t = _tables(spark, root)
    if first_slot is None or last_slot is None:
        lo, hi = _response_slots(t)
        first_slot = lo if first_slot is None else first_slot
        last_slot = hi if last_slot is None else last_slot
    return C.request_grid(spark, t.relays(), first_slot, last_slot)


def backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    """Slot-relay requests of the stored response range still lacking a successful answer."""
    from bidscope.operators import coverage as C

    t = _tables(spark, root)
    lo, hi = _response_slots(t)
    return C.backfill_requests(spark, t.relays(), t.responses(), lo, hi)


# ----------------------------------------------------------------- auction


def delivered_winners(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered block: winning builder, value, reporting relays."""
    from bidscope.operators import auction as A

    return A.delivered_winners(_tables(spark, root).delivered())


def vanilla_slots(spark: SparkSession, root: str) -> DataFrame:
    """Slots of the delivered range without a relay-delivered block."""
    from bidscope.operators import auction as A

    t = _tables(spark, root)
    d = t.delivered()
    row = d.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi")).first()
    return A.vanilla_slots(spark, d, t.bids(), row["lo"], row["hi"])


def busiest_bidder(bids: DataFrame) -> str | None:
    """The builder with the most raw bid rows (ties: smallest key)."""
    row = R.bid_builders(bids).orderBy(F.desc("n_bids"), F.asc("builder_pubkey")).first()
    return None if row is None else row["builder_pubkey"]


def winner_vs_builder(spark: SparkSession, root: str, builder_pubkey: str | None = None) -> DataFrame:
    """One builder's best bid against the delivered winner in each delivered slot.

    ``builder_pubkey`` defaults to the builder with the most raw bid rows.
    """
    from bidscope.operators import auction as A

    t = _tables(spark, root)
    bids = t.bids()
    key = builder_pubkey if builder_pubkey is not None else busiest_bidder(bids)
    return A.winner_vs_builder(t.delivered(), bids, key or "")


def winner_vs_top_bid(spark: SparkSession, root: str) -> DataFrame:
    """Whether each delivered block was the highest bid the relays saw."""
    from bidscope.operators import auction as A

    t = _tables(spark, root)
    return A.winner_vs_top_bid(t.delivered(), t.bids())


def winner_timing(spark: SparkSession, root: str) -> DataFrame:
    """When the winning block first reached a relay and how many bids came after."""
    from bidscope.operators import auction as A

    t = _tables(spark, root)
    return A.winner_timing(t.delivered(), t.bids())


def proposer_delays(spark: SparkSession, root: str) -> DataFrame:
    """Which proposers wait past their slot's start before choosing a block, and what the wait earned."""
    from bidscope.operators import auction as A

    t = _tables(spark, root)
    return A.proposer_delays(t.delivered(), t.bids())


def relay_selection(spark: SparkSession, root: str) -> DataFrame:
    """Relays in the order in which a proposer should register with them."""
    from bidscope.operators import relay_choice

    t = _tables(spark, root)
    return relay_choice.relay_selection(t.bids(), t.relays())


def builder_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per builder: slots bid, slots won, win rate."""
    from bidscope.operators import auction as A

    t = _tables(spark, root)
    return A.builder_win_rate(t.delivered(), t.bids())


# --------------------------------------------------------------- bid stats


def relay_bid_share(spark: SparkSession, root: str) -> DataFrame:
    """Per relay: bids, distinct blocks and builders, share of all bids."""
    from bidscope.operators import bid_stats as B

    t = _tables(spark, root)
    return B.relay_bid_share(t.bids(), t.relays())


def builder_relay_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Which relays each builder uses, with counts and top value."""
    from bidscope.operators import bid_stats as B

    return B.builder_relay_matrix(_tables(spark, root).bids())


def multi_relay_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks sent to several relays and how far apart they arrived."""
    from bidscope.operators import bid_stats as B

    return B.multi_relay_blocks(_tables(spark, root).bids())


def slot_competition(spark: SparkSession, root: str) -> DataFrame:
    """Per slot: competing builders and the best-to-second margin."""
    from bidscope.operators import bid_stats as B

    return B.slot_competition(_tables(spark, root).bids())


def top_builders_per_slot(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-bidding builders of each slot."""
    from bidscope.operators import bid_stats as B

    return B.top_builders_per_slot(_tables(spark, root).bids(), 3)


def bid_ladder(spark: SparkSession, root: str) -> DataFrame:
    """How each builder raised its bid during each slot."""
    from bidscope.operators import bid_stats as B

    return B.bid_ladder(_tables(spark, root).bids())


def builder_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per builder and UTC day: bids, slots, relays and top bid."""
    from bidscope.operators import bid_stats as B

    return B.builder_daily_summary(_tables(spark, root).bids())


def proposer_relay_usage(spark: SparkSession, root: str) -> DataFrame:
    """Which relays carry bids for each proposer fee recipient."""
    from bidscope.operators import bid_stats as B

    return B.proposer_relay_usage(_tables(spark, root).bids())


def relay_slot_best(spark: SparkSession, root: str) -> DataFrame:
    """The best bid each relay held in each slot and who made it."""
    from bidscope.operators import bid_stats as B

    return B.relay_slot_best(_tables(spark, root).bids())


def builder_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """When and where each builder key first bid, and whether it is registered."""
    from bidscope.operators import bid_stats as B

    t = _tables(spark, root)
    return B.builder_first_seen(t.bids(), t.registry())


def late_bids(spark: SparkSession, root: str) -> DataFrame:
    """Stored bids at or below the processed cursor (left out by incremental runs)."""
    from bidscope.operators import bid_stats as B

    t = _tables(spark, root)
    cursor = t.best_bids().agg(F.max("slot").alias("c")).first()["c"]
    if cursor is None:
        return B.late_bids(t.bids(), None)
    return B.late_bids(t.bids(last_slot=cursor), cursor)


def slot_clock(spark: SparkSession, root: str) -> DataFrame:
    """Bid times mapped to clock slots and the start of the next slot."""
    from bidscope.operators import bid_stats as B

    return B.slot_clock(_tables(spark, root).bids())


def timely_best_bids(
    spark: SparkSession, root: str, cutoff_ms: int = 0, after_slot: int | None = None
) -> DataFrame:
    """Best bids per slot, builder and relay made no later than slot start + cutoff."""
    from bidscope.operators import bid_stats as B

    t = _tables(spark, root)
    rng = _range(t, after_slot)
    if rng.empty:
        return B.timely_best_bids(t.bids(), 1, 0, cutoff_ms)
    bids = t.bids(first_slot=rng.first, last_slot=rng.last)
    return B.timely_best_bids(bids, rng.first, rng.last, cutoff_ms).select(
        "slot", "builder_pubkey", "url", "highest_value", "n_dropped"
    )


# ------------------------------------------------------------------- names


def named_builders(spark: SparkSession, root: str) -> DataFrame:
    """Builder keys with their display names and entities."""
    from bidscope.operators import names as N

    t = _tables(spark, root)
    return N.named_builders(t.bids(), t.names())


def builder_entity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Bids rolled up from keys to named builder entities."""
    from bidscope.operators import names as N

    t = _tables(spark, root)
    return N.builder_entity_stats(t.bids(), t.names())


# ------------------------------------------------------------------ approx


def approx_distinct_builders(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct builders per relay and UTC day."""
    from bidscope.operators import approx as AP

    return AP.approx_distinct_builders(_tables(spark, root).bids())


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of each builder's bid values in ETH."""
    from bidscope.operators import approx as AP

    return AP.approx_value_quantiles(_tables(spark, root).bids())


def approx_heavy_builders(spark: SparkSession, root: str) -> DataFrame:
    """Builders sending at least one percent of all bids, with their shares."""
    from bidscope.operators import approx as AP

    return AP.heavy_builders(_tables(spark, root).bids(), 0.01)


# ----------------------------------------------------------------- quality


def dedupe_bids_preview(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bid rows with their number of stored copies."""
    from bidscope.operators import quality as Q

    return Q.dedupe_bids(_tables(spark, root).bids())


def dedupe_best_bids_preview(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of best_bids."""
    from bidscope.operators import quality as Q

    return Q.dedupe_best_bids(_tables(spark, root).best_bids())


def best_bids_check(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations in stored best_bids."""
    from bidscope.operators import quality as Q

    t = _tables(spark, root)
    best = t.best_bids()
    row = best.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi")).first()
    return Q.best_bids_check(spark, best, t.registry(), row["lo"], row["hi"])


# ------------------------------------------------------------------ source


def relay_scan(
    spark: SparkSession,
    root: str,
    first_slot: int | None = None,
    last_slot: int | None = None,
    fetch=None,
) -> DataFrame:
    """Fetch every listed relay's received-bids answer for each slot of a range.

    The range defaults to the slots of the stored responses. Returns
    ``relay_responses`` rows; ``fetch`` replaces the HTTP client (tests,
    replays from files).
    """
    from bidscope.sources.relay_http import scan_relays

    grid = request_grid(spark, root, first_slot, last_slot)
    return scan_relays(grid, fetch)


def relay_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Slot-builder pairs whose best bid differs between relays."""
    from bidscope.operators import bid_stats as B

    return B.relay_disagreement(_tables(spark, root).bids())


def bid_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per builder and relay: bid arrival times relative to slot start."""
    from bidscope.operators import bid_stats as B

    return B.bid_arrival_profile(_tables(spark, root).bids())


def relay_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Per relay: delay behind the first relay for blocks that reached several relays."""
    from bidscope.operators import bid_stats as B

    return B.relay_propagation(_tables(spark, root).bids())


# ------------------------------------------------------- runs and competition


def builder_outages(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of slots in which a known builder stayed silent while others bid."""
    from bidscope.operators import runs

    return runs.builder_outages(_tables(spark, root).best_bids())


def proposer_registration(spark: SparkSession, root: str) -> DataFrame:
    """The relays that each proposer fee recipient appears registered with, over time."""
    from bidscope.operators import ingest, runs

    responses = _tables(spark, root).responses()
    return runs.proposer_registration(responses, ingest.parse_responses(responses))


def auction_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every moment at which a slot's leading bid rose."""
    from bidscope.operators import competition

    return competition.auction_timeline(_tables(spark, root).bids())


def builder_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Every two builders compared over the slots where both bid."""
    from bidscope.operators import competition

    return competition.builder_head_to_head(_tables(spark, root).bids())


def market_report(spark: SparkSession, root: str) -> DataFrame:
    """Delivered blocks and market shares by day, relay and builder entity."""
    from bidscope.operators import competition

    t = _tables(spark, root)
    return competition.market_report(t.delivered(), t.names())


def builder_operators(spark: SparkSession, root: str) -> DataFrame:
    """Every builder key with the operator it belongs to, by common blocks and names."""
    from bidscope.operators import builder_links

    t = _tables(spark, root)
    return builder_links.builder_operators(t.bids(), t.names())
