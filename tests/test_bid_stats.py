"""Bid analytics on small made-up bids, including ties and missing values."""

from decimal import Decimal
from bidscope.operators import bid_stats as B

from .helpers import bid, bids_df

ROWS = [
    bid(1, "0xb", 10, "r1", block="k1"),
    bid(1, "0xa", 10, "r1", block="k2"),
    bid(1, "0xc", 4, "r2", block="k3"),
    bid(1, "0xc", None, "r2", block="k4"),
    bid(2, "0xa", 3, "r1", block="k5"),
    bid(2, None, 99, "r1", block="k6"),
]


def test_relay_slot_best_breaks_ties_by_smallest_key(spark):
    got = {(r["slot"], r["url"]): r for r in B.relay_slot_best(bids_df(spark, ROWS)).collect()}
    assert got[(1, "r1")]["top_builder"] == "0xa" and got[(1, "r1")]["top_value"] == Decimal(10)
    assert got[(1, "r1")]["n_builders"] == 2
    assert got[(1, "r2")]["top_builder"] == "0xc"
    assert got[(2, "r1")]["top_builder"] == "0xa"


def test_competition_with_tied_builders(spark):
    got = {r["slot"]: r for r in B.slot_competition(bids_df(spark, ROWS)).collect()}
    assert got[1]["n_builders"] == 3 and got[1]["n_bids"] == 3
    assert got[1]["top_value"] == got[1]["second_value"] == Decimal(10)
    assert got[1]["margin"] == Decimal(0)
    assert got[2]["second_value"] is None and got[2]["margin"] is None


def test_top_three_order(spark):
    rows = B.top_builders_per_slot(bids_df(spark, ROWS), 3).collect()
    slot1 = [(r["rank"], r["builder_pubkey"]) for r in sorted(rows, key=lambda r: (r["slot"], r["rank"])) if r["slot"] == 1]
    assert slot1 == [(1, "0xa"), (2, "0xb"), (3, "0xc")]


def test_ladder_counts_distinct_blocks(spark):
    rows = ROWS + [bid(1, "0xc", 6, "r1", block="k3")]
    got = {(r["slot"], r["builder_pubkey"]): r for r in B.bid_ladder(bids_df(spark, rows)).collect()}
    c = got[(1, "0xc")]
    assert c["n_bids"] == 1 and c["min_value"] == Decimal(4) and c["max_value"] == Decimal(6)
    assert c["raise"] == Decimal(2)
