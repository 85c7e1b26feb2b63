"""Delays of proposers by hand, and the choice of relays against a plain greedy search. All bids are made up for the tests."""

from collections import defaultdict
from decimal import Decimal
from bidscope.operators.relay_choice import relay_selection
from bidscope.plans import reports

from .helpers import bid, bids_df, data_root

SLOT = 6884810
START = (1689423733 + (SLOT - 6884807) * 12) * 1000
ETH = 10**18


def payload(slot, block, proposer, value):
    return (slot, "0xp", block, "0xa", proposer, "0xf", 1, 1, Decimal(value), 1, 1, "r1")


def test_relays_are_ranked_by_what_they_add(spark):
    relays = spark.createDataFrame([(url, url) for url in "dcba"], "url string, relay_name string")
    bids = [bid(1, "x", 5, "a"), bid(2, "x", 5, "a"), bid(1, "x", 6, "b"), bid(2, "x", 3, "b"), bid(3, "x", 2, "c"), bid(3, "x", 2, "d")]
    bids += [bid(None, "x", 99, "d"), bid(4, "x", None, "d"), bid(4, "x", -1, "d"), bid(5, "x", 99, "unlisted")]
    got = relay_selection(bids_df(spark, bids * 2), relays).collect()
    wei = lambda eth: int(eth * ETH)
    assert [(r["rank"], r["url"], wei(r["gain_eth"]), wei(r["total_eth"])) for r in got] == [
        (1, "a", 10, 10), (2, "c", 2, 12), (3, "b", 1, 13), (4, "d", 0, 13),
    ]
    assert [r["url"] for r in relay_selection(bids_df(spark, []), relays).collect()] == ["a", "b", "c", "d"]


def test_relay_selection_matches_a_plain_greedy_search(spark):
    root = data_root("sf0.001")
    best = defaultdict(dict)
    for slot, url, value in spark.read.parquet(f"{root}/builder_bids.parquet").select("slot", "url", "value").collect():
        if slot is not None and value is not None:
            best[slot][url] = max(int(value), best[slot].get(url, 0))
    left = {r["url"] for r in spark.read.parquet(f"{root}/relays.parquet").collect()}
    worth = lambda urls: sum(max((slot.get(url, 0) for url in urls), default=0) for slot in best.values())
    want, chosen = [], []
    while left:
        url = min(left, key=lambda url: (-worth([*chosen, url]), url))
        left.remove(url)
        chosen.append(url)
        want.append((len(chosen), url, worth(chosen)))
    got = reports.relay_selection(spark, root).collect()
    assert [(r["rank"], r["url"], int(r["total_eth"].scaleb(18))) for r in got] == want
