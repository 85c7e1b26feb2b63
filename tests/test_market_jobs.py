"""Hand-worked cases of the dashboard, backfill, payload and maintenance jobs, and of runs. All rows are made up for the tests."""

import datetime as dt
import json
import random
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from bidscope import schemas as S
from bidscope.operators import competition, runs
from bidscope.plans import jobs
from bidscope.sources import sinks
from bidscope.sources.tables import Tables
from bidscope.streaming import dashboard

from .helpers import bid, bids_df

NOON = dt.datetime(2024, 1, 1, 12)
START = 1689423733
ETH = 10**18


def payload(slot, builder, value, url):
    return (slot, "0xp", f"0x{slot}", builder, "0xv", "0xfee", 1, 1, Decimal(value), 1, 1, url)


def arrive(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_dashboard_takes_bids_and_deliveries_in_any_order(spark, workdir):
    sinks.overwrite(spark.createDataFrame([("b", " Bee ")], S.NAMES_SCHEMA), workdir, S.BUILDER_NAMES)
    bids, won = f"{workdir}/bids", f"{workdir}/won"
    slot = 6884807
    delivered = lambda *rows: spark.createDataFrame(rows, S.DELIVERED_SCHEMA)

    def update():
        dashboard.stream_dashboard(spark, bids, won, workdir, f"{workdir}/ckpt", max_files_per_trigger=1)
        return {r["slot"]: tuple(r)[2:] for r in dashboard.current_dashboard(spark, workdir).collect()}

    arrive(bids_df(spark, [bid(slot, "a", ETH, "r"), bid(slot, "a", ETH, "r"), bid(slot, None, 9 * ETH, "r"), bid(None, "a", 1, "r")]), bids)
    arrive(delivered(payload(slot + 9000, "b", 3 * ETH, "r")), won)
    assert update() == {slot: (3, 1, "a", 1, None, None), slot + 9000: (0, 0, None, None, "Bee", 3)}
    arrive(bids_df(spark, [bid(slot, "b", 2 * ETH, "s"), bid(slot, "c", 2 * ETH, "s"), bid(slot + 9000, "a", None, "r")]), bids)
    arrive(delivered(payload(slot, "c", 2 * ETH, "r"), payload(slot, "c", 2 * ETH, "s")), won)
    want = {slot: (5, 3, "Bee", 2, "c", 2), slot + 9000: (1, 1, None, None, "Bee", 3)}
    assert update() == want
    assert update() == want


def test_a_dashboard_batch_that_runs_again_changes_nothing(spark, workdir):
    batch = bids_df(spark, [bid(5, "a", 1, "r")]).select("slot", "builder_pubkey", "value", F.lit(False).alias("delivered"))
    for _ in range(2):
        dashboard._update(spark, workdir, batch, 0)
    assert [r["n_bids"] for r in dashboard.current_dashboard(spark, workdir).collect()] == [1]


def test_backfill_asks_only_for_what_is_missing(spark, workdir):
    sinks.overwrite(spark.createDataFrame([("r", "R"), ("s", "S")], S.RELAYS_SCHEMA), workdir, S.RELAYS)
    rows = [(1, "r", 200, "[]", NOON), (1, "s", 500, "busy", NOON), (3, "r", 200, "<html>", NOON)]
    sinks.overwrite(spark.createDataFrame(rows, S.RESPONSES_SCHEMA), workdir, S.RELAY_RESPONSES)
    answers = {(1, "s"): 200, (2, "r"): 200, (2, "s"): 503}

    def fetch(requests):
        asked = [(r["slot"], r["url"]) for r in requests.collect()]
        return spark.createDataFrame([(*a, answers.get(a), "[]" if a in answers else None, NOON) for a in asked], S.RESPONSES_SCHEMA)

    found = lambda **kw: sorted((r["slot"], r["url"]) for r in jobs.backfill_run(spark, workdir, fetch, **kw).collect())
    assert found() == [(1, "s"), (2, "r"), (2, "s"), (3, "r"), (3, "s")]
    assert found() == [(2, "s"), (3, "r"), (3, "s")]
    assert found(from_slot=3) == [(3, "r"), (3, "s")]
    assert Tables(spark, workdir).responses().count() == 3 + 5 + 3 + 2


def test_overlapping_payload_answers_add_nothing(spark, workdir):
    block = {"slot": "7", "block_hash": "0x7", "builder_pubkey": "b", "value": str(10**30), "extra": 1}
    bad = [{**block, "slot": "8"}, {**block, "value": "x"}, {"slot": "7"}]
    rows = [(7, "r", 200, json.dumps([block, block, *bad]), NOON), (7, "s", 502, "down", NOON), (7, "t", 200, "[]", NOON)]
    answers = spark.createDataFrame(rows, S.RESPONSES_SCHEMA)
    for _ in range(2):
        stored = jobs.ingest_delivered_payloads(spark, workdir, answers).collect()
        assert [(r["slot"], r["url"], int(r["value"]), r["num_tx"]) for r in stored] == [(7, "r", 10**30, None)]
    t = Tables(spark, workdir)
    assert t.read(S.REJECTED_PAYLOADS).count() == 3 and t.read(S.FAILED_PAYLOADS).count() == 1


def test_compaction_keeps_every_row_in_fewer_files(spark, workdir):
    rows = [bid(s, "a", 1, "r") for s in (*range(40), 7300, None, None)] * 2
    for part in range(6):
        sinks.append(bids_df(spark, rows[part::6]), workdir, S.BUILDER_BIDS)
    t = Tables(spark, workdir)
    before, files = sorted(map(str, t.bids().collect())), len(t.files(S.BUILDER_BIDS))
    assert sorted(map(str, jobs.compact_bids(spark, workdir).collect())) == before
    kept = t.files(S.BUILDER_BIDS)
    # Two days are rewritten; the third lies in two files, which is few enough.
    assert len(kept) == 4 < files
    jobs.compact_bids(spark, workdir)
    assert t.files(S.BUILDER_BIDS) == kept


def test_a_failed_compaction_leaves_the_bids(spark, workdir, monkeypatch):
    for _ in range(4):
        sinks.append(bids_df(spark, [bid(1, "a", 1, "r")]), workdir, S.BUILDER_BIDS)
    files = Tables(spark, workdir).files(S.BUILDER_BIDS)

    def fail(*args):
        raise OSError("lost")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(sinks, "staged_replace_buckets", fail)
        jobs.compact_bids(spark, workdir)
    assert Tables(spark, workdir).files(S.BUILDER_BIDS) == files


@pytest.mark.parametrize("chunk", [1, 3, 1000])
def test_runs_go_on_across_chunks(spark, chunk):
    rng = random.Random(chunk)
    rows = [(key, slot, rng.random() < 0.3) for key in "abc" for slot in range(60) if rng.random() < 0.7]
    want = []
    for (key, state), run in groupby(rows, key=lambda row: (row[0], row[2])):
        slots = [row[1] for row in run]
        want.append((key, state, slots[0], slots[-1], len(slots)))
    found = runs.state_runs(spark.createDataFrame(rows, "key string, slot long, state boolean"), ["key"], chunk)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_registration_ends_where_the_answers_change(spark):
    rows = [(s, "r", 200, body, NOON) for s, body in ((1, "[1]"), (2, "[1]"), (3, "[]"), (5, "[1]"))] + [(4, "r", 500, None, NOON)]
    bids = spark.createDataFrame([(s, "0xf") for s in range(1, 6)] + [(2, ""), (2, None)], "slot long, proposer_fee_recipient string")
    got = runs.proposer_registration(spark.createDataFrame(rows, S.RESPONSES_SCHEMA), bids)
    assert sorted(tuple(r)[2:] for r in got.collect()) == [(1, 2, 2, True), (3, 3, 1, False), (5, 5, 1, True)]


def test_timeline_keeps_only_new_records(spark):
    start = START * 1000
    made = [("b", 5, -3000), ("a", 5, -3000), ("a", 4, -2000), ("c", 5, -1500), ("c", 8, 100), ("d", 7, 101), ("d", 9, 4000), ("d", 9, 4000)]
    bids = bids_df(spark, [bid(6884807, who, value, "r", start + at) for who, value, at in made])
    got = sorted(tuple(r)[1:] for r in competition.auction_timeline(bids).collect())
    assert got == [(-3000, "a", 5, None), (100, "c", 8, 3), (4000, "d", 9, 1)]
