"""Approximate reports against exact brute-force answers."""

import os
from decimal import Decimal

from bidscope.plans import reports

from .compare import duck


def root01(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_builders_within_five_percent(spark, data_dir):
    root = root01(data_dir)
    got = {(r["url"], r["day"]): (r["n_builders"], r["n_bids"]) for r in reports.approx_distinct_builders(spark, root).collect()}
    exact = duck(root).execute(
        """SELECT url, CAST("timestamp" AS DATE), count(DISTINCT builder_pubkey), count(*)
           FROM builder_bids WHERE "timestamp" IS NOT NULL AND builder_pubkey IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    assert len(got) == len(exact)
    for url, day, n, bids in exact:
        est, rows = got[(url, day)]
        assert rows == bids
        assert abs(est - n) <= 0.05 * n


def test_value_quantiles_rank_within_one_percent(spark, data_dir):
    root = root01(data_dir)
    got = {r["builder_pubkey"]: r for r in reports.approx_value_quantiles(spark, root).collect()}
    con = duck(root)
    values = {}
    for key, v in con.execute(
        "SELECT builder_pubkey, value FROM builder_bids WHERE builder_pubkey IS NOT NULL AND value IS NOT NULL"
    ).fetchall():
        values.setdefault(key, []).append(float(v / Decimal(10**18)))
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n_bids"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            est = got[key][col]
            below = sum(1 for v in vals if v < est)
            at_most = sum(1 for v in vals if v <= est)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1, (key, col)


def test_heavy_builders_thresholds(spark, data_dir):
    root = root01(data_dir)
    got = {r["builder_pubkey"]: r["share"] for r in reports.approx_heavy_builders(spark, root).collect()}
    rows = duck(root).execute(
        """SELECT builder_pubkey, count(*) * 1.0 / sum(count(*)) OVER () FROM builder_bids
           WHERE builder_pubkey IS NOT NULL GROUP BY 1"""
    ).fetchall()
    for key, share in rows:
        if share >= 0.01:
            assert key in got and abs(got[key] - float(share)) <= 0.005
        if share < 0.005:
            assert key not in got


def test_arrival_profile_against_brute_force(spark, data_dir):
    root = root01(data_dir)
    got = {(r["builder_pubkey"], r["url"]): r for r in reports.bid_arrival_profile(spark, root).collect()}
    offsets = {}
    for key, url, slot, ts in duck(root).execute(
        """SELECT builder_pubkey, url, slot, timestamp_ms FROM builder_bids
           WHERE slot IS NOT NULL AND builder_pubkey IS NOT NULL AND timestamp_ms IS NOT NULL"""
    ).fetchall():
        offsets.setdefault((key, url), []).append(ts - (1689423733 + (slot - 6884807) * 12) * 1000)
    assert set(got) == set(offsets)
    for k, vals in offsets.items():
        vals.sort()
        row, n = got[k], len(vals)
        assert row["n_bids"] == n
        assert row["first_offset_ms"] == vals[0] and row["last_offset_ms"] == vals[-1]
        assert abs(row["share_after_start"] - sum(v > 0 for v in vals) / n) < 1e-9
        for q, col in [(0.5, "p50_offset_ms"), (0.9, "p90_offset_ms")]:
            est = row[col]
            below = sum(v < est for v in vals)
            at_most = sum(v <= est for v in vals)
            assert below - 0.01 * n - 1 <= q * n <= at_most + 0.01 * n + 1


def test_relay_propagation_against_brute_force(spark, data_dir):
    root = root01(data_dir)
    got = {r["url"]: r for r in reports.relay_propagation(spark, root).collect()}
    rows = duck(root).execute(
        """SELECT block_hash, url, min(timestamp_ms) FROM builder_bids
           WHERE block_hash IS NOT NULL AND timestamp_ms IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    per_block = {}
    for block, url, ts in rows:
        per_block.setdefault(block, {})[url] = ts
    delays = {}
    for arrivals in per_block.values():
        if len(arrivals) < 2:
            continue
        first = min(arrivals.values())
        for url, ts in arrivals.items():
            delays.setdefault(url, []).append(ts - first)
    assert set(got) == set(delays)
    for url, vals in delays.items():
        vals.sort()
        row, n = got[url], len(vals)
        assert row["n_blocks"] == n and row["n_first"] == sum(v == 0 for v in vals)
        assert row["max_delay_ms"] == vals[-1]
        for q, col in [(0.5, "p50_delay_ms"), (0.9, "p90_delay_ms")]:
            est = row[col]
            assert sum(v < est for v in vals) - 0.01 * n - 1 <= q * n <= sum(v <= est for v in vals) + 0.01 * n + 1
