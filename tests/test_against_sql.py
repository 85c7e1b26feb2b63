"""Reports and jobs against independent DuckDB statements over the same tables."""

import os

import pytest

from bidscope import schemas as S
from bidscope.plans import jobs, reports
from bidscope.plans.sql import load, names
from .helpers import copy_tables

REPORTS = {
    "delivered_winners": reports.delivered_winners,
    "vanilla_slots": reports.vanilla_slots,
    "winner_vs_builder": reports.winner_vs_builder,
    "winner_vs_top_bid": reports.winner_vs_top_bid,
    "winner_timing": reports.winner_timing,
    "proposer_delays": reports.proposer_delays,
    "builder_win_rate": reports.builder_win_rate,
    "timely_best_bids": reports.timely_best_bids,
    "named_builders": reports.named_builders,
    "builder_entity_stats": reports.builder_entity_stats,
    "relay_health": reports.relay_health,
    "builder_first_seen": reports.builder_first_seen,
    "rejected_bids": reports.rejected_bids,
    "failed_requests": reports.failed_requests,
    "response_entry_counts": reports.response_entry_counts,
    "relay_coverage": reports.relay_coverage,
    "request_grid": reports.request_grid,
    "backfill_requests": reports.backfill_requests,
    "new_builders": reports.new_builders,
    "distinct_bid_builders": reports.distinct_bid_builders,
    "processing_range": reports.processing_range,
    "best_bid_per_relay": reports.best_bid_per_relay,
    "absent_builders": reports.absent_builders,
    "builder_series": reports.builder_series,
    "builder_series_all": reports.builder_series_all,
    "series_downsample": reports.series_downsample,
    "processed_builders": reports.processed_builders,
    "builder_series_from_bids": reports.builder_series_from_bids,
    "slot_clock": reports.slot_clock,
    "late_bids": reports.late_bids,
    "best_bids_check": reports.best_bids_check,
    "windowed_builder_stats": reports.windowed_builder_stats,
    "rolling_builder_stats": reports.rolling_builder_stats,
    "relay_bid_share": reports.relay_bid_share,
    "builder_relay_matrix": reports.builder_relay_matrix,
    "multi_relay_blocks": reports.multi_relay_blocks,
    "slot_competition": reports.slot_competition,
    "top_builders_per_slot": reports.top_builders_per_slot,
    "bid_ladder": reports.bid_ladder,
    "builder_daily_summary": reports.builder_daily_summary,
    "proposer_relay_usage": reports.proposer_relay_usage,
    "relay_slot_best": reports.relay_slot_best,
    "relay_gaps": reports.relay_gaps,
    "refetch_changes": reports.refetch_changes,
    "relay_disagreement": reports.relay_disagreement,
    "builder_outages": reports.builder_outages,
    "auction_timeline": reports.auction_timeline,
    "builder_head_to_head": reports.builder_head_to_head,
    "market_report": reports.market_report,
    "builder_operators": reports.builder_operators,
    "ingest_relay_responses": reports.ingest_preview,
    "dedupe_bids": reports.dedupe_bids_preview,
    "dedupe_best_bids": reports.dedupe_best_bids_preview,
    "process_best_bids": reports.process_best_bids_preview,
    "refresh_registry": reports.refresh_registry_preview,
}

STORED = [S.RELAYS, S.RELAY_RESPONSES, S.BUILDER_BIDS, S.REGISTRY, S.BEST_BIDS]

JOBS = {
    "append_bids": jobs.append_bids,
    "refresh_registry": jobs.refresh_registry,
    "process_best_bids": jobs.process_best_bids,
    "resume_best_bids": jobs.resume_best_bids,
    "replay_best_bids": jobs.replay_best_bids,
    "full_refresh": jobs.full_refresh,
    "dedupe_bids": jobs.dedupe_bids,
    "dedupe_best_bids": jobs.dedupe_best_bids,
    "ingest_and_process": jobs.ingest_and_process,
    "ingest_relay_responses": jobs.ingest_relay_responses,
    "compact_bids": jobs.compact_bids,
}


def scales(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def test_every_statement_has_a_query():
    assert set(names()) <= set(REPORTS) | set(JOBS) | {
        "stream_ingest", "stream_registry", "stream_best_bids", "stream_relay_coverage",
        "stream_dedupe_bids", "live_dashboard", "ingest_delivered_payloads",
    }


def test_jobs_are_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    wh = copy_tables(spark, root, STORED)
    first = jobs.ingest_and_process(spark, wh).count()
    assert first > 0
    n_bids = jobs.append_bids(spark, wh).count()
    assert jobs.ingest_and_process(spark, wh).count() == 0
    assert jobs.append_bids(spark, wh).count() == n_bids
    reg = jobs.refresh_registry(spark, wh).count()
    assert jobs.refresh_registry(spark, wh).count() == reg
    a = sorted(map(tuple, jobs.replay_best_bids(spark, wh).collect()))
    b = sorted(map(tuple, jobs.replay_best_bids(spark, wh).collect()))
    assert a == b
