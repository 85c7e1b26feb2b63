"""Physical plans: filters reach the scan, no cross products, Python only where needed."""

import os

from bidscope.plans import reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def root01(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_slot_range_is_pushed_into_the_scan(spark, data_dir):
    plan = plan_of(reports.best_bid_per_relay(spark, root01(data_dir)))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(slot" in plan and "LessThanOrEqual(slot" in plan
    assert "ReadSchema: struct<slot:bigint,builder_pubkey:string,value:decimal(38,0),url:string>" in plan


def test_zero_fill_has_no_cross_product(spark, data_dir):
    for df in (
        reports.absent_builders(spark, root01(data_dir)),
        reports.process_best_bids_preview(spark, root01(data_dir)),
        reports.backfill_requests(spark, root01(data_dir)),
    ):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_hot_paths_stay_in_the_jvm(spark, data_dir):
    root = root01(data_dir)
    for df in (
        reports.best_bid_per_relay(spark, root),
        reports.ingest_preview(spark, root),
        reports.relay_coverage(spark, root),
        reports.builder_series_all(spark, root),
        reports.slot_competition(spark, root),
        reports.winner_timing(spark, root),
    ):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_builder_key_is_pushed_down(spark, data_dir):
    plan = plan_of(reports.builder_series(spark, root01(data_dir), "0xabc"))
    assert "EqualTo(builder_pubkey,0xabc)" in plan


def test_bucketed_range_read_prunes_partitions(spark):
    from bidscope import schemas as S
    from bidscope.sources.tables import Tables

    from .helpers import bid, bids_df, new_warehouse

    rows = [bid(s, "A", 1, "r1") for s in (10, 7300, 14500)]
    wh = new_warehouse(spark, {S.BUILDER_BIDS: bids_df(spark, rows)})
    df = Tables(spark, wh).bids(first_slot=7200, last_slot=7400)
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(slot_bucket" in plan and "(slot_bucket#" in plan
    assert "GreaterThanOrEqual(slot,7200)" in plan
    assert df.count() == 1
