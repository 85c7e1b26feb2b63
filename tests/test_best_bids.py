"""The best-bid job on a hand-worked case (made-up bids)."""

from decimal import Decimal

from pyspark.sql import functions as F

from bidscope import schemas as S
from bidscope.plans import jobs, reports
from bidscope.sources.tables import Tables

from .helpers import best_rows, bid, bids_df, new_warehouse

BIG = 12345678901234567891

INPUT = [
    bid(100, "A", 9, "r1"),
    bid(101, "A", 5, "r1"),
    bid(101, "A", 7, "r1"),
    bid(101, "A", 7, "r1"),
    bid(101, "A", 7, "r2"),
    bid(101, "B", 3, "r1"),
    bid(103, "A", 0, "r1"),
    bid(103, "B", BIG, "r2"),
    bid(104, "A", 4, "r1"),
    bid(105, "C", 8, "r1"),
]

EXPECTED = [
    (101, "A", 7, "r1"),
    (101, "A", 7, "r2"),
    (101, "B", 3, "r1"),
    (101, "C", 0, "N/A"),
    (102, "A", 0, "N/A"),
    (102, "B", 0, "N/A"),
    (102, "C", 0, "N/A"),
    (103, "A", 0, "r1"),
    (103, "B", BIG, "r2"),
    (103, "C", 0, "N/A"),
]


def fresh(spark, rows=INPUT):
    return new_warehouse(spark, {S.BUILDER_BIDS: bids_df(spark, rows)})


def test_golden_case(spark):
    wh = fresh(spark)
    out = jobs.process_best_bids(spark, wh, after_slot=100)
    assert best_rows(out) == EXPECTED
    assert best_rows(Tables(spark, wh).best_bids()) == EXPECTED
    registry = sorted(r["builder_pubkey"] for r in Tables(spark, wh).registry().collect())
    assert registry == ["A", "B", "C"]


def test_series_for_b_is_exact(spark):
    wh = fresh(spark)
    jobs.process_best_bids(spark, wh, after_slot=100)
    series = reports.builder_series(spark, wh, "B").collect()
    assert [r["slot"] for r in series] == [101, 102, 103]
    assert [r["max_bid_eth"] for r in series] == [
        Decimal("0.000000000000000003"),
        Decimal(0),
        Decimal("12.345678901234567891"),
    ]
    assert reports.builder_series(spark, wh, "nobody").count() == 0
    assert reports.builder_series(spark, wh, "b").count() == 0


def test_resume_without_new_bids_adds_nothing(spark):
    wh = fresh(spark)
    jobs.process_best_bids(spark, wh, after_slot=100)
    assert jobs.process_best_bids(spark, wh).count() == 0
    assert best_rows(jobs.resume_best_bids(spark, wh)) == EXPECTED


def test_replay_replaces_instead_of_duplicating(spark):
    wh = fresh(spark)
    jobs.process_best_bids(spark, wh, after_slot=100)
    once = best_rows(jobs.replay_best_bids(spark, wh, 101, 103))
    twice = best_rows(jobs.replay_best_bids(spark, wh, 101, 103))
    assert once == EXPECTED and twice == EXPECTED


def test_late_bid_and_new_builder(spark):
    wh = fresh(spark)
    jobs.process_best_bids(spark, wh, after_slot=100)
    from bidscope.sources import sinks

    sinks.append(bids_df(spark, [bid(102, "B", 6, "r1"), bid(106, "D", 2, "r2")]), wh, S.BUILDER_BIDS)
    added = best_rows(jobs.process_best_bids(spark, wh))
    assert added == [(104, "A", 4, "r1"), (104, "B", 0, "N/A"), (104, "C", 0, "N/A"), (104, "D", 0, "N/A")]
    assert Tables(spark, wh).best_bids().count() == 14
    rebuilt = jobs.replay_best_bids(spark, wh, 101, 104)
    rows = best_rows(rebuilt)
    assert len(rows) == 17
    assert (102, "B", 6, "r1") in rows and (101, "D", 0, "N/A") in rows


def test_empty_range_writes_nothing(spark):
    wh = fresh(spark, [bid(100, "A", 1, "r1"), bid(101, "A", 2, "r1")])
    assert jobs.process_best_bids(spark, wh).count() == 0
    assert not Tables(spark, wh).exists(S.BEST_BIDS)


def test_explicit_zero_start_is_honoured(spark):
    rng = reports.processing_range(spark, fresh(spark), after_slot=0).first()
    assert rng["after_slot"] == 0 and rng["horizon"] == 103 and rng["n_slots"] == 103


def test_every_pair_has_real_rows_or_one_zero_row(spark, data_dir):
    from .helpers import copy_tables

    wh = copy_tables(spark, f"{data_dir}/sf0.01", [S.BUILDER_BIDS])
    best = jobs.full_refresh(spark, wh)
    pairs = best.groupBy("slot", "builder_pubkey").agg(
        F.count(F.when(F.col("url") == "N/A", 1)).alias("zeros"),
        F.count(F.when(F.col("url") != "N/A", 1)).alias("reals"),
    )
    assert pairs.where(~(((F.col("zeros") == 1) & (F.col("reals") == 0)) | ((F.col("zeros") == 0) & (F.col("reals") > 0)))).count() == 0
    n_builders = Tables(spark, wh).registry().count()
    span = best.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi")).first()
    assert pairs.count() == n_builders * (span["hi"] - span["lo"] + 1)


def test_input_order_and_repeats_do_not_matter(spark):
    shuffled = list(reversed(INPUT)) + INPUT[:4]
    wh = fresh(spark, shuffled)
    assert best_rows(jobs.process_best_bids(spark, wh, after_slot=100)) == EXPECTED


def test_series_newest_first(spark):
    wh = fresh(spark)
    jobs.process_best_bids(spark, wh, after_slot=100)
    rows = reports.builder_series(spark, wh, "A", newest_first=True).collect()
    assert [r["slot"] for r in rows] == [103, 102, 101]


def test_replay_without_registry_or_bids_clears_the_range(spark):
    stored = spark.createDataFrame(
        [(101, "X", Decimal(5), "r1"), (150, "X", Decimal(6), "r1")], S.BEST_BIDS_SCHEMA
    )
    wh = new_warehouse(spark, {S.BUILDER_BIDS: bids_df(spark, [bid(1, None, 1, "r1")]), S.BEST_BIDS: stored})
    out = best_rows(jobs.replay_best_bids(spark, wh, 100, 120))
    assert out == [(150, "X", 6, "r1")]
