"""Ingest and registry runs that break off, and rare input that must not stop them. All bids are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from bidscope import schemas as S
from bidscope.plans import jobs
from bidscope.sources import sinks
from bidscope.streaming import coverage

NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def bid(slot, value="5", timestamp="1700000000"):
    return {"slot": str(slot), "builder_pubkey": f"0x{slot}", "value": value, "timestamp": timestamp}


def arrive(spark, warehouse, *answers):
    """Append one file of (slot, bids) answers to the stored responses."""
    rows = [(slot, "https://relay.invalid", NOON, 200, json.dumps(bids)) for slot, bids in answers]
    spark.createDataFrame(rows, "slot long, url string, fetched_at timestamp, status_code int, body string").select(
        S.RESPONSES_SCHEMA.fieldNames()
    ).coalesce(1).write.mode("append").parquet(f"{warehouse}/{S.RELAY_RESPONSES}.parquet")


def slots(df):
    return sorted(r["slot"] for r in df.collect())


def test_a_run_that_ends_before_its_log_stores_nothing_twice(spark, workdir, monkeypatch):
    arrive(spark, workdir, (1, [bid(1)]), (2, [bid(2)]))
    append = sinks.append

    def lose_log(df, root, name):
        if name == S.INGEST_LOG:
            raise OSError("lost")
        append(df, root, name)

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(sinks, "append", lose_log)
        jobs.append_bids(spark, workdir)
    arrive(spark, workdir, (3, [bid(3)]))
    assert slots(jobs.append_bids(spark, workdir)) == [1, 2, 3]
    assert slots(jobs.append_bids(spark, workdir)) == [1, 2, 3]


def test_a_failed_run_leaves_the_bids_as_they_were(spark, workdir, monkeypatch):
    arrive(spark, workdir, (1, [bid(1)]))
    jobs.append_bids(spark, workdir)
    arrive(spark, workdir, (2, [bid(2)]))
    stage = sinks.stage_rows

    def fail(spark, df, name, folder):
        if name == S.FAILED:
            raise OSError("lost")
        stage(spark, df, name, folder)

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(sinks, "stage_rows", fail)
        jobs.append_bids(spark, workdir)
    assert slots(jobs._tables(spark, workdir).bids()) == [1]
    assert slots(jobs.append_bids(spark, workdir)) == [1, 2]


def test_odd_numbers_are_refused_and_their_neighbours_stored(spark, workdir):
    odd = [bid(1, value="5\n"), bid(1, timestamp="1700000000000000"), bid(1, timestamp="1700000000\n"), bid(1)]
    arrive(spark, workdir, (1, odd))
    assert slots(jobs.append_bids(spark, workdir)) == [1]
    refused = jobs._tables(spark, workdir).read(S.REJECTED)
    assert refused.count() == 3


def test_first_answers_without_bids_give_an_empty_table(spark, workdir):
    arrive(spark, workdir, (1, []))
    assert slots(jobs.append_bids(spark, workdir)) == []


def test_a_lost_registry_is_rebuilt_from_all_bids(spark, workdir):
    arrive(spark, workdir, (1, [bid(1)]), (2, [bid(2)]))
    jobs.append_bids(spark, workdir)
    scanned = jobs._tables(spark, workdir).files(S.BUILDER_BIDS)
    sinks.append(jobs._paths(spark, sorted(scanned)), workdir, S.REGISTRY_LOG)
    assert jobs.refresh_registry(spark, workdir).count() == 2


def test_coverage_counts_answers_more_than_a_day_older_than_the_newest(spark, workdir):
    for slot in (6_900_000, 6_910_000, 6_900_001):
        arrive(spark, workdir, (slot, [bid(slot)]))
    source = f"{workdir}/{S.RELAY_RESPONSES}.parquet"
    coverage.stream_relay_coverage(spark, source, workdir, f"{workdir}/checkpoint", max_files_per_trigger=1)
    assert slots(coverage.current_coverage(spark, workdir)) == [6_900_000, 6_900_001, 6_910_000]


def test_files_follow_the_data_and_not_tasks_times_days(spark, workdir):
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in S.BIDS_SCHEMA if f.name != "slot"]
    many = spark.range(0, 10 * 7200, numPartitions=16).select(F.col("id").alias("slot"), *columns)
    sinks.append(many, workdir, S.BUILDER_BIDS)
    assert len(jobs._tables(spark, workdir).files(S.BUILDER_BIDS)) < 40


def test_a_scheduled_run_never_sorts_a_whole_day_of_bids_at_once(spark, workdir):
    day = range(0, 7200, 150)
    arrive(spark, workdir, *((slot, [bid(slot) | {"builder_pubkey": "0xa"}]) for slot in day))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        jobs.ingest_and_process(spark, workdir)
    finally:
        spark.conf.unset(key)
    rows = [spark.read.parquet(path).count() for path in jobs._tables(spark, workdir).files(S.BUILDER_BIDS)]
    assert sum(rows) == len(day) and max(rows) <= len(day) // 2
