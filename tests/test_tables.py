"""Stored-table layout: bucketed writes, bucket-pruned bounds, incremental registry refresh."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bidscope import schemas as S
from bidscope.plans import jobs
from bidscope.session import few_rows_at_once
from bidscope.sources import sinks
from bidscope.sources.tables import Tables, bucket_numbers, slot_bounds

from .helpers import bid, bids_df, new_warehouse


def test_bounds_use_edge_buckets(spark):
    rows = [bid(s, "A", 1, "r1") for s in (5, 7205, 7300, 20000)] + [bid(None, "A", 1, "r1")]
    wh = new_warehouse(spark, {S.BUILDER_BIDS: bids_df(spark, rows)})
    assert bucket_numbers(spark, wh, S.BUILDER_BIDS) == [0, 1, 2]
    assert slot_bounds(spark, wh, S.BUILDER_BIDS) == (5, 20000)
    assert Tables(spark, wh).bids(first_slot=7200, last_slot=7299).count() == 1


def test_bounds_of_missing_table(spark):
    wh = new_warehouse(spark, {})
    assert slot_bounds(spark, wh, S.BEST_BIDS) == (None, None)


def test_registry_refresh_reads_only_new_files(spark):
    wh = new_warehouse(spark, {S.BUILDER_BIDS: bids_df(spark, [bid(10, "A", 1, "r1")])})
    assert sorted(r[0] for r in jobs.refresh_registry(spark, wh).collect()) == ["A"]
    logged = Tables(spark, wh).read(S.REGISTRY_LOG).count()
    sinks.append(bids_df(spark, [bid(11, "B", 1, "r1"), bid(12, "A", 2, "r1")]), wh, S.BUILDER_BIDS)
    assert sorted(r[0] for r in jobs.refresh_registry(spark, wh).collect()) == ["A", "B"]
    assert Tables(spark, wh).read(S.REGISTRY_LOG).count() > logged
    again = jobs.refresh_registry(spark, wh)
    assert again.count() == 2 and again.distinct().count() == 2


def test_registry_keeps_existing_entries(spark):
    registry = spark.createDataFrame([("Z",)], S.REGISTRY_SCHEMA)
    wh = new_warehouse(
        spark, {S.BUILDER_BIDS: bids_df(spark, [bid(10, "a", 1, "r1")]), S.REGISTRY: registry}
    )
    keys = sorted(r[0] for r in jobs.refresh_registry(spark, wh).collect())
    assert keys == ["Z", "a"]


def test_written_files_are_sorted_by_slot(spark):
    rows = [bid(s, "A", s, "r1") for s in (9, 3, 7, 1, 4, 8)]
    wh = new_warehouse(spark, {S.BUILDER_BIDS: bids_df(spark, rows).coalesce(1)})
    for path in Tables(spark, wh).files(S.BUILDER_BIDS):
        slots = [r["slot"] for r in spark.read.parquet(path).collect()]
        assert slots == sorted(slots)


def test_no_task_sorts_a_whole_day_of_bids(spark, workdir):
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in S.BIDS_SCHEMA if f.name != "slot"]
    day = spark.range(0, 7200, 1, 1).select(F.col("id").alias("slot"), *columns)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        sinks.append(day, workdir, S.BUILDER_BIDS)
    finally:
        spark.conf.unset(key)
    rows = [spark.read.parquet(path).count() for path in Tables(spark, workdir).files(S.BUILDER_BIDS)]
    assert sum(rows) == 7200 and max(rows) <= 3600


def test_append_once_publishes_a_stage_once(spark):
    import tempfile

    wh = new_warehouse(spark, {S.BUILDER_BIDS: bids_df(spark, [bid(1, "A", 1, "r1")])})
    stage = tempfile.mkdtemp(prefix="bidscope-stage-") + "/bids"
    batch = bids_df(spark, [bid(2, "B", 2, "r1"), bid(7300, "C", 3, "r2")])
    first = sinks.append_once(spark, batch, wh, S.BUILDER_BIDS, stage, "b7")
    again = sinks.append_once(spark, batch, wh, S.BUILDER_BIDS, stage, "b7")
    assert first == again and len(first) >= 2
    assert Tables(spark, wh).bids().count() == 3
    assert spark.read.parquet(*first).count() == 2


def test_ingest_rerun_after_lost_log_adds_nothing(spark, data_dir):
    from .helpers import copy_tables

    wh = copy_tables(spark, f"{data_dir}/sf0.001", [S.RELAY_RESPONSES])
    first = jobs.ingest_relay_responses(spark, wh).count()
    n = Tables(spark, wh).bids().count()
    assert first == n > 0
    # Simulate a crash after the data commit but before the ingest log was written.
    log = Tables(spark, wh).path(S.INGEST_LOG)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(log)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    jobs.ingest_relay_responses(spark, wh)
    assert Tables(spark, wh).bids().count() == n


@pytest.mark.parametrize("name", [S.RELAY_RESPONSES, S.BACKFILLED])
def test_large_answers_are_written_in_small_row_groups(spark, name):
    # Made-up text of a megabyte in each row.
    text = F.expr("array_join(transform(sequence(1, 16384), x -> sha2(cast(x * 100 + id as string), 256)), '')")
    rows = spark.range(0, 40, 1, 1).select(
        F.col("id").alias("slot"), F.lit("r1").alias("url"), F.lit(200).alias("status_code"), text.alias("body"), F.current_timestamp().alias("fetched_at")
    )
    wh = new_warehouse(spark, {name: rows})
    (file,) = glob.glob(f"{wh}/{name}.parquet/*.parquet")
    meta = pq.ParquetFile(file).metadata
    assert meta.num_rows == 40
    assert max(meta.row_group(i).total_byte_size for i in range(meta.num_row_groups)) < 32 << 20


def test_few_rows_are_decoded_at_once_only_within_the_block(spark):
    key = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(key)
    with few_rows_at_once(spark, 3):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before


def test_days_are_replaced_from_themselves_without_another_copy(spark, monkeypatch):
    wh = new_warehouse(spark, {S.BUILDER_BIDS: bids_df(spark, [bid(s, "A", 1, "r1") for s in (5, 6, 7300)])})

    def fail(*args):
        raise AssertionError("copied")

    monkeypatch.setattr(sinks, "scratch_path", fail)
    day = Tables(spark, wh).bids(last_slot=7199)
    sinks.staged_replace_buckets(spark, day.where("slot = 5"), wh, S.BUILDER_BIDS)
    assert sorted(r["slot"] for r in Tables(spark, wh).bids().collect()) == [5, 7300]
