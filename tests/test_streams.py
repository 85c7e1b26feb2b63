"""Streams read files as they arrive; stopping and restarting must neither lose nor repeat."""

import os
import tempfile

from pyspark.sql import functions as F

from bidscope import schemas as S
from bidscope.operators import quality as Q
from bidscope.plans import jobs, reports
from bidscope.sources import sinks
from bidscope.sources.tables import Tables, read_table
from bidscope.streaming import best_bids as SB
from bidscope.streaming import coverage as SC
from bidscope.streaming import dedupe as SD
from bidscope.streaming import ingest as SI
from bidscope.streaming import registry as SR

from .compare import rows_of_spark
from .helpers import copy_tables


def split(spark, root, name, parts):
    """Cut a table into ``parts`` contiguous runs of stored order, as arriving batches."""
    df = read_table(spark, root, name).withColumn("_pos", F.monotonically_increasing_id())
    cuts = df.repartitionByRange(parts, "_pos").sortWithinPartitions("_pos")
    ids = [r["p"] for r in cuts.select(F.spark_partition_id().alias("p")).distinct().collect()]
    staged = tempfile.mkdtemp(prefix="bidscope-parts-") + "/parts"
    cuts.withColumn("_part", F.spark_partition_id()).write.partitionBy("_part").parquet(staged)
    return [
        spark.read.parquet(f"{staged}/_part={i}").drop("_pos") for i in sorted(ids)
    ]


def arrive(pieces, folder):
    for p in pieces:
        p.coalesce(1).write.mode("append").parquet(folder)


def root01(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_ingest_stream_restart(spark, data_dir):
    root = root01(data_dir)
    wh = tempfile.mkdtemp(prefix="bidscope-wh-")
    src = f"{wh}/_incoming"
    ckpt = f"{wh}/_ckpt"
    pieces = split(spark, root, S.RELAY_RESPONSES, 4)
    arrive(pieces[:2], src)
    SI.stream_ingest(spark, src, wh, ckpt, max_files_per_trigger=1)
    arrive(pieces[2:], src)
    SI.stream_ingest(spark, src, wh, ckpt, max_files_per_trigger=1)
    SI.stream_ingest(spark, src, wh, ckpt, max_files_per_trigger=1)
    got = rows_of_spark(Tables(spark, wh).bids())
    want = rows_of_spark(reports.ingest_preview(spark, root))
    assert got == want
    assert rows_of_spark(Tables(spark, wh).read(S.REJECTED)) == rows_of_spark(
        reports.rejected_bids(spark, root)
    )
    assert rows_of_spark(Tables(spark, wh).read(S.FAILED)) == rows_of_spark(
        reports.failed_requests(spark, root)
    )


def test_best_bid_stream_restart_equals_batch(spark, data_dir):
    root = root01(data_dir)
    wh = copy_tables(spark, root, [S.REGISTRY, S.BEST_BIDS])
    cursor = Tables(spark, wh).best_bids().agg(F.max("slot")).first()[0]
    src = f"{wh}/_incoming"
    ckpt = f"{wh}/_ckpt"
    pieces = split(spark, root, S.BUILDER_BIDS, 5)
    arrive(pieces[:2], src)
    SB.stream_best_bids(spark, src, wh, ckpt, max_files_per_trigger=1)
    arrive(pieces[2:], src)
    SB.stream_best_bids(spark, src, wh, ckpt, max_files_per_trigger=1)
    streamed = Tables(spark, wh).best_bids().where(F.col("slot") > cursor)
    batch_wh = copy_tables(spark, root, [S.BUILDER_BIDS, S.REGISTRY, S.BEST_BIDS])
    batch = jobs.process_best_bids(spark, batch_wh)
    assert rows_of_spark(streamed) == rows_of_spark(batch)
    late = read_table(spark, root, S.BUILDER_BIDS).where(F.col("slot") <= cursor).count()
    assert SB.late_bid_count(spark, wh) == late


def test_registry_stream_adds_each_key_once(spark, data_dir):
    root = root01(data_dir)
    wh = copy_tables(spark, root, [S.REGISTRY])
    src = f"{wh}/_incoming"
    ckpt = f"{wh}/_ckpt"
    pieces = split(spark, root, S.BUILDER_BIDS, 3)
    arrive(pieces[:1], src)
    SR.stream_registry(spark, src, wh, ckpt, max_files_per_trigger=1)
    arrive(pieces[1:] + pieces[:1], src)
    SR.stream_registry(spark, src, wh, ckpt, max_files_per_trigger=1)
    got = Tables(spark, wh).registry()
    assert got.count() == got.distinct().count()
    assert rows_of_spark(got) == rows_of_spark(reports.refresh_registry_preview(spark, root))


def test_dedupe_stream_keeps_each_row_once(spark, data_dir):
    root = root01(data_dir)
    wh = tempfile.mkdtemp(prefix="bidscope-wh-")
    src = f"{wh}/_incoming"
    ckpt = f"{wh}/_ckpt"
    pieces = split(spark, root, S.BUILDER_BIDS, 3)
    arrive(pieces[:2], src)
    SD.stream_dedupe_bids(spark, src, wh, ckpt, max_files_per_trigger=1)
    arrive(pieces[2:] + pieces[:1], src)
    SD.stream_dedupe_bids(spark, src, wh, ckpt, max_files_per_trigger=1)
    got = Tables(spark, wh).read(S.UNIQUE_BIDS)
    want = read_table(spark, root, S.BUILDER_BIDS).distinct()
    assert rows_of_spark(got) == rows_of_spark(want)


def test_coverage_stream_updates_late_answers(spark, data_dir):
    root = root01(data_dir)
    wh = tempfile.mkdtemp(prefix="bidscope-wh-")
    src = f"{wh}/_incoming"
    ckpt = f"{wh}/_ckpt"
    pieces = split(spark, root, S.RELAY_RESPONSES, 4)
    arrive(pieces[:2], src)
    SC.stream_relay_coverage(spark, src, wh, ckpt, max_files_per_trigger=1)
    arrive(pieces[2:], src)
    SC.stream_relay_coverage(spark, src, wh, ckpt, max_files_per_trigger=1)
    assert rows_of_spark(SC.current_coverage(spark, wh)) == rows_of_spark(
        reports.relay_coverage(spark, root)
    )


def test_watermarked_stream_on_slot_ordered_input(spark, data_dir):
    root = root01(data_dir)
    bids = read_table(spark, root, S.BUILDER_BIDS)
    cursor = read_table(spark, root, S.BEST_BIDS).agg(F.max("slot")).first()[0]
    ordered = bids.where(F.col("slot") > cursor).orderBy("slot")
    folder = tempfile.mkdtemp(prefix="bidscope-wm-")
    src = f"{folder}/in"
    ordered.withColumn("_part", F.floor((F.col("slot") - cursor) / 50)).write.partitionBy(
        "_part"
    ).parquet(f"{folder}/staged")
    parts = sorted(
        r[0] for r in spark.read.parquet(f"{folder}/staged").select("_part").distinct().collect()
    )
    arrive(
        [spark.read.parquet(f"{folder}/staged/_part={p}") for p in parts], src
    )
    SB.stream_settled_best_bids(spark, src, f"{folder}/out", f"{folder}/ckpt", cursor, 1)
    got = spark.read.parquet(f"{folder}/out")
    want = reports.best_bid_per_relay(spark, root)
    assert rows_of_spark(got.select("slot", "builder_pubkey", "url", "highest_value")) == rows_of_spark(want)


def test_best_bid_settle_is_idempotent(spark, data_dir):
    root = root01(data_dir)
    wh = copy_tables(spark, root, [S.REGISTRY, S.BEST_BIDS])
    src = f"{wh}/_incoming"
    ckpt = f"{wh}/_ckpt"
    arrive(split(spark, root, S.BUILDER_BIDS, 2), src)
    SB.stream_best_bids(spark, src, wh, ckpt, max_files_per_trigger=1)
    before = rows_of_spark(Tables(spark, wh).best_bids())
    start = SB._start_cursor(spark, wh, ckpt)
    seen_lo, newest = SB._seen_span(spark, ckpt, None, None)
    key = Tables(spark, wh).registry().first()["builder_pubkey"]
    SB.settle(spark, wh, ckpt, start, [key], None, seen_lo, newest)
    SB.settle(spark, wh, ckpt, start, [key], seen_lo, seen_lo, newest)
    assert rows_of_spark(Tables(spark, wh).best_bids()) == before


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_stored_bids_move_once_to_be_deduplicated(spark, data_dir):
    bids = read_table(spark, root01(data_dir), S.BUILDER_BIDS)
    assert exchanges(sinks._prepared(Q.dedupe_bids(bids), S.DISTINCT_BIDS)) == 1


def test_arriving_bids_move_once_to_be_deduplicated(spark, data_dir):
    bids = read_table(spark, root01(data_dir), S.BUILDER_BIDS)
    assert exchanges(sinks._prepared(SD.unseen_rows(bids), S.UNIQUE_BIDS, gathered=True)) == 1


def test_arriving_bids_are_read_once_for_their_slots_and_once_for_their_rows(spark, workdir):
    read = spark.sparkContext.accumulator(0)

    def count(row):
        read.add(1)
        return row

    def arriving(*slots):
        return spark.createDataFrame(spark.sparkContext.parallelize([(s, *[None] * 12) for s in slots], 2).map(count), S.BIDS_SCHEMA)

    SD.append_unseen_rows(spark, arriving(1, 1, 2, None), workdir, S.UNIQUE_BIDS)
    assert read.value == 4
    SD.append_unseen_rows(spark, arriving(2, 7300, None, None, 7300, 3), workdir, S.UNIQUE_BIDS)
    assert read.value == 4 + 2 * 6
    kept = [row["slot"] for row in Tables(spark, workdir).read(S.UNIQUE_BIDS).collect()]
    assert sorted(kept, key=str) == [1, 2, 3, 7300, None]


def test_unseen_rows_treats_nulls_as_equal(spark):
    made = lambda *slots: spark.createDataFrame([(s, *[None] * 12) for s in slots], S.BIDS_SCHEMA)
    got = SD.unseen_rows(made(None, None, 1, 2, 2, 3), made(None, 1, 4))
    assert sorted(row["slot"] for row in got.collect()) == [2, 3]


def test_coverage_groups_states_and_not_whole_answers(spark, data_dir):
    responses = read_table(spark, root01(data_dir), S.RELAY_RESPONSES)
    grouped = SC.relays_by_slot(responses)._jdf.queryExecution().optimizedPlan().children().head()
    columns = grouped.output().mkString(",")
    assert "state" in columns and "body" not in columns
