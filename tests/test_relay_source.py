"""The relay data source, batch and stream, answering from a made-up fetch."""

import json
import sys
import tempfile

from pyspark import cloudpickle
from bidscope.sources.relay_source import RelayBidsSource, current_slot

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RELAYS = "https://0xaa@relay-one.example\nhttps://0xbb@relay-two.example"


class FakeRelays(RelayBidsSource):
    """Made-up relay answers: one bid for even slots, an empty list for odd ones."""

    @classmethod
    def name(cls):
        return "fake_relay_bids"

    def fetch(self, url):
        slot = int(url.rsplit("=", 1)[1])
        if slot % 2:
            return 200, "[]"
        bid = {"slot": str(slot), "builder_pubkey": "0xb1", "value": "7", "timestamp": "1689423733"}
        return 200, json.dumps([bid])


def test_stream_resumes_at_committed_slot(spark):
    spark.dataSource.register(FakeRelays)
    folder = tempfile.mkdtemp(prefix="bidscope-src-")

    def run(end_slot):
        stream = (
            spark.readStream.format("fake_relay_bids")
            .option("relays", RELAYS)
            .option("start_slot", 200)
            .option("end_slot", end_slot)
            .load()
        )
        query = (
            stream.writeStream.format("parquet")
            .option("path", f"{folder}/out")
            .option("checkpointLocation", f"{folder}/ckpt")
            .start()
        )
        query.processAllAvailable()
        query.stop()

    run(209)
    run(219)
    out = spark.read.parquet(f"{folder}/out")
    slots = sorted(r["slot"] for r in out.select("slot").distinct().collect())
    assert slots == list(range(200, 220))
    assert out.count() == 40


def test_clock_slot():
    assert current_slot(1689423733) == 6884807
    assert current_slot(1689423732) == 6884806


def test_collect_stream_stores_answers_and_ingests(spark):
    from bidscope import schemas as S
    from bidscope.sources.tables import Tables
    from bidscope.streaming.ingest import stream_collect

    spark.dataSource.register(FakeRelays)
    wh = tempfile.mkdtemp(prefix="bidscope-wh-")
    relays = RELAYS.splitlines()
    for end in (305, 311):
        stream_collect(
            spark, relays, wh, f"{wh}/_ckpt", start_slot=300, source_format="fake_relay_bids",
            options={"end_slot": end}, available_now=True,
        )
    t = Tables(spark, wh)
    assert t.read(S.RELAY_RESPONSES).count() == 24
    bids = t.bids().collect()
    assert sorted({b["slot"] for b in bids}) == [300, 302, 304, 306, 308, 310]
    assert len(bids) == 12
