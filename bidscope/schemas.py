"""Fixed schemas of the stored tables and of the relay wire format.

Nothing in this package infers a schema: every table is read and written with
one of these, so a stray file or a relay that changes its JSON cannot change a
column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Names of the stored tables, each kept as ``<root>/<name>.parquet``.
RELAYS = "relays"
RELAY_RESPONSES = "relay_responses"
BUILDER_BIDS = "builder_bids"
REGISTRY = "all_builder_pubkeys"
BEST_BIDS = "best_bids"
DELIVERED = "delivered_payloads"
BUILDER_NAMES = "builder_names"

WEI = T.DecimalType(38, 0)
ETH = T.DecimalType(38, 18)

RELAYS_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("relay_name", T.StringType()),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

BIDS_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.LongType()),
        T.StructField("parent_hash", T.StringType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("builder_pubkey", T.StringType()),
        T.StructField("proposer_fee_recipient", T.StringType()),
        T.StructField("gas_limit", T.LongType()),
        T.StructField("gas_used", T.LongType()),
        T.StructField("value", WEI),
        T.StructField("block_number", T.LongType()),
        T.StructField("num_tx", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("url", T.StringType()),
    ]
)
BID_COLUMNS = [f.name for f in BIDS_SCHEMA.fields]

REGISTRY_SCHEMA = T.StructType([T.StructField("builder_pubkey", T.StringType())])

BEST_BIDS_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.LongType()),
        T.StructField("builder_pubkey", T.StringType()),
        T.StructField("highest_value", WEI),
        T.StructField("url", T.StringType()),
    ]
)
BEST_BID_COLUMNS = [f.name for f in BEST_BIDS_SCHEMA.fields]

DELIVERED_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.LongType()),
        T.StructField("parent_hash", T.StringType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("builder_pubkey", T.StringType()),
        T.StructField("proposer_pubkey", T.StringType()),
        T.StructField("proposer_fee_recipient", T.StringType()),
        T.StructField("gas_limit", T.LongType()),
        T.StructField("gas_used", T.LongType()),
        T.StructField("value", WEI),
        T.StructField("block_number", T.LongType()),
        T.StructField("num_tx", T.LongType()),
        T.StructField("url", T.StringType()),
    ]
)

NAMES_SCHEMA = T.StructType(
    [
        T.StructField("builder_pubkey", T.StringType()),
        T.StructField("builder_name", T.StringType()),
    ]
)

# Side tables written by the jobs.
REJECTED = "rejected_bids"
FAILED = "failed_requests"
DISTINCT_BIDS = "distinct_bids"
INGEST_LOG = "ingested_files"
INGEST_RUNS = "ingest_runs"
REGISTRY_LOG = "registry_scanned_files"
UNIQUE_BIDS = "unique_bids"
PENDING_BEST = "pending_best"
DASHBOARD = "live_dashboard"
BACKFILLED = "backfill_answers"
REJECTED_PAYLOADS = "rejected_payloads"
FAILED_PAYLOADS = "failed_payload_requests"
LATE_BIDS = "late_bid_counts"

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)
FAILED_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("kind", T.StringType()),
    ]
)
DISTINCT_BIDS_SCHEMA = T.StructType(
    BIDS_SCHEMA.fields + [T.StructField("n_copies", T.LongType())]
)
DASHBOARD_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.LongType()),
        T.StructField("slot_start", T.TimestampType()),
        T.StructField("n_bids", T.LongType()),
        T.StructField("n_builders", T.LongType()),
        T.StructField("top_builder", T.StringType()),
        T.StructField("top_eth", ETH),
        T.StructField("winner", T.StringType()),
        T.StructField("winner_eth", ETH),
    ]
)
LATE_BIDS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_bids", T.LongType()),
        T.StructField("n_late", T.LongType()),
        T.StructField("first_late_slot", T.LongType()),
        T.StructField("last_late_slot", T.LongType()),
    ]
)
INGEST_LOG_SCHEMA = T.StructType([T.StructField("path", T.StringType())])

SCHEMAS = {
    RELAYS: RELAYS_SCHEMA,
    RELAY_RESPONSES: RESPONSES_SCHEMA,
    BUILDER_BIDS: BIDS_SCHEMA,
    REGISTRY: REGISTRY_SCHEMA,
    BEST_BIDS: BEST_BIDS_SCHEMA,
    DELIVERED: DELIVERED_SCHEMA,
    BUILDER_NAMES: NAMES_SCHEMA,
    REJECTED: REJECTED_SCHEMA,
    FAILED: FAILED_SCHEMA,
    DISTINCT_BIDS: DISTINCT_BIDS_SCHEMA,
    INGEST_LOG: INGEST_LOG_SCHEMA,
    INGEST_RUNS: INGEST_LOG_SCHEMA,
    REGISTRY_LOG: INGEST_LOG_SCHEMA,
    UNIQUE_BIDS: BIDS_SCHEMA,
    PENDING_BEST: BEST_BIDS_SCHEMA,
    DASHBOARD: DASHBOARD_SCHEMA,
    BACKFILLED: RESPONSES_SCHEMA,
    REJECTED_PAYLOADS: REJECTED_SCHEMA,
    FAILED_PAYLOADS: FAILED_SCHEMA,
    LATE_BIDS: LATE_BIDS_SCHEMA,
}

# Fields of one bid object in a relay's JSON answer. Every field is read as
# text: some relays quote numbers and some do not, and values can exceed the
# range of a long, so typing happens after validation.
WIRE_FIELDS = [
    "slot",
    "parent_hash",
    "block_hash",
    "builder_pubkey",
    "proposer_fee_recipient",
    "gas_limit",
    "gas_used",
    "value",
    "block_number",
    "num_tx",
    "timestamp",
    "timestamp_ms",
]
WIRE_OBJECT = T.StructType([T.StructField(f, T.StringType()) for f in WIRE_FIELDS])
WIRE_BODY = T.ArrayType(WIRE_OBJECT)
