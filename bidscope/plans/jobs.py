"""Jobs that maintain the stored tables of a warehouse folder.

A warehouse folder holds the stored tables as ``<warehouse>/<name>.parquet``
(see :mod:`bidscope.sources.tables`). Every job reads and writes only there.

Write safety:

* Appends use Spark's file commit protocol, so a failed run adds nothing.
  Ingest stages its outputs and publishes them under names tagged by the set
  of files it ingests, so a rerun after a crash publishes nothing twice.
* Progress is derived from the data: the best-bid cursor is the largest slot
  stored in ``best_bids`` and the ingest log lists the response files already
  ingested. Both advance only after the rows they describe are committed, so
  rerunning a job after a failure resumes instead of skipping.
* Rewrites of a table that the job also reads are staged under the shared
  checkpoint folder first (see :mod:`bidscope.sources.sinks`).

Slot ranges are resolved as driver-side scalars by one small aggregate; all
row work runs in Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope import schemas as S
from bidscope.operators import best_bids as BB
from bidscope.operators import coverage as C
from bidscope.operators import ingest as I
from bidscope.operators import payloads as P
from bidscope.operators import quality as Q
from bidscope.operators import registry as R
from bidscope.session import few_rows_at_once, use_utc
from bidscope.sources import sinks
from bidscope.sources.relay_http import scan_relays
from bidscope.sources.tables import BUCKET, Tables, conform, read_table, table_path


def _tables(spark: SparkSession, warehouse: str) -> Tables:
    use_utc(spark)
    return Tables(spark, warehouse)


# ------------------------------------------------------------------ ingest


def write_ingested(
    spark: SparkSession,
    responses: DataFrame,
    warehouse: str,
    stage: str | None = None,
    tag: str | None = None,
) -> None:
    """Parse ``responses`` once and write its three outputs.

    Accepted bids are appended to ``builder_bids`` (created if absent),
    refused objects to ``rejected_bids`` and unusable responses to
    ``failed_requests``. The parsed objects are kept on disk for the two writes
    that need them, so a large backlog takes no memory; a lost executor's blocks
    are recomputed from the input.
    With a ``stage`` folder and ``tag`` (a micro-batch), each output is
    appended at most once (:func:`bidscope.sources.sinks.append_once`).
    """
    objects = I.bid_objects(responses).persist(StorageLevel.DISK_ONLY)
    # The bids come last: a run that breaks off before them leaves their table as it was.
    outputs = [
        (I.rejected_bids(objects), S.REJECTED),
        (I.failed_requests(responses), S.FAILED),
        (I.accepted_bids(objects), S.BUILDER_BIDS),
    ]
    try:
        if stage is not None:
            # All outputs are complete before any of them is published.
            for df, name in outputs:
                sinks.stage_rows(spark, df, name, f"{stage}/{name}")
        for df, name in outputs:
            if stage is None:
                sinks.append(df, warehouse, name)
            else:
                sinks.append_once(spark, df, warehouse, name, f"{stage}/{name}", tag)
    finally:
        objects.unpersist()


def _new_response_files(t: Tables, source: str) -> list[str]:
    files = set(t.spark.read.schema(S.RESPONSES_SCHEMA).parquet(source).inputFiles())
    if t.exists(S.INGEST_LOG):
        done = {r["path"] for r in t.read(S.INGEST_LOG).collect()}
        files -= done
    return sorted(files)


def ingest_relay_responses(
    spark: SparkSession, warehouse: str, source: str | None = None
) -> DataFrame:
    """Collection job: ingest the response files not ingested before.

    ``source`` is the folder of stored relay responses (default: the
    warehouse's ``relay_responses``). Each run records the files it takes
    before it publishes anything and logs them when it has. A run that broke off
    in between is finished first, with exactly its files, so that no response is
    stored twice. Returns the accepted bids added by this call.
    """
    t = _tables(spark, warehouse)
    src = source or t.path(S.RELAY_RESPONSES)
    unfinished = _unfinished_runs(t)
    taken = {f for files in unfinished for f in files}
    new = [f for f in _new_response_files(t, src) if f not in taken]
    if new:
        sinks.append(_paths(spark, new).coalesce(1), warehouse, S.INGEST_RUNS)
        unfinished.append(new)
    added = [f for files in unfinished for f in _ingest_files(t, warehouse, files)]
    if not added:
        return spark.createDataFrame([], S.BIDS_SCHEMA)
    appended = spark.read.option("basePath", t.path(S.BUILDER_BIDS)).parquet(*added)
    return sinks.conform(appended, S.BUILDER_BIDS)


def _paths(spark: SparkSession, files: list[str]) -> DataFrame:
    return spark.createDataFrame([(f,) for f in files], S.INGEST_LOG_SCHEMA)


def _unfinished_runs(t: Tables) -> list[list[str]]:
    """The files of each recorded run that has not logged them yet; one file of the table records one run."""
    if not t.exists(S.INGEST_RUNS):
        return []
    recorded = t.spark.read.schema(S.INGEST_LOG_SCHEMA).parquet(t.path(S.INGEST_RUNS))
    recorded = recorded.select("path", F.input_file_name().alias("run"))
    if t.exists(S.INGEST_LOG):
        recorded = recorded.join(t.read(S.INGEST_LOG), "path", "left_anti")
    runs: dict[str, list[str]] = {}
    for row in recorded.collect():
        runs.setdefault(row["run"], []).append(row["path"])
    return [sorted(files) for _, files in sorted(runs.items())]


def _ingest_files(t: Tables, warehouse: str, files: list[str]) -> list[str]:
    """Ingest one recorded run and log it; returns the files added to ``builder_bids``."""
    spark = t.spark
    responses = spark.read.schema(S.RESPONSES_SCHEMA).parquet(*files)
    # A run is named by its files, so finishing it finds what is already staged and published.
    run = hashlib.sha256("\n".join(files).encode("utf-8")).hexdigest()[:16]
    stage = f"{warehouse.rstrip('/')}/_staging/ingest-{run}"
    with few_rows_at_once(spark):
        write_ingested(spark, responses, warehouse, stage, f"i{run}")
    sinks.append(_paths(spark, files).coalesce(1), warehouse, S.INGEST_LOG)
    return sinks.published(spark, f"{stage}/{S.BUILDER_BIDS}")


def append_bids(spark: SparkSession, warehouse: str, source: str | None = None) -> DataFrame:
    """Ingest new responses into ``builder_bids`` and return the whole table.

    Nothing is deduplicated: stored rows stay as they were and every
    ingested bid is added, repeats included.
    """
    ingest_relay_responses(spark, warehouse, source)
    t = _tables(spark, warehouse)
    return t.bids() if t.exists(S.BUILDER_BIDS) else spark.createDataFrame([], S.BIDS_SCHEMA)


def backfill_run(
    spark: SparkSession, warehouse: str, fetch: Callable[[DataFrame], DataFrame] = scan_relays, from_slot: int | None = None
) -> DataFrame:
    """Fetch every request that still lacks a successful answer, and store the answers with the responses.

    The requests run from ``from_slot`` (default: the smallest stored slot) to the
    largest stored slot. ``fetch`` takes them (slot, url, request_url) and returns rows
    of ``relay_responses``; by default it asks the relays. Answers are stored before
    anything reads them, failed ones included, so none is fetched twice in a run, and
    a later run asks only for what is still missing. Returns this run's answers.
    """
    t = _tables(spark, warehouse)
    responses = t.read_or_empty(S.RELAY_RESPONSES)
    first, last = t.slot_bounds(S.RELAY_RESPONSES)
    requests = C.backfill_requests(spark, t.relays(), responses, first if from_slot is None else from_slot, last)
    with few_rows_at_once(spark):
        sinks.overwrite(fetch(requests), warehouse, S.BACKFILLED)
        answers = read_table(spark, warehouse, S.BACKFILLED)
        sinks.append(answers, warehouse, S.RELAY_RESPONSES)
    return answers


def ingest_delivered_payloads(spark: SparkSession, warehouse: str, answers: DataFrame) -> DataFrame:
    """Store each delivered block of ``answers`` (rows like ``relay_responses``) once per slot and relay.

    What is stored stays, so the same or overlapping answers add nothing. Unusable
    objects and failed requests of this run are reported in tables of their own.
    Returns ``delivered_payloads``.
    """
    t = _tables(spark, warehouse)
    objects = P.payload_objects(answers)
    sinks.overwrite(objects.where("reason is not null"), warehouse, S.REJECTED_PAYLOADS)
    sinks.overwrite(I.failed_requests(answers), warehouse, S.FAILED_PAYLOADS)
    stored = t.read_or_empty(S.DELIVERED).select("slot", "url")
    sinks.append(P.delivered_blocks(objects).join(stored, ["slot", "url"], "left_anti"), warehouse, S.DELIVERED)
    return t.delivered()


def compact_bids(spark: SparkSession, warehouse: str, file_mb: int = 256) -> DataFrame:
    """Rewrite the days of ``builder_bids`` that lie in many small files; the rows stay as they are.

    A day is rewritten if it has more than twice the files that ``file_mb`` would need.
    The new files are complete before Spark puts them in place of the old ones.
    Returns the table.
    """
    t = _tables(spark, warehouse)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(t.path(S.BUILDER_BIDS))
    if BUCKET not in files.columns:
        sinks.staged_overwrite(spark, t.bids(), warehouse, S.BUILDER_BIDS)
        return _tables(spark, warehouse).bids()
    needed = F.ceil(F.sum("length") / (file_mb << 20))
    days = files.groupBy(BUCKET).agg(F.count("*").alias("n"), needed.alias("needed")).where("n > 2 * needed").select(BUCKET)
    scattered = [row[BUCKET] for row in days.collect()]
    if scattered:
        day = F.col(BUCKET)
        chosen = day.isin([d for d in scattered if d is not None]) | (day.isNull() if None in scattered else F.lit(False))
        rows = conform(spark.read.parquet(t.path(S.BUILDER_BIDS)).where(chosen), S.BUILDER_BIDS)
        sinks.staged_replace_buckets(spark, rows, warehouse, S.BUILDER_BIDS)
    return _tables(spark, warehouse).bids()


# ---------------------------------------------------------------- registry


def refresh_registry(spark: SparkSession, warehouse: str) -> DataFrame:
    """Add every builder key seen in raw bids to the registry; return the registry.

    Creates the registry when absent and inserts only unseen keys, so
    existing entries stay and a second run adds nothing. Only bid files not
    scanned by an earlier refresh are read (raw bids are append-only); the
    scanned files are logged after the registry write commits, so a failed
    run rescans them. Without a registry the log says nothing and all are read.
    """
    t = _tables(spark, warehouse)
    files = t.files(S.BUILDER_BIDS)
    if t.exists(S.REGISTRY) and t.exists(S.REGISTRY_LOG):
        files -= {r["path"] for r in t.read(S.REGISTRY_LOG).collect()}
    if not files:
        if not t.exists(S.REGISTRY):
            sinks.append(spark.createDataFrame([], S.REGISTRY_SCHEMA), warehouse, S.REGISTRY)
        return _tables(spark, warehouse).registry()
    new_bids = spark.read.option("basePath", t.path(S.BUILDER_BIDS)).parquet(*sorted(files))
    fresh = R.new_builders(sinks.conform(new_bids, S.BUILDER_BIDS), t.registry())
    if not t.exists(S.REGISTRY) or fresh.limit(1).count() > 0:
        sinks.append(fresh, warehouse, S.REGISTRY)
    log = spark.createDataFrame([(f,) for f in sorted(files)], S.INGEST_LOG_SCHEMA)
    sinks.append(log, warehouse, S.REGISTRY_LOG)
    return _tables(spark, warehouse).registry()


def _range(t: Tables, after_slot: int | None) -> BB.SlotRange:
    """Resolve a run's range from slot bounds (bucket-pruned on bucketed tables)."""
    bid_min, bid_max = t.slot_bounds(S.BUILDER_BIDS)
    _, best_max = t.slot_bounds(S.BEST_BIDS)
    return BB.range_from_bounds(after_slot, bid_min, bid_max, best_max)


# --------------------------------------------------------------- best bids


def process_best_bids(
    spark: SparkSession, warehouse: str, after_slot: int | None = None
) -> DataFrame:
    """Best-bid job: refresh the registry, resolve the range, append real and zero rows.

    ``after_slot`` is the exclusive start (default: the stored cursor, else
    the first raw slot minus one). Returns the rows this run appends; an
    empty range appends and returns nothing. The rows of a run are one
    Spark write, committed as a whole; the cursor is the table's largest
    slot, so it moves only with that commit.
    """
    refresh_registry(spark, warehouse)
    t = _tables(spark, warehouse)
    rng = _range(t, after_slot)
    if rng.empty:
        return spark.createDataFrame([], S.BEST_BIDS_SCHEMA)
    rows = BB.process_range(
        spark, t.bids(first_slot=rng.first, last_slot=rng.last), t.registry(), rng
    )
    sinks.append(rows, warehouse, S.BEST_BIDS)
    if rng.cursor is not None and rng.first <= rng.cursor:
        # An explicit start inside the stored range: stored rows share the
        # range, so return the computed rows rather than a read-back.
        return rows
    return _tables(spark, warehouse).best_bids(first_slot=rng.first, last_slot=rng.last)


def resume_best_bids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Continue after the stored cursor; return the whole best_bids table."""
    process_best_bids(spark, warehouse, None)
    return _tables(spark, warehouse).best_bids()


def _bucketed(spark: SparkSession, warehouse: str, name: str) -> bool:
    return BUCKET in spark.read.parquet(table_path(warehouse, name)).columns


def replay_best_bids(
    spark: SparkSession,
    warehouse: str,
    first_slot: int | None = None,
    last_slot: int | None = None,
) -> DataFrame:
    """Recompute slots ``first_slot..last_slot`` of best_bids from raw bids.

    Defaults are the smallest and largest stored slot. Stored rows inside
    the range, repeats included, are replaced by real and zero rows computed
    from all raw bids (late bids count) and the refreshed registry; rows
    outside the range stay untouched. Only the slot buckets the range
    touches are rewritten. Replaying twice equals replaying once. Returns
    the whole table.
    """
    refresh_registry(spark, warehouse)
    t = _tables(spark, warehouse)
    if not t.exists(S.BEST_BIDS):
        return t.best_bids()
    if first_slot is None or last_slot is None:
        lo, hi = t.slot_bounds(S.BEST_BIDS)
        first_slot = lo if first_slot is None else first_slot
        last_slot = hi if last_slot is None else last_slot
    if first_slot is None or last_slot is None or last_slot < first_slot:
        return t.best_bids()
    rng = BB.SlotRange(first_slot - 1, last_slot)
    fresh = BB.process_range(
        spark, t.bids(first_slot=first_slot, last_slot=last_slot), t.registry(), rng
    )
    # With registered builders every slot of the range gets rows, so every
    # touched bucket is rewritten; without any, fall back to a whole rewrite.
    has_registry = t.registry().limit(1).count() > 0
    if has_registry and _bucketed(spark, warehouse, S.BEST_BIDS):
        lo, hi = sinks.slot_buckets_between(first_slot, last_slot)
        lo_slot = lo * sinks.SLOTS_PER_BUCKET
        hi_slot = (hi + 1) * sinks.SLOTS_PER_BUCKET - 1
        kept = t.best_bids(first_slot=lo_slot, last_slot=hi_slot).where(
            ~F.col("slot").between(F.lit(first_slot), F.lit(last_slot))
        )
        sinks.staged_replace_buckets(spark, kept.unionByName(fresh), warehouse, S.BEST_BIDS)
    else:
        kept = t.best_bids().where(~F.col("slot").between(F.lit(first_slot), F.lit(last_slot)))
        sinks.staged_overwrite(spark, kept.unionByName(fresh), warehouse, S.BEST_BIDS)
    return _tables(spark, warehouse).best_bids()


def full_refresh(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rebuild the registry and best_bids from the raw bids alone.

    The registry becomes the distinct bidding keys; best_bids covers every
    slot from the first raw slot to the newest minus two. Both tables are
    overwritten; the stored ones are not read. Returns best_bids.
    """
    t = _tables(spark, warehouse)
    bids = t.bids()
    registry = R.refreshed_registry(bids, spark.createDataFrame([], S.REGISTRY_SCHEMA))
    sinks.overwrite(registry, warehouse, S.REGISTRY)
    empty_best = spark.createDataFrame([], S.BEST_BIDS_SCHEMA)
    rng = BB.resolve_range(bids, empty_best, None)
    rows = BB.process_range(spark, bids, read_table(spark, warehouse, S.REGISTRY), rng)
    sinks.overwrite(rows, warehouse, S.BEST_BIDS)
    return _tables(spark, warehouse).best_bids()


# ----------------------------------------------------------------- quality


def dedupe_bids(spark: SparkSession, warehouse: str, source: str | None = None) -> DataFrame:
    """Write ``distinct_bids``: each distinct raw bid row once, with its copy count.

    ``source`` is the folder whose ``builder_bids`` are read (default: the warehouse).
    """
    t = _tables(spark, source or warehouse)
    sinks.overwrite(Q.dedupe_bids(t.bids()), warehouse, S.DISTINCT_BIDS)
    return _tables(spark, warehouse).read(S.DISTINCT_BIDS)


def dedupe_best_bids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Overwrite best_bids with its distinct rows (repairs replay duplicates)."""
    t = _tables(spark, warehouse)
    sinks.staged_overwrite(spark, Q.dedupe_best_bids(t.best_bids()), warehouse, S.BEST_BIDS)
    return _tables(spark, warehouse).best_bids()


# --------------------------------------------------------------- scheduled


def ingest_and_process(spark: SparkSession, warehouse: str, source: str | None = None) -> DataFrame:
    """Scheduled run: ingest new responses, refresh the registry, extend best_bids.

    Returns the rows appended to best_bids. Rerunning with the same inputs
    ingests no file twice and appends nothing more.
    """
    ingest_relay_responses(spark, warehouse, source)
    return process_best_bids(spark, warehouse, None)
