"""A Spark data source for relay answers: ``spark.read.format("relay_bids")``.

Batch reads fetch every slot of ``first_slot..last_slot`` from every relay;
stream reads use the slot number as the offset, so each micro-batch fetches
the slots that became due since the last one, never skips a slot when the
job falls behind, and resumes at the committed slot after a restart.

Each input partition is one relay and a chunk of consecutive slots, fetched
in slot order on an executor with a timeout. Every request yields one
``relay_responses`` row; failures are rows with a NULL status, kept for
backfill rather than logged and lost.

Options:

* ``relays`` - relay base URLs separated by newlines or commas (required);
* ``first_slot``, ``last_slot`` - inclusive batch range;
* ``start_slot`` - first slot of a stream (default: the slot in progress);
* ``end_slot`` - optional last slot of a stream (for bounded replays);
* ``lag_slots`` - a stream fetches slots at least this many slots old (default 1);
* ``slots_per_partition`` (default 16) and ``timeout_seconds`` (default 10).

Subclasses may override :meth:`RelayBidsSource.fetch` to answer from
elsewhere than HTTP (stored answers, tests).
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from bidscope.functions.clock import ANCHOR_EPOCH_SECONDS, ANCHOR_SLOT, SECONDS_PER_SLOT
from bidscope.functions.wire import request_url
from bidscope.sources.relay_http import TIMEOUT_SECONDS, http_fetch

SCHEMA = "slot bigint, url string, status_code int, body string, fetched_at timestamp"


class RelaySlots(InputPartition):
    """One relay and a run of consecutive slots."""

    def __init__(self, url: str, first: int, last: int):
        self.url = url
        self.first = first
        self.last = last


def _relays(options) -> list[str]:
    raw = options.get("relays", "")
    return [u.strip() for u in raw.replace(",", "\n").splitlines() if u.strip()]


def _chunks(relays: list[str], first: int, last: int, size: int) -> list[RelaySlots]:
    out = []
    for url in relays:
        lo = first
        while lo <= last:
            hi = min(lo + size - 1, last)
            out.append(RelaySlots(url, lo, hi))
            lo = hi + 1
    return out


def current_slot(now: float | None = None) -> int:
    """The slot in progress by the wall clock (UTC)."""
    seconds = time.time() if now is None else now
    return ANCHOR_SLOT + int((seconds - ANCHOR_EPOCH_SECONDS) // SECONDS_PER_SLOT)


class RelayBidsSource(DataSource):
    """Relay "bids received for slot S" answers as ``relay_responses`` rows."""

    @classmethod
    def name(cls) -> str:
        return "relay_bids"

    def schema(self) -> str:
        return SCHEMA

    def fetch(self, url: str) -> tuple[int | None, str | None]:
        return http_fetch(url, float(self.options.get("timeout_seconds", TIMEOUT_SECONDS)))

    def reader(self, schema):
        return _BatchReader(self)

    def streamReader(self, schema):
        return _StreamReader(self)


def _read(source: RelayBidsSource, part: RelaySlots):
    for slot in range(part.first, part.last + 1):
        status, body = source.fetch(request_url(part.url, slot))
        yield (slot, part.url, status, body, dt.datetime.now(dt.timezone.utc))


class _BatchReader(DataSourceReader):
    def __init__(self, source: RelayBidsSource):
        self.source = source
        opts = source.options
        self.first = int(opts["first_slot"])
        self.last = int(opts["last_slot"])
        self.size = int(opts.get("slots_per_partition", 16))

    def partitions(self):
        return _chunks(_relays(self.source.options), self.first, self.last, self.size)

    def read(self, partition):
        return _read(self.source, partition)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, source: RelayBidsSource):
        self.source = source
        opts = source.options
        self.size = int(opts.get("slots_per_partition", 16))
        self.lag = int(opts.get("lag_slots", 1))
        self.end = int(opts["end_slot"]) if "end_slot" in opts else None
        self.start = int(opts["start_slot"]) if "start_slot" in opts else current_slot()

    def initialOffset(self) -> dict:
        return {"slot": self.start}

    def latestOffset(self) -> dict:
        due = current_slot() - self.lag + 1
        if self.end is not None:
            due = min(due, self.end + 1)
        return {"slot": max(due, self.start)}

    def partitions(self, start: dict, end: dict):
        return _chunks(_relays(self.source.options), start["slot"], end["slot"] - 1, self.size)

    def read(self, partition):
        return _read(self.source, partition)

    def commit(self, end: dict) -> None:
        return None
