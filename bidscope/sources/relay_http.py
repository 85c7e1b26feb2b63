"""Fetching relays' "bids received for slot S" answers across the cluster.

The request grid (every slot of a range x every relay) is a DataFrame; it is
partitioned by relay and slot chunk, and each partition fetches its requests
in slot order with a timeout, so one relay is never hit by more than one
task per chunk and slow relays only slow their own tasks. Every request
yields one ``relay_responses`` row: the HTTP status and body, or a NULL
status when no answer came. Nothing is parsed here; ingest does that, so a
refetch can be compared with the stored answer.

The fetch function is a parameter, so tests and replays can serve answers
from files instead of the network.
"""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.schemas import RESPONSES_SCHEMA

# Slots per fetch task for one relay.
SLOTS_PER_TASK = 64
TIMEOUT_SECONDS = 10.0
# Answers can be a megabyte each; a task holds so many before it passes them on.
ANSWERS_HELD = 32

Fetch = Callable[[str], tuple[int | None, str | None]]


def http_fetch(request_url: str, timeout: float = TIMEOUT_SECONDS) -> tuple[int | None, str | None]:
    """GET ``request_url``; (status, body), or (None, None) when no answer came.

    The relay key in the URL's user part identifies the relay and is not a
    credential, so it is dropped from the request.
    """
    parts = urllib.parse.urlsplit(request_url)
    netloc = parts.hostname or ""
    if parts.port:
        netloc = f"{netloc}:{parts.port}"
    url = urllib.parse.urlunsplit((parts.scheme, netloc, parts.path, parts.query, ""))
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        try:
            return err.code, err.read().decode("utf-8", errors="replace") if err.fp else None
        except (http.client.HTTPException, OSError):
            return err.code, None
    except (http.client.HTTPException, OSError, ValueError):
        return None, None


def _fetch_partition(fetch: Fetch) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (b.iloc[i : i + ANSWERS_HELD] for b in batches for i in range(0, len(b), ANSWERS_HELD))
        for batch in parts:
            rows = []
            for slot, url, request_url in batch[["slot", "url", "request_url"]].itertuples(
                index=False
            ):
                status, body = fetch(request_url)
                rows.append(
                    {
                        "slot": int(slot),
                        "url": url,
                        "status_code": status,
                        "body": body,
                        "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)),
                    }
                )
            out = pd.DataFrame(rows, columns=["slot", "url", "status_code", "body", "fetched_at"])
            out["status_code"] = out["status_code"].astype("Int32")
            yield out

    return run


def scan_relays(
    requests: DataFrame, fetch: Fetch | None = None, slots_per_task: int = SLOTS_PER_TASK
) -> DataFrame:
    """Fetch every request of a ``(slot, url, request_url)`` grid; relay_responses rows."""
    fn = fetch or http_fetch
    # An explicit count: request rows are tiny, and a byte-sized coalesce would
    # put many relays' fetches into one task.
    parts = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = requests.repartition(
        parts, "url", F.floor(F.col("slot") / F.lit(slots_per_task))
    ).sortWithinPartitions("url", "slot")
    return tasks.mapInPandas(_fetch_partition(fn), RESPONSES_SCHEMA)
