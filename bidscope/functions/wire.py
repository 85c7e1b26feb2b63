"""Rules for reading relay answers to "bids received for slot S".

A relay answers with an HTTP status and a body. A usable answer has status 200
and a body that is a JSON array (``[]`` means the relay had no bids, which
usually means the slot's proposer is not registered with it). Anything else
is a failed request: no answer at all, an HTTP error, or a 200 whose body is
an HTML page, an error object or other text.

Each array element that is a JSON object is a bid. Fields are read by name
as text (quoted and unquoted numbers both work, unknown keys are ignored),
then validated in a fixed order. The first failing rule is the reason a bid
is rejected; bids passing every rule are typed into ``builder_bids`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.schemas import WIRE_BODY, WIRE_OBJECT

# Path and query of a relay's "bids received for slot S" endpoint, after the base URL.
REQUEST_PATH = "/relay/v1/data/bidtraces/builder_blocks_received?slot="


def request_url(base_url: str, slot: int) -> str:
    """The request URL for one relay and slot."""
    return f"{base_url}{REQUEST_PATH}{slot}"


# Kinds of failed requests.
NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"

# Reasons a bid object is rejected, in the order the rules are applied.
SLOT_MISMATCH = "slot_mismatch"
MISSING_BUILDER = "missing_builder"
BAD_VALUE = "bad_value"
BAD_TIMESTAMP = "bad_timestamp"
BAD_NUMBER = "bad_number"
REJECT_REASONS = [SLOT_MISMATCH, MISSING_BUILDER, BAD_VALUE, BAD_TIMESTAMP, BAD_NUMBER]

# Optional integer fields: null when absent, rejected when present but not an integer.
OPTIONAL_INTEGERS = ["gas_limit", "gas_used", "block_number", "num_tx", "timestamp_ms"]

_INTEGER = r"^-?[0-9]+\z"
_WEI = r"^[0-9]{1,37}\z"
# Epoch seconds of the years 1 to 9999, which a timestamp column can hold.
_SECONDS = (-62135596800, 253402300799)


def entry_count(body: Column | str = "body") -> Column:
    """Number of elements when the body is a JSON array, else NULL."""
    b = F.col(body) if isinstance(body, str) else body
    return F.json_array_length(b)


def is_success(status: str = "status_code", body: str = "body") -> Column:
    """Status 200 with a JSON-array body (an empty array counts)."""
    return F.col(status).eqNullSafe(200) & entry_count(body).isNotNull()


def failure_kind(status: str = "status_code", body: str = "body") -> Column:
    """Kind of failure of a response row, NULL for a success."""
    return (
        F.when(F.col(status).isNull(), F.lit(NO_ANSWER))
        .when(F.col(status) != 200, F.lit(HTTP_ERROR))
        .when(entry_count(body).isNull(), F.lit(BAD_BODY))
    )


def response_state(status: str = "status_code", body: str = "body") -> Column:
    """2 when the answer carries bids, 1 when it is an empty array, 0 when it failed.

    Taking the maximum over repeated answers gives the state of a
    (slot, relay) cell: serving beats empty beats failed.
    """
    n = entry_count(body)
    return (
        F.when(F.col(status).eqNullSafe(200) & (n > 0), F.lit(2))
        .when(F.col(status).eqNullSafe(200) & (n == 0), F.lit(1))
        .otherwise(F.lit(0))
    )


def bid_objects(body: Column | str = "body") -> Column:
    """The elements of an array body as bid structs; NULL for non-object elements.

    The common case (an array of objects) is parsed once, straight into
    structs. An array that also holds non-objects cannot be parsed that way,
    so only then each element is read as text and the objects among them
    parsed; other elements stay NULL, so array positions are kept. Explode
    the result with ``posexplode`` to get each object's position.
    """
    b = F.col(body) if isinstance(body, str) else body
    fast = F.from_json(b, WIRE_BODY)
    slow = F.transform(
        F.from_json(b, T.ArrayType(T.StringType())),
        lambda e: F.when(F.ltrim(e).startswith("{"), F.from_json(e, WIRE_OBJECT)),
    )
    return F.coalesce(fast, slow)


def _is_integer(c: Column) -> Column:
    return c.rlike(_INTEGER) & c.try_cast("long").isNotNull()


def reject_reason(requested_slot: Column | str, obj: str = "obj") -> Column:
    """First failed rule of a bid object, NULL when the bid is accepted."""
    req = F.col(requested_slot) if isinstance(requested_slot, str) else requested_slot

    def f(name: str) -> Column:
        return F.col(f"{obj}.{name}")

    slot_ok = _is_integer(f("slot")) & (f("slot").try_cast("long") == req)
    builder_ok = f("builder_pubkey").isNotNull() & (F.length(f("builder_pubkey")) > 0)
    value_ok = f("value").isNotNull() & f("value").rlike(_WEI)
    ts_ok = _is_integer(f("timestamp")) & f("timestamp").try_cast("long").between(*_SECONDS)
    numbers_ok = F.lit(True)
    for name in OPTIONAL_INTEGERS:
        numbers_ok = numbers_ok & (f(name).isNull() | _is_integer(f(name)))
    return (
        F.when(~F.coalesce(slot_ok, F.lit(False)), F.lit(SLOT_MISMATCH))
        .when(~F.coalesce(builder_ok, F.lit(False)), F.lit(MISSING_BUILDER))
        .when(~F.coalesce(value_ok, F.lit(False)), F.lit(BAD_VALUE))
        .when(~F.coalesce(ts_ok, F.lit(False)), F.lit(BAD_TIMESTAMP))
        .when(~F.coalesce(numbers_ok, F.lit(False)), F.lit(BAD_NUMBER))
    )


def typed_bid(url: Column | str, obj: str = "obj") -> list[Column]:
    """``builder_bids`` columns of an accepted bid object."""
    u = F.col(url) if isinstance(url, str) else url

    def f(name: str) -> Column:
        return F.col(f"{obj}.{name}")

    return [
        f("slot").try_cast("long").alias("slot"),
        f("parent_hash").alias("parent_hash"),
        f("block_hash").alias("block_hash"),
        f("builder_pubkey").alias("builder_pubkey"),
        f("proposer_fee_recipient").alias("proposer_fee_recipient"),
        f("gas_limit").try_cast("long").alias("gas_limit"),
        f("gas_used").try_cast("long").alias("gas_used"),
        f("value").try_cast("decimal(38,0)").alias("value"),
        f("block_number").try_cast("long").alias("block_number"),
        f("num_tx").try_cast("long").alias("num_tx"),
        F.timestamp_seconds(f("timestamp").try_cast("long")).alias("timestamp"),
        f("timestamp_ms").try_cast("long").alias("timestamp_ms"),
        u.alias("url"),
    ]
