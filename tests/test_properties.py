"""Property tests: random small inputs (made up) against brute-force Python answers."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bidscope import schemas as S
from bidscope.operators import best_bids as BB
from bidscope.operators import registry as R

from .helpers import bid, bids_df

KEYS = ["0xaa", "0xAA", "0xbb", None]
URLS = ["r1", "r2"]
VALUES = st.one_of(st.none(), st.integers(0, 5), st.just(10**20 + 1), st.just(10**20))

ROW = st.tuples(st.one_of(st.none(), st.integers(100, 108)), st.sampled_from(KEYS), VALUES, st.sampled_from(URLS))


def brute_force(rows, registry, first, last):
    real = {}
    for slot, key, value, url in rows:
        if slot is None or key is None or value is None or not first <= slot <= last:
            continue
        k = (slot, key, url)
        real[k] = max(real.get(k, value), value)
    keys = set(registry) | {k for _, k, _, _ in rows if k is not None}
    out = [(s, k, v, u) for (s, k, u), v in real.items()]
    for slot in range(first, last + 1):
        for key in keys:
            if not any(s == slot and k == key for s, k, _ in real):
                out.append((slot, key, 0, "N/A"))
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=0, max_size=25), registry=st.lists(st.sampled_from(["0xzz", "0xaa"]), unique=True))
def test_best_bid_rows_match_brute_force(spark, rows, registry):
    df = bids_df(spark, [bid(s, k, v, u) for s, k, v, u in rows])
    reg = R.refreshed_registry(df, spark.createDataFrame([(k,) for k in registry], S.REGISTRY_SCHEMA))
    rng = BB.SlotRange(100, 106)
    got = sorted(
        (r["slot"], r["builder_pubkey"], int(r["highest_value"]), r["url"])
        for r in BB.process_range(spark, df, reg, rng).collect()
    )
    assert got == brute_force(rows, registry, 101, 106)
    doubled = bids_df(spark, [bid(s, k, v, u) for s, k, v, u in list(reversed(rows)) + rows])
    again = sorted(
        (r["slot"], r["builder_pubkey"], int(r["highest_value"]), r["url"])
        for r in BB.process_range(spark, doubled, reg, rng).collect()
    )
    assert again == got


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25), after=st.one_of(st.none(), st.integers(95, 110)))
def test_range_rule(spark, rows, after):
    df = bids_df(spark, [bid(s, k, v, u) for s, k, v, u in rows])
    empty = spark.createDataFrame([], S.BEST_BIDS_SCHEMA)
    got = BB.range_row(df, empty, after).first()
    slots = [s for s, _, _, _ in rows if s is not None]
    want_after = after if after is not None else (min(slots) - 1 if slots else None)
    want_horizon = max(slots) - 2 if slots else None
    assert got["after_slot"] == want_after and got["horizon"] == want_horizon
    n = 0 if want_after is None or want_horizon is None else max(want_horizon - want_after, 0)
    assert got["n_slots"] == n
    assert BB.range_from_bounds(after, min(slots, default=None), max(slots, default=None), None) == BB.SlotRange(
        want_after, want_horizon, None
    )


def test_exact_values_survive(spark):
    df = bids_df(spark, [bid(101, "0xaa", 10**20 + 1, "r1"), bid(101, "0xaa", 10**20, "r1")])
    rows = BB.best_per_relay(df, 101, 101).collect()
    assert rows[0]["highest_value"] == Decimal(10**20 + 1)


FIELD_VALUES = {
    "slot": ["101", 101, "102", "abc", "", None],
    "builder_pubkey": ["0xaa", "", None],
    "value": ["7", 7, "12345678901234567891", 12345678901234567891, "1.5", "-1", "x", "", "1" * 38, None],
    "timestamp": ["1689423733", 1689423733, "soon", "", None],
    "num_tx": ["120", 120, "12.5", "", None],
    "gas_used": ["5", "1e6", None],
}

MISSING = object()


def reference_reason(obj, requested):
    """The acceptance rules, stated directly in Python (first failing rule)."""

    def is_int(v):
        if isinstance(v, bool):
            return False
        if isinstance(v, int):
            return -(2**63) <= v < 2**63
        if isinstance(v, str):
            body = v[1:] if v.startswith("-") else v
            return body.isdigit() and body.isascii() and -(2**63) <= int(v) < 2**63
        return False

    slot = obj.get("slot")
    if slot is None or not is_int(slot) or int(slot) != requested:
        return "slot_mismatch"
    if not obj.get("builder_pubkey"):
        return "missing_builder"
    value = obj.get("value")
    text = str(value) if isinstance(value, int) and not isinstance(value, bool) else value
    if not isinstance(text, str) or not (1 <= len(text) <= 37 and text.isdigit() and text.isascii()):
        return "bad_value"
    if obj.get("timestamp") is None or not is_int(obj["timestamp"]):
        return "bad_timestamp"
    for name in ("gas_limit", "gas_used", "block_number", "num_tx", "timestamp_ms"):
        if obj.get(name) is not None and not is_int(obj[name]):
            return "bad_number"
    return None


OBJECT = st.fixed_dictionaries(
    {k: st.sampled_from(v + [MISSING]) for k, v in FIELD_VALUES.items()}
).map(lambda d: {k: v for k, v in d.items() if v is not MISSING})
