"""Coverage states and best_bids checks on small made-up tables."""

import datetime as dt
import json
from decimal import Decimal

from bidscope import schemas as S
from bidscope.operators import quality as Q

T0 = dt.datetime(2023, 7, 15, tzinfo=dt.timezone.utc)
BID = json.dumps([{"slot": "5", "builder_pubkey": "A", "value": "1", "timestamp": "1"}])


def responses(spark, rows):
    return spark.createDataFrame(
        [(slot, url, status, body, T0 + dt.timedelta(seconds=i)) for i, (slot, url, status, body) in enumerate(rows)],
        S.RESPONSES_SCHEMA,
    )


def test_best_bids_check_finds_each_problem(spark):
    best = spark.createDataFrame(
        [
            (10, "A", Decimal(5), "r1"),
            (10, "A", Decimal(5), "r1"),
            (10, "B", Decimal(0), "N/A"),
            (10, "B", Decimal(3), "r2"),
            (11, "Z", Decimal(1), "r1"),
            (12, "A", Decimal(0), "N/A"),
            (12, "B", Decimal(0), "N/A"),
        ],
        S.BEST_BIDS_SCHEMA,
    )
    registry = spark.createDataFrame([("A",), ("B",)], S.REGISTRY_SCHEMA)
    got = sorted(
        (r["slot"], r["builder_pubkey"], r["problem"], r["n_rows"])
        for r in Q.best_bids_check(spark, best, registry, 10, 12).collect()
    )
    assert got == [
        (10, "A", "repeated_row", 2),
        (10, "B", "zero_with_real", 2),
        (11, "A", "missing", 0),
        (11, "B", "missing", 0),
        (11, "Z", "unregistered", 1),
    ]
    clean = best.where("builder_pubkey <> 'Z'").dropDuplicates().where("NOT (slot = 10 AND url = 'N/A')")
    filled = clean.unionByName(
        spark.createDataFrame([(11, "A", Decimal(0), "N/A"), (11, "B", Decimal(0), "N/A")], S.BEST_BIDS_SCHEMA)
    )
    assert Q.best_bids_check(spark, filled, registry, 10, 12).count() == 0
