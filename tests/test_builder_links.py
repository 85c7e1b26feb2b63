"""Operators behind builder keys, by hand. All bids and names are made up for the test."""

from bidscope import schemas as S
from bidscope.operators.builder_links import builder_operators

from .helpers import bid, bids_df


def test_builder_operators(spark):
    bids = [
        bid(1, "e", 1, "r1", block="x"),
        bid(1, "d", 1, "r2", block="x"),
        bid(2, "d", 1, "r1", block="y"),
        bid(2, "c", 1, "r1", block="y"),
        bid(3, "lone", 1, "r1", block="z"),
        bid(3, "E", 1, "r1", block=None),
        bid(3, "blank", 1, "r1", block=None),
        bid(3, None, 1, "r1", block="z"),
    ]
    names = [("c", " Big  Builder"), ("a", "big builder "), ("e", "Another"), ("blank", " "), ("silent", "")]
    got = builder_operators(bids_df(spark, bids * 2), spark.createDataFrame(names, "builder_pubkey string, builder_name string"))
    assert {r["builder_pubkey"]: tuple(r)[1:] for r in got.collect()} == {
        **{key: ("a", 4, "another") for key in "acde"},
        **{key: (key, 1, None) for key in ("lone", "E", "blank", "silent")},
    }
    assert got.count() == 8


def test_builder_operators_of_empty_tables(spark):
    none = spark.createDataFrame([], "builder_pubkey string, builder_name string")
    assert builder_operators(spark.createDataFrame([], S.BIDS_SCHEMA), none).count() == 0
