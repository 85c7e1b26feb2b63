"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size. Sorting the different blocks gives
each an integer name; adjacent names are paired and the pairs named in turn,
until every document is left with one name. Two documents have the same name
at the same depth exactly when their texts are equal.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.storage import saved, written

BLOCK_BYTES = 4096
BUCKETS = 1 << 12


def lower_ascii(text: str) -> Column:
    """Lower-case A to Z and nothing else; a null text counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def fingerprint(block: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), block)


def _blocks(docs: DataFrame) -> DataFrame:
    """One row per block, with its document's row number, id, hashes and number of blocks."""
    text = F.col("_text")
    starts = F.sequence(F.lit(0), F.floor(F.greatest(F.length(text) - 1, F.lit(0)) / BLOCK_BYTES).cast("int"))
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), lower_ascii("text").cast("binary").alias("_text"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "text_hash",
            F.sha2(text, 256).alias("text_sha256"),
            F.transform(starts, lambda i: F.substring(text, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES))).alias("blocks"),
        )
        .select("*", F.size("blocks").alias("n"), F.posexplode("blocks").alias("pos", "block"))
        .drop("blocks")
    )


def _short_forms(blocks: DataFrame, fingerprint: Callable[[Column, int], Column]) -> DataFrame:
    """``blocks`` with a pair of fingerprints (a, b) in place of each block.

    Comparing the blocks themselves proves that no two different ones share a
    pair; if any do, the next seeds are tried. So only one exchange moves text,
    after copies have been merged, and everything later moves integers.
    """
    for seed in count(0, 2):
        pair = blocks.withColumns({"a": fingerprint(F.col("block"), seed), "b": fingerprint(F.col("block"), seed + 1)})
        clashes = pair.groupBy("a", "b").agg(F.count_distinct("block").alias("kinds")).where("kinds > 1")
        if clashes.isEmpty():
            return saved(pair.drop("block"))


def _named(pairs: DataFrame) -> DataFrame:
    """``pairs`` with an integer ``name`` for each different (a, b).

    The different pairs are sorted and numbered inside buckets that depend on
    the pair alone, so the names are the same whenever they are computed.
    """
    bucket = F.pmod(F.xxhash64("a", "b"), F.lit(BUCKETS))
    in_bucket = Window.partitionBy("bucket").orderBy("a", "b")
    names = (
        pairs.select("a", "b")
        .distinct()
        .withColumn("bucket", bucket)
        .select("a", "b", (F.row_number().over(in_bucket) * BUCKETS + F.col("bucket")).alias("name"))
    )
    return pairs.join(names, ["a", "b"]).drop("a", "b")


def _identities(blocks: DataFrame) -> DataFrame:
    """(row, depth, name): pairs of adjacent names are named until one is left."""
    level = saved(_named(blocks.select("row", "pos", "n", "a", "b")))
    done = []
    for depth in count():
        done.append(level.where("n = 1").select("row", F.lit(depth).alias("depth"), "name"))
        rest = level.where("n > 1")
        if rest.isEmpty():
            return reduce(DataFrame.unionAll, done)
        odd = F.col("pos") % 2 == 1
        pairs = rest.groupBy(
            "row", F.floor(F.col("pos") / 2).alias("pos"), F.ceil(F.col("n") / 2).alias("n")
        ).agg(
            F.max(F.when(~odd, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("b"),
        )
        level = saved(_named(pairs))


def exact_duplicates(docs: DataFrame, fingerprint: Callable[[Column, int], Column] = fingerprint) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest doc_id.

    Texts are compared after lower-casing A to Z; a null text is an empty one.
    Returns a row for each row of ``docs``: doc_id, text_hash (xxhash64 of the
    text as given), keep_id, group_size, kept and text_sha256 (of the compared
    text). A null doc_id counts as the smallest, and of rows that repeat the
    largest doc_id one stays. Other columns are ignored.
    """
    with written(_blocks(docs), "blocks") as blocks:
        short = _short_forms(blocks, fingerprint)
    named = short.where("pos = 0").join(_identities(short), "row")
    groups = named.groupBy("depth", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
    )
    return named.join(groups, ["depth", "name"]).select(
        "doc_id",
        "text_hash",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )
