"""The trie of conversations that begin alike.

Conversations that share their first turns share the work of reading them. Each
distinct sequence of first turns is a node. Whole conversations that are equal are
collapsed to one weighted sequence first, so that a conversation repeated a
million times is followed only once; sequences that are proper prefixes of others
are told from the leaves by an anti-join; then the weighted prefixes are summed.

A node is named by its depth and a 128-bit fingerprint of its turns, which are
combined by exclusive or. So a conversation's prefixes follow from a running
aggregate over its sorted turns, and none is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.storage import saved

NODE = ["depth", "high", "low"]


def _numbered(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, high, low, chars): each turn's place from 1 on and two hashes of its place and content."""
    content = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    said = F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary")
    slim = content.select("conv_id", "turn", "role", F.length("text").cast("long").alias("chars"), F.md5(said).alias("digest"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    slim = slim.withColumn("depth", F.row_number().over(in_order))
    return slim.select(
        "conv_id", "depth", F.xxhash64(F.lit(1), "depth", "digest").alias("high"), F.xxhash64(F.lit(2), "depth", "digest").alias("low"), "chars"
    )


def _prefixes(numbered: DataFrame) -> DataFrame:
    """A row for each turn: the node that ends there, its parent, its last text's length and that of all texts before."""
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = numbered.select(
        "conv_id", "depth", "chars", F.col("high").alias("own_high"), F.col("low").alias("own_low"),
        F.bit_xor("high").over(so_far).alias("high"), F.bit_xor("low").over(so_far).alias("low"),
        (F.sum("chars").over(so_far) - F.col("chars")).alias("before"),
    )
    return found.select(
        "conv_id", *NODE, "chars", "before",
        F.col("high").bitwiseXOR(F.col("own_high")).alias("parent_high"), F.col("low").bitwiseXOR(F.col("own_low")).alias("parent_low"),
    )


def _sequences(numbered: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Equal conversations as one weighted sequence each, and the sequence of every conversation."""
    whole = numbered.groupBy("conv_id").agg(
        F.max("depth").alias("depth"), F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low"), F.sum("chars").alias("total")
    )
    without = conversations.select("conv_id").distinct().join(whole.select("conv_id"), "conv_id", "left_anti")
    nothing = [F.lit(0).alias("depth"), F.lit(0).cast("long").alias("high"), F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("total")]
    ends = saved(whole.unionAll(without.select("conv_id", *nothing)))
    sequences = ends.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"), F.first("total").alias("total"))
    return saved(sequences), ends


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text), and the conversations that end at each.

    Turns are taken in the order of ``turn``, null first, and of role and content
    where it repeats. A null role or text counts as empty; repeated rows are turns
    of their own. ``conversations`` (conv_id) may name ones without any turn, which
    belong to the root alone. Other columns are ignored.

    Nodes have depth, high and low (the node's name), conv_id (the smallest
    conversation that starts so: its turn number ``depth`` is the node's last),
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless
    nodes below or here) and saved_tokens: the characters, here and below, that
    conversations after a node's first need not read again. Without
    conversations there are no nodes.

    Ends have a node's name and conv_id, a row for each conversation.
    """
    numbered = saved(_numbered(turns))
    sequences, ends = _sequences(numbered, turns.select("conv_id") if conversations is None else conversations)
    # Only the first of equal conversations is followed from here on.
    followed = numbered.join(sequences.select("conv_id"), "conv_id", "left_semi")
    root = [F.lit(0).alias("depth"), *(F.lit(0).cast("long").alias(c) for c in ("high", "low", "chars", "before"))]
    roots = sequences.select("conv_id", *root, *(F.lit(None).cast("long").alias(c) for c in ("parent_high", "parent_low")))
    prefixes = saved(_prefixes(followed).unionAll(roots))
    inner = prefixes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"), F.col("parent_low").alias("low"))
    leaves = sequences.join(inner.distinct(), NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = sequences.select("conv_id", "weight", "total").join(leaves, "conv_id", "left")
    paths = saved(prefixes.join(weighted, "conv_id"))
    nodes = paths.groupBy(*NODE).agg(
        F.sum("weight").alias("n_convs"), F.sum(F.col("weight") * F.col("total")).alias("read"), F.count("leaf").alias("n_leaves"),
        F.min(F.struct("conv_id", "total")).alias("first"), *(F.first(c).alias(c) for c in ("chars", "before", "parent_high", "parent_low")),
    )
    nodes = saved(nodes.select("*", "first.*").drop("first"))
    # Each node's text is stored once, by its first conversation; so the texts stored below
    # a node are those of the conversations that start there, less what its first one stored above.
    stored = nodes.groupBy("conv_id").agg(F.sum("chars").alias("stored"))
    below = paths.select("conv_id", *NODE).join(stored, "conv_id").groupBy(*NODE).agg(F.sum("stored").alias("below"))
    above = stored.withColumnRenamed("stored", "own")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).count()
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    needed = F.coalesce("below", F.lit(0)) - F.coalesce("own", F.lit(0)) + F.col("total") - F.col("before")
    found = (
        nodes.join(below, NODE, "left").join(above, "conv_id", "left").join(children, NODE, "left")
        .join(parents, ["depth", "parent_high", "parent_low"], "left")
        .select(
            *NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("count", F.lit(0)).alias("n_children"), "n_leaves",
            (F.col("read") - F.col("n_convs") * F.col("before") - needed).alias("saved_tokens"),
        )
    )
    return found, ends.select(*NODE, "conv_id")


def ends_digests(ends: DataFrame, ids_in_piece: int = 4096) -> DataFrame:
    """For each node of ``ends``, the SHA-256 of its conversation ids in ascending order, joined by commas.

    Neighbouring ids are joined to pieces of bounded size, wherever they lie; one
    task then reads a node's pieces in order, one at a time.
    """
    pieces = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ids_in_piece).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, sha256()
        for batch in batches:
            done = []
            for *key, ids in batch.itertuples(index=False):
                if key == node:
                    digest.update(b",")
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = key, sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    in_order = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
    return in_order.mapInPandas(digest, "depth int, high long, low long, ends_sha256 string")
