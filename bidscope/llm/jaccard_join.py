"""Exact Jaccard join of documents on word shingles, down to connected groups.

Unrelated texts all lie at a Jaccard distance near 1, where no pivot tells
them apart. So shingle space is first cut into more slices than two linked
documents can differ in: they agree on at least one whole slice, and documents
that agree on none never meet. What remains are groups of similar texts, where
distances to pivots do tell documents apart: the pivots of a large group create
Voronoi regions, and the triangle inequality says which regions a document on
a boundary must also be compared with.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.batches import small_batches
from bidscope.llm.components import connected_components
from bidscope.llm.shingles import mixed, shingle_set
from bidscope.llm.storage import saved, written

BLOCK_SHINGLES = 1_000_000
LEAST_SHINGLES = 1000  # a small document counts as so many, which bounds the documents of a block
PIVOTS = 16
SMALL = 200_000  # so many rows of five numbers are sent to every task; more are joined by a shuffle


def size_classes(percent: int) -> list[int]:
    """Upper bounds of set sizes such that linked sets lie in the same or in adjacent classes."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 100 // min(percent, 95)))
    return bounds


def slice_signatures(shingles: np.ndarray, percent: int, bounds: list[int]) -> list[tuple[np.ndarray, int]]:
    """For the set's own size class and the next one, hashes of its slices and how many of them it can spare.

    Linked sets of a class differ in at most ``most`` shingles, so they agree on
    all but so many slices. If each leaves out fewer than the rest, by an order
    that both share, they still agree on one. Empty slices say nothing and go
    first; which others go is up to how many sets hold them.
    """
    found = []
    own = int(np.searchsorted(bounds, len(shingles)))
    for size_class in (own, own + 1):
        most = 2 * bounds[size_class] * (100 - percent) // (100 + percent)
        slices = most + most // 4 + 4
        at = (mixed(shingles) % np.uint64(slices)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        counts = np.bincount(at, minlength=slices)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles[order] + np.uint64(1)), dtype=np.uint64)])
        ends = np.cumsum(counts)
        names = mixed(mixed(sums[ends] - sums[ends - counts]) + np.arange(slices, dtype=np.uint64) + np.uint64(size_class << 40))
        empty_first = np.lexsort((names, counts > 0))
        out = min(slices - most - 1, int((counts == 0).sum()))
        found.append((names[empty_first[out:]], slices - most - 1 - out))
    return found


def _set_id(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _described(docs: DataFrame, n: int) -> DataFrame:
    """A row for each document: row number, ids, size and digest of its set, and a short key of it."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            sets = [shingle_set(text, n) for text in batch.pop("text")]
            yield batch.assign(n_shingles=[len(s) for s in sets], set_id=[_set_id(s) for s in sets])

    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .mapInPandas(describe, "doc_id long, text_hash long, n_shingles long, set_id binary")
        .withColumn("key", F.xxhash64("set_id"))
        .withColumn("row", F.monotonically_increasing_id())
    )


def _slices(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(key, class, spare, signature) for the slices of every set, once in each task however many copies it holds."""
    bounds = size_classes(percent)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {_set_id(np.zeros(0, np.uint64))}
        for batch in small_batches(batches):
            found = []
            for shingles in (shingle_set(text, n) for text in batch["text"]):
                set_id = _set_id(shingles)
                if set_id not in seen:
                    seen.add(set_id)
                    signatures = slice_signatures(shingles, percent, bounds)
                    found += [(set_id, i, spare, names.view(np.int64)) for i, (names, spare) in enumerate(signatures)]
            yield pd.DataFrame(found, columns=["set_id", "class", "spare", "names"])

    sets = docs.select("text").mapInPandas(cut, "set_id binary, class int, spare int, names array<long>")
    return sets.select(F.xxhash64("set_id").alias("key"), "class", "spare", F.explode("names").alias("signature"))


def _candidate_groups(slices: DataFrame) -> DataFrame:
    """(key, group) of the sets that share a slice with another one, directly or through others.

    Each set leaves out the slices it can spare, the most frequent first: those
    hold nothing but a passage that many unrelated documents quote. Two sets with
    the same key come into the same group, where their shingles tell them apart.
    """
    # Nearly all slices belong to one set. One shuffle brings equal ones together, and only shared ones go on.
    users = Window.partitionBy("signature")
    frequent_first = Window.partitionBy("key", "class").orderBy(F.desc("uses"), "signature")
    kept = (
        slices.withColumn("uses", F.count("*").over(users))
        .withColumn("least", F.min("key").over(users))
        .withColumn("largest", F.max("key").over(users))
        .where("least < largest")
        .withColumn("place", F.dense_rank().over(frequent_first))
        .where("place > spare")
        .select("key", "signature")
    )
    with written(kept, "slices") as kept:
        first = kept.groupBy("signature").agg(F.min("key").alias("a"))
        edges = saved(kept.join(first, "signature").where("key > a").select("a", F.col("key").alias("b")).distinct())
    return connected_components(edges).select(F.col("id").alias("key"), F.col("component_id").alias("group"))


def distances(sets: list[np.ndarray], others: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of ``others``, the sizes of its intersection and of its union with every one of ``sets``."""
    every, at = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    for other in others:
        place = np.minimum(np.searchsorted(every, other), len(every) - 1)
        member = np.zeros(len(every), np.int32)
        member[place[every[place] == other]] = 1
        common = np.add.reduceat(member[at], starts)
        yield common, sizes + len(other) - common


def _joined(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links (a, b) that connect the same documents as all links of ``right`` with ``left`` do."""
    a, b = left["row"].to_numpy(), right["row"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in left["shingles"]]
    root = {int(x): int(x) for x in (*a, *b)}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    for row, (common, union) in zip(b, distances(sets, [np.frombuffer(s, np.uint64) for s in right["shingles"]]), strict=True):
        for other in a[100 * common >= percent * union]:
            x, y = find(int(row)), find(int(other))
            if x != y:
                root[x] = y
                links.append((int(other), int(row)))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _parts(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_SHINGLES).cast("int")


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links that connect every group of ``members`` (group, row, n, shingles) as all its links would.

    A group is dealt out to blocks of bounded size, each with the group's
    pivots, and joined inside the blocks. In groups of one block that is all.
    """
    groups = members.groupBy("group").agg(
        _parts(F.sum(F.col("n") + LEAST_SHINGLES)).alias("parts"), F.count("*").alias("size")
    )
    members = members.join(saved(groups), "group").withColumn("part", F.pmod(F.xxhash64("row"), "parts").cast("int"))
    chance = F.pmod(F.xxhash64(F.lit(1), "row"), F.lit(1 << 30)) / (1 << 30)
    pivot = (F.col("parts") > 1) & (chance < PIVOTS / F.col("size"))
    columns = ["group", "part", "row", "shingles", "pivot"]
    blocks = members.withColumn("pivot", pivot).select(
        "group", F.explode(F.when(F.col("pivot"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))).alias("part"),
        "row", "shingles", "pivot",
    )

    def join_block(block: pd.DataFrame) -> pd.DataFrame:
        return _joined(block, block, percent)

    near = saved(blocks.select(columns).groupBy("group", "part").applyInPandas(join_block, "a long, b long"))
    large = members.where("parts > 1")
    if large.isEmpty():
        return near
    return near.unionAll(_links_of_strays(large, blocks.where("pivot").select("group", "part", "row", "shingles"), near, percent))


def _links_of_strays(large: DataFrame, pivots: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """The links between blocks that the joins inside them have not made needless.

    Most documents of a large group are connected by now. A missing link has an
    end outside the group's main component, at a stray. Each document belongs
    to the Voronoi region of its nearest pivot; a stray is compared with the
    regions that reach within the linking distance of it.
    """
    most = 1 - percent / 100

    def nearest(block: pd.DataFrame) -> pd.DataFrame:
        """Each document's distances to all pivots; the block holds both."""
        own, given = block[~block["pivot"]], block[block["pivot"]].sort_values("row")
        sets = [np.frombuffer(s, np.uint64) for s in given["shingles"]] or [np.zeros(1, np.uint64)]
        far = [1 - common / union for common, union in distances(sets, [np.frombuffer(s, np.uint64) for s in own["shingles"]])]
        return pd.DataFrame({"row": own["row"], "region": [int(d.argmin()) for d in far], "far": far})

    both = large.select("group", "part", "row", "shingles", F.lit(False).alias("pivot")).unionAll(
        pivots.select("*", F.lit(True).alias("pivot"))
    )
    placed = both.groupBy("group", "part").applyInPandas(nearest, "row long, region int, far array<double>")
    labels = connected_components(near).withColumnRenamed("id", "row")
    placed = saved(
        large.select("group", "row", "n").join(placed, "row").join(labels, "row", "left")
        .withColumn("component_id", F.coalesce("component_id", "row"))
    )
    counted = placed.groupBy("group", "component_id").count()
    main = counted.groupBy("group").agg(F.max_by("component_id", "count").alias("main"))
    regions = placed.groupBy("group", "region").agg(
        F.max(F.element_at("far", F.col("region") + 1)).alias("radius"),
        _parts(F.sum(F.col("n") + LEAST_SHINGLES)).alias("blocks"),
    )
    strays = placed.join(main, "group").where("component_id <> main").select("group", "row", "far")
    reach = F.element_at("far", F.col("region") + 1) - F.col("radius") <= most + 1e-9
    deal = lambda n: F.pmod(F.xxhash64("row"), n).cast("int")
    visits = strays.join(regions, "group").where(reach)
    guests = visits.groupBy("group", "region").agg(F.ceil(F.count("*") / 1000).cast("int").alias("turns"))
    regions = saved(regions.join(guests, ["group", "region"]))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    homes = (
        placed.join(regions, ["group", "region"])
        .select("group", "region", deal(F.col("blocks")).alias("block"), every("turns").alias("turn"), "row", F.lit(False).alias("stray"))
    )
    guests = (
        visits.select("group", "region", "row").join(regions, ["group", "region"])
        .select("group", "region", every("blocks").alias("block"), deal(F.col("turns")).alias("turn"), "row", F.lit(True).alias("stray"))
    )

    def join_strays(block: pd.DataFrame) -> pd.DataFrame:
        stray = block["stray"]
        if stray.all() or not stray.any():
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        return _joined(block[~stray], block[stray], percent)

    tiles = homes.unionAll(guests).join(large.select("row", "shingles"), "row")
    return tiles.groupBy("group", "region", "block", "turn").applyInPandas(join_strays, "a long, b long")


def jaccard_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more on ``n``-word shingles.

    Returns a row for each row of ``docs``: doc_id, text_hash (xxhash64 of the
    text), n_shingles, component_id (the smallest doc_id that links reach) and
    kept (one row of each group, with that doc_id). Texts without words, and null
    ones, link with nothing; a null doc_id counts as the largest. Other columns
    are ignored.
    """
    slim = saved(_described(docs, n))
    groups = _candidate_groups(_slices(docs, n, percent))
    # Documents with the same set are one from here on; only sets that share slices are built again.
    sets = slim.where("n_shingles > 0").groupBy("set_id").agg(F.min("row").alias("first"))
    slim = saved(slim.join(sets, "set_id", "left").withColumn("first", F.coalesce("first", "row")))
    wanted = slim.where("row = first").join(groups, "key").select("doc_id", "text_hash", "row", "group", F.col("n_shingles").alias("n"))
    alone = wanted.groupBy("group").count().where("count = 1").select("group")
    wanted = saved(wanted.join(alone, "group", "left_anti"))
    if wanted.count() <= SMALL:
        wanted = F.broadcast(wanted)

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingle_set(text, n).tobytes())

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_hash") == F.col("w.text_hash"))
    members = texts.join(wanted.alias("w"), same).select("group", "row", "n", shingles("text").alias("shingles"))
    # Rows that repeat both doc_id and text have each met all of their texts.
    with written(members.dropDuplicates(["row"]), "sets") as members:
        links = saved(_links(members, percent))
    found = connected_components(links).select(F.col("id").alias("first"), F.col("component_id").alias("linked"))
    rows = slim.join(found, "first", "left").withColumn("linked", F.coalesce("linked", "first"))
    smallest = rows.groupBy("linked").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least"))
    return rows.join(smallest, "linked").select(
        "doc_id", "text_hash", "n_shingles", F.col("least.doc_id").alias("component_id"),
        (F.col("row") == F.col("least.row")).alias("kept"),
    )
