"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Every vector belongs to the cell of its nearest centroid. It also visits each
later cell whose border is so near that a linked vector may lie beyond it, so
each linked pair meets in exactly one cell. Cells are dealt out in blocks of
bounded size, and the cosines of two blocks are one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.components import connected_components
from bidscope.llm.storage import saved

CELL_ROWS = 4096
MOST_CELLS = 1024
SAMPLE = 10_000


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_kmeans(units: np.ndarray, k: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Up to ``k`` unit centroids that maximise the cosines of ``units`` with their nearest one."""
    centroids = units[np.random.default_rng(seed).permutation(len(units))[:k]]
    for _ in range(rounds):
        nearest = (units @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, units)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    return centroids


def cells_to_visit(units: np.ndarray, centroids: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each vector, and a mask of the later cells where linked vectors can be at home.

    The border between two cells is the plane midway between their centroids. A
    vector within the linking angle of another lies at most the angle's sine from
    any such plane that separates the two.
    """
    near = units @ centroids.T
    home = near.argmax(1)
    ahead = near[np.arange(len(units)), home][:, None] - near
    between = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)[home]
    reach = np.sqrt(max(0.0, 1 - cosine**2)) + 1e-9
    return home, (ahead <= reach * between) & (np.arange(len(centroids)) > home[:, None])


def _spanning(mask: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a matrix of links, the smallest id of the part that the links connect."""
    none = np.iinfo(np.int64).max
    while True:
        new_low = np.minimum(low, np.where(mask, high, none).min(1))
        new_high = np.minimum(high, np.where(mask.T, new_low, none).min(1))
        if (new_low == low).all() and (new_high == high).all():
            return low, high
        low, high = new_low, new_high


def _compare(block: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """For each vector with links between the two parts of ``block``: how many rows it links to, and a connected id."""
    same = block["low"].iloc[0] == block["high"].iloc[0]
    first = block[block["part"] == block["low"]]
    second = block[block["part"] == block["high"]]
    none = pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
    if first.empty or second.empty:
        return none
    a, b = _unit(first["vector"]), _unit(second["vector"])
    near = a.astype(np.float32) @ b.astype(np.float32).T
    mask = near >= cosine
    # Single precision decides all but the pairs at the very threshold.
    i, j = np.nonzero(np.abs(near - np.float32(cosine)) < 1e-5)
    mask[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= cosine
    if same:
        np.fill_diagonal(mask, False)
    rows, columns = mask.any(1), mask.any(0)
    if not rows.any():
        return none
    first, second, mask = first[rows], second[columns], mask[np.ix_(rows, columns)]
    low, high = _spanning(mask, first["id"].to_numpy(), second["id"].to_numpy())
    found = pd.DataFrame({"a": first["id"], "b": low, "links": mask @ second["copies"].to_numpy()})
    if same:
        return found
    return pd.concat([found, pd.DataFrame({"a": second["id"], "b": high, "links": mask.T @ first["copies"].to_numpy()})])


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``cosine``, and the one of each that is kept.

    Takes (vec_id, embedding) and returns a row for each: vec_id, n_links (other
    rows linked directly), component_id (smallest vec_id that links reach) and
    kept. No link is missed: the centroids, fitted on up to ``SAMPLE`` vectors of
    each length, only decide where pairs meet. Vectors of different lengths do not
    link. Those that are null, zero or with null or non-finite parts link with
    nothing, and null ids count as the largest. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = saved(
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).select(
            F.monotonically_increasing_id().alias("row"),
            "vec_id",
            F.when(finite & F.exists("embedding", lambda x: x != 0), F.col("embedding")).alias("vector"),
        )
    )
    # Equal vectors are one with several copies from here on.
    distinct = saved(
        rows.where("vector is not null").groupBy("vector").agg(F.min("row").alias("id"), F.count("*").alias("copies"))
    )
    centroids = {}
    # Fewer vectors of a length fit in one cell.
    large = distinct.groupBy(F.size("vector").alias("length")).count().where(F.col("count") >= 2 * CELL_ROWS)
    for length, count in large.collect():
        sample = distinct.where(F.size("vector") == length).orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()
        centroids[length] = spherical_kmeans(_unit(sample["vector"]), min(MOST_CELLS, count // CELL_ROWS))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["vector"].map(len)):
                units = _unit(part["vector"])
                home, visits = cells_to_visit(units, centroids.get(length, units[:1]), cosine)
                yield part.assign(length=length, home=home, visits=[np.flatnonzero(v) for v in visits])

    placed = distinct.mapInPandas(assign, "vector array<double>, id long, copies long, length int, home int, visits array<int>")
    members = placed.select("*", F.explode(F.concat(F.array("home"), "visits")).alias("cell")).drop("visits")
    members = members.withColumn("guest", F.col("cell") != F.col("home")).drop("home")
    parts = F.ceil(F.count_if("guest") / CELL_ROWS).cast("int"), F.ceil(F.count_if(~F.col("guest")) / CELL_ROWS).cast("int")
    counted = saved(members.groupBy("length", "cell").agg(parts[0].alias("guests"), parts[1].alias("homes")).where("homes > 0"))
    part = F.when(F.col("guest"), F.col("homes") + F.pmod(F.xxhash64("id"), "guests")).otherwise(F.pmod(F.xxhash64("id"), "homes"))
    partners = F.when(F.col("guest"), F.col("homes")).otherwise(F.col("homes") + F.col("guests"))
    blocks = (
        members.join(counted, ["length", "cell"])
        .withColumn("part", part.cast("int"))
        .select("length", "cell", "part", "id", "copies", "vector", F.explode(F.sequence(F.lit(0), partners - 1)).alias("other"))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .drop("other")
    )
    found = saved(
        blocks.groupBy("length", "cell", "low", "high").applyInPandas(lambda block: _compare(block, cosine), "a long, b long, links long")
    )
    linked = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    own = F.coalesce("id", "row")
    result = (
        rows.join(distinct, "vector", "left").select("row", "vec_id", own.alias("id"), F.coalesce("copies", F.lit(1)).alias("copies"))
        .join(linked, "id", "left")
        .join(groups, "id", "left")
        .withColumns({"group": F.coalesce("component_id", "id"), "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1})
    )
    least = result.groupBy("group").agg(F.min(F.struct(F.col("vec_id").isNull(), "vec_id", "row")).alias("least"))
    return result.join(least, "group").select(
        "vec_id", "n_links", F.col("least.vec_id").alias("component_id"), (F.col("row") == F.col("least.row")).alias("kept")
    )
