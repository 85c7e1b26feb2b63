"""Gradient boosted trees for yes-or-no questions, fitted to all examples where Spark keeps them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

BLOCK = 50_000
#: Sums of whole numbers don't depend on their order, so that reruns agree.
UNIT = 1 << 20
Block = tuple[np.ndarray, np.ndarray, np.ndarray]  # a row of bins for each example, its truth, how often it occurs


@dataclass
class BoostedTrees:
    """Trees that ask one question a level: ``columns`` and ``cuts`` hold a row of questions for each tree."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        scores = np.full(len(rows), self.bias)
        for columns, cuts, leaves in zip(self.columns, self.cuts, self.leaves, strict=True):
            scores += leaves[(rows[:, columns] > cuts) @ (1 << np.arange(len(columns)))]
        return 1 / (1 + np.exp(-scores))


def _blocks(examples: Iterable[Row], cuts: list[np.ndarray]) -> Iterator[Block]:
    """The examples with each number replaced by its place among the ``cuts`` of its column."""

    def block(held: list[Row]) -> Block:
        columns = np.array([x["features"] for x in held]).T
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, columns, strict=True)], 1)
        return binned.astype(np.uint8), np.array([x["truth"] for x in held]), np.array([x["n"] for x in held], float)

    held: list[Row] = []
    for example in examples:
        held.append(example)
        if len(held) == BLOCK:
            yield block(held)
            held = []
    if held:
        yield block(held)


def _histograms(block: Block, forests: dict[int, BoostedTrees], asked: dict[int, list[tuple[int, int]]], bins: int) -> np.ndarray:
    """For each class, what its trees leave and how it bends, summed by leaf of the next tree, column and bin."""
    binned, truth, n = block
    width, sums = binned.shape[1], []
    place = np.arange(width) * bins + binned
    for kind, trees in forests.items():
        p = trees.probabilities(binned)
        leaf = sum(((binned[:, column] > cut).astype(np.int64) << level for level, (column, cut) in enumerate(asked[kind])), np.zeros(len(n), np.int64))
        at = (leaf[:, None] * (width * bins) + place).ravel()
        size = (width * bins) << len(asked[kind])
        for value in ((truth == kind) - p, p * (1 - p)):
            sums.append(np.bincount(at, np.repeat(np.rint(value * UNIT) * n, width), size).reshape(-1, width, bins))
    return np.stack(sums)


def fit_trees(
    examples: DataFrame, shares: dict[int, float], trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 24, ridge: float = 1.0
) -> dict[int, BoostedTrees]:
    """Fit logistic loss for each class of ``shares``; each new tree takes the cuts that most reduce what the earlier ones leave.

    ``examples`` holds truth (a class), features (an array of numbers) and n, how often
    the example occurs; ``shares`` holds each class's share of them. Tasks sum up their
    examples; only these sums, whose size is fixed, come to the driver.
    """
    width = len(examples.first()["features"])
    inner = [i / bins for i in range(1, bins)]
    quantiles = examples.agg(*(F.percentile(F.col("features")[i], inner, F.col("n")) for i in range(width))).first()
    cuts = [np.unique(column) for column in quantiles]
    # Few large tasks, as each level of each tree is a job.
    dealt = examples.coalesce(-(-examples.count() // BLOCK))
    blocks = dealt.rdd.mapPartitions(lambda rows: _blocks(rows, cuts)).persist(StorageLevel.MEMORY_AND_DISK)
    found: dict[int, list] = {kind: [] for kind in shares}
    biases = {kind: float(np.log(share / (1 - share))) for kind, share in ((k, np.clip(s, 1e-3, 1 - 1e-3)) for k, s in shares.items())}

    def forest(kind: int, cut_of=lambda column, cut: cut) -> BoostedTrees:
        columns = np.array([[column for column, _ in asked] for asked, _ in found[kind]], int).reshape(-1, depth)
        limits = np.array([[cut_of(*question) for question in asked] for asked, _ in found[kind]], float).reshape(-1, depth)
        return BoostedTrees(columns, limits, np.array([leaves for _, leaves in found[kind]]), biases[kind])

    try:
        for _ in range(trees):
            forests, asked = {kind: forest(kind) for kind in shares}, {kind: [] for kind in shares}
            for _ in range(depth):
                sums = blocks.map(lambda block, f=forests, a=asked: _histograms(block, f, a, bins)).treeReduce(np.add) / UNIT
                for i, kind in enumerate(shares):
                    low = sums[2 * i : 2 * i + 2].cumsum(3)
                    high = low[..., -1:] - low
                    gain = sum((a**2 / (b + ridge)).sum(0) for a, b in (low, high))
                    column, cut = map(int, np.unravel_index(np.argmax(gain), gain.shape))
                    cut = min(cut, len(cuts[column]) - 1)
                    asked[kind].append((column, cut))
                    # The last question halves the leaves: first all that say no, then all that say yes.
                    up, down = np.concatenate([low[:, :, column, cut], high[:, :, column, cut]], 1)
                    if len(asked[kind]) == depth:
                        found[kind].append((asked[kind], rate * up / (down + ridge)))
    finally:
        blocks.unpersist()
    return {kind: forest(kind, lambda column, cut: cuts[column][cut]) for kind in shares}
