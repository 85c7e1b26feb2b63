"""Shards of equal bytes by histogram sort.

Documents are ordered by a 63-bit key. Rounds of histograms count the exact
bytes below candidate boundaries and refine only the key ranges that still
hold a splitter, until every splitter is within tolerance. One exchange then
moves the documents.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.storage import saved

ROW_BYTES = 16
KEY_BITS = 63
FIRST_BITS = 12
MORE_BITS = 8


def document_bytes() -> Column:
    """UTF-8 bytes of the text plus a fixed cost for the row."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES


def text_crc32() -> Column:
    return F.crc32(F.coalesce("text", F.lit("")).cast("binary"))


def sort_key() -> Column:
    """Equal texts lie side by side; the doc_id splits a text with very many copies."""
    return F.shiftleft(text_crc32(), 31).bitwiseOR(F.xxhash64("doc_id").bitwiseAND((1 << 31) - 1))


def splitters(keyed: DataFrame, pieces: int, tolerance: float) -> list[int]:
    """The ``pieces - 1`` keys that cut ``keyed`` (key, size) into pieces of equal size.

    Each splitter misses its share by at most ``tolerance`` of a piece, unless
    one single key holds more than that. Only histograms reach the driver: at
    most 2**12 bins first, then 2**8 for each splitter still open.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / pieces
    found: dict[int, int] = {}
    open_at = {i: (0, 0) for i in range(1, pieces)}  # splitter: (range of keys, bytes below it)
    shift = KEY_BITS
    while open_at:
        outer, shift = shift, max(0, shift - (FIRST_BITS if shift == KEY_BITS else MORE_BITS))
        ranges = sorted({r for r, _ in open_at.values()})
        rows = (
            keyed.where(F.shiftright("key", outer).isin(ranges))
            .groupBy(F.shiftright("key", shift).alias("bin"))
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        bins: dict[int, list[tuple[int, int]]] = {r: [] for r in ranges}
        for row in sorted(rows):
            bins[row["bin"] >> (outer - shift)].append((row["bin"], row["size"]))
        ends = {r: list(accumulate(size for _, size in b)) for r, b in bins.items()}
        still = {}
        for i, (r, below) in open_at.items():
            goal = total * i / pieces - below
            at = min(bisect_right(ends[r], goal), len(ends[r]) - 1) if ends[r] else -1
            if at < 0:
                found[i] = r << outer
                continue
            name, size = bins[r][at]
            start = ends[r][at] - size
            short, over = goal - start, ends[r][at] - goal
            if min(abs(short), abs(over)) <= allowed or shift == 0:
                found[i] = (name + (abs(over) < abs(short))) << shift
            else:
                still[i] = (name, below + start)
        open_at = still
    return [found[i] for i in range(1, pieces)]


def _piece(key: Column, cuts: list[int], low: int, high: int) -> Column:
    """The number of cuts at or below ``key``, by binary search."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    return F.when(key < F.lit(cuts[middle]), _piece(key, cuts, low, middle)).otherwise(
        _piece(key, cuts, middle + 1, high)
    )


def shard_documents(
    docs: DataFrame, shards: int = 40, tolerance: float = 0.02, pieces_per_shard: int = 8
) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` and ``slot``; sizes of shards are near equal.

    ``slot`` numbers the documents of a shard from 0 without gaps. A shard is
    numbered in ``pieces_per_shard`` parts, so no task holds a whole one. A
    null text counts as empty. Rows that agree in doc_id and text stay together
    and are numbered in any order. Columns of ``docs`` that bear one of the new
    names, or ``_key`` or ``_piece``, are replaced.
    """
    keyed = saved(docs.select(sort_key().alias("key"), document_bytes().alias("size")))
    cuts = splitters(keyed, shards * pieces_per_shard, tolerance)
    piece = _piece(F.col("key"), cuts, 0, len(cuts))
    counts = {r["piece"]: r["count"] for r in keyed.groupBy(piece.alias("piece")).count().collect()}
    first = []
    for p in range(len(cuts) + 1):
        first.append(0 if p % pieces_per_shard == 0 else first[-1] + counts.get(p - 1, 0))
    in_piece = Window.partitionBy("_piece").orderBy("_key", "doc_id")
    return (
        docs.withColumns({"_key": sort_key(), "size": document_bytes(), "text_crc32": text_crc32()})
        .withColumn("_piece", _piece(F.col("_key"), cuts, 0, len(cuts)))
        .withColumn("shard", F.floor(F.col("_piece") / pieces_per_shard).cast("int"))
        .withColumn(
            "slot",
            F.element_at(F.array(*[F.lit(n).cast("long") for n in first]), F.col("_piece") + 1)
            + F.row_number().over(in_piece)
            - 1,
        )
        .drop("_key", "_piece")
    )
