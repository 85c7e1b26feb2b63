"""Passages that different documents share, found by hashes of every run of words.

A passage is made of runs of the least length. Hashing all of them would cost
more than the text itself, so each run is first filed under its anchor, the
stretch of words in it with the smallest hash: equal runs have equal anchors.
Anchors that occur in one document only are dropped. The runs that have the same
anchor in one place form a span; equal spans are opened once, however many
documents hold them, and the hashes of their runs tell which are shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.batches import small_batches
from bidscope.llm.components import connected_components
from bidscope.llm.shingles import mixed, word_hashes
from bidscope.llm.storage import saved, written

ANCHOR_WORDS = 16


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def _runs(words: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``ANCHOR_WORDS`` and of ``least`` words."""
    runs, step = word_hashes(words), 1
    while 2 * step <= least:
        runs, step = mixed(mixed(runs[:-step]) + runs[step:]), 2 * step
        if step == ANCHOR_WORDS:
            short = runs
    # Two overlapping runs cover the whole length.
    return short, mixed(mixed(runs[: len(words) - least + 1]) + runs[least - step :])


def spans(words: list[bytes], least: int) -> pd.DataFrame:
    """The spans of a text: anchor, hash, place of the first run and number of runs. Every run is in one of them."""
    if len(words) < least:
        return pd.DataFrame({"anchor": [], "span": [], "first": [], "runs": []}, dtype="int64")
    short, long = _runs(words, least)
    windows = np.lib.stride_tricks.sliding_window_view(short, least - ANCHOR_WORDS + 1)
    at, first, runs = np.unique(windows.argmin(1) + np.arange(len(windows)), return_index=True, return_counts=True)
    # All runs of a span hold its anchor, so the first and the last one cover it.
    span = mixed(mixed(mixed(long[first]) + long[first + runs - 1]) + runs.astype(np.uint64))
    return pd.DataFrame({"anchor": short[at].view(np.int64), "span": span.view(np.int64), "first": first, "runs": runs})


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Passages of at least ``least_words`` words that also occur in another document.

    Returns a row for each passage: doc_id, start and end (in words, end
    exclusive), n_words, other_id, a document that shares a part of it, and
    class_id, which is the same for all passages that share a run, directly or
    through others: to keep one copy, keep one passage of each class. Every run of ``least_words`` words that two documents hold is in a passage of each,
    wherever and however often it occurs. Words are separated by ASCII white space
    and compared with A to Z in lower case, by 64-bit hashes of runs. Passages that
    overlap or touch are one. Documents without such a passage, shorter ones and
    null texts have no row; rows that agree in doc_id and text are one document.
    Other columns are ignored. ``least_words`` is at least ``ANCHOR_WORDS``.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), "text")

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            yield pd.concat([spans(_words(text), least_words).assign(doc=doc) for doc, text in zip(batch["doc"], batch["text"], strict=True)])

    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            rows = []
            for text, places in zip(batch["text"], batch["places"], strict=True):
                runs = _runs(_words(text), least_words)[1].view(np.int64)
                rows += [(p["span"], p["low"], p["high"], runs[p["first"] : p["first"] + p["runs"]]) for p in places]
            yield pd.DataFrame(rows, columns=["span", "low", "high", "hashes"])

    with written(texts.select("doc", "text").mapInPandas(anchors, "doc long, anchor long, span long, first int, runs int"), "anchors") as found:
        common = found.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("z")).where("a < z").select("anchor")
        one = F.min(F.struct("doc", "first", "runs")).alias("one")
        distinct = found.join(common, "anchor").groupBy("span").agg(one, F.max("doc").alias("high"))
        place = F.struct("span", F.col("one.doc").alias("low"), "high", "one.first", "one.runs")
        places = distinct.groupBy(F.col("one.doc").alias("doc")).agg(F.collect_list(place).alias("places"))
        # Rows that repeat a document would open its spans again, which changes nothing.
        hashes = texts.select("doc", "text").join(places, "doc").select("text", "places")
        with written(hashes.mapInPandas(opened, "span long, low long, high long, hashes array<long>"), "runs") as kept:
            each = kept.select("span", "low", "high", F.posexplode("hashes").alias("i", "run"))
            shared = each.groupBy("run").agg(F.min("low").alias("a"), F.max("high").alias("z"), F.min("span").alias("first_span")).where("a < z")
            parts = each.select("span", "i", "run").join(shared, "run").groupBy("span")
            reach = F.min("i").alias("low"), F.max("i").alias("high"), F.min("a").alias("a"), F.max("z").alias("z")
            parts = saved(parts.agg(*reach, F.collect_set("first_span").alias("linked")))
        start = F.col("first") + F.col("low")
        other = F.when(F.col("doc") == F.col("a"), F.col("z")).otherwise(F.col("a"))
        pieces = found.join(parts, "span").select("doc", "span", start.alias("start"), (F.col("first") + F.col("high") + least_words).alias("end"), other.alias("other"))
        passages = saved(_merged(pieces))
    # All shared runs of a span overlap, so they are in one passage, and so are spans that a passage joins.
    links = parts.select(F.col("span").alias("a"), F.explode("linked").alias("b"))
    classes = connected_components(links.unionAll(passages.select(F.col("spans")[0].alias("a"), F.explode("spans").alias("b")).distinct()))
    classes = classes.withColumnRenamed("id", "span")
    ids = texts.select("doc", "doc_id").distinct()
    others = ids.select(F.col("doc").alias("other"), F.col("doc_id").alias("other_id"))
    return (
        passages.join(ids, "doc")
        .join(others, "other")
        .withColumn("span", F.col("spans")[0])
        .join(classes, "span", "left")
        .withColumns({"n_words": F.col("end") - F.col("start"), "class_id": F.coalesce("component_id", "span")})
        .select("doc_id", "start", "end", "n_words", "other_id", "class_id")
    )


def _merged(pieces: DataFrame) -> DataFrame:
    """Pieces of a document that overlap or touch, as one passage."""
    ahead = Window.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(ahead.rowsBetween(Window.unboundedPreceding, -1))
    return (
        pieces.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("new").over(ahead.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other").alias("other"), F.array_sort(F.collect_set("span")).alias("spans"))
    )
