"""Stretches of a text that repeat themselves word for word.

The words of a text get names by the dictionary of basic factors: two stretches
of a power of two words have the same name if they are equal, and the names of
one length follow from pairs of names of half that length. Where a stretch comes
again within twice its length, the distance may be a period. Occurrences at equal
distances form an arithmetic progression and say the same, so each place proposes
its next occurrence and then only the first one after each progression. The names
also tell how far a period holds to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from bidscope.llm.batches import small_batches


def _repeated(keys: np.ndarray, at: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places whose key comes twice or more in one text, sorted by key and place, with names from 1 on."""
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    same = (keys[1:] == keys[:-1]) & (owner[at[1:]] == owner[at[:-1]])
    several = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    names = np.concatenate([[1], 1 + np.cumsum(~same)])
    return at[several], names[several]


def _proposals(at: np.ndarray, names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) for stretches of ``length`` that come again at a distance from ``length`` to twice that."""
    gaps = np.where(names[1:] == names[:-1], np.diff(at), 0)
    changes = np.append(np.flatnonzero(gaps[1:] != gaps[:-1]) + 1, len(gaps))
    last = changes[np.searchsorted(changes, np.arange(len(gaps)), side="right").clip(max=len(changes) - 1)]
    first = member = np.arange(len(gaps))
    places, periods = [], []
    while len(first):
        far = at[member + 1] - at[first]
        near = (names[member + 1] == names[first]) & (far < 2 * length)
        first, member, far = first[near], member[near], far[near]
        places.append(at[first[far >= length]])
        periods.append(far[far >= length])
        member = last[member]
        first, member = first[member < len(gaps)], member[member < len(gaps)]
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, owner: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run of ``least`` words or more, sorted.

    ``words`` holds numbers that stand for the words of several texts, one text
    after the other with a number of its own between two, and ``owner`` the text
    that each belongs to.
    """
    size = len(words)
    factors, places, periods = [], [], []
    at, names = _repeated(words, np.arange(size), owner)
    length = 1
    while len(at):
        table = np.zeros(size + 1, np.int32)
        table[at] = names
        factors.append(table)
        place, period = _proposals(at, names, length)
        # Neighbours with the same period lie in one run, and the first of them stands for all.
        pairs = np.unique(period * (size + 1) + place)
        pairs = pairs[np.diff(pairs, prepend=-2) > 1]
        places.append(pairs % (size + 1))
        periods.append(pairs // (size + 1))
        at = np.sort(at)
        at = at[at + length < size]
        at = at[table[at + length] > 0]
        at, names = _repeated(table[at].astype(np.int64) * (size + 1) + table[at + length], at, owner) if len(at) else (at, at)
        length *= 2
    if not places:
        return (np.zeros(0, np.int64),) * 3
    start, period = np.concatenate(places), np.concatenate(periods)
    end = start.copy()
    for power in range(len(factors) - 1, -1, -1):
        table, step = factors[power], 1 << power
        there = np.minimum(end + period, size)
        end += step * ((table[end] > 0) & (table[end] == table[there]))
        before = np.maximum(start - step, 0)
        start -= step * ((start >= step) & (table[before] > 0) & (table[before] == table[before + period]))
    length = end - start + period
    found = length >= np.maximum(least, 2 * period)
    start, length, period = start[found], length[found], period[found]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A multiple of the smallest period gives the same stretch once more.
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _described(texts: pd.Series, least: int) -> pd.DataFrame:
    words = [(text or "").encode("utf-8", "replace").split() for text in texts]
    sizes = np.array([len(w) + 1 for w in words])
    starts = np.cumsum(sizes) - sizes
    flat = np.empty(int(sizes.sum()), object)
    flat[:] = [word for text in words for word in (*text, b"")]
    codes = pd.factorize(flat)[0].astype(np.int64)
    ends = starts + sizes - 1
    codes[ends] = codes.max() + 1 + np.arange(len(ends))
    owner = np.repeat(np.arange(len(words)), sizes)
    start, length, period = find_runs(codes, owner, least)
    depth = np.zeros(len(codes) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    repeats = np.cumsum(depth) > 0
    text_of = owner[start]
    cuts = np.searchsorted(text_of, np.arange(len(words) + 1))
    runs, kept = [], []
    for i, text in enumerate(words):
        a, b = cuts[i], cuts[i + 1]
        runs.append([dict(start=s, length=n, period=p) for s, n, p in zip((start[a:b] - starts[i]).tolist(), length[a:b].tolist(), period[a:b].tolist(), strict=True)])
        if b > a:
            text = [text[j] for j in np.flatnonzero(~repeats[starts[i] : ends[i]]).tolist()]
        kept.append(b" ".join(text).decode("utf-8"))
    return pd.DataFrame({"runs": runs, "collapsed": kept})


def periodic_runs(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """The runs of each document of ``docs`` (doc_id, text), and its text with each of them told once.

    A run is a stretch of words that repeats itself at least once in full, at
    the smallest distance (period) at which all its words agree, is
    ``least_words`` long or longer and cannot be extended. Words are what ASCII
    white space separates.

    Returns a row for each row: doc_id, runs (start, length and period in words,
    by start, then period) and collapsed, the words outside of runs and the first
    period of each run, joined by one space. A null or empty text has no runs and
    is empty then. Repeated rows are treated alike, each for itself; other
    columns are ignored.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            yield pd.concat([batch[["doc_id"]], _described(batch["text"], least_words)], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        describe, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
