"""Byte-level BPE encoding and decoding.

The ranks of a word's adjacent pairs are the leaves of a segment tree in which
every node is the minimum of up to ``FAN`` nodes below it. The root names the
leftmost pair of lowest rank; merging it changes two leaves and removes one,
each in logarithmic time, until no pair can be merged.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from bidscope.llm.batches import small_batches

# Words of the byte-level scheme: contractions, then letters, digits or other
# signs with the space before them, then white space.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A space inside a longer run of white space: there, pieces split at single spaces would not be words of their own.
LONG_GAP = regex.compile(r"\s (?:\s|$(?!\n))")
MAX_CACHED = 200_000
FAN = 16


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes in turn for U+0100 and after.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encodes and decodes with the vocabulary, merges and added tokens of a ``tokenizer.json``."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        as_byte = byte_characters()
        vocab = spec["model"]["vocab"]
        self.pieces = {i: bytes(map(as_byte.__getitem__, word)) for word, i in vocab.items()}
        self.byte_ids = {as_byte[c]: vocab[c] for c in as_byte if c in vocab}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces |= {i: word.encode() for word, i in self.added.items()}
        self.id_bytes = {i: i.to_bytes(4, "little") for i in self.pieces}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None
        self.words = _Cache(self._merge)
        self.after_space = _Cache(lambda piece: self._words(" " + piece) if not piece.isalpha() else self.words[" " + piece])

    def _merge(self, word: str) -> bytes:
        """The ids of one word as little-endian 32-bit integers."""
        ids = [self.byte_ids[b] for b in word.encode()]
        n, rank, none = len(ids), self.ranks.get, len(self.merged)
        stop = none * n
        # A leaf is rank * n + position, so the smallest is the leftmost of lowest rank.
        leaves = [rank(pair, none) * n + i for i, pair in enumerate(zip(ids, ids[1:], strict=False))] or [stop]
        levels = [leaves]
        while len(levels[-1]) > FAN:
            below = levels[-1]
            levels.append([min(below[i : i + FAN]) for i in range(0, len(below), FAN)])
        above, top = list(enumerate(levels))[1:], levels[-1]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (low := min(top)) < stop:
            left = low % n
            right = after[left]
            ids[left] = merged = self.merged[low // n]
            ids[right] = -1
            following, previous = after[right], before[left]
            after[left] = following
            if right < n - 1:
                leaves[right] = stop
            if following < n:
                before[following] = left
                leaves[left] = rank((merged, ids[following]), none) * n + left
            else:
                leaves[left] = stop
            if previous >= 0:
                leaves[previous] = rank((ids[previous], merged), none) * n + previous
            for k, level in above:
                for i in {max(previous, 0) // FAN**k, left // FAN**k, min(right, n - 2) // FAN**k}:
                    level[i] = min(levels[k - 1][i * FAN : (i + 1) * FAN])
        return b"".join([self.id_bytes[i] for i in ids if i >= 0])

    def _words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, PRE_TOKEN.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit integers."""
        parts = self.split_added.split(text) if self.split_added else [text]
        return b"".join(
            self.id_bytes[self.added[part]] if i % 2 else self._encode_plain(part)
            for i, part in enumerate(parts)
        )

    def _encode_plain(self, text: str) -> bytes:
        if LONG_GAP.search(text):
            return self._words(text)
        first, *rest = text.split(" ")
        return b"".join(chain([self._words(first)], map(self.after_space.__getitem__, rest)))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class _Cache(dict):
    """Remembers what ``make`` returns for short strings; starts anew when it is full."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(key) <= 64:
            if len(self) >= MAX_CACHED:
                self.clear()
            self[key] = value
        return value


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The token ids of every whole text and the text decoded from them again.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and
    decoded for each row of ``docs``; a null text counts as empty and has no
    tokens. Other columns are ignored. ``tokenizer_file`` is read where the job
    is started.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": file.read()})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A worker process keeps this dictionary between tasks, and with it the codec's cache.
        own = shared.value
        codec = own["codec"] = own.get("codec") or BytePairCodec(own["tokenizer"])
        for batch in small_batches(batches):
            ids = [codec.encode(text or "") for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": [len(i) // 4 for i in ids],
                    "ids": ids,
                    "decoded": [codec.decode(i) for i in ids],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, n_tokens long, ids binary, decoded string")
