"""Secrets in texts: fixed patterns, and strings that compression finds novel.

A string near a sensitive word is compressed together with the text around it,
with a dictionary of common identifiers. If it still costs nearly as many
bytes as it has characters, neither the surroundings nor the identifiers
explain it, and it is reported. Strings with only white space between them,
such as the lines of a private key, are one block: a sensitive word near any of
them counts for all, and none of them explains another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import zstandard
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SENSITIVE = ("password", "passwd", "secret", "token", "api", "credential", "bearer", "private", "auth", "signature")
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LETTER = re.compile("[A-Za-z]")
DIGIT = re.compile("[0-9]")
REACH = 60
AROUND = 200
#: Parts of names that programs and settings use again and again.
IDENTIFIERS = (
    "password passwd secret token api_key apikey access_key private_key public_key client_id client_secret "
    "credentials authorization bearer signature session_id user_id username account request response config "
    "settings environment production development default example test value string number index version "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ http https www com org net localhost"
)


class Novelty:
    """Marginal compressed bytes of a string beside the text around its block, for each of its characters."""

    def __init__(self) -> None:
        known = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False)

    def __call__(self, string: str, around: str) -> float:
        size = lambda s: len(self.compressor.compress(s.encode("utf-8", "replace")))
        return (size(around + string) - size(around)) / len(string)


def _blocks(text: str) -> Iterator[list[re.Match[str]]]:
    """The candidates of a text, those with only white space between them together."""
    block: list[re.Match[str]] = []
    for m in RUN.finditer(text):
        if not (LETTER.search(m[0]) and DIGIT.search(m[0])):
            continue
        if block and not text[block[-1].end() : m.start()].isspace():
            yield block
            block = []
        block.append(m)
    if block:
        yield block


def _near_sensitive(text: str, start: int, end: int) -> bool:
    sides = text[max(0, start - REACH) : start].lower(), text[end : end + REACH].lower()
    return any(word in side for side in sides for word in SENSITIVE)


def find_secrets(text: str, novelty: Novelty, least: float = 0.75) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, sorted; kind is a place in ``KINDS``."""
    lowered = text.lower()
    found = []
    if any(word in lowered for word in ("password", "passwd", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(word in lowered for word in SENSITIVE):
        taken = sorted((start, end) for start, _, end in found)
        at = 0
        for block in _blocks(text):
            if not any(_near_sensitive(text, *m.span()) for m in block):
                continue
            start, end = block[0].start(), block[-1].end()
            around = text[max(0, start - AROUND) : start] + text[end : end + AROUND]
            for m in block:
                while at < len(taken) and taken[at][1] <= m.start():
                    at += 1
                if at < len(taken) and taken[at][0] < m.end():
                    continue
                if novelty(m[0], around) >= least:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, least_novelty: float = 0.75) -> DataFrame:
    """The secrets in every whole text; a null text counts as empty.

    Returns doc_id, n_assign, n_access, n_hex, n_novel, base_sha256 (of the spans
    that the fixed patterns find) and spans for each row of ``docs``. A span reads
    ``kind:start:end`` in code points, end exclusive; spans are sorted by start and
    joined by commas. Other columns are ignored.

    Compression judges strings of 16 characters or more with both a letter and a
    digit, if a sensitive word stands within 60 characters of their block.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        novelty = Novelty()
        for batch in batches:
            found = [find_secrets(text or "", novelty, least_novelty) for text in batch["text"]]
            count = lambda kind: [sum(k == kind for _, k, _ in spans) for spans in found]
            base = [_listed([s for s in spans if s[1] < 3]) for spans in found]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"]}
                | {f"n_{name}": count(kind) for kind, name in enumerate(KINDS)}
                | {"base_sha256": [sha256(b.encode()).hexdigest() for b in base], "spans": list(map(_listed, found))}
            )

    return docs.select("doc_id", "text").mapInPandas(
        scan,
        "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string",
    )
