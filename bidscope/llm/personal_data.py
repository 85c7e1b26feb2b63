"""Personal data in texts: fixed patterns, and disguised forms that boosted trees recognise.

E-mail and IP addresses, card and phone numbers in their usual forms are found by
fixed patterns. People also write ``name (at) host dot org``, leave out a plus
sign or group digits in their own way. Generous generators propose such strings,
overlapping ones too; gradient boosted trees judge their format and the words
around them, and those above a calibrated threshold are reported as well.

Nobody has to label data for that. The trees learn from what the fixed patterns
find in the documents, all of them: the same strings in disguise are examples, and
other numbers and phrases in their place are counter-examples.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.batches import small_batches
from bidscope.llm.boosting import BoostedTrees, fit_trees

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # place of the kind in KINDS, start, end

LOCAL = "".join(map(chr, (*range(48, 58), *range(65, 91), *range(97, 123)))) + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
GROUP = re.compile(r"[0-9]+")
NOT_DIGIT = re.compile(r"[^0-9]+")

AROUND = 40
MOST_GROUPS = 8
#: Thresholds are multiples of one part in so many.
STEPS = 4096
NUMBER = re.compile(r"[0-9](?:[\x20().\-/\[\]]{0,3}[0-9])*+")
AT = re.compile(r"@|\x20?[(\[]\x20?at\x20?[)\]]\x20?|\x20at\x20", re.I)
DOT = r"(?:\.|\x20?[(\[]\x20?(?:dot|\.)\x20?[)\]]\x20?|\x20dot\x20)"
NAME = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")
HOST = re.compile(rf"[A-Za-z0-9-]{{1,63}}(?:{DOT}[A-Za-z0-9-]{{1,63}}){{1,8}}", re.I)
SPELLED = re.compile(r"[(\[]|\x20(?:at|dot)\x20", re.I)
#: Words that announce an address or a number of each kind.
CUES = [
    re.compile(words, re.I)
    for words in (r"mail|contact|write to", r"\bip\b|host|server|address", r"card|visa|credit|pay", r"phone|tel|call|fax|mobile")
]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _octet(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits) <= 255


def usual_forms(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and start; the time grows with the text's length alone."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - (len(before) - len(before.rstrip(LOCAL)))
        host = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if host:
            found.append((0, start, host.end()))
            free = host.end()
        at = text.find("@", free)
    for chain in DOTTED.finditer(text):
        if chain[0].count(".") >= 3:
            groups = [(m.start(), m.end()) for m in GROUP.finditer(text, *chain.span())]
            for i in range(0, len(groups) - 3, 4):
                if all(_octet(text[a:b]) for a, b in groups[i : i + 4]):
                    found.append((1, groups[i][0], groups[i + 3][1]))
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def proposals(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Strings outside of ``taken`` that might be personal data: spelled addresses, and up to eight groups of digits."""
    spans = sorted((start, end) for _, start, end in taken)
    starts = [start for start, _ in spans]
    ends = list(accumulate((end for _, end in spans), max))

    def is_free(start: int, end: int) -> bool:
        i = bisect_left(starts, end)
        return i == 0 or ends[i - 1] <= start

    for sign in AT.finditer(text):
        name = NAME.search(text[max(0, sign.start() - 64) : sign.start()])
        host = HOST.match(text, sign.end())
        if name and host and is_free(sign.start() - len(name[0]), host.end()):
            yield sign.start() - len(name[0]), host.end()
    for chain in NUMBER.finditer(text):
        if chain.end() - chain.start() < 7:
            continue
        groups: list[tuple[int, int]] = []
        for m in GROUP.finditer(text, *chain.span()):
            groups = [*groups[1 - MOST_GROUPS :], m.span()]
            end = m.end()
            if text[end : end + 1].isalnum():
                continue
            digits = 0
            for a, b in reversed(groups):
                digits += b - a
                start = a - (len(text[max(0, a - 2) : a]) - len(text[max(0, a - 2) : a].rstrip("+(")))
                if digits > 19:
                    break
                if digits >= 7 and not text[max(0, start - 1) : start].isalnum() and is_free(start, end):
                    yield start, end


def features(text: str, start: int, end: int) -> list[float]:
    """The format of a string, and what stands around it."""
    string, before = text[start:end], text[max(0, start - AROUND) : start]
    groups = GROUP.findall(string) or [""]
    digits, sizes = "".join(groups), [len(g) for g in groups]
    after = text[end : end + 1]
    return [
        len(string), len(digits), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1],
        string.count("."), string.count(" "), string.count("-"), string.count("/"), string.count("(") + string.count("["),
        len(SPELLED.findall(string)), string.count("@"), sum(map(str.isalpha, string)),
        string.startswith(("+", "00", "(+", "(00")), 12 < len(digits) < 20 and luhn(digits), all(s and _octet(g) for g, s in zip(groups, sizes, strict=True)),
        *(bool(cue.search(before)) for cue in CUES), before[-1:].isspace() or not before, after.isspace() or not after,
    ]


def disguised(kind: int, string: str, rng: random.Random) -> str:
    """The same address or number as a person might write it to escape a search."""
    digits = NOT_DIGIT.sub("", string)
    if kind == 0:
        name, _, host = string.partition("@")
        dot = rng.choice([".", " dot ", " (dot) ", "[dot]", "[.]"])
        at = rng.choice([" (at) ", " [at] ", "(at)", *([" at "] if dot != "." else [])])
        return name + at + host.replace(".", dot)
    if kind == 1:
        return string.replace(".", rng.choice(["[.]", "(.)", " . "]))
    if kind == 2:
        sign = rng.choice([".", "/", " - ", "  "])
        return sign.join(digits[i : i + 4] for i in range(0, len(digits), 4))
    sign = rng.choice([" ", "-", ".", "/"])
    country, area, rest = digits[:-10], digits[-10:-7], digits[-7:]
    return rng.choice(["00" + country + sign, "", "(" + country + ") "]) + rng.choice([area, f"({area})"]) + sign + rest[:3] + rng.choice([sign, "-", ""]) + rest[3:]


def _harmless(kind: int, string: str, rng: random.Random) -> str:
    """Something that a generator also proposes, but that names nobody."""
    n = lambda low, high: str(rng.randint(low, high))
    if kind == 0:
        words = ["house", "noon", "work", "once", "least", "home", "school", "last"]
        return f"{rng.choice(words)} at {rng.choice(words)}.{rng.choice(words).title()}"
    if rng.random() < 0.3:
        digits = NOT_DIGIT.sub("", string)
        return digits[:5] + str((int(digits[5]) + 1) % 10) + digits[6:] if kind == 2 else digits + n(100, 999999)
    month, day = f"{rng.randint(1, 12):02d}", f"{rng.randint(1, 28):02d}"
    return rng.choice([
        f"{n(1900, 2030)}-{month}-{day}", f"{day}.{month}.{n(1900, 2030)}", f"{month}/{day}/{n(1900, 2030)}",
        f"{n(1900, 2030)}-{month}-{day} {n(10, 23)}.{n(10, 59)}", f"{n(1, 9)}.{n(0, 20)}.{n(0, 9999)}.{n(1000, 99999)}",
        f"{n(1, 999)} {n(100, 999)} {n(100, 999)}", f"978-{n(0, 9)}-{n(10, 99)}-{n(100000, 999999)}-{n(0, 9)}",
        " ".join(n(1900, 2030) for _ in range(rng.randint(2, 5))), n(10**7, 10**12), f"{n(100, 999)}.{n(100, 999)}.{n(100, 999)}.{n(100, 999)}",
    ])


def _usual_in(string: str) -> bool:
    """Whether a string has a usual form that the text around it hides from the fixed patterns."""
    return any((start, end) == (0, len(string)) for _, start, end in usual_forms(string))


def _examples(text: str) -> Iterator[tuple[str, int, list[float]]]:
    """(string, truth, features) of each example made of a string in a text; truth is a kind, or -1 for what is none."""
    usual = usual_forms(text)
    for span in proposals(text, usual):
        if not _usual_in(text[slice(*span)]):
            yield text[slice(*span)], -1, features(text, *span)
    for kind, start, end in usual:
        string, rng = text[start:end], random.Random(text[start:end])
        before, after = text[max(0, start - AROUND) : start], text[end : end + 1]
        for personal in (string, disguised(kind, string, rng), disguised(kind, string, rng)):
            around, whole = before + personal + after, (len(before), len(before) + len(personal))
            yield string, kind, features(around, *whole)
            # A part of an address or number is not the thing itself.
            for part in proposals(around, []):
                if part != whole and part[0] >= whole[0]:
                    yield string, -1, features(around, *part)
        for other in (_harmless(kind, string, rng) for _ in range(3)):
            if not _usual_in(other):  # by chance, some digits make a card number
                yield string, -1, features(before + other + after, len(before), len(before) + len(other))


def _counted_examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The examples in all texts, like ones together as far as they fit in a batch; those of every third string are held back."""
    found: Counter[tuple[bool, int, tuple[int, ...]]] = Counter()

    def counted() -> pd.DataFrame:
        rows = [(*example, n) for example, n in found.items()]
        found.clear()
        return pd.DataFrame(rows, columns=["held", "truth", "features", "n"])

    for batch in small_batches(batches):
        for text in batch["text"]:
            for string, truth, row in _examples(text):
                found[crc32(string.encode("utf-8", "replace")) % 3 == 0, truth, tuple(map(int, row))] += 1
                if len(found) == 10_000:
                    yield counted()
    yield counted()


@dataclass
class PersonalDataModel:
    """Trees for each kind that the documents held, and the scores from which they are trusted."""

    trees: dict[int, BoostedTrees]
    thresholds: dict[int, float]

    def accepted(self, text: str, taken: list[Span]) -> list[Span]:
        """Of all proposals above their threshold, the likeliest ones that do not overlap."""
        likely: list[tuple[float, int, int, int]] = []  # score and end negated: likelier and longer ones come first
        block: list[tuple[int, int]] = []

        def judge() -> None:
            rows = np.array([features(text, *span) for span in block], float)
            for kind, trees in self.trees.items():
                scores = trees.probabilities(rows)
                likely.extend((-scores[i], block[i][0], -block[i][1], kind) for i in np.flatnonzero(scores >= self.thresholds[kind]))
            block.clear()

        for span in proposals(text, taken):
            block.append(span)
            if len(block) == 10_000:
                judge()
        if block:
            judge()
        chosen: dict[int, Span] = {}
        covered: set[int] = set()
        for _, start, end, kind in sorted(likely):
            end = -end
            if covered.isdisjoint(range(start, end)):
                covered.update(range(start, end))
                chosen[start] = (kind, start, end)
        return list(chosen.values())


def _scored(block: pd.DataFrame, trees: dict[int, BoostedTrees]) -> Iterator[tuple[int, int, int, int]]:
    rows = np.array(block["features"].tolist(), float)
    for kind, forest in trees.items():
        places = np.floor(forest.probabilities(rows) * STEPS).astype(int)
        yield from zip([kind] * len(rows), places.tolist(), (block["truth"] == kind).tolist(), block["n"].tolist(), strict=True)


def train_personal_data_model(docs: DataFrame, false_share: float = 0.005) -> PersonalDataModel:
    """Fit the trees on every document of ``docs`` (doc_id, text).

    A third of the examples is kept from the trees and sets each kind's threshold:
    above it, at most ``false_share`` of the strings are none of that kind. What is
    made of one string is on one side. A kind with fewer than 10 examples on either side
    is left to the fixed patterns.
    """
    found = docs.where("text is not null").select("text").mapInPandas(_counted_examples, "held boolean, truth int, features array<int>, n long")
    examples = found.groupBy("held", "truth", "features").agg(F.sum("n").alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {(row["held"], row["truth"]): row["n"] for row in examples.groupBy("held", "truth").agg(F.sum("n").alias("n")).collect()}
        learned = sum(n for (held, _), n in sizes.items() if not held)
        shares = {k: sizes[False, k] / learned for k in range(len(KINDS)) if min(sizes.get((side, k), 0) for side in (False, True)) >= 10}
        if not shares:
            return PersonalDataModel({}, {})
        trees = fit_trees(examples.where("not held"), shares)
        score = lambda batches: (pd.DataFrame(_scored(batch, trees), columns=["kind", "place", "right", "n"]) for batch in batches)
        scores = examples.where("held").select("truth", "features", "n").mapInPandas(score, "kind int, place int, right boolean, n long")
        wrong = F.sum(F.when(F.col("right"), 0).otherwise(F.col("n"))).alias("wrong")
        counts = scores.groupBy("kind", "place").agg(F.sum("n").alias("n"), wrong).toPandas().sort_values("place", ascending=False)
    finally:
        examples.unpersist()
    model = PersonalDataModel({}, {})
    for kind, steps in counts.groupby("kind"):
        good = steps[steps["wrong"].cumsum() <= false_share * steps["n"].cumsum()]
        if len(good):
            model.trees[kind] = trees[kind]
            model.thresholds[kind] = max(0.5, good["place"].iloc[-1] / STEPS)
    return model


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """The personal data in every whole text of ``docs`` (doc_id, text).

    Returns a row for each row: doc_id, usual (what the fixed patterns find) and
    disguised (what only the model finds), both lists of kind, start and end in code
    points, end exclusive, by kind in the order of ``KINDS``, then start. Spans of
    two kinds may overlap in ``usual``; disguised ones overlap with none. A null or
    empty text has no spans; repeated rows are treated alike; other columns are
    ignored.
    """
    as_rows = lambda spans: [{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in sorted(spans)]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches):
            texts = [text or "" for text in batch["text"]]
            usual = [usual_forms(text) for text in texts]
            more = [model.accepted(text, spans) for text, spans in zip(texts, usual, strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "usual": list(map(as_rows, usual)), "disguised": list(map(as_rows, more))})

    spans = "array<struct<kind:string,start:long,end:long>>"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {id_type}, usual {spans}, disguised {spans}")
