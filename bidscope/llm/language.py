"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its hashed subwords; a linear softmax
over that mean gives the language. Both are trained by stochastic gradient
descent on a bounded sample. A temperature and a rejection threshold are then
fitted on part of the sample that the training has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.batches import small_batches

BUCKETS = 1 << 15
DIMENSIONS = 16
SLICE = 1 << 20
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
#: ASCII signs other than letters become spaces; bytes of other letters stay.
_AS_LETTER = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def subwords(text: str) -> np.ndarray:
    """The buckets of all runs of three and four bytes that lie in one word or touch its ends."""
    b = _AS_LETTER[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    inner = b != 32
    three = (b[:-2] << 16 | b[1:-1] << 8 | b[2:])[inner[1:-1]]
    four = (b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:])[inner[1:-2] & inner[2:-1]]
    mixed = np.concatenate([three * np.uint32(2654435761), four * np.uint32(2246822519)])
    return (mixed ^ mixed >> np.uint32(15)) % np.uint32(BUCKETS)


def _slices(text: str) -> Iterator[np.ndarray]:
    """Subwords of the whole text, a bounded piece at a time."""
    return (subwords(text[i : i + SLICE]) for i in range(0, len(text), SLICE))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row of class scores for each bucket
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def scores(self, shares: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return shares @ self.weights[buckets] + self.bias

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        e = np.exp((scores - scores.max(-1, keepdims=True)) / self.temperature)
        return e / e.sum(-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not LETTER.search(text):
            return UNDETERMINED, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for found in _slices(text):
            total += self.weights[found].sum(0, dtype=np.float64)
            n += len(found)
        p = self.probabilities(total / max(1, n) + self.bias)
        return self.languages[int(p.argmax())], float(p.max())


def _bag(text: str) -> tuple[bytes, bytes]:
    """The subwords of a text and their shares of it, as packed arrays that the driver need not copy."""
    counts = sum(np.bincount(s, minlength=BUCKETS) for s in _slices(text))
    found = np.flatnonzero(counts)
    shares = counts[found] / max(1, counts.sum())
    return found.astype(np.uint16).tobytes(), shares.astype(np.float32).tobytes()


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in small_batches(batches):
        bags = pd.DataFrame([_bag(text) for text in batch["text"]], columns=["buckets", "shares"])
        yield bags.assign(lang=batch["lang"])[["lang", "buckets", "shares"]]


def train_language_model(
    labelled: DataFrame, per_language: int = 800, epochs: int = 12, reject: float = 0.001, seed: int = 7
) -> LanguageModel:
    """Fit a model on (doc_id, text, lang).

    About ``per_language`` documents of each language are drawn by the hash of
    their doc_id, and never more than twice that many in all; the driver gets
    their subword shares, whose size does not depend on the texts' length. A
    fifth of them calibrates the temperature and sets the threshold below which
    the share ``reject`` of rightly labelled documents falls. Rows without text,
    letters or language teach nothing.
    """
    usable = labelled.where("lang is not null and text is not null").where(F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / (1 << 30) < share[F.col("lang")]
    sample = (
        usable.where(drawn)
        .select("lang", "text")
        .limit(2 * per_language * len(sizes))
        .mapInPandas(_bags, "lang string, buckets binary, shares binary")
        .toPandas()
        .sample(frac=1, random_state=seed)
    )
    languages = sorted(sizes)
    bags = [
        (np.frombuffer(b, np.uint16), np.frombuffer(s, np.float32))
        for b, s in zip(sample["buckets"], sample["shares"], strict=True)
    ]
    truth = sample["lang"].map(languages.index).to_numpy(int)
    return _calibrated(_fitted(languages, bags, truth, epochs, seed), bags, truth, reject)


def _fitted(languages: list[str], bags: list, truth: np.ndarray, epochs: int, seed: int) -> LanguageModel:
    rng = np.random.default_rng(seed)
    k = len(languages)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    output, bias = rng.normal(0, 0.1, (DIMENSIONS, k)), np.zeros(k)
    train = np.arange(len(bags))[len(bags) // 5 :]
    for epoch in range(epochs):
        rate = 0.5 * (1 - epoch / epochs)
        for i in rng.permutation(train):
            buckets, mean = bags[i]
            hidden = mean @ embeddings[buckets]
            scores = hidden @ output + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[truth[i]] -= 1
            # A mean of many subwords moves little, so its step is scaled to unit length.
            embeddings[buckets] -= np.outer(mean * (rate / max(np.linalg.norm(mean), 1e-9)), output @ error)
            output -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
    return LanguageModel(languages, (embeddings @ output).astype(np.float32), bias)


def _calibrated(model: LanguageModel, bags: list, truth: np.ndarray, reject: float) -> LanguageModel:
    held = max(1, len(bags) // 5)
    if not bags:
        return model
    scores, right = np.array([model.scores(s, b) for b, s in bags[:held]]), truth[:held]

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(np.maximum(model.probabilities(scores)[range(held), right], 1e-12)).mean()

    model.temperature = min(np.geomspace(0.05, 20, 60).tolist(), key=loss)
    p = model.probabilities(scores)
    sure = p.max(1)[p.argmax(1) == right]
    # Never reject a text whose best language is more likely than all others together.
    model.threshold = min(0.5, float(np.quantile(sure, reject))) if len(sure) else 0.0
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score and accepted, from the whole text alone.

    ``lang_pred`` is a learned language, or ``und`` with score 0 if the text is
    null or has no letter; ``accepted`` is false for those and for scores below
    the model's threshold. Columns of ``docs`` with these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])
        found["accepted"] = (found["lang_pred"] != UNDETERMINED) & (found["score"] >= model.threshold)
        return found

    own = ["lang_pred", "score", "accepted"]
    return docs.drop(*own).withColumn("_found", predict("text")).select("*", "_found.*").drop("_found")
