"""Toxicity scores from character n-grams scaled by naive Bayes ratios.

Each n-gram of the training texts has a log-count ratio: how much likelier it
is in toxic texts than in others. The most telling n-grams become features; a
feature's value is the square root of its share of the text, times that ratio.
A logistic regression on these values is the model. A few thousand labelled
texts are enough to fit it, so the fit is bounded; every text is then scored
whole, on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.texts import per_text, pieces, text_column

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 20
FEATURES = 4096
# Labelled texts the model is fitted on, and the longest one taken for it.
TRAINING_ROWS = 6000
TRAINING_CHARS = 100_000

NOT_WORD = re.compile(r"[\W_]+")


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of a text's n-grams, one array for each size and piece.
    Letters are lower-cased; all between words counts as one space."""
    for piece in pieces(text):
        codes = np.frombuffer(f" {NOT_WORD.sub(' ', piece.lower())} ".encode("utf-32-le"), np.uint32)
        rolling = codes.copy()
        for size in range(2, SIZES[-1] + 1):
            if len(codes) < size:
                break
            rolling = rolling[: len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1 :]
            if size in SIZES:
                yield (rolling * np.uint32(0x9E3779B1)) >> np.uint32(12)


@dataclass(frozen=True)
class ToxicityModel:
    """``feature`` maps a bucket to its feature, or to -1."""

    feature: np.ndarray
    ratio: np.ndarray
    weight: np.ndarray
    bias: float

    def values(self, text: str | None) -> np.ndarray:
        """The feature values of one text; zeros for a text without n-grams."""
        counts, total = np.zeros(len(self.ratio)), 0
        for buckets in ngrams(text or ""):
            found = self.feature[buckets]
            counts += np.bincount(found[found >= 0], minlength=len(counts))
            total += len(buckets)
        return np.sqrt(counts / max(1, total)) * self.ratio

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.values(text) @ self.weight + self.bias))))


def fit(texts: list[str], toxic: Iterable[int], features: int = FEATURES, steps: int = 400, penalty: float = 1e-4) -> ToxicityModel:
    """Fit the ratios and the regression. Without texts of both kinds the model
    gives every text the share of toxic ones (0.5 without any text)."""
    y = np.array(list(toxic), np.float32)
    held = np.ones((2, BUCKETS))  # texts of each kind that hold the n-gram, plus one
    for text, kind in zip(texts, y.astype(int)):
        held[kind, np.unique(np.concatenate([*ngrams(text), np.empty(0, np.uint32)]))] += 1
    ratio = np.log(held[1] / (1 + y.sum())) - np.log(held[0] / (1 + (1 - y).sum()))
    # An n-gram tells more when many texts hold it.
    telling = np.abs(ratio) * np.sqrt(held.sum(axis=0) - 2)
    chosen = np.argsort(-telling, kind="stable")[:features]
    feature = np.full(BUCKETS, -1, np.int32)
    feature[chosen] = np.arange(len(chosen))
    share = float(np.clip(y.mean() if len(y) else 0.5, 1e-6, 1 - 1e-6))
    model = ToxicityModel(feature, ratio[chosen], np.zeros(len(chosen)), float(np.log(share / (1 - share))))
    if len(set(y.tolist())) < 2:
        return model

    x = np.array([model.values(t) for t in texts], np.float32)
    scale = np.float32(1 / max(np.sqrt((x**2).sum(axis=1)).mean(), 1e-9))
    x *= scale
    # Toxic texts are rarer; both kinds weigh the same in the fit.
    importance = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32) / len(y)
    weight, bias = np.zeros(x.shape[1], np.float32), np.float32(0)
    step_w, step_b = weight.copy(), np.float32(0)
    for _ in range(steps):  # gradient descent with momentum
        error = (1 / (1 + np.exp(-(x @ weight + bias))) - y) * importance
        step_w = 0.9 * step_w - 2 * (error @ x + penalty * weight)
        step_b = 0.9 * step_b - 2 * error.sum()
        weight, bias = weight + step_w, bias + step_b
    return ToxicityModel(feature, ratio[chosen], (weight * scale).astype(float), float(bias))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, longest: int = TRAINING_CHARS) -> ToxicityModel:
    """Fit a model on the texts of at most ``rows`` labelled documents.

    They are picked by a hash of their id, so the pick is the same each time.
    Labels without an id or a verdict don't count, nor do texts that are null
    or longer than ``longest`` characters.
    """
    labelled = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)")
    picked = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    texts = docs.select("doc_id", text_column(docs, "text").alias("text")).filter(F.length("text") <= longest)
    # At most ``rows`` pairs of numbers are broadcast.
    sample = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic").limit(2 * rows).collect()
    sample.sort(key=lambda r: (r.doc_id, r.text, r.toxic))
    return fit([r.text for r in sample], [r.toxic for r in sample])


def toxicity(docs: DataFrame, text: Column, model: ToxicityModel) -> Column:
    """The score of each text of a column, from 0 to 1. A null text scores as an
    empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[str | None]) -> pd.DataFrame:
        return pd.DataFrame({"score": [shared.value.score(t) for t in texts]})

    return per_text(lambda: work, "score double")(text)["score"]


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Per row of ``docs``: its toxicity score, the verdict at ``threshold``, and
    whether it belongs to the held-out third, whose labels the model never sees."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(docs, text_column(docs, "text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
