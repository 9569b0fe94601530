"""A linear quality classifier: naive Bayes features with a support vector machine.

A text is the set of its byte n-grams. Each n-gram counts with the log ratio of
its frequency in good and in bad texts, and a linear hinge-loss model is fitted
on these by dual coordinate descent. N-grams are hashed into a fixed number of
features, so the model's size does not depend on the corpus.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 18
NGRAM_BYTES = (1, 2, 3, 4, 5)

# Labelled texts of each class that the model is fitted on, at most (about).
# A third of them is set aside to calibrate the scores.
MAX_TEXTS_PER_CLASS = 4_000

# Odd multipliers that spread n-grams over the features, one per length.
_SPREAD = [np.uint64(0x9E3779B97F4A7C15 * (2 * n + 1) % 2 ** 64) for n in NGRAM_BYTES]

# Bytes looked at together, which bounds the memory a very long text takes.
_BLOCK = 1 << 20

# Further features: which of this many neighbouring words repeat the one before.
_REPEAT_WORDS = 8
_FEATURES = (1 << FEATURE_BITS) + (1 << _REPEAT_WORDS)


def features(text: str | None) -> np.ndarray:
    """The features of a text, each once, in ascending order."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint64)
    present = np.zeros(_FEATURES, bool)
    for at in range(0, len(data), _BLOCK):
        block = data[at:at + _BLOCK + max(NGRAM_BYTES) - 1]
        grams = block
        for n, spread in zip(NGRAM_BYTES, _SPREAD):
            if n > 1:
                grams = (grams[:-1] << np.uint64(8)) | block[n - 1:]
            present[((grams + np.uint64(1)) * spread) >> np.uint64(64 - FEATURE_BITS)] = True
    words = (text or "").split()
    same = np.fromiter(map(eq, words, words[1:]), np.int64, max(0, len(words) - 1))
    if len(same) >= _REPEAT_WORDS:
        runs = np.convolve(same, 1 << np.arange(_REPEAT_WORDS), "valid")
        present[(1 << FEATURE_BITS) + runs] = True
    return np.flatnonzero(present).astype(np.int32)


def _features_of(texts: list[str | None]) -> list[np.ndarray]:
    """The features of many texts, held in one block of memory that is given back when unused."""
    block, ends = array("i"), [0]
    for text in texts:
        block.frombytes(features(text).tobytes())
        ends.append(len(block))
    whole = np.array([], np.int32) if not block else np.frombuffer(block, np.int32)
    return [whole[a:b] for a, b in zip(ends, ends[1:])]


def _log_ratios(good: list[np.ndarray], bad: list[np.ndarray]) -> np.ndarray:
    """Log ratio of each feature's share in good and bad texts, smoothed by one."""
    counts = np.ones((2, _FEATURES))
    for count, texts in zip(counts, (good, bad)):
        for text in texts:
            count[text] += 1
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def _fit_hinge(texts: list[np.ndarray], ratios: np.ndarray, signs: np.ndarray,
               cost: float, passes: int) -> np.ndarray:
    """Weights (last one the bias) that minimise the hinge loss, by dual coordinate descent.

    A text's values are looked up each time, so its features are held only once.
    """
    rng = np.random.default_rng(0)
    weights, dual = np.zeros(len(ratios) + 1), np.zeros(len(texts))
    lengths = [max(np.linalg.norm(ratios[text]), 1e-9) for text in texts]
    for _ in range(passes):
        for i in rng.permutation(len(texts)):
            text = texts[i]
            values = ratios[text] / lengths[i]
            slope = signs[i] * (weights[text] @ values + weights[-1]) - 1
            new = min(max(dual[i] - slope / 2.0, 0.0), cost)  # each row's squared length is 2
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[text] += step * values
                weights[-1] += step
                dual[i] = new
    return weights


@dataclass
class QualityModel:
    """Scores texts from 0 (bad) to 1 (good)."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, text: np.ndarray) -> float:
        values = self.ratios[text]
        return float(self.weights[text] @ values / max(np.linalg.norm(values), 1e-9) + self.weights[-1])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.slope * self.margin(features(text)) + self.shift))))


def _calibrate(margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to the share of good texts."""
    inputs, curve = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        # A small penalty keeps the curve finite where the classes separate.
        gradient = inputs.T @ (weight * (p - good)) + 1e-3 * weight.sum() * np.array([curve[0], 0]) / 100
        hessian = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 1e-6 * weight.sum() * np.eye(2)
        curve = curve - np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(max(curve[0], 1e-3)), float(curve[1])


def fit(good: list[str | None], bad: list[str | None], good_share: float,
        cost: float = 10.0, passes: int = 10) -> QualityModel:
    """Fit on labelled texts; ``good_share`` is the share of good texts to expect.

    Without texts of both classes every text scores ``good_share``.
    """
    if len(good) < 3 or len(bad) < 3:
        share = min(max(good_share, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(_FEATURES), np.zeros(_FEATURES + 1), 1.0,
                            float(np.log(share / (1 - share))))
    sets = [_features_of(texts) for texts in (good, bad)]
    fitted, aside = [x[len(x) // 3:] for x in sets], [x[:len(x) // 3] for x in sets]
    ratios = _log_ratios(*fitted)
    signs = np.repeat([1.0, -1.0], [len(x) for x in fitted])
    model = QualityModel(ratios, _fit_hinge(fitted[0] + fitted[1], ratios, signs, cost, passes))
    labels = np.repeat([1.0, 0.0], [len(x) for x in aside])
    weight = np.repeat([good_share / len(aside[0]), (1 - good_share) / len(aside[1])],
                       [len(x) for x in aside])
    margins = np.array([model.margin(x) for x in aside[0] + aside[1]])
    model.slope, model.shift = _calibrate(margins, labels, weight)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame,
                max_per_class: int = MAX_TEXTS_PER_CLASS) -> QualityModel:
    """Fit on a sample of the documents that ``labels`` (doc_id, quality) marks 0 or 1.

    The sample takes the ids with the smallest hashes, about ``max_per_class``
    of each class, so the same tables give the same model.
    """
    marked = labels.filter("quality in (0, 1)").select("doc_id", "quality", F.pmod(
        F.xxhash64("doc_id"), F.lit(1 << 30)).alias("place"))
    counts = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    limit = F.when(F.lit(False), 0)
    for quality, count in counts.items():
        limit = limit.when(F.col("quality") == quality, int((1 << 30) * min(1, max_per_class / count)))
    # The hash bounds the sample near the maximum; the limit makes it a bound.
    chosen = marked.filter(F.col("place") < limit).select("doc_id", "quality").limit(3 * max_per_class)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").sort("doc_id").toArrow()
    good, bad = (rows.filter(pc.field("quality") == q)["text"].to_pylist() for q in (1, 0))
    del rows
    return fit(good, bad, counts.get(1, 0) / sum(counts.values()) if counts else 0.5)


def quality_scorer(model: QualityModel) -> Callable:
    """A column function: the score of each text; null texts count as empty."""
    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype("float64")

    return quality
