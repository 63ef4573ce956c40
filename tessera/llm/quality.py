"""Text quality by naive Bayes support vectors.

Each text is a set of hashed character n-grams.  An n-gram's indicator is scaled by the
log ratio of its smoothed counts in the two classes, and dual coordinate descent fits a
linear hinge-loss model to the scaled, normalised indicators.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tessera.llm.ngrams import ngram_presence
from tessera.llm.support import Threshold, labelled_texts, share_of_ones, text_function

ORDERS, BITS = (1, 2, 3, 4), 16


class QualityModel(NamedTuple):
    ratios: np.ndarray  # log-count ratio of each bucket
    weights: np.ndarray  # hinge-loss weight times ratio of each bucket
    bias: float
    threshold: Threshold

    def margin(self, present: np.ndarray) -> float:
        length = np.sqrt((self.ratios[present] ** 2).sum()) or 1.0
        return float(self.weights[present].sum() / length + self.bias)


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], sign: np.ndarray, size: int,
                            cost: np.ndarray, epochs: int = 20) -> tuple[np.ndarray, float]:
    """Weights and bias of the L1-loss linear support vector machine over sparse rows.

    ``rows`` holds (positions, values) of each example and ``cost`` its upper bound."""
    weights, bias = np.zeros(size), 0.0
    alpha = np.zeros(len(rows))
    norms = [float(values @ values) + 1.0 for _, values in rows]
    random = np.random.default_rng(0)
    for _ in range(epochs):
        moved = 0.0
        for i in random.permutation(len(rows)):
            at, values = rows[i]
            gradient = sign[i] * (weights[at] @ values + bias) - 1.0
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost[i])
            step = (new - alpha[i]) * sign[i]
            if step:
                weights[at] += step * values
                bias += step
                alpha[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, bias


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id",
                      text: str = "text", per_label: int = 1500, cost: float = 1.0) -> QualityModel:
    """Learn from at most ``per_label`` texts of each label (1 is good, others are not).

    Executors turn whole texts into n-gram flags of a fixed size (8 kB each).  Every fifth
    text is left out of the fit and sets the threshold instead.  Without texts of both
    classes every margin is zero."""
    flags = text_function(lambda: lambda t: np.packbits(ngram_presence(t, ORDERS, BITS)).tobytes(),
                          "binary", pa.binary())
    sample = labelled_texts(docs, labels, label, per_label, doc_id, text)
    rows = sorted(sample.select(flags("text").alias("flags"), (sample["label"] == 1).alias("good")).collect())
    good = np.array([row.good for row in rows], bool)
    sets = [np.flatnonzero(np.unpackbits(np.frombuffer(row.flags, np.uint8))) for row in rows]
    spare = np.random.default_rng(1).permutation(len(rows)) % 5 == 0
    size = 1 << BITS
    if not (good[~spare].any() and (~good[~spare]).any()):
        return QualityModel(np.zeros(size), np.zeros(size), 0.0, Threshold(np.array([]), np.array([], bool)))
    counts = np.ones((2, size))
    for present, is_good, left_out in zip(sets, good, spare):
        if not left_out:
            counts[int(is_good), present] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    scaled = [(present, ratios[present] / (np.sqrt((ratios[present] ** 2).sum()) or 1.0))
              for present, left_out in zip(sets, spare) if not left_out]
    sign = np.where(good[~spare], 1.0, -1.0)
    balance = np.where(sign > 0, len(sign) / (2 * (sign > 0).sum()), len(sign) / (2 * (sign < 0).sum()))
    weights, bias = dual_coordinate_descent(scaled, sign, size, cost * balance)
    model = QualityModel(ratios, weights * ratios, bias, Threshold(np.array([]), np.array([], bool)))
    margins = np.array([model.margin(present) for present, left_out in zip(sets, spare) if left_out])
    return model._replace(threshold=Threshold(margins, good[spare], share_of_ones(labels, label)))


def quality_score(model: QualityModel, text: str | Column = "text") -> Column:
    """Score in 0..1 of each whole text, at least 0.3 where label 1 is the better guess.

    A null text is scored as an empty one, by the bias alone."""
    def make():
        return lambda t: float(model.threshold.score(model.margin(ngram_presence(t, ORDERS, BITS))))
    return text_function(make, "double", pa.float64())(text)
