"""A quality score from naive Bayes support vectors.

A document is the set of its n-grams.  Each n-gram counts as much as the log
ratio of its frequency in good and in poor documents, and a linear hinge-loss
model is fitted on top by dual coordinate descent.  N-grams are taken of word
*shapes*, so they hold for words and languages that training has not seen.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from stallwatch.llm.linear import (Calibration, FeatureRows, calibrate, feature_sample, folds, labelled_sample,
                                   log_count_ratios)

BITS = 16
SHARES = (0.0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.85)
LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")


def word_shape(word: str) -> str:
    """A word without its letters and digits: ``A`` upper case, ``a`` other letters, ``0`` digits, ``=`` long ones."""
    if word.isalpha():
        return "A" if len(word) > 1 and word.isupper() else "a"
    shape = DIGITS.sub("0", LETTERS.sub(lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a", word))
    return shape if len(shape) <= 12 else shape[:6] + "="


def shape_features(text: str) -> np.ndarray:
    """Hashed indicators: which shapes and pairs of shapes make up at least which share of a text.

    Repetition counts as well: words that equal the word before them, and words
    and word pairs that occurred earlier in the text.
    """
    words = text.split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    shape_of = {w: word_shape(w) for w in set(words)}
    shapes = [shape_of[w] for w in words]
    grams = {**Counter(shapes), **{f"{a} {b}": n for (a, b), n in Counter(zip(shapes, shapes[1:])).items()}}
    grams["same word"] = sum(map(eq, words, words[1:]))
    grams["word again"] = len(words) - len(shape_of)
    grams["pair again"] = len(words) - 1 - len(set(zip(words, words[1:])))
    found = {crc32(f"{gram}\n{level}".encode()) for gram, n in grams.items() if n
             for level in range(bisect_right(SHARES, n / len(words)))}
    found |= {crc32(f"words\n{level}".encode()) for level in range(len(words).bit_length())}
    return np.array(sorted({h & (1 << BITS) - 1 for h in found}), dtype=np.int64)


def hinge_weights(rows: FeatureRows, labels: np.ndarray, scale: np.ndarray, cost: float = 0.1, rounds: int = 12,
                  seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear hinge-loss model over scaled indicators, by dual coordinate descent.

    One dual variable per row is moved at a time to its best value between 0
    and ``cost``, in a new random order each round.
    """
    sign = np.where(labels == 1, 1.0, -1.0)
    weights, bias, dual = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    norms = rows.sums(scale ** 2) + 1.0
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            index = rows.row(i)
            values = scale[index]
            margin = sign[i] * (weights[index] @ values + bias)
            change = min(max(dual[i] + (1 - margin) / norms[i], 0.0), cost) - dual[i]
            if change:
                dual[i] += change
                weights[index] += change * sign[i] * values
                bias += change * sign[i]
                moved = max(moved, abs(change))
        if moved < 1e-4 * cost:
            break
    return weights * scale, bias


@dataclass
class QualityModel:
    """Weights over hashed features, and the calibration that turns a margin into a probability."""

    weights: np.ndarray
    bias: float
    probability: Calibration

    def score(self, text: str | None) -> float:
        return float(self.probability(self.weights[shape_features(text or "")].sum() + self.bias))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 12_000,
                keep: Column | None = None, parts: int = 3) -> QualityModel:
    """Fit the model on at most ``most`` labelled documents; see :func:`labelled_sample`.

    Probabilities are calibrated on margins from models that had not seen the
    row.  Without labelled rows every text scores 0.5.
    """
    rows, (y,) = feature_sample(labelled_sample(docs, labels, label, most, keep=keep), shape_features, [label])
    fit = lambda chosen: hinge_weights(r := rows.pick(chosen), y[chosen], log_count_ratios(r, y[chosen], 1 << BITS))
    part, margins = folds(len(rows), parts), np.zeros(len(rows))
    for p in range(parts if len(rows) >= parts else 0):
        weights, bias = fit(part != p)
        margins[part == p] = rows.pick(part == p).sums(weights) + bias
    weights, bias = fit(np.ones(len(rows), dtype=bool))
    return QualityModel(weights, bias, calibrate(margins, y))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality; null and empty texts are scored as texts without words."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, its ``score``, and ``predicted``: 1 if the score reaches the threshold, else 0.

    One row per input row, repeated rows included; other columns are not read.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), quality_score(model, F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
