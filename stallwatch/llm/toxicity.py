"""Toxicity by a classifier chain.

Categories are predicted one after the other.  Each category has a linear model
over the words and word beginnings of a text, and over the probabilities that
the earlier categories got.  In training those probabilities come from models
that had not seen the row, as they will when new texts are scored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from stallwatch.llm.linear import FeatureRows, feature_sample, folds, labelled_sample, sigmoid

BITS = 22
WORDS = re.compile(r"[^\W\d_]+")
# Seed words of the categories that the labels table doesn't tell apart.
CATEGORY_WORDS = {
    "insult": ["clown", "idiot", "loser", "moron", "stupid"],
    "contempt": ["disgusting", "pathetic", "scum", "trash", "worthless"],
}


def word_features(text: str) -> np.ndarray:
    """Hashed indicators of a text's words and of their first four and five letters."""
    words = set(WORDS.findall(text.lower()))
    stems = words | {w[:n] + "-" for w in words for n in (4, 5) if len(w) >= n}
    return np.array(sorted({crc32(s.encode()) & (1 << BITS) - 1 for s in stems}), dtype=np.int64)


@dataclass
class CategoryModel:
    """A logistic model over chosen features and the earlier categories' probabilities."""

    chosen: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def margins(self, rows: FeatureRows, probabilities: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.chosen, rows.index), len(self.chosen) - 1)
        values = np.where(self.chosen[at] == rows.index, self.weights[at], 0.0)
        total = np.concatenate([[0.0], np.cumsum(values)])
        return total[rows.ends] - total[rows.ends - rows.lengths] + probabilities @ self.earlier + self.bias


def telling_features(rows: FeatureRows, labels: np.ndarray, most: int, least_rows: int = 3) -> np.ndarray:
    """The features whose frequencies differ most between the classes, in units of their standard error."""
    index, place = np.unique(rows.index, return_inverse=True)
    seen = np.bincount(place, minlength=len(index))
    yes = np.bincount(place, weights=np.repeat(labels == 1, rows.lengths), minlength=len(index))
    share = max(np.mean(labels == 1), 1e-9)
    score = np.where(seen >= least_rows, np.abs(yes - seen * share) / np.sqrt(seen * share * (1 - share) + 1e-9), 0)
    return np.sort(index[np.argsort(-score, kind="stable")[:most]])


def fit_category(rows: FeatureRows, labels: np.ndarray, probabilities: np.ndarray, most_features: int = 1000,
                 penalty: float = 0.1, rounds: int = 120) -> CategoryModel:
    """Fit one category by accelerated gradient steps on the penalised log loss."""
    chosen = telling_features(rows, labels, most_features) if len(rows.index) else np.zeros(1, dtype=np.int64)
    at = np.minimum(np.searchsorted(chosen, rows.index), len(chosen) - 1)
    used = chosen[at] == rows.index
    column, row = at[used], np.repeat(np.arange(len(rows)), rows.lengths)[used]
    n, k = len(chosen), probabilities.shape[1]
    w, ahead, speed = np.zeros(n + k + 1), np.zeros(n + k + 1), 1.0
    w[-1] = ahead[-1] = np.log((np.sum(labels == 1) + 1) / (np.sum(labels == 0) + 1))
    sizes = np.bincount(row, minlength=len(rows)) + k + 1
    # Each feature's curvature is at most a quarter of the summed sizes of its rows.
    step = 1 / (penalty + 0.25 * np.concatenate([np.bincount(column, weights=sizes[row], minlength=n),
                                                 np.full(k + 1, sizes.sum())]))
    for _ in range(rounds):
        margins = np.bincount(row, weights=ahead[column], minlength=len(rows)) + probabilities @ ahead[n:-1] + ahead[-1]
        error = sigmoid(margins) - labels
        gradient = np.concatenate([np.bincount(column, weights=error[row], minlength=n), probabilities.T @ error,
                                   [error.sum()]]) + penalty * np.append(ahead[:-1], 0.0)
        new = ahead - step * gradient
        faster = (1 + np.sqrt(1 + 4 * speed ** 2)) / 2
        ahead, w, speed = new + (speed - 1) / faster * (new - w), new, faster
    return CategoryModel(chosen, w[:n], w[n:-1], float(w[-1]))


@dataclass
class ToxicityChain:
    """The categories in order, and a model for each."""

    categories: list[str]
    models: list[CategoryModel]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probabilities, a row per text and a column per category."""
        rows = FeatureRows([word_features(t or "") for t in texts])
        found = np.zeros((len(texts), 0))
        for model in self.models:
            found = np.column_stack([found, sigmoid(model.margins(rows, found))])
        return found


def fit_chain(rows: FeatureRows, labels: dict[str, np.ndarray], parts: int = 3) -> ToxicityChain:
    """Fit the categories in the order given, each on out-of-fold probabilities of those before it."""
    part, seen, models = folds(len(rows), parts), np.zeros((len(rows), 0)), []
    for y in labels.values():
        unseen = np.zeros(len(rows))
        for p in range(parts):
            if np.any(part == p) and np.any(part != p):
                model = fit_category(rows.pick(part != p), y[part != p], seen[part != p])
                unseen[part == p] = sigmoid(model.margins(rows.pick(part == p), seen[part == p]))
        models.append(fit_category(rows, y, seen))
        seen = np.column_stack([seen, unseen])
    return ToxicityChain(list(labels), models)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 10_000,
                 category_words: dict[str, list[str]] | None = None, most_features: int = 8_000) -> ToxicityChain:
    """Fit the chain on at most ``most`` labelled documents; see :func:`labelled_sample`.

    Each category's model chooses among the ``most_features`` words and word
    beginnings that tell most about any category.

    Labels say only whether a text is toxic.  A toxic text belongs to a category
    if it has one of the category's seed words; the label itself comes last in
    the chain, where it can draw on the categories.
    """
    seeds = CATEGORY_WORDS if category_words is None else category_words
    sample = labelled_sample(docs, labels, label, most)
    for name, words in seeds.items():
        has_seed = F.lower("text").rlike(r"\b(" + "|".join(map(re.escape, words)) + r")\b")
        sample = sample.withColumn(name, ((F.col(label) == 1) & has_seed).cast("int"))
    names = [*seeds, label]
    rows, columns = feature_sample(sample, word_features, names, most_features)
    return fit_chain(rows, dict(zip(names, columns)))


def toxicity_scores(chain: ToxicityChain, text: Column) -> Column:
    """A struct of probabilities by category; null and empty texts are scored as texts without words."""

    @pandas_udf(", ".join(f"{c} double" for c in chain.categories))
    def score(texts: pd.Series) -> pd.DataFrame:
        parts = [chain.score(texts.iloc[i:i + 256].tolist()) for i in range(0, len(texts), 256)]
        return pd.DataFrame(np.concatenate([np.zeros((0, len(chain.categories))), *parts]), columns=chain.categories)

    return score(text)


def score_documents(docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, a probability for each category, and ``is_toxic``: whether the last one reaches the threshold.

    One row per input row, repeated rows included; other columns are not read.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), toxicity_scores(chain, F.col(text_col)).alias("scores"))
    return scored.select("doc_id", "scores.*", (F.col("scores")[chain.categories[-1]] >= threshold).alias("is_toxic"))
