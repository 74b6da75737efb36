"""Linear models over sets of hashed features, for bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from stallwatch.operators.common import materialize


class FeatureRows:
    """Rows of feature indices, end to end, each row a set."""

    def __init__(self, rows: list[np.ndarray]) -> None:
        self.index = np.concatenate([*rows, np.zeros(0, dtype=np.int64)]).astype(np.int64)
        self.lengths = np.array([len(r) for r in rows], dtype=np.int64)
        self.ends = np.cumsum(self.lengths)

    @classmethod
    def joined(cls, index: np.ndarray, lengths: np.ndarray) -> "FeatureRows":
        """Rows from arrays that hold them end to end already."""
        rows = cls([])
        rows.index, rows.lengths, rows.ends = index, lengths, np.cumsum(lengths)
        return rows

    def __len__(self) -> int:
        return len(self.lengths)

    def row(self, i: int) -> np.ndarray:
        return self.index[self.ends[i] - self.lengths[i]:self.ends[i]]

    def pick(self, chosen: np.ndarray) -> "FeatureRows":
        return FeatureRows.joined(self.index[np.repeat(chosen, self.lengths)], self.lengths[chosen])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Each row's sum of weights."""
        total = np.concatenate([[0.0], np.cumsum(weights[self.index])])
        return total[self.ends] - total[self.ends - self.lengths]

    def counts(self, size: int, chosen: np.ndarray) -> np.ndarray:
        """In how many of the chosen rows each feature occurs."""
        return np.bincount(self.index, weights=np.repeat(chosen.astype(float), self.lengths), minlength=size)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def log_count_ratios(rows: FeatureRows, labels: np.ndarray, size: int, smoothing: float = 1.0) -> np.ndarray:
    """How much more often each feature occurs in the positive class than in the negative, as a log ratio."""
    yes, no = (rows.counts(size, labels == v) + smoothing for v in (1, 0))
    return np.log(yes / (np.sum(labels == 1) + 2 * smoothing)) - np.log(no / (np.sum(labels == 0) + 2 * smoothing))


@dataclass
class Calibration:
    """Turns margins into probabilities: sigmoid(slope * margin + shift)."""

    slope: float
    shift: float

    def __call__(self, margin: np.ndarray | float) -> np.ndarray | float:
        return sigmoid(self.slope * margin + self.shift)


def calibrate(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> Calibration:
    """Fit a probability to margins of rows that the model has not seen, by Newton steps."""
    # Smoothed targets keep the slope finite when the classes are separable.
    yes, no = np.sum(labels == 1), np.sum(labels == 0)
    target = np.where(labels == 1, (yes + 1) / (yes + 2), 1 / (no + 2))
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    w = np.array([0.0, np.log((yes + 1) / (no + 1))])
    loss = lambda w: float(np.sum(np.logaddexp(0, x @ w) - target * (x @ w))) + 1e-3 * float(w @ w)
    for _ in range(rounds):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - target) + 2e-3 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 2e-3 * np.eye(2), gradient)
        size = 1.0
        while size > 1e-4 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return Calibration(float(w[0]), float(w[1]))


def folds(n: int, parts: int, seed: int = 0) -> np.ndarray:
    """A fold number for each row, evenly spread."""
    return np.random.default_rng(seed).permutation(n) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str | list[str], most: int, id_col: str = "doc_id",
                    text_col: str = "text", keep: Column | None = None) -> DataFrame:
    """Texts and labels of at most ``most`` labelled documents, those whose keys hash lowest.

    Rows with a null key or label are left out, and a key that is labelled more
    than once takes its smallest label.  ``keep`` is a condition on ``id``.
    """
    names = [label] if isinstance(label, str) else label
    known = labels.select(F.col(id_col).alias("id"), *names).dropna().filter(F.lit(True) if keep is None else keep)
    chosen = (known.groupBy("id").agg(*[F.min(n).alias(n) for n in names])
              .orderBy(F.xxhash64("id"), "id").limit(most))
    # The broadcast side has ``most`` rows of a key and labels, whatever the size of the tables.
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id").select("id", "text", *names))


def telling_features(rows: DataFrame, labels: list[str], most: int, least_rows: int = 3) -> np.ndarray:
    """The ``most`` features whose frequencies differ most between the values of any label, in standard errors."""
    n, *positive = rows.agg(F.count("id"), *[F.sum(c) for c in labels]).first()
    seen = rows.select(F.explode("features").alias("feature"), *labels).groupBy("feature").agg(
        F.count("feature").alias("seen"), *[F.sum(c).alias(c) for c in labels])
    shares = [(p or 0) / max(n, 1) for p in positive]
    differ = [F.abs(F.col(c) - F.col("seen") * share) / F.sqrt(F.col("seen") * (share * (1 - share)) + 1e-9)
              for c, share in zip(labels, shares)]
    top = seen.filter(F.col("seen") >= least_rows).orderBy(F.greatest(*differ, F.lit(0.0)).desc(), "feature").limit(most)
    return np.sort(top.select("feature").toArrow()["feature"].to_numpy())


def feature_sample(sample: DataFrame, features: Callable[[str], np.ndarray], columns: list[str],
                   most_features: int | None = None) -> tuple[FeatureRows, list[np.ndarray]]:
    """Features and columns of a bounded sample; tasks extract the features, the driver gets indices only.

    With ``most_features`` Spark counts the features first, and the driver gets
    only those that tell most about any column.
    """

    def extract(batches):
        import pyarrow as pa

        for batch in batches:
            rows = [features(t).astype(np.int32) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.int32())), *batch.columns[2:]],
                names=["id", "features", *batch.schema.names[2:]])

    def pick(batches):
        import pyarrow as pa

        for batch in batches:
            rows = [r.values.to_numpy() for r in batch.column(1)]
            kept = pa.array([r[np.isin(r, chosen)] for r in rows], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), kept, *batch.columns[2:]], names=batch.schema.names)

    kinds = ", ".join(f"{c} {sample.schema[c].dataType.simpleString()}" for c in columns)
    key = sample.schema["id"].dataType.simpleString()
    schema = f"id {key}, features array<int>, {kinds}"
    rows = sample.select("id", "text", *columns).mapInArrow(extract, schema)
    if most_features:
        rows = materialize(rows)
        chosen = telling_features(rows, columns, most_features)
        rows = rows.mapInArrow(pick, schema)
    found = rows.toArrow().sort_by("id")
    lists = found["features"].combine_chunks()
    held = FeatureRows.joined(lists.flatten().to_numpy(), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    return held, [found[c].to_numpy() for c in columns]
