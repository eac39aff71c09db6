"""A quality score learned from preferences (Bradley-Terry): the better document of a pair should score higher.

A document's score is linear in features of its surface. Its weights maximise the likelihood of preference pairs,
which is a logistic loss on the difference of the two documents' features. Every document labelled good is preferred to every
one labelled poor. A quantile of their scores, the share of poor documents, is where a document starts to count as good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm._surface import surface_counts
from wardline.llm._text import blocks, class_shares, known_labels, map_texts, sampled
from wardline.session import checkpoint_dir

GOOD_FROM = 0.7  # the score that the threshold maps to
FEATURES = 10
BINS = 32  # for each unit of the raw score
FARTHEST = 32  # raw scores beyond this are binned as this


@dataclass
class QualityModel:
    """Weights on standardised features, and the raw score that separates good from poor."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the threshold scores 0.7."""
        raw = ((features - self.mean) / self.scale) @ self.weights - self.threshold
        return 1 / (1 + (1 / GOOD_FROM - 1) * np.exp(-np.clip(raw, -50, 50)))


def surface_features(texts: pa.Array) -> np.ndarray:
    """Shares between 0 and 1 that do not depend on a text's length, and its length on a log scale up to 50 words."""
    c = surface_counts(texts)
    words, chars, lines = (np.maximum(c[k], 1) for k in ("words", "word_chars", "lines"))
    others = chars - np.minimum(c["letters"] + c["digits"], chars)
    return np.column_stack([
        np.sqrt(c["symbols"] / chars), c["upper"] / chars, c["digits"] / chars, others / chars,
        c["repeat_words"] / words, c["dup_lines"] / lines, (c["distinct_words"] / words) ** 0.5,
        np.minimum(chars / words, 20) / 20, np.log1p(np.minimum(c["words"], 50)) / 4, c["words"] < 5]).astype(float)


def _highest_likelihood(derivatives: Callable, size: int, penalty: float, steps: int, close: float) -> np.ndarray:
    """Newton's method: ``derivatives`` gives the slope and the curvature of the mean log-likelihood at given weights."""
    weights = np.zeros(size)
    for _ in range(steps):
        slope, curve = derivatives(weights)
        step = np.linalg.solve(curve + penalty * np.eye(size), slope - penalty * weights)
        weights += step
        if np.abs(step).max() < close:
            break
    return weights


def fit_preferences(better: np.ndarray, worse: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights under which row i of ``better`` outscores row i of ``worse``: Newton's method on the logistic loss."""
    difference = better - worse

    def derivatives(weights: np.ndarray) -> tuple:
        miss = 1 / (1 + np.exp(np.clip(difference @ weights, -50, 50)))
        return difference.T @ miss / len(miss), (difference * (miss * (1 - miss))[:, None]).T @ difference / len(miss)

    return _highest_likelihood(derivatives, difference.shape[1], penalty, steps, 1e-8)


def _sum_by(*parts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all parts in order, and the sum of the rows of each."""
    keys, rows = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    return found, np.add.reduceat(rows[order], first, axis=0) if len(found) else rows


class LabelledFeatures:
    """The features of all labelled documents, kept on the cluster in blocks of good and of poor ones.

    Only sums leave it. They are taken for bins of neighbouring raw scores, of which there are some thousand at most however many
    documents there are.
    """

    def __init__(self, features: DataFrame):
        """``features`` has the columns ``label`` (1 or 0) and ``x``."""
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = batch.column("x").flatten().to_numpy().reshape(-1, FEATURES)
                good = batch.column("label").to_numpy() == 1
                yield pa.RecordBatch.from_pydict({"good": [x[good].tobytes()], "poor": [x[~good].tobytes()]})

        checkpoint_dir(features.sparkSession)
        self.blocks = features.select("label", "x").mapInArrow(pack, "good binary, poor binary").checkpoint().rdd
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        good, poor = self.moments(np.zeros(FEATURES))
        self.good, self.poor = (int(count.sum()) for _, count, _, _ in (good, poor))
        if self.good + self.poor:
            total, squares = (sum(part[k].sum(axis=0) for part in (good, poor)) / (self.good + self.poor) for k in (2, 3))
            self.mean, self.scale = total, np.sqrt(np.maximum(np.diagonal(squares) - total ** 2, 0)) + 1e-3

    def _sums(self, weights: np.ndarray, width: int, measure: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Sums by key what ``measure`` gives (keys, and rows of ``width``) for a label, its features, raw scores and bins."""
        mean, scale = self.mean, self.scale

        def measured(label: int, data: bytes) -> tuple[np.ndarray, np.ndarray]:
            x = (np.frombuffer(data).reshape(-1, FEATURES) - mean) / scale
            raw = x @ weights
            return measure(label, x, raw, np.rint(np.clip(raw, -FARTHEST, FARTHEST) * BINS).astype(np.int64))

        return self.blocks.treeAggregate(
            (np.zeros(0, np.int64), np.zeros((0, width))),
            lambda total, block: _sum_by(total, measured(1, block.good), measured(0, block.poor)), _sum_by)

    def moments(self, weights: np.ndarray) -> list[tuple]:
        """For good and for poor documents: their bins, and the number, sum and summed outer products of the features in each."""
        def measure(label: int, x: np.ndarray, raw: np.ndarray, bins: np.ndarray) -> tuple:
            return bins * 2 + label, np.column_stack([np.ones(len(x)), x, (x[:, :, None] * x[:, None, :]).reshape(-1, FEATURES ** 2)])

        keys, rows = self._sums(weights, 1 + FEATURES + FEATURES ** 2, measure)
        return [(keys[of] // 2, rows[of, 0], rows[of, 1:1 + FEATURES], rows[of, 1 + FEATURES:].reshape(-1, FEATURES, FEATURES))
                for of in (keys % 2 == 1, keys % 2 == 0)]

    def derivatives(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slope and curvature of the mean log-likelihood over all pairs of a good and a poor document.

        A pair's two scores are taken as the mean scores of their bins.
        """
        (_, n, x, xx), (_, m, y, yy) = self.moments(weights)
        miss = 1 / (1 + np.exp(np.clip((x @ weights / n)[:, None] - y @ weights / m, -50, 50)))
        spread = miss * (1 - miss)
        both = x.T @ spread @ y
        curve = np.tensordot(spread @ m, xx, 1) + np.tensordot(n @ spread, yy, 1) - both - both.T
        pairs = n.sum() * m.sum()
        return ((miss @ m) @ x - (n @ miss) @ y) / pairs, curve / pairs

    def quantile(self, weights: np.ndarray, share: float, good: float, poor: float) -> float:
        """The raw score below which ``share`` of all documents lie, if a good one counts ``good`` times and a poor one ``poor`` times.

        The bins tell where it lies; only the scores there are read, equal ones together.
        """
        (bins, n, _, _), (others, m, _, _) = self.moments(weights)
        found, counts = _sum_by((bins, good * n), (others, poor * m))
        below = np.cumsum(counts)
        target, most = share * below[-1], max(good, poor)
        first, last = np.minimum(np.searchsorted(below, [target - most, target + most]), len(found) - 1)
        low, high = found[first], found[last]

        def measure(label: int, x: np.ndarray, raw: np.ndarray, bins: np.ndarray) -> tuple:
            near = (bins >= low) & (bins <= high)
            return raw[near], np.full((near.sum(), 1), good if label else poor)

        scores, counts = self._sums(weights, 1, measure)
        ends = (below[first - 1] if first else 0) + np.cumsum(counts)
        edge = np.minimum(counts[:, 0], most) / 2
        return float(np.interp(target, np.column_stack([ends - counts[:, 0] + edge, ends - edge]).ravel(), np.repeat(scores, 2)))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                docs_per_class: int | None = None) -> QualityModel:
    """Learn from all documents labelled good (1) or poor (0), in all pairs of a good and a poor one.

    Their features, ten numbers each, stay on the cluster; the driver gets sums. ``docs_per_class`` limits a quick trial to about
    as many documents of each kind. The threshold follows the share of poor documents among all labels in any case. Labels of one
    kind only can't be paired; the model then scores every text 0.7.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            x = pa.FixedSizeListArray.from_arrays(pa.array(surface_features(texts).ravel()), FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("id"), x.cast(pa.list_(pa.float64()))], ["id", "x"])

    known = known_labels(labels, key, label)
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if docs_per_class is not None:
        known = known.filter(sampled(F.col("label"), F.col(key), class_shares(known, F.col("label"), docs_per_class)))
    learned = LabelledFeatures(map_texts(docs, key, text, measure, "x array<double>").join(known, key)) if len(sizes) == 2 else None
    if not learned or not learned.good or not learned.poor:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0)
    weights = _highest_likelihood(learned.derivatives, FEATURES, penalty=1e-3, steps=50, close=1e-3)
    threshold = learned.quantile(weights, sizes[0] / (sizes[0] + sizes[1]), sizes[1] / learned.good, sizes[0] / learned.poor)
    return QualityModel(learned.mean, learned.scale, weights, threshold)


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text for quality.

    Returns the key, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7). A null text scores as an
    empty one. Equal texts get equal scores; repeated rows each get a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            score = model.score(surface_features(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(score), pa.array((score >= GOOD_FROM).astype(np.int32))],
                ["id", "score", "predicted"])

    return map_texts(docs, key, text, run, "score double, predicted int")
