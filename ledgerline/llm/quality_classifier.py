"""Quality classifier: Naive Bayes support vectors.

A text becomes a set of n-gram indicators: hashed words and word pairs, and
runs of up to three word shapes (case, length, digits, symbols, whether the
word repeats the one before it). Each indicator is scaled by its class
log-count ratio, the scaled vector is brought to unit length, and a linear
hinge-loss model is fitted to it by dual coordinate descent. A logistic curve,
fitted on labelled rows that the model did not see, turns margins into
probabilities.

Only the fit uses a sample (``sample_size`` labelled rows, chosen by a hash of
their id); scoring reads every text whole. A null or empty text has no
indicators and gets the score of the intercept alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hashing import WordHashes

N_FEATURES = 1 << 18
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SYMBOLS = re.compile(r"[#*$%&|<>]")
_MARKS = re.compile(r"[!?]{2}")
_DIGITS = re.compile(r"[0-9]")
_MAX_REMEMBERED = 100_000


def word_shape(word: bytes) -> int:
    """A small number for the look of a word: case, length, digits, symbols."""
    text = word.decode("utf-8", "replace")
    if text.islower():
        case = 1
    elif text[:1].isupper():
        case = 3 if text.isupper() and len(text) > 2 else 2
    else:
        case = 0
    shape = case * 4 + min(3, len(text).bit_length() // 2)
    shape = shape * 2 + (_SYMBOLS.search(text) is not None)
    shape = shape * 2 + (_MARKS.search(text) is not None)
    return shape * 2 + (_DIGITS.search(text) is not None)


class _Shapes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MAX_REMEMBERED:
            self.clear()
        value = self[word] = word_shape(word)
        return value


class Indicators:
    """Turns texts into the sorted-by-position distinct indicator numbers."""

    def __init__(self) -> None:
        self._hashes = WordHashes()
        self._shapes = _Shapes()
        self._last_seen = np.zeros(N_FEATURES, np.int64)

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").split()
        if not words:
            return np.empty(0, np.int64)
        identity = self._hashes.of(words)
        shape = np.fromiter(map(self._shapes.__getitem__, words), np.uint64, len(words))
        shape = shape * np.uint64(2)
        shape[1:] += identity[1:] == identity[:-1]
        wide = np.uint64(1 << 9)
        pairs = shape[:-1] * wide + shape[1:]
        triples = pairs[:-1] * wide + shape[2:]
        grams = np.concatenate([
            identity,
            identity[:-1] * np.uint64(3) + identity[1:],
            shape + np.uint64(1 << 40),
            pairs + np.uint64(2 << 40),
            triples + np.uint64(3 << 40),
        ])
        places = ((grams * _SPREAD) >> np.uint64(64 - 18)).astype(np.int64)
        # Keep one occurrence of each place without sorting: the last writer wins.
        order = np.arange(len(places))
        self._last_seen[places] = order
        return places[self._last_seen[places] == order]


@dataclass(frozen=True)
class QualityModel:
    """Weights already multiplied by the log-count ratios."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float
    slope: float
    offset: float

    def score(self, indicators: np.ndarray) -> float:
        """Probability that the text is of good quality, from 0 to 1."""
        margin = self.intercept
        if len(indicators):
            length = float(np.linalg.norm(self.ratios[indicators])) or 1.0
            margin += float(self.weights[indicators].sum()) / length
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], positive: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per indicator: log of its share among good texts over its share among bad ones."""
    counts = np.full((2, N_FEATURES), smoothing)
    for row, label in zip(rows, positive, strict=True):
        counts[int(label), row] += 1
    bad, good = counts / counts.sum(axis=1, keepdims=True)
    return np.log(good / bad)


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray,
              penalty: float = 1.0, sweeps: int = 20, seed: int = 7) -> tuple[np.ndarray, float]:
    """Linear support vectors by dual coordinate descent (hinge loss).

    Each row is given by its places and its values there; a constant 1 is
    added to every row for the intercept.
    """
    weights, intercept = np.zeros(N_FEATURES), 0.0
    duals = np.zeros(len(rows))
    diagonal = np.array([float(v @ v) + 1.0 for v in values])
    random = np.random.default_rng(seed)
    for _ in range(sweeps):
        largest = 0.0
        for i in random.permutation(len(rows)):
            gradient = signs[i] * (float(weights[rows[i]] @ values[i]) + intercept) - 1
            new = min(max(duals[i] - gradient / diagonal[i], 0.0), penalty)
            if change := (new - duals[i]) * signs[i]:
                weights[rows[i]] += change * values[i]
                intercept += change
                largest = max(largest, abs(change))
                duals[i] = new
        if largest < 1e-3:
            break
    return weights, intercept


def fit_curve(margins: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margin to probability."""
    n_good, n_bad = positive.sum(), (~positive).sum()
    target = np.where(positive, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        gradient = design.T @ (p - target) + 1e-3 * found
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        found = found - step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return float(found[0]), float(found[1])


def fit_model(rows: list[np.ndarray], positive: np.ndarray) -> QualityModel:
    """Fit on four fifths of the rows and calibrate on the other fifth.

    With no rows, or with one class only, every text gets the share of good
    rows (one half if there are none).
    """
    if positive.all() or not positive.any():
        share = (positive.sum() + 1) / (len(positive) + 2)
        return QualityModel(np.zeros(N_FEATURES), np.zeros(N_FEATURES), 0.0, 1.0, float(np.log(share / (1 - share))))
    fitted = np.arange(len(rows)) % 5 != 0
    if len(set(positive[fitted])) < 2 or len(rows) < 50:
        fitted[:] = True
    chosen = np.flatnonzero(fitted)
    ratios = log_count_ratios([rows[i] for i in chosen], positive[chosen])
    values = [ratios[row] / (np.linalg.norm(ratios[row]) or 1.0) for row in rows]
    weights, intercept = fit_hinge(
        [rows[i] for i in chosen], [values[i] for i in chosen], np.where(positive[chosen], 1.0, -1.0)
    )
    other = chosen if fitted.all() else np.flatnonzero(~fitted)
    margins = np.array([float(weights[rows[i]] @ values[i]) + intercept for i in other])
    slope, offset = fit_curve(margins, positive[other])
    return QualityModel(ratios.astype(np.float32), (weights * ratios).astype(np.float32), intercept, slope, offset)


def _indicator_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    indicators = Indicators()
    for batch in batches:
        rows = [indicators.of(text.as_py()).astype("<i4").tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())], ["quality", "indicators"])


def train(documents: DataFrame, labels: DataFrame, sample_size: int = 6_000) -> QualityModel:
    """Fit a model on at most ``sample_size`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null
    in either are ignored. The sample is the rows whose ids hash lowest, so a
    rerun takes the same ones.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_size)
    )
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("quality", "text")
        .mapInArrow(_indicator_batches, "quality int, indicators binary")
        .collect()
    )
    # The order in which tasks finish must not change the fit.
    rows.sort(key=lambda row: (bytes(row.indicators), row.quality))
    order = np.random.default_rng(1).permutation(len(rows))
    found = [np.frombuffer(rows[i].indicators, "<i4").astype(np.int64) for i in order]
    return fit_model(found, np.array([rows[i].quality == 1 for i in order], bool))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indicators = Indicators()
        for batch in batches:
            scores = [model.score(indicators.of(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def keep_good(documents: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    """The rows of ``documents``, with all their columns, that score at least the threshold."""

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indicators = Indicators()
        for batch in batches:
            good = [model.score(indicators.of(text.as_py())) >= threshold for text in batch.column("text")]
            yield batch.filter(pa.array(good, pa.bool_()))

    return documents.mapInArrow(kept, documents.schema)
