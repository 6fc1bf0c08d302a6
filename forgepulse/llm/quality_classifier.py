"""A text quality classifier using word, length, character and repetition features."""

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from forgepulse.llm.batches import as_matrix, iter_text_slices
from forgepulse.llm.word_evidence import WordEvidence

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in members for byte in range(256)]
        for members in (
            string.ascii_uppercase,
            string.digits,
            _PROSE_PUNCTUATION,
            "!?",
            set(string.punctuation) - set(_PROSE_PUNCTUATION + "!?"),
        )
    ],
    float,
)
FEATURES = len(_BYTE_CLASSES) + 8

_KNOT_QUANTILES = (0, 0.01, 0.03, 0.1, 0.3, 0.5, 0.7, 0.9, 0.97, 0.99, 1)
_PENALTY = 0.5
_MAX_STEPS = 50


def _extract_features(text: bytes, evidence: WordEvidence) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        *_BYTE_CLASSES @ histogram / len(text),
        math.log(len(words)),
        math.log(len(text) / len(words)),
        math.log(len(words) / len(lines)),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
        evidence.of(text),
    ]


def text_features(text: Column, evidence: WordEvidence) -> Column:
    """Return the feature vector of each full text, given as bytes, or null if it has no words."""

    @F.arrow_udf("array<float>")
    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            features = [_extract_features(text or b"", evidence) for text in texts]
            yield pa.array(features, pa.list_(pa.float32()))

    return compute_features(text)


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression with a piecewise linear spline for each feature.

    Both extremes of a feature are often predictive, which a single linear weight cannot capture.
    """

    knots: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "TextClassifier":
        """Fit by Newton's method with a ridge penalty. With no examples, every text scores 0.5."""
        columns = features.T if len(labels) else []
        knots = [np.unique(np.quantile(column, _KNOT_QUANTILES)) for column in columns]
        design = _build_design_matrix(features, knots)
        weights = np.zeros(design.shape[1])
        for _ in range(_MAX_STEPS):
            predicted = _sigmoid(design @ weights)
            gradient = design.T @ (predicted - labels) + _PENALTY * weights
            hessian = (design.T * (predicted * (1 - predicted))) @ design
            step = np.linalg.solve(hessian + _PENALTY * np.eye(len(weights)), gradient)
            weights -= step / max(1, np.abs(step).max() / 2)
            if np.abs(step).max() < 1e-6:
                break
        return cls(knots, weights)

    def probability(self, features: Column) -> Column:
        """Return the probability that a text is good, or null if its features are null."""

        @F.arrow_udf("double")
        def predict_proba(rows: pa.Array) -> pa.Array:
            null_mask = rows.is_null().to_numpy(zero_copy_only=False)
            scores = np.zeros(len(rows))
            if not null_mask.all():
                design = _build_design_matrix(as_matrix(rows.drop_null()), self.knots)
                scores[~null_mask] = _sigmoid(design @ self.weights)
            return pa.array(scores, mask=null_mask)

        return predict_proba(features)


def _build_design_matrix(features: np.ndarray, knots: list[np.ndarray]) -> np.ndarray:
    basis_columns = (
        np.interp(column, feature_knots, one_hot)
        for column, feature_knots in zip(features.T, knots)
        for one_hot in np.eye(len(feature_knots))
    )
    return np.column_stack([np.ones(len(features)), *basis_columns])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
