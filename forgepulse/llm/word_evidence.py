"""Score text quality with naive Bayes over hashed word unigrams and bigrams.

Texts are assigned to folds by content hash and scored with out-of-fold counts. This prevents label
leakage, which would make labelled texts look more separable to the classifier than unseen ones.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forgepulse.llm.batches import iter_text_slices

_NUM_BUCKETS = 1 << 17
_NUM_FOLDS = 3
# Pseudocount of average-quality texts added to each bucket.
_SMOOTHING = 5.0


def _hash_ngrams(text: bytes) -> np.ndarray:
    """Return the hash bucket of each word unigram and bigram, ignoring ASCII case."""
    hashes = np.fromiter(map(crc32, text.lower().split()), np.int64)
    return np.append(hashes, (hashes[:-1] >> 7) * 31 + hashes[1:]) % _NUM_BUCKETS


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals, positives = np.zeros((2, _NUM_FOLDS, _NUM_BUCKETS))
    for batch in batches:
        texts = (
            text or b"" for chunk in iter_text_slices([batch["text"]]) for text in chunk
        )
        for text, label in zip(texts, batch["y"].to_pylist()):
            # NumPy increments a repeated index only once, so a text counts once per bucket.
            indices = crc32(text) % _NUM_FOLDS, _hash_ngrams(text)
            totals[indices] += 1
            positives[indices] += label
    nonzero = np.flatnonzero(totals)
    yield pa.record_batch(
        {
            "cell": nonzero,
            "texts": totals.flat[nonzero],
            "good": positives.flat[nonzero],
        }
    )


@dataclass(frozen=True)
class WordEvidence:
    """Log-likelihood ratios of high- versus low-quality text, per fold and hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> "WordEvidence":
        """Fit on binary ``text`` and labels ``y`` in [0, 1]. Only aggregates reach the driver."""
        partial_sums = examples.mapInArrow(
            _count_buckets, "cell long, texts double, good double"
        )
        sums = (
            partial_sums.groupBy("cell")
            .sum("texts", "good")
            .toDF(*partial_sums.columns)
            .toArrow()
        )
        fold_counts = np.zeros((2, _NUM_FOLDS * _NUM_BUCKETS))
        fold_counts[:, sums["cell"].to_numpy()] = (
            sums["texts"].to_numpy(),
            sums["good"].to_numpy(),
        )
        fold_counts = fold_counts.reshape(2, _NUM_FOLDS, _NUM_BUCKETS)
        totals, positives = fold_counts.sum(axis=1, keepdims=True) - fold_counts

        prior = (positives.sum(axis=1, keepdims=True) + 1) / (
            totals.sum(axis=1, keepdims=True) + 2
        )
        posterior = (positives + _SMOOTHING * prior) / (totals + _SMOOTHING)
        return cls(
            np.log(posterior / (1 - posterior) * (1 - prior) / prior).astype(np.float32)
        )

    def of(self, text: bytes) -> float:
        """Return the mean log-likelihood ratio of ``text``, which must have at least one word."""
        return float(
            self.log_ratios[crc32(text) % _NUM_FOLDS][_hash_ngrams(text)].mean()
        )
