"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import iter_text_slices
from forgepulse.llm.frames import text_bytes, with_struct_fields

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 << 20

_CHARACTERS_AT_ONCE = 1 << 17
_SPACE = ord(" ")
_LETTER = regex.compile(r"\p{L}")


class SparseRows(NamedTuple):
    """N-gram counts of text chunks, as a sparse matrix with one entry per occurrence.

    Chunk ``i`` belongs to text ``owners[i]`` and begins at position ``starts[i]``. ``buckets``
    holds the column index of the n-gram at each position, with one row per n-gram length.
    """

    owners: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray


class NgramHasher:
    """Hashes the 1- to ``longest``-grams of the lower-cased words into ``2 ** bits`` buckets.

    Runs of other characters, such as digits and markup, collapse to a single space. An extra
    padding bucket holds the positions whose n-grams would cross a chunk boundary.
    """

    def __init__(self, longest: int, bits: int) -> None:
        self.longest, self.bits = longest, bits
        all_chars = (
            np.arange(0x110000, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._in_word = np.zeros(len(all_chars), bool)
        for match in regex.finditer(r"[\p{L}\p{M}]+", all_chars):
            self._in_word[slice(*match.span())] = True

    def rows(self, texts: Iterable[bytes | None]) -> Iterator[SparseRows]:
        """Yield hashed n-grams for texts that contain a letter, splitting long texts into chunks."""
        text_indices, chunks, buffered_chars = [], [], 0
        for text_idx, raw in enumerate(texts):
            text = (raw or b"").decode(errors="replace")
            if not _LETTER.search(text):
                continue
            code_points = self._characters(text)
            for start in range(
                0, len(code_points) - self.longest + 1, _CHARACTERS_AT_ONCE
            ):
                text_indices.append(text_idx)
                chunks.append(
                    code_points[start : start + _CHARACTERS_AT_ONCE + self.longest - 1]
                )
                buffered_chars += len(chunks[-1])
                if buffered_chars >= _CHARACTERS_AT_ONCE:
                    yield self._hash(text_indices, chunks)
                    text_indices, chunks, buffered_chars = [], [], 0
        if chunks:
            yield self._hash(text_indices, chunks)

    def _characters(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(
            f" {text.lower()}{' ' * self.longest}".encode("utf-32-le"), "<u4"
        )
        in_word = self._in_word.take(code_points)
        keep_mask = in_word.copy()
        keep_mask[1:] |= in_word[:-1]
        keep_mask[0] = keep_mask[len(keep_mask) - self.longest + 1 :] = True
        return np.where(in_word, code_points, _SPACE)[keep_mask]

    def _hash(self, text_indices: list[int], chunks: list[np.ndarray]) -> SparseRows:
        ends = np.cumsum([len(chunk) for chunk in chunks])
        code_points = np.concatenate([*chunks, np.zeros(self.longest, np.uint32)])
        state = np.ones(ends[-1], np.uint32)
        buckets = np.empty((self.longest, ends[-1]), np.intp)
        for n in range(self.longest):
            state = (state ^ state >> 15 ^ code_points[n : n + len(state)]) * np.uint32(
                0x9E3779B1
            )
            buckets[n] = state >> 32 - self.bits
        for offset in range(1, self.longest):
            buckets[:, ends - offset] = 1 << self.bits
        return SparseRows(np.array(text_indices), np.append(0, ends[:-1]), buckets)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and n-gram bucket log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest: int
    bits: int


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    longest: int = 3,
    bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the n-gram counts of all labelled texts, without truncation.

    Rows with a null label or no letters are ignored. Each task pre-aggregates its counts, and only
    the language-by-bucket matrix is collected. No label is dropped to save space: if the matrix
    would exceed ``MAX_MODEL_BYTES``, it uses fewer than ``2 ** bits`` buckets.
    """
    lang = F.col(lang_col).cast("string").alias("lang")
    labelled = docs.select(lang, text_bytes(text_col).alias("text")).dropna(
        subset="lang"
    )
    n_labels = labelled.select("lang").distinct().count()
    while bits > 1 and (4 * n_labels << bits) > MAX_MODEL_BYTES:
        bits -= 1
    n_buckets = 1 << bits

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = NgramHasher(longest, bits)
        # The extra bucket stores the document count.
        totals = defaultdict(lambda: np.zeros(n_buckets + 1, np.int64))
        for batch in batches:
            for label in batch["lang"].unique().to_pylist():
                for texts in iter_text_slices(
                    [batch["text"].filter(pc.equal(batch["lang"], label))]
                ):
                    seen_texts = set()
                    for ngrams in hasher.rows(texts):
                        bucket_counts = np.bincount(
                            ngrams.buckets.ravel(), minlength=n_buckets
                        )
                        totals[label][:n_buckets] += bucket_counts[:n_buckets]
                        seen_texts.update(ngrams.owners.tolist())
                    totals[label][n_buckets] += len(seen_texts)
        for label, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts)
            labels = pa.repeat(label, len(nonzero_buckets))
            yield pa.record_batch(
                {
                    "lang": labels,
                    "bucket": nonzero_buckets,
                    "count": counts[nonzero_buckets],
                }
            )

    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, bucket long, count long"
    )
    count_table = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(count_table["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), n_buckets + 1), np.float32)
    lang_indices = pc.index_in(
        count_table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, count_table["bucket"].to_numpy()] = count_table[
        "count"
    ].to_numpy()

    log_priors = np.log(
        counts[:, n_buckets] / counts[:, n_buckets].sum(), dtype=np.float64
    )
    for row in counts:
        smoothed = row[:n_buckets].astype(np.float64) + smoothing
        row[:] = np.append(np.log(smoothed / smoothed.sum()), 0)
    return LanguageModel(languages, log_priors, counts, longest, bits)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred``, along with its ``score``.

    The score is the posterior probability, with the log-likelihood divided by the number of n-gram
    lengths because they all cover the same characters. Ties go to the first label by code point.

    Texts that are null or contain no letters are labelled ``und`` with a score of 0, as are all
    texts if the model is empty. Rows are scored independently, existing columns with the output
    names are overwritten, and empty input returns no rows.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    longest, bits = model.longest, model.bits

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = NgramHasher(longest, bits)
        for texts in iter_text_slices(batches):
            log_likelihoods = np.zeros((len(log_priors), len(texts)))
            is_scored = np.zeros(len(texts), bool)
            for ngrams in hasher.rows(texts):
                for lang_totals, log_probs in zip(
                    log_likelihoods, broadcast_log_probs.value
                ):
                    position_scores = (
                        log_probs.take(ngrams.buckets).sum(axis=0).astype(np.float64)
                    )
                    np.add.at(
                        lang_totals,
                        ngrams.owners,
                        np.add.reduceat(position_scores, ngrams.starts),
                    )
                    is_scored[ngrams.owners] = True

            label_indices = np.full(len(texts), len(log_priors))
            scores = np.zeros(len(texts))
            if is_scored.any():
                log_joint = (
                    log_likelihoods[:, is_scored] / longest + log_priors[:, None]
                )
                label_indices[is_scored] = log_joint.argmax(axis=0)
                scores[is_scored] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                    axis=0
                )
            fields = {"lang_pred": labels.take(label_indices), "score": scores}
            yield pa.record_batch(fields).to_struct_array()

    prediction = predict.asNondeterministic()(text_bytes(text_col))
    return with_struct_fields(
        docs, prediction, {"lang_pred": "lang_pred", "score": "score"}
    )
