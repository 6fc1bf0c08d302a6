"""Balanced binary codes for unit vectors, by iterative quantisation (Gong and Lazebnik, 2011)."""

import math
from dataclasses import dataclass

import numpy as np

from forgepulse.llm.vectors import l2_normalize

_COMPONENTS = 64
_ITERATIONS = 20
_MIN_CODE_BITS = 256
_MAX_TABLES = 256
_CALIBRATION_PAIRS = 8192


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that aligns centred points with the vertices of a binary hypercube.

    Alternates between quantising the points and solving the orthogonal Procrustes problem.
    """
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-9 * rotation
        )
        rotation = u @ vt
    return rotation


def extract_bit_substrings(bits: np.ndarray, num_tables: int, width: int) -> np.ndarray:
    """Return the first ``num_tables`` substrings of ``width`` bits of each code, as integers."""
    substrings = bits[:, : num_tables * width].reshape(len(bits), num_tables, width)
    values = np.zeros((len(bits), num_tables), np.int64)
    for bit_index in range(width):
        values |= substrings[:, :, bit_index].astype(np.int64) << bit_index
    return values


@dataclass(frozen=True)
class BinaryCoder:
    """Hyperplanes that map vectors to binary codes, plus the parameters for searching the codes.

    Each of ``tables`` hash tables is keyed by its own ``width`` bits. Codes that collide in a table
    are candidates if their full Hamming distance is at most ``radius``.
    """

    mean: np.ndarray
    planes: np.ndarray
    tables: int
    width: int
    radius: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, width: int, cosine: float, recall: float, seed: int
    ) -> "BinaryCoder":
        """Learn codes so that pairs at exactly ``cosine`` collide with probability ``recall``.

        One rotation gives one bit per principal component, so longer codes concatenate several
        randomly initialised rotations. Tables are added until enough calibration pairs collide. If
        that needs too many tables, the keys are shortened; zero-width keys always collide.
        """
        rng = np.random.default_rng(seed)
        mean = sample.mean(axis=0)
        centred = sample - mean
        components = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :_COMPONENTS]
        left, right = (
            side - mean for side in _sample_calibration_pairs(sample, cosine, rng)
        )
        planes = np.empty((len(mean), 0))
        diffs = np.empty((len(left), 0), bool)

        for width in range(width, -1, -1):
            collided = np.zeros(len(left), bool)
            for num_tables in range(1, _MAX_TABLES + 1):
                while planes.shape[1] < max(_MIN_CODE_BITS, num_tables * width):
                    new_planes = components @ learn_rotation(centred @ components, rng)
                    planes = np.hstack([planes, new_planes])
                    diffs = np.hstack(
                        [diffs, (left @ new_planes > 0) != (right @ new_planes > 0)]
                    )
                collided |= ~diffs[
                    :, (num_tables - 1) * width : num_tables * width
                ].any(axis=1)
                if collided.mean() >= recall:
                    distances = diffs.sum(axis=1)
                    radius = int(distances.max() + distances.std())
                    return cls(mean, planes, num_tables, width, radius)
        raise ValueError(f"a recall of {recall} is out of reach")

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.mean) @ self.planes > 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Return each code's key in each hash table."""
        return extract_bit_substrings(bits, self.tables, self.width)


def _sample_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build pairs with similarity ``cosine`` by rotating each sampled vector towards another."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))]
    targets = targets + 1e-6 * rng.normal(size=targets.shape)
    orthogonal = l2_normalize(
        targets - (targets * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
