"""Sketches that give an upper bound on every entry of a sparse vector (Bruch et al., 2023).

Each term is hashed to a few cells, and each cell stores the maximum impact hashed to it. The
minimum over a term's cells is thus never below its impact, and is usually 0 if the term is absent.
Sketch width scales with the document's term count, so long documents don't saturate their sketches.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from forgepulse.llm.hashing import mix64
from forgepulse.llm.packing import split_bytes, concat_bytes

# Quantization step that fits impacts of up to a million into a one-byte cell, rounding up.
IMPACT_STEP = 4000
_HASHES_PER_TERM = 3


def term_hashes(terms: pa.Array) -> np.ndarray:
    """Return non-negative hashes, one column per term. The low bits select the term's cells."""
    term_bytes = terms.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, term_bytes), np.uint64, len(term_bytes))
    rows = [mix64(hashes, seed) >> np.uint64(33) for seed in range(_HASHES_PER_TERM)]
    return np.stack(rows).astype(np.int32)


def fold(
    hashes: np.ndarray, impacts: np.ndarray, n_terms: np.ndarray, cells_per_term: float
) -> pa.Array:
    """Build one sketch per document from flattened entries, with ``n_terms`` entries for each."""
    widths = 1 << np.ceil(np.log2(np.maximum(cells_per_term * n_terms, 1))).astype(
        np.int64
    )
    starts = np.cumsum(widths) - widths
    offsets = np.repeat(starts, n_terms)
    masks = np.repeat(widths - 1, n_terms)
    quantized_impacts = (-(-impacts // IMPACT_STEP)).astype(np.uint8)
    cells = np.zeros(widths.sum(), np.uint8)
    for row in hashes:
        np.maximum.at(cells, offsets + (row & masks), quantized_impacts)
    return split_bytes(cells, starts)


def lookup_impact_bounds(
    sketches: pa.Array, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up the upper bound on each term's impact in each sketch, in units of ``IMPACT_STEP``.

    Returns a terms-by-sketches matrix and the sketch index of each of its columns.
    """
    widths = pc.binary_length(sketches).to_numpy()
    bounds, order = [], []
    for width in np.unique(widths):
        order.append(np.flatnonzero(widths == width))
        cells = concat_bytes(pa.chunked_array([sketches.take(order[-1])])).reshape(
            -1, width
        )
        bounds.append(np.ascontiguousarray(cells.T)[hashes & (width - 1)].min(axis=0))
    return np.hstack(bounds), np.concatenate(order)
