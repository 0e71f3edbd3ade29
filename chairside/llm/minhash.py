"""MinHash signatures of word shingles, and selection of LSH banding parameters."""

import math
from typing import NamedTuple

import numpy as np

from chairside.llm.arrays import offsets_to_run_ids, run_offsets, mix64

_SHINGLES_PER_CHUNK = 2**15


class Banding(NamedTuple):
    """LSH parameters: signatures are split into `bands` of `rows` values, and texts sharing any band are compared."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the longest (most selective) bands that reach `recall` at `threshold` within `max_hashes` values."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        if Banding(max_hashes // rows, rows).recall(threshold) >= recall:
            min_bands = (
                math.log1p(-recall) / math.log1p(-(threshold**rows))
                if threshold < 1
                else 1
            )
            return Banding(min(math.ceil(min_bands), max_hashes // rows), rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, permutations: int, seed: int
) -> np.ndarray:
    """Compute a row of 32-bit MinHash values per text; all bits are set for a text without shingles.

    Each permutation is a strongly universal multiply-add-shift hash, `(a * x + b) mod 2**64 >> 32`. Its parameters are
    derived from `seed` using only integer arithmetic, so stored signatures stay comparable across library versions.
    """
    counters = np.arange(1, 2 * permutations + 1, dtype=np.uint64) + np.uint64(
        seed % 2**32 << 32
    )
    parameters = mix64(mix64(mix64(counters))).reshape(-1, 2)
    signatures = np.full((len(offsets) - 1, permutations), 2**32 - 1, np.uint32)
    text_ids = offsets_to_run_ids(offsets)
    for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
        chunk = slice(start, start + _SHINGLES_PER_CHUNK)
        keys = shingles[chunk] >> np.uint64(32)
        text_starts = run_offsets(text_ids[chunk])[:-1]
        permuted = np.empty_like(keys)
        chunk_minima = np.empty((permutations, len(text_starts)), np.uint64)
        for (a, b), row in zip(parameters, chunk_minima):
            np.add(np.multiply(keys, a, out=permuted), b, out=permuted)
            np.minimum.reduceat(permuted, text_starts, out=row)
        chunk_text_ids = text_ids[chunk][text_starts]
        signatures[chunk_text_ids] = np.minimum(
            signatures[chunk_text_ids], chunk_minima.T >> np.uint64(32)
        )
    return signatures
