"""Exact substring deduplication using suffix arrays built blockwise from a difference cover.

Spark shards the corpus's suffixes so that those sharing a prefix are co-located (see `repeats`). Each shard's suffix
array is then built as in Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007): a sample of the
suffixes is ranked first, the rest are sorted one bucket at a time by their first `PERIOD` bytes, and remaining ties
are broken by comparing two sample ranks. Sort keys therefore never exceed the period, regardless of repeat length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chairside.llm.arrays import (
    counts_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
)
from chairside.llm.frames import unpack_documents
from chairside.llm.repeats import HOT_ANCHOR_THRESHOLD, RepeatSearch, remove_repeats
from chairside.llm.units import Bytes

# A minimum difference cover: every residue modulo the period is the difference of two of its members.
PERIOD = 64
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

SHARD_BYTES = 2**19
SUFFIXES_PER_BUCKET = 2**13

_IN_COVER_AT_OFFSET = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest offset that shifts both into the cover.
_OFFSET_TO_COVER = (_IN_COVER_AT_OFFSET[:, None] & _IN_COVER_AT_OFFSET).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 200, crowd_limit: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document; matches never span
    documents. Adds `n_bytes`, `n_removed`, the maximal `removed_spans` (zero-based `begin` and `end`) and `kept_bytes`,
    which is binary because a span may split a multi-byte character. Input columns with these names are replaced.

    Returns one row per input row. Ids are ignored, so duplicate rows count as repeats of each other. Null, empty and
    shorter texts are unchanged. Texts of any length are searched in full. `crowd_limit` only affects the query plan.
    """
    search = RepeatSearch(
        Bytes, min_bytes, max(8, min_bytes // 24 * 8), SHARD_BYTES, crowd_limit
    )
    output_names = {
        "units": "n_bytes",
        "removed": "n_removed",
        "spans": "removed_spans",
        "kept": "kept_bytes",
    }
    deduplicated = remove_repeats(
        documents, search, partial(_find_repeated_windows, length=min_bytes)
    )
    return unpack_documents(
        deduplicated.withColumnsRenamed(output_names), output_names.values()
    )


class SuffixSorter:
    """Sorts the suffixes of a zero-padded text by at least their first `depth` bytes."""

    def __init__(self, text: bytes, depth: int) -> None:
        self._text = text + bytes(4 * PERIOD + depth)
        sample = np.arange(0, len(text) + PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        self._ranks = _dense_ranks(self.prefixes(sample, PERIOD))
        periods = 1
        while periods * PERIOD < depth:
            next_ranks = np.zeros_like(self._ranks)
            next_ranks[:-periods] = self._ranks[periods:]
            self._ranks = _dense_ranks(self._ranks * sample.size + next_ranks)
            periods *= 2

    def prefixes(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return the first `length` bytes of the suffixes at the given positions."""
        return np.ndarray(
            len(self._text) - length, f"S{length}", self._text, strides=(1,)
        )[suffixes]

    def sorted_buckets(
        self, suffixes: np.ndarray, size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in ordered buckets. Equal 8-byte prefixes share a bucket."""
        prefix_keys = self.prefixes(suffixes, 8).view(">u8").astype(np.uint64)
        stride = max(size // 32, 1)
        splitters = np.unique(np.sort(prefix_keys[::stride])[32::32])
        buckets = np.searchsorted(splitters, prefix_keys)
        for bucket in range(len(splitters) + 1):
            members = suffixes[buckets == bucket]
            keys = self.prefixes(members, PERIOD)
            order = np.argsort(keys)
            yield self._settle_ties(members[order], keys[order])

    def _settle_ties(self, suffixes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Break ties in all runs of equal keys at once, using three-way quicksort on the sample ranks."""
        indices = np.arange(len(suffixes))
        while len(indices):
            runs = run_offsets(keys)
            run_ids = offsets_to_run_ids(runs)
            pivot = suffixes[indices[(runs[:-1] + runs[1:]) // 2]][run_ids]
            is_tied = np.diff(runs)[run_ids] > 1
            indices = indices[is_tied]
            run_ids = run_ids[is_tied]
            pivot = pivot[is_tied]

            shift = _OFFSET_TO_COVER[suffixes[indices] % PERIOD, pivot % PERIOD]
            comparison = np.sign(
                self._rank(suffixes[indices] + shift) - self._rank(pivot + shift)
            )
            order = np.argsort(3 * run_ids + comparison, kind="stable")
            suffixes[indices] = suffixes[indices[order]]
            is_unresolved = comparison[order] != 0
            indices = indices[is_unresolved]
            keys = (3 * run_ids + comparison[order])[is_unresolved]
        return suffixes

    def _rank(self, sample_positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            sample_positions // PERIOD, _COVER_INDEX[sample_positions % PERIOD]
        ]


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].reshape(keys.shape)


def _find_repeated_windows(
    shard: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, None]:
    """Find duplicate windows: runs of equal windows in the suffix array whose `copies` sum to more than one."""
    sizes = pc.binary_length(shard["text"]).to_numpy()
    offsets = counts_to_offsets(sizes)
    row_ids = offsets_to_run_ids(offsets)
    copies = shard["copies"].to_numpy()

    sorter = SuffixSorter(b"".join(shard["text"].to_pylist()), length)
    is_repeated = np.zeros(offsets[-1], bool)
    for suffixes in sorter.sorted_buckets(
        concat_ranges(offsets[:-1], sizes - length + 1)
    ):
        runs = run_offsets(sorter.prefixes(suffixes, length))
        is_repeated[suffixes] = np.repeat(
            np.add.reduceat(copies[row_ids[suffixes]], runs[:-1]) > 1, np.diff(runs)
        )
    positions = np.flatnonzero(is_repeated)
    return row_ids[positions], positions - offsets[row_ids[positions]], None
