"""Word vectors trained by random indexing (Kanerva et al., 2000) and pooled into one vector per document.

Every word has a sparse random *index vector*. Its *context vector* is the sum of its neighbours' index vectors across
the corpus, so words used in similar contexts get similar vectors. Words are hashed into a fixed number of buckets,
which bounds the model size regardless of vocabulary size. Runs of symbols count as words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.arrays import offsets_to_run_ids
from chairside.llm.frames import use_small_batches
from chairside.llm.units import hash_tokens

HASH_BUCKETS = 2**15
DIMENSIONS = 64

# Number of statistics that precede the mean vector in a pooled row: the log word count, the norm of the mean, and
# the mean cosine similarities of words at distances one and two.
POOLED_STATISTICS = 4

_INDEX_SIGNS = (1, -1, 1, -1)
_WORDS_PER_BATCH = 8192
_BUCKETS_PER_BATCH = 1024


@dataclass(frozen=True)
class WordVectors:
    """One unit vector per hash bucket, weighting the word's index vector and context vector equally."""

    vectors: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each full text into `POOLED_STATISTICS` statistics plus its mean word vector; zeros if it has no words."""
        bucket_ids, offsets = _slots(texts, len(self.vectors))
        sums = np.zeros((len(texts), self.vectors.shape[1]))
        cosines = np.zeros((len(texts), 2))
        for row, (begin, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
            for start in range(begin, end, _WORDS_PER_BATCH):
                embeddings = self.vectors.take(
                    bucket_ids[start : min(start + _WORDS_PER_BATCH + 2, end)], axis=0
                )
                sums[row] += embeddings[:_WORDS_PER_BATCH].sum(axis=0)
                for distance in (1, 2):
                    shifted = embeddings[distance : _WORDS_PER_BATCH + distance]
                    cosines[row, distance - 1] += np.vdot(
                        embeddings[: len(shifted)], shifted
                    )
        counts = np.diff(offsets)[:, None]
        means = sums / np.maximum(counts, 1)
        cosines = cosines / np.maximum(counts - [1, 2], 1)
        return np.hstack(
            [
                np.log1p(counts),
                np.linalg.norm(means, axis=1, keepdims=True),
                cosines,
                means,
            ]
        )


def learn_word_vectors(
    documents: DataFrame,
    num_buckets: int = HASH_BUCKETS,
    dimensions: int = DIMENSIONS,
    seed: int = 0,
) -> WordVectors:
    """Learn word vectors by summing contexts over the corpus. Integer sums make this independent of partitioning."""
    permutations = np.random.default_rng(seed).permuted(
        np.tile(np.arange(dimensions, dtype=np.int16), (num_buckets, 1)), axis=1
    )
    nonzero_dims = permutations[:, : len(_INDEX_SIGNS)].T.copy()
    dim_cols = [f"d{dimension}" for dimension in range(dimensions)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_buckets * dimensions, np.int64)
        for batch in batches:
            bucket_ids, offsets = _slots(batch["text"], num_buckets)
            in_same_doc = np.diff(offsets_to_run_ids(offsets)) == 0
            left = bucket_ids[:-1][in_same_doc]
            right = bucket_ids[1:][in_same_doc]
            for row_offsets, neighbours in (
                (left * dimensions, right),
                (right * dimensions, left),
            ):
                for dim_by_bucket, sign in zip(nonzero_dims, _INDEX_SIGNS):
                    np.add.at(sums, row_offsets + dim_by_bucket[neighbours], sign)
        sums = sums.reshape(num_buckets, dimensions)
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *sums[nonzero_buckets].T.copy()],
            names=["slot", *dim_cols],
        )

    use_small_batches(documents.sparkSession)
    partial_sums = documents.select("text").mapInArrow(
        sum_contexts, ", ".join(f"{name} long" for name in ["slot", *dim_cols])
    )
    contexts = partial_sums.groupBy("slot").agg(
        F.array(*map(F.sum, dim_cols)).cast("array<float>").alias("context")
    )
    vectors = np.zeros((num_buckets, dimensions), np.float32)
    for batch in contexts.toArrow().to_batches():
        vectors[batch["slot"].to_numpy()] = (
            batch["context"].flatten().to_numpy().reshape(-1, dimensions)
        )

    # Frequent words bias all contexts in one direction; remove it, since only the residual distinguishes words.
    mean_direction = _l2_normalize(vectors.sum(axis=0, keepdims=True, dtype=np.float64))
    for start in range(0, num_buckets, _BUCKETS_PER_BATCH):
        chunk = slice(start, start + _BUCKETS_PER_BATCH)
        context = _l2_normalize(vectors[chunk].astype(np.float64))
        index = np.zeros_like(context)
        np.put_along_axis(index, nonzero_dims[:, chunk].T, _INDEX_SIGNS, axis=1)
        vectors[chunk] = _l2_normalize(
            _l2_normalize(index)
            + _l2_normalize(context - context @ mean_direction.T * mean_direction)
        )
    return WordVectors(vectors)


def _slots(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_tokens(texts)
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
        np.int64
    ), offsets


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
