"""A subsequence string kernel (Lodhi et al., 2002) between sentences and a set of landmark words.

Word similarity is based on shared letter subsequences. A subsequence's weight decays with each skipped letter, so
an inserted letter weakens a match without eliminating it. The kernel of two sentences is the sum of the squared,
normalised word kernel over their distinct words.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from chairside.llm.arrays import (
    to_list_array,
    list_offsets,
    counts_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
)

SUBSEQUENCE_LETTERS = 3
MAX_SKIPPED = 2
SKIP_DECAY = 0.9

# Sentences and words over these limits are split, not truncated.
SENTENCE_WORDS = 24
WORD_LETTERS = 32

# Each subsequence occurrence is bit-packed into one integer: word id, letters and number of skipped letters.
_LETTER_BITS, _SKIP_BITS = 17, 2
_KEY_BITS = _LETTER_BITS * SUBSEQUENCE_LETTERS
_WORDS_PER_CHUNK = 256

_SUBSEQUENCE_OFFSETS = [
    (0, *rest)
    for rest in combinations(
        range(1, SUBSEQUENCE_LETTERS + MAX_SKIPPED), SUBSEQUENCE_LETTERS - 1
    )
]


class Sentences(NamedTuple):
    """Sentences as word sets: `sentence[i]` contains `words[word[i]]`, and `offsets` delimits each text's sentences."""

    words: pa.Array
    sentence: np.ndarray
    word: np.ndarray
    offsets: np.ndarray

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values within each sentence."""
        return np.bincount(
            self.sentence, word_values[self.word], self.offsets[-1]
        ).astype(np.float64)

    def spelled(self, sentence_ids: np.ndarray) -> pa.ListArray:
        """Return the words of the given sentences."""
        begin, end = (
            np.searchsorted(self.sentence, sentence_ids, side)
            for side in ("left", "right")
        )
        return to_list_array(
            counts_to_offsets(end - begin),
            self.words.take(self.word[concat_ranges(begin, end - begin)]),
        )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at line breaks and terminal punctuation. Every text yields at least one sentence, possibly empty.

    Words are lower-cased and stripped of non-letters, and three or more consecutive single letters also count as
    one word. This normalises obfuscations such as `w.o.r.d` and `w o r d`.
    """
    token_lists = pc.utf8_split_whitespace(
        pc.replace_substring(texts.cast(pa.string()), "\n", ". ")
    )
    tokens = token_lists.flatten().dictionary_encode()
    text_starts = list_offsets(token_lists)
    token_ids = tokens.indices.to_numpy()

    is_start = np.roll(
        pc.match_substring_regex(tokens.dictionary, "[.!?]$").to_numpy(
            zero_copy_only=False
        )[token_ids],
        1,
    )
    is_start[text_starts[:-1]] = True
    positions = np.arange(len(token_ids))
    sentence_ids = (
        np.cumsum(
            (positions - np.maximum.accumulate(positions * is_start)) % SENTENCE_WORDS
            == 0
        )
        - 1
    )
    offsets = np.append(sentence_ids[text_starts[:-1]], sentence_ids[-1:] + 1)

    letters = pc.replace_substring_regex(pc.utf8_lower(tokens.dictionary), r"\PL+", "")
    is_single_letter = (pc.utf8_length(letters).to_numpy() == 1)[token_ids]
    runs = run_offsets(is_single_letter, offsets_to_run_ids(text_starts))
    spaced_runs = np.flatnonzero(is_single_letter[runs[:-1]] & (np.diff(runs) >= 3))
    begin = runs[spaced_runs]
    count = np.diff(runs)[spaced_runs]
    joined = pc.binary_join(
        to_list_array(
            counts_to_offsets(count),
            letters.take(token_ids[concat_ranges(begin, count)]),
        ),
        "",
    )
    token_ids = np.append(token_ids, len(letters) + np.arange(len(joined)))
    sentence_ids = np.append(sentence_ids, sentence_ids[begin])

    parts, part_offsets = _split_long_words(pa.concat_arrays([letters, joined]))
    words = parts.dictionary_encode()
    counts = np.diff(part_offsets)[token_ids]
    pairs = np.sort(
        np.repeat(sentence_ids, counts) << 32
        | words.indices.to_numpy()[concat_ranges(part_offsets[token_ids], counts)]
    )
    pairs = pairs[run_offsets(pairs)[:-1]]
    return Sentences(words.dictionary, pairs >> 32, pairs & (2**32 - 1), offsets)


class Landmarks:
    """Reference words for kernel evaluation, with an inverted index from subsequence to words.

    Each landmark is a single word or, if `starts` gives their start offsets in `words`, a multi-word sentence.
    """

    def __init__(self, words: pa.Array, starts: np.ndarray | None = None) -> None:
        self.words = words
        self.starts = np.arange(len(words)) if starts is None else starts
        parts = []
        for start in range(0, max(len(words), 1), _WORDS_PER_CHUNK):
            word_ids, keys, weights = _subsequence_vectors(
                words[start : start + _WORDS_PER_CHUNK]
            )
            parts.append((start + word_ids, keys, weights))
        landmark_word_ids, keys, weights = map(np.concatenate, zip(*parts))
        order = np.argsort(keys, kind="stable")
        self._landmark = landmark_word_ids[order]
        self._weight = weights[order]
        self._offsets = run_offsets(keys[order])
        self._keys = pd.Index(keys[order][self._offsets[:-1]])

    def __len__(self) -> int:
        return len(self.starts)

    def with_words(self, words: pa.Array) -> "Landmarks":
        """Return a copy with each of `words` appended as a new landmark."""
        starts = np.append(self.starts, len(self.words) + np.arange(len(words)))
        return Landmarks(pa.concat_arrays([self.words, words]), starts)

    def kernel_blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in bounded row blocks. Each landmark word contributes 0 to 1."""
        width = len(self.words)
        for start in range(0, max(len(words), 1), _WORDS_PER_CHUNK):
            chunk = words[start : start + _WORDS_PER_CHUNK]
            word_ids, keys, weights = _subsequence_vectors(chunk)
            key_indices = self._keys.get_indexer(keys)
            matched = np.flatnonzero(key_indices >= 0)
            counts = np.diff(self._offsets)[key_indices[matched]]
            postings = concat_ranges(self._offsets[key_indices[matched]], counts)
            flat_indices = (
                np.repeat(word_ids[matched] * width, counts) + self._landmark[postings]
            )
            products = np.zeros(len(chunk) * width, np.float32)
            np.add.at(
                products,
                flat_indices,
                np.repeat(weights[matched], counts) * self._weight[postings],
            )
            yield self._per_landmark(
                np.square(products, out=products).reshape(len(chunk), width)
            )

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Concatenate `kernel_blocks` into the full kernel matrix."""
        return np.concatenate(list(self.kernel_blocks(words)))

    def whitening(self) -> np.ndarray:
        """Return the Nyström map from landmark kernels to features whose dot products approximate the kernel."""
        values, vectors = np.linalg.eigh(
            self._per_landmark(self.kernel(self.words), axis=0).astype(np.float64)
        )
        return vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])

    def _per_landmark(self, per_word: np.ndarray, axis: int = 1) -> np.ndarray:
        return (
            per_word
            if len(self) == len(self.words)
            else np.add.reduceat(per_word, self.starts, axis)
        )


def _split_long_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split words into half-overlapping parts of at most `WORD_LETTERS` letters; return parts and per-word offsets."""
    lengths = pc.utf8_length(words).to_numpy()
    step = WORD_LETTERS // 2
    counts = np.maximum((lengths - 1) // step, np.minimum(lengths, 1))
    offsets = counts_to_offsets(counts)
    long_ids = np.flatnonzero(counts > 1)
    parts = [
        word[pos : pos + 2 * step]
        for word in words.take(long_ids).to_pylist()
        for pos in range(0, len(word) - step, step)
    ]
    source_indices = offsets_to_run_ids(offsets)
    source_indices[concat_ranges(offsets[long_ids], counts[long_ids])] = len(
        words
    ) + np.arange(len(parts))
    return (
        pa.concat_arrays([words, pa.array(parts, words.type)]).take(source_indices),
        offsets,
    )


def _subsequence_vectors(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's sparse unit vector as (word id, subsequence, weight), including word boundary markers."""
    padded_text = (
        "^"
        + "$^".join(words.to_numpy(zero_copy_only=False))
        + "$" * (SUBSEQUENCE_LETTERS + MAX_SKIPPED)
    )
    letters = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(np.int64) & (
        2**_LETTER_BITS - 1
    )
    offsets = counts_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    word_ids = offsets_to_run_ids(offsets)
    remaining = offsets[word_ids + 1] - np.arange(len(word_ids))

    occurrences = []
    for pattern in _SUBSEQUENCE_OFFSETS:
        packed = word_ids
        for step in pattern:
            packed = packed << _LETTER_BITS | letters[step : step + len(word_ids)]
        occurrences.append(
            packed[remaining > pattern[-1]] << _SKIP_BITS
            | pattern[-1] + 1 - SUBSEQUENCE_LETTERS
        )
    occurrences = np.sort(np.concatenate(occurrences))

    decay = (SKIP_DECAY ** np.arange(2**_SKIP_BITS)).astype(np.float32)
    run_starts = run_offsets(occurrences >> _SKIP_BITS)[:-1]
    weights = np.add.reduceat(decay[occurrences & (2**_SKIP_BITS - 1)], run_starts)
    features = occurrences[run_starts] >> _SKIP_BITS
    word_ids = features >> _KEY_BITS
    norms = np.sqrt(np.bincount(word_ids, weights * weights)).astype(np.float32)
    return word_ids, features & (2**_KEY_BITS - 1), weights / norms[word_ids]
