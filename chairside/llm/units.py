"""Byte-level and word-level views of a batch of texts, with 64-bit n-gram hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chairside.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
)

_NOTHING = pa.scalar(b"", pa.large_binary())
_SPACE = pa.scalar(b" ", pa.large_binary())

# Byte class lookup: 0 for whitespace, 1 for a letter, a digit or part of a non-ASCII character, 2 for a symbol.
_BYTE_CLASS = bytes(
    0 if byte in b" \t\n\v\f\r" else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)


class Bytes:
    """The concatenated UTF-8 bytes of a batch of texts. Text `i` spans `offsets[i]` to `offsets[i + 1]`."""

    SHORTEST_GRAM = 8

    def __init__(self, texts: pa.Array) -> None:
        self._data, self.offsets = _flatten(texts)
        self._eights = _sliding_uint64_view(self._data)

    def grams(self, length: int, begin: int, end: int) -> np.ndarray:
        """Hash the n-gram of `length` bytes starting at each position from `begin` to `end`."""
        return _extend_hashes(
            mix64(self._eights[begin : end + length - 8].copy()), 8, length
        )

    def excerpts(
        self, begins: np.ndarray, ends: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Extract byte ranges as binary texts; text `i` concatenates ranges `offsets[i]` to `offsets[i + 1]`."""
        data = self._data.tobytes()
        parts = pa.array(
            [data[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())],
            pa.large_binary(),
        )
        return pc.binary_join(to_list_array(offsets, parts), _NOTHING).cast(pa.binary())


class Words:
    """The words of a batch of texts, split on ASCII whitespace and indexed consecutively across the batch."""

    SHORTEST_GRAM = 1

    def __init__(self, texts: pa.Array) -> None:
        data, text_starts = _flatten(_with_trailing_space(texts))
        is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.offsets = np.searchsorted(boundaries[::2], text_starts)
        self.hashes = _hash_spans(data, boundaries[::2], boundaries[1::2])
        buffers = [
            None,
            pa.py_buffer(np.append(boundaries, len(data))),
            pa.py_buffer(data),
        ]
        self._words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries), buffers
        )

    def grams(self, length: int, begin: int, end: int) -> np.ndarray:
        """Hash the n-gram of `length` words starting at each position from `begin` to `end`."""
        return _extend_hashes(self.hashes[begin : end + length - 1], 1, length)

    def excerpts(
        self, begins: np.ndarray, ends: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Like `Bytes.excerpts`, with words joined by single spaces."""
        words = self._words_and_gaps.take(2 * concat_ranges(begins, ends - begins))
        return pc.binary_join(
            to_list_array(counts_to_offsets(ends - begins)[offsets], words), _SPACE
        ).cast(pa.binary())


def hash_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of `length` consecutive words; return the hashes and per-text offsets.

    A shorter text yields one shingle of all its words, and a text without words yields none.
    """
    words = Words(texts)
    counts = np.diff(words.offsets)
    starts = counts_to_offsets(counts + length)
    padded = np.zeros(starts[-1] + length, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = words.hashes
    counts = np.maximum(counts - length + 1, np.minimum(counts, 1))
    return _extend_hashes(padded, 1, length)[
        concat_ranges(starts[:-1], counts)
    ], counts_to_offsets(counts)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every token (a run of alphanumerics or a run of symbols); return the hashes and per-text offsets."""
    data, text_starts = _flatten(_with_trailing_space(texts))
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS), np.uint8)
    runs = run_offsets(classes)
    token_runs = np.flatnonzero(classes[runs[:-1]])
    return _hash_spans(data, runs[token_runs], runs[token_runs + 1]), np.searchsorted(
        runs[token_runs], text_starts
    )


def _flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary()).fill_null(_NOTHING)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _with_trailing_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(texts.cast(pa.large_binary()), _NOTHING, _SPACE)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges as the sum of their 8-byte chunks, each mixed with its distance from the range's end."""
    uint64_view = _sliding_uint64_view(data)

    def hash_chunks(chunk_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        remaining = (span_ends - chunk_starts).astype(np.uint64)
        return mix64(
            mix64(
                mix64(uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining
            )
        )

    hashes = hash_chunks(begins, ends)
    long_spans = np.flatnonzero(ends - begins > 8)
    extra_chunks = (ends[long_spans] - begins[long_spans] - 1) // 8
    chunk_starts = np.repeat(begins[long_spans], extra_chunks) + 8 * concat_ranges(
        np.ones_like(extra_chunks), extra_chunks
    )
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(chunk_starts, np.repeat(ends[long_spans], extra_chunks)),
        counts_to_offsets(extra_chunks)[:-1],
    )
    return hashes


def _extend_hashes(hashes: np.ndarray, current_length: int, length: int) -> np.ndarray:
    """Extend the n-gram hash at each position from `current_length` to `length` units by repeated doubling."""
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes[:-step] + np.uint64(current_length)) + hashes[step:]
        current_length += step
    return mix64(hashes)
