"""Byte-pair encoding and decoding of documents, using a BPE vocabulary file with an end-of-word suffix.

Each batch of texts is reduced to its distinct words. Short words are merged in contiguous arrays: one row of tokens
and one row of merge ranks for adjacent pairs. Each step finds the lowest rank, merges that pair and recomputes the two
neighbouring ranks. Steps are vectorised: all words with the same number of tokens left are processed as one matrix.
"""

import heapq
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from tokenizers import Regex, Tokenizer, pre_tokenizers

from chairside.functions.text import ColumnOrName
from chairside.llm.arrays import to_list_array, list_offsets, counts_to_offsets
from chairside.llm.frames import apply_arrow_udf, sanitize_utf8

# Scanning is quadratic in word length, so longer words keep their merge ranks in a heap.
SHORT_WORD_BYTES = 128

# Byte-level vocabularies map printable bytes to themselves and all other bytes to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CHAR = [
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]


class MergeTable:
    """Stores a vocabulary's BPE merge rules and applies them to words."""

    def __init__(
        self, vocab: dict[str, int], merges: list[list[str]], end_of_word_suffix: str
    ) -> None:
        self._inner = np.array([vocab[char] for char in _BYTE_TO_CHAR], np.int32)
        self._final = np.array(
            [vocab[char + end_of_word_suffix] for char in _BYTE_TO_CHAR], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        lengths = pc.binary_length(words).to_numpy()
        offsets = counts_to_offsets(lengths)
        joined = pc.binary_join(to_list_array(np.array([0, len(words)]), words), "")
        data = np.frombuffer(joined[0].as_buffer(), np.uint8)
        ids = self._inner[data]
        ids[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]

        # Each word's token ids are written within its byte range; unused positions remain -1.
        result = np.full(len(ids), -1, np.int32)
        is_short = lengths <= SHORT_WORD_BYTES
        self._merge_by_scanning(ids, offsets[:-1][is_short], lengths[is_short], result)
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            result[start:end] = self._merge_by_heap(ids[start:end].tolist())
        return to_list_array(
            counts_to_offsets(result >= 0)[offsets], result[result >= 0]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair. Pairs with no merge rule get the maximum uint32 value."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_by_scanning(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        result: np.ndarray,
    ) -> None:
        max_len = lengths.max(initial=1)
        offsets = starts[:0]
        tokens = np.zeros((0, max_len), np.int32)
        ranks = np.zeros((0, max_len - 1), np.uint32)
        for width in range(max_len, 1, -1):
            new_offsets = starts[lengths == width]
            new_tokens = ids[new_offsets[:, None] + np.arange(width)]
            offsets = np.concatenate([offsets, new_offsets])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(ranks)), merge_pos]
            can_merge = min_rank < len(self._merged)
            result[offsets[~can_merge, None] + np.arange(width)] = tokens[~can_merge]

            keep_mask = (np.arange(width) != merge_pos[:, None]) & can_merge[:, None]
            offsets = offsets[can_merge]
            merge_pos = merge_pos[can_merge]
            merged_ids = self._merged[min_rank[can_merge]]
            tokens = tokens[keep_mask].reshape(len(offsets), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(offsets), width - 2)
            tokens[np.arange(len(offsets)), merge_pos] = merged_ids
            for neighbour in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((neighbour >= 0) & (neighbour < width - 2))
                cols = neighbour[rows]
                ranks[rows, cols] = self._ranks(
                    tokens[rows, cols], tokens[rows, cols + 1]
                )
        result[offsets] = tokens[:, 0]
        result[starts[lengths == 1]] = ids[starts[lengths == 1]]

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        """Apply the merge rules to one long word using a min-heap. Positions freed by a merge are set to -1."""
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_pair(pos: int) -> None:
            if (
                pos >= 0
                and next_pos[pos] < end
                and (pair := tokens[pos] << 32 | tokens[next_pos[pos]]) in self._pairs
            ):
                heapq.heappush(heap, (self._pairs.get_loc(pair), pos, pair))

        for pos in range(end):
            push_pair(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if (
                next_pos[pos] < end
                and pair == tokens[pos] << 32 | tokens[next_pos[pos]]
            ):
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return tokens


class BpeTokenizer:
    """A tokenizer that matches the `tokenizers` library on the same file, without adding or skipping special tokens.

    The file must define a BPE model with an end-of-word suffix, NFC and lowercase normalisation, and a split pattern
    that drops whitespace. `tokenizers` is only used to normalise and split non-Latin text, where Unicode versions
    differ.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        steps = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", ())
        ]
        if (
            not model.get("end_of_word_suffix")
            or steps != ["NFC", "Replace", "Lowercase"]
            or config["decoder"]
        ):
            raise ValueError(f"{path} is not a lower-casing BPE with word ends")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(model["vocab"], merges, model["end_of_word_suffix"])
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._specials).items()
        }
        self._spellings = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        self._pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._splitter = pre_tokenizers.Split(
            Regex(self._pattern), "removed", invert=True
        )
        normalizer_config = {
            "normalizer": config["normalizer"],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._normalizer = Tokenizer.from_str(json.dumps(normalizer_config)).normalizer

    def encode(self, text: ColumnOrName) -> Column:
        """Encode a text column as token ids, without truncation. Null, empty and blank texts give an empty array.

        Special token strings in the text are encoded as those tokens. Invalid UTF-8 is replaced with U+FFFD.
        """
        return apply_arrow_udf(self.encode_batch, "array<int>", sanitize_utf8(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode ids to space-separated tokens, skipping null and unknown ids. A null array is treated as empty."""
        return apply_arrow_udf(self.decode_batch, "string", ids)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow batch on an executor, processing each distinct whitespace-delimited chunk and word once."""
        chunk_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        chunks = chunk_lists.flatten().dictionary_encode()
        word_lists = self._split(chunks.dictionary)
        special_tokens = pa.array(list(self._specials), pa.string())
        words = pa.concat_arrays(
            [special_tokens, word_lists.flatten()]
        ).dictionary_encode()

        special_ids = pa.array(
            [[token_id] for token_id in self._specials.values()], pa.list_(pa.int32())
        )
        word_ids = pa.concat_arrays(
            [special_ids, self._merges.encode(words.dictionary[len(special_tokens) :])]
        )
        chunk_ids = _concat_by_group(
            word_ids.take(words.indices[len(special_tokens) :]), word_lists
        )
        return _concat_by_group(chunk_ids.take(chunks.indices), chunk_lists)

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode an Arrow batch of token id lists on an executor."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        known = tokens.is_valid().to_numpy(zero_copy_only=False)
        return pc.binary_join(
            to_list_array(
                counts_to_offsets(known)[list_offsets(id_lists)], tokens.drop_null()
            ),
            " ",
        )

    def _split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words and special tokens. Latin text is already NFC and is split in a single pass."""
        fallback_pattern = "|".join(
            [r"[^\x00-\x{24F}]", *(rf"\Q{token}\E" for token in self._specials)]
        )
        needs_fallback = pc.match_substring_regex(chunks, fallback_pattern).to_numpy(
            zero_copy_only=False
        )

        latin_text = "\n".join(
            [*chunks.filter(~needs_fallback).to_numpy(zero_copy_only=False), ""]
        ).lower()
        matches = pa.array(
            regex.findall(f"{self._pattern}|\n", latin_text), pa.string()
        )
        is_word = pc.not_equal(matches, "\n").to_numpy(zero_copy_only=False)
        latin_words = to_list_array(
            np.append(0, np.cumsum(is_word)[~is_word]), matches.filter(is_word)
        )

        fallback_words = pa.array(
            map(self._split_one, chunks.filter(needs_fallback).to_pylist()),
            latin_words.type,
        )
        indices = (
            np.where(
                needs_fallback,
                len(latin_words) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            )
            - 1
        )
        return pa.concat_arrays([latin_words, fallback_words]).take(indices)

    def _split_one(self, chunk: str) -> list[str]:
        pieces, words = [chunk], []
        for token in self._specials:
            pieces = [
                part
                for piece in pieces
                for part in piece.replace(token, f" {token} ").split(" ")
            ]
        for piece in pieces:
            if piece in self._specials:
                words.append(piece)
            else:
                words += [
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(piece)
                    )
                ]
        return words


def _concat_by_group(lists: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate `lists` into one list per group. `lists` has one entry per element of `groups.flatten()`."""
    return to_list_array(list_offsets(lists)[list_offsets(groups)], lists.flatten())
