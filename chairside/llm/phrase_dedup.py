"""Deduplicate passages that already appear in an earlier document, using sharded Aho-Corasick automata.

The repeated phrases of a large corpus do not fit in one automaton, and scanning every document against every shard
would take quadratic time. Instead, each document segment is routed to the only shard that can contain its phrases
(see `repeats`). Each shard verifies by exact comparison which phrases repeat across documents, compiles them into an
automaton, and uses it to find all their occurrences.
"""

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.arrays import list_offsets, counts_to_offsets, concat_ranges
from chairside.llm.frames import unpack_documents
from chairside.llm.repeats import HOT_ANCHOR_THRESHOLD, RepeatSearch, remove_repeats
from chairside.llm.units import Words

# An automaton scans a state's transitions linearly, so many small automata are faster than a few large ones.
SHARD_BYTES = 2**15

# Each distinct word in a shard is encoded as one character, using the million code points above the surrogates.
_FIRST_CODE_POINT = 0x10000
_SEPARATOR = ord("\n")


def remove_repeated_phrases(
    documents: DataFrame, min_words: int = 13, crowd_limit: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every run of `min_words` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Adds `n_words`, `n_removed`, the merged `removed_spans`
    (`begin` and `end` as zero-based word offsets) and `kept_text`, the remaining words joined by single spaces.
    Input columns with these names are overwritten.

    Returns one row per input row. Rows with the same id are not deduplicated against each other, and null ids sort
    last. Nothing is removed from texts that are null, empty or shorter than `min_words`. Long texts are not
    truncated. `crowd_limit` affects only the query plan, not the result.
    """
    search = RepeatSearch(
        Words, min_words, max(1, min_words // 2), SHARD_BYTES, crowd_limit
    )
    output_names = {
        "units": "n_words",
        "removed": "n_removed",
        "spans": "removed_spans",
        "kept": "kept_text",
    }
    deduplicated = remove_repeats(
        documents, search, partial(_locate_phrases, length=min_words)
    )
    deduplicated = deduplicated.withColumn("kept", F.col("kept").cast("string"))
    return unpack_documents(
        deduplicated.withColumnsRenamed(output_names), output_names.values()
    )


def _locate_phrases(
    shard: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = pc.split_pattern(shard["text"], b" ")
    word_counts = np.diff(list_offsets(words))
    offsets = counts_to_offsets(word_counts + 1)
    code_points = np.full(offsets[-1], _SEPARATOR, "<u4")
    code_points[concat_ranges(offsets[:-1], word_counts)] = (
        words.flatten().dictionary_encode().indices.to_numpy() + _FIRST_CODE_POINT
    )

    windows = np.ndarray(
        len(code_points) - length, f"<U{length}", code_points, strides=(4,)
    )
    window_counts = word_counts - length + 1
    phrases, first_doc = _verify_repeated_phrases(
        windows[concat_ranges(offsets[:-1], window_counts)],
        *(
            np.repeat(shard[name].to_numpy(), window_counts)
            for name in ("first_doc", "last_doc")
        ),
    )
    matches = (
        list(_build_automaton(phrases).iter(code_points.tobytes().decode("utf-32-le")))
        if len(phrases)
        else []
    )
    match_ends, phrase_ids = np.array(matches, np.int64).reshape(-1, 2).T
    segment_ids = np.searchsorted(offsets, match_ends, "right") - 1
    return (
        segment_ids,
        match_ends - length + 1 - offsets[segment_ids],
        first_doc[phrase_ids],
    )


def _verify_repeated_phrases(
    windows: np.ndarray, first_doc: np.ndarray, last_doc: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct phrases that appear in multiple documents, and the smallest document id for each."""
    phrases, first_indices, phrase_ids = np.unique(
        windows, return_index=True, return_inverse=True
    )
    min_doc = first_doc[first_indices]
    max_doc = last_doc[first_indices]
    np.minimum.at(min_doc, phrase_ids, first_doc)
    np.maximum.at(max_doc, phrase_ids, last_doc)
    return phrases[min_doc < max_doc], min_doc[min_doc < max_doc]


def _build_automaton(phrases: np.ndarray) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_id, phrase in enumerate(phrases.tolist()):
        automaton.add_word(phrase, phrase_id)
    automaton.make_automaton()
    return automaton
