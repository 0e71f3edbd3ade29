import hashlib
import itertools
import math
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chairside.llm import queries, repeats
from chairside.llm.phrase_dedup import remove_repeated_phrases
from chairside.llm.suffix_dedup import (
    DIFFERENCE_COVER,
    PERIOD,
    SuffixSorter,
    remove_repeated_bytes,
)
from chairside.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    INTERNAL_COLUMN_NAMES,
    as_multiset,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import LARGE_DATA_CONFIG, final_plan, create_df


def remove_windows(tokens, starts, length):
    """Remove the windows at `starts` and return the remaining tokens and the merged spans that were removed."""
    removed_mask = [False] * len(tokens)
    for start in starts:
        removed_mask[start : start + length] = [True] * length
    runs = [
        list(run)
        for removed, run in itertools.groupby(
            range(len(tokens)), removed_mask.__getitem__
        )
        if removed
    ]
    return [
        token for token, removed in zip(tokens, removed_mask) if not removed
    ], tuple((run[0], run[-1] + 1) for run in runs)


def bytes_by_brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        kept_bytes, spans = remove_windows(
            text,
            [
                pos
                for pos in range(len(text))
                if window_counts[text[pos : pos + length]] > 1
            ],
            length,
        )
        yield doc_id, len(text), len(text) - len(kept_bytes), spans, bytes(kept_bytes)


def phrases_by_brute_force(rows, length):
    texts = [
        (math.inf if doc_id is None else doc_id, tuple(split_words(text)))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(texts):
        for pos in range(len(words) - length + 1):
            min_rank_by_ngram.setdefault(words[pos : pos + length], rank)
    for (doc_id, _), (rank, words) in zip(rows, texts):
        starts = [
            pos
            for pos in range(len(words) - length + 1)
            if min_rank_by_ngram[words[pos : pos + length]] < rank
        ]
        kept_words, spans = remove_windows(words, starts, length)
        yield doc_id, len(words), len(words) - len(kept_words), spans, " ".join(
            kept_words
        )


def collect_results(df, size_col, kept_col):
    return as_multiset(
        (
            row.doc_id,
            row[size_col],
            row.n_removed,
            tuple(map(tuple, row.removed_spans)),
            row[kept_col],
        )
        for row in df.collect()
    )


def make_edge_case_corpus():
    passage = generate_text(1, 70)
    duplicate_text = generate_text(2, 120)
    long_text = generate_text(3, 40_000)
    exact_window = generate_text(4, 60).encode("ascii", "ignore").decode()[:200]
    short_text = generate_text(5, 12)
    texts = [
        *[
            f"{generate_text(seed, seed % 7)} {passage} {generate_text(-seed, seed % 5)}"
            for seed in range(100, 140)
        ],
        *[
            duplicate_text,
            duplicate_text,
            replace_words(duplicate_text, 1, 2),
            duplicate_text.replace(" ", "\t\n"),
        ],
        *[
            f"<{exact_window}>",
            f"[{exact_window}]",
            f"({exact_window[::-1][:199]})",
            f"{{{exact_window[::-1][:199]}}}",
        ],
        *[
            f"a {short_text} b",
            f"c {short_text} d",
            f"c {short_text} e",
            f"{generate_text(6, 50)} | {generate_text(6, 50)}",
        ],
        *[
            "z" * 200,
            "y" * 201,
            "na " * 3000,
            "na " * 20,
            "\0" * 300,
            f"é{generate_text(7, 50)}é",
            f"©{generate_text(7, 50)}è",
        ],
        *[
            long_text,
            f"{long_text[-900:]} and more",
            f"{long_text[:400]}{long_text[5000:5400]}",
        ],
    ]
    return [
        *enumerate(texts, -3),
        *EDGE_CASE_ROWS,
        (None, duplicate_text),
        (7, duplicate_text),
        *[(950, generate_text(8, 60))] * 2,
    ]


OPERATORS = {
    "bytes": (
        remove_repeated_bytes,
        bytes_by_brute_force,
        200,
        ("n_bytes", "kept_bytes"),
    ),
    "phrases": (
        remove_repeated_phrases,
        phrases_by_brute_force,
        13,
        ("n_words", "kept_text"),
    ),
}
parametrize_operators = pytest.mark.parametrize(
    "remove, brute_force, length, columns", OPERATORS.values(), ids=OPERATORS
)


def test_difference_cover_spans_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.binary(min_size=1, max_size=3), st.integers(1, 150)),
        min_size=1,
        max_size=4,
    )
)
def test_concatenated_buckets_equal_suffix_array(runs):
    text = b"".join(pattern * count for pattern, count in runs) * 2 + b"\x01"
    buckets = list(
        SuffixSorter(text, len(text)).sorted_buckets(np.arange(len(text)), size=32)
    )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@parametrize_operators
def test_edge_cases_and_skewed_anchors_match_brute_force(
    spark, remove, brute_force, length, columns
):
    rows = make_edge_case_corpus()
    input_df = with_conflicting_columns(documents(spark, rows), "N_Removed")
    with session_settings(spark, LARGE_DATA_CONFIG):
        deduped_df = remove(input_df, length, crowd_limit=3)
        assert collect_results(deduped_df, *columns) == as_multiset(
            brute_force(rows, length)
        )
    assert tuple(deduped_df.first()[2 : 2 + len(INTERNAL_COLUMN_NAMES)]) == tuple(
        INTERNAL_COLUMN_NAMES
    )


@parametrize_operators
def test_only_spans_of_skewed_anchors_are_aggregated_and_joined_back(
    spark, remove, brute_force, length, columns
):
    rare_text = generate_text(1, 60).upper()
    common_text = generate_text(2, 60)
    rows = [
        (1, rare_text),
        (1, rare_text),
        (2, f"SO {rare_text}"),
        (None, rare_text),
        *EDGE_CASE_ROWS,
    ]
    rows += [(1000 + i, common_text) for i in range(30)]
    with mock.patch.object(
        repeats, "_without_crowds", wraps=repeats._without_crowds
    ) as skew_handler_spy:
        deduped_df = remove(documents(spark, rows), length, crowd_limit=20)
    aggregated_texts = [
        row.text
        for row in skew_handler_spy.call_args.args[0]
        .select("text")
        .distinct()
        .collect()
    ]
    assert aggregated_texts and all(
        text in common_text.encode() for text in aggregated_texts
    )
    assert collect_results(deduped_df, *columns) == as_multiset(
        brute_force(rows, length)
    )


@pytest.mark.parametrize("text_type", ["string", "binary"])
def test_preserves_input_text(spark, text_type):
    # The invalid UTF-8 is synthetic test data.
    rows = [
        (1, None),
        (2, b""),
        (3, b"caf\xe9 \xff\0"),
        (None, b"na " * 50),
        *[(4, generate_text(1, 30).encode())] * 2,
    ]
    input_df = create_df(spark, "doc_id long, text binary", rows).selectExpr(
        f"CAST(text AS {text_type}) AS text", "doc_id"
    )
    deduped_df = remove_repeated_phrases(input_df)
    assert deduped_df.dtypes[:2] == input_df.dtypes
    assert as_multiset(
        deduped_df.selectExpr("doc_id", "CAST(text AS binary)").collect()
    ) == as_multiset(rows)


def test_text_is_compressed_for_shuffle_and_decompressed_only_if_selected(spark):
    with session_settings(spark, LARGE_DATA_CONFIG):
        plan = final_plan(
            remove_repeated_phrases(
                documents(spark, enumerate([generate_text(1, 30)] * 2))
            ).drop("text")
        )
    post_shuffle_plan, _, pre_shuffle_plan = plan.partition("Exchange")
    assert "compress(" in pre_shuffle_plan and "expand(" not in post_shuffle_plan


@parametrize_operators
def test_short_windows_over_small_alphabet_match_brute_force(
    spark, remove, brute_force, length, columns
):
    rng = np.random.default_rng(length)
    rows = [
        (doc_id, "".join(rng.choice(list("abc "), 20 * doc_id))) for doc_id in range(25)
    ]
    length = 9 if remove is remove_repeated_bytes else 3
    assert collect_results(
        remove(documents(spark, rows), length), *columns
    ) == as_multiset(brute_force(rows, length))


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_phrases])
def test_handles_empty_input_and_rejects_zero_window_length(spark, remove):
    assert remove(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least"):
        remove(documents(spark, []), 0)


def test_query_hashes_match_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ]
    assert as_multiset(
        queries.suffix_array_dedup(spark, small_dir).collect()
    ) == as_multiset(
        (doc_id, size, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, size, n_removed, spans, kept_bytes in bytes_by_brute_force(
            rows, 200
        )
    )
    assert as_multiset(
        queries.substring_dedup(spark, small_dir).collect()
    ) == as_multiset(
        (doc_id, size, n_removed, hashlib.sha256(kept_text.encode()).hexdigest())
        for doc_id, size, n_removed, _, kept_text in phrases_by_brute_force(rows, 13)
    )
