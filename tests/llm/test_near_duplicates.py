import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chairside.llm.embedding_dedup import (
    choose_prefix_bits,
    link_embeddings,
    link_neighbours,
    lsh_sort_keys,
)
from chairside.llm.fingerprints import fingerprint, estimate_jaccard, match_fingerprints
from chairside.llm.jaccard_join import drop_near_duplicates, jaccard_join
from chairside.llm.minhash import Banding, choose_banding
from chairside.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_multiset,
    brute_force_components,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import LARGE_DATA_CONFIG, create_df, capture_shuffles

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def ngrams(text):
    words = tuple(split_words(text))
    return {words[i : i + 5] for i in range(max(len(words) - 4, 1))} if words else set()


def jaccard(left, right):
    return len(left & right) / max(len(left | right), 1)


def expected_text_clusters(rows):
    ngram_sets = [ngrams(text) for _, text in rows]
    return brute_force_components(
        [row[0] for row in rows],
        lambda i, j: jaccard(ngram_sets[i], ngram_sets[j]) >= 0.8,
    )


def expected_vector_clusters(rows):
    def normalize(vector, label):
        if (
            label is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            return (label, len(vector)), np.array(vector) / math.hypot(*vector)
        return None

    def is_linked(left, right):
        left, right = normalized[left], normalized[right]
        return left and right and left[0] == right[0] and left[1] @ right[1] >= 0.98

    normalized = [normalize(vector, label) for _, vector, label in rows]
    components = brute_force_components([row[0] for row in rows], is_linked)
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, min_id, degree in components
    ]


def make_corpus_with_duplicates():
    base = generate_text(1, 150)
    long_text = generate_text(2, 50_000)
    chain = [generate_text(3, 200)]
    borderline = generate_text(4, 14)
    for seed in range(8):
        chain.append(replace_words(chain[-1], seed, 3))
    texts = [
        *[replace_words(base, seed, seed % 4) for seed in range(60)],
        *chain,
        *[
            long_text,
            replace_words(long_text, 1, 300),
            f"{long_text[: len(long_text) // 2]} {generate_text(5, 25_000)}",
        ],
        *[borderline, " ".join(borderline.split()[:12]), "two\twords", "words two"],
        *[generate_text(seed, 40) for seed in range(100, 120)],
    ]
    return [
        *enumerate(reversed(texts)),
        *EDGE_CASE_ROWS,
        (None, base),
        (3, base),
        *[(950, generate_text(6, 30))] * 2,
    ]


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.95), (0.9, 0.99), (1.0, 0.99)]
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    bands, rows = choose_banding(threshold, recall, 128)
    assert bands * rows <= 128
    assert (
        Banding(bands - 1, rows).recall(threshold)
        < recall
        <= Banding(bands, rows).recall(threshold)
    )
    assert Banding(128 // (rows + 1), rows + 1).recall(threshold) < recall


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.99, 8)


def test_jaccard_join_finds_all_pairs_when_groups_span_multiple_blocks(spark):
    rows = make_corpus_with_duplicates()
    with session_settings(spark, LARGE_DATA_CONFIG):
        joined_df = jaccard_join(
            with_conflicting_columns(documents(spark, rows), "class_id"),
            block_ngrams=4000,
        )
        assert as_multiset(joined_df.collect()) == as_multiset(
            expected_text_clusters(rows)
        )


def test_deduplication_keeps_one_row_per_cluster(spark):
    base = generate_text(1, 100)
    other = generate_text(2, 100)
    expected = [
        (2, replace_words(base, 1, 1)),
        (5, other),
        (5, generate_text(3, 9)),
        *EDGE_CASE_ROWS,
    ]
    df = with_conflicting_columns(
        documents(spark, [(5, base), (None, base), (5, other), (6, other), *expected])
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert as_multiset(row[:2] for row in deduplicated_df.collect()) == as_multiset(
        expected
    )


def test_fingerprints_estimate_full_text_jaccard_similarity(spark):
    base = generate_text(1, 400)
    long_text = generate_text(2, 50_000)
    pairs = [
        (base, replace_words(base, num_edits, num_edits))
        for num_edits in (0, 5, 20, 60, 4000)
    ]
    pairs += [
        (long_text, f"{long_text[: len(long_text) // 2]} {generate_text(3, 25_000)}"),
        ("a b", "a\nb"),
        ("a b", "b a"),
        ("a", None),
    ]
    df = create_df(spark, "one string, other string", pairs)
    df = df.select(*[fingerprint(name).alias(name) for name in df.columns])
    estimates = [
        row[0] for row in df.select(estimate_jaccard("one", "other")).collect()
    ]
    assert estimates == pytest.approx(
        [jaccard(ngrams(left), ngrams(right)) for left, right in pairs], abs=0.12
    )
    assert estimates[0] == 1


def test_blank_texts_share_fingerprint_and_similarity_to_null_is_null(spark):
    df = documents(spark, EDGE_CASE_ROWS[:3]).select(fingerprint("text").alias("own"))
    assert as_multiset(
        df.select("own", estimate_jaccard("own", F.lit(None))).collect()
    ) == {("f" * 1024, None): 3}


def test_stored_fingerprints_are_joined_and_verified(spark):
    rows = make_corpus_with_duplicates()
    matched_df = match_fingerprints(
        documents(spark, rows).withColumn("fingerprint", fingerprint("text"))
    )
    assert as_multiset(matched_df.collect()) == as_multiset(
        expected_text_clusters(rows)
    )


def test_matching_edge_cases_shuffles_bands_once_and_compresses_text(spark):
    base = generate_text(1, 150)
    rows = [
        (1, base),
        (1, base),
        (None, base),
        (1, generate_text(2, 40)),
        (2, replace_words(base, 1, 1)),
        *EDGE_CASE_ROWS,
        *EDGE_CASE_ROWS,
    ]
    df = documents(spark, rows).withColumn("fingerprint", fingerprint("text"))
    with session_settings(spark, LARGE_DATA_CONFIG):
        matched_df, shuffles = capture_shuffles(lambda: match_fingerprints(df))
        assert as_multiset(matched_df.collect()) == as_multiset(
            expected_text_clusters(rows)
        )
    assert sum("bands" in columns for columns, _ in shuffles) == 1
    assert not any({"band", "node"} <= columns for columns, _ in shuffles)
    (text_shuffle_plan,) = [
        plan for columns, plan in shuffles if columns == {"doc", "text_hash", "payload"}
    ]
    assert "compress(" in text_shuffle_plan


def test_embedding_clusters_match_brute_force_when_groups_exceed_window(spark):
    rng = np.random.default_rng(0)
    centroid = rng.standard_normal(16)
    scattered = rng.standard_normal((150, 16))
    arc = [
        [math.cos(step * 0.15), math.sin(step * 0.15), *[0.0] * 14]
        for step in range(12)
    ]
    vectors = [
        *(centroid + 0.13 * rng.standard_normal((80, 16))),
        *scattered,
        *(scattered[:30] * 3 + 0.1),
        *arc,
    ]
    rows = [
        (i, list(map(float, vector)), 1) for i, vector in enumerate(reversed(vectors))
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1e300, 1e300],
        [1e-300, 1e-300],
    ]
    rows += [(500 + i, vector, 1) for i, vector in enumerate(edge_cases * 2)]
    rows += [
        (600, arc[0], None),
        (601, arc[0], None),
        (602, arc[0], 2),
        (None, arc[0], 1),
        *[(603, arc[1], 3)] * 2,
    ]
    with session_settings(spark, LARGE_DATA_CONFIG):
        df = with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows), "n_links")
        linked_df = link_embeddings(df, within=["label"], window=8, block_vectors=32)
        assert as_multiset(linked_df.collect()) == as_multiset(
            expected_vector_clusters(rows)
        )


@pytest.mark.parametrize("crowds, size", [(1, 500), (8, 200)])
def test_finds_all_sparse_matches_in_dense_vector_clusters(spark, crowds, size):
    rng = np.random.default_rng(0)
    centroids = rng.choice([-1.0, 1.0], (crowds, 16)).repeat(size, axis=0)
    vectors = (centroids + 0.28 * rng.standard_normal(centroids.shape)).tolist()
    rows = [(i, vector, 1) for i, vector in enumerate(vectors)]
    rows += [(5000 + i, vector, 2) for i, vector in enumerate(vectors[:40])]
    with session_settings(spark, LARGE_DATA_CONFIG):
        linked_df = link_embeddings(
            create_df(spark, VECTORS_SCHEMA, rows),
            within=["label"],
            window=2,
            block_vectors=32,
        )
        assert as_multiset(linked_df.collect()) == as_multiset(
            expected_vector_clusters(rows)
        )


def test_lsh_prefix_length_matches_target_recall():
    assert [choose_prefix_bits(0.98, 16, recall) for recall in (0.99, 0.9999, 1)] == [
        21,
        12,
        0,
    ]
    assert [choose_prefix_bits(threshold, 16, 0.9999) for threshold in (-1, 1)] == [
        0,
        63,
    ]
    with pytest.raises(ValueError, match="recall"):
        choose_prefix_bits(0.98, 16, 1.5)


def test_sliding_windows_span_partition_boundaries(spark):
    vectors = np.random.default_rng(0).standard_normal((120, 3)).tolist()
    rows = [(bytes([i]), "all", vector) for i, vector in enumerate(vectors)]
    nodes_df = create_df(
        spark, "node binary, scope string, payload array<double>", rows
    ).withColumn("keys", lsh_sort_keys(1, 0))

    def compute_components(num_partitions):
        with session_settings(
            spark,
            LARGE_DATA_CONFIG | {"spark.sql.shuffle.partitions": str(num_partitions)},
        ):
            edges = {
                frozenset(node + root)
                for node, root in link_neighbours(nodes_df, 0.98, 1, 4).collect()
            }
        return [
            root
            for _, root, _ in brute_force_components(
                range(len(rows)), lambda *pair: set(pair) in edges
            )
        ]

    baseline = compute_components(1)
    assert 30 < len(set(baseline)) < 100
    assert compute_components(11) == compute_components(50) == baseline


def test_empty_input_returns_empty_output(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
    assert documents(spark, []).select(fingerprint("text")).collect() == []
    assert (
        link_embeddings(
            create_df(spark, VECTORS_SCHEMA, []), within=["label"]
        ).collect()
        == []
    )
