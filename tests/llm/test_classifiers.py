import itertools
import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chairside.llm import queries
from chairside.llm.arrays import sigmoid
from chairside.llm.examples import sample_labels
from chairside.llm.quality import fit_quality_classifier, fit_temperature
from chairside.llm.string_kernel import (
    MAX_SKIPPED,
    SKIP_DECAY,
    SUBSEQUENCE_LETTERS,
    Landmarks,
    split_sentences,
)
from chairside.llm.toxicity import NUM_LANDMARKS, fit_toxicity_classifier
from chairside.llm.word_vectors import learn_word_vectors
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, label int"

# Synthetic insults for testing.
INSULTS = ["blorvik", "snagwump", "dweezort"]


def score_texts(spark, classifier, texts):
    df = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "score", "label"
    )
    return [row[0] for row in df.select(classifier.score("text")).collect()]


def fit_on_examples(spark, fit_fn, examples):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)] + [
        (900, 1),
        (901, 0),
        (None, 1),
    ]
    df = with_conflicting_columns(
        documents(spark, rows + rows[:5] + EDGE_CASE_ROWS), "label"
    )
    return fit_fn(df, create_df(spark, LABELS_SCHEMA, labels))


def fit_on_insults(spark, num_insults):
    rng = random.Random(0)
    # Synthetic insults for testing.
    insults = [
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(num_insults)
    ]
    toxic = [
        (f"what a {insult} you are. {generate_text(seed, 5)}", 1)
        for seed, insult in enumerate(insults * 2)
    ]
    clean = [
        (f"what a {generate_text(seed, 1)} you are. {generate_text(seed + 5000, 5)}", 0)
        for seed in range(5000, 9200)
    ]
    return insults, fit_on_examples(spark, fit_toxicity_classifier, clean + toxic)


def reference_kernel(left, right):
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for indices in itertools.combinations(range(len(padded)), SUBSEQUENCE_LETTERS):
            if (
                skipped := indices[-1] - indices[0] + 1 - SUBSEQUENCE_LETTERS
            ) <= MAX_SKIPPED:
                weights["".join(padded[i] for i in indices)] += SKIP_DECAY**skipped
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    return (
        sum(
            weight * extract_features(right).get(key, 0)
            for key, weight in extract_features(left).items()
        )
        ** 2
    )


def test_sample_labels_drops_invalid_labels_and_limits_sample_size(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
        (5, 7),
        (6, 0),
    ]
    labels_df = create_df(spark, LABELS_SCHEMA, rows)
    assert sorted(sample_labels(labels_df, 10).collect()) == [(1, 1), (2, 0), (6, 0)]
    assert sorted(
        row.label for row in sample_labels(labels_df, 1, per_label=True).collect()
    ) == [0, 1]


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(spark):
    texts = [f"the {pet} sleeps" for pet in ("cat", "dog")] + [
        f"drink {drink} now" for drink in ("tea", "milk")
    ]
    df = documents(spark, list(enumerate(texts * 3)))
    vectors = learn_word_vectors(df)
    cat, dog, tea = vectors.pool(pa.array(["cat", "dog", "tea"]))[:, 4:]
    assert cat @ dog > cat @ tea + 0.3
    assert np.array_equal(vectors.vectors, learn_word_vectors(df.coalesce(1)).vectors)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal(20_000)
    assert fit_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


def test_quality_score_uses_full_text(spark):
    def generate_junk(seed, num_words):
        return generate_text(seed, num_words).replace(" ", "!!! ")

    examples = [(generate_text(seed, 30 + seed), 1) for seed in range(80)] + [
        (generate_junk(seed, seed), 0) for seed in range(20, 60)
    ]
    classifier = fit_on_examples(spark, fit_quality_classifier, examples)
    texts = [
        generate_text(500, 70),
        generate_junk(501, 50),
        f"{generate_text(502, 2000)} {generate_junk(503, 30_000)}",
        None,
        "",
        " \n",
    ]
    good_score, junk_score, junk_suffix_score, *blank_scores = score_texts(
        spark, classifier, texts
    )
    assert good_score > 0.7 and junk_score < 0.3 and junk_suffix_score < 0.3
    assert blank_scores == [0, 0, 0]


def test_kernel_matches_reference_and_nystrom_approximation():
    landmark_words = ["banana", "bandana", "señor", "xy"]
    words = ["banana", "bannana", "nana", "señora", "x", "other"]
    landmarks = Landmarks(pa.array(landmark_words))
    expected = [
        [reference_kernel(word, landmark) for landmark in landmark_words]
        for word in words
    ]
    assert landmarks.kernel(pa.array(words)) == pytest.approx(
        np.array(expected), abs=1e-5
    )
    features = landmarks.kernel(landmarks.words) @ landmarks.whitening()
    assert features @ features.T == pytest.approx(
        landmarks.kernel(landmarks.words), abs=1e-5
    )


def test_split_sentences_returns_distinct_normalized_words():
    sentences = split_sentences(pa.array(["One, one T.w-o! x y z\nend", "", "42"]))
    assert sentences.offsets.tolist() == [0, 3, 4, 5]
    sentence_words = sentences.spelled(np.arange(5)).to_pylist()
    assert list(map(sorted, sentence_words)) == [
        ["one", "two"],
        ["x", "xyz", "y", "z"],
        ["end"],
        [],
        [],
    ]


def test_detects_obfuscated_insults_anywhere_in_text(spark):
    rng = random.Random(0)
    toxic = [
        (
            f"{generate_text(seed, 20)} {rng.choice(INSULTS)} {generate_text(1000 + seed, 20)}.",
            1,
        )
        for seed in range(60)
    ]
    classifier = fit_on_examples(
        spark,
        fit_toxicity_classifier,
        toxic + [(generate_text(seed, 40), 0) for seed in range(100, 300)],
    )
    obfuscated = [
        "BLORVIK!",
        "b.l.o.r.v.i.k",
        "s n a g w u m p",
        "snaggwump",
        "dwee-zort",
        "dweexzort",
        "blor4vik",
    ]
    long_text = generate_text(400, 30_000)
    toxic_scores = score_texts(
        spark,
        classifier,
        [*(f"what a {word} you are" for word in obfuscated), f"{long_text} snagwump"],
    )
    assert min(toxic_scores) >= 0.5
    *clean_scores, null_score, empty_score = score_texts(
        spark, classifier, [long_text, "a snag in the work", None, ""]
    )
    assert max(clean_scores) < 0.5 and null_score == empty_score == 0


def test_detects_all_insults_when_they_exceed_their_landmark_budget(spark):
    insults, classifier = fit_on_insults(spark, 300)
    assert (
        min(
            score_texts(
                spark, classifier, [f"what a {insult} you are" for insult in insults]
            )
        )
        >= 0.5
    )
    assert (
        max(
            score_texts(
                spark,
                classifier,
                ["what a friend you are", generate_text(20_000, 5000)],
            )
        )
        < 0.5
    )


def test_model_covers_thousands_of_insults_with_bounded_size(spark):
    insults, classifier = fit_on_insults(spark, 2100)
    assert set(insults) <= set(classifier.landmarks.words.to_pylist())
    assert len(classifier.coefficients) <= NUM_LANDMARKS


def test_classifiers_are_neutral_without_training_data(spark):
    empty_docs_df = documents(spark, [])
    empty_labels_df = create_df(spark, LABELS_SCHEMA, [])
    assert score_texts(
        spark,
        fit_quality_classifier(empty_docs_df, empty_labels_df),
        ["some words", None],
    ) == [0.5, 0]
    assert (
        max(
            score_texts(
                spark,
                fit_toxicity_classifier(empty_docs_df, empty_labels_df),
                ["some words", None],
            )
        )
        < 0.5
    )


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.quality_scores, "quality", 2, 4),
        (queries.toxicity_scores, "toxic", 0, 5),
    ],
)
def test_classifiers_meet_recall_targets_on_held_out_documents(
    spark, sample_dir, query, label, fold, folds
):
    scored = (
        query(spark, sample_dir)
        .join(queries.read_input(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in scored
    )
    recalls = [
        np.mean(
            [row.predicted == y for row in scored if row.held_out and row[label] == y]
        )
        for y in (0, 1)
    ]
    assert min(recalls) > 0.8 and max(recalls) > 0.95
