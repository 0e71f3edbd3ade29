"""A toxicity classifier: a string-kernel support vector machine over sentences, with Nyström landmarks.

A document's score is the maximum over its sentences, so one insult is not diluted by a long text. Document-level
labels are first propagated to sentences: all sentences of a clean document are clean, and a sentence of a toxic
document is toxic if it contains a word that explains the label. The SVM is then trained with hard negative mining:
each pass adds the clean sentences that the previous model scored highest.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.text import ColumnOrName
from chairside.llm.arrays import list_offsets, offsets_to_run_ids, sigmoid
from chairside.llm.examples import join_labelled_texts, sample_labels
from chairside.llm.frames import (
    apply_arrow_udf,
    checkpoint_to_scratch,
    use_small_batches,
    sanitize_utf8,
)
from chairside.llm.string_kernel import Landmarks, Sentences, split_sentences

MAX_EXAMPLES = 5_000
MAX_SENTENCES = 4_000
NUM_LANDMARKS = 384

_MINING_PASSES = 3
_ERROR_COST = 2.0
_MISSPELT_COST = 0.3
_MARGIN_TO_LOGIT = 4.0
_WORD_CACHE_SIZE = 500_000

_SENTENCES_TYPE = pa.list_(pa.string())


class ToxicityClassifier:
    """A fitted SVM. A sentence's margin is the dot product of its landmark kernels and `coefficients`, plus `bias`."""

    def __init__(
        self, landmarks: Landmarks, coefficients: np.ndarray, bias: float
    ) -> None:
        self.landmarks = landmarks
        self.coefficients = coefficients
        self.bias = bias
        self._seen = pa.array([], pa.string())
        self._seen_weights = np.zeros(0, np.float32)

    def score(self, text: ColumnOrName) -> Column:
        """Return a score from 0 to 1, at least 0.5 if any sentence is classified as toxic. Texts are never truncated.

        Null texts, empty texts and texts without letters score 0.
        """

        def toxicity(texts: pa.Array) -> pa.Array:
            sentences = split_sentences(texts)
            max_margins = np.maximum.reduceat(
                self.margins(sentences), sentences.offsets[:-1]
            )
            return pa.array(sigmoid(_MARGIN_TO_LOGIT * max_margins))

        return apply_arrow_udf(toxicity, "double", sanitize_utf8(text))

    def margins(self, sentences: Sentences) -> np.ndarray:
        """Return each sentence's margin, or negative infinity if it has no words."""
        margins = sentences.totals(self.word_weights(sentences.words)) + self.bias
        return np.where(
            np.bincount(sentences.sentence, minlength=len(margins)) > 0,
            margins,
            -np.inf,
        )

    def word_weights(self, words: pa.Array) -> np.ndarray:
        """Return each word's contribution to its sentence's margin, using a bounded per-task cache."""
        encoded = pa.concat_arrays([self._seen, words]).dictionary_encode()
        blocks = self.landmarks.kernel_blocks(encoded.dictionary[len(self._seen) :])
        weights = np.concatenate(
            [
                self._seen_weights,
                *((block * self.coefficients).sum(axis=1) for block in blocks),
            ]
        )
        result = weights[encoded.indices.to_numpy()[len(self._seen) :]]
        self._seen, self._seen_weights = (
            encoded.dictionary[:_WORD_CACHE_SIZE],
            weights[:_WORD_CACHE_SIZE],
        )
        return result


def fit_toxicity_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_sentences: int = MAX_SENTENCES,
    landmarks: int = NUM_LANDMARKS,
    seed: int = 0,
) -> ToxicityClassifier:
    """Fit on at most `max_examples` documents per class; a document may be a single sentence.

    `labels` has a `doc_id` and a `label`, 1 for toxic and 0 for clean; see `sample_labels` for invalid labels. Other
    columns are ignored. Each of a few passes collects at most `max_sentences` sentences to the driver. If no word
    distinguishes the toxic examples, or there are no toxic examples, the model classifies everything as clean. All
    distinguishing words are used: they get up to half of the `landmarks`, grouped into shared landmarks if necessary.
    """
    use_small_batches(documents.sparkSession)
    examples = join_labelled_texts(
        documents, sample_labels(labels, max_examples, per_label=True)
    )
    clean_examples = examples.filter(F.col("label") == 0)

    toxic_words = _rank_toxic_words(examples)
    count = min(len(toxic_words), max(landmarks // 2, 1))
    landmark_set = Landmarks(
        toxic_words,
        np.linspace(0, len(toxic_words), count, endpoint=False, dtype=np.int64),
    )
    model = ToxicityClassifier(
        landmark_set, np.ones(len(landmark_set), np.float32), -1.0
    )
    if not len(toxic_words):
        return model
    positives = _sample_sentences_containing(
        examples.filter(F.col("label") == 1), toxic_words, max_sentences
    )
    occurrences = positives.flatten().filter(pc.is_in(positives.flatten(), toxic_words))
    misspellings = _generate_misspellings(occurrences, np.random.default_rng(seed))

    negatives = pa.array([[]], _SENTENCES_TYPE)
    for passes_left in range(_MINING_PASSES, 0, -1):
        negatives = pa.concat_arrays(
            [negatives, _top_scoring_sentences(clean_examples, model, max_sentences)]
        )
        landmark_set = _add_hard_negative_landmarks(
            landmark_set,
            negatives,
            model,
            (landmarks - len(landmark_set)) // passes_left,
        )
        groups = [
            (positives, 1, _ERROR_COST),
            (misspellings, 1, _MISSPELT_COST),
            (negatives, -1, _ERROR_COST),
        ]
        model = train_svm(
            landmark_set,
            pa.concat_arrays([sentences for sentences, _, _ in groups]),
            np.concatenate(
                [np.full(len(sentences), target) for sentences, target, _ in groups]
            ),
            np.concatenate(
                [np.full(len(sentences), cost) for sentences, _, cost in groups]
            ),
        )
    return model


def train_svm(
    landmarks: Landmarks,
    sentences: pa.ListArray,
    targets: np.ndarray,
    costs: np.ndarray,
) -> ToxicityClassifier:
    """Train a squared-hinge SVM on the Nyström features of `sentences`, with `targets` of 1 or -1.

    Solved in the primal by Newton's method (Chapelle, "Training a support vector machine in the primal", 2007).
    """
    whitening = landmarks.whitening()
    features = np.ones((len(sentences), whitening.shape[1] + 1))
    for start in range(0, len(sentences), 128):
        batch = sentences[start : start + 128]
        membership = (
            offsets_to_run_ids(list_offsets(batch)) == np.arange(len(batch))[:, None]
        ).astype(np.float32)
        features[start : start + len(batch), :-1] = (
            membership @ landmarks.kernel(batch.flatten()) @ whitening
        )

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - targets * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        violates_margin = targets * (features @ weights) < 1
        support = features[violates_margin] * np.sqrt(costs[violates_margin, None])
        rhs = support.T @ (targets[violates_margin] * np.sqrt(costs[violates_margin]))
        step = (
            np.linalg.solve(support.T @ support + np.eye(len(weights)), rhs) - weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityClassifier(
        landmarks, (whitening @ weights[:-1]).astype(np.float32), float(weights[-1])
    )


def _rank_toxic_words(examples: DataFrame) -> pa.Array:
    """Return all words that explain the toxic labels, in descending order of attribution.

    Candidates are words that are far more common in toxic documents. A noisy-OR model then attributes each toxic label
    across its document's candidates, which filters out the ordinary words of a heavily duplicated toxic text.
    """

    def explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences = split_sentences(batch["text"])
            pairs = (
                pa.array(
                    offsets_to_run_ids(sentences.offsets)[sentences.sentence] << 32
                    | sentences.word
                )
                .unique()
                .to_numpy()
            )
            rows = batch.select(["doc_id", "label"]).take(pairs >> 32)
            yield rows.append_column("word", sentences.words.take(pairs & (2**32 - 1)))

    toxic_count, total_count = examples.agg(F.sum("label"), F.count("*")).first()
    base_rate = ((toxic_count or 0) + 1) / (total_count + 2)
    doc_words = checkpoint_to_scratch(
        examples.mapInArrow(explode_words, "doc_id long, label int, word string")
    )
    counts = doc_words.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("documents")
    )
    excess_rate = (F.col("toxic") + 2 * base_rate) / (
        F.col("documents") + 2
    ) - base_rate
    candidates = counts.filter(
        (F.col("toxic") > 1) & (excess_rate > 0.4 * (1 - base_rate))
    )
    postings = doc_words.filter(F.col("label") == 1).join(
        checkpoint_to_scratch(candidates), "word"
    )
    postings = postings.groupBy("word", "documents").agg(
        F.sort_array(F.collect_list("doc_id")).alias("ids")
    )
    postings = postings.toArrow().sort_by("word")

    doc_ids = postings["ids"].combine_chunks()
    word_indices = offsets_to_run_ids(list_offsets(doc_ids))
    doc_indices = np.unique(doc_ids.flatten().to_numpy(), return_inverse=True)[1]
    word_probs = attribution = np.full(len(postings), 0.1)
    for _ in range(50):
        doc_probs = 1 - 0.99 * np.exp(
            np.bincount(doc_indices, np.log1p(-word_probs[word_indices]))
        )
        attribution = np.bincount(
            word_indices,
            word_probs[word_indices] / doc_probs[doc_indices],
            len(postings),
        )
        word_probs = attribution / (postings["documents"].to_numpy() + 0.5)
    order = np.argsort(-attribution, kind="stable")
    return (
        postings["word"]
        .combine_chunks()
        .cast(pa.string())
        .take(order[word_probs[order] > 0.25])
    )


def _sample_sentences_containing(
    documents: DataFrame, words: pa.Array, limit: int
) -> pa.ListArray:
    """Sample up to `limit` sentences that contain any of `words`."""

    def filter_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences = split_sentences(batch["text"])
            match_counts = sentences.totals(
                pc.is_in(sentences.words, words).to_numpy(zero_copy_only=False)
            )
            yield pa.record_batch(
                {"words": sentences.spelled(np.flatnonzero(match_counts))}
            )

    candidates = documents.select("text").mapInArrow(
        filter_sentences, "words array<string>"
    )
    return _collect_top_sentences(candidates, F.xxhash64("words"), limit)


def _top_scoring_sentences(
    documents: DataFrame, model: ToxicityClassifier, limit: int
) -> pa.ListArray:
    """Return up to `limit` sentences with the highest margins under `model`."""

    def select_top_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences = split_sentences(batch["text"])
            margins = model.margins(sentences).round(3)
            top_ids = np.flatnonzero(margins >= np.sort(margins)[-limit:][0])
            yield pa.record_batch(
                {"words": sentences.spelled(top_ids), "margin": margins[top_ids]}
            )

    candidates = documents.select("text").mapInArrow(
        select_top_per_batch, "words array<string>, margin double"
    )
    return _collect_top_sentences(candidates, F.desc("margin"), limit)


def _collect_top_sentences(
    sentences: DataFrame, order: Column, limit: int
) -> pa.ListArray:
    deduplicated = sentences.withColumn("words", F.sort_array("words")).distinct()
    top_sentences = deduplicated.orderBy(order, F.xxhash64("words")).limit(limit)
    return top_sentences.toArrow()["words"].combine_chunks().cast(_SENTENCES_TYPE)


def _generate_misspellings(words: pa.Array, rng: np.random.Generator) -> pa.ListArray:
    """Return each word as a one-word sentence with a random letter inserted at a random position."""
    positions = rng.integers(1, np.maximum(pc.utf8_length(words).to_numpy(), 2))
    insertions = zip(
        words.to_pylist(),
        positions,
        rng.choice(list(string.ascii_lowercase), len(words)),
    )
    return pa.array(
        [[word[:pos] + letter + word[pos:]] for word, pos, letter in insertions],
        _SENTENCES_TYPE,
    )


def _add_hard_negative_landmarks(
    landmark_set: Landmarks,
    negatives: pa.ListArray,
    model: ToxicityClassifier,
    count: int,
) -> Landmarks:
    """Add the highest-weighted words in `negatives` as landmarks, so the next model can distinguish them."""
    candidates = negatives.flatten().unique().sort()
    candidates = candidates.filter(pc.invert(pc.is_in(candidates, landmark_set.words)))
    return landmark_set.with_words(
        candidates.take(
            np.argsort(-model.word_weights(candidates), kind="stable")[:count]
        )
    )
