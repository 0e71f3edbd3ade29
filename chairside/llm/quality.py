"""Quality classifier using pooled random-indexing word vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from chairside.functions.text import ColumnOrName
from chairside.llm.arrays import matrix_to_list_array, sigmoid
from chairside.llm.examples import join_labelled_texts, sample_labels
from chairside.llm.frames import apply_arrow_udf
from chairside.llm.word_vectors import (
    POOLED_STATISTICS,
    WordVectors,
    learn_word_vectors,
)

MAX_EXAMPLES = 20_000
HIDDEN_UNITS = 32

_STEPS = 1500
_BATCH = 256
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-3
_CALIBRATION_FOLDS = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 121)


@dataclass(frozen=True)
class Network:
    """A feed-forward network with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1 for each row."""
        hidden_weights, hidden_bias, weights, bias = self.layers
        return (
            np.maximum(
                (features - self.centre) / self.scale @ hidden_weights + hidden_bias, 0
            )
            @ weights
            + bias
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier. Model size (8 MB by default) depends on its hyperparameters, not on the corpus."""

    word_vectors: WordVectors
    network: Network
    temperature: float

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability of label 1 for the full, untruncated text. Null, empty and blank texts score 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = self.word_vectors.pool(texts)
            return pa.array(
                sigmoid(self.network.logits(features) / self.temperature)
                * features.any(axis=1)
            )

        return apply_arrow_udf(score_batch, "double", text)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityClassifier:
    """Learn word vectors from all `documents`, then train the network on at most `max_examples` of the `labels`.

    `labels` has a `doc_id` and a `label` (1 for good, 0 for bad); see `sample_labels` for edge cases. Other columns
    are ignored. Examples are collected to the driver only as pooled vectors, and 20% of them are held out to
    calibrate the temperature. With no examples, every text that contains words scores 0.5.
    """
    word_vectors = learn_word_vectors(documents, seed=seed)
    features, targets = _collect_pooled_vectors(
        join_labelled_texts(documents, sample_labels(labels, max_examples)),
        word_vectors,
    )
    # Arrow would otherwise retain the memory from both collects for the lifetime of the application.
    pa.default_memory_pool().release_unused()

    rng = np.random.default_rng(seed)
    calibration_mask = (
        rng.permutation(len(targets)) % _CALIBRATION_FOLDS == _CALIBRATION_FOLDS - 1
    )
    network = train_network(
        features[~calibration_mask], targets[~calibration_mask], rng
    )
    temperature = fit_temperature(
        network.logits(features[calibration_mask]), targets[calibration_mask]
    )
    return QualityClassifier(word_vectors, network, temperature)


def train_network(
    features: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> Network:
    """Minimise the log loss with Adam on mini-batches."""
    n_features = features.shape[1]
    hidden_weights = rng.standard_normal((n_features, HIDDEN_UNITS)) / np.sqrt(
        n_features
    )
    hidden_bias = np.zeros(HIDDEN_UNITS)
    weights = np.zeros(HIDDEN_UNITS)
    bias = np.zeros(1)
    params = (hidden_weights, hidden_bias, weights, bias)
    if not len(features):
        return Network(np.zeros(n_features), np.ones(n_features), params)

    # Scale the mean word vector as a whole, so that its many dimensions do not dominate the few pooled statistics.
    centre = features.mean(axis=0)
    scale = features.std(axis=0)
    scale[POOLED_STATISTICS:] = np.linalg.norm(scale[POOLED_STATISTICS:]) / 2
    scale[scale < 1e-6] = 1

    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(features), size=_BATCH)
        inputs = (features[batch_indices] - centre) / scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        error = (sigmoid(hidden @ weights + bias) - targets[batch_indices]) / _BATCH
        hidden_error = np.outer(error, weights) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * weights,
            error.sum(keepdims=True),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, params)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search for the temperature that minimises the log loss, or return 1 if there are no examples.

    Labels are Laplace-smoothed; otherwise a perfectly classified sample would push probabilities towards 0 and 1.
    """
    if not len(targets):
        return 1.0
    smoothing = 1 / (len(targets) + 2)
    smoothed_targets = np.where(targets == 1, 1 - smoothing, smoothing)
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - smoothed_targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _collect_pooled_vectors(
    examples: DataFrame, word_vectors: WordVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Collect pooled vectors and labels to the driver, sorted by `doc_id`. `examples` must be bounded in size."""

    def pool_batch(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(word_vectors.pool(texts).astype(np.float32))

    pooled = examples.select(
        "doc_id",
        "label",
        apply_arrow_udf(pool_batch, "array<float>", "text").alias("features"),
    )
    pooled = pooled.toArrow().sort_by("doc_id")
    n_features = POOLED_STATISTICS + word_vectors.vectors.shape[1]
    return (
        pooled["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features),
        pooled["label"].to_numpy(),
    )
