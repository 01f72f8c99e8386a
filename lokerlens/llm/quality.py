"""A quality classifier: a calibrated two-layer network over pooled random-indexing word vectors.

The word vectors are learned from the whole corpus. The network is fitted on a bounded sample of the
labelled documents and calibrated by temperature scaling on out-of-fold predictions. Scoring is a
single pass over the texts without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lokerlens.llm.batches import to_list_array
from lokerlens.llm.documents import normalized_text
from lokerlens.llm.training import adam_optimize, labelled_sample, prior_logit, sigmoid
from lokerlens.llm.word_vectors import train_word_vectors, pool_word_vectors

MAX_EXAMPLES = 20_000
KEEP_THRESHOLD = 0.5

_HIDDEN_UNITS = 48
_TRAINING_STEPS = 600
_BATCH_SIZE = 256
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-3
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardized inputs, one ReLU hidden layer and one output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardized inputs, hidden activations and logits."""
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1."""
        return self.layers(features)[-1]


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. Its size depends only on the shape of its word vector matrix."""

    vectors: np.ndarray
    network: Network
    temperature: float

    def score(self) -> Column:
        """Return the probability that ``text`` is high quality. Null is scored as empty text."""

        def quality_score(texts: pa.Array) -> pa.Array:
            logits = self.network.logits(_extract_features(texts, self.vectors))
            return pa.array(sigmoid(logits / self.temperature).round(9))

        return arrow_udf(quality_score, "double")(normalized_text())


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train word vectors on all ``docs`` and the network on up to ``max_examples`` labelled ones.

    ``labels`` has ``doc_id`` and ``label`` (1 is high quality). With fewer than two classes, every
    text is scored as the smoothed positive rate, which is 0.5 when there are no examples.
    """
    vectors = train_word_vectors(docs)
    n_features = 2 * vectors.shape[1] + 1

    def pooled_vectors(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _extract_features(texts, vectors).ravel(),
            np.arange(len(texts) + 1) * n_features,
        )

    features_udf = arrow_udf(pooled_vectors, "array<float>")
    feature_rows, targets = labelled_sample(docs, labels, features_udf, max_examples)
    features = (
        feature_rows.flatten().to_numpy().reshape(-1, n_features).astype(np.float64)
    )
    return QualityModel(
        vectors,
        fit_network(features, targets),
        _cross_validate_temperature(features, targets),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, keeping all columns."""
    return docs.filter(model.score() >= threshold)


def fit_network(features: np.ndarray, targets: np.ndarray) -> Network:
    """Minimize cross-entropy with mini-batch Adam. Training is deterministic for a given input."""
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    is_trainable = _has_both_classes(targets)
    network = Network(
        centre=features.mean(axis=0) if is_trainable else np.zeros(n_features),
        spread=features.std(axis=0) + 1e-6 if is_trainable else np.ones(n_features),
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS)),
        hidden_bias=np.zeros(_HIDDEN_UNITS),
        output_weights=np.zeros(_HIDDEN_UNITS),
        output_bias=np.array([prior_logit(targets)]),
    )
    hidden_weights = network.hidden_weights
    output_weights = network.output_weights

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(targets), size=_BATCH_SIZE)
        inputs, hidden, logits = network.layers(features[batch_indices])
        logit_grad = (sigmoid(logits) - targets[batch_indices]) / _BATCH_SIZE
        hidden_grad = np.outer(logit_grad, output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_grad + _WEIGHT_DECAY * hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + _WEIGHT_DECAY * output_weights,
            logit_grad.sum(keepdims=True),
        ]

    if is_trainable:
        parameters = [
            hidden_weights,
            network.hidden_bias,
            output_weights,
            network.output_bias,
        ]
        adam_optimize(parameters, compute_gradients, _TRAINING_STEPS, _LEARNING_RATE)
    return network


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the temperature that minimizes cross-entropy against smoothed targets.

    Label smoothing with one pseudo-count per class prevents overconfidence on an error-free sample.
    """
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    smoothed_targets = np.where(
        targets > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return float(
            (np.logaddexp(0, scaled_logits) - smoothed_targets * scaled_logits).sum()
        )

    return float(min(np.geomspace(1 / 8, 16, 141), key=loss))


def _extract_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return the pooled word vectors plus a length-based proxy for their standard error."""
    uncertainty = (
        pc.binary_length(pc.utf8_trim_whitespace(texts)).to_numpy() + 16
    ) ** -0.5
    return np.column_stack(
        [pool_word_vectors(texts, vectors), uncertainty.astype(np.float32)]
    )


def _cross_validate_temperature(features: np.ndarray, targets: np.ndarray) -> float:
    """Fit the temperature on out-of-fold logits from k-fold cross-validation."""
    if not _has_both_classes(targets):
        return 1.0
    logits = np.zeros(len(targets))
    for fold in range(_CALIBRATION_FOLDS):
        held_out = np.arange(len(targets)) % _CALIBRATION_FOLDS == fold
        logits[held_out] = fit_network(features[~held_out], targets[~held_out]).logits(
            features[held_out]
        )
    return fit_temperature(logits, targets)


def _has_both_classes(targets: np.ndarray) -> bool:
    return 0 < targets.sum() < len(targets)
