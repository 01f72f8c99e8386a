"""A toxicity classifier that deobfuscates words before scoring them.

A few words can make a document toxic regardless of its length. Each distinct word in the
deobfuscated text therefore gets a probability from a linear model over its hashed stems and
character n-grams. Their sum is the document's *evidence*, the expected number of toxic words, and
the score increases with it. Training needs only document-level labels and learns which words
explain them. There is no built-in word list.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lokerlens.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    run_start_mask,
    owners,
    concat_ranges,
    split_by_text_size,
)
from lokerlens.llm.deobfuscation import CharacterModel, train_character_model
from lokerlens.llm.documents import normalized_text
from lokerlens.llm.training import adam_optimize, labelled_sample, sigmoid
from lokerlens.llm.words import (
    ALPHANUMERIC,
    leading_bytes,
    mix64,
    span_hashes,
    split_words,
)

MAX_EXAMPLES = 10_000
TOXICITY_THRESHOLD = 0.7

_FEATURE_BITS = 20
_STEM_BYTES = range(4, 9)
_NGRAM_BYTES = 6
_WORDS_PER_BATCH = 1 << 16
_TRAINING_STEPS = 80
_LEARNING_RATE = 0.3
_L2_PENALTY = 0.1

# The odds that a document is toxic are (evidence / _EVIDENCE_MIDPOINT) ** _STEEPNESS.
_EVIDENCE_MIDPOINT = 0.7
_STEEPNESS = 3
_MIN_EVIDENCE = 0.05

# Fraction of training documents assumed to be labelled toxic despite having no toxic words.
_LABEL_NOISE = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """A trained, fixed-size classifier with a character model and one weight per hashed feature."""

    characters: CharacterModel
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Texts without words score close to 0."""
        evidence = np.zeros(len(texts))
        for start, stop in split_by_text_size(texts):
            vocab, word_indices, doc_indices = _distinct_words(
                self.characters, texts[start:stop]
            )
            word_probs = _word_probabilities(
                self.weights, self.bias, *_hash_features(vocab)
            )
            evidence[start:stop] = np.bincount(
                doc_indices, word_probs[word_indices], stop - start
            )
        return _document_probabilities(evidence + _MIN_EVIDENCE)

    def score(self) -> Column:
        """Return the toxicity probability of the ``text`` column, treating null as empty text."""

        def toxicity_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts).round(9))

        return arrow_udf(toxicity_score, "double")(normalized_text())


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the weights on up to ``max_examples`` of them.

    ``labels`` has ``doc_id`` and ``label`` columns (1 is toxic). If no toxic example contains any
    words, every text gets the same score as an empty one.
    """
    char_model = train_character_model(docs)

    def restore_words(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.list_(pa.string()))]
        for start, stop in split_by_text_size(texts):
            vocab, word_indices, doc_indices = _distinct_words(
                char_model, texts[start:stop]
            )
            n_words = np.bincount(doc_indices, minlength=stop - start)
            chunks.append(
                to_list_array(vocab.take(word_indices), lengths_to_offsets(n_words))
            )
        return pa.concat_arrays(chunks)

    words_udf = arrow_udf(restore_words, "array<string>")
    return ToxicityModel(
        char_model, *_fit(*labelled_sample(docs, labels, words_udf, max_examples))
    )


def _fit(word_lists: pa.Array, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by minimizing document-level cross-entropy with an L2 penalty."""
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    doc_indices = word_lists.value_parent_indices().to_numpy()
    if not targets[doc_indices].any():
        return weights, -np.inf
    encoded = word_lists.flatten().dictionary_encode()
    word_indices = encoded.indices.to_numpy().astype(np.int64)
    features, feature_words = _hash_features(encoded.dictionary)
    bias = np.array([np.log(0.6 * len(targets) / len(word_indices))])

    def compute_gradients() -> list[np.ndarray]:
        word_probs = _word_probabilities(weights, bias[0], features, feature_words)
        evidence = (
            np.bincount(doc_indices, word_probs[word_indices], len(targets))
            + _MIN_EVIDENCE
        )
        doc_probs = _document_probabilities(evidence)
        posterior = (
            targets * doc_probs / (_LABEL_NOISE + (1 - _LABEL_NOISE) * doc_probs)
        )
        doc_grad = (doc_probs - posterior) * _STEEPNESS / evidence
        word_grad = (
            word_probs
            * (1 - word_probs)
            * np.bincount(word_indices, doc_grad[doc_indices])
        )
        weight_grad = np.bincount(features, word_grad[feature_words], len(weights))
        return [
            weight_grad.astype(np.float32) + _L2_PENALTY * weights,
            word_grad.sum(keepdims=True),
        ]

    adam_optimize([weights, bias], compute_gradients, _TRAINING_STEPS, _LEARNING_RATE)
    return weights, float(bias[0])


def _distinct_words(
    char_model: CharacterModel, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the deobfuscated vocabulary and two index arrays of distinct (word, doc) pairs."""
    words = split_words(char_model.restore(texts), ALPHANUMERIC)
    vocab, word_indices = words.numbered()
    pairs = np.sort(owners(np.diff(words.bounds)) << 32 | word_indices)
    pairs = pairs[run_start_mask(pairs)]
    return vocab, pairs & 0xFFFFFFFF, pairs >> 32


def _hash_features(vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed features (whole words, stems and n-grams) and each feature's word index."""
    features = [np.zeros(0, np.int32)]
    feature_words = [np.zeros(0, np.int32)]
    for batch_start in range(0, len(vocab), _WORDS_PER_BATCH):
        data, offsets = flatten_bytes(
            vocab[batch_start : batch_start + _WORDS_PER_BATCH]
        )
        starts, lengths = offsets[:-1], np.diff(offsets)
        n_stems = np.clip(lengths - _STEM_BYTES.start + 1, 0, len(_STEM_BYTES))
        n_grams = np.maximum(lengths - _NGRAM_BYTES + 1, 0)
        stems = leading_bytes(
            data, np.repeat(starts, n_stems), concat_ranges(_STEM_BYTES.start, n_stems)
        )
        grams = leading_bytes(data, concat_ranges(starts, n_grams), _NGRAM_BYTES)
        hashes = np.concatenate(
            [span_hashes(data, starts, offsets[1:]), mix64(~stems), mix64(grams)]
        )
        word_indices = np.concatenate(
            [np.arange(len(starts)), owners(n_stems), owners(n_grams)]
        )
        features.append((hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32))
        feature_words.append((batch_start + word_indices).astype(np.int32))
    return np.concatenate(features), np.concatenate(feature_words)


def _word_probabilities(
    weights: np.ndarray, bias: float, features: np.ndarray, feature_words: np.ndarray
) -> np.ndarray:
    return sigmoid(np.bincount(feature_words, weights[features]) + bias)


def _document_probabilities(evidence: np.ndarray) -> np.ndarray:
    return sigmoid(_STEEPNESS * np.log(evidence / _EVIDENCE_MIDPOINT))
