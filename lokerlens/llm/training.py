"""Bounded training samples and the optimizer shared by the document classifiers."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from lokerlens.llm.documents import document_id, normalized_text


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout split. Null ids are never held out."""
    return (crc32(document_id().cast("string")) % 3).eqNullSafe(1)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    feature_fn: Callable[[Column], Column],
    max_examples: int,
) -> tuple[pa.Array, np.ndarray]:
    """Collect ``feature_fn(text)`` and 0/1 labels for up to ``max_examples`` hash-sampled docs.

    ``labels`` has ``doc_id`` and ``label`` columns. Rows with a null in either are ignored, and a
    document with multiple labels is positive if any of them is.
    """
    hash_order = (xxhash64("doc_id"), "doc_id")
    sampled_labels = (
        labels.select(document_id(), (col("label").cast("double") > 0).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select(document_id()).distinct(), "doc_id", "left_semi")
        .orderBy(*hash_order)
        .limit(max_examples)
    )
    examples = (
        docs.select(document_id(), normalized_text())
        .join(broadcast(sampled_labels), "doc_id")
        .withColumns(
            {"features": feature_fn(col("text")), "text_hash": xxhash64("text")}
        )
        .orderBy(*hash_order, "text_hash")
        .limit(max_examples)
        .select("features", "label")
        .toArrow()
    )
    return examples["features"].combine_chunks(), examples["label"].to_numpy().astype(
        np.float64
    )


def adam_optimize(
    params: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    initial_lr: float,
) -> None:
    """Update ``params`` in place with Adam, decaying the learning rate linearly towards zero."""
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, steps + 1):
        step_size = (
            initial_lr
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, m, v, grad in zip(
            params, first_moments, second_moments, gradient_fn()
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed prior log-odds of the positive class, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
