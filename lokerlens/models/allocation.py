"""Latent Dirichlet allocation using online variational Bayes, vectorized across postings.

Spark's ``LDA`` runs inference one document at a time, so per-document setup dominates on short
texts. Here each task processes thousands at once in NumPy, and Spark aggregates the sufficient
statistics. The updates and random draws match those of ``LDA``, so the model is identical up to
rounding. It is returned as a standard Spark ML model.
"""

import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, unwrap_udt

# Topic and document parameters are initialized from a gamma distribution of this shape and mean 1.
_INIT_GAMMA_SHAPE = 100.0

# A document has converged once the mean absolute change per topic is at most this value.
_CONVERGENCE_TOLERANCE = 1e-3

# Inference batch size in documents x words x topics (6 MB).
_CELLS_PER_BATCH = 750_000
_MIN_WIDTH = 8

# Bernoulli numbers B2 to B16, for the asymptotic series of the digamma function.
_BERNOULLI = np.array(
    [1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6, -3617 / 510]
)
_DIGAMMA_TERMS = (_BERNOULLI / np.arange(2, 18, 2))[::-1].tolist()


def fit_lda_in_batches(lda: LDA, docs: DataFrame) -> tuple[LocalLDAModel, DataFrame]:
    """Return a model equivalent to ``lda.fit(docs)`` and each document's (row_id, topic_mix).

    ``lda`` must have both concentration parameters set. ``docs`` must have at least one row, each
    with a non-empty sparse vector. It is read on every iteration, so it should be materialized.
    """
    if lda.getOptimizer() != "online" or lda.getSubsamplingRate() != 1:
        raise ValueError(
            "only the online optimizer with a subsampling rate of 1 is supported"
        )
    spark, n_topics = docs.sparkSession, lda.getK()
    vec = unwrap_udt(lda.getFeaturesCol())
    vocab_size = docs.select(vec["size"]).first()[0]
    counts_df = docs.select(
        "row_id", vec["indices"].alias("indices"), vec["values"].alias("values")
    )
    indexed_df = counts_df.select(
        monotonically_increasing_id().alias("posting"), "indices", "values"
    )
    n_partitions = docs.rdd.getNumPartitions()

    next_seed = spark._jvm.java.util.Random(lda.getSeed()).nextLong
    weights = _random_init(spark, next_seed(), n_topics * vocab_size).reshape(
        n_topics, vocab_size
    )
    prior = np.ones(n_topics) * lda.getDocConcentration()
    n_updates = 0
    for _ in range(lda.getMaxIter()):
        sample_df = indexed_df.sample(True, 1.0, next_seed())
        if sample_df.isEmpty():
            continue
        seed = next_seed()
        init_gammas = [
            _random_init(spark, seed + i, n_topics) for i in range(n_partitions)
        ]
        expected_counts, mean_log_theta = _e_step(
            sample_df, weights, prior, init_gammas
        )
        n_updates += 1
        rate = (lda.getLearningOffset() + n_updates) ** -lda.getLearningDecay()
        weights = (1 - rate) * weights + rate * (
            expected_counts + lda.getTopicConcentration()
        )
        if lda.getOptimizeDocConcentration():
            prior = _update_prior(spark, prior, mean_log_theta, rate)
    model, seed = _build_lda_model(spark, lda, weights, prior)
    return model, _infer_topic_distributions(
        counts_df, weights, prior, _random_init(spark, seed, n_topics)
    )


def _random_init(spark: SparkSession, seed: int, size: int) -> np.ndarray:
    """Sample initial values near 1 with the JVM generator, matching ``LDA`` for the same seed."""
    jvm = spark._jvm
    # Py4J would pass a small seed as an int, which seeds differently from a long of that value.
    seed_halves = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_halves[0], seed_halves[1] = struct.unpack(">ii", struct.pack(">q", seed))
    generator = getattr(jvm, "org.apache.commons.math3.random.MersenneTwister")(
        seed_halves
    )
    gamma_distribution = getattr(
        jvm, "org.apache.commons.math3.distribution.GammaDistribution"
    )
    values = gamma_distribution(
        generator, _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE
    ).sample(size)
    return np.array(json.loads(getattr(jvm, "java.util.Arrays").toString(values)))


def _e_step(
    sample_df: DataFrame,
    weights: np.ndarray,
    prior: np.ndarray,
    init_gammas: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Run one E-step, returning expected topic-word counts and mean log topic proportions."""
    n_topics, vocab_size = weights.shape
    exp_elog_beta = _topic_word_weights(weights)
    beta_bc = sample_df.sparkSession.sparkContext.broadcast(exp_elog_beta)
    # Two extra rows after the vocabulary hold the log proportion sums and the document count.
    log_theta_row = vocab_size
    doc_count_row = vocab_size + 1

    def accumulate_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        init_gamma = init_gammas[TaskContext.get().partitionId()]
        sums = np.zeros((vocab_size + 2, n_topics))
        for batch in batches:
            doc_ids = batch["posting"].to_numpy()
            _, first_rows, sample_counts = np.unique(
                doc_ids, return_index=True, return_counts=True
            )
            for doc_rows, indices, counts in _iter_padded_batches(
                batch.take(first_rows), n_topics
            ):
                beta = beta_bc.value.take(indices, axis=1)
                doc_weights = sample_counts[doc_rows]
                log_theta = _dirichlet_expectation(
                    _infer_dirichlet_params(beta, counts, prior, init_gamma)
                )
                theta = np.exp(log_theta)
                scaled = _counts_over_likelihood(counts, beta, theta) * doc_weights
                for sums_k, theta_k in zip(sums.T, theta):
                    sums_k += np.bincount(
                        indices.ravel(), (scaled * theta_k).ravel(), len(sums)
                    )
                sums[log_theta_row] += (log_theta * doc_weights).sum(axis=1)
                sums[doc_count_row] += doc_weights.sum()
        rows = np.flatnonzero(sums.any(axis=1))
        lists = pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * n_topics, sums[rows].ravel()
        )
        yield pa.record_batch({"row": rows, "sums": lists})

    stats = (
        sample_df.mapInArrow(accumulate_stats, "row long, sums array<double>")
        .groupBy("row")
        .agg(*(F.sum(col("sums")[topic]) for topic in range(n_topics)))
        .toArrow()
    )
    beta_bc.destroy()
    totals = np.zeros((n_topics, vocab_size + 2))
    totals[:, stats["row"].to_numpy()] = [
        column.to_numpy() for column in stats.columns[1:]
    ]
    return (
        totals[:, :vocab_size] * exp_elog_beta,
        totals[:, log_theta_row] / totals[:, doc_count_row],
    )


def _infer_topic_distributions(
    counts_df: DataFrame, weights: np.ndarray, prior: np.ndarray, init_gamma: np.ndarray
) -> DataFrame:
    """Return each document's topic distribution as ``topic_mix``."""
    n_topics = len(prior)
    beta_bc = counts_df.sparkSession.sparkContext.broadcast(
        _topic_word_weights(weights)
    )

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, indices, counts in _iter_padded_batches(batch, n_topics):
                gamma = _infer_dirichlet_params(
                    beta_bc.value.take(indices, axis=1), counts, prior, init_gamma
                )
                theta = _to_list_array((gamma / gamma.sum(axis=0)).T)
                yield pa.record_batch(
                    {"row_id": batch["row_id"].take(rows), "topic_mix": theta}
                )

    id_type = counts_df.schema["row_id"].dataType.simpleString()
    return counts_df.mapInArrow(infer, f"row_id {id_type}, topic_mix array<double>")


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )


def _iter_padded_batches(
    batch: pa.RecordBatch, n_topics: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Bucket documents by length; yield row indices and padded (word, doc) term ids and counts."""
    indices, counts = (
        batch[name].flatten().to_numpy() for name in ("indices", "values")
    )
    lengths = batch["indices"].value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    length_buckets = np.ceil(np.log2(np.maximum(lengths, _MIN_WIDTH)))
    for bucket in np.unique(length_buckets):
        bucket_rows = np.flatnonzero(length_buckets == bucket)
        word_positions = np.arange(lengths[bucket_rows].max())[:, None]
        batch_size = max(1, _CELLS_PER_BATCH // (len(word_positions) * n_topics))
        for rows in np.split(
            bucket_rows, range(batch_size, len(bucket_rows), batch_size)
        ):
            valid_mask = word_positions < lengths[rows]
            flat_positions = offsets[rows] + word_positions * valid_mask
            yield rows, indices[flat_positions], counts[flat_positions] * valid_mask


def _infer_dirichlet_params(
    beta: np.ndarray, counts: np.ndarray, prior: np.ndarray, init_gamma: np.ndarray
) -> np.ndarray:
    """Return (topic, doc) Dirichlet parameters from the iteration each document converged at."""
    doc_indices = np.arange(counts.shape[1])
    gamma = np.repeat(init_gamma[:, None], len(doc_indices), axis=1)
    theta = np.repeat(
        _exp_dirichlet_expectation(init_gamma[:, None]), len(doc_indices), axis=1
    )
    final_gamma, active = np.empty_like(gamma), np.ones(len(doc_indices), bool)
    while True:
        weighted_counts = np.einsum(
            "twp,wp->tp", beta, _counts_over_likelihood(counts, beta, theta)
        )
        prev_gamma, gamma = gamma, theta * weighted_counts + prior[:, None]
        still_active = active & (
            np.abs(gamma - prev_gamma).sum(axis=0) > _CONVERGENCE_TOLERANCE * len(prior)
        )
        converged = np.flatnonzero(active != still_active)
        final_gamma[:, doc_indices[converged]] = gamma[:, converged]
        active, remaining = still_active, np.flatnonzero(still_active)
        if not len(remaining):
            return final_gamma
        # Copying the arrays costs about one iteration, so drop converged documents in bulk.
        if len(remaining) < 0.75 * len(active):
            beta, counts, gamma, doc_indices, active = (
                arr.take(remaining, axis=-1)
                for arr in (beta, counts, gamma, doc_indices, active)
            )
        theta = _exp_dirichlet_expectation(gamma)


def _counts_over_likelihood(
    counts: np.ndarray, beta: np.ndarray, theta: np.ndarray
) -> np.ndarray:
    """Divide each word's count by its likelihood under its document's topic mixture."""
    return counts / (np.einsum("twp,tp->wp", beta, theta) + 1e-100)


def _update_prior(
    spark: SparkSession, prior: np.ndarray, mean_log_theta: np.ndarray, rate: float
) -> np.ndarray:
    """Apply a damped Newton step to the document-topic prior if the result stays positive."""
    trigamma = getattr(spark._jvm, "org.apache.commons.math3.special.Gamma").trigamma
    grad = mean_log_theta - _dirichlet_expectation(prior)
    hess_diag = -np.array([trigamma(alpha) for alpha in prior.tolist()])
    offset = (grad / hess_diag).sum() / (
        1 / trigamma(float(prior.sum())) + (1 / hess_diag).sum()
    )
    new_prior = prior - rate * (grad - offset) / hess_diag
    return new_prior if (new_prior > 0).all() else prior


def _topic_word_weights(weights: np.ndarray) -> np.ndarray:
    """Return exp(E[log beta]) for the topic-word distributions, indexed by (topic, term)."""
    return np.ascontiguousarray(_exp_dirichlet_expectation(weights.T).T)


def _exp_dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    expected_log = _dirichlet_expectation(alpha)
    return np.exp(expected_log, out=expected_log)


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return E[log X] for X ~ Dirichlet(alpha), with one distribution per column."""
    values = _digamma(np.concatenate([alpha, alpha.sum(axis=0, keepdims=True)]))
    values[:-1] -= values[-1]
    return values[:-1]


def _digamma(x: np.ndarray) -> np.ndarray:
    """Evaluate the digamma series at x + 6, subtracting 1/x + ... + 1/(x + 5) as one fraction."""
    shifted = x + 6
    inverse = 1 / shifted
    inv_square = inverse * inverse
    series = _DIGAMMA_TERMS[0] * inv_square
    for term in _DIGAMMA_TERMS[1:]:
        series += term
        series *= inv_square
    prod = x * (x + 5)
    series += (
        (2 * x + 5) * ((3 * prod + 20) * prod + 24) / (((prod + 10) * prod + 24) * prod)
    )
    # Spark's digamma is up to 3e-9 too low. Reproduce the error to match the model's distributions.
    inv_square = 1 / np.maximum(x, x - np.floor(x) + 49) ** 2
    series += (inv_square * (-1 / 126) + 1 / 60) * inv_square * inv_square
    return np.log(shifted) - 0.5 * inverse - series


def _build_lda_model(
    spark: SparkSession, lda: LDA, weights: np.ndarray, prior: np.ndarray
) -> tuple[LocalLDAModel, int]:
    """Return a model with these weights and the seed it uses to initialize document inference.

    PySpark cannot construct a model from weights, so this calls the JVM constructor.
    """
    n_topics, vocab_size = weights.shape
    package = spark._jvm.org.apache.spark
    mllib_model = callJavaFunc(
        spark.sparkContext,
        package.mllib.clustering.LocalLDAModel,
        DenseMatrix(vocab_size, n_topics, weights.ravel()),
        DenseVector(prior),
        lda.getTopicConcentration(),
        _INIT_GAMMA_SHAPE,
    )
    ml_model = package.ml.clustering.LocalLDAModel(
        lda.uid, vocab_size, mllib_model, spark._jsparkSession
    )
    return lda._copyValues(LocalLDAModel(ml_model)), mllib_model.getSeed()
