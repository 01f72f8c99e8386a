"""Train word vectors by random indexing and pool them into document embeddings.

Every token has a sparse random *index vector* for each relative position in the context window. A
token's word vector is the sum of the index vectors of all its neighbours in the corpus, so tokens
in similar contexts get similar vectors. The sums are integers, so the result does not depend on the
order in which task outputs are merged.
See Sahlgren, Holst and Kanerva, "Permutations as a Means to Encode Order in Word Space" (2008).

A token is a case-sensitive run of alphanumeric characters or of other non-whitespace characters.
Tokens are hashed into a fixed number of buckets, which bounds the table size for any corpus.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lokerlens.llm.batches import (
    flatten_bytes,
    run_start_mask,
    owners,
    slice_batches,
    split_by_text_size,
)
from lokerlens.llm.documents import normalized_text
from lokerlens.llm.memory import limit_batch_bytes
from lokerlens.llm.words import ALPHANUMERIC, NON_WHITESPACE, span_hashes

HASH_BUCKETS = 1 << 16
DIMENSIONS = 32
WINDOW = 2

_BYTE_CLASSES = bytes(
    non_space + alnum for non_space, alnum in zip(NON_WHITESPACE, ALPHANUMERIC)
)
_TOKENS_PER_BATCH = 1 << 15


def train_word_vectors(
    docs: DataFrame,
    slots: int = HASH_BUCKETS,
    dimensions: int = DIMENSIONS,
    window: int = WINDOW,
) -> np.ndarray:
    """Train a unit vector per hash bucket on all ``docs``. Buckets without neighbours get zeros."""
    limit_batch_bytes(docs.sparkSession)
    sum_cols = [f"sum_{dimension}" for dimension in range(dimensions)]

    def sum_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonzero_indices = index_vectors(slots, dimensions, window)
        sums = np.zeros((slots, dimensions), np.int64)
        for batch in slice_batches(batches):
            tokens, offsets = hash_tokens(batch["text"], slots)
            doc_indices = owners(np.diff(offsets))
            for distance in range(1, window + 1):
                same_doc = doc_indices[:-distance] == doc_indices[distance:]
                left = tokens[:-distance][same_doc]
                right = tokens[distance:][same_doc]
                for side, (token, neighbour) in enumerate(
                    [(right, left), (left, right)]
                ):
                    row_offsets = token * dimensions
                    for indices, sign in zip(
                        nonzero_indices[distance - 1, side], (1, -1)
                    ):
                        np.add.at(sums.ravel(), row_offsets + indices[neighbour], sign)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T], ["slot", *sum_cols]
        )

    totals = (
        docs.select(normalized_text())
        .mapInArrow(
            sum_neighbours, ", ".join(f"{name} bigint" for name in ["slot", *sum_cols])
        )
        .groupBy("slot")
        .agg(*(F.sum(name).cast("float").alias(name) for name in sum_cols))
        .toArrow()
    )
    vectors = np.zeros((slots, dimensions), np.float32)
    vectors[totals["slot"].to_numpy()] = np.column_stack(
        [totals[name] for name in sum_cols]
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def index_vectors(slots: int, dimensions: int, window: int) -> np.ndarray:
    """Return the +1 and -1 positions, indexed by [distance - 1, side (0 = left), sign, bucket]."""
    return np.random.default_rng(0).integers(
        dimensions, size=(window, 2, 2, slots), dtype=np.int16
    )


def hash_tokens(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash bucket and the offsets that delimit each text's tokens."""
    data, text_offsets = flatten_bytes(texts, b" ")
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    run_starts = np.flatnonzero(run_start_mask(byte_classes))
    token_runs = np.flatnonzero(byte_classes[run_starts])
    starts = run_starts[token_runs]
    ends = run_starts[token_runs + 1]
    hashes = (span_hashes(data, starts, ends) >> np.uint64(32)).astype(np.int64)
    return hashes * slots >> 32, np.searchsorted(starts, text_offsets)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Concatenate each text's mean word vector and mean element-wise product of adjacent vectors.

    The first half captures token usage and the second token adjacency. Empty texts get zeros.
    """
    pooled = np.zeros((len(texts), 2, vectors.shape[1]), np.float32)
    for batch_start, batch_stop in split_by_text_size(texts):
        tokens, offsets = hash_tokens(texts[batch_start:batch_stop], len(vectors))
        for sums, (start, stop) in zip(
            pooled[batch_start:batch_stop], pairwise(offsets.tolist())
        ):
            for pos in range(start, stop, _TOKENS_PER_BATCH):
                block = vectors.take(
                    tokens[pos : min(pos + _TOKENS_PER_BATCH + 1, stop)], axis=0
                )
                sums[0] += np.einsum("ij->j", block[:_TOKENS_PER_BATCH])
                sums[1] += np.einsum("ij,ij->j", block[:-1], block[1:])
        pooled[batch_start:batch_stop] /= np.maximum(np.diff(offsets), 1)[:, None, None]
    return pooled.reshape(len(texts), 2 * vectors.shape[1])
