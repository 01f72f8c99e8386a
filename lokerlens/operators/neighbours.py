"""Approximate nearest neighbours by cosine similarity for every row of a table, using NN-Descent.

Each row is first assigned to its nearest k-means cells and compared with all rows in them. Local
joins then repeatedly compare each row's neighbours with one another until the neighbour lists
converge. See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures" (2011).

The number of cells and neighbours per row is independent of table size, so the shuffle volume per
iteration is linear in the row count. Larger tables use larger cells instead, which costs about
n ** 1.5 dot products within the tasks. Only the centroids are fitted on a sample, of at most
``SAMPLE_ROWS`` rows. Similarities are exact.
"""

import math
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lokerlens.operators import matrices
from lokerlens.operators.joins import look_up
from lokerlens.operators.selection import top_n_per_group
from lokerlens.session import materialize

CELLS_PER_ROW = 12
TILE_ROWS = 1_000
SAMPLE_ROWS = 50_000

# Stop once an iteration updates less than this fraction of the requested neighbours.
CONVERGENCE_THRESHOLD = 0.01

_CANDIDATE_MULTIPLIER = 4
_INTRODUCTIONS = 3
_CELLS_SQRT_FACTOR = 3
_KMEANS_ITERATIONS = 6
_SCORES_PER_BATCH = 1_000_000
_BITS_PER_KNOWN = 8
_LINK_SCHEMA = "id bigint, neighbour bigint, similarity double"


def nearest_neighbours(
    df: DataFrame, key: str, width: int, limit: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return (key, rank, neighbour, similarity) for up to ``limit`` neighbours of each sparse row.

    ``key`` must be a unique string column and ``amounts`` must be positive. Rows with no index in
    common are never neighbours. A cell holds about ``tile_rows`` rows, or more in a large table.
    """
    # Deduplicate identical vectors; limit + 1 keys per vector give the same result as all keys.
    vector_cols = ["places", "amounts"]
    vectors = materialize(
        top_n_per_group(df.select(key, *vector_cols), vector_cols, [key], limit + 1)
        .groupBy(*vector_cols)
        .agg(collect_list(key).alias("keys"))
        .withColumn("id", monotonically_increasing_id())
    )
    pool_size = _CANDIDATE_MULTIPLIER * limit
    centroids = _fit_centroids(vectors, width, tile_rows)
    limit_per_cell = pool_size if len(centroids) == 1 else pool_size // 2
    links = _top_k_links(_links_in_cells(vectors, centroids, limit_per_cell), pool_size)
    update_rate, iterations = 1.0, count()
    while update_rate >= CONVERGENCE_THRESHOLD:
        new_links = _introductions(vectors, links, width, pool_size, next(iterations))
        links = _top_k_links(
            new_links.unionByName(links.drop("rank", "is_new"), True), pool_size
        )
        is_new = coalesce("is_new", lit(False)).cast("int")
        update_rate = (
            links.filter(col("rank") <= limit).agg(avg(is_new)).first()[0] or 0.0
        )

    self_links = vectors.select(
        "id", col("id").alias("neighbour"), lit(1.0).alias("similarity")
    )
    top_links = (
        links.filter(col("rank") <= limit).select(*self_links.columns).union(self_links)
    )
    entry = struct((-col("similarity")).alias("distance"), "name", "similarity")
    neighbour_lists = (
        look_up(top_links, vectors.selectExpr("id AS neighbour", "keys"), ["neighbour"])
        .withColumn("name", explode("keys"))
        .groupBy("id")
        .agg(sort_array(collect_list(entry)).alias("best"))
        .join(vectors, "id")
        .select(*vector_cols, "best")
    )
    neighbours = F.filter("best", lambda candidate: candidate["name"] != col(key))
    return (
        look_up(df, neighbour_lists, vector_cols)
        .select(col(key).alias("key"), posexplode(F.slice(neighbours, 1, limit)))
        .selectExpr("key", "pos + 1 AS rank", "col.name AS neighbour", "col.similarity")
    )


def _top_k_links(links: DataFrame, kept: int) -> DataFrame:
    """Deduplicate links and return the top ``kept`` per vector, with their ``rank``."""
    deduped = (
        links.repartition("id")
        .groupBy("id", "neighbour")
        .agg(*(F.max(name).alias(name) for name in links.columns[2:]))
    )
    return materialize(
        top_n_per_group(deduped, ["id"], [desc("similarity"), "neighbour"], kept)
    )


def _fit_centroids(vectors: DataFrame, width: int, tile_rows: int) -> np.ndarray:
    """Fit the cell centroids with spherical k-means on the vectors with the lowest hashes."""
    n = vectors.count()
    if n <= tile_rows:
        return np.zeros((1, width), np.float32)
    n_cells = math.ceil(
        min(n * CELLS_PER_ROW / tile_rows, _CELLS_SQRT_FACTOR * math.sqrt(n))
    )
    hashed = F.abs(xxhash64("places", "amounts") / 2.0**63)
    sample_df = (
        vectors.select("places", "amounts")
        .filter(hashed <= SAMPLE_ROWS / n)
        .orderBy(hashed)
    )
    sample = matrices.to_normalized_dense(
        sample_df.limit(SAMPLE_ROWS).toArrow(), width
    ).astype(np.float32)
    centroids = sample[:n_cells].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for chunk in _row_slices(len(sample), len(centroids)):
            np.add.at(sums, (sample[chunk] @ centroids.T).argmax(axis=1), sample[chunk])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _links_in_cells(vectors: DataFrame, centroids: np.ndarray, limit: int) -> DataFrame:
    """Return each vector's top ``limit`` links within each of its assigned cells."""
    width = centroids.shape[1]
    n_probes = min(CELLS_PER_ROW, len(centroids))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in matrices.slice_batches(batches, max(centroids.shape)):
            scores = matrices.to_dense(batch, width).astype(np.float32) @ centroids.T
            nearest = np.argpartition(-scores, n_probes - 1, axis=1)[:, :n_probes]
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * n_probes
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, nearest.ravel())
            )

    def score_pairs(cell: pa.Table) -> pa.Table:
        cell, results = cell.sort_by("id"), []
        ids = cell["id"].to_numpy()
        unit_vectors = matrices.to_normalized_dense(cell, width)
        for chunk in _row_slices(len(ids), len(ids)):
            scores = unit_vectors[chunk] @ unit_vectors.T
            np.fill_diagonal(scores[:, chunk], 0)
            results.append(_top_k_scores(ids, scores, limit, chunk.start))
        return pa.Table.from_batches([_to_record_batch(results)])

    features = vectors.select("id", "places", "amounts")
    return (
        features.mapInArrow(
            assign_cells, f"{features.schema.toDDL()}, cells array<bigint>"
        )
        .select(*features.columns, explode("cells").alias("cell"))
        .groupBy("cell")
        .applyInArrow(score_pairs, _LINK_SCHEMA)
    )


def _row_slices(n_rows: int, n_cols: int) -> list[slice]:
    """Return row slices whose scores against ``n_cols`` vectors fit in a few megabytes."""
    batch_size = max(1, _SCORES_PER_BATCH // n_cols)
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


def _introductions(
    vectors: DataFrame, links: DataFrame, width: int, kept: int, seed: int
) -> DataFrame:
    """Find new, better links by a local join of each vector's forward and top reverse neighbours.

    Each vector carries a hashed bitmap of its current neighbours so that they can be skipped. Hash
    collisions also exclude a few new candidates, but these false positives change with ``seed``.
    """
    n_words = math.ceil(_BITS_PER_KNOWN * (kept + 1) / 64)

    def hash_slot(id_col: str) -> Column:
        return pmod(F.hash(id_col, lit(seed)), lit(64 * n_words))

    def build_word(slots: Column, word_index: Column) -> Column:
        def set_bit(acc: Column, slot: Column) -> Column:
            return acc.bitwiseOR(
                call_function("shiftleft", lit(1).cast("bigint"), slot % 64)
            )

        word_slots = F.filter(slots, lambda slot: shiftright(slot, 6) == word_index)
        return aggregate(word_slots, lit(0).cast("bigint"), set_bit)

    reverse_neighbours = top_n_per_group(
        links, ["neighbour"], [desc("similarity"), "id"], kept
    )
    members = links.selectExpr("id AS host", "neighbour AS id").union(
        reverse_neighbours.select("neighbour", "id")
    )
    state = links.groupBy("id").agg(
        array_append(collect_list(hash_slot("neighbour")), hash_slot("id")).alias(
            "known"
        ),
        when(F.count("*") == kept, F.min("similarity")).otherwise(0.0).alias("floor"),
    )
    word_indices = sequence(lit(0), lit(n_words - 1))
    bitmap = transform(
        word_indices, lambda word_index: build_word(col("known"), word_index)
    )
    vectors_with_state = (
        vectors.drop("keys")
        .join(state, "id")
        .withColumns({"known": bitmap, "slot": hash_slot("id")})
    )
    neighbourhoods = (
        look_up(members.distinct(), vectors_with_state, ["id"])
        .repartition("host")
        .sortWithinPartitions("host", "id")
    )

    def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in matrices.slice_batches(batches, width):
            ids, thresholds, pivots = (
                batch[name].to_numpy() for name in ("id", "floor", "host")
            )
            slots = batch["slot"].to_numpy()
            words = batch["known"].flatten().to_numpy()
            seen = np.unpackbits(words.view(np.uint8), bitorder="little").reshape(
                len(ids), -1
            )
            unit_vectors = matrices.to_normalized_dense(batch, width)
            results = []
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.diff(pivots)) + 1), len(pivots)]
            ):
                group = slice(start, stop)
                scores = unit_vectors[group] @ unit_vectors[group].T
                is_new = seen[group, slots[group]] == 0
                scores *= is_new & (scores > thresholds[group, None] + 1e-12)
                results.append(_top_k_scores(ids[group], scores, _INTRODUCTIONS))
            yield _to_record_batch(results)

    return neighbourhoods.mapInArrow(score_pairs, _LINK_SCHEMA).withColumn(
        "is_new", lit(True)
    )


def _top_k_scores(
    ids: np.ndarray, scores: np.ndarray, limit: int, offset: int = 0
) -> tuple[np.ndarray, ...]:
    """Return (id, neighbour, similarity) for the ``limit`` highest positive scores in each row.

    The columns of ``scores`` correspond to all ``ids``, and its rows start at ``ids[offset]``.
    """
    limit = min(limit, len(ids))
    columns = np.argpartition(-scores, limit - 1, axis=1)[:, :limit].ravel()
    rows = np.repeat(np.arange(len(scores)), limit)
    top_k = scores[rows, columns]
    return (
        ids[offset + rows[top_k > 0]],
        ids[columns[top_k > 0]],
        np.minimum(top_k[top_k > 0], 1.0),
    )


def _to_record_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(column) for column in zip(*parts)]
    return pa.record_batch(columns, ["id", "neighbour", "similarity"])
