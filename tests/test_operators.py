"""Test generic operators against brute-force results, with a hot key spread over many tasks."""

from collections import Counter
from itertools import combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from lokerlens.operators import matrices, neighbours, quantiles
from lokerlens.operators.components import connected_components
from lokerlens.operators.itemsets import frequent_itemsets, with_maximal_flag
from lokerlens.operators.joins import look_up, prefilter_by_bitmap
from lokerlens.operators.neighbours import nearest_neighbours
from lokerlens.operators.ordered import running_total, value_runs
from lokerlens.operators.selection import deduplicate_by_key
from lokerlens.operators.skew import split_hot_keys
from tests import support

pytestmark = pytest.mark.usefixtures("many_tasks")


def skewed_key(rng):
    return "hot" if rng.random() < 0.6 else f"key{rng.randrange(40)}"


def test_running_total_continues_across_blocks(spark):
    rng = Random(1)
    rows = [(skewed_key(rng), position, rng.randrange(3)) for position in range(1_000)]
    df = spark.createDataFrame(rows, "key string, at int, weight int")

    result_df = running_total(df, ["key"], ["at"], col("weight"))

    expected, totals = [], Counter()
    for key, position, weight in rows:
        expected.append((key, position, totals[key]))
        totals[key] += weight
    assert sorted(
        result_df.select("key", "at", "preceding", "total").collect()
    ) == sorted((*row, totals[row[0]]) for row in expected)


@pytest.mark.parametrize("change_rate", [0.0, 0.004, 0.05, 0.9])
def test_value_runs_are_merged_across_blocks(spark, change_rate):
    rng, value, rows = Random(2), None, []
    for row_id in range(1_500):
        value = rng.choice(["a", "b", None]) if rng.random() < change_rate else value
        rows.append((skewed_key(rng), (row_id + 700) % 1_500 // 400, row_id, value))
    df = spark.createDataFrame(rows, "key string, at int, row_id int, text string")

    expected = []
    for _, key_rows in groupby(sorted(rows), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[3])]
        min_row_id = min(row[2] for run in runs for row in run)
        ends = [run[0][1] for run in runs[1:]] + [None]
        for run_no, (run, end) in enumerate(zip(runs, ends), 1):
            expected.append((min_row_id, run_no, run[0][3], run[0][1], end, len(run)))
    assert sorted(value_runs(df, "key", "at", "row_id", ["text"]).collect()) == sorted(
        expected
    )


def test_quantiles_are_exact(spark):
    rng = Random(3)
    probabilities = (0.0, 0.25, 0.5, 0.9, 1.0)
    values = [None, 0.0, 1e15, *(rng.randrange(10_000) / 2 for _ in range(300))]
    rows = [(skewed_key(rng), rng.choice(values)) for _ in range(2_000)] + [
        ("none", None)
    ]
    df = spark.createDataFrame(rows, "key string, x double")

    ranked_df = quantiles.rank_values(quantiles.value_counts(df, ["key"], "x"), ["key"])
    result_df = ranked_df.groupBy("key").agg(*map(quantiles.quantile, probabilities))

    assert result_df.count() == len(dict(rows))
    for key, *actual in result_df.collect():
        group_values = [
            value for group, value in rows if group == key and value is not None
        ]
        assert actual == (
            pytest.approx(np.quantile(group_values, probabilities))
            if group_values
            else [None] * len(probabilities)
        )


def test_components_converge_on_long_chains_and_large_stars(spark):
    rng = Random(4)
    shuffled_nodes = rng.sample(range(1_000, 1_200), 200)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2_999, leaf) for leaf in range(2_000, 2_500)),
        (5_000, 5_000),
        (5_001, None),
    ]

    result_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )

    nodes_by_root = {
        0: range(1, 201),
        1_000: range(1_001, 1_200),
        2_000: [*range(2_001, 2_500), 2_999],
    }
    assert sorted(result_df.collect()) == [
        (n, root) for root, nodes in nodes_by_root.items() for n in nodes
    ]


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(5)
    rows = [(sorted(rng.sample(range(9), rng.randrange(6))), 1, i) for i in range(200)]
    rows.append(([0, 2, 4, 6, 8], 12, 7))
    baskets_df = spark.createDataFrame(rows, "items array<int>, n bigint, pay bigint")

    result_df = with_maximal_flag(
        frequent_itemsets(baskets_df, ["n", "pay"], needed=12)
    )

    counts, pay_totals = Counter(), Counter()
    for items, n, amount in rows:
        for subset in (s for size in range(1, 6) for s in combinations(items, size)):
            counts[subset] += n
            pay_totals[subset] += amount
    frequent = [subset for subset, n in counts.items() if n >= 12]
    assert sorted(result_df.collect()) == sorted(
        (
            list(s),
            counts[s],
            pay_totals[s],
            not any(set(s) < set(other) for other in frequent),
        )
        for s in frequent
    )


def test_bitmap_prefilter_keeps_all_matching_rows(spark):
    df = spark.range(-500, 500)
    keys_df = spark.range(-497, 500, 7)
    assert (
        sorted(prefilter_by_bitmap(df, keys_df, col("id")).collect())
        == keys_df.collect()
    )
    assert (
        sorted(prefilter_by_bitmap(df, keys_df, xxhash64("id")).collect())
        == keys_df.collect()
    )


def make_sparse_df(spark, matrix):
    rows = [
        (str(i), np.flatnonzero(row).tolist(), row[row > 0].tolist())
        for i, row in enumerate(matrix)
    ]
    return spark.createDataFrame(
        rows, "name string, places array<int>, amounts array<double>"
    )


def test_gram_matrix_matches_numpy_product(spark):
    matrix = np.random.default_rng(7).poisson(0.3, (300, 9)).astype(float)
    assert (
        matrices.local_gram_matrix(make_sparse_df(spark, matrix), 9)
        == matrix.T @ matrix
    ).all()


def test_nearest_neighbours_handles_duplicate_vectors_and_multiple_tiles(spark):
    matrix = np.random.default_rng(8).poisson(0.4, (900, 21)).astype(float)
    matrix[:, 0], matrix[:, 20] = 0, 1
    matrix[:300], matrix[-1] = matrix[0], np.eye(21)[0]
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - np.eye(900)

    actual = nearest_neighbours(
        make_sparse_df(spark, matrix), "name", 21, 5, tile_rows=20
    ).collect()

    pairs = [(int(row.key), int(row.neighbour)) for row in actual]
    assert len(set(pairs)) == len(pairs) == 899 * 5
    assert [row.similarity for row in actual] == pytest.approx(
        [cosines[pair] for pair in pairs]
    )
    fifth_best = np.sort(cosines, axis=1)[:, -5]
    assert (
        np.mean([cosines[pair] >= fifth_best[pair[0]] - 1e-9 for pair in pairs]) >= 0.95
    )


def test_neighbour_comparisons_scale_subquadratically_on_random_data(
    spark, monkeypatch
):
    comparison_counts = Counter()
    original_fn = neighbours._introductions

    def count_comparisons(vectors_df, edges_df, num_features, max_neighbours, seed):
        num_vectors = vectors_df.count()
        comparison_counts[num_vectors] += num_vectors * (2 * max_neighbours) ** 2
        return original_fn(vectors_df, edges_df, num_features, max_neighbours, seed)

    monkeypatch.setattr(neighbours, "_introductions", count_comparisons)
    for num_rows in (1_500, 6_000):
        matrix = (
            np.random.default_rng(num_rows).poisson(0.4, (num_rows, 60)).astype(float)
        )
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        fifth_best = [
            np.partition(unit_vectors @ vector, -6)[-6] for vector in unit_vectors
        ]

        result_df = nearest_neighbours(
            make_sparse_df(spark, matrix), "name", 60, 5, tile_rows=100
        )

        hits = sum(
            row.similarity >= fifth_best[int(row.key)] - 1e-9
            for row in result_df.collect()
        )
        assert hits >= 0.9 * 5 * num_rows
    assert comparison_counts[6_000] < 10 * comparison_counts[1_500]


def test_max_edges_per_row_does_not_grow_with_table_size(spark, monkeypatch):
    max_degree_by_size = {}
    original_fn = neighbours._introductions

    def record_max_degree(vectors_df, edges_df, *args):
        max_degree_by_size[vectors_df.count()] = (
            edges_df.groupBy("id").count().agg(F.max("count")).first()[0]
        )
        return original_fn(vectors_df, edges_df, *args)

    monkeypatch.setattr(neighbours, "_introductions", record_max_degree)
    for num_rows in (100, 1_200):
        matrix = (
            np.random.default_rng(num_rows).poisson(2, (num_rows, 20)).astype(float)
        )
        nearest_neighbours(make_sparse_df(spark, matrix), "name", 20, 5)
    assert max_degree_by_size[1_200] == max_degree_by_size[100]


def test_look_up_allows_aqe_skew_join(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(key, xxhash64("id").alias("load"))
    lookup_df = df.groupBy("key").count()
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
    }
    with support.settings(spark, low_threshold_conf):
        assert "skew=true" in support.get_executed_plan(look_up(df, lookup_df, ["key"]))
        assert "skew=true" not in support.get_executed_plan(df.join(lookup_df, "key"))


@pytest.mark.parametrize("hot_key", [0, None])
def test_split_hot_keys_has_few_false_positives_and_preserves_rows(spark, hot_key):
    key = when(col("id") % 5 == 0, hot_key).otherwise(col("id") % 2_000)
    df = spark.range(10_000).withColumn("key", key)

    regular_rows, hot_rows = (
        split_df.collect() for split_df in split_hot_keys(df, "key")
    )

    assert sorted(row.id for row in regular_rows + hot_rows) == list(range(10_000))
    hot_keys = {row.key for row in hot_rows}
    assert hot_key in hot_keys and len(hot_keys) < 50
    assert hot_keys.isdisjoint(row.key for row in regular_rows)
    assert [split_df.count() for split_df in split_hot_keys(df.limit(0), "key")] == [
        0,
        0,
    ]


def test_deduplicate_by_key_drops_duplicates_before_shuffle(spark):
    df = spark.range(1_000, numPartitions=4).withColumn("key", col("id") % 3)
    deduplicated_df = deduplicate_by_key(df, ["key"], ["id"])

    assert sorted(row.id for row in deduplicated_df.collect()) == [0, 1, 2]
    assert (
        "Partial" in support.get_executed_plan(deduplicated_df).partition("Exchange")[2]
    )
