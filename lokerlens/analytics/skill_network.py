"""Skill relationships: co-occurrence, frequent itemsets and employer-skill graph PageRank."""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    col,
    lit,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from lokerlens.analytics.common import aggregate_pay_totals
from lokerlens.analytics.employers import build_skill_vectors
from lokerlens.errors import JobError
from lokerlens.functions import arrays, numbers
from lokerlens.operators import matrices
from lokerlens.operators.itemsets import frequent_itemsets, with_maximal_flag
from lokerlens.rules import Vocabulary
from lokerlens.session import materialize

MIN_POSTINGS = 3
MIN_SUPPORT = Fraction(5, 1000)

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85


def compute_cooccurrence(
    cleaned: DataFrame, vocabulary: Vocabulary, min_postings: int = MIN_POSTINGS
) -> DataFrame:
    """Return skill pairs that co-occur in postings, with their lift and Jaccard index."""
    # Append a sentinel index to every posting so the Gram matrix also yields the posting total.
    sentinel_index = len(vocabulary.terms)
    indices = array_append(vocabulary.numbers_in("job_requirements"), sentinel_index)
    vectors = cleaned.select(indices.alias("places")).select(
        "places", matrices.ones("places")
    )

    i = col("i")
    j = col("j")
    product = col("product").cast("bigint")

    def max_product_over(axis: str, condition: Column) -> Column:
        return F.max(when(condition, product)).over(Window.partitionBy(axis))

    count_both, count_a, count_b = (
        col(f"postings_{name}") for name in ("both", "a", "b")
    )
    return (
        matrices.gram_matrix(vectors, sentinel_index + 1)
        .withColumns(
            {"postings_both": product, "postings_b": max_product_over("j", i == j)}
        )
        .withColumn("postings_a", max_product_over("i", i == j))
        .withColumn("all_postings", F.max(count_b).over(Window.partitionBy("i")))
        .filter((i < j) & (j < sentinel_index) & (count_both >= min_postings))
        .select(
            vocabulary.term(i).alias("skill_a"),
            vocabulary.term(j).alias("skill_b"),
            count_both,
            count_a,
            count_b,
            (
                count_both.cast("double")
                * col("all_postings")
                / (count_a.cast("double") * count_b)
            ).alias("lift"),
            (count_both / (count_a + count_b - count_both)).alias("jaccard"),
        )
    )


def find_frequent_itemsets(
    cleaned: DataFrame,
    vocabulary: Vocabulary,
    min_support: Fraction = MIN_SUPPORT,
    min_postings: int = MIN_POSTINGS,
) -> DataFrame:
    """Return all frequent itemsets of two or more skills, with their mean salary."""
    skills = sort_array(vocabulary.numbers_in("job_requirements")).alias("items")
    baskets = materialize(aggregate_pay_totals(cleaned, [skills]))
    (total_postings,) = baskets.agg(numbers.total("postings")).first()
    min_count = max(min_postings, math.ceil(min_support * total_postings))

    itemsets = frequent_itemsets(baskets, ["postings", "salaried", "pay"], min_count)
    return with_maximal_flag(materialize(itemsets.filter(size("items") > 1))).select(
        array_join(transform("items", lambda item: vocabulary.term(item)), " ").alias(
            "skill_set"
        ),
        size("items").alias("set_size"),
        col("postings").cast("bigint"),
        try_divide("pay", "salaried").alias("avg_salary"),
        "is_maximal",
    )


def compute_personalised_pagerank(
    cleaned: DataFrame,
    vocabulary: Vocabulary,
    seed_skill: str | None = None,
    iterations: int = PAGERANK_ITERATIONS,
    damping: float = PAGERANK_DAMPING,
) -> DataFrame:
    """Compute personalised PageRank for skills and employers, restarting at ``seed_skill``.

    The seed defaults to the most requested skill. The employer-skill graph is bipartite, so two
    hops lead from skills back to skills. Spark sums the two-hop weights over all employers in one
    pass. The driver then iterates on that small matrix, and a second pass scores the employers.
    """
    num_skills = len(vocabulary.terms)
    employer_vectors = materialize(
        build_skill_vectors(cleaned, vocabulary).withColumn(
            "weight", aggregate("amounts", lit(0.0), lambda acc, x: acc + x)
        )
    )
    scaled = transform("amounts", lambda weight: weight / sqrt("weight"))
    two_hop_weights = matrices.local_gram_matrix(
        employer_vectors.withColumn("amounts", scaled), num_skills
    )
    skill_weights = np.rint(two_hop_weights.sum(axis=1))
    connected_indices = np.flatnonzero(skill_weights)

    restart = np.zeros(num_skills)
    if seed_skill is not None and seed_skill not in (
        vocabulary.terms[index] for index in connected_indices
    ):
        raise JobError(f"no employer asks for the skill {seed_skill!r}")
    if len(connected_indices):
        restart[
            (
                np.argmax(skill_weights)
                if seed_skill is None
                else vocabulary.terms.index(seed_skill)
            )
        ] = 1.0

    # Each skill's final contribution per unit of edge weight also determines the employer scores.
    skill_scores = restart
    unit_contribs = np.zeros(num_skills)
    for _ in range(iterations):
        skill_scores, unit_contribs = (
            damping * two_hop_weights @ unit_contribs + (1 - damping) * restart,
            damping * skill_scores / np.maximum(skill_weights, 1),
        )

    unit_contribs_col = arrays.collection_literal(
        unit_contribs.tolist(), "array<double>"
    )
    contribs = zip_with(
        "places", "amounts", lambda index, weight: unit_contribs_col[index] * weight
    )
    employers = employer_vectors.select(
        lit("company").alias("node_type"),
        col("company_key").alias("node"),
        aggregate(contribs, lit(0.0), lambda acc, x: acc + x).alias("score"),
    )
    index = col("id").cast("int")
    skills = (
        cleaned.sparkSession.range(num_skills, numPartitions=1)
        .filter(index.isin(connected_indices.tolist()))
        .select(
            lit("skill").alias("node_type"),
            vocabulary.term(index).alias("node"),
            arrays.collection_literal(skill_scores.tolist(), "array<double>")[
                index
            ].alias("score"),
        )
    )
    return employers.unionByName(skills)
