"""Cluster postings into job families using k-means on their required hard skills."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from lokerlens.functions import arrays, numbers
from lokerlens.operators import matrices
from lokerlens.operators.selection import filter_without_pushdown
from lokerlens.rules import Vocabulary
from lokerlens.session import run_concurrently, materialize

NUM_FAMILIES = 12
NUM_TOP_SKILLS = 5

# k-means converges to a local optimum, so run it with several seeds and keep the best model.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 100
_SKILL_SETS_PER_TASK = 200_000


@dataclass(frozen=True)
class JobFamilies:
    """Each posting's family and squared distance; each family's size, centroid and top skills."""

    members: DataFrame
    summary: DataFrame


def cluster_job_families(
    cleaned_df: DataFrame, skills: Vocabulary, n_families: int = NUM_FAMILIES
) -> JobFamilies:
    """Cluster postings that require any of ``skills`` into at most ``n_families`` families."""
    skill_ids = sort_array(skills.numbers_in("job_requirements")).alias("places")
    postings = materialize(
        filter_without_pushdown(
            cleaned_df.select("row_id", skill_ids), size("places") > 0
        )
    )
    assign_family = _fit(postings, len(skills.terms), n_families)
    summary = materialize(
        _summarise_families(assign_family(_count_skill_sets(postings)), skills)
    )

    # For a binary vector x, |x - m|^2 is |m|^2 plus the sum of 1 - 2m over the posting's skills.
    centroid = col("mean_vector")
    squared_distance = aggregate(
        "places",
        col("squared_length"),
        lambda acc, skill_id: acc + 1 - 2 * centroid[skill_id],
    )
    # Broadcast the summary, which has only one row per family.
    members = (
        assign_family(postings)
        .join(broadcast(summary), "family_id")
        .select(
            "row_id",
            size("places").alias("skill_count"),
            "family_id",
            greatest(squared_distance, lit(0.0)).alias("distance"),
        )
    )
    return JobFamilies(members, summary.drop("squared_length"))


def _count_skill_sets(postings: DataFrame) -> DataFrame:
    return postings.groupBy("places").agg(count("*").alias("postings"))


def _fit(
    postings: DataFrame, n_skills: int, n_families: int
) -> Callable[[DataFrame], DataFrame]:
    """Fit k-means on count-weighted skill sets and return a transform that adds ``family_id``."""

    def with_features(df: DataFrame) -> DataFrame:
        sparse_df = df.withColumn("amounts", matrices.ones("places"))
        return sparse_df.withColumn("features", matrices.to_ml_vector(n_skills))

    n_sets = _count_skill_sets(postings).count()
    if min(n_sets, n_families) < 2:
        return lambda df: df.withColumn("family_id", lit(0))
    # Initialization depends on row order, so partition and sort by content for determinism.
    skill_sets = _count_skill_sets(postings).repartition(
        1 + n_sets // _SKILL_SETS_PER_TASK, "places"
    )
    train_df = materialize(with_features(skill_sets.sortWithinPartitions("places")))

    def fit_model(seed: int) -> KMeansModel:
        return matrices.k_means(
            k=n_families,
            weightCol="postings",
            predictionCol="family_id",
            maxIter=_MAX_ITERATIONS,
            seed=seed,
        ).fit(train_df)

    models = run_concurrently(
        postings.sparkSession, *(partial(fit_model, seed) for seed in _SEEDS)
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return lambda df: best_model.transform(with_features(df))


def _summarise_families(skill_sets: DataFrame, skills: Vocabulary) -> DataFrame:
    skill_counts = (
        skill_sets.select(
            "family_id", "postings", posexplode("places").alias("at", "place")
        )
        .groupBy("family_id", "place")
        .agg(
            F.sum("postings").alias("holders"),
            numbers.total("postings", where=col("at") == 0).alias("counted_once"),
        )
        .groupBy("family_id")
        .agg(
            F.sum("counted_once").alias("postings"),
            map_from_entries(collect_list(struct("place", "holders"))).alias("holders"),
            sort_array(collect_list(struct(-col("holders"), "place"))).alias(
                "by_demand"
            ),
        )
    )
    centroid = transform(
        sequence(lit(0), lit(len(skills.terms) - 1)),
        lambda i: coalesce(try_element_at("holders", i), lit(0)) / col("postings"),
    )
    top_skill_ids = F.slice("by_demand.place", 1, NUM_TOP_SKILLS)
    return skill_counts.select(
        "family_id",
        "postings",
        transform(top_skill_ids, lambda skill_id: skills.term(skill_id)).alias(
            "leading_skills"
        ),
        arrays.string_array(skills.terms).alias("skills"),
        centroid.alias("mean_vector"),
    ).withColumn(
        "squared_length",
        aggregate("mean_vector", lit(0.0), lambda acc, x: acc + x * x),
    )
