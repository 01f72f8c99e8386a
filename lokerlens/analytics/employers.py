"""Employer profiles and competitors, resolved across name variants and job boards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from lokerlens.analytics.common import SALARY, union_all
from lokerlens.functions import numbers, postings
from lokerlens.operators import quantiles
from lokerlens.operators.joins import look_up
from lokerlens.operators.neighbours import nearest_neighbours
from lokerlens.operators.selection import filter_without_pushdown
from lokerlens.operators.skew import split_hot_keys
from lokerlens.rules import OrderedRuleSet, Vocabulary
from lokerlens.session import materialize

TOP_SKILLS = 3
COMPETITORS = 5
MIN_SKILLED_POSTINGS = 3


def filter_with_company_key(cleaned: DataFrame) -> DataFrame:
    """Add ``company_key`` and drop postings where it is null."""
    keyed = cleaned.withColumn("company_key", postings.company_key())
    return filter_without_pushdown(keyed, col("company_key").isNotNull())


def build_hiring_profiles(
    cleaned: DataFrame,
    city_rules: OrderedRuleSet,
    vocabulary: Vocabulary,
    top_skills: int = TOP_SKILLS,
) -> DataFrame:
    """Profile employers: most common name, posting/platform/city counts, median pay, top skills."""
    company_postings = materialize(
        filter_with_company_key(cleaned).select(
            "company_key",
            SALARY,
            "company_name",
            "source_platform",
            city_rules.city(),
            vocabulary.numbers_in("job_requirements").alias("skill_numbers"),
        )
    )
    # Repartition by employer once so the counts need no further shuffle. Hot keys are too large
    # for a single task, so only their partial counts are shuffled.
    regular_rows, hot_key_rows = split_hot_keys(company_postings, "company_key")
    # Set the partition count explicitly: sizing by bytes gives each task too many narrow rows.
    num_partitions = max(company_postings.rdd.getNumPartitions(), 1)
    splits = (regular_rows.repartition(num_partitions, "company_key"), hot_key_rows)
    profiles = union_all(
        _aggregate_profile_counts(df, vocabulary, top_skills) for df in splits
    )
    salary_counts = quantiles.value_counts(
        company_postings.dropna(subset=[SALARY]), ["company_key"], SALARY
    )
    medians = (
        quantiles.rank_values(salary_counts, ["company_key"])
        .groupBy("company_key")
        .agg(quantiles.median().alias("median_salary"))
    )
    # A separate shuffle keeps the join's sort out of the tasks that aggregate the counts.
    return look_up(profiles, medians, ["company_key"], "left").select(
        *profiles.columns[:-1], "median_salary", "top_skills"
    )


def compute_employer_concentration(
    cleaned: DataFrame, city_rules: OrderedRuleSet
) -> DataFrame:
    """Measure how much a few employers dominate each city's postings, and thus its statistics.

    ``effective_employers`` is the inverse Herfindahl index: the number of equal-sized employers
    that would give the same concentration.
    """
    count = col("count")
    count_double = count.cast("double")
    return (
        filter_with_company_key(cleaned)
        .groupBy(city_rules.city(), "company_key")
        .count()
        .groupBy("city")
        .agg(
            F.sum(count).alias("postings"),
            F.count("*").alias("employers"),
            F.min(struct(-count, "company_key"))["company_key"].alias(
                "largest_employer"
            ),
            (F.max(count) / F.sum(count)).alias("largest_share"),
            (
                F.sum(count_double)
                * F.sum(count_double)
                / F.sum(count_double * count_double)
            ).alias("effective_employers"),
        )
    )


def build_skill_vectors(cleaned: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build each employer's sparse vector of postings per skill, plus ``skilled_postings``."""
    skills = posexplode(vocabulary.terms_in("job_requirements")).alias("at", "skill")
    entry = struct(
        vocabulary.number(col("skill")).alias("place"),
        col("n").cast("double").alias("amount"),
    )
    return (
        filter_with_company_key(cleaned)
        .select("company_key", skills)
        .groupBy("company_key", "skill")
        .agg(F.count("*").alias("n"), count_if(col("at") == 0).alias("named_first"))
        .groupBy("company_key")
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            F.sum("named_first").alias("skilled_postings"),
        )
        .select(
            "company_key",
            "skilled_postings",
            col("entries.place").alias("places"),
            col("entries.amount").alias("amounts"),
        )
    )


def find_talent_competitors(
    cleaned: DataFrame,
    vocabulary: Vocabulary,
    num_competitors: int = COMPETITORS,
    min_postings: int = MIN_SKILLED_POSTINGS,
) -> DataFrame:
    """Find nearest neighbours by skill cosine similarity among employers with enough postings."""
    vectors = build_skill_vectors(cleaned, vocabulary).filter(
        col("skilled_postings") >= min_postings
    )
    vector_size = len(vocabulary.terms)
    neighbours = nearest_neighbours(
        materialize(vectors), "company_key", vector_size, num_competitors
    )
    return neighbours.toDF(
        "company_key", "neighbour_rank", "competitor_key", "similarity"
    )


def _aggregate_profile_counts(
    company_postings: DataFrame, vocabulary: Vocabulary, top_skills: int
) -> DataFrame:
    """Compute the count-based columns of :func:`build_hiring_profiles` (all but median pay)."""
    facets = {
        "name": array("company_name"),
        "platform": array("source_platform"),
        "city": array("city"),
        "skill": transform("skill_numbers", vocabulary.term),
    }
    # Avoid unpivot: Spark loses the partitioning information and adds another shuffle.
    facet_structs = (
        struct(lit(name).alias("facet"), values.alias("values"))
        for name, values in facets.items()
    )
    # Pre-aggregate so that even a large employer has only one row per distinct value.
    counts = (
        company_postings.select("company_key", inline(array(*facet_structs)))
        .select("company_key", "facet", explode("values").alias("value"))
        .groupBy("company_key", "facet", "value")
        .agg(F.count("*").alias("n"))
    )
    facet, value = col("facet"), col("value")
    count_desc_key = struct(-col("n"), value)
    skills = sort_array(collect_list(when(facet == "skill", count_desc_key)))
    return counts.groupBy("company_key").agg(
        F.min(when(facet == "name", count_desc_key))["value"].alias("company_name"),
        numbers.total("n", where=facet == "name").alias("postings"),
        F.count(when(facet == "platform", value)).alias("platforms"),
        F.count(when(facet == "city", value)).alias("cities"),
        F.slice(skills["value"], 1, top_skills).alias("top_skills"),
    )
