"""Skill demand queries: overall counts, group breakdowns, co-occurrence and trends."""

from pyspark.sql import DataFrame, SparkSession

from lokerlens.analytics import sketches, skill_network, skills, terms, trends
from lokerlens.analytics.common import aggregate_skill_stats
from lokerlens.plans import analyse, explore
from lokerlens.queries.inputs import QueryInputs
from lokerlens.rules import CHART_PATTERNS, DASHBOARD_PATTERNS
from lokerlens.session import unique_work_dir


def requirement_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each token in the job requirements, most frequent first."""
    return explore.count_tokens(
        spark, QueryInputs(spark, folder).stored_cleaned()
    ).table


def keyword_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most mentioned hard skills and soft skills."""
    inputs = QueryInputs(spark, folder)
    return explore.top_keywords(spark, inputs.stored_cleaned(), inputs.rules).table


def emerging_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find fast-growing requirement terms that are not in any skill vocabulary."""
    inputs = QueryInputs(spark, folder)
    return terms.find_emerging_terms(inputs.cleaned(), inputs.rules.vocabulary())


def approx_frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent bigrams in the job requirements, with approximate counts."""
    return sketches.find_frequent_phrases(QueryInputs(spark, folder).cleaned())


def skill_category_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hard-to-soft skill ratio per experience group and write it with both matrices."""
    inputs = QueryInputs(spark, folder)
    output_dir = unique_work_dir(spark, "skills")
    return analyse.analyse_skills(
        spark, inputs.stored_cleaned(), inputs.rules, output_dir
    ).table


def posting_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the vocabulary skills requested by each posting, classified as hard or soft."""
    inputs = QueryInputs(spark, folder)
    return skills.posting_skills(inputs.cleaned(), inputs.skills())


def top_skills_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most requested skills for each experience group and education level."""
    return skills.top_skills_per_group(_compute_skill_counts(spark, folder))


def skill_experience_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count postings per skill and experience group."""
    return skills.build_experience_matrix(_compute_skill_counts(spark, folder))


def skill_education_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count postings per skill and minimum education level."""
    return skills.build_education_matrix(_compute_skill_counts(spark, folder))


def skill_share_by_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of postings requesting each skill, per experience group."""
    inputs = QueryInputs(spark, folder)
    patterns = inputs.rules.patterns(CHART_PATTERNS)
    stats_df = aggregate_skill_stats(inputs.cleaned(), patterns, ["experience_group"])
    return skills.compute_share_by_experience(stats_df, patterns)


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute skill co-occurrence and lift."""
    inputs = QueryInputs(spark, folder)
    return skill_network.compute_cooccurrence(inputs.cleaned(), inputs.skills())


def frequent_skill_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent skill itemsets and their mean salary."""
    inputs = QueryInputs(spark, folder)
    return skill_network.find_frequent_itemsets(inputs.cleaned(), inputs.skills())


def related_skills_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Score skills and employers by personalised PageRank, seeded with the most requested skill."""
    inputs = QueryInputs(spark, folder)
    return skill_network.compute_personalised_pagerank(
        inputs.cleaned(), inputs.skills()
    )


def skill_demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each skill's weekly and trailing four-week share of postings."""
    inputs = QueryInputs(spark, folder)
    return trends.compute_skill_trend(
        inputs.cleaned(), inputs.rules.patterns(DASHBOARD_PATTERNS)
    )


def skill_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each skill's share of postings for the four weeks after the latest collection."""
    origin = trends.latest_collection_week(QueryInputs(spark, folder).raw())
    return trends.forecast_skill_share(skill_demand_trend(spark, folder), origin)


def _compute_skill_counts(spark: SparkSession, folder: str) -> DataFrame:
    inputs = QueryInputs(spark, folder)
    return skills.count_skills(inputs.cleaned(), inputs.skills())
