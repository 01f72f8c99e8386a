"""Queries for predictions, clusters and vocabularies learned from the postings."""

from pyspark.sql import DataFrame, SparkSession

from lokerlens.models import occupations, synonyms
from lokerlens.plans import learn
from lokerlens.queries.inputs import QueryInputs
from lokerlens.session import unique_work_dir


def salary_estimate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save a model, and return each posting's predicted salary."""
    inputs = QueryInputs(spark, folder)
    output = unique_work_dir(spark, "salary-model")
    return learn.train(inputs.cleaned(), inputs.rules, "salary", output).table


def experience_group_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save a model, and return each posting's predicted experience group."""
    inputs = QueryInputs(spark, folder)
    output = unique_work_dir(spark, "experience-model")
    return learn.train(inputs.cleaned(), inputs.rules, "experience", output).table


def salary_factor_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the salary multiplier for each skill, city, experience group and education level."""
    inputs = QueryInputs(spark, folder)
    output = unique_work_dir(spark, "pay-factors")
    return learn.fit_pay_factors(inputs.cleaned(), inputs.rules, output).table


def job_family_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster postings into job families by hard skills, and write the family summaries."""
    inputs = QueryInputs(spark, folder)
    output = unique_work_dir(spark, "job-families")
    return learn.find_job_families(inputs.cleaned(), inputs.rules, output).table


def requirement_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic distribution and dominant topic of each posting's description."""
    return learn.find_topics(
        QueryInputs(spark, folder).cleaned(), unique_work_dir(spark, "topics")
    ).table


def skill_synonym_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate synonym pairs of Indonesian and English skill terms."""
    inputs = QueryInputs(spark, folder)
    return synonyms.propose_synonyms(inputs.cleaned(), inputs.rules.patterns())


def job_title_canonical_names(spark: SparkSession, folder: str) -> DataFrame:
    """Map each job title to its level, canonical title and occupation."""
    inputs = QueryInputs(spark, folder)
    return occupations.canonical_titles(inputs.cleaned(), inputs.cities())
