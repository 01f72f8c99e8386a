"""Job market queries on cities, employers and vacancies."""

from pyspark.sql import DataFrame, SparkSession

from lokerlens.analytics import employers, geography, sketches, trends, vacancies
from lokerlens.plans import analyse
from lokerlens.queries.inputs import QueryInputs
from lokerlens.rules import CITY_PATTERNS, DASHBOARD_CITY_RULES
from lokerlens.session import unique_work_dir
from lokerlens.sources.stored import overwrite_table


def geographic_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return posting counts and pay per city; also write top cities' top skills."""
    inputs = QueryInputs(spark, folder)
    output = unique_work_dir(spark, "geography")
    return analyse.analyse_geography(
        spark, inputs.stored_cleaned(), inputs.rules, output
    ).table


def top_city_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight most requested skills in each of the five cities with the most postings."""
    inputs = QueryInputs(spark, folder)
    patterns = inputs.rules.patterns(CITY_PATTERNS)
    return geography.top_city_skills(inputs.cleaned(), inputs.cities(), patterns)


def city_skill_specialisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each city's demand for each skill relative to the overall market."""
    inputs = QueryInputs(spark, folder)
    patterns = inputs.rules.patterns(CITY_PATTERNS)
    return geography.compute_skill_specialisation(
        inputs.cleaned(), inputs.cities(), patterns
    )


def employer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's largest employer and the employer concentration of its postings."""
    inputs = QueryInputs(spark, folder)
    return employers.compute_employer_concentration(inputs.cleaned(), inputs.cities())


def city_hiring_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Count postings and distinct employers per city and day over a trailing 30-day window."""
    inputs = QueryInputs(spark, folder)
    return trends.compute_rolling_city_activity(inputs.cleaned(), inputs.cities())


def approx_distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct employers per city and month, deriving all totals from stored sketches."""
    inputs = QueryInputs(spark, folder)
    company_sketches = sketches.build_company_sketches(
        inputs.cleaned(), inputs.cities()
    )
    return sketches.estimate_distinct_companies(
        overwrite_table(company_sketches, unique_work_dir(spark, "company-sketches"))
    )


def company_hiring_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build one hiring profile per employer across name variants and boards."""
    inputs = QueryInputs(spark, folder)
    return employers.build_hiring_profiles(
        inputs.cleaned(), inputs.cities(), inputs.skills()
    )


def talent_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """For each employer, find the five employers with the most similar skill demand."""
    inputs = QueryInputs(spark, folder)
    return employers.find_talent_competitors(inputs.cleaned(), inputs.skills())


def cross_board_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find each posting's closest match on another board and the advertised salary difference."""
    inputs = QueryInputs(spark, folder)
    city_rules = inputs.rules.ladder(DASHBOARD_CITY_RULES)
    return vacancies.cross_board_matches(inputs.cleaned(), city_rules)


def repost_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each employer's reposts of the same role into hiring episodes."""
    inputs = QueryInputs(spark, folder)
    return vacancies.repost_episodes(inputs.cleaned(), inputs.cities())


def vacancy_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster postings into vacancies, linking reposts, retitled copies and cross-board copies."""
    inputs = QueryInputs(spark, folder)
    return vacancies.vacancy_clusters(inputs.cleaned(), inputs.cities())
