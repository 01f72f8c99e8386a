"""Jobs that inspect stored tables and profile the cleaned table, its tokens and keywords."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc

from lokerlens.analytics import profile, terms
from lokerlens.plans.clean import read_cleaned
from lokerlens.plans.outcome import JobResult
from lokerlens.rules import KEYWORD_VOCABULARY, RuleCatalog
from lokerlens.sources.stored import StoredTable


def show_table(spark: SparkSession, table: str) -> JobResult:
    """Return the current rows of a stored table."""
    return JobResult(StoredTable(spark, table).read())


def list_superseded(spark: SparkSession, table: str) -> JobResult:
    """List a table's superseded folders, which can be deleted once no running job reads them."""
    folders = StoredTable(spark, table).superseded_folders()
    return JobResult(spark.createDataFrame(zip(folders), "folder string"))


def profile_postings(spark: SparkSession, cleaned: str) -> JobResult:
    """Report the shape, nulls, duplicates and value distributions of the cleaned table."""
    metrics = profile.build_profile(read_cleaned(spark, cleaned))
    return JobResult(metrics.orderBy("section", desc("n"), "item"))


def count_tokens(spark: SparkSession, cleaned: str) -> JobResult:
    """Count each token in the requirements text, sorted by descending frequency."""
    counts = terms.token_counts(read_cleaned(spark, cleaned))
    return JobResult(counts.orderBy(desc("occurrences"), "token"))


def top_keywords(
    spark: SparkSession,
    cleaned: str,
    rules: RuleCatalog,
    vocabulary: str = KEYWORD_VOCABULARY,
    limit: int = terms.TOP_TERMS,
) -> JobResult:
    """List the most frequently mentioned hard and soft skills in a vocabulary."""
    top_terms = terms.get_top_terms(
        read_cleaned(spark, cleaned), rules.vocabulary(vocabulary), limit
    )
    return JobResult(top_terms.orderBy("skill_type", "skill_rank"))
