"""Access to the standard input tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from lokerlens import cleaning
from lokerlens.plans.clean import clean_and_store
from lokerlens.rules import (
    CITY_RULES,
    SKILL_VOCABULARY,
    OrderedRuleSet,
    RuleCatalog,
    Vocabulary,
)
from lokerlens.schemas import RULE_TABLES
from lokerlens.session import unique_work_dir
from lokerlens.sources import filesystem, tables


class QueryInputs:
    """Provides the table paths, rules and postings for an input folder.

    Postings are always cleaned from the raw table using the current rules. The default rules
    apply if the folder has no rule tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        has_rules = any(
            filesystem.exists(spark, path) for path in self.paths(*RULE_TABLES)
        )
        self.rules = RuleCatalog(spark, folder if has_rules else None)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return tables.table_path(self._folder, name)

    def paths(self, *names: str) -> list[str]:
        """Return the paths of the named tables."""
        return [self.path(name) for name in names]

    def log(self, name: str) -> DataFrame:
        """Read the named fetch log."""
        return tables.read_fetch_log(self._spark, self.path(name))

    def raw(self) -> DataFrame:
        """Read the raw postings."""
        return tables.read_raw_postings(self._spark, self.path("raw_postings"))

    def cleaned(self) -> DataFrame:
        """Return the cleaned postings. Only columns used downstream are computed."""
        return cleaning.clean(self.raw(), self.rules)

    def stored_cleaned(self) -> str:
        """Clean the raw postings, write them to a new work directory and return its path."""
        output = unique_work_dir(self._spark, "cleaned")
        clean_and_store(self.raw(), self.rules, output)
        return output

    def cities(self) -> OrderedRuleSet:
        """Return the city rules used by the analyses."""
        return self.rules.ladder(CITY_RULES)

    def skills(self) -> Vocabulary:
        """Return the skill vocabulary used by the analyses."""
        return self.rules.vocabulary(SKILL_VOCABULARY)
