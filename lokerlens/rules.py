"""Keyword rules, skill vocabularies and skill patterns that configure the jobs.

Analysts maintain them in three small tables. They are read once per job, subject to a row limit,
and compiled into column expressions, so applying them to postings needs no join or shuffle.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    flatten,
    get,
    lower,
    sort_array,
    transform,
)

from lokerlens import default_rules, schemas
from lokerlens.errors import JobError
from lokerlens.functions import arrays, cells, text
from lokerlens.sources.tables import read_table, table_path

MAX_RULE_ROWS = 5_000

UNKNOWN = "Unknown"
OTHER_CITY = "Lainnya"

# Default sets used by the jobs. They overlap but are not identical, so they are kept separate.
EDUCATION_RULES = "education"
EXPERIENCE_RULES = "experience"
CITY_RULES = "city"
DASHBOARD_CITY_RULES = "city_dash"
KEYWORD_VOCABULARY = "eda"
SKILL_VOCABULARY = "skills"
SALARY_PATTERNS = "salary14"
CITY_PATTERNS = "geo12"
CHART_PATTERNS = "charts10"
DASHBOARD_PATTERNS = "dash16"


@dataclass(frozen=True)
class KeywordRule:
    """A rule that assigns ``category`` to text containing the lowercase ``keyword``."""

    rule_id: int
    keyword: str
    category: str


@dataclass(frozen=True)
class OrderedRuleSet:
    """Substring rules in order of precedence; the first match wins."""

    rules: tuple[KeywordRule, ...]

    def category(self, column: str, default: str = UNKNOWN) -> Column:
        """Categorise a text column, using ``default`` if no rule matches and 'Unknown' for null."""
        labels = ((rule.keyword, rule.category) for rule in self.rules)
        return cells.label_by_keyword(column, labels, default, null=UNKNOWN)

    def categories(self, default: str = UNKNOWN) -> list[str]:
        """List every value that :meth:`category` can return."""
        return list(
            dict.fromkeys([*(rule.category for rule in self.rules), default, UNKNOWN])
        )

    def city(self, location_col: str = "location") -> Column:
        """Map a location to its city, or to 'Lainnya' (other) if no rule matches."""
        return self.category(location_col, OTHER_CITY).alias("city")

    def matching_ids(self, column: Column | str) -> Column:
        """Return the IDs of all rules that match ``column``, in order of precedence."""
        rules = arrays.collection_literal(
            [asdict(rule) for rule in self.rules],
            "array<struct<rule_id: bigint, keyword: string>>",
        )
        return F.filter(rules, lambda rule: lower(column).contains(rule["keyword"]))[
            "rule_id"
        ]


@dataclass(frozen=True)
class Vocabulary:
    """Skill terms and their skill types. Terms match whole tokens only."""

    skill_types: dict[str, str]

    @property
    def terms(self) -> list[str]:
        """The terms in code-point order."""
        return sorted(self.skill_types)

    def only(self, skill_type: str) -> "Vocabulary":
        """Return the vocabulary filtered to one skill type."""
        types = self.skill_types
        return Vocabulary(
            {
                term: term_type
                for term, term_type in types.items()
                if term_type == skill_type
            }
        )

    def terms_in(self, column: Column | str) -> Column:
        """Extract the distinct vocabulary terms from a text column; empty for null."""
        return text.extract_matching_tokens(text.or_empty(column), self.terms)

    def numbers_in(self, column: Column | str) -> Column:
        """Return the indices in ``terms`` of the distinct terms found in a text column."""
        return transform(self.terms_in(column), lambda term: self.number(term))

    def skill_type(self, term: Column) -> Column:
        """Look up the skill type of a vocabulary term."""
        types = arrays.string_array(
            self.skill_types[vocab_term] for vocab_term in self.terms
        )
        return get(types, self.number(term))

    def number(self, term: Column) -> Column:
        """Return the zero-based index of a term in ``terms``."""
        return (array_position(arrays.string_array(self.terms), term) - 1).cast("int")

    def term(self, index: Column | str) -> Column:
        """Return the term at ``index`` in ``terms``."""
        return get(arrays.string_array(self.terms), index)


@dataclass(frozen=True)
class Skill:
    """A skill label with its keywords and the skill types it is listed under."""

    label: str
    words: tuple[str, ...]
    skill_types: frozenset[str] = frozenset()


@dataclass(frozen=True)
class SkillPatterns:
    """Skills in report order. A skill matches if any of its keywords appears as a whole word."""

    skills: tuple[Skill, ...]

    @property
    def labels(self) -> list[str]:
        """The skill labels in report order."""
        return [skill.label for skill in self.skills]

    def numbers_in(self, column: Column | str) -> Column:
        """Return the sorted indices in ``skills`` of the skills found in the text; empty for null.

        The text is scanned once and its words are looked up in a map. One predicate per skill would
        generate a method too large for the JVM to JIT-compile, which runs dozens of times slower.
        """
        indices_by_word: dict[str, list[int]] = {}
        for index, skill in enumerate(self.skills):
            for word in skill.words:
                indices_by_word.setdefault(word, []).append(index)
        matched_indices = transform(
            text.extract_matching_words(text.or_empty(column), indices_by_word),
            lambda word: arrays.map_lookup(word, indices_by_word, "array<int>"),
        )
        return sort_array(array_distinct(flatten(matched_indices)))

    def label(self, index: Column | str) -> Column:
        """Return the label of the skill at ``index`` in ``skills``."""
        return get(arrays.string_array(self.labels), index)


class RuleCatalog:
    """Access to a directory's ``keyword_rules``, ``skill_vocab`` and ``skill_patterns`` tables.

    Tables are loaded lazily, so a job requires only the ones it uses. If no directory is given,
    the default rules apply.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self.folder = folder
        self._tables: dict[str, list[Row]] = {}

    def ladder(self, rule_set: str) -> OrderedRuleSet:
        """Return the keyword rules in ``rule_set``; a lower ``rule_id`` takes precedence."""
        rows = [row for row in self.rows("keyword_rules") if row.rule_set == rule_set]
        return OrderedRuleSet(
            tuple(
                KeywordRule(row.rule_id, row.keyword.lower(), row.category)
                for row in rows
            )
        )

    def vocabulary(self, name: str | None = None) -> Vocabulary:
        """Return one vocabulary, or all merged. Terms listed as both hard and soft count as hard."""
        skill_types: dict[str, str] = {}
        for row in self.rows("skill_vocab"):
            if name in (None, row.vocab):
                existing_type = skill_types.get(row.term, row.skill_type)
                skill_types[row.term] = min(existing_type, row.skill_type)
        return Vocabulary(skill_types)

    def patterns(self, pattern_set: str | None = None) -> SkillPatterns:
        """Return the skills in one or all pattern sets, ordered by their lowest ``pattern_id``."""
        rows_by_label: dict[str, list[Row]] = {}
        for row in self.rows("skill_patterns"):
            if pattern_set in (None, row.pattern_set):
                rows_by_label.setdefault(row.skill, []).append(row)
        return SkillPatterns(
            tuple(
                Skill(
                    label,
                    words=tuple(dict.fromkeys(row.word for row in rows)),
                    skill_types=frozenset(row.skill_type for row in rows),
                )
                for label, rows in rows_by_label.items()
            )
        )

    def rows(self, table_name: str) -> list[Row]:
        """Return a rule table's rows ordered by ID, caching them on first access."""
        if table_name not in self._tables:
            self._tables[table_name] = self._read(table_name)
        return self._tables[table_name]

    def _read(self, table_name: str) -> list[Row]:
        schema = schemas.RULE_TABLES[table_name]
        if self.folder is None:
            return [
                Row(**dict(zip(schema.names, row)))
                for row in default_rules.rows(table_name)
            ]
        path = table_path(self.folder, table_name)
        rows = read_table(self._spark, path, schema).take(MAX_RULE_ROWS + 1)
        if len(rows) > MAX_RULE_ROWS:
            raise JobError(
                f"{path} has more than {MAX_RULE_ROWS} rows; is it a rule table?"
            )
        if any(value is None for row in rows for value in row):
            raise JobError(f"every row of {path} must fill {', '.join(schema.names)}")
        return sorted(rows)
