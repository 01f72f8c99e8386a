"""Test rule table precedence, edge cases and size validation."""

import pytest

from lokerlens import cli
from lokerlens.errors import JobError
from lokerlens.queries.catalogue import discover_queries
from lokerlens.rules import MAX_RULE_ROWS, RuleCatalog
from lokerlens.schemas import RULE_TABLES
from tests import awkward, support


def make_rule_rows(table_name, *rows):
    columns = RULE_TABLES[table_name].names
    return [dict(zip(columns, (-i, *row))) for i, row in enumerate(rows)]


@pytest.fixture(scope="module")
def odd_rules(tmp_path_factory):
    """Write rules in reverse precedence order, with duplicates, mixed case, new groups and gaps."""
    patterns = [
        (pattern_set, skill, skill_type, word)
        for pattern_set in ("salary14", "geo12", "charts10")
        for skill, skill_type, word in (
            ("Data", "Hard Skill", "sql"),
            ("Data", "Soft Skill", "excel"),
            ("Data", "Hard Skill", "sql"),
            ("Office", "Hard Skill", "excel"),
            ("Never", "Soft Skill", "ui/ux"),
            ("Never", "Soft Skill", "Python"),
        )
    ]
    return support.write_tables(
        tmp_path_factory.mktemp("odd-rules"),
        raw_postings=awkward.generate_tables()["raw_postings"],
        keyword_rules=make_rule_rows(
            "keyword_rules",
            ("experience", "tahun", "Veteran"),
            ("experience", "1", "Junior"),
            ("city", "a", "Anywhere"),
            ("city", "BEKASI", "Bekasi"),
            ("city", "bekasi", "Shadowed"),
            ("city_dash", "", "Everywhere"),
            ("unused", "a", "b"),
        ),
        skill_vocab=make_rule_rows(
            "skill_vocab",
            ("skills", "sql", "Soft Skill"),
            ("skills", "sql", "Hard Skill"),
            ("skills", "ui/ux", "Hard Skill"),
            ("skills", ".sql", "Hard Skill"),
            ("skills", "c++", "Hard Skill"),
            ("skills", "sql excel", "Hard Skill"),
            ("skills", "node", "Hard Skill"),
            ("skills", "Python", "Hard Skill"),
            ("skills", "excel", "Tool"),
        ),
        skill_patterns=make_rule_rows("skill_patterns", *patterns),
    )


@pytest.mark.parametrize(
    "name",
    [
        "rule_coverage",
        "posting_skills",
        "keyword_top_skills",
        "skill_category_analysis",
        "skill_experience_matrix",
        "salary_skill_contrast",
        "top_city_skills",
        "chart_datasets",
        "dashboard_datasets",
    ],
)
def test_query_matches_reference_sql_with_custom_rules(spark, odd_rules, name):
    support.assert_same_rows(
        discover_queries()[name](spark, odd_rules),
        support.run_reference_sql(odd_rules, name),
    )


def test_rule_order_takes_precedence_over_match_position(spark, rules):
    locations = ["Bekasi, Jakarta Timur", "Jakarta", "Pemalang", None]
    actual = support.evaluate_column_function(
        spark, lambda _: rules.ladder("city").city("value"), *locations
    )
    assert actual == ["Jakarta", "Lainnya", "Malang", "Unknown"]


@pytest.mark.parametrize(
    "rows, message",
    [
        ([("city", "a", "A")] * (MAX_RULE_ROWS + 1), "more than"),
        ([("city", None, "A")], "must fill"),
    ],
    ids=["too large", "incomplete"],
)
def test_invalid_rule_table_is_rejected(spark, tmp_path, rows, message):
    rules_dir = support.write_tables(
        tmp_path, keyword_rules=make_rule_rows("keyword_rules", *rows)
    )
    with pytest.raises(JobError, match=message):
        RuleCatalog(spark, rules_dir).ladder("city")


def test_default_rules_can_be_exported_and_match_sample_tables(spark, rules, tmp_path):
    assert cli.main(["rules", "--output", str(tmp_path)], spark) == 0
    assert cli.main(["rules", "--output", str(tmp_path)], spark) == 1

    for defaults in (RuleCatalog(spark), RuleCatalog(spark, str(tmp_path))):
        assert defaults.rows("keyword_rules") == rules.rows("keyword_rules")
        assert defaults.rows("skill_patterns") == rules.rows("skill_patterns")
        assert defaults.vocabulary("eda") == rules.vocabulary("eda")
        assert defaults.vocabulary("skills") == rules.vocabulary("skills")
