"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql.functions import inline, lit
from lokerlens.functions import markup, payloads
from lokerlens.queries.catalogue import discover_queries
from lokerlens.sources.tables import read_table
from tests import support

SAMPLE_DIR = support.get_sample_dir("sf0.001")


def get_plan_operators(df):
    """Return (name, output columns, description) for every operator in the physical plan."""
    stack = [df._jdf.queryExecution().executedPlan()]
    operators = []
    while stack:
        node = stack.pop()
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
        operators.append(
            (node.nodeName(), set(node.schema().fieldNames()), node.simpleString(1_000))
        )
    return operators


@pytest.fixture(autouse=True)
def fixed_plans(spark):
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with support.settings(spark, overrides):
        yield


def test_json_paths_are_extracted_without_python_udfs(spark):
    document = lit('{"a": [1.5, {"b": null}, []], "": {"c": "x"}, "d": true}')
    paths_df = spark.range(1).select(inline(payloads.value_paths(document)))

    assert not any(
        re.search("Python|Arrow", name) for name, _, _ in get_plan_operators(paths_df)
    )
    assert sorted(map(" ".join, paths_df.collect())) == [
        " object",
        ".c string",
        "a array",
        "a[] array",
        "a[] number",
        "a[] object",
        "a[].b null",
        "d boolean",
    ]


def test_only_rare_html_entities_use_python_udf(spark, monkeypatch):
    monkeypatch.setattr(markup, "_unescape", str.upper)
    actual = support.evaluate_column_function(
        spark, markup.decode_entities, "a &amp; b", "caf&eacute;", None
    )
    assert actual == ["a & b", "CAF&EACUTE;", None]


def test_cleaning_prunes_unused_columns_before_shuffle(spark):
    operators = get_plan_operators(
        discover_queries()["salary_coverage"](spark, SAMPLE_DIR)
    )

    shuffled_columns = [columns for name, columns, _ in operators if name == "Exchange"]
    assert shuffled_columns[-1] == {"row_id", "fingerprint", "salary_range"}


@pytest.mark.parametrize(
    "query",
    [
        "posting_skills",
        "top_skills_per_group",
        "skill_experience_matrix",
        "salary_skill_contrast",
        "skill_premium_adjusted",
        "top_city_skills",
        "skill_demand_trend",
        "city_hiring_rolling",
        "repost_episodes",
        "rule_coverage",
    ],
)
def test_query_uses_single_scan_without_joins_or_python_udfs(spark, query):
    names = [
        name
        for name, _, _ in get_plan_operators(
            discover_queries()[query](spark, SAMPLE_DIR)
        )
    ]

    assert sum(name.startswith("Scan") for name in names) == 1
    assert not any(re.search("Join|Cartesian|Python|Arrow", name) for name in names)
