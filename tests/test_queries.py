"""Test every deterministic query against its reference SQL or brute-force implementation."""

import json
import re
from importlib import resources
from pathlib import Path

import pytest

from lokerlens.queries import sql
from lokerlens.queries.catalogue import discover_queries
from tests import support
from tests.brute_force import api_board, card_board, common, deliveries, state_board

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name in QUERIES if resources.files(sql).joinpath(f"{name}.sql").is_file()
]
BRUTE_FORCE = {
    name: function
    for module in (api_board, card_board, common, deliveries, state_board)
    for name, function in vars(module).items()
    if name in QUERIES
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folder, name):
    actual = QUERIES[name](spark, folder).toArrow()
    expected = support.run_reference_sql(folder, name)

    assert _column_types(actual) == _column_types(expected)
    support.assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_query_matches_brute_force(spark, folder, name):
    rows = support.to_dicts(QUERIES[name](spark, folder))
    parsed_rows = [
        {**r, "payload": json.loads(r["payload"])} if "payload" in r else r
        for r in rows
    ]

    support.assert_same_rows(parsed_rows, BRUTE_FORCE[name](folder))


def test_docs_list_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"(?m)^\| `(\w+)`", guide) == list(QUERIES)


def _column_types(table):
    return [(field.name, field.type.id) for field in table.schema]
