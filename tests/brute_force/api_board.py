"""API board reference queries: response validation, schema drift and embedded JSON payloads."""

import re
from collections import Counter
from lokerlens.schemas import POSTING_FIELDS
from tests.brute_force import common
from tests.brute_force.common import (
    get_nested,
    deduplicate_by_key,
    list_or_empty,
    select_columns,
)
from tests.support import run_reference_sql

ITEM_KEY = ("fetch_id", "item_no")


def api_response_validation(folder):
    return select_columns(
        _validate_responses(folder), "fetch_id", "crawl_id", "verdict", "item_count"
    )


def payload_schema_drift(folder):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    monthly_totals, path_counts = Counter(), Counter()
    for row in _validate_responses(folder):
        month = row["fetched_at"].date().replace(day=1)
        for _, item in row["items"]:
            monthly_totals[month] += 1
            path_counts.update(
                {
                    (
                        month,
                        _format_json_path(path),
                        type_names.get(type(value), "number"),
                    )
                    for path, value in _walk_json(item)[1:]
                }
            )
    return [
        {
            "month_start": month,
            "path": path,
            "json_type": json_type,
            "item_count": count,
            "item_share": count / monthly_totals[month],
            "is_new": not any(
                (other, path, json_type) in path_counts
                for other in monthly_totals
                if other < month
            ),
        }
        for (month, path, json_type), count in path_counts.items()
    ]


def embedded_json_payloads(folder):
    return [
        {
            "fetch_id": row["fetch_id"],
            "payload_no": payload_no,
            "kind": kind,
            "top_keys": sorted(payload),
            "payload": payload,
        }
        for row in common.read_successful_fetches(folder, "public_pages")
        for payload_no, (kind, payload) in enumerate(
            common.extract_payloads(row["body"]), 1
        )
    ]


def _validate_responses(folder):
    results = []
    for row in common.fetches(folder, "api_responses"):
        body = common.parse(row["body"])
        error = get_nested(body, "error")
        opportunities = get_nested(body, "data", "opportunities")
        conditions = {
            "http_error": not common.is_successful_fetch(row),
            "not_object": type(body) is not dict,
            "api_code": repr(get_nested(body, "code")) not in ("None", "200", "'200'"),
            "api_error": type(error) is str and error != "",
            "no_data": type(get_nested(body, "data")) is not dict,
            "no_opportunities": opportunities is None,
            "ok": True,
        }
        verdict = max(conditions, key=conditions.get)
        count, items = (
            (len(list_or_empty(opportunities)), opportunities)
            if verdict == "ok"
            else (None, None)
        )
        results.append(
            {
                **row,
                "verdict": verdict,
                "item_count": count,
                "items": common.objects(items),
            }
        )
    return results


def _deduplicate_per_crawl(rows, *leading_columns):
    return [
        posting
        for crawl_id in {row["crawl_id"] for row in rows}
        for posting in common.deduplicate_postings(
            [row for row in rows if row["crawl_id"] == crawl_id],
            "ApiBoard",
            "crawl_id",
            *leading_columns,
        )
    ]


def _walk_json(value, path=()):
    """Return (path, value) for every node of a JSON value, in document order."""
    children = value.items() if type(value) is dict else enumerate(list_or_empty(value))
    return [(path, value)] + [
        node
        for segment, child in children
        for node in _walk_json(child, (*path, segment))
    ]


def _format_json_path(path):
    return "".join("[]" if type(segment) is int else f".{segment}" for segment in path)[
        1:
    ]
