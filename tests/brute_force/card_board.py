"""Reference queries for the job board that lists postings as HTML cards."""

import html
import re
from datetime import timedelta
from itertools import accumulate
from urllib.parse import urljoin

from lokerlens.collectors import card_board as layout
from lokerlens.collectors import descriptions as wording
from lokerlens.functions.postings import CONTENT_FIELDS
from tests.brute_force import common
from tests.brute_force.common import (
    Page,
    get_nested,
    select_columns,
    contains_any,
    squeezed,
)

CARD_KEY = ("fetch_id", "card_no")


def listing_cards(folder):
    fields = ("job_title", "company_name", "location", "job_url", "posted_date")
    return select_columns(_load_cards(folder), *CARD_KEY, *fields)


def card_detail_fields(folder):
    fields = (
        "company_name",
        "posted_date",
        "salary_range",
        "job_type",
        "experience_level",
    )
    return select_columns(_load_details(folder), "fetch_id", *fields)


def description_inference(folder):
    return select_columns(
        _load_details(folder), "fetch_id", "education_req", "salary_text"
    )


def description_sections(folder):
    return [
        {
            "fetch_id": detail["fetch_id"],
            "section": section,
            "line_no": line_no,
            "line": line,
        }
        for detail in _load_details(folder)
        for section, lines in detail["sections"].items()
        for line_no, line in enumerate(lines, 1)
    ]


def description_bullets(folder):
    return select_columns(
        _load_details(folder), "fetch_id", "job_requirements", "job_responsibilities"
    )


def collect_card_board(folder):
    latest_detail_by_url = {
        detail["url"]: detail for detail in _load_details(folder) if detail["url"]
    }
    postings = []
    for card in _load_titled_cards(folder):
        detail = latest_detail_by_url.get(card["job_url"], {})
        defaults = {
            "job_type": "Tidak Disebutkan",
            "salary_range": detail.get("salary_text"),
        }
        fallback = defaults | card
        fields = {
            name: detail.get(name) or fallback.get(name) or ""
            for name in CONTENT_FIELDS
        }
        postings.append({**card, **fields})
    deduplicated = common.deduplicate_postings(postings, "CardBoard", *CARD_KEY)
    return [
        row
        for row in deduplicated
        if [row[name] for name in CONTENT_FIELDS].count("") <= 2
    ]


def stream_card_detail_join(folder):
    details_by_join_key = {}
    for detail in sorted(_load_details(folder), key=lambda row: row["fetched_at"]):
        details_by_join_key.setdefault(
            (detail["crawl_id"], detail["url"] or None), []
        ).append(detail)
    rows = []
    for card in _load_titled_cards(folder):
        details_in_window = (
            detail
            for detail in details_by_join_key.get(
                (card["crawl_id"], card["job_url"]), []
            )
            if timedelta(0)
            <= detail["fetched_at"] - card["fetched_at"]
            <= timedelta(hours=1)
        )
        detail = next(details_in_window, {})
        detail_fields = {
            name: detail.get(name) for name in ("job_type", "experience_level")
        }
        card_fields = select_columns([card], *CARD_KEY, "job_title")[0]
        rows.append(
            {**card_fields, "detail_fetch_id": detail.get("fetch_id"), **detail_fields}
        )
    return rows


def _extract_text(markup):
    return squeezed(html.unescape(" ".join(re.split("<[^>]+>", markup))))


def _select_text(page, selectors):
    elements = page.select(*selectors)
    return _extract_text(elements[0]["inner"] if elements else page.markup)


def _load_titled_cards(folder):
    return [card for card in _load_cards(folder) if card["job_title"]]


def _load_cards(folder):
    return [
        {
            **row,
            "card_no": card_no,
            **_parse_card_fields(Page(card["inner"]), row["fetched_at"].date()),
        }
        for row in common.read_successful_fetches(folder, "card_list_pages")
        for card_no, card in enumerate(
            Page(row["body"]).select(*layout.CARD_SELECTORS), 1
        )
    ]


def _parse_card_fields(card, fetch_date):
    link = (card.select(*layout.CARD_LINK_SELECTORS) or [{}])[0].get("href", "")
    time_element = (card.select("time") or [{"inner": ""}])[0]
    age_text = (
        time_element.get("datetime") or _extract_text(time_element["inner"])
    ).lower()
    days_per_unit = {
        "day": 1,
        "hari": 1,
        "week": 7,
        "minggu": 7,
        "month": 30,
        "bulan": 30,
    }
    ages_in_days = [0] * contains_any(
        age_text, ("today", "hari ini", "just now", "baru saja")
    ) + [
        int(count) * days_per_unit[unit]
        for count, unit in re.findall(
            f"([0-9]+) ?({'|'.join(days_per_unit)})", age_text
        )
    ]
    posted_dates = [
        str(fetch_date - timedelta(age))
        for age in ages_in_days[:1]
        if age < fetch_date.toordinal()
    ]
    return {
        **{
            name: _select_text(card, selectors)
            for name, selectors in layout.CARD_TEXT_SELECTORS.items()
        },
        "job_url": link and urljoin(layout.BASE_URL, link),
        "posted_date": "".join(posted_dates),
    }


def _load_details(folder):
    rows = common.read_successful_fetches(folder, "card_detail_pages")
    return [{**row, **_parse_detail_fields(row["body"])} for row in rows]


def _parse_detail_fields(body):
    page = Page(body)
    json_ld_nodes = (
        value
        for kind, value in common.extract_payloads(body, parse_float=str)
        if kind == "ld"
    )
    node = next(
        (
            value
            for value in json_ld_nodes
            if contains_any(repr(value.get("@type")), ["jobposting"])
        ),
        {},
    )
    criteria = {
        "employment type": squeezed(node.get("employmentType")),
        "seniority level": "",
    }
    for entry in (
        Page(element["inner"]) for element in page.select(*layout.CRITERION_SELECTORS)
    ):
        label, value = _select_text(
            entry, layout.CRITERION_LABEL_SELECTORS
        ), _select_text(entry, layout.CRITERION_VALUE_SELECTORS)
        matched_names = [
            name for name in criteria if value and contains_any(label, [name])
        ]
        criteria |= dict.fromkeys(matched_names[:1], value)

    html_descriptions = [
        element["inner"] for element in page.select(*layout.DESCRIPTION_SELECTORS)
    ]
    description = (
        html_descriptions[0] if html_descriptions else node.get("description") or ""
    )
    text = _extract_text(description)
    sections = _split_sections(description)
    requirements, responsibilities = (
        _clean_entries(lines) for lines in sections.values()
    )
    responsibilities = common.deduplicate_by_key(
        requirements + responsibilities, str.lower
    )[len(requirements) :]
    salary_bounds = [
        get_nested(node, "baseSalary", "value", bound)
        for bound in ("minValue", "maxValue")
    ]
    posted_date = squeezed(node.get("datePosted"))[:10]
    return {
        "company_name": squeezed(get_nested(node, "hiringOrganization", "name")),
        "posted_date": (
            posted_date if re.sub("[0-9]", "9", posted_date) == "9999-99-99" else ""
        ),
        "salary_range": (
            "" if None in salary_bounds else " - ".join(map(str, salary_bounds))
        ),
        "job_type": criteria["employment type"],
        "experience_level": criteria["seniority level"],
        "education_req": ", ".join(
            e for e in wording.EDUCATION_LEVELS if contains_any(text, [e.lower()])
        ),
        "salary_text": " - ".join(
            re.findall("(?i)(?:idr|rp) ?[0-9,.]+(?:k|m| k| m|)", text)[:2]
        ),
        "sections": sections,
        "job_requirements": " | ".join(requirements),
        "job_responsibilities": " | ".join(responsibilities),
    }


def _split_sections(description):
    def match_section_heading(line):
        headings = {
            "req": wording.REQUIREMENT_HEADINGS,
            "resp": wording.RESPONSIBILITY_HEADINGS,
        }
        return next(
            (
                name
                for name, keywords in headings.items()
                if contains_any(line, keywords)
            ),
            None,
        )

    def is_short_heading(line):
        masked = re.sub("[A-Za-zÀ-ÿ]", "a", line.removesuffix(":"))
        is_short = len(line.split()) <= 6 and len(masked) <= 61
        return is_short and masked.startswith("a") and set(masked) <= set("a /&-")

    with_newlines = re.sub(
        r"(?i)</(?:p|li|div|h[234])>|<br\s*/?>", "\n", html.unescape(description)
    )
    lines = list(
        filter(
            None,
            map(squeezed, " ".join(re.split("<[^>]+>", with_newlines)).split("\n")),
        )
    )
    line_sections = accumulate(
        map(match_section_heading, lines), lambda current, matched: matched or current
    )
    labeled_lines = [
        (section, line)
        for section, line in zip(line_sections, lines)
        if section and not match_section_heading(line) and not is_short_heading(line)
    ] or [
        ("req" if contains_any(line, wording.REQUIREMENT_HINTS) else "resp", line)
        for line in lines
    ]
    return {
        name: [line for section, line in labeled_lines if section == name][:20]
        for name in ("req", "resp")
    }


def _clean_entries(lines):
    entries = common.clean_list_entries(
        part for line in lines for part in re.split("[|•]", line)
    )
    return [
        entry for entry in entries if entry.lower() not in wording.BOILERPLATE_LINES
    ]
