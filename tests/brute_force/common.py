"""Shared helpers for the brute-force reference collectors."""

import html
import json
import re
from datetime import datetime
from functools import reduce
from html.parser import HTMLParser

from lokerlens.functions.postings import POSTING_KEY_FIELDS
from lokerlens.schemas import POSTING_FIELDS
from tests.support import read_rows


class Page(HTMLParser):
    """HTML parser that collects each element's attributes and inner HTML in document order."""

    def __init__(self, markup):
        super().__init__(convert_charrefs=False)
        self.markup = markup or ""
        self.elements = []
        self._unclosed = []
        self._line_starts = [0] + [
            match.end() for match in re.finditer("\n", self.markup)
        ]
        self.feed(self.markup)

    def select(self, *selectors):
        def matches(element, name, _, css_class):
            classes = (element.get("class") or "").split()
            return element["tag"] == name and (not css_class or css_class in classes)

        return [
            e
            for e in self.elements
            if any(matches(e, *s.partition(".")) for s in selectors)
        ]

    def handle_starttag(self, tag, attrs):
        start = self._position() + len(self.get_starttag_text())
        self.elements.append({**dict(attrs), "tag": tag, "start": start, "inner": ""})
        self._unclosed.append(self.elements[-1])

    def handle_endtag(self, tag):
        candidates = [element for element in self._unclosed if element["tag"] == tag]
        if candidates:
            self._unclosed.remove(candidates[-1])
            candidates[-1]["inner"] = self.markup[
                candidates[-1]["start"] : self._position()
            ]

    def _position(self):
        line, column = self.getpos()
        return self._line_starts[line - 1] + column


def fetches(folder, name):
    rows_by_id = {row["fetch_id"]: row for row in read_rows(folder, name)}
    return [rows_by_id[fetch_id] for fetch_id in sorted(rows_by_id)]


def is_successful_fetch(row):
    return row["http_status"] is not None and row["http_status"] < 400


def read_successful_fetches(folder, name):
    return [row for row in fetches(folder, name) if is_successful_fetch(row)]


def parse(text, **options):
    try:
        return json.loads(text, **options)
    except (TypeError, ValueError):
        return None


def get_nested(value, *keys):
    return reduce(
        lambda node, name: node.get(name) if isinstance(node, dict) else None,
        keys,
        value,
    )


def list_or_empty(value):
    return value if isinstance(value, list) else []


def objects(value):
    """Return (1-based position, object) for each object in a JSON array."""
    return [
        (i, entry)
        for i, entry in enumerate(list_or_empty(value), 1)
        if isinstance(entry, dict)
    ]


def extract_payloads(body, **options):
    scripts = Page(body).select("script")

    def parse_scripts(name, attr_value):
        return [
            parse(s["inner"].strip(), **options)
            for s in scripts
            if s.get(name) == attr_value
        ]

    payloads = [("state", value) for value in parse_scripts("id", "__NEXT_DATA__")[:1]]
    for value in parse_scripts("type", "application/ld+json"):
        payloads += [("ld", entry) for entry in list_or_empty(value) or [value]]
    return [(kind, value) for kind, value in payloads if isinstance(value, dict)]


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def deduplicate_by_key(items, key=lambda item: item):
    first_by_key = {}
    for item in items:
        first_by_key.setdefault(key(item), item)
    return list(first_by_key.values())


def posting_key(row):
    return tuple(row[name].strip().lower() for name in POSTING_KEY_FIELDS)


def deduplicate_postings(rows, platform, *leading_columns):
    deduplicated = deduplicate_by_key(rows, posting_key)
    return select_columns(
        [{**row, "source_platform": platform} for row in deduplicated],
        *leading_columns,
        *POSTING_FIELDS
    )


def squeezed(text):
    return " ".join((text or "").split())


def contains_any(text, phrases):
    return any(phrase in text.lower() for phrase in phrases)


def format_salary_range(*bounds):
    amounts = deduplicate_by_key(bound for bound in bounds if bound is not None)
    return " - ".join(
        "Rp " + format(int(amount), "_").replace("_", ".") for amount in amounts
    )


def format_date(written):
    try:
        datetime.fromisoformat(written)
    except (TypeError, ValueError):
        return ""
    return written[:10]


def plain_text(markup):
    line_break_pattern = r"(?i)<\s*(?:br\s*/?|/?\s*(?:p|div|li)(?:[^\w>][^>]*)?)>"
    blocks = re.split(line_break_pattern, html.unescape((markup or "").strip()))
    text = " ".join(re.split("<[^>]+>", "\n".join(blocks)))
    lines = text.translate(str.maketrans("\t\r\f\v", "    ")).split("\n")
    return re.sub(" +", " ", "\n".join(line for line in lines if line.strip())).strip()


def clean_list_entries(entries):
    def strip_list_markers(entry):
        while entry[:1].isspace() or entry[:1] in tuple("0123456789-•●*.()"):
            entry = entry[1:]
        return entry.rstrip(" -")

    return deduplicate_by_key(filter(None, map(strip_list_markers, entries)), str.lower)


def html_to_text(folder):
    pages = read_rows(folder, "pages")
    return [
        {"page_id": page["page_id"], "text": plain_text(page["html"])} for page in pages
    ]
