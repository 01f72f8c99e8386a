"""Reference queries for the job board that embeds postings in its JSON page state."""

import re
from itertools import dropwhile, takewhile
from urllib.parse import urlsplit

from lokerlens.collectors.state_board import RESPONSIBILITY_HEADINGS
from tests.brute_force import common
from tests.brute_force.common import (
    get_nested,
    deduplicate_by_key,
    list_or_empty,
    select_columns,
)


def state_item_offer_terms(folder):
    fields = ("experience_level", "salary_range", "posted_date")
    return select_columns(_load_items(folder), "fetch_id", "item_no", *fields)


def state_listing_items(folder):
    fields = ("job_title", "company_name", "location", "job_type", "education_req")
    return select_columns(
        _load_distinct_jobs(folder),
        "job_id",
        "fetch_id",
        "item_no",
        *fields,
        "job_requirements",
    )


def state_detail_responsibilities(folder):
    def is_content(text):
        return not common.contains_any(text, RESPONSIBILITY_HEADINGS)

    rows = []
    for row in common.read_successful_fetches(folder, "state_detail_pages"):
        job_id = urlsplit(row["url"]).path.strip("/").rpartition("/")[2]
        description_json = get_nested(
            _extract_page_state(row),
            "props",
            "apolloCache",
            f"Job:{job_id}",
            "descriptionJsonString",
        )
        blocks = list_or_empty(get_nested(common.parse(description_json), "blocks"))
        texts = dropwhile(
            is_content, ((get_nested(block, "text") or "").strip() for block in blocks)
        )
        section = takewhile(
            lambda text: not text.endswith(":"), filter(is_content, texts)
        )
        responsibilities = filter(
            None, (common.squeezed(text).lstrip("0123456789 -•.)") for text in section)
        )
        rows.append(
            {
                **row,
                "job_id": job_id,
                "job_responsibilities": " | ".join(responsibilities),
            }
        )
    return select_columns(rows, "fetch_id", "job_id", "job_responsibilities")


def collect_state_board(folder):
    details = state_detail_responsibilities(folder)
    responsibilities_by_id = {
        row["job_id"]: row["job_responsibilities"] for row in details
    }
    jobs = [
        {**job, "job_responsibilities": responsibilities_by_id.get(job["job_id"], "")}
        for job in _load_distinct_jobs(folder)
    ]
    return common.deduplicate_postings(jobs, "StateBoard", "job_id")


def _extract_page_state(row):
    return dict(common.extract_payloads(row["body"])).get("state")


def _load_distinct_jobs(folder):
    valid_items = (
        item for item in _load_items(folder) if item["job_id"] and item["job_title"]
    )
    return deduplicate_by_key(valid_items, lambda item: item["job_id"])


def _load_items(folder):
    path = ("props", "pageProps", "initialJobs", "jobsInPage")
    return [
        {"fetch_id": row["fetch_id"], "item_no": item_no, **_parse_job_fields(job)}
        for row in common.read_successful_fetches(folder, "state_list_pages")
        for item_no, job in common.objects(get_nested(_extract_page_state(row), *path))
    ]


def _parse_job_fields(job):
    def get_text(*keys):
        return get_nested(job, *keys) or ""

    def format_label(name):
        return re.sub(
            r"[^\W\d_]+", lambda match: match[0].capitalize(), get_text(name)
        ).replace("_", " ")

    def join_distinct(names):
        return ", ".join(deduplicate_by_key(filter(None, names)))

    parents = list_or_empty(get_nested(job, "location", "parents"))
    locations = [
        job.get("location"),
        *(parent for parent in parents if get_nested(parent, "level") in (2, 3)),
    ]
    salaries = list_or_empty(job.get("salaries"))
    salary = min(
        salaries,
        key=lambda entry: get_nested(entry, "salaryType") != "BASIC",
        default=None,
    )
    return {
        "job_id": get_text("id").strip(),
        "job_title": get_text("title").strip(),
        "company_name": get_text("company", "name"),
        "location": join_distinct(
            get_nested(location, "formattedName") for location in locations
        ),
        "job_type": format_label("type"),
        "experience_level": _format_experience_range(
            *(job.get(f"{bound}YearsOfExperience") for bound in ("min", "max"))
        ),
        "education_req": format_label("educationLevel"),
        "salary_range": common.format_salary_range(
            get_nested(salary, "minAmount"), get_nested(salary, "maxAmount")
        ),
        "job_requirements": join_distinct(
            get_nested(s, "skill", "name") for s in list_or_empty(job.get("skills"))
        ),
        "posted_date": common.format_date(job.get("updatedAt")),
    }


def _format_experience_range(min_years, max_years):
    templates = {
        (False, False): "",
        (False, True): "<= {1} tahun",
        (True, False): ">= {0} tahun",
        (True, True): "{0} tahun" if min_years == max_years else "{0}-{1} tahun",
    }
    return templates[min_years is not None, max_years is not None].format(
        min_years, max_years
    )
