"""Query tests on small synthetic datasets, with expected values calculated by hand."""

import json
from datetime import date

import pytest

from lokerlens.collectors import public_pages
from lokerlens.queries.catalogue import discover_queries
from lokerlens.queries.inputs import QueryInputs
from tests import support

FIELDS = (
    "company_name",
    "location",
    "experience_level",
    "salary_range",
    "job_requirements",
)
MARKET_POSTINGS = [
    ("PT Maju", "Bandung", "2 tahun", "Rp 4.000.000", "SQL"),
    ("Maju, PT", "Bandung", "2 tahun", "Rp 5.000.000", "sql, excel"),
    ("PT. MAJU Tbk.", "Bandung", "2 tahun", "Rp 6.000.000", None),
    ("CV Jaya", "Bandung", "2 tahun", "Rp 7.000.000", None),
    ("CV Jaya", "Surabaya", "2 tahun", "Rp 3.000.000, bonus 3x", None),
    ("PT Baru", "Surabaya", "2 tahun", "Rp 30.000.000", None),
    ("PT Baru", "Surabaya", "6 bulan", "Rp 5 jt (13x gaji)", None),
    (None, "Surabaya", "18 months", None, None),
    (None, "Surabaya", "10 tahun", "Bisa dirundingkan", None),
    (None, "Surabaya", "3-6 bulan", None, None),
]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    rows = [
        support.make_posting(i, job_title="Kasir", **dict(zip(FIELDS, row)))
        for i, row in enumerate(MARKET_POSTINGS)
    ]
    input_dir = support.write_tables(
        tmp_path_factory.mktemp("market"), raw_postings=rows
    )
    return lambda name: discover_queries()[name](spark, input_dir)


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, support.write_tables(tmp_path, **tables)
    )


def render_state_script(text):
    return f'<script id="__NEXT_DATA__">{text}</script>'


def test_dashboard_listing(market):
    rows = market("dashboard_listing").collect()
    assert len(rows) == 10
    assert (
        "Kasir",
        "PT Baru",
        "Surabaya",
        "Rp 30.000.000",
        "2 tahun",
        "Unknown",
    ) in rows


def test_salary_coverage(market):
    assert market("salary_coverage").collect() == [(10, 7, 70.0)]


def test_salary_outliers(market):
    # Junior salaries (millions): 1.5, 4, 5, 6, 7, 30. Q1 = 4.25, Q3 = 6.75, IQR fences 0.5 and 10.5.
    assert market("salary_outliers").collect() == [(5, "Junior", 30_000_000)]


def test_salary_corrections(market):
    result_df = market("salary_corrections").select(
        "row_id", "salary_avg_numeric", "intended_salary"
    )
    assert sorted(result_df.collect()) == [
        (4, 1_500_001.5, 3_000_000),
        (6, 9, 5_000_000),
    ]


def test_experience_text_audit(market):
    result_df = market("experience_text_audit").drop("experience_group")
    assert sorted(result_df.collect()) == [
        ("10 tahun", 1, 10, "Senior", True),
        ("18 months", 1, 1, "Junior", False),
        ("2 tahun", 6, 2, "Junior", False),
        ("3-6 bulan", 1, 0, "Fresh Graduate", True),
        ("6 bulan", 1, 0, "Fresh Graduate", True),
    ]


def test_rule_gaps_reports_unmatched_values(market):
    assert market("rule_gaps").collect() == [("experience", "6 bulan", 1)]


def test_city_skill_specialisation(market):
    result_df = (
        market("city_skill_specialisation")
        .filter("skill = 'SQL/Database'")
        .drop("skill")
    )
    assert sorted(result_df.collect()) == [
        ("Bandung", 4, 2, 0.5, 2.5),
        ("Surabaya", 6, 0, 0.0, 0.0),
    ]


def test_employer_concentration(market):
    assert sorted(market("employer_concentration").collect()) == [
        ("Bandung", 4, 2, "maju", 0.75, 1.6),
        ("Surabaya", 3, 2, "baru", pytest.approx(2 / 3), pytest.approx(1.8)),
    ]


def test_pay_index_tracks_uniform_increase_despite_experience_mix_shift(query):
    segments = [
        ("2026-01-10", "1 tahun", 4_000_000, 9),
        ("2026-01-10", "8 tahun", 10_000_000, 1),
        ("2026-02-10", "1 tahun", 4_800_000, 1),
        ("2026-02-10", "8 tahun", 12_000_000, 9),
    ]
    posting_values = [segment for *segment, count in segments for _ in range(count)]
    rows = [
        support.make_posting(
            i,
            job_title=str(i),
            posted_date=day,
            experience_level=years,
            salary_range=str(salary),
        )
        for i, (day, years, salary) in enumerate(posting_values)
    ]
    result_df = query("salary_index_monthly", raw_postings=rows).select(
        "month_start", "pay_index"
    )
    assert sorted(result_df.collect()) == [
        (date(2026, 1, 1), pytest.approx(100 / 1.2**0.5)),
        (date(2026, 2, 1), pytest.approx(100 * 1.2**0.5)),
    ]


def test_html_to_text_decodes_once_and_tolerates_invalid_entities(query):
    expected = {
        "a &amp;lt; b &amp; c & d&nbsp;&#39;": "a &lt; b & c & d\xa0'",
        "caf&eacute; &amp;lt; &#00000000065;": "café &lt; A",
        f"<p>x&#{'9' * 5_000};y</p>": "x\ufffdy",
    }
    pages = [{"page_id": i, "html": html} for i, html in enumerate(expected)]
    assert sorted(query("html_to_text", pages=pages).collect()) == list(
        enumerate(expected.values())
    )


def test_job_extraction_handles_numeric_overflow_and_escaped_json_keys(query):
    overflow_json = '{"a": [{"title": "Infinity", "posted_at": "", "x": -1e999}, {"title": "no job"}]}'
    escaped_json = '{"data": {"name": "Kurir", "\\u0072equirements": null}}'
    pages = [
        support.make_fetch(1, render_state_script(overflow_json)),
        support.make_fetch(2, render_state_script(escaped_json)),
    ]
    result_df = query("public_job_objects", public_pages=pages).select(
        "fetch_id", "depth", "job_title"
    )
    assert sorted(result_df.collect()) == [
        (1, 2, "Infinity"),
        (2, 0, "Kurir"),
        (2, 1, "Kurir"),
    ]


def test_collect_searches_all_sitemap_urls_to_reach_target(spark, tmp_path):
    urls = [f"https://apiboard.example/opportunities/{i}" for i in range(12)]
    jobs = [
        {"title": f"Analis {i}", "requirements": "Tableau" * (i >= 10)}
        for i in range(12)
    ]
    inputs = QueryInputs(
        spark,
        support.write_tables(
            tmp_path,
            sitemap_files=[
                support.make_fetch(1, "".join(f"<loc>{url}</loc>" for url in urls))
            ],
            public_pages=[
                support.make_fetch(i, render_state_script(json.dumps(jobs[i])), urls[i])
                for i in range(12)
            ],
        ),
    )
    job_urls_df = public_pages.extract_job_urls(inputs.log("sitemap_files"))
    result_df = public_pages.collect(
        job_urls_df, inputs.log("public_pages"), "tableau", target=1
    )
    assert [row.job_title for row in result_df.collect()] == ["Analis 10"]


def test_collect_api_board_maps_item_to_posting(query):
    item = {
        "job_position": " Analis Data ",
        "company_name": "PT Maju",
        "city_name": "Bandung",
        "job_type_name": "Kontrak",
        "min_experience_years": 2,
        "degree_name": "S1",
        "salary_lower": 4_000_000,
        "salary_upper": 5_000_000,
        "qualifications": "<li>SQL</li><li>R &amp; Python</li>",
        "job_desc": "<p>Membuat laporan</p>",
        "posted_at": "2026-02-03T10:00:00Z",
    }
    body = json.dumps({"code": 200, "data": {"opportunities": [None, {"data": item}]}})
    (posting,) = query(
        "collect_api_board", api_responses=[support.make_fetch(7, body)]
    ).collect()
    assert posting[:8] == (
        7,
        2,
        "Analis Data",
        "PT Maju",
        "Bandung",
        "Kontrak",
        "2 tahun",
        "S1",
    )
    assert posting[8:10] == ("Rp 4.000.000 - Rp 5.000.000", "SQL | R & Python")
    assert posting[10:] == ("Membuat laporan", "2026-02-03", "ApiBoard")


def test_collect_card_board_joins_card_to_latest_detail_page(query):
    card_html = """<div class="base-card"><a class="base-card__full-link" href="/jobs/1?a=1&amp;b=2"></a>
        <h3 class="base-search-card__title">Barista</h3>
        <h4 class="base-search-card__subtitle">Kopi &amp; Co</h4>
        <span class="job-search-card__location">Depok</span><time>2 days ago</time></div>"""
    detail_html = """<div class="show-more-less-html__markup">
        <p>Responsibilities</p><li>Brew coffee.</li>
        <p>Requirements</p><li>Lulusan SMK.</li></div>
        <li class="description__job-criteria-item"><h3>Employment type</h3>
        <span class="description__job-criteria-text">Part-time</span></li>"""
    url = "https://cardboard.example/jobs/1?a=1&b=2"
    detail_pages = [
        support.make_fetch(1, detail_html.replace("Part", "Full"), url),
        support.make_fetch(2, detail_html, url),
    ]

    (posting,) = query(
        "collect_card_board",
        card_list_pages=[support.make_fetch(5, card_html)],
        card_detail_pages=detail_pages,
    ).collect()

    assert posting[:9] == (
        5,
        1,
        "Barista",
        "Kopi & Co",
        "Depok",
        "Part-time",
        "",
        "SMK",
        "",
    )
    assert posting[9:] == ("Lulusan SMK.", "Brew coffee.", "2026-02-27", "CardBoard")
