"""Unit tests for column functions, using explicit inputs and expected values."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from lokerlens.functions import (
    dates,
    markup,
    numbers,
    offers,
    payloads,
    postings,
    text,
    titles,
)
from tests.support import evaluate_column_function


@pytest.fixture
def check(spark):
    def assert_outputs(function, cases, schema="value string"):
        assert (
            dict(
                zip(
                    cases,
                    evaluate_column_function(spark, function, *cases, schema=schema),
                )
            )
            == cases
        )

    return assert_outputs


def test_strip_and_squeeze_handle_unicode_whitespace(check):
    check(
        text.strip,
        {"\ta b\n": "a b", "\xa0é\u3000": "é", "🚀": "🚀", " ": "", "": "", None: None},
    )
    check(text.squeeze, {" a\xa0b \r\n c ": "a b c", "\u3000": ""})


def test_tokens_start_and_end_at_unicode_word_boundaries(check):
    check(
        text.tokens,
        {
            "Excel. C# node.js ui/ux .net": ["excel", "c", "node.js", "ui/ux", "net"],
            "3.5 a/": ["3.5", "a"],
            "sqlé sql_x a²b 𝐒sql": [],
            "naïve.sql 🚀Git": [".sql", "git"],
        },
    )


def test_extract_matching_words_matches_whole_words_only(check):
    check(
        lambda value: text.extract_matching_words(
            value, ["sql", "team", "teamwork", "café", "ui/ux"]
        ),
        {
            "MySQL SQL/db": ["sql"],
            "_sql sqlé": [],
            "teamwork, CAFÉ": ["teamwork", "café"],
            "ui/ux": [],
        },
    )
    check(lambda value: text.extract_matching_words(value, []), {"sql": []})


def test_average_pay_uses_first_two_numbers(check):
    check(
        offers.average_pay,
        {
            "Rp 5.729.875 - Rp 5.729.876": 5_729_875.5,
            "Rp 4,500,000": 4_500_000.0,
            "Rp 2.000.000,00": 200_000_000.0,
            "5jt - 6jt": 5.5,
            "1-2-9": 1.5,
            "Rp.": None,
            "Tidak Disebutkan": None,
            None: None,
        },
    )


def test_intended_pay_parses_units_and_decimals(check):
    check(
        offers.intended_pay,
        {
            "Rp 4.000.000 - Rp 5.000.000": 4_500_000.0,
            "5jt - 6jt": 5_500_000.0,
            "4-6 Juta": 5_000_000.0,
            "900rb - 1,5 jt": 1_200_000.0,
            "IDR 2M": 2_000_000.0,
            "Rp 2.000.000,00": 2_000_000.0,
            "3750000.0 - 5100000.0": 4_425_000.0,
            "Rp 3.000.000 + bonus 3x": 3_000_000.0,
            "Rp 3.000.000 maksimal": 3_000_000.0,
            "Rp.": None,
            None: None,
        },
    )


def test_formats_bounds_as_range_text(check):
    pay_cases = {
        (None, None): "",
        (None, 5_729_875.0): "Rp 5.729.875",
        (1000.0, 1000.0): "Rp 1.000",
        (0.0, 2000.9): "Rp 0 - Rp 2.000",
    }
    check(offers.pay_range_text, pay_cases, "low double, high double")
    years_cases = {
        (None, None): "",
        (None, "3"): "<= 3 tahun",
        ("0", None): ">= 0 tahun",
        ("2", "2"): "2 tahun",
        ("1", "3"): "1-3 tahun",
    }
    check(offers.years_range_text, years_cases, "least string, most string")


def test_date_parsing_ignores_timezone_offset(check):
    check(
        dates.written_day,
        {
            "2026-03-03T23:30:00-05:00": "2026-03-03",
            "2026-03-03 10:00:00.5Z": "2026-03-03",
            "2026-02-30": "",
            "2026-03-03T25:00:00": "",
            None: "",
        },
    )
    cases = {"2028-02-29": date(2028, 2, 29), "2026-3-1": None, "2026-03-01\n": None}
    check(dates.exact_day, cases)


def test_relative_dates_resolve_against_reference_date(check):
    check(
        lambda date_text: dates.parse_relative_date(date_text, lit(date(2026, 3, 10))),
        {
            "3 days ago": "2026-03-07",
            "2 minggu lalu": "2026-02-24",
            "1 Month ago": "2026-02-08",
            "Just now": "2026-03-10",
            "5 hours ago": "",
            "2026-03-01": "",
            "999999999 months": "",
        },
    )


def test_percentage_rounds_half_to_even(check):
    cases = {
        (23, 52): 44.2,
        (1, 16): 6.2,
        (749, 2000): 37.4,
        (751, 2000): 37.6,
        (0, 0): None,
    }
    check(numbers.percentage, cases, "part bigint, whole bigint")


def test_json_value_rejects_malformed_json_and_trailing_content(check):
    check(
        lambda document: payloads.json_value(document, "$.a", "int"),
        {
            ' {"a": 1}\n': 1,
            '{"a": 1};': None,
            '{"a": 1}}': None,
            '{"a": 1': None,
            "{'a': 1}": None,
        },
    )


def test_element_ends_at_matching_closing_tag(check):
    nested_html = "<div>" * 300 + "x" + "</div>" * 300
    check(
        lambda page: markup.inner_markup(markup.first_element(page, "div.a")),
        {
            f'<div><div class="b a">{nested_html}y</div>z</div>': nested_html + "y",
            "<DIV title='>' class=a>open": "open",
            '<div class="a-b" data-class="a">x</div>': None,
        },
    )


def test_fingerprint_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        (None, None),
        ("", ""),
    ]
    fingerprints = evaluate_column_function(
        spark, postings.fingerprint, *pairs, schema="left string, right string"
    )
    assert len(set(map(bytes, fingerprints))) == len(pairs)


def test_company_name_variants_normalize_to_same_key(check):
    check(
        postings.company_key,
        {
            "PT. Maju Jaya Tbk.": "maju jaya",
            "MAJU  JAYA, PT": "maju jaya",
            "PT": None,
            None: None,
        },
    )


def test_splits_title_into_level_and_job(check):
    check(
        titles.level,
        {"Kepala Barista": "head", "Sr. Drafter": "senior", "Leader": None},
    )
    check(
        lambda title: titles.job_key(titles.job_name(title)),
        {
            "Junior Analis Bisnis, Area Depok": "analyst business",
            "BUSINESS ANALYST (segera)": "analyst business",
            "Supervisor": "supervisor",
        },
    )
