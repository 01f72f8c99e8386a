"""End-to-end CLI tests covering job output files, reports and failure handling."""

import csv
import json
from pathlib import Path

import pytest

from lokerlens import cli
from lokerlens.plans import refresh
from lokerlens.queries.catalogue import discover_queries
from lokerlens.schemas import CLEANED_FIELDS, POSTING_FIELDS
from lokerlens.sources.stored import StoredTable
from tests import support
from tests.brute_force import api_board, card_board, deliveries, state_board
from tests.brute_force.common import select_columns

SAMPLE_DIR = support.get_sample_dir("sf0.001")


def sample(name, data_dir=SAMPLE_DIR):
    return f"{data_dir}/{name}.parquet"


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its captured output."""

    def run_command(name, *flags, status=0, **options):
        pairs = (
            (f"--{key.replace('_', '-')}", str(value)) for key, value in options.items()
        )
        assert (
            cli.main([name, *flags, *(arg for pair in pairs for arg in pair)], spark)
            == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


@pytest.fixture
def written(spark):
    """Provide a function that reads the rows of a stored CSV or JSON table without Spark."""

    def read_rows(root):
        (current_dir,) = StoredTable(spark, str(root)).folders()
        rows = []
        for path in sorted(Path(current_dir).glob("part-*")):
            with path.open(encoding="utf-8", newline="") as file:
                rows += (
                    csv.DictReader(file)
                    if path.suffix == ".csv"
                    else map(json.loads, file)
                )
        return rows

    return read_rows


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("cleaned"))
    args = [
        "--sources",
        sample("raw_postings"),
        "--rules",
        SAMPLE_DIR,
        "--output",
        output_dir,
    ]
    assert cli.main(["clean", *args], spark) == 0
    return output_dir


def read_stored_table(spark, root):
    return StoredTable(spark, str(root)).read()


def is_descending(rows, column):
    values = [float(row[column]) for row in rows]
    return bool(values) and values == sorted(values, reverse=True)


def total(rows, *columns):
    return sum(int(row[column]) for row in rows for column in columns)


def test_collector_rerun_replaces_output_in_either_format(run, written, tmp_path):
    logs = {
        "listings": sample("state_list_pages"),
        "details": sample("state_detail_pages"),
    }
    expected = select_columns(
        state_board.collect_state_board(SAMPLE_DIR), *POSTING_FIELDS
    )
    for file_format in ("csv", "json"):
        report = run("collect-state-board", **logs, output=tmp_path, format=file_format)

        current_dirs = {
            f"{tmp_path}/postings": [str(max(tmp_path.glob("postings/0*")))]
        }
        assert json.loads(report) == {
            "postings": len(expected),
            "folders": current_dirs,
        }
        support.assert_same_rows(written(tmp_path / "postings"), expected)

    assert run("show", table=tmp_path / "postings").count("StateBoard") == len(expected)
    superseded = run("superseded", table=tmp_path / "postings")
    assert "/00000001-" in superseded and "/00000002-" not in superseded


def test_rejected_responses_are_quarantined_once(spark, run, awkward_folder, tmp_path):
    run(
        "collect-api-board",
        responses=sample("api_responses", awkward_folder),
        output=tmp_path,
    )

    quarantine_df = read_stored_table(spark, tmp_path / "quarantine")
    verdicts = select_columns(
        api_board.api_response_validation(awkward_folder), "fetch_id", "verdict"
    )
    rejected = [row for row in verdicts if row["verdict"] != "ok"]
    support.assert_same_rows(quarantine_df.select("fetch_id", "verdict"), rejected)
    assert quarantine_df.filter("fetch_id = 900").first().body == '{"error": "down"}'


def test_report_counts_unparseable_script_payloads(run, tmp_path):
    def make_page(fetch_id, url, *scripts):
        tags = (
            f'<script type="application/ld+json">{script}</script>'
            for script in scripts
        )
        return support.make_fetch(fetch_id, "".join(tags), url)

    first_url, second_url, unlisted_url = (
        f"https://apiboard.example/opportunities/{i}" for i in range(3)
    )
    job_json = '{"title": "Kurir", "requirements": "SIM C"}'
    truncated = job_json[:-5]
    deeply_nested = '{"a":' * 1_100 + job_json + "}" * 1_100
    data_dir = support.write_tables(
        tmp_path,
        sitemap_files=[
            support.make_fetch(1, f"<loc>{first_url}</loc><loc>{second_url}</loc>")
        ],
        public_pages=[
            make_page(1, first_url, truncated, truncated),
            make_page(2, first_url, truncated, job_json, "7"),
            *[make_page(3, second_url, deeply_nested, truncated)] * 2,
            make_page(4, unlisted_url, truncated),
        ],
    )
    logs = {
        "sitemaps": sample("sitemap_files", data_dir),
        "pages": sample("public_pages", data_dir),
    }
    responses = sample("api_responses", data_dir)

    outputs = (
        run("collect-public-pages", **logs, output=tmp_path / "pages", keyword="kurir"),
        run(
            "collect-api-with-fallback",
            **logs,
            responses=responses,
            output=tmp_path / "both",
        ),
    )

    for report in map(json.loads, outputs):
        assert (report["postings"], report["unreadable_payloads"]) == (1, 3)


def test_api_collector_fails_and_records_last_errors_when_no_postings_are_found(
    run, written, tmp_path
):
    errors = [
        support.make_fetch(1, None, status=503),
        support.make_fetch(2, '{"error": "index not ready"}'),
    ]
    data_dir = support.write_tables(tmp_path, api_responses=errors)
    logs = {
        "responses": "api_responses",
        "sitemaps": "sitemap_files",
        "pages": "public_pages",
    }
    paths = {option: sample(name, data_dir) for option, name in logs.items()}

    assert "no crawl" in run(
        "collect-api-with-fallback", **paths, output=tmp_path, status=1
    )

    (failed_crawl,) = written(tmp_path / "failed_crawls")
    assert (failed_crawl["verdict"], failed_crawl["message"]) == (
        "api_error",
        "index not ready",
    )
    assert not (tmp_path / "postings").exists()


def test_cards_without_details_fail_completeness_check_unless_threshold_is_lowered(
    run, written, tmp_path
):
    logs = {
        "listings": sample("card_list_pages"),
        "details": sample("card_detail_pages"),
    }

    run("collect-card-board", "--ignore-details", **logs, output=tmp_path, status=1)
    assert not (tmp_path / "postings").exists()

    report = run(
        "collect-card-board", "--ignore-details", **logs, output=tmp_path, min_filled=0
    )
    rows = written(tmp_path / "postings")
    current_dirs = {f"{tmp_path}/postings": [str(max(tmp_path.glob("postings/0*")))]}
    assert json.loads(report) == {
        "postings": len(rows),
        "min_filled": 0,
        "folders": current_dirs,
    }
    assert {row["job_type"] for row in rows} == {"Tidak Disebutkan"}
    assert {row["job_requirements"] for row in rows} == {""}
    titles = {
        card["job_title"].lower() for card in card_board.listing_cards(SAMPLE_DIR)
    }
    assert {row["job_title"].lower() for row in rows} == titles - {""}


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_each_delivered_record_is_loaded_or_quarantined(
    spark, run, awkward_folder, tmp_path, file_format
):
    files = sample("export_files", awkward_folder)
    run("load-deliveries", files=files, output=tmp_path, format=file_format)

    records = getattr(deliveries, f"load_{file_format}_exports")(awkward_folder)
    for name, is_valid in (("postings", True), ("quarantine", False)):
        expected = [row for row in records if (row["status"] == "ok") == is_valid]
        keys_df = read_stored_table(spark, tmp_path / name).select(
            "file_id", "record_no"
        )
        support.assert_same_rows(
            keys_df, select_columns(expected, "file_id", "record_no")
        )
    assert (
        read_stored_table(spark, tmp_path / "quarantine")
        .filter("reason IS NULL")
        .isEmpty()
    )


def test_clean_fallback_requires_previously_stored_table(run, written, tmp_path):
    missing_source_args = (
        "--sources",
        sample("raw_postings"),
        str(tmp_path / "missing.csv"),
    )
    options = {"rules": SAMPLE_DIR, "output": tmp_path}
    assert "no table to fall back on" in run(
        "clean", *missing_source_args, **options, status=1
    )

    first_report = json.loads(run("clean", sources=sample("raw_postings"), **options))
    assert not first_report["used_fallback"]
    support.assert_same_rows(
        first_report["audit"], support.run_reference_sql(SAMPLE_DIR, "clean_audit")
    )

    assert json.loads(run("clean", *missing_source_args, **options))["used_fallback"]
    rows = written(tmp_path / "csv")
    assert tuple(rows[0]) == CLEANED_FIELDS
    assert (
        len(rows)
        == support.run_reference_sql(SAMPLE_DIR, "clean_fallback_rerun").num_rows
    )


@pytest.mark.parametrize(
    "command, source",
    [
        ("clean-deliveries", {"files": sample("export_files")}),
        ("stream-clean", {"raw": sample("raw_postings")}),
        ("refresh-summary", {"raw": sample("raw_postings"), "batch": "first"}),
    ],
)
def test_analysis_accepts_output_of_any_cleaning_job(run, tmp_path, command, source):
    run(command, **source, output=tmp_path / "cleaned")

    report = json.loads(run("salaries", cleaned=tmp_path / "cleaned", output=tmp_path))

    expected_from_raw = support.run_reference_sql(SAMPLE_DIR, "clean_postings")
    expected = (
        expected_from_raw
        if "raw" in source
        else deliveries.clean_delivered_files(SAMPLE_DIR)
    )
    assert report["coverage"]["postings"] == len(expected)


def test_skill_tables_are_consistent(run, written, cleaned, tmp_path):
    report = json.loads(
        run("skills", cleaned=cleaned, rules=SAMPLE_DIR, output=tmp_path)
    )

    by_experience = written(tmp_path / "skill_experience_matrix")
    by_education = written(tmp_path / "skill_education_matrix")
    assert is_descending(by_experience, "total")
    assert select_columns(by_experience, "skill", "total") == select_columns(
        by_education, "skill", "total"
    )
    for group in written(tmp_path / "hard_soft_ratio"):
        column = group["experience_group"].lower().replace(" ", "_")
        assert int(group["total"]) == total(by_experience, column)
    support.assert_same_rows(
        report["top_skills"],
        support.run_reference_sql(SAMPLE_DIR, "top_skills_per_group"),
    )


def test_salary_tables_cover_same_postings(run, written, cleaned, tmp_path):
    report = json.loads(
        run("salaries", cleaned=cleaned, rules=SAMPLE_DIR, output=tmp_path)
    )

    salaried_count = report["coverage"]["salaried"]
    for name in ("salary_by_experience", "salary_by_education"):
        assert is_descending(written(tmp_path / name), "avg_salary")
        assert total(written(tmp_path / name), "salaried") == salaried_count
    by_skill = written(tmp_path / "salary_by_skill")
    assert is_descending(by_skill, "salary_diff")
    assert {total([row], "count_with", "count_without") for row in by_skill} == {
        salaried_count
    }
    assert select_columns(report["top_skills"], "skill") == select_columns(
        by_skill[:10], "skill"
    )


def test_cities_with_few_salaries_are_written_but_not_reported(
    run, written, cleaned, tmp_path
):
    report = json.loads(
        run("geography", cleaned=cleaned, rules=SAMPLE_DIR, output=tmp_path)
    )

    by_city = written(tmp_path / "salary_by_city")
    assert is_descending(by_city, "avg_salary")
    assert is_descending(written(tmp_path / "postings_per_city"), "postings")
    reportable_cities = [row for row in by_city if int(row["salaried"]) >= 3]
    assert select_columns(report["salaries"], "city") == select_columns(
        reportable_cities, "city"
    )
    expected = support.run_reference_sql(SAMPLE_DIR, "top_city_skills")
    assert len(written(tmp_path / "top_city_skills")) == expected.num_rows


def test_charts_and_dashboard_write_all_datasets(spark, run, cleaned, tmp_path):
    run("charts", cleaned=cleaned, rules=SAMPLE_DIR, output=tmp_path / "charts")
    run("dashboard", cleaned=cleaned, rules=SAMPLE_DIR, output=tmp_path / "dashboard")

    reference_queries = {
        "charts/datasets": "chart_datasets",
        "charts/salary_histogram": "salary_histogram",
        "charts/salary_box_numbers": "salary_box_numbers",
        "charts/salary_outliers": "salary_outliers",
        "charts/skill_share_by_experience": "skill_share_by_experience",
        "dashboard/datasets": "dashboard_datasets",
        "dashboard/listing": "dashboard_listing",
    }
    for root, name in reference_queries.items():
        support.assert_same_rows(
            read_stored_table(spark, tmp_path / root),
            support.run_reference_sql(SAMPLE_DIR, name),
        )
    assert list(tmp_path.glob("charts/datasets/*/dataset=top_hard"))


def test_dashboard_reports_missing_cleaned_table(run, tmp_path):
    message = run(
        "dashboard", cleaned=tmp_path, rules=SAMPLE_DIR, output=tmp_path, status=1
    )
    assert "run the cleaning job" in message


def test_listing_commands_print_or_write_results(run, written, cleaned, tmp_path):
    sections = set(
        support.run_reference_sql(SAMPLE_DIR, "profile_report")["section"].to_pylist()
    )
    assert sections <= set(run("profile", cleaned=cleaned).replace("|", " ").split())

    run("tokens", cleaned=cleaned, output=tmp_path / "tokens")
    assert is_descending(written(tmp_path / "tokens"), "occurrences")

    keywords_dir = tmp_path / "top"
    run(
        "keywords",
        cleaned=cleaned,
        rules=SAMPLE_DIR,
        vocabulary="skills",
        limit=2,
        output=keywords_dir,
    )
    assert [row["skill_rank"] for row in written(keywords_dir)] == ["1", "2", "1", "2"]
    assert "salaried" in run("query", "--name", "salary_coverage", tables=SAMPLE_DIR)


def test_queries_read_raw_table_without_modifying_stale_cleaned_table(
    spark, run, tmp_path
):
    run("clean", sources=sample("raw_postings"), output=tmp_path / "cleaned")
    updated_posting = support.make_posting(
        1, salary_range="Rp 4.000.000", job_requirements="SQL"
    )
    support.write_tables(tmp_path, raw_postings=[updated_posting])

    for name in ("top_city_skills", "salary_analysis", "clean_audit"):
        result_df = discover_queries()[name](spark, str(tmp_path))
        support.assert_same_rows(result_df, support.run_reference_sql(tmp_path, name))
    assert discover_queries()["clean_fallback_rerun"](spark, str(tmp_path)).count() == 1
    assert StoredTable(spark, f"{tmp_path}/cleaned/table").version().number == 1
