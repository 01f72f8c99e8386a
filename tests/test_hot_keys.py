"""Test queries under data skew: one advert and one duplicated row each make up a third of the rows."""

import re
from random import Random

import pytest

from lokerlens.queries.catalogue import discover_queries
from tests import awkward, support


@pytest.fixture(scope="module")
def hot_folder(tmp_path_factory):
    rng = Random(9)
    base_rows = awkward.raw_postings(rng, count=300)
    hot_key_fields = {
        "job_title": "Kasir",
        "company_name": "PT Maju",
        "location": "Bekasi",
        "posted_date": "2026-01-10",
        "source_platform": "ApiBoard",
    }
    hot_key_rows = [
        support.make_posting(
            row_id,
            support.make_timestamp(days=rng.randrange(3)),
            salary_range=f"Rp {4_000_000 + row_id // 40}",
            job_responsibilities=f"Tugas {row_id}",
            **hot_key_fields,
        )
        for row_id in range(10_000, 10_300)
    ]
    duplicate_rows = [
        {**base_rows[-1], "row_id": row_id} for row_id in range(20_000, 20_300)
    ]
    rows = base_rows + hot_key_rows + duplicate_rows
    return support.write_tables(tmp_path_factory.mktemp("hot"), raw_postings=rows)


@pytest.fixture(scope="module")
def even_folder(tmp_path_factory):
    return support.write_tables(
        tmp_path_factory.mktemp("even"), raw_postings=make_small_employer_postings()
    )


@pytest.fixture(scope="module")
def mixed_folder(tmp_path_factory, hot_folder):
    rows = (
        support.read_rows(hot_folder, "raw_postings") + make_small_employer_postings()
    )
    return support.write_tables(
        tmp_path_factory.mktemp("mixed"), raw_postings=rows + rows[::7]
    )


def make_small_employer_postings():
    """Generate six postings for each of 400 employers, with nulls and tied posting dates."""
    rng = Random(4)
    posted_dates = [
        None,
        "2026-02-30",
        *(f"2026-01-{day:02d}" for day in (1, 8, 15, 15, 15, 16, 30)),
    ]
    return [
        support.make_posting(
            30_000 + i,
            job_title=rng.choice([None, "Kasir", "Kasir", "KASIR", "kasir"]),
            company_name=rng.choice(["PT Toko {}", "Toko {}"]).format(i % 400),
            location=rng.choice([None, "Bekasi", "Bekasi", "Bekasi"]),
            salary_range=rng.choice([None, f"Rp {rng.randrange(3, 9)}.000.000"]),
            job_requirements=rng.choice(
                [None, "", "excel, sql", "sql python java sales"]
            ),
            posted_date=rng.choice(posted_dates),
            source_platform=rng.choice([None, "ApiBoard", "CardBoard", "StateBoard"]),
        )
        for i in range(2_400)
    ]


def extract_shuffle_keys(plan):
    """Return the partitioning column names of each hash shuffle in a physical plan."""
    exchanges = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in exchanges]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "name",
    [
        "posting_change_history",
        "company_hiring_profile",
        "cross_board_matches",
        "vacancy_clusters",
        "salary_cube",
        "salary_peer_rank",
        "stream_clean_postings",
        "stream_city_salary",
    ],
)
def test_hot_key_split_across_tasks_matches_reference(spark, hot_folder, name):
    result_df = discover_queries()[name](spark, hot_folder)
    support.assert_same_rows(result_df, support.run_reference_sql(hot_folder, name))


@pytest.mark.usefixtures("many_tasks")
def test_small_employers_are_aggregated_without_facet_shuffle(spark, even_folder):
    plan = support.get_executed_plan(
        discover_queries()["company_hiring_profile"](spark, even_folder)
    )

    assert extract_shuffle_keys(plan) and not any(
        "facet" in keys for keys in extract_shuffle_keys(plan)
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("name", ["company_hiring_profile", "cross_board_matches"])
def test_handles_nulls_and_duplicates_for_hot_and_small_keys(spark, mixed_folder, name):
    result_df = discover_queries()[name](spark, mixed_folder)
    support.assert_same_rows(result_df, support.run_reference_sql(mixed_folder, name))


@pytest.mark.usefixtures("many_tasks")
def test_small_roles_are_matched_in_one_shuffle_and_two_sorts(spark, even_folder):
    plan = support.get_executed_plan(
        discover_queries()["cross_board_matches"](spark, even_folder)
    )

    assert extract_shuffle_keys(plan) == [["role"]]
    assert plan.count("Sort [") == 2 and "Join" not in plan


@pytest.mark.parametrize(
    "others", [[], make_small_employer_postings()], ids=["hot", "small"]
)
def test_matches_adverts_with_null_or_duplicate_ids(spark, tmp_path, others):
    role = {
        "job_title": "Kurir",
        "company_name": "PT Maju",
        "posted_date": "2026-01-10",
    }
    adverts = [
        (None, "A", "1"),
        (1, "A", "2"),
        (2, "A", "4"),
        (2, "A", "8"),
        (None, "B", "16"),
    ]
    rows = [
        support.make_posting(row_id, source_platform=board, salary_range=salary, **role)
        for row_id, board, salary in adverts
    ]
    data_dir = support.write_tables(tmp_path, raw_postings=rows + others)

    matches_df = discover_queries()["cross_board_matches"](spark, data_dir)

    assert sorted(
        map(tuple, matches_df.filter("coalesce(row_id, 0) < 3").collect()), key=str
    ) == [
        (1, 1, None, 0, None),
        (2, 1, None, 0, None),
        (2, 1, None, 0, None),
        (None, 1, None, 0, None),
        (None, 4, 1, 0, -14.0),
    ]
