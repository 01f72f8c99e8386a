"""Tests for ML models: holdout metrics, persistence, scoring and insufficient training data."""

import math
from collections import Counter, defaultdict
from random import Random
from statistics import fmean, median

import pytest
from pyspark.sql.functions import lit

from lokerlens.models import topics
from lokerlens.plans import learn
from lokerlens.queries import market, modelling
from lokerlens.queries.inputs import QueryInputs
from tests import support

SAMPLE_DIR = support.get_sample_dir("sf0.01")

# Job titles mapped to required skills for three job families.
SKILLS_BY_JOB_FAMILY = {
    ("Analis Data", "Data Analyst", "Reporting Specialist"): [
        "sql",
        "tableau",
        "statistik",
        "etl",
    ],
    ("Barista", "Kasir Toko"): ["kopi", "kasir", "higiene", "menu"],
    ("UI/UX Designer", "Desainer Grafis"): [
        "figma",
        "tipografi",
        "ilustrasi",
        "illustration",
    ],
}


@pytest.fixture(scope="module")
def trades(tmp_path_factory):
    """Write postings round-robin across three job families, so ``row_id % 3`` identifies the family."""
    rng, rows = Random(1), []
    for row_id, (titles, skills) in enumerate(list(SKILLS_BY_JOB_FAMILY.items()) * 200):
        title = rng.choice([titles[0], *titles])
        template = rng.choice(["{}", "Senior {} - Depok", "{} (segera)", "{} Bandung"])
        requirements = [
            *rng.sample(skills, 3),
            "jujur",
            rng.choice(["kreatif", "creative"]),
        ]
        fields = {
            "job_title": template.format(title),
            "job_requirements": ", ".join(requirements),
        }
        rows.append(support.make_posting(row_id, company_name=f"PT {row_id}", **fields))
    return support.write_tables(tmp_path_factory.mktemp("trades"), raw_postings=rows)


@pytest.fixture(scope="module")
def rare_trade(tmp_path_factory):
    """Write 20,000 postings for two job families, plus 14 with pipe-delimited text for a third."""
    rng, rows = Random(2), []
    for row_id, (titles, skills) in enumerate(
        list(SKILLS_BY_JOB_FAMILY.items())[:2] * 10_000
    ):
        fields = {
            "job_title": titles[0],
            "job_requirements": ", ".join([*rng.sample(skills, 3), "jujur"]),
        }
        rows.append(support.make_posting(row_id, company_name=f"PT {row_id}", **fields))
    for i in range(14):
        skill = ["ilustrasi", "illustration"][i % 2]
        title = ["Komikus", "Pelukis"][i > 7]
        requirements = f"{skill} | sketsa | komik | Mau bekerja di studio kami"
        rows.append(
            support.make_posting(
                -1 - i,
                company_name=str(i),
                job_title=title,
                job_requirements=requirements,
            )
        )
    return support.write_tables(tmp_path_factory.mktemp("rare"), raw_postings=rows)


def filter_by_split(rows, split):
    return [row for row in rows if row.split == split]


def test_salary_model_beats_median_baseline_and_scores_after_reload(spark, tmp_path):
    inputs = QueryInputs(spark, SAMPLE_DIR)
    trained = learn.train(
        inputs.cleaned(), inputs.rules, "salary", f"{tmp_path}/trained"
    )

    rows = trained.table.collect()
    median_salary = median(row.salary for row in filter_by_split(rows, "train"))
    test_rows = filter_by_split(rows, "test")
    log_error = fmean(abs(math.log(row.estimate / row.salary)) for row in test_rows)
    assert log_error <= 0.65 * fmean(
        abs(math.log(median_salary / row.salary)) for row in test_rows
    )
    assert trained.report["log_error"] == pytest.approx(log_error)
    assert {row.row_id % 5 for row in test_rows} == {0}

    unlabelled_df = inputs.cleaned().withColumn(
        "salary_avg_numeric", lit(None).cast("double")
    )
    scoring_df = unlabelled_df.drop("salary_range")
    scored = learn.score(
        scoring_df, inputs.rules, "salary", f"{tmp_path}/trained", str(tmp_path)
    )
    prediction_columns = ["row_id", "estimate"]
    support.assert_same_rows(
        scored.table.select(prediction_columns),
        trained.table.select(prediction_columns),
    )


def test_experience_model_beats_majority_baseline_and_scores_after_reload(
    spark, tmp_path
):
    inputs = QueryInputs(spark, SAMPLE_DIR)
    trained = learn.train(
        inputs.cleaned(), inputs.rules, "experience", f"{tmp_path}/trained"
    )

    rows = trained.table.collect()
    ((majority_class, _),) = Counter(
        row.experience_group for row in filter_by_split(rows, "train")
    ).most_common(1)
    test_rows = filter_by_split(rows, "test")
    accuracy = fmean(row.predicted_group == row.experience_group for row in test_rows)
    assert (
        accuracy
        >= fmean(row.experience_group == majority_class for row in test_rows) + 0.10
    )
    assert trained.report["accuracy"] == pytest.approx(accuracy)

    unlabelled_df = inputs.cleaned().withColumn("experience_group", lit("Unknown"))
    scoring_df = unlabelled_df.drop("experience_level")
    scored = learn.score(
        scoring_df, inputs.rules, "experience", f"{tmp_path}/trained", str(tmp_path)
    )
    prediction_columns = ["row_id", "predicted_group", "confidence"]
    support.assert_same_rows(
        scored.table.select(prediction_columns),
        trained.table.select(prediction_columns),
    )


def test_all_models_produce_output_for_every_posting(spark, folder):
    cleaned = support.run_reference_sql(folder, "clean_postings")
    row_ids = sorted(cleaned["row_id"].to_pylist())

    estimates = sorted(modelling.salary_estimate_model(spark, folder).collect())
    assert [row.row_id for row in estimates] == row_ids
    assert all(0 < row.estimate < math.inf for row in estimates)

    groups = sorted(modelling.experience_group_model(spark, folder).collect())
    assert [row.row_id for row in groups] == row_ids
    assert all(
        row.predicted_group != "Unknown" and 0 < row.confidence <= 1 for row in groups
    )

    topic_distributions = sorted(modelling.requirement_topics(spark, folder).collect())
    assert [row.row_id for row in topic_distributions] == row_ids
    assert all(
        sum(row.topic_mix or [1]) == pytest.approx(1) for row in topic_distributions
    )

    titles = modelling.job_title_canonical_names(spark, folder).collect()
    title_counts = Counter(cleaned["job_title"].drop_null().to_pylist())
    assert sorted((row.job_title, row.postings) for row in titles) == sorted(
        title_counts.items()
    )
    assert all(row.canonical_title and row.occupation for row in titles)

    pairs = [
        row[:2] for row in modelling.skill_synonym_discovery(spark, folder).collect()
    ]
    assert len(set(map(frozenset, pairs))) == len(pairs)


def test_models_fit_on_single_labelled_posting(spark, tmp_path):
    labelled = support.make_posting(
        1, salary_range="Rp 4.000.000", experience_level="2", job_requirements="sql"
    )
    data_dir = support.write_tables(
        tmp_path, raw_postings=[labelled, support.make_posting(2)]
    )

    estimates = modelling.salary_estimate_model(spark, data_dir).collect()
    assert [row.estimate for row in estimates] == pytest.approx([4_000_000] * 2)
    groups = modelling.experience_group_model(spark, data_dir).collect()
    assert [(row.predicted_group, row.confidence) for row in groups] == [
        ("Junior", 1.0)
    ] * 2
    assert modelling.job_family_clusters(spark, data_dir).collect() == [(1, 1, 0, 0.0)]
    assert market.talent_competitors(spark, data_dir).isEmpty()


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    holdout_posting = support.make_posting(
        5, salary_range="Rp 4.000.000", experience_level="2"
    )
    data_dir = support.write_tables(tmp_path, raw_postings=[holdout_posting])

    assert modelling.salary_estimate_model(spark, data_dir).collect() == [
        (5, "test", 4e6, None)
    ]
    groups = modelling.experience_group_model(spark, data_dir).collect()
    assert groups == [(5, "test", "Junior", None, None)]


def test_job_families_do_not_depend_on_partitioning(spark, request):
    baseline = sorted(modelling.job_family_clusters(spark, SAMPLE_DIR).collect())
    request.getfixturevalue("many_tasks")
    assert (
        sorted(modelling.job_family_clusters(spark, SAMPLE_DIR).collect()) == baseline
    )


def test_topics_separate_job_families_and_ignore_common_words(spark, trades):
    rows = modelling.requirement_topics(spark, trades).collect()

    by_topic = defaultdict(Counter)
    for row in rows:
        by_topic[row.topic_id][row.row_id % 3] += 1
    assert sum(
        max(family_counts.values()) for family_counts in by_topic.values()
    ) >= 0.95 * len(rows)
    assert not any("jujur" in row.topic_words for row in rows)


def test_topic_model_does_not_depend_on_job_titles(spark, trades):
    cleaned_df = QueryInputs(spark, trades).cleaned()
    without_titles = topics.fit_topics(
        cleaned_df.drop("job_title"), topics=3, slots=256
    )
    with_titles = topics.fit_topics(cleaned_df, topics=3, slots=256)

    columns = ["row_id", "topic_id"]
    assert without_titles.mixes.filter("topic_id IS NULL").isEmpty()
    support.assert_same_rows(without_titles.mixes[columns], with_titles.mixes[columns])


def test_finds_synonyms_and_occupation_for_rare_job_family(spark, rare_trade):
    pairs = modelling.skill_synonym_discovery(spark, rare_trade).collect()
    assert [pair[:3] for pair in pairs] == [("illustration", "ilustrasi", "spelling")]

    titles_df = modelling.job_title_canonical_names(spark, rare_trade)
    assert dict(titles_df.select("job_title", "occupation").collect()) == {
        "Analis Data": "Analis Data",
        "Barista": "Barista",
        "Komikus": "Komikus",
        "Pelukis": "Komikus",
    }


def test_predictive_feature_is_retained_among_more_frequent_features(spark, tmp_path):
    common_words = " ".join(f"word{i}" for i in range(700))
    rows = [
        support.make_posting(
            i,
            company_name=str(i),
            job_requirements=f"{common_words} {skill}",
            salary_range=salary,
        )
        for i, (skill, salary) in enumerate(
            [("cobol", "20.000.000"), ("", "4.000.000")] * 100
        )
    ]
    estimates_df = modelling.salary_estimate_model(
        spark, support.write_tables(tmp_path, raw_postings=rows)
    )
    assert all(
        row.estimate == pytest.approx(row.salary, rel=0.15)
        for row in estimates_df.collect()
    )


def test_titles_are_canonicalized_across_languages_and_grouped_by_occupation(
    spark, trades
):
    titles_df = modelling.job_title_canonical_names(spark, trades)
    rows_by_title = {row.job_title: row for row in titles_df.collect()}

    assert rows_by_title["Senior Data Analyst - Depok"][1:4] == (
        "senior",
        "Analis Data",
        "Analis Data",
    )
    assert rows_by_title["Kasir Toko Bandung"][1:4] == (None, "Kasir Toko", "Barista")
    posting_counts = {
        row.occupation: row.occupation_postings for row in rows_by_title.values()
    }
    assert posting_counts == {titles[0]: 200 for titles in SKILLS_BY_JOB_FAMILY}


def test_loan_words_are_proposed_as_synonyms(spark, trades):
    rows = modelling.skill_synonym_discovery(spark, trades).collect()
    assert {(row.term, row.synonym) for row in rows if row.evidence == "spelling"} == {
        ("creative", "kreatif"),
        ("illustration", "ilustrasi"),
    }


def test_synonym_discovery_recovers_curated_pairs(spark):
    rows = modelling.skill_synonym_discovery(spark, SAMPLE_DIR).collect()
    assert {(row.term, row.synonym) for row in rows if row.already_listed} >= {
        ("communication", "komunikasi"),
        ("desain", "design"),
        ("kepemimpinan", "leadership"),
    }
    usage_pairs = {(row.term, row.synonym) for row in rows if row.evidence == "usage"}
    assert ("marketing", "pemasaran") in usage_pairs
    assert not {"aws", "java", "mysql", "photoshop"} & {
        term for pair in usage_pairs for term in pair
    }
