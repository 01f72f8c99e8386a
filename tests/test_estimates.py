"""Validate approximate queries and fitted models against exact brute-force results."""

from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from lokerlens.queries import market, modelling, pay, skills
from tests import support


@pytest.fixture(scope="session")
def postings(folder):
    """Return the cleaned postings, each with a list of its (skill, skill_type) pairs."""
    rows = {
        row["row_id"]: row
        for row in support.run_reference_sql(folder, "described_postings").to_pylist()
    }
    for row in rows.values():
        row["skills"] = []
    for skill_row in support.run_reference_sql(folder, "posting_skills").to_pylist():
        rows[skill_row["row_id"]]["skills"].append(
            (skill_row["skill"], skill_row["skill_type"])
        )
    return list(rows.values())


def skill_weights(postings):
    with_company = (row for row in postings if row["company_key"])
    return Counter(
        (row["company_key"], skill)
        for row in with_company
        for skill, _ in row["skills"]
    )


def test_salary_percentile_rank_error_is_within_one_percent(spark, folder, postings):
    salaries = defaultdict(list)
    for row, is_overall in product(postings, (False, True)):
        if row["salary"] is not None:
            salaries["(all)" if is_overall else row["city"]].append(row["salary"])

    rows = pay.approx_salary_quantiles(spark, folder).collect()

    assert sorted(row[:2] for row in rows) == sorted(
        product(salaries, (10, 25, 50, 75, 90))
    )
    for city, percentile, count, salary in rows:
        values = np.array(salaries[city])
        assert count == len(values) and salary in values
        assert (values < salary).sum() <= (percentile + 1) / 100 * count + 1
        assert (values <= salary).sum() >= (percentile - 1) / 100 * count - 1


def test_distinct_company_counts_are_within_five_percent(spark, folder, postings):
    raw_rows = support.read_rows(folder, "raw_postings")
    months = {row["row_id"]: f"{row['collected_at']:%Y-%m}" for row in raw_rows}
    names = defaultdict(list)
    for row in (row for row in postings if row["company_name"]):
        for group in product((row["city"], "(all)"), (months[row["row_id"]], "(all)")):
            names[group].append(row["company_name"])

    rows = market.approx_distinct_companies(spark, folder).collect()

    assert sorted(row[:3] for row in rows) == sorted(
        (*group, len(names[group])) for group in names
    )
    for row in rows:
        assert row.companies == pytest.approx(len(set(names[row[:2]])), rel=0.05, abs=2)


def test_reports_all_frequent_phrases_and_excludes_rare_phrases(
    spark, folder, postings
):
    counts = Counter(
        " ".join(bigram) for row in postings for bigram in pairwise(row["tokens"])
    )
    total = counts.total()

    rows = skills.approx_frequent_phrases(spark, folder).collect()

    assert {row.phrase for row in rows} >= {
        phrase for phrase in counts if counts[phrase] >= total / 1000
    }
    for phrase, occurrences, total_phrases in rows:
        assert total_phrases == total and counts[phrase] >= 0.0008 * total
        assert abs(occurrences - counts[phrase]) <= 0.0002 * total


def test_related_skills_walk_matches_personalized_pagerank(spark, folder, postings):
    edges, degrees = {}, Counter()
    for (company, skill), weight in skill_weights(postings).items():
        edge = (("company", company), ("skill", skill))
        edges[edge] = edges[edge[::-1]] = weight
        degrees.update(dict.fromkeys(edge, weight))
    ranked_skills = sorted(
        (node for node in degrees if node[0] == "skill"), key=lambda n: (-degrees[n], n)
    )
    scores = Counter(ranked_skills[:1])
    for _ in range(20):
        next_scores = Counter(dict.fromkeys(ranked_skills[:1], 0.15))
        for (source, target), weight in edges.items():
            next_scores[target] += 0.85 * scores[source] * weight / degrees[source]
        scores = next_scores

    expected = [
        {"node_type": n[0], "node": n[1], "score": float(scores[n])} for n in degrees
    ]
    support.assert_same_rows(skills.related_skills_walk(spark, folder), expected)


def test_talent_competitors_have_high_nearest_neighbour_recall(spark, folder, postings):
    posting_counts = Counter(
        filter(None, (row["company_key"] for row in postings if row["skills"]))
    )
    company_index = {
        name: i
        for i, name in enumerate(n for n in posting_counts if posting_counts[n] >= 3)
    }
    weights = skill_weights(postings)
    terms = sorted({skill for _, skill in weights})
    matrix = np.array(
        [[weights[name, term] for term in terms] for name in company_index], ndmin=2
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-9)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, 0)
    exact_top_k = [np.sort(row[row > 0])[-5:] for row in similarities]

    rows = sorted(market.talent_competitors(spark, folder).collect())

    expected = [
        similarities[company_index[row.company_key], company_index[row.competitor_key]]
        for row in rows
    ]
    assert [row.similarity for row in rows] == pytest.approx(expected) and all(expected)
    for previous, current in pairwise(rows):
        if previous.company_key == current.company_key:
            assert current.neighbour_rank == previous.neighbour_rank + 1 <= 5
            assert current.similarity <= previous.similarity
    hits = sum(
        row.similarity >= exact_top_k[company_index[row.company_key]][0] - 1e-6
        for row in rows
    )
    assert hits >= 0.9 * sum(map(len, exact_top_k))


def test_salary_factor_effects_match_exact_ridge_solution(spark, folder, postings):
    patterns = support.read_rows(folder, "skill_patterns")
    salaried = [
        row for row in postings if 500_000 <= (row["salary"] or 0) <= 100_000_000
    ]
    feature_sets = [
        {("intercept", "intercept")}
        | {(name, row[name]) for name in ("city", "experience_group", "education_min")}
        | {
            ("skill", pattern["skill"])
            for pattern in patterns
            if pattern["pattern_set"] == "salary14" and pattern["word"] in row["words"]
        }
        for row in salaried
    ]
    names = sorted(set().union(*feature_sets))
    design = np.reshape(
        [name in features for features in feature_sets for name in names],
        (len(feature_sets), len(names)),
    )
    # An L2 penalty on a coefficient is equivalent to an extra row with a target of zero.
    penalties = np.diag([float(factor != "intercept") for factor, _ in names])
    targets = np.append(
        np.log([row["salary"] for row in salaried]), np.zeros(len(names))
    )
    coefficients = np.linalg.lstsq(np.vstack([design, penalties]), targets)[0]

    expected = [
        {
            "factor": factor,
            "level": level,
            "postings": int(count),
            "multiplier": float(multiplier),
        }
        for (factor, level), count, multiplier in zip(
            names, design.sum(axis=0), np.exp(coefficients)
        )
    ]
    support.assert_same_rows(modelling.salary_factor_effects(spark, folder), expected)


def test_job_family_clusters_are_compact_with_exact_centroid_distances(
    spark, folder, postings
):
    hard_skills = {
        r["row_id"]: {s for s, kind in r["skills"] if kind == "Hard Skill"}
        for r in postings
    }

    rows = sorted(modelling.job_family_clusters(spark, folder).collect())

    assert [row[:2] for row in rows] == sorted(
        (row_id, len(names)) for row_id, names in hard_skills.items() if names
    )
    if not rows:
        return
    terms = sorted(set().union(*hard_skills.values()))
    vectors = np.array(
        [[term in hard_skills[row.row_id] for term in terms] for row in rows], float
    )
    family_ids, labels = np.unique([row.family_id for row in rows], return_inverse=True)
    centroids = [
        vectors[labels == label].mean(axis=0) for label in range(len(family_ids))
    ]
    distances = np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_distances = distances[labels, np.arange(len(rows))]
    assert set(family_ids) <= set(range(12))
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=0) + 1e-9) >= 0.95
    assert (
        assigned_distances.sum() <= 0.75 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )
