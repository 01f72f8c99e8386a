"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from lokerlens.llm import jaccard, jaccard_links, queries
from tests.llm import corpus


def brute_force(rows, shingle_size, threshold):
    def extract_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", corpus.lower(text))
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [extract_shingles(text) for _, text in rows]
    groups = [{idx} for idx in range(len(rows))]
    min_similarity = Fraction(str(threshold))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            not a.isdisjoint(b)
            and groups[i] is not groups[j]
            and len(a & b) >= min_similarity * len(a | b)
        ):
            merged_group = groups[i] | groups[j]
            for member in merged_group:
                groups[member] = merged_group
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        member_ids = [rows[idx][0] for idx in group if rows[idx][0] is not None]
        yield doc_id, len(shingles), min(member_ids, default=None)


def generate_near_duplicate_chains(n_documents):
    """Generate long chains of near-duplicates by editing a word or two of an earlier text."""
    rng = Random(3)
    texts = [
        corpus.generate_text(seed, length).split()
        for seed, length in enumerate([12, 30, 45, 80])
    ]
    while len(texts) < n_documents:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choices(
                ["x", "Y", "z"], k=rng.randrange(2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(n_documents), n_documents), map(" ".join, texts)))


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    words = [f"w{i}" for i in range(23)]
    threshold_rows = [(8001, " ".join(words)), (8002, "\t".join(words[:20]).upper())]
    short_rows = [
        (8003, "one"),
        (8004, "one two"),
        (8005, "ONE  two"),
        (None, corpus.generate_text("same id", 25)),
    ]
    rows = (
        corpus.read_sample_rows()[:500]
        + corpus.make_edge_case_rows()
        + threshold_rows
        + short_rows
    )

    expected = list(brute_force(rows, 4, 0.85))
    assert (8002, 17, 8001) in expected
    result_df = queries.near_duplicate_groups(
        spark, corpus.write_corpus(tmp_path, rows)
    )
    corpus.assert_rows_match_tuples(result_df, expected)


@pytest.mark.parametrize("width, threshold, orders", [(4, 0.85, 3), (2, 0.7, 1)])
def test_groups_near_duplicates_transitively(spark, width, threshold, orders):
    rows = generate_near_duplicate_chains(250)
    result_df = jaccard.near_duplicate_groups(
        corpus.make_documents_df(spark, rows), width, threshold, orders
    )
    corpus.assert_rows_match_tuples(result_df, brute_force(rows, width, threshold))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each verification call."""
    pair_counts = []
    original_verify = jaccard_links._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_links, "_verified", verify_spy)
    return pair_counts


def test_large_group_needs_about_one_comparison_per_member(spark, compared):
    rows = [
        (doc_id, f"{corpus.generate_text('base', 100)} own{doc_id}")
        for doc_id in range(600)
    ]
    rows += [(0, rows[0][1]), (None, rows[5][1]), (700, None), (701, "")]
    docs_df = corpus.make_documents_df(spark, rows)

    deduplicated_df = jaccard.drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    corpus.assert_rows_match_tuples(
        deduplicated_df.select("doc_id", "key"),
        [(0, "other"), (700, "other"), (701, "other")],
    )
    assert sum(compared) < 700


def test_empty_corpus_returns_no_rows(spark):
    assert (
        jaccard.near_duplicate_groups(corpus.make_documents_df(spark, [])).collect()
        == []
    )


def test_similar_documents_below_threshold_yield_few_candidate_pairs(spark, compared):
    rng = Random(7)
    base_words = [f"w{i}" for i in range(300)]
    rows = []
    for doc_id in range(300):
        edit_positions = rng.sample(range(4, 296, 4), 5)
        words = (
            f"own{doc_id}" if pos in edit_positions else word
            for pos, word in enumerate(base_words)
        )
        rows.append((doc_id, " ".join(words)))

    result_df = jaccard.near_duplicate_groups(
        corpus.make_documents_df(spark, rows), 4, 0.85
    )

    corpus.assert_rows_match_tuples(result_df, brute_force(rows, 4, 0.85))
    assert sum(compared) < 3 * len(rows)
