"""Test term extraction, and check fuzzy spelling matches against an all-pairs comparison."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from lokerlens.models import synonyms
from lokerlens.queries import modelling
from tests import support


def test_long_terms_match_with_multiple_edits(spark, tmp_path):
    pairs = [("komunikasi", "komunikatif"), ("management", "manajemen")]
    rows = [
        support.make_posting(
            i, company_name=str(i), job_title="Kasir", job_requirements=term
        )
        for i, term in enumerate([term for pair in pairs for term in pair] * 3)
    ]
    data_dir = support.write_tables(tmp_path, raw_postings=rows)

    actual = modelling.skill_synonym_discovery(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == pairs


def test_similar_spellings_match_brute_force(spark):
    # Synthetic data: random strings and variants with an increasing number of random edits.
    rng, words = Random(1), {"e", "ee", "c", "k"}
    for length in range(1, 41):
        letters = rng.choices("abdiklmno é𠀀", k=length)
        for _ in range(14):
            words.add("".join(letters))
            position = rng.randint(0, len(letters))
            letters[position : position + rng.randint(0, 1)] = rng.choices(
                "aik", k=rng.randint(0, 2)
            )
    terms_df = spark.createDataFrame([(word,) for word in sorted(words)], "term string")

    is_similar = synonyms._spelling_similarity() >= synonyms.MIN_SPELLING_SIMILARITY
    all_pairs_df = (
        terms_df.coalesce(1)
        .crossJoin(terms_df.toDF("synonym"))
        .filter("term < synonym")
    )
    expected = sorted(all_pairs_df.filter(is_similar).collect())
    assert len(expected) > 1_000
    assert sorted(synonyms._find_similar_spellings(terms_df).collect()) == expected


def test_common_suffix_does_not_skew_blocking_keys(spark):
    # Synthetic data: tool names that all share a suffix.
    names = [
        ("".join(letters) + " js",) for letters in product("bdklm", "aiu", repeat=2)
    ]
    variants = synonyms._deletion_variants(col("term"), F.length("term") - 1)

    keys_df = spark.createDataFrame(names, "term string").select(
        explode(variants).alias("key")
    )

    assert keys_df.groupBy("key").count().agg(F.max("count")).first() == (5,)


def test_only_equivalent_spellings_match_without_shared_job_context(spark):
    job_by_term = {
        "creative": "job=kasir",
        "kreatif": "job=koki",
        "kreatip": "job=koki",
    }
    rows = [
        (term, context, 0.5**0.5)
        for term, job in job_by_term.items()
        for context in (job, "")
    ]
    profiles_df = spark.createDataFrame(
        rows, "term string, context string, share double"
    )

    actual = synonyms._find_similar_spellings(
        synonyms._build_sketches(profiles_df), col("outline")
    ).collect()

    assert sorted(actual) == [("creative", "kreatif"), ("kreatif", "kreatip")]


def collect_terms(spark, counts, copies=1):
    entries = [entry.split() for entry, n in counts.items() for _ in range(n)]
    postings_df = spark.createDataFrame(
        [(entries,)] * copies, "entries array<array<string>>"
    )
    return sorted(row.term for row in synonyms.extract_terms(postings_df).collect())


def test_frequent_terms_are_kept_when_prefix_has_five_suffixes(spark):
    counts = {f"berijazah {degree}": 200 for degree in ("sd", "d3", "s1", "s2")}
    counts |= {
        f"microsoft {name}": 50
        for name in ("office", "word", "excel", "teams", "azure")
    }
    counts |= {"berijazah s3": 5, "word": 80, "excel": 400}

    assert collect_terms(spark, counts) == sorted(counts)


@pytest.mark.parametrize("copies", [1, 20])
def test_boilerplate_prefixes_are_stripped_regardless_of_dataset_size(spark, copies):
    skills = ["excel", "figma", "java", "kasir", "seo", "sql"]
    counts = dict.fromkeys(skills, 100) | {f"paham {skill}": 60 for skill in skills}
    counts |= {"paham cobol": 2, "cobol": 1, "paham hukum": 40}

    assert collect_terms(spark, counts, copies) == sorted(
        [*skills, "cobol", "paham hukum"]
    )
