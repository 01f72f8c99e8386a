"""Validate job title links against a brute-force pairwise comparison."""

import math
from random import Random

from lokerlens.models import occupations

PROFILE_SCHEMA = "job_key string, precedence struct<rarity: bigint, job_key: string>, word string, weight double"


def l2_normalize(counts):
    norm = math.hypot(*counts.values())
    return {word: n / norm for word, n in counts.items()}


def collect_job_links(spark, jobs):
    rows = [
        (job_key, (-posting_count, job_key), word, weight)
        for job_key, (posting_count, vector) in jobs.items()
        for word, weight in vector.items()
    ]
    matches_df = occupations._best_matches(spark.createDataFrame(rows, PROFILE_SCHEMA))
    return dict(matches_df.select("job_key", "other").collect())


def brute_force(jobs):
    for job_key, (posting_count, vector) in jobs.items():
        candidates = [
            (
                -round(
                    sum(
                        weight * other_vector.get(word, 0)
                        for word, weight in vector.items()
                    ),
                    9,
                ),
                other_key,
            )
            for other_key, (other_count, other_vector) in jobs.items()
            if (-other_count, other_key) < (-posting_count, job_key)
        ]
        if candidates and -min(candidates)[0] >= occupations.MIN_SIMILARITY:
            yield job_key, min(candidates)[1]


def test_links_rare_titles_when_many_frequent_titles_share_their_words(spark):
    jobs = {
        f"{word}{i}": (100, l2_normalize({word: 1, f"{word}{i}": 9}))
        for word in "abcde"
        for i in range(6)
    }
    jobs["rare"] = (2, l2_normalize(dict.fromkeys("abcd", 1)))
    jobs["same"] = (1, l2_normalize(dict.fromkeys("abcd", 1)))
    jobs["just enough"] = (1, l2_normalize(dict.fromkeys("abce", 1)))

    assert collect_job_links(spark, jobs) == {"same": "rare", "just enough": "rare"}


def test_links_match_brute_force(spark, many_tasks):
    rng, jobs = Random(1), {}
    for i in range(900):
        words = rng.sample("abcdefghijklmnop", rng.randint(1, 9))
        counts = {word: rng.randint(1, 4) for word in words}
        common_counts = {"common": rng.randint(8, 20)} if i % 2 else {}
        jobs[f"job{i}"] = (rng.randint(1, 5), l2_normalize(counts | common_counts))

    assert collect_job_links(spark, jobs) == dict(brute_force(jobs))
