"""Normalize free-text job titles at two levels of granularity.

``canonical_title`` groups the variants of one title, ignoring seniority level, location, notes and
language. ``occupation`` clusters canonical titles whose postings have similar requirements, such
as 'Staf Penjualan' and 'Telesales Agent', and is named after the most frequent one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    min_by,
    pmod,
    regexp_replace,
    sqrt,
    struct,
    xxhash64,
)

from lokerlens.functions import text, titles
from lokerlens.models.wording import extract_informative_words
from lokerlens.operators.components import connected_components
from lokerlens.operators.joins import look_up
from lokerlens.operators.selection import deduplicate_by_key, filter_without_pushdown
from lokerlens.rules import OrderedRuleSet
from lokerlens.session import materialize

MIN_SIMILARITY = 0.75

# Similarities are rounded, so allow a small tolerance when pruning pairs by their upper bound.
_MIN_BOUND = MIN_SIMILARITY - 1e-8

# Target jobs per salt bucket for skewed words. Each bucket is joined to all jobs with that word.
_JOBS_PER_SALT = 256


def canonical_titles(cleaned: DataFrame, city_rules: OrderedRuleSet) -> DataFrame:
    """Return each distinct job title with its level, canonical title, occupation and counts.

    Every title, however rare, is linked to the most similar of the more frequent titles. A title
    with no match above the similarity threshold starts a new occupation.
    """
    normalized = cleaned.withColumn(
        "wording", titles.job_name(_strip_locations(city_rules))
    )
    postings = materialize(
        filter_without_pushdown(normalized, col("job_title").isNotNull()).select(
            "row_id",
            "job_title",
            "job_requirements",
            "wording",
            titles.job_key(col("wording")).alias("job_key"),
        )
    )
    title_variants = materialize(
        postings.groupBy("job_title", "job_key", "wording").agg(
            count("*").alias("postings")
        )
    )
    jobs = materialize(
        title_variants.groupBy("job_key", "wording")
        .agg(F.sum("postings").alias("postings"))
        .groupBy("job_key")
        .agg(
            F.min(struct(-col("postings"), "wording"))["wording"].alias(
                "canonical_title"
            ),
            F.sum("postings").alias("title_postings"),
        )
    )
    jobs = materialize(
        _with_occupation(jobs, _best_matches(_build_job_vectors(jobs, postings)))
    )
    totals = jobs.groupBy("occupation").agg(
        F.sum("title_postings").alias("occupation_postings")
    )
    return look_up(
        title_variants, look_up(jobs, totals, ["occupation"]), ["job_key"]
    ).select(
        "job_title",
        titles.level().alias("level"),
        "canonical_title",
        "occupation",
        "postings",
        "title_postings",
        "occupation_postings",
    )


def _strip_locations(city_rules: OrderedRuleSet) -> Column:
    """Truncate the title at the first known location, ignoring one at the very start."""
    names = {
        name.lower()
        for rule in city_rules.rules
        for name in (rule.keyword, rule.category)
    }
    pattern = (
        rf"(?Usi)\s(?:(?:area|di|in)\s+)?{text.build_phrase_pattern(sorted(names))}\b.*"
    )
    return regexp_replace("job_title", pattern, "")


def _build_job_vectors(jobs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return L2-normalized posting counts as one ``weight`` row per job and informative word."""
    counts = (
        extract_informative_words(postings, col("job_requirements"))
        .join(postings, "row_id")
        .groupBy("job_key", "word")
        .agg(count("*").cast("double").alias("n"))
    )
    norms = counts.groupBy("job_key").agg(sqrt(F.sum(col("n") ** 2)).alias("length"))
    weight = (col("n") / col("length")).alias("weight")
    counts_with_norms = look_up(counts, norms.join(jobs, "job_key"), ["job_key"])
    return materialize(
        counts_with_norms.select("job_key", _frequency_sort_key(), "word", weight)
    )


def _frequency_sort_key() -> Column:
    """Return a sort key that orders jobs by descending frequency, then by job key."""
    return struct((-col("title_postings")).alias("rarity"), "job_key").alias(
        "precedence"
    )


def _best_matches(vectors: DataFrame) -> DataFrame:
    """Match each job to its nearest more frequent job (``other``), subject to ``MIN_SIMILARITY``.

    Keeping one edge per job prevents a rare, ambiguous title from merging two occupations.
    """
    candidates = _candidate_pairs(vectors)
    other_vectors = vectors.selectExpr(
        "job_key AS other", "word", "weight AS other_weight"
    )
    similar_pairs = (
        look_up(
            look_up(vectors, candidates, ["job_key"]), other_vectors, ["other", "word"]
        )
        .groupBy("job_key", "other")
        .agg(F.round(F.sum(col("weight") * col("other_weight")), 9).alias("similarity"))
        .filter(col("similarity") >= MIN_SIMILARITY)
    )
    return deduplicate_by_key(similar_pairs, ["job_key"], [desc("similarity"), "other"])


def _candidate_pairs(vectors: DataFrame) -> DataFrame:
    """Use prefix filtering to pair each job with the more frequent jobs (``other``) it may match.

    Words are ordered globally, rarest first, and ``rest`` is the norm of a vector's suffix starting
    at a word. Cosine similarity is at most the product of the suffix norms at the first shared
    word, so similar jobs must share a word at which both suffix norms still reach the threshold.
    """
    job_counts = vectors.groupBy("word").agg(count("*").alias("holders"))
    suffix_window = Window.partitionBy("job_key").orderBy(desc("holders"), "word")
    prefixes = materialize(
        look_up(vectors, job_counts, ["word"])
        .withColumn("rest", sqrt(F.sum(col("weight") ** 2).over(suffix_window)))
        .filter(col("rest") >= _MIN_BOUND)
        .select("word", "precedence", "rest")
    )
    n_salts = prefixes.groupBy("word").agg(
        ceil(count("*") / _JOBS_PER_SALT).alias("n_salts")
    )
    with_salt_counts = look_up(prefixes, n_salts, ["word"])
    salted = with_salt_counts.withColumn(
        "salt", pmod(xxhash64("precedence"), "n_salts")
    )
    replicated = with_salt_counts.selectExpr(
        "word",
        "precedence AS ahead",
        "rest AS other_rest",
        "explode(sequence(0, n_salts - 1)) AS salt",
    )
    # A few rows can produce many pairs, so set the partition count to prevent AQE coalescing.
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted.repartition(num_partitions, "word", "salt")
        .join(replicated, ["word", "salt"])
        .filter("ahead < precedence")
        .filter(col("rest") * col("other_rest") >= _MIN_BOUND)
        .selectExpr("precedence.job_key AS job_key", "ahead.job_key AS other")
        .distinct()
    )


def _with_occupation(jobs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``occupation``, the most frequent canonical title in each job's connected component."""
    components = connected_components(edges, "job_key", "other").toDF(
        "job_key", "group"
    )
    clustered = jobs.join(components, "job_key", "left").withColumn(
        "group", coalesce("group", "job_key")
    )
    occupation = min_by("canonical_title", _frequency_sort_key()).alias("occupation")
    return look_up(
        clustered, clustered.groupBy("group").agg(occupation), ["group"]
    ).drop("group")
