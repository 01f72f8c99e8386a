"""Test that batched word selection and LDA match the reference results with less work."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.sql.functions import col

from lokerlens.models import wording
from lokerlens.models.allocation import fit_lda_in_batches
from lokerlens.session import materialize
from lokerlens.sources.saved_models import load_model, save_model
from tests import support

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}

TOPIC_SKILLS = [
    ["sql", "tableau", "statistik", "etl"],
    ["kopi", "café", "higiene", "menu"],
    ["figma", "tipografi", "ilustrasi", "設計"],
]
SENTENCE_TEMPLATES = [
    "Mahir memakai {}",
    "pengalaman 2 tahun di {}",
    "{}",
    "sound grasp of {} (a plus)",
]


def generate_requirement_texts(count):
    """Yield (row_id, text) pairs of synthetic job requirements."""
    rng = Random(1)
    for row_id in range(count):
        skills = rng.choices(TOPIC_SKILLS[row_id % 3], k=rng.randint(1, 5))
        entries = [rng.choice(SENTENCE_TEMPLATES).format(skill) for skill in skills]
        yield row_id, rng.choice([" | ", ". ", "\n"]).join(entries)


def hash_entry(row_id, entry):
    seed = (
        42
        if row_id is None
        else xxhash.xxh64_intdigest(row_id.to_bytes(8, "little"), 42)
    )
    return int.from_bytes(xxhash.xxh64_digest(entry.encode(), seed), signed=True)


def brute_force_informative_words(rows):
    min_entry_hashes = defaultdict(dict)
    for row_id, text in rows:
        for entry in re.split(r"[,;|•\n]|\.\s", (text or "").lower()):
            for word in re.findall(r"[^\W\d_]{2,}", entry):
                current_min = min_entry_hashes[row_id].get(word, math.inf)
                min_entry_hashes[row_id][word] = min(
                    current_min, hash_entry(row_id, entry)
                )
    doc_freq = Counter(word for words in min_entry_hashes.values() for word in words)
    doc_freq = {word: n for word, n in doc_freq.items() if n >= 5}

    cooccurrences = Counter()
    for words in min_entry_hashes.values():
        words_by_hash = defaultdict(list)
        for word in sorted(
            words.keys() & doc_freq.keys(), key=lambda word: (doc_freq[word], word)
        ):
            words_by_hash[words[word]].append(word)
        entries = [words_by_hash[entry_hash] for entry_hash in sorted(words_by_hash)]
        for current_entry, next_entry in zip(entries, entries[1:] + entries[:1]):
            context = next_entry[-1] if len(next_entry) > 1 else ""
            cooccurrences.update(
                (word, context, next_entry[0])
                for word in current_entry
                if current_entry != next_entry
            )

    (
        entry_counts,
        context_counts,
        word_context_counts,
        weighted_matches,
        comparison_counts,
    ) = (Counter() for _ in range(5))
    for (word, context, keyword), n in cooccurrences.items():
        entry_counts[context, keyword] += n
        context_counts[context] += n
        word_context_counts[word, context] += n
    for (word, context, keyword), n in cooccurrences.items():
        weighted_matches[word] += (
            n * (n - 1) * context_counts[context] / entry_counts[context, keyword]
        )
    for (word, _), n in word_context_counts.items():
        comparison_counts[word] += n * (n - 1)
    scores = {
        word: math.log1p(weighted_matches[word] / n)
        for word, n in comparison_counts.items()
        if n >= 50
    }

    def weighted_mean_score(words):
        return sum(scores[word] * doc_freq[word] for word in words) / sum(
            map(doc_freq.get, words)
        )

    low_score_words = {
        word for word in scores if scores[word] < weighted_mean_score(scores)
    }
    threshold = (
        weighted_mean_score(low_score_words)
        + weighted_mean_score(scores.keys() - low_score_words)
    ) / 2
    informative_words = {
        word for word in doc_freq if scores.get(word, threshold) >= threshold
    }
    return [
        (row_id, word)
        for row_id, words in min_entry_hashes.items()
        for word in words
        if word in informative_words
    ]


def test_informative_words_match_brute_force_across_batches(spark, many_tasks):
    rows = [
        *generate_requirement_texts(400),
        (7, "kopi, MENU."),
        (None, "sql; etl"),
        (None, "figma"),
        (500, None),
    ]
    rows += [(600 + i, "cobol, sql" if i < 5 else "fortran") for i in range(9)]
    rows += [(1000 + i, "1, 2 | -") for i in range(500)]
    postings_df = spark.createDataFrame(rows, "row_id long, text string")

    with support.settings(spark, SMALL_BATCH_CONF):
        actual = wording.extract_informative_words(postings_df, col("text")).collect()

    assert Counter(map(tuple, actual)) == Counter(brute_force_informative_words(rows))
    words = {row.word for row in actual}
    assert {"café", "設計", "cobol"} <= words and not {"mahir", "fortran"} & words


def test_word_selection_does_not_materialize_a_row_per_occurrence(spark, monkeypatch):
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(wording, "materialize", materialize_and_record)
    postings_df = spark.createDataFrame(
        list(generate_requirement_texts(3000)), "row_id long, text string"
    )

    assert wording.extract_informative_words(postings_df, col("text")).count() > 3000
    assert sum(df.count() for df in materialized_dfs) < 3000


@pytest.mark.parametrize("postings", [1, 200])
def test_batched_lda_matches_spark_model_and_topic_distributions(
    spark, tmp_path, postings
):
    rng = Random(2)
    lengths = [rng.choice([1, 3, 8, 20, 150]) for _ in range(postings)]
    rows = [
        (row_id, [f"{row_id % 3}-{rng.randrange(60)}" for _ in range(length)])
        for row_id, length in enumerate(lengths)
    ]
    hashing_tf = HashingTF(inputCol="words", outputCol="features", numFeatures=512)
    words_df = spark.createDataFrame(rows, "row_id long, words array<string>")
    features_df = materialize(hashing_tf.transform(words_df.repartition(3, "row_id")))
    lda = LDA(
        k=4,
        maxIter=6,
        subsamplingRate=1.0,
        docConcentration=[0.5],
        topicConcentration=0.001,
        learningOffset=0.01,
        seed=1,
    )

    with support.settings(spark, SMALL_BATCH_CONF):
        model, distributions = fit_lda_in_batches(lda, features_df)
        distributions = np.array(
            [row.topic_mix for row in sorted(distributions.collect())]
        )

    reference_model = lda.fit(features_df)
    assert model.topicsMatrix().toArray() == pytest.approx(
        reference_model.topicsMatrix().toArray()
    )
    priors = [
        fitted_model.estimatedDocConcentration().toArray()
        for fitted_model in (model, reference_model)
    ]
    assert priors[0] == pytest.approx(priors[1])
    save_model(spark, PipelineModel([model]), str(tmp_path))
    for fitted_model in (reference_model, model, load_model(spark, str(tmp_path))):
        expected = [
            row.topicDistribution
            for row in fitted_model.transform(features_df).sort("row_id").collect()
        ]
        assert distributions == pytest.approx(np.array(expected), abs=1e-11)
