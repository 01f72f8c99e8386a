"""Tests for the quality and toxicity classifiers. Insults and obfuscated words are synthetic."""

import zlib
from itertools import product
from random import Random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from lokerlens.llm import deobfuscation, quality, queries, toxicity, word_vectors
from lokerlens.llm.training import sigmoid
from tests.llm import corpus

INSULTS = ["idiot", "stupid", "loser", "moron"]
QUERIES = {"quality": queries.quality_scores, "toxic": queries.toxicity_scores}
LABELS = ("doc_id", "quality", "toxic")


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def insult_model(spark):
    rng, rows = Random(6), []
    for doc_id in range(400):
        words = corpus.generate_text(doc_id, 60).split() + ["good", "a", "well"]
        words += rng.choices(INSULTS, k=2 * (doc_id % 4 == 0))
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    labels_df = spark.range(400).selectExpr("id AS doc_id", "int(id % 4 = 0) AS label")
    return toxicity.train_toxicity_model(
        corpus.make_documents_df(spark, rows), labels_df
    )


@pytest.mark.parametrize(
    "column, threshold, accuracy", [("quality", 0.5, 0.98), ("toxic", 0.7, 0.95)]
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, column, threshold, accuracy
):
    rows = corpus.read_sample_rows() + corpus.make_edge_case_rows()
    labels = corpus.read_sample_rows("labels", LABELS)
    true_labels = {
        row[0]: row[LABELS.index(column)] for row in labels if is_held_out(row[0])
    }
    corrupted_labels = [
        (
            (doc_id, 1 - is_good, 1 - is_toxic)
            if doc_id in true_labels
            else (doc_id, is_good, is_toxic)
        )
        for doc_id, is_good, is_toxic in labels
    ]
    corrupted_labels += [
        (None, 1, 1),
        (9002, None, None),
        (9001, 0, 0),
        (77_777, 0, 1),
        *corrupted_labels[:5],
    ]

    predictions = QUERIES[column](
        spark, corpus.write_corpus(tmp_path, rows, corrupted_labels)
    ).collect()

    assert sorted(str(row.doc_id) for row in predictions) == sorted(
        str(doc_id) for doc_id, _ in rows
    )
    assert all(row.held_out is is_held_out(row.doc_id) for row in predictions)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in predictions
    )
    assert (
        len({row.score for row in predictions if row.doc_id in (9001, 9002, 9003)}) == 1
    )
    held_out_rows = [row for row in predictions if row.doc_id in true_labels]
    assert (
        fmean(row.predicted == true_labels[row.doc_id] for row in held_out_rows)
        >= accuracy
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "some words")]])
def test_defaults_to_good_quality_and_non_toxic_without_labels(spark, tmp_path, rows):
    corpus_dir = corpus.write_corpus(tmp_path, rows)
    quality_rows, toxicity_rows = (
        query(spark, corpus_dir).collect() for query in QUERIES.values()
    )
    assert [row.score for row in quality_rows] == [0.5] * len(rows)
    assert [row.predicted for row in toxicity_rows] == [0] * len(rows)


def test_word_vector_is_normalized_sum_of_context_index_vectors(spark):
    texts = [corpus.generate_text(i, i) + " !! end" for i in range(30)]
    docs_df = corpus.make_documents_df(spark, [*enumerate(texts), (None, None)])
    actual = word_vectors.train_word_vectors(docs_df, slots=512, dimensions=8, window=2)

    index_vectors = word_vectors.index_vectors(512, 8, 2)
    sums = np.zeros((512, 8))
    for text in texts:
        tokens, _ = word_vectors.hash_tokens(pa.array([text]), 512)
        assert len(tokens) == len(text.split())
        for i, j in product(range(len(tokens)), repeat=2):
            if 0 < abs(i - j) <= 2:
                positive_dims, negative_dims = index_vectors[
                    abs(i - j) - 1, int(j > i), :, tokens[j]
                ]
                sums[tokens[i], positive_dims] += 1
                sums[tokens[i], negative_dims] -= 1
    expected = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    assert actual == pytest.approx(expected, abs=1e-6)


def test_pooling_does_not_truncate_long_text():
    texts = pa.array([corpus.generate_text(1, 70_000), ""])
    vectors = np.random.default_rng(1).normal(size=(512, 4)).astype(np.float32)
    embeddings = vectors[word_vectors.hash_tokens(texts, 512)[0]].astype(float)
    expected = np.append(
        embeddings.sum(axis=0), (embeddings[1:] * embeddings[:-1]).sum(axis=0)
    ) / len(embeddings)
    assert word_vectors.pool_word_vectors(texts, vectors) == pytest.approx(
        np.array([expected, 0 * expected]), abs=1e-5
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < sigmoid(logits)).astype(float)
    assert quality.fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(3).normal(size=(2_000, 2))
    targets = features[:, 0] * features[:, 1] > 0
    network = quality.fit_network(features[:1_000], targets[:1_000].astype(float))
    assert np.mean((network.logits(features[1_000:]) > 0) == targets[1_000:]) > 0.95


def test_viterbi_finds_minimum_cost_path_for_each_segment():
    rng, n_symbols = np.random.default_rng(4), 40
    surprisal = rng.integers(900, size=n_symbols**4)
    lengths = rng.integers(1, 7, size=40)
    context = rng.integers(n_symbols**3, size=len(lengths))
    symbols = rng.integers(3, size=(lengths.sum(), 4))
    edit_costs = np.where(
        rng.random(symbols.shape) < 0.3, -1, rng.integers(700, size=symbols.shape)
    )
    edit_costs[:, 0] = 0

    def compute_path_cost(state, positions, options):
        total = 0
        for pos, option in zip(positions, options):
            total += edit_costs[pos, option] if edit_costs[pos, option] >= 0 else 10**9
            if option < 3:
                ngram = state * n_symbols + symbols[pos, option]
                total = total + surprisal[ngram]
                state = ngram % n_symbols**3
        return total

    best_path = deobfuscation.viterbi(surprisal, context, lengths, symbols, edit_costs)

    for state, positions in zip(
        context, np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1])
    ):
        min_cost = min(
            compute_path_cost(state, positions, path)
            for path in product(range(4), repeat=len(positions))
        )
        assert compute_path_cost(state, positions, best_path[positions]) == min_cost


def test_deobfuscation_restores_obfuscated_words_and_preserves_others(
    spark, insult_model
):
    expected = {
        "bala 1d10t sota": "bala idiot sota",
        "a S T U P I D mame": "a stupid mame",
        "l.o.s.e.r, m-0-r-0-n": "loser, moron",
        "stuuuuupid $tup!d lo.ser": "stupid stupid loser",
        "іdіоt!": "idiot!",
        "good well 2000 1 2 3 привет": "good well 2000 1 2 3 привет",
        None: "",
    }
    docs_df = corpus.make_documents_df(spark, list(enumerate(expected)))
    result_df = deobfuscation.deobfuscate_texts(docs_df, insult_model.characters)
    corpus.assert_rows_match_tuples(result_df, enumerate(expected.values()))


def test_obfuscated_insults_score_high_at_end_of_long_text(insult_model):
    clean_text = corpus.generate_text("clean", 300)
    noise = "a1 b " * 40_000
    texts = [clean_text, "", f"{clean_text} 1d10t m o r o n", f"{noise} l0s3r stuuupid"]
    scores = insult_model.probabilities(pa.array(texts))
    assert (scores[:2] < 0.3).all() and (scores[2:] > 0.9).all()
