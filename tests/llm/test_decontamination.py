"""Test the positional index against a brute-force scan of every document for every phrase."""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark import Broadcast, SparkContext

from lokerlens.llm import decontamination, queries
from tests.llm import corpus


def extract_phrases(benchmark, ngram_size):
    phrases = defaultdict(set)
    for item_id, text in benchmark:
        words = corpus.alphanumeric_words(text)
        for start in range(max(len(words) - ngram_size + 1, min(len(words), 1))):
            phrases[tuple(words[start : start + ngram_size])].add(item_id)
    return phrases


def contains_subsequence(words, phrase):
    remaining = iter(words)
    return all(word in remaining for word in phrase)


def is_minimal_match(words, phrase):
    trimmed_spans = (words[1:], words[:-1])
    return contains_subsequence(words, phrase) and not any(
        contains_subsequence(span, phrase) for span in trimmed_spans
    )


def brute_force(rows, benchmark, ngram_size, slop=0):
    phrases_by_first_word = defaultdict(list)
    for phrase, item_ids in extract_phrases(benchmark, ngram_size).items():
        phrases_by_first_word[phrase[0]].append((phrase, item_ids))
    for doc_id, text in rows:
        words = tuple(corpus.alphanumeric_words(text))
        matched_positions = set()
        matched_item_ids = set()
        for start, word in enumerate(words):
            for phrase, item_ids in phrases_by_first_word[word]:
                for end in range(
                    start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
                ):
                    if words[end - 1] == phrase[-1] and is_minimal_match(
                        words[start:end], phrase
                    ):
                        matched_positions.update(range(start, end))
                        matched_item_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids)
        )


def test_benchmark_overlap_matches_brute_force(spark, tmp_path):
    tail = " ".join(corpus.generate_text("long", 60_000).split()[-14:])
    benchmark = corpus.read_sample_rows("benchmark", ("item_id", "text"))
    benchmark += [
        (100, tail),
        (100, tail),
        (9, tail.upper()),
        (101, None),
        (102, "..."),
        (None, "One"),
    ]
    benchmark += [
        (103, corpus.generate_text("repeated", 4)),
        (104, "ends here and starts there"),
    ]
    rows = (
        corpus.read_sample_rows()
        + corpus.make_edge_case_rows()
        + [(8001, "ends here and"), (8002, "starts there")]
    )

    expected = [
        (
            *row,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            row[2] > 0,
        )
        for *row, item_ids in brute_force(rows, benchmark, 10)
    ]
    assert sum(row[-1] for row in expected) > 20
    corpus_dir = corpus.write_corpus(tmp_path, rows, benchmark=benchmark)
    corpus.assert_rows_match_tuples(
        queries.benchmark_overlap(spark, corpus_dir), expected
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_matches_span_segments_and_query_blocks(
    spark, tmp_path, slop
):
    rng = Random(slop)

    def generate_text(length):
        return " ".join(rng.choices("abcdefgh", [9, 5, 3, 2, 1, 1, 1, 1], k=length))

    rows = [(doc_id, generate_text(rng.randrange(40))) for doc_id in range(200)]
    benchmark = [(item_id, generate_text(rng.randint(3, 8))) for item_id in range(12)]
    benchmark_df = spark.createDataFrame(benchmark, "item_id int, text string")

    index = decontamination.build_index(
        corpus.make_documents_df(spark, rows), f"{tmp_path}/index", 1_000
    )
    passages = decontamination.find_passages(
        index, benchmark_df, 5, slop, block_bytes=100
    )

    result_df = decontamination.compute_contamination(index, passages)
    corpus.assert_rows_match_tuples(result_df, brute_force(rows, benchmark, 5, slop))


def test_broadcasts_one_benchmark_block_at_a_time(spark, tmp_path, monkeypatch):
    original_broadcast = SparkContext.broadcast
    original_destroy = Broadcast.destroy
    active_broadcasts, active_counts = [], []

    def broadcast_spy(context, value):
        active_broadcasts.append(original_broadcast(context, value))
        active_counts.append(len(active_broadcasts))
        return active_broadcasts[-1]

    def destroy_spy(broadcast):
        active_broadcasts.remove(broadcast)
        original_destroy(broadcast)

    rows = [(i, f"item number {i}") for i in range(9)]
    benchmark_df = spark.createDataFrame(rows, "item_id int, text string")
    index = decontamination.build_index(
        corpus.make_documents_df(spark, rows), f"{tmp_path}/index"
    )
    monkeypatch.setattr(SparkContext, "broadcast", broadcast_spy)
    monkeypatch.setattr(Broadcast, "destroy", destroy_spy)

    passages = decontamination.find_passages(index, benchmark_df, block_bytes=50)

    assert active_counts == [1, 1, 1]
    corpus.assert_rows_match_tuples(
        decontamination.compute_contamination(index, passages),
        brute_force(rows, rows, 10),
    )


@pytest.mark.parametrize(
    "rows, benchmark", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "a")])]
)
def test_no_contamination_when_corpus_or_benchmark_has_no_words(
    spark, tmp_path, rows, benchmark
):
    result_df = queries.benchmark_overlap(
        spark, corpus.write_corpus(tmp_path, rows, benchmark=benchmark)
    )
    assert [row.contaminated for row in result_df.collect()] == [False] * len(rows)
