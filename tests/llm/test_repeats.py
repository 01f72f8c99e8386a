"""Test repeated passage removal against a brute-force index of all byte windows."""

import hashlib
import re
from random import Random

import pytest

from lokerlens.llm import queries
from lokerlens.llm.repeats import remove_repeats
from tests.llm import corpus


def brute_force(rows, window_size):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            first_doc_by_window.setdefault(data[start : start + window_size], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + window_size]] < doc_id:
                removal_mask[start : start + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def generate_overlapping_texts(n_documents):
    """Generate texts from substrings of a shared source, periodic patterns and random noise."""
    rng = Random(2)
    source = corpus.generate_text("source", 600) + " é漢🙂" * 30

    def generate_fragment():
        start = rng.randrange(len(source))
        return rng.choice(
            [
                source[start : start + rng.choice([20, 49, 50, 51, 70, 200])],
                rng.choice(["a", "ab", "abc "]) * rng.randrange(80),
                corpus.generate_text(rng.random(), 4)
                + source[:45]
                + corpus.generate_text(rng.random(), 4),
            ]
        )

    return [
        (rng.randrange(-50, 300), "".join(generate_fragment() for _ in range(5)))
        for _ in range(n_documents)
    ]


def test_repeated_passages_match_brute_force(spark, tmp_path):
    rows = (
        corpus.read_sample_rows()[:500]
        + corpus.make_edge_case_rows()
        + [(2**62 + 1, corpus.generate_text("long", 9_000))]
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(rows, 50)
    ]
    corpus.assert_rows_match_tuples(
        queries.repeated_passages(spark, corpus.write_corpus(tmp_path, rows)), expected
    )


@pytest.mark.parametrize(
    "window, sieve", [(50, True), (50, False), (13, True), (3, True)]
)
def test_spans_are_exact_across_blocks_with_and_without_prefilter(spark, window, sieve):
    rows = generate_overlapping_texts(300)
    rows += [
        (None, rows[0][1]),
        (400, "x" * 30),
        (401, "x" * 30),
        (402, "x" * 60),
        (403, None),
    ]
    result_df = remove_repeats(
        corpus.make_documents_df(spark, rows), window, sieve, block_bytes=20_000
    )
    corpus.assert_rows_match_tuples(result_df, brute_force(rows, window))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_corpus_and_empty_texts(spark, rows):
    corpus.assert_rows_match_tuples(
        remove_repeats(corpus.make_documents_df(spark, rows)), brute_force(rows, 50)
    )
