"""Test license and secret scans against pure Python references. All credentials are fake."""

import hashlib
import math
import re
from fractions import Fraction
from random import Random

import pytest

from lokerlens.llm import credentials, licenses, queries
from lokerlens.llm.license_texts import TEMPLATES
from tests import support
from tests.llm import corpus

ACCESS_ID = "AKIA" + "MADEUP0123456789"
SECRET_KEY = "madeUp" + "Key0123456789/ForThisTestOnly+AB"


def match_templates(text, templates, threshold):
    words = corpus.alphanumeric_words(text)
    for template in templates:
        template_words = corpus.alphanumeric_words(template)
        stride = licenses.block_stride(len(template_words))
        distinct_words = set(template_words)
        for start in range(0, len(words), stride):
            overlap = len(
                distinct_words.intersection(words[start : start + 2 * stride])
            )
            if overlap >= math.ceil(Fraction(str(threshold)) * len(distinct_words)):
                yield start, template, overlap / len(distinct_words)


def expected_license_row(doc_id, text):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    words = corpus.alphanumeric_words(text)
    phrase_matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in phrases.items()
        if phrase.startswith(words[pos])
        and words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in phrase_matches]
    phrase_labels = {label for _, label in phrase_matches}
    template_matches = list(match_templates(text, TEMPLATES, 0.9))
    labels = phrase_labels | {
        TEMPLATES[template] for _, template, _ in template_matches
    }
    score = (
        1.0
        if phrase_matches
        else max((containment for *_, containment in template_matches), default=0.0)
    )
    start_bounds = min(starts, default=None), max(starts, default=None)
    joined_labels = (",".join(sorted(names)) for names in (phrase_labels, labels))
    return doc_id, len(words), len(phrase_matches), *start_bounds, *joined_labels, score


def test_license_labels_match_brute_force(spark, tmp_path):
    rows = corpus.read_sample_rows()[:300] + corpus.make_edge_case_rows()
    rows += [
        (8001, "UNDER\nthe_MIT license; cc by cc-by-NC, Apache License (Version 2.0)"),
        (
            8002,
            "thunder the mit license, apache license version 20, under the mİt license",
        ),
        (
            8003,
            "Permission is granted, free of charge,\nto any person obtaining a copy of this "
            "software and the associated documentation files.",
        ),
        (
            8004,
            corpus.generate_text("long", 20_000)
            + " All Rights Reserved under the MIT license",
        ),
    ]
    expected = [expected_license_row(*row) for row in rows]
    assert [row[5:7] for row in expected[-4:]] == [
        ("apache-2,cc-by-nc,mit", "apache-2,cc-by-nc,mit"),
        ("", ""),
        ("", "mit"),
        ("mit", "all-rights-reserved,mit"),
    ]
    result_df = queries.license_labels(spark, corpus.write_corpus(tmp_path, rows))
    corpus.assert_rows_match_tuples(result_df, expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", support.get_executed_plan(result_df)
    )


@pytest.mark.parametrize("threshold", [0.6, 1.0])
def test_block_filters_have_no_false_negatives(spark, threshold):
    rng = Random(4)
    vocabulary = [f"w{i}" for i in range(40)]
    weights = [1 / (rank + 3) for rank in range(40)]
    rows = [(i, " ".join(rng.choices(vocabulary, weights, k=i))) for i in range(80)]
    templates = {
        " ".join(rng.choices(vocabulary, weights, k=n)): "x" for n in (1, 3, 5, 9, 17)
    }

    result_df = licenses.find_matching_blocks(
        corpus.make_documents_df(spark, rows), templates, threshold
    )

    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in match_templates(text, templates, threshold)
    ]
    corpus.assert_rows_match_tuples(
        result_df.select("key.doc_id", "first_word", "template", "containment"),
        expected,
    )


def test_scan_retains_text_only_for_candidate_documents(spark):
    texts = ["All rights reserved", "Reserved for all", "nc, by CC", None]
    docs_df = corpus.make_documents_df(spark, list(enumerate(texts)))

    scanned_df = licenses._scan_documents(
        docs_df, licenses.PHRASES, TEMPLATES, licenses.THRESHOLD
    )

    corpus.assert_rows_match_tuples(
        scanned_df.select("key.doc_id", "n_words", "text"),
        [(0, 3, texts[0]), (1, 3, ""), (2, 3, texts[2]), (3, 0, "")],
    )


def expected_secret_row(doc_id, text):
    name_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment_pattern = name_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (sum(rule_index == i for _, rule_index, _ in spans) for i in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_high_confidence_secrets_match_brute_force(spark, tmp_path):
    fragments = [
        "TOKEN",
        "secret",
        "Api_Key",
        "passwd",
        ":",
        "=",
        " = ",
        '"',
        "'",
        " ",
        "\n\n",
        "🙂",
        "é",
    ]
    fragments += [
        "abcde",
        "f",
        "0123456789ab",
        "0123456789abcdef01234567",
        "AKIA",
        ACCESS_ID,
        "user=x",
    ]
    rng = Random(5)
    rows = [(-i, "".join(rng.choices(fragments, k=25))) for i in range(10, 600)]
    rows += corpus.read_sample_rows()[:300] + corpus.make_edge_case_rows() + rows[:3]
    rows.append((8001, "token=abcdef user=ann " * 5_000))

    result_df = queries.secret_spans(spark, corpus.write_corpus(tmp_path, rows))

    corpus.assert_rows_match_tuples(
        result_df.drop("spans"), [expected_secret_row(*row) for row in rows]
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", support.get_executed_plan(result_df)
    )


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    rows = [(1, f'🙂 Token = "{"0a" * 12}" secret=short user=ann')]
    high_confidence_spans = "assign:2:35,hex:11:35"

    result_df = queries.secret_spans(spark, corpus.write_corpus(tmp_path, rows))

    digest = hashlib.sha256(high_confidence_spans.encode()).hexdigest()
    assert result_df.collect() == [
        (1, 1, 0, 1, digest, f"{high_confidence_spans},user:55:58")
    ]


def test_weak_candidates_require_complementary_match_in_scope(spark):
    expected = {
        f"🙂 {ACCESS_ID} {SECRET_KEY}": [(2, "access", 22), (23, "key", 61)],
        SECRET_KEY: [],
        f"{ACCESS_ID}\n \n{SECRET_KEY}": [(0, "access", 20)],
        f"{ACCESS_ID}{' ' * 200}{SECRET_KEY}": [(0, "access", 20), (220, "key", 258)],
        f"{ACCESS_ID}{' ' * 201}{SECRET_KEY}": [(0, "access", 20)],
        "user=ann host=db.example": [],
        "user=ann\npwd=k9 host=db.example": [
            (5, "user", 8),
            (13, "passcode", 15),
            (21, "endpoint", 31),
        ],
        f"https://api.example/{SECRET_KEY}": [],
        "login: bob password=madeup1": [(7, "user", 10), (20, "assign", 27)],
        "redis://db.example passwd: a!b": [(0, "endpoint", 18), (27, "passcode", 30)],
    }
    result_df = credentials.find_secrets(
        corpus.make_documents_df(spark, list(enumerate(expected)))
    )
    corpus.assert_rows_match_tuples(result_df, enumerate(expected.values()))


def test_redaction_replaces_merged_spans_and_preserves_other_text(spark):
    expected = {
        f'é token = "{"0a" * 20}" 🙂 {ACCESS_ID}': 'é token = "#" 🙂 #',
        f"{ACCESS_ID} and {SECRET_KEY}.": "# and #.",
        f"\ufeff\x00{ACCESS_ID}\ufeff{ACCESS_ID}": "\ufeff\x00#\ufeff#",
        "user=ann wrote this": "user=ann wrote this",
        "": "",
        None: None,
    }
    docs_df = corpus.make_documents_df(spark, [(None, text) for text in expected] * 2)

    redacted_df = credentials.redact_secrets(docs_df, placeholder="#")

    assert redacted_df.columns == docs_df.columns
    corpus.assert_rows_match_tuples(
        redacted_df.select("text", "gaps"),
        [(text, "other") for text in expected.values()] * 2,
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    corpus_dir = corpus.write_corpus(tmp_path, [])
    assert queries.license_labels(spark, corpus_dir).collect() == []
    assert queries.secret_spans(spark, corpus_dir).collect() == []
