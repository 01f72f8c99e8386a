"""Test Order MinHash against a reference implementation and check its similarity scores."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest
import xxhash

from lokerlens.llm import fingerprints
from tests import support
from tests.llm import corpus


def spark_hash(*parts):
    hash_value = 42
    for part in parts:
        hash_value = xxhash.xxh64_intdigest(part, hash_value)
    return hash_value


def long_to_bytes(value):
    return value.to_bytes(8, "little")


def reference_fingerprint(text, k, tuple_size, permutations, bins):
    words = (text or "").split()
    kmer_counts = Counter()
    occurrence_hashes = []
    for pos in range(max(len(words) - k + 1, min(len(words), 1))):
        kmer = (
            spark_hash(*(word.encode() for word in words[pos : pos + k])) >> 31
            & 0xFFFFFFFF
        )
        kmer_counts[kmer] += 1
        occurrence_hashes.append(
            spark_hash(
                long_to_bytes(kmer << 31), kmer_counts[kmer].to_bytes(4, "little")
            )
        )
    entries = []
    for seed in range(permutations):
        hashes_by_bin = defaultdict(list)
        for pos, value in enumerate(occurrence_hashes):
            value = value >> 31 & 0xFFFFFFFF
            if seed:
                value = (
                    spark_hash(long_to_bytes((value << 31) + seed)) >> 31 & 0xFFFFFFFF
                )
            hashes_by_bin[value * bins >> 32].append((value, pos))
        for bin_index, members in sorted(hashes_by_bin.items()):
            min_hashes = sorted(
                sorted(members)[:tuple_size], key=lambda member: member[1]
            )
            tuple_hash = spark_hash(
                *(long_to_bytes(value << 32) for value, _ in min_hashes)
            )
            entries.append(f"{seed * bins + bin_index:03X}{tuple_hash >> 32:08X}")
    return " ".join(entries)


def compute_similarities(spark, *pairs, **settings):
    def compare(left, right):
        return fingerprints.fingerprint_similarity(
            *(fingerprints.fingerprint(t, **settings) for t in (left, right))
        )

    return support.evaluate_column_function(
        spark, compare, *pairs, schema="left string, right string"
    )


@pytest.mark.parametrize(
    "k, tuple_size, permutations, bins", [(2, 2, 3, 32), (3, 4, 5, 1)]
)
def test_fingerprints_match_reference_implementation(
    spark, k, tuple_size, permutations, bins
):
    settings = {
        "k": k,
        "tuple_size": tuple_size,
        "permutations": permutations,
        "bins": bins,
    }
    rows = [row for row in corpus.make_edge_case_rows() if (row[1] or "").isascii()]
    rows += [(i, corpus.generate_text(i, i * i)) for i in range(20)] + [
        (20, "la la ba " * 300)
    ]

    result_df = fingerprints.fingerprint_documents(
        corpus.make_documents_df(spark, rows), **settings
    )

    corpus.assert_rows_match_tuples(
        result_df,
        [(doc_id, reference_fingerprint(text, **settings)) for doc_id, text in rows],
    )
    assert not re.search(
        "Python|Pandas|MapInArrow", support.get_executed_plan(result_df)
    )


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = corpus.generate_text(1, 2_000).split()
    text = " ".join(words)

    def apply_edits(count):
        edit_positions = set(Random(count).sample(range(len(words)), count))
        return " ".join(
            "edit" if pos in edit_positions else word for pos, word in enumerate(words)
        )

    identical, few_edits, many_edits, swapped, unrelated, repeated = (
        compute_similarities(
            spark,
            (text, text),
            (text, apply_edits(20)),
            (text, apply_edits(400)),
            (text, " ".join(words[1_000:] + words[:1_000])),
            (text, corpus.generate_text(2, 2_000)),
            ("la ba " * 1_000, "la ba " * 300),
        )
    )
    assert identical == 1 > few_edits > 0.85 > 0.6 > many_edits > 0.2 > 0.05 > unrelated
    assert 0.3 < swapped < 0.7 and repeated < 0.3


def test_handles_empty_input_and_text_without_whitespace(spark):
    chinese_text = "".join(
        Random(3).choices([chr(code) for code in range(0x4E00, 0x5000)], k=900)
    )
    similarities = compute_similarities(
        spark,
        (None, ""),
        ("", "word"),
        ("word", "word"),
        (chinese_text, "漢" + chinese_text),
    )
    assert similarities[:3] == [1, 0, 1] and similarities[3] > 0.9
    char_similarities = compute_similarities(
        spark, ("a" + "acgt" * 9, "acgt" * 9), units=fingerprints.CHARACTER_PATTERN, k=3
    )
    assert 0.8 < char_similarities[0] < 1
    assert (
        fingerprints.fingerprint_documents(
            corpus.make_documents_df(spark, [])
        ).collect()
        == []
    )
