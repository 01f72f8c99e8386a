"""Near-duplicate detection using an exact Jaccard join with multiple global token orderings.

Two sufficiently similar sets share a prefix token under *any* global ordering. Candidate pairs are
generated from prefixes in ascending frequency order, and their overlap is computed only if they
also share a prefix token under every other ordering. See Rong et al., "Efficient and Scalable
Processing of String Similarity Join" (2013).

Four optimizations keep the cost close to linear without introducing false negatives:

* documents with identical sets are deduplicated into one node;
* a set is pruned if its lowest hashes include too many tokens that occur in no other set;
* pivots are compared first and already connected pairs are never generated, so a large group of
  near-duplicates costs about one comparison per member;
* remaining candidates must pass a bitmap filter inside the join, which avoids generating pairs for
  large numbers of texts that are similar but below the threshold.

Shingles are counted by 64-bit hash, and matched within a pair by 56 bits of that hash plus their
frequency. Entire sets are compared by SHA-256.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lokerlens.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    run_start_mask,
    slice_batches,
)
from lokerlens.llm.documents import KEY_TYPE, document_key, normalized_text
from lokerlens.llm.jaccard_links import cluster_similar_sets, prefix_length
from lokerlens.llm.memory import limit_batch_bytes
from lokerlens.llm.words import NON_WHITESPACE, mix64, split_words
from lokerlens.llm.workspace import Workspace
from lokerlens.operators.joins import look_up, prefilter_by_bitmap

SHINGLE_WORDS = 5
THRESHOLD = 0.8
NUM_ORDERINGS = 3

# Size of the hash range checked for unique tokens, as a multiple of the prefix length.
_LOOK_AHEAD = Fraction(3, 2)
_TOKEN_BITS = 56


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    num_orderings: int = NUM_ORDERINGS,
) -> DataFrame:
    """Group near-duplicate documents and return (doc_id, n_shingles, component_id) for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
    of shingles of ``shingle_words`` words; shorter texts yield a single shingle. Documents are
    linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest
    doc_id in the connected component, or null if all its ids are null. Texts that are null or have
    no words have no shingles and are never linked.
    """
    return _assign_representatives(
        docs, shingle_words, threshold, num_orderings
    ).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    num_orderings: int = NUM_ORDERINGS,
) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each group, preserving all columns.

    Rows with the same id and text are deduplicated. All other texts without words are kept.
    """
    representatives = (
        _assign_representatives(docs, shingle_words, threshold, num_orderings)
        .select("leader")
        .distinct()
    )
    rows = docs.select(struct("*").alias("row"), document_key()).dropDuplicates(["key"])
    return rows.join(representatives.toDF("key"), "key", "left_semi").select("row.*")


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = split_words(texts, NON_WHITESPACE)
    hashes = np.append(words.hashes(), np.zeros(shingle_words, np.uint64))
    n_words = len(words.starts)
    words_remaining = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        n_words
    )
    shingles = np.zeros(n_words, np.uint64)
    for offset in range(shingle_words):
        shingles = mix64(
            shingles + hashes[offset : offset + n_words] * (words_remaining > offset)
        )
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        sorted_hashes = np.sort(
            shingles[start : max(stop - shingle_words + 1, min(start + 1, stop))]
        )
        sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    return sets


def _assign_representatives(
    docs: DataFrame, shingle_words: int, threshold: float, num_orderings: int
) -> DataFrame:
    """Return (key, size, leader) for each row, where ``leader`` is its group's smallest key."""
    if not 0 < threshold <= 1 or shingle_words < 1 or num_orderings < 1:
        raise ValueError("the threshold must lie in (0, 1], and sizes must be positive")
    similarity = Fraction(threshold).limit_denominator(10_000)
    limit_batch_bytes(docs.sparkSession)
    workspace = Workspace(docs.sparkSession, "jaccard-join")
    texts = docs.select(document_key(), normalized_text())

    doc_nodes, candidates = _candidate_sets(texts, shingle_words, similarity, workspace)
    candidate_texts = (
        prefilter_by_bitmap(texts, candidates, xxhash64("key"))
        .dropDuplicates(["key"])
        .join(candidates, "key")
    )
    sets = _ordered_sets(
        candidate_texts, shingle_words, similarity, num_orderings, workspace
    )
    groups = cluster_similar_sets(sets, similarity, workspace)
    workspace.discard(candidates, sets)

    members = look_up(doc_nodes.filter("size > 0"), groups, ["node"], "left").select(
        "key", "size", coalesce("group", "node").alias("group")
    )
    nulls_last = struct(col("key.doc_id").isNull(), "key")
    representatives = members.groupBy("group").agg(
        F.min(nulls_last)["key"].alias("leader")
    )
    empty_docs = doc_nodes.filter("size = 0").select(
        "key", "size", col("key").alias("leader")
    )
    return (
        look_up(members, representatives, ["group"])
        .drop("group")
        .unionByName(empty_docs)
    )


def _candidate_sets(
    texts: DataFrame, shingle_words: int, similarity: Fraction, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return (key, size, node) for all rows and one (key, node) per set that could have a match."""
    hash_limit = np.uint64(min(int((1 - similarity) * _LOOK_AHEAD * 2**64), 2**64 - 1))

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": [hashlib.sha256(tokens).digest() for tokens in sets],
                    "size": [len(tokens) for tokens in sets],
                    "start": _to_token_lists(
                        [tokens[tokens <= hash_limit] for tokens in sets]
                    ),
                }
            )

    schema = f"key {KEY_TYPE}, digest binary, size bigint, start array<bigint>"
    profiles = workspace.store(texts.mapInArrow(profile_batches, schema))
    distinct_sets = workspace.store(
        profiles.dropDuplicates(["digest"]).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    unique_counts = (
        distinct_sets.select("node", explode("start").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("holders"), F.max("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("n_unique"))
    )
    is_candidate = coalesce("n_unique", lit(0)) < prefix_length(col("size"), similarity)
    candidates = workspace.store(
        distinct_sets.filter("size > 0")
        .join(unique_counts, "node", "left")
        .filter(is_candidate)
        .select("key", "node")
    )
    profiles_with_nodes = look_up(
        profiles, distinct_sets.select("digest", "node"), ["digest"]
    )
    doc_nodes = workspace.store(profiles_with_nodes.select("key", "size", "node"))
    workspace.discard(profiles, distinct_sets)
    return doc_nodes, candidates


def _ordered_sets(
    texts: DataFrame,
    shingle_words: int,
    similarity: Fraction,
    num_orderings: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each node's ``size``, ``shared`` tokens (rarest first) and prefix for each ordering.

    Tokens unique to one set sort first in every ordering. They can never match, so they are counted
    but not stored. Sets whose prefix contains only unique tokens are dropped.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            sizes = [len(tokens) for tokens in sets]
            yield pa.record_batch(
                {"node": batch["node"], "size": sizes, "all": _to_token_lists(sets)}
            )

    schema = "node bigint, size bigint, all array<bigint>"
    full_sets = workspace.store(
        texts.select("node", "text").mapInArrow(shingle_batches, schema)
    )
    node_tokens = full_sets.select("node", explode("all").alias("token"))
    frequencies = workspace.store(
        node_tokens.groupBy("token")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    # Store the log-scaled frequency in the top byte so the token doubles as its sort key.
    frequency_bucket = shiftleft(floor(3 * log2("holders")), _TOKEN_BITS)
    sort_key = frequency_bucket + col("token").bitwiseAND((1 << _TOKEN_BITS) - 1)
    sorted_tokens = sort_array(collect_list(sort_key))
    shared_tokens = (
        node_tokens.join(frequencies, "token")
        .groupBy("node")
        .agg(sorted_tokens.alias("shared"))
    )

    shared_prefix_length = prefix_length(col("size"), similarity) - (
        col("size") - size("shared")
    )

    def build_hashed_prefix(seed: int) -> Column:
        ranks = transform("shared", lambda token: xxhash64(token, lit(seed)))
        return F.slice(sort_array(ranks), 1, shared_prefix_length)

    hashed_prefixes = array(*map(build_hashed_prefix, range(1, num_orderings))).cast(
        "array<array<bigint>>"
    )
    sets = workspace.store(
        shared_tokens.join(full_sets.select("node", "size"), "node")
        .filter(shared_prefix_length > 0)
        .withColumns(
            {
                "prefix": F.slice("shared", 1, shared_prefix_length),
                "hashed_prefixes": hashed_prefixes,
            }
        )
    )
    workspace.discard(full_sets, frequencies)
    return sets


def _to_token_lists(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(sets).view(np.int64),
        lengths_to_offsets([len(tokens) for tokens in sets]),
    )
