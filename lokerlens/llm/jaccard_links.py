"""Candidate generation, filtering, verification and clustering for the Jaccard join.

A *posting* is a token in a set's prefix. Its *reach* is the size of the largest set that could
still meet the threshold if that token were the first one in common. A *pivot* is the posting with
the highest ratio of reach to set size.

Candidate pairs are generated in three increasingly thorough passes, merging groups after each one.
Each pass only pairs sets from different groups, which keeps the final exhaustive pass cheap.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    arrays_overlap,
    bit_count,
    bit_xor,
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zip_with,
)

from lokerlens.llm.workspace import Workspace
from lokerlens.operators.components import connected_components
from lokerlens.operators.joins import look_up, prefilter_by_bitmap

_SKETCH_WORDS = 8

# Number of salt buckets that spread one token's postings across tasks in the cross-group join.
_LANES = 8


def cluster_similar_sets(
    sets: DataFrame, similarity: Fraction, workspace: Workspace
) -> DataFrame:
    """Return (node, group) for all ``sets``, assigning connected sets to the same group.

    Expects the columns ``node``, ``size``, ``shared`` (tokens that also occur in another set),
    ``prefix`` (shared tokens in the prefix under the first ordering) and ``hashed_prefixes``
    (prefixes under the other orderings).
    """
    size = col("size")
    position = prefix_length(size, similarity) - F.size("prefix") + col("pos")
    postings = sets.select(
        "node", "size", "prefix", posexplode("prefix").alias("pos", "token")
    )
    postings = postings.select(
        "node", "size", "token", _max_partner_size(size, position, similarity)
    )

    def merge_groups(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = workspace.store(_verified(pairs, sets, similarity))
        if edges.isEmpty():
            return groups
        components = connected_components(edges, "group", "other_group").toDF(
            "group", "merged"
        )
        relabelled = look_up(groups, components, ["group"], "left")
        return workspace.store(
            relabelled.selectExpr("node", "coalesce(merged, group) AS group")
        )

    groups = sets.selectExpr("node", "node AS group")
    groups = merge_groups(
        groups, _pairs_with_best_pivot(postings.withColumn("group", col("node")))
    )
    for generate_pairs in (_pairs_with_group_pivots, _all_candidate_pairs):
        remaining_postings = workspace.store(
            _filter_cross_group_postings(postings.join(groups, "node"))
        )
        if remaining_postings.isEmpty():
            break
        postings_with_sketches = workspace.store(
            _with_sketches(remaining_postings, sets)
        )
        groups = merge_groups(
            groups, generate_pairs(postings_with_sketches, similarity)
        )
        postings = remaining_postings.drop("group")
    return workspace.store(groups)


def prefix_length(size: Column, similarity: Fraction) -> Column:
    """Return the maximum number of a set's tokens that a matching set can lack, plus one."""
    max_distance = 1 - similarity
    return _floor_div(size * max_distance.numerator, max_distance.denominator) + 1


def _max_partner_size(size: Column, place: Column, similarity: Fraction) -> Column:
    """Return the maximum size of a matching set if the first common token is at index ``place``."""
    size_per_overlap = 1 + 1 / similarity
    max_total_size = _floor_div(
        (size - place) * size_per_overlap.numerator, size_per_overlap.denominator
    )
    return (max_total_size - size).alias("reach")


def _floor_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _filter_cross_group_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose token occurs in multiple groups and has at least one eligible pivot."""
    can_link_groups = (F.min("group") < F.max("group")) & (
        F.max(col("reach") - col("size")) >= 0
    )
    tokens = (
        postings.groupBy("token")
        .agg(can_link_groups.alias("is_open"))
        .filter("is_open")
    )
    return look_up(postings, tokens.select("token"), ["token"], "left_semi")


def _pivot_postings(postings: DataFrame) -> DataFrame:
    """Return postings that can be a pair's smaller set, as structs that sort by reach / size."""
    reach_ratio = (col("reach") / col("size")).alias("leeway")
    pivot = struct(reach_ratio, *postings.drop("token").columns)
    return postings.filter("reach >= size").select("token", pivot.alias("other"))


def _passes_pair_filters() -> Column:
    """Check that a posting and ``other`` differ in group and pass length and positional filters."""
    return expr("group != other.group AND size <= other.reach AND other.size <= reach")


def _pairs_with_best_pivot(postings: DataFrame) -> DataFrame:
    """Pair each set with the single best pivot across its tokens."""
    pivots = (
        _pivot_postings(postings).groupBy("token").agg(F.max("other").alias("other"))
    )
    candidates = look_up(postings, pivots, ["token"]).filter(_passes_pair_filters())
    return candidates.groupBy("node", "group").agg(F.max("other").alias("other"))


def _with_sketches(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each set's ``sketch``: its unique token count and a parity bitmap of shared tokens."""
    token = col("token")
    bit = call_function("shiftleft", lit(1).cast("bigint"), (token % 64).cast("int"))
    bitmap_words = (
        bit_xor(when(shiftright(token, 6) % _SKETCH_WORDS == i, bit).otherwise(0))
        for i in range(_SKETCH_WORDS)
    )
    sketch = struct(
        (F.max("size") - count("*")).alias("unique"), array(*bitmap_words).alias("bits")
    )
    sketches = (
        prefilter_by_bitmap(sets, postings, xxhash64("node"))
        .select("node", "size", explode("shared").alias("token"))
        .groupBy("node")
        .agg(sketch.alias("sketch"))
    )
    return postings.join(sketches, "node")


def _passes_sketch_filter(similarity: Fraction) -> Column:
    """Check ``_passes_pair_filters`` and the sketches' lower bound on the symmetric difference."""
    bits = col("sketch.bits")
    other_bits = col("other.sketch.bits")
    min_diff = expr("sketch.unique + other.sketch.unique") + sum(
        bit_count(bits[i].bitwiseXOR(other_bits[i])) for i in range(_SKETCH_WORDS)
    )
    max_diff_ratio = (1 - similarity) / (1 + similarity)
    is_within_bound = (
        min_diff * max_diff_ratio.denominator
        <= expr("size + other.size") * max_diff_ratio.numerator
    )
    return _passes_pair_filters() & is_within_bound


def _join_group_pivots(postings: DataFrame) -> DataFrame:
    """Join each posting to every group's best pivot and pivot statistics for the same token."""
    pivot_stats = (
        _pivot_postings(postings)
        .groupBy("token", col("other.group").alias("other_group"))
        .agg(
            F.max("other").alias("other"),
            count("*").alias("n_pivots"),
            F.min("other.size").alias("least_size"),
            F.max("other.reach").alias("most_reach"),
        )
        .withColumn("lane", explode(sequence(lit(0), lit(_LANES - 1))))
    )
    salted_postings = postings.withColumn("lane", pmod(F.hash("node"), lit(_LANES)))
    return salted_postings.join(pivot_stats, ["token", "lane"])


def _pairs_with_group_pivots(postings: DataFrame, similarity: Fraction) -> DataFrame:
    """Generate one pair per set and other group, to merge the fragments of large groups."""
    candidates = _join_group_pivots(postings).filter(_passes_sketch_filter(similarity))
    return candidates.groupBy("node", "group", "other_group").agg(
        F.max("other").alias("other")
    )


def _all_candidate_pairs(postings: DataFrame, similarity: Fraction) -> DataFrame:
    """Generate every cross-group pair that passes the filters for at least one token."""
    group_may_match = expr(
        "group != other_group AND size BETWEEN least_size AND most_reach AND least_size <= reach"
    ) & ((col("n_pivots") > 1) | _passes_sketch_filter(similarity))
    probe_postings = _join_group_pivots(postings).filter(group_may_match).drop("other")
    members = _pivot_postings(postings).withColumn("other_group", col("other.group"))
    return look_up(probe_postings, members, ["token", "other_group"]).filter(
        expr("(other.size, other.node) < (size, node)")
        & _passes_sketch_filter(similarity)
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return (group, other_group) for pairs passing all hashed prefix filters and the threshold."""

    def join_set_columns(df: DataFrame, *columns: str) -> DataFrame:
        left = sets.select("node", *columns)
        right = left.toDF(*(f"other_{name}" for name in left.columns))
        return look_up(look_up(df, left, ["node"]), right, ["other_node"])

    pair_columns = ("node", "group", "other_node", "other_group")
    candidates = (
        pairs.select("node", "group", "other.node", "other.group")
        .toDF(*pair_columns)
        .distinct()
    )
    overlaps = zip_with("hashed_prefixes", "other_hashed_prefixes", arrays_overlap)
    prefix_matches = join_set_columns(candidates, "hashed_prefixes").filter(
        ~array_contains(overlaps, False)
    )

    intersection_size = F.size(array_intersect("shared", "other_shared")).cast("bigint")
    is_similar = intersection_size * (
        similarity.numerator + similarity.denominator
    ) >= ((col("size") + col("other_size")) * similarity.numerator)
    verified = join_set_columns(
        prefix_matches.select(*pair_columns), "size", "shared"
    ).filter(is_similar)
    return verified.select("group", "other_group")
