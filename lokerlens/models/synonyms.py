"""Propose skill synonyms for the manually curated keyword lists.

A term is a short phrase that appears as a standalone entry in some requirement texts; it is then
matched within all entries. Indonesian skill names are either loanwords or native words, so terms
required by the same jobs are paired on two kinds of evidence:

* 'spelling': one term is a loanword or spelling variant of the other (kreatif, creative).
* 'usage': one of two words is a native noun, and they are mutual nearest neighbors by association
  with jobs and levels (kepemimpinan, leadership). Skills that merely co-occur can also match, so
  these pairs are proposed only for listed skills and need manual review.

Neither method needs a cross join. Spellings are joined on blocking keys, and every similar pair
shares at least one. Usage is compared only for the listed words and their nearest neighbors, so
the rules bound the number of lookups.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    pmod,
    posexplode,
    regexp_replace,
    regexp_substr,
    sequence,
    shiftright,
    size,
    split,
    sqrt,
    struct,
    substring,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lokerlens.functions import arrays, text, titles
from lokerlens.operators.joins import look_up, prefilter_by_bitmap
from lokerlens.operators.selection import deduplicate_by_key, with_computed
from lokerlens.rules import SkillPatterns
from lokerlens.session import materialize

MAX_TERM_WORDS = 3
MIN_TERM_ENTRIES = 3

# A frame is a boilerplate prefix such as 'knowledge of'. It needs at least this effective number of
# suffixes (inverse Simpson index), and most of its entries must end in a standalone word.
_MIN_FRAME_SUFFIXES = 5

# An entry with at least this share of its frame is kept whole, unless its suffix is standalone.
_NAME_SHARE_THRESHOLD = 0.01

MIN_SPELLING_SIMILARITY = 0.75
MIN_JOB_OVERLAP = 0.6
MIN_USAGE_SIMILARITY = 0.75

# Up to this edit distance, there are few enough deletion variants to enumerate: 455 at most.
_MAX_ENUMERATED_DELETIONS = 3

# Number of salt buckets, to reduce join skew on segments shared by many long terms.
_SEGMENT_SALTS = 16

# A term's jobs are hashed into a bitmap of this many 64-bit words.
_JOB_WORDS = 4

_LEVELS = sorted({"", *titles.LEVELS.values()})

# Indonesian spelling rules for English loanwords, applied in order to both terms of a pair.
LOANWORD_SPELLING_RULES = (
    (r"tion\b", "si"),
    (r"ive\b", "if"),
    (r"ity\b", "itas"),
    (r"ical\b", "is"),
    (r"ics\b", "ik"),
    (r"ign\b", "ain"),
    ("ph", "f"),
    ("th", "t"),
    ("s?c(?=[eiy])", "s"),
    ("ch?|q", "k"),
    ("x", "ks"),
    ("y", "i"),
    (r"(.)\1", "$1"),
    (r"e\b", ""),
)

# Indonesian forms nouns for fields and activities with the circumfixes ke-an and pe-an.
_NATIVE_NOUN_PATTERN = r"\b(?:ke|pe)\w{3,}an\b"

# Matches an entry separator and any heading after it, such as 'Bonus points:'.
_ENTRY_DELIMITER = r"(?:\A|[,;|•\n])(?:[^,;|•\n:]*+:)?"


def propose_synonyms(cleaned: DataFrame, patterns: SkillPatterns) -> DataFrame:
    """Return candidate synonym pairs with their evidence and the ``skill`` they would extend."""
    job_context = concat_ws("=", lit("job"), titles.job_key(col("job")))
    entries = transform(
        split("job_requirements", _ENTRY_DELIMITER), lambda entry: text.words(entry)
    )
    postings = materialize(
        cleaned.withColumn("job", titles.job_name()).select(
            "row_id",
            entries.alias("entries"),
            array(job_context, text.or_empty(titles.level())).alias("contexts"),
        )
    )
    terms = materialize(extract_terms(postings))
    profiles = materialize(_build_job_profiles(_find_mentions(postings, terms)))
    skill_by_word = {
        word: skill.label for skill in reversed(patterns.skills) for word in skill.words
    }

    pairs = _find_loanwords(profiles).unionByName(
        _find_translations(profiles, list(skill_by_word))
    )
    skills = [
        arrays.map_lookup(column, skill_by_word) for column in ("term", "synonym")
    ]
    return deduplicate_by_key(pairs, ["term", "synonym"], ["evidence"]).select(
        "term",
        "synonym",
        "evidence",
        coalesce(*skills).alias("skill"),
        coalesce(skills[0] == skills[1], lit(False)).alias("already_listed"),
        "spelling_similarity",
        "usage_similarity",
        "job_overlap",
    )


def extract_terms(postings: DataFrame) -> DataFrame:
    """Return every ``term`` that occurs as an entry at least ``MIN_TERM_ENTRIES`` times.

    An entry that starts with a frame (a boilerplate prefix) counts toward its suffix. A suffix is
    standalone if it occurs as its own entry at least as often as the full phrase. Frames are
    detected from relative frequencies, so detection does not depend on the table size.
    """
    n, total = col("count"), F.sum("count")
    entry_counts = materialize(
        postings.select(explode("entries").alias("words"))
        .filter(size("words").between(1, MAX_TERM_WORDS))
        .groupBy(array_join("words", " ").alias("term"))
        .count()
        .withColumn("opening", regexp_substr("term", lit("^.* ")))
        .withColumn("ending", substring_index("term", " ", -1))
    )
    unigrams = entry_counts.filter("opening IS NULL").select("term", "count")
    phrases = look_up(
        entry_counts.filter("opening IS NOT NULL"),
        unigrams.toDF("ending", "alone"),
        ["ending"],
        "left",
    )
    is_standalone = coalesce("alone", lit(0)) >= n
    frames = (
        phrases.groupBy("opening")
        .agg(
            total.alias("of_frame"),
            (total**2 / F.sum(n**2)).alias("variety"),
            (F.sum(when(is_standalone, n)) / total).alias("share_alone"),
        )
        .filter((col("variety") >= _MIN_FRAME_SUFFIXES) & (col("share_alone") > 0.5))
    )
    share = n / col("of_frame")
    strip_prefix = share.isNotNull() & (is_standalone | (share < _NAME_SHARE_THRESHOLD))
    return (
        look_up(phrases, frames, ["opening"], "left")
        .select(
            when(strip_prefix, col("ending")).otherwise(col("term")).alias("term"), n
        )
        .unionByName(unigrams)
        .groupBy("term")
        .agg(total.alias("entries"))
        .filter(col("entries") >= MIN_TERM_ENTRIES)
        .select("term")
    )


def to_loanword_spelling(term: Column | str) -> Column:
    """Normalize a term to its Indonesian loanword spelling."""
    for pattern, replacement in LOANWORD_SPELLING_RULES:
        term = regexp_replace(term, pattern, replacement)
    return term


def _spelling_similarity() -> Column:
    return _levenshtein_similarity(
        to_loanword_spelling("term"), to_loanword_spelling("synonym")
    )


def _levenshtein_similarity(*spellings: Column | str) -> Column:
    return 1 - levenshtein(*spellings) / greatest(*map(F.length, spellings), lit(1))


def _find_similar_spellings(
    terms: DataFrame, sketch: Column | None = None
) -> DataFrame:
    """Return all pairs with ``term`` < ``synonym`` that reach ``MIN_SPELLING_SIMILARITY``.

    The longer spelling's ``length`` sets the maximum edit distance, ``edits``. Short spellings are
    joined on deletion variants: deleting that many characters from the longer one yields a variant
    that the other also has. These keys produce few false positives, even with common suffixes.

    Long spellings have too many variants and use Pass-Join instead. When the longer one is split
    into ``edits + 1`` segments, at least one appears unchanged in the other spelling, with no more
    edits on either side than there are segments on that side. This bounds the segment's shift.

    If a per-term ``sketch`` is given, pairs with different spellings are pruned when their job
    overlap cannot reach ``MIN_JOB_OVERLAP``.
    """
    length, edits, segment = map(col, ("length", "edits", "segment"))
    spelling_length = F.length("spelling")
    start, end = (floor(i * length / (edits + 1)) for i in (segment, segment + 1))
    max_edit_ratio = 1 - MIN_SPELLING_SIMILARITY + 1e-9
    num_partitions = int(terms.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def with_blocking_keys(df: DataFrame, shifts: Column, salts: Column) -> DataFrame:
        with_edits = df.withColumn("edits", floor(length * max_edit_ratio))
        deletions = (
            with_edits.filter(edits <= _MAX_ENUMERATED_DELETIONS)
            .withColumn(
                "letters", explode(_deletion_variants(col("spelling"), length - edits))
            )
            .withColumn("key", xxhash64(length, "letters"))
        )
        segment_text = substring("spelling", start + col("shift") + 1, end - start)
        segments = (
            with_edits.filter(edits > _MAX_ENUMERATED_DELETIONS)
            .withColumn("segment", explode(sequence(lit(0), edits)))
            .withColumn("shift", explode(shifts))
            .withColumn("salt", explode(salts))
            .withColumn("key", xxhash64(length, segment_text, segment, "salt"))
        )
        cols = ["key", "term", "spelling", "outline", "edits"]
        return (
            deletions.select(cols)
            .union(segments.select(cols))
            .repartition(num_partitions, "key")
        )

    if sketch is None:
        sketch = may_overlap = lit(True)
    else:
        upper_bound = _overlap_upper_bound(col("outline"), col("other_outline"))
        may_overlap = upper_bound >= MIN_JOB_OVERLAP - 1e-5
    normalized = materialize(
        terms.select(
            "term",
            to_loanword_spelling("term").alias("spelling"),
            sketch.alias("outline"),
        )
    )
    longer = normalized.withColumn("length", spelling_length)
    index = with_blocking_keys(
        longer, array(lit(0)), sequence(lit(0), lit(_SEGMENT_SALTS - 1))
    )
    shorter = normalized.withColumn(
        "length",
        explode(
            sequence(
                spelling_length,
                floor(spelling_length / (1 - max_edit_ratio)).cast("int"),
            )
        ),
    )
    probe_side = with_blocking_keys(
        shorter.join(
            broadcast(longer.select(length).distinct()), "length", "left_semi"
        ),
        sequence(
            greatest(-segment, spelling_length - length - (edits - segment)),
            least(segment, spelling_length - length + (edits - segment)),
        ),
        array(pmod(F.hash("term"), lit(_SEGMENT_SALTS))),
    )
    index_side = index.drop("edits").toDF(
        "key", "other", "other_spelling", "other_outline"
    )
    return (
        probe_side.join(index_side.hint("merge"), "key")
        .filter("term < other OR length(spelling) < length(other_spelling)")
        .filter(may_overlap | expr("spelling = other_spelling"))
        .filter("levenshtein(spelling, other_spelling) <= edits")
        .selectExpr("least(term, other) AS term", "greatest(term, other) AS synonym")
        .distinct()
    )


def _deletion_variants(spelling: Column, target_length: Column) -> Column:
    """Return the distinct strings of ``target_length`` obtainable by deleting characters."""

    def delete_one_char(variant: Column) -> Column:
        positions = sequence(lit(1), F.length(variant))
        shortened = transform(positions, lambda pos: overlay(variant, lit(""), pos, 1))
        return when(F.length(variant) > target_length, shortened).otherwise(
            array(variant)
        )

    variants = array(spelling)
    for _ in range(_MAX_ENUMERATED_DELETIONS):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants


def _build_sketches(profiles: DataFrame) -> DataFrame:
    """Build a fixed-size sketch (``outline``) of each term's profile.

    It holds each level's ``share``, a bitmap of the jobs, and the largest per-bit share (``top``).
    """
    context, slot = col("context"), col("slot")
    level = array_position(arrays.string_array(_LEVELS), context)
    slot_expr = when(level > 0, -level).otherwise(
        pmod(F.hash(context), lit(64 * _JOB_WORDS))
    )
    bit_mask = expr("shiftleft(1L, int(slot % 64))")

    def max_share(condition: Column) -> Column:
        return F.max(when(condition, col("share")).otherwise(0)).cast("float")

    def build_bitmap_word(index: int) -> Column:
        return bit_or(when(shiftright(slot, 6) == index, bit_mask).otherwise(0))

    sketch = struct(
        *(max_share(slot == -1 - i).alias(f"level{i}") for i in range(len(_LEVELS))),
        *(build_bitmap_word(i).alias(f"jobs{i}") for i in range(_JOB_WORDS)),
        max_share(slot >= 0).alias("top"),
    )
    num_partitions = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        profiles.groupBy("term", slot_expr.alias("slot"))
        .agg(expr("sqrt(sum(share * share))").alias("share"))
        .repartition(num_partitions, "term")
        .groupBy("term")
        .agg(sketch.alias("outline"))
    )


def _overlap_upper_bound(left: Column, right: Column) -> Column:
    """Return an upper bound on the job overlap of two terms, given their sketches."""
    level_overlap = sum(
        left[f"level{i}"] * right[f"level{i}"] for i in range(len(_LEVELS))
    )
    shared_bits = (
        left[f"jobs{i}"].bitwiseAND(right[f"jobs{i}"]) for i in range(_JOB_WORDS)
    )
    return level_overlap + sum(map(bit_count, shared_bits)) * left["top"] * right["top"]


def _find_loanwords(profiles: DataFrame) -> DataFrame:
    """Find similar spellings with enough job overlap; identical ones need only share a context."""
    terms = materialize(
        _build_sketches(profiles).withColumn("spelling", to_loanword_spelling("term"))
    )
    pairs = _find_similar_spellings(terms, col("outline"))
    paired_profiles = look_up(
        look_up(profiles, pairs, ["term"]),
        _alias_as_synonyms(profiles),
        ["synonym", "context"],
    )
    has_job_overlap = col("job_overlap") >= MIN_JOB_OVERLAP
    min_similarity = when(has_job_overlap, MIN_SPELLING_SIMILARITY).otherwise(1)
    spellings = terms.select("term", "spelling")
    return (
        look_up(_aggregate_similarities(paired_profiles), spellings, ["term"])
        .transform(look_up, spellings.toDF("synonym", "its_spelling"), ["synonym"])
        .transform(
            with_computed,
            spelling_similarity=_levenshtein_similarity("spelling", "its_spelling"),
        )
        .filter(col("spelling_similarity") >= min_similarity)
        .drop("spelling", "its_spelling")
        .withColumn("evidence", lit("spelling"))
    )


def _find_translations(profiles: DataFrame, listed_words: list[str]) -> DataFrame:
    """Pair each listed word with its nearest neighbor by usage, keeping only mutual matches."""
    words = profiles.filter(~col("term").contains(" "))
    candidates = _alias_as_synonyms(words).withColumn(
        "is_native", col("synonym").rlike(_NATIVE_NOUN_PATTERN)
    )

    def find_nearest(queries: DataFrame) -> DataFrame:
        probes = queries.withColumn(
            "is_native", ~col("term").rlike(_NATIVE_NOUN_PATTERN)
        )
        paired_profiles = look_up(candidates, probes, ["context", "is_native"])
        similar_pairs = _aggregate_similarities(paired_profiles).filter(
            (col("job_overlap") >= MIN_JOB_OVERLAP)
            & (col("usage_similarity") >= MIN_USAGE_SIMILARITY)
        )
        return deduplicate_by_key(
            similar_pairs, ["term"], [desc("usage_similarity"), "synonym"]
        )

    matches = materialize(find_nearest(words.filter(col("term").isin(listed_words))))
    reverse_matches = find_nearest(
        words.join(matches.selectExpr("synonym AS term"), "term", "left_semi")
    )
    swapped_pairs = reverse_matches.selectExpr("synonym AS term", "term AS synonym")
    return matches.join(swapped_pairs, ["term", "synonym"], "left_semi").withColumns(
        {
            "term": least("term", "synonym"),
            "synonym": greatest("term", "synonym"),
            "evidence": lit("usage"),
            "spelling_similarity": _spelling_similarity(),
        }
    )


def _alias_as_synonyms(profiles: DataFrame) -> DataFrame:
    return profiles.selectExpr(
        "term AS synonym", "context", "share AS its_share", "lean AS its_lean"
    )


def _aggregate_similarities(paired_profiles: DataFrame) -> DataFrame:
    return paired_profiles.groupBy("term", "synonym").agg(
        expr("sum(lean * its_lean)").alias("usage_similarity"),
        expr("sum(share * its_share)").alias("job_overlap"),
    )


def _find_mentions(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each posting's ``contexts`` once per term, ignoring matches inside a longer term."""
    start = col("start")
    length = col("length")
    words = col("words")
    ngrams = (
        postings.select("row_id", posexplode("entries").alias("entry", "words"))
        .select("*", posexplode(words).alias("start", "word"))
        .withColumn("length", explode(sequence(lit(1), lit(MAX_TERM_WORDS))))
        .filter(start + length <= size(words))
        .withColumn("term", array_join(F.slice(words, start + 1, length), " "))
    )
    entry_window = Window.partitionBy("row_id", "entry").orderBy(start, length.desc())
    max_previous_end = F.max(start + length).over(
        entry_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        look_up(
            prefilter_by_bitmap(ngrams, terms, xxhash64("term")),
            terms,
            ["term"],
            "left_semi",
        )
        .repartition("row_id")
        .withColumn("covered_to", coalesce(max_previous_end, lit(0)))
        .filter(start + length > col("covered_to"))
        .select("row_id", "term")
        .distinct()
        .join(postings.select("row_id", "contexts"), "row_id")
    )


def _build_job_profiles(mentions: DataFrame) -> DataFrame:
    """Build two unit vectors per term, with one row per context (a job or a level).

    ``share`` is the square root of the fraction of the term's mentions in the context. ``lean``
    measures the excess over the expected count, which is noise for a term that all jobs use.
    """

    def with_total(df: DataFrame, key: str, total: Column) -> DataFrame:
        return look_up(df, df.groupBy(key).agg(total), [key])

    n, excess = col("count"), col("excess")
    contexts = mentions.select("term", explode("contexts").alias("context"))
    counts = materialize(contexts.groupBy("term", "context").count())
    (grand_total,) = counts.agg(F.sum(n)).first()
    expected = col("of_term") * (col("of_context") / (grand_total or 1))
    residuals = materialize(
        counts.transform(with_total, "context", F.sum(n).alias("of_context"))
        .transform(with_total, "term", F.sum(n).alias("of_term"))
        .withColumn("excess", greatest((n - expected) / sqrt(expected + 1), lit(0.0)))
    )
    return with_total(
        residuals, "term", sqrt(F.sum(excess * excess)).alias("length")
    ).select(
        "term",
        "context",
        sqrt(n / col("of_term")).alias("share"),
        coalesce(try_divide(excess, "length"), lit(0.0)).alias("lean"),
    )
