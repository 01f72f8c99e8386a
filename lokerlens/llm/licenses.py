"""License notices in documents, found by an exact set-similarity join. Built-in functions only.

A block of text matches a template if it holds a given share of the template's distinct words, in
any order, so reworded and re-wrapped notices are found too. Words are ordered by how many documents
hold them, rarest first, and three lossless filters come before the overlap is counted:

* prefix: a block must hold one of the template's rarest words, as many as may be missing plus one;
* length: it must hold enough words of the templates' vocabulary at all;
* position: enough words must remain on both sides from the shared one on.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).

All texts are split into words once. Only those that hold, anywhere, enough words of a template or
all words of a phrase are kept for a closer look.

Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z in lower case.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from lokerlens.functions.arrays import collection_literal, bind_once, string_array
from lokerlens.llm.documents import document_key, normalized_text
from lokerlens.llm.license_texts import PHRASES, TEMPLATES
from lokerlens.llm.workspace import Workspace
from lokerlens.operators.joins import look_up

THRESHOLD = 0.9
MAX_TEMPLATE_WORDS = 200_000

# Java tests a class of listed characters much faster than the same class written with ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TEMPLATES_TYPE = (
    "array<struct<template: string, label: string, stride: int, needed: int, "
    "template_words: array<string>, prefix: array<string>>>"
)


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """What each row says about its license. ``phrases`` and ``templates`` map wordings to labels.

    Returns ``doc_id``; ``n_words``; ``phrases``, the (word, label) of every place where a phrase's
    words stand consecutively, in order and counted from 0; the sorted distinct ``labels`` of these
    and of the matched templates; and a ``score``: 1 with a phrase, else the best containment of a
    matched template, else 0. A null or empty text has no words, empty lists and score 0.
    """
    scanned = _scan_documents(docs, phrases, templates, threshold)
    matched = (
        _match_blocks(scanned, templates, threshold)
        .groupBy("key")
        .agg(collect_set("label").alias("matched"), F.max("containment").alias("best"))
    )
    rows = scanned.select(
        "key", "n_words", _find_phrase_matches(col("text"), phrases).alias("phrases")
    )
    labels = array_union(col("phrases.label"), coalesce("matched", array()))
    score = when(size("phrases") > 0, 1.0).otherwise(coalesce("best", lit(0.0)))
    return look_up(rows, matched, ["key"], "left").select(
        "key.doc_id",
        "n_words",
        "phrases",
        sort_array(labels).alias("labels"),
        score.alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """(key, first_word, end_word, template, label, containment) for every block that matches.

    A template meets the blocks of twice ``block_stride`` words that start at every multiple of that
    stride, so a notice as long as the template always lies wholly in one. Repeated rows are listed
    once. The templates are broadcast, and refused beyond ``MAX_TEMPLATE_WORDS`` words in all.
    """
    return _match_blocks(
        _scan_documents(docs, {}, templates, threshold), templates, threshold
    )


def _scan_documents(
    docs: DataFrame,
    phrases: Mapping[str, str],
    templates: Mapping[str, str],
    threshold: float,
) -> DataFrame:
    """(key, n_words, held, text) for each row, stored so that all texts are split only once.

    ``held`` are its words that phrases or templates have. A text that can match none becomes ''.
    """
    wordings = [_tokenize(template) for template in templates]
    if not 0 < threshold <= 1 or not all(wordings):
        raise ValueError(
            "the threshold must lie in (0, 1] and every template must have words"
        )
    if sum(map(len, wordings)) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")

    sought = [
        {"words": words, "needed": _min_overlap(words, threshold)} for words in wordings
    ]
    sought += [
        {"words": words, "needed": _min_overlap(words, 1)}
        for words in map(_tokenize, phrases)
    ]
    vocabulary = string_array(
        sorted({word for entry in sought for word in entry["words"]})
    )

    def described(words: Column, held: Column) -> Column:
        may_match = exists(
            collection_literal(
                sought, "array<struct<words: array<string>, needed: int>>"
            ),
            lambda entry: size(array_intersect(held, entry["words"]))
            >= entry["needed"],
        )
        return struct(
            size(words).cast("bigint").alias("n_words"),
            held.alias("held"),
            when(may_match, col("text")).otherwise("").alias("text"),
        )

    def summary(words: Column) -> Column:
        return bind_once(
            array_intersect(words, vocabulary), lambda held: described(words, held)
        )

    keyed = docs.select(document_key(), normalized_text())
    scanned = keyed.select(
        "key", inline(array(bind_once(_words(col("text")), summary)))
    )
    return Workspace(docs.sparkSession, "licenses").store(scanned)


def _match_blocks(
    scanned: DataFrame, templates: Mapping[str, str], threshold: float
) -> DataFrame:
    wordings = {template: _tokenize(template) for template in templates}
    vocabulary = _sort_by_document_frequency(
        scanned, {word for words in wordings.values() for word in words}
    )
    rank = {word: place for place, word in enumerate(vocabulary)}
    prepared = [
        _prepare_template(template, templates[template], words, rank, threshold)
        for template, words in wordings.items()
    ]
    prefixes = (
        scanned.sparkSession.range(1)
        .select(inline(collection_literal(prepared, _TEMPLATES_TYPE)))
        .select("*", posexplode("prefix").alias("place_in_template", "word"))
    )

    held = col("held")
    wanted = col("template_words")
    needed = col("needed")
    remaining = least(
        size(held) - col("place_in_block"), size(wanted) - col("place_in_template")
    )
    overlap = size(array_intersect(held, wanted))
    return (
        _candidate_blocks(scanned, vocabulary, prepared)
        .select("*", posexplode(held).alias("place_in_block", "word"))
        .join(broadcast(prefixes), ["stride", "word"])
        .filter((size(held) >= needed) & (remaining >= needed) & (overlap >= needed))
        .select(
            "key",
            "first_word",
            "end_word",
            "template",
            "label",
            (overlap / size(wanted)).alias("containment"),
        )
        .distinct()
    )


def block_stride(n_words: int) -> int:
    """How far apart the blocks for a template of ``n_words`` start: the next power of two."""
    return max(4, 1 << (n_words - 1).bit_length())


def _tokenize(wording: str) -> list[str]:
    return re.findall(_WORD_PATTERN, wording.translate(_LOWER_CASE))


def _words(text: Column) -> Column:
    """The text's words. ``lower`` is fast, but may be used only where it sees nothing but ASCII."""

    def in_lower_case(word: Column) -> Column:
        is_ascii = length(word) == octet_length(word)
        by_letter = translate(word, string.ascii_uppercase, string.ascii_lowercase)
        return (
            when(is_ascii, lower(word))
            .when(word.rlike("[A-Z]"), by_letter)
            .otherwise(word)
        )

    return transform(regexp_extract_all(text, lit(_WORD_PATTERN), 0), in_lower_case)


def _sort_by_document_frequency(scanned: DataFrame, vocabulary: set[str]) -> list[str]:
    """The templates' words by the number of documents, of all there are, that hold them."""
    counts = dict(
        scanned.select(explode("held").alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _min_overlap(words: Sequence[str], threshold: float) -> int:
    return math.ceil(Fraction(str(threshold)) * len(set(words)))


def _prepare_template(
    template: str,
    label: str,
    words: Sequence[str],
    rank: Mapping[str, int],
    threshold: float,
) -> dict:
    ordered = sorted(set(words), key=rank.get)
    needed = _min_overlap(words, threshold)
    return {
        "template": template,
        "label": label,
        "stride": block_stride(len(words)),
        "needed": needed,
        "template_words": ordered,
        "prefix": ordered[: len(ordered) - needed + 1],
    }


def _candidate_blocks(
    scanned: DataFrame, vocabulary: Sequence[str], prepared: Sequence[dict]
) -> DataFrame:
    """The blocks that hold a prefix word, each with its vocabulary words in global order."""
    prefix_words: dict[int, set[str]] = {}
    for template in prepared:
        prefix_words.setdefault(template["stride"], set()).update(template["prefix"])

    def blocks_of(words: Column, hits: Column, stride: int) -> Column:
        def around(at: Column) -> Column:
            return array(greatest(at - at % stride - stride, lit(0)), at - at % stride)

        def block(first: Column) -> Column:
            end = least(first + 2 * stride, size(words))
            inside = transform(sequence(first, end - 1), lambda at: words[at])
            return struct(
                lit(stride).alias("stride"),
                first.alias("first_word"),
                end.alias("end_word"),
                array_intersect(string_array(vocabulary), inside).alias("held"),
            )

        own = F.filter(
            hits, lambda at: words[at].isin(sorted(prefix_words.get(stride, ())))
        )
        return transform(array_distinct(flatten(transform(own, around))), block)

    def all_blocks(words: Column) -> Column:
        any_prefix = sorted(set().union(*prefix_words.values()))
        strides = sorted(prefix_words) or [block_stride(1)]
        return bind_once(
            _find_positions(words, lambda word, _: word.isin(any_prefix)),
            lambda hits: concat(
                *(blocks_of(words, hits, stride) for stride in strides)
            ),
        )

    return scanned.select("key", inline(bind_once(_words(col("text")), all_blocks)))


def _find_positions(words: Column, condition) -> Column:
    """The positions at which ``condition(word, position)`` holds."""
    return array_compact(
        transform(words, lambda word, at: when(condition(word, at), at))
    )


def _find_phrase_matches(text: Column, phrases: Mapping[str, str]) -> Column:
    """The (word, label) of every phrase in the text. Only texts that spell one are split."""
    wordings = [(_tokenize(phrase), label) for phrase, label in phrases.items()]
    wordings = [(wording, label) for wording, label in wordings if wording]
    nowhere = array().cast("array<struct<word: bigint, label: string>>")

    def places_of(words: Column, wording: Sequence[str], label: str) -> Column:
        def starts_here(word: Column, at: Column) -> Column:
            holds = word == wording[0]
            for step, expected in enumerate(wording[1:], 1):
                holds &= get(words, at + step) == expected
            return holds

        return transform(
            _find_positions(words, starts_here),
            lambda at: struct(
                at.cast("bigint").alias("word"), lit(label).alias("label")
            ),
        )

    def all_places(words: Column) -> Column:
        return sort_array(
            concat(nowhere, *(places_of(words, *entry) for entry in wordings))
        )

    spelled = "|".join(
        f"[{_SEPARATORS}]++".join(map(re.escape, wording)) for wording, _ in wordings
    )
    return when(
        text.rlike(f"(?i){spelled}"), bind_once(_words(text), all_places)
    ).otherwise(nowhere)
