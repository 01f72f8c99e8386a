"""Order MinHash: text fingerprints whose likeness follows edit distance. Built-in functions only.

MinHash sees a text as a set. Order MinHash numbers the occurrences of each k-mer, so that repeats
count, takes the few that hash lowest, and hashes them as a tuple in the order of the text, so that
moved passages count too. See Marçais et al., "Locality-sensitive hashing for the edit distance"
(2019).

Each permutation is cut into ``bins`` ranges of hash values that give one tuple each, as in
one-permutation hashing; with one bin this is the published scheme. The work per text is a few
sorts of its k-mers, and nothing is shuffled.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lpad,
    regexp_extract_all,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from lokerlens.functions.arrays import collection_literal, bind_once
from lokerlens.llm.documents import document_id, normalized_text

# Thai, Lao, Chinese and Japanese are written without blanks; each of their characters is a unit.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u2e80-\u9fff"
WORD_PATTERN = (
    rf"[^\x00-\x20{_UNSPACED_SCRIPT_RANGES}]{{1,24}}+|[{_UNSPACED_SCRIPT_RANGES}]"
)
CHARACTER_PATTERN = r"(?s)."

# A k-mer is one long: 32 bits of hash above 31 bits of position, so that sorting needs no structs.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_HASH_MASK = ((1 << 32) - 1) << _POSITION_BITS

# An entry of a fingerprint is the hexadecimal number of its slot and then the hash of its tuple.
_SLOT_DIGITS = 3


def fingerprint_documents(docs: DataFrame, **settings) -> DataFrame:
    """(doc_id, fingerprint) for each row; ``settings`` are those of ``fingerprint``."""
    return docs.select(
        document_id(), fingerprint(normalized_text(), **settings).alias("fingerprint")
    )


def fingerprint(
    text: Column,
    k: int = 2,
    tuple_size: int = 2,
    permutations: int = 3,
    bins: int = 32,
    units: str = WORD_PATTERN,
) -> Column:
    """The fingerprint of a whole text, a string with an entry for each bin that holds a k-mer.

    A k-mer is ``k`` consecutive matches of the pattern ``units``; a text with fewer has one k-mer.
    A null text, or one without units, has the fingerprint ''. Equal texts have equal fingerprints.
    """
    if (
        min(k, tuple_size, permutations, bins) < 1
        or permutations * bins > 16**_SLOT_DIGITS
    ):
        raise ValueError(
            f"sizes must be positive, with at most {16**_SLOT_DIGITS} bins in all"
        )

    def entries(kmers: Column, steps: Column) -> Column:
        return bind_once(
            _hash_with_occurrence(kmers, steps),
            lambda numbered: concat(
                *(
                    _bin_signatures(numbered, steps, seed, bins, tuple_size)
                    for seed in range(permutations)
                )
            ),
        )

    def signature(kmers: Column) -> Column:
        return array_join(
            bind_once(_binary_search_steps(kmers), lambda steps: entries(kmers, steps)),
            " ",
        )

    found = regexp_extract_all(coalesce(text, lit("")), lit(units), 0)
    return bind_once(
        sort_array(bind_once(found, lambda bound: _kmers(bound, k))), signature
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """The share of equal tuples among the bins that either fingerprint fills, from 0 to 1.

    Two empty fingerprints have likeness 1; a null one gives null.
    """

    def share(both: Column) -> Column:
        slots = array_distinct(
            transform(both, lambda entry: entry.substr(1, _SLOT_DIGITS))
        )
        return (size(both) - size(array_distinct(both))) / size(slots)

    return bind_once(split(concat(left, lit(" "), right), " "), share)


def _kmers(units: Column, k: int) -> Column:
    def kmer(unit: Column, at: Column) -> Column:
        return _pack_hash_position(
            xxhash64(unit, *(get(units, at + step) for step in range(1, k))), at
        )

    return transform(F.slice(units, 1, greatest(size(units) - k + 1, lit(1))), kmer)


def _hash_with_occurrence(kmers: Column, steps: Column) -> Column:
    """Hash sorted k-mers anew with the number of their occurrence in the text, from 1."""

    def numbered(kmer: Column, at: Column) -> Column:
        content = kmer.bitwiseAND(_HASH_MASK)
        is_repeat = get(kmers, at - 1) >= content
        counted = bind_once(
            content, lambda bound: at - _last_index_below(kmers, steps, bound)
        )
        occurrence = call_function("if", is_repeat, counted, lit(1))
        return _pack_hash_position(
            xxhash64(content, occurrence), kmer.bitwiseAND(_POSITION_MASK)
        )

    return transform(kmers, numbered)


def _bin_signatures(
    numbered: Column, steps: Column, seed: int, bins: int, tuple_size: int
) -> Column:
    """Under one permutation, each bin's lowest k-mers hashed in text order; null if it has none."""
    edges = [-(-(number << 32) // bins) << _POSITION_BITS for number in range(bins + 1)]
    slots = [
        {
            "name": f"{seed * bins + number:0{_SLOT_DIGITS}X}",
            "low": low,
            "high": end - 1,
        }
        for number, (low, end) in enumerate(pairwise(edges))
    ]

    def permuted(kmer: Column) -> Column:
        return _pack_hash_position(
            xxhash64(kmer.bitwiseAND(_HASH_MASK) + seed),
            kmer.bitwiseAND(_POSITION_MASK),
        )

    def position_first(kmer: Column) -> Column:
        return shiftleft(kmer.bitwiseAND(_POSITION_MASK), 32) + shiftright(
            kmer, _POSITION_BITS
        )

    def of_ranking(ranked: Column) -> Column:
        def entry(slot: Column, before: Column) -> Column:
            following = array(
                *(get(ranked, before + 1 + at) for at in range(tuple_size))
            )
            lowest = F.filter(following, lambda kmer: kmer <= slot["high"])
            in_text_order = sort_array(transform(lowest, position_first))
            content = xxhash64(
                transform(in_text_order, lambda kmer: shiftleft(kmer, 32))
            )
            written = concat(
                slot["name"], lpad(F.hex(shiftrightunsigned(content, 32)), 8, "0")
            )
            return when(get(ranked, before + 1) <= slot["high"], written)

        return transform(
            collection_literal(
                slots, "array<struct<name: string, low: bigint, high: bigint>>"
            ),
            lambda slot: bind_once(
                _last_index_below(ranked, steps, slot["low"]),
                lambda at: entry(slot, at),
            ),
        )

    return bind_once(
        sort_array(transform(numbered, permuted) if seed else numbered), of_ranking
    )


def _pack_hash_position(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(_HASH_MASK).bitwiseOR(position.cast("bigint"))


def _binary_search_steps(values: Column) -> Column:
    """The falling powers of two with which a binary search covers ``values``."""
    powers = collection_literal(
        [1 << bit for bit in reversed(range(_POSITION_BITS))], "array<int>"
    )
    return F.filter(powers, lambda power: power <= size(values))


def _last_index_below(ascending: Column, steps: Column, bound: Column) -> Column:
    """The index of the last element below ``bound``, or -1."""

    def advance(at: Column, step: Column) -> Column:
        return call_function("if", get(ascending, at + step) < bound, at + step, at)

    return aggregate(steps, lit(-1), advance)
