"""Restore obfuscated words ("1d10t", "i d i o t", "idiiiot") by noisy-channel decoding.

The channel model assigns a cost to each option for an observed character: keep it, substitute a
letter it resembles, or delete it if it separates letters or elongates a word. These options form a
lattice. Viterbi decoding finds the path that minimizes channel cost plus surprisal under a
character 4-gram model trained on the whole corpus.

All paths converge after three unambiguous characters, so the lattice splits into short segments.
Decoding is vectorized across segments with NumPy, one character of every segment per step. Costs
and surprisal are in hundredths of a nat.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lokerlens.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    run_start_mask,
    concat_ranges,
    slice_batches,
    split_by_text_size,
    find_true_runs,
    split_by_weight,
)
from lokerlens.llm.documents import document_id, normalized_text

# Maps leetspeak characters and Cyrillic homoglyphs to the letters they can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "і": "i",
}
SEPARATOR_CHARS = " .-_*~\xad\u200b"

_HOMOGLYPH_COST = 50
_LETTER_SPACING_COST = 50
_ELONGATION_COST = 200
_WORD_SPLIT_COST = 200
_DOUBLED_LETTER_COST = 700
_UNAVAILABLE = -1

# The model's alphabet: whitespace, digits, sentence punctuation, other symbols, a to z, and ten
# hash buckets for all other letters.
_BLANK, _DIGIT, _PUNCTUATION, _SIGN, _LETTER_A = range(5)
_OTHER_LETTERS = _LETTER_A + 26
_ALPHABET_SIZE = _OTHER_LETTERS + 10
_CONTEXT_LENGTH = 3
_NUM_STATES = _ALPHABET_SIZE**_CONTEXT_LENGTH

_KEEP, _DROP = 0, 3
_MAX_SEGMENT_LENGTH = 256
_CELLS_PER_BATCH = 1 << 16
_COST_BITS = 24


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram language model.

    ``symbols`` maps code points to the model's alphabet, and ``surprise`` holds the surprisal of
    each symbol given the previous three.
    """

    symbols: np.ndarray
    surprise: np.ndarray

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text, lowercased."""
        restored = []
        for start, end in split_by_text_size(texts):
            code_points, offsets = _to_code_points(texts[start:end])
            decoded, deletions = self._decode(code_points)
            offsets -= np.searchsorted(deletions, offsets)
            joined = np.delete(decoded, deletions).tobytes().decode("utf-32-le")
            restored += [
                joined[a : b - _CONTEXT_LENGTH]
                for a, b in zip(offsets[:-1], offsets[1:])
            ]
        return pa.array(restored, pa.string())

    def _decode(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points with homoglyphs replaced, and the positions to delete."""
        symbols = self.symbols.take(code_points)
        can_substitute, deletion_cost = _channel_model(code_points, symbols)
        starts, lengths = _lattice_segments(
            can_substitute | (deletion_cost != _UNAVAILABLE)
        )
        homoglyph_table = _build_homoglyph_table()
        decoded = code_points.copy()
        deletions = [np.zeros(0, np.int64)]
        for low, high in split_by_weight(lengths, _CELLS_PER_BATCH):
            positions = concat_ranges(starts[low:high], lengths[low:high])
            substitutions = homoglyph_table[
                code_points[positions] * can_substitute[positions]
            ]
            options = np.column_stack(
                [code_points[positions], substitutions, code_points[positions]]
            )
            channel_costs = np.zeros(options.shape, np.int16)
            channel_costs[:, _KEEP + 1 : _DROP] = np.where(
                substitutions > 0, _HOMOGLYPH_COST, _UNAVAILABLE
            )
            channel_costs[:, _DROP] = deletion_cost[positions]
            context = _encode_ngrams(
                [
                    symbols[starts[low:high] - lag]
                    for lag in range(_CONTEXT_LENGTH, 0, -1)
                ]
            )
            best_options = viterbi(
                self.surprise,
                context,
                lengths[low:high],
                self.symbols[options],
                channel_costs,
            )
            decoded[positions] = options[np.arange(len(positions)), best_options]
            deletions.append(positions[best_options == _DROP])
        return decoded, np.concatenate(deletions)


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character 4-gram model on all texts.

    The fixed alphabet bounds the amount of data collected to the driver.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol_table = _build_symbol_table()
        counts = np.zeros(_NUM_STATES * _ALPHABET_SIZE, np.int64)
        for batch in slice_batches(batches):
            symbols = symbol_table.take(_to_code_points(batch["text"])[0])
            n_ngrams = len(symbols) - _CONTEXT_LENGTH
            np.add.at(
                counts,
                _encode_ngrams(
                    [symbols[i : i + n_ngrams] for i in range(_CONTEXT_LENGTH + 1)]
                ),
                1,
            )
        observed = np.flatnonzero(counts)
        yield pa.record_batch({"gram": observed, "n": counts[observed]})

    totals = (
        docs.select(normalized_text())
        .mapInArrow(count_ngrams, "gram bigint, n bigint")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(_NUM_STATES * _ALPHABET_SIZE)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return CharacterModel(
        _build_symbol_table(),
        _smoothed_surprisal(counts.reshape((_ALPHABET_SIZE,) * (_CONTEXT_LENGTH + 1))),
    )


def deobfuscate_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Return (doc_id, restored) with the deobfuscated text of each row; null text becomes ''."""

    def restore_texts(texts: pa.Array) -> pa.Array:
        return model.restore(texts)

    restore_udf = arrow_udf(restore_texts, "string")
    return docs.select(document_id(), restore_udf(normalized_text()).alias("restored"))


def viterbi(
    surprisal: np.ndarray,
    context: np.ndarray,
    lengths: np.ndarray,
    symbols: np.ndarray,
    channel_costs: np.ndarray,
) -> np.ndarray:
    """Return the option chosen in each lattice cell by its segment's minimum-cost path.

    Segment i starts in state ``context[i]`` and spans the next ``lengths[i]`` cells. A cell is a
    row of ``symbols`` and ``channel_costs``, with one column per option. The last option is a
    deletion, and a cost of ``_UNAVAILABLE`` disables an option.
    """
    cell_offsets = lengths_to_offsets(lengths)
    segment = np.arange(len(lengths))
    state = context.astype(np.int64)
    cost = np.zeros(len(lengths), np.int64)
    backpointers = []
    for step in range(lengths.max()):
        active = np.flatnonzero(lengths[segment] > step)
        cell = cell_offsets[segment[active]] + step
        path, option = np.nonzero(channel_costs.take(cell, axis=0) != _UNAVAILABLE)
        parent = active[path]
        cell = cell[path]
        emits = option != _DROP
        ngram = state[parent] * _ALPHABET_SIZE + symbols[cell, option]
        cost = cost[parent] + channel_costs[cell, option] + surprisal[ngram] * emits
        state = np.where(emits, ngram % _NUM_STATES, state[parent])
        segment = segment[parent]

        # Keep the best path per (segment, state); in a segment's last cell, keep only its best.
        is_final = lengths[segment] == step + 1
        group_key = segment * _NUM_STATES + state * ~is_final
        order = np.argsort(group_key << _COST_BITS | cost, kind="stable")
        best = order[run_start_mask(group_key[order])]
        segment = segment[best]
        state = state[best]
        cost = cost[best]
        backpointers.append((parent[best], cell[best], option[best], is_final[best]))

    best_options = np.zeros(len(channel_costs), np.int64)
    best_paths = np.zeros(0, np.int64)
    for parent, cell, option, is_final in reversed(backpointers):
        best_paths = np.concatenate([best_paths, np.flatnonzero(is_final)])
        best_options[cell[best_paths]] = option[best_paths]
        best_paths = parent[best_paths]
    return best_options


def _channel_model(
    code_points: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of substitutable characters and the deletion cost of each character."""
    is_letter = symbols >= _LETTER_A
    is_homoglyph = _char_mask(code_points, HOMOGLYPHS)
    is_homoglyph &= (symbols != _PUNCTUATION) | np.roll(
        is_letter | (symbols == _DIGIT), -1
    )
    in_word = is_letter | is_homoglyph
    prev_in_word = np.roll(in_word, 1)
    next_in_word = np.roll(in_word, -1)

    splits_word = _char_mask(code_points, SEPARATOR_CHARS) & prev_in_word & next_in_word
    is_isolated = in_word & ~prev_in_word & ~next_in_word
    between_isolated = splits_word & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    is_letter_spacing = between_isolated & (
        np.roll(between_isolated, 2) | np.roll(between_isolated, -2)
    )

    # Skip numbers and words in other scripts: an obfuscated word must contain a letter from a to z.
    starts, ends = find_true_runs(in_word | is_letter_spacing)
    has_latin = np.logical_or.reduceat(is_letter & (symbols < _OTHER_LETTERS), starts)
    is_editable = np.ones(len(code_points), bool)
    is_editable[concat_ranges(starts[~has_latin], (ends - starts)[~has_latin])] = False

    is_repeat = in_word & (code_points == np.roll(code_points, 1)) & is_editable
    deletion_cost = np.full(len(code_points), _UNAVAILABLE, np.int16)
    deletion_cost[splits_word & (symbols != _BLANK) & np.roll(is_editable, 1)] = (
        _WORD_SPLIT_COST
    )
    deletion_cost[is_letter_spacing & is_editable] = _LETTER_SPACING_COST
    deletion_cost[is_repeat] = _DOUBLED_LETTER_COST
    deletion_cost[is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))] = (
        _ELONGATION_COST
    )
    return is_homoglyph & is_editable, deletion_cost


def _lattice_segments(is_ambiguous: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the lattice segments that can be decoded independently.

    A segment longer than ``_MAX_SEGMENT_LENGTH`` is split into consecutive chunks, each using the
    preceding input characters as context. This bounds the number of steps without skipping input.
    """
    in_segment = is_ambiguous.copy()
    for lag in range(1, _CONTEXT_LENGTH + 1):
        in_segment[lag:] |= is_ambiguous[:-lag]
    starts, ends = find_true_runs(in_segment)
    n_chunks = -((starts - ends) // _MAX_SEGMENT_LENGTH)
    chunk_starts = (
        np.repeat(starts, n_chunks) + concat_ranges(0, n_chunks) * _MAX_SEGMENT_LENGTH
    )
    return chunk_starts, np.minimum(
        np.repeat(ends, n_chunks) - chunk_starts, _MAX_SEGMENT_LENGTH
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, lowercased and newline-padded, and the text offsets."""
    lowercased = pc.utf8_lower(texts)
    padding = b"\n" * _CONTEXT_LENGTH
    joined = (padding + flatten_bytes(lowercased, padding)[0].tobytes()).decode()
    offsets = (
        lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + _CONTEXT_LENGTH)
        + _CONTEXT_LENGTH
    )
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets


def _encode_ngrams(columns: list[np.ndarray]) -> np.ndarray:
    ngrams = np.zeros(len(columns[0]), np.int32)
    for column in columns:
        ngrams *= _ALPHABET_SIZE
        ngrams += column
    return ngrams


def _smoothed_surprisal(counts: np.ndarray) -> np.ndarray:
    """Compute n-gram surprisal with Witten-Bell smoothing.

    Contexts with more distinct continuations give more weight to the next lower order.
    """
    probability = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
    for n_marginalized in range(_CONTEXT_LENGTH, -1, -1):
        order_counts = counts.sum(axis=tuple(range(n_marginalized)))
        backoff_weight = (order_counts > 0).sum(axis=-1, keepdims=True) + 1
        probability = (order_counts + backoff_weight * probability) / (
            order_counts.sum(-1, keepdims=True) + backoff_weight
        )
    return np.rint(-100 * np.log(probability)).astype(np.int16).ravel()


def _build_symbol_table() -> np.ndarray:
    table = (
        _OTHER_LETTERS + np.arange(0x110000) % (_ALPHABET_SIZE - _OTHER_LETTERS)
    ).astype(np.uint8)
    for code in (*range(0x3040), *range(0x1F000, 0x1FB00)):
        char = chr(code)
        if not char.isalpha():
            table[code] = (
                _BLANK if char.isspace() else _DIGIT if char.isdigit() else _SIGN
            )
    table[list(b".,;:!?")] = _PUNCTUATION
    table[ord("a") : ord("z") + 1] = range(_LETTER_A, _OTHER_LETTERS)
    return table


def _build_homoglyph_table() -> np.ndarray:
    """Map each code point up to the highest homoglyph to at most two substitute letters."""
    table = np.zeros((max(map(ord, HOMOGLYPHS)) + 1, _DROP - _KEEP - 1), "<u4")
    for char, letters in HOMOGLYPHS.items():
        table[ord(char), : len(letters)] = list(map(ord, letters))
    return table


def _char_mask(code_points: np.ndarray, characters) -> np.ndarray:
    codes = list(map(ord, characters))
    table = np.zeros(max(codes) + 2, bool)
    table[codes] = True
    return table.take(code_points, mode="clip")
