"""Vectorized word splitting and byte span hashing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lokerlens.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    find_true_runs,
)

# Lookup tables for ``bytes.translate`` that map word bytes to 1 and all other bytes to 0.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Word i is ``data[starts[i]:ends[i]]``; the words of text j start at ``bounds[j]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words = to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy().astype(
            np.int64
        )


def split_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Lowercase ASCII letters and split each text into maximal runs of ``word_bytes``."""
    data, text_offsets = flatten_bytes(pc.ascii_lower(texts), b" ")
    starts, ends = find_true_runs(byte_mask(data, word_bytes))
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that ``table`` maps to 1."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _GOLDEN_RATIO
    values ^= values >> np.uint64(32)
    values *= _GOLDEN_RATIO
    values ^= values >> np.uint64(29)
    return values


def leading_bytes(
    data: np.ndarray, starts: np.ndarray | slice, count: np.ndarray | int
) -> np.ndarray:
    """Read ``count`` bytes (1 to 8) at each start as one integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return windows[starts] & (~np.uint64(0) >> np.asarray(64 - 8 * count, np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span by summing its 8-byte chunks' hashes."""
    n_chunks = (ends - starts + 7) // 8
    pos = np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
    remaining = np.repeat(ends, n_chunks) - pos
    values = mix64(
        leading_bytes(data, pos, np.minimum(remaining, 8))
    ) + remaining.astype(np.uint64)
    return np.add.reduceat(mix64(values), lengths_to_offsets(n_chunks)[:-1])
