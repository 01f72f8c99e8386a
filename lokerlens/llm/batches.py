"""Helpers for processing Arrow text batches as flat NumPy arrays, sliced to bound task memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lokerlens.llm.memory import release_freed_memory

SLICE_BYTES = 1 << 20


def split_by_weight(weights: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Return consecutive index ranges, each weighing less than ``limit`` plus its first weight."""
    split_indices = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    )
    return (
        list(pairwise([0, *split_indices.tolist(), len(weights)]))
        if len(weights)
        else []
    )


def split_by_text_size(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> list[tuple[int, int]]:
    """Return row ranges with about ``target_bytes`` of text each, never splitting a value."""
    return split_by_weight(pc.binary_length(texts).to_numpy() + 16, target_bytes)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of each batch with about ``target_bytes`` in the ``text`` column."""
    for batch in batches:
        for start, stop in split_by_text_size(batch["text"], target_bytes):
            yield batch.slice(start, stop - start)
    release_freed_memory()


def flatten_bytes(
    values: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte array of the values, each followed by ``terminator``, and their offsets."""
    values = values.cast(pa.large_binary())
    if terminator:
        empty, separator = (
            pa.scalar(part, pa.large_binary()) for part in (b"", terminator)
        )
        values = pc.binary_join_element_wise(values, empty, separator)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array of ``values[offsets[i]:offsets[i + 1]]``; zero-copy if contiguous."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets_buffer = pa.array(np.asarray(offsets) * row_bytes, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``, defaulting to a single list."""
    offsets = [0, len(values)] if offsets is None else offsets
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]
