"""A minimizer-based prefilter that selects the windows to rank during substring deduplication.

A window's *anchor* is its minimizer (the substring with the lowest hash), so equal windows have
equal anchors. Consecutive windows with the same anchor form a *fragment*, and a repeated passage
splits into the same fragments wherever it occurs. One record per fragment, about a tenth of the
positions, is then enough to classify them:

* a fragment that also occurs in a document with a smaller id is a duplicate, represented by its
  first occurrence;
* a fragment that shares its anchor with no different fragment cannot share a window with one;
* all other fragments are candidates (``_CONTESTED``), and their windows must be ranked.
"""

from typing import NamedTuple

import numpy as np

from lokerlens.llm.batches import run_start_mask, concat_ranges
from lokerlens.llm.exchange import Distinct, assign_buckets
from lokerlens.llm.words import leading_bytes, mix64

ANCHOR_FIELD_BYTES, CONTENT_FIELD_BYTES = 4, 8

_ALONE, _COPY, _CONTESTED = range(3)
_POSITIONS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)

# Once a block has this many distinct fragments for one anchor, all are known to be candidates. It
# skips queries for the rest, so that a hot anchor does not skew one bucket.
_QUERIES_PER_ANCHOR = 8


class Fragments(NamedTuple):
    """One block's fragments, located by ``start`` and ``n_windows``, and which of them to query."""

    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    owner: np.ndarray
    distinct: Distinct
    asked: np.ndarray

    def records(self, n_buckets: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each queried fragment's bucket and its anchor, content hash and minimum owner."""
        indices = self.distinct.first[self.asked]
        anchor = self.anchor[indices]
        min_owner = self.distinct.least(self.owner)[self.asked]
        return assign_buckets(anchor, n_buckets), [
            anchor,
            self.content[indices],
            min_owner,
        ]

    def windows(self, responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of the duplicate windows and of the candidate windows."""
        statuses = np.full(len(self.asked), _CONTESTED, np.uint8)
        statuses[self.asked] = responses
        statuses = statuses[self.distinct.run]
        statuses[self.owner > self.distinct.least(self.owner)[self.distinct.run]] = (
            _COPY
        )
        is_duplicate = statuses == _COPY
        is_candidate = statuses == _CONTESTED
        return (
            concat_ranges(self.start[is_duplicate], self.n_windows[is_duplicate]),
            concat_ranges(self.start[is_candidate], self.n_windows[is_candidate]),
        )


def anchor_length(window_size: int) -> int:
    """Return two thirds of the window size, floored to 8-byte words; 0 if too short to prefilter."""
    return 2 * window_size // 3 // 8 * 8


def split_into_fragments(
    data: np.ndarray,
    is_window_start: np.ndarray,
    doc_offsets: np.ndarray,
    owners: np.ndarray,
    window_size: int,
) -> Fragments:
    """Split a block into fragments. Document i spans ``doc_offsets[i]:doc_offsets[i + 1]``."""
    anchor_size = anchor_length(window_size)
    hashes_per_window = window_size - anchor_size + 1
    hashes, min_hashes = _substring_hashes(data, anchor_size, hashes_per_window)

    # Periodic text keeps one anchor indefinitely, so cap fragments at ``hashes_per_window`` windows.
    run_bounds = np.append(
        np.flatnonzero(run_start_mask(min_hashes, is_window_start)), len(data)
    )
    runs = np.flatnonzero(is_window_start[run_bounds[:-1]])
    n_fragments = -((run_bounds[runs] - run_bounds[runs + 1]) // hashes_per_window)
    start = (
        np.repeat(run_bounds[runs], n_fragments)
        + concat_ranges(0, n_fragments) * hashes_per_window
    )
    n_windows = np.minimum(
        np.repeat(run_bounds[runs + 1], n_fragments) - start, hashes_per_window
    )

    last_hash_index = start + n_windows + hashes_per_window - 2
    content = n_windows.astype(np.uint64)
    for offset in range(0, window_size + hashes_per_window - 1, anchor_size):
        content = mix64(content + hashes[np.minimum(start + offset, last_hash_index)])
    anchor = mix64(min_hashes[start])
    owner = np.repeat(owners, np.diff(np.searchsorted(start, doc_offsets)))

    sort_key = anchor >> np.uint64(24) << np.uint64(24) | content >> np.uint64(40)
    distinct = Distinct.by_hash(sort_key, anchor, content)
    anchors = anchor[distinct.first]
    is_queried = np.ones(len(anchors), bool)
    is_queried[_QUERIES_PER_ANCHOR:] = (
        anchors[_QUERIES_PER_ANCHOR:] != anchors[:-_QUERIES_PER_ANCHOR]
    )
    return Fragments(start, n_windows, anchor, content, owner, distinct, is_queried)


def judge_fragments(
    anchor: np.ndarray, content: np.ndarray, owner: np.ndarray
) -> np.ndarray:
    """Classify each fragment record in a bucket as unique, duplicate or candidate."""
    sort_key = anchor << np.uint64(32) | content >> np.uint64(32)
    fragments = Distinct.by_hash(sort_key, anchor, content)
    anchors = Distinct.along(np.arange(len(fragments.first)), anchor[fragments.first])
    statuses = np.where(anchors.is_repeated(), _CONTESTED, _ALONE).astype(np.uint8)[
        fragments.run
    ]
    statuses[owner > fragments.least(owner)[fragments.run]] = _COPY
    return statuses


def _substring_hashes(
    data: np.ndarray, length: int, hashes_per_window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the ``length`` bytes at each position and the sliding-window minimum."""
    hashes, min_hashes = np.empty((2, len(data)), np.uint64)
    padding = length + hashes_per_window
    padded = np.concatenate([data, np.zeros(padding, np.uint8)])
    for start in range(0, len(data), _POSITIONS_PER_BATCH):
        count = min(_POSITIONS_PER_BATCH, len(data) - start)
        words = mix64(
            leading_bytes(padded[start : start + count + padding], slice(None), 8)
        )
        values = words[: count + hashes_per_window - 1].copy()
        for offset in range(8, length, 8):
            values *= _HASH_MULTIPLIER
            values += words[offset : offset + len(values)]
        hashes[start : start + count] = values[:count]
        covered = 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            values = np.minimum(values[:-step], values[step:])
            covered = covered + step
        min_hashes[start : start + count] = values
    return hashes, min_hashes
