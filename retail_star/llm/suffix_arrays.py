"""Byte-level suffix arrays, longest common prefix (LCP) arrays, and merging of sorted suffix runs."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Prefix length of the initial sort. At nine bits per byte it fits a 64-bit key; the ninth bit allows an end sentinel.
_INITIAL_DEPTH = 7

_LANE_BYTES = 120


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same first h bytes share a rank. Breaking ties by the rank of the suffix h bytes later
    sorts them to depth 2h. A suffix with a unique rank is in its final position and is skipped in later rounds.
    """
    size = len(data)
    symbols = np.concatenate(
        [data.astype(np.int64) + 1, np.zeros(_INITIAL_DEPTH, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for shift in range(_INITIAL_DEPTH):
        keys = keys << 9 | symbols[shift : shift + size]
    order = np.arange(size)
    unsorted = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    depth = _INITIAL_DEPTH
    while len(unsorted):
        # After the first round the rank groups are already in order, which a stable merge sort exploits.
        sort_indices = np.argsort(keys, stable=depth > _INITIAL_DEPTH)
        suffixes = order[unsorted][sort_indices]
        keys = keys[sort_indices]
        order[unsorted] = suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(unsorted * is_group_start[:-1]) + 1
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        unsorted = unsorted[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * (size + 1) + ranks[suffixes + depth]
        depth *= 2
    return order


def lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` and its predecessor, capped at ``limit`` bytes.

    Follows Kasai et al. (2001): suffixes are visited in text order, where the LCP drops by at most one per step.
    To vectorize the scan, the text is split into lanes that advance in lockstep.
    """
    size = len(data)
    symbols = np.append(data.astype(np.int16), np.int16(-1))
    previous = np.full(size, size)
    lcp_by_pos = np.zeros(size, np.int64)
    previous[order[1:]] = order[:-1]
    pos = np.arange(0, size, _LANE_BYTES)
    lane_end = np.minimum(pos + _LANE_BYTES, size)
    lcp = np.zeros(len(pos), np.int64)
    while len(pos):
        can_extend = (symbols[pos + lcp] == symbols[previous[pos] + lcp]) & (
            lcp < limit
        )
        lcp_by_pos[pos] = lcp
        pos = pos + ~can_extend
        lcp = np.where(can_extend, lcp + 1, np.maximum(lcp - 1, 0))
        if not (is_active := pos < lane_end).all():
            pos = pos[is_active]
            lane_end = lane_end[is_active]
            lcp = lcp[is_active]
    return lcp_by_pos[order]


def merge_runs(
    data: np.ndarray,
    starts: np.ndarray,
    run_ids: np.ndarray,
    group_ids: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the ``starts`` whose ``width``-byte substring also occurs in another run of the same group.

    ``run_ids`` maps starts to runs and ``group_ids`` maps runs to groups; both must be sorted. Each run's substrings
    must be distinct and sorted. Adjacent runs are repeatedly merged by binary-searching for one run's substrings in
    the other. Matches are flagged as duplicates, and only one copy is kept for the next round.
    """
    first_run = np.searchsorted(group_ids, group_ids)
    index_in_group = np.arange(len(group_ids)) - first_run
    group_size = np.searchsorted(group_ids, group_ids, "right") - first_run
    is_duplicate = np.zeros(len(data), bool)
    n_merged = 1
    while (needs_merge := group_size[run_ids] > n_merged).any():
        starts, run_ids = starts[needs_merge], run_ids[needs_merge]
        pair_ids, is_right = np.divmod(index_in_group[run_ids] // n_merged, 2)
        pair_ids += first_run[run_ids]
        left, right = np.flatnonzero(is_right == 0), np.flatnonzero(is_right)
        left_keys, right_keys = (
            _labelled_strings(data, starts[side], pair_ids[side], width)
            for side in (left, right)
        )
        insert_indices = np.searchsorted(left_keys, right_keys)
        is_match = left_keys.take(insert_indices, mode="clip") == right_keys
        is_duplicate[starts[right[is_match]]] = is_duplicate[
            starts[left[insert_indices[is_match]]]
        ] = True
        merged = np.insert(left, insert_indices[~is_match], right[~is_match])
        starts, run_ids, n_merged = starts[merged], run_ids[merged], 2 * n_merged
    return np.flatnonzero(is_duplicate)


def _labelled_strings(
    data: np.ndarray, starts: np.ndarray, labels: np.ndarray, width: int
) -> np.ndarray:
    """Build sort keys by prefixing each substring with its label, so a single search covers all run pairs."""
    prefixes = labels.astype(">u4").view(np.uint8).reshape(-1, 4)
    return (
        np.hstack([prefixes, sliding_window_view(data, width)[starts]])
        .view(f"S{width + 4}")
        .ravel()
    )
