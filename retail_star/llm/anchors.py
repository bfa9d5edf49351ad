"""Content-defined anchors (minimizers): short substrings shared by identical text windows.

A window's anchor is its substring with the minimum hash (winnowing, Schleimer et al. 2003). Adjacent windows usually
share an anchor, so each text has few of them, and a window can only be a duplicate if its anchor is.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from retail_star.llm.arrays import concat_ranges, find_run_offsets

# The sliding minimum stores each hash's position in its low bits, which limits the input size per call.
_POSITION_BITS = 24
MAX_BYTES = 1 << _POSITION_BITS

_HASH_BASE = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor: the anchor hash, first window offset and window count."""

    anchors: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> AnchorRuns:
    """Group the ``width``-byte windows of ``data`` into anchor runs, never crossing a text boundary in ``offsets``."""
    if len(data) < width:
        return AnchorRuns(*np.zeros((3, 0), np.int64))
    # Longer anchors produce fewer chance matches, but change more often between adjacent windows.
    anchor_bytes = 1 << (max(1, width // 3).bit_length() - 1)
    hashes = _rolling_hashes(data, anchor_bytes)
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    hashes_per_window = width - anchor_bytes + 1
    while step := min(span, hashes_per_window - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step

    run_offsets = find_run_offsets(minima)
    has_window = np.diff(offsets) >= width
    range_starts = offsets[:-1][has_window]
    range_ends = offsets[1:][has_window] - width + 1
    first_runs = np.searchsorted(run_offsets, range_starts, "right") - 1
    runs_per_text = np.searchsorted(run_offsets, range_ends) - first_runs
    run_indices = concat_ranges(first_runs, runs_per_text)
    starts = np.maximum(
        run_offsets[run_indices], np.repeat(range_starts, runs_per_text)
    )
    ends = np.minimum(
        run_offsets[run_indices + 1], np.repeat(range_ends, runs_per_text)
    )
    return AnchorRuns(
        hashes[minima[starts] % MAX_BYTES].view(np.int64), starts, ends - starts
    )


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a non-negative hash for each sliding window of ``width`` bytes."""
    span = 1 << (width.bit_length() - 1)
    hashes = _rolling_hashes(data, span)
    return (
        (
            hashes[: len(data) - width + 1] * np.uint64(_HASH_BASE)
            + hashes[width - span :]
        )
        >> 16
    ).view(np.int64)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes (a power of two) by combining the hashes of its two halves."""
    hashes, span = data.astype(np.uint64) + 1, 1
    while span < length:
        combined = hashes[:-span] * np.uint64(pow(_HASH_BASE + 2 * span, 3, 1 << 64))
        combined += hashes[span:]
        hashes, span = combined, 2 * span
    return (hashes ^ hashes >> 32) * np.uint64(_HASH_BASE)
