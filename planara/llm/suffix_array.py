"""Suffix array search for all occurrences of many short patterns in one text."""

import numpy as np

from planara.kernels.arrays import expand_ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions, sorted by at least the first ``depth`` symbols of each suffix.

    Uses prefix doubling. Keys are compressed to ranks only when they would otherwise overflow.
    """
    keys = np.cumsum(np.bincount(text) > 0)[text]
    prefix_length = 1
    while prefix_length < min(depth, len(text)):
        if keys.max() >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1] + 1
        next_keys = keys * (keys.max() + 1)
        next_keys[:-prefix_length] += keys[prefix_length:]
        keys, prefix_length = next_keys, 2 * prefix_length
    return np.argsort(keys)


def find_occurrences(
    text: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern index and text position of every match.

    Patterns are zero-padded rows of positive symbols; an empty pattern never matches. The text must end with 0.
    """
    suffixes = build_suffix_array(text, patterns.shape[1])
    low = np.zeros(len(patterns), np.int64)
    high = np.where(patterns[:, 0] > 0, len(text), 0)
    for depth, symbols in enumerate(patterns.T):
        active = np.flatnonzero((symbols > 0) & (low < high))
        # Patterns with a common prefix share one binary search.
        _, first_idx, inverse = np.unique(
            low[active] << 32 | symbols[active], return_index=True, return_inverse=True
        )
        unique_idx = active[first_idx]
        starts = _lower_bound(
            symbols[unique_idx],
            text[depth:],
            suffixes,
            low[unique_idx],
            high[unique_idx],
        )
        ends = _lower_bound(
            symbols[unique_idx] + 1,
            text[depth:],
            suffixes,
            starts.copy(),
            high[unique_idx],
        )
        low[active], high[active] = starts[inverse], ends[inverse]
    pattern_idx, suffix_idx = expand_ranges(low, high - low)
    return pattern_idx, suffixes[suffix_idx]


def _lower_bound(
    symbols: np.ndarray,
    text: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Run a vectorized binary search for the first suffix in each range whose leading symbol is >= the target."""
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_smaller = text[suffixes[middle]] < symbols[active]
        low[active[is_smaller]], high[active[~is_smaller]] = (
            middle[is_smaller] + 1,
            middle[~is_smaller],
        )
        active = active[low[active] < high[active]]
    return low
