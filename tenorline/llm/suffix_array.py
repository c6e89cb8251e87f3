"""Suffix array search for all occurrences of many short patterns in one text."""

from collections.abc import Sequence

import numpy as np

from tenorline.llm.batches import concat_ranges


def text_to_symbols(text: str) -> np.ndarray:
    """Return each code point plus one, reserving 0 as the terminator for texts and patterns."""
    return np.frombuffer(text.encode("utf-32-le"), np.int32) + 1


def build_pattern_matrix(patterns: Sequence[str]) -> np.ndarray:
    """Return a matrix with one zero-padded row of symbols per pattern."""
    lengths = np.array([len(pattern) for pattern in patterns])
    matrix = np.zeros((len(patterns), lengths.max()), np.int32)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = text_to_symbols(
        "".join(patterns)
    )
    return matrix


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``text`` sorted by their first ``depth`` symbols, using prefix doubling."""
    rank, prefix_length = text.astype(np.int64), 1
    while prefix_length < min(depth, len(text)):
        if rank.max() >= 1 << 31:
            rank = np.unique(np.append(rank, 0), return_inverse=True)[1][:-1]
        rank = rank * (rank.max() + 1) + np.pad(
            rank[prefix_length:], (0, prefix_length)
        )
        prefix_length = 2 * prefix_length
    return np.argsort(rank)


def find_occurrences(
    text: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and pattern index of every match. Empty patterns never match.

    Suffixes that start with a pattern form a contiguous range of the suffix array. The ranges of all
    patterns are narrowed together, using two vectorized binary searches per symbol.
    """
    depth = patterns.shape[1]
    suffixes = build_suffix_array(text, depth)
    padded = np.pad(text, (0, depth))
    low = np.zeros(len(patterns), np.int64)
    high = np.where(patterns[:, 0], len(text), 0)
    for offset in range(depth):
        active = np.flatnonzero((patterns[:, offset] > 0) & (low < high))
        targets = patterns[active, offset]
        low[active] = _lower_bound(
            padded[offset:], suffixes, targets, low[active], high[active]
        )
        high[active] = _lower_bound(
            padded[offset:], suffixes, targets + 1, low[active], high[active]
        )
    return suffixes[concat_ranges(low, high - low)], np.repeat(
        np.arange(len(patterns)), high - low
    )


def _lower_bound(
    text: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_below = text[suffixes[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low
