"""Suffix arrays and longest common prefix (LCP) arrays for integer sequences, built in linear memory."""

from __future__ import annotations

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling: suffixes tied on their first ``prefix_len`` symbols are sorted by the rank of what follows.
    Only tied suffixes are carried into the next iteration, so typical text needs just a few iterations.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols)
    ranks = np.zeros(size + 1, np.int64)
    positions = np.arange(size)
    suffixes = suffix_array
    keys = symbols[suffix_array]
    prefix_len = 1
    while len(positions):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes] = np.maximum.accumulate(positions * is_group_start) + 1
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] << 32 | ranks[np.minimum(suffixes + prefix_len, size)]
        sort_order = np.argsort(keys, kind="stable")
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        prefix_len = 2 * prefix_len
        suffix_array[positions] = suffixes
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor, in suffix array order.

    A match that continues the previous position's match is one symbol shorter. Only the remaining (irreducible)
    values are computed directly, and they sum to O(n log n) (Karkkainen, Manzini and Puglisi, CPM 2009).
    """
    size = len(symbols)
    predecessors = np.zeros(size, np.int64)
    has_match = np.zeros(size, bool)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    has_match[suffix_array[1:]] = np.diff(symbols[suffix_array]) == 0
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = has_match[:-1] & (np.diff(predecessors) == 1)

    match_ends = np.arange(size) + has_match
    active, length = np.flatnonzero(has_match & ~is_reducible), 1
    while len(active):
        left, right = (
            starts[:, None] + np.arange(length, 2 * length)
            for starts in (active, predecessors[active])
        )
        equal = (
            symbols.take(left, mode="clip") == symbols.take(right, mode="clip")
        ) & (np.maximum(left, right) < size)
        all_equal = equal.all(axis=1)
        match_ends[active] += np.where(all_equal, length, equal.argmin(axis=1))
        active, length = active[all_equal], 2 * length
    return (np.maximum.accumulate(match_ends) - np.arange(size))[suffix_array]


def longest_repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    This is the depth of the innermost LCP interval that contains the suffix.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = np.append(build_lcp_array(symbols, suffix_array), 0)
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    return lengths


def repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Convert longest repeat lengths to a mask of the positions covered by a repeat of at least ``min_length``."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            (positions + repeat_lengths) * (repeat_lengths >= min_length)
        )
        > positions
    )
