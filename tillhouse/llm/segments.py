"""Maximal-scoring segments of sequences (Ruzzo and Tompa, ISMB 1999) and their statistical significance."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import reduce_rows

_DECAY_RANGE = (1e-6, 1.0)
_BISECTION_STEPS = 50


class Segments(NamedTuple):
    """Parallel arrays holding each segment's row index, start and end in the flat array, and total score."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    totals: np.ndarray


def find_maximal_segments(scores: list[int]) -> list[tuple[int, int, int]]:
    """Return ``(start, end, total)`` for every maximal-scoring segment, ordered by position. Runs in linear time.

    The maximal segments are the highest-scoring segment and, recursively, those to its left and right.
    """
    stack, prefix_sum = [], 0
    for position, score in enumerate(scores):
        prefix_sum += score
        if score <= 0:
            continue
        start, start_sum, candidate = position, prefix_sum - score, len(stack) - 1
        while candidate >= 0:
            prev_start, _, prev_start_sum, prev_end_sum, next_candidate = stack[
                candidate
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= prefix_sum:
                    break
                start, start_sum = prev_start, prev_start_sum
                del stack[candidate:]
            candidate = next_candidate
        stack.append((start, position + 1, start_sum, prefix_sum, candidate))
    return [
        (start, end, end_sum - start_sum) for start, end, start_sum, end_sum, _ in stack
    ]


def max_suffix_sums(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum sum of integer scores ending at each position within its row, or 0 if none is positive."""
    # Shift each row below all previous rows so that a single running minimum works across the batch.
    row_shifts = np.cumsum(
        np.append(0, reduce_rows(np.add, np.abs(scores), offsets)[:-1])
    )
    prefix_sums = np.cumsum(scores, dtype=np.int64) - np.repeat(
        row_shifts, np.diff(offsets)
    )
    return np.maximum(prefix_sums - np.minimum.accumulate(prefix_sums - scores), 0)


def max_segment_scores(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_rows(np.maximum, max_suffix_sums(scores, offsets), offsets)


def find_segments_above(
    scores: np.ndarray, offsets: np.ndarray, thresholds: np.ndarray
) -> Segments:
    """Return all maximal-scoring segments whose total is at least their row's threshold.

    No segment crosses a position where the maximum suffix sum is 0, so the scores are split at those positions
    and only regions that reach the threshold are searched.
    """
    suffix_sums = max_suffix_sums(scores, offsets)
    is_boundary = np.append(True, suffix_sums == 0)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    candidates = np.flatnonzero(
        suffix_sums >= np.repeat(np.maximum(thresholds, 1), np.diff(offsets))
    )
    regions = np.unique(np.searchsorted(boundaries, candidates, "right"))
    rows = np.searchsorted(offsets, boundaries[regions - 1], "right") - 1
    segments = [
        (row, left + start, left + end, total)
        for row, left, right in zip(
            rows.tolist(),
            boundaries[regions - 1].tolist(),
            boundaries[regions].tolist(),
        )
        for start, end, total in find_maximal_segments(scores[left:right].tolist())
        if total >= thresholds[row]
    ]
    return Segments(*np.array(segments, np.int64).reshape(-1, 4).T)


class GumbelDistribution(NamedTuple):
    """Null distribution of a sequence's maximum segment score (Karlin and Altschul, PNAS 1990).

    For ``n`` scores, the E-value (the expected number of segments reaching ``total`` by chance) is
    ``n * exp(log_rate - decay * total)``.
    """

    decay: float
    log_rate: float

    def surprise(self, totals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log E-value of each segment score."""
        return self.decay * totals - self.log_rate - np.log(np.maximum(lengths, 1))

    def p_values(self, totals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return -np.expm1(-np.exp(-self.surprise(totals, lengths)))

    def thresholds(self, lengths: np.ndarray, p_value: float) -> np.ndarray:
        """Return the critical segment score at ``p_value`` for each sequence length."""
        return (-np.log(-np.log1p(-p_value)) - self.surprise(0, lengths)) / self.decay


def fit_gumbel(totals: np.ndarray, lengths: np.ndarray) -> GumbelDistribution:
    """Fit a Gumbel distribution to per-sequence maximum segment scores by maximum likelihood.

    All sequences must be non-empty, and at least one score must be positive. A score of 0 only indicates that no
    segment was positive, so it is treated as censored.
    """
    excess = (totals - totals.min()).astype(float)
    is_positive = totals > 0
    low, high = _DECAY_RANGE
    for _ in range(_BISECTION_STEPS):
        decay = (low * high) ** 0.5
        weights = lengths * np.exp(-decay * excess)
        decay_too_small = 1 / decay > excess[is_positive].mean() - np.average(
            excess, weights=weights
        )
        low, high = (decay, high) if decay_too_small else (low, decay)
    return GumbelDistribution(
        decay, float(decay * totals.min() + np.log(is_positive.sum() / weights.sum()))
    )
