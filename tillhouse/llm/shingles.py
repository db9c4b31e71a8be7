"""Word shingle sets, MinHash signatures and exact Jaccard comparisons.

Each shingle is stored as a 64-bit hash, and each set as a sorted array of hashes.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_in_rows,
    ngram_hashes,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
    mix64,
)
from tillhouse.llm.texts import TextBuffer

_PROBE_BATCH_SIZE = 8


def build_shingle_sets(
    strings: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word shingle hashes of each ASCII-lowercased text, with row offsets.

    A text with at least one word but fewer than ``shingle_size`` is padded to a single shingle.
    """
    texts = TextBuffer(pc.ascii_lower(strings))
    words = texts.words()
    word_counts = np.diff(words.offsets)
    offsets = counts_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, shingle_size), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = texts.hashes(words)
    return distinct_in_rows(*ngram_hashes(padded, offsets, shingle_size))


def build_probe_orders(n_bins: int) -> np.ndarray:
    """Return each bin's probe order, a pseudo-random permutation of all bins."""
    return np.argsort(
        mix64(np.arange(n_bins * n_bins, dtype=np.uint64)).reshape(n_bins, n_bins),
        axis=1,
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, probe_orders: np.ndarray
) -> np.ndarray:
    """Compute MinHash signatures by one-permutation hashing with optimal densification (Shrivastava, ICML 2017).

    The hash range is split into bins, and each bin keeps its minimum hash. An empty bin copies the first non-empty
    bin in its probe order. The probability that two sets collide in a given bin equals their Jaccard similarity.
    """
    n_bins = len(probe_orders)
    shingle_bins = (
        (shingles >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)
    ).view(np.int64)
    slots = offsets_to_row_indices(offsets) * n_bins + shingle_bins
    is_bin_min = np.diff(slots, prepend=-1) != 0
    signatures = np.zeros((len(offsets) - 1) * n_bins, np.uint64)
    is_filled = np.zeros(len(signatures), bool)
    signatures[slots[is_bin_min]], is_filled[slots] = shingles[is_bin_min], True

    empty_slots = np.flatnonzero(~is_filled & np.repeat(np.diff(offsets) > 0, n_bins))
    probe_start = 0
    while len(empty_slots):
        rows, empty_bins = np.divmod(empty_slots, n_bins)
        probe_end = probe_start + min(probe_start + 1, _PROBE_BATCH_SIZE)
        source_slots = (
            rows[:, None] * n_bins + probe_orders[empty_bins, probe_start:probe_end]
        )
        source_slots = source_slots[
            np.arange(len(empty_slots)), is_filled[source_slots].argmax(axis=1)
        ]
        signatures[empty_slots] = signatures[source_slots]
        empty_slots = empty_slots[~is_filled[source_slots]]
        probe_start = probe_end
    return signatures.reshape(-1, n_bins)


def hash_bands(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Equal values in different bands hash differently."""
    keys = mix64(np.arange(n_bands, dtype=np.uint64))
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = keys * GOLDEN_GAMMA + values
    return mix64(keys)


def is_similar(
    n_common: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return whether the Jaccard similarity is at least ``threshold``, using integer arithmetic."""
    return (
        n_common * threshold.denominator
        >= (sizes + other_sizes - n_common) * threshold.numerator
    )


def find_star_edges(
    shingles: np.ndarray,
    offsets: np.ndarray,
    cluster_ids: np.ndarray,
    centres: np.ndarray,
    threshold: Fraction,
) -> list[tuple[int, int]]:
    """Compare each centre with all sets, merge the clusters of similar sets, and return one edge per merge."""
    distinct, codes = np.unique(shingles, return_inverse=True)
    sizes, cluster_ids, edges = np.diff(offsets), cluster_ids.copy(), []
    for centre in centres:
        is_unmerged = cluster_ids != cluster_ids[centre]
        if not is_unmerged.any():
            break
        in_centre = np.zeros(len(distinct), bool)
        in_centre[codes[offsets[centre] : offsets[centre + 1]]] = True
        n_common = reduce_rows(np.add, in_centre[codes], offsets)
        matched_clusters = np.unique(
            cluster_ids[
                is_unmerged & is_similar(n_common, sizes, sizes[centre], threshold)
            ]
        )
        edges += [(cluster_ids[centre], cluster_id) for cluster_id in matched_clusters]
        cluster_ids[np.isin(cluster_ids, matched_clusters)] = cluster_ids[centre]
    return edges
