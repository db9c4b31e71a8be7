"""Embedding deduplication: an exact search for same-label pairs at or above a cosine similarity threshold.

Each label's distinct vectors are hash-partitioned into blocks of bounded size, and each pair of blocks forms a tile
processed by one task. The task quantises the unit vectors to 8 bits and multiplies them exactly. If two vectors have
quantisation errors ``e`` and ``f``, their dot product is off by at most ``e + f + e * f``, by the Cauchy-Schwarz
inequality. Only pairs whose upper bound reaches the threshold are rescored in double precision. A tile emits a count
and at most one edge per vector, so a large duplicate cluster is never materialised as pairs.

Exact search is quadratic in the number of distinct vectors per label. Labels, such as cluster assignments, act as
blocking keys that limit this cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace, materialize_result
from tillhouse.llm.arrays import from_lists
from tillhouse.llm.clusters import merge_labels, with_component_ids
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import Lookup, look_up

_QUANTISATION_LEVELS = 127
# Exceeds the total rounding error of the upper bound, which is evaluated in single precision.
_ROUNDING_TOLERANCE = 1e-5
_CHUNK_ROWS = 256
_RESCORE_BATCH_ELEMENTS = 2**20
_BLOCKING_KEY = ["label", "dimensions"]
_FINGERPRINT_COLUMNS = ["vector_high", "vector_low"]
_TILE_RESULT_SCHEMA = "vector_high long, vector_low long, near long, a long, b long"


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``codes`` times ``scales``, with their L2 quantisation ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.93, block_vectors: int = 4096
) -> DataFrame:
    """Find near-duplicates among rows of ``vec_id``, ``embedding`` and ``label``.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row. Two rows are linked if they
    have the same label and dimensions and their cosine similarity is greater than or equal to ``threshold``.
    ``component_id`` is the smallest id in the connected component, and the vector with that id is kept.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Duplicate rows are linked like any other identical vectors, and rows with the same id share a
    component. Other columns are not read. ``block_vectors`` limits memory per task and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )

    def search_group(key: tuple, tile: pa.Table) -> pa.Table:
        return _search_tile(
            tile, *(block_id.as_py() for block_id in key[-2:]), threshold
        )

    with ScratchSpace(embeddings.sparkSession) as scratch:
        fingerprinted = _with_fingerprint(embeddings)
        aggregations = alias_columns(
            node=F.min("vec_id"), copies=F.count("*"), embedding=F.first("embedding")
        )
        vectors = scratch.table(
            fingerprinted.dropna(subset=_FINGERPRINT_COLUMNS)
            .groupBy(*_FINGERPRINT_COLUMNS, *_BLOCKING_KEY)
            .agg(*aggregations)
        )
        tiles = _partition_into_tiles(vectors, block_vectors, scratch).groupBy(
            *_BLOCKING_KEY, "low_block", "high_block"
        )
        tile_results = scratch.table(
            tiles.applyInArrow(search_group, _TILE_RESULT_SCHEMA)
        )

        neighbour_counts = tile_results.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.sum("near").alias("near")
        )
        n_links = F.col("copies") - 1 + F.coalesce("near", F.lit(0))
        vector_link_counts = vectors.join(
            neighbour_counts, _FINGERPRINT_COLUMNS, "left"
        ).select(*_FINGERPRINT_COLUMNS, "node", n_links.alias("n_links"))
        duplicate_lookup = Lookup(
            scratch.table(vector_link_counts.filter("n_links > 0")),
            _FINGERPRINT_COLUMNS,
            "left",
        )
        resolved = scratch.table(
            look_up(
                fingerprinted.select("vec_id", *_FINGERPRINT_COLUMNS), duplicate_lookup
            )
        )

        edges = tile_results.select("a", "b").union(resolved.select("node", "vec_id"))
        row_link_counts = resolved.select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links")
        )
        return materialize_result(
            with_component_ids(row_link_counts, "vec_id", edges, scratch),
            "embedding-duplicates",
        )


def quantise(unit_vectors: np.ndarray) -> QuantisedVectors:
    scales = np.abs(unit_vectors).max(axis=1, initial=0) / _QUANTISATION_LEVELS
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return QuantisedVectors(codes, scales.astype(np.float32), errors.astype(np.float32))


def cosine_upper_bounds(left: QuantisedVectors, right: QuantisedVectors) -> np.ndarray:
    """Return an upper bound on the cosine similarity of every left-right pair."""
    # Floating-point matrix multiplication is exact for small integers and much faster than NumPy's integer version.
    exact_dtype = (
        np.float32
        if left.codes.shape[1] * _QUANTISATION_LEVELS**2 < 2**24
        else np.float64
    )
    upper_bounds = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    upper_bounds *= left.scales[:, None]
    upper_bounds *= right.scales
    upper_bounds += np.outer(1 + left.errors, 1 + right.errors) - np.float32(
        1 - _ROUNDING_TOLERANCE
    )
    return upper_bounds


def find_similar_pairs(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray | None, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs whose cosine similarity is at least ``threshold``.

    Compares the ``left`` rows with the ``right`` rows, or with each other if ``right`` is None.
    """
    # Scaling by a power of two is exact and avoids overflow or underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    quantised = quantise(vectors / np.sqrt(squared_norms)[:, None])
    batch_size = max(_RESCORE_BATCH_ELEMENTS // vectors.shape[1], 1)
    for start in range(0, len(left), _CHUNK_ROWS):
        sides = left[start : start + _CHUNK_ROWS], (
            left[start:] if right is None else right
        )
        is_candidate = (
            cosine_upper_bounds(
                *(
                    QuantisedVectors(*(field[side] for field in quantised))
                    for side in sides
                )
            )
            >= threshold
        )
        candidates = np.nonzero(
            np.triu(is_candidate, 1) if right is None else is_candidate
        )
        for offset in range(0, len(candidates[0]), batch_size):
            a, b = (
                side[indices[offset : offset + batch_size]]
                for side, indices in zip(sides, candidates)
            )
            is_match = (
                np.einsum("ij,ij->i", vectors[a], vectors[b])
                / np.sqrt(squared_norms[a] * squared_norms[b])
                >= threshold
            )
            yield a[is_match], b[is_match]


def _with_fingerprint(embeddings: DataFrame) -> DataFrame:
    """Add a 128-bit hash of the label and vector, or null if the row is not valid for matching."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite
        & F.exists(vector, lambda x: x != 0)
    )
    hash_columns = [
        F.when(is_valid, F.xxhash64(F.lit(name), "label", vector)).alias(name)
        for name in _FINGERPRINT_COLUMNS
    ]
    return embeddings.select(
        F.col("vec_id").cast("long"),
        vector,
        "label",
        F.size(vector).alias("dimensions"),
        *hash_columns,
    )


def _partition_into_tiles(
    vectors: DataFrame, block_vectors: int, scratch: ScratchSpace
) -> DataFrame:
    block_counts = scratch.table(
        vectors.groupBy(*_BLOCKING_KEY).agg(
            F.ceil(F.count("*") / block_vectors).alias("blocks")
        )
    )
    bucketed = look_up(vectors, Lookup(block_counts, _BLOCKING_KEY)).withColumn(
        "block", F.pmod("vector_low", "blocks")
    )
    replicated = bucketed.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tile_columns = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return replicated.withColumns(tile_columns).drop("blocks", "other")


def _search_tile(
    tile: pa.Table, low_block: int, high_block: int, threshold: float
) -> pa.Table:
    """Return each matched vector's count of neighbouring rows (``near``) and an edge to its component root in the tile."""
    vectors = (
        from_lists(tile["embedding"].combine_chunks())[0]
        .reshape(len(tile), -1)
        .astype(np.float64)
    )
    blocks, copies, nodes = (
        tile[name].to_numpy() for name in ("block", "copies", "node")
    )
    right = None if low_block == high_block else np.flatnonzero(blocks == high_block)
    neighbour_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for a, b in find_similar_pairs(
        vectors, np.flatnonzero(blocks == low_block), right, threshold
    ):
        np.add.at(neighbour_counts, a, copies[b])
        np.add.at(neighbour_counts, b, copies[a])
        labels = merge_labels(labels, a, b)
    fingerprints = {name: tile[name] for name in _FINGERPRINT_COLUMNS}
    return pa.table(
        fingerprints | {"near": neighbour_counts, "a": nodes, "b": nodes[labels]}
    ).filter(neighbour_counts > 0)
