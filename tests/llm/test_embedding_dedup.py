"""Tests for embedding deduplication against a double-precision all-pairs comparison."""

import numpy as np
import pytest

from tests.llm.corpus import reference_components, add_conflicting_columns
from tests.support import values
from tillhouse.llm.embedding_dedup import (
    cosine_upper_bounds,
    find_embedding_duplicates,
    quantise,
)
from tillhouse.operators.frames import create_small_dataframe

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("dimensions", [1, 3, 64, 1500])
def test_cosine_upper_bounds_are_valid_and_tight(dimensions):
    vectors = np.random.default_rng(0).standard_t(4, (200, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantised = quantise(unit_vectors)
    slack = cosine_upper_bounds(quantised, quantised) - unit_vectors @ unit_vectors.T
    assert (
        quantised.codes.dtype == np.int8
        and slack.min() >= 0
        and np.median(slack) < 0.05
    )


@pytest.mark.parametrize("block_vectors", [25, 4096])
def test_pairs_near_threshold_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 16))[rng.integers(12, size=700)] + rng.normal(
        0, 0.33, (700, 16)
    )
    labels = (rng.random(700) < 0.2).astype(int)
    vectors[450:] = vectors[3]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(700, dtype=bool)
    )
    component_ids = reference_components(range(700), np.argwhere(adjacency).tolist())

    embeddings_df = create_small_dataframe(
        spark,
        list(zip(range(700), vectors.tolist(), labels.tolist())),
        EMBEDDING_SCHEMA,
    )
    result_df = find_embedding_duplicates(embeddings_df, block_vectors=block_vectors)
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(result_df.collect()) == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(700)
    ]


def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    unmatched_rows = [
        (10 + i, vector, 0)
        for i, vector in enumerate(
            [*invalid_vectors, *invalid_vectors, [1.0, 0.0, 0.0]]
        )
    ]
    unmatched_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (None, [1.0, 0.0], 0),
        (32, [4.0, -3.0001], 0),
    ]
    matched_rows = [
        (1, [1e300, 0.0], 1),
        (2, [1e-300, 0.0], 1),
        (3, [1.0, 0.0], 0),
        (4, [4.0, 3.0], 0),
        (4, [4.0, 3.0], 0),
    ]
    embeddings_df = add_conflicting_columns(
        create_small_dataframe(spark, unmatched_rows + matched_rows, EMBEDDING_SCHEMA),
        "n_links",
        "node",
        "dimensions",
    )
    expected = {(vec_id, 0, vec_id, True): 1 for vec_id, _, _ in unmatched_rows}
    expected |= {
        (1, 1, 1, True): 1,
        (2, 1, 1, False): 1,
        (3, 2, 3, True): 1,
        (4, 2, 3, False): 2,
    }
    assert values(find_embedding_duplicates(embeddings_df, threshold=0.8)) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(
            create_small_dataframe(spark, [], EMBEDDING_SCHEMA)
        ).collect()
        == []
    )
