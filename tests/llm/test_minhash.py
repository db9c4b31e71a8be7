"""Tests for MinHash deduplication against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    generate_words,
    reference_components,
    add_conflicting_columns,
    split_words,
)
from tests.support import values
from tillhouse.llm.clusters import with_component_ids
from tillhouse.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillhouse.llm.shingles import (
    build_probe_orders,
    build_shingle_sets,
    compute_signatures,
)
from tillhouse.operators.frames import create_small_dataframe


def reference_shingles(text, size):
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size, 0) + 1)
        }
        if words
        else set()
    )


def brute_force_near_duplicates(texts, shingle_size):
    shingle_sets = [reference_shingles(text, shingle_size) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    component_ids = reference_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def replace_random_words(words, num_edits, rng):
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"new{rng.randrange(10**6)}" if i in positions else word
        for i, word in enumerate(words)
    ]


def make_numbered_text(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def make_bucket_collision_corpus():
    """Build variants around the similarity threshold, pairs that don't match their base text, and boilerplate."""
    rng = random.Random(0)
    base = generate_words(0, 150)
    variants = [replace_random_words(base, 10, rng) for _ in range(15)]
    similar_docs = [
        base,
        *variants,
        *(replace_random_words(variant, 7, rng) for variant in variants),
    ]
    similar_docs += [
        replace_random_words(base, rng.randrange(14), rng) for _ in range(80)
    ]
    boilerplate = [f"{prose(1, 100)} {prose(seed, 16)}" for seed in range(100, 140)]
    chain = [make_numbered_text(start, start + 100) for start in range(0, 200, 10)]
    return [
        *map(" ".join, similar_docs),
        *boilerplate,
        *chain,
        *[prose(2)] * 100,
        *map(prose, range(3, 20)),
    ]


def test_signatures_match_reference_densification():
    probes = build_probe_orders(16)
    shingles, offsets = build_shingle_sets(
        pa.array(["", *(prose(size, size) for size in (1, 3, 9, 200))]), 1
    )
    for row, signature in enumerate(
        compute_signatures(shingles, offsets, probes).tolist()[1:], 1
    ):
        min_by_bin = {
            value >> 60: value
            for value in reversed(shingles[offsets[row] : offsets[row + 1]].tolist())
        }
        assert signature == [
            next(
                min_by_bin[probe]
                for probe in [bin_id, *probes[bin_id]]
                if probe in min_by_bin
            )
            for bin_id in range(16)
        ]


@pytest.mark.parametrize("size", [9, 900])
def test_signature_agreement_estimates_jaccard_similarity(size):
    starts = [
        start + shift for start in range(0, 10**5, 1000) for shift in (0, size // 9)
    ]
    texts = [make_numbered_text(start, start + size) for start in starts]
    signatures = compute_signatures(
        *build_shingle_sets(pa.array(texts), 1), build_probe_orders(192)
    )
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.015)


def test_handles_edge_cases_ties_and_long_texts(spark):
    long_text = prose(1, 150_000)
    ties = [
        make_numbered_text(0, 5),
        make_numbered_text(0, 6),
        make_numbered_text(10, 14),
        make_numbered_text(10, 15),
        "X",
        "TWO\nwords",
        "É",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *ties,
        long_text,
        f"{long_text} end",
        f"{long_text} {prose(2, 90_000)}",
    ]
    result_df = find_near_duplicates(
        add_conflicting_columns(documents(spark, texts), "node", "kept"),
        MinHashSettings(shingle_words=2),
    )
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(result_df.collect()) == brute_force_near_duplicates(texts, 2)


def test_skewed_buckets_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = make_bucket_collision_corpus()
    settings = MinHashSettings(shingle_words=2, tile_shingles=600, broadcast_ids=0)
    assert sorted(
        find_near_duplicates(documents(spark, texts), settings).collect()
    ) == brute_force_near_duplicates(texts, 2)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other_text = prose(1), prose(2)
    rows = [
        (7, text),
        (-3, f"{text} end"),
        (5, other_text),
        (5, other_text),
        (None, text),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string"),
        "kept",
        "component_id",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == {
        (-3,): 1,
        (5,): 1,
        (None,): 2,
        (8,): 1,
        (9,): 1,
    }


def test_deduplication_avoids_sort_when_ids_are_unique(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [prose(1), None, f"{prose(1)} end", prose(2)])
    )
    assert "Sort" not in get_executed_plan(deduplicated_df)
    assert values(deduplicated_df, "doc_id") == {(0,): 1, (1,): 1, (3,): 1}


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_contracts_graph_when_edges_exceed_task_limit(spark, scratch):
    nodes = random.Random(0).sample(range(-200, 200), 150)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[70], leaf) for leaf in nodes[71:140]),
    ]
    nodes_df = create_small_dataframe(spark, [(node,) for node in nodes], "id long")
    components_df = with_component_ids(
        nodes_df,
        "id",
        create_small_dataframe(spark, edges, "a long, b long"),
        scratch,
        task_links=40,
    )
    assert dict(
        components_df.select("id", "component_id").collect()
    ) == reference_components(nodes, edges)
