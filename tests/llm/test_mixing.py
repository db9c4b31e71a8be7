"""Tests for block scheduling against a reference sequence, and source mixing against hand-computed targets."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import values
from tillhouse.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    apply_mix,
    schedule_blocks,
)
from tillhouse.operators.frames import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
# 2,000 words in total. A budget of 3,000 caps "tiny" at 200; "small" only hits its cap of 800 after redistribution.
SOURCES = {"large": 150, "small": 40, "tiny": 10}
WEIGHTS = [("large", 2.0), ("small", 1.0), ("tiny", 3.0)]
TARGETS = {"large": 2000, "small": 800, "tiny": 200}


def plan_mix(spark, docs_df, weights=WEIGHTS, **options):
    weights = create_small_dataframe(spark, weights, "source string, weight double")
    return mix_sources(
        docs_df, weights, budget=1.5, max_epochs=2, block_words=32, **options
    )


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    rows = [
        (doc_id, source, prose(doc_id, 7 + 6 * (doc_id % 2)))
        for doc_id, source in enumerate(sources)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def mix(spark, corpus):
    return plan_mix(spark, corpus)


@pytest.mark.parametrize(
    "blocks", [{"a": 1}, {"a": 200, "b": 0, "c": 1, "d": 77, "e": 23}]
)
def test_schedule_follows_weighted_van_der_corput_sequence(spark, scratch, blocks):
    block_keys = [key for key, count in blocks.items() for _ in range(count)]
    bits = max(len(block_keys) - 1, 1).bit_length()
    points = (int(f"{index:0{bits}b}"[::-1], 2) for index in range(2**bits))
    slot_keys = [block_keys[point] for point in points if point < len(block_keys)]
    schedule_df = schedule_blocks(
        create_small_dataframe(spark, list(blocks.items()), "key string, blocks long"),
        scratch,
    )
    assert values(schedule_df) == {
        (key, slot_keys[:slot].count(key), slot): 1
        for slot, key in enumerate(slot_keys)
    }
    for key, count in blocks.items():
        assert all(
            abs(slot_keys[:end].count(key) - end * count / len(block_keys)) < 3
            for end in range(len(block_keys))
        )


def test_sources_meet_targets_and_documents_are_upsampled_evenly(mix):
    words_by_source = Counter()
    for row in mix.documents.collect():
        words_by_source[row.source] += row.taken
        assert (row.source_size, row.target) == (
            10 * SOURCES[row.source],
            pytest.approx(TARGETS[row.source]),
        )
        assert row.size <= row.taken <= 2 * row.size
    assert words_by_source == TARGETS


def test_slots_are_full_contiguous_single_source_blocks(mix):
    slots = defaultdict(list)
    for piece in sorted(mix.pieces.collect()):
        assert piece.position == len(slots[piece.slot])
        words = range(piece.first_word, piece.first_word + piece.words)
        slots[piece.slot] += [
            (piece.source, piece.doc_id, piece.epoch, word) for word in words
        ]
    assert list(slots) == list(range(63 + 25 + 7))
    assert sorted(map(len, slots.values())) == [8, 16, *[32] * 93]
    assert all(len({word[0] for word in words}) == 1 for words in slots.values())
    assert len({word for words in slots.values() for word in words}) == 3000


def test_mix_depends_on_seed_but_not_partitioning(spark, corpus, mix, configure):
    assert values(plan_mix(spark, corpus, seed=1).pieces) != values(mix.pieces)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert values(plan_mix(spark, corpus.repartition(3)).pieces) == values(mix.pieces)


def test_whole_documents_follow_schedule_order(corpus, mix):
    mixed_rows = apply_mix(corpus, mix).collect()
    midpoint_pieces = [
        piece
        for piece in sorted(mix.pieces.collect())
        if 0 <= piece.size // 2 - piece.first_word < piece.words
    ]
    assert [row.doc_id for row in mixed_rows] == [
        piece.doc_id for piece in midpoint_pieces
    ]
    assert set(mixed_rows) == set(corpus.collect())
    assert abs(sum(len(split_words(row.text)) for row in mixed_rows) - 3000) <= 7


def test_texts_are_sorted_once_in_balanced_partitions(corpus, mix, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    mixed_df = apply_mix(corpus, mix)
    words_by_partition = Counter()
    assert get_executed_plan(mixed_df).count(
        "Sort"
    ) == 1 and "rangepartitioning" not in get_executed_plan(mixed_df)
    for partition_id, text in mixed_df.selectExpr(
        "spark_partition_id()", "text"
    ).collect():
        words_by_partition[partition_id] += len(split_words(text))
    assert list(words_by_partition.values()) == pytest.approx([3000 / 8] * 8, rel=0.25)


def test_handles_edge_case_rows_and_weights(spark):
    rows = [(doc_id, None, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (50, "a", "x y"),
        (50, "a", "x y"),
        (None, "a", "z"),
        (51, "unweighted", prose(1, 100_000)),
        (52, "", ""),
    ]
    docs_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA),
        "size",
        "key",
        "content",
        "slot",
    )
    mix = plan_mix(
        spark,
        docs_df,
        [
            (None, 1.0),
            ("a", 1.0),
            ("a", 1.0),
            ("", 5.0),
            ("absent", 9.0),
            ("unweighted", None),
        ],
    )
    expected_copies = [
        (doc_id, len(split_words(text)), 2 * (source != "unweighted"))
        for doc_id, source, text in rows
    ]
    assert values(mix.documents, "doc_id", "size", "taken") == Counter(
        (doc_id, size, n * size) for doc_id, size, n in expected_copies
    )
    mixed_df = apply_mix(docs_df, mix)
    assert mixed_df.columns == docs_df.columns
    assert values(mixed_df, "doc_id") == Counter(
        (doc_id,) for doc_id, size, n in expected_copies if size for _ in range(n)
    )


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "\uffff", "🙂", None]
    sources_df = create_small_dataframe(
        spark, [(source,) for source in sources * 2], "source string"
    )
    assert dict(assign_cyclic_weights(sources_df, (3, 1, 2, 5)).collect()) == dict(
        zip(sources, (3, 1, 2, 5, 3, 1))
    )


def test_empty_input_returns_empty_mix(spark):
    assert [
        df.count()
        for df in plan_mix(spark, create_small_dataframe(spark, [], DOCUMENT_SCHEMA))
    ] == [0, 0]
