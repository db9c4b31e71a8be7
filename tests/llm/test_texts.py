"""Tests for text tokenization, hashing and batching."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    add_conflicting_columns,
    split_words,
)
from tillhouse.llm.arrays import HashIndex, distinct_in_rows, counts_to_offsets, mix64
from tillhouse.llm.batches import add_text_features, iter_slices
from tillhouse.llm.texts import TextBuffer


def split_texts(strings, split_fn):
    buffer = TextBuffer(pa.array(["skipped", *strings], pa.string())[1:])
    spans = split_fn(buffer)
    tokens = buffer.strings(spans.starts, spans.ends)
    return buffer, spans, [tokens[start:end] for start, end in pairwise(spans.offsets)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab \n\x00é🙂", max_size=40) | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )
)
def test_word_spans_have_correct_offsets_and_content_hashes(strings):
    buffer, spans, words_by_row = split_texts(strings, TextBuffer.words)
    assert words_by_row == [split_words(string) for string in strings]
    all_words = [word for words in words_by_row for word in words]
    source_strings = [
        string for string, words in zip(strings, words_by_row) for _ in words
    ]
    assert [
        string[start:end]
        for string, start, end in zip(source_strings, *buffer.code_points(spans))
    ] == all_words
    hashes = buffer.hashes(spans).tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_tokens_keep_punctuation_and_terms_drop_it():
    strings = ["“Olé”, it's 2—3!", "", "¿qué🙂。"]
    assert split_texts(strings, TextBuffer.terms)[2] == [
        ["Olé", "it", "s", "2", "3"],
        [],
        ["qué"],
    ]
    tokens = [
        ["“", "Olé", "”,", "it", "'", "s", "2", "—", "3", "!"],
        [],
        ["¿", "qué", "🙂。"],
    ]
    assert split_texts(strings, TextBuffer.tokens)[2] == tokens


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 4))))
def test_distinct_in_rows_sorts_and_deduplicates(rows):
    flat_values = np.array([value for row in rows for value in row], np.int64)
    values, offsets = distinct_in_rows(
        flat_values, counts_to_offsets(np.array([len(row) for row in rows], np.int64))
    )
    assert [values[start:end].tolist() for start, end in pairwise(offsets)] == [
        sorted(set(row)) for row in rows
    ]


def test_hash_index_finds_only_indexed_keys():
    hashes = mix64(np.arange(2000, dtype=np.uint64))
    assert HashIndex(hashes[:1000]).find(hashes).tolist() == [
        *range(1000),
        *[1000] * 1000,
    ]
    assert not HashIndex(hashes[:0]).find(hashes).any()


def test_iter_slices_preserves_all_rows_without_splitting_them():
    strings = ["x" * size for size in (0, 10, 5000, 0, 0, 700, 700, 1)]
    batches = [batch.to_pylist() for batch in iter_slices(pa.array(strings), 1000)]
    assert len(batches) > 2 and sum(batches, []) == strings


def test_text_features_overwrite_conflicting_columns_and_are_computed_once(spark):
    df = add_conflicting_columns(documents(spark, ["abc", None]), "SEEN")
    result_df = add_text_features(
        df, lambda strings: {"seen": strings}, "seen string"
    ).filter("seen != 'x'")
    assert result_df.columns == ["doc_id", "text", "a.b", "_", "count", "seen"]
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
    assert sorted(row.seen for row in result_df.collect()) == ["", "abc"]


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic text, deliberately corrupted for this test.
    df = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    assert (
        add_text_features(df, lambda strings: {"seen": strings}, "seen string")
        .first()
        .seen
        == "a\ufffdb"
    )
