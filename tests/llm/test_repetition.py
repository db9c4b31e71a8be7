"""Tests for suffix arrays and repetition rules against brute-force reference implementations."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    add_conflicting_columns,
    split_words,
)
from tillhouse.llm.repetition import RepetitionRules, check_repetition, measure
from tillhouse.llm.suffix_arrays import (
    build_lcp_array,
    longest_repeat_lengths,
    build_suffix_array,
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_arrays_match_brute_force(values):
    symbols = np.array(values, np.uint64)
    starts = range(len(values))
    order = sorted(starts, key=lambda start: values[start:])

    def lcp(a, b):
        return len(commonprefix([values[a:], values[b:]]))

    assert build_suffix_array(symbols).tolist() == order
    assert build_lcp_array(symbols, build_suffix_array(symbols)).tolist() == list(
        map(lcp, order, [len(values), *order])
    )
    assert longest_repeat_lengths(symbols).tolist() == [
        max([0, *(lcp(a, b) for b in starts if b != a)]) for a in starts
    ]


def repeated_ngram_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "é# ", "a\n", "|\n\n"], k=rng.randrange(300)))
        for _ in range(40)
    ]
    long_text = " ".join([prose(1, 30), prose(2, 200_000), prose(1, 30)])
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        prose(3),
        prose(3),
        "la " * 100_000,
        long_text,
    ]
    rows_by_id = collect_by_id(
        check_repetition(
            add_conflicting_columns(documents(spark, texts), "kept", "n_words")
        )
    )
    for doc_id, text in enumerate(texts):
        words, row = split_words(text), rows_by_id[doc_id]
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        n_repeated = len(repeated_ngram_positions(words, 8))
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (
            len(words),
            len("".join(words)),
            n_repeated,
        )
        assert row.n_symbols == sum(map((text or "").count, "#*$%&|<>"))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (
            len(words) < 20 or 100 * n_repeated > 30 * len(words)
        )
        assert not (row.kept and row.base_failed)
        covered_words = [
            words[position] for position in sorted(repeated_ngram_positions(words, 5))
        ]
        assert [
            word for start, end in row.repeats for word in split_words(text[start:end])
        ] == covered_words
        assert row.covered_fraction == pytest.approx(
            len("".join(covered_words)) / max(row.word_chars, 1)
        )
    assert [
        rows_by_id[doc_id].longest_repeat for doc_id in sorted(rows_by_id)[-2:]
    ] == [99_999, 30]


def test_thresholds_accept_boundary_values_and_reject_beyond():
    def make_text(n_repeated, n_unique):
        repeated_words = [f"r{i:04}" for i in range(n_repeated)]
        return " ".join(
            [*repeated_words, *(f"w{i:04}" for i in range(n_unique)), *repeated_words]
        )

    texts = [
        make_text(0, 20),
        make_text(0, 19),
        make_text(6, 28),
        make_text(6, 27),
        make_text(200, 5000),
        make_text(201, 5000),
    ]
    result = measure(pa.array(texts), RepetitionRules())
    assert result["kept"].tolist() == [True, False] * 3
    assert result["base_failed"].tolist() == [False, True, False, False, False, False]


def test_empty_input_returns_no_rows(spark):
    assert check_repetition(documents(spark, [])).collect() == []
