"""Tests for maximal segment search against a brute-force reference, and toxicity scoring on held-out documents."""

import random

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
    generate_words,
    add_conflicting_columns,
)
from tillhouse.llm.arrays import counts_to_offsets
from tillhouse.llm.segments import max_segment_scores, fit_gumbel, find_segments_above
from tillhouse.llm.toxicity import (
    TOXIC,
    fit_toxicity_model,
    score_toxicity,
    score_terms,
)
from tillhouse.operators.frames import create_small_dataframe

# Insults made up for these tests.
INSULTS = ["zorkwit", "blaggart", "fnurd", "quaxhead"]


def reference_maximal_segments(scores, offset=0):
    candidates = [
        (sum(scores[i:j]), i - j, -i)
        for i in range(len(scores))
        for j in range(i + 1, len(scores) + 1)
    ]
    best_score, neg_length, neg_start = max(candidates, default=(0, 0, 0))
    start, end = -neg_start, -neg_start - neg_length
    if best_score <= 0:
        return []
    segment = (offset + start, offset + end, best_score)
    return [
        *reference_maximal_segments(scores[:start], offset),
        segment,
        *reference_maximal_segments(scores[end:], offset + end),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(-5, 5), max_size=25), min_size=1, max_size=4),
    st.integers(-1, 8),
)
def test_finds_all_maximal_segments(rows, threshold):
    offsets = counts_to_offsets(np.array([len(row) for row in rows]))
    scores = np.array([score for row in rows for score in row], np.int64)
    expected = [
        reference_maximal_segments(row, offset)
        for row, offset in zip(rows, offsets.tolist())
    ]
    actual = find_segments_above(scores, offsets, np.full(len(rows), threshold))
    assert list(zip(*actual)) == [
        (i, *seg)
        for i, segments in enumerate(expected)
        for seg in segments
        if seg[2] >= threshold
    ]
    assert max_segment_scores(scores, offsets).tolist() == [
        max([0, *(seg[2] for seg in segments)]) for segments in expected
    ]


def test_random_segment_p_values_are_calibrated_across_lengths():
    lengths = np.tile([200, 2000], 1500)
    scores = np.rint(np.random.default_rng(0).normal(-200, 100, lengths.sum())).astype(
        np.int64
    )
    max_scores = max_segment_scores(scores, counts_to_offsets(lengths))
    gumbel = fit_gumbel(max_scores, lengths)
    assert gumbel.p_values(gumbel.thresholds(lengths, 0.1), lengths) == pytest.approx(
        0.1
    )
    for length in (200, 2000):
        assert np.mean(
            gumbel.p_values(max_scores, lengths)[lengths == length] < 0.1
        ) == pytest.approx(0.1, abs=0.04)


def abusive(seed):
    rng = random.Random(seed)
    words = generate_words(seed, 120)
    for position in rng.sample(range(120), 3):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def make_labelled_texts(seeds):
    return [abusive(seed) if seed % 6 == 0 else prose(seed) for seed in seeds], [
        int(seed % 6 == 0) for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(range(400))
    labels = create_small_dataframe(
        spark,
        list(enumerate([*labels, *[0] * len(EDGE_CASE_TEXTS)])),
        "doc_id long, toxic int",
    )
    return fit_toxicity_model(
        add_conflicting_columns(
            documents(spark, texts + EDGE_CASE_TEXTS), "label", "toxic"
        ),
        labels,
    )


def test_classifies_held_out_documents(spark, model):
    texts, labels = make_labelled_texts(range(1000, 1300))
    rows_by_id = collect_by_id(score_toxicity(documents(spark, texts), model))
    assert (
        np.mean(
            [
                rows_by_id[doc_id].predicted == label
                for doc_id, label in enumerate(labels)
            ]
        )
        >= 0.99
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows_by_id.values()
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = f"É {prose(1, 100_000)} “Zorkwit, FNURD!” {prose(2, 100_000)} blaggarts quaxhead"
    row = score_toxicity(documents(spark, [text]), model).first()
    assert row.predicted == 1
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "Zorkwit, FNURD",
        "blaggarts quaxhead",
    ]


def fit_toxic_lexicon(spark, toxic_texts):
    texts = [*toxic_texts, *map(prose, range(5))]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    return fit_toxicity_model(
        documents(spark, texts),
        create_small_dataframe(spark, labels, "doc_id long, toxic int"),
    ).lexicon


def test_stem_score_uses_capped_count_of_distinct_inflections(spark):
    inflections = " ".join(f"snivlor{suffix}" for suffix in range(50))
    lexicon = fit_toxic_lexicon(
        spark,
        [
            f"{inflections} zorkwit zorkwits zorkwitted blaggart blaggart blaggart quaxhead"
        ],
    )
    many_forms, three_forms, repeated_form, single_form = score_terms(
        lexicon, pa.array(["snivlors zorkwitty blaggartly quaxheaded"])
    )[2]
    assert many_forms == three_forms > repeated_form == single_form


def test_leave_one_out_scores_match_refitting_without_the_text(spark):
    held_out = f"zorkwit zorkwits zorkwit fnurd {prose(7)}"
    other = f"zorkwits blaggart {prose(8)}"
    full_lexicon = fit_toxic_lexicon(spark, [held_out, other])
    strings = pa.array([held_out, "", held_out])
    refit_lexicon = fit_toxic_lexicon(spark, [other])._replace(
        shares=full_lexicon.shares
    )
    assert (
        score_terms(full_lexicon, strings, leave_out=TOXIC)[2].tolist()
        == score_terms(refit_lexicon, strings)[2].tolist()
    )


def test_edge_case_texts_are_non_toxic_and_duplicates_score_equally(spark, model):
    df = add_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "score", "passages")
    scored_rows = score_toxicity(df.union(df), model).collect()
    assert (
        len(scored_rows)
        == 2 * len({(row.doc_id, row.score) for row in scored_rows})
        == 2 * len(EDGE_CASE_TEXTS)
    )
    assert all(row.predicted == 0 and row.passages == [] for row in scored_rows)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    df = documents(spark, [abusive(0), prose(1), None])
    model = fit_toxicity_model(
        df, create_small_dataframe(spark, labels, "doc_id long, toxic int")
    )
    assert [row[-3:] for row in score_toxicity(df, model).collect()] == [
        (0.0, 0, [])
    ] * 3
