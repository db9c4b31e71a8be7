"""Tests for the quality classifier's solver, training data sampling and predictions on held-out documents."""

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    generate_words,
    add_conflicting_columns,
)
from tests.support import values
from tillhouse.llm import quality_classifier
from tillhouse.llm.labelled import sample_training_data
from tillhouse.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from tillhouse.operators.frames import create_small_dataframe

LABEL_SCHEMA = "doc_id long, quality int"
# Synthetic word-level corruptions used to generate low-quality text.
WORD_CORRUPTIONS = [
    lambda word: f"{word.upper()}?!",
    lambda word: f"<{word}>",
    lambda word: f"{word} {word} {word}",
]


def junk(seed, length=120):
    return " ".join(map(WORD_CORRUPTIONS[seed % 3], generate_words(seed, length)))


def make_labelled_texts(seeds):
    return [prose(seed) if seed % 4 else junk(seed) for seed in seeds], [
        int(seed % 4 > 0) for seed in seeds
    ]


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = make_labelled_texts(range(200))
    docs_df = add_conflicting_columns(documents(spark, texts), "label", "quality")
    return docs_df, create_small_dataframe(spark, list(enumerate(labels)), LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_log_count_ratios_match_hand_computed_values():
    examples = [
        np.array(features) for features in ([0, 1], [0, 1], [0, 2], [1], [1], [3])
    ]
    ratios = log_count_ratios(examples, np.array([1, 1, 1, 0, 0, 0]))
    assert ratios[:4] == pytest.approx([np.log(4), 0, 0, 0])


def test_coordinate_descent_minimizes_hinge_objective(monkeypatch):
    monkeypatch.setattr(quality_classifier, "_TOLERANCE", 1e-9)
    monkeypatch.setattr(quality_classifier, "_MAX_PASSES", 2000)
    rng = np.random.default_rng(0)
    feature_mask = rng.random((40, 6)) < 0.4
    scales = rng.normal(size=6)
    signs = rng.choice([-1.0, 1.0], 40)
    features = (
        feature_mask
        * scales
        / np.maximum(
            np.linalg.norm(feature_mask * scales, axis=1, keepdims=True), 1e-12
        )
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + 0.7
            * np.maximum(1 - signs * (features @ weights[:-1] + weights[-1]), 0).sum()
        )

    solution = np.append(
        *dual_coordinate_descent(
            list(map(np.flatnonzero, feature_mask)), signs, scales, cost=0.7
        )
    )
    assert (
        min(objective(solution + step) for step in rng.normal(0, 0.003, (2000, 7)))
        >= objective(solution) - 1e-6
    )


def test_classifies_held_out_and_long_documents(spark, model):
    texts, labels = make_labelled_texts(range(1000, 1200))
    texts, labels = [*texts, prose(1, 100_000), f"{prose(1, 50)} {junk(1, 100_000)}"], [
        *labels,
        1,
        0,
    ]
    scores = collect_by_id(score_quality(documents(spark, texts), model))
    assert [scores[doc_id].predicted for doc_id in range(len(texts))] == labels


def test_scores_edge_case_and_duplicate_rows_consistently(spark, model):
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score", "Predicted"
    )
    scores = score_quality(docs_df.union(docs_df), model).collect()
    assert (
        len(scores)
        == 2 * len({(row.doc_id, row.score) for row in scores})
        == 2 * len(EDGE_CASE_TEXTS)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    assert len({row.score for row in scores if not row.text}) == 1
    assert score_quality(documents(spark, []), model).collect() == []


def test_model_is_independent_of_partitioning_and_duplicate_rows(training, model):
    retrained_model = fit_quality_model(
        *(df.union(df).repartition(5) for df in training)
    )
    assert (
        np.array_equal(retrained_model.weights, model.weights)
        and retrained_model.intercept == model.intercept
    )


def test_max_ngrams_limits_training_sample(training, model):
    limited_model = fit_quality_model(*training, max_ngrams=5000)
    assert (
        0 < np.count_nonzero(limited_model.ratios) < np.count_nonzero(model.ratios) / 3
    )


def test_scores_default_to_one_half_without_training_data(spark):
    model = fit_quality_model(
        documents(spark, []), create_small_dataframe(spark, [(0, 1)], LABEL_SCHEMA)
    )
    assert values(
        score_quality(documents(spark, [prose(0), None]), model), "score", "predicted"
    ) == {(0.5, 1): 2}


def test_training_sample_excludes_invalid_labels_and_respects_limit(spark, scratch):
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (None, 1),
        *((doc_id, 1) for doc_id in range(50, 99)),
    ]
    docs_df = documents(spark, ["a", "b", "c", "d", None])
    labels = create_small_dataframe(spark, labels, LABEL_SCHEMA)
    assert values(sample_training_data(docs_df, labels, "quality", 2, scratch)) == {
        ("a", 1): 1,
        ("", 0): 1,
    }
    assert sample_training_data(docs_df, labels, "quality", 1, scratch).count() == 1
