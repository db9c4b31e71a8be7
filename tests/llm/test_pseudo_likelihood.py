"""Tests for the window network against numerical gradients, and document scores against a per-token reference."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    add_conflicting_columns,
)
from tillhouse.llm.pseudo_likelihood import (
    fit_masked_model,
    score_documents,
    hash_tokens,
)
from tillhouse.llm.window_network import (
    NetworkShape,
    WindowNetwork,
    build_context_windows,
)
from tillhouse.operators.frames import create_small_dataframe


def generate_sentences(seed, count=40):
    """Generate text with matching open/close tokens, each predictable from only its right or left context."""
    bracket_types = random.Random(-seed).choices(range(6), k=count)
    return " ".join(
        f"open{bracket_type} {word} close{bracket_type}"
        for bracket_type, word in zip(bracket_types, generate_words(seed, count))
    )


CORPUS = [generate_sentences(seed) for seed in range(2500)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_masked_model(
        add_conflicting_columns(documents(spark, [*CORPUS, None, ""]), "hash"),
        common_share=1e-4,
    )


def test_context_window_is_bidirectional_and_excludes_target_and_other_texts():
    windows = build_context_windows(
        np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]), radius=2, edge=0
    )
    assert windows.tolist() == [[0, 0, 2, 3], [0, 1, 3, 0], [1, 2, 0, 0], [0, 0, 0, 0]]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shape = NetworkShape(symbols=5, classes=3, radius=2, embedding=2, hidden=4)
    weights = rng.normal(size=sum(map(math.prod, shape.layers())))
    contexts = rng.integers(5, size=(7, 4))
    targets = rng.integers(3, size=7)

    def loss(parameters):
        return (
            -WindowNetwork(shape, parameters)
            .log_probabilities(contexts, targets)
            .mean()
        )

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert WindowNetwork(shape, weights).gradient(contexts, targets) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_scores_match_per_token_reference(spark, model):
    word_counts = Counter(" ".join(CORPUS).split())
    text = f"{generate_sentences(9000, 200)} unheard"
    all_words = [*word_counts, *text.split()]
    vocab_indices = dict(
        zip(all_words, model.vocabulary.index.find(hash_tokens(pa.array(all_words))[0]))
    )
    classes = model.vocabulary.classes
    class_counts = Counter({model.shape.classes - 1: 1})
    for word, count in word_counts.items():
        class_counts[classes[vocab_indices[word]]] += count

    network = WindowNetwork(model.shape, model.parameters)
    expected = 0.0
    symbols = [
        0,
        0,
        *(model.vocabulary.symbols[vocab_indices[word]] for word in text.split()),
        0,
        0,
    ]
    for i, word in enumerate(text.split()):
        context = symbols[i : i + 2] + symbols[i + 3 : i + 5]
        target_class = classes[vocab_indices[word]]
        expected += float(
            network.log_probabilities(np.array([context]), np.array([target_class]))[0]
        )
        expected += math.log(word_counts.get(word, 1) / class_counts[target_class])
    row = score_documents(documents(spark, [text]), model).first()
    assert model.rare_counts.count() > 0
    assert row[1:] == pytest.approx(
        (601, expected, math.exp(-expected / 601)), rel=1e-5
    )


def test_held_out_text_has_lower_perplexity_than_reordered_text(spark, model):
    texts = [generate_sentences(seed).split() for seed in range(5000, 5020)]
    reordered = [
        [words[i - 3 * (i % 3 == 2)] for i in range(len(words))] for words in texts
    ]
    scores = collect_by_id(
        score_documents(documents(spark, list(map(" ".join, texts + reordered))), model)
    )
    assert all(
        scores[doc_id].pseudo_perplexity < 0.7 * scores[doc_id + 20].pseudo_perplexity
        for doc_id in range(20)
    )


def test_handles_edge_case_duplicate_and_long_documents(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, CORPUS[0]),
        (50, CORPUS[0]),
        (50, CORPUS[0]),
        (51, generate_sentences(1, 60_000)),
    ]
    docs_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string"),
        "row",
        "n_tokens",
    )
    scores = score_documents(docs_df, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert [row[1:] for row in scores if row.doc_id in (0, 1, 2)] == [
        (0, 0.0, None)
    ] * 3
    assert all(-math.inf < row.log_likelihood < 0 for row in scores if row.n_tokens)
    duplicate_scores = [
        row.log_likelihood for row in scores if row.doc_id in (None, 50)
    ]
    assert duplicate_scores == pytest.approx([duplicate_scores[0]] * 3)
    assert max(row.n_tokens for row in scores) == 180_000


def test_empty_input_returns_no_rows(spark):
    assert (
        score_documents(
            documents(spark, []), fit_masked_model(documents(spark, []))
        ).collect()
        == []
    )
