"""Quality classification with NBSVM, a support vector machine on naive Bayes features (Wang and Manning, ACL 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Shape features let the model generalise from
a few labelled examples of all-caps text, markup or repeated words, regardless of vocabulary. Each binary feature is
scaled by its log-count ratio between the classes, and each feature vector is L2-normalised. The hinge loss is
minimised by dual coordinate descent (Hsieh et al., ICML 2008).
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace
from tillhouse.llm.arrays import (
    distinct_in_rows,
    from_lists,
    logistic,
    ngram_hashes,
    concat_ranges,
    reduce_rows,
    mix64,
    to_list_array,
)
from tillhouse.llm.batches import Fields, make_batch_udf
from tillhouse.llm.columns import clean_text, with_struct_fields
from tillhouse.llm.labelled import sample_training_data
from tillhouse.llm.texts import Spans, TextBuffer

FEATURE_BITS = 21
_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 3)
_REPEAT_NGRAM_SIZES = (4, 8)
_MIN_DOC_FREQUENCY = 3
_MAX_PASSES = 50
_TOLERANCE = 0.05
# A text on the SVM margin gets a score of 0.95 or 0.05.
_SCORE_SLOPE = 3.0


def _byte_shape(byte: int) -> int:
    character = chr(byte)
    if byte >= 128 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_BYTE_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], np.uint64)


class QualityModel(NamedTuple):
    """A fitted NBSVM model: the log-count ratio and weight of each hashed n-gram, plus the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    cost: float = 10.0,
    max_rows: int = 10_000,
    max_ngrams: int = 12_000_000,
) -> QualityModel:
    """Fit the classifier on the documents whose ``doc_id`` is labelled 1 (good) or 0.

    Training uses a pseudo-random sample of at most ``max_rows`` whole documents with at most ``max_ngrams`` n-grams
    in total, at four bytes of memory each. A higher ``cost`` fits the sample more closely. Null and conflicting
    labels are ignored, and duplicates count once. If there is no labelled text, every score is 0.5.
    """
    ngrams_udf = make_batch_udf(
        lambda strings: to_list_array(*extract_ngram_features(strings)), "array<int>"
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        sample = sample_training_data(documents, labels, label, max_rows, scratch)
        features = scratch.table(
            sample.select(
                F.xxhash64("text").alias("lot"),
                "label",
                ngrams_udf("text").alias("ngrams"),
            )
        )
        sizes = (
            features.select("lot", F.size("ngrams").alias("size"))
            .toArrow()
            .sort_by("lot")
        )
        over_limit_hashes = sizes["lot"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > max_ngrams
        ]
        train_table = (
            features.filter(F.col("lot") < int(over_limit_hashes[0]))
            if len(over_limit_hashes)
            else features
        ).toArrow()

    examples = []
    for chunk in train_table["ngrams"].chunks:
        values, offsets = from_lists(chunk)
        examples += [values[start:end] for start, end in pairwise(offsets)]
    order = np.lexsort((train_table["label"].to_numpy(), train_table["lot"].to_numpy()))
    return fit_nbsvm(
        [examples[i] for i in order], train_table["label"].to_numpy()[order], cost
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, increasing with the margin) and ``predicted`` (1 if the score is at least 0.5).

    Each score depends only on the row's full ``text``, so duplicates get the same score. Null or empty texts are
    scored from the intercept alone. Existing columns with these two names are replaced; others pass through.
    """
    return with_struct_fields(documents, predict_quality("text", model))


def predict_quality(text: Column | str, model: QualityModel) -> Column:
    """Return the columns added by ``score_quality`` as a single struct."""

    def score_batch(strings: pa.Array) -> Fields:
        scores = logistic(_SCORE_SLOPE * compute_margins(model, strings))
        return {"score": scores, "predicted": scores >= 0.5}

    return make_batch_udf(score_batch, "score double, predicted int")(clean_text(text))


def compute_margins(model: QualityModel, strings: pa.Array) -> np.ndarray:
    features, offsets = extract_ngram_features(strings)
    values = model.ratios[features]
    dot_products = reduce_rows(
        np.add, values * model.weights[features], offsets, np.float64
    )
    norms = np.sqrt(reduce_rows(np.add, values * values, offsets, np.float64))
    return dot_products / np.where(norms > 0, norms, 1) + model.intercept


def extract_ngram_features(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of each text, with row offsets."""
    texts = TextBuffer(strings)
    words = texts.words()
    hashes = TextBuffer(pc.ascii_lower(strings)).hashes(words)
    repeat_flags = _flag_repeated_words(hashes, words.offsets)
    streams = [
        (hashes, _WORD_NGRAM_SIZES),
        (
            mix64(_word_shapes(texts, words) * np.uint64(2) + repeat_flags),
            _SHAPE_NGRAM_SIZES,
        ),
        (mix64(repeat_flags), _REPEAT_NGRAM_SIZES),
    ]
    feature_groups = [
        ngram_hashes(stream, words.offsets, n)
        for stream, ngram_sizes in streams
        for n in ngram_sizes
    ]
    offsets = sum(group_offsets for _, group_offsets in feature_groups)
    features = np.empty(offsets[-1], np.int32)
    write_offsets = offsets[:-1]
    for ngrams, group_offsets in feature_groups:
        features[concat_ranges(write_offsets, np.diff(group_offsets))] = (
            ngrams >> np.uint64(64 - FEATURE_BITS)
        )
        write_offsets = write_offsets + np.diff(group_offsets)
    return distinct_in_rows(features, offsets)


def _word_shapes(texts: TextBuffer, words: Spans) -> np.ndarray:
    """Encode each word's first, second and last byte, mapping lowercase to ``a``, uppercase to ``A`` and digits to ``0``."""
    positions = (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    )
    first, second, last = (_BYTE_SHAPES[texts.data[position]] for position in positions)
    return first << np.uint64(16) | second << np.uint64(8) | last


def _flag_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return 1 for each word that repeats the previous word in its text, otherwise 0."""
    repeat_flags = np.zeros(len(hashes) + 1, np.uint64)
    repeat_flags[1:-1] = hashes[1:] == hashes[:-1]
    repeat_flags[offsets] = 0
    return repeat_flags[:-1]


def fit_nbsvm(
    examples: list[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(examples, labels)
    weights, intercept = dual_coordinate_descent(
        examples, 2.0 * labels - 1, ratios, cost
    )
    return QualityModel(ratios, weights.astype(np.float32), intercept)


def log_count_ratios(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Compute each feature's log-count ratio of class 1 to class 0, or 0 if it is below the minimum document frequency.

    The smoothing count is split in proportion to class size, so rarity alone does not favour either class.
    """
    counts = np.zeros((2, 2**FEATURE_BITS), np.float32)
    for features, label in zip(examples, labels):
        counts[label, features] += 1
    class_sizes = (np.bincount(labels, minlength=2) + 1).astype(np.float32)[:, None]
    frequencies = (counts + 2 * class_sizes / class_sizes.sum()) / class_sizes
    return np.where(
        counts.sum(axis=0) >= _MIN_DOC_FREQUENCY,
        np.log(frequencies[1] / frequencies[0]),
        0,
    )


def dual_coordinate_descent(
    examples: list[np.ndarray], signs: np.ndarray, scales: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Find the weights and intercept that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Each step solves the dual problem exactly for one example's Lagrange multiplier, which lies between 0 and ``cost``.
    """
    weights, intercept = np.zeros(len(scales)), 0.0
    norms = [float(np.linalg.norm(scales[features])) for features in examples]
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features = examples[i].astype(np.intp)
            values = scales[features] / (norms[i] or 1)
            gradient = signs[i] * (weights[features] @ values + intercept) - 1
            curvature = 2 if norms[i] else 1
            new_alpha = min(max(alphas[i] - gradient / curvature, 0), cost)
            if step := (new_alpha - alphas[i]) * signs[i]:
                weights[features] += step * values
                intercept += step
                alphas[i], max_gradient = new_alpha, max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights, float(intercept)
