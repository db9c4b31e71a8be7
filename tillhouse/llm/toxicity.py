"""Toxic passage detection using maximal-scoring segments.

Each term is scored by its log-odds of occurring in a toxic versus a clean document, with Dirichlet priors (Monroe,
Colaresi and Quinn, Political Analysis 2008). A term's prior is derived from its stems, so rare inflections of an
insult are still recognised. Within a text, a term is counted once, and a stem once per distinct term that starts with
it, up to three times. Different inflections therefore add evidence, but repeating the same word does not.

A single linear scan finds all maximal-scoring passages in a text. The maximum passage scores of clean texts follow an
extreme-value distribution, which gives each passage an E-value adjusted for text length. A text's evidence aggregates
the negative log E-values of its significant passages, and logistic calibration maps the evidence to the final score.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace
from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    logistic,
    offsets_to_row_indices,
    to_list_array,
)
from tillhouse.llm.batches import (
    Fields,
    add_text_features,
    make_batch_udf,
    count_hashes,
)
from tillhouse.llm.columns import clean_text, with_struct_fields
from tillhouse.llm.labelled import sample_training_data
from tillhouse.llm.segments import (
    GumbelDistribution,
    Segments,
    max_segment_scores,
    fit_gumbel,
    find_segments_above,
)
from tillhouse.llm.texts import Spans, TextBuffer
from tillhouse.operators.frames import union_all

CLEAN, TOXIC = 0, 1
# Fixed-point units per nat. Integer scores keep sums independent of how texts are batched.
_SCORE_SCALE = 256
_STEM_BYTES = (4, 6)
# Cap each text's contribution to a count, so that one long toxic text can't skew all the stems of its language.
_MAX_COUNT_PER_TEXT = 3
# Weight of each prior, in pseudo-counts.
_PRIOR_STRENGTH = 8.0
# Per-term penalty in nats. It gives neutral text a negative score, so passages end where the toxic content does.
_TERM_PENALTY = 1.75
_NEWTON_ITERATIONS = 50
_RIDGE_PENALTY = 0.01

_PASSAGE_SCHEMA = "struct<start: long, end: long, log_odds: double, p_value: double>"


class Lexicon(NamedTuple):
    """Term and stem counts per class (clean and toxic), and each class's share of the total count.

    The last column of ``counts`` is zero and is used for out-of-vocabulary terms and stems.
    """

    index: HashIndex
    counts: np.ndarray
    shares: np.ndarray


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    chance: GumbelDistribution
    significance: float
    slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    significance: float = 0.05,
    max_rows: int = 50_000,
    max_terms: int = 500_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose ``doc_id`` is labelled 1 (toxic) or 0 (clean).

    Training uses a pseudo-random sample of at most ``max_rows`` full documents, which stays on the executors,
    and keeps the ``max_terms`` most frequent terms and stems. A passage is significant if the probability that a
    clean text of the same length has a passage scoring at least as high is at most ``significance``. Calibration
    uses leave-one-out scores, which exclude each sampled document's own counts.

    Null and conflicting labels are ignored, and duplicates count once. If either class has no text with terms,
    the model predicts clean for every input.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        sample_df = sample_training_data(
            documents, labels, label_col, max_rows, scratch
        )
        class_dfs = [
            sample_df.filter(F.col("label") == class_id) for class_id in (CLEAN, TOXIC)
        ]
        lexicon = _count_terms(class_dfs, max_terms)
        if not lexicon.counts.any(axis=1).all():
            return ToxicityModel(
                lexicon,
                GumbelDistribution(1 / _SCORE_SCALE, np.inf),
                significance,
                intercept=-np.inf,
            )

        def score_best_passage(strings: pa.Array) -> Fields:
            _, terms, scores = score_terms(lexicon, strings, leave_out=CLEAN)
            return {
                "total": max_segment_scores(scores, terms.offsets),
                "length": np.diff(terms.offsets),
            }

        max_scores_df = add_text_features(
            class_dfs[CLEAN], score_best_passage, "total long, length long"
        ).filter("length > 0")
        totals, lengths = _collect_sorted_columns(max_scores_df, "total", "length")
        # Add a pseudo-observation of one nat so that the fit is defined even if no clean text has a passage.
        model = ToxicityModel(
            lexicon,
            fit_gumbel(np.append(totals, _SCORE_SCALE), np.append(lengths, 1)),
            significance,
        )
        evidence_dfs = [
            add_text_features(
                df, _make_leave_one_out_scorer(model, class_id), "evidence double"
            )
            for class_id, df in enumerate(class_dfs)
        ]
        slope, intercept = fit_logistic(
            *_collect_sorted_columns(union_all(evidence_dfs), "evidence", "label")
        )
    return model._replace(slope=slope, intercept=intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Append ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and all significant ``passages``.

    Each passage has ``start`` and ``end`` as zero-based code point offsets, ``log_odds`` and ``p_value``. Ties go to
    the shorter passage. Rows are scored independently on their full ``text``, so duplicates get the same score.
    Null or empty text gets no passages and the minimum score. Existing columns with these three names are
    overwritten; other columns pass through.
    """
    return with_struct_fields(documents, toxicity_struct("text", model))


def toxicity_struct(text: Column | str, model: ToxicityModel) -> Column:
    """Return the output columns of ``score_toxicity`` as a single struct column."""

    def score_batch(strings: pa.Array) -> Fields:
        texts, terms, scores = score_terms(model.lexicon, strings)
        segments, evidence = score_passages(model, scores, terms.offsets)
        starts, ends = texts.code_points(
            terms.between(segments.starts, segments.ends - 1)
        )
        p_values = model.chance.p_values(
            segments.totals, np.diff(terms.offsets)[segments.rows]
        )
        passages = pa.StructArray.from_arrays(
            [starts, ends, segments.totals / _SCORE_SCALE, p_values],
            ["start", "end", "log_odds", "p_value"],
        )
        probabilities = logistic(model.slope * evidence + model.intercept)
        return {
            "score": probabilities,
            "predicted": probabilities >= 0.5,
            "passages": to_list_array(
                passages, np.searchsorted(segments.rows, np.arange(len(texts) + 1))
            ),
        }

    return make_batch_udf(
        score_batch, f"score double, predicted int, passages array<{_PASSAGE_SCHEMA}>"
    )(clean_text(text))


def score_terms(
    lexicon: Lexicon, strings: pa.Array, leave_out: int | None = None
) -> tuple[TextBuffer, Spans, np.ndarray]:
    """Return the text buffer, term spans and term scores for a batch of texts.

    For leave-one-out scoring, set ``leave_out`` to the class these texts were counted in during training.
    """
    texts, terms, hashes_by_level = _hash_stems_and_terms(strings)
    prior = lexicon.shares[:, None]
    term_positions = (
        None
        if leave_out is None
        else _find_first_occurrences(hashes_by_level[-1], terms.offsets)
    )
    for hashes in hashes_by_level:
        counts = lexicon.counts.take(lexicon.index.find(hashes), axis=1)
        if leave_out is not None:
            counts[leave_out] = np.maximum(
                counts[leave_out]
                - _count_within_text(hashes, term_positions, terms.offsets),
                0,
            )
        prior = (counts + _PRIOR_STRENGTH * prior) / (
            counts[CLEAN] + counts[TOXIC] + _PRIOR_STRENGTH
        )
    log_odds = np.log(
        prior[TOXIC] / prior[CLEAN] * (lexicon.shares[CLEAN] / lexicon.shares[TOXIC])
    )
    return (
        texts,
        terms,
        np.rint((log_odds - _TERM_PENALTY) * _SCORE_SCALE).astype(np.int64),
    )


def score_passages(
    model: ToxicityModel, scores: np.ndarray, offsets: np.ndarray
) -> tuple[Segments, np.ndarray]:
    """Return the significant passages and each text's evidence, the ``log1p`` of its summed passage weights.

    A passage's weight is the softplus of its negative log E-value. A text with no significant passage falls back
    to its highest-scoring passage.
    """
    lengths = np.diff(offsets)
    max_scores = max_segment_scores(scores, offsets)
    segments = find_segments_above(
        scores, offsets, model.chance.thresholds(lengths, model.significance)
    )
    weights = np.logaddexp(
        0, model.chance.surprise(segments.totals, lengths[segments.rows])
    )
    fallback_weights = np.where(
        max_scores > 0, np.logaddexp(0, model.chance.surprise(max_scores, lengths)), 0
    )
    return segments, np.log1p(
        np.maximum(np.bincount(segments.rows, weights, len(lengths)), fallback_weights)
    )


def fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method, using Platt's label smoothing to keep both finite."""
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    targets = np.where(
        labels == TOXIC, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2)
    )
    features = np.stack([evidence, np.ones(len(labels))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_ITERATIONS):
        scores = logistic(weights @ features)
        hessian = (
            features * (scores * (1 - scores))
        ) @ features.T + _RIDGE_PENALTY * np.eye(2)
        weights -= np.clip(
            np.linalg.solve(
                hessian, features @ (scores - targets) + _RIDGE_PENALTY * weights
            ),
            -1,
            1,
        )
    return max(float(weights[0]), 0.0), float(weights[1])


def _hash_stems_and_terms(
    strings: pa.Array,
) -> tuple[TextBuffer, Spans, list[np.ndarray]]:
    """Return the lowercased text buffer, term spans, and hashes for each stem length followed by the full terms."""
    texts = TextBuffer(pc.utf8_lower(strings))
    terms = texts.terms()
    stems = {
        size: terms._replace(ends=np.minimum(terms.ends, terms.starts + size))
        for size in _STEM_BYTES
    }
    stem_hashes = [
        texts.hashes(spans) + np.uint64(size) for size, spans in stems.items()
    ]
    return texts, terms, [*stem_hashes, texts.hashes(terms)]


def _scope_hashes_by_text(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Salt hashes with the row index so that they only match within the same text."""
    return hashes + offsets_to_row_indices(offsets).view(np.uint64) * GOLDEN_GAMMA


def _find_first_occurrences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the position of the first occurrence of each distinct hash in each text."""
    return np.unique(_scope_hashes_by_text(hashes, offsets), return_index=True)[1]


def _count_within_text(
    hashes: np.ndarray, term_positions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """For each hash, count its occurrences at ``term_positions`` in the same text, up to ``_MAX_COUNT_PER_TEXT``."""
    distinct, codes = np.unique(
        _scope_hashes_by_text(hashes, offsets), return_inverse=True
    )
    return np.minimum(
        np.bincount(codes[term_positions], minlength=len(distinct)), _MAX_COUNT_PER_TEXT
    )[codes]


def _extract_term_hashes(strings: pa.Array) -> np.ndarray:
    """Return the term and stem hashes of each text, repeated according to their capped per-text counts."""
    _, terms, hashes_by_level = _hash_stems_and_terms(strings)
    term_positions = _find_first_occurrences(hashes_by_level[-1], terms.offsets)
    repeated_hashes = []
    for hashes in hashes_by_level:
        first_indices = _find_first_occurrences(hashes, terms.offsets)
        repeated_hashes.append(
            np.repeat(
                hashes[first_indices],
                _count_within_text(hashes, term_positions, terms.offsets)[
                    first_indices
                ],
            )
        )
    return np.concatenate(repeated_hashes)


def _count_terms(class_dfs: list[DataFrame], max_terms: int) -> Lexicon:
    count_dfs = [
        count_hashes(df, _extract_term_hashes).withColumn("label", F.lit(class_id))
        for class_id, df in enumerate(class_dfs)
    ]
    totals_df = (
        union_all(count_dfs)
        .groupBy("hash")
        .agg(
            F.sum("count").alias("both"),
            F.sum(F.col("count") * F.col("label")).alias("toxic"),
        )
    )
    top_terms_df = totals_df.orderBy(F.desc("both"), "hash").limit(max_terms)
    hashes, total_counts, toxic_counts = _collect_sorted_columns(
        top_terms_df, "hash", "both", "toxic"
    )
    counts = np.pad(
        np.stack([total_counts - toxic_counts, toxic_counts]), ((0, 0), (0, 1))
    )
    class_totals = counts.sum(axis=1) + 1
    class_priors = (class_totals / class_totals.sum()).astype(np.float32)
    return Lexicon(
        HashIndex(hashes.view(np.uint64)), counts.astype(np.float32), class_priors
    )


def _make_leave_one_out_scorer(
    model: ToxicityModel, class_id: int
) -> Callable[[pa.Array], Fields]:
    def compute_evidence(strings: pa.Array) -> Fields:
        _, terms, scores = score_terms(model.lexicon, strings, leave_out=class_id)
        return {"evidence": score_passages(model, scores, terms.offsets)[1]}

    return compute_evidence


def _collect_sorted_columns(df: DataFrame, *column_names: str) -> list[np.ndarray]:
    """Collect columns of a bounded DataFrame to the driver, sorting rows so that sums don't depend on partitioning."""
    table = (
        df.select(*column_names)
        .toArrow()
        .sort_by([(name, "ascending") for name in column_names])
    )
    return [column.to_numpy() for column in table.columns]
