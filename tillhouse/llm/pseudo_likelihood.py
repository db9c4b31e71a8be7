"""Score documents by masked pseudo-likelihood (Salazar et al., ACL 2020).

Each token is masked in turn and predicted from its left and right context, and the log-probabilities are summed. The
prediction is factored by class (Goodman, ICASSP 2001): a window network gives the probability of the token's class,
and corpus counts give its probability within that class. The most frequent tokens each have their own class and the
rest are binned by frequency, so every token in the corpus has its own probability, regardless of vocabulary size.

The network trains on every token of the corpus by iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace, materialize_result
from tillhouse.llm.arrays import HashIndex, reduce_rows, to_list_array
from tillhouse.llm.batches import (
    Fields,
    add_text_features,
    clean_text,
    count_hashes,
    iter_slices,
)
from tillhouse.llm.texts import TextBuffer
from tillhouse.llm.window_network import (
    NetworkShape,
    WindowNetwork,
    build_context_windows,
)
from tillhouse.operators.frames import alias_columns

# Values summed across tasks are quantised to multiples of this step, so the result is independent of summation order.
_QUANTISATION_STEP = 2.0**-20


class Vocabulary(NamedTuple):
    """The input symbol, class and within-class log-probability of each common token.

    The last entry of each array represents all rare tokens and uses the probability of a token seen once.
    """

    index: HashIndex
    symbols: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray


class MaskedLanguageModel(NamedTuple):
    """A fitted model. ``rare_counts`` holds the ``count`` by ``hash`` of rare tokens seen more than once and stays distributed."""

    vocabulary: Vocabulary
    shape: NetworkShape
    parameters: np.ndarray
    rare_counts: DataFrame


def fit_masked_model(
    documents: DataFrame,
    shape: NetworkShape = NetworkShape(),
    rounds: int = 3,
    common_share: float = 1e-6,
    seed: int = 0,
) -> MaskedLanguageModel:
    """Count all tokens in the corpus, then train the network for one epoch.

    Texts are hash-partitioned into ``rounds`` shards. For each shard, every task trains a replica of the network, and
    the replicas are averaged, weighted by token count. A token is common, and sent to every task, if it makes up at
    least ``common_share`` of the corpus. There are therefore at most ``1 / common_share`` common tokens, and no rare
    token is a hot key.
    """
    counts = materialize_result(
        count_hashes(documents, lambda strings: hash_tokens(strings)[0]), "token-counts"
    )
    total_tokens = counts.agg(F.sum("count")).first()[0] or 0
    is_common = F.col("count") >= total_tokens * common_share
    common_tokens = (
        counts.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("hash", "ascending")])
    )
    vocabulary, log_priors = build_vocabulary(
        common_tokens["hash"].to_numpy(),
        common_tokens["count"].to_numpy(),
        total_tokens,
        shape,
    )

    parameters = WindowNetwork.untrained(shape, log_priors, seed).parameters
    texts = documents.select(clean_text("text").alias("text"))
    for shard in range(rounds):
        in_shard = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(rounds)) == shard
        parameters = _train_and_average(
            texts.filter(in_shard), vocabulary, shape, parameters
        )
    return MaskedLanguageModel(
        vocabulary, shape, parameters, counts.filter(~is_common & (F.col("count") > 1))
    )


def score_documents(documents: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` (in nats) and ``pseudo_perplexity`` for every input row.

    Perplexity is per token. It is high for text unlike the corpus and low for formulaic text, such as runs of
    symbols, so filters should check both tails.

    Texts are never truncated, and each row is scored independently of its id and of other rows, so duplicates get the
    same score. Null or empty texts have no tokens, a log-likelihood of 0 and a null perplexity. Out-of-vocabulary
    tokens are treated as seen once. Other columns are not read.
    """
    vocabulary, shape, parameters, rare_counts = model

    def score_batch(strings: pa.Array) -> Fields:
        hashes, offsets = hash_tokens(strings)
        token_ids = vocabulary.index.find(hashes)
        class_log_probs = WindowNetwork(shape, parameters).log_probabilities(
            *_build_examples(vocabulary, shape, token_ids, offsets)
        )
        rare_positions = np.flatnonzero(token_ids == len(vocabulary.classes) - 1)
        return {
            "n_tokens": np.diff(offsets),
            "as_if_once": reduce_rows(
                np.add,
                class_log_probs + vocabulary.log_shares[token_ids],
                offsets,
                np.float64,
            ),
            "rare": to_list_array(
                hashes[rare_positions].view(np.int64),
                np.searchsorted(rare_positions, offsets),
            ),
        }

    with ScratchSpace(documents.sparkSession) as scratch:
        texts = documents.select("doc_id", "text")
        scored = add_text_features(
            texts, score_batch, "n_tokens long, as_if_once double, rare array<long>"
        )
        scores = scratch.table(
            scored.drop("text").withColumn("row", F.monotonically_increasing_id())
        )
        rare_tokens = scores.select("row", F.explode("rare").alias("hash")).join(
            rare_counts, "hash"
        )
        corrections = rare_tokens.groupBy("row").agg(
            F.sum(F.round(F.log("count") / _QUANTISATION_STEP).cast("long")).alias(
                "gain"
            )
        )
        log_likelihood = (
            F.col("as_if_once") + F.coalesce("gain", F.lit(0)) * _QUANTISATION_STEP
        )
        metrics = alias_columns(
            log_likelihood=log_likelihood,
            pseudo_perplexity=F.exp(F.try_divide(-log_likelihood, "n_tokens")),
        )
        return materialize_result(
            scores.join(corrections, "row", "left").select(
                "doc_id", "n_tokens", *metrics
            ),
            "pseudo-likelihoods",
        )


def hash_tokens(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBuffer(pc.utf8_lower(strings))
    tokens = texts.tokens()
    return texts.hashes(tokens), tokens.offsets


def build_vocabulary(
    hashes: np.ndarray, counts: np.ndarray, total_tokens: int, shape: NetworkShape
) -> tuple[Vocabulary, np.ndarray]:
    """Build the vocabulary and class log-priors from common tokens sorted by descending count.

    Each class gets an equal share of the token count not yet assigned to earlier classes. The last holds the rare tokens.
    """
    classes = np.full(len(counts) + 1, shape.classes - 1)
    cumulative_counts = np.append(0, np.cumsum(counts))
    start = 0
    for class_id in range(shape.classes - 1):
        target_count = (cumulative_counts[-1] - cumulative_counts[start]) / (
            shape.classes - 1 - class_id
        )
        end = min(
            np.searchsorted(cumulative_counts, cumulative_counts[start] + target_count),
            len(counts),
        )
        classes[start:end], start = class_id, end

    # Reserve one pseudo-count for out-of-vocabulary tokens.
    class_counts = np.bincount(
        classes,
        np.append(counts, total_tokens - cumulative_counts[-1] + 1),
        shape.classes,
    )
    log_shares = np.log(np.append(counts, 1) / class_counts[classes])
    # Symbol 0 marks the text boundary, followed by the class symbols and then as many token symbols as fit.
    token_symbols = 1 + shape.classes + np.arange(len(counts) + 1)
    has_token_symbol = (token_symbols < shape.symbols) & (classes < shape.classes - 1)
    symbols = np.where(has_token_symbol, token_symbols, 1 + classes)
    vocabulary = Vocabulary(
        HashIndex(hashes.view(np.uint64)), symbols, classes, log_shares
    )
    return vocabulary, np.log(np.maximum(class_counts / class_counts.sum(), 1e-12))


def _build_examples(
    vocabulary: Vocabulary,
    shape: NetworkShape,
    token_ids: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    return (
        build_context_windows(
            vocabulary.symbols[token_ids], offsets, shape.radius, edge=0
        ),
        vocabulary.classes[token_ids],
    )


def _train_and_average(
    texts: DataFrame,
    vocabulary: Vocabulary,
    shape: NetworkShape,
    initial_params: np.ndarray,
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(shape, initial_params.copy())
        n_tokens = 0
        for batch in batches:
            for strings in iter_slices(batch["text"]):
                hashes, offsets = hash_tokens(strings)
                network.train(
                    *_build_examples(
                        vocabulary, shape, vocabulary.index.find(hashes), offsets
                    )
                )
                n_tokens += len(hashes)
        if n_tokens:
            deltas = np.rint(
                (network.parameters - initial_params).astype(np.float64)
                / _QUANTISATION_STEP
            )
            weights = np.full(len(initial_params), n_tokens)
            yield pa.record_batch(
                {
                    "place": np.arange(len(initial_params)),
                    "move": deltas * n_tokens,
                    "tokens": weights,
                }
            )

    updates = texts.mapInArrow(train_partition, "place long, move double, tokens long")
    mean_deltas = (
        updates.groupBy("place")
        .agg((F.sum("move") / F.sum("tokens") * _QUANTISATION_STEP).alias("move"))
        .toArrow()
    )
    averaged_params = initial_params.copy()
    averaged_params[mean_deltas["place"].to_numpy()] += mean_deltas["move"].to_numpy()
    return averaged_params
