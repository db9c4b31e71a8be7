"""Predefined queries over a directory containing the ``documents``, ``labels`` and ``embeddings`` Parquet tables."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.folders import escape_glob
from tillhouse.llm.arrays import from_lists
from tillhouse.llm.batches import Fields, make_batch_udf
from tillhouse.llm.columns import with_struct_fields
from tillhouse.llm.embedding_dedup import find_embedding_duplicates
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.minhash import MinHashSettings, find_near_duplicates
from tillhouse.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from tillhouse.llm.pseudo_likelihood import fit_masked_model, score_documents
from tillhouse.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tillhouse.llm.repetition import check_repetition
from tillhouse.llm.sentence_pieces import SentencePieceCodec, round_trip
from tillhouse.llm.texts import get_string_buffers
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

# The number of folds and the index of the fold held out from training.
_QUALITY_FOLD = (3, 1)
_TOXICITY_FOLD = (5, 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, holding out one third."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(*_QUALITY_FOLD))
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, holding out one fifth."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(*_TOXICITY_FOLD)
    )
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def plan_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs per source."""
    return mix_sources(
        documents, assign_cyclic_weights(documents, (3, 1, 2)), budget=1.5, max_epochs=2
    )


def pseudo_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    documents = read_table(spark, sf_dir, "documents")
    return score_documents(documents, fit_masked_model(documents))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out."""
    scored = score_quality(
        read_table(spark, sf_dir, "documents"), train_quality_model(spark, sf_dir)
    )
    return scored.select(
        "doc_id", _is_held_out(*_QUALITY_FOLD).alias("held_out"), "score", "predicted"
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licences, with the position and text of each notice."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "licenses", "notices"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document."""
    return plan_training_mix(read_table(spark, sf_dir, "documents")).documents


def toxic_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, its toxic passages and whether its label was held out."""
    scored = score_toxicity(
        read_table(spark, sf_dir, "documents"), train_toxicity_model(spark, sf_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out(*_TOXICITY_FOLD).alias("held_out"),
        "score",
        "predicted",
        "passages",
    )


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    digests_udf = make_batch_udf(
        _round_trip_digests,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        slice_bytes=None,
    )
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_struct_fields(
        documents, digests_udf(round_trip("text", SentencePieceCodec()))
    ).drop("text")


def minhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with a word-bigram Jaccard similarity of at least 0.8, and flag one per group to keep."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), MinHashSettings(shingle_words=2)
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.93, and flag one per group to keep."""
    return find_embedding_duplicates(
        read_table(spark, sf_dir, "embeddings"), threshold=0.93
    )


def repetition_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filters."""
    return check_repetition(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).drop("text")


def _is_held_out(n_folds: int, held_out_fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(held_out_fold)


def _round_trip_digests(round_trips: pa.StructArray) -> Fields:
    token_ids, offsets = from_lists(round_trips.field("ids"))
    return {
        "n_tokens": np.diff(offsets),
        "ids_sha256": _sha256(token_ids.astype("<u4"), offsets),
        "decoded_sha256": _sha256(*get_string_buffers(round_trips.field("decoded"))),
    }


def _sha256(values: np.ndarray, offsets: np.ndarray) -> list[str]:
    return [
        hashlib.sha256(values[start:end]).hexdigest()
        for start, end in pairwise(offsets)
    ]
