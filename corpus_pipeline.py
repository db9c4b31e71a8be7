"""Turn raw documents into training tokens: filter by toxicity and quality, deduplicate, mix sources and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED --py-files tillhouse.zip corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory with ``documents.parquet`` and ``labels.parquet``, which are used to train both classifiers.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import materialize_result
from tillhouse.llm.minhash import MinHashSettings, drop_near_duplicates
from tillhouse.llm.mixing import apply_mix
from tillhouse.llm.quality_classifier import predict_quality
from tillhouse.llm.queries import (
    train_quality_model,
    read_table,
    train_toxicity_model,
    plan_training_mix,
)
from tillhouse.llm.sentence_pieces import SentencePieceCodec, encode_documents
from tillhouse.llm.toxicity import toxicity_struct
from tillhouse.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows flagged by the toxicity model. Null and empty texts are never flagged."""
    return docs.filter(
        toxicity_struct("text", train_toxicity_model(spark, sf_dir))["predicted"] == 0
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows rejected by the quality classifier. Null text is scored as an empty string."""
    return docs.filter(
        predict_quality("text", train_quality_model(spark, sf_dir))["predicted"] == 1
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Rows with no words or a null ID are always kept."""
    return drop_near_duplicates(docs, MinHashSettings(shingle_words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return rows in training mix order, once for each time they are sampled. Rows with no words are dropped."""
    return apply_mix(docs, plan_training_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and ``lossless``, overwriting any columns with those names."""
    return encode_documents(docs, SentencePieceCodec()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_poor),
    ("minhash_near_dedup", drop_duplicates),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
