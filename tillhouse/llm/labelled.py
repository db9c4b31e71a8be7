"""Sample labelled training data for text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace
from tillhouse.llm.columns import clean_text


def sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the distinct ``text`` and ``label`` pairs of up to ``max_rows`` labelled documents, sampled by id hash.

    A document counts as labelled if ``labels`` assigns its ``doc_id`` either 0 or 1, but not both. Sampling shuffles
    ids rather than text, and the size limit lets the sample be broadcast when joining back to the documents.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    eligible_labels = label_ranges.filter("label = highest").join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = (
        eligible_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select("doc_id", "label")
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return scratch.table(
        texts.select(clean_text("text").alias("text"), "label").distinct()
    )
