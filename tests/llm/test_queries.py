"""Tests for the built-in queries on the sample tables against brute-force reference SQL."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_definition, values
from tillhouse.llm import queries


def test_minhash_groups_match_exact_comparison(spark, data_dir):
    groups_df = queries.minhash_groups(spark, data_dir)
    assert_matches_definition(groups_df, "minhash_groups", data_dir)
    assert values(groups_df, "kept").keys() == {(True,), (False,)}


def test_quantised_embedding_groups_match_exact_comparison(spark, data_dir, tmp_path):
    # Create three noisy copies of each vector, with cosine similarities on both sides of the threshold.
    table = pa.concat_tables([pq.read_table(f"{data_dir}/embeddings.parquet")] * 3)
    vectors = np.array(table["embedding"].to_pylist(), np.float32)
    vectors += np.random.default_rng(0).normal(0, 0.27 * vectors.std(), vectors.shape)
    noisy_table = pa.table(
        {
            "vec_id": range(len(table)),
            "embedding": list(vectors),
            "label": table["label"],
        }
    )
    pq.write_table(noisy_table, tmp_path / "embeddings.parquet")

    groups_df = queries.embedding_groups(spark, str(tmp_path))
    assert_matches_definition(groups_df, "embedding_groups", tmp_path)
    assert values(groups_df, "kept").keys() == {(True,), (False,)}


def test_suffix_array_counts_match_window_enumeration(spark, data_dir):
    counts_df = queries.repetition_rules(spark, data_dir).drop(
        "kept", "covered_fraction", "longest_repeat", "repeats"
    )
    assert_matches_definition(counts_df, "repetition_counts", data_dir)


def test_mix_meets_source_targets_to_nearest_word(spark, data_dir):
    mix_df = queries.source_mix(spark, data_dir)
    assert_matches_definition(mix_df.drop("taken", "source"), "mix_targets", data_dir)
    source_totals = (
        mix_df.groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    )
    assert all(abs(row.taken - row.target) <= 0.5 for row in source_totals)
    assert mix_df.filter("taken NOT BETWEEN 0 AND 2 * size").isEmpty()


@pytest.mark.parametrize("query", [queries.pseudo_likelihood, queries.license_notices])
def test_returns_one_row_per_document_with_equal_results_for_duplicates(
    spark, small_data_dir, query
):
    texts = dict(
        queries.read_table(spark, small_data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    results = query(spark, small_data_dir).collect()
    results_by_text = {}
    assert sorted(row.doc_id for row in results) == sorted(texts)
    assert all(
        results_by_text.setdefault(texts[row.doc_id], row[1:]) == row[1:]
        for row in results
    )
    assert len(results_by_text) < len(texts)
