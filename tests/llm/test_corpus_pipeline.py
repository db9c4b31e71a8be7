"""Tests for the pipeline and built-in queries on a small synthetic corpus with known cases."""

import struct
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    get_executed_plan,
    prose,
    add_conflicting_columns,
)
from tests.llm.test_quality_classifier import junk
from tests.llm.test_toxicity import abusive
from tillhouse.llm import queries
from tillhouse.llm.sentence_pieces import SentencePieceCodec
from tillhouse.operators.frames import create_small_dataframe

TOXIC = range(60)
POOR = range(60, 120)
CLEAN = range(120, 400)
COPIES = range(400, 420)
TEXTS = [
    *map(abusive, TOXIC),
    *map(junk, POOR),
    *map(prose, CLEAN),
    *(f"{prose(doc_id - 200)} kaka" for doc_id in COPIES),
]


def write_tables(output_dir, num_rows):
    ids = range(len(TEXTS))
    labels = {
        "toxic": [int(doc_id in TOXIC) for doc_id in ids],
        "quality": [int(doc_id not in POOR) for doc_id in ids],
    }
    tables = {
        "documents": {"text": TEXTS, "source": [f"s{doc_id % 3}" for doc_id in ids]},
        "labels": labels,
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table({"doc_id": ids} | columns)[:num_rows],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("corpus"), len(TEXTS))


def test_each_stage_processes_previous_stage_output(spark, folder, scratch):
    edge_cases = [(500 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    edge_cases += [
        (None, prose(900), "s0"),
        (120, TEXTS[120], "s0"),
        (600, prose(901, 30_000), "s2"),
    ]
    df = queries.read_table(spark, folder, "documents")
    df = add_conflicting_columns(
        df.union(create_small_dataframe(spark, edge_cases, df.schema.toDDL())),
        "score",
        "predicted",
        "kept",
        "ids",
    )
    columns, id_counts = df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = scratch.table(stage(spark, df, folder))
        id_counts.append(
            Counter(
                row.doc_id
                for row in df.filter("doc_id < 500").select("doc_id").collect()
            )
        )

    assert [set(ids) for ids in id_counts[:2]] == [
        {*POOR, *CLEAN, *COPIES},
        {*CLEAN, *COPIES},
    ]
    assert id_counts[2] == Counter(CLEAN)
    assert (
        id_counts[3] == id_counts[4]
        and id_counts[3].keys() <= set(CLEAN)
        and max(id_counts[3].values()) == 2
    )
    assert df.filter("n_tokens != size(ids)").isEmpty()
    # SentencePiece decodes its whitespace marker (U+2581) as a space, so texts containing it don't round-trip.
    assert collect_by_id(df.filter("NOT lossless")).keys() == {
        doc_id for doc_id, text, _ in edge_cases if "▁" in (text or "")
    }


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, 0))
    assert (
        result_df.columns == ["doc_id", "source", "ids", "n_tokens", "lossless"]
        and result_df.isEmpty()
    )


@pytest.mark.parametrize(
    "query, folds, fold, positives",
    [
        (queries.quality_scores, 3, 1, {*TOXIC, *CLEAN, *COPIES}),
        (queries.toxic_passages, 5, 0, set(TOXIC)),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, folder, tmp_path, query, folds, fold, positives
):
    predictions = collect_by_id(query(spark, folder))
    held_out = [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in range(len(TEXTS))
    ]
    assert [predictions[doc_id].held_out for doc_id in range(len(TEXTS))] == held_out
    assert {doc_id for doc_id, row in predictions.items() if row.predicted} == positives

    labels_path = f"{write_tables(tmp_path, len(TEXTS))}/labels.parquet"
    pq.write_table(
        pq.read_table(labels_path).filter(
            [not is_held_out for is_held_out in held_out]
        ),
        labels_path,
    )
    assert collect_by_id(query(spark, str(tmp_path))) == predictions


def test_digests_match_token_ids_and_decoded_text(spark, folder):
    digests_df = queries.piece_digests(spark, folder)
    assert get_executed_plan(digests_df).count("ArrowEvalPython") == 1
    digests_by_id = collect_by_id(digests_df)
    for doc_id, (text, token_ids) in enumerate(
        zip(TEXTS, SentencePieceCodec().encode(pa.array(TEXTS)).to_pylist())
    ):
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        assert digests_by_id[doc_id][1:] == (
            len(token_ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
