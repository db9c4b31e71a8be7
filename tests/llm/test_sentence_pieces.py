"""Tests for BPE encoding and decoding against the sentencepiece library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    prose,
    add_conflicting_columns,
)
from tillhouse.llm.merges import BpeEncoder
from tillhouse.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SentencePieceCodec,
    decode_ids,
    encode_documents,
    encode_text,
)
from tillhouse.operators.frames import create_small_dataframe


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)),
        add_bos=True,
        add_eos=True,
    )


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec()


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text("the ing▁\n.=-", max_size=90) | st.text("ano", min_size=30),
        min_size=1,
    )
)
def test_round_trip_matches_sentencepiece(codec, library, texts):
    result = codec.round_trip(pa.array(texts))
    assert result["ids"].to_pylist() == library.encode(texts)
    assert result["decoded"].to_pylist() == library.decode(library.encode(texts))


def test_tied_pairs_merge_left_to_right(codec, library):
    texts = [
        f"{padding}{char * length}{padding}"
        for char in " -a"
        for length in range(70)
        for padding in ("", "x")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_raises_on_sentencepiece_mismatch(codec, monkeypatch):
    monkeypatch.setattr(
        BpeEncoder,
        "_merge_side_by_side",
        lambda self, symbols, starts, lengths: lengths,
    )
    with pytest.raises(ValueError, match="differently"):
        codec.encode(pa.array(["unmerged"]))


def test_encodes_edge_case_and_long_documents(spark, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1),
        prose(1),
        prose(2, 100_000),
        "".join(random.Random(0).choices("ent", k=50_000)),
    ]
    encoded_df = encode_documents(
        add_conflicting_columns(documents(spark, texts), "ids", "lossless"), codec
    )
    assert get_executed_plan(encoded_df).count("ArrowEvalPython") == 1
    rows_by_id = collect_by_id(encoded_df)
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "")
        assert rows_by_id[doc_id][-3:] == (ids, len(ids), "▁" not in (text or ""))
    assert encode_documents(documents(spark, []), codec).collect() == []


def test_decode_inverts_encode_and_tolerates_invalid_ids(spark, codec, library):
    df = documents(spark, [" Olé,\n🙂 "])
    assert (
        df.select(decode_ids(encode_text("text", codec), codec)).first()[0]
        == " Olé,\n🙂 "
    )
    df = create_small_dataframe(
        spark, [(None,), ([],), ([-1, None, 10**6],), ([200],)], "ids array<int>"
    )
    expected = ["", "", library.decode([0, 0, 0]), "\ufffd"]
    assert [row[0] for row in df.select(decode_ids("ids", codec)).collect()] == expected
