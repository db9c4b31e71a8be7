"""Tests for task retries. Every task that reads the documents fails once, after emitting its last row."""

import pytest
from pyspark import TaskContext

from tests.llm.corpus import documents, prose
from tests.support import values
from tillhouse.llm.minhash import drop_near_duplicates
from tillhouse.llm.mixing import mix_sources, apply_mix
from tillhouse.operators.frames import create_small_dataframe

ORIGINAL_COUNT = 40


def inject_task_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture
def corpus(spark):
    texts = [
        f"{prose(seed)}{suffix}"
        for suffix in ("", "", " end")
        for seed in range(ORIGINAL_COUNT)
    ]
    return documents(spark, texts).selectExpr("*", "string(doc_id % 2) AS source")


def test_deduplication_keeps_only_originals_after_retry(corpus):
    assert values(drop_near_duplicates(inject_task_failure(corpus)), "doc_id") == {
        (doc_id,): 1 for doc_id in range(ORIGINAL_COUNT)
    }


def test_mix_preserves_rows_and_order_after_retry(spark, corpus):
    weights_df = create_small_dataframe(
        spark, [("0", 1.0), ("1", 3.0)], "source string, weight double"
    )
    baseline, retried = (
        apply_mix(df, mix_sources(df, weights_df, block_words=200)).collect()
        for df in (corpus, inject_task_failure(corpus))
    )
    assert retried == baseline and len(retried) == pytest.approx(
        3 * ORIGINAL_COUNT, abs=2
    )
