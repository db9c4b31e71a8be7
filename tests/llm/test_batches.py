"""Tests for the size of text batches passed to Python UDFs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillhouse.llm.batches import BATCH_BYTES, BATCH_BYTES_CONF_KEY, make_batch_udf

ROW_BYTES = 100_000


@pytest.mark.parametrize(
    "settings, limit", [({}, BATCH_BYTES), ({BATCH_BYTES_CONF_KEY: "1m"}, 2**20)]
)
def test_batch_size_respects_default_or_configured_limit(
    spark, configure, settings, limit
):
    configure(settings)
    batch_bytes_udf = make_batch_udf(
        lambda texts: np.full(len(texts), texts.nbytes), "long", slice_bytes=None
    )
    texts_df = spark.range(200, numPartitions=1).select(
        F.lpad("id", ROW_BYTES, "x").alias("text")
    )
    sizes = [size for size, in texts_df.select(batch_bytes_udf("text")).collect()]
    assert len(sizes) == 200 and max(sizes) == pytest.approx(limit, abs=2 * ROW_BYTES)
