"""Run NumPy code over a text column in size-bounded slices.

Spark holds several off-heap copies of each batch that it sends to Python. To limit memory use,
``spark.sql.execution.arrow.maxBytesPerBatch`` is lowered to a few slices unless the session sets it explicitly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from tillhouse.llm.columns import clean_text, with_struct_fields

# Intermediate arrays are dozens of times larger than their slice, so keep slices small for CPU cache locality.
SLICE_BYTES = 2**19
BATCH_BYTES = 12 * SLICE_BYTES
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_ROW = 128
_MAX_BUFFERED_HASHES = 2**22

Fields = Mapping[str, np.ndarray | pa.Array | list]


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``target_size`` bytes for strings, or items for lists. A row is never split."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = np.cumsum(sizes.astype(np.int64) + _BYTES_PER_ROW) // target_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    ):
        yield values[start:end]


def make_batch_udf(
    func: Callable[[pa.Array], Fields | pa.Array | np.ndarray],
    return_type: str,
    slice_bytes: int | None = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Wrap ``func`` as an Arrow UDF. For a struct return type, ``func`` returns a mapping of field names to values.

    Spark runs nested calls to these UDFs in one Python worker, so intermediate results never leave that worker.
    """
    _limit_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in (
                iter_slices(batch, slice_bytes) if slice_bytes else [batch]
            ):
                yield _to_arrow(func(batch_slice), arrow_type)

    return F.arrow_udf(process_batches, spark_type)


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. It is not restored, because Spark reads it at execution time."""
    spark.conf.set(
        BATCH_BYTES_CONF_KEY, spark.conf.get(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    )


def _to_arrow(
    values: Fields | pa.Array | np.ndarray | list, dtype: pa.DataType
) -> pa.Array:
    if isinstance(values, Mapping):
        return pa.StructArray.from_arrays(
            [_to_arrow(values[f.name], f.type) for f in dtype], fields=list(dtype)
        )
    return (
        pa.array(values, dtype) if isinstance(values, list) else pa.array(values)
    ).cast(dtype)


def add_text_features(
    documents_df: DataFrame, func: Callable[[pa.Array], Fields], return_type: str
) -> DataFrame:
    """Append the columns that ``func`` derives from ``text``, without a shuffle."""
    return with_struct_fields(
        documents_df, make_batch_udf(func, return_type)(clean_text("text"))
    )


def count_hashes(
    documents_df: DataFrame, hash_func: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the ``count`` of each ``hash`` derived from ``text``. Tasks pre-aggregate before the shuffle."""

    def aggregate_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch({"hash": hashes.view(np.int64), "count": counts})

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for strings in iter_slices(batch[0]):
                buffer.append(hash_func(strings))
                if sum(map(len, buffer)) >= _MAX_BUFFERED_HASHES:
                    yield aggregate_buffer(buffer)
                    buffer = []
        if buffer:
            yield aggregate_buffer(buffer)

    _limit_batch_size(documents_df.sparkSession)
    counts_df = documents_df.select(clean_text("text").alias("text")).mapInArrow(
        pre_aggregate, "hash long, count long"
    )
    return counts_df.groupBy("hash").agg(F.sum("count").alias("count"))
