"""Generate ids without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace
from tillhouse.operators.frames import create_small_dataframe, alias_columns


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id in a table, or 0 if it is empty."""
    return df.agg(F.max(id_column)).first()[0] or 0


def with_new_ids(df: DataFrame, id_column: str, above: int = 0) -> DataFrame:
    """Prepend a column of unique ids greater than ``above`` in a single pass. The ids may have gaps.

    The ids are stable only once written, so other tables must read them from the written output.
    """
    return df.select(
        (F.monotonically_increasing_id() + (above + 1)).alias(id_column), "*"
    )


def assign_dense_ids(
    df: DataFrame,
    id_column: str,
    scratch: ScratchSpace,
    above: int = 0,
    order_by: Sequence[str] = (),
) -> NumberedRows:
    """Prepend a column of consecutive ids starting at ``above + 1``, ordered by ``order_by`` if given.

    Rows are numbered within each partition and materialized, then offset using per-partition counts. Both
    passes read the same materialized rows, so a recomputed task cannot duplicate or skip an id.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    tag_columns = alias_columns(
        _task=F.spark_partition_id(), _tag=F.monotonically_increasing_id()
    )
    tagged_df = scratch.table(ordered_df.select("*", *tag_columns))
    partitions = sorted(
        tagged_df.groupBy("_task")
        .agg(*alias_columns(first_tag=F.min("_tag"), size=F.count("*")))
        .collect()
    )
    start_ids = accumulate(
        (partition.size for partition in partitions), initial=above + 1
    )
    offsets = [
        (partition["_task"], start_id - partition.first_tag)
        for partition, start_id in zip(partitions, start_ids)
    ]
    joined_df = tagged_df.join(
        create_small_dataframe(df.sparkSession, offsets, "_task int, _shift bigint"),
        "_task",
    )
    numbered_df = joined_df.select(
        (F.col("_tag") + F.col("_shift")).alias(id_column), *df.columns
    )
    return NumberedRows(numbered_df, sum(partition.size for partition in partitions))
