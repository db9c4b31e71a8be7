"""Assign rows to numbered partitions of bounded size, each containing rows from a single group."""

from __future__ import annotations

import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_small_dataframe

PARTITION_COLUMN = "_partition"


class PartitionLayout(NamedTuple):
    """A partitioning scheme in which ``shares`` maps each ``group`` value to a contiguous range of partition ids."""

    group: Column
    shares: DataFrame
    partitions: int

    def number(self, df: DataFrame) -> DataFrame:
        """Add ``PARTITION_COLUMN``, derived from each row's group and hash. Unknown groups go to partition 0."""
        joined_df = df.join(
            F.broadcast(self.shares), self.group.eqNullSafe(F.col("_group")), "left"
        )
        partition_id = F.col("_first") + F.pmod(
            F.xxhash64(*df.columns), "_length"
        ).cast("int")
        return joined_df.select(
            *df.columns, F.coalesce(partition_id, F.lit(0)).alias(PARTITION_COLUMN)
        )

    def place(self, tagged_df: DataFrame) -> DataFrame:
        """Repartition by ``PARTITION_COLUMN``. Co-partitioned tables join without a shuffle if the key includes it."""
        return tagged_df.repartitionById(self.partitions, F.col(PARTITION_COLUMN))


def plan_partition_layout(
    df: DataFrame, group: Column, rows_per_partition: int
) -> PartitionLayout:
    """Allocate enough partitions to each group to keep them near or below ``rows_per_partition`` rows.

    One count per group is collected to the driver, so ``group`` should have low cardinality, such as a month.
    """
    counts_df = df.groupBy(group.alias("_group")).count()
    partition_counts = {
        value: math.ceil(count / rows_per_partition)
        for value, count in counts_df.collect()
    }
    ranges = list(
        zip(
            partition_counts,
            accumulate(partition_counts.values(), initial=0),
            partition_counts.values(),
        )
    )
    schema = f"_group {counts_df.schema['_group'].dataType.simpleString()}, _first int, _length int"
    return PartitionLayout(
        group,
        create_small_dataframe(df.sparkSession, ranges, schema),
        max(1, sum(partition_counts.values())),
    )
