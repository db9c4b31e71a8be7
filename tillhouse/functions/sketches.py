"""Mergeable sketches for approximate distinct counts.

Theta sketches are exact up to their capacity and accurate to about 1% beyond it. The estimate depends only on
the set of values, not on duplicates, order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOG2_ENTRIES = 14
_MERGE_SALT_BUCKETS = 256


def distinct_sketch(column: str) -> Column:
    """Build a sketch of the non-null values. They are hashed first because sketches ignore empty strings."""
    return F.theta_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _LOG2_ENTRIES
    )


def merge_sketches(sketch_col: str) -> Column:
    return F.theta_union_agg(sketch_col, _LOG2_ENTRIES)


def estimate_distinct_count(sketch_col: str) -> Column:
    """Estimate the distinct count from the union of a group's sketches."""
    return F.theta_sketch_estimate(merge_sketches(sketch_col))


def sketch_merge_salt() -> Column:
    """Return a salt key for merging sketches in two stages, so that no task receives one from every partition."""
    return (F.spark_partition_id() % _MERGE_SALT_BUCKETS).alias("merge_group")
