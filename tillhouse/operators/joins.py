"""Skew-aware joins of a large table to its lookup tables, where one key may account for a third of the rows.

A table within Spark's broadcast threshold is joined directly. A larger one needs a shuffle, and adaptive query
execution doesn't reliably detect the skew: it measures compressed bytes, and the rows of a hot key compress so
well that their partition looks normal. Hot keys are therefore salted. Their rows are spread over a number of
salt buckets proportional to the key's frequency, and the matching rows are replicated to each bucket.

Hot keys are detected by sampling. The sample only affects which task processes a row, never the join result.

Columns added by one join are carried through every later shuffle, so joins that widen the rows run last. When a
partition layout is given, the rows are shuffled only once, before any join, and each partition receives one copy
of the lookup rows it references. This avoids key skew, so no sampling or salting is needed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampType,
)

from tillhouse.folders import ScratchSpace
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.layout import PARTITION_COLUMN, PartitionLayout
from tillhouse.operators.sizes import is_broadcastable, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_SALT_BUCKETS_PER_TASK = 8
# Limits the data collected and broadcast. Keys beyond this rank are too infrequent to need salting.
_MAX_HOT_KEYS = 50_000
# When ordering joins, a string or nested column counts as this many fixed-width columns.
_VARIABLE_WIDTH = 4
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


class Lookup(NamedTuple):
    """A lookup table and its join key columns. ``how`` is inner, left, left_semi or left_anti.

    ``many_per_key`` indicates that the lookup table of an inner join may itself have hot keys.
    """

    table: DataFrame
    key: Sequence[str]
    how: str = "inner"
    nulls_match: bool = False
    many_per_key: bool = False


def look_up(
    rows: DataFrame,
    *lookups: Lookup,
    scratch: ScratchSpace | None = None,
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Join ``rows``, which should contain only the required columns, to every lookup table.

    Sampling scans the rows a second time, and a ``layout`` rescans their keys once per lookup. If the rows are
    expensive to compute or may change between scans, pass ``scratch`` to materialize them.
    """
    if layout:
        rows = layout.number(rows)
        return _join_colocated(
            scratch.table(rows) if scratch else rows, lookups, layout
        )

    large_lookups = {
        index: lookup
        for index, lookup in enumerate(lookups)
        if not is_broadcastable(lookup.table)
    }
    if not large_lookups or is_broadcastable(rows):
        return reduce(_join_lookup, lookups, rows)

    rows = scratch.table(rows) if scratch else rows
    key_hashes = {
        index: _key_hash(lookup.key, rows) for index, lookup in large_lookups.items()
    }
    left_hot_keys = _find_hot_keys(rows, key_hashes)
    # The salt is deterministic so a retried task assigns the same buckets. The partition id spreads duplicate rows.
    rows = rows.withColumn("_lot", F.xxhash64(F.spark_partition_id(), *rows.columns))

    # Key columns can be pruned after their join, so broadcast joins run first unless they widen the rows.
    small_lookups = [
        lookup for index, lookup in enumerate(lookups) if index not in large_lookups
    ]
    rows = reduce(
        _join_lookup,
        [lookup for lookup in small_lookups if not _widens_rows(lookup)],
        rows,
    )
    for index, lookup in sorted(
        large_lookups.items(), key=lambda item: _join_order_key(item[1])
    ):
        lookup_df, salts = lookup.table, []
        if lookup.many_per_key and lookup.how == "inner":
            if right_hot_keys := _find_hot_keys(lookup_df, {index: key_hashes[index]}):
                salts.append(
                    _Salt("_table_slice", key_hashes[index], right_hot_keys[index])
                )
                lookup_df, rows = salts[-1].deal(
                    lookup_df, F.xxhash64(*lookup_df.columns)
                ), salts[-1].repeat(rows)
        if index in left_hot_keys:
            salts.append(_Salt("_row_slice", key_hashes[index], left_hot_keys[index]))
            rows, lookup_df = salts[-1].deal(rows, F.col("_lot")), salts[-1].repeat(
                lookup_df
            )
        salt_columns = [salt.column for salt in salts]
        rows = _join_lookup(
            rows, lookup._replace(table=lookup_df, key=[*lookup.key, *salt_columns])
        ).drop(*salt_columns)
    return reduce(_join_lookup, filter(_widens_rows, small_lookups), rows.drop("_lot"))


def _join_colocated(
    tagged_df: DataFrame, lookups: Sequence[Lookup], layout: PartitionLayout
) -> DataFrame:
    """Repartition rows by their partition id, and join each partition to a co-located copy of its lookup matches."""
    rows = layout.place(tagged_df)
    for lookup in sorted(
        lookups, key=lambda x: (is_broadcastable(x.table), _added_width(x))
    ):
        join_key = [*lookup.key, PARTITION_COLUMN]
        matched_df = _join_lookup(
            tagged_df.select(*join_key).distinct(), lookup._replace(how="inner")
        )
        rows = _join_lookup(
            rows, lookup._replace(table=layout.place(matched_df), key=join_key)
        )
    return rows.drop(PARTITION_COLUMN)


def _join_order_key(lookup: Lookup) -> tuple[int, int]:
    """Sort joins with the most key columns first and joins that may fan out last. Break ties by added width."""
    return len(lookup.key) if lookup.many_per_key else -len(lookup.key), _added_width(
        lookup
    )


def _widens_rows(lookup: Lookup) -> bool:
    return _added_width(lookup) > _estimate_width(
        lookup.table.schema[name] for name in lookup.key
    )


def _added_width(lookup: Lookup) -> int:
    fields = lookup.table.schema if lookup.how in ("inner", "left") else []
    return _estimate_width(field for field in fields if field.name not in lookup.key)


def _estimate_width(fields: Iterable[StructField]) -> int:
    return sum(
        1 if isinstance(field.dataType, _FIXED_WIDTH_TYPES) else _VARIABLE_WIDTH
        for field in fields
    )


def _join_lookup(rows: DataFrame, lookup: Lookup) -> DataFrame:
    if not lookup.nulls_match:
        return rows.join(lookup.table, list(lookup.key), lookup.how)
    key_aliases = {name: f"_their_{name}" for name in lookup.key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(
        lookup.table.withColumnsRenamed(key_aliases), conditions, lookup.how
    ).drop(*key_aliases.values())


def _key_hash(join_key: Sequence[str], rows: DataFrame) -> Column:
    """Hash the join key consistently on both sides, even if one side's column has a wider type."""
    return F.xxhash64(
        *[F.col(name).try_cast(rows.schema[name].dataType) for name in join_key]
    )


class _Salt(NamedTuple):
    """An extra join key column holding the salt bucket for hot keys, and 0 for all other keys."""

    column: str
    key_hash: Column
    hot_keys: DataFrame

    def deal(self, df: DataFrame, row_hash: Column) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        return self._add(df, F.pmod(row_hash, "_slices").cast("int"))

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        return self._add(df, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)))

    def _add(self, df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = df.withColumn("_key_hash", self.key_hash).join(
            F.broadcast(self.hot_keys), "_key_hash", "left"
        )
        return (
            joined_df.fillna({"_slices": 1})
            .withColumn(self.column, salt_expr)
            .drop("_key_hash", "_slices")
        )


def _find_hot_keys(
    rows: DataFrame, key_hashes: dict[int, Column]
) -> dict[int, DataFrame]:
    """Find each join's hot keys in one pass, returning their ``_key_hash`` and salt bucket count (``_slices``)."""
    spark = rows.sparkSession
    hash_by_lookup = F.map_from_arrays(
        F.lit(list(key_hashes)), F.array(*key_hashes.values())
    )
    sample_df = rows.sample(_SAMPLE_FRACTION, seed=0).select(
        F.explode(hash_by_lookup).alias("turn", "key_hash")
    )
    counts_df = sample_df.groupingSets(
        [[], ["turn", "key_hash"]], "turn", "key_hash"
    ).count()
    top_counts = counts_df.orderBy(F.desc("count"), F.asc_nulls_first("turn")).take(
        1 + _MAX_HOT_KEYS
    )
    if not top_counts:
        return {}

    sample_size = top_counts[0]["count"] / len(key_hashes)
    total_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    rows_per_bucket = max(1, sample_size / total_buckets)
    hot_keys = defaultdict(list)
    for index, key_hash, count in top_counts[1:]:
        if count > rows_per_bucket:
            hot_keys[index].append((key_hash, math.ceil(count / rows_per_bucket)))
    return {
        index: create_small_dataframe(spark, entries, "_key_hash bigint, _slices int")
        for index, entries in hot_keys.items()
    }
