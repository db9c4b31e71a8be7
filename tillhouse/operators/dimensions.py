"""Build dimension rows from staged sales, with unique constraint semantics on the natural key."""

from __future__ import annotations

import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace
from tillhouse.functions.keys import hash_key, is_complete
from tillhouse.model import CUSTOMERS, PETS, Dimension
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.operators.numbering import get_max_id, with_new_ids


def select_attributes(
    staged_df: DataFrame, dim: Dimension, attributes: Iterable[str] | None = None
) -> DataFrame:
    """Select the given attributes (all by default) from staged rows, using the dimension's column names."""
    names = list(attributes or dim.attributes)
    return staged_df.select(*dim.staged(names)).toDF(*names)


def with_staged_names(rows: DataFrame, dim: Dimension) -> DataFrame:
    """Select a dimension's id and attributes, renaming the attributes to their staging column names."""
    return rows.select(dim.id_column, *dim.attributes).toDF(
        dim.id_column, *dim.staged(dim.attributes)
    )


def count_variants(staged_df: DataFrame, dim: Dimension) -> DataFrame:
    """Return each distinct combination of a dimension's attributes with its row ``count``."""
    return select_attributes(staged_df, dim).groupBy(*dim.attributes).count()


def deduplicate_by_natural_key(
    candidates_df: DataFrame, dim: Dimension, nulls_equal: bool = False
) -> DataFrame:
    """Keep the most frequent variant of each natural key, breaking ties deterministically by smallest value.

    As with a SQL unique constraint, a key containing a null never conflicts and keeps all its variants,
    unless ``nulls_equal`` is set.
    """
    non_key_cols = [name for name in dim.attributes if name not in dim.natural_key]
    null_key_grouping = (
        []
        if nulls_equal
        else [
            F.when(~is_complete(dim.natural_key), F.struct(*non_key_cols)).alias(
                "_variant"
            )
        ]
    )
    most_frequent = F.min(F.struct(-F.col("count"), *non_key_cols)).alias("_winner")
    deduplicated_df = candidates_df.groupBy(*dim.natural_key, *null_key_grouping).agg(
        most_frequent
    )
    return deduplicated_df.select(*dim.natural_key, "_winner.*").select(*dim.attributes)


def assign_surrogate_keys(rows: DataFrame, dim: Dimension, above: int = 0) -> DataFrame:
    """Assign surrogate keys greater than ``above``. Sorting first makes them independent of input row order."""
    return with_new_ids(
        rows.sortWithinPartitions(*dim.attributes), dim.id_column, above
    )


def find_new_rows(
    existing_df: DataFrame,
    candidates_df: DataFrame,
    dim: Dimension,
    nulls_equal: bool = False,
) -> DataFrame:
    """Return a row for each new natural key. See ``deduplicate_by_natural_key`` for ``nulls_equal``."""
    equals = Column.eqNullSafe if nulls_equal else operator.eq
    join_conditions = [
        equals(F.col(f"offered.{name}"), F.col(f"stored.{name}"))
        for name in dim.natural_key
    ]
    existing_keys_df = existing_df.select(*dim.natural_key).distinct().alias("stored")
    return (
        deduplicate_by_natural_key(candidates_df, dim, nulls_equal)
        .alias("offered")
        .join(existing_keys_df, join_conditions, "left_anti")
    )


def insert_new_rows(
    existing_df: DataFrame, candidates_df: DataFrame, dim: Dimension
) -> DataFrame:
    """Return the existing rows plus a row for each new natural key, flagged by ``is_new``."""
    new_df = assign_surrogate_keys(
        find_new_rows(existing_df, candidates_df, dim),
        dim,
        above=get_max_id(existing_df, dim.id_column),
    )
    return existing_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )


def build_match_key_lookup(rows: DataFrame, dim: Dimension) -> Lookup:
    """Build a lookup from a staged sale's match key to all matching dimension ids. Nulls never match."""
    join_key = dim.staged(dim.match_key)
    return Lookup(
        rows.select(dim.id_column, *dim.match_key).toDF(dim.id_column, *join_key),
        join_key,
        many_per_key=True,
    )


def by_natural_key(rows: DataFrame, dim: Dimension) -> Lookup:
    """Build a null-safe lookup from a staged sale's full natural key to its dimension id."""
    join_key = dim.staged(dim.natural_key)
    return Lookup(
        rows.select(dim.id_column, *dim.natural_key).toDF(dim.id_column, *join_key),
        join_key,
        nulls_match=True,
    )


def resolve_pet_owners(
    staged_df: DataFrame, owner_lookup: Lookup, scratch: ScratchSpace
) -> DataFrame:
    """Return the distinct staged pets with their owner ids, looked up once per pet rather than per sale."""
    pet_cols = [
        name for name in PETS.staged(PETS.attributes) if name != CUSTOMERS.id_column
    ]
    return look_up(
        staged_df.select(*owner_lookup.key, *pet_cols).distinct(),
        owner_lookup,
        scratch=scratch,
    )


def hash_keys(staged_df: DataFrame, dim: Dimension) -> DataFrame:
    """Return the hash and row count of each staged natural key, aggregating first to hash each key only once."""
    key_counts_df = (
        select_attributes(staged_df, dim, dim.natural_key)
        .groupBy(*dim.natural_key)
        .count()
    )
    return key_counts_df.select(
        *alias_columns(
            dimension=F.lit(dim.entity),
            hash_key=hash_key(dim.natural_key),
            staged_rows=F.col("count"),
        )
    )
