"""Incrementally load a delivery into an existing warehouse, producing exactly one fact per staged row.

Rows are matched on their full natural keys with null-safe equality, so no sale is dropped or duplicated.
Each table stores a delivery's rows once, under the delivery's name. Loads are therefore idempotent: a resumed
or repeated job writes only what is still missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.actions import run_concurrently
from tillhouse.folders import ScratchSpace
from tillhouse.model import (
    CUSTOMERS,
    DIMENSIONS,
    FACT_DIMENSIONS,
    PETS,
    SALES,
    Dimension,
    Table,
)
from tillhouse.operators.dimensions import (
    by_natural_key,
    assign_surrogate_keys,
    deduplicate_by_natural_key,
    resolve_pet_owners,
    count_variants,
)
from tillhouse.operators.facts import number_facts, resolve_facts
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.numbering import get_max_id
from tillhouse.sources.stores import ParquetStore

_REPORT_COLUMNS = "table_name string, rows_before bigint, rows_added bigint, rows_after bigint, old_rows_used bigint"


def load_delivery(
    staged: DataFrame, warehouse: ParquetStore, delivery: str
) -> DataFrame:
    """Insert new rows into the six dimensions, append the facts, and report the rows added and reused per table."""
    spark = warehouse.spark
    with ScratchSpace(spark) as scratch:
        dim_ids = extend_dimensions(
            staged, warehouse, FACT_DIMENSIONS, delivery, scratch
        )

        def extend_pets() -> DataFrame:
            pets_df = resolve_pet_owners(
                staged, by_natural_key(dim_ids[CUSTOMERS], CUSTOMERS), scratch
            )
            return _extend_dimension(pets_df, warehouse, PETS, delivery, scratch)

        def append_facts() -> None:
            max_id = get_max_id(warehouse.read(SALES), SALES.id_column)
            facts_df = resolve_facts(staged, dim_ids.get, by_natural_key)
            warehouse.appended(SALES).append(
                delivery, number_facts(facts_df, above=max_id)
            )

        dim_ids[PETS], _ = run_concurrently(spark, [extend_pets, append_facts])

        def build_report_row(table: Table) -> tuple:
            total = warehouse.read(table).count()
            added = warehouse.appended(table).read([delivery]).count()
            return (
                table.name,
                total - added,
                added,
                total,
                dim_ids[table].count() - added if table in dim_ids else 0,
            )

        report_rows = run_concurrently(
            spark, [partial(build_report_row, table) for table in (*DIMENSIONS, SALES)]
        )
    return create_small_dataframe(spark, report_rows, _REPORT_COLUMNS)


def extend_dimensions(
    staged: DataFrame,
    warehouse: ParquetStore,
    dims: Sequence[Dimension],
    delivery: str,
    scratch: ScratchSpace,
) -> dict[Dimension, DataFrame]:
    """Insert new natural keys into each dimension and return the surrogate key of every staged natural key."""
    tasks = [
        partial(_extend_dimension, staged, warehouse, dim, delivery, scratch)
        for dim in dims
    ]
    return dict(zip(dims, run_concurrently(warehouse.spark, tasks)))


def _extend_dimension(
    staged: DataFrame,
    warehouse: ParquetStore,
    dim: Dimension,
    delivery: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Insert new rows into a dimension. Return ids for this delivery only, so facts never join the full table."""
    existing_df = warehouse.read(dim)
    natural_key = F.struct(*dim.natural_key)
    existing_ids_df = existing_df.groupBy(natural_key.alias("_key")).agg(
        F.min(dim.id_column).alias("_stored_id")
    )
    staged_keys_df = deduplicate_by_natural_key(
        count_variants(staged, dim), dim, nulls_equal=True
    ).withColumn("_key", natural_key)
    joined_df = staged_keys_df.join(existing_ids_df, "_key", "left").drop("_key")
    numbered_df = assign_surrogate_keys(
        joined_df, dim, above=get_max_id(existing_df, dim.id_column)
    )
    resolved_df = scratch.table(
        numbered_df.withColumn(dim.id_column, F.coalesce("_stored_id", dim.id_column))
    )
    warehouse.appended(dim).append(
        delivery, resolved_df.filter(F.col("_stored_id").isNull())
    )
    return resolved_df
