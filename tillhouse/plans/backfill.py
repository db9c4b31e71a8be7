"""Backfill the streaming star schema from the batch warehouse.

The streaming schema has narrower keys, so rows are deduplicated by stream key, keeping the latest. Across duplicates,
a customer gets the latest pet and a product the supplier of the first sale. Sale dates populate the time dimension.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.actions import run_concurrently
from tillhouse.folders import ScratchSpace
from tillhouse.functions.dates import calendar_columns
from tillhouse.functions.keys import is_complete
from tillhouse.model import (
    BIGINT,
    CUSTOMERS,
    PETS,
    PRODUCTS,
    SALES,
    STREAM_KEYED_DIMENSIONS,
    SUPPLIERS,
    TEXT,
    Dimension,
    Table,
    sale_types,
    schema_of,
)
from tillhouse.operators.dimensions import with_staged_names
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.sources.stores import TableSource, Store
from tillhouse.streaming.star import MEASURES, STREAM_DIMENSIONS

# Backfilled rows have no source message, so these tables omit the streaming schema's two sequence columns.
DIMENSION_TABLES = {
    dim.entity: Table(
        dim.name,
        StructType([c for c in dim.schema if not c.name.endswith("_seq")]),
        dim.id_column,
    )
    for dim in STREAM_DIMENSIONS
}
_IDS = {dim.id_column: BIGINT for dim in STREAM_DIMENSIONS}
FACTS = Table(
    "fact_sales", schema_of(sale_id=BIGINT, **_IDS, **sale_types(MEASURES)), "sale_id"
)
REJECTED_SALES = Table(
    "set_aside_sales",
    StructType([*SALES.schema, StructField("reason", TEXT)]),
    "sale_id",
)


def backfill(warehouse: TableSource, star: Store) -> None:
    """Write the five dimensions and the fact table. Rejected sales go to ``set_aside_sales`` with a reason."""
    spark = warehouse.spark
    sales_df = warehouse.read(SALES)
    with ScratchSpace(spark) as scratch:
        resolved_dfs = run_concurrently(
            spark,
            [
                partial(_resolve_surviving_ids, warehouse.read(dim), dim, scratch)
                for dim in STREAM_KEYED_DIMENSIONS
            ],
        )
        resolved_dims = dict(zip(STREAM_KEYED_DIMENSIONS, resolved_dfs))
        dim_dfs = {
            dim.entity: with_staged_names(
                df.filter(F.col("kept_id") == F.col(dim.id_column)), dim
            )
            for dim, df in resolved_dims.items()
        }

        pets_df = _select_child_per_parent(
            with_staged_names(warehouse.read(PETS), PETS),
            resolved_dims[CUSTOMERS],
            CUSTOMERS,
            F.max,
        )
        dim_dfs["customer"] = dim_dfs["customer"].join(
            pets_df, CUSTOMERS.id_column, "left"
        )
        first_sales_df = _select_child_per_parent(
            sales_df.select("sale_id", "product_id", "supplier_id"),
            resolved_dims[PRODUCTS],
            PRODUCTS,
            F.min,
        )
        supplier_lookup = Lookup(
            with_staged_names(warehouse.read(SUPPLIERS), SUPPLIERS),
            [SUPPLIERS.id_column],
            "left",
        )
        dim_dfs["product"] = dim_dfs["product"].join(
            look_up(first_sales_df, supplier_lookup, scratch=scratch),
            "product_id",
            "left",
        )
        dates_df = sales_df.select("sale_date").dropna().distinct()
        dim_dfs["time"] = dates_df.withColumns(
            {"time_id": F.unix_date("sale_date"), **calendar_columns("sale_date")}
        )
        tables = DIMENSION_TABLES.items()
        run_concurrently(
            spark,
            [
                partial(star.create, table, dim_dfs[entity].to(table.schema))
                for entity, table in tables
            ],
        )

        validated_df = scratch.table(_validate_sales(sales_df, resolved_dims))
        foreign_keys = {
            dim.id_column: F.col(f"{dim.entity}.kept_id") for dim in resolved_dims
        } | {"time_id": F.unix_date("sale_date")}
        measures = {
            "sale_quantity": F.col("quantity"),
            "sale_total_price": F.col("total_price"),
        }
        is_valid = F.col("reason") == ""
        outputs = {
            FACTS: validated_df.filter(is_valid).withColumns(foreign_keys | measures),
            REJECTED_SALES: validated_df.filter(~is_valid),
        }
        run_concurrently(
            spark,
            [
                partial(star.create, table, df.to(table.schema))
                for table, df in outputs.items()
            ],
        )


def describe_backfill(star: TableSource, *columns: str) -> DataFrame:
    """Return each fact with the requested columns from the fact table or its dimensions."""
    lookups = [
        Lookup(
            star.read(table).select(table.id_column, *dim_columns), [table.id_column]
        )
        for table in DIMENSION_TABLES.values()
        if (
            dim_columns := [
                name
                for name in columns
                if name in table.schema.names and name != table.id_column
            ]
        )
    ]
    return look_up(star.read(FACTS), *lookups).select(
        FACTS.id_column, *columns, *MEASURES
    )


def _resolve_surviving_ids(
    rows: DataFrame, dim: Dimension, scratch: ScratchSpace
) -> DataFrame:
    """Add ``has_key`` and ``kept_id``, the id of the latest row with the same complete stream key."""
    groups_df = rows.groupBy(*dim.stream_key).agg(
        *alias_columns(kept_id=F.max(dim.id_column), rows=F.count("*"))
    )
    duplicate_lookup = Lookup(
        scratch.table(groups_df.filter("rows > 1").drop("rows")), dim.stream_key, "left"
    )
    derived_columns = {
        "kept_id": F.coalesce("kept_id", dim.id_column),
        "has_key": is_complete(dim.stream_key),
    }
    return scratch.table(look_up(rows, duplicate_lookup).withColumns(derived_columns))


def _select_child_per_parent(
    child_df: DataFrame,
    parent_df: DataFrame,
    dim: Dimension,
    agg_func: Callable[..., Column],
) -> DataFrame:
    """Return the child with the min or max id for each surviving parent, pre-aggregating children before the join."""
    child_struct = F.struct(
        *[name for name in child_df.columns if name != dim.id_column]
    )
    per_parent_df = child_df.groupBy(dim.id_column).agg(
        agg_func(child_struct).alias("child")
    )
    per_survivor_df = (
        per_parent_df.join(parent_df, dim.id_column)
        .groupBy("kept_id")
        .agg(agg_func("child").alias("child"))
    )
    return per_survivor_df.select(F.col("kept_id").alias(dim.id_column), "child.*")


def _validate_sales(
    sales_df: DataFrame, resolved_dims: dict[Dimension, DataFrame]
) -> DataFrame:
    """Add a struct for each referenced dimension row and a ``reason`` listing all of a sale's validation errors."""
    lookups = []
    errors = [F.when(F.isnull("sale_date"), "no date")]
    for dim, rows in resolved_dims.items():
        lookup_df = rows.select(
            dim.id_column, F.struct("kept_id", "has_key").alias(dim.entity)
        )
        lookups.append(Lookup(lookup_df, [dim.id_column], "left"))
        missing_dim_error = F.when(F.isnull(dim.entity), f"no {dim.entity}")
        errors.append(
            missing_dim_error.when(
                ~F.col(f"{dim.entity}.has_key"), f"incomplete {dim.entity} key"
            )
        )
    return look_up(sales_df, *lookups).withColumn("reason", F.concat_ws(", ", *errors))
