"""Repair unique key and foreign key violations in a warehouse.

Dimension rows with the same non-null natural key, or with identical attributes, are merged into the row with the
smallest id. Fact and pet foreign keys are remapped to that row, and orphaned facts and pets are quarantined.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.actions import run_concurrently
from tillhouse.folders import ScratchSpace
from tillhouse.functions.keys import is_complete
from tillhouse.model import (
    BIGINT,
    CUSTOMERS,
    FACT_DIMENSIONS,
    PETS,
    SALES,
    TEXT,
    Dimension,
    Table,
    schema_of,
)
from tillhouse.operators.frames import alias_columns, union_all
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.quality.constraints import validate_key_constraints
from tillhouse.sources.stores import TableSource, Store

QUARANTINE_TABLES = {
    table: Table(f"quarantined_{table.name}", table.schema, table.id_column)
    for table in (PETS, SALES)
}
REPAIRS = Table(
    "repairs",
    schema_of(
        table_name=TEXT,
        row_id=BIGINT,
        action=TEXT,
        merged_into=BIGINT,
        new_customer_id=BIGINT,
    ),
    "row_id",
)


def repair_warehouse(warehouse: TableSource, target: Store) -> None:
    """Write and validate a repaired copy, with two quarantine tables and a ``repairs`` log of removed or changed rows."""
    spark = warehouse.spark
    with ScratchSpace(spark) as scratch:

        def mark_repairs(
            table: Table, parents: Mapping[Dimension, DataFrame]
        ) -> DataFrame:
            df = _remap_foreign_keys(warehouse.read(table), parents)
            return scratch.table(
                _mark_duplicates(df, table, scratch)
                if isinstance(table, Dimension)
                else df
            )

        marked = dict(
            zip(
                FACT_DIMENSIONS,
                run_concurrently(
                    spark, [partial(mark_repairs, dim, {}) for dim in FACT_DIMENSIONS]
                ),
            )
        )
        child_tasks = [
            partial(mark_repairs, PETS, {CUSTOMERS: marked[CUSTOMERS]}),
            partial(mark_repairs, SALES, dict(marked)),
        ]
        marked[PETS], marked[SALES] = run_concurrently(spark, child_tasks)

        outputs = {
            table: df.filter("action IS NULL OR action = 'repointed'")
            for table, df in marked.items()
        }
        outputs |= {
            quarantine: marked[table].filter("action = 'quarantined'")
            for table, quarantine in QUARANTINE_TABLES.items()
        }
        outputs[REPAIRS] = union_all(
            _build_repair_log(df, table) for table, df in marked.items()
        )
        run_concurrently(
            spark,
            [
                partial(target.create, table, df.to(table.schema))
                for table, df in outputs.items()
            ],
        )
    validate_key_constraints(target)


def _remap_foreign_keys(
    df: DataFrame, parents: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Remap foreign keys to the surviving parent ids and add an ``action`` column. Orphans keep all their original ids."""
    if not parents:
        return df.withColumn("action", F.lit(None).cast(TEXT))

    def any_true(conditions: list[Column]) -> Column:
        return F.array_contains(F.array(*conditions), True)

    new_id_columns = {dim.id_column: f"new_{dim.id_column}" for dim in parents}
    id_lookups = [
        Lookup(
            parent.select(old, F.coalesce("merged_into", old).alias(new)), [old], "left"
        )
        for parent, (old, new) in zip(parents.values(), new_id_columns.items())
    ]
    is_orphan = any_true(
        [F.isnotnull(old) & F.isnull(new) for old, new in new_id_columns.items()]
    )
    is_remapped = any_true(
        [F.col(old) != F.col(new) for old, new in new_id_columns.items()]
    )
    resolved_ids = {
        old: F.when(is_orphan, F.col(old)).otherwise(F.col(new))
        for old, new in new_id_columns.items()
    }
    action = F.when(is_orphan, "quarantined").when(is_remapped, "repointed")
    return (
        look_up(df, *id_lookups)
        .withColumns({"action": action, **resolved_ids})
        .select(*df.columns, "action")
    )


def _mark_duplicates(df: DataFrame, dim: Dimension, scratch: ScratchSpace) -> DataFrame:
    """Mark duplicates as merged in ``action`` and set ``merged_into`` to the smallest id in their group."""
    fallback_key = F.when(
        ~is_complete(dim.natural_key),
        F.struct(*[c for c in dim.attributes if c not in dim.natural_key]),
    )
    keyed_df = df.withColumn(
        "identity", F.struct(*dim.natural_key, fallback_key.alias("others"))
    )
    is_valid = ~F.col("action").eqNullSafe("quarantined")
    key_counts = (
        keyed_df.filter(is_valid)
        .groupBy("identity")
        .agg(*alias_columns(oldest=F.min(dim.id_column), rows=F.count("*")))
    )
    duplicate_keys = scratch.table(key_counts.filter("rows > 1").drop("rows"))
    merged_into = F.nullif("oldest", dim.id_column)
    action = F.when(merged_into.isNotNull(), "merged").otherwise(F.col("action"))
    joined_df = look_up(keyed_df, Lookup(duplicate_keys, ["identity"], "left"))
    return joined_df.withColumns({"merged_into": merged_into, "action": action}).drop(
        "identity", "oldest"
    )


def _build_repair_log(marked_df: DataFrame, table: Table) -> DataFrame:
    log_columns = {"table_name": F.lit(table.name), "row_id": F.col(table.id_column)}
    if table in QUARANTINE_TABLES:
        log_columns["new_customer_id"] = F.when(
            F.col("action") == "repointed", F.col(CUSTOMERS.id_column)
        )
    return (
        marked_df.filter(F.isnotnull("action"))
        .withColumns(log_columns)
        .to(REPAIRS.schema)
    )
