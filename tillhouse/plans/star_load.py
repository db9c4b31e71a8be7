"""Initial load of an empty star schema from staged sales, plus jobs that also import files or refresh the marts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.actions import run_concurrently
from tillhouse.folders import ScratchSpace
from tillhouse.marts.delivery import Delivery, refresh_marts
from tillhouse.model import (
    CUSTOMERS,
    FACT_DIMENSIONS,
    PETS,
    SALE_COLUMNS,
    SALES,
    STAGING,
    TEXT,
    Dimension,
    Table,
    sale_types,
    schema_of,
)
from tillhouse.operators.dimensions import (
    build_match_key_lookup,
    assign_surrogate_keys,
    deduplicate_by_natural_key,
    resolve_pet_owners,
    count_variants,
)
from tillhouse.operators.facts import number_facts, resolve_facts
from tillhouse.operators.numbering import assign_dense_ids
from tillhouse.plans.csv_import import import_folder
from tillhouse.quality import constraints
from tillhouse.sinks.targets import Target
from tillhouse.sources.stores import ParquetStore, TableSource, Store

QUARANTINE = Table(
    "quarantined_sales",
    schema_of(**sale_types(SALE_COLUMNS), violated_column=TEXT),
    "id",
)


def load_star(
    staged: DataFrame,
    star: Store,
    unique_customers: bool = False,
    loaded_at: datetime | None = None,
    dense_ids: bool = False,
) -> None:
    """Write the six dimensions and the fact table, resolving foreign keys against the stored dimensions.

    A sale produces one fact row per combination of dimension rows with its match keys: none if a key contains a
    null, several if products or customers share a key. ``tillhouse.quality.audits`` measures the dropped rows
    and the join fan-out, and ``tillhouse.plans.incremental`` avoids both.

    Customers get one row per postal code unless ``unique_customers`` is set. ``loaded_at`` is written to
    every row as ``created_at``. Surrogate keys are sparse by default; ``dense_ids`` makes them consecutive from 1,
    as required for 32-bit id columns, at the cost of writing each table twice.
    """

    def write_table(table: Table, df: DataFrame) -> None:
        if loaded_at:
            df = df.withColumn("created_at", F.lit(loaded_at))
        with ScratchSpace(star.spark) as scratch:
            if dense_ids:
                df = assign_dense_ids(
                    df.drop(table.id_column), table.id_column, scratch
                ).rows
            star.create(table, df)

    def write_dimension(dim: Dimension) -> None:
        variants = count_variants(staged, dim)
        deduplicate = dim is not CUSTOMERS or unique_customers
        write_table(
            dim,
            assign_surrogate_keys(
                (
                    deduplicate_by_natural_key(variants, dim)
                    if deduplicate
                    else variants.drop("count")
                ),
                dim,
            ),
        )

    def write_pets() -> None:
        with ScratchSpace(star.spark) as scratch:
            pets = resolve_pet_owners(
                staged, build_match_key_lookup(star.read(CUSTOMERS), CUSTOMERS), scratch
            )
            write_table(
                PETS,
                assign_surrogate_keys(
                    deduplicate_by_natural_key(count_variants(pets, PETS), PETS), PETS
                ),
            )

    def write_facts() -> None:
        write_table(SALES, number_facts(resolve_facts(staged, star.read)))

    run_concurrently(
        star.spark, [partial(write_dimension, dim) for dim in FACT_DIMENSIONS]
    )
    run_concurrently(star.spark, [write_pets, write_facts])


def load_constrained_star(
    staged: DataFrame, star: Store, dense_ids: bool = False
) -> None:
    """Load a star schema that satisfies its not-null, unique and foreign key constraints, then validate the keys.

    Sales that violate a column constraint are written to ``quarantined_sales`` instead of failing the load.
    """
    checked_df = staged.withColumn(
        "violated_column", constraints.first_violated_column()
    )
    has_violation = F.col("violated_column").isNotNull()
    load = partial(
        load_star,
        unique_customers=True,
        loaded_at=datetime.now(timezone.utc),
        dense_ids=dense_ids,
    )
    run_concurrently(
        star.spark,
        [
            partial(star.create, QUARANTINE, checked_df.filter(has_violation)),
            partial(load, checked_df.filter(~has_violation), star),
        ],
    )
    constraints.validate_key_constraints(star)


def load_star_from_files(
    landing_dir: str, staging: ParquetStore, star: Store, dense_ids: bool = False
) -> None:
    """Import a landing directory into the staging table and load a constrained star schema from it."""
    import_folder(landing_dir, staging)
    load_constrained_star(staging.read(STAGING), star, dense_ids)


def load_star_and_marts(
    source: TableSource,
    star: Store,
    targets: Mapping[str, Target],
    load_date: date | None = None,
    dense_ids: bool = False,
) -> list[Delivery]:
    """Load a star schema and refresh the marts from its stored tables. If the load fails, no mart is modified."""
    load_star(source.read(STAGING), star, dense_ids=dense_ids)
    return refresh_marts(star, targets, load_date)
