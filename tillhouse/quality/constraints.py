"""Checks for constraints that a database would normally enforce: keys, required columns and value ranges.

Every check reports each constraint it covers, even if there are no violations or the table is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.actions import run_concurrently
from tillhouse.functions.keys import is_complete
from tillhouse.functions.measures import money_sum, total
from tillhouse.model import (
    CUSTOMERS,
    DIMENSIONS,
    FACT_DIMENSIONS,
    NARROW_LENGTHS,
    NARROW_RATING,
    PETS,
    SALE_FIELDS,
    SALES,
    STREAM_KEYED_DIMENSIONS,
    Dimension,
)
from tillhouse.operators.dimensions import select_attributes
from tillhouse.operators.frames import create_small_dataframe, alias_columns, union_all
from tillhouse.sources.stores import TableSource

FOREIGN_KEYS = (*[(SALES, dim) for dim in FACT_DIMENSIONS], (PETS, CUSTOMERS))


class ConstraintViolation(Exception):
    """Raised when a stored star schema violates a unique or foreign key constraint."""


def count_orphans(star: TableSource) -> DataFrame:
    """Count the rows that reference a missing dimension row, for each foreign key.

    Child and parent ids are unioned and aggregated together, so all six keys share a single shuffle and
    skewed ids are partially aggregated within each task.
    """

    def tag_ids(df: DataFrame, fk_index: int, ref_count: int) -> DataFrame:
        return df.toDF("id").select(
            *alias_columns(
                foreign_key=F.lit(fk_index), id=F.col("id"), uses=F.lit(ref_count)
            )
        )

    # A placeholder with a null id and zero references guarantees a result row per key, even if its tables are empty.
    placeholder_rows = [(fk_index, None, 0) for fk_index in range(len(FOREIGN_KEYS))]
    id_dfs = [
        create_small_dataframe(
            star.spark, placeholder_rows, "foreign_key int, id bigint, uses int"
        )
    ]
    tables = {table: star.read(table) for table in (SALES, *DIMENSIONS)}
    for fk_index, (child, parent) in enumerate(FOREIGN_KEYS):
        id_dfs.append(
            tag_ids(tables[child].select(parent.id_column), fk_index, ref_count=1)
        )
        id_dfs.append(
            tag_ids(tables[parent].select(parent.id_column), fk_index, ref_count=0)
        )
    per_id = (
        union_all(id_dfs)
        .groupBy("foreign_key", "id")
        .agg(*alias_columns(rows=F.sum("uses"), known=F.min("uses") == 0))
    )

    foreign_key = F.col("foreign_key")
    row_count = F.col("rows")
    is_orphan = F.isnotnull("id") & ~F.col("known")
    measures = alias_columns(
        child_table=F.lit([child.name for child, _ in FOREIGN_KEYS])[foreign_key],
        child_column=F.lit([parent.id_column for _, parent in FOREIGN_KEYS])[
            foreign_key
        ],
        child_rows=total(row_count),
        null_rows=total(F.when(F.isnull("id"), row_count)),
        orphan_rows=total(F.when(is_orphan, row_count)),
        orphan_ids=F.count_if(is_orphan),
        passed=F.count_if(is_orphan) == 0,
    )
    return per_id.groupBy(foreign_key).agg(*measures).drop("foreign_key")


def _check_uniqueness(
    star: TableSource, dim: Dimension, key_kind: str, key_columns: Sequence[str]
) -> DataFrame:
    row_count = F.col("count")
    has_complete_key = is_complete(key_columns)
    is_duplicate = has_complete_key & (row_count > 1)
    measures = alias_columns(
        table_name=F.lit(dim.name),
        key_kind=F.lit(key_kind),
        total_rows=total(row_count),
        null_key_rows=total(F.when(~has_complete_key, row_count)),
        duplicate_keys=F.count_if(is_duplicate),
        surplus_rows=total(F.when(is_duplicate, row_count - 1)),
        passed=F.count_if(is_duplicate) == 0,
    )
    return star.read(dim).groupBy(*key_columns).count().agg(*measures)


def check_natural_key_uniqueness(star: TableSource) -> DataFrame:
    return union_all(
        _check_uniqueness(star, dim, "natural", dim.natural_key) for dim in DIMENSIONS
    )


def check_stream_key_uniqueness(star: TableSource) -> DataFrame:
    """Check whether the dimensions are already unique on the narrower keys that a streaming job uses."""
    return union_all(
        _check_uniqueness(star, dim, "stream", dim.stream_key)
        for dim in STREAM_KEYED_DIMENSIONS
    )


def validate_key_constraints(star: TableSource) -> None:
    """Raise ``ConstraintViolation`` if the star schema has duplicate natural keys or orphaned foreign keys."""
    results = run_concurrently(
        star.spark,
        [
            lambda: count_orphans(star).collect(),
            lambda: check_natural_key_uniqueness(star).collect(),
        ],
    )
    failed_checks = [row.asDict() for rows in results for row in rows if not row.passed]
    if failed_checks:
        raise ConstraintViolation(failed_checks)


def count_key_conflicts(staged: DataFrame) -> DataFrame:
    """Count the non-null natural keys staged with conflicting attribute values, for each dimension."""

    def count_conflicts(dim: Dimension) -> DataFrame:
        has_conflict = F.col("variants") > 1
        return (
            select_attributes(staged, dim)
            .filter(is_complete(dim.natural_key))
            .groupBy(*dim.attributes)
            .count()
            .groupBy(*dim.natural_key)
            .agg(*alias_columns(variants=F.count("*"), rows=F.sum("count")))
            .agg(
                *alias_columns(
                    dimension=F.lit(dim.entity),
                    complete_keys=F.count("*"),
                    conflicting_keys=F.count_if(has_conflict),
                    surplus_variants=total(F.col("variants") - 1),
                    affected_rows=total(F.when(has_conflict, F.col("rows"))),
                )
            )
        )

    return union_all(map(count_conflicts, FACT_DIMENSIONS))


def _aggregate_per_column(
    df: DataFrame, measures_by_column: dict[str, dict[str, Column]]
) -> DataFrame:
    """Compute the aggregates for all columns in one pass and return one row per column."""
    structs = [
        F.struct(*alias_columns(column_name=F.lit(name), **measures))
        for name, measures in measures_by_column.items()
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def count_missing_values(staged: DataFrame) -> DataFrame:
    """Count nulls and empty strings per column. Only nulls in a required column fail the check."""
    measures_by_column = {
        field.name: {
            "required": F.lit(field.required),
            "null_count": F.count("*") - F.count(field.name),
            "empty_count": (
                F.count_if(F.col(field.name) == "")
                if field.is_text
                else F.lit(0).cast("bigint")
            ),
        }
        for field in SALE_FIELDS
    }
    passed = ~F.col("required") | (F.col("null_count") == 0)
    return _aggregate_per_column(staged, measures_by_column).withColumn(
        "passed", passed
    )


def count_length_violations(staged: DataFrame) -> DataFrame:
    """Count the values in each length-limited string column that are too long for its narrowest target column."""
    limits = {
        field.name: field.length for field in SALE_FIELDS if field.length
    } | NARROW_LENGTHS
    measures_by_column = {
        name: {
            "length_limit": F.lit(limit),
            "max_length": F.max(name),
            "too_long": F.count_if(F.col(name) > limit),
        }
        for name, limit in limits.items()
    }
    lengths = staged.select(*[F.length(name).alias(name) for name in limits])
    return _aggregate_per_column(lengths, measures_by_column).withColumn(
        "passed", F.col("too_long") == 0
    )


def _rating_overflows() -> Column:
    rating = F.col("product_rating")
    limit = 10 ** (NARROW_RATING.precision - NARROW_RATING.scale)
    return (rating >= limit) | (rating <= -limit)


def find_rating_overflows(staged: DataFrame) -> DataFrame:
    """Return products whose rating overflows the constrained star schema's decimal type, with affected sales and revenue."""
    return (
        staged.filter(_rating_overflows())
        .groupBy("product_name", "product_brand", "product_rating")
        .agg(
            *alias_columns(
                staged_rows=F.count("*"), revenue=money_sum("sale_total_price")
            )
        )
    )


def first_violated_column() -> Column:
    """Return the name of a staged row's first column that violates a constraint, or null if the row is valid."""
    null_checks = [
        F.when(F.isnull(field.name), field.name)
        for field in SALE_FIELDS
        if field.required
    ]
    return F.coalesce(*null_checks, F.when(_rating_overflows(), "product_rating"))
