"""Helpers for reading text and id columns and adding columns to a caller's DataFrame."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import with_struct_evaluated_once


def clean_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def has_duplicates(df: DataFrame, column: str) -> bool:
    """Return whether ``column`` has duplicate values, treating nulls as equal. No other column is read."""
    return (
        not df.select(F.col(column).alias("value"))
        .groupBy("value")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def unused_column_name(existing_names: Iterable[str]) -> str:
    """Return a column name that does not collide with ``existing_names``."""
    return "_" * (1 + max(map(len, existing_names)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row. Columns with the same names are replaced."""
    field_names = df.select(struct).schema[0].dataType.names
    temp_column = unused_column_name([*df.columns, *field_names])
    return with_struct_evaluated_once(
        df.withColumn(temp_column, struct).drop(*field_names), F.col(temp_column)
    ).drop(temp_column)
