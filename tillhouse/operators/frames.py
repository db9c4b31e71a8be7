"""Small helpers for building DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame, such as a status report, via Arrow so that Spark knows its size."""
    schema = StructType.fromDDL(columns)
    if not rows:
        return empty(spark, schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=schema.names), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column by its keyword, for ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def with_struct_evaluated_once(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once per row.

    Predicate pushdown through a projection duplicates every expression the filter references. Such a filter
    can't be pushed through a generator, so the fields are produced by a single-row generator.
    """
    return df.select("*", F.inline(F.array(struct)))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns, evaluating each only once per row."""
    return with_struct_evaluated_once(df, F.struct(*alias_columns(**columns)))
