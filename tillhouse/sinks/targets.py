"""Output targets for marts and reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    IntegralType,
    StructField,
    StructType,
)

from tillhouse.folders import escape_glob
from tillhouse.model import Table
from tillhouse.sinks.tables import KeyedTable
from tillhouse.sources.database import Database


@dataclass(frozen=True, kw_only=True)
class TableLayout:
    """The storage layout of an output table: schema, key, sort order and load date column."""

    name: str
    columns: str
    key: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    date_column: str = "created_date"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField(self.date_column, DateType())])

    def stamp(self, df: DataFrame, load_date: date | None = None) -> DataFrame:
        """Add the load date (today by default) and cast to the stored schema."""
        return df.withColumn(self.date_column, F.lit(load_date or date.today())).to(
            self.stored_schema
        )


class Target(Protocol):
    """A sink that writes rows prepared by ``TableLayout.stamp`` and reads them back."""

    def write(self, layout: TableLayout, df: DataFrame) -> None: ...

    def read(self, layout: TableLayout) -> DataFrame: ...


@dataclass(frozen=True)
class HistoryTarget:
    """Parquet tables that retain every load, partitioned by ``load_month`` and sorted within files."""

    spark: SparkSession
    folder: str

    def write(self, layout: TableLayout, df: DataFrame) -> None:
        load_month = F.year(layout.date_column) * 100 + F.month(layout.date_column)
        sorted_df = df.withColumn("load_month", load_month).sortWithinPartitions(
            "load_month", *layout.sort_by
        )
        sorted_df.write.mode("append").partitionBy("load_month").parquet(
            f"{self.folder}/{layout.name}"
        )

    def read(self, layout: TableLayout) -> DataFrame:
        schema = layout.stored_schema.add("load_month", IntegerType())
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.folder}/{layout.name}")
        )

    def row_counts(self) -> DataFrame:
        """Return the ``name`` and ``row_count`` of every non-empty table, using a single scan."""
        df = self.spark.read.schema("load_month int").parquet(
            escape_glob(self.folder), recursiveFileLookup=True
        )
        table_name = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-3))
        return df.groupBy(table_name.alias("name")).agg(F.count("*").alias("row_count"))


@dataclass(frozen=True)
class KeyedTarget:
    """Parquet tables that are upserted by key."""

    spark: SparkSession
    folder: str

    def write(self, layout: TableLayout, df: DataFrame) -> None:
        table = self._open(layout)
        table.put(table.next_version, df)

    def read(self, layout: TableLayout) -> DataFrame:
        return self._open(layout).read()

    def _open(self, layout: TableLayout) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{layout.name}", layout.stored_schema, layout.key
        )


@dataclass(frozen=True)
class DatabaseTarget:
    """Tables in a relational or columnar database, appended to over JDBC.

    With ``insert_only``, only inserts are issued, so the tables must exist and populate the load date themselves.
    """

    database: Database
    insert_only: bool = False

    def write(self, layout: TableLayout, df: DataFrame) -> None:
        if self.insert_only:
            self.database.insert(layout.name, df.drop(layout.date_column))
        else:
            self.database.append(layout.name, df)

    def read(self, layout: TableLayout) -> DataFrame:
        schema = layout.stored_schema
        integer_keys = (
            name
            for name in layout.key
            if isinstance(schema[name].dataType, IntegralType)
        )
        return self.database.read(Table(layout.name, schema, next(integer_keys, None)))


@dataclass(frozen=True)
class ConnectorTarget:
    """Any Spark data source, such as a wide-column store. ``{table}`` in an option value expands to the table name."""

    spark: SparkSession
    source_format: str
    options: Mapping[str, str] = field(repr=False)

    def write(self, layout: TableLayout, df: DataFrame) -> None:
        df.write.format(self.source_format).options(**self._options_for(layout)).mode(
            "append"
        ).save()

    def read(self, layout: TableLayout) -> DataFrame:
        df = (
            self.spark.read.format(self.source_format)
            .options(**self._options_for(layout))
            .load()
        )
        return df.to(layout.stored_schema)

    def _options_for(self, layout: TableLayout) -> dict[str, str]:
        return {
            option: value.replace("{table}", layout.name)
            for option, value in self.options.items()
        }
