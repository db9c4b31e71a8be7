"""Stores that read and write whole tables by name."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse import folders
from tillhouse.model import Table
from tillhouse.operators.frames import union_all
from tillhouse.sinks.tables import AppendOnlyTable


class TableSource(Protocol):
    """A source that tables can be read from."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame: ...


class Store(TableSource, Protocol):
    """A source that also supports creating tables."""

    def create(self, table: Table, df: DataFrame) -> None:
        """Write a table's initial data; fail rather than append to or overwrite existing rows."""


@dataclass(frozen=True)
class ParquetStore:
    """A directory of Parquet tables.

    A table's initial data is the Parquet file or directory ``<table>.parquet``. Later appends are stored
    alongside it in ``<table>.parts``. With a ``base``, reads also include the rows of that source, which
    is neither copied nor modified.
    """

    spark: SparkSession
    folder: str
    base: TableSource | None = None

    def read(self, table: Table) -> DataFrame:
        dfs = [self.base.read(table)] if self.base else []
        appended_table = self.appended(table)
        if appended_table.parts:
            dfs.append(appended_table.read())
        path = self._first_content(table)
        if not dfs or folders.exists(self.spark, path):
            dfs.append(
                self.spark.read.schema(table.schema).parquet(folders.escape_glob(path))
            )
        return union_all(dfs)

    def create(self, table: Table, df: DataFrame) -> None:
        df.write.parquet(self._first_content(table))

    def appended(self, table: Table) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.folder}/{table.name}.parts", table.schema
        )

    def _first_content(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"
