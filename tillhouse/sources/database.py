"""Relational databases over JDBC: parallel reads, appends and upserts.

No single statement loads a whole table. Rows are written concurrently in slices of bounded size, each with its own
staging table and transaction.
"""

from __future__ import annotations

import hashlib
import logging
import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate
from threading import Lock
from typing import NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.actions import run_concurrently, with_retries
from tillhouse.folders import ScratchSpace, escape_glob
from tillhouse.model import INT, TEXT, Table, schema_of
from tillhouse.operators.frames import union_all
from tillhouse.session import is_local
from tillhouse.sources import statements
from tillhouse.sources.statements import Declaration

log = logging.getLogger(__name__)

URL_SETTING = "spark.tillhouse.jdbc.url"

# Tracks the committed slices of named loads. Each receipt is inserted in the same transaction as its slice.
_RECEIPTS = Declaration(
    "tillhouse_receipts",
    schema_of(load=TEXT, slice=INT, slices=INT),
    unique=("load", "slice"),
    widths={"load": 64},
)
_LEAST_SLICE_ROWS = 5_000
_MAX_SLICE_ROWS = 1_000_000
# SQLSTATE codes: the transaction rollback class, and Derby's code for a successful database shutdown.
_SQLSTATE_ROLLBACK_CLASS = "40"
_SQLSTATE_DERBY_SHUTDOWN = "08006"
_DDL_LOCK = Lock()

Result = TypeVar("Result")


class RetryableSliceError(Exception):
    """A slice failed with a staging row count mismatch or a lock conflict, and is safe to retry."""


class _Slice(NamedTuple):
    number: int
    out_of: int
    rows: DataFrame
    size: int


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` are Spark's JDBC options; ``numPartitions`` caps concurrent readers and writers.

    ``table_names`` maps logical table names to physical ones where they differ.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def connections(self) -> int:
        return int(
            {option.lower(): value for option, value in self.options.items()}.get(
                "numpartitions", 8
            )
        )

    def read(self, table: Table) -> DataFrame:
        """Read the whole table, range-partitioned across connections if it has a numeric or text id column."""
        name = self._name(table.name)
        column = table.id_column
        if column and table.schema[column].dataType == TEXT:
            ranges = statements.text_ranges(column, self._text_bounds(name, column))
            return self.spark.read.jdbc(
                self.url, name, predicates=ranges, properties=self._settings()
            ).to(table.schema)
        low, high = (
            self._select(f'SELECT MIN("{column}"), MAX("{column}") FROM {name}')[0]
            if column
            else (0, 0)
        )
        ranges = (
            {}
            if low == high
            else {
                "partitionColumn": f'"{column}"',
                "lowerBound": low,
                "upperBound": high,
            }
        )
        return self._load(dbtable=name, numPartitions=self.connections, **ranges).to(
            table.schema
        )

    def declare(self, table: Declaration) -> None:
        """Create a table with its key constraints if it does not exist."""
        references = {
            column: self._name(parent) for column, parent in table.references.items()
        }
        with _DDL_LOCK:
            try:
                self._select(f"SELECT 1 FROM {self._name(table.name)} WHERE 1 = 0")
            except Py4JJavaError:
                physical_table = replace(
                    table, name=self._name(table.name), references=references
                )
                self.execute(statements.create(self.url, physical_table))

    def create(self, table: Table, df: DataFrame) -> None:
        """Write the initial data to a table that is missing or empty."""
        self._save(df.limit(0), self._name(table.name))
        if self._count(self._name(table.name)):
            raise ValueError(f"Table {self._name(table.name)} already holds rows.")
        self.append(table.name, df)

    def append(self, name: str, df: DataFrame, load: str | None = None) -> None:
        """Append each row exactly once, even if tasks are retried. A missing table is created from ``df``'s schema.

        Given a ``load`` name, slices committed by an earlier call are skipped. An interrupted load can therefore
        be resumed, and rerunning a completed load adds nothing.
        """
        name, receipts = self._name(name), []
        self._save(df.limit(0), name)
        load_id = load and hashlib.sha256(f"{name} {load}".encode()).hexdigest()
        if load:
            self.declare(_RECEIPTS)
            receipts = self._select(
                f"""SELECT "slice", "slices" FROM {_RECEIPTS.name} WHERE "load" = '{load_id}'"""
            )
        committed_slices = {slice_no for slice_no, _ in receipts}
        num_slices = receipts[0][1] if receipts else None

        def insert_slice(staging_table: str, data_slice: _Slice) -> None:
            receipt_sql = (
                f"""INSERT INTO {_RECEIPTS.name} ("load", "slice", "slices") """
            )
            receipt_sql += (
                f"VALUES ('{load_id}', {data_slice.number}, {data_slice.out_of})"
            )
            self.execute(
                statements.insert(name, staging_table, df.columns),
                *[receipt_sql] * bool(load),
            )

        if len(committed_slices) != num_slices:
            self._through_stages(df, insert_slice, num_slices, skip=committed_slices)

    def insert(self, name: str, df: DataFrame) -> None:
        """Insert rows into an existing table, requiring only the INSERT privilege.

        Each task commits independently, so losing an executor just after its commit produces duplicate rows.
        """
        # Call Spark's JDBC writer directly: DataFrameWriter would first query the table and then try to create it.
        jvm = self.spark._jvm
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        settings = self._settings(
            dbtable=self._name(name), numPartitions=self.connections
        )
        options = jdbc.JdbcOptionsInWrite(jvm.PythonUtils.toScalaMap(settings))
        jdbc.JdbcUtils.saveTable(df._jdf, jvm.scala.Option.empty(), False, options)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        version: str | None = None,
        update: bool = True,
    ) -> None:
        """Upsert rows, one per key, into an existing table that is unique on ``key``.

        Matching rows are updated only if ``update`` is set. With a ``version`` column, only rows whose stored version
        is lower or null are updated, which makes upserts safe to apply in any order. They are always idempotent.
        """
        update_columns = [
            column for column in df.columns if update and column not in key
        ]

        def merge_slice(staging_table: str, _: _Slice) -> None:
            for sql in statements.upsert(
                self.url,
                self._name(name),
                df.schema,
                key,
                update_columns,
                version,
                staging_table,
            ):
                self.execute(sql)

        self._through_stages(df, merge_slice)

    def look_up(
        self, name: str, keys_df: DataFrame, id_column: str, scratch: ScratchSpace
    ) -> DataFrame:
        """Look up the row ids of distinct keys. The join runs in the database to avoid reading the whole table."""

        def fetch_ids(staging_table: str, _: _Slice) -> DataFrame:
            return scratch.table(
                self._load(
                    query=statements.look_up(
                        self._name(name), staging_table, keys_df.schema, id_column
                    )
                )
            )

        return union_all(self._through_stages(keys_df, fetch_ids))

    def execute(self, *sql: str) -> None:
        """Execute statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(len(sql) == 1)
            try:
                for statement in sql:
                    connection.createStatement().executeUpdate(statement)
                connection.setAutoCommit(True)
            except Py4JJavaError as error:
                if (error.java_exception.getSQLState() or "").startswith(
                    _SQLSTATE_ROLLBACK_CLASS
                ):
                    raise RetryableSliceError(
                        error.java_exception.getMessage()
                    ) from error
                raise
            finally:
                if not connection.isClosed() and not connection.getAutoCommit():
                    connection.rollback()

    def _through_stages(
        self,
        df: DataFrame,
        process_slice: Callable[[str, _Slice], Result],
        num_slices: int | None = None,
        skip: set[int] = frozenset(),
    ) -> list[Result]:
        """Hash-partition rows into slices, then load and process each in its own temporary staging table.

        If an executor is lost just after its commit, the retried task writes duplicates. A row count check detects
        this, and the slice is staged again.
        """

        def stage_and_process(data_slice: _Slice) -> Result:
            staging_table = f"stage_{uuid.uuid4().hex}"
            self._save(data_slice.rows.limit(0), staging_table, mode="errorifexists")
            try:
                self._save(data_slice.rows, staging_table)
                if (staged_count := self._count(staging_table)) != data_slice.size:
                    raise RetryableSliceError(
                        f"{data_slice.size} rows were sent to the database but {staged_count} arrived."
                    )
                return process_slice(staging_table, data_slice)
            finally:
                self._drop_stage(staging_table)

        with ScratchSpace(self.spark) as scratch:
            pending = [
                s
                for s in self._cut(scratch.table(df), num_slices, scratch)
                if s.number not in skip
            ]
            tasks = [
                partial(
                    with_retries,
                    partial(stage_and_process, s),
                    after=RetryableSliceError,
                )
                for s in pending
            ]
            return run_concurrently(self.spark, tasks, self.connections)

    def _drop_stage(self, staging_table: str) -> None:
        """Drop a staging table. Its slice may already be committed, so a lock conflict must not retry the slice."""
        try:
            with_retries(
                partial(self.execute, f"DROP TABLE {staging_table}"),
                after=RetryableSliceError,
            )
        except RetryableSliceError as error:
            log.warning("Stage table %s is left behind: %s", staging_table, error)

    def _cut(
        self, df: DataFrame, num_slices: int | None, scratch: ScratchSpace
    ) -> list[_Slice]:
        row_count = df.count()
        num_slices = num_slices or max(
            math.ceil(row_count / _MAX_SLICE_ROWS),
            min(row_count // _LEAST_SLICE_ROWS, self.connections),
            1,
        )
        if num_slices == 1:
            return [_Slice(0, 1, df, row_count)]
        sliced_df, path = (
            df.withColumn(
                "slice_no", F.pmod(F.xxhash64(*df.columns), F.lit(num_slices))
            ),
            scratch.new_path(),
        )
        sliced_df.hint("rebalance", "slice_no").write.partitionBy("slice_no").parquet(
            path
        )
        sliced_df = self.spark.read.schema(sliced_df.schema).parquet(escape_glob(path))
        sizes = dict(sliced_df.groupBy("slice_no").count().collect())
        slice_dfs = (
            sliced_df.filter(F.col("slice_no") == i).drop("slice_no")
            for i in range(num_slices)
        )
        return [
            _Slice(i, num_slices, slice_df, sizes.get(i, 0))
            for i, slice_df in enumerate(slice_dfs)
        ]

    def _text_bounds(self, name: str, column: str) -> list[str]:
        """Return two-character alphanumeric bounds that split a text column about evenly across connections."""
        counts_df = self._load(query=statements.count_by_beginning(name, column)).toDF(
            "beginning", "rows"
        )
        prefixes = (
            counts_df.filter(F.col("beginning").rlike(r"\A[0-9A-Za-z]+\z"))
            .orderBy("beginning")
            .collect()
        )
        cumulative_counts = list(accumulate(row_count for _, row_count in prefixes))
        thresholds = [
            cumulative_counts[-1] * i / self.connections
            for i in range(1, self.connections)
            if prefixes
        ]
        return sorted(
            {
                prefixes[bisect_left(cumulative_counts, threshold)].beginning
                for threshold in thresholds
            }
        )

    def _name(self, name: str) -> str:
        return self.table_names.get(name, name)

    def _count(self, name: str) -> int:
        return self._select(f"SELECT COUNT(*) FROM {name}")[0][0]

    def _select(self, query: str) -> list[tuple[int, ...]]:
        """Run a query with a small, all-integer result and return its rows, reading null as 0."""
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(query)
            rows = []
            while result_set.next():
                rows.append(
                    tuple(
                        result_set.getLong(i + 1)
                        for i in range(result_set.getMetaData().getColumnCount())
                    )
                )
            return rows

    def _settings(self, **options) -> dict[str, str]:
        settings = {"url": self.url, "fetchsize": 10_000, **self.options, **options}
        return {option: str(value) for option, value in settings.items()}

    def _load(self, **options) -> DataFrame:
        return (
            self.spark.read.format("jdbc").options(**self._settings(**options)).load()
        )

    def _save(self, df: DataFrame, name: str, mode: str = "append") -> None:
        df.write.format("jdbc").options(
            **self._settings(dbtable=name, numPartitions=1)
        ).mode(mode).save()

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for option, value in self.options.items():
            properties.setProperty(option, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database for the duration of the ``with`` block.

    It is visible only to this process, so it suits local sessions and tests but not a cluster.
    """
    if not is_local(spark):
        raise RuntimeError(
            f"Executors can't reach an embedded database; set {URL_SETTING} to one they share."
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:tillhouse_{uuid.uuid4().hex}"

    def close_database(action: str) -> None:
        try:
            java.sql.DriverManager.getConnection(f"{url};{action}=true")
        except Py4JJavaError as error:
            # Derby reports success as an exception.
            if error.java_exception.getSQLState() != _SQLSTATE_DERBY_SHUTDOWN:
                raise

    # Behave like a server: enforce privileges and preallocate ids to reduce writer contention. Requires a restart.
    properties = {
        "derby.database.sqlAuthorization": "true",
        "derby.language.sequence.preallocator": _MAX_SLICE_ROWS,
    }
    calls = [
        f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('{name}', '{value}')"
        for name, value in properties.items()
    ]
    Database(spark, f"{url};create=true").execute(*calls)
    close_database("shutdown")
    try:
        yield Database(spark, url)
    finally:
        close_database("drop")


@contextmanager
def database_or_default(
    spark: SparkSession, database: Database | None
) -> Iterator[Database]:
    """Yield the given database, falling back to ``spark.tillhouse.jdbc.url`` and then to an embedded database."""
    url = spark.conf.get(URL_SETTING, None)
    if database or url:
        yield database or Database(spark, url)
    else:
        with embedded_database(spark) as embedded:
            yield embedded
