"""Streaming star schema: five upserted dimensions and an append-only fact table.

A streaming aggregation tracks each key's first and last values in Spark's state store. Each micro-batch writes
only the state rows updated by its messages and never reads a dimension table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse import folders
from tillhouse.actions import run_concurrently, with_retries
from tillhouse.folders import ScratchSpace
from tillhouse.functions.dates import calendar_columns
from tillhouse.functions.keys import is_complete
from tillhouse.functions.measures import money_sum
from tillhouse.model import BIGINT, INT, SALE_COLUMNS, TEXT, sale_types, schema_of
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.operators.messages import (
    FACT_KEY_FIELDS,
    dead_letters,
    invalid_fields,
    is_loadable,
    parse_fields,
    mark_rejected,
    filter_well_formed,
)
from tillhouse.operators.upsert import as_changes, collapse
from tillhouse.session import temporary_settings
from tillhouse.sinks.tables import KeyedTable, MessageTable, SeqRange, format_part_name
from tillhouse.streaming.jobs import AggregateJob, deduplicate_messages


@dataclass(frozen=True)
class StreamDimension:
    """An SCD Type 1 dimension. Fields come from a key's latest message, or its earliest if in ``first_wins``."""

    entity: str
    key: tuple[str, ...]
    fields: tuple[str, ...]
    first_wins: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"dim_{self.entity}"

    @property
    def id_column(self) -> str:
        return f"{self.entity}_id"

    @property
    def schema(self) -> StructType:
        return schema_of(
            **{self.id_column: BIGINT},
            first_seq=BIGINT,
            last_seq=BIGINT,
            **sale_types(self.fields),
        )

    def table(self, spark: SparkSession, folder: str) -> KeyedTable:
        """Return this dimension's table in the given job folder."""
        return KeyedTable(spark, f"{folder}/{self.name}", self.schema, [self.id_column])

    @property
    def field_groups(self) -> dict[str, Sequence[str]]:
        """Mapping from each struct column in the state to the fields it contains."""
        groups = {
            "last": [name for name in self.fields if name not in self.first_wins],
            "first": self.first_wins,
        }
        return {
            f"{prefix}_{self.entity}": names
            for prefix, names in groups.items()
            if names
        }

    def rows_in(self, state: DataFrame) -> DataFrame:
        """Extract this dimension's rows from the shared state."""
        entity_df = state.filter(F.col("entity") == self.entity)
        fields = [f"{group}.*" for group in self.field_groups]
        return entity_df.select(
            F.col("origin.id").alias(self.id_column), "first_seq", "last_seq", *fields
        )


class CalendarDimension(StreamDimension):
    """A date dimension with attributes derived from the sale date."""

    @property
    def schema(self) -> StructType:
        date_parts = schema_of(
            sale_year=INT,
            sale_month=INT,
            sale_day=INT,
            sale_quarter=INT,
            sale_day_of_week=TEXT,
        )
        return StructType(super().schema.fields + date_parts.fields)

    def rows_in(self, state: DataFrame) -> DataFrame:
        return super().rows_in(state).withColumns(calendar_columns("sale_date"))


def _fields_with_prefix(*prefixes: str) -> tuple[str, ...]:
    return tuple(
        name for prefix in prefixes for name in SALE_COLUMNS if name.startswith(prefix)
    )


CUSTOMER = StreamDimension(
    "customer", ("customer_email",), _fields_with_prefix("customer_")
)
SELLER = StreamDimension("seller", ("seller_email",), _fields_with_prefix("seller_"))
PRODUCT = StreamDimension(
    "product",
    ("product_name", "product_brand"),
    _fields_with_prefix("product_", "pet_category", "supplier_"),
    first_wins=_fields_with_prefix("supplier_"),
)
STORE = StreamDimension(
    "store", ("store_name", "store_location"), _fields_with_prefix("store_")
)
TIME = CalendarDimension("time", ("sale_date",), ("sale_date",))
STREAM_DIMENSIONS = (CUSTOMER, SELLER, PRODUCT, STORE, TIME)

MEASURES = ("sale_quantity", "sale_total_price")


def _first_seen(time: Column, row_id: str) -> Column:
    """Build the ``origin`` struct of first-seen timestamp and ID. The state keeps the minimum for each key.

    A new row's surrogate key is therefore its lowest ``seq`` in the batch where it first appears. This is unique
    without a counter or hash, and remains stable if an earlier message arrives late.
    """
    return F.struct(*alias_columns(time=time, id=F.col(row_id))).alias("origin")


class DimensionStream(AggregateJob):
    """Upserts dimensions from messages and routes invalid messages to ``dead_letters``.

    Processing is idempotent across batch replays, message redelivery, and full reprocessing of the topic
    after checkpoint loss.
    """

    # Message fields required by ``apply``.
    message_fields: Sequence[str] = ()

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        dimensions: Sequence[StreamDimension] = STREAM_DIMENSIONS,
    ):
        super().__init__(messages.select("seq", "payload"), folder)
        self.tables = {dim: dim.table(self.spark, folder) for dim in dimensions}
        dead_letter_schema = schema_of(seq=BIGINT, payload=TEXT, reason=TEXT)
        self.dead_letters = MessageTable(
            self.spark, f"{folder}/dead_letters", dead_letter_schema
        )

    def parse(self, fields: Sequence[str]) -> DataFrame:
        """Parse ``fields`` from the stream, setting ``fault`` on messages that must not be loaded."""
        return parse_fields(self.stream, fields).select(
            "seq", "payload", "fault", *fields
        )

    def apply(
        self, changed: DataFrame, messages: DataFrame, seq_range: SeqRange
    ) -> None:
        """Write a batch's output from its updated state rows and messages. Must be idempotent."""
        upserts = [
            partial(table.put, table.next_version, dim.rows_in(changed))
            for dim, table in self.tables.items()
        ]
        run_concurrently(
            self.spark,
            [
                *upserts,
                partial(self.dead_letters.add, dead_letters(messages), seq_range),
            ],
        )

    def process(self, batch: DataFrame) -> None:
        with ScratchSpace(self.spark) as scratch:
            materialized_df = with_retries(partial(self._store, batch, scratch))
            messages, seq_range = deduplicate_messages(
                materialized_df.filter(F.isnull("entity"))
            )
            if seq_range:
                with_retries(partial(self.apply, materialized_df, messages, seq_range))

    def _store(self, batch: DataFrame, scratch: ScratchSpace) -> DataFrame:
        return scratch.table(batch)

    def _writer(self) -> DataStreamWriter:
        fields = [name for dim in self.tables for name in dim.fields]
        entity = F.explode(F.lit([dim.entity for dim in self.tables])).alias("entity")
        sales = as_changes(
            filter_well_formed(self.parse(fields)),
            *fields,
            _first_seen(F.current_timestamp(), "seq"),
            entity,
        )
        changes = reduce(
            DataFrame.unionByName, self._rows_before_checkpoint(), self._as_state(sales)
        )
        first_wins = [f"first_{dim.entity}" for dim in self.tables if dim.first_wins]
        changed = collapse(
            changes, ["entity", "key"], first_wins, origin=F.min("origin")
        )

        # Messages bypass the state store, which would otherwise retain all of them indefinitely.
        messages = self.parse(self.message_fields).withColumn(
            "payload", F.when(F.isnotnull("fault"), F.col("payload"))
        )
        combined_df = changed.unionByName(messages, allowMissingColumns=True)
        return combined_df.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: self.process(batch)
        )

    def _as_state(self, changes: DataFrame) -> DataFrame:
        """Convert changes to the shared state schema. Each row populates only the fields of its ``entity``."""
        keys, groups = [], {}
        for dim in self.tables:
            matches_entity = F.col("entity") == dim.entity
            keys.append(
                F.when(
                    matches_entity & is_complete(dim.key),
                    F.array(*dim.key).cast("array<string>"),
                )
            )
            groups |= {
                group: F.when(matches_entity, F.struct(*names))
                for group, names in dim.field_groups.items()
            }
        return changes.select(
            "entity",
            "first_seq",
            "last_seq",
            "origin",
            *alias_columns(key=F.coalesce(*keys), **groups),
        )

    def _rows_before_checkpoint(self) -> list[DataFrame]:
        """Return a stream of the dimension rows that predate this checkpoint, if any, to bootstrap its state."""
        is_new_checkpoint = not folders.exists(
            self.spark, f"{self.checkpoint}/metadata"
        )
        if is_new_checkpoint and any(
            table.next_version for table in self.tables.values()
        ):
            unix_epoch = F.timestamp_seconds(F.lit(0))
            snapshots = [
                table.read().select(
                    "*",
                    _first_seen(unix_epoch, dim.id_column),
                    F.lit(dim.entity).alias("entity"),
                )
                for dim, table in self.tables.items()
            ]
            initial_state = self._as_state(
                reduce(
                    partial(DataFrame.unionByName, allowMissingColumns=True), snapshots
                )
            )
            attempt = format_part_name(
                len(folders.find(self.spark, self.checkpoint, "start/*"))
            )
            initial_state.write.parquet(f"{self.checkpoint}/start/{attempt}")
        paths = map(
            folders.escape_glob,
            folders.find(self.spark, self.checkpoint, "start/*")[-1:],
        )
        return [
            self.spark.readStream.schema(self.spark.read.parquet(path).schema).parquet(
                path
            )
            for path in paths
        ]


class StarStream(DimensionStream):
    """Loads the full star schema. Each batch writes dimensions before facts, so no sale misses a dimension row."""

    message_fields = (*FACT_KEY_FIELDS, *MEASURES)

    def __init__(self, messages: DataFrame, folder: str):
        super().__init__(messages, folder)
        id_types = {dim.id_column: BIGINT for dim in STREAM_DIMENSIONS}
        fact_schema = schema_of(seq=BIGINT, **id_types, **sale_types(MEASURES))
        self.facts = MessageTable(self.spark, f"{folder}/fact_sales", fact_schema)

    def start(self, every: str | None = None) -> StreamingQuery:
        with temporary_settings(self.spark, folders.CONCURRENT_WRITER_CONF):
            return super().start(every)

    def _store(self, batch: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Materialize each dimension, the sales and the dead letters in separate partitions for partition pruning."""
        flagged_df = batch.withColumn("has_fault", F.isnotnull("fault"))
        return scratch.partitioned_table(flagged_df, "entity", "has_fault").drop(
            "has_fault"
        )

    def apply(
        self, changed: DataFrame, messages: DataFrame, seq_range: SeqRange
    ) -> None:
        super().apply(changed, messages, seq_range)
        sales = (
            filter_well_formed(messages)
            .filter(is_loadable())
            .select("seq", *self.message_fields)
        )
        if self.facts.is_redelivery(sales, seq_range):
            return
        # The changed rows cover every key in the batch, so join cost is independent of dimension size.
        lookups = [
            Lookup(dim.rows_in(changed).select(dim.id_column, *dim.key), dim.key)
            for dim in STREAM_DIMENSIONS
        ]
        self.facts.add(look_up(sales, *lookups), seq_range)

    def describe_facts(self, *columns: str) -> DataFrame:
        """Return each fact's ``seq`` and measures, joined to the requested dimension columns."""
        lookups = [
            Lookup(
                self.tables[dim].read().select(dim.id_column, *dim_columns),
                [dim.id_column],
            )
            for dim in STREAM_DIMENSIONS
            if (
                dim_columns := [
                    name
                    for name in columns
                    if name in dim.schema.names and name != dim.id_column
                ]
            )
        ]
        return look_up(self.facts.read(), *lookups).select("seq", *columns, *MEASURES)

    def weekday_report(self) -> DataFrame:
        """Aggregate sales count, distinct customers, quantity and revenue by year, quarter and weekday."""
        group_columns = ("sale_year", "sale_quarter", "sale_day_of_week")
        measures = alias_columns(
            sales_count=F.count("*"),
            customers=F.count_distinct(CUSTOMER.id_column),
            total_quantity=F.sum("sale_quantity"),
            total_revenue=money_sum("sale_total_price"),
        )
        return (
            self.describe_facts(CUSTOMER.id_column, *group_columns)
            .groupBy(*group_columns)
            .agg(*measures)
        )


class StrictDimensionStream(DimensionStream):
    """Upserts dimensions from complete messages only. Rejected messages go to the dead-letter table."""

    def __init__(self, messages: DataFrame, folder: str):
        super().__init__(messages, folder)
        validation_schema = schema_of(seq=BIGINT, faulty_fields=ArrayType(TEXT))
        self.checked = MessageTable(
            self.spark, f"{folder}/checked_messages", validation_schema
        )

    def parse(self, fields: Sequence[str]) -> DataFrame:
        checked_df = parse_fields(self.stream).withColumn(
            "faulty_fields", F.when(F.isnull("fault"), invalid_fields())
        )
        flagged_df = mark_rejected(checked_df, "faulty fields", F.col("faulty_fields"))
        return flagged_df.select("seq", "payload", "fault", "faulty_fields", *fields)

    def apply(
        self, changed: DataFrame, messages: DataFrame, seq_range: SeqRange
    ) -> None:
        super().apply(changed, messages, seq_range)
        self.checked.add(messages.filter(F.isnotnull("faulty_fields")), seq_range)

    def verdicts(self) -> DataFrame:
        """Return the accepted flag, invalid field count and first invalid field of each well-formed message."""
        errors = F.col("faulty_fields")
        columns = alias_columns(
            accepted=F.size(errors) == 0,
            fault_count=F.size(errors),
            first_fault=F.get(errors, 0),
        )
        return self.checked.read().select("seq", *columns)
