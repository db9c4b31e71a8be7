"""Load streamed sales as facts, using read-only lookups against the batch warehouse's dimensions."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.actions import run_concurrently, with_retries
from tillhouse.folders import ScratchSpace, materialize_result
from tillhouse.functions.keys import is_complete
from tillhouse.model import (
    BIGINT,
    STREAM_KEYED_DIMENSIONS,
    TEXT,
    Dimension,
    sale_types,
    schema_of,
)
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.operators.messages import FACT_KEY_FIELDS, parse_sales
from tillhouse.sinks.tables import MessageTable, SeqRange
from tillhouse.sources.stores import TableSource
from tillhouse.streaming.jobs import StreamJob, deduplicate_messages
from tillhouse.streaming.star import MEASURES

_FIELDS = (*FACT_KEY_FIELDS, *MEASURES)
_FACT_SCHEMA = schema_of(
    seq=BIGINT,
    **{dim.id_column: BIGINT for dim in STREAM_KEYED_DIMENSIONS},
    **sale_types(("sale_date", *MEASURES)),
)
_PENDING_SCHEMA = schema_of(seq=BIGINT, missing=TEXT, **sale_types(_FIELDS))
_MAX_BROADCAST_SALES = 1_000_000


class KeyIndex:
    """A snapshot mapping each stream key to its warehouse surrogate key. Duplicate keys resolve to the latest row.

    The index is materialized once, by default under the checkpoint folder, to avoid re-aggregating the
    dimensions in every batch.
    """

    def __init__(
        self,
        warehouse: TableSource,
        materialize: Callable[[DataFrame], DataFrame] | None = None,
    ):
        spark = warehouse.spark

        def build_lookup(dim: Dimension) -> Lookup:
            join_key = dim.staged(dim.stream_key)
            ids = (
                warehouse.read(dim)
                .filter(is_complete(dim.stream_key))
                .groupBy(*dim.stream_key)
                .max(dim.id_column)
            )
            ids = ids.toDF(*join_key, dim.id_column)
            index_df = (
                materialize(ids)
                if materialize
                else materialize_result(ids, f"{dim.entity}-index")
            )
            return Lookup(index_df, join_key, "left")

        self._lookups = run_concurrently(
            spark, [partial(build_lookup, dim) for dim in STREAM_KEYED_DIMENSIONS]
        )

    def look_up(self, sales: DataFrame) -> DataFrame:
        """Add surrogate keys to materialized sales, listing unmatched dimensions in ``missing``.

        A left join would shuffle a large index even for a small batch. If the sales are small enough to
        broadcast, each index is first filtered to their keys with a broadcast semi join.
        """
        lookups = self._lookups
        if sales.count() <= _MAX_BROADCAST_SALES:
            key_dfs = [
                F.broadcast(sales.select(*lkp.key).distinct()) for lkp in lookups
            ]
            lookups = [
                lkp._replace(table=lkp.table.join(keys, lkp.key, "semi"))
                for lkp, keys in zip(lookups, key_dfs)
            ]
        missing_dims = [
            F.when(F.isnull(dim.id_column), dim.entity)
            for dim in STREAM_KEYED_DIMENSIONS
        ]
        return look_up(sales.select("seq", *_FIELDS), *lookups).withColumn(
            "missing", F.concat_ws(",", *missing_dims)
        )


def _select_resolved_facts(enriched_df: DataFrame) -> DataFrame:
    return enriched_df.filter(F.col("missing") == "").select(*_FACT_SCHEMA.names)


class FactLookupStream(StreamJob):
    """Appends a fact for every dated sale whose customer, seller, product and store exist in the warehouse."""

    def __init__(self, messages: DataFrame, folder: str, warehouse: TableSource):
        super().__init__(
            parse_sales(messages, _FIELDS).filter(F.col("sale_date").isNotNull()),
            folder,
        )
        self.warehouse = warehouse
        self._index = KeyIndex(warehouse)
        self.facts = MessageTable(self.spark, f"{folder}/fact_sales", _FACT_SCHEMA)

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(
            lambda batch, _: with_retries(partial(self._process, batch))
        )

    def _process(self, batch: DataFrame) -> None:
        with ScratchSpace(self.spark) as scratch:
            sales, seq_range = deduplicate_messages(scratch.table(batch))
            if seq_range:
                self._store(self._index.look_up(sales), seq_range, scratch)

    def _store(
        self, enriched_df: DataFrame, seq_range: SeqRange, scratch: ScratchSpace
    ) -> None:
        self.facts.add(_select_resolved_facts(enriched_df), seq_range)


class PendingFactStream(FactLookupStream):
    """Handles late-arriving dimensions by also storing unmatched dated sales until ``retry`` resolves them."""

    def __init__(self, messages: DataFrame, folder: str, warehouse: TableSource):
        super().__init__(messages, folder, warehouse)
        self.held = MessageTable(self.spark, f"{folder}/held_sales", _PENDING_SCHEMA)

    def _store(
        self, enriched_df: DataFrame, seq_range: SeqRange, scratch: ScratchSpace
    ) -> None:
        enriched_df = scratch.table(enriched_df)
        self.held.add(enriched_df.filter(F.col("missing") != ""), seq_range)
        super()._store(enriched_df, seq_range, scratch)

    def retry(self) -> None:
        """Load the pending sales whose dimension rows now exist in the warehouse.

        A sale counts as released once it is in the fact table. This takes a single write, so it is atomic.
        """
        with ScratchSpace(self.spark) as scratch:
            sales, seq_range = deduplicate_messages(scratch.table(self.pending()))
            if seq_range:
                self.facts.add(
                    _select_resolved_facts(
                        KeyIndex(self.warehouse, scratch.table).look_up(sales)
                    ),
                    seq_range,
                )

    def ever_held(self) -> DataFrame:
        """Return every sale that was ever pending, with its originally missing dimensions and a ``released`` flag."""
        released = self.facts.read().select("seq", F.lit(True).alias("released"))
        return (
            self.held.read().join(released, "seq", "left").fillna({"released": False})
        )

    def pending(self) -> DataFrame:
        return self.ever_held().filter(~F.col("released")).drop("released")
