"""Base classes and write strategies for streaming jobs.

``AppendJob`` writes each message's rows exactly once. The other jobs use Spark's state store, so a micro-batch
reads and writes only its own keys. No job uses a watermark, so late-arriving sales are never dropped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse import folders
from tillhouse.actions import with_retries
from tillhouse.session import temporary_settings
from tillhouse.sinks.tables import (
    AppendOnlyTable,
    KeyedTable,
    SeqRange,
    format_part_name,
)

# State that grows with key cardinality is stored on executor disks, with changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store their checkpoint and tables in one folder."""

    def __init__(self, stream: DataFrame, folder: str):
        self.stream = stream
        self.folder = folder
        self.spark = stream.sparkSession
        self.checkpoint = f"{folder}/checkpoint"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"10 seconds"``, or ``availableNow`` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._writer()
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available data and block until done."""
        self.start().awaitTermination()

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...

    def _require_checkpoint_for(self, table_path: str) -> None:
        """Raise if the table exists without its checkpoint, as new batch IDs would be mistaken for committed ones."""
        if folders.exists(self.spark, table_path) and not folders.exists(
            self.spark, self.checkpoint
        ):
            raise RuntimeError(
                f"{table_path} was written under a checkpoint that is gone: {self.checkpoint}"
            )


class AppendJob(StreamJob):
    """Appends a stream to a Parquet table exactly once, using Spark's file sink."""

    def _writer(self) -> DataStreamWriter:
        self._require_checkpoint_for(f"{self.folder}/table")
        return self.stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.stream.schema).parquet(
            f"{self.folder}/table"
        )


class AggregateJob(StreamJob):
    """Base class for stateful aggregation jobs.

    Set ``few_groups`` for low-cardinality keys, such as months, to use a few state partitions regardless of cluster
    size. Otherwise state is stored off-heap in RocksDB, unless the session configures a state store provider.
    """

    def __init__(self, agg_df: DataFrame, folder: str, few_groups: bool = False):
        super().__init__(agg_df, folder)
        self.few_groups = few_groups

    def start(self, every: str | None = None) -> StreamingQuery:
        state_store_conf = {
            key: self.spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_SETTINGS.items()
        }
        with temporary_settings(
            self.spark, _SMALL_STATE_SETTINGS if self.few_groups else state_store_conf
        ):
            return super().start(every)


class RunningTotal(AggregateJob):
    """Upserts a streaming aggregate into a keyed table. Each batch writes only the updated groups."""

    def __init__(
        self,
        agg_df: DataFrame,
        folder: str,
        key: Sequence[str],
        few_groups: bool = False,
    ):
        super().__init__(agg_df, folder, few_groups)
        self.table = KeyedTable(self.spark, f"{folder}/table", agg_df.schema, key)

    def _writer(self) -> DataStreamWriter:
        self._require_checkpoint_for(f"{self.folder}/table")
        return self.stream.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        if batch_id in self.table:
            _advance_state(updates)
        with_retries(partial(self.table.put, batch_id, updates))

    def read(self) -> DataFrame:
        return self.table.read()


class RunningRanking(RunningTotal):
    """A running total that also writes the top ``count`` groups, ranked on column ``by``, after each batch.

    Ties are broken by key. An unchanged group can only enter the top N if a current top value decreases. Unless
    that happens, only the previous top N and the updated groups are ranked, which avoids a full table scan.
    """

    def __init__(
        self,
        agg_df: DataFrame,
        folder: str,
        key: Sequence[str],
        by: str,
        count: int = 10,
    ):
        super().__init__(agg_df, folder, key)
        self.by, self.count = by, count
        self.history = AppendOnlyTable(
            self.spark, f"{folder}/rankings", agg_df.schema.toNullable()
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        super()._store(updates, batch_id)
        with_retries(partial(self._rank, batch_id))

    def _rank(self, batch_id: int) -> None:
        key = self.table.key
        previous_top = self.read()
        updates = self.table.changed_by(batch_id)
        updated_top = updates.join(
            previous_top.select(*key, F.col(self.by).alias("_before")), key
        )
        if updated_top.filter(F.col(self.by) < F.col("_before")).isEmpty():
            candidates = previous_top.join(updated_top, key, "left_anti").unionByName(
                updates
            )
        else:
            candidates = self.table.read()
        self.history.append(
            format_part_name(batch_id),
            candidates.orderBy(F.desc(self.by), *key).limit(self.count),
        )

    def read(self) -> DataFrame:
        return self.history.read(self.history.parts[-1:])


def _advance_state(batch: DataFrame) -> None:
    """Evaluate a replayed batch whose output is already written, as Spark only commits state if the batch runs."""
    batch.write.format("noop").mode("append").save()


def deduplicate_messages(messages: DataFrame) -> tuple[DataFrame, SeqRange | None]:
    """Return the messages deduplicated by ``seq``, and their sequence range (``None`` for an empty batch)."""
    low, high, dup_count = messages.agg(
        F.min("seq"), F.max("seq"), F.count("*") - F.count_distinct("seq")
    ).first()
    return messages.dropDuplicates(["seq"]) if dup_count else messages, (
        None if low is None else SeqRange(low, high)
    )
