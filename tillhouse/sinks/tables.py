"""Parquet tables for jobs that may be retried, replayed or stopped at any point.

Plain Parquet supports neither transactions nor updates. Instead, every write goes to a new directory
and is committed only once Spark has written its ``_SUCCESS`` marker. Nothing is ever overwritten,
renamed or deleted, so the tables are as safe on an object store as on HDFS. Each supports one writer at a time.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillhouse import folders
from tillhouse.operators.frames import empty

_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_VERSION = "written_in_version"


class AppendOnlyTable:
    """An append-only table made of named parts, each committed at most once.

    An instance sees the parts committed before it was opened, plus its own writes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._folders: dict[str, str] = {}
        for marker in folders.find(spark, path, "part=*/attempt=*/_SUCCESS"):
            part, attempt = marker.split("/")[-3:-1]
            self._folders.setdefault(
                part.removeprefix("part="), f"{path}/{part}/{attempt}"
            )

    @property
    def parts(self) -> list[str]:
        return sorted(self._folders)

    def __contains__(self, part: str) -> bool:
        return part in self._folders

    def append(self, part: str, df: DataFrame, *partition_by: str) -> None:
        """Write the DataFrame as the named part. Does nothing if that part already exists."""
        if not re.fullmatch(r"[\w.-]+", part, re.ASCII):
            raise ValueError(
                f"A part is named with letters, digits, '_', '.' and '-', not {part!r}."
            )
        if part not in self:
            attempt_path = f"{self.path}/part={part}/attempt={uuid.uuid4().hex}"
            df.to(self.schema).write.options(**_MARK_SUCCESS).parquet(
                attempt_path, partitionBy=partition_by or None
            )
            self._folders[part] = attempt_path

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the given parts, or all parts by default."""
        paths = [
            folders.escape_glob(self._folders[part])
            for part in (self.parts if parts is None else parts)
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty(self.spark, self.schema)
        )


def format_part_name(number: int) -> str:
    """Zero-pad a number so that part names sort in numeric order."""
    return f"{number:010d}"


class SeqRange(NamedTuple):
    """The minimum and maximum ``seq`` of a batch."""

    low: int
    high: int


class MessageTable(AppendOnlyTable):
    """A table that deduplicates messages across Spark batch replays and topic redeliveries.

    Parts are named ``<number>_<min seq>_<max seq>``. Only parts whose range overlaps a batch's are scanned
    for duplicates, so nothing is scanned when the topic is read in order.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema)
        self._greatest = max(
            (self._range_of(part).high for part in self._folders), default=-math.inf
        )

    def add(self, df: DataFrame, seq_range: SeqRange) -> None:
        """Append the rows whose ``seq`` is not already in the table."""
        self.append(
            f"{format_part_name(len(self._folders))}_{seq_range.low}_{seq_range.high}",
            self.unseen(df, seq_range),
        )
        self._greatest = max(self._greatest, seq_range.high)

    def is_redelivery(self, df: DataFrame, seq_range: SeqRange) -> bool:
        """Return whether the batch's bounds match those of stored batches and it has no new rows.

        The batch is scanned only if its bounds match.
        """
        if seq_range.high > self._greatest:
            return False
        lows, highs = zip(*map(self._range_of, self._folders))
        return (
            seq_range.low in lows
            and seq_range.high in highs
            and self.unseen(df.select("seq"), seq_range).isEmpty()
        )

    def unseen(self, df: DataFrame, seq_range: SeqRange) -> DataFrame:
        if seq_range.low > self._greatest:
            return df
        ranges = {part: self._range_of(part) for part in self._folders}
        overlapping = [
            part
            for part, (low, high) in ranges.items()
            if low <= seq_range.high and seq_range.low <= high
        ]
        return df.join(
            self.read(overlapping)
            .filter(F.col("seq").between(*seq_range))
            .select("seq"),
            "seq",
            "left_anti",
        )

    @staticmethod
    def _range_of(part: str) -> SeqRange:
        return SeqRange(*map(int, part.split("_")[1:]))


class _Layer(NamedTuple):
    """One version's changes (level 0), or a snapshot compacted from several layers of the level below."""

    last_version: int
    level: int

    @property
    def part(self) -> str:
        return format_part_name(self.last_version) + (
            f"-{self.level}" if self.level else ""
        )


class KeyedTable:
    """A table with one row per key, updated through versioned upserts.

    A version stores only its changed rows, so write cost scales with the change rather than the table. Every
    ``fold_every`` versions are compacted into a snapshot, that many snapshots into a larger one, and so on. Even a
    stream that runs for months therefore rewrites each row only a few times. Null is a valid key value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_every: int = 8,
    ):
        self.key, self.fold_every = list(key), fold_every
        stored_schema = schema.toNullable().add(_VERSION, LongType())
        self._changes = AppendOnlyTable(spark, f"{path}/changes", stored_schema)
        self._snapshots = AppendOnlyTable(spark, f"{path}/snapshots", stored_schema)
        self._layers: list[_Layer] = []
        change_layers = [_Layer(int(part), 0) for part in self._changes.parts]
        for layer in sorted(
            change_layers
            + [_Layer(*map(int, part.split("-"))) for part in self._snapshots.parts]
        ):
            self._lay(layer)

    def __contains__(self, version: int) -> bool:
        return format_part_name(version) in self._changes

    @property
    def next_version(self) -> int:
        return self._layers[-1].last_version + 1 if self._layers else 0

    def put(self, version: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key. Replaying a stored version changes no rows."""
        if version not in self:
            if version < self.next_version:
                raise ValueError(
                    f"Version {version} is older than the table, which expects {self.next_version}."
                )
            self._changes.append(
                format_part_name(version), df.withColumn(_VERSION, F.lit(version))
            )
            self._lay(_Layer(version, 0))
        while (
            len(
                tier := [
                    layer
                    for layer in self._layers
                    if layer.level == self._layers[-1].level
                ]
            )
            >= self.fold_every
        ):
            snapshot = _Layer(tier[-1].last_version, tier[-1].level + 1)
            self._snapshots.append(snapshot.part, self._combine(tier))
            self._lay(snapshot)

    def changed_by(self, version: int) -> DataFrame:
        """Return the rows written by the given version."""
        return self._changes.read([format_part_name(version)]).drop(_VERSION)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._combine(self._layers).drop(_VERSION)

    def _combine(self, layers: Sequence[_Layer]) -> DataFrame:
        """Merge layers, keeping the latest row for each key.

        The oldest layer holds most of the data, so it is only anti-joined and never aggregated.
        """

        def read_layers(selected_layers: Sequence[_Layer]) -> DataFrame:
            changes_df = self._changes.read(
                layer.part for layer in selected_layers if not layer.level
            )
            snapshot_parts = [layer.part for layer in selected_layers if layer.level]
            return (
                changes_df.union(self._snapshots.read(snapshot_parts))
                if snapshot_parts
                else changes_df
            )

        base_df = read_layers(layers[:1])
        if len(layers) < 2:
            return base_df
        key = F.struct(*self.key).alias("_key")
        updates_df = read_layers(layers[1:]).select(
            key, F.struct("*").alias("_row"), _VERSION
        )
        latest_df = (
            updates_df.groupBy("_key")
            .agg(F.max_by("_row", _VERSION).alias("_row"))
            .select("_row.*")
        )
        unchanged_df = (
            base_df.select("*", key)
            .join(updates_df.select("_key"), "_key", "left_anti")
            .drop("_key")
        )
        return unchanged_df.unionByName(latest_df)

    def _lay(self, layer: _Layer) -> None:
        """Add a layer to the active list, replacing the lower-level layers compacted into it."""
        self._layers = [
            *(existing for existing in self._layers if existing.level >= layer.level),
            layer,
        ]
