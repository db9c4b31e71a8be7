"""Sale message topics. Each message has a sequence number ``seq``, a ``sent_at`` timestamp and a JSON ``payload``."""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import folders
from tillhouse.model import MESSAGES
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.numbering import get_max_id

# By default, Spark ignores files a week older than the newest one seen. Raise the limit to include late files.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

KAFKA_ORDERS = ("published", "offset")
_MAX_KAFKA_PARTITIONS = 2**16
_SEQ_HEADER = "tillhouse-seq"


class Topic(Protocol):
    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of all messages, starting from the earliest."""

    def publish(self, messages: DataFrame) -> None:
        """Publish rows with a ``payload`` and a 1-based ``message_no``. Concurrent publishers are not supported."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a single Parquet file or a folder of incoming Parquet files."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def stream(self) -> DataFrame:
        if not folders.exists(self.spark, self.path):
            raise FileNotFoundError(f"There is no topic at {self.path}.")
        reader = self.spark.readStream.schema(MESSAGES.schema).options(**ANY_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The streaming file source only accepts a single file as a glob, so wrap the name in braces.
        parent, slash, name = folders.escape_glob(self.path.rstrip("/")).rpartition("/")
        return reader.parquet(f"{parent}{slash}{{{name}}}")

    def publish(self, messages: DataFrame) -> None:
        """Append messages, continuing from the highest existing ``seq``. Extra columns are preserved."""
        last_seq = (
            get_max_id(self.read(), "seq")
            if folders.exists(self.spark, self.path)
            else 0
        )
        envelope = {
            "seq": F.col("message_no") + last_seq,
            "sent_at": F.current_timestamp(),
        }
        messages.withColumns(envelope).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Return the topic's current messages as a batch DataFrame."""
        return self.spark.read.parquet(folders.escape_glob(self.path))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath. See ``from_kafka_records`` for ``order``."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    order: str = "published"

    def stream(self) -> DataFrame:
        records = (
            self.spark.readStream.format("kafka")
            .options(**self.reader_options())
            .load()
        )
        return from_kafka_records(records, self.order)

    def publish(self, messages: DataFrame) -> None:
        """Publish messages numbered from the current time in nanoseconds, so they sort after any completed run."""
        to_kafka_records(messages, after=time.time_ns()).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Split offset ranges across all cores, even if the topic has few partitions.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        producer_options = {"kafka.acks": "all", "kafka.retries": "3"}
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **producer_options,
            **self.options,
        }


def from_kafka_records(records: DataFrame, order: str) -> DataFrame:
    """Convert Kafka records to messages. Use one ``order`` per topic: ``seq`` is not comparable across modes.

    With ``"published"``, ``seq`` comes from the header set by ``to_kafka_records``, and a record without it fails
    the job. With ``"offset"``, ``seq`` is derived from the offset and partition, so any producer is supported. It
    is then unique across the topic and increasing within each partition.
    """
    if order == "offset":
        seq = F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")
    elif order == "published":
        header = F.get(
            F.filter("headers", lambda header: header["key"] == _SEQ_HEADER), 0
        )
        error_template = "Partition %d, offset %d has no published position. Read this topic in offset order."
        published_seq = header["value"].cast("string").try_cast("bigint")
        seq = F.coalesce(
            published_seq,
            F.raise_error(F.format_string(error_template, "partition", "offset")),
        )
    else:
        raise ValueError(
            f"The order of a topic is one of {KAFKA_ORDERS}, not {order!r}."
        )
    return records.select(
        *alias_columns(
            seq=seq, sent_at=F.col("timestamp"), payload=F.col("value").cast("string")
        )
    )


def to_kafka_records(messages: DataFrame, after: int = 0) -> DataFrame:
    """Convert messages to Kafka records.

    Tasks write in parallel and may be retried, so each record carries its sequence number in a header.
    Consumers use it to restore ordering and deduplicate.
    """
    msg_no = F.col("message_no")
    header = F.struct(
        *alias_columns(
            key=F.lit(_SEQ_HEADER), value=(msg_no + after).cast("string").cast("binary")
        )
    )
    return messages.select(
        *alias_columns(
            key=msg_no.cast("string"), value=F.col("payload"), headers=F.array(header)
        )
    )
