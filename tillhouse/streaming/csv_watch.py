"""Streaming ingestion of sales files from a drop folder."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.actions import with_retries
from tillhouse.folders import escape_glob, find
from tillhouse.plans.csv_import import import_files
from tillhouse.sources import drop_folder
from tillhouse.sources.stores import ParquetStore
from tillhouse.sources.topics import ANY_FILE_AGE
from tillhouse.streaming.jobs import StreamJob

_LISTING_COLUMNS = (
    "path string, modificationTime timestamp, length long, content binary"
)


class DropFolderStream(StreamJob):
    """Appends each valid sales file to staging exactly once, across restarts. Files must arrive atomically.

    The stream contains only new file paths, up to ``files_per_batch`` per micro-batch. The batch import reads
    them, so a large file is still split across tasks and accepted or rejected as a whole. Spark's file source
    ignores names starting with ``_`` or ``.``, so these are listed separately at startup and on every batch.
    """

    def __init__(self, folder: str, staging: ParquetStore, files_per_batch: int = 1000):
        files_df = (
            staging.spark.readStream.format("binaryFile")
            .schema(_LISTING_COLUMNS)
            .options(
                maxFilesPerTrigger=files_per_batch,
                recursiveFileLookup=True,
                **ANY_FILE_AGE,
            )
            .load(f"{escape_glob(folder)}/{drop_folder.SALES_FILE_PATTERN}")
        )
        import_path = F.regexp_replace(
            "path", rf"(/{drop_folder.PARTS_PREFIX}[^/]*)/[^/]*\z", "$1"
        )
        super().__init__(files_df.select(import_path.alias("path")), staging.folder)
        self.drop_folder, self.staging = folder, staging

    def _writer(self) -> DataStreamWriter:
        self._import([])
        return self.stream.writeStream.foreachBatch(
            lambda batch, _: self._import(row.path for row in batch.collect())
        )

    def _import(self, new_paths: Iterable[str]) -> None:
        hidden_paths = filter(
            drop_folder.is_hidden,
            find(self.spark, self.drop_folder, drop_folder.SALES_FILE_PATTERN),
        )
        if paths := sorted({*new_paths, *hidden_paths}):
            with_retries(partial(import_files, paths, self.staging))
