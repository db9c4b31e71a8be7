"""Import sales CSV files into the staging table. Each file is either loaded in full or rejected."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.actions import run_concurrently
from tillhouse.folders import ScratchSpace
from tillhouse.functions.measures import MONEY
from tillhouse.model import (
    BIGINT,
    SALE_COLUMNS,
    STAGING,
    TEXT,
    Table,
    sale_types,
    schema_of,
)
from tillhouse.operators import csv_records
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.sinks.tables import format_part_name
from tillhouse.sources.drop_folder import find_sales_files, read_records
from tillhouse.sources.stores import ParquetStore

log = logging.getLogger(__name__)

IMPORTED_SALES = Table(
    STAGING.name,
    schema_of(file_name=TEXT, **sale_types(SALE_COLUMNS)),
    STAGING.id_column,
)
REJECTED_RECORDS = Table(
    "rejected_records",
    schema_of(
        file_name=TEXT,
        record_no=BIGINT,
        reason=TEXT,
        column_name=TEXT,
        record_text=TEXT,
    ),
    "record_no",
)
IMPORTED_FILES = Table(
    "imported_files",
    schema_of(
        file_name=TEXT,
        status=TEXT,
        data_records=BIGINT,
        bad_records=BIGINT,
        rows_loaded=BIGINT,
        revenue_loaded=MONEY,
    ),
)
DELIVERED_FILES = Table("delivered_files", schema_of(path=TEXT))


def import_folder(drop_folder: str, staging: ParquetStore) -> DataFrame:
    """Import a folder's new sales files and return the cumulative import report. See ``import_files``."""
    import_files(find_sales_files(staging.spark, drop_folder), staging)
    return staging.appended(IMPORTED_FILES).read()


def import_files(paths: Sequence[str], staging: ParquetStore) -> None:
    """Import files as the next delivery, skipping file names that were already processed.

    A delivery's paths are saved to a manifest before the files are read, so an interrupted import resumes with
    the same files even if new ones have arrived.
    """
    spark = staging.spark
    manifest = staging.appended(DELIVERED_FILES)
    reports = staging.appended(IMPORTED_FILES)

    def create_paths_df(file_paths: Sequence[str]) -> DataFrame:
        return create_small_dataframe(
            spark, [(path,) for path in file_paths], "path string"
        )

    def import_delivery(delivery: str, file_paths: Sequence[str]) -> None:
        with ScratchSpace(spark) as scratch:
            import_records(
                read_records(spark, file_paths, scratch).drop("data_no"),
                staging,
                delivery,
                scratch,
            )

    if prior_deliveries := manifest.parts:
        if prior_deliveries[-1] not in reports:
            import_delivery(
                prior_deliveries[-1],
                [row.path for row in manifest.read(prior_deliveries[-1:]).collect()],
            )
        file_name = F.substring_index("path", "/", -1).alias("name")
        new_files_df = (
            create_paths_df(paths)
            .select("path", file_name)
            .join(manifest.read().select(file_name), "name", "left_anti")
        )
        paths = [row.path for row in new_files_df.collect()]
    if paths or not prior_deliveries:
        manifest.append(
            format_part_name(len(prior_deliveries)), create_paths_df(paths).coalesce(1)
        )
        import_delivery(format_part_name(len(prior_deliveries)), paths)


def import_records(
    records_df: DataFrame, staging: ParquetStore, delivery: str, scratch: ScratchSpace
) -> None:
    """Append valid files to ``staged_sales``, and the invalid records of rejected files to ``rejected_records``.

    Records are numbered from 0 in each file. They are parsed once and materialized, because a file's
    status is known only after its last record. The report is written to ``imported_files`` last and marks
    the delivery as complete. Importing a delivery is idempotent.
    """
    text_if_invalid = F.when(F.col("reason").isNotNull(), F.col("record_text"))
    validated_df = scratch.table(
        csv_records.validate_records(records_df)
        .drop("cells")
        .withColumn("record_text", text_if_invalid)
    )
    report_df = scratch.table(csv_records.build_file_report(validated_df))
    rejected_files_df = report_df.filter(F.col("status") != "loaded")
    sales_df = validated_df.filter(F.col("record_no") > 0).select(
        *IMPORTED_SALES.schema.names
    )
    accepted_df = look_up(
        sales_df,
        Lookup(rejected_files_df.select("file_name"), ["file_name"], "left_anti"),
    )

    *_, rejected_count = run_concurrently(
        staging.spark,
        [
            partial(staging.appended(IMPORTED_SALES).append, delivery, accepted_df),
            partial(
                staging.appended(REJECTED_RECORDS).append,
                delivery,
                csv_records.rejects(validated_df, validated_df),
            ),
            rejected_files_df.count,
        ],
    )
    staging.appended(IMPORTED_FILES).append(delivery, report_df)
    if rejected_count:
        log.warning(
            "Delivery %s: %d files rejected, see table %s.",
            delivery,
            rejected_count,
            REJECTED_RECORDS.name,
        )
