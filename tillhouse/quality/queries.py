"""Query entry points that run the profiles, checks and audits on a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import ScratchSpace, materialize, new_work_folder
from tillhouse.marts.delivery import refresh_marts, check_deliveries
from tillhouse.model import CSV_RECORDS, MESSAGES, SALES, STAGING
from tillhouse.operators import csv_records
from tillhouse.operators.sizes import repartition_if_small
from tillhouse.quality import audits, constraints, control_totals, profiles
from tillhouse.sinks.targets import HistoryTarget
from tillhouse.sources.stores import ParquetStore


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        ParquetStore(spark, data_dir).read(CSV_RECORDS), "record_no"
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(ParquetStore(spark, data_dir).read(MESSAGES), "seq")


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five profile reports for the staging table and return the stored one-row overview."""
    target = HistoryTarget(spark, new_work_folder(spark, "profile"))
    profiles.write_profile_reports(ParquetStore(spark, data_dir).read(STAGING), target)
    return target.read(profiles.OVERVIEW).drop(
        profiles.OVERVIEW.date_column, "load_month"
    )


def profile_global_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the staging table's row count and approximate distinct entity counts in a single pass."""
    return profiles.estimated_overview(ParquetStore(spark, data_dir).read(STAGING))


def profile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged row count, average customer age and number of pet types by customer country."""
    return profiles.customers_by_country(ParquetStore(spark, data_dir).read(STAGING))


def profile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged row count, list price statistics and average rating by product category."""
    return profiles.products_by_category(ParquetStore(spark, data_dir).read(STAGING))


def profile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged revenue, average sale amount and row count by store country."""
    return profiles.sales_by_country(ParquetStore(spark, data_dir).read(STAGING))


def profile_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct staged suppliers and product categories by supplier country."""
    return profiles.suppliers_by_country(ParquetStore(spark, data_dir).read(STAGING))


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity for each of the warehouse's six foreign keys."""
    return constraints.count_orphans(ParquetStore(spark, data_dir))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the warehouse's dimensions are unique on their natural keys and on their stream keys."""
    warehouse = ParquetStore(spark, data_dir)
    return constraints.check_natural_key_uniqueness(warehouse).union(
        constraints.check_stream_key_uniqueness(warehouse)
    )


def check_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged natural keys with conflicting attribute values. A load can keep only one variant per key."""
    return constraints.count_key_conflicts(ParquetStore(spark, data_dir).read(STAGING))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and empty strings in each staging column and flag required columns that contain nulls."""
    return constraints.count_missing_values(ParquetStore(spark, data_dir).read(STAGING))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each staged string column against the length limit of its narrowest target column."""
    return constraints.count_length_violations(
        ParquetStore(spark, data_dir).read(STAGING)
    )


def check_decimal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged products whose rating overflows the constrained star schema's decimal type."""
    return constraints.find_rating_overflows(
        ParquetStore(spark, data_dir).read(STAGING)
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every invalid record in the sales files to a quarantine table, with its rejection reason."""
    records = _read_records(spark, data_dir).filter(csv_records.in_sales_file())
    rejects = csv_records.rejects(csv_records.validate_records(records), records)
    return materialize(rejects, new_work_folder(spark, "rejected-records"))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether an import would ignore, reject or load each file, with its control totals."""
    return csv_records.preview_import(_read_records(spark, data_dir))


def reconcile_batch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sales file's records that become facts in the batch load, the streaming load or both."""
    with ScratchSpace(spark) as scratch:
        report = audits.reconcile_batch_and_stream(
            _read_records(spark, data_dir), scratch
        )
        return materialize(report, new_work_folder(spark, "reconciliation"))


def product_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product match keys that cause join fan-out for staged sales, with the excess revenue."""
    return audits.audit_product_fanout(ParquetStore(spark, data_dir).read(STAGING))


def customer_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers whose multiple postal codes cause join fan-out for staged sales, with the excess revenue."""
    return audits.audit_customer_fanout(ParquetStore(spark, data_dir).read(STAGING))


def lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staged sales and revenue excluded from the fact table because of null join keys."""
    return audits.audit_dropped_sales(ParquetStore(spark, data_dir).read(STAGING))


def repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales duplicated in the fact table under different ids, with the excess revenue."""
    return audits.audit_duplicate_sales(ParquetStore(spark, data_dir).read(SALES))


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the revenue breakdown marts, then read them back and reconcile their totals against the fact table."""
    warehouse = ParquetStore(spark, data_dir)
    target = HistoryTarget(spark, new_work_folder(spark, "marts"))
    load_date = date.today()
    check_deliveries(
        refresh_marts(
            warehouse, {"checked": target}, load_date, list(control_totals.BREAKDOWNS)
        )
    )
    return control_totals.reconcile_revenue(warehouse.read(SALES), target, load_date)


def message_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and why lenient parsing returns null for each numeric and date message field."""
    return audits.audit_coercions(_read_messages(spark, data_dir))


def stale_product_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products whose supplier changed in the stream, with the revenue misattributed to the first supplier."""
    return audits.audit_stale_suppliers(_read_messages(spark, data_dir))
